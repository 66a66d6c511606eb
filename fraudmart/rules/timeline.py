"""Per-card transaction ordering shared by all sequence rules and reports."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    sequence,
    to_date,
    xxhash64,
)

from fraudmart.functions.logic import all_of
from fraudmart.functions.times import epoch_seconds, interval_literal
from fraudmart.operators.bloom import bloom_prefilter
from fraudmart.operators.joins import lookup_join
from fraudmart.operators.sequences import SequenceSpec
from fraudmart.operators.skew import HotKeys, profile_skew
from fraudmart.rules.policy import RuleThresholds
from fraudmart.rules.terminals import with_city
from fraudmart.schemas import TRANSACTIONS

# Sort by timestamp, with all other columns as tie-breakers so that results never depend on input order.
ORDER_COLUMNS = (
    "transaction_date",
    *(name for name in TRANSACTIONS.names if name != "transaction_date"),
)

Lags = Mapping[str, tuple[str, int]]

CITY_LAGS: Lags = {"previous_city": ("city", 1), "previous_ts": ("transaction_date", 1)}

# Keep Bloom filters small: several days are evaluated concurrently, each with its own filter.
_BLOOM_FILTER_WORDS = 1 << 20


class SkewProfile(NamedTuple):
    """Hot keys: the sequence owners and terminals with too many events for a single task."""

    owners: HotKeys
    terminals: HotKeys


def filter_card_events(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a non-null card number and timestamp, both of which sequencing requires."""
    return transactions.where("card_num IS NOT NULL AND transaction_date IS NOT NULL")


def with_event_day(transactions: DataFrame) -> DataFrame:
    """Add ``event_dt``, the date of the transaction."""
    return transactions.withColumn("event_dt", to_date("transaction_date"))


def profile_event_skew(events: DataFrame, owner: str = "card_num") -> SkewProfile:
    """Find the hot owner and terminal keys of ``events`` in one narrow scan, for reuse by all later steps."""
    return SkewProfile(*profile_skew(events, [[owner], ["terminal"]])[0])


def build_sequence_spec(hot_keys: HotKeys, owner: str = "card_num") -> SequenceSpec:
    """Build the spec that orders timestamped events per ``owner``, splitting ``hot_keys`` into time slices."""
    return SequenceSpec(
        [owner],
        [name for name in ORDER_COLUMNS if name != owner],
        epoch_seconds("transaction_date"),
        hot_keys,
    )


def build_timeline(
    events: DataFrame,
    history: DataFrame | None = None,
    previous: Lags | None = None,
    running: Mapping[str, Column] | None = None,
    owner: str = "card_num",
    attach: DataFrame | None = None,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Order timestamped ``events`` per ``owner`` and add lag columns and running sums.

    If a terminal ``history`` is given, events are first enriched with ``city``. ``attach`` is a lookup
    table joined on ``owner``. Without a ``skew`` profile, events are counted first to find hot keys.
    """
    if history is None:
        df = events
        hot_keys = skew.owners if skew else HotKeys.find(events, [owner])
    else:
        skew = skew or profile_event_skew(events, owner)
        df = with_city(events, history, skew.terminals)
        hot_keys = skew.owners
    return build_sequence_spec(hot_keys, owner).annotate(
        df, previous, running, attach=attach
    )


def burst_lags(length: int) -> Lags:
    """Return lag specs for the previous ``length`` results and ``first_ts``, the timestamp of the earliest."""
    result_lags = {
        f"result_{offset}": ("oper_result", offset) for offset in range(1, length + 1)
    }
    return {**result_lags, "first_ts": ("transaction_date", length)}


def is_within(limit: timedelta, of: str) -> Column:
    """Check whether the transaction occurs strictly less than ``limit`` after the timestamp in column ``of``."""
    return col("transaction_date") - col(of) < interval_literal(limit)


def follows_burst(thresholds: RuleThresholds) -> Column:
    """Check whether the transaction directly follows a rejection burst. Requires the :func:`burst_lags` columns."""
    rejections = (
        col(f"result_{offset}") == thresholds.burst_result
        for offset in range(1, thresholds.burst_length + 1)
    )
    return all_of(rejections) & is_within(thresholds.burst_span, of="first_ts")


def changes_city() -> Column:
    """Check whether the current and previous cities are non-null and differ. Requires the :data:`CITY_LAGS` columns."""
    return expr("city != previous_city")


def changes_city_quickly(thresholds: RuleThresholds) -> Column:
    """Check whether the city changed in less than ``city_gap``. Requires the :data:`CITY_LAGS` columns."""
    return changes_city() & is_within(thresholds.city_gap, of="previous_ts")


def period_index(period_length: timedelta, column: str = "transaction_date") -> Column:
    """Bucket a timestamp into fixed periods of ``period_length`` and return the period index."""
    return floor(epoch_seconds(column) / math.ceil(period_length.total_seconds()))


def get_neighbouring_periods(
    events: DataFrame, period_length: timedelta, before: int, after: int
) -> DataFrame:
    """Return each event's ``(card_num, period)``, plus ``before`` preceding and ``after`` following periods."""
    period = period_index(period_length)
    return events.select(
        "card_num", explode(sequence(period - before, period + after)).alias("period")
    )


def find_burst_candidate_cards(
    events: DataFrame, thresholds: RuleThresholds
) -> DataFrame:
    """Return each ``card_num``, including null, that may have a burst. A burst fits in two ``burst_span`` periods."""
    return _find_burst_candidate_periods(events, thresholds).select("card_num")


def filter_burst_candidate_events(
    events: DataFrame, thresholds: RuleThresholds
) -> DataFrame:
    """Keep events that may follow a burst, their card's events in the preceding span, and a few false positives.

    The resulting gaps cannot create false bursts: an event with enough recent rejections keeps all recent predecessors.
    """
    end_periods = _find_burst_candidate_periods(events, thresholds)
    periods = end_periods.selectExpr(
        "card_num", "explode(array(period - 1, period)) AS period"
    )
    return prefilter_by_periods(events, periods, thresholds.burst_span)


def _find_burst_candidate_periods(
    events: DataFrame, thresholds: RuleThresholds
) -> DataFrame:
    """Return each ``(card_num, period)`` that, combined with the previous period, has enough rejections for a burst."""
    period = period_index(thresholds.burst_span)
    rejections = events.where(col("oper_result") == thresholds.burst_result)
    rejection_periods = rejections.select(
        "card_num", explode(array(period, period + 1)).alias("period")
    )
    return (
        rejection_periods.groupBy("card_num", "period")
        .count()
        .where(col("count") >= thresholds.burst_length)
        .drop("count")
    )


def prefilter_by_cards(df: DataFrame, cards: DataFrame) -> DataFrame:
    """Prefilter ``df`` to ``cards`` with a Bloom filter. The few false-positive cards are the same for any ``df``."""
    return bloom_prefilter(df, cards, "card_num", _BLOOM_FILTER_WORDS)


def prefilter_by_periods(
    events: DataFrame, periods: DataFrame, period_length: timedelta
) -> DataFrame:
    """Bloom-filter events by ``(card_num, period)`` without shuffling them. A few false positives may remain."""
    hashed_events = events.withColumn(
        "_pair", xxhash64("card_num", period_index(period_length))
    )
    period_hashes = periods.select(xxhash64("card_num", "period").alias("_pair"))
    return bloom_prefilter(
        hashed_events, period_hashes, "_pair", _BLOOM_FILTER_WORDS
    ).drop("_pair")


def filter_by_periods(
    events: DataFrame, periods: DataFrame, period_length: timedelta
) -> DataFrame:
    """Semi-join events to the pairs from :func:`get_neighbouring_periods`, prefiltering to reduce the shuffle."""
    candidates = prefilter_by_periods(events, periods, period_length).withColumn(
        "period", period_index(period_length)
    )
    return lookup_join(
        candidates, periods.distinct(), ["card_num", "period"], "left_semi"
    ).drop("period")
