"""Parity rules, which reproduce the cumulative version exactly so that reports can be reconciled.

They intentionally differ from the corrected rules:

* expiry dates are compared with a cutoff date and blacklist start dates are ignored, so all of a
  suspect's transactions are reported, deduplicated by person and timestamp;
* a blacklisted passport without an expiry date is not reported;
* every city change is a hit regardless of the time gap, and a terminal matches every city in its history;
* transactions with a null card number form a single sequence;
* the two sequence rules format full names with the given name first.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lit, to_date, when

from fraudmart.functions.logic import any_of, matching_labels
from fraudmart.functions.names import full_name, full_name_given_first
from fraudmart.functions.times import date_literal, epoch_seconds
from fraudmart.operators.bloom import bloom_prefilter
from fraudmart.operators.frames import union_all
from fraudmart.operators.skew import HotKeys
from fraudmart.rules.holders import join_by_card, with_blacklist_dates
from fraudmart.rules.policy import (
    DEFAULT_THRESHOLDS,
    INVALID_ACCOUNT,
    INVALID_PASSPORT,
    SUSPICIOUS_LOCATION,
    SUSPICIOUS_SUM,
    RuleThresholds,
)
from fraudmart.rules.terminals import join_historical_cities
from fraudmart.rules.timeline import (
    CITY_LAGS,
    SkewProfile,
    Lags,
    burst_lags,
    filter_card_events,
    find_burst_candidate_cards,
    changes_city,
    follows_burst,
    profile_event_skew,
    build_sequence_spec,
    prefilter_by_cards,
    build_timeline,
)
from fraudmart.session import materialize

_NULL_TIME_SENTINEL = -(2**44)


def invalid_passport(
    transactions: DataFrame, holders: DataFrame, blacklist: DataFrame, cutoff: date
) -> DataFrame:
    """Return hits for passports that have an expiry date and are blacklisted or expired before ``cutoff``."""
    return _find_document_hits(
        transactions,
        with_blacklist_dates(holders, blacklist),
        _passport_conditions(cutoff),
    )


def invalid_account(
    transactions: DataFrame, holders: DataFrame, cutoff: date
) -> DataFrame:
    """Return hits for transactions on accounts that expired before ``cutoff``."""
    return _find_document_hits(transactions, holders, _account_conditions(cutoff))


def city_change(
    transactions: DataFrame, holders: DataFrame, history: DataFrame
) -> DataFrame:
    """Return a hit for each distinct card, timestamp and city where the card's previous city differs."""
    events = filter_card_events(transactions)
    return _find_city_changes(events, holders, history, profile_event_skew(events))


def reject_burst(
    transactions: DataFrame,
    holders: DataFrame,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return hits for transactions that follow a burst of rejections."""
    timestamped = transactions.where("transaction_date IS NOT NULL")
    timeline = build_timeline(
        timestamped, previous=burst_lags(thresholds.burst_length), attach=holders
    )
    return _format_sequence_hits(
        timeline.where(follows_burst(thresholds)), SUSPICIOUS_SUM
    )


def all_rules(
    transactions: DataFrame,
    holders: DataFrame,
    blacklist: DataFrame,
    history: DataFrame,
    cutoff: date,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
    screen: bool = False,
) -> DataFrame:
    """Return the hits of all four rules. The document rules reuse the burst rule's pass, which joins all holders.

    ``screen`` adds a narrow scan to prefilter cards that these three rules cannot flag before that pass's shuffle.
    """
    skew = profile_event_skew(transactions)
    events = build_sequence_spec(skew.owners).set_apart(transactions)
    document_conditions = {
        **_passport_conditions(cutoff),
        **_account_conditions(cutoff),
    }
    candidates = events
    holder_lookup = with_blacklist_dates(holders, blacklist)
    if screen:
        suspects = holder_lookup.where(any_of(document_conditions.values())).select(
            "card_num"
        )
        cards = materialize(
            suspects.union(find_burst_candidate_cards(transactions, thresholds)),
            "suspects",
        )
        candidates = prefilter_by_cards(events, cards)
        holder_lookup = with_blacklist_dates(
            prefilter_by_cards(holders, cards), blacklist
        )
    timeline = _build_timeline_nulls_first(
        candidates, skew.owners, burst_lags(thresholds.burst_length), holder_lookup
    )
    conditions = {**document_conditions, SUSPICIOUS_SUM: follows_burst(thresholds)}
    flagged = timeline.where(any_of(conditions.values())).withColumn(
        "event_type", explode(matching_labels(conditions))
    )
    is_burst = col("event_type") == SUSPICIOUS_SUM
    fio = when(is_burst, full_name_given_first()).otherwise(full_name()).alias("fio")
    hits = materialize(
        flagged.select("transaction_date", "passport", fio, "phone", "event_type"),
        "hits",
    )
    city_change_hits = _find_city_changes(events, holders, history, skew)
    return union_all(
        [hits.where(~is_burst).distinct(), city_change_hits, hits.where(is_burst)]
    )


def as_report(hits: DataFrame, run_date: date) -> DataFrame:
    """Project hits to the parity report schema, keeping duplicates caused by truncating timestamps to dates."""
    event_dt = to_date("transaction_date").alias("event_dt")
    report_dt = date_literal(run_date).alias("report_dt")
    return hits.select(event_dt, "passport", "fio", "phone", "event_type", report_dt)


def _passport_conditions(cutoff: date) -> Mapping[str, Column]:
    expiry = col("passport_valid_to")
    return {
        INVALID_PASSPORT: expiry.isNotNull()
        & ((expiry < date_literal(cutoff)) | isnotnull("known_from"))
    }


def _account_conditions(cutoff: date) -> Mapping[str, Column]:
    return {INVALID_ACCOUNT: col("account_valid_to") < date_literal(cutoff)}


def _find_document_hits(
    transactions: DataFrame, holders: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    event_type = explode(matching_labels(conditions)).alias("event_type")
    suspects = holders.select(
        "card_num", "passport", full_name().alias("fio"), "phone", event_type
    )
    suspects = materialize(suspects, "suspects")
    candidates = bloom_prefilter(
        transactions.select("card_num", "transaction_date"), suspects, "card_num"
    )
    return join_by_card(candidates, suspects).drop("card_num").distinct()


def _build_timeline_nulls_first(
    events: DataFrame, hot_keys: HotKeys, lags: Lags, holders: DataFrame
) -> DataFrame:
    """Build a timeline with null timestamps first. A run containing one has no start time, so it yields no hit."""
    with_sort_key = events.withColumn(
        "_second", coalesce(epoch_seconds("transaction_date"), lit(_NULL_TIME_SENTINEL))
    )
    base_spec = build_sequence_spec(hot_keys)
    nulls_first_spec = replace(
        base_spec, order=["_second", *base_spec.order], position=col("_second")
    )
    return nulls_first_spec.annotate(with_sort_key, lags, attach=holders)


def _find_city_changes(
    events: DataFrame, holders: DataFrame, history: DataFrame, skew: SkewProfile
) -> DataFrame:
    # No distinct is needed: rows with the same timestamp and city sort together, so duplicates show no city change.
    spec = replace(build_sequence_spec(skew.owners), order=["transaction_date", "city"])
    card_events = spec.set_apart(filter_card_events(events))
    with_cities = spec.enrich(
        card_events, lambda df: join_historical_cities(df, history, skew.terminals)
    )
    timeline = spec.sliced_like(card_events).annotate(
        with_cities, CITY_LAGS, attach=holders
    )
    return _format_sequence_hits(timeline.where(changes_city()), SUSPICIOUS_LOCATION)


def _format_sequence_hits(hits: DataFrame, event_type: str) -> DataFrame:
    fio = full_name_given_first().alias("fio")
    return hits.select(
        "transaction_date",
        "passport",
        fio,
        "phone",
        lit(event_type).alias("event_type"),
    )
