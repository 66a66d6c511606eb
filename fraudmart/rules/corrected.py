"""Corrected fraud rules: each transaction is evaluated against the data valid at its event time.

A rule returns *hits*: one row per flagged transaction row, with its cardholder and an ``event_type``.
:func:`as_report` converts hits to report rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    lit,
    to_date,
    unix_date,
)

from fraudmart.functions.logic import any_of, matching_labels
from fraudmart.functions.names import full_name
from fraudmart.functions.times import date_literal
from fraudmart.operators.bloom import bloom_prefilter
from fraudmart.operators.skew import profile_skew
from fraudmart.rules.holders import join_by_card, with_blacklist_dates
from fraudmart.rules.policy import (
    DEFAULT_THRESHOLDS,
    INVALID_ACCOUNT,
    INVALID_PASSPORT,
    SUSPICIOUS_LOCATION,
    SUSPICIOUS_SUM,
    RuleThresholds,
)
from fraudmart.rules.timeline import (
    CITY_LAGS,
    burst_lags,
    filter_card_events,
    changes_city_quickly,
    follows_burst,
    filter_burst_candidate_events,
    build_timeline,
)
from fraudmart.session import materialize


def find_invalid_passport_hits(
    transactions: DataFrame, holders: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Flag transactions made after the cardholder's passport expired, or on or after its blacklist date."""
    flagged_df = _filter_by_invalid_document(
        transactions, with_blacklist_dates(holders, blacklist), _passport_is_invalid
    )
    return flagged_df.withColumn("event_type", lit(INVALID_PASSPORT))


def find_invalid_account_hits(transactions: DataFrame, holders: DataFrame) -> DataFrame:
    """Flag transactions made after the last valid day of the card's account."""
    flagged_df = _filter_by_invalid_document(transactions, holders, _account_is_invalid)
    return flagged_df.withColumn("event_type", lit(INVALID_ACCOUNT))


def quick_moves(
    transactions: DataFrame,
    history: DataFrame,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
    holders: DataFrame | None = None,
) -> DataFrame:
    """Find transactions made in a different city shortly after the card's previous transaction.

    Rows include the previous time and city. The columns of ``holders``, if given, are added in the same pass.
    """
    return build_timeline(
        filter_card_events(transactions), history, CITY_LAGS, attach=holders
    ).where(changes_city_quickly(thresholds))


def find_transactions_after_bursts(
    transactions: DataFrame,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
    holders: DataFrame | None = None,
) -> DataFrame:
    """Find transactions, regardless of result, that follow a rejection burst starting at ``first_ts``.

    Only candidates close in time to enough rejections are shuffled and sorted. The columns of ``holders``,
    if given, are added in the same pass.
    """
    candidates_df = materialize(
        filter_burst_candidate_events(filter_card_events(transactions), thresholds),
        "burst-candidates",
    )
    timeline_df = build_timeline(
        candidates_df, previous=burst_lags(thresholds.burst_length), attach=holders
    )
    return timeline_df.where(follows_burst(thresholds))


def find_city_change_hits(
    transactions: DataFrame,
    holders: DataFrame,
    history: DataFrame,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the results of :func:`quick_moves` as hits."""
    return quick_moves(transactions, history, thresholds, holders).withColumn(
        "event_type", lit(SUSPICIOUS_LOCATION)
    )


def find_reject_burst_hits(
    transactions: DataFrame,
    holders: DataFrame,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the results of :func:`find_transactions_after_bursts` as hits."""
    return find_transactions_after_bursts(transactions, thresholds, holders).withColumn(
        "event_type", lit(SUSPICIOUS_SUM)
    )


def apply_all_rules(
    transactions: DataFrame,
    holders: DataFrame,
    blacklist: DataFrame,
    history: DataFrame,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the hits for all four rules, using a single shuffle and sort of the transactions by card."""
    lags = {**CITY_LAGS, **burst_lags(thresholds.burst_length)}
    timeline_df = build_timeline(
        filter_card_events(transactions),
        history,
        lags,
        attach=with_blacklist_dates(holders, blacklist),
    )
    rule_conditions = {
        INVALID_PASSPORT: _passport_is_invalid(to_date("transaction_date")),
        INVALID_ACCOUNT: _account_is_invalid(to_date("transaction_date")),
        SUSPICIOUS_LOCATION: changes_city_quickly(thresholds),
        SUSPICIOUS_SUM: follows_burst(thresholds),
    }
    return timeline_df.where(any_of(rule_conditions.values())).withColumn(
        "event_type", explode(matching_labels(rule_conditions))
    )


def as_report(hits: DataFrame, run_date: date) -> DataFrame:
    """Convert hits to the corrected report schema."""
    return hits.select(
        "transaction_id",
        "card_num",
        col("transaction_date").alias("event_ts"),
        to_date("transaction_date").alias("event_dt"),
        "passport",
        full_name().alias("fio"),
        "phone",
        "event_type",
        date_literal(run_date).alias("report_dt"),
    )


def _filter_by_invalid_document(
    transactions: DataFrame,
    holders: DataFrame,
    is_invalid_on: Callable[[Column], Column],
) -> DataFrame:
    """Return transactions where the cardholder's document is invalid on the transaction date.

    Assumes an invalid document never becomes valid again. Only cardholders whose document is invalid on the
    latest transaction date are joined, and a Bloom filter prunes other cards' rows before any shuffle.
    """
    (hot_keys,), max_epoch_day = profile_skew(
        transactions, [["card_num"]], unix_date(to_date("transaction_date"))
    )
    invalid_holders_df = materialize(
        holders.where(is_invalid_on(date_from_unix_date(lit(max_epoch_day)))),
        "suspects",
    )
    candidates_df = bloom_prefilter(transactions, invalid_holders_df, "card_num")
    return join_by_card(
        candidates_df,
        invalid_holders_df,
        where=is_invalid_on(to_date("transaction_date")),
        hot=hot_keys,
    )


def _passport_is_invalid(day: Column) -> Column:
    return (day > col("passport_valid_to")) | (day >= col("listed_from"))


def _account_is_invalid(day: Column) -> Column:
    return day > col("account_valid_to")
