"""Fraud report summaries and rule performance metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from fraudmart.operators.frames import count_by_source
from fraudmart.operators.joins import flag_members, lookup_join
from fraudmart.rules.policy import EVENT_TYPES

_FLAG_COLUMNS = {event_type: event_type.replace(" ", "_") for event_type in EVENT_TYPES}


def summarise_hits(report: DataFrame) -> DataFrame:
    """Count hits, cards and passports by day and rule, with all subtotals; a null grouping key means "all"."""
    # Pre-aggregate by card to reduce the input to the cube, which expands each row fourfold.
    card_hits = report.groupBy("event_dt", "event_type", "card_num", "passport").count()
    return card_hits.cube("event_dt", "event_type").agg(
        F.sum("count").alias("hits"),
        count_distinct("card_num").alias("n_cards"),
        count_distinct("passport").alias("n_passports"),
    )


def find_riskiest_passports(report: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` passports ranked by distinct rules triggered, then by hit count."""
    card_hits = report.where("passport IS NOT NULL").groupBy(
        "passport", "card_num", "event_type"
    )
    card_hits = card_hits.agg(
        count("*").alias("n"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    passport_stats = card_hits.groupBy("passport").agg(
        count_distinct("event_type").alias("n_rules"),
        F.sum("n").alias("hits"),
        count_distinct("card_num").alias("n_cards"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    sort_cols = [desc("n_rules"), desc("hits"), asc("passport")]
    # Apply the limit first so the unpartitioned window only processes the top rows.
    ranked = (
        passport_stats.orderBy(*sort_cols)
        .limit(top_n)
        .withColumn("risk_rank", row_number().over(Window.orderBy(*sort_cols)))
    )
    return ranked.select(
        "passport", "risk_rank", "n_rules", "hits", "n_cards", "first_ts", "last_ts"
    )


def compute_rule_overlap(report: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count transaction ids for each combination of event types, including ids with no hits."""
    flags_by_id = _aggregate_flags_by_id(report, transactions.select("transaction_id"))
    return flags_by_id.groupBy(*_FLAG_COLUMNS.values()).agg(count("*").alias("n_ids"))


def compare_mode_reports(
    parity_report: DataFrame, corrected_report: DataFrame
) -> DataFrame:
    """Return the rule, day and passport combinations whose hit counts differ between parity and corrected modes."""
    reports = {"parity_hits": parity_report, "corrected_hits": corrected_report}
    return count_by_source(reports, ["event_type", "event_dt", "passport"]).where(
        "parity_hits != corrected_hits"
    )


def build_fraud_labels(reviews: DataFrame) -> DataFrame:
    """Return one ``is_fraud`` label per transaction id with a review decision: true if any analyst confirmed fraud."""
    return (
        reviews.dropna()
        .groupBy("transaction_id")
        .agg(bool_or("is_fraud").alias("is_fraud"))
    )


def compute_precision_and_recall(
    report: DataFrame, transactions: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each rule's precision and recall against analyst labels, for ids present in ``transactions``."""
    labelled_ids = lookup_join(
        transactions.select("transaction_id"),
        build_fraud_labels(reviews),
        "transaction_id",
        "inner",
    )
    flags_by_id = _aggregate_flags_by_id(
        report, labelled_ids, F.max("is_fraud").alias("is_fraud")
    ).where("is_fraud IS NOT NULL")
    is_fraud = col("is_fraud")
    rule_aggs = (
        struct(
            lit(event_type).alias("event_type"),
            count_if(flag).alias("flagged"),
            count_if(is_fraud & col(flag)).alias("caught"),
            count_if(is_fraud & ~col(flag)).alias("missed"),
        )
        for event_type, flag in _FLAG_COLUMNS.items()
    )
    rule_counts = flags_by_id.agg(array(*rule_aggs).alias("rules")).select(
        inline("rules")
    )
    return rule_counts.selectExpr(
        "*",
        "try_divide(caught, flagged) AS hit_precision",
        "try_divide(caught, caught + missed) AS hit_recall",
    )


def compute_hit_rates(report: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count distinct transaction ids per terminal and compute the fraction flagged in the report."""
    terminal_transactions = (
        transactions.select("terminal", "transaction_id").dropna().distinct()
    )
    return (
        flag_members(terminal_transactions, report, "transaction_id", "flagged")
        .groupBy("terminal")
        .agg(count("*").alias("n_ids"), count_if("flagged").alias("flagged_ids"))
        .withColumn("hit_rate", expr("flagged_ids / n_ids"))
    )


def sample_for_review(report: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Uniformly sample up to ``sample_size`` flagged ids per day and rule, deterministically for a given ``seed``.

    The ids with the smallest seeded hashes are selected. Each task applies the limit locally before
    the shuffle, so no single task receives all the rows of a large group.
    """
    group_cols = ["event_dt", "event_type"]
    flagged_ids = (
        report.where("transaction_id IS NOT NULL")
        .select(*group_cols, "transaction_id")
        .distinct()
    )
    sample_window = Window.partitionBy(*group_cols).orderBy(
        xxhash64(lit(seed), *group_cols, "transaction_id"), "transaction_id"
    )
    sampled_ids = (
        flagged_ids.withColumn("lot", row_number().over(sample_window))
        .where(col("lot") <= sample_size)
        .drop("lot")
    )
    return lookup_join(
        sampled_ids,
        flagged_ids.groupBy(*group_cols).agg(count("*").alias("group_size")),
        group_cols,
        nulls_match=True,
    )


def _aggregate_flags_by_id(
    report: DataFrame, population: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return one row per non-null transaction id in either input, with a boolean flag for each event type."""
    combined = report.select("transaction_id", "event_type").unionByName(
        population, allowMissingColumns=True
    )
    flag_aggs = (
        bool_or(col("event_type").eqNullSafe(event_type)).alias(flag)
        for event_type, flag in _FLAG_COLUMNS.items()
    )
    return (
        combined.where("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(*flag_aggs, *extra_aggs)
    )
