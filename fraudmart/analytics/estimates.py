"""Approximate aggregations using mergeable sketches, so tasks shuffle small summaries instead of raw rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from fraudmart.functions.money import amount_value
from fraudmart.functions.operations import is_rejected
from fraudmart.rules.timeline import filter_card_events, with_event_day
from fraudmart.schemas import COUNT, DATE, TEXT, build_schema
from fraudmart.sources.tables import Table

# 2^13 registers give a standard error of 1.2%.
_HLL_LOG_REGISTERS = 13
# This size keeps the quantile rank error within about 0.02% of the row count.
_KLL_SIZE = 16_384
# A frequent-items sketch of m entries overcounts by at most 3.5 / m of the row count.
_FREQUENT_ITEMS_ERROR = 3.5
# Partial sketches are first merged in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 64

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


class TerminalCardSketches:
    """Persisted HyperLogLog sketches of distinct cards per terminal and day.

    Sketches are stored per batch and merged on read, so late-arriving rows require no rescan of old transactions.
    """

    SCHEMA = build_schema(
        terminal=TEXT, event_dt=DATE, n_rows=COUNT, cards=BinaryType(), batch_date=DATE
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, self.SCHEMA, ["batch_date"])

    def add(self, transactions: DataFrame, batch_dates: Sequence[date] = ()) -> None:
        """Build sketches for complete batches, overwriting their partitions and those in ``batch_dates``."""
        events = with_event_day(
            filter_card_events(transactions).where("terminal IS NOT NULL")
        )
        # Hash the card number first because the sketch ignores empty strings.
        card_sketch = hll_sketch_agg(xxhash64("card_num"), _HLL_LOG_REGISTERS).alias(
            "cards"
        )
        sketches = events.groupBy("batch_date", "terminal", "event_dt").agg(
            count("*").alias("n_rows"), card_sketch
        )
        self.table.replace_partitions(sketches, batch_dates)

    def estimates(self) -> DataFrame:
        """Return exact row counts and estimated daily and cumulative distinct cards per terminal and day."""
        grouped = self.table.read().groupBy("terminal", "event_dt")
        daily_sketches = grouped.agg(
            F.sum("n_rows").alias("n_rows"), hll_union_agg("cards").alias("cards_day")
        )
        cumulative_sketch = hll_union_agg("cards_day").over(
            Window.partitionBy("terminal").orderBy("event_dt")
        )
        # An unmerged sketch's estimate depends on input order; a self-union makes it deterministic.
        estimate_cols = {
            name: hll_sketch_estimate(hll_union(name, name))
            for name in ("cards_day", "cards_to_date")
        }
        return daily_sketches.withColumn(
            "cards_to_date", cumulative_sketch
        ).withColumns(estimate_cols)


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Count valid amounts and estimate their median, 90th and 99th percentiles per batch and operation type.

    The sketch stores amounts as integer minor units, so each estimate is exactly one of the group's amounts.
    """
    group_cols = ["batch_date", "oper_type"]
    merged_sketches = (
        transactions.select(
            *group_cols,
            (amount_value() * 100).cast("long").alias("units"),
            _merge_group(),
        )
        .groupBy(*group_cols, "merge_group")
        .agg(
            count("units").alias("n"),
            kll_sketch_agg_bigint("units", _KLL_SIZE).alias("sketch"),
        )
        .where("n > 0")
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_amounts"),
            kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
        )
    )
    quantile_exprs = (
        f"CAST(CAST(kll_sketch_get_quantile_bigint(sketch, {rank}D) AS decimal(20,0)) / 100 AS decimal(18,2)) AS {name}"
        for name, rank in QUANTILES.items()
    )
    return merged_sketches.selectExpr(*group_cols, "n_amounts", *quantile_exprs)


def find_rejection_heavy_hitters(
    transactions: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return cards and terminals that each account for at least ``1 / share_denominator`` of all rejections.

    Estimates never undercount, and overcount by less than half the threshold, so no heavy hitter is
    missed and no key below half the threshold is returned.
    """
    sketch_size = math.ceil(2 * _FREQUENT_ITEMS_ERROR * share_denominator)
    return (
        transactions.where(is_rejected())
        .selectExpr(
            "stack(2, 'card', card_num, 'terminal', terminal) AS (key_type, key_value)"
        )
        .select("*", _merge_group())
        .groupBy("key_type", "merge_group")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(key_value, {sketch_size}) AS sketch"),
        )
        .groupBy("key_type")
        .agg(
            F.sum("n").alias("n"),
            expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
        )
        .selectExpr(
            "key_type",
            "n",
            f"inline(approx_top_k_estimate(sketch, {sketch_size})) AS (key_value, est_rejects)",
        )
        .where(f"key_value IS NOT NULL AND est_rejects * {share_denominator} >= n")
        .drop("n")
    )


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
