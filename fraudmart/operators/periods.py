"""Validity periods from ``period_start`` (inclusive) to ``period_end`` (exclusive); null means unbounded.

A key has at most one period per day, so the size of every window partition is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    row_number,
    struct,
    when,
)

from fraudmart.operators.joins import Keys, salted_lookup_join


def build_validity_periods(
    df: DataFrame, key: str, effective_date: Column
) -> DataFrame:
    """Convert effective-dated rows into validity periods that cover all time for each non-null ``key``.

    Null dates sort first, the first period has no lower bound, and the greatest row is kept when dates tie.
    """
    versions = df.where(isnotnull(key)).groupBy(
        col(key).alias("_key"), effective_date.alias("_dated")
    )
    versions = versions.agg(F.max(struct(*df.columns)).alias("_row"))
    window = Window.partitionBy("_key").orderBy("_dated")
    return versions.select(
        "_row.*",
        when(row_number().over(window) > 1, col("_dated")).alias("period_start"),
        lead("_dated").over(window).alias("period_end"),
    )


def join_periods(df: DataFrame, table: DataFrame, on: Keys, salt: str) -> DataFrame:
    """Left-join each row to the overlapping periods in ``table``, and clip its period to each intersection."""
    table = table.withColumnsRenamed({"period_start": "_start", "period_end": "_end"})
    overlaps = expr("(period_start >= _end OR _start >= period_end) IS NOT TRUE")
    intersection = {
        "period_start": greatest("period_start", "_start"),
        "period_end": least("period_end", "_end"),
    }
    return (
        salted_lookup_join(df, table, on, salt, where=overlaps)
        .withColumns(intersection)
        .drop("_start", "_end")
    )


def merge_unchanged_periods(periods: DataFrame, key: str) -> DataFrame:
    """Merge adjacent periods of a ``key`` whose values are equal (null-safe). The periods must be contiguous."""
    value_cols = [
        name
        for name in periods.columns
        if name not in (key, "period_start", "period_end")
    ]
    window = Window.partitionBy(key).orderBy("period_start")
    values = struct(*value_cols)
    changes = periods.withColumn(
        "_same", values.eqNullSafe(lag(values).over(window))
    ).where("NOT _same")
    return changes.select(
        key,
        "period_start",
        lead("period_start").over(window).alias("period_end"),
        *value_cols,
    )
