"""Integrity constraint checks. Parquet does not enforce constraints, so each check queries for violations."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    struct,
)

from fraudmart.functions.logic import any_of
from fraudmart.operators.joins import lookup_join
from fraudmart.schemas import TEXT_WIDTH, quoted, text_columns


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return null and duplicate keys with their row count (``n_rows``) and distinct row count (``n_variants``)."""
    distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_counts = distinct_rows.groupBy(*key_cols).agg(
        F.sum("_copies").alias("n_rows"), count("*").alias("n_variants")
    )
    return key_counts.where((col("n_rows") > 1) | any_of(map(isnull, key_cols)))


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null ``foreign_key`` values missing from ``parent_df``, as ``missing_key`` with ``n_rows``."""
    grouped = child_df.where(isnotnull(foreign_key)).groupBy(
        col(foreign_key).alias("missing_key")
    )
    key_counts = grouped.agg(count("*").alias("n_rows"))
    return lookup_join(
        key_counts,
        parent_df.select(parent_key).distinct(),
        {"missing_key": parent_key},
        "left_anti",
    )


def is_too_long(columns: Sequence[str], max_length: int = TEXT_WIDTH) -> Column:
    """Return whether any of the columns exceeds ``max_length`` code points. The result is never null."""
    # Check the byte length first: it is O(1) and rules out nearly every value, while code points must be counted.
    conditions = (
        f"(octet_length({name}) > {max_length} AND char_length({name}) > {max_length})"
        for name in map(quoted, columns)
    )
    return expr(f"({' OR '.join(conditions)}) IS TRUE")


def find_overlong_values(df: DataFrame, max_length: int = TEXT_WIDTH) -> DataFrame:
    """Return each distinct string over ``max_length`` code points, with its column, ``n_chars`` and ``n_rows``."""
    columns = text_columns(df.schema)
    return (
        df.where(is_too_long(columns, max_length))
        .unpivot([], columns, "column_name", "text_value")
        .withColumn("n_chars", char_length("text_value"))
        .where(col("n_chars") > max_length)
        .groupBy("column_name", "text_value", "n_chars")
        .agg(count("*").alias("n_rows"))
    )


def is_uncastable(text: Column, parse: Callable[[Column], Column]) -> Column:
    """Return whether ``text`` is non-null but parses to null."""
    return text.isNotNull() & parse(text).isNull()


def deduplicate_and_drop_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate to one row per non-null key, dropping keys whose rows are not all identical."""
    record = struct(*(name for name in df.columns if name != key))
    return (
        df.where(isnotnull(key))
        .groupBy(key)
        .agg(F.min(record).alias("_least"), F.max(record).alias("_greatest"))
        .where("_least = _greatest")
        .select(key, "_least.*")
    )
