"""DataFrame helpers for unions, row count comparisons and date coverage."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_labels(dfs_by_label: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Like :func:`union_all`, with each DataFrame's label in a new first ``column``."""
    return union_all(
        df.select(lit(label).alias(column), "*") for label, df in dfs_by_label.items()
    )


def count_by_source(
    dfs_by_label: Mapping[str, DataFrame], key_cols: Sequence[str]
) -> DataFrame:
    """Count rows per key in each DataFrame, with one column per label. Null keys match; missing keys count as 0."""
    unioned = union_with_labels(
        {label: df.select(*key_cols) for label, df in dfs_by_label.items()}, "_side"
    )
    return unioned.groupBy(*key_cols).agg(
        *(count_if(col("_side") == label).alias(label) for label in dfs_by_label)
    )


def collect_distinct_dates(*dfs: DataFrame, column: str = "batch_date") -> list[date]:
    """Return the sorted distinct non-null dates in ``column``. Only one row per date is collected to the driver."""
    date_rows = union_all(df.select(column) for df in dfs).distinct().collect()
    return sorted(day for (day,) in date_rows if day is not None)


def expand_dates(
    days: Iterable[date],
    before: timedelta = timedelta(),
    after: timedelta = timedelta(),
) -> list[date]:
    """Return ``days`` expanded by a ``before`` lookback and an ``after`` lookahead, both rounded up to whole days."""
    one_day = timedelta(days=1)
    offsets = range(-before // one_day, -(-after // one_day) + 1)
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return [
        date.fromordinal(ordinal)
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= date.max.toordinal()
    ]
