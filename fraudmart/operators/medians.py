"""Exact medians, computed without loading a whole group into memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fraudmart.operators.sequences import SequenceSpec


def lower_median(
    histogram: DataFrame, key_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return the lower median of ``value_col`` per key, weighted by the occurrence counts in ``weight_col``.

    The result has each key's total weight in ``weight_col``. Callers pre-aggregate equal values so that a
    frequent value takes only one row. ``histogram`` is read more than once and should be cheap to read.
    """
    sequence_spec = SequenceSpec.measure(
        histogram, key_cols, [value_col], col(value_col)
    )
    cumulative = sequence_spec.annotate(
        histogram,
        running={"_upto": col(weight_col)},
        overall={"_total": col(weight_col)},
    )
    median_rank = expr("(_total + 1) DIV 2")
    contains_median = (col("_upto") >= median_rank) & (
        col("_upto") - col(weight_col) < median_rank
    )
    return cumulative.where(contains_median).select(
        *key_cols, value_col, col("_total").alias(weight_col)
    )
