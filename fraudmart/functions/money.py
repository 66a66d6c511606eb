"""Parsing and aggregation of monetary amounts, which arrive as strings in the source feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p, replace, when

VALID_AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(?:[.,][0-9]{1,2})?\z"


def amount_value(column: str = "amount") -> Column:
    """Parse an amount with a decimal point or comma as ``decimal(18,2)``; null unless the entire string is valid."""
    amount = replace(column, lit(","), lit(".")).try_cast("decimal(18,2)")
    return when(col(column).rlike(VALID_AMOUNT_PATTERN), amount)


def sum_amounts(amount: Column) -> Column:
    """Sum amounts as ``decimal(38,2)``, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount.cast("decimal(28,2)")), lit(0)).cast("decimal(38,2)")


def log_amount(column: str = "amount") -> Column:
    """Return ``ln(1 + |amount|)``, which is roughly normally distributed; null for an invalid amount."""
    return log1p(F.abs(amount_value(column)))
