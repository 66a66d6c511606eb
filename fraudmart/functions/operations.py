"""Predicates on card operations. Result and type comparisons are case- and whitespace-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, hour

# Recognised values of oper_result and oper_type.
REJECT = "REJECT"
SUCCESS = "SUCCESS"
WITHDRAW = "WITHDRAW"

NIGHT_ENDS_AT_HOUR = 6


def is_rejected(column: str = "oper_result") -> Column:
    """Return whether the bank declined the operation; never null."""
    return col(column).eqNullSafe(REJECT)


def is_successful(column: str = "oper_result") -> Column:
    """Return whether the operation succeeded; never null."""
    return col(column).eqNullSafe(SUCCESS)


def is_cash(column: str = "oper_type") -> Column:
    """Return whether the operation is a cash withdrawal; never null."""
    return col(column).eqNullSafe(WITHDRAW)


def is_at_night(column: str = "transaction_date") -> Column:
    """Return whether the timestamp falls between midnight and 06:00 (exclusive)."""
    return hour(column) < NIGHT_ENDS_AT_HOUR
