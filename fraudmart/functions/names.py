"""Column expressions for formatting personal names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws


def full_name() -> Column:
    """Concatenate last name, first name and patronymic, skipping nulls; empty if all three are null."""
    return concat_ws(" ", "last_name", "first_name", "patronymic")


def full_name_given_first() -> Column:
    """Like :func:`full_name`, but with the first name before the last name."""
    return concat_ws(" ", "first_name", "last_name", "patronymic")
