"""Helpers for combining and labelling boolean column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with SQL ``AND``."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with SQL ``OR``."""
    return reduce(operator.or_, conditions)


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items()),
        lit(default),
    )


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )
