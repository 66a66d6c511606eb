"""Registry of all built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fraudmart.plans import (
    activity,
    customers,
    drilldowns,
    files,
    history_audit,
    investigations,
    learning,
    quality,
    rules,
    streams,
    terminals,
    warehousing,
)

_JOB_MODULES = (
    warehousing,
    files,
    terminals,
    rules,
    quality,
    customers,
    activity,
    investigations,
    learning,
    streams,
    history_audit,
    drilldowns,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
