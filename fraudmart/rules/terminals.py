"""The SCD Type 2 terminal dimension and transaction location lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from fraudmart.functions.logic import first_matching_label
from fraudmart.modes import Mode
from fraudmart.operators.history import Versioning, join_point_in_time
from fraudmart.operators.joins import salted_lookup_join
from fraudmart.operators.skew import HotKeys

TERMINAL_ATTRIBUTES = ("terminal_type", "terminal_city", "terminal_address")
TERMINAL_JOIN_KEYS = {"terminal": "terminal_id"}


def terminal_versioning(
    mode: Mode = Mode.CORRECTED, feed: Sequence[str] = ()
) -> Versioning:
    """Return the versioning spec that tracks changes to a terminal's type, city and address."""
    return Versioning(
        keys=("terminal_id",), tracked=TERMINAL_ATTRIBUTES, feed=feed, mode=mode
    )


def with_terminal(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``terminal_state`` as of the transaction time, plus the terminal attributes when it is ``'live'``."""
    versions = history.select(
        "terminal_id", *TERMINAL_ATTRIBUTES, "start_dttm", "end_dttm", "deleted_flg"
    )
    is_live = expr("deleted_flg = 0")
    return join_point_in_time(
        transactions, versions, TERMINAL_JOIN_KEYS, "transaction_date"
    ).select(
        *transactions.columns,
        first_matching_label({"live": is_live, "deleted": ~is_live}, "unknown").alias(
            "terminal_state"
        ),
        *(when(is_live, col(name)).alias(name) for name in TERMINAL_ATTRIBUTES),
    )


def with_city(
    transactions: DataFrame, history: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the terminal's ``city`` as of the transaction time; null if the terminal had no live version then."""
    live_versions = history.where("deleted_flg = 0").selectExpr(
        "terminal_id", "terminal_city AS city", "start_dttm", "end_dttm"
    )
    return join_point_in_time(
        transactions, live_versions, TERMINAL_JOIN_KEYS, "transaction_date", hot_keys
    ).drop("start_dttm", "end_dttm")


def join_historical_cities(
    transactions: DataFrame, history: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join each transaction to every distinct ``city`` in its terminal's history, ignoring validity intervals."""
    cities = history.selectExpr("terminal_id", "terminal_city AS city").distinct()
    return salted_lookup_join(
        transactions, cities, TERMINAL_JOIN_KEYS, salt="transaction_date", hot=hot_keys
    )
