"""Point-in-time account and client history for each card, derived from the dimensions' change dates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from fraudmart.functions.names import full_name
from fraudmart.operators.periods import (
    build_validity_periods,
    join_periods,
    merge_unchanged_periods,
)
from fraudmart.session import run_concurrently
from fraudmart.sources.tables import save_table

_PERIOD_COLUMNS = ("period_start", "period_end")


def store_holder_history(
    clients: DataFrame, accounts: DataFrame, cards: DataFrame, root: str
) -> DataFrame:
    """Write the three dimensions as SCD Type 2 tables, plus each card's history with unchanged periods merged.

    A dimension row is valid from ``update_dt``, falling back to ``create_dt``. Returns the saved cardholder history.
    """

    def save_versions(name: str, df: DataFrame) -> DataFrame:
        versions = build_validity_periods(
            df, df.columns[0], coalesce("update_dt", "create_dt")
        )
        return save_table(versions, f"{root}/{name}").drop("create_dt", "update_dt")

    dimensions = {"clients": clients, "accounts": accounts, "cards": cards}
    jobs = (partial(save_versions, *dimension) for dimension in dimensions.items())
    clients, accounts, cards = run_concurrently(cards.sparkSession, *jobs)
    accounts_with_clients = join_periods(
        accounts,
        clients.selectExpr("*", "client_id AS client"),
        "client",
        salt="account",
    )
    cardholder_periods = join_periods(
        cards, accounts_with_clients, "account", salt="card_num"
    ).select(
        "card_num",
        *_PERIOD_COLUMNS,
        "account",
        col("valid_to").alias("account_valid_to"),
        "client_id",
        col("passport_num").alias("passport"),
        "passport_valid_to",
        full_name().alias("fio"),
        "phone",
    )
    return save_table(
        merge_unchanged_periods(cardholder_periods, "card_num"), f"{root}/cardholders"
    )
