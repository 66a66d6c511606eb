"""Cardholder lookups and passport blacklist dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fraudmart.operators.joins import lookup_join, salted_lookup_join
from fraudmart.operators.skew import HotKeys
from fraudmart.schemas import BLACKLIST, CARDHOLDERS


def join_account_holders(clients: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join accounts to their clients. Both inputs must have unique keys."""
    client_details = clients.selectExpr(
        "client_id AS client",
        "client_id",
        "passport_num AS passport",
        "passport_valid_to",
        "last_name",
        "first_name",
        "patronymic",
        "phone",
    )
    account_details = accounts.selectExpr(
        "account", "valid_to AS account_valid_to", "client"
    )
    return lookup_join(account_details, client_details, "client").drop("client")


def cardholders(clients: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """Left join cards to their accounts and clients. All inputs must have unique keys."""
    return lookup_join(
        cards, join_account_holders(clients, accounts), "account"
    ).select(*CARDHOLDERS.names)


def join_by_card(
    transactions: DataFrame,
    card_lookup: DataFrame,
    how: str = "inner",
    where: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join transactions to a lookup table with one or a few rows per card, salting hot keys to reduce skew."""
    return salted_lookup_join(
        transactions, card_lookup, "card_num", "transaction_date", how, where, hot=hot
    )


def listings(blacklist: DataFrame) -> DataFrame:
    """Return the earliest blacklist date (``listed_from``) and batch date (``known_from``) per ``passport``."""
    by_passport = blacklist.where("passport_num IS NOT NULL").groupBy(
        col("passport_num").alias("passport")
    )
    return by_passport.agg(
        F.min("date_bl").alias("listed_from"), F.min("batch_date").alias("known_from")
    )


def find_new_blacklist_entries(entries: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the earliest entry per passport and batch, if it adds a passport or an earlier blacklist date.

    Each batch is compared with ``existing`` and all earlier batches. Up to any batch date, the result
    combined with ``existing`` gives the same :func:`listings` as the full set of entries.
    """
    incoming = entries.where("passport_num IS NOT NULL").select(*BLACKLIST.names)
    baseline = existing.select(
        "date_bl", "passport_num", lit(None).cast("date").alias("batch_date")
    )
    batches = (
        incoming.unionByName(baseline)
        .groupBy("passport_num", "batch_date")
        .agg(F.min("date_bl").alias("date_bl"))
    )
    prior_window = (
        Window.partitionBy("passport_num")
        .orderBy("batch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prior = batches.withColumns(
        {
            "_seen": count("*").over(prior_window),
            "_from": F.min("date_bl").over(prior_window),
        }
    )
    is_new_or_earlier = (
        "batch_date IS NOT NULL AND (_seen = 0 OR NOT least(date_bl, _from) <=> _from)"
    )
    return with_prior.where(is_new_or_earlier).select(*BLACKLIST.names)


def with_blacklist_dates(holders: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add ``listed_from`` and ``known_from`` by joining on ``passport``; both are null if it is not blacklisted."""
    return lookup_join(holders, listings(blacklist), "passport")
