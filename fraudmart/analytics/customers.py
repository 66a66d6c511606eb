"""Operational reports on clients, accounts and cards. Input dimensions must have unique keys."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    lit,
    lower,
    to_date,
    when,
    zeroifnull,
)

from fraudmart.functions.money import amount_value, sum_amounts
from fraudmart.functions.names import full_name
from fraudmart.functions.operations import is_successful
from fraudmart.operators.frames import union_with_labels
from fraudmart.operators.joins import flag_members, lookup_join
from fraudmart.operators.similarity import find_similar_pairs
from fraudmart.rules.holders import (
    join_account_holders,
    join_by_card,
    with_blacklist_dates,
)


def find_clients_to_block(
    clients: DataFrame, blacklist: DataFrame, cutoff: date
) -> DataFrame:
    """Return clients whose passport expired before ``cutoff`` or is blacklisted."""
    flagged_clients = flag_members(
        clients, blacklist, "passport_num", "blacklisted"
    ).select(
        "client_id",
        col("passport_num").alias("passport"),
        full_name().alias("fio"),
        "phone",
        (col("passport_valid_to") < lit(cutoff)).eqNullSafe(True).alias("expired"),
        "blacklisted",
    )
    return flagged_clients.where("expired OR blacklisted")


def find_accounts_to_block(
    clients: DataFrame, accounts: DataFrame, cards: DataFrame, cutoff: date
) -> DataFrame:
    """Return accounts that expired before ``cutoff``, with their holder and card count."""
    expired_accounts = join_account_holders(
        clients, accounts.where(col("valid_to") < lit(cutoff))
    )
    return lookup_join(
        expired_accounts, cards.groupBy("account").count(), "account"
    ).select(
        "account",
        col("account_valid_to").alias("valid_to"),
        "passport",
        full_name().alias("fio"),
        "phone",
        zeroifnull("count").alias("n_cards"),
    )


def find_upcoming_expirations(
    transactions: DataFrame,
    clients: DataFrame,
    accounts: DataFrame,
    cards: DataFrame,
    cutoff: date,
    notice_period: timedelta,
) -> DataFrame:
    """Return passports and accounts expiring within ``notice_period`` from ``cutoff``, with transaction counts."""
    is_expiring = col("valid_to").between(lit(cutoff), lit(cutoff + notice_period))
    passports = clients.selectExpr(
        "client_id AS owner_key", "passport_valid_to AS valid_to", "phone"
    )
    account_holders = join_account_holders(clients, accounts).selectExpr(
        "account AS owner_key", "account_valid_to AS valid_to", "phone"
    )
    expiring_documents = union_with_labels(
        {"passport": passports, "account": account_holders}, "document"
    ).where(is_expiring)

    counts_by_card = (
        transactions.groupBy("card_num")
        .count()
        .join(cards.select("card_num", "account"), "card_num")
    )
    owner_keys = expr(
        "explode(map('passport', client, 'account', account)) AS (document, owner_key)"
    )
    counts_by_owner = (
        lookup_join(
            counts_by_card, accounts.select("account", "client"), "account", "inner"
        )
        .select("count", owner_keys)
        .groupBy("document", "owner_key")
        .agg(F.sum("count").alias("n_transactions"))
    )
    return expiring_documents.join(
        counts_by_owner, ["document", "owner_key"], "left"
    ).select(
        "document",
        "owner_key",
        "valid_to",
        datediff("valid_to", lit(cutoff)).alias("days_left"),
        "phone",
        zeroifnull("n_transactions").alias("n_transactions"),
    )


def compute_blacklist_exposure(
    transactions: DataFrame, holders: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Sum each passport's successful transactions while blacklisted, both overall and before ``known_from``."""
    blacklist_dates = with_blacklist_dates(holders, blacklist).select(
        "card_num", "passport", "listed_from", "known_from"
    )
    day = to_date("transaction_date")
    amount = col("value")
    blacklisted_transactions = join_by_card(
        transactions.where(is_successful()),
        blacklist_dates,
        where=day >= col("listed_from"),
    )
    return (
        blacklisted_transactions.withColumn("value", amount_value())
        .groupBy("passport", "listed_from", "known_from")
        .agg(
            count("*").alias("n_rows"),
            sum_amounts(amount).alias("total_amount"),
            sum_amounts(when(day < col("known_from"), amount)).alias(
                "amount_before_known"
            ),
        )
    )


def find_unused_cards(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return cards with no transactions; ``account_active`` is true if another card on the account has been used."""
    flagged_cards = flag_members(
        cards.select("card_num", "account", "create_dt"),
        transactions,
        "card_num",
        "used",
    )
    return flag_members(
        flagged_cards.where("NOT used"),
        flagged_cards.where("used"),
        "account",
        "account_active",
    ).drop("used")


def find_fuzzy_duplicate_clients(clients: DataFrame) -> DataFrame:
    """Return client pairs with the same birth date and full names within a case-insensitive edit distance of 2."""
    candidates = clients.select(
        "client_id", "passport_num", "date_of_birth", lower(full_name()).alias("name")
    )
    candidates = candidates.where("date_of_birth IS NOT NULL AND name != ''")
    name_counts = candidates.groupBy("date_of_birth", "name").count()
    exact_matches = name_counts.where("count > 1").selectExpr(
        "date_of_birth", "name AS text_a", "name AS text_b", "0 AS distance"
    )
    pairs = find_similar_pairs(name_counts, "name", ["date_of_birth"]).unionByName(
        exact_matches
    )
    for side in "ab":
        side_clients = candidates.withColumnsRenamed(
            {"client_id": f"id_{side}", "passport_num": f"passport_{side}"}
        )
        pairs = lookup_join(
            pairs,
            side_clients,
            {"date_of_birth": "date_of_birth", f"text_{side}": "name"},
            "inner",
        )
    return pairs.where("distance > 0 OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS client_a",
        "greatest(id_a, id_b) AS client_b",
        "distance",
        "(passport_a = passport_b) IS TRUE AS same_passport",
    )
