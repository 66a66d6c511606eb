"""Operational reports on clients, accounts and cards."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from fraudmart.analytics import customers, networks
from fraudmart.functions.names import full_name
from fraudmart.operators import bloom
from fraudmart.plans.inputs import DEFAULT_DAY, Inputs, output_path
from fraudmart.warehouse.holder_history import store_holder_history


def enrich_cardholder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Denormalize cards, accounts and clients into a lookup table keyed by card."""
    columns = [
        "card_num",
        "account",
        "account_valid_to",
        "client_id",
        "passport",
        "passport_valid_to",
    ]
    return Inputs(spark, input_dir).holders.select(
        *columns, full_name().alias("fio"), "phone"
    )


def cardholder_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Version the dimensions by change date and return each card's account and client history."""
    inputs = Inputs(spark, input_dir)
    root = output_path(spark, output_dir, "dimension_history")
    return store_holder_history(inputs.clients, inputs.accounts, inputs.cards, root)


def suspect_clients(
    spark: SparkSession, input_dir: str, cutoff: date = DEFAULT_DAY
) -> DataFrame:
    """Return clients to block because their passport is expired or blacklisted."""
    inputs = Inputs(spark, input_dir)
    return customers.find_clients_to_block(
        inputs.unique_clients, inputs.blacklist, cutoff
    )


def expired_accounts(
    spark: SparkSession, input_dir: str, cutoff: date = DEFAULT_DAY
) -> DataFrame:
    """Return expired accounts with their holder and the number of cards to block."""
    inputs = Inputs(spark, input_dir)
    return customers.find_accounts_to_block(
        inputs.unique_clients, inputs.unique_accounts, inputs.unique_cards, cutoff
    )


def expiring_documents(
    spark: SparkSession,
    input_dir: str,
    cutoff: date = DEFAULT_DAY,
    notice_days: int = 30,
) -> DataFrame:
    """Return passports and accounts about to expire, so holders can be notified before the rules flag them."""
    inputs = Inputs(spark, input_dir)
    dimensions = inputs.unique_clients, inputs.unique_accounts, inputs.unique_cards
    return customers.find_upcoming_expirations(
        inputs.transactions, *dimensions, cutoff, timedelta(days=notice_days)
    )


def blacklist_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the amount transacted under blacklisted passports, in total and before the bank was notified."""
    inputs = Inputs(spark, input_dir)
    return customers.compute_blacklist_exposure(
        inputs.transactions, inputs.holders, inputs.blacklist
    )


def dormant_cards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return issued cards that were never used, flagging those whose account has activity on another card."""
    inputs = Inputs(spark, input_dir)
    return customers.find_unused_cards(inputs.transactions, inputs.unique_cards)


def duplicate_clients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find people registered under two client IDs with slightly different names."""
    return customers.find_fuzzy_duplicate_clients(
        Inputs(spark, input_dir).unique_clients
    )


def identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster clients by shared passport or phone number, flagging clusters with a blacklist match."""
    inputs = Inputs(spark, input_dir)
    return networks.cluster_linked_clients(inputs.clients, inputs.blacklist)


def approx_blacklist_screen(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the blacklist and return clients whose passport is a possible match."""
    inputs = Inputs(spark, input_dir)
    path = output_path(spark, output_dir, "blacklist_filter")
    bloom.write_bloom_filter(inputs.blacklist, "passport_num", path)
    passports_df = inputs.clients.select("client_id", "passport_num").dropna()
    return bloom.filter_by_stored_bloom(passports_df, "passport_num", path).distinct()
