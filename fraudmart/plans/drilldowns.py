"""Intermediate rule results, for investigating why a transaction was or was not reported."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    to_date,
)

from fraudmart.functions.logic import any_of
from fraudmart.functions.names import full_name, full_name_given_first
from fraudmart.functions.operations import is_rejected
from fraudmart.functions.times import (
    timestamp_literal,
    interval_literal,
    seconds_between,
)
from fraudmart.operators.frames import collect_distinct_dates, union_all
from fraudmart.operators.joins import flag_members, lookup_join, salted_lookup_join
from fraudmart.plans.inputs import DEFAULT_DAY, Inputs, output_path
from fraudmart.rules import corrected
from fraudmart.rules.holders import (
    join_account_holders,
    join_by_card,
    with_blacklist_dates,
)
from fraudmart.rules.policy import DEFAULT_THRESHOLDS
from fraudmart.rules.terminals import TERMINAL_JOIN_KEYS, join_historical_cities
from fraudmart.rules.timeline import (
    CITY_LAGS,
    burst_lags,
    filter_card_events,
    is_within,
    build_timeline,
    with_event_day,
)
from fraudmart.sources.tables import save_table
from fraudmart.warehouse.catalog import CURRENT_TERMINALS_VIEW, Warehouse
from fraudmart.warehouse.loads import load_snapshots

_EVENT_COLUMNS = ("transaction_id", "card_num", "transaction_date")


def delivered_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the transaction feed used by the rules, read with its declared schema."""
    return Inputs(spark, input_dir).transactions


def incomplete_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return transactions that some rules cannot evaluate because the card, timestamp or terminal is null."""
    has_missing_field = any_of(
        map(isnull, ("card_num", "transaction_date", "terminal"))
    )
    return Inputs(spark, input_dir).transactions.where(has_missing_field)


def rejected_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return rejected transactions. Other spellings of the result value are not matched."""
    return Inputs(spark, input_dir).transactions.where(is_rejected())


def misdated_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return transactions whose batch date differs from their event date, which affects when they are reported."""
    return with_event_day(Inputs(spark, input_dir).transactions).where(
        "event_dt != batch_date"
    )


def event_days_by_batch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows by batch and event date, showing how far back each batch can change the report."""
    grouped = with_event_day(Inputs(spark, input_dir).transactions).groupBy(
        "batch_date", "event_dt"
    )
    return grouped.agg(count("*").alias("n_rows"))


def terminal_silence(
    spark: SparkSession,
    input_dir: str,
    run_ts: datetime = datetime(2021, 3, 3, 23, 59, 59),
) -> DataFrame:
    """Return each terminal's last transaction time and idle seconds as of ``run_ts``, the job's fixed run time."""
    as_of = timestamp_literal(run_ts)
    events_df = Inputs(spark, input_dir).transactions.where(
        isnotnull("terminal") & (col("transaction_date") <= as_of)
    )
    latest_df = (
        events_df.groupBy("terminal")
        .agg(F.max("transaction_date").alias("last_ts"))
        .withColumn("run_ts", as_of)
    )
    return latest_df.withColumn("silent_seconds", seconds_between("last_ts", "run_ts"))


def client_contacts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the report's passport, name and phone columns for each uniquely identified client."""
    clients_df = Inputs(spark, input_dir).unique_clients
    return clients_df.select(
        "client_id",
        col("passport_num").alias("passport"),
        full_name().alias("fio"),
        "phone",
    )


def client_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each client's name in both formats used by the parity report, for matching its rows to clients."""
    name_cols = full_name().alias("fio"), full_name_given_first().alias(
        "fio_given_first"
    )
    return Inputs(spark, input_dir).unique_clients.select("client_id", *name_cols)


def expired_passports(
    spark: SparkSession, input_dir: str, cutoff: date = DEFAULT_DAY
) -> DataFrame:
    """Return passports whose last valid date is before ``cutoff``. A null date means no expiry."""
    passports_df = Inputs(spark, input_dir).unique_clients.select(
        "client_id", "passport_num", "passport_valid_to"
    )
    return passports_df.where(col("passport_valid_to") < lit(cutoff))


def account_validity(
    spark: SparkSession, input_dir: str, cutoff: str = "2021-03-03 23:59:59"
) -> DataFrame:
    """Flag accounts that are expired as of the date in the ``cutoff`` string. A null ``valid_to`` means no expiry."""
    is_expired = (col("valid_to") < to_date(lit(cutoff))).eqNullSafe(True)
    return Inputs(spark, input_dir).unique_accounts.select(
        "account", "valid_to", is_expired.alias("expired")
    )


def blacklisted_clients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per client with a blacklisted passport, regardless of duplicate blacklist entries."""
    inputs = Inputs(spark, input_dir)
    blacklist_df = inputs.blacklist.select("passport_num").distinct()
    return lookup_join(
        inputs.unique_clients, blacklist_df, "passport_num", "left_semi"
    ).select("client_id", "passport_num")


def parity_suspects(
    spark: SparkSession, input_dir: str, cutoff: date = DEFAULT_DAY
) -> DataFrame:
    """Return clients with an expired or blacklisted passport; ``overlooks`` flags those the parity rule misses."""
    inputs = Inputs(spark, input_dir)
    clients_df = flag_members(
        inputs.unique_clients, inputs.blacklist, "passport_num", "listed"
    )
    suspects_df = clients_df.where(
        (col("passport_valid_to") < lit(cutoff)) | col("listed")
    )
    return suspects_df.select(
        "client_id", "passport_num", isnull("passport_valid_to").alias("overlooks")
    )


def cards_to_block(
    spark: SparkSession, input_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return cards for which any transaction on ``day`` would trigger the corrected passport or account rule."""
    inputs = Inputs(spark, input_dir)
    as_of = lit(day)
    is_expired = (col("passport_valid_to") < as_of) | (col("account_valid_to") < as_of)
    blocked_df = with_blacklist_dates(inputs.holders, inputs.blacklist).where(
        is_expired | (col("listed_from") <= as_of)
    )
    return blocked_df.select("card_num", "account", "client_id")


def publish_stop_list(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    day: date = DEFAULT_DAY,
) -> DataFrame:
    """Overwrite the stop list with the result of :func:`cards_to_block`."""
    return save_table(
        cards_to_block(spark, input_dir, day),
        output_path(spark, output_dir, "stop_list"),
    )


def accounts_with_clients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left-join accounts to clients, keeping unmatched accounts without holder details."""
    inputs = Inputs(spark, input_dir)
    holders_df = join_account_holders(inputs.unique_clients, inputs.unique_accounts)
    return holders_df.select(
        "account",
        "account_valid_to",
        "client_id",
        "passport",
        full_name().alias("fio"),
        "phone",
    )


def transactions_with_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return transactions on uniquely identified cards, enriched with the card's account."""
    inputs = Inputs(spark, input_dir)
    return join_by_card(inputs.transactions, inputs.unique_cards).select(
        *_EVENT_COLUMNS, "account"
    )


def transactions_with_holders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left-join transactions to the cardholder details used in the report."""
    inputs = Inputs(spark, input_dir)
    enriched_df = join_by_card(inputs.transactions, inputs.holders, "left")
    return enriched_df.select(
        *_EVENT_COLUMNS, "passport", full_name().alias("fio"), "phone"
    )


def document_hits(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_DAY
) -> DataFrame:
    """Run only the passport and account rules, which need neither terminal data nor a sort."""
    inputs = Inputs(spark, input_dir)
    transactions_df = inputs.transactions
    holders_df = inputs.holders
    passport_hits_df = corrected.find_invalid_passport_hits(
        transactions_df, holders_df, inputs.blacklist
    )
    account_hits_df = corrected.find_invalid_account_hits(transactions_df, holders_df)
    return union_all(
        corrected.as_report(hits_df, run_date)
        for hits_df in (passport_hits_df, account_hits_df)
    )


def transactions_at_unknown_terminals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return transactions whose terminal is not in any snapshot, so neither rule set can resolve their city."""
    inputs = Inputs(spark, input_dir)
    terminals_df = inputs.snapshots.select("terminal_id").distinct()
    unmatched_df = salted_lookup_join(
        inputs.transactions,
        terminals_df,
        TERMINAL_JOIN_KEYS,
        salt="transaction_date",
        how="left_anti",
    )
    return unmatched_df.select(*_EVENT_COLUMNS, "terminal")


def terminals_by_city(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    moment: datetime | None = None,
) -> DataFrame:
    """Update the terminal history and query its view for counts by city and type, current or as of ``moment``."""
    snapshots_df = Inputs(spark, input_dir).snapshots
    warehouse = Warehouse.create(spark, output_path(spark, output_dir, "warehouse"))
    load_snapshots(warehouse, snapshots_df, collect_distinct_dates(snapshots_df))
    warehouse.define_current_view(moment)
    return spark.sql(
        f"SELECT terminal_city, terminal_type, count(*) AS n_terminals FROM {CURRENT_TERMINALS_VIEW} GROUP BY ALL"
    )


def card_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct (card, timestamp, city) rows evaluated by the parity location rule."""
    return _get_parity_locations(spark, input_dir).distinct()


def cities_per_card(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the distinct cities per card in :func:`card_visits`."""
    return (
        _get_parity_locations(spark, input_dir)
        .groupBy("card_num")
        .agg(count_distinct("city").alias("n_cities"))
    )


def location_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return cards used in more than one city, the only ones the parity location rule can flag."""
    return cities_per_card(spark, input_dir).where("n_cities > 1")


def previous_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the corrected location rule's inputs: each transaction's city and the previous city and timestamp."""
    inputs = Inputs(spark, input_dir)
    return build_timeline(
        filter_card_events(inputs.transactions), inputs.history, CITY_LAGS
    ).select(*_EVENT_COLUMNS, "city", *CITY_LAGS)


def recent_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rejection rule's inputs: the three results before each transaction and their earliest timestamp."""
    lags = burst_lags(DEFAULT_THRESHOLDS.burst_length)
    return build_timeline(
        filter_card_events(Inputs(spark, input_dir).transactions), previous=lags
    ).select(*_EVENT_COLUMNS, *lags)


def gaps_between_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each transaction with the card's previous transaction timestamp and the gap in whole seconds."""
    events_df = filter_card_events(Inputs(spark, input_dir).transactions)
    gap = seconds_between("previous_ts", "transaction_date").alias("gap_seconds")
    return build_timeline(
        events_df, previous={"previous_ts": ("transaction_date", 1)}
    ).select(*_EVENT_COLUMNS, "previous_ts", gap)


def quick_successions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return transactions within the location rule's time threshold of the card's previous transaction."""
    return gaps_between_transactions(spark, input_dir).where(
        is_within(DEFAULT_THRESHOLDS.city_gap, of="previous_ts")
    )


def rejection_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the time window around each rejection that bounds any burst containing it."""
    event_ts = col("transaction_date")
    span = interval_literal(DEFAULT_THRESHOLDS.burst_span)
    rejections_df = filter_card_events(rejected_transactions(spark, input_dir))
    return rejections_df.select(
        *_EVENT_COLUMNS,
        (event_ts - span).alias("opens_after"),
        (event_ts + span).alias("closes_before"),
    )


def _get_parity_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = Inputs(spark, input_dir)
    locations_df = join_historical_cities(
        filter_card_events(inputs.transactions), inputs.parity_history
    )
    return locations_df.select("card_num", "transaction_date", "city")
