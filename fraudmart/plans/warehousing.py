"""Warehouse load jobs and the daily batch job."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fraudmart.modes import Mode
from fraudmart.operators.frames import count_by_source, collect_distinct_dates
from fraudmart.plans.inputs import DEFAULT_DAY, Inputs, output_path
from fraudmart.schemas import TRANSACTIONS
from fraudmart.session import run_concurrently, materialize, scratch_path
from fraudmart.sources.tables import Table
from fraudmart.warehouse import loads, status
from fraudmart.warehouse.catalog import Warehouse
from fraudmart.warehouse.cycle import (
    DailyCycle,
    initialise_warehouse,
    run_from_feeds,
    run_from_files,
)
from fraudmart.warehouse.feeds import StagedFeeds
from fraudmart.warehouse.registers import (
    BlacklistRegister,
    LatestTransactions,
    write_partitioned_by_event_day,
    store_by_event_day,
)
from fraudmart.warehouse.restatement import HIT_SCHEMA, RestatedReport


def init_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    reset: bool = False,
) -> DataFrame:
    """Create the warehouse, load the dimensions with constraints enforced, and return each key's status."""
    warehouse_path = output_path(spark, output_dir, "warehouse")
    return status.dimension_keys(
        initialise_warehouse(Inputs(spark, input_dir), warehouse_path, reset=reset)
    )


def load_dimensions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse's dimensions, and return the cardholder lookup table used by the daily job."""
    return initialise_warehouse(
        Inputs(spark, input_dir), output_path(spark, output_dir, "warehouse")
    ).cardholders.read()


def load_blacklist(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the staged blacklist entries by batch, keeping duplicates."""
    blacklist_df = Inputs(spark, input_dir).blacklist
    warehouse = Warehouse.create(spark, output_path(spark, output_dir, "warehouse"))
    loads.load_blacklist(warehouse, blacklist_df, collect_distinct_dates(blacklist_df))
    return warehouse.blacklist.read().select(*blacklist_df.columns)


def load_transactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the staged transactions and load them by batch, adding a numeric amount column."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse.create(spark, output_path(spark, output_dir, "warehouse"))
    loads.load_transactions(
        warehouse,
        inputs.transactions,
        collect_distinct_dates(inputs.transactions),
        inputs.cards,
    )
    return warehouse.transactions.read().select(*TRANSACTIONS.names, "amount_value")


def daily_cycle(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the corrected daily job over the staged feeds, and return its report."""
    return run_from_feeds(
        spark, input_dir, output_path(spark, output_dir, "warehouse")
    ).report.read()


def daily_cycle_parity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_DAY,
) -> DataFrame:
    """Run the parity daily job over the staged feeds; each day's report includes all historical hits."""
    warehouse_path = output_path(spark, output_dir, "parity_warehouse")
    return run_from_feeds(
        spark, input_dir, warehouse_path, Mode.PARITY, cutoff
    ).report.read()


def daily_cycle_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_DAY,
) -> DataFrame:
    """Run the parity daily job over the offices' text files and workbooks, and return its report."""
    warehouse_path = output_path(spark, output_dir, "parity_office_warehouse")
    return run_from_files(
        spark, input_dir, warehouse_path, Mode.PARITY, cutoff, late=False
    ).report.read()


def daily_cycle_from_files_corrected(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the corrected daily job over the offices' files, including late arrivals, and return its report."""
    return run_from_files(
        spark, input_dir, output_path(spark, output_dir, "office_warehouse")
    ).report.read()


def daily_cycle_late_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Run the corrected daily job before and after the late files arrive, and count each hit in both reports."""
    warehouse_path = output_path(spark, output_dir, "office_warehouse")
    before_df = run_from_files(
        spark, input_dir, warehouse_path, late=False, run_ts=run_ts
    ).report.read()
    after_df = run_from_files(
        spark, input_dir, warehouse_path, late=True, run_ts=run_ts
    ).report.read()
    return count_by_source(
        {"rows_before": before_df, "rows_after": after_df},
        ["report_dt", *HIT_SCHEMA.names],
    )


def daily_cycle_restart(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test recovery: stop partway through the second day, resume, rerun the last day, and return row counts."""
    inputs = Inputs(spark, input_dir)
    warehouse_path = output_path(spark, output_dir, "drill_warehouse")
    feeds = StagedFeeds.of(inputs)
    days = feeds.days()

    interrupted_cycle = DailyCycle(initialise_warehouse(inputs, warehouse_path), feeds)
    interrupted_cycle.load(days[:2])
    interrupted_cycle.report(days[:2][:-1])

    resumed_cycle = DailyCycle(Warehouse(spark, warehouse_path), feeds)
    resumed_cycle.backfill()
    resumed_cycle.run_days(days[-1:])
    return status.day_counts(resumed_cycle.warehouse)


def report_restatement(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the stored report after each batch, and return the change log of added and retracted hits."""
    inputs = Inputs(spark, input_dir)
    report_path = output_path(spark, output_dir, "restated_report")
    days, transactions, holders_df, history_df = run_concurrently(
        spark,
        StagedFeeds.of(inputs).days,
        lambda: write_partitioned_by_event_day(
            inputs.transactions, f"{report_path}/transactions"
        ),
        lambda: materialize(inputs.holders, "holders"),
        lambda: materialize(inputs.history, "history"),
    )
    restated_report = RestatedReport(spark, report_path)
    for day in days:
        restated_report.advance_to(
            day, transactions, holders_df, inputs.blacklist, history_df
        )
    return restated_report.changes.read()


def upsert_transactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the batches sequentially into a table holding the latest state of each transaction ID."""
    staging_table = Table(
        spark, scratch_path(spark, "batches"), TRANSACTIONS, ["batch_date"]
    )
    staging_table.replace(Inputs(spark, input_dir).transactions)
    latest_transactions = LatestTransactions(
        spark, output_path(spark, output_dir, "latest_transactions")
    )
    for day in staging_table.days():
        latest_transactions.merge(staging_table.read([day]), day)
    return latest_transactions.table.read()


def upsert_blacklist(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the blacklist batches sequentially into a table with one row per passport."""
    blacklist_df = Inputs(spark, input_dir).blacklist
    register = BlacklistRegister(
        spark, output_path(spark, output_dir, "blacklist_register")
    )
    for day in collect_distinct_dates(blacklist_df):
        register.merge(blacklist_df, day)
    return register.read()


def compact_by_event_day(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the transactions partitioned by event day, and return counts for each partition."""
    path = output_path(spark, output_dir, "transactions_by_event_day")
    return status.event_day_counts(
        store_by_event_day(Inputs(spark, input_dir).transactions, path).read()
    )
