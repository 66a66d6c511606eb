"""Jobs that build and query the SCD Type 2 terminal history."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fraudmart.analytics import geography
from fraudmart.functions.times import timestamp_literal
from fraudmart.modes import Mode
from fraudmart.operators.frames import collect_distinct_dates
from fraudmart.operators.history import format_versions_for_export
from fraudmart.plans.inputs import Inputs, output_path
from fraudmart.rules.terminals import (
    TERMINAL_ATTRIBUTES,
    terminal_versioning,
    with_terminal,
)
from fraudmart.warehouse.catalog import Warehouse
from fraudmart.warehouse.loads import load_snapshot_at, load_snapshots


def terminal_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the daily snapshots into the SCD Type 2 history table, and return its versions."""
    return _load_terminal_history(
        Inputs(spark, input_dir),
        output_path(spark, output_dir, "warehouse"),
        Mode.CORRECTED,
    )


def terminal_history_parity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the daily snapshots into the parity history, preserving its stale values and repeated tombstones."""
    return _load_terminal_history(
        Inputs(spark, input_dir),
        output_path(spark, output_dir, "parity_warehouse"),
        Mode.PARITY,
    )


def terminal_history_by_day(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge snapshots that have not been loaded yet, publishing the history after each one."""
    snapshots_df = Inputs(spark, input_dir).snapshots
    warehouse = Warehouse.create(spark, output_path(spark, output_dir, "warehouse"))
    for day in sorted(
        set(collect_distinct_dates(snapshots_df)) - set(warehouse.snapshots.days())
    ):
        load_snapshots(warehouse, snapshots_df, [day])
    return format_versions_for_export(warehouse.history.read())


def terminal_changes_parity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    load_time: time = time(3, 15),
) -> DataFrame:
    """Merge each snapshot into the parity history at ``load_time`` on the next day, and return each load's changes."""
    snapshots_df = Inputs(spark, input_dir).snapshots
    warehouse = Warehouse.create(
        spark, output_path(spark, output_dir, "nightly_parity_warehouse"), Mode.PARITY
    )
    for day in collect_distinct_dates(snapshots_df):
        load_snapshot_at(
            warehouse,
            snapshots_df,
            day,
            datetime.combine(day + timedelta(days=1), load_time),
        )
    return format_versions_for_export(
        warehouse.versioning.loads(warehouse.history.read())
    )


def snapshot_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the new, changed and deleted terminals for each snapshot, with their old and new values."""
    attribute_exprs = (
        f"{side}.{name} AS {name.replace('terminal', side)}"
        for side in ("old", "new")
        for name in TERMINAL_ATTRIBUTES
    )
    changes_df = terminal_versioning().changes(Inputs(spark, input_dir).snapshots)
    return changes_df.selectExpr(
        "batch_date", "terminal_id", "change_type", *attribute_exprs
    )


def history_as_of(
    spark: SparkSession, input_dir: str, moment: datetime = datetime(2021, 3, 2)
) -> DataFrame:
    """Return a point-in-time view of the terminals as of ``moment``."""
    versions_df = terminal_versioning().as_of(
        Inputs(spark, input_dir).history, timestamp_literal(moment)
    )
    return format_versions_for_export(versions_df).drop("deleted_flg")


def current_terminals_parity(
    spark: SparkSession,
    input_dir: str,
    moment: datetime = datetime(2021, 3, 3, 23, 59, 59),
) -> DataFrame:
    """Return the parity view of the terminals and its drift from the latest snapshot, as of ``moment``."""
    inputs = Inputs(spark, input_dir)
    view_df = terminal_versioning(Mode.PARITY).as_of(
        inputs.parity_history, timestamp_literal(moment)
    )
    return geography.detect_view_drift(
        view_df, inputs.snapshots.where(col("batch_date") <= lit(moment.date()))
    )


def terminal_city_stays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each terminal's contiguous periods in one city, to track relocations."""
    return geography.compute_terminal_city_periods(Inputs(spark, input_dir).snapshots)


def join_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each transaction with terminal attributes using a point-in-time join."""
    inputs = Inputs(spark, input_dir)
    transactions_df = inputs.transactions.select(
        "transaction_id", "transaction_date", "card_num", "terminal"
    )
    return with_terminal(transactions_df, inputs.history)


def unlisted_terminal_use(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find terminals that processed transactions while unregistered."""
    inputs = Inputs(spark, input_dir)
    return geography.find_unregistered_terminal_usage(
        inputs.transactions, inputs.history
    )


def _load_terminal_history(bank: Inputs, warehouse_path: str, mode: Mode) -> DataFrame:
    warehouse = Warehouse.create(bank.spark, warehouse_path, mode)
    load_snapshots(warehouse, bank.snapshots, collect_distinct_dates(bank.snapshots))
    return format_versions_for_export(warehouse.history.read())
