"""Intermediate steps of the terminal SCD Type 2 merge, for auditing how each version was created."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, when

from fraudmart.functions.logic import matching_labels
from fraudmart.functions.times import timestamp_literal
from fraudmart.modes import Mode
from fraudmart.operators.frames import union_with_labels
from fraudmart.operators.history import OPEN_END, format_versions_for_export
from fraudmart.plans.inputs import Inputs
from fraudmart.rules.terminals import TERMINAL_ATTRIBUTES, terminal_versioning


def new_terminals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return terminals that appear in a snapshot but had no current version, for each ``mode``."""
    return _get_changes_by_type(spark, input_dir, "new").select(
        "mode", "batch_date", "terminal_id", "new.*"
    )


def deleted_terminals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return current terminals missing from a snapshot, with their open version's values, for each ``mode``."""
    return _get_changes_by_type(spark, input_dir, "deleted").select(
        "mode", "batch_date", "terminal_id", "old.*"
    )


def changed_terminals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return changed terminals for each ``mode``, with their old values and the ``differing`` column names."""
    changed_columns = matching_labels(
        {name: expr(f"NOT old.{name} <=> new.{name}") for name in TERMINAL_ATTRIBUTES}
    )
    changed_df = _get_changes_by_type(spark, input_dir, "changed").withColumn(
        "differing", array_join(changed_columns, ",")
    )
    return changed_df.select("mode", "batch_date", "terminal_id", "old.*", "differing")


def live_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the versions created for new and changed terminals, for each ``mode``."""
    return format_versions_for_export(
        _build_histories_by_mode(spark, input_dir).where("deleted_flg = 0")
    )


def tombstones(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the tombstones created for terminals missing from a snapshot, for each ``mode``."""
    return format_versions_for_export(
        _build_histories_by_mode(spark, input_dir).where("deleted_flg = 1")
    )


def closed_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the versions closed by a later snapshot, for each ``mode``."""
    return format_versions_for_export(
        _build_histories_by_mode(spark, input_dir).where(
            col("end_dttm") < timestamp_literal(OPEN_END)
        )
    )


def open_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each terminal's latest corrected version, with its stored ``version_id``."""
    versions_df = Inputs(spark, input_dir).history.where(
        col("end_dttm") == timestamp_literal(OPEN_END)
    )
    export_df = format_versions_for_export(
        versions_df.withColumn("id", terminal_versioning().version_id())
    )
    return export_df.withColumnRenamed("id", "version_id")


def inclusive_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the corrected history with closed versions ending one second earlier, for ``BETWEEN`` queries."""
    end = col("end_dttm")
    inclusive_end = when(
        end < timestamp_literal(OPEN_END), end - expr("INTERVAL 1 SECOND")
    ).otherwise(end)
    return format_versions_for_export(
        Inputs(spark, input_dir).history.withColumn("end_dttm", inclusive_end)
    )


def parity_versions_at(
    spark: SparkSession, input_dir: str, moment: datetime = datetime(2021, 3, 2)
) -> DataFrame:
    """Return the parity versions valid at ``moment`` (both bounds inclusive), including tombstones."""
    history_df = Inputs(spark, input_dir).parity_history
    return format_versions_for_export(
        terminal_versioning(Mode.PARITY).as_of(history_df, timestamp_literal(moment))
    )


def _get_changes_by_type(
    spark: SparkSession, input_dir: str, change_type: str
) -> DataFrame:
    snapshots_df = Inputs(spark, input_dir).snapshots
    changes_df = union_with_labels(
        {mode.value: terminal_versioning(mode).changes(snapshots_df) for mode in Mode},
        "mode",
    )
    return changes_df.where(col("change_type") == change_type)


def _build_histories_by_mode(spark: SparkSession, input_dir: str) -> DataFrame:
    snapshots_df = Inputs(spark, input_dir).snapshots
    return union_with_labels(
        {mode.value: terminal_versioning(mode).build(snapshots_df) for mode in Mode},
        "mode",
    )
