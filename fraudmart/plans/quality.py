"""Data quality checks and control totals for raw input data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fraudmart.analytics import feed_quality
from fraudmart.operators.constraints import (
    find_key_violations,
    find_orphan_keys,
    find_overlong_values,
)
from fraudmart.operators.frames import union_with_labels
from fraudmart.plans.inputs import DEFAULT_DAY, Inputs, output_path
from fraudmart.schemas import build_schema
from fraudmart.sources.tables import Table


def check_primary_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the dimensions and in each terminal snapshot."""
    inputs = Inputs(spark, input_dir)

    def find_violations(df: DataFrame, key: str, per_batch: bool = False) -> DataFrame:
        violations_df = find_key_violations(
            df, [key, "batch_date"] if per_batch else [key]
        )
        batch_date = col("batch_date") if per_batch else lit(None).cast("date")
        return violations_df.select(
            batch_date.alias("batch_date"),
            col(key).alias("key_value"),
            "n_rows",
            "n_variants",
        )

    violations_by_table = {
        "bank_clients": find_violations(inputs.clients, "client_id"),
        "bank_accounts": find_violations(inputs.accounts, "account"),
        "bank_cards": find_violations(inputs.cards, "card_num"),
        "terminal_snapshots": find_violations(
            inputs.snapshots, "terminal_id", per_batch=True
        ),
    }
    return union_with_labels(violations_by_table, "table_name")


def check_foreign_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find foreign keys that reference missing clients, accounts or cards."""
    inputs = Inputs(spark, input_dir)
    orphans_by_table = {
        "bank_accounts": find_orphan_keys(
            inputs.accounts, "client", inputs.clients, "client_id"
        ),
        "bank_cards": find_orphan_keys(
            inputs.cards, "account", inputs.accounts, "account"
        ),
        "card_transactions": find_orphan_keys(
            inputs.transactions, "card_num", inputs.cards, "card_num"
        ),
    }
    return union_with_labels(orphans_by_table, "child_table")


def check_length(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find string values that exceed the warehouse's 128-character column limit."""
    inputs = Inputs(spark, input_dir)
    tables = {
        "bank_clients": inputs.clients,
        "bank_accounts": inputs.accounts,
        "bank_cards": inputs.cards,
        "card_transactions": inputs.transactions,
        "terminal_snapshots": inputs.snapshots,
        "passport_blacklist": inputs.blacklist,
    }
    return union_with_labels(
        {name: find_overlong_values(df) for name, df in tables.items()}, "table_name"
    )


def batch_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute control totals for each transaction batch."""
    return feed_quality.control_totals(Inputs(spark, input_dir).transactions)


def log_control_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_DAY,
) -> DataFrame:
    """Append this run's control totals to an audit log, so batches that change between runs can be detected."""
    totals_df = batch_reconciliation(spark, input_dir).withColumn(
        "checked_on", lit(run_date)
    )
    log_table = Table(
        spark,
        output_path(spark, output_dir, "control_totals"),
        build_schema(totals_df.schema),
    )
    log_table.append(totals_df)
    return log_table.read()


def conflicting_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate transaction IDs with conflicting values, and list the fields that differ."""
    return feed_quality.find_conflicting_duplicates(
        Inputs(spark, input_dir).transactions
    )


def profile_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each string column per batch to detect data drift or a broken feed."""
    return feed_quality.profile_text_columns(Inputs(spark, input_dir).transactions)
