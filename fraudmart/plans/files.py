"""Jobs that ingest and validate the text files and workbooks delivered by offices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fraudmart.operators.history import format_versions_for_export
from fraudmart.plans.inputs import Inputs, output_path
from fraudmart.schemas import BLACKLIST, OPERATION, TERMINAL, TRANSACTIONS
from fraudmart.session import cached, run_concurrently
from fraudmart.sources import office_files, workbooks
from fraudmart.sources.layouts import import_delimited
from fraudmart.sources.named_tables import import_named_tables
from fraudmart.sources.records import is_data_record
from fraudmart.sources.tables import save_table
from fraudmart.warehouse import file_loads
from fraudmart.warehouse.catalog import Warehouse
from fraudmart.warehouse.deliveries import delivery_counts, load_deliveries

# Default glob pattern for the text files read by the schema inference jobs.
TEXT_FILE_NAMES = "*.{csv,txt}"


def load_transaction_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the transaction files, all-or-nothing per file, and return the stored transactions."""
    inputs = Inputs(spark, input_dir)
    warehouse = _create_office_warehouse(spark, output_dir)
    files = inputs.transaction_files
    file_loads.load_transaction_files(
        warehouse, files, office_files.collect_file_dates(files.paths()), inputs.cards
    )
    return warehouse.transactions.read().select("file_path", *TRANSACTIONS.names)


def load_blacklist_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the blacklist workbooks, all-or-nothing per file, and return the stored entries."""
    files = Inputs(spark, input_dir).workbook_files
    warehouse = _create_office_warehouse(spark, output_dir)
    file_loads.load_blacklist_workbooks(
        warehouse, files, office_files.collect_file_dates(files)
    )
    return warehouse.blacklist.read().select("file_path", *BLACKLIST.names)


def load_terminal_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the terminal workbooks into each office's history and return the versioned records."""
    files = Inputs(spark, input_dir).workbook_files
    warehouse = _create_office_warehouse(spark, output_dir)
    file_loads.load_terminal_workbooks(
        warehouse, files, office_files.collect_file_dates(files)
    )
    return format_versions_for_export(warehouse.history.read())


def load_deliveries_strict(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each office's daily deliveries up to its first invalid file and return the status of every delivery."""
    inputs = Inputs(spark, input_dir, late=True)
    warehouse = Warehouse.create(
        spark, output_path(spark, output_dir, "strict_warehouse"), by_office=True
    )
    load_deliveries(
        warehouse, inputs.transaction_files, inputs.workbook_files, inputs.cards
    )
    return delivery_counts(warehouse).drop("reason")


def audit_transaction_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate the transaction files, reporting which can be loaded and why the rest are rejected."""
    inputs = Inputs(spark, input_dir)
    return office_files.validate_transaction_files(
        office_files.validate_transaction_lines(inputs.transaction_files), inputs.cards
    )


def check_castable(spark: SparkSession, input_dir: str) -> DataFrame:
    """Locate invalid timestamps and dates in the delivered files so that senders can fix them."""
    inputs = Inputs(spark, input_dir)
    return office_files.find_invalid_datetimes(
        inputs.transaction_files, inputs.workbook_files
    )


def read_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the data rows of all transaction files in the declared types, so rejected files can be inspected."""
    lines_df = office_files.validate_transaction_lines(
        Inputs(spark, input_dir).transaction_files
    )
    return lines_df.where(is_data_record()).select(
        "file_path", "record_no", *OPERATION.names
    )


def read_terminal_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the data rows of all readable terminal workbooks, with their file path and row number."""
    records_df = office_files.parse_terminal_records(
        Inputs(spark, input_dir).workbook_files
    )
    return records_df.where(is_data_record()).select(
        "file_path", "row_no", *TERMINAL.names
    )


def read_delimited(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pattern: str = TEXT_FILE_NAMES,
) -> DataFrame:
    """Import delimited text files as tables with inferred schemas and return their column metadata."""
    root = output_path(spark, output_dir, "delimited")
    return import_delimited(Inputs(spark, input_dir).text_files(pattern), root).drop(
        "table_name"
    )


def load_named_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pattern: str = TEXT_FILE_NAMES,
) -> DataFrame:
    """Import text files and workbooks as tables named after the files and return their inferred column metadata."""
    inputs = Inputs(spark, input_dir, late=True)
    return import_named_tables(
        inputs.text_files(pattern),
        inputs.workbook_files,
        output_path(spark, output_dir, "named_tables"),
    )


def read_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write workbooks with unknown schemas to a single table of cells, listing unreadable ones in a separate table."""
    root = output_path(spark, output_dir, "workbooks")
    with cached(
        workbooks.parse_sheet_records(Inputs(spark, input_dir).workbook_files)
    ) as records_df:
        cells_df, _ = run_concurrently(
            spark,
            partial(save_table, workbooks.explode_cells(records_df), f"{root}/cells"),
            partial(
                save_table,
                workbooks.find_unreadable_workbooks(records_df),
                f"{root}/unreadable",
            ),
        )
    return cells_df


def _create_office_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    return Warehouse.create(
        spark, output_path(spark, output_dir, "office_warehouse"), by_office=True
    )
