"""Office file loads. Each file is loaded in full or not at all, and its validation status is logged.

Like the staged loads, each load overwrites exactly the given batch ``days``; with ``keep_others``
it replaces only the given files' rows within them. Files without a valid date in their name
have no batch date and are logged as ``'bad name'`` by every load.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from fraudmart.functions.paths import extract_file_date, extract_file_office
from fraudmart.functions.times import timestamp_literal, is_in_dates
from fraudmart.operators.joins import lookup_join
from fraudmart.session import cached
from fraudmart.sources import office_files
from fraudmart.sources.files import TextSource, filter_by_paths
from fraudmart.sources.tables import Table
from fraudmart.warehouse.catalog import Warehouse
from fraudmart.warehouse.loads import (
    as_stored_transactions,
    load_blacklist,
    load_snapshots,
)


def load_transaction_files(
    warehouse: Warehouse,
    files: TextSource,
    days: Sequence[date],
    cards: DataFrame | None = None,
    keep_others: bool = False,
) -> None:
    """Load transactions from the valid files. ``cards`` defaults to the warehouse's cards table."""
    cards = warehouse.cards.read() if cards is None else cards
    files = files.where(is_due(days))
    with cached(office_files.validate_transaction_lines(files)) as lines:
        file_statuses = office_files.validate_transaction_files(lines, cards)
        logged_files = _log_file_statuses(
            warehouse,
            warehouse.transaction_file_log,
            file_statuses,
            files.paths(),
            days,
            keep_others,
        )
        new_rows = as_stored_transactions(
            office_files.get_accepted_transactions(lines, logged_files)
        )
        retained_rows = filter_by_paths(
            warehouse.transactions.delivered(days if keep_others else []),
            logged_files,
            "left_anti",
        )
        warehouse.transactions.replace_partitions(
            new_rows.unionByName(retained_rows), days
        )


def load_blacklist_workbooks(
    warehouse: Warehouse,
    files: DataFrame,
    days: Sequence[date],
    keep_others: bool = False,
) -> None:
    """Load entries from the valid blacklist workbooks."""
    with cached(
        office_files.parse_blacklist_records(files.where(is_due(days)))
    ) as records:
        file_statuses = office_files.validate_blacklist_workbooks(
            records, warehouse.strict
        )
        logged_files = _log_file_statuses(
            warehouse,
            warehouse.blacklist_file_log,
            file_statuses,
            files,
            days,
            keep_others,
        )
        retained_rows = filter_by_paths(
            warehouse.blacklist.read(days if keep_others else []),
            logged_files,
            "left_anti",
        )
        load_blacklist(
            warehouse,
            office_files.get_accepted_blacklist(records, logged_files).unionByName(
                retained_rows
            ),
            days,
        )


def load_terminal_workbooks(
    warehouse: Warehouse,
    files: DataFrame,
    days: Sequence[date],
    keep_others: bool = False,
) -> None:
    """Merge valid terminal workbooks into each office's history. A rejected workbook marks no terminals as deleted."""
    if not warehouse.by_office:
        raise ValueError(
            "each terminal workbook lists one office only: create the warehouse with by_office=True"
        )
    with cached(
        office_files.parse_terminal_records(files.where(is_due(days)))
    ) as records:
        file_statuses = office_files.validate_terminal_workbooks(
            records, warehouse.strict
        )
        logged_files = _log_file_statuses(
            warehouse,
            warehouse.terminal_file_log,
            file_statuses,
            files,
            days,
            keep_others,
        )
        existing_rows = warehouse.snapshots.delivered(days if keep_others else []).drop(
            "status"
        )
        replaced_keys = logged_files.select(
            extract_file_office().alias("office"), "batch_date"
        )
        retained_rows = lookup_join(
            existing_rows, replaced_keys, ["office", "batch_date"], "left_anti"
        )
        load_snapshots(
            warehouse,
            office_files.get_accepted_snapshots(records, logged_files).unionByName(
                retained_rows
            ),
            days,
        )


def log_stray_workbooks(
    warehouse: Warehouse, files: DataFrame, days: Sequence[date], keep_others: bool
) -> None:
    """Log workbooks that match neither feed, so that every delivered file appears in a log."""
    file_statuses = office_files.reject_misnamed_workbooks(files.where(is_due(days)))
    _log_file_statuses(
        warehouse, warehouse.stray_file_log, file_statuses, files, days, keep_others
    )


def replace_file_rows(
    table: Table,
    new_rows: DataFrame,
    paths: DataFrame,
    days: Sequence[date],
    keep_others: bool,
) -> None:
    """Replace the table's rows for the files in ``paths``, which must be undated or dated on one of ``days``."""
    retained_rows = filter_by_paths(
        table.read([*days, None] if keep_others else []), paths, "left_anti"
    )
    table.replace_partitions(new_rows.unionByName(retained_rows), days)


def is_due(days: Sequence[date]) -> Column:
    """Return a predicate matching files that are undated or dated on one of ``days``."""
    return is_in_dates(extract_file_date(), days) | extract_file_date().isNull()


def _log_file_statuses(
    warehouse: Warehouse,
    log_table: Table,
    file_statuses: DataFrame,
    paths: DataFrame,
    days: Sequence[date],
    keep_others: bool,
) -> DataFrame:
    """Log the statuses for ``paths``, including any that then fail a strict load, and return the persisted rows."""
    replace_file_rows(
        log_table,
        file_statuses.withColumn("run_ts", timestamp_literal(warehouse.run_ts)),
        paths,
        days,
        keep_others,
    )
    logged_files = (
        filter_by_paths(log_table.read_last_write(), paths)
        if keep_others
        else log_table.read_last_write()
    )
    warehouse.vet(logged_files)
    return logged_files
