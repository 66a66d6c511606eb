"""Strict per-office loads: an invalid file blocks only its own office."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from fraudmart.functions.logic import first_matching_label
from fraudmart.functions.paths import extract_file_date, extract_file_office
from fraudmart.operators.frames import (
    count_by_source,
    collect_distinct_dates,
    union_with_labels,
)
from fraudmart.operators.joins import lookup_join
from fraudmart.session import cached, run_concurrently, materialize
from fraudmart.sources import office_files
from fraudmart.sources.files import TextSource
from fraudmart.sources.records import ACCEPTED
from fraudmart.sources.tables import LOADED
from fraudmart.warehouse.catalog import Warehouse
from fraudmart.warehouse.loads import (
    as_stored_transactions,
    load_blacklist,
    load_snapshots,
)

_DELIVERY_KEY = ["office", "batch_date"]


def load_deliveries(
    warehouse: Warehouse, text_files: TextSource, workbooks: DataFrame, cards: DataFrame
) -> None:
    """Load each office's deliveries in date order, stopping at its first invalid one, and log every delivery.

    A delivery is one office's files for one day. All files are validated, including terminal and passport
    field lengths, before any is loaded. The first invalid delivery is ``'refused'``, and that office's later
    ones are ``'blocked'``. The files overwrite all existing data for their batch dates.
    """
    is_dated = extract_file_date().isNotNull()
    with (
        cached(
            office_files.validate_transaction_lines(text_files.where(is_dated))
        ) as lines,
        cached(
            office_files.parse_blacklist_records(workbooks.where(is_dated))
        ) as blacklist_records,
        cached(
            office_files.parse_terminal_records(workbooks.where(is_dated))
        ) as terminal_records,
    ):
        statuses_by_feed = {
            "transactions": office_files.validate_transaction_files(lines, cards),
            "blacklist": office_files.validate_blacklist_workbooks(
                blacklist_records, check_widths=True
            ),
            "terminals": office_files.validate_terminal_workbooks(
                terminal_records, check_widths=True
            ),
        }
        file_statuses = materialize(
            union_with_labels(statuses_by_feed, "feed").withColumn(
                "office", extract_file_office()
            ),
            "verdicts",
        )
        days = collect_distinct_dates(file_statuses)

        def load_accepted_deliveries(deliveries: DataFrame) -> None:
            accepted_files = lookup_join(
                file_statuses,
                deliveries.where(col("status") == LOADED),
                _DELIVERY_KEY,
                "left_semi",
            )
            accepted_by_feed = {
                feed: accepted_files.where(col("feed") == feed)
                for feed in statuses_by_feed
            }
            transactions = as_stored_transactions(
                office_files.get_accepted_transactions(
                    lines, accepted_by_feed["transactions"]
                )
            )
            blacklist = office_files.get_accepted_blacklist(
                blacklist_records, accepted_by_feed["blacklist"]
            )
            snapshots = office_files.get_accepted_snapshots(
                terminal_records, accepted_by_feed["terminals"]
            )
            run_concurrently(
                warehouse.spark,
                partial(warehouse.transactions.replace_partitions, transactions, days),
                partial(load_blacklist, warehouse, blacklist, days),
                partial(load_snapshots, warehouse, snapshots, days),
            )

        warehouse.delivery_log.replace_partitions(
            _validate_deliveries(file_statuses),
            days,
            before_publish=load_accepted_deliveries,
        )


def delivery_counts(warehouse: Warehouse) -> DataFrame:
    """Return the delivery log with counts of the transactions, blacklist entries and terminal versions loaded."""
    dfs_by_metric = {
        "transaction_rows": warehouse.transactions.read().withColumn(
            "office", extract_file_office()
        ),
        "blacklist_rows": warehouse.blacklist.read().withColumn(
            "office", extract_file_office()
        ),
        "versions_opened": warehouse.history.read().withColumnRenamed(
            "opened_on", "batch_date"
        ),
    }
    return lookup_join(
        warehouse.delivery_log.read(),
        count_by_source(dfs_by_metric, _DELIVERY_KEY),
        _DELIVERY_KEY,
    ).fillna(0, list(dfs_by_metric))


def _validate_deliveries(file_statuses: DataFrame) -> DataFrame:
    first_error = F.min(
        when(col("status") != ACCEPTED, struct("file_path", "status"))
    ).alias("fault")
    first_invalid_day = F.min(when(isnotnull("fault"), col("batch_date"))).over(
        Window.partitionBy("office")
    )
    deliveries = (
        file_statuses.groupBy(*_DELIVERY_KEY)
        .agg(first_error)
        .withColumn("stopped_on", first_invalid_day)
    )
    is_refused = expr("batch_date = stopped_on")
    return deliveries.select(
        *_DELIVERY_KEY,
        first_matching_label(
            {"refused": is_refused, "blocked": expr("batch_date > stopped_on")}, LOADED
        ).alias("status"),
        when(is_refused, col("fault.file_path")).alias("faulty_file"),
        when(is_refused, col("fault.status")).alias("reason"),
    )
