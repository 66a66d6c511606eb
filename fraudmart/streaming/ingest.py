"""Streaming ingestion: deduplication, office file loading, and the full daily job."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from fraudmart.functions.times import timestamp_literal
from fraudmart.operators.frames import count_by_source, collect_distinct_dates
from fraudmart.operators.joins import lookup_join
from fraudmart.operators.merge import get_affected_partitions
from fraudmart.rules.timeline import with_event_day
from fraudmart.schemas import (
    BLACKLIST,
    COUNT,
    DATE,
    OPERATION,
    SNAPSHOTS,
    TEXT,
    TRANSACTIONS,
    build_schema,
)
from fraudmart.session import cached
from fraudmart.sources import office_files
from fraudmart.sources.files import (
    FolderTextSource,
    PackedTextSource,
    TextSource,
    escape_glob,
    stream_paths,
    filter_by_paths,
)
from fraudmart.sources.staging import TRANSACTION_FILE_NAMES
from fraudmart.sources.tables import Table
from fraudmart.streaming.job import StreamJob, append_once
from fraudmart.warehouse.catalog import Warehouse
from fraudmart.warehouse.cycle import DailyCycle
from fraudmart.warehouse.feeds import StagedFeeds
from fraudmart.warehouse.loads import as_stored_transactions

_MARKER_COUNT_COLUMNS = ("n_transactions", "n_terminals", "n_entries")
COMPLETION_MARKER_SCHEMA = build_schema(
    batch_date=DATE, **dict.fromkeys(_MARKER_COUNT_COLUMNS, COUNT), previous_day=DATE
)

_log = logging.getLogger(__name__)


class TransactionDeduplicator(StreamJob):
    """Deduplicates transaction rows, regardless of how far apart the duplicates arrive.

    Duplicates share an event date, so each micro-batch is compared only with the stored rows for its dates.
    ``dropDuplicates`` would keep a second copy of the whole table in the state store indefinitely.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = Table(
            spark,
            f"{root}/transactions",
            build_schema(OPERATION, event_dt=DATE),
            ["event_dt"],
        )

    def writer(self, transactions: DataFrame) -> DataStreamWriter:
        return self._for_each_batch(
            with_event_day(transactions.select(*OPERATION.names)), self._process
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("event_dt")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_rows = self.table.read(
            []
            if self.table.is_empty()
            else get_affected_partitions(self.table, batch_df)
        )
        new_rows = lookup_join(
            batch_df.distinct(),
            existing_rows,
            OPERATION.names,
            "left_anti",
            nulls_match=True,
        )
        append_once(self.table, new_rows, batch_id)


class TransactionFileLoader(StreamJob):
    """Appends each valid file in a ``(file_path, content)`` stream to its batch, and logs all validation results.

    Each path is processed once; the daily job handles redelivered files. ``cards`` defaults to the warehouse's cards table.
    """

    def __init__(self, warehouse: Warehouse, cards: DataFrame | None = None):
        super().__init__(warehouse.spark, f"{warehouse.path}/streams/transaction_files")
        self.warehouse = warehouse
        self._cards = cards

    def writer(self, files: DataFrame) -> DataStreamWriter:
        return self._for_each_batch(files, self._process)

    def result(self) -> DataFrame:
        return self.warehouse.transactions.read().select(
            "file_path", *TRANSACTIONS.names
        )

    def _files(self, batch_df: DataFrame) -> TextSource:
        return PackedTextSource(
            filter_by_paths(
                batch_df, self.warehouse.transaction_file_log.read(), "left_anti"
            )
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        warehouse = self.warehouse
        cards = warehouse.cards.read() if self._cards is None else self._cards
        with cached(
            office_files.validate_transaction_lines(self._files(batch_df))
        ) as lines:

            def append_accepted_transactions(validation_results: DataFrame) -> None:
                accepted = office_files.get_accepted_transactions(
                    lines, validation_results
                )
                append_once(
                    warehouse.transactions, as_stored_transactions(accepted), batch_id
                )

            # Commit the file log last so that a retried micro-batch still sees the same files as unprocessed.
            validation_results = office_files.validate_transaction_files(lines, cards)
            validation_results = validation_results.withColumn(
                "run_ts", timestamp_literal(warehouse.run_ts)
            )
            append_once(
                warehouse.transaction_file_log,
                validation_results,
                batch_id,
                before_publish=append_accepted_transactions,
            )


class LandingFileLoader(TransactionFileLoader):
    """Loads transaction files of any size from a landing ``folder`` by streaming only their paths.

    Files must appear atomically, for example by a rename. Each micro-batch reads its own files in input splits.
    """

    def __init__(
        self, warehouse: Warehouse, folder: str, cards: DataFrame | None = None
    ):
        super().__init__(warehouse, cards)
        self.folder = folder.rstrip("/")

    def arrivals(self) -> DataFrame:
        """Return the stream of file paths to pass to :meth:`writer`."""
        return stream_paths(self.spark, self.folder, TRANSACTION_FILE_NAMES)

    def _files(self, batch_df: DataFrame) -> TextSource:
        file_log = self.warehouse.transaction_file_log.read()
        paths = [
            f"{self.folder}/{escape_glob(path)}"
            for (path,) in filter_by_paths(batch_df, file_log, "left_anti").collect()
        ]
        source = FolderTextSource.read(
            self.spark, self.folder, TRANSACTION_FILE_NAMES, paths
        )
        # An empty file triggers a micro-batch but produces no rows, so find empty files by listing the folder.
        empty_files = FolderTextSource.read(
            self.spark, self.folder, TRANSACTION_FILE_NAMES
        ).empty_paths()
        return replace(
            source,
            listing=source.listing.unionByName(
                filter_by_paths(empty_files, file_log, "left_anti")
            ),
        )


class DailyCycleStream(StreamJob):
    """Runs the daily job for each day once all its data has arrived, and reruns it when late rows arrive.

    Feeds cannot signal their own completeness, so the producer also streams one *completion marker* per day,
    with each feed's row count and the previous batch date (see :func:`build_completion_markers`). Rows are
    staged in an inbox table until every feed reaches its expected count and the previous day is complete.
    Blocked days are logged after each micro-batch.
    """

    FEEDS = {
        "transactions": TRANSACTIONS,
        "snapshots": SNAPSHOTS,
        "blacklist": BLACKLIST,
    }

    def __init__(self, warehouse: Warehouse, cutoff: date | None = None):
        super().__init__(warehouse.spark, f"{warehouse.path}/streams/daily_cycle")
        self.warehouse = warehouse
        self.cutoff = cutoff
        schema = build_schema(*self.FEEDS.values(), COMPLETION_MARKER_SCHEMA, feed=TEXT)
        self.inbox = Table(
            self.spark, f"{self.root}/inbox", schema, ["batch_date", "feed"]
        )

    def writer(
        self,
        transactions: DataFrame,
        snapshots: DataFrame,
        blacklist: DataFrame,
        markers: DataFrame,
    ) -> DataStreamWriter:
        combined = markers.withColumn("feed", lit("seals"))
        for name, stream in zip(self.FEEDS, (transactions, snapshots, blacklist)):
            combined = combined.unionByName(
                stream.withColumn("feed", lit(name)), allowMissingColumns=True
            )
        return self._for_each_batch(combined, self._process)

    def result(self) -> DataFrame:
        return self.warehouse.report.read()

    def blocked_days(self) -> dict[date, str]:
        """Return the days in the inbox that cannot be processed yet, each with the reason."""
        return {day: reason for day, reason in self._waiting_days().items() if reason}

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        append_once(self.inbox, batch_df, batch_id)
        pending_days = self._waiting_days()
        days_to_rerun = set(collect_distinct_dates(self.inbox.read_last_write())) - set(
            pending_days
        )
        if days_to_run := days_to_rerun.union(
            day for day, reason in pending_days.items() if not reason
        ):
            DailyCycle(
                self.warehouse, self._feeds(self.inbox.read(days_to_run)), self.cutoff
            ).backfill()
        for day in sorted(pending_days.keys() - days_to_run):
            _log.warning("%s is blocked: %s", day, pending_days[day])

    def _feeds(self, rows: DataFrame) -> StagedFeeds:
        feeds = (
            rows.where(col("feed") == name).select(*schema.names)
            for name, schema in self.FEEDS.items()
        )
        return StagedFeeds(*feeds)

    def _waiting_days(self) -> dict[date, str]:
        """Map each incomplete day in the inbox to the reason it is blocked, or to an empty string if it is ready."""
        complete_or_ready = set(self.warehouse.complete_days())
        days = [day for day in self.inbox.days() if day not in complete_or_ready]
        rows = self.inbox.read(days)
        counts_by_day = {
            row["batch_date"]: row.asDict()
            for row in _count_feed_rows(self._feeds(rows)).collect()
        }
        markers = rows.where("feed = 'seals'").groupBy("batch_date")
        markers = markers.agg(
            *(F.max(name).alias(name) for name in COMPLETION_MARKER_SCHEMA.names[1:])
        )
        pending_days = dict.fromkeys(days, "no seal")
        for marker in sorted(markers.collect()):
            day, previous_day = marker["batch_date"], marker["previous_day"]
            counts = counts_by_day.get(day, dict.fromkeys(_MARKER_COUNT_COLUMNS, 0))
            reasons = [
                f"{name} is {counts[name]} of {marker[name]}"
                for name in _MARKER_COUNT_COLUMNS
                if counts[name] < marker[name]
            ]
            if previous_day and previous_day not in complete_or_ready:
                reasons.append(f"{previous_day} is not done")
            pending_days[day] = ", ".join(reasons)
            if not reasons:
                complete_or_ready.add(day)
        return pending_days


def build_completion_markers(
    feeds: StagedFeeds, last_marked_day: date | None = None
) -> DataFrame:
    """Build a producer's completion markers for full days of ``feeds``; ``last_marked_day`` is its previous marker's date."""
    row_counts = _count_feed_rows(feeds)
    batch_dates = row_counts.agg(collect_list("batch_date")).scalar()
    previous_day = expr("array_max(filter(calendar, day -> day < batch_date))")
    return row_counts.withColumn("calendar", batch_dates).select(
        "batch_date",
        *_MARKER_COUNT_COLUMNS,
        coalesce(previous_day, lit(last_marked_day).cast("date")).alias("previous_day"),
    )


def _count_feed_rows(feeds: StagedFeeds) -> DataFrame:
    """Count each feed's rows by batch date. Terminal rows are deduplicated so a redelivered row cannot mask a missing one."""
    feed_dfs = feeds.transactions, feeds.snapshots.distinct(), feeds.blacklist
    return count_by_source(dict(zip(_MARKER_COUNT_COLUMNS, feed_dfs)), ["batch_date"])
