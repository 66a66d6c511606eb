"""The two input sources for the daily feeds: staged tables and office files.

Both provide the daily job with their available batch dates, change detection against stored data, and
strict validation results. The optional ``stamps`` pair each ``batch_date`` with fingerprints (hashes of
size and modification time) of its files, so that days with unmodified files need not be read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, isnull, lit, xxhash64

from fraudmart.functions.paths import extract_file_date
from fraudmart.operators.frames import collect_distinct_dates, union_all
from fraudmart.operators.joins import lookup_join
from fraudmart.schemas import BLACKLIST, SNAPSHOTS, TRANSACTIONS
from fraudmart.session import run_concurrently, materialize
from fraudmart.sources import office_files
from fraudmart.sources.files import TextSource, compute_content_digests, filter_by_paths
from fraudmart.sources.staging import Staging
from fraudmart.warehouse import file_loads, loads
from fraudmart.warehouse.catalog import Fingerprints, Warehouse


@dataclass(frozen=True)
class StagedFeeds:
    """The three daily feeds as staged tables, each containing the full batch for every ``batch_date`` it covers."""

    transactions: DataFrame
    snapshots: DataFrame
    blacklist: DataFrame
    stamps: DataFrame | None = None

    @classmethod
    def of(cls, staging: Staging) -> StagedFeeds:
        return cls(
            staging.transactions,
            staging.snapshots,
            staging.blacklist,
            staging.feed_stamps(),
        )

    def days(self) -> list[date]:
        """Return the batch dates for which any feed has rows."""
        return collect_distinct_dates(self.transactions, self.snapshots, self.blacklist)

    def stamped_days(self) -> Fingerprints:
        """Map each batch date to a fingerprint that changes whenever its rows may have, or None if unknown."""
        return (
            dict.fromkeys(self.days()) if self.stamps is None else _by_day(self.stamps)
        )

    def changed_days(self, warehouse: Warehouse, days: Sequence[date]) -> list[date]:
        """Return the ``days`` whose source rows differ from the stored rows, comparing sums of row hashes."""
        feeds = [
            (TRANSACTIONS, self.transactions, warehouse.transactions.delivered(days)),
            (SNAPSHOTS, self.snapshots, warehouse.snapshots.delivered(days)),
            (BLACKLIST, self.blacklist, warehouse.blacklist.read(days)),
        ]
        signed_hashes = []
        for schema, source_df, target_df in feeds:
            # xxhash64 skips nulls, so also hash each column's null flag.
            row_hash = xxhash64(*schema.names, *map(isnull, schema.names)).cast(
                "decimal(20)"
            )
            signed_hashes.append(
                loads.filter_by_batch_dates(source_df, days).select(
                    "batch_date", row_hash.alias("term")
                )
            )
            signed_hashes.append(
                target_df.select("batch_date", (-row_hash).alias("term"))
            )
        return collect_distinct_dates(
            union_all(signed_hashes)
            .groupBy("batch_date")
            .agg(F.sum("term").alias("rest"))
            .where("rest != 0")
        )

    def verdicts(self, warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
        """Return the strict validation results for ``days`` as ``batch_date``, ``status`` and ``origin``."""
        results_by_feed = {
            "transactions": loads.validate_transactions(
                loads.filter_by_batch_dates(self.transactions, days),
                warehouse.cards.read(),
            ),
            "snapshots": loads.find_invalid_snapshot_rows(
                warehouse, loads.filter_by_batch_dates(self.snapshots, days)
            ),
            "blacklist": loads.find_overlong_rows(
                loads.filter_by_batch_dates(self.blacklist, days), BLACKLIST
            ),
        }
        columns = "batch_date", "status"
        return union_all(
            df.select(*columns, lit(feed).alias("origin"))
            for feed, df in results_by_feed.items()
        )

    def load(self, warehouse: Warehouse, days: Sequence[date]) -> None:
        """Load all three feeds for ``days``."""
        run_concurrently(
            warehouse.spark,
            partial(loads.load_transactions, warehouse, self.transactions, days),
            partial(loads.load_snapshots, warehouse, self.snapshots, days),
            partial(loads.load_blacklist, warehouse, self.blacklist, days),
        )

    def load_changes(self, warehouse: Warehouse, days: Sequence[date]) -> None:
        """Reload the changed ``days`` in full, since rows have no unique key."""
        self.load(warehouse, days)


@dataclass(frozen=True)
class OfficeFiles:
    """The three daily feeds as text files and workbooks with the batch date in their file names."""

    transaction_files: TextSource
    workbook_files: DataFrame
    stamps: DataFrame | None = None

    @classmethod
    def of(cls, staging: Staging) -> OfficeFiles:
        fingerprints = staging.file_stamps().withColumn(
            "batch_date", extract_file_date()
        )
        return cls(staging.transaction_files, staging.workbook_files, fingerprints)

    def days(self) -> list[date]:
        """Return the batch dates found in the file names."""
        return office_files.collect_file_dates(
            self.transaction_files.paths(), self.workbook_files
        )

    def stamped_days(self) -> Fingerprints:
        """Like :meth:`StagedFeeds.stamped_days`, with undated files under the key None."""
        return (
            dict.fromkeys([*self.days(), None])
            if self.stamps is None
            else _by_day(self.stamps)
        )

    def changed_days(self, warehouse: Warehouse, days: Sequence[date]) -> list[date]:
        """Return the ``days`` that have a new or changed file."""
        return collect_distinct_dates(self._unseen(warehouse, days))

    def verdicts(self, warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
        """Like :meth:`StagedFeeds.verdicts`, with one row per file."""
        text_files, workbooks = self._due(days)
        file_statuses = [
            office_files.validate_transaction_files(
                office_files.validate_transaction_lines(text_files),
                warehouse.cards.read(),
            ),
            office_files.validate_terminal_workbooks(
                office_files.parse_terminal_records(workbooks), check_widths=True
            ),
            office_files.validate_blacklist_workbooks(
                office_files.parse_blacklist_records(workbooks), check_widths=True
            ),
            office_files.reject_misnamed_workbooks(workbooks),
        ]
        return union_all(file_statuses).selectExpr(
            "batch_date", "status", "file_path AS origin"
        )

    def load(self, warehouse: Warehouse, days: Sequence[date]) -> None:
        """Overwrite ``days`` with their valid files, and log the rejected ones."""
        _store_files(
            warehouse, *self._due(days), self._receipts(days), days, keep_others=False
        )

    def load_changes(self, warehouse: Warehouse, days: Sequence[date]) -> None:
        """Load only new and changed files. Data from other files is kept, even if they are no longer in the source."""
        if days and set(days).isdisjoint(warehouse.receipts.days()):
            self.load(warehouse, days)
            return
        (text_files, workbooks), changed_files = self._due(days), materialize(
            self._unseen(warehouse, days), "unseen-files"
        )
        _store_files(
            warehouse,
            text_files.among(changed_files),
            filter_by_paths(workbooks, changed_files),
            changed_files,
            days,
            keep_others=True,
        )

    def _due(self, days: Sequence[date]) -> tuple[TextSource, DataFrame]:
        return self.transaction_files.where(
            file_loads.is_due(days)
        ), self.workbook_files.where(file_loads.is_due(days))

    def _receipts(self, days: Sequence[date]) -> DataFrame:
        text_files, workbooks = self._due(days)
        return (
            text_files.digests()
            .unionByName(compute_content_digests(workbooks))
            .withColumn("batch_date", extract_file_date())
        )

    def _unseen(self, warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
        processed_files = warehouse.receipts.read([*days, None]).select(
            "file_path", "digest"
        )
        return lookup_join(
            self._receipts(days),
            processed_files,
            processed_files.columns,
            "left_anti",
            nulls_match=True,
        )


def _store_files(
    warehouse: Warehouse,
    text_files: TextSource,
    workbooks: DataFrame,
    receipts: DataFrame,
    days: Sequence[date],
    keep_others: bool,
) -> None:
    run_concurrently(
        warehouse.spark,
        partial(
            file_loads.load_transaction_files,
            warehouse,
            text_files,
            days,
            keep_others=keep_others,
        ),
        partial(
            file_loads.load_terminal_workbooks, warehouse, workbooks, days, keep_others
        ),
        partial(
            file_loads.load_blacklist_workbooks, warehouse, workbooks, days, keep_others
        ),
        partial(
            file_loads.log_stray_workbooks, warehouse, workbooks, days, keep_others
        ),
    )
    # Write receipts last so that files from a failed load are picked up again on the next run.
    file_loads.replace_file_rows(
        warehouse.receipts, receipts, receipts, days, keep_others
    )


def _by_day(fingerprints: DataFrame) -> Fingerprints:
    daily_digests = (
        fingerprints.select("batch_date", "stamp")
        .distinct()
        .groupBy("batch_date")
        .agg(F.count("*"), bit_xor("stamp"))
    )
    return {day: f"{count}:{digest}" for day, count, digest in daily_digests.collect()}
