"""Warehouse table definitions and load progress tracking."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructType

from fraudmart import schemas
from fraudmart.functions.times import timestamp_literal
from fraudmart.modes import Mode
from fraudmart.operators.history import OPEN_END
from fraudmart.rules.terminals import terminal_versioning
from fraudmart.schemas import COUNT, DATE, MONEY, TEXT, TIME, build_schema
from fraudmart.session import run_concurrently
from fraudmart.sources.filesystem import VersionedManifest
from fraudmart.sources.records import ACCEPTED, FILE_STATUS_SCHEMA
from fraudmart.sources.tables import LOADED, QuarantiningTable, Table

CURRENT_TERMINALS_VIEW = "current_terminals"

Fingerprints = dict[date | None, str | None]

_INITIAL_PROGRESS = {
    "complete_days": [],
    "stale_days": [],
    "stamps": {},
    "load_times": {},
    "drafts": {},
}


class InputValidationError(ValueError):
    """Raised when a strict load encounters an invalid row or file."""


class Warehouse:
    """An existing warehouse under ``root``. Use :meth:`create` to create a new one.

    Loads quarantine invalid rows and skip invalid files. With ``strict`` they fail instead, leaving
    the target table unchanged. Files are logged with ``run_ts``, which defaults to the current time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        strict: bool = False,
        run_ts: datetime | None = None,
    ):
        self.spark = spark
        self.strict = strict
        self._run_ts = run_ts
        self._ledger = VersionedManifest(spark, f"{root}/_ledger")
        settings = self._ledger.read()
        if not settings:
            raise FileNotFoundError(f"no warehouse at {root}")
        self.mode = Mode(settings["mode"])
        self.by_office = settings["by_office"]
        self.path = f"{root.rstrip('/')}/generation-{settings['generation']}"

        office_schema = build_schema(office=TEXT) if self.by_office else build_schema()
        self.versioning = terminal_versioning(self.mode, office_schema.names)

        def make_table(name: str, schema: StructType, *partition_by: str) -> Table:
            return Table(spark, f"{self.path}/{name}", schema, partition_by)

        def make_quarantining_table(
            name: str, schema: StructType, *partition_by: str, rebalance: bool = True
        ) -> QuarantiningTable:
            return QuarantiningTable(
                spark, f"{self.path}/{name}", schema, partition_by, rebalance
            )

        self.clients = make_quarantining_table(
            "clients", build_schema(schemas.CLIENTS, source_rows=COUNT)
        )
        self.accounts = make_quarantining_table(
            "accounts", build_schema(schemas.ACCOUNTS, source_rows=COUNT)
        )
        self.cards = make_quarantining_table(
            "cards", build_schema(schemas.CARDS, source_rows=COUNT)
        )
        self.cardholders = make_table("cardholders", schemas.CARDHOLDERS)

        # Subpartition by event date so the daily job can find rows near late arrivals without a full scan.
        transaction_schema = build_schema(
            schemas.TRANSACTIONS, amount_value=MONEY, file_path=TEXT, event_dt=DATE
        )
        # Rebalancing is only worth the shuffle when the input is many small office files.
        self.transactions = make_quarantining_table(
            "transactions",
            transaction_schema,
            "batch_date",
            "event_dt",
            rebalance=self.by_office,
        )
        self.blacklist = make_table(
            "blacklist", build_schema(schemas.BLACKLIST, file_path=TEXT), "batch_date"
        )
        # Entries that blacklist a passport for the first time or backdate its listing; the rules need only these.
        self.listings = make_table("listings", schemas.BLACKLIST, "batch_date")
        self.snapshots = make_quarantining_table(
            "snapshots",
            build_schema(office_schema, schemas.SNAPSHOTS),
            "batch_date",
            rebalance=False,
        )

        # Partition versions by close date so a merge never rewrites older ones.
        scd_fields = dict(
            start_dttm=TIME, end_dttm=TIME, deleted_flg=IntegerType(), version_id=TEXT
        )
        history_schema = build_schema(
            office_schema,
            schemas.TERMINAL,
            **scd_fields,
            opened_on=DATE,
            closed_on=DATE,
        )
        self.history = make_table("terminal_history", history_schema, "closed_on")

        report_schema = (
            schemas.PARITY_REPORT if self.mode is Mode.PARITY else schemas.REPORT
        )
        self.report = make_table("fraud_report", report_schema, "report_dt")

        file_log_schema = build_schema(FILE_STATUS_SCHEMA, run_ts=TIME)
        self.transaction_file_log = make_table(
            "transaction_file_log", file_log_schema, "batch_date"
        )
        self.blacklist_file_log = make_table(
            "blacklist_file_log", file_log_schema, "batch_date"
        )
        self.terminal_file_log = make_table(
            "terminal_file_log", file_log_schema, "batch_date"
        )
        if self.by_office:
            self.stray_file_log = make_table(
                "stray_file_log", file_log_schema, "batch_date"
            )
            self.receipts = make_table(
                "receipts",
                build_schema(file_path=TEXT, digest=COUNT, batch_date=DATE),
                "batch_date",
            )
            delivery_schema = build_schema(
                office_schema,
                batch_date=DATE,
                status=TEXT,
                faulty_file=TEXT,
                reason=TEXT,
            )
            self.delivery_log = make_table(
                "delivery_log", delivery_schema, "batch_date"
            )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        mode: Mode = Mode.CORRECTED,
        by_office: bool = False,
        reset: bool = False,
        strict: bool = False,
    ) -> Warehouse:
        """Create an empty warehouse, or open it if it already exists.

        ``by_office`` keeps a separate terminal history per office, which office file loads
        require. ``reset`` starts a new, empty generation without deleting the previous one's files.
        """
        manifest = VersionedManifest(spark, f"{root}/_ledger")
        existing = manifest.read()
        requested = {"mode": Mode(mode).value, "by_office": by_office}
        if reset or not existing:
            manifest.update(
                **requested,
                generation=existing.get("generation", 0) + 1,
                **_INITIAL_PROGRESS,
            )
        elif not requested.items() <= existing.items():
            raise ValueError(
                f"the warehouse at {root} was not created with {requested}; only a reset can change that"
            )
        warehouse = cls(spark, root, strict)
        run_concurrently(spark, *(table.create for table in warehouse.tables.values()))
        warehouse.publish_drafts()
        warehouse.define_current_view()
        return warehouse

    @property
    def tables(self) -> dict[str, Table]:
        """All tables, keyed by directory name."""
        return {
            attr.path.rpartition("/")[2]: attr
            for attr in vars(self).values()
            if isinstance(attr, Table)
        }

    @property
    def run_ts(self) -> datetime:
        """The run timestamp written to the file logs."""
        return self._run_ts or datetime.now().replace(microsecond=0)

    def current_terminals(self, as_of_ts: datetime | None = None) -> DataFrame:
        """Return the terminal versions valid at ``as_of_ts``, or as of the latest load by default."""
        versions = self.history.read(None if as_of_ts else [OPEN_END.date()])
        active_versions = self.versioning.as_of(
            versions, timestamp_literal(as_of_ts) if as_of_ts else col("start_dttm")
        )
        return active_versions.select(
            *self.versioning.identity, *self.versioning.tracked
        )

    def define_current_view(self, as_of_ts: datetime | None = None) -> None:
        """Create or refresh the ``current_terminals`` temp view from the currently stored history."""
        self.current_terminals(as_of_ts).createOrReplaceTempView(CURRENT_TERMINALS_VIEW)

    def define_views(self) -> None:
        """Register each table's current contents as a temp view of the same name."""
        self.define_current_view()
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)
            if isinstance(table, QuarantiningTable):
                table.quarantine().createOrReplaceTempView(f"{name}_quarantine")

    def vet(self, validated_df: DataFrame) -> None:
        """In strict mode, raise if the ``status`` of any row or file indicates a validation failure."""
        if self.strict:
            error_counts = (
                validated_df.where(~col("status").isin(LOADED, ACCEPTED))
                .groupBy("status")
                .count()
                .collect()
            )
            if error_counts:
                raise InputValidationError(
                    ", ".join(
                        f"{status}: {count}" for status, count in sorted(error_counts)
                    )
                )

    def replace_together(self, **dfs_by_table: DataFrame) -> None:
        """Replace the named tables atomically: write drafts first, then commit them in one manifest update."""
        drafts = run_concurrently(
            self.spark,
            *(
                partial(self.tables[name].draft, df)
                for name, df in dfs_by_table.items()
            ),
        )
        self._ledger.update(drafts=dict(zip(dfs_by_table, drafts)))
        self.publish_drafts()

    def publish_drafts(self) -> None:
        """Publish drafts committed by :meth:`replace_together`, including any left by a job that failed after commit."""
        if drafts := self._progress("drafts"):
            for name, draft in drafts.items():
                self.tables[name].replace_by_draft(draft)
            self._ledger.update(drafts={})

    def complete_days(self) -> list[date]:
        """Return the sorted batch dates that are fully loaded and reported."""
        return list(map(date.fromisoformat, self._progress("complete_days")))

    def stale_days(self) -> list[date]:
        """Return the sorted completed days whose report predates a reload of an earlier day."""
        return list(map(date.fromisoformat, self._progress("stale_days")))

    def mark_days(self, days: Iterable[date], complete: bool) -> None:
        """Mark ``days`` as complete or as pending a load. Pending days make later completed days stale."""
        days, completed, stale = (
            set(days),
            set(self.complete_days()),
            set(self.stale_days()),
        )
        if days:
            completed = completed | days if complete else completed - days
            stale = (
                stale
                if complete
                else stale | {day for day in completed if day > min(days)}
            ) - days
            self._record(
                complete_days=sorted(map(str, completed)),
                stale_days=sorted(map(str, stale)),
            )

    def unstamped(self, fingerprints: Fingerprints) -> list[date | None]:
        """Return the days whose input fingerprint is unknown or differs from the last recorded one."""
        recorded = self._progress("stamps")
        return [
            day
            for day, fingerprint in fingerprints.items()
            if fingerprint is None or fingerprint != recorded.get(str(day))
        ]

    def record_stamps(self, fingerprints: Fingerprints) -> None:
        """Record the input fingerprints that the stored days are up to date with."""
        self._record(
            stamps=self._progress("stamps")
            | {str(day): fingerprint for day, fingerprint in fingerprints.items()}
        )

    def load_times(self) -> dict[date, datetime]:
        """Return the snapshot effective timestamps that override the start-of-day default."""
        timestamps = self._progress("load_times")
        return {
            date.fromisoformat(day): datetime.fromisoformat(ts)
            for day, ts in timestamps.items()
        }

    def record_load_times(self, timestamps: Mapping[date, datetime]) -> None:
        """Record each day's snapshot effective timestamp, which its next load applies to the history."""
        self._record(
            load_times=self._progress("load_times")
            | {str(day): str(ts) for day, ts in timestamps.items()}
        )

    def _progress(self, key: str):
        return self._ledger.read().get(key, _INITIAL_PROGRESS[key])

    def _record(self, **updates) -> None:
        if any(self._progress(key) != value for key, value in updates.items()):
            self._ledger.update(**updates)
