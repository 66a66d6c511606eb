"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place loses the old rows if the job fails, and the job cannot read
the data it overwrites. Instead, Spark writes each change to a new folder, and a manifest that lists
the active folders is updated last::

    transactions/_manifest/0000000002.json
    transactions/write=20210301T021500-9f2c41d7/batch_date=2021-02-28/part-....parquet

Files are never deleted: a DataFrame keeps reading the snapshot it was created from, and
:meth:`Table.superseded` lists the paths a retention job can remove. Only one application may
write to a table at a time.
"""

from __future__ import annotations

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fraudmart.schemas import FLAG, TEXT, conform, build_schema, create_empty_df, quoted
from fraudmart.session import write_partitioned
from fraudmart.sources.filesystem import Folder, VersionedManifest

LOADED = "loaded"

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PartitionValue = date | int | None
Hook = Callable[[DataFrame], None]


class Table:
    """A manifest-backed Parquet table with a declared schema.

    "Partition" means a value of the first ``partition_by`` column, a date or an integer; further
    columns only define subpartitions for pruning. ``rebalance`` shuffles rows into evenly sized files
    before each write, which helps when every task holds a few rows from many partitions.

    Each write method accepts ``notes``, small metadata values committed together with the rows, and
    ``before_publish``, a hook that receives the written rows and can abort the commit by raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        rebalance: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self.rebalance = rebalance
        self._manifest = VersionedManifest(spark, f"{self.path}/_manifest")
        self._lock = threading.RLock()

    @staticmethod
    def open(spark: SparkSession, path: str) -> Table:
        """Open an existing table using the schema and partitioning stored in its manifest."""
        manifest = VersionedManifest(spark, f"{path}/_manifest").read()
        if not manifest:
            raise FileNotFoundError(f"no table at {path}")
        partition_by = [
            name for name in manifest["partition_by"] if name != "quarantined"
        ]
        table_cls = (
            Table if partition_by == manifest["partition_by"] else QuarantiningTable
        )
        return table_cls(
            spark, path, StructType.fromJson(manifest["schema"]), partition_by
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self._state():
            self._publish([], lambda folder: True, {})

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata values committed so far."""
        return self._state().get("notes", {})

    def is_empty(self) -> bool:
        """Return whether the table has no committed folders, without running a Spark job."""
        return not self._folders()

    def days(self) -> list[date]:
        """Return the sorted non-null partition values of a date-partitioned table."""
        return sorted(
            map(
                date.fromisoformat,
                set(map(_parse_partition_name, self._folders())) - {_NULL_PARTITION},
            )
        )

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        folders = self._folders()
        if partitions is not None:
            partition_names = _partition_names(partitions)
            folders = [
                folder
                for folder in folders
                if _parse_partition_name(folder) in partition_names
            ]
        return self._scan(folders)

    def read_last_write(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        return self._scan(self._state().get("last_write", []))

    def replace(
        self, rows: DataFrame, before_publish: Hook | None = None, **notes: Any
    ) -> None:
        """Overwrite the whole table with ``rows``."""
        self._publish(self._write(rows, before_publish), lambda folder: False, notes)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[PartitionValue] = (),
        before_publish: Hook | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any others listed in ``partitions``."""
        new_folders = self._write(rows, before_publish)
        replaced_partitions = _partition_names(partitions) | set(
            map(_parse_partition_name, new_folders)
        )
        self._publish(
            new_folders,
            lambda folder: _parse_partition_name(folder) not in replaced_partitions,
            notes,
        )

    def append(
        self, rows: DataFrame, before_publish: Hook | None = None, **notes: Any
    ) -> None:
        """Append ``rows`` to the table."""
        self._publish(self._write(rows, before_publish), lambda folder: True, notes)

    def draft(self, rows: DataFrame) -> list[str]:
        """Stage ``rows`` without committing, and return the folders to pass to :meth:`replace_by_draft`."""
        return self._write(rows, None)

    def replace_by_draft(self, staged_folders: list[str]) -> None:
        """Overwrite the table with the folders staged by :meth:`draft`. This is idempotent and runs no Spark job."""
        self._publish(staged_folders, lambda folder: False, {})

    def compact(
        self, max_writes: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite partitions that span more than ``max_writes`` writes, applying ``merge_fn`` to their rows."""
        write_counts = Counter(map(_parse_partition_name, self._folders()))
        if fragmented := [
            folder
            for folder in self._folders()
            if write_counts[_parse_partition_name(folder)] > max_writes
        ]:
            self._publish(
                self._write(merge_fn(self._scan(fragmented)), None),
                lambda folder: folder not in fragmented,
                {},
            )

    def superseded(self) -> list[str]:
        """Return the paths of failed writes and of overwritten writes or partitions. Call only while no job is writing."""
        active_folders, candidates = set(self._folders()), []
        active_writes = {folder.split("/")[0] for folder in active_folders}
        for write_folder in (
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith("write=")
        ):
            candidates += (
                self._parts(write_folder)
                if write_folder in active_writes
                else [write_folder]
            )
        return [
            f"{self.path}/{folder}"
            for folder in candidates
            if folder not in active_folders
        ]

    def _parts(self, write_folder: str) -> list[str]:
        """List the folders of one write that can be committed and replaced independently."""
        if not self.partition_by:
            return [write_folder]
        return [
            f"{write_folder}/{name}"
            for name in Folder(self.spark, f"{self.path}/{write_folder}").names()
            if "=" in name
        ]

    def _state(self) -> dict[str, Any]:
        with self._lock:
            return self._manifest.read()

    def _folders(self) -> list[str]:
        return self._state().get("folders", [])

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        if self.partition_by:
            reader = reader.option("basePath", self.path)
        rows = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return rows.selectExpr(*map(quoted, self.schema.names))

    def _write(self, rows: DataFrame, before_publish: Hook | None) -> list[str]:
        write_folder = (
            f"write={datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        rows = conform(rows, self.schema)
        if self.rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        write_partitioned(rows, f"{self.path}/{write_folder}", self.partition_by)
        new_folders = self._parts(write_folder)
        if before_publish:
            before_publish(self._scan(new_folders))
        return new_folders

    def _publish(
        self,
        new_folders: list[str],
        should_retain: Callable[[str], bool],
        notes: dict[str, Any],
    ) -> None:
        with self._lock:
            self._manifest.update(
                folders=[folder for folder in self._folders() if should_retain(folder)]
                + new_folders,
                last_write=new_folders,
                notes=self.notes | notes,
                partition_by=self.partition_by,
                schema=self.schema.jsonValue(),
            )


class QuarantiningTable(Table):
    """A table that stores rejected rows in quarantine subpartitions.

    Rows are written with a ``status``. Any status other than ``'loaded'`` routes a row to quarantine
    folders, which :meth:`read` never scans. Validation therefore runs once, and loaded and rejected
    rows are committed atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        rebalance: bool = False,
    ):
        storage_schema = build_schema(schema, status=TEXT, quarantined=FLAG)
        super().__init__(
            spark,
            path,
            storage_schema,
            [*partition_by[:1], "quarantined", *partition_by[1:]],
            rebalance,
        )

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the loaded rows, excluding quarantined ones."""
        return (
            super()
            .read(partitions)
            .where("NOT quarantined")
            .drop("status", "quarantined")
        )

    def quarantine(
        self, partitions: Iterable[PartitionValue] | None = None
    ) -> DataFrame:
        """Read the quarantined rows, with the rejection reason in ``status``."""
        return super().read(partitions).where("quarantined").drop("quarantined")

    def delivered(
        self, partitions: Iterable[PartitionValue] | None = None
    ) -> DataFrame:
        """Read both loaded and quarantined rows, with their ``status``."""
        return super().read(partitions).drop("quarantined")

    def days_within(self, partition: PartitionValue) -> list[date]:
        """Return the non-null subpartition dates of a partition's loaded rows, using folder names only."""
        folders = (
            folder
            for folder in self._folders()
            if _parse_partition_name(folder) in _partition_names([partition])
        )
        listings = (
            Folder(self.spark, f"{self.path}/{folder}/quarantined=false").names()
            for folder in folders
        )
        names = {
            _parse_partition_name(name)
            for listing in listings
            for name in listing
            if "=" in name
        }
        return sorted(map(date.fromisoformat, names - {_NULL_PARTITION}))

    def _write(self, rows: DataFrame, before_publish: Hook | None) -> list[str]:
        return super()._write(
            rows.withColumn("quarantined", col("status") != LOADED), before_publish
        )


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite the table at ``path`` with ``rows``, and return the stored rows."""
    table = Table(rows.sparkSession, path, build_schema(rows.schema), partition_by)
    table.replace(rows)
    return table.read()


def _parse_partition_name(folder: str) -> str:
    return folder.rpartition("=")[2]


def _partition_names(values: Iterable[PartitionValue]) -> set[str]:
    return {_NULL_PARTITION if value is None else str(value) for value in values}
