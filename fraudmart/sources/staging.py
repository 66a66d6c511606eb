"""Read the bank's dimension tables, daily feeds and office files from the staging folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fraudmart import schemas
from fraudmart.operators.frames import union_all
from fraudmart.sources.files import (
    FolderTextSource,
    PackedTextSource,
    TextSource,
    file_fingerprint,
    read_binary_files,
    filter_by_paths,
)
from fraudmart.sources.filesystem import Folder

TABLE_SCHEMAS = {
    "bank_clients": schemas.CLIENTS,
    "bank_accounts": schemas.ACCOUNTS,
    "bank_cards": schemas.CARDS,
    "card_transactions": schemas.TRANSACTIONS,
    "terminal_snapshots": schemas.SNAPSHOTS,
    "passport_blacklist": schemas.BLACKLIST,
    "fraud_reviews": schemas.REVIEWS,
    "transaction_files": schemas.TEXT_FILES,
    "workbook_files": schemas.BINARY_FILES,
    "late_transaction_files": schemas.TEXT_FILES,
    "late_workbook_files": schemas.BINARY_FILES,
}
TRANSACTION_FILE_NAMES = "transactions_*.txt"
WORKBOOK_NAMES = "*.xlsx"


@dataclass(frozen=True)
class Staging:
    """A folder of Parquet inputs named ``<table>.parquet``, each of which must have its declared columns.

    Office files may be packed into ``(file_path, content)`` tables or stored as individual files anywhere
    under the folder. If ``late`` is set, late-arriving files from the ``late_<table>`` tables are merged
    into the packed files, replacing any with the same path.
    """

    spark: SparkSession
    folder: str
    late: bool = False
    _checked: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @property
    def clients(self) -> DataFrame:
        return self._read("bank_clients")

    @property
    def accounts(self) -> DataFrame:
        return self._read("bank_accounts")

    @property
    def cards(self) -> DataFrame:
        return self._read("bank_cards")

    @property
    def transactions(self) -> DataFrame:
        return self._read("card_transactions")

    @property
    def snapshots(self) -> DataFrame:
        return self._read("terminal_snapshots")

    @property
    def blacklist(self) -> DataFrame:
        return self._read("passport_blacklist")

    @property
    def reviews(self) -> DataFrame:
        return self._read("fraud_reviews")

    @property
    def transaction_files(self) -> TextSource:
        return self.text_files(TRANSACTION_FILE_NAMES)

    @property
    def workbook_files(self) -> DataFrame:
        if self._holds("workbook_files"):
            return self._packed("workbook_files")
        return read_binary_files(self.spark, self.folder, WORKBOOK_NAMES)

    def text_files(self, pattern: str) -> TextSource:
        """Return all packed text files if present, otherwise the files in the folder matching the glob ``pattern``."""
        if self._holds("transaction_files"):
            return PackedTextSource(self._packed("transaction_files"))
        return FolderTextSource.read(self.spark, self.folder, pattern)

    def feed_stamps(self) -> DataFrame:
        """Return each staged feed's ``batch_date`` values with the fingerprint (``stamp``) of each source file."""
        feeds = "card_transactions", "terminal_snapshots", "passport_blacklist"
        return union_all(
            self._read(table_name).select("batch_date", file_fingerprint())
            for table_name in feeds
        )

    def file_stamps(self) -> DataFrame:
        """Return each office ``file_path`` with its fingerprint (``stamp``), or that of its Parquet file if packed."""
        fingerprints = []
        for table_name, pattern in ("transaction_files", TRANSACTION_FILE_NAMES), (
            "workbook_files",
            WORKBOOK_NAMES,
        ):
            if self._holds(table_name):
                fingerprints += [
                    delivery.select("file_path", file_fingerprint())
                    for delivery in self._deliveries(table_name)
                ]
            else:
                fingerprints.append(
                    FolderTextSource.read(self.spark, self.folder, pattern)
                    .digests()
                    .toDF("file_path", "stamp")
                )
        return union_all(fingerprints)

    def _packed(self, table_name: str) -> DataFrame:
        files, *late_deliveries = self._deliveries(table_name)
        return (
            filter_by_paths(files, late_deliveries[0], "left_anti").unionByName(
                late_deliveries[0]
            )
            if late_deliveries
            else files
        )

    def _deliveries(self, table_name: str) -> list[DataFrame]:
        table_names = (
            [table_name, f"late_{table_name}"]
            if self.late and self._holds(f"late_{table_name}")
            else [table_name]
        )
        return list(map(self._read, table_names))

    def _holds(self, table_name: str) -> bool:
        return Folder(self.spark, self.folder).holds(f"{table_name}.parquet")

    def _read(self, table_name: str) -> DataFrame:
        path = f"{self.folder}/{table_name}.parquet"
        if table_name not in self._checked:
            # Fail fast: Spark would read a missing column as nulls, and the fraud rules would silently match nothing.
            actual_columns = {
                name.lower() for name in self.spark.read.parquet(path).columns
            }
            if missing_columns := [
                name
                for name in TABLE_SCHEMAS[table_name].names
                if name not in actual_columns
            ]:
                raise ValueError(
                    f"{table_name} in {self.folder} lacks the columns {missing_columns}"
                )
            self._checked.add(table_name)
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
