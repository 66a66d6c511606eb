"""Tables derived from the feeds and updated incrementally with each batch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from fraudmart.operators.frames import count_by_source
from fraudmart.operators.merge import MergeOnReadTable
from fraudmart.rules.timeline import with_event_day
from fraudmart.schemas import DATE, OPERATION, TEXT, TRANSACTIONS, build_schema
from fraudmart.sources.tables import Table
from fraudmart.warehouse.loads import filter_by_batch_dates


class LatestTransactions:
    """A merge-on-read table holding the latest record for each transaction id.

    The entire row is taken from the latest batch; ties within a batch resolve to the greatest row. A merge
    inserts new ids and stores the few updates separately, so existing data is not rewritten. Merges are
    idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = build_schema(TRANSACTIONS, first_batch_date=DATE)
        tables = (
            Table(spark, f"{root}/{name}", schema, ["first_batch_date"])
            for name in ("first", "corrections")
        )
        self.table = MergeOnReadTable(*tables, "transaction_id", self._winners)
        self.without_id = Table(
            spark, f"{root}/without_id", TRANSACTIONS, ["batch_date"]
        )

    def merge(self, transactions: DataFrame, day: date) -> None:
        """Upsert the batch for ``day`` and quarantine rows with a null id. The batch should be cheap to read."""
        batch = filter_by_batch_dates(transactions, [day])
        self.without_id.replace_partitions(batch.where("transaction_id IS NULL"), [day])
        self.table.merge(
            batch.where("transaction_id IS NOT NULL").withColumn(
                "first_batch_date", col("batch_date")
            )
        )

    @staticmethod
    def _winners(df: DataFrame) -> DataFrame:
        sort_key = struct(
            "batch_date",
            *(name for name in OPERATION.names if name != "transaction_id"),
        )
        latest = df.groupBy("transaction_id").agg(
            F.max(sort_key).alias("_winner"),
            F.min("first_batch_date").alias("first_batch_date"),
        )
        return latest.select("transaction_id", "_winner.*", "first_batch_date")


class BlacklistRegister:
    """A table with one row per blacklisted passport. Passports missing from later batches are retained.

    A batch can update any passport, however long ago it was listed, so each merge rewrites the whole table.
    """

    SCHEMA = build_schema(
        passport_num=TEXT, listed_from=DATE, first_batch_date=DATE, last_batch_date=DATE
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, self.SCHEMA)

    def merge(self, blacklist: DataFrame, day: date) -> None:
        """Upsert the entries from the batch for ``day``."""
        entries = filter_by_batch_dates(blacklist, [day]).where(
            "passport_num IS NOT NULL"
        )
        updates = entries.selectExpr(
            "passport_num",
            "date_bl AS listed_from",
            "batch_date AS first_batch_date",
            "batch_date AS last_batch_date",
        )
        self.table.replace(self._spans(self.table.read().unionByName(updates)))

    def read(self) -> DataFrame:
        """Return the register, flagging listings that start before their first batch date as ``backdated``."""
        return self.table.read().withColumn(
            "backdated", expr("(listed_from < first_batch_date) IS TRUE")
        )

    @staticmethod
    def _spans(df: DataFrame) -> DataFrame:
        return df.groupBy("passport_num").agg(
            F.min("listed_from").alias("listed_from"),
            F.min("first_batch_date").alias("first_batch_date"),
            F.max("last_batch_date").alias("last_batch_date"),
        )


def write_partitioned_by_event_day(transactions: DataFrame, path: str) -> DataFrame:
    """Write transactions partitioned by event date, then batch date, to allow partition pruning on either."""
    schema = build_schema(TRANSACTIONS, event_dt=DATE)
    table = Table(transactions.sparkSession, path, schema, ["event_dt", "batch_date"])
    table.replace(with_event_day(transactions))
    return table.read()


def store_by_event_day(transactions: DataFrame, path: str) -> Table:
    """Compact transactions, including late-arriving rows, into evenly sized files partitioned by event date.

    The output replaces the existing table only if its row count for each date matches the input.
    """
    table = Table(
        transactions.sparkSession,
        path,
        build_schema(TRANSACTIONS, event_dt=DATE),
        ["event_dt"],
        rebalance=True,
    )
    source_df = with_event_day(transactions)

    def validate_row_counts(written_df: DataFrame) -> None:
        counts = count_by_source(
            {"expected": source_df, "written": written_df}, ["event_dt"]
        )
        if mismatches := counts.where("expected != written").collect():
            raise RuntimeError(
                f"row counts differ, so {path} was left as it was: {mismatches}"
            )

    table.replace(source_df, before_publish=validate_row_counts)
    return table
