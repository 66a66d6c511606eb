"""Running aggregates of the transaction stream, upserted into tables for lookups.

Both are streaming aggregations in update mode: tasks pre-aggregate, so a hot card or terminal
sends only a few rows to the state store. They have no watermark, because late rows must still be counted.
Use the RocksDB state store if the state exceeds executor memory.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, struct, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, StructType

from fraudmart.functions.operations import is_rejected
from fraudmart.functions.times import truncate_to_hour
from fraudmart.operators.merge import MAX_WRITES, get_latest_rows
from fraudmart.rules.timeline import ORDER_COLUMNS, filter_card_events
from fraudmart.schemas import COUNT, DATE, TEXT, TIME, build_schema
from fraudmart.sources.tables import Table
from fraudmart.streaming.job import StreamJob


class UpsertedAggregate(StreamJob):
    """A merge-on-read aggregate: changed groups are appended with their batch ID, and reads return the latest row per key.

    A partition is compacted to drop superseded rows once many micro-batches have appended to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        partition_column: str,
    ):
        super().__init__(spark, root)
        self.table = Table(
            spark,
            f"{root}/groups",
            build_schema(schema, batch_id=COUNT),
            [partition_column],
            rebalance=True,
        )
        self._key = key

    @abstractmethod
    def aggregate(self, transactions: DataFrame) -> DataFrame:
        """Aggregate ``transactions`` into the table's columns."""

    def writer(self, transactions: DataFrame) -> DataStreamWriter:
        return self._for_each_batch(
            self.aggregate(transactions), self._store
        ).outputMode("update")

    def result(self) -> DataFrame:
        return self._latest(self.table.read()).drop(
            "batch_id", *self.table.partition_by
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        return get_latest_rows(rows, self._key, "batch_id")

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        # A retried micro-batch must be evaluated for its state to be committed; its rows are deduplicated on read.
        self.table.append(updates.withColumn("batch_id", lit(batch_id)))
        self.table.compact(MAX_WRITES, self._latest)


class TerminalRejectRates(UpsertedAggregate):
    """Tracks the row count, rejection count and rejection rate per terminal in hourly tumbling windows."""

    SCHEMA = build_schema(
        terminal=TEXT,
        window_start=TIME,
        n_rows=COUNT,
        rejects=COUNT,
        reject_rate=DoubleType(),
        event_dt=DATE,
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, root, self.SCHEMA, ["terminal", "window_start"], "event_dt"
        )

    def aggregate(self, transactions: DataFrame) -> DataFrame:
        return (
            transactions.where("terminal IS NOT NULL AND transaction_date IS NOT NULL")
            .groupBy(
                "terminal", truncate_to_hour("transaction_date").alias("window_start")
            )
            .agg(count("*").alias("n_rows"), count_if(is_rejected()).alias("rejects"))
            .selectExpr(
                "*",
                "rejects / n_rows AS reject_rate",
                "to_date(window_start) AS event_dt",
            )
        )


class CardStatus(UpsertedAggregate):
    """Tracks each card's latest operation by event time, along with its row and rejection counts.

    The table is hash-partitioned by card into ``num_buckets`` buckets, so a lookup scans only one.
    The bucket count must stay the same for the lifetime of the job.
    """

    SCHEMA = build_schema(
        card_num=TEXT,
        last_ts=TIME,
        last_terminal=TEXT,
        last_result=TEXT,
        n_rows=COUNT,
        rejects=COUNT,
        bucket=COUNT,
    )

    def __init__(self, spark: SparkSession, root: str, num_buckets: int = 8):
        super().__init__(spark, root, self.SCHEMA, ["card_num"], "bucket")
        self._buckets = num_buckets

    def aggregate(self, transactions: DataFrame) -> DataFrame:
        per_card = filter_card_events(transactions).groupBy("card_num")
        per_card = per_card.agg(
            F.max(struct(*ORDER_COLUMNS)).alias("last"),
            count("*").alias("n_rows"),
            count_if(is_rejected()).alias("rejects"),
        )
        return per_card.selectExpr(
            "card_num",
            "last.transaction_date AS last_ts",
            "last.terminal AS last_terminal",
            "last.oper_result AS last_result",
            "n_rows",
            "rejects",
            f"pmod(xxhash64(card_num), {self._buckets}) AS bucket",
        )

    def of_card(self, card_num: str) -> DataFrame:
        """Look up the stored status of one card."""
        bucket = pmod(xxhash64(lit(card_num)), lit(self._buckets))
        rows = self.table.read().where(
            (col("bucket") == bucket) & (col("card_num") == card_num)
        )
        return self._latest(rows).drop("batch_id", "bucket")
