"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fraudmart.sources.tables import Hook, Table


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables together under ``root``.

    To resume after a stop, recreate the job with the same ``root``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer for the input streams. The caller sets the trigger and starts it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.writer(*streams).trigger(availableNow=True).start().awaitTermination()

    def _checkpointed(self, rows: DataFrame) -> DataStreamWriter:
        return rows.writeStream.option("checkpointLocation", f"{self.root}/checkpoint")

    def _for_each_batch(
        self, rows: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        return self._checkpointed(rows).foreachBatch(process_batch)


def append_once(
    table: Table, rows: DataFrame, batch_id: int, before_publish: Hook | None = None
) -> None:
    """Append a micro-batch idempotently, skipping it if it was already committed before a restart."""
    if table.notes.get("stream_batch", -1) < batch_id:
        table.append(rows, before_publish, stream_batch=batch_id)
