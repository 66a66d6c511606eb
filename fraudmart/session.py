"""Session settings, shared scratch space and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# These settings affect performance and task balance only, not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Without this, Spark reports average block sizes above 2,000 partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The streaming aggregations never evict groups, so their state must be able to spill to disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The daily job reuses a few hundred generated classes for every day; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Each application has a single user, so tasks do not need per-session class loaders or compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# On a shared mount, Hadoop writes a checksum file for each file and spawns several processes to set permissions
# on both. Parquet already has its own checksums. Other file systems ignore these options.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_ROW_GROUP_SIZE_CONF = "parquet.block.size"
_ROW_GROUP_BYTES = 1 << 22


def session_builder(app_name: str = "fraudmart") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fraudmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/fraudmart/{label}-{uuid.uuid4().hex}"


def write_partitioned(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``rows`` as Parquet, partitioned by ``partition_by``.

    By default, Spark sorts each task's rows by partition and spills them. Unless the session sets its own limit,
    each task instead keeps up to 32 file writers open and sorts only the rows remaining beyond that limit.

    Sorted input produces few files per partition, and a row group cannot be split across tasks. Row groups are
    therefore kept small, unless the session sets a size, so that all cores can read one partition in parallel.
    """
    conf = rows.sparkSession.conf
    if conf.get(_MAX_FILE_WRITERS_CONF, None) is None:
        conf.set(_MAX_FILE_WRITERS_CONF, "32")
    row_group_size = conf.get(_ROW_GROUP_SIZE_CONF, None) or conf.get(
        f"spark.hadoop.{_ROW_GROUP_SIZE_CONF}", str(_ROW_GROUP_BYTES)
    )
    rows.write.option(_ROW_GROUP_SIZE_CONF, row_group_size).partitionBy(
        *partition_by
    ).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, so they are computed only once.

    The copy survives executor loss and gives downstream plans accurate size statistics and column pruning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.options(**_NO_CHECKSUM_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with a reliable checkpoint in the shared directory."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently to use task slots that would otherwise be idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
