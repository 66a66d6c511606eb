"""Stream from landing folders, and replay stored feeds through them to backfill a streaming job."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, unix_date
from pyspark.sql.types import StructType

from fraudmart.session import run_concurrently, write_partitioned
from fraudmart.sources.files import MAX_FILE_AGE
from fraudmart.sources.filesystem import Folder
from fraudmart.streaming.job import StreamJob


def read_landing(
    spark: SparkSession, folder: str, schema: StructType, max_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under ``folder``, reading about ``max_bytes`` per micro-batch."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    )
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(folder)


def delivery_no_by_batch_date(days_per_delivery: int = 1) -> Column:
    """Return delivery numbers that replay a feed in ``batch_date`` order, ``days_per_delivery`` days at a time."""
    return floor(unix_date("batch_date") / days_per_delivery)


def replay(
    job: StreamJob, *feeds: DataFrame, delivery_no: Column | None = None
) -> DataFrame:
    """Replay stored ``feeds`` through a ``job``, one input stream per feed, and return its result.

    Each feed is partitioned in one scan by the integer ``delivery_no``, by default one per batch date. Deliveries
    then land in order, and after each one the job resumes from its checkpoint and processes all available data.
    The landing folders are under the job's root, so a repeated replay resumes the job and delivers only rows
    that have not landed yet.
    """
    spark = job.spark
    staging_root = f"{job.root}/waiting-{uuid.uuid4().hex}"
    delivery_no = delivery_no_by_batch_date() if delivery_no is None else delivery_no
    staging_folders = [
        Folder(spark, f"{staging_root}/{index}") for index in range(len(feeds))
    ]
    landing_folders = [
        Folder(spark, f"{job.root}/landing-{index}") for index in range(len(feeds))
    ]

    def stage_feed(feed: DataFrame, staging: Folder, landing: Folder) -> None:
        landing.create()
        if landing.names():
            feed = feed.exceptAll(
                spark.read.schema(feed.schema).parquet(
                    landing.path, recursiveFileLookup=True
                )
            )
        write_partitioned(
            feed.withColumn("delivery", delivery_no), staging.path, ["delivery"]
        )

    run_concurrently(
        spark,
        *(
            partial(stage_feed, *args)
            for args in zip(feeds, staging_folders, landing_folders)
        ),
    )
    delivery_numbers = {
        int(name.partition("=")[2])
        for staging in staging_folders
        for name in staging.names()
        if "=" in name
    }
    for number in sorted(delivery_numbers or {0}):
        for staging, landing in zip(staging_folders, landing_folders):
            if staging.holds(f"delivery={number}"):
                staging.move(
                    f"delivery={number}", f"{landing.path}/{number}-{uuid.uuid4().hex}"
                )
        job.catch_up(
            *(
                read_landing(spark, landing.path, feed.schema)
                for feed, landing in zip(feeds, landing_folders)
            )
        )
    return job.result()
