"""Streaming jobs, each backfilled by replaying an input directory ``days`` batches at a time.

Rerunning a job with the same ``output_dir`` resumes it and processes only new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from fraudmart.plans.inputs import Inputs, output_path
from fraudmart.sources.files import PackedTextSource
from fraudmart.streaming import alerts, ingest, monitors
from fraudmart.streaming.landing import delivery_no_by_batch_date, replay
from fraudmart.warehouse.catalog import Warehouse
from fraudmart.warehouse.cycle import initialise_warehouse
from fraudmart.warehouse.feeds import StagedFeeds


def stream_daily_cycle(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, days: int = 1
) -> DataFrame:
    """Trigger the daily job once each day's feeds are complete, and return its report."""
    inputs = Inputs(spark, input_dir)
    job = ingest.DailyCycleStream(
        initialise_warehouse(
            inputs, output_path(spark, output_dir, "streamed_warehouse")
        )
    )
    feeds = inputs.transactions, inputs.snapshots, inputs.blacklist
    return replay(
        job,
        *feeds,
        ingest.build_completion_markers(StagedFeeds(*feeds)),
        delivery_no=delivery_no_by_batch_date(days),
    )


def stream_transaction_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each transaction file exactly once as it lands, regardless of arrival order."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse.create(
        spark, output_path(spark, output_dir, "streamed_file_warehouse")
    )
    if isinstance(source := inputs.transaction_files, PackedTextSource):
        job = ingest.TransactionFileLoader(warehouse, inputs.cards)
        return replay(
            job, source.files, delivery_no=(xxhash64("file_path") >= 0).cast("int")
        )
    job = ingest.LandingFileLoader(warehouse, input_dir, inputs.cards)
    job.catch_up(job.arrivals())
    return job.result()


def stream_distinct_transactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, days: int = 1
) -> DataFrame:
    """Deduplicate redelivered records in the transaction stream."""
    job = ingest.TransactionDeduplicator(
        spark, output_path(spark, output_dir, "distinct_transactions")
    )
    return replay(
        job,
        Inputs(spark, input_dir).transactions,
        delivery_no=delivery_no_by_batch_date(days),
    )


def stream_invalid_account(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, days: int = 1
) -> DataFrame:
    """Emit alerts for transactions on expired accounts as they arrive."""
    inputs = Inputs(spark, input_dir)
    job = alerts.ExpiredAccountAlerts(
        spark, output_path(spark, output_dir, "account_alerts"), inputs.holders
    )
    return replay(job, inputs.transactions, delivery_no=delivery_no_by_batch_date(days))


def stream_blacklist_hits(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, days: int = 1
) -> DataFrame:
    """Join transactions to blacklist entries, including entries that arrive after the matching transactions."""
    inputs = Inputs(spark, input_dir)
    job = alerts.BlacklistAlerts(
        spark, output_path(spark, output_dir, "blacklist_alerts"), inputs.holders
    )
    return replay(
        job,
        inputs.transactions,
        inputs.blacklist,
        delivery_no=delivery_no_by_batch_date(days),
    )


def stream_city_change(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, days: int = 1
) -> DataFrame:
    """Detect rapid city changes across batches, handling late-arriving rows."""
    inputs = Inputs(spark, input_dir)
    job = alerts.CityChangeAlerts(
        spark, output_path(spark, output_dir, "city_alerts"), inputs.history
    )
    return replay(job, inputs.transactions, delivery_no=delivery_no_by_batch_date(days))


def stream_reject_burst(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, days: int = 1
) -> DataFrame:
    """Detect rejection bursts across batches, handling late-arriving rows."""
    job = alerts.RejectBurstAlerts(
        spark, output_path(spark, output_dir, "burst_alerts")
    )
    return replay(
        job,
        Inputs(spark, input_dir).transactions,
        delivery_no=delivery_no_by_batch_date(days),
    )


def stream_terminal_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, days: int = 1
) -> DataFrame:
    """Incrementally update each terminal's hourly rejection rate."""
    job = monitors.TerminalRejectRates(
        spark, output_path(spark, output_dir, "reject_rates")
    )
    return replay(
        job,
        Inputs(spark, input_dir).transactions,
        delivery_no=delivery_no_by_batch_date(days),
    )


def stream_card_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, days: int = 1
) -> DataFrame:
    """Incrementally update each card's latest operation and running counts."""
    job = monitors.CardStatus(spark, output_path(spark, output_dir, "card_status"))
    return replay(
        job,
        Inputs(spark, input_dir).transactions,
        delivery_no=delivery_no_by_batch_date(days),
    )
