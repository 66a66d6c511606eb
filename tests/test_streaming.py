"""Streaming jobs produce the same result regardless of micro-batch boundaries or where they fail."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, lit

from fraudmart.plans import files, streams
from fraudmart.plans.inputs import Inputs
from fraudmart.sources.tables import Table
from fraudmart.streaming import alerts, ingest, monitors
from fraudmart.streaming.job import StreamJob
from fraudmart.streaming.landing import delivery_no_by_batch_date, read_landing, replay
from fraudmart.warehouse.catalog import Warehouse
from fraudmart.warehouse.cycle import initialise_warehouse, run_from_feeds
from fraudmart.warehouse.feeds import StagedFeeds
from tests import worked_example
from tests.support import (
    HEADER,
    assert_matches_sql_definition,
    collect_multiset,
    collect_warehouse_rows,
    march,
    write_bank_tables,
)

FEED_NAMES = list(worked_example.FEEDS)

# Maps each SQL definition name to a factory that returns the job and its input feeds.
JOBS = {
    "stream_invalid_account": lambda inputs, root: (
        alerts.ExpiredAccountAlerts(inputs.spark, root, inputs.holders),
        inputs.transactions,
    ),
    "stream_blacklist_hits": lambda inputs, root: (
        alerts.BlacklistAlerts(inputs.spark, root, inputs.holders),
        inputs.transactions,
        inputs.blacklist,
    ),
    "stream_city_change": lambda inputs, root: (
        alerts.CityChangeAlerts(inputs.spark, root, inputs.history),
        inputs.transactions,
    ),
    "stream_reject_burst": lambda inputs, root: (
        alerts.RejectBurstAlerts(inputs.spark, root),
        inputs.transactions,
    ),
    "stream_distinct_transactions": lambda inputs, root: (
        ingest.TransactionDeduplicator(inputs.spark, root),
        inputs.transactions,
    ),
    "stream_terminal_rejects": lambda inputs, root: (
        monitors.TerminalRejectRates(inputs.spark, root),
        inputs.transactions,
    ),
    "stream_card_status": lambda inputs, root: (
        monitors.CardStatus(inputs.spark, root),
        inputs.transactions,
    ),
    "stream_transaction_files": lambda inputs, root: (
        ingest.TransactionFileLoader(
            Warehouse.create(inputs.spark, root), inputs.cards
        ),
        inputs.transaction_files.files,
    ),
}


def crash_after_each_table_write(monkeypatch, job: StreamJob) -> None:
    """In every run, inject one failure right after each table is published, then restart the job."""
    original_publish = Table._publish
    original_catch_up = job.catch_up
    crashed_paths = set()

    def publish_and_crash(table, *args):
        original_publish(table, *args)
        if table.path not in crashed_paths:
            crashed_paths.add(table.path)
            raise RuntimeError("made-up crash")

    def catch_up_with_restarts(*inputs):
        crashed_paths.clear()
        while True:
            try:
                return original_catch_up(*inputs)
            except StreamingQueryException as exc:
                assert "made-up crash" in str(exc)

    monkeypatch.setattr(Table, "_publish", publish_and_crash)
    monkeypatch.setattr(job, "catch_up", catch_up_with_restarts)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_out_of_order_rows_and_crashes(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    job, *feeds = JOBS[name](Inputs(spark, odd_dir), str(tmp_path))
    crash_after_each_table_write(monkeypatch, job)
    assert_matches_sql_definition(
        replay(job, *feeds, delivery_no=expr("pmod(xxhash64(*), 2)")), odd_dir, name
    )


@pytest.mark.parametrize(
    "name", ["stream_city_change", "stream_reject_burst", "stream_blacklist_hits"]
)
def test_job_handles_multiple_batch_dates_per_delivery(spark, odd_dir, tmp_path, name):
    job, *feeds = JOBS[name](Inputs(spark, odd_dir), str(tmp_path))
    assert_matches_sql_definition(
        replay(job, *feeds, delivery_no=delivery_no_by_batch_date(3)), odd_dir, name
    )


def test_daily_cycle_waits_for_complete_input_and_previous_day(spark, tmp_path):
    inputs = Inputs(spark, worked_example.write_as_tables(tmp_path / "in"))
    job = ingest.DailyCycleStream(initialise_warehouse(inputs, f"{tmp_path}/warehouse"))
    is_delayed = expr("batch_date = '2021-03-02' AND terminal_id < 'T4'")
    markers_df = ingest.build_completion_markers(StagedFeeds.of(inputs))
    feeds = [
        inputs.transactions,
        inputs.snapshots.where(~is_delayed),
        inputs.blacklist,
        markers_df,
    ]
    for index, feed in enumerate(feeds):
        feed.write.parquet(f"{tmp_path}/landing{index}")
    landing_streams = [
        read_landing(spark, f"{tmp_path}/landing{index}", feed.schema)
        for index, feed in enumerate(feeds)
    ]

    job.catch_up(*landing_streams)
    assert job.warehouse.complete_days() == [march(1)]
    assert job.warehouse.history.read().where("deleted_flg = 1").isEmpty()

    inputs.snapshots.where(is_delayed).write.mode("append").parquet(
        f"{tmp_path}/landing1"
    )
    restarted_job = ingest.DailyCycleStream(Warehouse(spark, f"{tmp_path}/warehouse"))
    restarted_job.catch_up(*landing_streams)
    assert_matches_sql_definition(restarted_job.result(), inputs.folder, "daily_cycle")


def test_redelivered_rows_reprocess_day_without_masking_missing_terminal(
    spark, tmp_path, caplog
):
    transactions, snapshots, blacklist = worked_example.FEEDS.values()
    inputs = Inputs(spark, worked_example.write_as_tables(tmp_path / "sealed"))
    job = ingest.DailyCycleStream(initialise_warehouse(inputs, f"{tmp_path}/out"))
    markers_df = ingest.build_completion_markers(StagedFeeds.of(inputs))

    def deliver_feeds(name, *feeds):
        delivery = Inputs(
            spark,
            write_bank_tables(
                tmp_path / name,
                **worked_example.DIMENSIONS,
                **dict(zip(FEED_NAMES, feeds)),
            ),
        )
        replay(
            job,
            delivery.transactions,
            delivery.snapshots,
            delivery.blacklist,
            markers_df,
            delivery_no=lit(0),
        )
        return delivery.folder

    # Day 2 has an extra transaction. On day 3, one terminal is duplicated and another is missing.
    deliver_feeds(
        "first",
        [*transactions, transactions[4]],
        [*snapshots[:-1], snapshots[2]],
        blacklist,
    )
    assert job.warehouse.complete_days() == [march(1), march(2)]
    assert (
        job.blocked_days() == {march(3): "n_terminals is 5 of 6"}
        and "2021-03-03 is blocked" in caplog.text
    )

    complete_dir = deliver_feeds(
        "second",
        [*transactions, transactions[4], transactions[18]],
        [*snapshots, snapshots[2]],
        blacklist,
    )
    assert job.blocked_days() == {}
    assert collect_warehouse_rows(job.warehouse) == collect_warehouse_rows(
        run_from_feeds(spark, complete_dir, f"{tmp_path}/fresh")
    )


def test_streaming_raw_files_of_any_size_matches_batch_load(spark, tmp_path):
    session = spark.newSession()
    input_dir = worked_example.write_as_raw_files(tmp_path / "in")
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "100")
    for path, text in {
        "[a] {b}/transactions_02032021.txt": f"{HEADER}\n1",
        "c/transactions_03032021.txt": "",
    }.items():
        Path(input_dir, path).parent.mkdir()
        Path(input_dir, path).write_text(text)
        streamed_df = streams.stream_transaction_files(
            session, input_dir, f"{tmp_path}/out"
        )
    assert (
        collect_multiset(streamed_df)
        == collect_multiset(files.load_transaction_files(spark, input_dir))
        and streamed_df.count() == 27
    )
    log_df = Warehouse(
        spark, f"{tmp_path}/out/streamed_file_warehouse"
    ).transaction_file_log.read()
    assert collect_multiset(log_df.drop("run_ts")) == collect_multiset(
        files.audit_transaction_files(spark, input_dir)
    )


@pytest.mark.parametrize("name", ["stream_card_status", "stream_invalid_account"])
def test_job_processes_one_day_per_batch_and_resumes_from_checkpoint(
    spark, tmp_path, name
):
    transactions = worked_example.FEEDS["card_transactions"]
    run_job = getattr(streams, name)
    initial_rows = [row for row in transactions[1:] if row[-1] < march(3)]
    run_job(
        spark,
        write_bank_tables(
            tmp_path / "early",
            **worked_example.DIMENSIONS,
            card_transactions=initial_rows,
        ),
        f"{tmp_path}/out",
    )
    input_dir = worked_example.write_as_tables(tmp_path / "all")
    assert_matches_sql_definition(
        run_job(spark, input_dir, f"{tmp_path}/out"), input_dir, name
    )
    assert len(list(tmp_path.glob("out/*/checkpoint/commits/[0-9]"))) == 4


def test_card_status_lookup_returns_single_card(spark, tmp_path):
    inputs = Inputs(spark, worked_example.write_as_tables(tmp_path / "in"))
    job = monitors.CardStatus(spark, f"{tmp_path}/out")
    replay(job, inputs.transactions, delivery_no=lit(0))
    assert collect_multiset(job.of_card("K8")) == {
        ("K8", march(3, "10:30:00"), "T1", "SUCCESS", 9, 7): 1
    }
