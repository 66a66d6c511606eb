"""Test I/O and shuffle costs: few transaction scans, no task skew, and work proportional to batch size."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, expr, lit, sha2, spark_partition_id

from fraudmart.operators.skew import HOT_KEY_ROWS_CONF
from fraudmart.plans import drilldowns, rules
from fraudmart.plans.inputs import Inputs
from fraudmart.rules import corrected, parity
from fraudmart.rules.revision import RecomputeScope
from fraudmart.rules.timeline import (
    filter_by_periods,
    get_neighbouring_periods,
    with_event_day,
)
from fraudmart.schemas import BLACKLIST, TRANSACTIONS
from fraudmart.sources.tables import Table
from fraudmart.streaming import alerts, monitors
from fraudmart.streaming.landing import read_landing
from fraudmart.warehouse.catalog import Warehouse
from fraudmart.warehouse.cycle import DailyCycle, initialise_warehouse
from fraudmart.warehouse.feeds import StagedFeeds
from fraudmart.warehouse.loads import load_transactions
from fraudmart.warehouse.registers import (
    LatestTransactions,
    write_partitioned_by_event_day,
)
from fraudmart.warehouse.restatement import RestatedReport
from tests.support import (
    assert_matches_sql_definition,
    collect_multiset,
    make_df,
    march,
    measure_io_rows,
    measure_shuffle_rows,
    measure_execution_memory,
    write_bank_tables,
)

N_CARDS = 2000
N_DAYS = 20
PER_DAY = 3000
BATCH = 50
N_HISTORY_ROWS = N_DAYS * PER_DAY
LAST_DAY = march(N_DAYS)
NEXT_DAY = march(N_DAYS + 1)


def generate_transactions(spark, start_id: int, count: int):
    """Generate transactions with increasing IDs. One hot card and one hot terminal each account for a third of the rows."""
    return spark.range(start_id, start_id + count, numPartitions=4).selectExpr(
        "lpad(id, 8, '0') AS transaction_id",
        f"TIMESTAMP_NTZ '2021-03-01' + INTERVAL 1 DAY * (id / {PER_DAY}) AS transaction_date",
        "'1' AS amount",
        f"concat('K', if(id % 3 = 0, 0, id % {N_CARDS})) AS card_num",
        "'PAYMENT' AS oper_type",
        "if(id % 100 < 10, 'REJECT', 'SUCCESS') AS oper_result",
        "concat('T', if(id % 3 = 1, 99, id % 20)) AS terminal",
        "to_date(transaction_date) AS batch_date",
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    input_dir = write_bank_tables(
        tmp_path_factory.mktemp("long"),
        skip=["card_transactions"],
        bank_clients=[
            {"client_id": f"C{i}", "passport_num": f"P{i}"} for i in range(100)
        ],
        bank_accounts=[
            (f"A{i}", march(10) if i == 7 else date(2030, 1, 1), f"C{i}")
            for i in range(100)
        ],
        bank_cards=[(f"K{i}", f"A{i % 100}") for i in range(N_CARDS)],
        terminal_snapshots=[
            (f"T{i}", "POS", "North" if i else "South", None, march(1))
            for i in range(20)
        ],
        passport_blacklist=[
            (march(2), "P3", march(1)),
            (march(2), "P3", NEXT_DAY),
            (NEXT_DAY, "P1", NEXT_DAY),
        ],
    )
    generate_transactions(spark, 0, N_HISTORY_ROWS).write.parquet(
        f"{input_dir}/card_transactions.parquet"
    )
    return input_dir


@pytest.fixture
def batch(spark):
    return generate_transactions(spark, N_HISTORY_ROWS, BATCH)


@pytest.fixture
def unaided(spark):
    """Return a session with auto-broadcast and AQE disabled, and a hot-key threshold the skewed card and terminal exceed."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, 5000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.mark.parametrize(
    ("job", "passes"), [(rules.fraud_report, 3), (rules.card_sequence, 4)]
)
def test_hot_card_reads_are_bounded_by_three_scans_plus_hot_key_passes(
    unaided, folder, job, passes
):
    results = []
    rows_read, _ = measure_io_rows(
        unaided, lambda: results.append(job(unaided, folder).checkpoint())
    )
    assert (
        3 * N_HISTORY_ROWS
        < rows_read
        < 3 * N_HISTORY_ROWS + passes * N_HISTORY_ROWS / 3 + N_HISTORY_ROWS / 4
    )
    assert_matches_sql_definition(results[0], folder, job.__name__)


def test_parity_report_uses_one_extra_scan_for_city_ordering(unaided, folder):
    results = []
    rows_read, _ = measure_io_rows(
        unaided, lambda: results.append(rules.fraud_report_parity(unaided, folder))
    )
    assert (
        4 * N_HISTORY_ROWS
        < rows_read
        < 4 * N_HISTORY_ROWS + 6 * N_HISTORY_ROWS / 3 + N_HISTORY_ROWS / 2
    )
    assert_matches_sql_definition(results[0], folder, "fraud_report_parity")


def test_transactions_are_filtered_to_suspects_before_join(unaided, folder):
    inputs = Inputs(unaided, folder)
    hits_df = corrected.find_invalid_account_hits(inputs.transactions, inputs.holders)
    assert len(hits_df.collect()) == 200

    def count_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = (node.children().apply(i) for i in range(node.children().size()))
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(count_shuffle_records, children)
        )

    assert (
        200
        < count_shuffle_records(hits_df._jdf.queryExecution().executedPlan())
        < N_HISTORY_ROWS / 100
    )


def test_hot_keys_are_distributed_across_partitions(unaided, folder):
    inputs = Inputs(unaided, folder)
    expired_holders_df = inputs.holders.withColumn(
        "account_valid_to", lit(date(2000, 1, 1))
    ).where("card_num = 'K0'")
    hot_card_hits_df = corrected.find_invalid_account_hits(
        inputs.transactions, expired_holders_df
    )
    for joined_df in hot_card_hits_df, drilldowns.transactions_at_unknown_terminals(
        unaided, folder
    ):
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            sum(partition_sizes) >= N_HISTORY_ROWS / 3
            and max(partition_sizes) < sum(partition_sizes) / 3
        )


def test_incremental_daily_run_does_not_scan_history(spark, folder, batch, tmp_path):
    inputs = Inputs(spark, folder)
    warehouse = initialise_warehouse(inputs, str(tmp_path))
    history_days = [march(day) for day in range(1, N_DAYS + 1)]
    DailyCycle(warehouse, StagedFeeds.of(inputs)).load(history_days)
    cycle = DailyCycle(
        warehouse, StagedFeeds(batch, inputs.snapshots, inputs.blacklist)
    )
    rows_read, rows_written = measure_io_rows(spark, lambda: cycle.run_day(NEXT_DAY))
    assert rows_read < PER_DAY + 3 * N_CARDS and rows_written < 2 * BATCH


def test_restatement_reads_only_affected_partitions(spark, folder, batch, tmp_path):
    inputs = Inputs(spark, folder)
    report = RestatedReport(spark, str(tmp_path))
    transactions = write_partitioned_by_event_day(
        inputs.transactions.union(batch), f"{tmp_path}/transactions"
    )
    report_args = transactions, inputs.holders, inputs.blacklist, inputs.history
    report.advance_to(LAST_DAY, *report_args)
    rows_read, rows_written = measure_io_rows(
        spark, lambda: report.advance_to(NEXT_DAY, *report_args)
    )
    assert rows_read < 2 * PER_DAY + 3 * N_CARDS and rows_written < 2 * BATCH


def test_merge_writes_only_new_and_updated_ids(spark, batch, tmp_path):
    latest = LatestTransactions(spark, str(tmp_path))
    for day, start_id, count in (march(1), 0, N_HISTORY_ROWS - PER_DAY), (
        LAST_DAY,
        N_HISTORY_ROWS - PER_DAY,
        PER_DAY,
    ):
        latest.merge(
            generate_transactions(spark, start_id, count).withColumn(
                "batch_date", lit(day)
            ),
            day,
        )
    resent_df = generate_transactions(spark, N_HISTORY_ROWS - 5, 5).withColumn(
        "batch_date", lit(NEXT_DAY)
    )
    rows_read, rows_written = measure_io_rows(
        spark, lambda: latest.merge(batch.union(resent_df), NEXT_DAY)
    )
    assert rows_read < 2 * PER_DAY and rows_written == BATCH + 5
    assert latest.table.read().where(col("batch_date") == NEXT_DAY).count() == BATCH + 5


def test_small_micro_batch_has_bounded_io_with_large_history(
    spark, folder, batch, tmp_path
):
    inputs = Inputs(spark, folder)
    inputs.transactions.write.parquet(f"{tmp_path}/transactions")
    inputs.blacklist.write.parquet(f"{tmp_path}/entries")
    transaction_stream = read_landing(
        spark, f"{tmp_path}/transactions", inputs.transactions.schema
    )
    blacklist_stream = read_landing(spark, f"{tmp_path}/entries", BLACKLIST)
    status_job = monitors.CardStatus(spark, f"{tmp_path}/status")
    alerts_job = alerts.BlacklistAlerts(spark, f"{tmp_path}/hits", inputs.holders)
    status_job.catch_up(transaction_stream)
    alerts_job.catch_up(transaction_stream, blacklist_stream)

    # One row arrives weeks late, and the only new blacklist entry repeats an existing passport with a later date.
    late_df = generate_transactions(spark, 1, 1).withColumn(
        "transaction_id", lit("late")
    )
    batch.union(late_df).write.mode("append").parquet(f"{tmp_path}/transactions")
    duplicate_entry_df = make_df(spark, BLACKLIST, [(march(3), "P3", NEXT_DAY)])
    status_job.catch_up(transaction_stream)
    assert status_job.table.read_last_write().count() <= BATCH

    micro_batch_df = (
        batch.union(late_df)
        .drop("batch_date")
        .unionByName(duplicate_entry_df, allowMissingColumns=True)
    )
    rows_read, rows_written = measure_io_rows(
        spark, lambda: alerts_job._process(micro_batch_df, 1)
    )
    assert rows_read < 3 * N_CARDS and rows_written < 2 * BATCH


def test_late_row_neighbour_lookup_does_not_shuffle_history(unaided):
    hour, results = timedelta(hours=1), []
    neighbours_df = filter_by_periods(
        generate_transactions(unaided, 0, N_HISTORY_ROWS),
        get_neighbouring_periods(generate_transactions(unaided, 1, 1), hour, 1, 1),
        hour,
    )
    assert (
        measure_shuffle_rows(
            unaided,
            lambda: results.append(collect_multiset(neighbours_df, "transaction_id")),
        )
        < BATCH
    )
    assert results == [{("00000001",): 1}]


def test_partitioned_append_does_not_sort(unaided, tmp_path):
    table = Table(unaided, str(tmp_path), TRANSACTIONS, ["batch_date"])
    assert (
        measure_execution_memory(
            unaided,
            lambda: table.append(generate_transactions(unaided, 0, 3 * PER_DAY)),
        )
        == 0
    )
    assert collect_multiset(table.read(), "batch_date") == {
        (march(day),): PER_DAY for day in (1, 2, 3)
    }


def test_prefilter_excludes_non_candidate_cards_from_burst_detection(unaided, folder):
    inputs = Inputs(unaided, folder)
    day = march(3)
    results = []
    rule_args = (
        inputs.transactions,
        inputs.holders,
        inputs.blacklist,
        inputs.parity_history,
        day,
    )
    assert (
        measure_shuffle_rows(
            unaided, lambda: results.append(parity.all_rules(*rule_args, screen=True))
        )
        < N_HISTORY_ROWS * 3 / 4
    )
    assert_matches_sql_definition(
        parity.as_report(results[0], day), folder, "fraud_report_parity"
    )


def test_splitting_hot_card_does_not_join_its_cities(unaided, folder):
    inputs, results = Inputs(unaided, folder), []
    rule_args = inputs.transactions, inputs.holders, inputs.parity_history
    assert (
        measure_shuffle_rows(
            unaided, lambda: results.append(parity.city_change(*rule_args))
        )
        < N_HISTORY_ROWS / 10
    )
    assert_matches_sql_definition(
        parity.as_report(results[0], march(3)), folder, "rule_city_change_parity"
    )


def test_load_does_not_shuffle_staged_transactions(spark, folder, tmp_path):
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.create(spark, str(tmp_path))
    days = [march(day) for day in range(1, N_DAYS + 1)]
    assert (
        measure_shuffle_rows(
            spark,
            lambda: load_transactions(
                warehouse, inputs.transactions, days, inputs.cards
            ),
        )
        < N_HISTORY_ROWS / 3
    )
    assert warehouse.transactions.read().count() == N_HISTORY_ROWS


def test_write_partitioned_by_event_day_does_not_shuffle(spark, tmp_path):
    df = generate_transactions(spark, 0, 2 * PER_DAY)
    results = []
    assert (
        measure_shuffle_rows(
            spark,
            lambda: results.append(write_partitioned_by_event_day(df, str(tmp_path))),
        )
        == 0
    )
    assert collect_multiset(results[0], *df.columns) == collect_multiset(df)


def test_merge_with_one_existing_id_does_not_shuffle_stored_rows(unaided, tmp_path):
    latest = LatestTransactions(unaided, str(tmp_path))
    results = []
    latest.merge(generate_transactions(unaided, 0, PER_DAY), march(1))
    second_batch_df = generate_transactions(unaided, PER_DAY, BATCH).union(
        generate_transactions(unaided, 0, 1)
    )
    second_batch_df = second_batch_df.withColumn("batch_date", lit(march(2)))
    assert (
        measure_shuffle_rows(unaided, lambda: latest.merge(second_batch_df, march(2)))
        < PER_DAY / 10
    )
    assert (
        measure_shuffle_rows(
            unaided,
            lambda: results.append(collect_multiset(latest.table.read(), "batch_date")),
        )
        < BATCH
    )
    assert results == [{(march(1),): PER_DAY - 1, (march(2),): BATCH + 1}]


def measure_late_data_shuffle(spark, job) -> int:
    """Count the rows shuffled by a micro-batch containing one late row for each of three stored days."""
    history_df = with_event_day(generate_transactions(spark, 0, 3 * PER_DAY)).where(
        "card_num != 'K0'"
    )
    job._process(history_df, 0)
    return measure_shuffle_rows(
        spark,
        lambda: job._process(
            history_df.where(f"int(transaction_id) % {PER_DAY} = 1"), 1
        ),
    )


def test_city_alerts_do_not_shuffle_stored_partitions_for_late_rows(
    unaided, folder, tmp_path
):
    job = alerts.CityChangeAlerts(
        unaided, str(tmp_path), Inputs(unaided, folder).history
    )
    assert measure_late_data_shuffle(unaided, job) < PER_DAY / 3


def test_burst_alerts_do_not_shuffle_stored_partitions_for_late_rows(unaided, tmp_path):
    assert (
        measure_late_data_shuffle(
            unaided, alerts.RejectBurstAlerts(unaided, str(tmp_path))
        )
        < PER_DAY / 3
    )


def test_partition_written_by_one_task_is_read_in_parallel(unaided, tmp_path):
    unaided.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    table = Table(unaided, str(tmp_path), TRANSACTIONS, ["batch_date"])
    df = generate_transactions(unaided, 0, 150_000)
    single_day_df = df.withColumns(
        {"transaction_id": sha2("transaction_id", 512), "batch_date": lit(LAST_DAY)}
    )
    table.append(single_day_df.coalesce(1))
    partition_sizes = [
        count
        for _, count in table.read().groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 150_000
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_late_row_neighbour_lookup_scans_history_once(unaided, tmp_path):
    history_df = write_partitioned_by_event_day(
        generate_transactions(unaided, 0, N_HISTORY_ROWS), str(tmp_path)
    )
    transaction_ids = []
    recompute_df = RecomputeScope(
        generate_transactions(unaided, 1, 1), LAST_DAY, timedelta(hours=1)
    ).needed(history_df)
    rows_read, _ = measure_io_rows(
        unaided,
        lambda: transaction_ids.extend(
            int(row.transaction_id) for row in recompute_df.collect()
        ),
    )
    assert rows_read < N_HISTORY_ROWS + 2 * PER_DAY
    assert sorted(transaction_ids) == [
        1,
        *range(N_HISTORY_ROWS - PER_DAY // 24, N_HISTORY_ROWS),
    ]


def test_burst_alerts_shuffle_only_rows_near_rejections(unaided, tmp_path):
    # The hot card has one run of three rejections crossing a half-hour boundary; all other rejections are isolated.
    oper_result = expr(
        "if(int(transaction_id) IN (57, 60, 63) OR int(transaction_id) % 99 = 1, 'REJECT', 'SUCCESS')"
    )
    single_day_df = with_event_day(
        generate_transactions(unaided, 0, PER_DAY)
    ).withColumn("oper_result", oper_result)
    job = alerts.RejectBurstAlerts(unaided, str(tmp_path))
    assert (
        measure_shuffle_rows(unaided, lambda: job._process(single_day_df, 0))
        < PER_DAY / 10
    )
    assert collect_multiset(job.result(), "transaction_id", "card_num") == {
        ("00000066", "K0"): 1
    }
