"""Warehouse loads and the daily job are idempotent: reruns never lose, duplicate or reset data."""

from __future__ import annotations

from collections import Counter

import pytest

from fraudmart.modes import Mode
from fraudmart.operators.constraints import find_key_violations, find_orphan_keys
from fraudmart.plans.inputs import Inputs
from fraudmart.plans.rules import fraud_report
from fraudmart.rules.timeline import with_event_day
from fraudmart.schemas import TRANSACTIONS
from fraudmart.warehouse import file_loads, loads
from fraudmart.warehouse.catalog import InputValidationError, Warehouse
from fraudmart.warehouse.cycle import DailyCycle, initialise_warehouse, run_from_feeds
from fraudmart.warehouse.feeds import StagedFeeds
from fraudmart.warehouse.registers import (
    BlacklistRegister,
    LatestTransactions,
    store_by_event_day,
)
from fraudmart.warehouse.restatement import RestatedReport
from tests import worked_example
from tests.odd_bank import DAYS
from tests.support import (
    assert_matches_sql_definition,
    collect_multiset,
    collect_warehouse_rows,
    march,
    write_bank_tables,
)


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture(scope="module")
def finished(spark, odd_dir, tmp_path_factory):
    return run_from_feeds(spark, odd_dir, str(tmp_path_factory.mktemp("finished")))


def test_stored_dimensions_satisfy_key_constraints(finished):
    clients_df = finished.clients.read()
    accounts_df = finished.accounts.read()
    cards_df = finished.cards.read()
    for df in (clients_df, accounts_df, cards_df):
        assert not df.isEmpty() and find_key_violations(df, df.columns[:1]).isEmpty()
    assert find_orphan_keys(accounts_df, "client", clients_df, "client_id").isEmpty()
    assert find_orphan_keys(cards_df, "account", accounts_df, "account").isEmpty()
    assert find_orphan_keys(
        finished.transactions.read(), "card_num", cards_df, "card_num"
    ).isEmpty()


def test_loaded_and_quarantined_transactions_reconcile_with_input(finished, odd):
    assert collect_multiset(
        finished.transactions.delivered(), *TRANSACTIONS.names
    ) == collect_multiset(odd.transactions)
    assert set(collect_multiset(finished.transactions.quarantine(), "status")) == {
        ("too long",),
        ("unknown card",),
    }


def test_incremental_load_with_crash_and_reruns_matches_single_pass(
    spark, finished, odd, tmp_path, monkeypatch
):
    feeds = StagedFeeds.of(odd)
    days = feeds.days()
    cycle = DailyCycle(initialise_warehouse(odd, str(tmp_path)), feeds)
    cycle.run_day(days[0])
    monkeypatch.setattr(cycle.warehouse.report, "replace_partitions", None)
    with pytest.raises(TypeError):
        cycle.run_day(days[1])
    assert cycle.warehouse.transactions.days() == days[:2]

    resumed_cycle = DailyCycle(Warehouse(spark, str(tmp_path)), feeds)
    assert resumed_cycle.backfill(days_per_pass=2) == days[1:]
    assert resumed_cycle.backfill() == []
    resumed_cycle.run_day(days[1])
    assert collect_warehouse_rows(resumed_cycle.warehouse) == collect_warehouse_rows(
        finished
    )


def test_strict_mode_loads_valid_input_and_rejects_invalid_input(spark, odd, tmp_path):
    Warehouse.create(spark, f"{tmp_path}/warehouse")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", strict=True)
    invalid_loads = {
        "null key": lambda: loads.load_dimensions(
            warehouse, odd.clients, odd.accounts, odd.cards
        ),
        "unknown card": lambda: loads.load_transactions(
            warehouse, odd.transactions, DAYS, odd.cards
        ),
        "repeated key": lambda: loads.load_snapshots(warehouse, odd.snapshots, DAYS),
        "bad time": lambda: file_loads.load_transaction_files(
            warehouse, odd.transaction_files, DAYS, odd.cards
        ),
    }
    for expected_error, load in invalid_loads.items():
        with pytest.raises(InputValidationError, match=expected_error):
            load()
    assert [
        name for name, table in warehouse.tables.items() if not table.is_empty()
    ] == ["transaction_file_log"]

    valid_inputs = Inputs(spark, worked_example.write_as_tables(tmp_path / "in"))
    loads.load_transactions(
        warehouse, valid_inputs.transactions, [march(1)], valid_inputs.cards
    )
    assert warehouse.transactions.read().count() == 10


def test_feed_with_renamed_column_raises_instead_of_loading_nulls(spark, odd, tmp_path):
    input_dir = write_bank_tables(tmp_path / "in", skip=["terminal_snapshots"])
    odd.snapshots.withColumnRenamed("terminal_id", "id").write.parquet(
        f"{input_dir}/terminal_snapshots.parquet"
    )
    with pytest.raises(ValueError, match="terminal_snapshots .* lacks .*terminal_id"):
        run_from_feeds(spark, input_dir, f"{tmp_path}/warehouse")
    with pytest.raises(ValueError, match="terminal_snapshots .* lacks .*terminal_id"):
        fraud_report(spark, input_dir)


def test_dimensions_are_replaced_atomically(
    spark, odd, finished, tmp_path, monkeypatch
):
    def collect_dimensions(warehouse):
        return [
            collect_multiset(warehouse.tables[name].read())
            for name in ("clients", "accounts", "cards", "cardholders")
        ]

    warehouse = initialise_warehouse(
        Inputs(spark, worked_example.write_as_tables(tmp_path / "in")),
        f"{tmp_path}/warehouse",
    )
    for failing_step, expected in ("draft", collect_dimensions(warehouse)), (
        "replace_by_draft",
        collect_dimensions(finished),
    ):
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(warehouse.cards, failing_step, lambda: None)
            loads.load_dimensions(warehouse, odd.clients, odd.accounts, odd.cards)
        assert (
            collect_dimensions(Warehouse.create(spark, f"{tmp_path}/warehouse"))
            == expected
        )


def test_warehouse_is_reset_only_on_request(spark, odd, tmp_path):
    root = str(tmp_path)
    Warehouse.create(spark, root).blacklist.append(
        odd.blacklist.selectExpr("*", "'f' AS file_path")
    )
    Warehouse(spark, root).mark_days([march(1)], complete=True)
    existing_warehouse = Warehouse.create(spark, root)
    assert (
        existing_warehouse.complete_days() == [march(1)]
        and not existing_warehouse.blacklist.is_empty()
    )
    with pytest.raises(ValueError, match="only a reset"):
        Warehouse.create(spark, root, Mode.PARITY)
    reset_warehouse = Warehouse.create(spark, root, Mode.PARITY, reset=True)
    assert reset_warehouse.complete_days() == [] and all(
        table.is_empty() for table in reset_warehouse.tables.values()
    )
    assert existing_warehouse.blacklist.read().count() == odd.blacklist.count()


def test_upserts_are_idempotent_and_order_independent(spark, odd, odd_dir, tmp_path):
    latest_transactions = LatestTransactions(spark, f"{tmp_path}/latest")
    blacklist = BlacklistRegister(spark, f"{tmp_path}/listed")
    for day in [DAYS[2], march(2), *reversed(DAYS)]:
        latest_transactions.merge(odd.transactions, day)
        blacklist.merge(odd.blacklist, day)
    assert_matches_sql_definition(
        latest_transactions.table.read(), odd_dir, "upsert_transactions"
    )
    assert_matches_sql_definition(blacklist.read(), odd_dir, "upsert_blacklist")
    assert collect_multiset(latest_transactions.without_id.read()) == collect_multiset(
        odd.transactions.where("transaction_id IS NULL")
    )


def test_compaction_keeps_previous_version_on_row_count_mismatch(
    spark, odd, tmp_path, monkeypatch
):
    table = store_by_event_day(odd.transactions, str(tmp_path))
    monkeypatch.setattr(
        "fraudmart.sources.tables.conform", lambda df, schema: df.dropna()
    )
    with pytest.raises(RuntimeError, match="row counts differ"):
        store_by_event_day(odd.transactions, str(tmp_path))
    assert collect_multiset(table.read().drop("event_dt")) == collect_multiset(
        odd.transactions
    )


def test_restatement_adds_and_retracts_hits_without_rewriting_other_partitions(
    spark, tmp_path
):
    def make_transaction(txn_id, day, time_of_day, card_num, result, batch_day):
        return (
            str(txn_id),
            march(day, time_of_day),
            "1",
            card_num,
            "PAYMENT",
            result,
            "T1",
            march(batch_day),
        )

    transactions = [
        make_transaction(1, 2, "08:00:00", "K7", "SUCCESS", 2),
        *(
            make_transaction(txn_id, 4, f"23:5{txn_id}:00", "K8", "REJECT", 5)
            for txn_id in (2, 3, 4)
        ),
        make_transaction(5, 5, "00:01:00", "K8", "SUCCESS", 5),
        make_transaction(6, 5, "12:00:00", "K4", "SUCCESS", 5),
        make_transaction(7, 4, "23:59:00", "K8", "SUCCESS", 8),
    ]
    feeds = {
        "card_transactions": transactions,
        "passport_blacklist": [(march(5), "P4", march(9))],
    }
    input_dir = write_bank_tables(tmp_path / "in", **worked_example.DIMENSIONS, **feeds)
    inputs = Inputs(spark, input_dir)
    restated = RestatedReport(spark, f"{tmp_path}/out")
    rule_inputs = (
        with_event_day(inputs.transactions),
        inputs.holders,
        inputs.blacklist,
        inputs.history,
    )

    restated.advance_to(march(5), *rule_inputs)
    original_files = restated.report.read([march(2)]).inputFiles()
    for day in (8, 9, 9):
        restated.advance_to(march(day), *rule_inputs)
    change_log = collect_multiset(
        restated.changes.read(), "batch_date", "transaction_id", "delta"
    )
    # Late-arriving transaction 7 falls between the rejections and transaction 5, so it replaces 5 as the hit.
    expected_changes = [
        (5, "1", 1),
        (5, "5", 1),
        (8, "5", -1),
        (8, "7", 1),
        (9, "6", 1),
    ]
    assert change_log == Counter(
        (march(day), *change) for day, *change in expected_changes
    )
    assert collect_multiset(
        restated.report.read().drop("report_dt")
    ) == collect_multiset(inputs.report().drop("report_dt"))
    assert restated.report.read([march(2)]).inputFiles() == original_files
