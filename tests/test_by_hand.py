"""Test reports on small synthetic datasets with ties, nulls and boundary values against hand-computed results."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from fraudmart.plans.registry import JOBS
from fraudmart.sources.tables import Table
from tests import worked_example
from tests.support import collect_multiset, march, write_bank_tables

TERMINAL_ROWS = [
    (terminal, "POS", city, None, march(1))
    for terminal, city in {"N": "North", "S": "South", "X": None}.items()
]


def make_payment(
    txn_id,
    time,
    card="K1",
    result="SUCCESS",
    amount="1",
    terminal="N",
    day=1,
    batch=None,
):
    return (
        txn_id and str(txn_id),
        time and march(day, time),
        amount,
        card,
        "PAYMENT",
        result,
        terminal,
        march(batch or day),
    )


def make_rejected_payment(txn_id, time, card="K1", **kwargs):
    return make_payment(txn_id, time, card, "REJECT", **kwargs)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, transactions=(), **tables):
        return collect_multiset(
            JOBS[name](
                spark,
                write_bank_tables(tmp_path, card_transactions=transactions, **tables),
            )
        )

    return run_job


def test_trailing_windows_include_ties_and_exclude_lower_bound(run):
    rows = [
        make_rejected_payment(1, "10:00:00", amount="1,5"),
        make_payment(2, "10:00:00", amount="NA"),
        make_payment(3, "10:59:59", amount="2"),
        make_payment(4, "11:00:00", result="reject", amount="-4.25"),
        make_payment(5, "10:00:00", amount=None, day=2),
        make_payment(6, None),
        make_payment(7, "10:00:00", card=None),
    ]
    assert set(run("card_velocity", rows)) == {
        ("K1", march(1, "10:00:00"), 2, 1, Decimal("1.5"), 2, Decimal("1.5")),
        ("K1", march(1, "10:59:59"), 3, 1, Decimal("3.5"), 3, Decimal("3.5")),
        ("K1", march(1, "11:00:00"), 2, 0, Decimal("-2.25"), 4, Decimal("-0.75")),
        ("K1", march(2, "10:00:00"), 1, 0, 0, 3, Decimal("-2.25")),
    }


def test_outliers_strictly_exceed_ten_mads_using_lower_median(run):
    amounts_by_card = {
        "K1": ["1", "2", "3", "4", "5", "6", "7", "8", "25", "25,01"],
        "nine valid": ["1", "2", "3", "4", "5", "6", "7", "8", "999", "1e3"],
        "constant": ["5"] * 9 + ["999"],
    }
    rows = [
        make_payment(amount, None, card, amount=amount)
        for card, amounts in amounts_by_card.items()
        for amount in amounts
    ]
    assert run("amount_outliers", rows) == {("25,01", "K1", Decimal("25.01"), 5, 2): 1}


def test_reject_runs_end_on_any_other_result_but_not_on_time_gaps(run):
    rows = [
        make_payment(1, "09:00:00"),
        *[make_rejected_payment(2, "09:00:00")] * 2,
        make_rejected_payment(3, "09:00:00", terminal=None, day=2),
        make_payment(4, "09:00:00", result="TIMEOUT", day=2),
        *(
            make_rejected_payment(txn_id, f"10:0{txn_id}:00", day=2)
            for txn_id in (5, 6)
        ),
        make_payment(7, "10:07:00", result=None, day=2),
        *(
            make_rejected_payment(8, "11:00:00", terminal=terminal, day=2)
            for terminal in "NSS"
        ),
    ]
    assert set(run("reject_runs", rows)) == {
        ("K1", 2, 3, march(1, "09:00:00"), march(2, "09:00:00"), 1, "TIMEOUT"),
        ("K1", 9, 3, march(2, "11:00:00"), march(2, "11:00:00"), 2, None),
    }


def test_burst_sweep_uses_exclusive_spans_and_includes_settings_without_hits(run):
    rows = [
        make_rejected_payment(1, "10:00:00"),
        make_rejected_payment(2, "10:10:00"),
        make_rejected_payment(3, "10:19:59"),
        make_payment(4, "10:30:00"),
    ]
    rows += [make_rejected_payment(5, "10:00:00", "K2")] * 3
    expected = {
        (length, span): (0, 0)
        for length in (2, 3, 4, 5)
        for span in (5, 10, 20, 30, 60)
    }
    expected |= {
        (2, 5): (1, 1),
        (2, 10): (1, 1),
        (2, 20): (2, 2),
        (2, 30): (3, 2),
        (2, 60): (3, 2),
        (3, 60): (1, 1),
    }
    assert run("reject_burst_sweep", rows) == Counter(
        setting + counts for setting, counts in expected.items()
    )


def test_amount_guessing_requires_strictly_decreasing_valid_amounts_within_window(run):
    attempts = {
        "hit": (["100", "20,5", "9", "8.99"], "10:29:59"),
        "too slow": (["100", "20", "9", "8"], "10:30:00"),
        "level": (["100", "20", "20,00", "8"], "10:10:00"),
        "invalid": (["100", "NA", "9", "8"], "10:10:00"),
    }
    rows = []
    for card, (amounts, success_time) in attempts.items():
        rows += [
            make_rejected_payment(txn_id, "10:00:00", card, amount=amount)
            for txn_id, amount in enumerate(amounts[:3], 1)
        ]
        rows.append(make_payment(4, success_time, card, amount=amounts[3]))
    expected_hit = (
        "4",
        "hit",
        march(1, "10:29:59"),
        Decimal("8.99"),
        march(1, "10:00:00"),
        100,
    )
    assert run("rule_amount_guessing", rows) == {expected_hit: 1}


def test_client_city_change_requires_different_cards_under_an_hour_apart(run):
    events = [
        "10:00:00 K1 N",
        "10:00:00 K9 S",
        "10:01:00 K9 N",
        "11:01:00 K1 S",
        "11:02:00 K9 X",
        "11:03:00 K1 N",
    ]
    events += ["11:04:00 K2 S", "12:02:59 K9 S"]
    rows = [
        make_payment(txn_id, time, card, terminal=terminal)
        for txn_id, (time, card, terminal) in enumerate(map(str.split, events), 1)
    ]
    assert set(
        run(
            "client_city_change",
            rows,
            terminal_snapshots=TERMINAL_ROWS,
            **worked_example.DIMENSIONS,
        )
    ) == {
        (
            "C1",
            "2",
            march(1, "10:00:00"),
            "K9",
            "South",
            march(1, "10:00:00"),
            "K1",
            "North",
        ),
        (
            "C1",
            "8",
            march(1, "12:02:59"),
            "K9",
            "South",
            march(1, "11:03:00"),
            "K1",
            "North",
        ),
    }


def test_city_transitions_use_lower_median_of_whole_seconds(run):
    events = [
        "10:00:00 K1 N",
        "10:59:59.9 K1 S",
        "10:59:59.9 K1 N",
        "12:00:00 K1 X",
        "12:00:01 K1 S",
    ]
    events += ["10:00:00 K2 N", "11:00:00 K2 S"]
    rows = [
        make_payment(txn_id, time, card, terminal=terminal)
        for txn_id, (time, card, terminal) in enumerate(map(str.split, events), 1)
    ]
    transitions = run("city_transitions", rows, terminal_snapshots=TERMINAL_ROWS)
    assert set(transitions) == {
        ("North", "South", 2, 2, 1, 3599),
        ("South", "North", 1, 1, 1, 0),
    }


def test_terminal_city_stays_and_snapshot_diff(run):
    attributes_by_day = {
        1: ("POS", "North"),
        3: ("ATM", "North"),
        5: ("ATM", "North"),
        6: ("ATM", None),
        7: ("ATM", None),
    }
    rows = [
        ("T", *values, None, march(day)) for day, values in attributes_by_day.items()
    ]
    rows += [
        (None, "POS", "East", None, march(4)),
        ("T", "ATM", "East", None, march(6)),
    ]
    assert set(run("terminal_city_stays", terminal_snapshots=rows)) == {
        ("T", march(1), march(3), "North", 2, None),
        ("T", march(5), march(5), "North", 1, "North"),
        ("T", march(6), march(7), None, 2, "North"),
    }
    assert set(run("snapshot_diff", terminal_snapshots=rows)) == {
        (march(1), "T", "new", None, None, None, "POS", "North", None),
        (march(3), "T", "changed", "POS", "North", None, "ATM", "North", None),
        (march(4), "T", "deleted", "ATM", "North", None, None, None, None),
        (march(5), "T", "new", None, None, None, "ATM", "North", None),
        (march(6), "T", "changed", "ATM", "North", None, "ATM", None, None),
    }


def test_control_totals_count_duplicates_and_resends(run):
    rows = [
        *[make_payment(1, "23:59:59", amount="2,5")] * 2,
        make_payment(None, "00:00:00", amount=" 1", day=2, batch=1),
    ]
    rows += [
        make_payment(1, "23:59:59", amount="NA", batch=2),
        *[make_payment(None, None, amount=None, batch=2)] * 2,
    ]
    expected = {(march(1), 3, 2, 0, 1, 0, 0, 1, 5), (march(2), 3, 2, 1, 0, 2, 1, 3, 0)}
    assert set(run("batch_reconciliation", rows)) == expected


def test_account_with_null_expiry_is_not_expired(run):
    accounts = [("before", march(2)), ("on the day", march(3)), ("never", None)]
    actual = run("account_validity", bank_accounts=accounts)
    assert set(actual) == {
        ("before", march(2), True),
        ("on the day", march(3), False),
        ("never", None, False),
    }


def test_cardholder_history_tracks_changes_in_all_three_dimensions(run):
    def make_client(passport, updated_at, birth_date=None):
        return dict(
            client_id="C",
            last_name="L",
            passport_num=passport,
            update_dt=updated_at,
            date_of_birth=birth_date,
        )

    clients = [
        make_client("P0", None),
        make_client("P1", march(5)),
        make_client("P2", march(5)),
        make_client("P2", march(6), march(1)),
    ]
    accounts = [
        ("A", None, "C", march(3)),
        ("A", march(30), "C", march(3), march(9)),
        ("B", None, "gone"),
    ]
    cards = [("K", "A", march(4))] * 2 + [
        ("K", "B", march(4), march(7)),
        ("K", "A", None, march(9)),
    ]
    cards += [("alone",), (None,)]
    assert set(
        run(
            "cardholder_history",
            bank_clients=clients,
            bank_accounts=accounts,
            bank_cards=cards,
        )
    ) == {
        ("K", None, march(5), "A", None, "C", "P0", None, "L", None),
        ("K", march(5), march(7), "A", None, "C", "P2", None, "L", None),
        ("K", march(7), march(9), "B", None, None, None, None, "", None),
        ("K", march(9), None, "A", march(30), "C", "P2", None, "L", None),
        ("alone", None, None, None, None, None, None, None, "", None),
    }


# Job name -> (filter condition, select expressions, expected values) for the worked example.
DRILL_DOWNS = {
    "delivered_transactions": ("card_num = 'K1'", "transaction_id", "1 2"),
    "incomplete_transactions": ("true", "transaction_id", "27"),
    "rejected_transactions": ("true", "transaction_id", "18 19 20 21 23 24 25"),
    "misdated_transactions": ("true", "transaction_id", "27"),
    "event_days_by_batch": (
        "true",
        "day(batch_date), day(event_dt), n_rows",
        "1:1:10 2:2:8 3:3:8 3:2:1",
    ),
    "terminal_silence": (
        "terminal IN ('T1', 'T3')",
        "terminal, silent_seconds",
        "T1:43199 T3:128999",
    ),
    "client_contacts": ("client_id = 'C3'", "passport, fio, phone", "P3:L3_F3:N3"),
    "client_names": ("client_id = 'C1'", "fio, fio_given_first", "L1_F1:F1_L1"),
    "expired_passports": ("true", "passport_num", "P1"),
    "blacklisted_clients": ("true", "client_id", "C3 C4"),
    "parity_suspects": ("true", "client_id, overlooks", "C1:false C3:true C4:false"),
    "cards_to_block": ("true", "card_num", "K1 K3 K4 K6 K7 K9"),
    "accounts_with_clients": ("account > 'A5'", "account, client_id", "A6:C5 A7"),
    "transactions_with_accounts": (
        "account IN ('A1', 'A7')",
        "transaction_id, account",
        "1:A1 2:A1 3:A1 10:A7",
    ),
    "transactions_with_holders": ("passport IS NULL", "transaction_id", "10 27"),
    "document_hits": (
        "true",
        "transaction_id, substr(event_type, 9, 1)",
        "2:p 3:p 5:p 7:p 9:a 10:a",
    ),
    "transactions_at_unknown_terminals": ("true", "transaction_id", "14 27"),
    "terminals_by_city": (
        "true",
        "terminal_city, n_terminals",
        "North:1 South:1 East:1 West:3",
    ),
    "card_visits": (
        "card_num = 'K5' AND day(transaction_date) = 2",
        "city",
        "North North",
    ),
    "cities_per_card": ("card_num IN ('K5', 'K8')", "card_num, n_cities", "K5:2 K8:1"),
    "location_candidates": ("true", "card_num", "K5"),
    "previous_visits": (
        "transaction_id IN (14, 15, 17)",
        "transaction_id, previous_city",
        "14:North 15 17:North",
    ),
    "recent_results": (
        "result_3 = 'REJECT'",
        "transaction_id, left(result_1, 1)",
        "21:R 22:R 23:S 24:R 26:R",
    ),
    "gaps_between_transactions": (
        "transaction_id IN (11, 13)",
        "transaction_id, gap_seconds",
        "11 13:3600",
    ),
    "quick_successions": ("card_num = 'K5'", "transaction_id", "12 14 15 17"),
    "rejection_windows": (
        "transaction_id = '18'",
        "minute(opens_after), day(closes_before)",
        "15:2",
    ),
    "new_terminals": (
        "day(batch_date) > 1",
        "left(mode, 1), terminal_id",
        "c:T5 c:T6 p:T6",
    ),
    "deleted_terminals": (
        "true",
        "left(mode, 1), terminal_id",
        "c:T4 c:T5 p:T4 p:T4 p:T5",
    ),
    "changed_terminals": (
        "true",
        "left(mode, 1), substr(differing, 10)",
        "c:city c:address p:city p:city",
    ),
    "live_versions": (
        "terminal_id = 'T3'",
        "left(mode, 1), terminal_city",
        "c:North c:East p:North p:North p:North",
    ),
    "tombstones": (
        "terminal_id = 'T5'",
        "left(mode, 1), left(end_dttm, 10)",
        "c:2021-03-03 p:2999-12-31",
    ),
    "closed_versions": (
        "terminal_id = 'T4'",
        "left(mode, 1), substr(end_dttm, 9, 5)",
        "c:02_00 p:01_23 p:02_23",
    ),
    "open_versions": ("deleted_flg = 1", "terminal_id, length(version_id)", "T4:32"),
    "inclusive_versions": (
        "terminal_id = 'T7'",
        "end_dttm",
        "2021-03-01_23:59:59 2999-12-31_23:59:59",
    ),
    "parity_versions_at": (
        "terminal_id > 'T3'",
        "terminal_id, deleted_flg",
        "T4:1 T5:1 T6:0 T7:0",
    ),
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    """Write the worked example plus one late transaction with a null card and terminal."""
    transactions = [
        *worked_example.FEEDS["card_transactions"],
        make_payment(27, "08:00:00", None, "reject", "1", None, 2, 3),
    ]
    feeds = worked_example.FEEDS | {"card_transactions": transactions}
    return write_bank_tables(
        tmp_path_factory.mktemp("example"), **worked_example.DIMENSIONS, **feeds
    )


@pytest.mark.parametrize("name", DRILL_DOWNS)
def test_drill_down(spark, example, name):
    condition, select_exprs, expected = DRILL_DOWNS[name]
    actual_df = (
        JOBS[name](spark, example)
        .where(condition)
        .selectExpr(f"replace(concat_ws(':', {select_exprs}), ' ', '_')")
    )
    assert sorted(value for (value,) in actual_df.collect()) == sorted(expected.split())


def test_terminals_by_city_queries_named_view_as_of_timestamp(spark, example):
    counts_df = JOBS["terminals_by_city"](spark, example, moment=march(1, "23:59:59"))
    assert set(collect_multiset(counts_df, "terminal_city", "n_terminals")) == {
        ("North", 2),
        ("South", 1),
        ("West", 3),
    }
    assert "current_terminals" in counts_df._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize(
    ("name", "table", "sizes"),
    [
        ("publish_stop_list", "stop_list", [6, 6]),
        ("export_report", "exported_report", [10, 10]),
        ("log_control_totals", "control_totals", [3, 6]),
    ],
)
def test_rerun_overwrites_or_appends(spark, example, tmp_path, name, table, sizes):
    for expected_count in sizes:
        JOBS[name](spark, example, str(tmp_path))
        assert Table.open(spark, f"{tmp_path}/{table}").read().count() == expected_count
