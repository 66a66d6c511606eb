"""Check corrected and parity modes against hand-computed results for three days of synthetic bank data."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest

from fraudmart.plans import rules, terminals, warehousing
from fraudmart.plans.inputs import Inputs
from fraudmart.rules import corrected
from fraudmart.rules.policy import INVALID_ACCOUNT as ACCOUNT
from fraudmart.rules.policy import INVALID_PASSPORT as PASSPORT
from fraudmart.rules.policy import SUSPICIOUS_LOCATION as LOCATION
from fraudmart.rules.policy import SUSPICIOUS_SUM as BURST
from fraudmart.rules.policy import RuleThresholds
from fraudmart.sources.tables import Table
from fraudmart.warehouse.cycle import run_from_files
from tests import worked_example
from tests.support import collect_multiset, march
from tests.worked_example import PASSPORT_OF_CARD, TRANSACTIONS

CORRECTED_HITS = {
    2: PASSPORT,  # after passport expiry
    3: PASSPORT,  # different card, same timestamp
    5: PASSPORT,  # blacklisted, no expiry date
    7: PASSPORT,  # blacklisted twice, reported once
    9: ACCOUNT,
    10: ACCOUNT,  # the account has no client
    12: LOCATION,  # one second under the one-hour threshold
    17: LOCATION,  # the terminal changed city
    21: BURST,  # a fourth rejection, across midnight
    22: BURST,  # one second under the 30-minute threshold
}
PARITY_HITS = {
    1: PASSPORT,  # before passport expiry
    2: PASSPORT,  # transaction 3 is deduplicated into this hit
    6: PASSPORT,  # before the blacklist date
    7: PASSPORT,
    8: ACCOUNT,  # on the last valid day
    9: ACCOUNT,
    10: ACCOUNT,
    12: LOCATION,
    13: LOCATION,  # exactly one hour apart
    16: LOCATION,  # on the next day
    21: BURST,
    22: BURST,
}


@pytest.fixture(scope="module")
def bank(tmp_path_factory):
    return worked_example.write_as_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="module")
def bank_in_files(tmp_path_factory):
    return worked_example.write_as_raw_files(
        tmp_path_factory.mktemp("files") / "вход 1"
    )


def build_parity_rows(hits):
    return Counter(
        (
            march(TRANSACTIONS[txn_id][1]),
            PASSPORT_OF_CARD[TRANSACTIONS[txn_id][0]],
            event_type,
        )
        for txn_id, event_type in hits
    )


def test_corrected_report(spark, bank):
    report_df = rules.fraud_report(spark, bank)
    expected = Counter(
        (str(txn_id), event_type, PASSPORT_OF_CARD[TRANSACTIONS[txn_id][0]])
        for txn_id, event_type in CORRECTED_HITS.items()
    )
    assert (
        collect_multiset(report_df, "transaction_id", "event_type", "passport")
        == expected
    )
    assert collect_multiset(
        report_df.where("transaction_id IN ('10', '12')"), "fio", "phone"
    ) == {("", None): 1, ("L5 F5", "N5"): 1}


def test_parity_report(spark, bank):
    report_df = rules.fraud_report_parity(spark, bank)
    assert collect_multiset(
        report_df, "event_dt", "passport", "event_type"
    ) == build_parity_rows(PARITY_HITS.items())
    names = set(
        collect_multiset(report_df.where("passport = 'P5'"), "event_type", "fio")
    )
    assert names == {(ACCOUNT, "L5 F5"), (LOCATION, "F5 L5"), (BURST, "F5 L5")}


def test_rerun_overwrites_only_its_report_date_partition(spark, bank, tmp_path):
    for day in (3, 4, 3):
        rules.fraud_report(spark, bank, str(tmp_path), march(day))
    rules.rule_invalid_account(spark, bank, str(tmp_path), march(5))
    stored_df = Table.open(spark, f"{tmp_path}/fraud_report").read()
    assert collect_multiset(stored_df, "report_dt") == {
        (march(3),): 10,
        (march(4),): 10,
        (march(5),): 2,
    }


@pytest.mark.parametrize("from_files", [False, True])
def test_corrected_daily_job_reports_each_hit_on_its_transaction_date(
    spark, bank, bank_in_files, tmp_path, from_files
):
    if from_files:
        report_df = run_from_files(spark, bank_in_files, str(tmp_path)).report.read()
    else:
        report_df = warehousing.daily_cycle(spark, bank)
    expected = Counter(
        (str(txn_id), event_type, march(TRANSACTIONS[txn_id][1]))
        for txn_id, event_type in CORRECTED_HITS.items()
    )
    assert (
        collect_multiset(report_df, "transaction_id", "event_type", "report_dt")
        == expected
    )


@pytest.mark.parametrize("from_files", [False, True])
def test_parity_daily_job_reports_cumulative_hits(
    spark, bank, bank_in_files, from_files
):
    if from_files:
        report_df = warehousing.daily_cycle_from_files(spark, bank_in_files)
    else:
        report_df = warehousing.daily_cycle_parity(spark, bank)
    cumulative_hits_by_day = {
        1: [1, 12, 13],
        2: [1, 6, 7, 8, 10, 12, 13, 16, 21, 22],
        3: list(PARITY_HITS),
    }
    expected = {
        (*row, march(day)): count
        for day, txn_ids in cumulative_hits_by_day.items()
        for row, count in build_parity_rows(
            (txn_id, PARITY_HITS[txn_id]) for txn_id in txn_ids
        ).items()
    }
    assert (
        collect_multiset(report_df, "event_dt", "passport", "event_type", "report_dt")
        == expected
    )


def format_timelines(history_df) -> dict[str, str]:
    timelines = {}
    for version in history_df.orderBy("start_dttm").collect():
        suffix = " deleted" if version.deleted_flg else ""
        timelines.setdefault(version.terminal_id, []).append(
            f"{version.start_dttm[9]} {version.terminal_city}{suffix}"
        )
    return {
        terminal_id: "; ".join(versions) for terminal_id, versions in timelines.items()
    }


def test_corrected_history(spark, bank):
    assert format_timelines(terminals.terminal_history(spark, bank)) == {
        "T1": "1 North",
        "T2": "1 South",
        "T3": "1 North; 2 East",
        "T4": "1 West; 2 West deleted",
        "T5": "1 West; 2 West deleted; 3 West",
        "T6": "2 West",
        "T7": "1 West; 2 West",
    }


def test_parity_history(spark, bank):
    assert format_timelines(terminals.terminal_history_parity(spark, bank)) == {
        "T1": "1 North",
        "T2": "1 South",
        "T3": "1 North; 2 North; 3 North",
        "T4": "1 West; 2 West deleted; 3 West deleted",
        "T5": "1 West; 2 West deleted",
        "T6": "2 West",
        "T7": "1 West",
    }


def test_rule_thresholds_are_configurable(spark, bank):
    inputs = Inputs(spark, bank)
    thresholds = RuleThresholds(
        city_gap=timedelta(minutes=61), burst_length=2, burst_span=timedelta(minutes=11)
    )
    hits_df = corrected.apply_all_rules(
        inputs.transactions,
        inputs.holders,
        inputs.blacklist,
        inputs.history,
        thresholds,
    )
    sequence_hits = collect_multiset(
        hits_df.where("event_type LIKE 'suspicious%'"), "transaction_id", "event_type"
    )
    assert set(sequence_hits) == {
        ("12", LOCATION),
        ("13", LOCATION),
        ("17", LOCATION),
        ("20", BURST),
    }
    with pytest.raises(ValueError):
        RuleThresholds(burst_length=0)
