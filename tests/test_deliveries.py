"""Test that an incrementally updated warehouse matches a full rebuild after late, duplicate and invalid deliveries."""

from __future__ import annotations

from pathlib import Path

import pytest

from fraudmart.plans import files, warehousing
from fraudmart.schemas import TERMINAL
from fraudmart.sources.staging import Staging
from fraudmart.warehouse.catalog import InputValidationError, Warehouse
from fraudmart.warehouse.cycle import (
    DailyCycle,
    initialise_warehouse,
    run_from_feeds,
    run_from_files,
)
from fraudmart.warehouse.feeds import OfficeFiles, StagedFeeds
from tests import worked_example
from tests.support import (
    HEADER,
    collect_multiset,
    collect_warehouse_rows,
    march,
    build_workbook,
    write_bank_tables,
)
from tests.worked_example import DIMENSIONS, FEEDS

OVERLONG_TEXT = "я" * 129


def lines(*records: str) -> str:
    return "\n".join([HEADER, *records])


def terminals(**cities: str) -> bytes:
    return build_workbook(
        [
            TERMINAL.names,
            *((terminal, "POS", city, None) for terminal, city in cities.items()),
        ]
    )


def build_blacklist_workbook(*passports: str) -> bytes:
    return build_workbook(
        [("date", "passport"), *(("2021-03-01", passport) for passport in passports)]
    )


FIRST_DELIVERY = {
    "transaction_files": [
        (
            "a/transactions_01032021.txt",
            lines("1;2021-03-01 10:00:00;1;K5;PAYMENT;SUCCESS;T1"),
        ),
        (
            "a/transactions_02032021.txt",
            lines("2;2021-03-02 10:00:00;1;K7;PAYMENT;SUCCESS;T1"),
        ),
        (
            "b/transactions_02032021.txt",
            lines("3;2021-03-02 11:00:00;1;K7;PAYMENT;SUCCESS;T1"),
        ),
        (
            "a/transactions_03032021.txt",
            lines("4;2021-03-03 00:10:00;1;K5;;;T1", "5;2021-03-03 09:00:00;1;K4;;;T1"),
        ),
        ("a/transactions_latest.txt", lines()),
    ],
    "workbook_files": [
        ("a/terminals_01032021.xlsx", terminals(T1="North")),
        ("a/terminals_02032021.xlsx", terminals(T1="North", T3="East")),
        ("a/passport_blacklist_02032021.xlsx", build_blacklist_workbook("P3")),
    ],
}
# Covers a new office, a file resent with an invalid row, a file resent unchanged, and a file that matches no feed.
SECOND_DELIVERY = {
    "late_transaction_files": [
        (
            "c/transactions_02032021.txt",
            lines("6;2021-03-02 23:50:00;1;K5;PAYMENT;SUCCESS;T2"),
        ),
        (
            "b/transactions_02032021.txt",
            lines("3;2021-03-02 25:00:00;1;K7;PAYMENT;SUCCESS;T1"),
        ),
        FIRST_DELIVERY["transaction_files"][0],
    ],
    "late_workbook_files": [
        ("c/terminals_02032021.xlsx", terminals(T2="South")),
        ("c/passport_blacklist_02032021.xlsx", build_blacklist_workbook("P4")),
        ("c/limits.xlsx", build_workbook([["limit"], [5]])),
    ],
}


def test_late_files_update_their_batch_date_and_later_dates(spark, tmp_path):
    input_dir = write_bank_tables(
        tmp_path / "in", **DIMENSIONS, **FIRST_DELIVERY, **SECOND_DELIVERY
    )
    counts_df = warehousing.daily_cycle_late_files(
        spark, input_dir, f"{tmp_path}/out", run_ts=march(9, "08:00:00")
    )
    assert set(
        collect_multiset(
            counts_df,
            "report_dt",
            "transaction_id",
            "event_type",
            "rows_before",
            "rows_after",
        )
    ) == {
        (march(2), "2", "invalid account", 1, 1),
        (march(2), "3", "invalid account", 1, 0),
        (march(3), "4", "suspicious location", 0, 1),
        (march(3), "5", "invalid passport", 0, 1),
    }
    warehouse = Warehouse(spark, f"{tmp_path}/out/office_warehouse")
    assert collect_multiset(warehouse.stray_file_log.read()) == {
        ("c/limits.xlsx", None, "bad name", None, march(9, "08:00:00")): 1
    }
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(
        run_from_files(spark, input_dir, f"{tmp_path}/fresh")
    )
    assert (
        DailyCycle(
            warehouse, OfficeFiles.of(Staging(spark, input_dir, late=True))
        ).backfill()
        == []
    )


def test_backfill_of_sample_late_files_matches_full_rebuild(
    spark, medium_dir, tmp_path
):
    first_day = run_from_files(
        spark, medium_dir, f"{tmp_path}/kept", late=False
    ).complete_days()[:1]
    original_files = (
        Warehouse(spark, f"{tmp_path}/kept").report.read(first_day).inputFiles()
    )
    warehouse = run_from_files(spark, medium_dir, f"{tmp_path}/kept")
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(
        run_from_files(spark, medium_dir, f"{tmp_path}/fresh")
    )
    assert (
        original_files
        and warehouse.report.read(first_day).inputFiles() == original_files
    )


def test_late_raw_file_preserves_rows_from_archived_files(spark, tmp_path):
    warehouse = run_from_files(
        spark, worked_example.write_as_raw_files(tmp_path / "in"), f"{tmp_path}/out"
    )
    (tmp_path / "later").mkdir()

    def write_and_backfill(filename: str, text: str):
        Path(tmp_path, "later", filename).write_text(text)
        return DailyCycle(
            warehouse, OfficeFiles.of(Staging(spark, f"{tmp_path}/later"))
        ).backfill()

    assert write_and_backfill("transactions_02032021.txt", lines("late")) == [
        march(2),
        march(3),
    ]
    assert write_and_backfill("transactions_today.txt", "") == []
    assert warehouse.transactions.read().count() == len(FEEDS["card_transactions"]) + 1
    assert collect_multiset(warehouse.transaction_file_log.read(), "status") == {
        ("accepted",): 4,
        ("bad name",): 1,
    }


def test_backfill_of_late_and_resent_staged_rows_matches_full_rebuild(spark, tmp_path):
    transactions, snapshots, _ = FEEDS.values()
    warehouse = run_from_feeds(
        spark, worked_example.write_as_tables(tmp_path / "in"), f"{tmp_path}/kept"
    )
    original_files = warehouse.transactions.read([march(1)]).inputFiles()
    feeds = dict(FEEDS)
    deliveries = [
        ({}, []),
        ({"card_transactions": [*transactions, transactions[1]]}, [march(3)]),
        (
            {"terminal_snapshots": [*snapshots, ("T9", "POS", "East", None, march(2))]},
            [march(2), march(3)],
        ),
    ]
    for feed_updates, reprocessed_days in deliveries:
        feeds |= feed_updates
        input_dir = write_bank_tables(tmp_path / "in", **DIMENSIONS, **feeds)
        assert (
            DailyCycle(warehouse, StagedFeeds.of(Staging(spark, input_dir))).backfill()
            == reprocessed_days
        )
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(
        run_from_feeds(spark, input_dir, f"{tmp_path}/fresh")
    )
    assert warehouse.transactions.read([march(1)]).inputFiles() == original_files


@pytest.fixture(scope="module")
def first_two_days(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("two-days")
    feeds = {
        name: [row for row in rows if row[-1] < march(3)]
        for name, rows in FEEDS.items()
    }
    return collect_warehouse_rows(
        run_from_feeds(
            spark,
            write_bank_tables(base_dir / "in", **DIMENSIONS, **feeds),
            f"{base_dir}/out",
        )
    )


@pytest.mark.parametrize(
    ("days_per_pass", "feed", "row", "fault"),
    [
        (
            1,
            "card_transactions",
            ("99", None, "1", "nobody", None, None, None, march(3)),
            "unknown card",
        ),
        (
            7,
            "card_transactions",
            ("99", None, "1", "nobody", None, None, None, march(3)),
            "unknown card",
        ),
        (
            7,
            "terminal_snapshots",
            ("T8", "POS", "West", OVERLONG_TEXT, march(3)),
            "too long",
        ),
        (7, "passport_blacklist", (None, OVERLONG_TEXT, march(3)), "too long"),
    ],
)
def test_strict_mode_commits_days_before_validation_error(
    spark, tmp_path, first_two_days, days_per_pass, feed, row, fault
):
    staging = Staging(
        spark,
        write_bank_tables(
            tmp_path / "in", **DIMENSIONS, **FEEDS | {feed: [*FEEDS[feed], row]}
        ),
    )
    cycle = DailyCycle(
        initialise_warehouse(staging, f"{tmp_path}/out", strict=True),
        StagedFeeds.of(staging),
    )
    with pytest.raises(InputValidationError, match=f"2021-03-03 for {fault}: 1"):
        cycle.backfill(days_per_pass)
    assert cycle.warehouse.complete_days() == [march(1), march(2)]
    assert collect_warehouse_rows(cycle.warehouse) == first_two_days


def test_strict_mode_error_identifies_invalid_workbook(spark, tmp_path):
    staging = Staging(spark, worked_example.write_as_raw_files(tmp_path / "in"))
    Path(staging.folder, "passport_blacklist_02032021.xlsx").write_bytes(
        build_blacklist_workbook(OVERLONG_TEXT)
    )
    warehouse = initialise_warehouse(
        staging, f"{tmp_path}/out", by_office=True, strict=True
    )
    with pytest.raises(
        InputValidationError,
        match="too long: 1, such as in passport_blacklist_02032021.xlsx",
    ):
        DailyCycle(warehouse, OfficeFiles.of(staging)).backfill()
    assert (
        warehouse.complete_days()
        == warehouse.transactions.days()
        == warehouse.snapshots.days()
        == [march(1)]
    )


def test_invalid_file_blocks_only_its_own_office(spark, tmp_path):
    transaction_files = [
        (f"{office}transactions_0{day}032021.txt", lines("1", "1"))
        for office in ("", "a/")
        for day in (1, 2, 3)
    ]
    transaction_files += [
        ("b/transactions_01032021.txt", lines("1;;;nobody")),
        ("transactions_30022021.txt", ""),
    ]
    workbooks = [
        ("terminals_01032021.xlsx", terminals(T1="North", T2="я" * 128)),
        ("terminals_03032021.xlsx", terminals(T1="North")),
        ("a/passport_blacklist_01032021.xlsx", build_blacklist_workbook("P1", "P1")),
        ("a/passport_blacklist_02032021.xlsx", build_blacklist_workbook("P2")),
        ("a/terminals_02032021.xlsx", terminals(T1=OVERLONG_TEXT)),
        ("b/terminals_02032021.xlsx", b""),
    ]
    late_workbooks = [
        ("b/passport_blacklist_01032021.xlsx", build_blacklist_workbook(OVERLONG_TEXT))
    ]
    tables = dict(
        transaction_files=transaction_files,
        workbook_files=workbooks,
        late_workbook_files=late_workbooks,
    )
    assert set(
        collect_multiset(
            files.load_deliveries_strict(
                spark, write_bank_tables(tmp_path, **DIMENSIONS, **tables)
            )
        )
    ) == {
        ("", march(1), "loaded", None, 2, 0, 2),
        ("", march(2), "loaded", None, 2, 0, 0),
        ("", march(3), "loaded", None, 2, 0, 1),
        ("a", march(1), "loaded", None, 2, 2, 0),
        ("a", march(2), "refused", "a/terminals_02032021.xlsx", 0, 0, 0),
        ("a", march(3), "blocked", None, 0, 0, 0),
        ("b", march(1), "refused", "b/passport_blacklist_01032021.xlsx", 0, 0, 0),
        ("b", march(2), "blocked", None, 0, 0, 0),
    }
