"""Compare the single-pass SCD Type 2 merge with a reference implementation that applies snapshots sequentially."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, time, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from fraudmart.functions.times import timestamp_literal
from fraudmart.modes import Mode
from fraudmart.operators.history import OPEN_END, Versioning
from fraudmart.rules.terminals import terminal_versioning, with_city
from fraudmart.schemas import DATE, OPERATION, SNAPSHOTS, TERMINAL, TEXT, build_schema
from fraudmart.warehouse.catalog import Warehouse
from fraudmart.warehouse.loads import load_snapshot_at, load_snapshots, repair_history
from tests import worked_example
from tests.support import collect_multiset, make_df, march

DAYS = [march(day) for day in (1, 2, 4, 5, 9)]
VERSION_COLUMNS = [*TERMINAL.names, "start_dttm", "end_dttm", "deleted_flg"]


def generate_snapshots() -> list[tuple]:
    rng = random.Random(5)
    return [
        (
            terminal,
            "POS",
            rng.choice(["A", "A", "A", "B", None]),
            rng.choice(["x", "x", "x", None]),
            day,
        )
        for day in DAYS
        for terminal in [None, *map(str, range(200))]
        for _ in range(rng.choice([0, 0, 1, 1, 1, 2]))
    ]


def compute_expected_history(snapshots, mode: Mode = Mode.CORRECTED) -> Counter:
    """Compute the expected versions by applying ``(id, type, city, address, day)`` rows one day at a time."""
    versions, current = [], {}
    for day in sorted({row[-1] for row in snapshots}):
        rows_desc = sorted(
            snapshots,
            key=lambda row: [(v is not None, v or "") for v in row[1:4]],
            reverse=True,
        )
        snapshot = {
            row[0]: row[1:4]
            for row in rows_desc
            if row[-1] == day and row[0] is not None
        }
        midnight = datetime.combine(day, time())
        for key in snapshot.keys() | current.keys():
            old, new = current.get(key), snapshot.get(key)
            if old is None:
                next_version = new, 0
            elif new is None:
                next_version = (
                    (old["values"], 1)
                    if mode is Mode.PARITY or not old["flag"]
                    else None
                )
            elif mode is Mode.PARITY:
                has_changed = any(
                    None not in pair and pair[0] != pair[1]
                    for pair in zip(old["values"], new)
                )
                next_version = (old["values"], 0) if has_changed else None
            else:
                next_version = (new, 0) if old["flag"] or old["values"] != new else None
            if next_version:
                if old:
                    old["end"] = midnight - timedelta(seconds=mode is Mode.PARITY)
                current[key] = dict(
                    key=key,
                    values=next_version[0],
                    start=midnight,
                    end=OPEN_END,
                    flag=next_version[1],
                )
                versions.append(current[key])
    return Counter(
        (v["key"], *v["values"], v["start"], v["end"], v["flag"]) for v in versions
    )


@pytest.fixture(scope="module")
def snapshots(spark):
    return make_df(spark, SNAPSHOTS, generate_snapshots())


@pytest.mark.parametrize("mode", Mode)
def test_current_and_point_in_time_history_match_reference(snapshots, mode):
    versioning = terminal_versioning(mode)
    history = versioning.build(snapshots)
    assert collect_multiset(history) == compute_expected_history(
        generate_snapshots(), mode
    )
    early_snapshots = [row for row in generate_snapshots() if row[-1] <= DAYS[2]]
    assert collect_multiset(
        versioning.known_on(history, DAYS[2])
    ) == compute_expected_history(early_snapshots, mode)


def test_history_as_of_midnight_matches_snapshot(snapshots):
    versioning = terminal_versioning()
    actual = versioning.as_of(
        versioning.build(snapshots), timestamp_literal(march(4, "00:00:00"))
    )
    expected = versioning.kept_rows(snapshots).where(col("batch_date") == march(4))
    assert collect_multiset(actual, *TERMINAL.names) == collect_multiset(
        expected, *TERMINAL.names
    )


@pytest.mark.parametrize("mode", Mode)
def test_snapshot_loads_are_idempotent_and_order_independent(
    spark, snapshots, tmp_path, mode
):
    warehouse = Warehouse.create(spark, str(tmp_path), mode)
    for day_indices in ([1, 3], [4], [0], [2], [4]):
        load_snapshots(warehouse, snapshots, [DAYS[index] for index in day_indices])
    history = warehouse.history.read()
    assert collect_multiset(history, *VERSION_COLUMNS) == compute_expected_history(
        generate_snapshots(), mode
    )
    assert set(collect_multiset(history, "version_id").values()) == {1}
    assert collect_multiset(
        warehouse.snapshots.delivered(), *SNAPSHOTS.names
    ) == Counter(generate_snapshots())
    assert set(collect_multiset(warehouse.snapshots.quarantine(), "status")) == {
        ("null key",),
        ("repeated key",),
    }


def test_merge_does_not_rewrite_files_of_previously_closed_versions(
    spark, snapshots, tmp_path
):
    warehouse = Warehouse.create(spark, str(tmp_path))
    load_snapshots(warehouse, snapshots, DAYS[:3])
    closed_version_files = set(warehouse.history.read(DAYS).inputFiles())
    load_snapshots(warehouse, snapshots, DAYS[3:])
    assert closed_version_files and closed_version_files < set(
        warehouse.history.read().inputFiles()
    )
    latest_snapshot = warehouse.snapshots.read(DAYS[-1:])
    assert collect_multiset(spark.table("current_terminals")) == collect_multiset(
        latest_snapshot, *TERMINAL.names
    )


def test_failed_merge_preserves_history_and_next_load_recovers(
    spark, snapshots, tmp_path, monkeypatch
):
    warehouse = Warehouse.create(spark, str(tmp_path))
    load_snapshots(warehouse, snapshots, DAYS[:2])
    before = collect_multiset(warehouse.history.read())
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(
            Versioning, "version_id", lambda self: raise_error("made-up failure")
        )
        load_snapshots(warehouse, snapshots, DAYS[2:3])
    assert collect_multiset(warehouse.history.read()) == before
    load_snapshots(warehouse, snapshots, DAYS[3:])
    assert collect_multiset(
        warehouse.history.read(), *VERSION_COLUMNS
    ) == compute_expected_history(generate_snapshots())


def test_repair_flags_versions_changed_by_late_snapshot(spark, snapshots, tmp_path):
    warehouse = Warehouse.create(spark, str(tmp_path))
    load_snapshots(warehouse, snapshots, DAYS[:1] + DAYS[2:])
    before = compute_expected_history(
        [row for row in generate_snapshots() if row[-1] != DAYS[1]]
    )
    expected = Counter(
        (*version, version not in before)
        for version in compute_expected_history(generate_snapshots())
    )
    assert (
        collect_multiset(
            repair_history(warehouse, snapshots, DAYS[1:2]),
            *VERSION_COLUMNS,
            "repaired",
        )
        == expected
    )


def test_parity_changes_match_worked_example(spark):
    snapshots = make_df(spark, SNAPSHOTS, worked_example.FEEDS["terminal_snapshots"])
    changes = (
        terminal_versioning(Mode.PARITY)
        .changes(snapshots)
        .where(col("batch_date") > march(1))
    )
    # T3 keeps its old city, so the change is detected again. T4 is deleted twice, T5 stays deleted after
    # reappearing, and T7's address changing from null to a value is not detected.
    assert set(
        collect_multiset(
            changes,
            "batch_date",
            "terminal_id",
            "change_type",
            "old.terminal_city",
            "new.terminal_city",
        )
    ) == {
        (march(2), "T3", "changed", "North", "East"),
        (march(3), "T3", "changed", "North", "East"),
        (march(2), "T4", "deleted", "West", None),
        (march(3), "T4", "deleted", "West", None),
        (march(2), "T5", "deleted", "West", None),
        (march(2), "T6", "new", None, "West"),
    }


@pytest.mark.parametrize("mode", Mode)
def test_each_change_adds_one_version_and_deletes_add_tombstones(snapshots, mode):
    changes = terminal_versioning(mode).changes(snapshots)
    new_versions = changes.selectExpr(
        "terminal_id", "to_timestamp_ntz(batch_date)", "int(change_type = 'deleted')"
    )
    assert collect_multiset(new_versions) == Counter(
        (row[0], row[4], row[6])
        for row in compute_expected_history(generate_snapshots(), mode)
    )


@pytest.mark.parametrize(
    ("mode", "closed_at"), [(Mode.CORRECTED, "03:15:00"), (Mode.PARITY, "03:14:59")]
)
def test_version_validity_uses_load_timestamps(spark, tmp_path, mode, closed_at):
    snapshots = make_df(spark, SNAPSHOTS, worked_example.FEEDS["terminal_snapshots"])
    warehouse = Warehouse.create(spark, str(tmp_path), mode)
    for day in 2, 1:
        load_snapshot_at(warehouse, snapshots, march(day), march(day + 1, "03:15:00"))
    assert set(
        collect_multiset(
            warehouse.history.read().where("terminal_id = 'T4'"),
            "start_dttm",
            "end_dttm",
            "deleted_flg",
        )
    ) == {
        (march(2, "03:15:00"), march(3, closed_at), 0),
        (march(3, "03:15:00"), OPEN_END, 1),
    }
    with pytest.raises(ValueError, match="must take effect after"):
        load_snapshots(warehouse, snapshots, [march(3)])

    started_at = datetime.now().replace(microsecond=0)
    load_snapshot_at(warehouse, snapshots, march(3))
    assert (
        started_at
        <= warehouse.history.read().agg(F.max("start_dttm")).first()[0]
        <= datetime.now()
    )
    actual = warehouse.versioning.loads(warehouse.history.read())
    expected = warehouse.versioning.changes(snapshots)
    assert collect_multiset(actual, *actual.columns[:3]) == collect_multiset(
        expected, *actual.columns[:3]
    )


def test_any_dimension_can_be_versioned(spark):
    schema = build_schema(bank=TEXT, branch=TEXT, manager=TEXT, batch_date=DATE)
    rows = [
        ("a", "1", "x", march(1)),
        ("b", "1", "x", march(1)),
        ("a", "1", "y", march(2)),
        ("b", None, "x", march(2)),
    ]
    history = Versioning(keys=["bank", "branch"], tracked=["manager"]).build(
        make_df(spark, schema, rows)
    )
    versions = set(collect_multiset(history, "bank", "manager", "deleted_flg"))
    assert versions == {("a", "x", 0), ("a", "y", 0), ("b", "x", 0), ("b", "x", 1)}


def test_terminal_in_multiple_feeds_resolves_to_one_city_at_a_time(spark):
    cities_by_office = {
        "a": {1: "North", 2: "North", 3: "North", 4: None},
        "b": {2: "South", 3: None, 5: "West"},
    }
    cities_by_office["c"] = {1: "Zenith", 2: None, 5: "Zenith"}
    rows = [
        (office, "T1" if city else None, "POS", city, None, march(day))
        for office, cities in cities_by_office.items()
        for day, city in cities.items()
    ]
    versioning = terminal_versioning(feed=["office"])
    history = versioning.across_feeds(
        versioning.build(
            make_df(spark, build_schema(build_schema(office=TEXT), SNAPSHOTS), rows)
        )
    )
    operations = [
        {"transaction_date": march(day, "12:00:00"), "terminal": "T1"}
        for day in range(1, 6)
    ]
    enriched_df = with_city(make_df(spark, OPERATION, operations), history).orderBy(
        "transaction_date"
    )
    assert [row.city for row in enriched_df.collect()] == [
        "North",
        "South",
        "North",
        None,
        "West",
    ]
