"""Tests for workbooks: round trips, format variants, rejections, and sample data checked with an independent parser."""

from __future__ import annotations

import io
import random
import re
import zipfile
from collections import Counter
from contextlib import suppress
from datetime import date, datetime, timedelta
from html import unescape

import pytest

from fraudmart.plans import files, warehousing
from fraudmart.plans.definitions import build_sql_definition
from fraudmart.schemas import TERMINAL
from fraudmart.sources import xlsx
from fraudmart.sources.tables import Table
from fraudmart.warehouse.catalog import Warehouse
from tests.support import (
    assert_matches_sql_definition,
    collect_multiset,
    march,
    read_table,
    run_sql,
    build_workbook,
    build_workbook_from_xml,
    write_bank_tables,
)
from tests.test_history import compute_expected_history

BLACKLIST_HEADER = ("date", "passport")


def test_cell_values_round_trip(spark, tmp_path):
    rng = random.Random(2)
    values = [None, None, "", " a ", 'я<&>"', "007", "two\nlines", 7, -0.25]
    sheets = {
        str(i): [
            rng.choices(values, k=rng.randrange(6)) for _ in range(rng.randrange(9))
        ]
        for i in range(40)
    }
    cell_types = {str: "text", int: "number", float: "number"}
    expected = Counter(
        (
            path,
            row_no,
            column_index + 1,
            str(header) if header else None,
            cell_types[type(value)],
            str(value),
        )
        for path, rows in sheets.items()
        for row_no, row in enumerate(rows[1:], 2)
        for column_index, (value, header) in enumerate(zip(row, rows[0] + [None] * 6))
        if value
    )
    # Deliberately corrupt files: truncated, empty, and with malformed XML.
    corrupt_files = {
        "cut": build_workbook([["a"], ["b"]])[:200],
        "empty": b"",
        "xml": build_workbook_from_xml("<row><c>"),
    }
    valid_files = {path: build_workbook(rows) for path, rows in sheets.items()}
    input_dir = write_bank_tables(
        tmp_path, workbook_files=[*valid_files.items(), *corrupt_files.items()]
    )
    assert (
        collect_multiset(files.read_workbooks(spark, input_dir, str(tmp_path)))
        == expected
    )
    unreadable_df = Table.open(spark, f"{tmp_path}/workbooks/unreadable").read()
    assert {row.file_path for row in unreadable_df.collect()} == set(corrupt_files)


def test_parses_all_cell_storage_formats():
    shared_strings_xml = "<si><t>plain</t></si><si><r><rPr><b/></rPr><t>ru</t></r><r><t>ns </t></r><rPh><t>hint</t></rPh></si><si/>"
    rows_xml = (
        '<row><c t="s"><v>1</v></c><c t="s"><v>2</v></c><c><f>1+1</f><v>2.50</v></c></row>'
        '<row r="4"><c r="B4"/></row>'
        '<row><c r="AA5" t="str"><v>formula</v></c><c t="b"><v>1</v></c></row>'
    )
    assert list(
        xlsx.iter_first_sheet_rows(
            build_workbook_from_xml(rows_xml, shared_strings_xml)
        )
    ) == [
        (1, ["runs ", None, "2.50"], [False, False, True], [False] * 3),
        (5, [None] * 26 + ["formula", "1"], [False] * 28, [False] * 28),
    ]


def test_corruption_at_any_offset_raises_only_workbook_read_errors():
    content = build_workbook([BLACKLIST_HEADER, (44256, "P1")])
    for offset in range(len(content)):
        for byte in (0, 14, 255):
            with suppress(*xlsx.WORKBOOK_READ_ERRORS):
                list(
                    xlsx.iter_first_sheet_rows(
                        content[:offset] + bytes([byte]) + content[offset + 1 :]
                    )
                )


def test_blacklist_workbooks_are_fully_loaded_or_rejected(spark, tmp_path):
    workbooks = {
        "accepted": [
            ("note", "passport", "date", "date"),
            ("x", 1234567, 44256.75, "?"),
            (),
            (None, " P", "2021-03-03"),
            ("y",),
        ],
        "accepted/empty": [BLACKLIST_HEADER],
        "missing header": [("Date", "passport"), (44256, "P1")],
        "missing header/late": [(), BLACKLIST_HEADER, (44256, "P1")],
        "bad date": [
            BLACKLIST_HEADER,
            (44256, "P1"),
            (),
            ("2021-02-30", "P2"),
            ("44256", "P3"),
        ],
        "bad date/huge": [BLACKLIST_HEADER, (1e12, "P1")],
    }
    input_files = [
        (f"{folder}/passport_blacklist_02032021.xlsx", build_workbook(rows))
        for folder, rows in workbooks.items()
    ]
    input_files.append(("unreadable/passport_blacklist_02032021.xlsx", b"PK"))
    input_files.append(("bad name/passport_blacklist_32032021.xlsx", b""))
    input_dir = write_bank_tables(
        tmp_path,
        workbook_files=[
            *input_files,
            ("old_passport_blacklist_02032021.xlsx", input_files[0][1]),
        ],
    )

    blacklist_df = files.load_blacklist_workbooks(spark, input_dir, str(tmp_path))
    assert collect_multiset(blacklist_df, "date_bl", "passport_num") == {
        (march(1), "1234567"): 1,
        (march(3), " P"): 1,
        (None, None): 1,
    }
    assert collect_multiset(blacklist_df, "batch_date") == {(march(2),): 3}
    log_df = Warehouse(spark, f"{tmp_path}/office_warehouse").blacklist_file_log.read()
    assert collect_multiset(log_df, "file_path", "status") == Counter(
        (path, path.split("/")[0]) for path, _ in input_files
    )
    assert collect_multiset(
        files.check_castable(spark, input_dir), "record_no", "raw_value"
    ) == {(2, "2021-02-30"): 1, (3, "44256"): 1}


def test_history_is_tracked_per_office_and_ignores_rejected_workbooks(spark, tmp_path):
    snapshot_workbook = build_workbook([TERMINAL.names, ("T1", "POS", "North", 12)])
    input_files = {
        "a/terminals_28022021.xlsx": snapshot_workbook,
        "a/terminals_01032021.xlsx": build_workbook([TERMINAL.names]),
        "a/terminals_02032021.xlsx": snapshot_workbook[:-30],
        "x/b/terminals_28022021.xlsx": snapshot_workbook,
        "x/b/terminals_03032021.xlsx": build_workbook([TERMINAL.names, (None, "POS")]),
        "terminals_01032021.xlsx": snapshot_workbook,
    }
    history_df = files.load_terminal_workbooks(
        spark, write_bank_tables(tmp_path, workbook_files=list(input_files.items()))
    )
    assert set(
        collect_multiset(
            history_df,
            "office",
            "terminal_address",
            "start_dttm",
            "end_dttm",
            "deleted_flg",
        )
    ) == {
        ("a", "12", "2021-02-28 00:00:00", "2999-12-31 23:59:59", 0),
        ("x/b", "12", "2021-02-28 00:00:00", "2021-03-03 00:00:00", 0),
        ("x/b", "12", "2021-03-03 00:00:00", "2999-12-31 23:59:59", 1),
        ("", "12", "2021-03-01 00:00:00", "2999-12-31 23:59:59", 0),
    }


def extract_cells(content: bytes) -> dict[int, dict[str, str]]:
    """Return a sample workbook's cell text by row and column letter, using regexes instead of an XML parser."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    relationship_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{relationship_id}"[^>]*Target="([^"]+)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    rows = {}
    for column, row, attributes, body in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{sheet_path}"]
    ):
        body = (
            shared_strings[int(re.sub("<.*?>", "", body))]
            if 't="s"' in attributes
            else body
        )
        if text := unescape(re.sub("<.*?>", "", body)):
            rows.setdefault(int(row), {})[column] = text
    return rows


def extract_rows(content: bytes) -> list[dict]:
    """Return a sample workbook's data rows as dicts keyed by header."""
    rows = extract_cells(content)
    header = rows.pop(1, {})
    return [
        {name: row.get(column) for column, name in header.items()}
        for row in rows.values()
    ]


def parse_excel_date(text: str | None) -> date | None:
    return text and (
        date.fromisoformat(text)
        if "-" in text
        else date(1899, 12, 30) + timedelta(int(float(text)))
    )


def parse_file_date(path: str) -> date:
    return datetime.strptime(path[-13:-5], "%d%m%Y").date()


@pytest.fixture(scope="module")
def scraped_terminals(medium_dir) -> dict[str, list[tuple]]:
    snapshots_by_office = {}
    for file in read_table(medium_dir, "workbook_files"):
        for row in extract_rows(file["content"]):
            if row.keys() >= set(TERMINAL.names):
                snapshot_row = (
                    *(row[name] for name in TERMINAL.names),
                    parse_file_date(file["file_path"]),
                )
                snapshots_by_office.setdefault(
                    file["file_path"].split("/")[0], []
                ).append(snapshot_row)
    return snapshots_by_office


@pytest.fixture(scope="module")
def scraped_blacklist(medium_dir) -> list[tuple]:
    entries = []
    for file in read_table(medium_dir, "workbook_files"):
        with suppress(KeyError, ValueError):
            batch_date = parse_file_date(file["file_path"])
            entries += [
                (parse_excel_date(row["date"]), row["passport"], batch_date)
                for row in extract_rows(file["content"])
            ]
    return entries


def test_sample_cells(spark, medium_dir):
    sheets = {
        file["file_path"]: extract_cells(file["content"])
        for file in read_table(medium_dir, "workbook_files")
    }
    expected = Counter(
        (path, row_no, ord(letter) - ord("A") + 1, rows.get(1, {}).get(letter), text)
        for path, rows in sheets.items()
        for row_no in rows.keys() - {1}
        for letter, text in rows[row_no].items()
    )
    assert (
        collect_multiset(files.read_workbooks(spark, medium_dir).drop("cell_type"))
        == expected
    )


def test_sample_invalid_timestamps_and_dates(spark, medium_dir):
    source_sql = f"({build_sql_definition('file_transactions')}) WHERE NOT odd_quotes AND transaction_date IS NULL"
    _, invalid_timestamps = run_sql(
        medium_dir,
        f"SELECT file_path, record_no, 'transaction_date', time_text FROM {source_sql}",
    )
    expected = Counter(row for row in invalid_timestamps if row[-1] is not None)
    for file in read_table(medium_dir, "workbook_files"):
        for record_no, row in enumerate(extract_rows(file["content"]), 1):
            try:
                parse_excel_date(row.get("date"))
            except ValueError:
                expected[file["file_path"], record_no, "date", row["date"]] += 1
    assert collect_multiset(files.check_castable(spark, medium_dir)) == expected


def test_sample_blacklist_workbooks(spark, medium_dir, scraped_blacklist):
    assert collect_multiset(
        files.load_blacklist_workbooks(spark, medium_dir).drop("file_path")
    ) == Counter(scraped_blacklist)


def test_sample_terminal_workbooks(spark, medium_dir, scraped_terminals):
    expected = [
        (office, *version)
        for office, rows in scraped_terminals.items()
        for version in compute_expected_history(rows)
    ]
    history_df = files.load_terminal_workbooks(spark, medium_dir)
    assert collect_multiset(history_df) == {
        (*version[:5], *map(str, version[5:7]), version[7]): 1 for version in expected
    }
    snapshot_rows = Counter(
        row[:-1] for rows in scraped_terminals.values() for row in rows
    )
    assert (
        collect_multiset(
            files.read_terminal_snapshot(spark, medium_dir), *TERMINAL.names
        )
        >= snapshot_rows
    )


def test_daily_job_from_files_matches_sql_definition(
    spark, medium_dir, tmp_path, scraped_terminals, scraped_blacklist
):
    tables = {
        name: read_table(medium_dir, name)
        for name in ("bank_clients", "bank_accounts", "transaction_files")
    }
    loaded_card_nums = {
        row[0] for row in run_sql(medium_dir, build_sql_definition("loaded_holders"))[1]
    }
    tables["bank_cards"] = [
        card
        for card in read_table(medium_dir, "bank_cards")
        if card["card_num"] in loaded_card_nums
    ]
    _, accepted_rows = run_sql(
        write_bank_tables(tmp_path / "files", **tables),
        build_sql_definition("load_transaction_files"),
    )
    staged_dir = write_bank_tables(
        tmp_path / "staged",
        **tables,
        card_transactions=[row[1:] for row in accepted_rows],
        terminal_snapshots=[row for rows in scraped_terminals.values() for row in rows],
        passport_blacklist=scraped_blacklist,
    )
    assert_matches_sql_definition(
        warehousing.daily_cycle_from_files(spark, medium_dir),
        staged_dir,
        "daily_cycle_parity",
    )


def read_delivered_files(input_dir: str, table_name: str) -> dict:
    input_files = read_table(input_dir, table_name) + read_table(
        input_dir, f"late_{table_name}"
    )
    return {file["file_path"]: file["content"] for file in input_files}


def test_corrected_job_with_late_files_matches_sql_definition(
    spark, medium_dir, tmp_path
):
    snapshots_by_office, blacklist_entries = {}, []
    for path, content in read_delivered_files(medium_dir, "workbook_files").items():
        with suppress(KeyError, ValueError):
            if re.search(r"/terminals_\d{8}\.", path):
                rows = [
                    (*(row[name] for name in TERMINAL.names), parse_file_date(path))
                    for row in extract_rows(content)
                ]
                snapshots_by_office.setdefault(path.split("/")[0], []).extend(rows)
            elif re.search(r"/passport_blacklist_\d{8}\.", path):
                blacklist_entries += [
                    (
                        parse_excel_date(row["date"]),
                        row["passport"],
                        parse_file_date(path),
                    )
                    for row in extract_rows(content)
                ]

    # Build daily snapshots from each terminal's latest active version across offices; ties go to the office that sorts first.
    versions = [
        version
        for office in sorted(snapshots_by_office)
        for version in compute_expected_history(snapshots_by_office[office])
    ]
    merged_snapshots = {
        (version[0], day): (*version[:4], day)
        for day in {row[-1] for rows in snapshots_by_office.values() for row in rows}
        for version in sorted(reversed(versions), key=lambda version: version[4])
        if not version[6] and version[4].date() <= day < version[5].date()
    }
    tables = {
        name: read_table(medium_dir, name) for name in ("bank_clients", "bank_accounts")
    }
    loaded_card_nums = {
        row[0] for row in run_sql(medium_dir, build_sql_definition("loaded_holders"))[1]
    }
    tables["bank_cards"] = [
        card
        for card in read_table(medium_dir, "bank_cards")
        if card["card_num"] in loaded_card_nums
    ]
    tables["transaction_files"] = read_delivered_files(
        medium_dir, "transaction_files"
    ).items()
    _, accepted_rows = run_sql(
        write_bank_tables(tmp_path / "files", **tables),
        build_sql_definition("load_transaction_files"),
    )
    tables |= dict(
        card_transactions=[row[1:] for row in accepted_rows],
        terminal_snapshots=merged_snapshots.values(),
    )
    staged_dir = write_bank_tables(
        tmp_path / "staged", **tables, passport_blacklist=blacklist_entries
    )
    assert_matches_sql_definition(
        warehousing.daily_cycle_from_files_corrected(spark, medium_dir),
        staged_dir,
        "daily_cycle",
    )


def test_sample_workbooks_as_named_tables(spark, medium_dir):
    rows_by_table = {}
    for path, content in read_delivered_files(medium_dir, "workbook_files").items():
        rows_by_table.setdefault(re.sub(r".*/|(_\d{8})?\.xlsx", "", path), []).extend(
            extract_rows(content)
        )
    column_profiles = {
        (row.table_name, row.column_name): row
        for row in files.load_named_tables(spark, medium_dir).collect()
    }
    for table_name, rows in rows_by_table.items():
        for column in {column for row in rows for column in row}:
            profile = column_profiles[table_name, column]
            assert (profile.n_rows, profile.n_filled) == (
                len(rows),
                sum(bool(row.get(column)) for row in rows),
            )
    expected_types = {
        "terminal_id": "string",
        "daily_limit": "bigint",
        "fee_pct": "double",
        "checked_at": "timestamp",
    }
    assert {
        column: column_profiles["cash_limits", column].inferred_type
        for column in expected_types
    } == expected_types
