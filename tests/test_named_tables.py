"""Test loading files with arbitrary names and layouts into typed tables."""

from __future__ import annotations

import pytest

from fraudmart.cli import main
from fraudmart.plans import files
from fraudmart.sources.named_tables import table_path
from fraudmart.sources.tables import Table
from tests.support import (
    collect_multiset,
    march,
    build_workbook,
    build_workbook_from_xml,
    write_bank_tables,
)


@pytest.fixture
def loose(tmp_path):
    folder = tmp_path / "in"
    (folder / "deep").mkdir(parents=True)
    (folder / "rates.csv").write_text("code;rate\nUSD;73.5")
    (folder / "deep" / "rates_01032021.txt").write_text("rate\n1")
    (folder / "limits.xlsx").write_bytes(
        build_workbook([["limit", "date"], [5, "soon"]])
    )
    return folder


def test_groups_files_by_table_name_and_infers_schema_from_all_values(spark, tmp_path):
    styled_cells = "".join(f'<c s="{style}"><v>44256</v></c>' for style in (2, 3))
    header_cells = "".join(f'<c t="str"><v>{name}</v></c>' for name in ("day", "days"))
    # Some inputs are deliberately malformed: a line with an extra field, a duplicate column name, and an empty workbook.
    text_files = {
        "a/t_01032021.txt": "at;n;x;mixed;none\n2021-03-01;007;-0.0;2021-02-30\n;7;0\n1;2;3;4;5;6",
        "b/t.csv": "n;n\n1;2",
        "a/t_1.txt": "N;n",
    }
    sheet = [
        ["x", None, "at", "x", "mixed"],
        [1e-07, 1, march(1, "00:00:00.4"), "z", 5],
        [None, 1, None, 2],
    ]
    workbooks = {
        "t_02032021.xlsx": build_workbook(
            [*sheet, [None, None, "2021-03-01 10:00:00"]]
        ),
        "../..xlsx": build_workbook_from_xml(
            f"<row>{header_cells}</row><row>{styled_cells}</row>"
        ),
        "t_03032021.xlsx": b"",
    }
    bank_dir = write_bank_tables(
        tmp_path / "in",
        transaction_files=text_files.items(),
        late_workbook_files=workbooks.items(),
    )
    assert set(
        collect_multiset(files.load_named_tables(spark, bank_dir, str(tmp_path)))
    ) == {
        ("t", "at", "timestamp", 4, 3, 2),
        ("t", "n", "bigint", 4, 2, 1),
        ("t", "x", "double", 4, 3, 2),
        ("t", "mixed", "string", 4, 2, 2),
        ("t", "none", "string", 4, 0, 0),
        ("t_1", "N", "string", 0, 0, 0),
        ("t_1", "n", "string", 0, 0, 0),
        (".", "day", "timestamp", 1, 1, 1),
        (".", "days", "bigint", 1, 1, 1),
    }
    root = f"{tmp_path}/named_tables"
    assert collect_multiset(Table.open(spark, table_path(root, ".")).read()) == {
        (march(1, "00:00:00"), 44256): 1
    }
    assert set(collect_multiset(Table.open(spark, f"{root}/skipped").read())) == {
        ("a/t_01032021.txt", "broken lines: 1"),
        ("b/t.csv", "no usable header"),
        ("t_03032021.xlsx", "BadZipFile: File is not a zip file"),
    }


def test_empty_input_produces_no_tables(spark, empty_dir):
    assert files.load_named_tables(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("path", "options", "expected"),
    [
        ("", [], {("rates", 2), ("limits", 1)}),
        ("/rates.csv", [], {("rates", 1)}),
        ("/*.xlsx", ["--table", "own"], {("own", 1)}),
    ],
)
def test_load_accepts_file_folder_or_glob(
    spark, loose, tmp_path, path, options, expected
):
    main(
        [
            "load",
            f"{loose}{path}",
            "--into",
            f"{tmp_path}/out",
            *options,
            "--save",
            f"{tmp_path}/columns",
        ]
    )
    assert (
        set(
            collect_multiset(
                spark.read.parquet(f"{tmp_path}/columns"), "table_name", "n_rows"
            )
        )
        == expected
    )


def test_reads_standalone_files_regardless_of_name(spark, loose):
    assert set(collect_multiset(files.read_delimited(spark, str(loose)), "layout")) == {
        ("code;rate",),
        ("rate",),
    }
    assert set(
        collect_multiset(
            files.read_delimited(spark, str(loose), pattern="*.csv"), "layout"
        )
    ) == {("code;rate",)}
    assert collect_multiset(files.check_castable(spark, str(loose))) == {
        ("limits.xlsx", 1, "date", "soon"): 1
    }
