"""Tests for transaction files: accepted format variations, file rejection and schema inference."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter
from datetime import date

from fraudmart.plans import files
from fraudmart.schemas import CARDS, OPERATION, TEXT_FILES
from fraudmart.sources.delimited import parse_text_records
from fraudmart.sources.files import (
    FolderTextSource,
    PackedTextSource,
    read_binary_files,
)
from fraudmart.sources.layouts import import_delimited
from fraudmart.sources.tables import Table
from fraudmart.warehouse.catalog import Warehouse
from fraudmart.warehouse.file_loads import load_transaction_files
from tests.odd_bank import FILES
from tests.support import HEADER, collect_multiset, make_df, march


def make_packed_text(spark, contents) -> PackedTextSource:
    return PackedTextSource(make_df(spark, TEXT_FILES, contents))


def test_folder_source_with_many_splits_matches_packed_source(spark, tmp_path):
    contents = {
        **FILES,
        "a+b 100%/transactions_1.txt": "\n" * 99
        + "".join(f"{i};я\r\n" for i in range(200)),
    }
    for path, content in contents.items():
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_bytes(content.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64")
    session.conf.set("spark.sql.files.openCostInBytes", "1")

    def collect_records(source):
        return collect_multiset(
            parse_text_records(source).selectExpr("to_json(struct(*))")
        )

    assert collect_records(
        FolderTextSource.read(session, str(tmp_path), "*.txt")
    ) == collect_records(make_packed_text(spark, list(contents.items())))
    binary_df = read_binary_files(spark, str(tmp_path), "*.txt")
    assert dict(binary_df.collect()) == {
        path: content.encode() for path, content in contents.items()
    }


def test_audit_status_matches_top_level_directory_name(spark, odd_dir):
    audit_df = files.audit_transaction_files(spark, odd_dir)
    assert collect_multiset(audit_df, "file_path", "status") == Counter(
        (path, path.split("/")[0]) for path in FILES
    )


def test_values_are_mapped_by_header_and_preserved_verbatim(spark, odd_dir):
    common_fields = ("007", march(1, "10:00:00"), "5,00", "K1", "PAYMENT", "SUCCESS")
    assert collect_multiset(
        files.load_transaction_files(spark, odd_dir), *OPERATION.names, "batch_date"
    ) == {
        (*common_fields, "T1", march(1)): 2,
        (*common_fields, "T1", date(2021, 2, 28)): 1,
        (*common_fields, "T9", march(2)): 1,
        (*common_fields, "T1", march(2)): 2,
        ("a;b", None, 'say "NA"', None, "NA", '5" x 7"', None, march(1)): 1,
        (*[None] * 7, march(1)): 1,
    }


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(3)
    rows = [
        ["".join(rng.choices('aя;" ,\\', k=rng.randrange(6))) for _ in range(4)]
        for _ in range(300)
    ]
    rows.append([';"' * 50_000, "x" * 100_000, "", ""])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows([list("abcd"), *rows])
    records_df = parse_text_records(
        make_packed_text(spark, [("f", buffer.getvalue())])
    ).where("record_no > 0")
    actual = [record.fields for record in records_df.orderBy("record_no").collect()]
    assert actual == rows


def test_check_castable_locates_invalid_timestamps(spark, odd_dir):
    invalid_rows = files.check_castable(spark, odd_dir).collect()
    assert {
        (row.file_path.split("/")[1], row.record_no, row.raw_value)
        for row in invalid_rows
    } == {
        ("surplus", 2, "yesterday"),
        ("id", 1, "never"),
        ("many", 1, "2021-02-30 10:00:00"),
        ("many", 3, "2021-03-01 25:00:00"),
        ("many", 4, "2021-03-01T10:00:00"),
        ("many", 5, "2021-3-1 10:00:00"),
        ("many", 6, "2021-03-01 10:00:00 "),
    }


def test_reload_overwrites_partition_even_when_file_is_rejected(spark, tmp_path):
    warehouse = Warehouse.create(spark, str(tmp_path))
    cards_df = make_df(spark, CARDS, [("K1",)])
    valid_files = [
        ("transactions_01032021.txt", f"{HEADER}\n1;;;K1"),
        ("transactions_02032021.txt", f"{HEADER}\n2"),
    ]
    load_transaction_files(
        warehouse, make_packed_text(spark, valid_files), [march(1), march(2)], cards_df
    )
    invalid_files = [("transactions_01032021.txt", f"{HEADER}\n1;;;K1\n3;;;K2")]
    load_transaction_files(
        warehouse, make_packed_text(spark, invalid_files), [march(1)], cards_df
    )
    assert collect_multiset(warehouse.transactions.read(), "transaction_id") == {
        ("2",): 1
    }
    log_rows = collect_multiset(
        warehouse.transaction_file_log.read(), "batch_date", "status", "data_lines"
    )
    assert log_rows == {(march(1), "unknown card", 2): 1, (march(2), "accepted", 1): 1}


def test_import_infers_schema_per_layout_and_overwrites_table(spark, tmp_path):
    import_delimited(
        make_packed_text(spark, [("old", "n;N;a.b;`c`\nx;x;x;x")]), str(tmp_path)
    )
    input_files = [
        ("1", "n;N;a.b;`c`\n007;1.5;1,5\n1;2;3;4;5"),
        ("2", "`c`;a.b;N;n\n;2;-2;-3"),
        ("3", "other\n1"),
    ]
    columns_df = import_delimited(make_packed_text(spark, input_files), str(tmp_path))
    table_name = columns_df.where("column_name = 'n'").first().table_name
    df = Table.open(spark, f"{tmp_path}/{table_name}").read()
    assert df.dtypes == [
        ("N", "double"),
        ("`c`", "string"),
        ("a.b", "string"),
        ("n_", "bigint"),
    ]
    assert collect_multiset(df) == {(1.5, None, "1,5", 7): 1, (-2.0, None, "2", -3): 1}
