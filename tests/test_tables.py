"""Table writes are atomic and never delete existing files."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fraudmart.schemas import COUNT, DATE, TEXT, build_schema
from fraudmart.sources.filesystem import Folder
from fraudmart.sources.tables import QuarantiningTable, Table
from tests.support import collect_multiset, make_df, march

SCHEMA = build_schema(value=COUNT, day=DATE)


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/my table", SCHEMA, ["day"])
    table.append(
        make_df(spark, SCHEMA, [(1, march(1)), (2, march(2)), (3, None)]),
        source="first",
    )
    return table


def values(df) -> list[int]:
    return sorted(row.value for row in df.collect())


def test_new_table_is_empty_and_preserves_schema(spark, tmp_path):
    Table(spark, str(tmp_path), SCHEMA, ["day"]).create()
    df = Table.open(spark, str(tmp_path)).read()
    assert df.isEmpty() and df.schema == SCHEMA
    with pytest.raises(FileNotFoundError):
        Table.open(spark, f"{tmp_path}/nothing")


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, table):
    table.replace_partitions(
        make_df(spark, SCHEMA, [(4, None), (5, march(3))]), [march(2)]
    )
    assert values(table.read()) == [1, 4, 5]
    assert values(table.read([None, march(9)])) == [4]
    assert values(table.read_last_write()) == [4, 5]
    assert table.days() == [march(1), march(3)]
    assert table.notes == {"source": "first"}


def test_self_overwrite_preserves_snapshot_isolation(spark, table, tmp_path):
    other_reader = Table.open(spark, table.path)
    snapshot_df = other_reader.read()
    original_files = set(tmp_path.rglob("*.parquet"))
    table.replace(snapshot_df.withColumn("value", col("value") * 10))
    assert values(snapshot_df) == [1, 2, 3]
    assert values(other_reader.read()) == [10, 20, 30]
    assert original_files < set(tmp_path.rglob("*.parquet"))
    assert table.superseded() == [str(original_files.pop().parent.parent)]


def test_superseded_lists_replaced_partitions_of_partially_active_write(
    spark, table, tmp_path
):
    for value in 4, 5:
        table.replace_partitions(
            make_df(spark, SCHEMA, [(value, None), (value, march(value))])
        )
    active_dirs = {
        Path(unquote(urlparse(uri).path)).parent for uri in table.read().inputFiles()
    }
    superseded_dirs = {
        path.parent for path in tmp_path.rglob("*.parquet")
    } - active_dirs
    assert (
        len(superseded_dirs) == 2
        and set(map(Path, table.superseded())) == superseded_dirs
    )


def test_only_fragmented_partitions_are_compacted(spark, table):
    original_files = table.read([march(2)]).inputFiles()
    for value in 4, 5:
        table.append(make_df(spark, SCHEMA, [(value, march(1))]))
    table.compact(2, lambda df: df.groupBy("day").agg(F.sum("value").alias("value")))
    assert (
        values(table.read()) == [2, 3, 10]
        and table.read([march(2)]).inputFiles() == original_files
    )


def test_failed_write_or_validation_leaves_table_unchanged(table):
    def fail_validation(written_df):
        raise ValueError(f"refused {written_df.count()} rows")

    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            table.read().withColumn(
                "value", expr("if(value = 2, raise_error('made-up failure'), 0)")
            )
        )
    with pytest.raises(ValueError, match="refused 3 rows"):
        table.append(table.read(), before_publish=fail_validation, source="second")
    assert values(table.read()) == [1, 2, 3]
    assert table.notes == {"source": "first"}


def test_quarantined_rows_are_separated_from_valid_rows(spark, tmp_path):
    table = QuarantiningTable(spark, str(tmp_path), SCHEMA, ["day"])
    table.replace(
        make_df(
            spark,
            build_schema(SCHEMA, status=TEXT),
            [(1, march(1), "loaded"), (2, march(1), "too odd")],
        )
    )
    assert (
        collect_multiset(table.read())
        == collect_multiset(Table.open(spark, table.path).read())
        == {(1, march(1)): 1}
    )
    assert collect_multiset(table.quarantine()) == {(2, march(1), "too odd"): 1}


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note", "первый")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert folder.read_text("note") == "первый"
