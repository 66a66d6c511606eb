"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from fraudmart import schemas
from fraudmart.plans.definitions import build_sql_definition
from fraudmart.sources.staging import TABLE_SCHEMAS
from fraudmart.sources.tables import Table

HEADER = ";".join(schemas.OPERATION.names)


def march(day: int, clock: str | None = None) -> date | datetime:
    """Return a date in March 2021, or a datetime if ``clock`` gives a time of day."""
    return (
        datetime.fromisoformat(f"2021-03-{day:02} {clock}")
        if clock
        else date(2021, 3, day)
    )


def make_arrow_table(schema, records) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing fields with nulls."""
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark, schema, records):
    return (
        spark.createDataFrame(make_arrow_table(schema, records), schema)
        if records
        else schemas.create_empty_df(spark, schema)
    )


def write_bank_tables(input_dir: Path, skip=(), **tables) -> str:
    """Write the input tables as Parquet, except those in ``skip``. Tables not provided are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        if name not in skip:
            pq.write_table(
                make_arrow_table(schema, tables.get(name, [])),
                input_dir / f"{name}.parquet",
            )
    return str(input_dir)


def read_table(input_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()


def collect_multiset(df, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_warehouse_rows(warehouse) -> dict[str, Counter]:
    """Collect every warehouse table, including quarantined rows, without the ``run_ts`` column."""
    return {
        name: collect_multiset(Table.read(table).drop("run_ts"))
        for name, table in warehouse.tables.items()
    }


def run_sql(input_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, input_dir: str, statement: str) -> None:
    """Assert that columns and rows, including duplicates, match the SQL result up to floating-point rounding."""
    expected_columns, expected = run_sql(input_dir, statement)
    assert df.columns == expected_columns
    actual = [tuple(row) for row in df.collect()]

    def mask_floats(row):
        return tuple(float if isinstance(value, float) else value for value in row)

    def extract_floats(rows):
        sorted_rows = sorted(rows, key=lambda row: repr(mask_floats(row)))
        return [
            value for row in sorted_rows for value in row if isinstance(value, float)
        ]

    assert Counter(map(mask_floats, actual)) == Counter(map(mask_floats, expected))
    assert extract_floats(actual) == pytest.approx(extract_floats(expected), rel=1e-9)


def assert_matches_sql_definition(df, input_dir: str, name: str) -> None:
    assert_matches_sql(df, input_dir, build_sql_definition(name))


def measure_io_rows(spark, job) -> tuple[int, int]:
    """Run ``job`` and return the number of rows its tasks read (from files and caches) and wrote."""
    stages = _collect_stage_metrics(spark, job)
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.outputRecords() for stage in stages
    )


def measure_shuffle_rows(spark, job) -> int:
    """Run ``job`` and return the number of shuffle records its tasks wrote."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, job)
    )


def measure_execution_memory(spark, job) -> int:
    """Run ``job`` and return peak execution memory (sorts, joins and aggregations) in bytes, summed over stages."""
    return sum(
        stage.peakExecutionMemory() for stage in _collect_stage_metrics(spark, job)
    )


def _collect_stage_metrics(spark, job) -> list:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "measured")
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def build_workbook(rows) -> bytes:
    """Build an XLSX workbook: text becomes inline strings, numbers and datetimes numeric cells, and None is omitted."""

    def render_cell(address: str, value) -> str:
        if isinstance(value, datetime):
            return f'<c r="{address}" s="1"><v>{(value - datetime(1899, 12, 30)).total_seconds() / 86_400}</v></c>'
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number: int, values) -> str:
        cells = "".join(
            render_cell(f"{chr(ord('A') + i)}{row_number}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>'

    return build_workbook_from_xml(
        "".join(
            render_row(row_number, values) for row_number, values in enumerate(rows, 1)
        )
    )


def build_workbook_from_xml(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an XLSX workbook whose first tab is stored as ``sheet2.xml``, with ``sheet1.xml`` as a decoy."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>'
        '<sheet name="b" sheetId="2" r:id="two"/><sheet name="a" sheetId="1" r:id="one"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="one" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="two" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="styles" Type="{rels_ns}/styles" Target="styles.xml"/>'
        f'<Relationship Id="texts" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData><row><c><v>0</v></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        # Styles 1 and 2 are date formats. Style 3 is not: the letters in its format are only a colour and a label.
        "xl/styles.xml": f'<styleSheet {main_xmlns}><numFmts><numFmt numFmtId="164" formatCode="dd.mm.yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0&quot; days&quot;"/></numFmts><cellXfs>'
        '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
