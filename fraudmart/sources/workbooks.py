"""Read XLSX workbooks into one DataFrame. Python tasks only decode; column mapping and validation are Spark expressions."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode
from pyspark.sql.types import ArrayType, IntegerType

from fraudmart.schemas import COUNT, FLAG, TEXT, build_schema
from fraudmart.session import get_shuffle_partitions
from fraudmart.sources import xlsx
from fraudmart.sources.records import is_data_record

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

SHEET_RECORD_SCHEMA = build_schema(
    file_path=TEXT,
    header=ArrayType(TEXT),
    error=TEXT,
    record_no=COUNT,
    row_no=IntegerType(),
    fields=ArrayType(TEXT),
    numeric=ArrayType(FLAG),
    dated=ArrayType(FLAG),
)

_CELL_COLUMNS = ("fields", "numeric", "dated")
_RECORDS_PER_BATCH = 10_000


def parse_sheet_records(files: DataFrame) -> DataFrame:
    """Parse the first sheet of each ``(file_path, content)`` row into records.

    Row 1 is the header and fully blank rows are skipped: ``record_no`` numbers the remaining rows, while
    ``row_no`` is the row number in the sheet. Blank cells and empty strings become null, and numbers keep
    their stored digits. An unreadable workbook yields only record 0, with ``error`` set.
    """

    def decode_workbooks(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(SHEET_RECORD_SCHEMA)
        records = []
        for batch in batches:
            for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                # Corruption may only surface in the last row, so buffer Arrow batches until the sheet is fully parsed.
                file_info = {"file_path": path, "header": []}
                buffered_batches = []
                rows = []
                record_no = 0
                try:
                    for row_no, *cells in xlsx.iter_first_sheet_rows(content.as_py()):
                        if row_no == 1:
                            file_info["header"] = cells[0]
                            continue
                        record_no += 1
                        rows.append(
                            dict(
                                zip(_CELL_COLUMNS, cells),
                                **file_info,
                                record_no=record_no,
                                row_no=row_no,
                            )
                        )
                        if len(rows) == _RECORDS_PER_BATCH:
                            buffered_batches, rows = [
                                *buffered_batches,
                                pa.RecordBatch.from_pylist(rows, arrow_schema),
                            ], []
                except xlsx.WORKBOOK_READ_ERRORS as exc:
                    file_info, buffered_batches, rows = (
                        file_info
                        | dict(header=[], error=f"{type(exc).__name__}: {exc}"),
                        [],
                        [],
                    )
                yield from buffered_batches
                records += [file_info | dict(record_no=0), *rows]
                if len(records) >= _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records = []
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    # Decoding costs far more than shuffling a compressed workbook, so repartition even small inputs.
    num_partitions = get_shuffle_partitions(files.sparkSession)
    return (
        files.select("file_path", "content")
        .repartition(num_partitions, "file_path")
        .mapInArrow(decode_workbooks, SHEET_RECORD_SCHEMA)
    )


def explode_cells(records: DataFrame) -> DataFrame:
    """Return one row per non-blank cell below the header, with its position, column name, type and value."""
    exploded = records.where(is_data_record()).select(
        "*", posexplode("fields").alias("_place", "cell_value")
    )
    return exploded.where("cell_value IS NOT NULL").selectExpr(
        "file_path",
        "row_no",
        "_place + 1 AS column_no",
        "get(header, _place) AS column_name",
        "if(numeric[_place], 'number', 'text') AS cell_type",
        "cell_value",
    )


def find_unreadable_workbooks(records: DataFrame) -> DataFrame:
    """Return the path and ``error`` of each workbook that could not be decoded."""
    return records.where("error IS NOT NULL").select("file_path", "error")
