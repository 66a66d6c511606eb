"""Field lookup by header name and file validation, shared by the text and workbook readers.

Both readers yield *records*: rows with a ``file_path``, the file's ``header``, a one-based ``record_no``
and the record's ``fields``. Each file also yields a sentinel record 0 without fields, so files with no
data still appear in the output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    bool_or,
    col,
    count_if,
    expr,
    get,
    isnull,
    lit,
    nullif,
    size,
)

from fraudmart.functions.logic import first_matching_label
from fraudmart.functions.paths import extract_file_date
from fraudmart.operators.joins import lookup_join
from fraudmart.schemas import COUNT, DATE, TEXT, build_schema

ACCEPTED = "accepted"
FILE_STATUS_SCHEMA = build_schema(
    file_path=TEXT, batch_date=DATE, status=TEXT, data_lines=COUNT
)

_RECORDS_PER_BLOCK = 65_536


def is_data_record() -> Column:
    """Check whether the record is a data row rather than the file's sentinel record."""
    return expr("record_no > 0")


def field(name: str) -> Column:
    """Return the string value for the first header matching ``name``, or null if it is empty or missing."""
    return nullif(get("fields", header_index(name)), lit(""))


def header_index(name: str) -> Column:
    """Return the zero-based index of the first header matching ``name``, or -1 if there is none."""
    return array_position("header", name).cast("int") - 1


def lacks_headers(required_headers: Sequence[str]) -> Column:
    """Check whether the record is the sentinel of a file missing any of ``required_headers``."""
    return ~is_data_record() & (
        size(array_except(lit(list(required_headers)), "header")) > 0
    )


def validate_files(
    records: DataFrame,
    error_conditions: Mapping[str, Column],
    without_data: str = ACCEPTED,
    data_lines: Column | None = None,
) -> DataFrame:
    """Return one status per file: ``'bad name'``, else the first of ``error_conditions`` that any record matches.

    A file with no errors is ``'accepted'``, or gets the ``without_data`` status if it has no data. For
    pre-aggregated records, pass the aggregate expression that counts a file's lines as ``data_lines``.
    """
    data_lines = count_if(is_data_record()) if data_lines is None else data_lines
    error_flags = [
        bool_or(condition).alias(label) for label, condition in error_conditions.items()
    ]
    file_stats = records.groupBy("file_path").agg(
        data_lines.alias("data_lines"), *error_flags
    )
    errors_by_priority = {"bad name": isnull("batch_date")} | {
        label: col(label) for label in error_conditions
    }
    status = first_matching_label(
        errors_by_priority | {without_data: expr("data_lines = 0")}, ACCEPTED
    )
    return (
        file_stats.withColumn("batch_date", extract_file_date())
        .withColumn("status", status)
        .select(*FILE_STATUS_SCHEMA.names)
    )


def filter_accepted_records(records: DataFrame, file_statuses: DataFrame) -> DataFrame:
    """Return the data records from accepted files, with their ``batch_date``."""
    # File sizes can be heavily skewed, so salt the join key with a block number.
    block_ids = expr(
        f"explode(sequence(0L, data_lines DIV {_RECORDS_PER_BLOCK})) AS _block"
    )
    accepted_blocks = file_statuses.where(col("status") == ACCEPTED).select(
        "file_path", "batch_date", block_ids
    )
    salted_records = records.where(is_data_record()).withColumn(
        "_block", expr(f"record_no DIV {_RECORDS_PER_BLOCK}")
    )
    return lookup_join(
        salted_records, accepted_blocks, ["file_path", "_block"], "inner"
    ).drop("_block")
