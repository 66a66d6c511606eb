"""Import delimited files with schema inference, creating one table per layout (set of header names)."""

from __future__ import annotations

from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    posexplode,
    sort_array,
    struct,
)

from fraudmart.functions.logic import first_matching_label
from fraudmart.schemas import quoted
from fraudmart.session import MAX_CONCURRENT_JOBS, run_concurrently, scratch_path
from fraudmart.sources.delimited import SEPARATOR, is_bad_line, parse_text_records
from fraudmart.sources.files import TextSource
from fraudmart.sources.records import is_data_record
from fraudmart.sources.tables import save_table

INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(?:[.][0-9]+)?\z"


def import_delimited(files: TextSource, output_root: str) -> DataFrame:
    """Write text files as typed tables under ``output_root`` and return the saved column profiles.

    Files with the same header names, in any order, are written to ``output_root/<table_name>``,
    overwriting any existing table. A column is inferred as ``bigint`` or ``double`` only if all its non-null
    values match that type. Malformed lines and files with empty or duplicate header names are skipped.
    """
    aligned_records = _align_fields_by_header(parse_text_records(files))
    spark = aligned_records.sparkSession
    # Parse once and partition by layout so each table's job reads only its own partition.
    staging_path = scratch_path(spark, "layouts")
    aligned_records.write.partitionBy("table_name").parquet(staging_path)
    staged_records = spark.read.schema(aligned_records.schema).parquet(staging_path)

    column_profiles = save_table(
        describe_columns(staged_records), f"{output_root}/columns"
    )
    table_schemas = column_profiles.groupBy("table_name").agg(
        sort_array(collect_list(struct("column_name", "inferred_type")))
    )

    def write_table(table_name: str, column_types: list[tuple[str, str]]) -> None:
        column_names = deduplicate_column_names([name for name, _ in column_types])
        cast_exprs = (
            f"CAST(fields[{index}] AS {dtype}) AS {quoted(column_names[index])}"
            for index, (_, dtype) in enumerate(column_types)
        )
        table_records = staged_records.where(
            (col("table_name") == table_name) & is_data_record()
        )
        save_table(table_records.selectExpr(*cast_exprs), f"{output_root}/{table_name}")

    for table_batch in batched(table_schemas.toLocalIterator(), MAX_CONCURRENT_JOBS):
        run_concurrently(
            spark, *(partial(write_table, *table) for table in table_batch)
        )
    return column_profiles


def describe_columns(aligned_records: DataFrame) -> DataFrame:
    """Return the inferred type, row count and non-null count for each column of each layout."""
    cells = aligned_records.select(
        "*", posexplode("header").alias("place", "column_name")
    )
    value = col("value")
    column_stats = (
        cells.withColumn("value", get("fields", "place"))
        .groupBy(
            "table_name", array_join("header", SEPARATOR).alias("layout"), "column_name"
        )
        .agg(
            bool_and(value.rlike(INTEGER_PATTERN)).alias("bigint"),
            bool_and(value.rlike(DECIMAL_PATTERN)).alias("double"),
            count_if(is_data_record()).alias("n_rows"),
            count(value).alias("n_filled"),
        )
    )
    inferred_type = first_matching_label(
        {dtype: col(dtype) for dtype in ("bigint", "double")}, "string"
    ).alias("inferred_type")
    return column_stats.select(
        "table_name", "layout", "column_name", inferred_type, "n_rows", "n_filled"
    )


def filter_valid_lines(records: DataFrame) -> DataFrame:
    """Keep well-formed records from text files whose header names are all non-empty and unique."""
    has_valid_names = expr(
        "array_size(header) > 0 AND header = array_distinct(array_remove(header, ''))"
    )
    return records.where(has_valid_names & ~col("odd_header") & ~is_bad_line())


def _align_fields_by_header(records: DataFrame) -> DataFrame:
    """Return valid records with the header and fields sorted by header name."""
    return (
        filter_valid_lines(records)
        .withColumn("names", sort_array("header"))
        .selectExpr(
            "concat('layout_', md5(to_json(names))) AS table_name",
            "names AS header",
            "record_no",
            "transform(names, name -> nullif(get(fields, int(array_position(header, name)) - 1), '')) AS fields",
        )
    )


def deduplicate_column_names(names: list[str]) -> list[str]:
    """Append underscores to later duplicates, since Spark cannot write names that differ only by case."""
    unique_names: dict[str, str] = {}
    for name in names:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())
