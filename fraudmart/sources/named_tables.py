"""Import text files and workbooks of any layout as typed tables named after their source files."""

from __future__ import annotations

import re
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    expr,
    get,
    inline,
    lit,
    md5,
    posexplode,
    sort_array,
    struct,
    when,
)

from fraudmart.functions.logic import first_matching_label
from fraudmart.functions.paths import extract_file_stem
from fraudmart.functions.times import (
    parse_date,
    parse_timestamp,
    parse_serial_timestamp,
)
from fraudmart.schemas import COUNT, TEXT, build_schema, quoted
from fraudmart.session import (
    MAX_CONCURRENT_JOBS,
    cached,
    run_concurrently,
    scratch_path,
)
from fraudmart.sources.delimited import is_bad_line, parse_text_records
from fraudmart.sources.files import (
    FolderTextSource,
    TextSource,
    read_binary_files,
    filter_by_paths,
)
from fraudmart.sources.filesystem import Folder
from fraudmart.sources.layouts import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    deduplicate_column_names,
    filter_valid_lines,
)
from fraudmart.sources.records import is_data_record
from fraudmart.sources.staging import WORKBOOK_NAMES
from fraudmart.sources.tables import save_table
from fraudmart.sources.workbooks import parse_sheet_records

COLUMN_PROFILE_SCHEMA = build_schema(
    table_name=TEXT,
    column_name=TEXT,
    inferred_type=TEXT,
    n_rows=COUNT,
    n_filled=COUNT,
    n_distinct=COUNT,
)


def load_path(
    spark: SparkSession, path: str, output_root: str, table_name: str | None = None
) -> DataFrame:
    """Run :func:`import_named_tables` on a file, a folder, or a path with a glob in its last component.

    Files ending in ``.xlsx`` are read as workbooks, and all others as text.
    """
    folder = path if Folder(spark, path).exists() else path.rpartition("/")[0] or "."
    text_files = FolderTextSource.read(spark, folder, "*", [path]).where(
        ~col("file_path").endswith(".xlsx")
    )
    return import_named_tables(
        text_files,
        read_binary_files(spark, folder, WORKBOOK_NAMES, [path]),
        output_root,
        table_name,
    )


def import_named_tables(
    text_files: TextSource,
    workbooks: DataFrame,
    output_root: str,
    table_name: str | None = None,
) -> DataFrame:
    """Write the files as typed tables, overwriting existing ones, and return their column profiles.

    The target table is ``table_name``, defaulting to the file name without its folder, date and extension;
    see :func:`table_path` for its location. Each table has the union of its files' columns, and each column's type
    is the first of ``timestamp``, ``bigint``, ``double`` and ``string`` that fits all its values.
    ``output_root/skipped`` lists the files that were skipped or had malformed lines dropped.
    """
    spark = workbooks.sparkSession
    staging_path = scratch_path(spark, "named-records")
    profiles_folder = Folder(spark, scratch_path(spark, "named-columns"))
    with cached(parse_text_records(text_files)) as text_records, cached(
        parse_sheet_records(workbooks)
    ) as sheet_records:
        records = filter_valid_lines(text_records).withColumn(
            "fields", expr("transform(fields, text -> nullif(text, ''))")
        )
        records = records.unionByName(
            _clean_sheet_records(sheet_records), allowMissingColumns=True
        )
        name_expr = extract_file_stem() if table_name is None else lit(table_name)
        record_columns = "header", "record_no", "fields", "numeric", "dated"
        keyed_records = records.select(
            name_expr.alias("table_name"),
            *record_columns,
            concat(lit("t"), md5(name_expr)).alias("table_key"),
        )
        # Parse once and partition by table so each table's job reads only its own partition.
        keyed_records.write.partitionBy("table_key").parquet(staging_path)
        save_table(
            _find_skipped_files(text_records, sheet_records, records),
            f"{output_root}/skipped",
        )
    staged_records = spark.read.schema(keyed_records.schema).parquet(staging_path)

    def write_and_profile_table(
        name: str, table_key: str, column_types: list[tuple[str, str]]
    ) -> None:
        typed_records = staged_records.where(
            (col("table_key") == table_key) & is_data_record()
        ).select(*(_cast_field(*column) for column in column_types))
        saved_table = save_table(
            typed_records.toDF(
                *deduplicate_column_names([column for column, _ in column_types])
            ),
            table_path(output_root, name),
        )
        _profile_table(saved_table, name, column_types).write.parquet(
            f"{profiles_folder.path}/{table_key}"
        )

    profiles_folder.create()
    for table_batch in batched(
        _infer_column_types(staged_records).toLocalIterator(), MAX_CONCURRENT_JOBS
    ):
        run_concurrently(
            spark, *(partial(write_and_profile_table, *table) for table in table_batch)
        )
    return spark.read.schema(COLUMN_PROFILE_SCHEMA).parquet(
        profiles_folder.path, recursiveFileLookup=True
    )


def table_path(root: str, table_name: str) -> str:
    """Return a table's storage path, escaping characters that are unsafe in folder names as hex code points."""
    escaped_name = re.sub(
        r"[^\w-]|\A_", lambda match: f"~{ord(match[0]):x}~", table_name
    )
    return f"{root}/tables/{escaped_name or '~'}"


def _clean_sheet_records(sheet_records: DataFrame) -> DataFrame:
    """Drop workbook columns whose header is blank or duplicates an earlier one, then drop blank rows."""
    indices_expr = "array_compact(transform(header, (name, at) -> if(array_position(header, name) = at + 1, at, NULL)))"
    projections = (
        f"transform(places, at -> get({name}, at)) AS {name}"
        for name in ("header", "fields", "numeric", "dated")
    )
    records = sheet_records.selectExpr(
        "*", f"explode(array({indices_expr})) AS places"
    ).selectExpr("file_path", "record_no", *projections)
    return records.where(
        "size(header) > 0 AND (record_no = 0 OR size(array_compact(fields)) > 0)"
    )


def _find_skipped_files(
    text_records: DataFrame, sheet_records: DataFrame, valid_records: DataFrame
) -> DataFrame:
    files = text_records.unionByName(sheet_records, allowMissingColumns=True).where(
        ~is_data_record()
    )
    skipped_files = filter_by_paths(
        files, valid_records.where(~is_data_record()), "left_anti"
    )
    malformed_counts = (
        text_records.where(is_data_record() & is_bad_line())
        .groupBy("file_path")
        .count()
    )
    return skipped_files.selectExpr(
        "file_path", "coalesce(error, 'no usable header') AS reason"
    ).unionByName(
        malformed_counts.selectExpr(
            "file_path", "concat('broken lines: ', count) AS reason"
        )
    )


def _infer_column_types(records: DataFrame) -> DataFrame:
    """Return each table's name, key and ``(column name, inferred type)`` pairs, sorted by column name."""
    cells = records.select("*", posexplode("header").alias("place", "column_name"))
    field_index = col("place")
    raw_value = get("fields", field_index)
    type_checks = {
        "timestamp": _parse_timestamp_field(field_index).isNotNull(),
        "bigint": raw_value.rlike(INTEGER_PATTERN),
        "double": raw_value.rlike(DECIMAL_PATTERN)
        | get("numeric", field_index).eqNullSafe(True),
    }
    type_aggs = (
        bool_and(when(raw_value.isNotNull(), condition)).alias(dtype)
        for dtype, condition in type_checks.items()
    )
    type_matches = cells.groupBy("table_name", "table_key", "column_name").agg(
        *type_aggs
    )
    name_and_type = struct(
        "column_name",
        first_matching_label({dtype: col(dtype) for dtype in type_checks}, "string"),
    )
    return type_matches.groupBy("table_name", "table_key").agg(
        sort_array(collect_list(name_and_type))
    )


def _parse_timestamp_field(field_index: Column) -> Column:
    raw_value = get("fields", field_index)
    timestamp_from_text = coalesce(
        parse_timestamp(raw_value), parse_date(raw_value).cast("timestamp_ntz")
    )
    return when(get("dated", field_index), parse_serial_timestamp(raw_value)).otherwise(
        timestamp_from_text
    )


def _cast_field(column_name: str, dtype: str) -> Column:
    field_index = array_position("header", column_name).cast("int") - 1
    return (
        _parse_timestamp_field(field_index)
        if dtype == "timestamp"
        else get("fields", field_index).cast(dtype)
    )


def _profile_table(
    df: DataFrame, table_name: str, column_types: list[tuple[str, str]]
) -> DataFrame:
    """Profile a saved table as :data:`COLUMN_PROFILE_SCHEMA`. Values compare as strings; adding 0 normalizes -0.0."""
    values = (
        col(quoted(name)) + 0 if dtype == "double" else col(quoted(name))
        for name, dtype in df.dtypes
    )
    cells = (
        struct(
            lit(name).alias("name"),
            lit(dtype).alias("kind"),
            value.cast("string").alias("text"),
        )
        for (name, dtype), value in zip(column_types, values)
    )
    # Append an all-null row so the columns of an empty table still appear in the profile.
    padded = df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).drop("id"), allowMissingColumns=True
    )
    grouped_cells = padded.select(
        lit(table_name).alias("table"), inline(array(*cells))
    ).groupBy("table", "name", "kind")
    return grouped_cells.agg(
        count("*") - 1, count("text"), count_distinct("text")
    ).toDF(*COLUMN_PROFILE_SCHEMA.names)
