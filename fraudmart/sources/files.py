"""DataFrame sources for input files, stored either in a folder or packed into a table.

Folders are searched recursively, and file paths are relative to the folder.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    expr,
    first,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_replace,
    replace,
    row_number,
    split,
    substr,
    url_decode,
    when,
    xxhash64,
)

from fraudmart.operators.joins import lookup_join
from fraudmart.sources.filesystem import Folder

# By default, a file stream ignores files modified more than a week before the newest one.
MAX_FILE_AGE = "36500d"

# Micro-batch paths are collected to the driver, so cap their number; remaining files go to the next batch.
FILES_PER_BATCH = 10_000

_BINARY_FILE_COLUMNS = (
    "path string, modificationTime timestamp, length long, content binary"
)
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_LINES_PER_BLOCK = 4096


@dataclass(frozen=True)
class PackedTextSource:
    """Text source backed by a DataFrame with one ``(file_path, content)`` row per file."""

    files: DataFrame

    def paths(self) -> DataFrame:
        """Return the ``file_path`` of each file without reading its content."""
        return self.files.select("file_path")

    def where(self, condition: Column) -> PackedTextSource:
        """Filter files by a condition on ``file_path``."""
        return PackedTextSource(self.files.where(condition))

    def among(self, paths: DataFrame) -> PackedTextSource:
        """Filter to files whose ``file_path`` is in ``paths``."""
        return PackedTextSource(filter_by_paths(self.files, paths))

    def digests(self) -> DataFrame:
        """Return each ``file_path`` with a content ``digest`` for change detection."""
        return compute_content_digests(self.files)

    def lines(self, file_columns: Mapping[str, Column]) -> DataFrame:
        """Return each non-empty ``line`` with its zero-based ``line_no``, or one null line if a file has none.

        Strips the byte-order mark and any CR before LF. ``file_columns`` are evaluated once per
        file from its ``first_line`` and added to each of its lines.
        """
        lines = array_remove(
            split(regexp_replace("content", _BYTE_ORDER_MARK, ""), r"\r?\n"), ""
        )
        files = self.files.select("file_path", lines.alias("lines")).withColumn(
            "first_line", get("lines", 0)
        )
        numbered_lines = posexplode_outer("lines").alias("line_no", "line")
        exploded = files.withColumns(file_columns).select(
            "file_path", *file_columns, numbered_lines
        )
        # File sizes can be heavily skewed, so repartition by blocks of lines to spread a large file across tasks.
        return exploded.fillna(0, ["line_no"]).repartition(
            "file_path", expr(f"line_no DIV {_LINES_PER_BLOCK}")
        )


@dataclass(frozen=True)
class FolderTextSource:
    """Folder of UTF-8 files of any size, with the :class:`PackedTextSource` interface. Spark splits large files."""

    listing: DataFrame
    stamps: DataFrame
    raw_lines: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        pattern: str,
        paths: Sequence[str] | None = None,
    ) -> FolderTextSource:
        """Read files whose names match the glob ``pattern`` from ``folder``, or from the ``paths`` globs if given."""
        input_paths = [folder] if paths is None else list(paths)
        options = dict(pathGlobFilter=pattern, recursiveFileLookup=True)
        raw_lines = spark.read.text(input_paths, lineSep="\n", **options)
        files = spark.read.load(input_paths, "binaryFile", **options)
        path = _relative_path(spark, folder, "_metadata.file_path")
        block_start = col("_metadata.file_block_start").alias("block")
        return cls(
            _list_input_files(raw_lines, folder),
            files.select(path, file_fingerprint()),
            raw_lines.select(path, block_start, "value"),
        )

    def paths(self) -> DataFrame:
        return self.listing

    def where(self, condition: Column) -> FolderTextSource:
        return FolderTextSource(
            *(df.where(condition) for df in (self.listing, self.stamps, self.raw_lines))
        )

    def among(self, paths: DataFrame) -> FolderTextSource:
        return FolderTextSource(
            *(
                filter_by_paths(df, paths)
                for df in (self.listing, self.stamps, self.raw_lines)
            )
        )

    def digests(self) -> DataFrame:
        """Hash each file's path, size and modification time as a proxy for content; empty files use the path only."""
        digest = coalesce("stamp", xxhash64("file_path")).alias("digest")
        return lookup_join(self.listing, self.stamps, "file_path").select(
            "file_path", digest
        )

    def empty_paths(self) -> DataFrame:
        """Return the ``file_path`` of each zero-byte file, which batch scans and streams skip."""
        return filter_by_paths(self.listing, self.stamps, "left_anti")

    def lines(self, file_columns: Mapping[str, Column]) -> DataFrame:
        # Monotonically increasing IDs capture the read order within each file split.
        split_keys = ["file_path", "block"]
        split_window = Window.partitionBy(*split_keys).orderBy("read_no")
        indexed_lines = self.raw_lines.withColumn(
            "read_no", monotonically_increasing_id()
        )
        is_first_line = (col("block") == 0) & (row_number().over(split_window) == 1)
        text = when(
            is_first_line, regexp_replace("value", _BYTE_ORDER_MARK, "")
        ).otherwise(col("value"))
        lines = indexed_lines.withColumn(
            "line", regexp_replace(text, r"\r\z", "")
        ).where("line != ''")

        # Aggregate first so the per-file window holds one row per split rather than one per line.
        file_window = Window.partitionBy("file_path").orderBy("block")
        splits = lines.groupBy(*split_keys).agg(
            count("*").alias("n"), min_by("line", "read_no").alias("top")
        )
        split_offsets = splits.select(
            *split_keys,
            first("top").over(file_window).alias("first_line"),
            (F.sum("n").over(file_window) - col("n")).alias("lines_before"),
        )
        line_no = col("lines_before") + row_number().over(split_window) - 1
        numbered_lines = lines.join(
            split_offsets.withColumns(file_columns), split_keys
        ).withColumn("line_no", line_no)
        empty_files = self.listing.join(splits, "file_path", "left_anti")
        empty_files = empty_files.selectExpr(
            "file_path", "string(NULL) AS first_line", "0 AS line_no"
        ).withColumns(file_columns)
        return numbered_lines.unionByName(empty_files, allowMissingColumns=True).select(
            "file_path", *file_columns, "line_no", "line"
        )


TextSource = PackedTextSource | FolderTextSource


def read_binary_files(
    spark: SparkSession, folder: str, pattern: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """Read ``(file_path, content)`` for the files :meth:`FolderTextSource.read` would match, including empty ones."""
    input_paths = [folder] if paths is None else list(paths)
    files = spark.read.load(
        input_paths, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    non_empty_files = files.select(
        _relative_path(spark, folder, "_metadata.file_path"), "content"
    )
    empty_files = _list_input_files(files, folder).join(
        non_empty_files, "file_path", "left_anti"
    )
    return non_empty_files.unionByName(empty_files.withColumn("content", lit(b"")))


def stream_paths(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Stream the ``file_path`` of each new non-empty file, regardless of modification time. No content is read."""
    options = dict(
        recursiveFileLookup=True,
        maxFileAge=MAX_FILE_AGE,
        maxFilesPerTrigger=FILES_PER_BATCH,
    )
    files = spark.readStream.load(
        folder, "binaryFile", _BINARY_FILE_COLUMNS, pathGlobFilter=pattern, **options
    )
    return files.select(_relative_path(spark, folder, "_metadata.file_path"))


def filter_by_paths(
    df: DataFrame, paths: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``file_path`` is in ``paths``, or exclude them if ``how`` is ``'left_anti'``."""
    return lookup_join(df, paths.select("file_path"), "file_path", how)


def compute_content_digests(files: DataFrame) -> DataFrame:
    """Return the ``file_path`` and content ``digest`` of each ``(file_path, content)`` row."""
    return files.select("file_path", xxhash64("content").alias("digest"))


def file_fingerprint() -> Column:
    """Hash the source file's path, size and modification time. Rows must come directly from a file scan."""
    return xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("stamp")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _list_input_files(df: DataFrame, folder: str) -> DataFrame:
    """Return the paths Spark has already listed for a scan, including zero-byte files that the scan skips."""
    spark = df.sparkSession
    # Keep the listing in the JVM; PySpark's ``inputFiles`` would transfer paths to Python one at a time.
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uris.toDF(), spark).select(_relative_path(spark, folder, "value"))


def _relative_path(spark: SparkSession, folder: str, uri_column: str) -> Column:
    # A plus sign in a file URI is literal, so escape it to avoid decoding it as a space.
    decoded_path = url_decode(replace(uri_column, lit("+"), lit("%2B")))
    normalized_path = regexp_replace(decoded_path, r"\A(\w+):///", "$1:/")
    return substr(
        normalized_path, lit(len(Folder(spark, folder).qualified()) + 2)
    ).alias("file_path")
