"""Parse semicolon-delimited text files into a single DataFrame of records.

Spark's CSV source applies one column order to all files and does not report why a line is malformed.
Column order varies by office, and offices need specific error reports, so lines are parsed here
with built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
)

from fraudmart.sources.files import TextSource

SEPARATOR = ";"

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def parse_text_records(files: TextSource) -> DataFrame:
    """Parse text files into records, using the first non-empty line of each file as its header.

    ``record_no`` numbers the non-empty lines after the header. Fields are unquoted but otherwise
    unchanged. ``odd_quotes`` flags any line with unbalanced quotes, including the header, and
    ``odd_header`` flags every record under such a header.
    """
    lines = files.lines({"_head": _parse_line("first_line")}).withColumn(
        "_line", _parse_line("line")
    )
    return lines.selectExpr(
        "file_path",
        "coalesce(_head.fields, array()) AS header",
        "_head.odd_quotes AS odd_header",
        "bigint(line_no) AS record_no",
        "if(line_no > 0, _line.fields, NULL) AS fields",
        "_line.odd_quotes",
    )


def is_bad_line() -> Column:
    """Check whether a record has unbalanced quotes or more fields than its header."""
    return expr("odd_quotes OR (array_size(fields) > array_size(header)) IS TRUE")


def _parse_line(column: str) -> Column:
    """Parse a line into ``fields`` and ``odd_quotes``. Fields may be double-quoted, with embedded quotes doubled."""
    line = col(column)
    raw = regexp_extract_all(
        concat(line, lit(SEPARATOR)),
        lit(f"({_QUOTED_FIELD_PATTERN}|[^{SEPARATOR}]*+){SEPARATOR}"),
        1,
    )
    fields = when(line.contains('"'), transform(raw, _unquote)).otherwise(
        split(line, SEPARATOR)
    )
    has_unbalanced_quotes = expr(
        f"""(octet_length({column}) - octet_length(replace({column}, '"'))) % 2 <=> 1"""
    )
    # Use explode to avoid reparsing: Spark inlines projected expressions into filters, but not generator output.
    return explode(
        array(struct(fields.alias("fields"), has_unbalanced_quotes.alias("odd_quotes")))
    )


def _unquote(raw: Column) -> Column:
    unquoted = replace(substr(raw, lit(2), char_length(raw) - 2), lit('""'), lit('"'))
    return when(
        raw.startswith('"') & raw.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted
    ).otherwise(raw)
