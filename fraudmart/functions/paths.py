"""Column expressions that extract metadata from source file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_extract, regexp_replace, substring_index

from fraudmart.functions.times import parse_date


def extract_file_date(column: str = "file_path") -> Column:
    """Extract the ``DDMMYYYY`` date just before the extension; null if it is missing or invalid."""
    digits = regexp_extract(column, r"([0-9]{8})\.[^./]*\z", 1)
    return parse_date(regexp_replace(digits, "(..)(..)(....)", "$3-$2-$1"))


def extract_file_office(column: str = "file_path") -> Column:
    """Extract the source office, which is the path before the last slash; empty if there is no slash."""
    return regexp_extract(column, r"(?s)\A(.*)/", 1)


def extract_file_stem(column: str = "file_path") -> Column:
    """Extract the file name without its directory, extension or ``_DDMMYYYY`` suffix (any eight digits)."""
    return regexp_replace(
        substring_index(column, "/", -1), r"(?:_[0-9]{8})?(?:\.[^.]*)?\z", ""
    )


def is_daily_workbook(feed: str, column: str = "file_path") -> Column:
    """Return whether the file name matches ``<feed>_DDMMYYYY.xlsx``."""
    return col(column).rlike(rf"(?:\A|/)\Q{feed}\E_[0-9]{{8}}\.xlsx\z")
