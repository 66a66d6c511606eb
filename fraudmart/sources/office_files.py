"""Parse and validate the daily office feeds: transactions, passport blacklists and terminals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    get,
    isnotnull,
    lit,
    when,
)

from fraudmart.functions.paths import (
    extract_file_date,
    extract_file_office,
    is_daily_workbook,
)
from fraudmart.functions.times import parse_date, parse_timestamp, parse_serial_date
from fraudmart.operators.constraints import is_too_long, is_uncastable
from fraudmart.operators.frames import collect_distinct_dates
from fraudmart.operators.joins import flag_members
from fraudmart.schemas import OPERATION, TERMINAL
from fraudmart.sources.delimited import is_bad_line, parse_text_records
from fraudmart.sources.files import TextSource
from fraudmart.sources.records import (
    field,
    is_data_record,
    validate_files,
    lacks_headers,
    filter_accepted_records,
    header_index,
)
from fraudmart.sources.workbooks import parse_sheet_records

# File name stems of the two workbook feeds, and the required headers of a blacklist workbook.
BLACKLIST_FEED = "passport_blacklist"
TERMINAL_FEED = "terminals"
BLACKLIST_HEADERS = ("date", "passport")


def collect_file_dates(*listings: DataFrame) -> list[date]:
    """Collect the sorted, distinct dates parsed from ``file_path`` across all listings."""
    return collect_distinct_dates(
        *(
            listing.select(extract_file_date().alias("batch_date"))
            for listing in listings
        )
    )


def parse_transaction_records(files: TextSource) -> DataFrame:
    """Parse transaction files into records with the seven feed columns as strings."""
    return parse_text_records(files).withColumns(
        {name: field(name) for name in OPERATION.names}
    )


def validate_transaction_lines(files: TextSource) -> DataFrame:
    """Parse transaction files into their declared types and add a flag for each line-level validation error."""
    error_flags = (
        condition.alias(label) for label, condition in _line_error_conditions().items()
    )
    flagged_records = parse_transaction_records(files).select(
        "file_path", "record_no", *OPERATION.names, *error_flags
    )
    return flagged_records.withColumn(
        "transaction_date", parse_timestamp(col("transaction_date"))
    )


def validate_transaction_files(lines: DataFrame, cards: DataFrame) -> DataFrame:
    """Return a validation status for each file in the output of :func:`validate_transaction_lines`."""
    error_conditions = {name: col(name) for name in _line_error_conditions()}
    # Aggregate before the join so each card is looked up once per file rather than once per line.
    card_usage = lines.groupBy("file_path", "card_num")
    card_usage = card_usage.agg(
        count_if(is_data_record()).alias("n"),
        *(bool_or(name).alias(name) for name in error_conditions),
    )
    error_conditions["unknown card"] = expr("card_num IS NOT NULL AND NOT _issued")
    return validate_files(
        flag_members(card_usage, cards, "card_num", "_issued"),
        error_conditions,
        data_lines=F.sum("n"),
    )


def get_accepted_transactions(lines: DataFrame, file_statuses: DataFrame) -> DataFrame:
    """Return the transactions from accepted files."""
    return filter_accepted_records(lines, file_statuses).select(
        "file_path", *OPERATION.names, "batch_date"
    )


def parse_blacklist_records(files: DataFrame) -> DataFrame:
    """Parse the blacklist workbooks in ``files`` into records with ``date_bl`` and ``passport_num``."""
    return _parse_blacklist_dates(
        parse_sheet_records(files.where(is_daily_workbook(BLACKLIST_FEED)))
    )


def validate_blacklist_workbooks(
    records: DataFrame, check_widths: bool = False
) -> DataFrame:
    """Return a validation status for each workbook in the output of :func:`parse_blacklist_records`."""
    error_conditions = {
        "unreadable": isnotnull("error"),
        "missing header": lacks_headers(BLACKLIST_HEADERS),
        "bad date": expr("date_text IS NOT NULL AND date_bl IS NULL"),
        "too long": is_too_long(["passport_num"]) & lit(check_widths),
    }
    return validate_files(records, error_conditions)


def get_accepted_blacklist(records: DataFrame, file_statuses: DataFrame) -> DataFrame:
    """Return the blacklist entries from accepted workbooks."""
    return filter_accepted_records(records, file_statuses).select(
        "file_path", "date_bl", "passport_num", "batch_date"
    )


def parse_terminal_records(files: DataFrame) -> DataFrame:
    """Parse the terminal workbooks in ``files`` into records with the four terminal columns."""
    records = parse_sheet_records(files.where(is_daily_workbook(TERMINAL_FEED)))
    return records.withColumns({name: field(name) for name in TERMINAL.names})


def validate_terminal_workbooks(
    records: DataFrame, check_widths: bool = False
) -> DataFrame:
    """Return a validation status for each workbook in the output of :func:`parse_terminal_records`.

    Empty snapshots are rejected because loading one would delete every terminal.
    """
    error_conditions = {
        "unreadable": isnotnull("error"),
        "missing header": lacks_headers(TERMINAL.names),
        "too long": is_too_long(TERMINAL.names) & lit(check_widths),
    }
    return validate_files(records, error_conditions, without_data="no data")


def get_accepted_snapshots(records: DataFrame, file_statuses: DataFrame) -> DataFrame:
    """Return the terminal snapshots from accepted workbooks, with their source ``office``."""
    return filter_accepted_records(records, file_statuses).select(
        extract_file_office().alias("office"), *TERMINAL.names, "batch_date"
    )


def reject_misnamed_workbooks(files: DataFrame) -> DataFrame:
    """Return a ``'bad name'`` status for each workbook whose name matches neither feed."""
    misnamed_files = files.where(
        ~is_daily_workbook(BLACKLIST_FEED) & ~is_daily_workbook(TERMINAL_FEED)
    )
    status_columns = {
        "batch_date": extract_file_date(),
        "status": lit("bad name"),
        "data_lines": lit(None).cast("long"),
    }
    return misnamed_files.select("file_path").withColumns(status_columns)


def find_invalid_datetimes(
    transaction_files: TextSource, workbook_files: DataFrame
) -> DataFrame:
    """Return each invalid timestamp or date string and its location, regardless of file name or status."""
    timestamps = parse_transaction_records(transaction_files).where("NOT odd_quotes")
    timestamps = timestamps.where(
        is_uncastable(col("transaction_date"), parse_timestamp)
    ).selectExpr(
        "file_path",
        "record_no",
        "'transaction_date' AS column_name",
        "transaction_date AS raw_value",
    )
    dates = _parse_blacklist_dates(parse_sheet_records(workbook_files)).where(
        "NOT date_is_serial"
    )
    dates = dates.where(is_uncastable(col("date_text"), parse_date)).selectExpr(
        "file_path", "record_no", "'date' AS column_name", "date_text AS raw_value"
    )
    return timestamps.unionByName(dates)


def _parse_blacklist_dates(records: DataFrame) -> DataFrame:
    records = records.select(
        "*",
        field("date").alias("date_text"),
        get("numeric", header_index("date")).alias("date_is_serial"),
        field("passport").alias("passport_num"),
    )
    date_text = col("date_text")
    return records.withColumn(
        "date_bl",
        when(col("date_is_serial"), parse_serial_date(date_text)).otherwise(
            parse_date(date_text)
        ),
    )


def _line_error_conditions() -> dict[str, Column]:
    """Return the error conditions for the output of :func:`parse_transaction_records`, most severe first."""
    return {
        "missing header": lacks_headers(OPERATION.names),
        "bad line": is_bad_line(),
        "too long": is_too_long(OPERATION.names),
        "bad time": is_uncastable(col("transaction_date"), parse_timestamp),
    }
