"""Schemas for the source feeds and warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
COUNT = LongType()
FLAG = BooleanType()
MONEY = DecimalType(18, 2)

# Maximum length of every warehouse text column, in code points.
TEXT_WIDTH = 128


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema of nullable fields from the ``bases`` schemas, followed by ``columns``."""
    inherited = {field.name: field.dataType for base in bases for field in base}
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (inherited | columns).items()
        ]
    )


def text_columns(schema: StructType) -> list[str]:
    """Return the names of the string columns in ``schema``."""
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` from ``df`` by name and cast them to the declared types."""
    return df.selectExpr(
        *(
            f"CAST({quoted(field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema``, using a plan that the optimiser recognises as empty."""
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_columns).where("false")


CLIENTS = build_schema(
    client_id=TEXT,
    last_name=TEXT,
    first_name=TEXT,
    patronymic=TEXT,
    date_of_birth=DATE,
    passport_num=TEXT,
    passport_valid_to=DATE,
    phone=TEXT,
    create_dt=DATE,
    update_dt=DATE,
)
ACCOUNTS = build_schema(
    account=TEXT, valid_to=DATE, client=TEXT, create_dt=DATE, update_dt=DATE
)
CARDS = build_schema(card_num=TEXT, account=TEXT, create_dt=DATE, update_dt=DATE)

OPERATION = build_schema(
    transaction_id=TEXT,
    transaction_date=TIME,
    amount=TEXT,
    card_num=TEXT,
    oper_type=TEXT,
    oper_result=TEXT,
    terminal=TEXT,
)
TRANSACTIONS = build_schema(OPERATION, batch_date=DATE)

TERMINAL = build_schema(
    terminal_id=TEXT, terminal_type=TEXT, terminal_city=TEXT, terminal_address=TEXT
)
SNAPSHOTS = build_schema(TERMINAL, batch_date=DATE)

BLACKLIST = build_schema(date_bl=DATE, passport_num=TEXT, batch_date=DATE)
REVIEWS = build_schema(transaction_id=TEXT, is_fraud=FLAG)

TEXT_FILES = build_schema(file_path=TEXT, content=TEXT)
BINARY_FILES = build_schema(file_path=TEXT, content=BinaryType())

CARDHOLDERS = build_schema(
    card_num=TEXT,
    account=TEXT,
    account_valid_to=DATE,
    client_id=TEXT,
    passport=TEXT,
    passport_valid_to=DATE,
    last_name=TEXT,
    first_name=TEXT,
    patronymic=TEXT,
    phone=TEXT,
)

PARITY_REPORT = build_schema(
    event_dt=DATE, passport=TEXT, fio=TEXT, phone=TEXT, event_type=TEXT, report_dt=DATE
)
REPORT = build_schema(
    build_schema(transaction_id=TEXT, card_num=TEXT, event_ts=TIME), PARITY_REPORT
)
