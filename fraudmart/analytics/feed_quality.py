"""Data quality metrics for the transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    concat_ws,
    count,
    expr,
    struct,
    when,
    zeroifnull,
)

from fraudmart.functions.money import amount_value
from fraudmart.operators.joins import lookup_join
from fraudmart.schemas import OPERATION, TRANSACTIONS, text_columns


def control_totals(transactions: DataFrame) -> DataFrame:
    """Sum amounts and count total, distinct, late, early, undated, resent and invalid-amount rows per batch."""
    count_conditions = {
        "late_rows": "to_date(transaction_date) < batch_date",
        "early_rows": "to_date(transaction_date) > batch_date",
        "undated_rows": "transaction_date IS NULL",
        "resent_rows": "first_batch < batch_date",
        "bad_amounts": "value IS NULL",
    }
    distinct_rows = transactions.groupBy(*TRANSACTIONS.names).agg(
        count("*").alias("copies")
    )
    resent_ids = (
        transactions.groupBy("transaction_id")
        .agg(
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
        )
        .where("first_batch < last_batch")
    )
    return (
        lookup_join(distinct_rows, resent_ids, "transaction_id")
        .withColumn("value", amount_value())
        .groupBy("batch_date")
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("distinct_rows"),
            *(
                expr(f"sum(if({condition}, copies, 0)) AS {name}")
                for name, condition in count_conditions.items()
            ),
            zeroifnull(F.sum(col("value") * col("copies"))).alias("total_amount"),
        )
    )


def find_conflicting_duplicates(transactions: DataFrame) -> DataFrame:
    """Return transaction ids with conflicting records, listing the columns that differ in ``differing``."""
    compare_cols = [name for name in OPERATION.names if name != "transaction_id"]
    # Duplicate ids are rare, so find them from the id column first to avoid grouping all the wide rows.
    duplicate_ids = transactions.groupBy("transaction_id").count().where("count > 1")
    variants = (
        lookup_join(transactions, duplicate_ids, "transaction_id", "left_semi")
        .groupBy(*OPERATION.names)
        .count()
    )
    differing_cols = (
        when(F.min(struct(name)) != F.max(struct(name)), name) for name in compare_cols
    )
    stats_by_id = variants.groupBy("transaction_id").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_variants"),
        concat_ws(",", *differing_cols).alias("differing"),
    )
    return stats_by_id.where("n_variants > 1")


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile each text column per batch: null, empty and distinct counts, maximum length and most frequent value."""
    unpivoted = df.unpivot(
        "batch_date", text_columns(df.schema), "column_name", "value"
    )
    value_counts = unpivoted.groupBy("batch_date", "column_name", "value").agg(
        count("*").alias("n")
    )
    profiles = value_counts.groupBy("batch_date", "column_name").agg(
        expr("sum(if(value IS NULL, n, 0)) AS n_null"),
        expr("sum(if(value = '', n, 0)) AS n_empty"),
        count("value").alias("n_distinct"),
        F.max(char_length("value")).alias("max_chars"),
        expr(
            "min(struct(-n AS rarity, value)) FILTER (WHERE value IS NOT NULL) AS top"
        ),
    )
    return profiles.selectExpr(
        "* EXCEPT (top)",
        "top.value AS top_value",
        "coalesce(-top.rarity, 0) AS top_rows",
    )
