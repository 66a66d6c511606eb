"""Spending velocity and amount outliers per card."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, zeroifnull

from fraudmart.functions.money import amount_value
from fraudmart.functions.operations import is_rejected
from fraudmart.operators.joins import salted_lookup_join
from fraudmart.operators.medians import lower_median
from fraudmart.operators.skew import HotKeys
from fraudmart.rules.timeline import filter_card_events, build_sequence_spec
from fraudmart.session import materialize


def compute_velocity(transactions: DataFrame) -> DataFrame:
    """Compute rolling 1h and 24h transaction counts and amounts, and 1h rejections, per card and timestamp.

    A sliding window frame is re-aggregated for every row, which is quadratic for a high-volume card. Instead,
    each timestamp's totals are added to running sums once and subtracted 1 hour or 24 hours later.
    """
    events = filter_card_events(transactions)
    timestamp_totals = events.groupBy("card_num", "transaction_date").agg(
        count("*").alias("n"),
        count_if(is_rejected()).alias("rejected"),
        zeroifnull(F.sum(amount_value())).alias("money"),
    )
    # At equal timestamps, subtractions sort before additions so the window's lower bound is exclusive.
    deltas = timestamp_totals.selectExpr(
        "card_num",
        """stack(3,
            transaction_date, true, n, rejected, money, n, money,
            transaction_date + INTERVAL 1 HOUR, false, -n, -rejected, -money, NULL, NULL,
            transaction_date + INTERVAL 24 HOUR, false, NULL, NULL, NULL, -n, -money
        ) AS (transaction_date, enters, rows_1h, rejects_1h, amount_1h, rows_24h, amount_24h)""",
    )
    sequence_spec = replace(
        build_sequence_spec(HotKeys.find(events, ["card_num"])),
        order=["transaction_date", "enters"],
    )
    metric_cols = ["rows_1h", "rejects_1h", "amount_1h", "rows_24h", "amount_24h"]
    rolling_totals = sequence_spec.annotate(
        deltas, running={name: col(name) for name in metric_cols}
    ).where("enters")
    return rolling_totals.selectExpr(
        "card_num",
        "transaction_date AS event_ts",
        "rows_1h",
        "rejects_1h",
        "CAST(amount_1h AS decimal(38,2)) AS amount_1h",
        "rows_24h",
        "CAST(amount_24h AS decimal(38,2)) AS amount_24h",
    )


def find_amount_outliers(
    transactions: DataFrame, min_rows: int = 10, mad_threshold: int = 10
) -> DataFrame:
    """Return amounts more than ``mad_threshold`` median absolute deviations (MAD) above the card's exact median.

    Cards with fewer than ``min_rows`` valid amounts or a MAD of 0 are excluded.
    """
    amounts = transactions.select(
        "transaction_id", "card_num", amount_value().alias("amount_value")
    )
    amounts = amounts.dropna(subset=["card_num", "amount_value"])
    histogram = materialize(
        amounts.groupBy("card_num", "amount_value").count(), "amounts"
    )

    medians = lower_median(histogram, ["card_num"], "amount_value", "count")
    medians = medians.where(col("count") >= min_rows).selectExpr(
        "card_num", "amount_value AS median_amount"
    )
    with_medians = salted_lookup_join(
        histogram, materialize(medians, "medians"), "card_num", "amount_value", "inner"
    )
    abs_deviation = expr("abs(amount_value - median_amount) AS median_deviation")
    deviations = materialize(
        with_medians.select("card_num", "median_amount", abs_deviation, "count"),
        "distances",
    )
    card_stats = lower_median(
        deviations, ["card_num", "median_amount"], "median_deviation", "count"
    ).drop("count")
    is_outlier = (
        expr("amount_value - median_amount") > col("median_deviation") * mad_threshold
    )
    return salted_lookup_join(
        amounts,
        card_stats.where("median_deviation > 0"),
        "card_num",
        "transaction_id",
        "inner",
        is_outlier,
    )
