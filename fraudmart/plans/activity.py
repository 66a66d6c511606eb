"""Data marts and approximate metrics for card and terminal activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudmart.analytics import estimates, geography, spending
from fraudmart.plans.inputs import Inputs, output_path
from fraudmart.sources.tables import save_table


def city_turnover(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily mart of operations, rejections and turnover by city and type, partitioned by event date."""
    inputs = Inputs(spark, input_dir)
    mart_df = geography.aggregate_turnover_by_city(inputs.transactions, inputs.history)
    return save_table(
        mart_df, output_path(spark, output_dir, "city_turnover"), ["event_dt"]
    )


def city_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate card transitions and their speed by city pair, for calibrating the location rule."""
    inputs = Inputs(spark, input_dir)
    return geography.aggregate_city_transitions(inputs.transactions, inputs.history)


def multi_city_cards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return cards that were used in more than one city."""
    inputs = Inputs(spark, input_dir)
    return geography.find_multi_city_cards(
        inputs.transactions, inputs.history, inputs.parity_history
    )


def card_velocity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each card's operation count, rejection count and total amount over the trailing hour and day."""
    return spending.compute_velocity(Inputs(spark, input_dir).transactions)


def amount_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find transaction amounts that are unusually high for the card."""
    return spending.find_amount_outliers(Inputs(spark, input_dir).transactions)


def approx_terminal_cards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct card counts per terminal from persisted daily sketches."""
    sketches = estimates.TerminalCardSketches(
        spark, output_path(spark, output_dir, "terminal_card_sketches")
    )
    sketches.add(Inputs(spark, input_dir).transactions)
    return sketches.estimates()


def approx_amount_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate amount quantiles by batch and operation type, for setting limits."""
    return estimates.estimate_amount_quantiles(Inputs(spark, input_dir).transactions)


def approx_heavy_hitters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find cards and terminals that account for at least 0.1% of all rejections."""
    return estimates.find_rejection_heavy_hitters(Inputs(spark, input_dir).transactions)
