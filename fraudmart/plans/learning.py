"""Machine learning jobs on transaction data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fraudmart.models import anomalies, fraud_score, segments
from fraudmart.operators.frames import collect_distinct_dates
from fraudmart.plans.inputs import DEFAULT_DAY, Inputs, output_path
from fraudmart.session import materialize


def fraud_score_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Train on review labels from earlier batches and score one batch's new transaction IDs (default: latest batch)."""
    inputs = Inputs(spark, input_dir)
    day = day or max(collect_distinct_dates(inputs.transactions), default=DEFAULT_DAY)
    model_path = output_path(spark, output_dir, "fraud_model")
    return fraud_score.score_batch(
        inputs.transactions, inputs.history, inputs.reviews, day, model_path
    )


def card_segments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster cards by behaviour into at most five segments, saving the scaling parameters and centroids."""
    profiles_df = materialize(
        segments.card_profiles(Inputs(spark, input_dir).transactions), "profiles"
    )
    model_path = output_path(spark, output_dir, "card_segments")
    segments.fit_segments(profiles_df, model_path)
    return segments.assign_segments(profiles_df, model_path)


def transaction_anomaly_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score how anomalous each transaction's location, hour and amount are for its card."""
    inputs = Inputs(spark, input_dir)
    return anomalies.compute_anomaly_scores(inputs.transactions, inputs.history)
