"""Views of the fraud report for investigation and rule tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudmart.analytics import networks, rule_metrics
from fraudmart.plans.inputs import Inputs


def fraud_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the fraud report by day and rule, with subtotals."""
    return rule_metrics.summarise_hits(Inputs(spark, input_dir).report())


def top_risk_passports(
    spark: SparkSession, input_dir: str, top: int = 100
) -> DataFrame:
    """Return the passports that trigger the most rules."""
    return rule_metrics.find_riskiest_passports(Inputs(spark, input_dir).report(), top)


def rule_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how often the rules flag the same transactions."""
    inputs = Inputs(spark, input_dir)
    return rule_metrics.compute_rule_overlap(inputs.report(), inputs.transactions)


def rule_mode_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show the differences between the parity and corrected reports."""
    inputs = Inputs(spark, input_dir)
    return rule_metrics.compare_mode_reports(inputs.parity_report(), inputs.report())


def rule_precision(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against the analysts' review labels."""
    inputs = Inputs(spark, input_dir)
    return rule_metrics.compute_precision_and_recall(
        inputs.report(), inputs.transactions, inputs.reviews
    )


def terminal_hit_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the share of flagged transactions for each terminal."""
    inputs = Inputs(spark, input_dir)
    return rule_metrics.compute_hit_rates(inputs.report(), inputs.transactions)


def review_sample(
    spark: SparkSession, input_dir: str, per_group: int = 20, seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of flagged transactions for manual review, stratified by day and rule."""
    return rule_metrics.sample_for_review(
        Inputs(spark, input_dir).report(), per_group, seed
    )


def fraud_rings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group rejection bursts that share cards or terminals into fraud rings, each investigated as one case."""
    return networks.find_rejection_burst_rings(Inputs(spark, input_dir).transactions)


def risk_propagation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Propagate risk from cards with confirmed fraud through the card-terminal graph."""
    inputs = Inputs(spark, input_dir)
    return networks.propagate_risk(inputs.transactions, inputs.reviews)


def common_purchase_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find possible points of compromise: terminals used by many cards that were later defrauded."""
    inputs = Inputs(spark, input_dir)
    return networks.find_points_of_compromise(inputs.transactions, inputs.reviews)
