"""Batch jobs that evaluate the fraud rules over an entire input directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fraudmart.plans.inputs import DEFAULT_DAY, Inputs, output_path
from fraudmart.rules import corrected, parity, patterns
from fraudmart.schemas import PARITY_REPORT, REPORT
from fraudmart.sources.tables import Table

# Parameter grid for backtesting the rejection burst rule.
RUN_LENGTHS = (2, 3, 4, 5)
SPAN_MINUTES = (5, 10, 20, 30, 60)


def fraud_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_DAY,
) -> DataFrame:
    """Write the report for all four corrected rules, overwriting the ``run_date`` partition."""
    table = _report_table(spark, output_dir)
    table.replace_partitions(Inputs(spark, input_dir).report(run_date), [run_date])
    return table.read([run_date])


def fraud_report_parity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_DAY,
    cutoff: date = DEFAULT_DAY,
) -> DataFrame:
    """Write the report for all four parity rules, overwriting the ``run_date`` partition."""
    table = _parity_table(spark, output_dir)
    table.replace_partitions(
        Inputs(spark, input_dir).parity_report(cutoff, run_date), [run_date]
    )
    return table.read([run_date])


def export_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_DAY,
) -> DataFrame:
    """Export corrected hits for consumers of the six-column parity schema, overwriting the ``run_date`` partition."""
    table = Table(
        spark,
        output_path(spark, output_dir, "exported_report"),
        PARITY_REPORT,
        ["report_dt"],
    )
    table.replace_partitions(Inputs(spark, input_dir).report(run_date), [run_date])
    return table.read([run_date])


def rule_invalid_passport(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_DAY,
) -> DataFrame:
    """Append transactions made with an expired or blacklisted passport to the report."""
    inputs = Inputs(spark, input_dir)
    return _append_report(
        corrected.find_invalid_passport_hits(
            inputs.transactions, inputs.holders, inputs.blacklist
        ),
        output_dir,
        run_date,
    )


def rule_invalid_account(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_DAY,
) -> DataFrame:
    """Append transactions made after their account expired to the report."""
    inputs = Inputs(spark, input_dir)
    return _append_report(
        corrected.find_invalid_account_hits(inputs.transactions, inputs.holders),
        output_dir,
        run_date,
    )


def rule_city_change(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_DAY,
) -> DataFrame:
    """Append transactions made in a different city within an hour of the card's previous transaction."""
    inputs = Inputs(spark, input_dir)
    return _append_report(
        corrected.find_city_change_hits(
            inputs.transactions, inputs.holders, inputs.history
        ),
        output_dir,
        run_date,
    )


def rule_reject_burst(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_DAY,
) -> DataFrame:
    """Append transactions that follow three rejections on the same card within 30 minutes."""
    inputs = Inputs(spark, input_dir)
    return _append_report(
        corrected.find_reject_burst_hits(inputs.transactions, inputs.holders),
        output_dir,
        run_date,
    )


def rule_invalid_passport_parity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_DAY,
    cutoff: date = DEFAULT_DAY,
) -> DataFrame:
    """Append all transactions of clients whose passport is blacklisted or expired at the cutoff."""
    inputs = Inputs(spark, input_dir)
    hits_df = parity.invalid_passport(
        inputs.transactions, inputs.holders, inputs.blacklist, cutoff
    )
    return _append_parity_report(hits_df, output_dir, run_date)


def rule_invalid_account_parity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_DAY,
    cutoff: date = DEFAULT_DAY,
) -> DataFrame:
    """Append all transactions on accounts that are expired at the cutoff."""
    inputs = Inputs(spark, input_dir)
    return _append_parity_report(
        parity.invalid_account(inputs.transactions, inputs.holders, cutoff),
        output_dir,
        run_date,
    )


def rule_city_change_parity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_DAY,
) -> DataFrame:
    """Append every city change between a card's consecutive transactions, regardless of elapsed time."""
    inputs = Inputs(spark, input_dir)
    hits_df = parity.city_change(
        inputs.transactions, inputs.holders, inputs.parity_history
    )
    return _append_parity_report(hits_df, output_dir, run_date)


def rule_reject_burst_parity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_DAY,
) -> DataFrame:
    """Append transactions that follow a burst of three rejections; null card numbers are treated as one card."""
    inputs = Inputs(spark, input_dir)
    return _append_parity_report(
        parity.reject_burst(inputs.transactions, inputs.holders), output_dir, run_date
    )


def rule_amount_guessing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find successful transactions that follow three rejections with decreasing amounts."""
    return patterns.detect_amount_guessing(Inputs(spark, input_dir).transactions)


def client_city_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect rapid city changes across different cards of the same client."""
    inputs = Inputs(spark, input_dir)
    return patterns.detect_cross_card_city_changes(
        inputs.transactions, inputs.holders, inputs.history
    )


def card_sequence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each transaction with the card's preceding transactions, as evidence for the sequence rules."""
    inputs = Inputs(spark, input_dir)
    return patterns.build_rule_evidence(inputs.transactions, inputs.history)


def reject_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group a card's consecutive rejections into runs, so that overlapping alerts form one case."""
    return patterns.find_rejection_runs(Inputs(spark, input_dir).transactions)


def reject_burst_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest the rejection burst rule over 20 parameter combinations for threshold tuning."""
    return patterns.backtest_burst_rule(
        Inputs(spark, input_dir).transactions, RUN_LENGTHS, SPAN_MINUTES
    )


def _report_table(spark: SparkSession, output_dir: str | None) -> Table:
    return Table(
        spark, output_path(spark, output_dir, "fraud_report"), REPORT, ["report_dt"]
    )


def _parity_table(spark: SparkSession, output_dir: str | None) -> Table:
    return Table(
        spark,
        output_path(spark, output_dir, "fraud_report_parity"),
        PARITY_REPORT,
        ["report_dt"],
    )


def _append_report(
    hits_df: DataFrame, output_dir: str | None, run_date: date
) -> DataFrame:
    table = _report_table(hits_df.sparkSession, output_dir)
    table.append(corrected.as_report(hits_df, run_date))
    return table.read_last_write()


def _append_parity_report(
    hits_df: DataFrame, output_dir: str | None, run_date: date
) -> DataFrame:
    table = _parity_table(hits_df.sparkSession, output_dir)
    table.append(parity.as_report(hits_df, run_date))
    return table.read_last_write()
