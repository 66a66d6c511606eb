"""Reports on terminal locations and card usage by city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    min_by,
    sort_array,
    struct,
    to_date,
    when,
)

from fraudmart.functions.logic import first_matching_label
from fraudmart.functions.money import amount_value, sum_amounts
from fraudmart.functions.operations import is_rejected, is_successful
from fraudmart.functions.times import seconds_between
from fraudmart.operators.frames import count_by_source
from fraudmart.operators.joins import salted_lookup_join
from fraudmart.operators.medians import lower_median
from fraudmart.rules.policy import DEFAULT_THRESHOLDS, RuleThresholds
from fraudmart.rules.terminals import (
    TERMINAL_ATTRIBUTES,
    TERMINAL_JOIN_KEYS,
    terminal_versioning,
    with_city,
    join_historical_cities,
)
from fraudmart.rules.timeline import (
    CITY_LAGS,
    filter_card_events,
    changes_city,
    build_timeline,
)
from fraudmart.session import materialize


def compute_terminal_city_periods(snapshots: DataFrame) -> DataFrame:
    """Collapse a terminal's consecutive snapshots in the same city into periods, each with the previous city."""
    snapshot_dates = snapshots.agg(sort_array(collect_set("batch_date"))).scalar()
    snapshot_index = array_position(snapshot_dates, col("batch_date"))
    indexed_snapshots = (
        terminal_versioning().kept_rows(snapshots).withColumn("place", snapshot_index)
    )

    # A terminal has one row per snapshot here, so window partition size is bounded by the number of snapshots.
    terminal_window = Window.partitionBy("terminal_id").orderBy("batch_date")
    continues_period = expr(
        "place = place_before + 1 AND terminal_city <=> city_before"
    )
    with_period_start = indexed_snapshots.withColumns(
        {
            "place_before": lag("place").over(terminal_window),
            "city_before": lag("terminal_city").over(terminal_window),
        }
    ).withColumn(
        "first_day",
        F.max(when(continues_period, None).otherwise(col("batch_date"))).over(
            terminal_window
        ),
    )
    periods = with_period_start.groupBy(
        "terminal_id", "first_day", "terminal_city"
    ).agg(
        F.max("batch_date").alias("last_day"),
        count("*").alias("n_snapshots"),
        min_by("city_before", "batch_date").alias("previous_city"),
    )
    return periods.select(
        "terminal_id",
        "first_day",
        "last_day",
        "terminal_city",
        "n_snapshots",
        "previous_city",
    )


def detect_view_drift(view: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Classify how each row of the current-terminal ``view`` differs from the latest snapshot."""
    latest_snapshot = snapshots.where(
        col("batch_date") == snapshots.agg(F.max("batch_date")).scalar()
    )
    expected = (
        terminal_versioning()
        .kept_rows(latest_snapshot)
        .select("terminal_id", struct(*TERMINAL_ATTRIBUTES).alias("listed"))
    )
    drift_conditions = {
        "gone": isnull("listed"),
        "wrongly deleted": expr("deleted_flg = 1"),
        "stale": struct(*TERMINAL_ATTRIBUTES) != col("listed"),
    }
    joined = view.join(expected, "terminal_id", "left")
    return joined.select(
        "terminal_id",
        *TERMINAL_ATTRIBUTES,
        first_matching_label(drift_conditions, "none").alias("drift"),
    )


def find_multi_city_cards(
    transactions: DataFrame, history: DataFrame, parity_history: DataFrame
) -> DataFrame:
    """Return cards used in more than one city according to either terminal history, with both city counts."""
    card_transactions = transactions.where("card_num IS NOT NULL")
    sources = {
        "n_cities_parity": join_historical_cities(card_transactions, parity_history),
        "n_cities": with_city(card_transactions, history),
    }
    card_cities = {
        name: df.select("card_num", "city").dropna().distinct()
        for name, df in sources.items()
    }
    return count_by_source(card_cities, ["card_num"]).where(
        "n_cities_parity > 1 OR n_cities > 1"
    )


def find_unregistered_terminal_usage(
    transactions: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate transactions at terminals that were not registered at the time, by terminal and ``reason``."""
    terminal_transactions = transactions.where(
        "terminal IS NOT NULL AND transaction_date IS NOT NULL"
    )
    # Transactions before or after a terminal's history match its first or last version, respectively.
    version_window = Window.partitionBy("terminal_id").orderBy("start_dttm")
    match_bounds = {
        "since": lag("end_dttm").over(version_window),
        "until": lead("start_dttm").over(version_window),
    }
    is_within_bounds = expr(
        "(transaction_date < since OR transaction_date >= until) IS NOT TRUE"
    )
    reasons = {
        "never listed": isnull("start_dttm"),
        "not yet listed": expr("transaction_date < start_dttm"),
    }
    return (
        salted_lookup_join(
            terminal_transactions,
            history.withColumns(match_bounds),
            TERMINAL_JOIN_KEYS,
            salt="transaction_date",
            where=is_within_bounds,
        )
        .where(
            "(deleted_flg = 0 AND start_dttm <= transaction_date AND transaction_date < end_dttm) IS NOT TRUE"
        )
        .groupBy("terminal", first_matching_label(reasons, "deleted").alias("reason"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct("card_num").alias("n_cards"),
            F.min("transaction_date").alias("first_ts"),
            F.max("transaction_date").alias("last_ts"),
        )
    )


def aggregate_city_transitions(
    transactions: DataFrame,
    history: DataFrame,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count card transitions and those faster than ``city_gap`` per ordered city pair, with the exact median gap."""
    route_cols = ["from_city", "to_city"]
    city_changes = build_timeline(
        filter_card_events(transactions), history, CITY_LAGS
    ).where(changes_city())
    gap = seconds_between("previous_ts", "transaction_date").alias("gap")
    city_changes = city_changes.withColumnsRenamed(
        {"previous_city": "from_city", "city": "to_city"}
    )
    transitions = materialize(
        city_changes.select(*route_cols, "card_num", gap), "moves"
    )
    totals = transitions.groupBy(*route_cols).agg(
        count("*").alias("n_moves"),
        count_distinct("card_num").alias("n_cards"),
        count_if(col("gap") < thresholds.city_gap.total_seconds()).alias("quick_moves"),
    )
    medians = lower_median(
        transitions.groupBy(*route_cols, "gap").count(), route_cols, "gap", "count"
    )
    return totals.join(
        medians.selectExpr(*route_cols, "gap AS median_gap_seconds"), route_cols
    )


def aggregate_turnover_by_city(
    transactions: DataFrame, history: DataFrame
) -> DataFrame:
    """Return transaction, rejection and card counts and successful turnover per day, city and operation type."""
    return (
        with_city(transactions, history)
        .withColumn("paid", when(is_successful(), amount_value()))
        .groupBy(to_date("transaction_date").alias("event_dt"), "city", "oper_type")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_rejected()).alias("rejects"),
            count_distinct("card_num").alias("n_cards"),
            sum_amounts(col("paid")).alias("turnover"),
        )
    )
