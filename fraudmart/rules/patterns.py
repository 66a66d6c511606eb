"""Additional card sequence analyses that are not part of the fraud report."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    when,
)

from fraudmart.functions.logic import all_of
from fraudmart.functions.money import amount_value
from fraudmart.functions.operations import is_rejected, is_successful
from fraudmart.functions.times import seconds_between
from fraudmart.rules.holders import join_by_card
from fraudmart.rules.policy import DEFAULT_THRESHOLDS, RuleThresholds
from fraudmart.rules.timeline import (
    CITY_LAGS,
    burst_lags,
    filter_card_events,
    changes_city_quickly,
    follows_burst,
    build_timeline,
)
from fraudmart.session import materialize


def detect_amount_guessing(
    transactions: DataFrame, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Detect balance probing: successful transactions after a rejection burst, with strictly decreasing amounts."""
    amount_lags = {
        f"amount_{offset}": ("amount", offset)
        for offset in range(1, thresholds.burst_length + 1)
    }
    timeline = build_timeline(
        filter_card_events(transactions),
        previous={**burst_lags(thresholds.burst_length), **amount_lags},
    )
    amounts = [amount_value(name) for name in ["amount", *amount_lags]]
    is_decreasing = all_of(later < earlier for later, earlier in pairwise(amounts))
    return timeline.where(
        is_successful() & follows_burst(thresholds) & is_decreasing
    ).select(
        "transaction_id",
        "card_num",
        col("transaction_date").alias("event_ts"),
        amounts[0].alias("amount_value"),
        "first_ts",
        amounts[-1].alias("first_amount"),
    )


def detect_cross_card_city_changes(
    transactions: DataFrame,
    holders: DataFrame,
    history: DataFrame,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Detect rapid city changes between two cards of the same client, which per-card sequences miss."""
    card_owners = holders.where("client_id IS NOT NULL").select("card_num", "client_id")
    # Hot client keys can only be detected after the join, so materialize it to avoid computing it twice.
    events = materialize(
        join_by_card(filter_card_events(transactions), card_owners), "events"
    )
    timeline = build_timeline(
        events,
        history,
        {**CITY_LAGS, "previous_card": ("card_num", 1)},
        owner="client_id",
    )
    return timeline.where(
        changes_city_quickly(thresholds) & expr("card_num != previous_card")
    ).selectExpr(
        "client_id",
        "transaction_id",
        "transaction_date AS event_ts",
        "card_num",
        "city",
        "previous_ts",
        "previous_card",
        "previous_city",
    )


def build_rule_evidence(
    transactions: DataFrame,
    history: DataFrame,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each transaction with its per-card sequence number and the lag values used by both sequence rules."""
    lags = {**CITY_LAGS, **burst_lags(thresholds.burst_length)}
    return build_timeline(
        filter_card_events(transactions), history, lags, running={"seq_no": lit(1)}
    ).select(
        "card_num",
        "seq_no",
        "transaction_id",
        col("transaction_date").alias("event_ts"),
        "city",
        "previous_city",
        seconds_between("previous_ts", "transaction_date").alias("gap_seconds"),
        *(f"result_{offset}" for offset in range(1, thresholds.burst_length + 1)),
        seconds_between("first_ts", "transaction_date").alias("span_seconds"),
    )


def find_rejection_runs(
    transactions: DataFrame, min_length: int = DEFAULT_THRESHOLDS.burst_length
) -> DataFrame:
    """Return one row per maximal run of at least ``min_length`` consecutive rejections on a card."""
    rejected = is_rejected()
    interruption_flag = (~rejected).cast("int")
    timeline = build_timeline(
        filter_card_events(transactions),
        previous={"result_1": ("oper_result", 1)},
        running={"seq_no": lit(1), "interruptions": interruption_flag},
    )
    # Gaps and islands: a run's rejections and the row that ends it have the same number of preceding non-rejections.
    run_events = timeline.where(rejected | is_rejected("result_1"))
    runs = run_events.groupBy(
        "card_num", (col("interruptions") - interruption_flag).alias("run_no")
    ).agg(
        F.min("seq_no").alias("first_seq_no"),
        count_if(rejected).alias("n_rejects"),
        F.min("transaction_date").alias("first_ts"),
        F.max(when(rejected, col("transaction_date"))).alias("last_ts"),
        count_distinct(when(rejected, col("terminal"))).alias("n_terminals"),
        F.max(when(~rejected, col("oper_result"))).alias("next_result"),
    )
    return runs.where(col("n_rejects") >= min_length).drop("run_no")


def backtest_burst_rule(
    transactions: DataFrame, run_lengths: Sequence[int], span_minutes: Sequence[int]
) -> DataFrame:
    """Count burst rule hits and distinct cards for every combination of run length and span, using a single sort."""
    offsets = range(1, max(run_lengths) + 1)
    lags = {f"result_{offset}": ("oper_result", offset) for offset in offsets}
    lags |= {f"time_{length}": ("transaction_date", length) for length in run_lengths}
    rejected = [is_rejected(f"result_{offset}") for offset in offsets]
    candidates = build_timeline(filter_card_events(transactions), previous=lags).where(
        all_of(rejected[: min(run_lengths)])
    )

    # Seconds since the run started, for each run length n; null unless the previous n rows are all rejections.
    run_ages = [
        when(all_of(rejected[:n]), seconds_between(f"time_{n}", "transaction_date"))
        for n in run_lengths
    ]
    minutes = explode(lit(list(span_minutes))).alias("span_minutes")
    lengths = lit(list(run_lengths))
    hits = (
        candidates.select(
            "card_num",
            explode(map_from_arrays(lengths, array(*run_ages))).alias(
                "run_length", "age"
            ),
        )
        .select("*", minutes)
        .where("age < span_minutes * 60")
    )
    run_lengths_df = transactions.sparkSession.range(0, 1, 1, 1).select(
        explode(lengths).alias("run_length")
    )
    return (
        hits.unionByName(run_lengths_df.select("*", minutes), allowMissingColumns=True)
        .groupBy("run_length", "span_minutes")
        .agg(
            count("card_num").alias("hits"), count_distinct("card_num").alias("n_cards")
        )
    )
