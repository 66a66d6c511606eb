"""Unsupervised per-card anomaly scoring for transactions.

A card's profile covers its cities, times of day and log-amount distribution. Each transaction is
scored against the card's *other* transactions (leave-one-out), smoothed with a global prior from all cards,
so a new card falls back to the global profile and an outlier cannot mask itself by shifting its card's statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    log,
    log1p,
    zeroifnull,
)

from fraudmart.functions.money import amount_value, log_amount
from fraudmart.operators.joins import lookup_join, salted_lookup_join
from fraudmart.rules.terminals import with_city
from fraudmart.rules.timeline import filter_card_events
from fraudmart.session import materialize

_HOURS_PER_BAND = 3
_BANDS = [f"band_{index}" for index in range(24 // _HOURS_PER_BAND)]
# Pseudo-count: the global prior has the same weight as this many of a card's own transactions.
_PRIOR_ROWS = 5.0
# Log amounts are modelled with a Student's t-distribution, so a single extreme value cannot dominate the score.
_DEGREES_OF_FREEDOM = 4.0
_MIN_VARIANCE = 0.01

_SUM_COLUMNS = ("n", "n_located", "n_sized", "size_sum", "size_squares", *_BANDS)


def compute_anomaly_scores(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Compute an anomaly score for every transaction with a card number and a timestamp.

    ``place_surprise``, ``hour_surprise`` and ``amount_surprise`` are negative log-likelihoods, or 0
    where the city or amount is unknown. ``score`` is their sum, and ``reason`` names the largest component.
    """
    events = with_city(filter_card_events(transactions), history).select(
        "transaction_id",
        "card_num",
        col("transaction_date").alias("event_ts"),
        "city",
        amount_value().alias("amount_value"),
        log_amount().alias("size"),
        expr(f"int(hour(transaction_date) DIV {_HOURS_PER_BAND}) AS band"),
    )
    events = materialize(events, "events")
    card_city_stats = materialize(_aggregate_card_city_stats(events), "habits")
    global_stats = card_city_stats.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in _SUM_COLUMNS)
    ).first()
    card_stats = card_city_stats.groupBy("card_num").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    city_shares = card_city_stats.groupBy("city").agg(
        (F.sum("n") / max(global_stats.n_located, 1)).alias("city_share")
    )
    profiles = lookup_join(
        lookup_join(
            card_city_stats.selectExpr("card_num", "city", "n AS n_here"),
            card_stats,
            "card_num",
        ),
        city_shares,
        "city",
    )

    components = {
        "place": _place_surprise(),
        "hour": _hour_surprise(global_stats),
        "amount": _amount_surprise(global_stats),
    }
    scored = salted_lookup_join(
        events, profiles, ["card_num", "city"], salt="event_ts", nulls_match=True
    ).select(
        *events.drop("size", "band").columns,
        *(
            zeroifnull(component).alias(f"{name}_surprise")
            for name, component in components.items()
        ),
    )
    top_component = greatest(
        *(
            expr(f"struct({name}_surprise AS size, '{name}' AS reason)")
            for name in components
        )
    )
    return scored.withColumns(
        {
            "score": expr("place_surprise + hour_surprise + amount_surprise"),
            "reason": top_component["reason"],
        }
    )


def _smoothed_leave_one_out_mean(
    card_total: Column,
    row_value: Column | int,
    count_col: str,
    global_mean: Column | float,
) -> Column:
    """Return the card's mean excluding the current row, smoothed towards the global mean."""
    return (card_total - row_value + _PRIOR_ROWS * global_mean) / (
        col(count_col) - 1 + _PRIOR_ROWS
    )


def _place_surprise() -> Column:
    return -log(
        _smoothed_leave_one_out_mean(col("n_here"), 1, "n_located", col("city_share"))
    )


def _hour_surprise(global_stats: Row) -> Column:
    card_band_count = get(array(*_BANDS), "band")
    global_band_share = get(
        lit([global_stats[band] / max(global_stats.n, 1) for band in _BANDS]), "band"
    )
    return -log(
        _smoothed_leave_one_out_mean(card_band_count, 1, "n", global_band_share)
    )


def _amount_surprise(global_stats: Row) -> Column:
    log_value = col("size")
    n_amounts = max(global_stats.n_sized, 1)
    mean = _smoothed_leave_one_out_mean(
        col("size_sum"), log_value, "n_sized", global_stats.size_sum / n_amounts
    )
    mean_square = _smoothed_leave_one_out_mean(
        col("size_squares"),
        log_value**2,
        "n_sized",
        global_stats.size_squares / n_amounts,
    )
    variance = greatest(mean_square - mean**2, lit(_MIN_VARIANCE))
    return (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p((log_value - mean) ** 2 / variance / _DEGREES_OF_FREEDOM)
    )


def _aggregate_card_city_stats(events: DataFrame) -> DataFrame:
    """Compute additive statistics per card and city, which roll up to the card, city and global levels."""
    return events.groupBy("card_num", "city").agg(
        count("*").alias("n"),
        count("city").alias("n_located"),
        count("size").alias("n_sized"),
        F.sum("size").alias("size_sum"),
        expr("sum(size * size) AS size_squares"),
        *(
            count_if(col("band") == index).alias(name)
            for index, name in enumerate(_BANDS)
        ),
    )
