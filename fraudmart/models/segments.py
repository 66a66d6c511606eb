"""Behavioural segmentation of cards, so that limits can be set per segment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, expr

from fraudmart.functions.operations import is_at_night, is_cash, is_rejected
from fraudmart.rules.timeline import filter_card_events
from fraudmart.session import materialize
from fraudmart.sources.filesystem import VersionedManifest

# Clustering features, as SQL expressions over a card profile.
FEATURE_EXPRESSIONS = ("ln(n_rows)", "reject_share", "cash_share", "night_share")

_MAX_ITERATIONS = 100
# Training converges when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def card_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each card's row count and its shares of rejected, cash withdrawal and night-time transactions."""
    conditions = {
        "reject_share": is_rejected(),
        "cash_share": is_cash(),
        "night_share": is_at_night(),
    }
    share_aggs = (
        avg(condition.cast("int")).alias(name) for name, condition in conditions.items()
    )
    return (
        filter_card_events(transactions)
        .groupBy("card_num")
        .agg(count("*").alias("n_rows"), *share_aggs)
    )


def fit_segments(
    profiles: DataFrame, path: str, n_segments: int = 5, seed: int = 1
) -> None:
    """Standardise the profiles, cluster them with k-means, and save the scaling and centroids at ``path``."""
    stat_exprs = [
        f"struct(avg({feature}), if(min({feature}) < max({feature}), 1 / stddev_pop({feature}), 0D))"
        for feature in FEATURE_EXPRESSIONS
    ]
    scaling = [
        {"axis": feature, "mean": mean or 0.0, "factor": factor}
        for feature, (mean, factor) in zip(
            FEATURE_EXPRESSIONS, profiles.selectExpr(*stat_exprs).first()
        )
    ]
    centroids = [[0.0] * len(FEATURE_EXPRESSIONS)]
    if any(feature["factor"] for feature in scaling):
        # Most cards have few rows, so feature vectors often repeat. Train on distinct points weighted by count.
        points = materialize(
            profiles.groupBy(
                array(*_standardise_features(scaling)).alias("point")
            ).count(),
            "points",
        )
        # KMeans fails if it starts with fewer than k centroids; each initialisation step finds at least one.
        k = min(n_segments, points.count())
        kmeans = KMeans(
            k=k,
            initSteps=k,
            seed=seed,
            weightCol="count",
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        model = kmeans.fit(points.withColumn("features", array_to_vector(col("point"))))
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    VersionedManifest(profiles.sparkSession, path).update(
        scaling=scaling, centres=centroids
    )


def assign_segments(profiles: DataFrame, path: str) -> DataFrame:
    """Add ``segment``, the index of the nearest centroid saved at ``path``."""
    model_params = VersionedManifest(profiles.sparkSession, path).read()
    squared_distances = [
        expr(
            " + ".join(
                f"pow(_point[{index}] - ({value!r}D), 2)"
                for index, value in enumerate(centroid)
            )
        )
        for centroid in model_params["centres"]
    ]
    return (
        profiles.withColumn(
            "_point", array(*_standardise_features(model_params["scaling"]))
        )
        .withColumn("_distances", array(*squared_distances))
        .selectExpr(
            *profiles.columns,
            "int(array_position(_distances, array_min(_distances)) - 1) AS segment",
        )
    )


def _standardise_features(scaling: list[dict]) -> list[Column]:
    return [
        (expr(feature["axis"]) - feature["mean"]) * feature["factor"]
        for feature in scaling
    ]
