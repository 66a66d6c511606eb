"""Batch fraud scoring with a logistic regression model trained on analyst review labels."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    struct,
    zeroifnull,
)

from fraudmart.analytics.rule_metrics import build_fraud_labels
from fraudmart.functions.money import log_amount
from fraudmart.functions.operations import REJECT, is_at_night, is_rejected
from fraudmart.functions.times import seconds_between
from fraudmart.operators.joins import flag_members, lookup_join
from fraudmart.rules.timeline import filter_card_events, build_timeline
from fraudmart.session import materialize
from fraudmart.sources.filesystem import VersionedManifest

# Operation types to one-hot encode; payments are the reference category.
_ONE_HOT_TYPES = ("WITHDRAW", "DEPOSIT", "TRANSFER")
_RESULT_LAGS = range(1, 4)
_CITY_LAGS = range(1, 9)
_SHORT_GAP_SECONDS = 600
_REGULARISATION = 0.01


def with_features(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``features``, a numeric array without nulls, computed only from the current row and the card's earlier rows."""
    df = transactions.withColumn("size", log_amount())
    lags = {f"result_{lag}": ("oper_result", lag) for lag in _RESULT_LAGS}
    lags |= {f"city_{lag}": ("city", lag) for lag in _CITY_LAGS}
    running_sums = {
        "n_so_far": lit(1),
        "sized_so_far": isnotnull("size").cast("int"),
        "size_so_far": col("size"),
    }
    timeline = build_timeline(
        filter_card_events(df),
        history,
        {**lags, "previous_ts": ("transaction_date", 1)},
        running_sums,
    )
    null_key_rows = df.where("card_num IS NULL OR transaction_date IS NULL")

    gap_seconds = seconds_between("previous_ts", "transaction_date")
    other_city_count_sql = " + ".join(
        f"int((city != city_{lag}) IS TRUE)" for lag in _CITY_LAGS
    )
    known_city_count_sql = " + ".join(
        f"int(city_{lag} IS NOT NULL)" for lag in _CITY_LAGS
    )
    features = [
        col("size"),
        isnull("size"),
        expr("size - try_divide(size_so_far - size, sized_so_far - 1)"),
        is_at_night(),
        is_rejected(),
        *(col("oper_type") == name for name in _ONE_HOT_TYPES),
        expr(" + ".join(f"int(result_{lag} <=> '{REJECT}')" for lag in _RESULT_LAGS)),
        expr("city != city_1"),
        expr(f"try_divide({other_city_count_sql}, {known_city_count_sql})"),
        log1p(gap_seconds),
        gap_seconds < _SHORT_GAP_SECONDS,
        gap_seconds.isNull(),
        log("n_so_far"),
    ]
    feature_array = array(
        *(zeroifnull(feature.cast("double")) for feature in features)
    ).alias("features")
    return timeline.unionByName(null_key_rows, allowMissingColumns=True).select(
        *transactions.columns, feature_array
    )


def build_examples(
    transactions: DataFrame, history: DataFrame, reviews: DataFrame, day: date
) -> DataFrame:
    """Return one row per id that is labelled or in the batch for ``day``; ``is_old`` flags ids seen in an earlier batch."""
    ingested = transactions.where(col("batch_date") <= lit(day))
    featurized = with_features(ingested, history).where("transaction_id IS NOT NULL")
    joined = lookup_join(featurized, build_fraud_labels(reviews), "transaction_id")
    # Use the features from each id's earliest batch, to match what was available at scoring time.
    earliest_features = F.min(struct("batch_date", "features"))["features"].alias(
        "features"
    )
    eligible = joined.where(isnotnull("is_fraud") | (col("batch_date") == lit(day)))
    examples = eligible.groupBy(
        "transaction_id", col("is_fraud").cast("double").alias("label")
    ).agg(earliest_features)
    return flag_members(
        examples,
        transactions.where(col("batch_date") < lit(day)),
        "transaction_id",
        "is_old",
    )


def score_batch(
    transactions: DataFrame,
    history: DataFrame,
    reviews: DataFrame,
    day: date,
    path: str,
) -> DataFrame:
    """Train on labelled ids from before ``day``, and assign a ``score`` from 0 to 1 to each id first seen on ``day``.

    The model is saved under ``path`` alongside earlier versions, then reloaded for scoring. If either class is
    missing from the training labels, training is skipped and every score is their smoothed fraud rate.
    :func:`load_model_metrics` returns the evaluation metrics for the new ids that have labels.
    """
    examples = materialize(
        build_examples(transactions, history, reviews, day), "examples"
    )
    examples = examples.withColumn("features", array_to_vector(col("features")))
    class_counts = {
        (is_old, label): n
        for is_old, label, n in examples.groupBy("is_old", "label").count().collect()
    }
    n_train_legit, n_train_fraud, n_eval_legit, n_eval_fraud = (
        class_counts.get((is_old, label), 0)
        for is_old in (True, False)
        for label in (0, 1)
    )

    model_path = (
        f"{path}/model-{day}-{uuid.uuid4().hex[:8]}"
        if n_train_legit and n_train_fraud
        else None
    )
    if model_path:
        estimator = LogisticRegression(regParam=_REGULARISATION, tol=1e-4)
        estimator.fit(examples.where("is_old AND label IS NOT NULL")).save(model_path)
        scored = LogisticRegressionModel.load(model_path).transform(
            examples.where("NOT is_old")
        )
        scored = scored.withColumn("score", vector_to_array(col("probability"))[1])
    else:
        scored = examples.where("NOT is_old").withColumn(
            "score", lit((n_train_fraud + 1) / (n_train_legit + n_train_fraud + 2))
        )

    roc_auc = None
    if n_eval_legit and n_eval_fraud:
        roc_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            scored.where("label IS NOT NULL")
        )
    VersionedManifest(examples.sparkSession, f"{path}/quality").update(
        batch_date=day.isoformat(),
        model=model_path,
        trained_on={"honest": n_train_legit, "fraud": n_train_fraud},
        measured_on={"honest": n_eval_legit, "fraud": n_eval_fraud},
        area_under_roc=roc_auc,
    )
    return scored.select("transaction_id", "score")


def load_model_metrics(spark: SparkSession, path: str) -> dict:
    """Load the saved location, class counts and ROC AUC of the latest model at ``path``."""
    return VersionedManifest(spark, f"{path}/quality").read()
