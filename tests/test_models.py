"""Test the models on held-out data, against brute-force implementations, and on degenerate inputs."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from fraudmart.models import fraud_score, segments
from fraudmart.plans import learning
from fraudmart.plans.definitions import build_sql_definition
from tests import odd_bank
from tests.support import (
    assert_matches_sql_definition,
    collect_multiset,
    march,
    read_table,
    run_sql,
    write_bank_tables,
)


def verdicts(folder: str) -> dict[str, bool]:
    labels = {}
    for review in read_table(folder, "fraud_reviews"):
        if review["is_fraud"] is not None:
            labels[review["transaction_id"]] = (
                labels.get(review["transaction_id"], False) or review["is_fraud"]
            )
    return labels


def get_new_ids(folder: str) -> set[str]:
    is_new = "min(batch_date) = (SELECT max(batch_date) FROM card_transactions)"
    _, rows = run_sql(
        folder,
        f"SELECT transaction_id FROM card_transactions GROUP BY 1 HAVING {is_new}",
    )
    return {row[0] for row in rows} - {None}


def area_under_roc(scores: dict[str, float], labels: dict[str, bool]) -> float:
    positives, negatives = (
        np.array([scores[key] for key in scores if labels.get(key) is label])
        for label in (True, False)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def test_fraud_scores_rank_held_out_fraud_first(spark, medium_dir, tmp_path):
    scores = dict(
        learning.fraud_score_model(spark, medium_dir, str(tmp_path)).collect()
    )
    assert scores.keys() == get_new_ids(medium_dir)
    auc = area_under_roc(scores, verdicts(medium_dir))
    assert auc >= 0.85
    assert fraud_score.load_model_metrics(spark, f"{tmp_path}/fraud_model")[
        "area_under_roc"
    ] == pytest.approx(auc)


def test_labels_of_scored_ids_do_not_leak_into_model(spark, odd_dir, tmp_path):
    scored_ids = get_new_ids(odd_dir)
    tables = odd_bank.tables()
    rows = learning.fraud_score_model(spark, odd_dir).collect()
    assert Counter(row.transaction_id for row in rows) == Counter(scored_ids)
    assert (
        all(0 <= row.score <= 1 for row in rows)
        and len({row.score for row in rows}) > 1
    )
    tables["fraud_reviews"] += [(key, True) for key in scored_ids]
    rescored_df = learning.fraud_score_model(
        spark, write_bank_tables(tmp_path, **tables)
    )
    assert dict(rescored_df.collect()) == pytest.approx(dict(rows))


@pytest.mark.parametrize("verdict", [True, False, None])
def test_scores_are_constant_without_both_classes(spark, tmp_path, verdict):
    tables = odd_bank.tables()
    tables["fraud_reviews"] = [(key, verdict) for key, _ in tables["fraud_reviews"]]
    ((score,),) = collect_multiset(
        learning.fraud_score_model(spark, write_bank_tables(tmp_path, **tables)),
        "score",
    )
    assert 0 <= score <= 1


@pytest.mark.parametrize("bank", ["odd_dir", "small_dir", "medium_dir"])
def test_cards_are_assigned_to_nearest_centroid(spark, request, tmp_path, bank):
    folder = request.getfixturevalue(bank)
    result = learning.card_segments(spark, folder, str(tmp_path))
    assert_matches_sql_definition(result.drop("segment"), folder, "card_profiles")

    rows = result.collect()
    features = np.array([(math.log(row.n_rows), *row[2:5]) for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segment_ids, assignments = np.unique(
        [row.segment for row in rows], return_inverse=True
    )
    centroids = np.array(
        [
            features[assignments == index].mean(axis=0)
            for index in range(len(segment_ids))
        ]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segment_ids) <= set(range(5))
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert (
        distances[np.arange(len(assignments)), assignments].sum()
        <= 0.6 * (features**2).sum()
    )
    assert collect_multiset(
        segments.assign_segments(result.drop("segment"), f"{tmp_path}/card_segments")
    ) == collect_multiset(result)


@pytest.mark.parametrize("results", [["SUCCESS"] * 3, ["SUCCESS", "SUCCESS", "REJECT"]])
def test_cards_with_identical_profiles_share_a_segment(spark, tmp_path, results):
    timestamp = march(1, "10:00:00")
    rows = [
        ("1", timestamp, "1", f"K{index}", None, result, None, march(1))
        for index, result in enumerate(results)
    ]
    segment_sizes = collect_multiset(
        learning.card_segments(
            spark, write_bank_tables(tmp_path, card_transactions=rows)
        ),
        "segment",
    )
    assert sorted(segment_sizes.values()) == sorted(Counter(results).values())


def test_anomaly_scores_match_row_by_row_reference(spark, odd_dir):
    columns, rows = run_sql(odd_dir, build_sql_definition("sequenced"))
    events = [dict(zip(columns, row)) for row in rows]
    for event in events:
        event["band"] = event["transaction_date"].hour // 3
        event["size"] = (
            None
            if event["amount_value"] is None
            else math.log1p(abs(event["amount_value"]))
        )

    def compute_smoothed_mean(event, feature, transform) -> float:
        """Return the card's leave-one-out mean of a transformed feature, smoothed with five rows at the global mean."""
        non_null_events = [other for other in events if other[feature] is not None]
        card_events = [
            other for other in non_null_events if other["card_num"] == event["card_num"]
        ]
        card_values = [
            transform(other[feature]) for other in card_events if other is not event
        ]
        return (
            sum(card_values)
            + 5 * np.mean([transform(other[feature]) for other in non_null_events])
        ) / (len(card_values) + 5)

    def compute_score(event) -> float:
        features = [
            feature for feature in ("city", "band") if event[feature] is not None
        ]
        total = -sum(
            math.log(compute_smoothed_mean(event, feature, event[feature].__eq__))
            for feature in features
        )
        if event["size"] is not None:
            mean = compute_smoothed_mean(event, "size", float)
            mean_square = compute_smoothed_mean(event, "size", np.square)
            total += 2.5 * math.log1p(
                (event["size"] - mean) ** 2 / max(mean_square - mean**2, 0.01) / 4
            )
        return total

    actual = (
        learning.transaction_anomaly_scores(spark, odd_dir)
        .orderBy("card_num", "event_ts", "score")
        .collect()
    )
    expected = sorted(
        (event["card_num"], event["transaction_date"], compute_score(event))
        for event in events
    )
    assert [row.score for row in actual] == pytest.approx([row[2] for row in expected])


def test_anomaly_scores_detect_fraud_without_labels(spark, medium_dir):
    scores = dict(
        learning.transaction_anomaly_scores(spark, medium_dir)
        .select("transaction_id", "score")
        .collect()
    )
    assert area_under_roc(scores, verdicts(medium_dir)) >= 0.7
