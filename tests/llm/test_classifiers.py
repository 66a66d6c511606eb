"""Test language identification and quality scoring against held-out labels and reference formulas."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fraudmart.llm.language_id import fit_language_model, identify_language
from fraudmart.llm.quality import (
    STATISTICS,
    document_statistics,
    fit_quality_model,
    score_quality,
)
from fraudmart.llm.queries import languages, quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    write_corpus,
)
from tests.support import read_table

ALPHABETS = {"aa": "abcdef", "bb": "defghi", "el": "αβγδεζ"}


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    true_langs = {
        doc["doc_id"]: doc["lang"] for doc in read_table(medium_dir, "documents")
    }
    rows = languages(spark, medium_dir).collect()
    assert len(rows) == len(true_langs) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_language_id_uses_full_text_and_is_undetermined_without_letters(spark):
    train_rows = [
        (0, generate_text(seed, 80, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(5)
    ]
    model = fit_language_model(
        documents(spark, [*train_rows, (1, None, "zz"), (2, "unlabelled", None)])
    )
    assert model.languages == sorted(ALPHABETS)
    assert np.exp(model.log_likelihoods).sum(axis=0) == pytest.approx(1, abs=1e-3)

    mixed_text = (
        generate_text(7, 3000, ALPHABETS["aa"])
        + " "
        + generate_text(8, 200_000, ALPHABETS["bb"])
    )
    cases = {
        None: "und",
        "": "und",
        "12 ?!": "und",
        "́": "und",
        "ΑΒΓ": "el",
        "cab": "aa",
        mixed_text: "bb",
    }
    actual = collect_by_doc_id(
        identify_language(
            documents(spark, enumerate(cases)).withColumn("score", lit("old")), model
        )
    )
    assert {row.text: row.lang_pred for row in actual.values()} == cases
    assert all((row.score == 0) == (row.lang_pred == "und") for row in actual.values())


def test_language_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    docs = documents(spark, [(1, "same", "yy"), (2, "same", "xx")])
    for train_df, expected in (docs, ("xx", 0.5)), (docs.limit(0), ("und", 0.0)):
        actual = (
            identify_language(docs, fit_language_model(train_df))
            .select("lang_pred", "score")
            .distinct()
        )
        assert actual.collect() == [expected]


def test_quality_recall_per_class_on_held_out_documents(spark, medium_dir):
    true_labels = {
        label["doc_id"]: label["quality"] for label in read_table(medium_dir, "labels")
    }
    rows = quality_scores(spark, medium_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in 0, 1:
        class_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) > 0.9


@pytest.mark.parametrize("job", [quality_scores, languages])
def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path, job):
    baseline = {row.doc_id: row for row in job(spark, small_dir).collect()}
    docs = [tuple(doc.values()) for doc in read_table(small_dir, "documents")]
    docs = [
        (doc_id, text, "other" if baseline[doc_id].held_out else lang, "other")
        for doc_id, text, lang, *_ in docs
    ]
    labels = read_table(small_dir, "labels")
    labels = [
        (row["doc_id"], row["quality"] ^ baseline[row["doc_id"]].held_out)
        for row in labels
    ]
    for row in job(spark, write_corpus(tmp_path, docs, labels=labels)).collect():
        assert tuple(row) == pytest.approx(tuple(baseline[row.doc_id]))


def test_discriminant_matches_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    n_features = len(STATISTICS)
    class_samples = [
        rng.normal(0.2, 1.3, (150, n_features)),
        rng.normal(0, 1, (250, n_features)),
    ]
    rows = [
        (features.tolist(), label)
        for label, samples in enumerate(class_samples)
        for features in samples
    ]
    rows += [([9.0] * n_features, None), ([9.0] * n_features, 2), (None, 1)]
    model = fit_quality_model(
        spark.createDataFrame(rows, "statistics array<double>, quality int"), 0.25, 0.1
    )

    points = rng.normal(0, 1, (50, n_features))
    priors = (151 / 402, 251 / 402)
    class_covs = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled_cov = priors[0] * class_covs[0] + priors[1] * class_covs[1]
    variances = np.diag(np.vstack(class_samples).var(axis=0))
    densities = []
    for samples, class_cov, prior in zip(class_samples, class_covs, priors):
        covariance = 0.9 * (0.75 * class_cov + 0.25 * pooled_cov) + 0.1 * variances
        centred = points - samples.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        densities.append(
            prior * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    assert model.probability(points) == pytest.approx(densities[1] / sum(densities))


@pytest.mark.parametrize(("label", "expected"), [(None, 0.5), (1, 0.9), (0, 0.1)])
def test_edge_case_scores_fall_back_to_prior_when_class_is_missing(
    spark, label, expected
):
    docs = documents(spark, enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)]))
    train_df = docs.select(
        document_statistics(docs["text"]).alias("statistics"),
        lit(label).alias("quality"),
    )
    scores = [
        row.score
        for row in collect_by_doc_id(
            score_quality(docs, fit_quality_model(train_df))
        ).values()
    ]
    assert scores == pytest.approx([expected] * 8)


def test_document_statistics_match_hand_computed_values(spark):
    actual = (
        spark.range(1)
        .select(document_statistics(lit("Go on, 4 now! go on, 4 now!\n#hashtag")))
        .first()[0]
    )
    ratios = [
        1 / 79,
        2 / 79,
        2 / 79,
        2 / 79,
        1 / 79,
        1 / 79,
        6 / 19,
        2 / 19,
        4 / 19,
        1 / 19,
    ]
    assert actual == pytest.approx(
        [np.log(19), np.log(79 / 19), *np.arcsin(np.sqrt(ratios))]
    )
