"""Check near-duplicate groups against an all-pairs comparison, and test similarity sketch statistics."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from fraudmart.llm.definitions import NEAR_DUPLICATES_SQL
from fraudmart.llm.linking import find_verified_edges
from fraudmart.llm.near_dedup import (
    compute_required_bands,
    find_near_duplicates,
    compute_similarity_sketches,
)
from fraudmart.llm.queries import near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    collect_by_doc_id,
    documents,
    find_connected_components,
    generate_text,
    run_sql,
    split_words,
)


def build_shingles(text, size):
    words = split_words(text)
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


@pytest.mark.parametrize(("percent", "size"), [(85, 3), (80, 5)])
def test_groups_match_all_pairs_jaccard(slicing_spark, percent, size):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO",
        "É a",
        "é a",
        generate_text("long", 150_000),
    ]
    texts += [
        replace_random_words(texts[-1], 0, 500),
        *[generate_text("copy", 40)] * 60,
    ]
    texts += [
        replace_random_words(generate_text("borderline", 150), seed, 1 + seed % 4)
        for seed in range(120)
    ]
    texts += [
        generate_text("passage", 60) + " " + generate_text(seed, 12)
        for seed in range(60)
    ]
    for step in range(25):
        texts.append(
            replace_random_words(
                texts[-1] if step else generate_text("chain", 100), step, 2
            )
        )
    random.Random(0).shuffle(texts)

    shingles = [build_shingles(text, size) for text in texts]
    pairs = combinations(
        [doc_id for doc_id, doc_shingles in enumerate(shingles) if doc_shingles], 2
    )
    overlaps = ((a, b, len(shingles[a] & shingles[b])) for a, b in pairs)
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap >= percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    component_ids = find_connected_components(range(len(texts)), edges)
    actual = collect_by_doc_id(
        find_near_duplicates(
            documents(slicing_spark, enumerate(texts)), percent / 100, size
        )
    )
    assert {
        doc_id: (row.n_shingles, row.component_id, row.kept)
        for doc_id, row in actual.items()
    } == {
        doc_id: (
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in component_ids
    }


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    words = generate_text(1, 20).split()
    rows = [(5, " ".join(words)), (6, " ".join(words[:17])), (7, " ".join(words[4:]))]
    rows += [(8, "same row twice")] * 2 + [
        (8, "same id, other text"),
        (None, "no id"),
        (9, "NO ID"),
    ]
    actual = (
        find_near_duplicates(documents(spark, rows), 0.85, 1)
        .select("doc_id", "component_id", "kept")
        .collect()
    )
    expected = [
        (5, 5, True),
        (6, 5, False),
        (7, 7, True),
        *[(8, 8, True)] * 3,
        (None, None, True),
        (9, None, False),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_job_matches_reference_sql(spark, small_dir):
    assert sorted(map(tuple, near_duplicates(spark, small_dir).collect())) == run_sql(
        small_dir, NEAR_DUPLICATES_SQL
    )


def test_tiling_preserves_components_without_extra_edges(spark):
    def build_matcher(payloads):
        values = np.array([int(payload) for payload in payloads])
        return (
            lambda index, candidates: np.abs(values[candidates] - values[index]) <= 12
        )

    nodes = random.Random(1).sample(range(2000), 300)
    members_df = spark.createDataFrame(
        [(7, node) for node in nodes], "bucket long, node long"
    )
    payload_expr = "CAST(CAST(node AS string) AS binary) AS payload"
    edges = find_verified_edges(
        members_df, lambda df: df.selectExpr("node", payload_expr), build_matcher, 40
    ).collect()
    matching_pairs = [(a, b) for a, b in combinations(nodes, 2) if abs(a - b) <= 12]
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, matching_pairs
    )
    assert len(edges) <= len(matching_pairs)


@pytest.mark.parametrize("unit", [1, 10, 500])
def test_sketches_are_dense_and_unbiased_with_low_variance(unit):
    hashes = np.random.default_rng(0).integers(
        2**63, size=(200, 4 * unit), dtype=np.uint64
    )
    offsets = np.arange(201) * 3 * unit
    left, right = (
        compute_similarity_sketches(subset.ravel(), offsets, 128)
        for subset in (hashes[:, :-unit], hashes[:, unit:])
    )
    similarity = (left == right).mean(axis=1)
    assert left.max() < 2**64 - 1
    assert similarity.mean() == pytest.approx(0.5, abs=0.01)
    assert similarity.std() < 1.15 * np.sqrt(0.25 / 128)


def test_band_count_is_minimal_for_false_negative_rate():
    bands = compute_required_bands(0.8, 6, 1e-6)
    assert (1 - 0.8**6) ** bands < 1e-6 <= (1 - 0.8**6) ** (bands - 1)
