"""Compare graph and similarity operators with brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from fraudmart.operators.graphs import connected_components, personalised_pagerank
from fraudmart.operators.similarity import SEGMENTS_BY_BLOCK_SIZE, find_similar_pairs
from fraudmart.schemas import COUNT, TEXT, build_schema
from tests.support import collect_multiset, make_df

EDGE_SCHEMA = build_schema(a=COUNT, b=COUNT)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = list(pairwise(range(2000)))
    star = [(3000, leaf) for leaf in range(3001, 3500)]
    random_edges = [
        (rng.randrange(4000, 4400), rng.randrange(4000, 4400)) for _ in range(220)
    ]
    edges = chain + star + random_edges + random_edges[:9] + [(5000, 5000)]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))

    actual = {}
    for node, component in connected_components(
        make_df(spark, EDGE_SCHEMA, edges)
    ).collect():
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(component_by_node.values()))
    )
    assert all(component in members for component, members in actual.items())


def test_personalised_pagerank_matches_power_iteration(spark):
    rng = random.Random(2)
    edges = sorted(
        {
            *pairwise(range(30)),
            *(tuple(sorted(rng.sample(range(30), 2))) for _ in range(40)),
        }
    )
    adjacency = np.zeros((30, 30))
    for a, b in edges:
        adjacency[a, b] = adjacency[b, a] = 1
    personalisation = scores = np.isin(np.arange(30), [3, 7]).astype(float)
    for _ in range(7):
        scores = 0.3 * personalisation + 0.7 * adjacency @ (
            scores / adjacency.sum(axis=0)
        )

    sources = make_df(
        spark, build_schema(node=COUNT), [(3,), (7,), (7,), (99,), (None,)]
    )
    actual = personalised_pagerank(
        make_df(spark, EDGE_SCHEMA, edges), sources, iterations=7, damping=0.7
    )
    assert dict(actual.collect()) == pytest.approx(dict(enumerate(scores)))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("segments", SEGMENTS_BY_BLOCK_SIZE.values())
def test_find_similar_pairs_returns_every_pair_once(spark, monkeypatch, segments):
    monkeypatch.setattr(
        "fraudmart.operators.similarity.SEGMENTS_BY_BLOCK_SIZE", {2: segments}
    )
    rng = random.Random(3)
    alphabet = "abя\N{GRINNING FACE}"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randrange(2) :]
            )
        return text

    blocks = {length: "".join(rng.choices(alphabet, k=length)) for length in range(26)}
    blocks = {
        length: sorted({text, *(apply_random_edits(text) for _ in range(40))})
        for length, text in blocks.items()
    }
    expected = Counter(
        (block, a, b, distance)
        for block, texts in blocks.items()
        for a, b in combinations(texts, 2)
        if (distance := edit_distance(a, b)) <= 2
    )
    df = make_df(
        spark,
        build_schema(block=COUNT, text=TEXT),
        [(block, text) for block in blocks for text in blocks[block]],
    )
    assert collect_multiset(find_similar_pairs(df, "text", ["block"])) == expected
