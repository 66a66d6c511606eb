"""Test source mixing by tracing each output word back to its input document."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from fraudmart.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    permute,
    count_shard_draws,
)
from fraudmart.llm.queries import rotating_weights, source_mix
from tests.llm.support import COLLIDING_COLUMNS, documents, split_words
from tests.support import collect_multiset, read_table


@pytest.fixture(scope="module")
def rows():
    """Return document rows in which each word encodes its document ID and position."""
    rng = random.Random(0)
    sources = ["hot"] * 150 + ["Z"] * 40 + ["é"] * 3 + [None] * 40
    texts = (
        " " + " \n".join(f"{doc_id}.{i}" for i in range(rng.randint(1, 40))) + "\t"
        for doc_id in range(len(sources))
    )
    base_rows = [
        (doc_id, text, None, source)
        for doc_id, (text, source) in enumerate(zip(texts, sources))
    ]
    long_text = " ".join(f"900.{i}" for i in range(3000))
    return [
        *base_rows,
        (900, long_text, None, "hot"),
        (901, None, None, "Z"),
        (902, " ", None, "void"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        documents(spark, rows), rotating_weights, block_words=16, shard_blocks=50
    )


def test_targets_are_capped_and_excess_is_redistributed():
    sizes = {"a": 1000, "b": 10, "c": 150, "d": 0, "e": 40}
    weights = {"a": 1, "b": 2, "c": 3, "d": 1}
    assert allocate_capped_targets(sizes, weights, Fraction(1200), 3) == {
        "a": 720,
        "b": 30,
        "c": 450,
        "d": 0,
        "e": 0,
    }
    assert allocate_capped_targets(sizes, weights, Fraction(10**6), 1) == sizes | {
        "e": 0
    }


def test_each_source_meets_target_and_is_exhausted_before_repeating(mix, rows):
    usage = {row.doc_id: row for row in mix.usage().collect()}
    word_counts = Counter(
        word for block in mix.blocks().collect() for word in block.text.split()
    )
    assert {doc_id: (row.size, row.taken) for doc_id, row in usage.items()} == {
        doc_id: (
            len(split_words(text)),
            sum(word_counts[word] for word in split_words(text)),
        )
        for doc_id, text, *_ in rows
    }
    targets = {row.source: row.target for row in usage.values()}
    assert targets["void"] == 0 and targets["é"] == 3 * usage[190].source_size
    assert (
        targets["hot"] == 2 * targets["Z"] > targets[None] == 3 * usage[200].source_size
    )
    assert sum(targets.values()) == pytest.approx(
        sum(row.size for row in usage.values())
    )
    for source in "hot", "Z", "é", None:
        counts = [
            word_counts[word]
            for _, text, _, doc_source in rows
            if doc_source == source
            for word in split_words(text)
        ]
        assert sum(counts) == round(targets[source]) and max(counts) - min(counts) <= 1


def test_blocks_and_shards_are_full_and_mixed(mix):
    blocks = mix.blocks().collect()
    assert sorted(block.shard * 50 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    sizes = Counter(len(block.text.split()) for block in blocks)
    assert max(sizes) == 16 and len(blocks) - sizes[16] <= len(
        {(block.source, block.epoch) for block in blocks}
    )
    for shard in range(len(blocks) // 50):
        assert len({block.source for block in blocks if block.shard == shard}) >= 3
    assert all(
        {int(word.split(".")[0]) for word in block.text.split()} == set(block.doc_ids)
        for block in blocks
    )


def test_documents_and_blocks_contain_same_words(mix, rows):
    sampled_docs = mix.documents().collect()
    block_word_counts = Counter(
        word for block in mix.blocks().collect() for word in block.text.split()
    )
    assert (
        Counter(word for row in sampled_docs for word in row.text.split())
        == block_word_counts
    )
    assert [row.text for row in sampled_docs if row.doc_id == 190] == [rows[190][1]] * 3
    assert all(row[name] == name for row in sampled_docs for name in COLLIDING_COLUMNS)


def test_mix_depends_on_seed_but_not_order_partitioning_or_duplicates(
    slicing_spark, mix, rows
):
    docs = documents(slicing_spark, [*rows[::-1], rows[0]]).repartition(7)
    same_mix, reseeded_mix = (
        mix_sources(docs, rotating_weights, block_words=16, shard_blocks=50, seed=seed)
        for seed in (0, 1)
    )
    assert (
        collect_multiset(same_mix.layout)
        == collect_multiset(mix.layout)
        != collect_multiset(reseeded_mix.layout)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutations_are_one_to_one(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (5, 99)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or (first != second).mean() > 0.5


def test_shard_counts_are_multinomial_and_sum_to_exact_totals():
    draws = np.array([30_000, 9_990, 0, 7])
    offsets, counts = map(
        np.array,
        zip(*(count_shard_draws(draws, shard, 100, 0) for shard in range(400))),
    )
    assert np.array_equal(offsets, counts.cumsum(axis=0) - counts) and np.array_equal(
        counts.sum(axis=0), draws
    )
    assert set(counts.sum(axis=1)[:-1]) == {100}
    assert 0.7 < counts[:, 0].std() / np.sqrt(100 * 0.75 * 0.25) < 1.6


def test_job_covers_every_document(spark, small_dir):
    actual = source_mix(spark, small_dir).collect()
    sizes = {
        doc["doc_id"]: len(split_words(doc["text"]))
        for doc in read_table(small_dir, "documents")
    }
    assert {row.doc_id: row.size for row in actual} == sizes and all(
        row.taken <= 3 * row.size for row in actual
    )
    for source, target in {row.source: row.target for row in actual}.items():
        assert (
            abs(sum(row.taken for row in actual if row.source == source) - target)
            <= 0.5
        )
