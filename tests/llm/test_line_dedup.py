"""Test fuzzy line deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudmart.llm import edit_join
from fraudmart.llm.arrays import lengths_to_offsets
from fraudmart.llm.edit_distance import are_similar, edit_distance, which_are_similar
from fraudmart.llm.line_dedup import remove_repeated_lines
from fraudmart.llm.simhash import bucket_fingerprints, compute_simhashes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    find_connected_components,
    generate_text,
)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def fingerprints(lines):
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    return (
        compute_simhashes(
            code_points, lengths_to_offsets([len(line) for line in lines])
        )
        .view(np.uint64)
        .tolist()
    )


def add_typos(line, seed, n_typos):
    rng, chars = random.Random(seed), list(line)
    for pos in rng.sample(range(len(line)), n_typos):
        chars[pos] = rng.choice(["", "x", "yz"])
    return "".join(chars)


def test_dedup_matches_brute_force(slicing_spark):
    rng = random.Random(2)
    lines = [
        add_typos(generate_text(seed % 6, 20 + 25 * (seed % 6)), seed, seed % 4)
        for seed in range(260)
    ]
    lines += [generate_text(seed + 100, 9) for seed in range(80)]
    lines += ["All rights reserved.", "ALL  rights, reserved", "", "--"] * 40
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)
    ] + EDGE_CASE_TEXTS

    lines_by_doc = [text.split("\n") if text is not None else [] for text in texts]
    lines_by_pos = {
        (doc_id, line_no): line
        for doc_id, doc_lines in enumerate(lines_by_doc)
        for line_no, line in enumerate(doc_lines)
    }
    normalized = {
        pos: text
        for pos, line in lines_by_pos.items()
        if (text := " ".join(re.findall(r"[^\W_]+", line.lower())))
    }

    def is_near_duplicate(a, b):
        max_length = max(len(normalized[a]), len(normalized[b]))
        return (
            10 * edit_distance(normalized[a], normalized[b], max_length // 10)
            <= max_length
        )

    components = find_connected_components(
        normalized,
        [pair for pair in combinations(normalized, 2) if is_near_duplicate(*pair)],
    )
    assert (
        sum(
            normalized[pos] != normalized[first_pos]
            for pos, first_pos in components.items()
        )
        > 100
    )
    actual = collect_by_doc_id(
        remove_repeated_lines(documents(slicing_spark, enumerate(texts)))
    )
    for doc_id, doc_lines in enumerate(lines_by_doc):
        retained = [
            line
            for line_no, line in enumerate(doc_lines)
            if components.get((doc_id, line_no), (doc_id, line_no)) == (doc_id, line_no)
        ]
        expected = (
            "\n".join(retained) if doc_lines else None,
            len(doc_lines),
            len(doc_lines) - len(retained),
        )
        assert (
            actual[doc_id].text,
            actual[doc_id].n_lines,
            actual[doc_id].n_removed,
        ) == expected


def test_scattered_edits_are_deduplicated_only_within_threshold(spark):
    # The lines and their edits are synthetic.
    rows, expected = [], {}
    for length in 10, 19, 20, 35, 60, 100, 350, 2000:
        for case_no, (replacement, extra_edits) in enumerate(
            [("x", 0), ("", 0), ("x", 1), ("", 1)]
        ):
            line = generate_text(f"{length} {case_no}", length).replace(" ", "")[
                :length
            ]
            positions = {*range(5, length // 10 * 10, 10), *range(extra_edits)}
            variant = "".join(
                replacement if pos in positions else char
                for pos, char in enumerate(line)
            )
            expected |= {len(rows): line, len(rows) + 1: variant if extra_edits else ""}
            rows += [(len(rows), line), (len(rows) + 1, variant)]
    assert {
        doc_id: row.text
        for doc_id, row in collect_by_doc_id(
            remove_repeated_lines(documents(spark, rows))
        ).items()
    } == expected


def generate_near_duplicates(similarity):
    """Return synthetic lines with typos and their connected components, computed by brute force."""
    lines = [
        generate_text(seed % 12, 3 + seed % 12, "abé😀"[: 1 + seed % 4])
        for seed in range(200)
    ]
    lines = sorted(
        {add_typos(line, seed, seed % 7) for seed, line in enumerate(lines)}
        | {"a", "ab", "b"}
    )
    pairs = [
        pair
        for pair in combinations(lines, 2)
        if edit_distance(*pair) <= (1 - similarity) * max(map(len, pair))
    ]
    return lines, find_connected_components(lines, pairs)


def test_partitioned_join_preserves_connected_components(spark):
    lines, expected = generate_near_duplicates(Fraction(9, 10))
    df = spark.createDataFrame(
        [(line.encode(), line, len(line)) for line in lines], ["node", "text", "length"]
    )
    edges = edit_join.find_similarity_edges(
        df, Fraction(9, 10), lane_characters=250
    ).collect()
    assert (
        find_connected_components(lines, [(a.decode(), b.decode()) for a, b in edges])
        == expected
    )


def test_partitioned_join_emits_equal_length_pairs_once(spark):
    # The lines and their edits are synthetic.
    prefixes = [generate_text(seed, 60)[:99] for seed in range(150)]
    rows = [
        ((prefix + suffix).encode(), prefix + suffix, 100)
        for prefix in prefixes
        for suffix in "xé"
    ]
    df = spark.createDataFrame(rows, ["node", "text", "length"])
    edges = edit_join.find_similarity_edges(
        df, Fraction(9, 10), lane_characters=5000
    ).collect()
    assert sorted(sorted((a.decode(), b.decode())) for a, b in edges) == sorted(
        [p + "x", p + "é"] for p in prefixes
    )


@pytest.mark.parametrize("crowded", [0, 10**9])
@pytest.mark.parametrize(
    "similarity", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_segment_index_preserves_connected_components(monkeypatch, similarity, crowded):
    monkeypatch.setattr(edit_join, "_CROWDED", crowded)
    (lines, expected), edges = generate_near_duplicates(similarity), []
    for length_bucket in {len(line) // 8 for line in lines}:
        indexed_lines = [line for line in lines if len(line) // 8 == length_bucket]
        positions = np.array(
            [
                indexed_lines.index(line) if line in indexed_lines else -1
                for line in lines
            ]
        )
        index = edit_join._SegmentIndex(pa.array(indexed_lines), similarity)
        edges += [
            (lines[row], indexed_lines[match_pos])
            for row, match_pos in index.links(pa.array(lines), positions)
        ]
    assert find_connected_components(lines, edges) == expected


def test_handles_long_lines_many_lines_and_duplicate_rows(spark):
    long_line = generate_text(1, 60_000)
    halves = (generate_text(2, 200), generate_text(3, 200))
    rows = [
        (1, long_line),
        (2, add_typos(long_line, 0, 40)),
        (3, "again\n" * 50_000),
        (4, "twice"),
        (4, "twice"),
    ]
    # Swapping the halves preserves the fingerprint, but not the edit similarity.
    rows += [
        (5, " ".join(halves)),
        (6, " ".join(reversed(halves))),
        (None, "No id"),
        (7, "no id\nown"),
    ]
    result = remove_repeated_lines(documents(spark, rows))
    assert result.count() == len(rows)
    assert {
        doc_id: row.text for doc_id, row in collect_by_doc_id(result).items()
    } == dict(rows) | {2: "", 3: "again\n", 7: "own"}


@pytest.mark.parametrize("group_size", [8192, 0.01])
def test_fingerprints_within_hamming_threshold_share_a_bucket(
    slicing_spark, group_size
):
    rng = random.Random(3)
    centres = [rng.getrandbits(63) for _ in range(60)] + [12345] * 40
    simhashes = {
        centre ^ sum(1 << bit for bit in rng.sample(range(63), n))
        for centre in centres
        for n in (0, 2, 3, 4)
    }
    df = slicing_spark.createDataFrame(
        [(simhash,) for simhash in simhashes], "simhash long"
    )
    buckets = {simhash: set() for simhash in simhashes}
    for bucket, simhash in bucket_fingerprints(df, 3, group_size).collect():
        buckets[simhash].add(bucket)
    near_pairs = [
        (a, b) for a, b in combinations(simhashes, 2) if (a ^ b).bit_count() <= 3
    ]
    assert all(buckets[a] & buckets[b] for a, b in near_pairs)
    assert {simhash for simhash in simhashes if buckets[simhash]} == {
        simhash for pair in near_pairs for simhash in pair
    }


def test_simhash_distance_is_small_for_typos_and_large_for_unrelated_text():
    lines = [generate_text(seed, 60) for seed in range(100)]
    original_hashes = fingerprints(lines)
    typo_hashes = fingerprints([add_typos(line, 0, 1) for line in lines])
    assert (
        np.mean(
            [(a ^ b).bit_count() <= 5 for a, b in zip(original_hashes, typo_hashes)]
        )
        > 0.8
    )
    assert min((a ^ b).bit_count() for a, b in combinations(original_hashes, 2)) > 10


@settings(max_examples=300, deadline=None, database=None)
@given(*(st.text("abé", max_size=size) for size in (40, 8, 8, 40)))
def test_edit_distance_matches_reference_levenshtein(prefix, infix_a, infix_b, suffix):
    for left, right in (
        (prefix, suffix),
        (prefix + infix_a + suffix, prefix + infix_b + suffix),
        (infix_a + prefix, prefix + infix_b),
    ):
        distance = levenshtein(left, right)
        assert edit_distance(left, right) == distance
        assert are_similar(left, right, Fraction(4, 5)) == (
            5 * distance <= max(len(left), len(right))
        )


@pytest.mark.parametrize("seed", range(6))
def test_banded_edit_distance_is_exact_within_limit(seed):
    left = generate_text(seed, 150)
    right = add_typos(left[20 * seed :], seed, 30) + generate_text(-1.5, 4 * (seed % 3))
    distance = levenshtein(left, right)
    for pair in (left, right), (right, left):
        assert (
            edit_distance(*pair, distance)
            == distance
            <= edit_distance(*pair, distance - 1)
        )


@pytest.mark.parametrize(
    "letters", ["a", "ab", "abé😀", "".join(map(chr, range(0x4E00, 0x5000)))], ids=len
)
@pytest.mark.parametrize(
    "similarity", [Fraction(1, 10), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_vectorized_similarity_matches_scalar_edit_distance(similarity, letters):
    # The lines and their edits are synthetic.
    lines = [generate_text(seed, 1 + seed % 60, letters) for seed in range(400)]
    variants = [
        add_typos(line, seed, len(line) * (seed % 7) // 25)[seed % 3 :]
        for seed, line in enumerate(lines)
    ]
    lefts = [*lines, *variants, *lines, ""]
    rights = [*variants, *lines, *reversed(lines), ""]
    expected = [
        edit_distance(*pair) <= (1 - similarity) * max(map(len, pair))
        for pair in zip(lefts, rights)
    ]
    assert which_are_similar(lefts, rights, similarity).tolist() == expected


def test_candidate_verification_is_vectorized(monkeypatch):
    # The lines and their edits are synthetic.
    lines = [generate_text(seed, 150)[:400] for seed in range(600)]
    scalar_calls = []
    variants = [
        add_typos(line, seed, 20 + seed % 20)[:400] for seed, line in enumerate(lines)
    ]
    expected = [
        (row, row)
        for row, pair in enumerate(zip(lines, variants))
        if edit_distance(*pair) <= 40
    ]

    def spy_edit_distance(*pair):
        scalar_calls.append(pair)
        return edit_distance(*pair)

    monkeypatch.setattr("fraudmart.llm.edit_distance.edit_distance", spy_edit_distance)
    index = edit_join._SegmentIndex(pa.array(lines), Fraction(9, 10))
    assert (
        sorted(index.links(pa.array(variants), np.full(len(variants), -1))) == expected
    )
    assert 100 < len(expected) < 500 and not scalar_calls


def find_similar_pairs(lines, similarity=Fraction(9, 10)):
    index = edit_join._SegmentIndex(pa.array(lines), similarity)
    return list(index.links(pa.array(lines), np.arange(len(lines))))


def test_large_near_duplicate_cluster_avoids_scalar_comparisons(monkeypatch):
    # The line and its edits are synthetic.
    lines = sorted(
        {add_typos(generate_text(0, 150)[:400], seed, 8) for seed in range(800)}
    )
    scalar_calls = []
    monkeypatch.setattr(
        "fraudmart.llm.edit_distance._differences",
        lambda *pair: scalar_calls.append(pair) or [pair],
    )
    assert set(
        find_connected_components(range(len(lines)), find_similar_pairs(lines)).values()
    ) == {0}
    assert not scalar_calls


def test_equal_length_indexed_lines_are_compared_once(monkeypatch):
    # The lines are synthetic, with each pair just below the similarity threshold.
    prefixes = [generate_text(seed, 150)[:359] for seed in range(50)]
    compared = []

    def spy_which_are_similar(lefts, rights, similarity):
        compared.extend(
            left[:359]
            for left, right in zip(lefts, rights)
            if left[:359] == right[:359]
        )
        return which_are_similar(lefts, rights, similarity)

    monkeypatch.setattr(edit_join, "which_are_similar", spy_which_are_similar)
    assert not find_similar_pairs(
        [prefix + 41 * char for prefix in prefixes for char in "01"]
    )
    assert sorted(compared) == sorted(prefixes)


@pytest.mark.parametrize("length", [10, 39, 80, 170, 403, 1500])
def test_segment_index_finds_matches_at_maximum_segment_shift(length):
    # The line and its edits are synthetic.
    rng = random.Random(length)
    n_edits = length // 10
    variants = []
    line = "".join(rng.choices("abcdefghijklmnopqrstuvwé", k=length))
    for spacing, n_insertions in (1, 0), (1, n_edits // 2), (8, 0), (8, n_edits // 2):
        for start in range(length - spacing * (n_edits - 1)):
            for positions in (
                ascending := range(start, start + spacing * n_edits, spacing)
            ), ascending[::-1]:
                chars = list(line)
                for edit_no, pos in enumerate(positions):
                    chars[pos] = "x" + line[pos] if edit_no < n_insertions else ""
                variants.append("".join(chars))
    index = edit_join._SegmentIndex(pa.array([line]), Fraction(9, 10))
    assert sorted(index.links(pa.array(variants), np.full(len(variants), -1))) == [
        (row, 0) for row in range(len(variants))
    ]


def test_case_folding_handles_utf8_byte_length_changes(spark):
    # The malformed UTF-8 is intentional test data.
    texts = [
        "Ⱥ İx — É\nother".encode(),
        "ⱥ ix é\nown".encode(),
        b"cut\xe2\x80off\xc3",
        b"\xa9Cut off\nlast",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text binary")
    actual = sorted(
        remove_repeated_lines(
            docs.selectExpr("doc_id", "string(text) AS text")
        ).collect()
    )
    assert [row.n_removed for row in actual] == [0, 1, 0, 1]
    assert (actual[1].text, actual[3].text) == ("own", "last")


def test_sorting_index_for_large_buckets_preserves_later_matches(monkeypatch):
    # The lines and their edits are synthetic.
    lines = pa.array(["abcdefghij", "vwxyzfghi1", "abcdefghi1"])
    index = edit_join._SegmentIndex(lines, Fraction(9, 10))
    assert list(index.links(lines, np.arange(3))) == [(0, 2)]
    for size_threshold in 0, 10**9:
        monkeypatch.setattr(edit_join, "_CROWDED", size_threshold)
        assert list(index.links(pa.array(["2bcdefghi1"]), np.array([-1]))) == [(0, 2)]
