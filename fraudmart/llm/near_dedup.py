"""Near-duplicate document detection using fast similarity sketching, verified against full shingle sets.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017). Two
sketches match at a coordinate with probability equal to the sets' Jaccard similarity, every
coordinate is filled even for small sets, and the number of matches satisfies Chernoff bounds.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, first, struct

from fraudmart.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    owners,
    pack,
    pack_lists,
    row_sums,
    mix64,
)
from fraudmart.llm.frames import (
    KEY_COLUMNS,
    select_keyed_text,
    materialise,
    make_text_udf,
    with_results,
)
from fraudmart.llm.linking import find_verified_edges, find_component_leaders
from fraudmart.llm.text import hash_ngrams, ngram_start_mask, words_of
from fraudmart.operators.joins import lookup_join, salted_lookup_join

_CHUNK_BYTES = 1 << 20
_EMPTY_BIN = np.uint64(2**64 - 1)
# Each coordinate stores a hash in this many low bits, and the round that filled it in the high bits.
_VALUE_BITS = 48
_PLACEMENTS_PER_STEP = 1 << 14


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    band_rows: int = 6,
    miss_rate: float = 1e-6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    Each document is represented by its distinct shingles of ``shingle_words`` words, with ASCII letters
    lowercased; a shorter text is a single shingle. Two documents share an edge if their Jaccard similarity
    is at least ``threshold``. ``component_id`` is the smallest id in the connected component, and that
    document is marked ``kept``. The number of LSH bands keeps the false negative rate for a pair exactly
    at the threshold below ``miss_rate``. Shingles are compared by 64-bit hashes.

    A text that is null or has no words matches nothing and is kept. Null ids sort first. Rows with the
    same id and text are treated as one document and get the same result; other columns pass through.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    n_bands = compute_required_bands(threshold, band_rows, miss_rate)
    texts = select_keyed_text(docs, id_col, text_col)
    signature_fn = partial(
        _compute_signatures,
        shingle_words=shingle_words,
        n_bands=n_bands,
        band_rows=band_rows,
    )
    sketch_udf = make_text_udf(
        lambda: signature_fn,
        "n_shingles long, node binary, bands array<long>",
        _CHUNK_BYTES,
    )
    sketches = materialise(
        texts.select(*KEY_COLUMNS, sketch_udf(texts["text"]).alias("sketch")).select(
            *KEY_COLUMNS, "sketch.*"
        ),
        "sketches",
    )

    # Collapse identical shingle sets into one node, so exact duplicates add no work downstream.
    by_node = sketches.where("n_shingles > 0").groupBy("node")
    nodes = materialise(
        by_node.agg(
            F.min(struct(*KEY_COLUMNS)).alias("first"), first("bands").alias("bands")
        ),
        "sets",
    )

    def load_shingle_sets(candidate_nodes: DataFrame) -> DataFrame:
        representative_keys = lookup_join(
            nodes, candidate_nodes, "node", "left_semi"
        ).select("node", "first.*")
        representatives = lookup_join(
            texts, representative_keys, KEY_COLUMNS, "inner", nulls_match=True
        )
        shingle_udf = make_text_udf(
            lambda: lambda chunk: pack(*build_shingle_sets(chunk, shingle_words)),
            "binary",
            _CHUNK_BYTES,
        )
        return representatives.select(
            "node", shingle_udf(representatives["text"]).alias("payload")
        ).dropDuplicates(["node"])

    members = nodes.select("node", explode("bands").alias("bucket"))
    matcher = partial(
        _make_jaccard_matcher, threshold=Fraction(threshold).limit_denominator(10**6)
    )
    leaders = find_component_leaders(
        nodes, find_verified_edges(members, load_shingle_sets, matcher)
    )
    canonical_keys = lookup_join(nodes, leaders, "node").selectExpr(
        "node", "coalesce(leader, first) AS keeper"
    )

    doc_key = struct(*KEY_COLUMNS)
    canonical_key = coalesce("keeper", doc_key)
    joined = salted_lookup_join(
        sketches.drop("bands"), canonical_keys, "node", salt="id"
    )
    results = joined.select(
        *KEY_COLUMNS,
        "n_shingles",
        canonical_key["id"].alias("component_id"),
        (canonical_key == doc_key).alias("kept"),
    )
    return with_results(docs, results.distinct(), id_col, text_col)


def compute_required_bands(threshold: float, band_rows: int, miss_rate: float) -> int:
    """Return the minimum number of LSH bands for a false negative rate below ``miss_rate`` at ``threshold``."""
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_rows)))
        if threshold < 1
        else 1
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, with per-text offsets."""
    words = words_of(texts)
    vocab = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )[words.codes]
    hashes = hash_ngrams(word_hashes, shingle_words)
    start_mask = ngram_start_mask(words.offsets, shingle_words)
    lengths = np.diff(words.offsets)
    for start, length in zip(
        words.offsets[:-1][lengths < shingle_words], lengths[lengths < shingle_words]
    ):
        if length:
            hashes[start], start_mask[start] = (
                hash_ngrams(word_hashes[start : start + length], shingle_words)[0],
                True,
            )

    hashes = hashes[start_mask]
    offsets = lengths_to_offsets(row_sums(start_mask, words.offsets, np.int64))
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    distinct_mask = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
    distinct_mask[offsets] = True
    distinct_mask = distinct_mask[: len(hashes)]
    return hashes[distinct_mask], lengths_to_offsets(
        row_sums(distinct_mask, offsets, np.int64)
    )


def compute_similarity_sketches(
    hashes: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return one sketch of ``n_bins`` coordinates per set.

    Each of the first ``n_bins`` rounds hashes every element to a random bin. The next ``n_bins`` rounds
    assign all elements to each bin in turn, so no bin stays empty. A bin keeps the minimum value from
    the earliest round that fills it, and a set is skipped once all its bins are filled.
    """
    sketches = np.full((len(offsets) - 1, n_bins), _EMPTY_BIN)
    set_indices, next_round = owners(offsets), 0
    while len(hashes):
        rounds = np.arange(
            next_round,
            min(next_round + 1 + _PLACEMENTS_PER_STEP // len(hashes), 2 * n_bins),
            dtype=np.uint64,
        )
        round_hashes = mix64(hashes + (rounds[:, None] + 1) * GOLDEN)
        bins = (round_hashes >> _VALUE_BITS) * np.uint64(n_bins) >> (64 - _VALUE_BITS)
        bins[rounds >= n_bins] = rounds[rounds >= n_bins, None] - np.uint64(n_bins)
        values = (
            round_hashes & np.uint64(2**_VALUE_BITS - 1)
            | rounds[:, None] << _VALUE_BITS
        )
        np.minimum.at(
            sketches.reshape(-1),
            (set_indices * n_bins + bins.view(np.int64)).ravel(),
            values.ravel(),
        )
        has_empty_bins = (sketches.max(axis=1) == _EMPTY_BIN)[set_indices]
        hashes = hashes[has_empty_bins]
        set_indices = set_indices[has_empty_bins]
        next_round = next_round + len(rounds)
    return sketches


def _compute_signatures(
    texts: pa.Array, shingle_words: int, n_bands: int, band_rows: int
) -> pa.Array:
    hashes, offsets = build_shingle_sets(texts, shingle_words)
    sketches = compute_similarity_sketches(
        hashes, offsets, n_bands * band_rows
    ).reshape(-1, band_rows, n_bands)
    band_hashes = np.arange(n_bands, dtype=np.uint64)
    for row in range(band_rows):
        band_hashes = band_hashes * GOLDEN + sketches[:, row]
    fields = {
        "n_shingles": np.diff(offsets),
        "node": [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ],
        "bands": pack_lists(
            band_hashes.view(np.int64).ravel(), np.arange(len(offsets)) * n_bands
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _make_jaccard_matcher(payloads: list[bytes], threshold: Fraction):
    """Build a Jaccard matcher backed by bitsets, with one bit per shingle that occurs in at least two sets."""
    set_sizes = np.array([len(payload) // 8 for payload in payloads])
    shingles = np.frombuffer(b"".join(payloads), np.uint64)
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    bit_indices = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    bitsets = np.zeros((len(payloads), bit_indices.max(initial=0) // 64 + 1), np.uint64)
    flat_indices = (
        owners(lengths_to_offsets(set_sizes))[is_shared] * bitsets.shape[1]
        + bit_indices // 64
    )
    np.add.at(
        bitsets.reshape(-1),
        flat_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )

    def match_candidates(index: int, candidates: np.ndarray) -> np.ndarray:
        intersection_sizes = np.bitwise_count(bitsets[candidates] & bitsets[index]).sum(
            axis=1, dtype=np.int64
        )
        return (
            intersection_sizes * threshold.denominator
            >= (set_sizes[candidates] + set_sizes[index] - intersection_sizes)
            * threshold.numerator
        )

    return match_candidates
