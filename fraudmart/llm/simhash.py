"""64-bit SimHash fingerprints and near-duplicate search by Hamming distance.

If the bits are split into ``distance + k`` blocks, two fingerprints within ``distance`` match exactly on at
least ``k`` blocks (Manku, Jain and Das Sarma, WWW 2007). Spark groups the fingerprints by each
combination of ``k`` blocks, and each task applies the same blocking scheme to the remaining bits.
"""

from __future__ import annotations

import math
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from fraudmart.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    owners,
    concat_ranges,
    row_sums,
    find_run_offsets,
    mix64,
    rebatch_by_group,
)
from fraudmart.llm.text import hash_ngrams, ngram_start_mask
from fraudmart.operators.skew import HotKeys
from fraudmart.session import get_shuffle_partitions

NGRAM_SIZE = 4
# Approximate maximum number of fingerprints per blocking key. Keys get wider as the input grows.
GROUP_SIZE = 8192

_ALL_BITS = 2**64 - 1
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_NGRAM_BITS = 40


def compute_simhashes(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each row's SimHash: the bitwise majority of the hashes of its distinct character 4-grams."""
    ngram_keys = (
        hash_ngrams(code_points, NGRAM_SIZE) * GOLDEN >> (64 - _NGRAM_BITS)
        | owners(offsets, np.uint64) << _NGRAM_BITS
    )
    ngram_keys = ngram_keys[ngram_start_mask(offsets, NGRAM_SIZE)]
    ngram_keys.sort()
    ngram_keys = ngram_keys[find_run_offsets(ngram_keys)[:-1]]
    offsets = np.searchsorted(
        ngram_keys, np.arange(len(offsets), dtype=np.uint64) << _NGRAM_BITS
    )
    hashes = mix64(ngram_keys & np.uint64(2**_NGRAM_BITS - 1))

    # Count eight bit positions at once, one per byte of a uint64. Runs are capped at 255 to avoid byte overflow.
    sizes = np.diff(offsets)
    n_runs = -(-sizes // 255)
    run_starts = np.repeat(offsets[:-1], n_runs) + 255 * concat_ranges(0, n_runs)
    packed_counts = np.stack(
        [
            np.add.reduceat(hashes >> bit & _LOW_BIT_OF_EACH_BYTE, run_starts)
            for bit in range(8)
        ],
        axis=1,
    )
    bit_counts = row_sums(
        packed_counts.view(np.uint8), lengths_to_offsets(n_runs), np.int32
    )
    return np.packbits(2 * bit_counts > sizes[:, None], axis=1).view(np.int64).ravel()


def bucket_fingerprints(
    fingerprints: DataFrame, distance: int, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Return (``bucket``, ``simhash``) rows such that any two distinct fingerprints within ``distance`` share a bucket.

    Fingerprints with no near neighbour are omitted. ``fingerprints`` is scanned more than once.
    """
    masks = _build_key_masks(fingerprints.count(), distance, group_size)
    keys = array(
        *(
            col("simhash").bitwiseAND(lit(int(np.uint64(mask).view(np.int64))))
            for mask in masks
        )
    )
    keyed = fingerprints.select("simhash", posexplode(keys).alias("table", "key"))
    tile_cols = [col("table"), col("key")]
    if hot_keys := HotKeys.find(keyed, ["table", "key"]):
        salt = hot_keys.lane(["table", "key"], xxhash64("simhash"))
        keyed = keyed.withColumn("facing", hot_keys.every_lane(["table", "key"]))
        tile_cols += [least(salt, "facing"), greatest(salt, "facing")]
    # Pack the key into one long, with the table index in the upper 32 bits, so Spark can use radix sort.
    keyed = keyed.select(
        "simhash",
        (col("table") * 2**32 + pmod(xxhash64(*tile_cols), lit(2**32))).alias("tile"),
    )
    keyed = keyed.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "tile"
    ).sortWithinPartitions("tile")

    def cluster_partition(batches):
        for batch, offsets in rebatch_by_group(batches, "tile"):
            simhashes = batch["simhash"].to_numpy()
            tiles = batch["tile"].to_numpy()
            for table in np.unique(tiles[offsets[:-1]] >> 32):
                indices = np.flatnonzero(tiles >> 32 == table)
                indices = indices[np.argsort(simhashes[indices])]
                block_masks = _split_mask(_ALL_BITS ^ masks[table], distance + 1)
                roots = _cluster_by_hamming_distance(
                    simhashes[indices].view(np.uint64),
                    tiles[indices],
                    block_masks,
                    distance,
                )
                has_match = np.bincount(roots)[roots] > 1
                yield pa.record_batch(
                    {
                        "bucket": simhashes[indices[roots[has_match]]],
                        "simhash": simhashes[indices[has_match]],
                    }
                )

    return keyed.mapInArrow(cluster_partition, "bucket long, simhash long")


def _build_key_masks(n_fingerprints: int, distance: int, group_size: int) -> list[int]:
    min_key_bits = math.log2(max(n_fingerprints / group_size, 1))
    n_key_blocks = next(k for k in count(1) if 64 * k / (distance + k) >= min_key_bits)
    return [
        sum(key_blocks)
        for key_blocks in combinations(
            _split_mask(_ALL_BITS, distance + n_key_blocks), n_key_blocks
        )
    ]


def _split_mask(mask: int, number: int) -> list[int]:
    bits = [1 << position for position in range(64) if mask >> position & 1]
    return [sum(bits[block::number]) for block in range(number)]


def _cluster_by_hamming_distance(
    simhashes: np.ndarray, tiles: np.ndarray, block_masks: list[int], distance: int
) -> np.ndarray:
    """Link same-tile fingerprints within ``distance`` and label each with the lowest index in its connected component."""
    roots = np.arange(len(simhashes))
    salts = mix64(tiles.astype(np.uint64))
    for block_mask in block_masks:
        keys = (simhashes & np.uint64(block_mask)) ^ salts
        order = np.argsort(keys)
        offsets = find_run_offsets(keys[order])
        sorted_hashes = simhashes[order]
        n_following = (
            np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(order)) - 1
        )
        indices, lag = np.flatnonzero(n_following), 1
        while len(indices):
            matches = indices[
                np.bitwise_count(sorted_hashes[indices] ^ sorted_hashes[indices + lag])
                <= distance
            ]
            if len(matches):
                roots = _union_groups(roots, order[matches], order[matches + lag])
            indices = indices[n_following[indices] > lag]
            lag = lag + 1
    return roots


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of ``left`` and ``right`` pairwise and return each element's root (lowest index)."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots
