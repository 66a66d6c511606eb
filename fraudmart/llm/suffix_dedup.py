"""Exact substring deduplication using a depth-limited radix sort of the corpus's suffixes.

Suffixes are sorted on their first ``window`` bytes only, most significant digit first, and
singleton groups are dropped after each pass. The groups that remain at the end are exactly
the windows that occur more than once.

The first digit, which Spark uses as the partition key, is the window's anchor (its minimizer): the minimum
hash of its short substrings. Equal windows have equal anchors, and adjacent windows usually share
an anchor, so they are shuffled as one segment instead of one copy each. Hashes are only used for
partitioning; the later digits are the raw bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    inline,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from fraudmart.llm.arrays import (
    GOLDEN,
    split_batches,
    coalesce_batches,
    lengths_to_offsets,
    owners,
    pack,
    pack_lists,
    concat_ranges,
    row_sums,
    find_run_offsets,
    mix64,
    slice_by_size,
    slice_texts,
    unpack,
    unpack_lists,
    rebatch_by_group,
)
from fraudmart.llm.frames import (
    KEY_COLUMNS,
    join_results,
    quoted_col,
    select_keyed_text,
    materialise,
    with_fields,
)
from fraudmart.operators.joins import lookup_join, salted_lookup_join
from fraudmart.operators.skew import HotKeys
from fraudmart.session import get_shuffle_partitions

_DIGIT_BYTES = 8
_SUFFIXES_PER_SORT = 1 << 16
_HASH_CHUNK_BYTES = 1 << 16


def remove_repeated_substrings(
    docs: DataFrame, window: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries, but may overlap or occur in the
    same document. All occurrences are removed. Adds ``spans``, the maximal removed ranges as ``start`` and
    exclusive ``end``, and ``remainder``, the remaining bytes, which is binary because a removal may split a character.

    Null texts are treated as empty, and texts shorter than ``window`` are unchanged. Duplicate rows count as
    repeated occurrences. Ids may be null, and other columns pass through.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    segments = _find_candidate_segments(
        select_keyed_text(docs, id_col, text_col), window
    )
    if hot_keys := HotKeys.find(
        segments.select("anchor", "digest").distinct(), ["anchor"]
    ):
        segments = _split_skewed_segments(segments, hot_keys, window)

    # Deduplicate segments so each is sorted only once, keeping its occurrence count.
    distinct_segments = segments.groupBy("anchor", "digest", "bytes").agg(
        count("*").alias("copies")
    )
    partitioned = distinct_segments.repartition(
        get_shuffle_partitions(docs.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    repeated_ranges = partitioned.mapInArrow(
        partial(_find_repeated_ranges, window=window),
        "digest binary, first int, stop int",
    )
    matches = salted_lookup_join(
        segments.drop("bytes"), repeated_ranges, "digest", salt="start", how="inner"
    )
    bounds = flatten(collect_list(expr("array(start + first, start + stop)")))
    ranges_by_doc = materialise(
        matches.groupBy(*KEY_COLUMNS).agg(bounds.alias("bounds")), "covered"
    )

    @arrow_udf("spans array<struct<start: long, end: long>>, remainder binary")
    def remove_ranges_udf(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_ranges(texts[rows], bounds[rows])
                for rows in slice_texts(texts, 1 << 20)
            ]
        )

    joined, result_col = join_results(docs, ranges_by_doc, id_col, text_col)
    return with_fields(
        joined,
        remove_ranges_udf(
            quoted_col(text_col).cast("string"), col(result_col)["bounds"]
        ),
    ).drop(result_col)


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``bytes`` and document offset (``start``) of each run of windows whose ``anchor`` occurs more than once."""
    schema = (
        "id long, version long, anchor long, start int, length int, occurrences int"
    )
    anchor_runs = materialise(
        texts.mapInArrow(
            lambda batches: coalesce_batches(_emit_anchor_runs(batches, window)), schema
        ),
        "anchors",
    )
    repeated_anchors = (
        anchor_runs.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"))
        .where("total > 1")
        .select("anchor")
    )
    candidates = salted_lookup_join(
        anchor_runs, repeated_anchors, "anchor", salt="id", how="left_semi"
    )
    candidates_by_doc = candidates.groupBy(*KEY_COLUMNS).agg(
        collect_set(struct("anchor", "start", "length")).alias("marks")
    )
    joined = lookup_join(
        texts,
        materialise(candidates_by_doc, "suspects"),
        KEY_COLUMNS,
        "inner",
        nulls_match=True,
    )
    exploded = joined.select(
        *KEY_COLUMNS, col("text").cast("binary").alias("whole"), "marks"
    ).select("*", inline("marks"))
    return _materialise_segments(
        exploded.selectExpr(
            *KEY_COLUMNS,
            "anchor",
            "start",
            "substring(whole, start + 1, length) AS bytes",
        )
    )


def _split_skewed_segments(
    segments: DataFrame, hot_keys: HotKeys, window: int
) -> DataFrame:
    """Split the segments of skewed anchors into single windows, each with its own hash as the partition key."""
    is_hot = hot_keys.is_hot(["anchor"])
    exploded = segments.where(is_hot).selectExpr(
        "*", f"explode(sequence(0, length(bytes) - {window})) AS shift"
    )
    single_windows = exploded.selectExpr(
        *KEY_COLUMNS,
        "start + shift AS start",
        f"substring(bytes, shift + 1, {window}) AS bytes",
    )
    non_skewed = segments.where(~is_hot).drop("digest")
    return _materialise_segments(
        non_skewed.unionByName(single_windows.withColumn("anchor", xxhash64("bytes")))
    )


def _materialise_segments(segments: DataFrame) -> DataFrame:
    return materialise(
        segments.withColumn("digest", unhex(substring(sha2("bytes", 256), 1, 32))),
        "segments",
    )


def _read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(
        len(data),
        "<u8",
        np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)]),
        strides=(1,),
    )


def _compute_anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of the window at each position, and whether the window starts with that anchor."""
    ngram_size = min(_DIGIT_BYTES, window)
    hashes = mix64(_read_uint64_windows(data) << 8 * (_DIGIT_BYTES - ngram_size))
    while 4 * ngram_size <= window:
        hashes = (
            hashes[:-ngram_size] * (GOLDEN + np.uint64(2 * ngram_size))
            + hashes[ngram_size:]
        )
        ngram_size *= 2
    min_hashes, width = hashes, 1
    while width < window - ngram_size + 1:
        step = min(width, window - ngram_size + 1 - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes, hashes[: len(min_hashes)] == min_hashes


def _emit_anchor_runs(batches, window: int):
    """Emit one row per run of at most ``window`` windows sharing an anchor, with the anchor's occurrence count in the run."""
    for chunk in split_batches(batches, _HASH_CHUNK_BYTES):
        data, offsets = unpack(chunk["text"])
        if len(data) < window:
            continue
        anchors, starts_with_anchor = _compute_anchors(data, window)
        stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        boundaries = np.union1d(
            find_run_offsets(anchors), np.concatenate([offsets, stops])
        )
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        n_parts = np.where(
            boundaries[:-1] < stops[rows], -(-np.diff(boundaries) // window), 0
        )
        rows, starts = np.repeat(rows, n_parts), np.repeat(
            boundaries[:-1], n_parts
        ) + window * concat_ranges(0, n_parts)
        last_starts = (
            np.minimum(starts + window, np.repeat(boundaries[1:], n_parts)) - 1
        )
        anchor_positions = np.flatnonzero(starts_with_anchor)
        run_fields = {
            "start": starts - offsets[rows],
            "length": last_starts - starts + window,
            "occurrences": 1
            + np.searchsorted(anchor_positions, last_starts)
            - np.searchsorted(anchor_positions, starts),
        }
        key_fields = {name: chunk[name].take(rows) for name in KEY_COLUMNS} | {
            "anchor": anchors[starts].view(np.int64)
        }
        yield pa.record_batch(
            key_fields
            | {name: values.astype(np.int32) for name, values in run_fields.items()}
        )


def find_repeated_suffixes(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the ``suffixes`` of ``data`` whose first ``depth`` bytes match another suffix in the same group.

    ``groups`` must be sorted. Each pass sorts the groups that differ on the current digit and drops singletons.
    """
    digits = _read_uint64_windows(data)
    matches_next = np.append(groups[1:] == groups[:-1], False)[: len(groups)]
    for byte_offset in range(0, depth, _DIGIT_BYTES):
        digit = digits[byte_offset:][suffixes] << 8 * max(
            byte_offset + _DIGIT_BYTES - depth, 0
        )
        splits = matches_next[:-1] & (digit[1:] != digit[:-1])
        if splits.any() or not byte_offset:
            group_ids = np.cumsum(~matches_next) - ~matches_next
            unsorted = np.flatnonzero(
                np.bincount(group_ids[1:][splits], minlength=len(group_ids))[group_ids]
            )
            order = unsorted[
                np.lexsort((digit[unsorted].byteswap(), group_ids[unsorted]))
            ]
            suffixes[unsorted], digit[unsorted] = suffixes[order], digit[order]
            matches_next[:-1] &= digit[1:] == digit[:-1]
            has_match = matches_next | np.roll(matches_next, 1)
            suffixes = suffixes[has_match]
            matches_next = matches_next[has_match]
    return suffixes


def _find_repeated_ranges(batches, window: int):
    """Yield the byte ranges [``first``, ``stop``) covered by repeated windows in each distinct segment."""
    for batch, group_offsets in rebatch_by_group(batches, "anchor"):
        data, offsets = unpack(batch["bytes"])
        n_windows = np.diff(offsets) - window + 1
        group_ids = owners(group_offsets)
        is_repeated = np.zeros(len(data) + 1, bool)
        is_duplicate = batch["copies"].to_numpy() > 1
        is_repeated[
            concat_ranges(offsets[:-1][is_duplicate], n_windows[is_duplicate])
        ] = True
        for group_slice in slice_by_size(
            row_sums(n_windows, group_offsets), _SUFFIXES_PER_SORT
        ):
            start = group_offsets[group_slice.start]
            stop = group_offsets[group_slice.stop]
            suffixes = concat_ranges(
                offsets[start:stop] - offsets[start], n_windows[start:stop]
            )
            suffix_groups = np.repeat(group_ids[start:stop], n_windows[start:stop])
            byte_slice = slice(offsets[start], offsets[stop])
            is_repeated[byte_slice][
                find_repeated_suffixes(
                    data[byte_slice], suffixes, suffix_groups, window
                )
            ] = True
        starts, stops = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        bounds = {
            "first": starts - offsets[rows],
            "stop": stops + window - 1 - offsets[rows],
        }
        bounds = {name: values.astype(np.int32) for name, values in bounds.items()}
        yield pa.record_batch({"digest": batch["digest"].take(rows)} | bounds)


def _remove_ranges(texts: pa.Array, bounds: pa.Array) -> pa.Array:
    """Merge each text's byte ranges, given as alternating start and end offsets, and remove them."""
    data, offsets = unpack(texts)
    flat_bounds, list_offsets = unpack_lists(bounds)
    # Pad each text by one position so ranges from adjacent texts are never merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = np.sort(
        (flat_bounds + padded_offsets[owners(list_offsets)]).reshape(-1, 2), axis=0
    ).T
    gaps = np.concatenate([[True], starts[1:] > ends[:-1], [True]])[: len(starts) + 1]
    starts, ends = starts[gaps[:-1]], ends[gaps[1:]]
    list_offsets = np.searchsorted(starts, padded_offsets)
    rows = owners(list_offsets)

    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts - rows, ends - starts)] = False
    spans = pa.record_batch(
        {"start": starts - padded_offsets[rows], "end": ends - padded_offsets[rows]}
    ).to_struct_array()
    remainder = pack(
        data[keep_mask],
        offsets - lengths_to_offsets(row_sums(ends - starts, list_offsets)),
    )
    return pa.record_batch(
        {"spans": pack_lists(spans, list_offsets), "remainder": remainder}
    ).to_struct_array()
