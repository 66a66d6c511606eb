"""Edit similarity self-join over strings.

``k`` edits change at most ``k`` of a string's disjoint segments. Of any ``k + n`` segments, at least
``n`` therefore occur in a similar string, at nearly the same position (Qin et al., SIGMOD 2011). Each task
indexes the rarest segments of strings of similar length, and probes the index with every n-gram of the
strings that are equally long or slightly shorter. The filters produce no false negatives, and candidates
are verified by exact edit similarity.

``n`` of the unchanged segments have, on either side, no more edits than segments (Li et al., VLDB 2012).
A segment's position is therefore measured from the nearer end of its string, and the number of segments
on that side bounds the search window around it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, sequence

from fraudmart.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN,
    split_batches,
    kept,
    coalesce_batches,
    lengths_to_offsets,
    owners,
    pack,
    concat_ranges,
    row_sums,
    find_run_offsets,
    slice_by_size,
    slice_texts,
    unpack,
)
from fraudmart.llm.edit_distance import which_are_similar
from fraudmart.llm.frames import materialise

# Approximate maximum characters in a lane (the index partition of one task), counting _ROW_WEIGHT extra per string.
LANE_CHARACTERS = 1 << 24
_ROW_WEIGHT = 64
# A lane's probe strings are split across tasks, with one task per this many lanes' worth of data.
_LANES_PER_PART = 4
_MIN_LANES_PER_WAVE = 16
_COPIES_PER_WAVE = 2
_BAND_RATIO = 1.1
_MAX_SEGMENT = 8
# Positions are bucketed into cells. A cell's hashes have _SPARE_BITS more bits than its segment count requires.
_CELLS_PER_STRING = 16
_MIN_CELL_WIDTH = 6
_SPARE_BITS = 4
# A probe string is dense if it has more hits than this per _DENSE_LENGTH_THRESHOLD characters. It is likely
# one of many duplicates, so it skips the postings of the component it already belongs to.
_CROWDED = 1 << 13
_DENSE_LENGTH_THRESHOLD = 1 << 11
_FIRST_ENTRIES = 4
# Bytes of strings probed against one cell before moving to the next. Their candidates are verified together.
_PROBE_BATCH_SIZE = 1 << 22
_CHARS_PER_BATCH = 1 << 19
_NGRAMS_PER_BATCH = 1 << 16
_HITS_PER_BATCH = 1 << 19
_PAIRS_PER_BATCH = 1 << 13
_COMPARISON_BATCH_SIZE = 1 << 20
_BIGRAM_FACTOR = 157
# As signed integers, UTF-8 continuation bytes are smaller than all other bytes.
_MIN_UTF8_LEAD_BYTE = -64
_EDGE_SCHEMA = "a binary, b binary"


class _Tile(NamedTuple):
    """The work of one task: a ``lane`` to index, and one of the ``parts`` partitions of its probe strings."""

    weight: int
    lane: int
    part: int
    parts: int


def find_similarity_edges(
    strings_df: DataFrame,
    similarity: Fraction,
    lane_characters: int = LANE_CHARACTERS,
    lengths: DataFrame | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs of at least this edit ``similarity``.

    ``strings_df`` must have distinct rows of a binary ``node``, a non-empty ``text`` and its ``length``.
    It is scanned twice, or once if ``lengths`` provides the same ``length`` column more cheaply. Strings are
    range-partitioned by length into lanes. Each string probes its own lane and the later ones within its
    length bound, so the cost is quadratic in the number of lanes of similar length.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")

    spark = strings_df.sparkSession
    # Safe to collect: there are fewer than sqrt(2 * total characters) distinct lengths.
    counts = (
        (strings_df if lengths is None else lengths)
        .groupBy("length")
        .count()
        .toArrow()
        .sort_by("length")
    )
    if not len(counts):
        return spark.createDataFrame([], _EDGE_SCHEMA)
    layout, tiles = _plan_tiles(
        counts["length"].to_numpy(),
        counts["count"].to_numpy(),
        similarity,
        lane_characters,
    )
    assigned_df = strings_df.join(
        broadcast(spark.createDataFrame(layout)), "length"
    ).selectExpr(
        "base + (start + pmod(xxhash64(node), weight)) DIV width AS home",
        "farthest",
        "node",
        "text",
    )
    assigned_df = assigned_df.sortWithinPartitions(
        expr("shiftleft(home, 32) + farthest")
    )
    blocks_df = materialise(
        assigned_df.mapInArrow(
            _compress_blocks, "home long, farthest long, salt long, block binary"
        ),
        "spellings",
    )

    # Process tiles in waves to bound the number of block copies held in shuffle files.
    wave_size = max(
        _COPIES_PER_WAVE * pc.sum(layout["weight"]).as_py(),
        _MIN_LANES_PER_WAVE * lane_characters,
    )
    waves = slice_by_size(np.array([tile.weight for tile in tiles]), wave_size)
    return reduce(
        DataFrame.union,
        (_find_edges_in_tiles(tiles[wave], blocks_df, similarity) for wave in waves),
    )


def _plan_tiles(
    lengths: np.ndarray, counts: np.ndarray, similarity: Fraction, lane_characters: int
) -> tuple[pa.Table, list[_Tile]]:
    """Return the lane layout and ``farthest`` lane to probe for each of the sorted ``lengths``, and all tiles.

    Each band of lengths is split into lanes of equal ``width``, numbered from its ``base``. A length occupies
    ``weight`` units of its band from offset ``start``, so it may span many lanes.
    """
    weights = counts * (lengths + _ROW_WEIGHT)
    band_offsets = find_run_offsets(np.floor(np.log(lengths) / math.log(_BAND_RATIO)))
    offsets = lengths_to_offsets(weights)
    band_ids = owners(band_offsets)
    band_weights = np.diff(offsets[band_offsets])
    n_lanes = -(-band_weights // lane_characters)
    widths = -(-band_weights // n_lanes)
    base = lengths_to_offsets(n_lanes)[band_ids]
    start = offsets[:-1] - offsets[band_offsets][band_ids]
    width = widths[band_ids]
    first_lane = base + start // width
    last_lane = base + (start + weights - 1) // width
    farthest = last_lane[
        np.searchsorted(
            lengths, lengths * similarity.denominator // similarity.numerator, "right"
        )
        - 1
    ]

    tiles = []
    for lane in np.unique(
        concat_ranges(first_lane, last_lane - first_lane + 1)
    ).tolist():
        build_idx, probe_idx = np.searchsorted(last_lane, lane), np.searchsorted(
            farthest, lane
        )
        probe_weight = (
            offsets[build_idx]
            - start[build_idx]
            + (lane - base[build_idx]) * width[build_idx]
            - offsets[probe_idx]
        )
        n_parts = math.ceil(
            (probe_weight + width[build_idx]) / (_LANES_PER_PART * lane_characters)
        )
        tiles += [
            _Tile(int(width[build_idx] + probe_weight // n_parts), lane, part, n_parts)
            for part in range(n_parts)
        ]
    columns = dict(
        length=lengths,
        weight=weights,
        base=base,
        start=start,
        width=width,
        farthest=farthest,
    )
    return pa.table(columns), tiles


def _compress_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress strings that probe the same lanes into blocks, once, before they are replicated to their tiles."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in coalesce_batches(batches):
        home_lanes = batch["home"].to_numpy()
        farthest = batch["farthest"].to_numpy()
        blocks = []
        for start, stop in pairwise(
            find_run_offsets(home_lanes << 32 | farthest).tolist()
        ):
            group = batch[start:stop].select(["node", "text"])
            for rows in slice_texts(group["text"]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, group.schema, options=options) as writer:
                    writer.write_batch(group[rows])
                salt = zlib.crc32(group["node"][rows.start].as_py())
                block = sink.getvalue().to_pybytes()
                blocks.append(
                    {
                        "home": home_lanes[start],
                        "farthest": farthest[start],
                        "salt": salt,
                        "block": block,
                    }
                )
        if blocks:
            yield pa.RecordBatch.from_pylist(blocks)


def _find_edges_in_tiles(
    tiles: list[_Tile], blocks_df: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the edges found in ``tiles`` of consecutive lanes. Each tile runs as its own task, largest first."""
    tasks = [
        {"task": task_id, **tile._asdict()}
        for task_id, tile in enumerate(sorted(tiles, reverse=True))
    ]
    tasks = blocks_df.sparkSession.createDataFrame(pa.Table.from_pylist(tasks))
    in_range_df = blocks_df.where(
        f"home <= {tiles[-1].lane} AND farthest >= {tiles[0].lane}"
    )
    assigned_df = in_range_df.withColumn(
        "lane", explode(sequence("home", "farthest"))
    ).join(broadcast(tasks), "lane")
    assigned_df = assigned_df.where("home = lane OR salt % parts = part")
    assigned_df = assigned_df.selectExpr(
        "int(task) AS task", "part", "home != lane AS guest", "block"
    )
    assigned_df = assigned_df.repartitionById(len(tiles), "task").sortWithinPartitions(
        "task", "guest"
    )
    return materialise(
        assigned_df.mapInArrow(
            partial(_search_tiles, similarity=similarity), _EDGE_SCHEMA
        ),
        "links",
    )


def _search_tiles(
    batches: Iterable[pa.RecordBatch], similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    """Index each tile's lane, then probe it with its own strings and those from other lanes (``guest`` rows)."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    records = (record for batch in batches for record in batch.to_pylist())
    for (_, part), tile_records in groupby(records, itemgetter("task", "part")):
        index = build_side = None
        for is_probe_only, group in groupby(tile_records, itemgetter("guest")):
            blocks = (
                pa.ipc.open_stream(record["block"], options=options).read_next_batch()
                for record in group
            )
            if not is_probe_only:
                build_side = pa.concat_batches(list(blocks))
                pa.default_memory_pool().release_unused()
                index = _SegmentIndex(build_side["text"], similarity)
                # Block order differs between tiles, so only the first tile self-joins the lane.
                blocks = (
                    []
                    if part
                    else [
                        build_side.append_column(
                            "place", pa.array(np.arange(len(build_side)))
                        )
                    ]
                )
            elif index is None:
                break
            for chunk in split_batches(blocks, _PROBE_BATCH_SIZE):
                self_ids = (
                    np.full(len(chunk), -1)
                    if is_probe_only
                    else chunk["place"].to_numpy()
                )
                if edges := list(index.links(chunk["text"], self_ids)):
                    probe_rows, members = np.array(edges).T
                    yield pa.record_batch(
                        {
                            "a": chunk["node"].take(probe_rows),
                            "b": build_side["node"].take(members),
                        }
                    )


class _IndexCell(NamedTuple):
    """Index of the segments that may occur in one position range. A negative ``start`` counts from the string's end.

    Each segment hash sets one bit in the ``marks`` bitmap and has one posting list. ``ranks`` holds the ID of the
    last posting list before each 32-bit word, so a popcount locates any list.
    """

    start: int
    marks: np.ndarray
    ranks: np.ndarray

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and hash of each n-gram in the matrix whose hash matches an indexed segment."""
        hashes = _hash_ngrams(ngrams, len(self.marks).bit_length() + 2).ravel()
        bit_offsets = hashes.astype(np.uint8) & 7
        hashes_int32 = hashes.astype(np.int32)
        hashes >>= 3
        matched = np.flatnonzero(
            (self.marks.take(hashes, mode="wrap") >> bit_offsets & 1).view(bool)
        )
        return matched.astype(np.int32) // ngrams.shape[1], hashes_int32.take(
            matched, mode="wrap"
        )

    def runs(self, hashes: np.ndarray) -> np.ndarray:
        """Return the posting list ID for each of the ``hashes`` returned by :meth:`find`."""
        word_indices = (hashes >> 5).astype(np.intp)
        prefix_bits = self.marks.view("<u4").take(word_indices, mode="wrap") << (
            ~hashes & 31
        ).view(np.uint32)
        return self.ranks.take(word_indices, mode="wrap") + np.bitwise_count(
            prefix_bits
        )


class _EncodedStrings:
    """``texts`` encoded as one byte per character, with bigram counts computed lazily for candidates."""

    def __init__(self, texts: pa.Array, padding: int):
        self.texts = texts
        self.letters, self.offsets = _encode_chars(texts, padding)
        self.lengths = np.diff(self.offsets)
        self.bigrams = np.empty((len(texts), 256), np.uint8)
        self.present = np.empty((len(texts), 4), np.uint64)
        self._uncounted = np.ones(len(texts), bool)

    def grams(
        self, starts: np.ndarray, number: int, size: int, step: int = 1
    ) -> np.ndarray:
        """Return ``number`` n-grams from each of ``starts``, ``step`` apart, each ``size`` bytes packed as an integer."""
        span = (number - 1) * step + _MAX_SEGMENT
        windows = np.ndarray(
            len(self.letters) - span + 1, f"V{span}", self.letters, strides=(1,)
        )[starts]
        words = np.ndarray((len(starts), number), "<u8", windows, strides=(span, step))
        return words if size == _MAX_SEGMENT else words & np.uint64((1 << 8 * size) - 1)

    def count_bigrams(self, rows: np.ndarray) -> None:
        """Populate the ``bigrams`` counts and the ``present`` bitmap of non-zero counts for ``rows``."""
        rows = np.flatnonzero(np.bincount(rows[self._uncounted.take(rows)]))
        self._uncounted[rows], encoded_texts = False, pack(self.letters, self.offsets)
        for chunk in slice_by_size(self.lengths[rows] + 256, CHUNK_BYTES):
            chunk_rows = rows[chunk]
            self.bigrams[chunk_rows] = counts = _count_bigrams(
                *unpack(encoded_texts.take(chunk_rows))
            )
            self.present[chunk_rows] = np.packbits(counts, axis=1).view(np.uint64)


class _SegmentIndex:
    """Inverted index of the rarest segments of its member strings, with a union-find of their connected components."""

    def __init__(self, texts: pa.Array, similarity: Fraction):
        padding = pc.max(pc.binary_length(texts)).as_py() + _MAX_SEGMENT
        self._members = _EncodedStrings(texts, padding)
        self._similarity = similarity
        lengths = self._members.lengths
        self._edits = max_edits = (
            lengths
            * (similarity.denominator - similarity.numerator)
            // similarity.denominator
        )
        self._size = min(_MAX_SEGMENT, int((lengths // (max_edits + 1)).min()))
        self._width = max(_MIN_CELL_WIDTH, int(lengths.max()) // _CELLS_PER_STRING)
        # Index two of the spare segments, or a third of them, to require more hits per pair. Skip the most frequent.
        n_spare = lengths // self._size - max_edits
        self._needed = np.maximum(np.minimum(n_spare, 2), (n_spare + 2) // 3)

        segments, members, first_cell, last_cell = map(
            np.concatenate, zip(*self._rarest_segments())
        )
        self._cells = []
        self._postings = np.empty(int((last_cell - first_cell + 1).sum()), np.uint32)
        starts, n_lists, n_postings = [], 0, 0
        for cell in range(first_cell.min(), last_cell.max() + 1):
            if not len(
                in_cell := np.flatnonzero((first_cell <= cell) & (cell <= last_cell))
            ):
                continue
            bits = len(in_cell).bit_length() + _SPARE_BITS
            entries = _hash_ngrams(segments.take(in_cell), bits) << 32 | members.take(
                in_cell
            )
            entries.sort()
            self._postings[n_postings : n_postings + len(in_cell)] = entries
            entries >>= 32
            list_starts = find_run_offsets(entries)[:-1]
            bitmap = np.zeros(1 << bits, bool)
            bitmap[entries.take(list_starts)] = True
            bitmap = np.packbits(bitmap, bitorder="little")
            ranks = lengths_to_offsets(np.bitwise_count(bitmap.view(np.uint32))) + (
                n_lists - 1
            )
            self._cells.append(
                _IndexCell(cell * self._width, bitmap, ranks.astype(np.int32))
            )
            starts.append((list_starts + n_postings).astype(np.int32))
            n_lists = n_lists + len(list_starts)
            n_postings = n_postings + len(in_cell)
        self._starts = np.concatenate([*starts, [n_postings]], dtype=np.int32)
        del segments, members, starts
        self._heads = self._first_postings()
        self._parents = np.arange(len(texts))
        # Only dense probes need the postings sorted by component, so defer the sort until the first one.
        self._keys = self._labels = None

    def links(self, texts: pa.Array, self_ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (row, member) edges from each text to every other component with a similar member at least as long.

        ``self_ids`` holds each text's own member ID, or -1 if it is not indexed. Members of equal length are
        compared once, with the lower ID as the probe.
        """
        probes = _EncodedStrings(
            texts,
            max(abs(cell.start) for cell in self._cells) + self._width + _MAX_SEGMENT,
        )
        components, head_hits, tail_ranges, n_hits = (
            self_ids.copy(),
            [],
            [],
            np.zeros(len(texts), np.int64),
        )
        for rows, list_ids in self._matches(probes):
            heads = self._heads.take(list_ids, mode="wrap")
            with_tail = np.flatnonzero((heads.astype(np.uint8) & 1).view(bool))
            head_hits.append(
                (rows, list_ids, self._pairs(len(texts), rows) + (heads >> 1))
            )
            rows, list_ids = rows.take(with_tail), list_ids.take(with_tail)
            starts = self._starts.take(list_ids) + 1
            tail_ranges.append(
                (rows, starts, sizes := self._starts[1:].take(list_ids) - starts)
            )
            n_hits += np.bincount(rows, sizes, len(texts)).astype(np.int64)

        is_dense, deferred, pending = (
            n_hits > _CROWDED * (1 + probes.lengths // _DENSE_LENGTH_THRESHOLD),
            [],
            [],
        )
        if is_dense.any():
            boundaries = np.flatnonzero(np.diff(is_dense, prepend=False, append=False))
            deferred = [
                _split_at_boundaries(boundaries, rows, list_ids)
                for rows, list_ids, _ in head_hits
            ]
        for chunk in slice_by_size(np.where(is_dense, 0, n_hits), _HITS_PER_BATCH):
            boundaries = chunk.start + np.flatnonzero(
                np.diff(is_dense[chunk], prepend=True, append=True)
            )
            hits = [
                _split_at_boundaries(boundaries, rows, pair_ids)[1]
                for rows, _, pair_ids in head_hits
            ]
            hits = np.concatenate(
                hits
                + [
                    self._hits(len(texts), *_split_at_boundaries(boundaries, *tail))
                    for tail in tail_ranges
                ]
            )
            pending.append(self._candidates(probes, self_ids, components, hits))
            if (
                chunk.stop == len(texts)
                or sum(len(rows) for rows, _ in pending) >= _PAIRS_PER_BATCH
            ):
                yield from self._confirmed(
                    probes, components, *map(np.concatenate, zip(*pending))
                )
                pending = []
        if deferred:
            del head_hits, tail_ranges
            deferred, _ = _find_frequent_values(
                np.concatenate(
                    [
                        rows.astype(np.int64) << 32 | list_ids
                        for rows, list_ids in deferred
                    ]
                )
            )
            for hits in self._crowded_hits(components, deferred):
                yield from self._confirmed(
                    probes,
                    components,
                    *self._candidates(probes, self_ids, components, hits),
                )

    def _rarest_segments(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per batch of members, the rarest segments with the member ID and first and last cell of each.

        Members have similar lengths, so their segments are processed as a matrix.
        """
        strings, size = self._members, self._size
        lengths, n_selected = np.array(
            [strings.lengths, self._edits + self._needed], np.int32
        )[:, :, None]
        starts = np.arange(0, lengths.max() - size + 1, size, dtype=np.int32)
        batch_size = max(1, _NGRAMS_PER_BATCH // len(starts))
        bits = (len(lengths) * len(starts)).bit_length() + 1
        chunks = [
            slice(offset, offset + batch_size)
            for offset in range(0, len(lengths), batch_size)
        ]

        def extract_segments(rows: slice) -> np.ndarray:
            return strings.grams(strings.offsets[:-1][rows], len(starts), size, size)

        counts = np.zeros(1 << bits, np.uint16)
        for rows in chunks:
            np.add.at(
                counts, _hash_ngrams(extract_segments(rows), bits).ravel(), np.uint16(1)
            )
        for rows in chunks:
            segments = extract_segments(rows)
            # Break ties by start position. Segments that extend past the end of the string get the highest cost.
            costs = (
                counts.take(_hash_ngrams(segments, bits)).astype(np.int64) << 32
                | starts
            )
            costs[starts > lengths[rows] - size] = 1 << 48
            selected = costs <= np.take_along_axis(
                np.sort(costs), n_selected[rows] - 1, axis=1
            )
            n_before = np.cumsum(selected, axis=1, dtype=np.int32) - 1
            n_after = n_selected[rows] - 1 - n_before
            positions, max_shift = starts - (n_after < n_before) * lengths[
                rows
            ], np.minimum(n_before, n_after)
            first_cell, last_cell = (
                (bound // self._width).astype(np.int8)
                for bound in (positions - max_shift, positions + max_shift)
            )
            members = (
                owners(lengths_to_offsets(n_selected[rows]), np.uint32) + rows.start
            )
            selected = np.flatnonzero(selected)
            yield segments.take(selected), members, first_cell.take(
                selected
            ), last_cell.take(selected)

    def _first_postings(self) -> np.ndarray:
        """Return each posting list's first member, packed with a low bit that is set if more follow, which is rare."""
        heads = self._postings[self._starts[:-1]] << 1
        heads |= np.diff(self._starts) > 1
        return heads

    def _matches(
        self, probes: _EncodedStrings
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sorted matching probe rows and their posting list IDs per cell. One cell fits in the CPU cache."""
        batch_size = max(1, _NGRAMS_PER_BATCH // self._width)
        for cell in self._cells:
            starts = (
                probes.offsets[1:] if cell.start < 0 else probes.offsets[:-1]
            ) + cell.start
            matches = []
            for offset in range(0, len(starts), batch_size):
                rows, hashes = cell.find(
                    probes.grams(
                        starts[offset : offset + batch_size], self._width, self._size
                    )
                )
                matches.append((rows + offset, hashes))
            rows, hashes = map(np.concatenate, zip(*matches))
            yield rows, cell.runs(hashes)

    def _pairs(self, n_rows: int, rows: np.ndarray) -> np.ndarray:
        """Return the pair ID of each row with member 0, using a 32-bit dtype where possible for faster sorting."""
        return rows.astype(
            np.int64 if n_rows * len(self._parents) >> 32 else np.uint32
        ) * len(self._parents)

    def _hits(
        self, n_rows: int, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the (row, member) pair ID for each posting in the given ranges."""
        return np.repeat(self._pairs(n_rows, rows), sizes) + self._postings.take(
            concat_ranges(starts, sizes), mode="wrap"
        )

    def _crowded_hits(
        self, components: np.ndarray, matches: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of hits for the sorted (row, posting list) ``matches`` of dense probes.

        Each batch is verified before the next is generated. The first few postings of each list assign most
        duplicates to a component, whose remaining postings they then skip.
        """
        row_offsets = find_run_offsets(matches >> 32)
        for chunk in slice_by_size(
            np.diff(row_offsets), _HITS_PER_BATCH // _FIRST_ENTRIES
        ):
            chunk_matches = matches[row_offsets[chunk.start] : row_offsets[chunk.stop]]
            rows, list_ids = np.divmod(
                chunk_matches[components[chunk_matches >> 32] < 0], 1 << 32
            )
            starts = self._starts[list_ids]
            stops = self._starts[list_ids + 1]
            yield self._hits(
                len(components),
                rows,
                starts,
                np.minimum(stops - starts, _FIRST_ENTRIES),
            )

        n_processed, batch_size = 0, 1
        while n_processed < len(row_offsets) - 1:
            # Re-sort once the hits it might have avoided have cost as much as the sort itself.
            if self._labels is None or self._avoidable > 2 * len(self._postings):
                self._sort_by_group()
            offsets = row_offsets[n_processed : n_processed + batch_size + 1]
            rows, list_ids = np.divmod(matches[offsets[0] : offsets[-1]], 1 << 32)
            starts, sizes = self._around_group(components[rows], list_ids)
            costs = row_sums(
                sizes[:, 0] + sizes[:, 1] + _FIRST_ENTRIES, offsets - offsets[0]
            )
            batch_size = next(slice_by_size(costs, _HITS_PER_BATCH)).stop
            batch = slice(offsets[batch_size] - offsets[0])
            yield self._hits(
                len(components),
                rows[batch].repeat(2),
                starts[batch].ravel(),
                sizes[batch].ravel(),
            )
            self._avoidable += int(sizes[batch].sum())
            n_processed = n_processed + batch_size
            batch_size = 2 * batch_size

    def _around_group(
        self, components: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and sizes of each posting list's ranges before and after the probe's own component."""
        boundaries = self._starts[list_ids[:, None] + [0, 1, 1, 1]]
        prunable = np.flatnonzero(
            (boundaries[:, 1] - boundaries[:, 0] > _FIRST_ENTRIES) & (components >= 0)
        )
        keys = list_ids[prunable] << 32 | self._labels[components[prunable]]
        boundaries[prunable, 1:3] = np.searchsorted(self._keys, keys[:, None] + [0, 1])
        return boundaries[:, ::2], boundaries[:, 1::2] - boundaries[:, ::2]

    def _sort_by_group(self) -> None:
        """Sort the postings by posting list ID, then by the member's current component label."""
        self._labels, self._avoidable = (
            self._roots(np.arange(len(self._parents))).astype(np.int32),
            0,
        )
        self._keys = owners(self._starts)
        self._keys <<= 32
        self._keys |= self._labels[self._postings]
        self._postings = self._postings.take(np.argsort(self._keys, kind="stable"))
        self._keys.sort(kind="stable")
        self._heads = self._first_postings()

    def _candidates(
        self,
        probes: _EncodedStrings,
        self_ids: np.ndarray,
        components: np.ndarray,
        hits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted probe rows and the members of the pairs that have enough ``hits`` and pass all filters."""
        indexed = self._members
        pair_ids, hit_counts = _find_frequent_values(hits, int(self._needed.min()))
        rows = (pair_ids // len(self._parents)).astype(np.int64)
        members = pair_ids - rows * len(self._parents)
        length_diff = indexed.lengths.take(members) - probes.lengths.take(rows)
        eligible = (length_diff >= (members <= self_ids.take(rows))) & (
            length_diff <= self._edits.take(members)
        )
        eligible = np.flatnonzero(eligible & (hit_counts >= self._needed.take(members)))
        rows = rows.take(eligible)
        members = members.take(eligible)
        probes.count_bigrams(rows)
        indexed.count_bigrams(members)

        # An edit removes at most two bigrams. Check entirely absent bigrams first, as they are cheapest to count.
        eligible = np.zeros(len(rows), bool)
        for offset in range(0, len(rows), _PAIRS_PER_BATCH):
            batch_members = members[offset : offset + _PAIRS_PER_BATCH]
            batch_rows = rows[offset : offset + _PAIRS_PER_BATCH]
            n_absent = np.bitwise_count(
                indexed.present.take(batch_members, axis=0)
                & ~probes.present.take(batch_rows, axis=0)
            )
            passed = np.flatnonzero(
                sum(n_absent.T, np.int16(0)) <= 2 * self._edits.take(batch_members)
            )
            passed = passed[
                self._are_apart(components[batch_rows[passed]], batch_members[passed])
            ]
            member_counts = indexed.bigrams.take(batch_members[passed], axis=0)
            probe_counts = probes.bigrams.take(batch_rows[passed], axis=0)
            n_unmatched = (member_counts - np.minimum(member_counts, probe_counts)).sum(
                axis=1, dtype=np.uint16
            )
            eligible[offset + passed] = (
                n_unmatched <= 2 * self._edits[batch_members[passed]]
            )
        return rows[eligible], members[eligible]

    def _confirmed(
        self,
        probes: _EncodedStrings,
        components: np.ndarray,
        rows: np.ndarray,
        members: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Verify pairs of sorted ``rows`` and ``members``, and yield the similar ones that merge two components.

        ``components`` holds a member of each row's component, or -1. One edge often makes a row's other pairs
        redundant, so they are verified in batches of increasing size.
        """
        pairs_per_row = 1
        while len(rows):
            in_batch = concat_ranges(0, np.diff(find_run_offsets(rows))) < pairs_per_row
            pairs = np.stack([rows[in_batch], members[in_batch]], axis=1)
            for chunk in slice_by_size(
                self._members.lengths[pairs[:, 1]], _COMPARISON_BATCH_SIZE
            ):
                probe_texts = probes.texts.take(pairs[chunk, 0])
                member_texts = self._members.texts.take(pairs[chunk, 1])
                is_similar = which_are_similar(
                    probe_texts.to_pylist(), member_texts.to_pylist(), self._similarity
                )
                yield from (
                    pair
                    for pair in map(tuple, pairs[chunk][is_similar].tolist())
                    if self._join(components, *pair)
                )
            is_pending = ~in_batch & self._are_apart(components[rows], members)
            rows = rows[is_pending]
            members = members[is_pending]
            pairs_per_row = 8 * pairs_per_row

    def _are_apart(self, components: np.ndarray, members: np.ndarray) -> np.ndarray:
        return (components < 0) | (self._roots(components) != self._roots(members))

    def _join(self, components: np.ndarray, row: int, member: int) -> bool:
        """Merge the components of a probe row and a similar ``member``, and return whether they were distinct."""
        if components[row] < 0:
            components[row] = member
            return True
        min_root, max_root = sorted((self._root(components[row]), self._root(member)))
        self._parents[max_root] = min_root
        return min_root != max_root

    def _root(self, member: int) -> int:
        parents = self._parents
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member

    def _roots(self, members: np.ndarray) -> np.ndarray:
        while not np.array_equal(roots := self._parents[members], self._parents[roots]):
            self._parents = self._parents[self._parents]
        return roots


def _encode_chars(texts: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a buffer of each character's last UTF-8 byte, zero-padded at both ends, and the text offsets.

    Collisions between characters that share that byte only add candidates.
    """
    offsets = padding + lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    encoded, (utf8_bytes, byte_offsets) = np.zeros(
        offsets[-1] + padding, np.uint8
    ), unpack(texts)
    for rows in slice_by_size(np.diff(byte_offsets), _CHARS_PER_BATCH):
        chunk_bytes = utf8_bytes[byte_offsets[rows.start] : byte_offsets[rows.stop]]
        is_last_byte = np.append(
            chunk_bytes[1:].view(np.int8) >= _MIN_UTF8_LEAD_BYTE, True
        )
        encoded[offsets[rows.start] : offsets[rows.stop]] = kept(
            chunk_bytes, is_last_byte
        )
    return encoded, offsets


def _split_at_boundaries(
    boundaries: np.ndarray, rows: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Filter sorted ``rows`` and their ``columns`` to the [start, stop) row ranges given by pairs of ``boundaries``."""
    starts, stops = (
        np.searchsorted(rows, boundaries.astype(rows.dtype)).reshape(-1, 2).T
    )
    selection = (
        slice(starts[0], stops[0])
        if len(starts) == 1
        else concat_ranges(starts, stops - starts)
    )
    return [values[selection] for values in (rows, *columns)]


def _hash_ngrams(ngrams: np.ndarray, bits: int) -> np.ndarray:
    """Hash each n-gram to the given number of ``bits``."""
    hashes = np.multiply(ngrams, GOLDEN, order="C")
    hashes >>= 64 - bits
    return hashes.view(np.int64)


def _find_frequent_values(
    values: np.ndarray, min_count: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values occurring at least ``min_count`` times, and their counts. Sorts ``values`` in place."""
    values.sort()
    shifted = values[min_count - 1 :]
    values = shifted[shifted == values[: len(shifted)]]
    run_offsets = find_run_offsets(values)
    return values.take(run_offsets[:-1]), np.diff(run_offsets) + min_count - 1


def _sort_with_indices(values: np.ndarray) -> np.ndarray:
    """Sort small non-negative integers in place and return their original indices.

    This is several times faster than ``argsort``.
    """
    shift = len(values).bit_length()
    values <<= shift
    values |= np.arange(len(values))
    values.sort()
    order = values & (1 << shift) - 1
    values >>= shift
    return order


def _count_bigrams(chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count each row's bigrams in 256 hash buckets, capped at 255. Rows are treated as zero-terminated."""
    buckets = chars * np.uint8(_BIGRAM_FACTOR)
    last_indices = offsets[1:] - 1
    last_buckets = buckets[last_indices]
    buckets[:-1] += chars[1:]
    buckets[last_indices] = last_buckets
    flat_indices = np.repeat(np.arange(len(last_indices)) << 8, np.diff(offsets))
    flat_indices |= buckets
    counts = np.bincount(flat_indices, minlength=256 * len(last_indices))
    return np.minimum(counts, 255, out=counts).astype(np.uint8).reshape(-1, 256)
