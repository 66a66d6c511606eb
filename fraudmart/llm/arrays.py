"""NumPy and Arrow helpers for code that runs inside tasks.

Rows of different lengths are kept as one flat array and ``offsets``, which has one entry more than there are rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is worked on in chunks whose temporary arrays fit the processor's cache.
CHUNK_BYTES = 1 << 17
# Odd constants of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_ROW_OVERHEAD = 64
_OUTPUT_BYTES = 1 << 20


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive runs of rows whose ``sizes`` add up to at most ``budget``; a larger row stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, budget: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole ``texts`` of about ``budget`` bytes."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD,
        budget,
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], budget: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column ``text`` holds about ``budget`` bytes."""
    for batch in coalesce_batches(batches, budget * 3 // 4):
        for rows in slice_texts(batch["text"], budget * 5 // 4):
            yield batch[rows]
        # Arrow would keep what it frees, and a worker lives as long as its executor.
        pa.default_memory_pool().release_unused()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], at_least: int = _OUTPUT_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``at_least`` bytes, but for the last."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= at_least:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of rows sorted by the integer ``key``, recut so that no group is split, with their groups' offsets."""

    def joined(parts):
        batch = pa.concat_batches(parts)
        return batch, find_run_offsets(batch[key].to_numpy())

    held = []
    for batch in filter(len, batches):
        last = int(find_run_offsets(batch[key].to_numpy())[-2])
        if last or held and held[-1][key][-1] != batch[key][0]:
            yield joined([*held, batch[:last]])
            held = []
        held.append(batch[last:])
    if held:
        yield joined(held)


def unpack(values: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries, read as ``dtype``, and their offsets. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return flat.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def pack(
    flat: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """The inverse of :func:`unpack`."""
    buffers = (offsets * flat.itemsize).astype(np.int32), np.ascontiguousarray(flat)
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def unpack_lists(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of lists, and their offsets. A null list is empty."""
    lengths = pc.list_value_length(values).fill_null(0).to_numpy()
    return pc.list_flatten(values).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def pack_lists(flat, offsets: np.ndarray) -> pa.ListArray:
    """The inverse of :func:`unpack_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def pad_rows(
    flat: np.ndarray, offsets: np.ndarray, width: int = 0, fill=0
) -> np.ndarray:
    """The rows as a matrix of at least ``width`` columns; short rows end in ``fill``."""
    lengths = np.diff(offsets)
    matrix = np.full((len(lengths), lengths.max(initial=width)), fill, flat.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = flat
    return matrix


def kept(flat: np.ndarray, stays: np.ndarray) -> np.ndarray:
    """``flat[stays]``, read-only, and several times faster where nearly all elements stay."""
    bits = pa.py_buffer(np.packbits(stays, bitorder="little"))
    return (
        pa.array(flat)
        .filter(pa.Array.from_buffers(pa.bool_(), len(flat), [None, bits]))
        .to_numpy()
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """The offsets of rows of these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    starts = np.ones(len(values) + 1, bool)
    starts[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(starts)


def owners(offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """For each element, the number of its row."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(flat: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """The sum of each row along the first axis; that of an empty row is 0."""
    sums = np.zeros((len(offsets) - 1, *flat.shape[1:]), dtype or flat.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(flat, offsets[filled], dtype=dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit integers, after which every bit depends on every other."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values
