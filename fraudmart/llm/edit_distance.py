"""Edit similarity for long, near-duplicate strings."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import repeat

import numpy as np

_ANCHOR_LENGTH = 12
_COLUMNS_PER_STEP = 256
# Pairs are packed into integers of about this many bits and compared together. Longer pairs are faster individually.
_BITS_PER_BATCH = 1 << 14
_MAX_EDITS = 1 << 13
_COLUMNS_PER_TALLY = 128


def are_similar(left: str, right: str, threshold: Fraction) -> bool:
    """Return whether the edit similarity, ``1 - Levenshtein distance / max length``, is at least ``threshold``.

    Two upper bounds on the distance confirm most pairs; the rest fall back to the exact distance.
    """
    max_edits = (
        max(len(left), len(right))
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
    )
    if abs(len(left) - len(right)) > max_edits:
        return False
    gaps = list(_differences(left, right))
    return (
        sum(max(map(len, gap)) for gap in gaps) <= max_edits
        or sum(edit_distance(*gap, max_edits) for gap in gaps) <= max_edits
        or edit_distance(*_strip_common_affixes(left, right), max_edits) <= max_edits
    )


def which_are_similar(
    left_texts: list[str], right_texts: list[str], threshold: Fraction
) -> np.ndarray:
    """Evaluate :func:`are_similar` for a batch of pairs of similar length, returning a boolean mask."""
    pairs = [sorted(pair, key=len) for pair in zip(left_texts, right_texts)]
    min_lens, max_lens = (
        np.array([(len(left), len(right)) for left, right in pairs], np.int64)
        .reshape(-1, 2)
        .T
    )
    max_edits = (
        max_lens
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
    )
    if max_edits.max(initial=0) > _MAX_EDITS:
        return np.array([are_similar(*pair, threshold) for pair in pairs])

    is_similar = max_lens - min_lens <= max_edits
    candidates = np.flatnonzero(is_similar)
    batch_size = _BITS_PER_BATCH // _band_bits(max_edits)
    for start in range(0, len(candidates), batch_size):
        batch = candidates[start : start + batch_size]
        is_similar[batch] = _is_within_edit_distance(
            [pairs[index] for index in batch], max_edits[batch]
        )
    return is_similar


def edit_distance(left: str, right: str, max_edits: int | None = None) -> int:
    """Return the Levenshtein distance, or an upper bound on it if it exceeds ``max_edits``.

    Uses Myers' bit-vector algorithm (JACM 1999), restricted to the band of rows reachable within ``max_edits``.
    """
    length_diff = len(left) - len(right)
    max_edits = len(left) + len(right) if max_edits is None else max_edits
    if abs(length_diff) > max_edits:
        return len(left) + len(right)
    match_masks = defaultdict(int)
    for pos, char in enumerate(left):
        match_masks[char] |= 1 << pos

    # Delta bit vectors: vp/vn = vertical +1/-1, hp = horizontal +1, d0 = diagonal 0.
    distance, low, high, vp, vn = len(right), 0, 0, 0, 0
    for start in range(0, len(right), _COLUMNS_PER_STEP):
        columns = right[start : start + _COLUMNS_PER_STEP]
        n_dropped = max(start - (max_edits - length_diff) // 2, 0) - low
        n_added = (
            min(start + len(columns) + (max_edits + length_diff) // 2, len(left)) - high
        )
        vp |= (1 << n_added) - 1 << high - low
        distance += (vp % (1 << n_dropped)).bit_count() - (
            vn % (1 << n_dropped)
        ).bit_count()
        low, high, vp, vn = (
            low + n_dropped,
            high + n_added,
            vp >> n_dropped,
            vn >> n_dropped,
        )
        mask = (1 << high - low) - 1
        band_masks = {char: match_masks[char] >> low & mask for char in set(columns)}
        for eq in map(band_masks.__getitem__, columns):
            d0 = (((eq & vp) + vp) ^ vp) | eq | vn
            hp = (vn | (d0 | vp) ^ mask) << 1 | 1
            vp = ((d0 & vp) << 1 | (d0 | hp) ^ mask) & mask
            vn = d0 & hp & mask
    return distance + vp.bit_count() - vn.bit_count() + len(left) - high


def _is_within_edit_distance(
    pairs: list[list[str]], max_edits: np.ndarray
) -> np.ndarray:
    """Return whether each pair's Levenshtein distance is at most its ``max_edits``. The shorter string must be first.

    Uses the diagonal-band bit-vector algorithm (Hyyrö, Nordic Journal of Computing, 2003), with the bands of all
    pairs packed into one integer. Each band starts with a sentinel diagonal that no path within ``max_edits`` can
    reach. The sentinel always matches, so its distance stays constant and it isolates the band from the previous one.
    """
    min_lens, max_lens = np.array([(len(left), len(right)) for left, right in pairs]).T
    distances = max_lens - min_lens
    band_bits = _band_bits(max_edits)
    band_offsets = (max_edits + distances) // 2 + 1
    padded_pairs = [
        ("\0" * offset + left, right)
        for offset, (left, right) in zip(band_offsets.tolist(), pairs)
    ]
    initial_vn, score_mask = (
        np.arange(band_bits) < end[:, None]
        for end in (band_offsets, band_offsets - distances)
    )
    bands = np.packbits(
        [~initial_vn, initial_vn, score_mask], axis=2, bitorder="little"
    )

    # Distances never decrease along the final cell's diagonal, so prune a pair as soon as it exceeds its limit.
    active, start = np.arange(len(pairs)), 0
    while (
        undecided := (max_lens[active] > start)
        & (distances[active] <= max_edits[active])
    ).any():
        active, bands = active[undecided], bands[:, undecided]
        n_columns = min(_COLUMNS_PER_TALLY, int(max_lens[active].max()) - start)
        n_bytes = bands[0].size
        vp, vn = (int.from_bytes(band.tobytes(), "little") for band in bands[:2])
        for eq in _iter_match_masks(
            [padded_pairs[index] for index in active.tolist()],
            start,
            n_columns,
            band_bits,
        ):
            d0 = (((eq & vp) + vp) ^ vp) | eq | vn
            not_hp, d0_shifted = (d0 | vp) ^ vn, d0 >> 1
            overlap = not_hp & d0_shifted
            vp = d0 & vp | not_hp ^ overlap
            vn = d0_shifted ^ overlap
        for band, bits in zip(bands, (vp, vn)):
            band[:] = np.frombuffer(
                bits.to_bytes(n_bytes + n_columns, "little"), np.uint8, n_bytes
            ).reshape(band.shape)
        vp_counts, vn_counts = np.bitwise_count(bands[:2] & bands[2]).sum(
            axis=2, dtype=np.int64
        )
        distances[active], start = (
            band_offsets[active] + vp_counts - vn_counts,
            start + n_columns,
        )
    return distances <= max_edits


def _band_bits(max_edits: np.ndarray) -> int:
    """Return the band width in bits: one per reachable diagonal plus a sentinel, rounded up to whole bytes."""
    return (int(max_edits.max(initial=0)) + 9) // 8 * 8


def _iter_match_masks(
    pairs: list[tuple[str, str]], start: int, n_columns: int, band_bits: int
) -> Iterator[int]:
    """Yield one match mask per column from ``start``, with all pairs packed into a single integer.

    A pair's bits mark which of the next ``band_bits`` left characters equal the right character in that column.
    Both strings are zero-padded, which does not change their distance.
    """
    span = n_columns + band_bits - 1
    codepoints = np.array(
        [text[start : start + span] for pair in pairs for text in pair], f"U{span}"
    ).view(np.uint32)
    codepoints = codepoints.astype(np.min_scalar_type(codepoints.max())).reshape(
        -1, 2, span
    )
    strides = codepoints.itemsize, codepoints.strides[0], codepoints.itemsize
    windows = np.ndarray(
        (n_columns, len(pairs), band_bits),
        codepoints.dtype,
        codepoints,
        strides=strides,
    )
    packed = np.packbits(
        np.equal(windows, codepoints[:, 1].T[:n_columns, :, None], order="C"),
        bitorder="little",
    )
    packed[:: band_bits // 8] |= 1
    return map(
        int.from_bytes,
        packed.view(f"V{len(packed) // n_columns}").tolist(),
        repeat("little"),
    )


def _differences(left: str, right: str) -> Iterator[tuple[str, str]]:
    """Greedily align the strings on exact-match anchors and yield the unmatched substring pairs between them."""
    gaps = [(left, right)]
    while gaps:
        left, right = _strip_common_affixes(*gaps.pop())
        max_start, radius = (
            len(left) - _ANCHOR_LENGTH,
            abs(len(left) - len(right)) + _ANCHOR_LENGTH + len(left) // 16,
        )
        for start in (
            max_start * eighths // 8
            for eighths in (4, 2, 6, 3, 5, 1, 7)
            if max_start > 0
        ):
            pos = right.find(
                left[start : start + _ANCHOR_LENGTH],
                max(start - radius, 0),
                start + _ANCHOR_LENGTH + radius,
            )
            if pos >= 0:
                gaps += [
                    (left[:start], right[:pos]),
                    (left[start + _ANCHOR_LENGTH :], right[pos + _ANCHOR_LENGTH :]),
                ]
                break
        else:
            yield left, right


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix from both strings."""
    for _ in range(2):
        min_len = min(len(left), len(right))
        diff_bits = int.from_bytes(left[:min_len].encode("utf-32")) ^ int.from_bytes(
            right[:min_len].encode("utf-32")
        )
        prefix_len = min_len - (diff_bits.bit_length() + 31) // 32
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
    return left, right
