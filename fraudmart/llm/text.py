"""Vectorized word and character processing for text batches, avoiding per-word and per-character Python loops."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fraudmart.llm.arrays import GOLDEN, lengths_to_offsets, unpack

SPACE = ord(" ")

_WHITE_SPACE = b" \t\n\v\f\r"
_TO_LOWER = bytes(range(256)).lower()
_CODE_POINTS = 0x110000
_UNSEEN = np.uint32(0xFFFFFFFF)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts; ``codes`` are indices into the ``distinct`` words."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def words_of(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and lowercase ASCII letters. Null texts produce no words."""
    data, offsets = unpack(texts)
    starts, stops = _find_word_bounds(data, offsets)
    word_bytes = data.tobytes().translate(_TO_LOWER, _WHITE_SPACE)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(stops - starts)),
        pa.py_buffer(word_bytes),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ).dictionary_encode()
    return EncodedWords(
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
    )


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, using the same word boundaries as :func:`words_of`."""
    data, offsets = unpack(texts)
    return np.diff(np.searchsorted(_find_word_bounds(data, offsets)[0], offsets))


def _find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_space = (data == SPACE) | (data >= 0x09) & (data <= 0x0D)
    after_space = np.concatenate([[True], is_space])
    before_space = np.concatenate([is_space, [True]])
    after_space[offsets] = before_space[offsets] = True
    return (
        np.flatnonzero(after_space[:-1] & ~is_space),
        np.flatnonzero(before_space[1:] & ~is_space) + 1,
    )


class CharacterMap:
    """Memoized character-to-integer mapping that calls ``rule`` once per distinct character."""

    def __init__(self, rule: Callable[[str], int]):
        self._rule = rule
        self._table = np.full(_CODE_POINTS, _UNSEEN)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the mapped value of every character and the text offsets. Invalid UTF-8 is decoded as U+FFFD."""
        decoded = [
            (text or b"").decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
        mapped = self._table.take(code_points)
        if mapped.max(initial=0) == _UNSEEN:
            unseen = np.unique(code_points[mapped == _UNSEEN])
            self._table[unseen] = [
                self._rule(chr(code_point)) for code_point in unseen.tolist()
            ]
            mapped = self._table.take(code_points)
        return mapped, lengths_to_offsets([len(text) for text in decoded])


def hash_ngrams(values: np.ndarray, size: int) -> np.ndarray:
    """Compute an unmixed 64-bit hash of the ``size`` values starting at each position, zero-padding past the end."""
    hashes = values.astype(np.uint64)
    for step in range(1, size):
        hashes *= GOLDEN
        hashes[:-step] += values[step:]
    return hashes


def ngram_start_mask(offsets: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions where an n-gram of length ``size`` can start without crossing a row boundary."""
    mask = np.ones(offsets[-1], bool)
    for step in range(1, size):
        tail_positions = offsets[1:] - step
        mask[tail_positions[tail_positions >= offsets[:-1]]] = False
    return mask


class WordCache:
    """Per-word cache of ``encode`` results, since most words in a batch also appear in earlier batches.

    When the cache exceeds ``capacity`` bytes, words with no cache hit since the last eviction are evicted.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array], capacity: int = 1 << 24):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.string())
        self._values = encode(self._words)
        self._reused = np.zeros(0, bool)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the encoded value of each word. ``words`` must be distinct."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, self._encode(new_words)])
        self._reused = np.concatenate(
            [self._reused | (input_indices >= 0), np.zeros(len(misses), bool)]
        )
        values = self._values.take(cache_indices)
        if self._words.nbytes + self._values.nbytes > self._capacity:
            self._words, self._values = self._words.filter(
                self._reused
            ), self._values.filter(self._reused)
            self._reused = np.zeros(len(self._words), bool)
        return values


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
