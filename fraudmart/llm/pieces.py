"""SentencePiece encoding and decoding of whole texts using the ``tokenizers`` library, with runtime validation."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from fraudmart.llm.arrays import (
    lengths_to_offsets,
    pack,
    pack_lists,
    concat_ranges,
    row_sums,
    slice_by_size,
    slice_texts,
    unpack,
    unpack_lists,
)
from fraudmart.llm.frames import quoted_col, make_text_udf, with_fields
from fraudmart.llm.piece_model import MARKER, UNKNOWN, PieceModel
from fraudmart.llm.text import SPACE, WordCache, get_tokenizer_path

DEFAULT_MODEL = "piece_bpe_32k.model"

_CHUNK_BYTES = 1 << 21
_CHUNK_IDS = 1 << 20
# Each invalid byte decodes to one replacement character.
_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add each text's piece ``ids`` and two validation flags, ``parity`` and ``round_trip``.

    ``parity`` is true if ``sentencepiece`` produces the same ids, and ``round_trip`` if the ids decode to the text.
    Each distinct word is encoded and validated once per task, in batches that use all of the task's cores
    (``spark.task.cpus``). No BOS or EOS id is added, and special pieces in the input are treated as
    plain text. Null text gives null ids and empty text gives an empty array. Other columns pass through.
    """
    model_file = _broadcast_model(docs, model_path)
    schema = "ids array<int>, parity boolean, round_trip boolean"
    encode = make_text_udf(lambda: _Encoder(model_file.value), schema, _CHUNK_BYTES)
    return with_fields(docs, encode(quoted_col(text_col)))


def decode_pieces(
    df: DataFrame, model_path: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Decode each array of ids into a ``decoded`` text column; other columns pass through.

    A null array decodes to null. Control ids are skipped, null or out-of-vocabulary ids are treated as
    unknown, and invalid UTF-8 bytes become U+FFFD. The SentencePiece space marker, U+2581, decodes to a space.
    """
    model_file = _broadcast_model(df, model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(PieceModel.parse(model_file.value))
        for ids in batches:
            for chunk in slice_by_size(
                pc.list_value_length(ids).fill_null(0).to_numpy(), _CHUNK_IDS
            ):
                yield decoder(ids[chunk])

    return df.withColumn("decoded", decode(quoted_col(ids_col)))


def _broadcast_model(df: DataFrame, path: str | None):
    return df.sparkSession.sparkContext.broadcast(
        Path(path or get_tokenizer_path(DEFAULT_MODEL)).read_bytes()
    )


class _Encoder:
    def __init__(self, model_file: bytes):
        self._threads = TaskContext.get().cpus()
        os.environ["RAYON_NUM_THREADS"] = str(self._threads)
        os.environ["TOKENIZERS_PARALLELISM"] = str(self._threads > 1).lower()
        model = PieceModel.parse(model_file)
        self._by_word = model.keeps_words_apart()
        self._has_map = bool(model.character_map)
        self._rewrite = model.character_rules()
        self._tokenizer = model.tokenizer()
        self._original = SentencePieceProcessor(model_proto=model_file)
        self._cache = WordCache(self._encode_and_check)
        self._decode = _Decoder(model)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = _split_on_spaces(texts, self._may_cut(texts))
        dict_encoded = words.dictionary_encode()
        results = self._cache(dict_encoded.dictionary).take(dict_encoded.indices)
        ids, word_offsets = unpack_lists(results.field("ids"))
        ids = pa.ListArray.from_arrays(
            word_offsets[text_offsets].astype(np.int32), ids, mask=texts.is_null()
        )
        n_mismatches = row_sums(
            ~results.field("parity").to_numpy(zero_copy_only=False),
            text_offsets,
            np.int64,
        )
        round_trip = pc.equal(self._decode(ids), texts).fill_null(True)
        return pa.record_batch(
            {"ids": ids, "parity": n_mismatches == 0, "round_trip": round_trip}
        ).to_struct_array()

    def _may_cut(self, texts: pa.Array) -> np.ndarray | bool:
        """Return a per-byte mask (or one flag for all) of the texts that encode to the same ids word by word."""
        if not (self._by_word and self._has_map):
            return self._by_word
        # The character map may blank what follows a literal marker, leaving a trailing marker that gets trimmed.
        has_marker = (
            pc.match_substring(texts, MARKER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        return np.repeat(~has_marker, np.diff(unpack(texts)[1]))

    def _encode_and_check(self, words: pa.Array) -> pa.Array:
        schema = pa.schema({"ids": pa.list_(pa.int32()), "parity": pa.bool_()})
        results = [pa.record_batch([[], []], schema)]
        for chunk in slice_texts(words):
            batch = [
                word.decode(errors="replace")
                for word in words[chunk].cast(pa.binary()).to_numpy(False)
            ]
            encodings = self._tokenizer.encode_batch_fast(
                list(map(self._rewrite, batch)), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            expected = self._original.encode(batch, num_threads=self._threads)
            results.append(
                pa.record_batch([ids, list(map(list.__eq__, ids, expected))], schema)
            )
        return pa.concat_batches(results).to_struct_array()


def _split_on_spaces(
    texts: pa.Array, can_split: np.ndarray | bool
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts and per-text offsets. Each split drops one space, restored by the dummy prefix."""
    data, offsets = unpack(texts)
    prev_byte = np.roll(data, 1)
    is_split = np.append(
        can_split
        & (data == SPACE)
        & (prev_byte != SPACE)
        & (prev_byte != MARKER.encode()[-1]),
        False,
    )
    is_split[offsets] = is_split[offsets - 1] = False
    split_idx = np.flatnonzero(is_split)
    n_splits_before = np.searchsorted(split_idx, offsets)
    word_offsets = np.insert(
        split_idx - np.arange(len(split_idx)),
        n_splits_before,
        offsets - n_splits_before,
    )
    return pack(
        data[~is_split[:-1]], word_offsets, pa.string()
    ), n_splits_before + np.arange(len(offsets))


class _Decoder:
    def __init__(self, model: PieceModel):
        surfaces = model.surfaces()
        strip_prefix = model.adds_prefix or model.squeezes_spaces
        stripped = [
            text[strip_prefix and piece.startswith(MARKER) :]
            for piece, text in zip(model.pieces, surfaces)
        ]
        self._surfaces = pa.array(surfaces + stripped)
        self._visible = np.array(
            [bool(text) for text in (stripped if model.squeezes_spaces else surfaces)]
        )
        self._unknown = model.kinds.index(UNKNOWN)

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._visible)), ids, self._unknown
        ).astype(np.int32)
        visible_idx = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        prefix_ends = np.minimum(
            visible_idx[np.searchsorted(visible_idx, offsets[:-1])] + 1, offsets[1:]
        )
        ids[concat_ranges(offsets[:-1], prefix_ends - offsets[:-1])] += len(
            self._visible
        )
        joined = pc.binary_join(pack_lists(self._surfaces.take(ids), offsets), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            decoded = (
                data.decode(errors="surrogateescape") for data in joined.to_pylist()
            )
            texts = pa.array([text.translate(_INVALID_BYTES) for text in decoded])
        return pc.if_else(id_lists.is_null(), pa.scalar(None, pa.string()), texts)
