"""Subword tokenization of texts into packed token ids for the language model."""

from __future__ import annotations

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession

from fraudmart.llm.arrays import (
    lengths_to_offsets,
    pack,
    pack_lists,
    unpack,
    unpack_lists,
)
from fraudmart.llm.frames import make_text_udf
from fraudmart.llm.text import SPACE, WordCache, get_tokenizer_path, words_of

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

_CHUNK_BYTES = 1 << 22


class SubwordTokenizer:
    """Byte-level BPE tokenizer loaded from a tiktoken rank file, with an extra end-of-document token."""

    def __init__(self, path: str | None = None):
        lines = (
            Path(path or get_tokenizer_path(DEFAULT_RANKS)).read_bytes().splitlines()
        )
        self.ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.end = max(self.ranks.values()) + 1
        self.dtype = np.min_scalar_type(self.end)

    def encode(self, spark: SparkSession, text: Column) -> Column:
        """Encode each text's ASCII-lowercased words as token ids, append the end-of-document id and pack as ``dtype``."""
        ranks = spark.sparkContext.broadcast(self.ranks)
        end_id = self.end
        dtype = self.dtype

        def build_encoder():
            bpe = tiktoken.Encoding(
                "words",
                pat_str=" [^ ]+",
                mergeable_ranks=ranks.value,
                special_tokens={},
            )
            is_word_start = np.zeros(end_id, bool)
            is_word_start[
                [rank for token, rank in ranks.value.items() if token.startswith(b" ")]
            ] = True

            def encode_words(words: pa.Array) -> pa.Array:
                data, offsets = unpack(words)
                joined_words = (
                    np.insert(data, offsets[:-1], SPACE)
                    .tobytes()
                    .decode(errors="replace")
                )
                ids = np.array(bpe.encode_ordinary(joined_words), dtype)
                return pack_lists(
                    ids, np.append(np.flatnonzero(is_word_start[ids]), len(ids))
                )

            cache = WordCache(encode_words)

            def encode_texts(texts: pa.Array) -> pa.Array:
                words = words_of(texts)
                ids, word_offsets = unpack_lists(
                    cache(words.distinct).take(words.codes)
                )
                text_offsets = word_offsets[words.offsets]
                return pack(
                    np.insert(ids, text_offsets[1:], end_id),
                    lengths_to_offsets(np.diff(text_offsets) + 1),
                )

            return encode_texts

        return make_text_udf(build_encoder, "binary", _CHUNK_BYTES)(text)
