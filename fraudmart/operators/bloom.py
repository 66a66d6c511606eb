"""A distributed Bloom filter, stored as a table so that it can be built and probed without collecting it.

All bits for a value fall in one 64-bit word, so a probe is a single equi-join. With three values per
word (under 3 bytes per value), the false positive rate is about 0.2%. There are no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from fraudmart.operators.joins import lookup_join
from fraudmart.schemas import COUNT, build_schema, quoted
from fraudmart.sources.tables import Table

WORDS_SCHEMA = build_schema(word_no=COUNT, bits=COUNT)

_VALUES_PER_WORD = 3
_BITS_PER_VALUE = 7
_MIN_WORDS = 16
# Maximum number of words in a broadcast filter; more values only raise the false positive rate.
_BROADCAST_WORDS = 1 << 22


def write_bloom_filter(df: DataFrame, column: str, path: str) -> None:
    """Write a Bloom filter of the non-null values of ``column`` to ``path``. The values themselves are not stored."""
    values = df.select(column).dropna()
    n_words = max(_MIN_WORDS, -(-values.distinct().count() // _VALUES_PER_WORD))
    words = values.groupBy(_word_index(column, n_words).alias("word_no")).agg(
        bit_or(_bit_mask(column)).alias("bits")
    )
    Table(df.sparkSession, path, WORDS_SCHEMA).replace(words, n_words=n_words)


def filter_by_stored_bloom(df: DataFrame, column: str, path: str) -> DataFrame:
    """Return the rows whose ``column`` value may be in the Bloom filter stored at ``path``."""
    bloom_table = Table.open(df.sparkSession, path)
    probes = df.where(isnotnull(column)).withColumns(
        {
            "word_no": _word_index(column, bloom_table.notes["n_words"]),
            "_mask": _bit_mask(column),
        }
    )
    return lookup_join(
        probes, bloom_table.read(), "word_no", "left_semi", expr("bits & _mask = _mask")
    ).select(*df.columns)


def bloom_prefilter(
    df: DataFrame, members: DataFrame, column: str, n_words: int = _BROADCAST_WORDS
) -> DataFrame:
    """Drop nearly all rows whose ``column`` value is not in ``members``, without shuffling ``df``."""
    return df.join(*_build_filter_and_condition(members, column, n_words), "left_semi")


def bloom_prefilter_complement(
    df: DataFrame, members: DataFrame, column: str, n_words: int = _BROADCAST_WORDS
) -> DataFrame:
    """Return exactly the rows that :func:`bloom_prefilter` drops. None of them matches a value in ``members``."""
    return df.join(*_build_filter_and_condition(members, column, n_words), "left_anti")


def _build_filter_and_condition(
    members: DataFrame, column: str, n_words: int
) -> tuple[DataFrame, Column]:
    """Return the broadcast Bloom filter of ``members`` and the join condition that probes it."""
    word_index = _word_index(column, n_words)
    words = members.groupBy(word_index.alias("_word_no")).agg(
        bit_or(_bit_mask(column)).alias("_bits")
    )
    may_be_member = (word_index == col("_word_no")) & (
        bitwise_not("_bits").bitwiseAND(_bit_mask(column)) == 0
    )
    return broadcast(words), may_be_member


def _word_index(column: str, n_words: int) -> Column:
    return pmod(xxhash64(column), lit(n_words))


def _bit_mask(column: str) -> Column:
    bit_exprs = (
        f"shiftleft(1L, int(xxhash64({seed}, {quoted(column)}) & 63))"
        for seed in range(_BITS_PER_VALUE)
    )
    return expr(" | ".join(bit_exprs))
