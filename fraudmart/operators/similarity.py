"""An exact similarity join for strings at edit distance one or two that avoids comparing all pairs.

The shorter string is split into segments. Two edits affect at most two segments, so for some pair
of excluded segments the rest also occurs in the longer string: the same prefix, the same suffix,
and the middle part shifted by at most one position. These parts are hashed into signatures, and
only strings that share a signature are compared.

With three segments this is the pigeonhole filter of Li, Deng, Wang and Feng, "Pass-Join" (VLDB
2011). More segments produce more signatures but make each more selective, so that a common word no
longer creates a candidate pair. The segment count therefore grows with the block size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, expr, levenshtein, when

from fraudmart.operators.joins import lookup_join
from fraudmart.session import get_shuffle_partitions

MAX_EDITS = 2

# Maps the minimum block size to the number of segments per string.
SEGMENTS_BY_BLOCK_SIZE = {2: 3, 30: 6, 100_000: 12}

# (first excluded segment, second excluded segment, length difference, shift of the middle part)
SignatureCase = tuple[int, int, int, int]


def find_similar_pairs(
    df: DataFrame, text_col: str, block_cols: Sequence[str]
) -> DataFrame:
    """Return distinct pairs of similar strings per block, as ``text_a`` < ``text_b`` with their ``distance``.

    Strings must be unique within each block. An edit inserts, deletes or substitutes one code point.
    """
    tiers = (
        when(col("count") >= min_size, segments)
        for min_size, segments in SEGMENTS_BY_BLOCK_SIZE.items()
    )
    blocks_df = (
        df.groupBy(*block_cols)
        .count()
        .where("count > 1")
        .select(*block_cols, array_max(array(*tiers)).alias("_m"))
    )
    texts_df = lookup_join(
        df.select(*block_cols, col(text_col).alias("_text")),
        blocks_df,
        block_cols,
        "inner",
    )
    # Spark's size estimate misses the signature fan-out, so repartition and hint a merge join to avoid a broadcast.
    texts_df = texts_df.repartition(
        get_shuffle_partitions(df.sparkSession), "_text", *block_cols
    ).hint("merge")

    shorter_df = _build_signatures(
        texts_df, block_cols, _shorter_text_cases
    ).withColumnRenamed("_text", "_shorter")
    longer_df = _build_signatures(texts_df, block_cols, _longer_text_cases)
    is_canonical_pair = expr(
        "char_length(_shorter) < char_length(_text) OR _shorter < _text"
    )
    return (
        longer_df.join(shorter_df, ["_signature", *block_cols])
        .where(is_canonical_pair)
        .selectExpr(
            *block_cols,
            "least(_text, _shorter) AS text_a",
            "greatest(_text, _shorter) AS text_b",
        )
        .withColumn("distance", levenshtein("text_a", "text_b"))
        .where(col("distance") <= MAX_EDITS)
        .distinct()
    )


def _shorter_text_cases(segments: int) -> list[SignatureCase]:
    return [(first, second, 0, 0) for first, second in combinations(range(segments), 2)]


def _longer_text_cases(segments: int) -> list[SignatureCase]:
    return [
        (first, second, length_diff, shift)
        for first, second in combinations(range(segments), 2)
        for length_diff in range(MAX_EDITS + 1)
        for shift in (-1, 0, 1)
        if (shift == 0 if second == first + 1 else abs(length_diff - shift) <= 1)
    ]


def _build_signatures(
    df: DataFrame,
    block_cols: Sequence[str],
    get_cases: Callable[[int], list[SignatureCase]],
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {segments} THEN array({', '.join(f'struct{case}' for case in get_cases(segments))})"
        for segments in SEGMENTS_BY_BLOCK_SIZE.values()
    )
    exploded_df = df.selectExpr(
        "*", f"inline(CASE _m {when_clauses} END) AS (_i, _j, _extra, _shift)"
    )
    bounds = {"_head": "_i", "_from": "_i + 1", "_to": "_j", "_tail": "_j + 1"}
    signature_parts = "left(_text, _head), substr(_text, _from + _shift + 1, _to - _from), right(_text, _n - _tail)"
    return (
        exploded_df.withColumn("_n", expr("char_length(_text) - _extra"))
        .where("_n >= 0")
        .selectExpr(
            "*",
            *(
                f"int(bigint(_n) * ({segment}) DIV _m) AS {name}"
                for name, segment in bounds.items()
            ),
        )
        .selectExpr(
            *block_cols,
            "_text",
            f"xxhash64(_n, _i, _j, {signature_parts}) AS _signature",
        )
    )
