"""Mix sources by target weight into shuffled shards of fixed-length word blocks.

Each source's documents are concatenated and split into blocks. Each output shard samples a block
count per source, each source's draws are mapped to blocks through one pseudorandom permutation per
epoch, and blocks are joined to their slots by index. A source is therefore exhausted before any of it
repeats, and the result is deterministic for a given seed, regardless of partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    least,
    lit,
    pmod,
    regexp_replace,
    rtrim,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from fraudmart.llm.arrays import GOLDEN, concat_ranges, mix64
from fraudmart.llm.frames import (
    KEY_COLUMNS,
    join_results,
    quoted_col,
    select_keyed_text,
    materialise,
    make_text_udf,
)
from fraudmart.llm.text import count_words
from fraudmart.operators.joins import lookup_join, salted_lookup_join
from fraudmart.session import get_shuffle_partitions

Weights = Mapping[str | None, float]

# Capped because every source name is collected to the driver and three numbers per source are broadcast.
MAX_SOURCES = 1_000_000

# Zero-width match before each word except the first, so splitting preserves all whitespace.
_WORD_START_PATTERN = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
_OUTER_WHITESPACE_PATTERN = r"\A[\x20\x09-\x0D]+|(?<![\x20\x09-\x0D])[\x20\x09-\x0D]+\z"


@dataclass(frozen=True)
class MixPlan:
    """A sampling and packing plan for ``docs``.

    ``layout`` has one row per document segment in a block: the block's ``shard``, ``slot`` and ``epoch``, the
    segment's word offsets in the block (``place``) and in the document (``start``), and its ``length`` in words.
    """

    docs: DataFrame
    sizes: DataFrame
    layout: DataFrame
    id_col: str
    text_col: str

    def usage(self) -> DataFrame:
        """Return each document's id, ``source``, ``size``, ``source_size``, source ``target`` and words ``taken``."""
        sampled_counts = self.layout.groupBy(*KEY_COLUMNS).agg(
            F.sum("length").alias("taken")
        )
        usage = lookup_join(
            self.sizes, sampled_counts, KEY_COLUMNS, nulls_match=True
        ).fillna(0, ["taken"])
        return usage.select(
            col("id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            "taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks, with ``shard``, ``slot``, ``source``, ``epoch``, ``doc_ids`` and ``text``.

        Segments from different documents are separated by a line feed.
        """
        block_cols = ["shard", "slot", "source", "epoch"]
        doc_segments = self.layout.groupBy(*KEY_COLUMNS).agg(
            collect_list(struct(*block_cols, "place", "start", "length")).alias("uses")
        )
        sampled_docs = lookup_join(
            select_keyed_text(self.docs, self.id_col, self.text_col),
            doc_segments,
            KEY_COLUMNS,
            "inner",
            nulls_match=True,
        )
        segments = sampled_docs.select(
            "id", _words(col("text")).alias("words"), "uses"
        ).select("*", inline("uses"))
        segment = struct(
            "place",
            "id",
            _extract_word_span(col("words"), col("start"), col("length")).alias("text"),
        )
        blocks = segments.groupBy(*block_cols).agg(
            array_sort(collect_set(segment)).alias("pieces")
        )
        text = array_join("pieces.text", "\n")
        return blocks.select(
            *block_cols, col("pieces.id").alias("doc_ids"), text.alias("text")
        )

    def documents(self) -> DataFrame:
        """Return each row of ``docs`` once per epoch that samples it, with its text limited to the sampled words."""
        segments = array_sort(collect_list(struct("start", "length"))).alias("pieces")
        is_complete = (F.sum("length") == F.max("size")).alias("whole")
        doc_epochs = self.layout.groupBy(*KEY_COLUMNS, "epoch").agg(
            segments, is_complete
        )
        doc_samples = doc_epochs.groupBy(*KEY_COLUMNS).agg(
            collect_list(struct("pieces", "whole")).alias("uses")
        )
        joined, temp_col = join_results(
            self.docs, doc_samples, self.id_col, self.text_col
        )
        joined = joined.withColumn(temp_col, explode(col(temp_col)["uses"]))
        sample = col(temp_col)
        text = quoted_col(self.text_col)

        def concat_segments(words: Column) -> Column:
            segment_texts = transform(
                sample["pieces"],
                lambda segment: _extract_word_span(
                    words, segment["start"], segment["length"]
                ),
            )
            return array_join(segment_texts, "\n")

        partial_text = transform(array(_words(text)), concat_segments)[0]
        return joined.withColumn(
            self.text_col, when(sample["whole"], text).otherwise(partial_text)
        ).drop(temp_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of ``fraction`` times the corpus word count, matching the source weights as closely as possible.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the sources sorted by code
    point, nulls last. Each source is capped at ``max_epochs`` epochs, and the excess is redistributed by weight.
    Targets are rounded to the nearest word, so the last block of an epoch or of a source's quota may be partial.

    Null is a valid source, and sources without a weight are excluded. A null text has no words.
    Rows with the same id and text are treated as one document, assigned to the source that sorts first.
    """
    spark = docs.sparkSession
    word_count = make_text_udf(
        lambda: lambda texts: pa.array(count_words(texts)), "long"
    )(col("text"))
    texts = select_keyed_text(
        docs, id_col, text_col, quoted_col(source_col).cast("string").alias("source")
    )
    doc_sizes = (
        texts.select(*KEY_COLUMNS, "source", word_count.alias("size"))
        .groupBy(*KEY_COLUMNS, "size")
        .agg(F.min("source").alias("source"))
    )
    doc_sizes = materialise(doc_sizes, "sizes")

    source_sizes = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"{source_col} holds more than {MAX_SOURCES} sources; group them first"
        )
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = weights(sources) if callable(weights) else weights
    targets = allocate_capped_targets(
        source_sizes,
        weights,
        Fraction(fraction) * sum(source_sizes.values()),
        max_epochs,
    )
    source_stats = {
        "source": pa.array(sources, pa.string()),
        "number": np.arange(len(sources)),
        "source_size": np.array([source_sizes[source] for source in sources], np.int64),
        "target": np.array([float(targets[source]) for source in sources]),
    }
    doc_sizes = salted_lookup_join(
        doc_sizes,
        spark.createDataFrame(pa.table(source_stats)),
        "source",
        salt="id",
        nulls_match=True,
    )

    quotas = np.array([round(targets[source]) for source in sources], np.int64)
    slots = _assign_slots(
        spark, source_stats["source_size"], quotas, block_words, shard_blocks, seed
    )
    assigned_segments = lookup_join(
        _packed(doc_sizes, block_words, seed), slots, ["number", "block"], "inner"
    ).where("place < room")
    length = least("length", col("room") - col("place")).alias("length")
    layout = assigned_segments.select(
        "shard",
        "slot",
        "source",
        "epoch",
        "place",
        *KEY_COLUMNS,
        "size",
        "start",
        length,
    )
    return MixPlan(docs, doc_sizes, materialise(layout, "mix"), id_col, text_col)


def allocate_capped_targets(
    source_sizes: Mapping, weights: Weights, budget: Fraction, max_epochs: int
) -> dict:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    positive_weights = {
        source: Fraction(weights[source])
        for source in source_sizes
        if weights.get(source)
    }
    targets = dict.fromkeys(source_sizes, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights,
        key=lambda source: source_sizes[source] / positive_weights[source],
    ):
        targets[source] = min(
            budget * positive_weights[source] / remaining_weight,
            Fraction(max_epochs * source_sizes[source]),
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` defined by its key.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the result is in range.
    """
    results = indices.astype(np.uint64)
    limits = sizes.astype(np.uint64)
    half_widths = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(results))
    while len(pending):
        half_width = half_widths[pending]
        mask = (np.uint64(1) << half_width) - np.uint64(1)
        left = results[pending] >> half_width
        right = results[pending] & mask
        for round_index in range(6):
            left, right = (
                right,
                left
                ^ mix64((keys[pending] + np.uint64(round_index)) * GOLDEN + right)
                & mask,
            )
        results[pending] = left << half_width | right
        pending = pending[results[pending] >= limits[pending]]
    return results.astype(np.int64)


def count_shard_draws(
    draw_counts: np.ndarray, shard: int, shard_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of draws per source assigned to earlier shards, and the number assigned to ``shard``.

    Repeatedly bisects the shard range, splitting each source's remaining draws by multinomial sampling and
    resampling any overflow. Each task can thus compute its shard's counts independently, and they sum exactly.
    """
    low = 0
    high = math.ceil(draw_counts.sum() / shard_blocks)
    prior_counts = np.zeros_like(draw_counts)
    while high - low > 1:
        mid = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = np.zeros_like(draw_counts)
        while shortfall := (mid - low) * shard_blocks - left_counts.sum():
            remaining = draw_counts - left_counts
            left_counts += np.minimum(
                rng.multinomial(shortfall, remaining / remaining.sum()), remaining
            )
        if shard < mid:
            high, draw_counts = mid, left_counts
        else:
            low = mid
            prior_counts = prior_counts + left_counts
            draw_counts = draw_counts - left_counts
    return prior_counts, draw_counts


def _assign_slots(
    spark,
    source_sizes: np.ndarray,
    quotas: np.ndarray,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Assign each (``shard``, ``slot``) a source ``number``, ``epoch``, ``block`` and word capacity (``room``)."""
    source_sizes = np.maximum(source_sizes, 1)
    draw_counts = quotas // source_sizes * -(-source_sizes // block_words) + -(
        -(quotas % source_sizes) // block_words
    )
    broadcast_stats = spark.sparkContext.broadcast((source_sizes, quotas, draw_counts))

    def generate_slots(batches):
        source_sizes, quotas, draw_counts = broadcast_stats.value
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            prior_counts, counts = count_shard_draws(
                draw_counts, shard, shard_blocks, seed
            )
            source = np.repeat(np.arange(len(counts)), counts)
            size = source_sizes[source]
            epoch, block_index = np.divmod(
                concat_ranges(prior_counts, counts), -(-size // block_words)
            )
            capacity = np.minimum(
                quotas[source] - epoch * size - block_index * block_words, block_words
            )
            # Keep a source's partial block last, so the word count preceding any draw is known.
            is_full = block_index < size // block_words
            keys = mix64(
                mix64(source.astype(np.uint64) * GOLDEN + np.uint64(seed))
                + epoch.astype(np.uint64)
            )
            block_index[is_full] = permute(
                block_index[is_full], size[is_full] // block_words, keys[is_full]
            )
            slot = np.random.default_rng([seed, shard]).permutation(len(source))
            yield pa.record_batch(
                [
                    np.full(len(source), shard),
                    slot,
                    source,
                    epoch,
                    block_index,
                    capacity,
                ],
                ["shard", "slot", "number", "epoch", "block", "room"],
            )

    n_shards = math.ceil(draw_counts.sum() / shard_blocks)
    shards = spark.range(
        0, n_shards, 1, max(min(n_shards, get_shuffle_partitions(spark)), 1)
    )
    return shards.mapInArrow(
        generate_slots,
        "shard long, slot long, number long, epoch long, block long, room long",
    )


def _packed(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack each source's documents into blocks, returning one row per document segment.

    Word offsets use a two-level prefix sum, within and across hash buckets (``lane``), so no task sorts a whole source.
    """
    hashed = doc_sizes.where("size > 0").withColumn(
        "draw", xxhash64(lit(seed), *KEY_COLUMNS)
    )
    bucketed = hashed.withColumn(
        "lane", pmod("draw", ceil(sqrt(col("source_size") / block_words)))
    )
    buckets = bucketed.groupBy("number", "lane").agg(F.sum("size").alias("words"))
    bucket_start = F.sum("words").over(
        Window.partitionBy("number").orderBy("lane")
    ) - col("words")
    buckets = buckets.select("number", "lane", bucket_start.alias("lane_start"))
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy("number", "lane").orderBy("draw", *KEY_COLUMNS)
    ) - col("size")
    doc_offsets = lookup_join(
        bucketed.withColumn("in_lane", offset_in_bucket),
        buckets,
        ["number", "lane"],
        "inner",
    )
    doc_offsets = doc_offsets.selectExpr(
        *KEY_COLUMNS, "source", "number", "size", "lane_start + in_lane AS first"
    )
    block_expr = f"explode(sequence(first DIV {block_words}, (first + size - 1) DIV {block_words})) AS block"
    segments = doc_offsets.selectExpr("*", block_expr).selectExpr(
        "*",
        f"greatest(first - block * {block_words}, 0) AS place",
        f"greatest(block * {block_words} - first, 0) AS start",
    )
    return segments.selectExpr(
        "*", f"least(size - start, {block_words} - place) AS length"
    )


def _words(text: Column) -> Column:
    return split(
        regexp_replace(text, _OUTER_WHITESPACE_PATTERN, ""), _WORD_START_PATTERN
    )


def _extract_word_span(words: Column, start: Column, length: Column) -> Column:
    joined = array_join(F.slice(words, (start + 1).cast("int"), length.cast("int")), "")
    return rtrim(joined, lit(" \t\n\x0b\x0c\r"))
