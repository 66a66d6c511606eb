"""Exact top-k search by integer inner product, using block-max pruning.

Each vector component is treated as a term weight. Documents are split into blocks of consecutive
ids, and each block stores every term's minimum and maximum, which give a per-query upper bound on the
block's scores. A query visits blocks in descending order of that bound, scores each using its forward
index, and stops when the next bound is below its kth score (Mallia, Suel and Tonellotto, "Faster
Learned Sparse Retrieval with Block-Max Pruning", SIGIR 2024).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from fraudmart.llm.arrays import pad_rows, unpack_lists
from fraudmart.llm.frames import quoted_col, is_finite_vector, materialise
from fraudmart.session import get_shuffle_partitions

_QUERIES_PER_STEP = 128
_NO_SCORE = np.iinfo(np.int64).min


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``; return null if the vector is null or has a null or non-finite value."""
    return when(
        is_finite_vector(vector),
        transform(vector, lambda value: floor(scale * value.cast("double"))),
    )


def exact_top_k(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    exclude_own: bool = True,
    block_size: int = 32,
    shard_size: int = 16_384,
    group_size: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "weights",
) -> DataFrame:
    """Return the top ``k`` documents for each query as ``query_id``, ``rank``, the document id and ``score``.

    Both DataFrames contain an id and an integer array. Each task searches a shard of about ``shard_size``
    documents for a group of about ``group_size`` queries, so neither side is broadcast or has a size limit.

    Ties are broken by ascending id, and ``exclude_own`` skips the document with the same id as the query. Rows
    with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the smallest vector.
    Short vectors are zero-padded. An error is raised if the weights could overflow a 64-bit score.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def prepare_vectors(df: DataFrame, partition_size: int) -> tuple[DataFrame, int]:
        df = df.select(
            quoted_col(id_col).cast("long"), quoted_col(vector_col).cast("array<long>")
        ).toDF("id", "terms")
        df = df.where(col("id").isNotNull() & is_finite_vector(col("terms")))
        df = materialise(df.groupBy("id").agg(F.min("terms").alias("terms")), "vectors")
        return df, max(math.ceil(df.count() / partition_size), 1)

    def explode_partition_ids(n_partitions: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(n_partitions - 1)))

    def search_shard(query_group, shard):
        results = np.zeros((3, 0), np.int64)
        if len(query_group) and len(shard):
            shard = shard.sort_by("id")
            index = BlockIndex(
                shard["id"].to_numpy(),
                pad_rows(*unpack_lists(shard["terms"])),
                block_size,
            )
            ids = query_group["id"].to_numpy()
            weights = pad_rows(*unpack_lists(query_group["terms"]), index.n_terms)
            batches = (
                slice(start, start + _QUERIES_PER_STEP)
                for start in range(0, len(ids), _QUERIES_PER_STEP)
            )
            results = np.hstack(
                [
                    index.search(ids[batch], weights[batch], k, exclude_own)
                    for batch in batches
                ]
            )
        return pa.table(dict(zip(("query_id", "id", "score"), results)))

    (queries, n_groups), (documents, n_shards) = prepare_vectors(
        queries, group_size
    ), prepare_vectors(documents, shard_size)
    group_id = pmod(xxhash64("id"), lit(n_groups))
    queries = queries.withColumn("group", group_id).withColumn(
        "shard", explode_partition_ids(n_shards)
    )
    shard_id = pmod(xxhash64(floor(col("id") / block_size)), lit(n_shards))
    documents = documents.withColumn("shard", shard_id).withColumn(
        "group", explode_partition_ids(n_groups)
    )
    keys = ["shard", "group"]
    n_tasks = get_shuffle_partitions(documents.sparkSession)
    cogrouped = (
        queries.repartition(n_tasks, *keys)
        .groupBy(keys)
        .cogroup(documents.repartition(n_tasks, *keys).groupBy(keys))
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    top_k = candidates.withColumn("rank", rank).where(col("rank") <= k)
    return top_k.select("query_id", "rank", col("id").alias(id_col), "score")


class BlockIndex:
    """Per-block forward index over one shard's documents in id order, with each term's minimum and maximum weight."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, block_size: int):
        indices = np.arange(math.ceil(len(ids) / block_size) * block_size).reshape(
            -1, block_size
        )
        self.filled = indices < len(ids)
        self.ids = ids.take(indices, mode="clip")
        self.forward = weights.take(indices, axis=0, mode="clip")
        self.maxima, self.minima = self.forward.max(axis=1), self.forward.min(axis=1)
        self.n_terms = weights.shape[1]
        self.blocks_scored = 0
        self._narrow = self.forward.astype(np.float32)
        self._largest = np.abs(weights.astype(np.float64)).max(axis=0)

    def search(
        self, ids: np.ndarray, weights: np.ndarray, k: int, exclude_own: bool
    ) -> np.ndarray:
        """Return a three-row array of query ids, document ids and scores. Each iteration scores one block per active query."""
        weights = weights[:, : self.n_terms]
        max_abs_score = (np.abs(weights.astype(np.float64)) @ self._largest).max()
        if max_abs_score >= 2**63 * 0.999:
            raise OverflowError(
                "the weights are so large that scores might not fit 64 bits"
            )
        # Single precision is exact for integers up to 2**24, and much faster.
        forward = self._narrow if max_abs_score < 2**24 else self.forward
        weights, maxima, minima = (
            values.astype(forward.dtype)
            for values in (weights, self.maxima, self.minima)
        )
        upper_bounds = (
            weights.clip(min=0) @ maxima.T + weights.clip(max=0) @ minima.T
        ).astype(np.int64)

        top_scores = np.full((len(ids), k), _NO_SCORE)
        top_ids = np.zeros((len(ids), k), np.int64)
        active = np.arange(len(ids))
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            active = active[
                upper_bounds[active, blocks[active]] >= top_scores[active, -1]
            ]
            if not len(active):
                break
            blocks = blocks[active]
            self.blocks_scored += len(blocks)
            scores = (forward[blocks] @ weights[active, :, None])[..., 0].astype(
                np.int64
            )
            can_improve = scores.max(axis=1) >= top_scores[active, -1]
            rows = active[can_improve]
            blocks = blocks[can_improve]
            scores = scores[can_improve]
            scores[
                ~self.filled[blocks]
                | exclude_own & (self.ids[blocks] == ids[rows, None])
            ] = _NO_SCORE
            scores = np.hstack([top_scores[rows], scores])
            doc_ids = np.hstack([top_ids[rows], self.ids[blocks]])
            order = np.lexsort((doc_ids, ~scores), axis=1)[:, :k]
            top_scores[rows], top_ids[rows] = np.take_along_axis(
                scores, order, 1
            ), np.take_along_axis(doc_ids, order, 1)
        has_score = top_scores != _NO_SCORE
        return np.array(
            [ids[np.nonzero(has_score)[0]], top_ids[has_score], top_scores[has_score]]
        )
