"""Cluster bucketed candidates into verified duplicate groups without enumerating all pairs in a bucket.

Every pair in a bucket is either compared or already known to be connected, so connectivity is
preserved. Each member is first compared with its bucket's pivot, which resolves a duplicate group of
any size in linear time. Only buckets with members that do not match the pivot need a second pass: they
are split into bounded-size tiles, where the unmatched members are compared with all other members.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    length,
    lit,
    struct,
    when,
)

from fraudmart.llm.arrays import rebatch_by_group
from fraudmart.llm.frames import materialise
from fraudmart.operators.graphs import connected_components
from fraudmart.operators.joins import lookup_join, salted_lookup_join
from fraudmart.session import get_shuffle_partitions

# Takes payloads and returns a function mapping (index, candidate indices) to a boolean mask of matching candidates.
Matcher = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]

# Approximate member and byte limits per lane (a hash partition of a bucket). A tile compares a pair of lanes.
LANE_MEMBERS = 512
_LANE_BYTES = 1 << 22
_INITIAL_BATCH_SIZE = 4


def find_verified_edges(
    members: DataFrame,
    load_payloads: Callable[[DataFrame], DataFrame],
    matcher: Matcher,
    lane_members: int = LANE_MEMBERS,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all matching pairs within buckets.

    ``members`` holds distinct (``bucket``, ``node``) rows, a bounded number per node, and is read
    more than once. ``load_payloads`` maps distinct ``node`` rows to rows of ``node`` and the
    binary ``payload`` that ``matcher`` compares.
    """
    pivot_pairs = _pair_with_pivots(members)
    nodes = pivot_pairs.select(explode(array("node", "pivot")).alias("node")).distinct()
    payloads = materialise(load_payloads(nodes), "payloads")
    pivot_results = _compare_with_pivots(pivot_pairs, payloads, matcher)
    tile_assignments = _assign_tiles(pivot_pairs, pivot_results, lane_members)
    pivot_edges = pivot_results.where("linked").selectExpr("pivot AS a", "node AS b")
    return pivot_edges.union(
        _compare_in_tiles(
            lookup_join(tile_assignments, payloads, "node", "inner"), matcher
        )
    )


def find_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge with its ``leader``, the minimum ``first`` in its connected component."""
    members = materialise(
        lookup_join(
            nodes.select("node", "first"), connected_components(edges), "node", "inner"
        ),
        "groups",
    )
    leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    return salted_lookup_join(members, leaders, "component", salt="node").select(
        "node", "leader"
    )


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    """Pair the ``pivot`` of each ``bucket`` with every other ``node`` in that bucket.

    The pivot is the member with the largest total bucket size, typically the original in a group of near duplicates.
    """
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    candidates = salted_lookup_join(
        members, bucket_sizes, "bucket", salt="node", how="inner"
    )
    candidates = materialise(
        candidates.withColumn(
            "company", F.sum("size").over(Window.partitionBy("node"))
        ),
        "members",
    )
    pivots = candidates.groupBy("bucket").agg(
        F.max(struct("company", "node"))["node"].alias("pivot")
    )
    pivot_pairs = salted_lookup_join(candidates, pivots, "bucket", salt="node").where(
        "node != pivot"
    )
    return materialise(pivot_pairs.select("bucket", "pivot", "node"), "spokes")


def _compare_with_pivots(
    pivot_pairs: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    @arrow_udf("boolean")
    def is_match(left: pa.Array, right: pa.Array) -> pa.Array:
        right_index = np.array([1])
        return pa.array(
            [
                matcher([a.as_py(), b.as_py()])(0, right_index)[0]
                for a, b in zip(left, right)
            ],
            pa.bool_(),
        )

    pairs = materialise(pivot_pairs.select("pivot", "node").distinct(), "pairs")
    pairs = salted_lookup_join(
        pairs,
        payloads.selectExpr("node AS pivot", "payload AS model"),
        "pivot",
        salt="node",
    )
    pivot_results = lookup_join(pairs, payloads, "node").select(
        "pivot",
        "node",
        is_match("model", "payload").alias("linked"),
        length("payload").alias("bytes"),
    )
    return materialise(pivot_results, "verdicts")


def _assign_tiles(
    pivot_pairs: DataFrame, pivot_results: DataFrame, lane_members: int
) -> DataFrame:
    """Return the ``tile`` and ``lane`` assignments of each ``node``, skipping pairs where both match the pivot."""

    def count_lanes(condition: Column) -> Column:
        required = greatest(
            count_if(condition) / lane_members,
            F.sum(when(condition, col("bytes"))) / _LANE_BYTES,
        )
        return ceil(required)

    unpooled = lookup_join(
        pivot_pairs, pivot_results, ["pivot", "node"], "inner"
    ).withColumn("pooled", lit(False))
    pooled = pivot_results.selectExpr(
        "*", "xxhash64(pivot) AS bucket", "true AS pooled"
    )
    candidates = materialise(unpooled.unionByName(pooled), "judged")
    bucket_stats = candidates.groupBy("pivot", "bucket", "pooled").agg(
        count_lanes(~col("linked")).alias("open_lanes"),
        count_lanes(col("linked")).alias("linked_lanes"),
        expr("double(count_if(NOT linked)) * (count(*) - 1) AS comparisons"),
    )
    # Duplicates tend to share many buckets, so pool buckets with the same pivot when that reduces comparisons.
    comparisons_saved = F.sum(expr("if(pooled, -comparisons, comparisons)")).over(
        Window.partitionBy("pivot")
    )
    selected_buckets = bucket_stats.withColumn("saving", comparisons_saved).where(
        "pooled = (saving > 0) AND comparisons > 0"
    )
    lane_counts = selected_buckets.select("bucket", "open_lanes", "linked_lanes")
    lane_assignments = salted_lookup_join(
        candidates, lane_counts, "bucket", salt="node", how="inner"
    ).selectExpr(
        "bucket",
        "node",
        "linked",
        "if(linked, open_lanes + pmod(xxhash64(node), linked_lanes), pmod(xxhash64(node), open_lanes)) AS lane",
        "explode(sequence(0L, open_lanes + if(linked, 0, linked_lanes) - 1)) AS facing",
    )
    return lane_assignments.selectExpr(
        "xxhash64(bucket, least(lane, facing), greatest(lane, facing)) AS tile",
        "lane",
        "facing",
        "node",
        "linked",
    )


def _compare_in_tiles(tile_assignments: DataFrame, matcher: Matcher) -> DataFrame:
    def find_tile_edges(batches):
        for batch, offsets in rebatch_by_group(batches, "tile"):
            lane, paired_lane, matches_pivot = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("lane", "facing", "linked")
            )
            edges = []
            for start, stop in pairwise(offsets.tolist()):
                if stop - start > 1:
                    tile = slice(start, stop)
                    match_candidates = matcher(batch["payload"][tile].to_pylist())
                    forest = _build_spanning_forest(
                        match_candidates,
                        lane[tile],
                        paired_lane[tile],
                        matches_pivot[tile],
                    )
                    edges += [(start + a, start + b) for a, b in forest]
            endpoints = np.array(edges, np.int64).reshape(-1, 2)
            yield pa.record_batch(
                {
                    "a": batch["node"].take(endpoints[:, 0]),
                    "b": batch["node"].take(endpoints[:, 1]),
                }
            )

    node_type = tile_assignments.schema["node"].dataType.simpleString()
    tiles = tile_assignments.repartition(
        get_shuffle_partitions(tile_assignments.sparkSession), "tile"
    ).sortWithinPartitions("tile", "lane")
    return tiles.mapInArrow(find_tile_edges, f"a {node_type}, b {node_type}")


def _build_spanning_forest(
    match_candidates,
    lane: np.ndarray,
    paired_lane: np.ndarray,
    matches_pivot: np.ndarray,
) -> list[tuple[int, int]]:
    """Return edges within one tile that each merge two separate components. Members must be sorted by lane."""
    indices = np.arange(len(lane))
    component = np.where(matches_pivot, -1, indices)
    forest = []
    for index in indices[lane <= paired_lane]:
        # One match connects a whole component, so test candidates in growing batches to skip redundant comparisons.
        pending = indices[(indices > index) & (lane == paired_lane[index])]
        batch_size = _INITIAL_BATCH_SIZE
        while len(pending := pending[component[pending] != component[index]]):
            candidates = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
            if len(matched := candidates[match_candidates(index, candidates)]):
                matched_components, first_indices = np.unique(
                    component[matched], return_index=True
                )
                component[np.isin(component, matched_components)] = component[index]
                forest += [(index, other) for other in matched[first_indices]]
    return forest
