"""Graph algorithms as joins and aggregations. Adjacency lists are never collected, and high-degree nodes are salted."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fraudmart.operators.joins import lookup_join, salted_lookup_join
from fraudmart.operators.skew import HotKeys
from fraudmart.session import checkpoint, materialize

_STEPS_PER_CHECKPOINT = 5
# With one hop, a star graph loses only half its leaves per step; with more, it contracts in a single step.
_HOPS_PER_STEP = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``a``, ``b``) with its ``component``, a representative node.

    Uses randomised contraction: each step draws a new pseudo-random ranking and merges every node into
    the minimum-rank node within a few hops. That removes a constant fraction of the nodes on average, so even
    a long chain takes a logarithmic number of steps (Bögeholz, Brand and Todor, "In-database connected
    component analysis", ICDE 2020). The per-step mappings are then composed in reverse order.
    """
    edges, mappings = materialize(edges, "edges"), []
    for step in count():
        directed_edges, hot_nodes = _build_directed_edges(edges)
        mapping = materialize(
            _find_min_neighbours(directed_edges, hot_nodes, seed=step), "merges"
        )
        mappings.append(mapping)
        for endpoint, other_endpoint in ("ab", "ba"):
            edges = salted_lookup_join(
                edges,
                mapping,
                {endpoint: "node"},
                salt=other_endpoint,
                how="inner",
                hot=hot_nodes,
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        contracted_edges = (
            edges.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges = materialize(contracted_edges, "edges")
        if edges.isEmpty():
            break

    components = mappings.pop()
    for step, mapping in enumerate(reversed(mappings), 1):
        final_labels = components.selectExpr("node AS via", "component AS final")
        joined = salted_lookup_join(
            mapping, final_labels, {"component": "via"}, salt="node"
        )
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            components = checkpoint(components)
    return components


def _build_directed_edges(edges: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return both directions of each edge, and the hot nodes whose degree is too high for one task."""
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    return directed_edges, HotKeys.find(directed_edges, ["node"])


def _find_min_neighbours(
    directed_edges: DataFrame, hot_nodes: HotKeys, seed: int
) -> DataFrame:
    candidates = directed_edges.selectExpr(
        "node",
        "neighbour",
        f"struct(xxhash64({seed}, node) AS rank, node AS id) AS first",
    )
    for _ in range(_HOPS_PER_STEP):
        propagated = candidates.selectExpr(
            "explode(array(node, neighbour)) AS node", "first"
        )
        min_labels = propagated.groupBy("node").agg(F.min("first").alias("first"))
        candidates = salted_lookup_join(
            directed_edges,
            min_labels,
            "node",
            salt="neighbour",
            how="inner",
            hot=hot_nodes,
        )
    return min_labels.selectExpr("node", "first.id AS component")


def personalised_pagerank(
    edges: DataFrame, sources: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run personalised PageRank over distinct undirected ``edges`` (``a``, ``b``).

    Each ``node`` in ``sources`` starts with a score of 1. In each iteration, a node distributes a
    ``damping`` fraction of its score equally among its neighbours, and each source receives
    ``1 - damping``. Returns the ``score`` of every ``node`` that has an edge.
    """
    directed_edges, hot_nodes = _build_directed_edges(materialize(edges, "links"))
    degrees = directed_edges.groupBy("node").agg(F.count("*").alias("degree"))
    base_scores = lookup_join(
        degrees, sources.select("node").distinct().withColumn("base", lit(1.0)), "node"
    )
    nodes = materialize(base_scores.fillna(0.0, ["base"]), "nodes")
    restart_scores = nodes.select(
        "node", "degree", (col("base") * (1 - damping)).alias("score")
    )

    sum_aggs = F.sum("degree").alias("degree"), F.sum("score").alias("score")
    scores = nodes.withColumnRenamed("base", "score")
    for step in range(1, iterations + 1):
        contributions = scores.selectExpr(
            "node", f"{damping!r}D * score / degree AS score"
        )
        outgoing = salted_lookup_join(
            directed_edges,
            contributions,
            "node",
            salt="neighbour",
            how="inner",
            hot=hot_nodes,
        )
        incoming = outgoing.selectExpr("neighbour AS node", "0L AS degree", "score")
        scores = incoming.unionByName(restart_scores).groupBy("node").agg(*sum_aggs)
        if step % _STEPS_PER_CHECKPOINT == 0 and step < iterations:
            scores = checkpoint(scores)
    return scores.select("node", "score")
