"""Approximate nearest neighbours by Euclidean distance, using beam search over an NN-descent graph.

The graph is built as in Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for
Generic Similarity Measures" (WWW 2011): a local join compares the forward and reverse neighbours of a node
pairwise, and each keeps its nearest candidates. A single graph covers all vectors. Its nodes are
hash-partitioned into cells of bounded size for updates and searches, so no task holds more than one cell at a time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    exists,
    explode,
    expr,
    first,
    get,
    inline,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from fraudmart.llm.arrays import (
    lengths_to_offsets,
    owners,
    pack_lists,
    pad_rows,
    concat_ranges,
    find_run_offsets,
    unpack_lists,
    rebatch_by_group,
)
from fraudmart.llm.frames import quoted_col, is_finite_vector, materialise
from fraudmart.operators.frames import union_all
from fraudmart.operators.joins import lookup_join, salted_lookup_join
from fraudmart.operators.skew import HotKeys
from fraudmart.session import get_shuffle_partitions

_ENTRY_POINTS = 64
# The initial graph links each node to its nearest few in each of several random groups.
_RANDOM_GROUPS = 4
_QUERIES_PER_GROUP = 64
# Target load per lane (a cell's salt bucket) and the overhead of each request's query vector, both in node visits.
_LANE_LOAD, _REQUEST_COST = 1 << 20, 64

_GRAPH_SCHEMA = "node long, vector array<float>, neighbours array<long>, distances array<float>, fresh array<boolean>"
_VISITS_SCHEMA = "visits array<struct<cell: long, nodes: array<long>>>"
_BEAMS_SCHEMA = f"query long, vector array<float>, nodes array<long>, distances array<double>, {_VISITS_SCHEMA}"


@dataclass(frozen=True)
class NeighbourIndex:
    """A k-NN index: ``graph`` holds each distinct vector's ``node`` and ``links``; ``members`` maps rows to nodes."""

    graph: DataFrame
    members: DataFrame
    n_cells: int


def build_index(
    vectors: DataFrame,
    degree: int = 24,
    max_iterations: int = 12,
    tolerance: float = 0.05,
    cell_size: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> NeighbourIndex:
    """Build an index linking each distinct vector to its ``degree`` nearest and up to as many reverse neighbours.

    Iteration stops once the fraction of links replaced is at most ``tolerance``. Equal vectors share a node.
    Rows whose id is null, or whose vector is null, zero or contains a null or non-finite value, are dropped.
    Rows are deduplicated by id, keeping the smallest vector in sort order. Short vectors are zero-padded.
    """
    members = materialise(_prepare_vectors(vectors, id_col, vector_col), "members")
    points = members.groupBy("node").agg(
        first("vector").cast("array<float>").alias("vector")
    )
    edge_cols = {
        "neighbours": "array<long>",
        "distances": "array<float>",
        "fresh": "array<boolean>",
    }
    graph = materialise(
        points.withColumns(
            {name: array().cast(dtype) for name, dtype in edge_cols.items()}
        ),
        "graph",
    )
    n_nodes = graph.count()
    n_cells = max(math.ceil(n_nodes / cell_size), 1)

    n_groups = max(n_nodes // degree, 1)
    seeds = map(lit, range(_RANDOM_GROUPS))
    group_ids = (
        xxhash64(seed, _assign_cell(xxhash64(seed, "node"), n_groups)) for seed in seeds
    )
    random_groups = graph.select(
        explode(array(*group_ids)).alias("pivot"), "node", lit(True).alias("fresh")
    )
    k_per_group = math.ceil(degree / min(_RANDOM_GROUPS, n_groups))
    graph = random_graph = _run_nn_descent_step(
        graph, random_groups, n_cells, degree, k_per_group
    )[0]
    for _ in range(max_iterations):
        graph, n_replaced = _run_nn_descent_step(
            graph, _build_neighbourhoods(graph, degree), n_cells, degree, degree
        )
        if n_replaced <= tolerance * degree * n_nodes:
            break

    # Keep a few long-range links from the random graph so that a search can escape a tight cluster.
    long_links = random_graph.selectExpr(
        "node AS pivot",
        f"explode(slice(reverse(neighbours), 1, {_RANDOM_GROUPS})) AS node",
    )
    links = (
        _build_neighbourhoods(graph, degree)
        .drop("fresh")
        .union(long_links)
        .groupBy("pivot")
        .agg(collect_set("node").alias("links"))
    )
    graph = lookup_join(graph.select("node", "vector"), links, {"node": "pivot"})
    return NeighbourIndex(materialise(graph, "graph"), members, n_cells)


def search_index(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    beam: int = 256,
    exclude_own: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate ``k`` nearest rows as ``query_id``, ``rank``, the row's id and ``score``.

    Each query keeps the ``beam`` nearest nodes seen so far and expands the newly added ones at each step,
    until the nearest quarter of the beam is unchanged. ``score`` is the exact distance in double precision.
    Ties go to the smaller id, and ``exclude_own`` excludes the row with the query's own id. Queries that
    :func:`build_index` would drop return no results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    beam = max(beam, 4 * (k + 1))
    queries = materialise(_prepare_vectors(queries, id_col, vector_col), "queries")
    n_queries = queries.count()
    entry_points = (
        index.graph.select("node")
        .orderBy("node")
        .limit(max(_ENTRY_POINTS, k + 1))
        .collect()
    )
    start_nodes = array_distinct(
        array("node", *(lit(node).cast("long") for (node,) in entry_points))
    )
    visits = transform(
        start_nodes,
        lambda node: struct(
            _assign_cell(node, index.n_cells).alias("cell"), array(node).alias("nodes")
        ),
    )
    beams = queries.select(
        col("id").alias("query"),
        col("vector").cast("array<float>"),
        array().cast("array<long>").alias("nodes"),
        array().cast("array<double>").alias("distances"),
        visits.alias("visits"),
    )

    finished, n_active = [beams.limit(0)], n_queries
    while n_active:
        beams, n_active = _run_beam_search_step(
            index, beams.where("size(visits) > 0"), n_active, beam
        )
        finished.append(beams.where("size(visits) = 0"))

    candidates = union_all(finished).select(
        "query", explode(F.slice("nodes", 1, 2 * (k + 1))).alias("node")
    )
    member_rank = row_number().over(Window.partitionBy("node").orderBy("id"))
    top_members = index.members.withColumn("place", member_rank).where(
        col("place") <= k + 1
    )
    candidates = salted_lookup_join(
        candidates, top_members, "node", salt="query", how="inner"
    )
    candidates = lookup_join(
        candidates, queries.selectExpr("id AS query", "vector AS asked"), "query"
    )
    squared_diffs = expr(
        "zip_with(asked, vector, (a, b) -> pow(coalesce(a, 0D) - coalesce(b, 0D), 2))"
    )
    scored = candidates.withColumn(
        "score", sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    )
    scored = scored.where("id != query") if exclude_own else scored
    ranked = scored.withColumn(
        "rank", row_number().over(Window.partitionBy("query").orderBy("score", "id"))
    )
    top_k = ranked.where(col("rank") <= k)
    return top_k.select(
        col("query").alias("query_id"), "rank", col("id").alias(id_col), "score"
    )


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        quoted_col(id_col).cast("long"), quoted_col(vector_col).cast("array<double>")
    ).toDF("id", "vector")
    vector = col("vector")
    df = df.where(
        col("id").isNotNull()
        & is_finite_vector(vector)
        & exists(vector, lambda value: value != 0)
    )
    return (
        df.groupBy("id")
        .agg(F.min(vector).alias("vector"))
        .withColumn("node", xxhash64("vector"))
    )


def _assign_cell(node: Column | str, n_cells: int) -> Column:
    return pmod(node, lit(n_cells))


def _cogroup_apply(
    keys: list[str], left: DataFrame, right: DataFrame, func, schema: str
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``func``, fixing the partition count as the work is too CPU-heavy to coalesce."""
    n_partitions = get_shuffle_partitions(left.sparkSession)
    left, right = (
        df.toDF(*df.columns).repartition(n_partitions, *keys).groupBy(*keys)
        for df in (left, right)
    )
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Pair each ``pivot`` with its neighbours and its ``degree`` nearest reverse neighbours."""
    edges = graph.select("node", inline(arrays_zip("neighbours", "distances", "fresh")))
    rank = row_number().over(
        Window.partitionBy("neighbours").orderBy("distances", "node")
    )
    reverse_edges = edges.withColumn("place", rank).where(col("place") <= degree)
    forward_edges = edges.selectExpr("node AS pivot", "neighbours AS node", "fresh")
    return forward_edges.union(
        reverse_edges.selectExpr("neighbours AS pivot", "node", "fresh")
    )


def _run_nn_descent_step(
    graph: DataFrame, groups: DataFrame, n_cells: int, degree: int, k_per_group: int
) -> tuple[DataFrame, int]:
    """Run a local join within each pivot group, and return the updated graph and the number of links replaced."""
    hot_keys = HotKeys.find(graph.select(explode("neighbours").alias("node")), ["node"])
    radius = coalesce(get("distances", degree - 1), lit(math.inf).cast("float")).alias(
        "radius"
    )
    members = salted_lookup_join(
        groups,
        graph.select("node", "vector", radius),
        "node",
        salt="pivot",
        hot=hot_keys,
    )
    members = members.repartition(
        get_shuffle_partitions(graph.sparkSession), "pivot"
    ).sortWithinPartitions("pivot")

    def run_local_join(batches):
        for batch, _ in rebatch_by_group(batches, "pivot"):
            yield _propose_neighbours(batch, k_per_group)

    candidates = members.mapInArrow(
        run_local_join, "node long, neighbours array<long>, distances array<float>"
    )
    inputs = (
        df.withColumn("cell", _assign_cell("node", n_cells))
        for df in (graph, candidates)
    )
    updated = _cogroup_apply(
        ["cell"], *inputs, partial(_update_neighbours, degree=degree), _GRAPH_SCHEMA
    )
    observation = Observation()
    n_replaced = F.sum(size(array_remove("fresh", False))).alias("replaced")
    return (
        materialise(updated.observe(observation, n_replaced), "graph"),
        observation.get["replaced"] or 0,
    )


def _top_k_indices(
    rows: np.ndarray, candidates: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return indices of each row's ``k`` nearest ``candidates`` (first occurrences only), sorted by row and distance."""
    candidates = np.unique(candidates, return_inverse=True)[1]
    indices = np.unique(rows.astype(np.int64) << 32 | candidates, return_index=True)[1]
    distance_bits = distances[indices].astype(np.float32).view(np.uint32)
    indices = indices[
        np.argsort(rows[indices].astype(np.int64) << 32 | distance_bits, kind="stable")
    ]
    return indices[concat_ranges(0, np.diff(find_run_offsets(rows[indices]))) < k]


def _propose_neighbours(members: pa.RecordBatch, k_per_group: int) -> pa.RecordBatch:
    """Compare each pivot group's members pairwise, and return each one's nearest candidates within its ``radius``."""
    pivots, nodes, is_new, radii = (
        members[name].to_numpy(False) for name in ("pivot", "node", "fresh", "radius")
    )
    vectors = pad_rows(*unpack_lists(members["vector"]))
    order = np.lexsort((~is_new, nodes, pivots))
    order = order[
        np.append(True, (np.diff(pivots[order]) != 0) | (np.diff(nodes[order]) != 0))
    ]
    offsets = find_run_offsets(pivots[order])
    groups = pad_rows(order, offsets, fill=-1)
    is_new = pad_rows(is_new[order], offsets, fill=False)
    groups = groups[is_new.any(axis=1)]
    is_new = is_new[is_new.any(axis=1)]

    # Centre each group on one member to limit precision loss in the dot products of vectors far from the origin.
    centred = vectors[groups] - vectors[groups[:, :1]]
    sq_norms = np.einsum("ijk,ijk->ij", centred, centred)
    sq_norms[groups < 0] = np.inf
    distances = (
        sq_norms[:, :, None]
        + sq_norms[:, None]
        - 2 * (centred @ np.ascontiguousarray(centred.mT))
    )
    np.einsum("ijj->ij", distances)[:] = np.inf
    is_candidate = (distances < radii[groups][:, :, None]) & (
        is_new[:, :, None] | is_new[:, None]
    )
    if k_per_group < groups.shape[1]:
        is_candidate &= (
            distances
            <= np.partition(distances, k_per_group - 1)[:, :, k_per_group - 1, None]
        )
    group_idx, _, candidate_idx = np.nonzero(is_candidate)
    counts = is_candidate.sum(axis=2)
    columns = {
        "neighbours": nodes[groups[group_idx, candidate_idx]],
        "distances": distances[is_candidate].clip(min=0),
    }
    columns = {
        name: pack_lists(values, lengths_to_offsets(counts[counts > 0]))
        for name, values in columns.items()
    }
    return pa.record_batch({"node": nodes[groups[counts > 0]]} | columns)


def _update_neighbours(cell: pa.Table, offers: pa.Table, degree: int) -> pa.Table:
    """Merge candidate ``offers`` into a cell, keeping each node's ``degree`` nearest and marking new ones ``fresh``."""
    cell = cell.sort_by("node")
    nodes = cell["node"].to_numpy()
    combined = pa.concat_tables(
        [table.select(["node", "neighbours", "distances"]) for table in (cell, offers)]
    )
    candidates, offsets = unpack_lists(combined["neighbours"])
    distances = unpack_lists(combined["distances"])[0]
    rows = np.searchsorted(nodes, combined["node"].to_numpy())[owners(offsets)]
    top_idx = _top_k_indices(rows, candidates, distances, degree)
    columns = {
        "neighbours": candidates[top_idx],
        "distances": distances[top_idx],
        "fresh": top_idx >= offsets[len(cell)],
    }
    node_offsets = lengths_to_offsets(np.bincount(rows[top_idx], minlength=len(nodes)))
    columns = {
        name: pack_lists(values, node_offsets) for name, values in columns.items()
    }
    return pa.table({"node": nodes, "vector": cell["vector"]} | columns)


def _run_beam_search_step(
    index: NeighbourIndex, beams: DataFrame, n_queries: int, beam: int
) -> tuple[DataFrame, int]:
    """Run the pending visits, and return the updated beams and the number of queries still active."""
    # Many queries may hit the same cell, so salt its requests into lanes by load and replicate the cell to each lane.
    requests = beams.select(
        "query", "vector", get("distances", beam - 1).alias("radius"), inline("visits")
    )
    lane_counts = requests.groupBy("cell").agg(
        ceil(F.sum(size("nodes") + _REQUEST_COST) / _LANE_LOAD).alias("lanes")
    )
    requests = salted_lookup_join(requests, lane_counts, "cell", salt="query")
    requests = requests.withColumn("lane", pmod(xxhash64("query"), "lanes"))
    cells = lookup_join(
        index.graph.withColumn("cell", _assign_cell("node", index.n_cells)),
        lane_counts,
        "cell",
        "inner",
    )
    cells = cells.withColumn("lane", expr("explode(sequence(0L, lanes - 1))"))
    schema = "query long, nodes array<long>, distances array<double>, links array<array<long>>"
    answers = _cogroup_apply(
        ["cell", "lane"],
        requests.drop("lanes"),
        cells,
        partial(_visit_nodes, beam=beam),
        schema,
    )

    group_id = _assign_cell(
        xxhash64("query"), math.ceil(n_queries / _QUERIES_PER_GROUP)
    )
    inputs = (
        df.withColumn("group", group_id) for df in (beams.drop("visits"), answers)
    )
    updated = _cogroup_apply(
        ["group"],
        *inputs,
        partial(_update_beams, beam=beam, n_cells=index.n_cells),
        _BEAMS_SCHEMA,
    )
    observation = Observation()
    updated = updated.observe(observation, count_if(size("visits") > 0).alias("active"))
    return materialise(updated, "beams"), observation.get["active"]


def _visit_nodes(requests: pa.Table, cell: pa.Table, beam: int) -> pa.Table:
    """Return the requested nodes of one cell that are close enough to enter each query's beam, with their links."""
    cell = cell.sort_by("node")
    nodes = cell["node"].to_numpy()
    vectors = unpack_lists(cell["vector"])
    query_vectors = pad_rows(
        *unpack_lists(requests["vector"]), np.diff(vectors[1]).max(initial=0)
    ).astype(np.float64)
    vectors = pad_rows(*vectors, query_vectors.shape[1])
    requested_nodes, offsets = unpack_lists(requests["nodes"])
    in_cell = np.isin(requested_nodes, nodes)
    rows = owners(offsets)[in_cell]
    node_idx = np.searchsorted(nodes, requested_nodes[in_cell])

    distances = np.zeros(len(rows))
    for start in range(0, len(rows), 2048):
        chunk = slice(start, start + 2048)
        differences = query_vectors[rows[chunk]] - vectors[node_idx[chunk]]
        distances[chunk] = np.einsum("ij,ij->i", differences, differences)
    nearby_idx = np.flatnonzero(
        ~(distances > requests["radius"].fill_null(math.inf).to_numpy()[rows])
    )
    top_idx = nearby_idx[
        _top_k_indices(
            rows[nearby_idx], node_idx[nearby_idx], distances[nearby_idx], beam
        )
    ]
    request_offsets = lengths_to_offsets(
        np.bincount(rows[top_idx], minlength=len(requests))
    )
    links = cell["links"].combine_chunks().take(node_idx[top_idx])
    columns = {
        "nodes": nodes[node_idx[top_idx]],
        "distances": distances[top_idx],
        "links": links,
    }
    columns = {
        name: pack_lists(values, request_offsets) for name, values in columns.items()
    }
    return pa.table({"query": requests["query"]} | columns)


def _update_beams(
    beams: pa.Table, answers: pa.Table, beam: int, n_cells: int
) -> pa.Table:
    """Merge ``answers`` into the beams, and queue visits to the neighbours of newly added nodes, grouped by cell."""
    beams = beams.sort_by("query")
    queries = beams["query"].to_numpy()
    (existing, beam_offsets), (candidates, answer_offsets) = unpack_lists(
        beams["nodes"]
    ), unpack_lists(answers["nodes"])
    nodes = np.concatenate([existing, candidates])
    distances = np.concatenate(
        [unpack_lists(table["distances"])[0] for table in (beams, answers)]
    )
    rows = np.concatenate(
        [
            owners(beam_offsets),
            np.searchsorted(queries, answers["query"].to_numpy())[
                owners(answer_offsets)
            ],
        ]
    )
    top_idx = _top_k_indices(rows, nodes, distances, beam)
    query_offsets = lengths_to_offsets(
        np.bincount(rows[top_idx], minlength=len(queries))
    )
    links, link_offsets = unpack_lists(answers["links"].combine_chunks().flatten())

    frontiers = []
    for idx in np.split(top_idx, query_offsets[1:-1]):
        new_idx = (
            idx[idx >= len(existing)] - len(existing)
            if (idx[: beam // 4] >= len(existing)).any()
            else idx[:0]
        )
        frontier = np.sort(
            links[concat_ranges(link_offsets[new_idx], np.diff(link_offsets)[new_idx])]
        )
        frontier = frontier[find_run_offsets(frontier)[:-1]]
        frontier = frontier[~np.isin(frontier, nodes[idx], assume_unique=True)]
        frontiers.append(frontier[np.argsort(frontier % n_cells)])
    frontier = np.concatenate(frontiers)
    query_idx = owners(lengths_to_offsets([len(part) for part in frontiers]))
    visit_offsets = find_run_offsets(query_idx * n_cells + frontier % n_cells)
    visits = pa.record_batch(
        {
            "cell": frontier[visit_offsets[:-1]] % n_cells,
            "nodes": pack_lists(frontier, visit_offsets),
        }
    )
    n_visits = np.bincount(query_idx[visit_offsets[:-1]], minlength=len(queries))
    columns = {
        "query": queries,
        "vector": beams["vector"],
        "nodes": pack_lists(nodes[top_idx], query_offsets),
        "distances": pack_lists(distances[top_idx], query_offsets),
        "visits": pack_lists(visits.to_struct_array(), lengths_to_offsets(n_visits)),
    }
    return pa.table(columns)
