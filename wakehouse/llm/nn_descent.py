"""Build an approximate k-nearest-neighbour graph with NN-descent, which uses neighbours of neighbours as candidates.

Starting from random edges, each pass joins every node's vector to its forward and reverse neighbours. Nodes with a
common neighbour are compared (the local join), and each keeps its nearest candidates so far. See Dong, Charikar and
Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures" (2011).

The graph is split into shards of bounded size with no cross-shard edges. A search can therefore traverse a shard in
one task's memory instead of shuffling at every hop, and recall does not degrade as the table grows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakehouse.llm.arrays import build_struct_lists, sizes_to_offsets, find_runs, spread
from wakehouse.llm.corpus import Workspace, deduplicate_by_key
from wakehouse.sources.scratch import checkpoint

# Local joins are grouped into blocks of nodes so that a vector is shuffled once per block rather than once per edge.
_BLOCK_NODES = 4_096
_MAX_BATCH_ELEMENTS = 1 << 19
_NODE_KEY = ["shard", "slot"]


@dataclass(frozen=True)
class NeighbourGraph:
    """A sharded nearest-neighbour graph.

    `nodes` has one row per distinct `vector`, with its `shard`, `slot` (index within the shard), `links` (neighbour
    slots) and `ids`. A search returns at most `max_results` rows, so only the smallest ids are stored for duplicate
    vectors.
    """

    nodes: DataFrame
    shards: int
    max_results: int


def select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` for each row with a finite, non-zero `embedding`.

    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the maximum vector. Floats are not
    widened until a task computes with them, which halves their shuffle size; other numeric types are cast to double.
    """
    element_type = (
        "float" if dict(rows.dtypes)["embedding"] == "array<float>" else "double"
    )
    vectors = rows.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS array<{element_type}>) AS vector",
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return deduplicate_by_key(
        vectors.where(f"{is_finite} AND exists(vector, x -> x <> 0)"),
        "vec_id",
        "vector",
    )


def build_graph(
    rows: DataFrame,
    degree: int = 24,
    max_results: int = 10,
    shard_size: int = 16_384,
    max_passes: int = 8,
    min_improvement: float = 0.01,
) -> NeighbourGraph:
    """Build a Euclidean nearest-neighbour graph over the vectors returned by `select_valid_vectors`.

    Each node searches for its `degree` nearest neighbours. Iteration stops early once a pass reduces the mean distance
    to the farthest of them by less than the fraction `min_improvement`. A task holds up to about `shard_size` vectors.
    Duplicate vectors share one node, and vectors of different dimensions are never compared.
    """
    with Workspace(rows.sparkSession) as work:
        row_num = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
        ranked = (
            select_valid_vectors(rows)
            .withColumn("copy", row_num)
            .where(F.col("copy") <= max_results + 1)
        )
        distinct, metrics = work.keep_and_measure(
            ranked.groupBy("vector").agg(F.collect_list("vec_id").alias("ids"))
        )
        n_shards = max(math.ceil(metrics["rows"] / shard_size), 1)
        shard_window = Window.partitionBy("shard").orderBy(
            F.hash("vector"), F.array_min("ids")
        )
        full_shard_window = shard_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        nodes = work.keep(
            distinct.withColumn(
                "shard",
                F.expr(
                    f"size(vector) * {n_shards}L + pmod(xxhash64(vector), {n_shards})"
                ),
            )
            .withColumn("slot", F.row_number().over(shard_window) - 1)
            .withColumn("slots", F.count("*").over(full_shard_window).cast("int"))
        )

        seed_links = f"transform(sequence(1, {degree}), draw -> pmod(IF(draw = 1, slot + 1, hash(slot, draw)), slots))"
        graph = nodes.selectExpr(
            *_NODE_KEY,
            f"array_distinct({seed_links}) AS nearest",
            "double(NULL) AS reach",
        )
        mean_radius = math.inf
        for _ in range(max_passes):
            graph, metrics = work.keep_and_measure(
                _run_descent_pass(nodes, graph, degree), reach=F.avg(F.sqrt("reach"))
            )
            mean_radius, prev_radius = metrics["reach"], mean_radius
            if (
                mean_radius is None
                or mean_radius >= (1 - min_improvement) * prev_radius
            ):
                break
        linked_nodes = nodes.join(_symmetrize_links(graph), _NODE_KEY).select(
            *_NODE_KEY, "links", "ids", "vector"
        )
        return NeighbourGraph(checkpoint(linked_nodes), n_shards, max_results)


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )


def _symmetrize_links(graph: DataFrame) -> DataFrame:
    """Return each node's `links`: the node itself plus its forward and reverse neighbours."""
    forward = graph.selectExpr(
        *_NODE_KEY, "array_append(nearest, slot) AS links", "reach"
    )
    reverse = graph.selectExpr(
        "shard",
        "explode(nearest) AS other",
        "array(slot) AS links",
        "double(NULL) AS reach",
    )
    links = F.array_distinct(F.flatten(F.collect_list("links")))
    return (
        forward.union(reverse)
        .groupBy(*_NODE_KEY)
        .agg(links.alias("links"), F.max("reach").alias("reach"))
    )


def _run_descent_pass(nodes: DataFrame, graph: DataFrame, degree: int) -> DataFrame:
    """Run one NN-descent pass, returning each node's `nearest` neighbours and `reach`.

    `reach` is the squared distance to the `degree`-th neighbour, the threshold for accepting new candidates.
    """
    block_col = F.expr(
        f"explode(array_distinct(transform(links, link -> link DIV {_BLOCK_NODES}))) AS block"
    )
    members = nodes.join(_symmetrize_links(graph), _NODE_KEY).select(
        *_NODE_KEY, "vector", "links", "reach", block_col
    )
    candidates = members.groupBy("shard", "block").applyInArrow(
        lambda block: _local_join(block, degree),
        "shard long, slot int, offers array<struct<gap: float, slot: int>>",
    )
    return (
        candidates.groupBy(*_NODE_KEY)
        .agg(F.sort_array(F.flatten(F.collect_list("offers"))).alias("offers"))
        .withColumn("nearest", F.slice(F.array_distinct("offers.slot"), 1, degree))
        .withColumn("farthest", F.get("nearest", degree - 1))
        .selectExpr(
            *_NODE_KEY,
            "nearest",
            "double(offers[array_position(offers.slot, farthest) - 1].gap) AS reach",
        )
    )


def _local_join(nodes: pa.Table, degree: int) -> pa.Table:
    """Compare the neighbours of each pivot node in a block pairwise, and return each node's nearest candidates."""
    nodes = nodes.sort_by("slot")
    slots = nodes["slot"].to_numpy()
    vectors = to_matrix(nodes["vector"])
    thresholds = nodes["reach"].fill_null(np.inf).to_numpy().copy()
    groups = _build_candidate_groups(nodes, 2 * degree + 1)
    top_k = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))
    pending, batch_size = [], max(
        _MAX_BATCH_ELEMENTS
        // (groups.shape[1] * max(vectors.shape[1], groups.shape[1])),
        1,
    )
    for offset in range(0, len(groups), batch_size):
        batch = groups[offset : offset + batch_size]
        # Centre the vectors on the pivot to preserve precision for small distances.
        centred = vectors[batch] - vectors[batch[:, :1]]
        sq_dists = centred @ centred.transpose(0, 2, 1)
        sq_norms = sq_dists.diagonal(axis1=1, axis2=2).copy()
        sq_dists *= -2
        sq_dists += sq_norms[:, :, None]
        sq_dists += sq_norms[:, None, :]
        is_neighbour = batch != batch[:, :1]
        mask = (
            sq_dists < np.where(is_neighbour, thresholds[batch], -np.inf)[:, :, None]
        ) & is_neighbour[:, None, :]
        # Always include the pivot as a candidate so that an edge is only dropped in favour of a better one.
        mask[:, :, 0] = is_neighbour
        mask &= ~np.eye(batch.shape[1], dtype=bool)
        group, src, dst = np.unravel_index(np.flatnonzero(mask), mask.shape)
        pending.append(
            (
                batch[group, src],
                batch[group, dst],
                np.abs(sq_dists[group, src, dst]).astype(np.float32),
            )
        )
        if sum(
            len(part[0]) for part in pending
        ) > _MAX_BATCH_ELEMENTS or offset + batch_size >= len(groups):
            top_k, pending = (
                _top_k_neighbours(*map(np.concatenate, zip(top_k, *pending)), degree),
                [],
            )
            starts, sizes = find_runs(top_k[0])
            kth_idx = (starts + degree - 1)[sizes == degree]
            thresholds[top_k[0][kth_idx]] = np.minimum(
                thresholds[top_k[0][kth_idx]], top_k[2][kth_idx]
            )
    candidates = build_struct_lists(
        np.bincount(top_k[0], minlength=len(slots)), gap=top_k[2], slot=slots[top_k[1]]
    )
    return pa.table({"shard": nodes["shard"], "slot": slots, "offers": candidates})


def _build_candidate_groups(nodes: pa.Table, group_size: int) -> np.ndarray:
    """Split each pivot's neighbours into fixed-size groups of row indices, prefixed and padded with the pivot.

    A high-degree pivot gets multiple groups, so the cost is linear rather than quadratic in its degree.
    """
    slots = nodes["slot"].to_numpy()
    links = nodes["links"].combine_chunks()
    neighbours = np.repeat(np.arange(len(slots)), links.value_lengths().to_numpy())
    pivots = links.flatten().to_numpy()
    in_block = (pivots // _BLOCK_NODES == nodes["block"][0].as_py()) & (
        pivots != slots[neighbours]
    )
    order = np.argsort(pivots[in_block], kind="stable")
    neighbours = neighbours[in_block][order]
    pivots = np.searchsorted(slots, pivots[in_block][order])
    starts, sizes = find_runs(pivots)
    group_counts = -(-sizes // (group_size - 1))
    groups = np.repeat(
        np.repeat(pivots[starts], group_counts)[:, None], group_size, axis=1
    )
    positions = spread(sizes_to_offsets(group_counts)[:-1] * (group_size - 1), sizes)
    groups[positions // (group_size - 1), 1 + positions % (group_size - 1)] = neighbours
    return groups


def _top_k_neighbours(
    src: np.ndarray, dst: np.ndarray, sq_dists: np.ndarray, degree: int
) -> tuple[np.ndarray, ...]:
    """Return each source node's `degree` nearest distinct neighbours, sorted by source and distance."""
    edge_keys = src << 32 | dst
    order = np.argsort(edge_keys)
    starts, _ = find_runs(edge_keys[order])
    src = src[order[starts]]
    dst = dst[order[starts]]
    sq_dists = np.minimum.reduceat(sq_dists[order], starts)
    # Non-negative floats sort in the same order as their bit patterns.
    order = np.argsort(src << 32 | sq_dists.view(np.uint32))
    top_k_idx = order[spread(0, find_runs(src)[1]) < degree]
    return src[top_k_idx], dst[top_k_idx], sq_dists[top_k_idx]
