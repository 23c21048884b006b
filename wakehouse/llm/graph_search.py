"""Answer approximate nearest-neighbour queries using greedy beam search over a `NeighbourGraph`.

Each (query block, shard) pair is processed in one task. A query keeps a beam of the nearest nodes visited so far and
expands the nearest unexpanded one until none remain. Near-duplicates would fill the beam and trap the search in a
local minimum, so a first pass collapses each near-duplicate cluster into one node, and a second pass searches within
the clusters.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakehouse.llm.arrays import (
    label_connected_components,
    sizes_to_offsets,
    find_runs,
    spread,
)
from wakehouse.llm.nn_descent import NeighbourGraph, to_matrix, select_valid_vectors

_QUERY_BATCH_SIZE = 64
# Use one entry point per this many nodes, plus one for each connected component of the shard.
_NODES_PER_ENTRY = 64
# Edges shorter than this fraction of the 75th-percentile edge length define the near-duplicate clusters.
_KNOT_SHARE = 0.25
_MAX_BATCH_ELEMENTS = 1 << 18
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "score": pa.float64(), "ids": pa.list_(pa.int64())}
)


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    count: int = 10,
    beam: int = 192,
    block_size: int = 16_384,
) -> DataFrame:
    """Find `count` approximate nearest neighbours for each (`vec_id`, `embedding`) query, excluding its own id.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the exact Euclidean distance. Ties are broken by the
    smaller id. A wider `beam` improves recall. Each task handles about `block_size` queries; the graph is shuffled
    once per block, so blocks should be as large as shards. Queries rejected by `select_valid_vectors`, or with no
    candidates of the same dimension, produce no rows. Other columns are ignored.
    """
    if count > graph.max_results:
        raise ValueError(f"The graph was built for at most {graph.max_results} results")
    valid_queries = select_valid_vectors(queries)
    num_blocks = max(math.ceil(valid_queries.count() / block_size), 1)
    num_shards = graph.shards
    valid_queries = valid_queries.withColumn(
        "block", F.expr(f"pmod(hash(vec_id), {num_blocks})")
    ).withColumn(
        "shard",
        F.expr(
            f"explode(sequence(size(vector) * {num_shards}L, size(vector) * {num_shards}L + {num_shards - 1}))"
        ),
    )
    nodes = graph.nodes.withColumn(
        "block", F.expr(f"explode(sequence(0, {num_blocks - 1}))")
    )
    shard_results = (
        nodes.groupBy("shard", "block")
        .cogroup(valid_queries.groupBy("shard", "block"))
        .applyInArrow(
            lambda shard, block: _search_shard(
                shard, block, count + 1, max(beam, count + 1)
            ),
            "query_id long, score double, ids array<long>",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    candidates = shard_results.withColumn("vec_id", F.explode("ids")).where(
        "vec_id <> query_id"
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= count
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, count: int, beam: int
) -> pa.Table:
    """Return the `count` nearest nodes found for each query, including ties at the cutoff."""
    if not nodes.num_rows or not queries.num_rows:
        return _RESULT_SCHEMA.empty_table()
    nodes = nodes.sort_by("slot")
    vectors = to_matrix(nodes["vector"])
    links = nodes["links"].combine_chunks()
    num_nodes = nodes.num_rows
    sources = np.repeat(np.arange(num_nodes), links.value_lengths())
    targets = links.flatten().to_numpy().astype(np.int64)
    sq_distances = _squared_distances(vectors, sources, vectors, targets)
    is_short_edge = sq_distances < _KNOT_SHARE**2 * np.quantile(sq_distances, 0.75)
    clusters = label_connected_components(
        num_nodes, sources[is_short_edge], targets[is_short_edge]
    )
    cluster_adjacency = _build_adjacency(
        num_nodes, clusters[sources], clusters[targets]
    )
    full_adjacency = _build_adjacency(num_nodes, sources, targets)
    entry_points = np.union1d(
        label_connected_components(num_nodes, sources, targets),
        clusters[: max(num_nodes // _NODES_PER_ENTRY, beam)],
    )

    results = []
    for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        search = _BatchedBeamSearch(
            vectors, to_matrix(batch["vector"]), beam, entry_points
        )
        search.walk(*cluster_adjacency)
        search.reopen(np.flatnonzero(np.bincount(clusters) > 1))
        search.walk(*full_adjacency)
        rows, cols = np.nonzero(
            (search.gaps <= search.gaps[:, :count][:, -1:]) & (search.best >= 0)
        )
        scores = np.sqrt(search.gaps[rows, cols])
        ids = nodes["ids"].take(search.best[rows, cols])
        results.append(
            pa.table(
                [batch["vec_id"].take(rows), scores, ids], _RESULT_SCHEMA.names
            ).cast(_RESULT_SCHEMA)
        )
    return pa.concat_tables(results)


def _build_adjacency(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate edges and return the adjacency lists in CSR format as `(offsets, targets)`."""
    sources, targets = np.divmod(np.sort(sources * num_nodes + targets), num_nodes)
    unique_indices, _ = find_runs(sources * num_nodes + targets)
    return (
        sizes_to_offsets(np.bincount(sources[unique_indices], minlength=num_nodes)),
        targets[unique_indices],
    )


class _BatchedBeamSearch:
    """Vectorized beam search. `best` holds each query's nearest nodes and `gaps` holds their squared distances."""

    def __init__(
        self,
        vectors: np.ndarray,
        queries: np.ndarray,
        width: int,
        entry_points: np.ndarray,
    ):
        self._vectors = vectors
        self._queries = queries
        self._width = width
        self._seen, self._left = np.zeros((2, len(queries), len(vectors)), bool)
        self.best = np.empty((len(queries), 0), np.int64)
        self.gaps = np.empty((len(queries), 0))
        self._visit(
            np.repeat(np.arange(len(queries)), len(entry_points)),
            np.tile(entry_points, len(queries)),
        )

    def walk(self, offsets: np.ndarray, targets: np.ndarray) -> None:
        """Traverse the graph until every node in every beam has been expanded."""
        while (
            unexpanded := (self.best >= 0)
            & ~np.take_along_axis(self._left, self.best, 1)
        ).any():
            query_indices = np.flatnonzero(unexpanded.any(axis=1))
            node_indices = self.best[
                query_indices, unexpanded[query_indices].argmax(axis=1)
            ]
            self._left[query_indices, node_indices] = True
            degrees = offsets[node_indices + 1] - offsets[node_indices]
            self._visit(
                np.repeat(query_indices, degrees),
                targets[spread(offsets[node_indices], degrees)],
            )

    def reopen(self, node_indices: np.ndarray) -> None:
        """Allow the given nodes to be expanded again."""
        self._left[:, node_indices] = False

    def _visit(self, query_indices: np.ndarray, node_indices: np.ndarray) -> None:
        unvisited = ~self._seen[query_indices, node_indices]
        query_indices = query_indices[unvisited]
        node_indices = node_indices[unvisited]
        self._seen[query_indices, node_indices] = True
        counts = np.bincount(query_indices, minlength=len(self._queries))
        cols = self.best.shape[1] + spread(0, counts)
        pad_shape = (len(counts), counts.max())
        candidates = np.hstack([self.best, np.full(pad_shape, -1)])
        sq_distances = np.hstack([self.gaps, np.full(pad_shape, np.inf)])
        candidates[query_indices, cols] = node_indices
        sq_distances[query_indices, cols] = _squared_distances(
            self._queries, query_indices, self._vectors, node_indices
        )
        order = np.argsort(sq_distances, axis=1, kind="stable")[:, : self._width]
        self.best, self.gaps = np.take_along_axis(
            candidates, order, 1
        ), np.take_along_axis(sq_distances, order, 1)


def _squared_distances(
    queries: np.ndarray,
    query_indices: np.ndarray,
    vectors: np.ndarray,
    node_indices: np.ndarray,
) -> np.ndarray:
    sq_distances = np.empty(len(node_indices))
    batch_size = max(_MAX_BATCH_ELEMENTS // vectors.shape[1], 1)
    for start in range(0, len(node_indices), batch_size):
        differences = (
            vectors[node_indices[start : start + batch_size]]
            - queries[query_indices[start : start + batch_size]]
        )
        sq_distances[start : start + batch_size] = np.square(
            differences, out=differences
        ).sum(axis=1)
    return sq_distances
