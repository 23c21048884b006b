"""Cluster near-duplicate documents by searching their SimHash fingerprints in BK-trees.

Fingerprints within Hamming distance r match on at least two of r + 2 bit blocks. Each distinct fingerprint is
therefore replicated to one shard per pair of blocks, so it shares at least one shard with each of its neighbours.
A shard has one tree, or several if it is oversized. The trees are built on the executors and sent to the tasks that
probe them, which emit only a spanning forest of the matches. See Charikar, "Similarity Estimation Techniques from
Rounding Algorithms" (2002), and Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.llm.arrays import label_connected_components, sizes_to_offsets, spread
from wakehouse.llm.bk_tree import BKTree
from wakehouse.llm.corpus import Workspace, document_bytes, get_shuffle_partitions
from wakehouse.llm.texts import CASE_FOLDED_WORDS, WordIndex, iter_text_blocks
from wakehouse.operators.grid import connected_components
from wakehouse.sources.scratch import checkpoint

SEED = 42
# Broadcast the trees if their total size is within this threshold. Otherwise, shuffle them by shard.
MAX_BROADCAST_BYTES = 8 << 20
_NODE_BYTES = 24
_PROBES_AT_ONCE = 512


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Return each document's `doc_id` and 64-bit SimHash `fingerprint`.

    A bit is set if it is set in the XXH64 of more than half of the text's shingles, counting duplicates. Shingles
    are sequences of `shingle` words with A-Z lowercased. A text with fewer words forms a single shingle, and a text
    with no words has fingerprint 0.
    """
    return document_bytes(docs).mapInArrow(
        partial(_fingerprints, shingle=shingle), "doc_id long, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, tree_size: int = 2_048
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Documents are connected if their fingerprints differ in at most `radius` bits. Null and empty texts have
    fingerprint 0 and are matched like any others. Rows with a null `doc_id` are dropped, rows are deduplicated by
    `doc_id` keeping the maximum text, and other columns are ignored.
    """
    return cluster_fingerprints(fingerprints(docs, shingle), radius, tree_size)


def cluster_fingerprints(
    fingerprint_df: DataFrame, radius: int = 2, tree_size: int = 2_048
) -> DataFrame:
    """Add `component_id` to rows of `doc_id` and `fingerprint`. `tree_size` is a soft limit on nodes per tree."""
    if not 0 <= radius <= 16:
        raise ValueError("The radius must lie between 0 and 16 bits")
    with Workspace(fingerprint_df.sparkSession) as workspace:
        fingerprint_df = workspace.keep(fingerprint_df.select("doc_id", "fingerprint"))
        distinct, metrics = workspace.keep_and_measure(
            fingerprint_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        trees, metrics = workspace.keep_and_measure(
            _build_shard_trees(distinct, metrics["rows"], radius, tree_size),
            nodes=F.sum(F.size("nodes")),
        )
        can_broadcast = (metrics["nodes"] or 0) * _NODE_BYTES <= MAX_BROADCAST_BYTES
        probes = trees.selectExpr(
            "shard",
            "part AS probe_part",
            "fingerprints AS probes",
            "nodes AS probe_nodes",
        )
        tree_pairs = probes.join(
            F.broadcast(trees) if can_broadcast else trees, "shard"
        ).where("part <= probe_part")
        edges = tree_pairs.mapInArrow(
            partial(_find_edges, radius=radius), "node long, other long"
        )
        components = distinct.join(
            connected_components(edges, workspace), "node", "left"
        )
        components = components.select(
            "fingerprint", F.coalesce("least", "node").alias("component_id")
        )
        return checkpoint(
            fingerprint_df.join(components, "fingerprint").select(
                "doc_id", "fingerprint", "component_id"
            )
        )


def _fingerprints(
    batches: Iterator[pa.RecordBatch], shingle: int
) -> Iterator[pa.RecordBatch]:
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    for block in iter_text_blocks(batches):
        words, num_rows = WordIndex(block, CASE_FOLDED_WORDS), block.rows.num_rows
        counts = np.maximum(words.counts - shingle + 1, words.counts > 0)
        rows, first_words = np.repeat(np.arange(num_rows), counts), spread(
            words.bounds[:-1], counts
        )

        text = words.joined(np.arange(words.bounds[-1]), words.bounds[-1:])[0].as_py()
        offsets = sizes_to_offsets(words.sizes + 1)
        ends = offsets[np.minimum(first_words + shingle, words.bounds[rows + 1])] - 1
        shingles = map(
            text.__getitem__,
            map(slice, memoryview(offsets[first_words]), memoryview(ends)),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(first_words)
        )

        # Building a histogram per byte takes an eighth of the work of counting each bit.
        histograms = (
            np.bincount(256 * rows + byte, minlength=256 * num_rows)
            for byte in hashes.view("u1").reshape(-1, 8).T
        )
        bit_counts = np.hstack(
            [
                histogram.reshape(num_rows, 256) @ byte_to_bits
                for histogram in histograms
            ]
        )
        simhashes = (
            np.packbits(2 * bit_counts > counts[:, None], axis=1, bitorder="little")
            .view("<i8")
            .ravel()
        )
        yield pa.record_batch({"doc_id": block.doc_ids, "fingerprint": simhashes})


def _build_shard_trees(
    distinct: DataFrame, count: int, radius: int, tree_size: int
) -> DataFrame:
    """Build the BK-trees, returning one row per tree with `shard`, `part`, `edges`, `fingerprints` and `nodes`."""
    block_masks = [
        sum(1 << bit for bit in range(first_bit, 64, radius + 2))
        for first_bit in range(radius + 2)
    ]
    masks = (
        np.array(
            [left | right for left, right in combinations(block_masks, 2)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )
    num_shards = max(
        math.ceil(2 * count * len(masks) / tree_size),
        get_shuffle_partitions(distinct.sparkSession),
    )
    shard_ids = (
        F.pmod(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)),
            F.lit(num_shards),
        )
        for mask in masks
    )
    sharded = distinct.withColumn(
        "shard", F.explode(F.array_distinct(F.array(*shard_ids)))
    )
    part_counts = sharded.groupBy("shard").agg(
        F.ceil(F.count("*") / tree_size).alias("parts")
    )
    sharded = sharded.join(part_counts, "shard").withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    )
    ddl = "shard long, part long, edges array<long>, fingerprints array<long>, nodes array<long>"
    return sharded.drop("parts").groupBy("shard", "part").applyInArrow(_build_tree, ddl)


def _build_tree(members: pa.Table) -> pa.Table:
    tree, order = BKTree.grow(members["fingerprint"].to_numpy())
    arrays = {
        "edges": tree.edges,
        "fingerprints": tree.values,
        "nodes": members["node"].to_numpy()[order],
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table({"shard": members["shard"][:1], "part": members["part"][:1], **row})


def _find_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Probe each tree and emit only the edge from each node to the minimum node of its local component."""
    columns = ("edges", "fingerprints", "nodes", "probes", "probe_nodes")
    for batch in batches:
        for row in range(batch.num_rows):
            edges, values, nodes, probes, probe_nodes = (
                batch[name][row].values.to_numpy() for name in columns
            )
            ids, node_indices = np.unique(
                np.concatenate([nodes, probe_nodes]), return_inverse=True
            )
            tree = BKTree(values, edges)
            roots = np.arange(len(ids))
            for offset in range(0, len(probes), _PROBES_AT_ONCE):
                probe_indices, match_indices = tree.within(
                    probes[offset : offset + _PROBES_AT_ONCE], radius
                )
                roots = label_connected_components(
                    len(ids),
                    roots[node_indices[len(nodes) + offset + probe_indices]],
                    roots[node_indices[match_indices]],
                )[roots]
            is_non_root = roots != np.arange(len(ids))
            yield pa.record_batch(
                {"node": ids[is_non_root], "other": ids[roots[is_non_root]]}
            )
