"""Connected-component labelling of occupied grid cells, for regions of any diameter."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakehouse.sources.scratch import ScratchSpace

_NEIGHBOUR_OFFSETS = [(dr, dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1)]
_LABEL_COLUMNS = ("row", "col", "label_row", "label_col")


def label_regions(
    cells: DataFrame, scratch: ScratchSpace, tile_size: int = 128
) -> DataFrame:
    """Label each distinct (`row`, `col`) with the minimum cell of its connected region, as the struct `region`.

    Cells that share an edge or a corner are neighbours. Square tiles with a one-cell halo are first labelled
    in parallel; `tile_size` bounds the memory per task. Only labels that overlap in a halo are then merged.
    """

    def explode_tile_indices(axis: str) -> Column:
        return F.expr(
            f"explode(sequence(floor((`{axis}` - 1) / {tile_size}), floor((`{axis}` + 1) / {tile_size})))"
        )

    tiled = cells.withColumn("tile_row", explode_tile_indices("row")).withColumn(
        "tile_col", explode_tile_indices("col")
    )
    schema = ", ".join(f"{name} int" for name in _LABEL_COLUMNS)
    tile_labels = tiled.groupBy("tile_row", "tile_col").applyInArrow(
        _label_tile, schema
    )

    labels = F.expr(
        "collect_set(named_struct('row', label_row, 'col', label_col)) AS labels"
    )
    labelled = scratch.keep(
        tile_labels.groupBy("row", "col")
        .agg(labels)
        .withColumn("node", F.array_min("labels"))
    )
    edges = labelled.select("node", F.explode("labels").alias("other")).where(
        "node <> other"
    )
    joined = labelled.join(connected_components(edges, scratch), "node", "left")
    return joined.select("row", "col", F.coalesce("least", "node").alias("region"))


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each `node` of the (`node`, `other`) edge list with the minimum node of its component as `least`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until every component is a star. The number of iterations is logarithmic in the path length.
    """
    while True:
        undirected = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        ).distinct()
        undirected = scratch.keep(undirected)
        nodes, metrics = scratch.keep_and_measure(
            undirected.groupBy("node").agg(
                F.expr("least(node, min(other)) AS least"), F.count("*").alias("links")
            ),
            unsettled=F.expr("count_if(least < node AND links > 1)"),
        )
        if not metrics["unsettled"]:
            return nodes.drop("links")
        large_star = (
            undirected.where("other > node")
            .join(nodes, "node")
            .selectExpr("other AS node", "least AS other")
        )
        minima = large_star.groupBy("node").agg(F.min("other").alias("least"))
        edges = large_star.join(minima, "node").selectExpr(
            "IF(other = least, node, other) AS node", "least AS other"
        )


def _label_tile(tile: pa.Table) -> pa.Table:
    """Label each region of a tile with its minimum cell, using flood fill."""
    unvisited = set(zip(tile["row"].to_pylist(), tile["col"].to_pylist()))
    labelled = []
    for seed in sorted(unvisited):
        frontier = {seed} & unvisited
        while frontier:
            unvisited -= frontier
            labelled += [(*cell, *seed) for cell in frontier]
            frontier = {
                (row + dr, col + dc)
                for row, col in frontier
                for dr, dc in _NEIGHBOUR_OFFSETS
            } & unvisited
    return pa.table(
        [pa.array(column, pa.int32()) for column in zip(*labelled)],
        names=_LABEL_COLUMNS,
    )
