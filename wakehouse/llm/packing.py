"""Bin-pack pieces of tokenized documents into as few training sequences as possible, without splitting them further.

Pieces of equal length are interchangeable, so packing is planned from a length histogram, which has at most
`capacity` entries regardless of corpus size. The plan lists patterns (combinations of lengths) and their repeat
counts. Spark then numbers the pieces of each length and derives each piece's sequence and offset from its row number.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.llm.corpus import Workspace
from wakehouse.operators.running import running_totals
from wakehouse.session import create_small_dataframe
from wakehouse.sources.scratch import checkpoint

PackingPlan = list[tuple[Counter[int], int]]

# Row numbering is salted into hash buckets so that a very common length does not skew a single task.
_LEAST_LANES, _PIECES_PER_LANE = 64, 500_000


def place_pieces(pieces: DataFrame, capacity: int = 1_024) -> DataFrame:
    """Assign each (`doc_id`, `piece`, `length`) row a `sequence_id` and an `offset` within that sequence.

    Sequences are numbered from 0, hold at most `capacity` tokens and have no gaps. Every row is assigned, including
    duplicates. Existing `sequence_id` and `offset` columns are overwritten, and all others are preserved. Raises
    `ValueError` if any length is null, less than 1 or greater than `capacity`.
    """
    spark = pieces.sparkSession
    with Workspace(spark) as work:
        rows = pieces.drop("sequence_id", "offset").select(
            F.col("length").cast("long"), F.struct("*").alias("row")
        )
        is_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
        rows, metrics = work.keep_and_measure(
            rows, misfits=F.count_if(~is_valid_length)
        )
        if metrics["misfits"]:
            raise ValueError(
                f"{metrics['misfits']} pieces do not have from 1 to {capacity} tokens"
            )
        plan = plan_sequences(dict(rows.groupBy("length").count().collect()), capacity)
        ddl = "length long, first_number long, last_number long, copies long, first_sequence long, first_offset long"
        slots = F.broadcast(create_small_dataframe(spark, _iter_slots(plan), ddl))

        n_buckets = max(math.ceil(metrics["rows"] / _PIECES_PER_LANE), _LEAST_LANES)
        bucket = F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.lit(n_buckets))
        rows = rows.withColumns(
            {"order": F.struct(bucket, "row.doc_id", "row.piece"), "one": F.lit(1)}
        )
        numbered = running_totals(rows, ["length"], "order", bucket, {"number": "one"})
        placed = numbered.join(slots, "length").where(
            "number BETWEEN first_number AND last_number"
        )
        return checkpoint(
            placed.selectExpr(
                "row.*",
                "first_sequence + (number - first_number) DIV copies AS sequence_id",
                "first_offset + (number - first_number) % copies * length AS offset",
            )
        )


def build_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate token `ids` into one row per `sequence_id`, with `pieces` marking the attention boundaries."""
    members = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("members")
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(members)
        .selectExpr(
            "sequence_id",
            "aggregate(members.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "transform(members, member -> struct(member.offset, member.length, member.doc_id, member.piece)) AS pieces",
        )
    )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> PackingPlan:
    """Return (pattern, repeat count) pairs that pack every piece in the length histogram `counts`.

    Each pattern starts with the longest remaining piece. If up to three available pieces fill the free space exactly,
    they complete it. Otherwise the best-fitting piece is added and the search repeats. Each pattern is reused until
    its pieces run out, so the plan size is bounded by the capacity rather than by the counts.
    """
    inventory = _PieceInventory(counts, capacity)
    plan = []
    while longest := inventory.best_fit(capacity, Counter()):
        pattern = Counter(longest)
        space = capacity - sum(longest)
        while space and (
            lengths := inventory.exact_fill(space, pattern)
            or inventory.best_fit(space, pattern)
        ):
            pattern.update(lengths)
            space -= sum(lengths)
        plan.append((pattern, inventory.use_up(pattern)))
    return plan


class _PieceInventory:
    """Counts of unassigned pieces by length, with a hash index of the sums of one, two and three lengths.

    Each index entry lists the shortest length of every combination with that sum. Entries are built lazily, and since
    counts only decrease, they only need pruning afterwards.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._counts = np.zeros(capacity + 1, np.int64)
        self._counts[list(counts)] = list(counts.values())
        self._index: dict[tuple[int, int], np.ndarray] = {}

    def exact_fill(self, space: int, pattern: Counter[int]) -> list[int]:
        """Return the fewest available lengths (at most three) that sum to `space`, or an empty list."""
        available = self._left_beside(pattern)
        return next(
            filter(
                None,
                (
                    self._combination(n_pieces, space, available)
                    for n_pieces in (1, 2, 3)
                ),
            ),
            [],
        )

    def best_fit(self, space: int, pattern: Counter[int]) -> list[int]:
        """Return a list holding the longest available length that fits in `space`, or an empty list."""
        return np.flatnonzero(self._left_beside(pattern)[: space + 1])[-1:].tolist()

    def use_up(self, pattern: Counter[int]) -> int:
        """Subtract `pattern` from the inventory as many times as possible and return the repeat count."""
        repeats = min(
            int(self._counts[length]) // copies for length, copies in pattern.items()
        )
        self._counts[list(pattern)] -= repeats * np.array(list(pattern.values()))
        return repeats

    def _left_beside(self, pattern: Counter[int]) -> np.ndarray:
        available = self._counts.copy()
        available[list(pattern)] -= np.array(list(pattern.values()), np.int64)
        return available

    def _combination(
        self, n_pieces: int, total: int, available: np.ndarray
    ) -> list[int]:
        """Return `n_pieces` available lengths that sum to `total`, or an empty list.

        Balanced combinations are tried first to save short pieces for later.
        """
        for shortest in self._entry(n_pieces, total)[::-1].tolist():
            if available[shortest]:
                available[shortest] -= 1
                rest = (
                    self._combination(n_pieces - 1, total - shortest, available)
                    if n_pieces > 1
                    else []
                )
                available[shortest] += 1
                if len(rest) == n_pieces - 1:
                    return [shortest, *rest]
        return []

    def _entry(self, n_pieces: int, total: int) -> np.ndarray:
        shortest = self._index.get((n_pieces, total))
        if shortest is None:
            shortest = np.arange(
                total if n_pieces == 1 else 1, total // n_pieces + 1, dtype=np.int32
            )
        shortest = shortest[self._counts[shortest] > 0]
        if n_pieces == 2:
            shortest = shortest[self._counts[total - shortest] > 0]
        while (
            n_pieces == 3
            and len(shortest)
            and not len(self._entry(2, total - int(shortest[-1])))
        ):
            shortest = shortest[:-1]
        self._index[n_pieces, total] = shortest
        return shortest


def _iter_slots(plan: PackingPlan) -> Iterator[tuple[int, ...]]:
    """Yield each length in each pattern with its row number range, copies per sequence, first sequence and offset."""
    assigned, sequence_id = Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, assigned[length] + 1, assigned[
                length
            ] + copies * repeats, copies, sequence_id, offset
            assigned[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
