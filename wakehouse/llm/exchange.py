"""Shuffle small per-word or per-anchor corpus records without the overhead of one Spark row per record.

Each task packs records for the same bucket into a single row of binary columns. Spark groups these rows by bucket,
and the bucket count is chosen so that each bucket fits in one task. `MapSideCombiner` limits skew from hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from wakehouse.llm.arrays import min_by_group, find_runs
from wakehouse.llm.corpus import get_shuffle_partitions
from wakehouse.llm.texts import (
    TextBlock,
    build_binary_column,
    flatten_binary_column,
    iter_text_blocks,
)

RECORDS_PER_BUCKET = 600_000
# Minimum load that justifies a task and maximum load per task, as multiples of the bucket capacity.
_LEAST_LOAD, _MOST_LOAD = 1 / 64, 8
# Target number of records per packed row, and the limit on how many records a task buffers to reach it.
_RECORDS_PER_ROW, _MOST_WAITING = 64, 1_000_000

# A columnar batch of records: one array per field, plus the partitioning hashes under `routes`.
Records = dict[str, np.ndarray]


@dataclass(frozen=True)
class BucketSpec:
    """A partitioning into `count` bounded-size buckets, distributed evenly across `tasks` tasks."""

    count: int
    tasks: int

    @classmethod
    def sized_for(
        cls, spark: SparkSession, records: float, capacity: int | None = None
    ) -> BucketSpec:
        """Size buckets for up to `capacity` records each. Use one task per shuffle partition, within load limits."""
        load = max(records, 1) / (capacity or RECORDS_PER_BUCKET)
        num_tasks = max(
            min(get_shuffle_partitions(spark), math.ceil(load / _LEAST_LOAD)),
            math.ceil(load / _MOST_LOAD),
        )
        return cls(num_tasks * math.ceil(load / num_tasks), num_tasks)

    def group(self, rows: DataFrame) -> GroupedData:
        """Group rows by `bucket`. Buckets are assigned round-robin, as hashing would give some task 4x the load."""
        return rows.repartitionById(self.tasks, "bucket").groupBy("bucket")


@dataclass(frozen=True)
class Exchange:
    """Shuffles packed records into `buckets`. `fields` maps each field name to its NumPy dtype."""

    fields: Mapping[str, str]
    buckets: BucketSpec

    @property
    def ddl(self) -> str:
        """The DDL schema of the packed rows."""
        return ", ".join(["bucket int", *(f"{name} binary" for name in self.fields)])

    def pack(self, routes: np.ndarray, **columns: np.ndarray) -> pa.Table:
        """Pack records into one row per bucket. The high bits of each hash in `routes` determine the bucket."""
        num_buckets = self.buckets.count
        bucket_ids = ((routes >> 32) * np.uint64(num_buckets) >> 32).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        starts, _ = find_runs(bucket_ids[order])
        packed = {"bucket": bucket_ids[order[starts]].astype(np.int32)}
        for name, dtype in self.fields.items():
            values = columns[name].astype(dtype, copy=False)[order]
            offsets = np.append(starts, len(order)) * values.itemsize
            packed[name] = build_binary_column(values.view(np.uint8), offsets).cast(
                pa.binary()
            )
        return pa.table(packed)

    def pack_all(self, batches: Iterable[Records]) -> Iterator[pa.Table]:
        """Buffer batches and pack them together to avoid nearly empty rows when there are many buckets."""
        flush_threshold = min(_RECORDS_PER_ROW * self.buckets.count, _MOST_WAITING)
        buffer = []
        num_buffered = 0
        for batch in batches:
            buffer.append(batch)
            num_buffered += len(batch["routes"])
            if num_buffered >= flush_threshold:
                yield self.pack(**_concat_records(buffer))
                buffer, num_buffered = [], 0
        if num_buffered:
            yield self.pack(**_concat_records(buffer))

    def send(
        self,
        texts: DataFrame,
        map_fn: Callable[[Iterator[TextBlock]], Iterator[Records]],
    ) -> DataFrame:
        """Map documents to records with `map_fn` and pack them into rows.

        With map-side combining, a record's bucket depends on what its task has already processed. Documents are
        sorted within each partition so that a task retried after executor loss routes every record the same way.
        """

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in self.pack_all(map_fn(iter_text_blocks(batches))):
                yield from rows.to_batches()

        return texts.sortWithinPartitions("doc_id").mapInArrow(pack_partition, self.ddl)

    def receive(
        self, packed: DataFrame, reduce_fn: Callable[..., pa.Table], output_schema: str
    ) -> DataFrame:
        """Unpack each bucket and call `reduce_fn` with one array per field as keyword arguments."""

        def reduce_bucket(rows: pa.Table) -> pa.Table:
            columns = {
                name: flatten_binary_column(rows[name].combine_chunks())[0]
                for name in self.fields
            }
            return reduce_fn(
                **{
                    name: columns[name].view(dtype)
                    for name, dtype in self.fields.items()
                }
            )

        return self.buckets.group(packed).applyInArrow(reduce_bucket, output_schema)


def _concat_records(batches: list[Records]) -> Records:
    if len(batches) == 1:
        return batches[0]
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


class MapSideCombiner:
    """Combines records with the same key within a task, like a partial aggregate.

    Only keys duplicated within a block are tracked across later blocks, which keeps the state small while still
    detecting hot keys early.
    """

    def __init__(self):
        self._keys = np.empty(0, np.uint64)
        self._least = np.empty(0, np.int64)
        self._records = 0

    def least(
        self, keys: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each record, the minimum known value for its key and whether the key is a known duplicate."""
        unique_keys, group_ids, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        minima = min_by_group(group_ids, values)
        indices = np.searchsorted(self._keys, unique_keys)
        is_known = indices < len(self._keys)
        is_known[is_known] = self._keys[indices[is_known]] == unique_keys[is_known]
        self._least[indices[is_known]] = minima[is_known] = np.minimum(
            minima[is_known], self._least[indices[is_known]]
        )
        is_new_duplicate = ~is_known & (counts > 1)
        self._keys = np.insert(
            self._keys, indices[is_new_duplicate], unique_keys[is_new_duplicate]
        )
        self._least = np.insert(
            self._least, indices[is_new_duplicate], minima[is_new_duplicate]
        )
        return minima[group_ids], (is_known | is_new_duplicate)[group_ids]

    def repeats(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each record, whether its key is a known duplicate and whether an earlier record flagged it."""
        record_ids = np.arange(self._records, self._records + len(keys))
        self._records += len(keys)
        first_ids, is_duplicate = self.least(keys, record_ids)
        return is_duplicate, first_ids < record_ids
