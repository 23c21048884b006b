"""Physical table layout: clustering, range scans and small-file compaction."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wakehouse.operators.evaluation import split_count
from wakehouse.session import core_count
from wakehouse.sources.folders import data_files
from wakehouse.sources.layouts import (
    SORT_BYTES_PER_TASK,
    clustered_layout,
    estimate_sort_bytes,
)
from wakehouse.sources.warehouse import (
    COMPACTED_LABEL,
    Snapshot,
    Transaction,
    Warehouse,
    labels_of,
)
from wakehouse.tables import LOADER_LABEL, MEASUREMENTS, Table, weeks_between

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class CompactionReport:
    """A table's data file count and size in bytes, before and after compaction."""

    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int


def write_clustered(
    warehouse: Warehouse,
    table: Table,
    scan: DataFrame,
    task_bytes: int = SORT_BYTES_PER_TASK,
) -> int:
    """Overwrite a table with the rows of a file scan, clustered so each data file covers a narrow sort key range.

    Each task sorts at most roughly `task_bytes` of in-memory data, regardless of the input's compression ratio.
    """
    tasks_by_memory = math.ceil(
        scan.agg(estimate_sort_bytes(scan)).first()[0] / task_bytes
    )
    num_tasks = max(tasks_by_memory, split_count(scan), core_count(warehouse.spark))
    return warehouse.replace(table, scan, clustered_layout(num_tasks))


def scan_time_range(
    snapshot: Snapshot, start: datetime, end: datetime, source_id: str | None = None
) -> DataFrame:
    """Read measurements with event times from `start` to `end`, both inclusive, optionally for a single ship.

    Partition pruning avoids listing other weeks' folders, and Parquet statistics skip out-of-range data in the rest.
    """
    df = snapshot.read(MEASUREMENTS, weeks_between(start, end)).where(
        F.col("event_ts").between(start, end)
    )
    return df if source_id is None else df.where(F.col("source_id") == source_id)


def folder_sizes(snapshot: Snapshot, folders: list[str]) -> DataFrame:
    """Return `folder`, `files`, `bytes` and `last_write` for each data folder at or below the given folders."""
    return (
        data_files(snapshot.spark, [snapshot.root.path(name) for name in folders])
        .groupBy(_extract_folder("path"))
        .agg(
            F.count("*").alias("files"),
            F.sum("length").alias("bytes"),
            F.max("modificationTime").alias("last_write"),
        )
        .where(F.col("folder") != "")
    )


def compact(
    warehouse: Warehouse,
    table: Table = MEASUREMENTS,
    target_file_bytes: int = TARGET_FILE_BYTES,
    folders_per_batch: int = 10_000,
    task_bytes: int = SORT_BYTES_PER_TASK,
) -> CompactionReport:
    """Compact a table's small files into fewer clustered files without changing any rows.

    Only small files are rewritten, and only in partitions that have gained some since their last compaction.
    Each transaction replaces at most `folders_per_batch` folders, so an interrupted job keeps its committed
    batches, and loads can run concurrently. The old files remain available to readers of older versions
    until `vacuum` expires them.

    A file is full at `target_file_bytes`, or sooner if its rows take `task_bytes` of memory to sort.
    """
    before = warehouse.snapshot()
    sizes = folder_sizes(before, before.folders_of(table))
    totals_before = _sum_files_and_bytes(sizes)
    for batch in batched(
        _find_compaction_candidates(table, sizes, target_file_bytes).toLocalIterator(),
        folders_per_batch,
    ):
        warehouse.transact(
            partial(_compact_folders, table, batch, target_file_bytes, task_bytes)
        )
    after = warehouse.snapshot()
    report = CompactionReport(
        *totals_before,
        *_sum_files_and_bytes(folder_sizes(after, after.folders_of(table))),
    )
    log.info("%s: %s", table.name, report)
    return report


def _extract_folder(path_col: str) -> Column:
    return F.regexp_extract(
        path_col, r"/([^/]+/write=\w[^/]*(?:/[^/]+=-?\d+)?)/[^/]+$", 1
    ).alias("folder")


def _sum_files_and_bytes(sizes: DataFrame) -> Row:
    return sizes.agg(F.zeroifnull(F.sum("files")), F.zeroifnull(F.sum("bytes"))).first()


def _find_compaction_candidates(
    table: Table, sizes: DataFrame, target_file_bytes: int
) -> DataFrame:
    """Find the small-file folders of each `partition` that has multiple small files, at least one uncompacted."""
    partition = (
        F.substring_index("folder", "=", -1).cast("long")
        if table.partitioning
        else F.lit(0)
    )
    compacted, from_loader = (
        F.col("folder").rlike(rf"/write=(\w+-)*{label}-")
        for label in (COMPACTED_LABEL, LOADER_LABEL)
    )
    candidates = sizes.where(
        F.col("bytes") / F.col("files") < target_file_bytes / 2
    ).withColumn("partition", partition)
    window = Window.partitionBy("partition", from_loader)
    fragmented = (F.sum("files").over(window) > 1) & F.bool_or(~compacted).over(window)
    return (
        candidates.withColumn("fragmented", fragmented)
        .where("fragmented")
        .sortWithinPartitions("partition", "folder")
    )


def _sort_bytes_per_folder(
    snapshot: Snapshot, table: Table, folders: list[str]
) -> dict[str, int]:
    if not folders:
        return {}
    df = snapshot.read_folders(table, folders)
    files = df.groupBy(F.col("_metadata.file_path").alias("uri")).agg(
        estimate_sort_bytes(df).alias("bytes")
    )
    files = files.withColumn("path", F.expr("url_decode(replace(uri, '+', '%2B'))"))
    return dict.fromkeys(folders, 0) | dict(
        files.groupBy(_extract_folder("path")).sum("bytes").collect()
    )


def _compact_folders(
    table: Table,
    fragments: Sequence[Row],
    target_file_bytes: int,
    task_bytes: int,
    tx: Transaction,
) -> None:
    """Compact the given folders, skipping any replaced by a concurrent job or already compacted into full files."""
    table, live_folders = tx.base.as_stored(table), set(tx.base.folders_of(table))
    fragments = [stats for stats in fragments if stats.folder in live_folders]
    sort_bytes = _sort_bytes_per_folder(
        tx.base, table, [stats.folder for stats in fragments]
    )
    fragments = [
        stats
        for stats in fragments
        if COMPACTED_LABEL not in labels_of(stats.folder)
        or sort_bytes[stats.folder] / stats.files < task_bytes / 2
    ]
    # Compact loader-written rows separately so that their label stays accurate.
    for labels in ([COMPACTED_LABEL, LOADER_LABEL], [COMPACTED_LABEL]):
        group = [
            stats
            for stats in fragments
            if (LOADER_LABEL in labels_of(stats.folder)) == (LOADER_LABEL in labels)
        ]
        if group:
            tasks_by_file_size = math.ceil(
                sum(stats.bytes for stats in group) / target_file_bytes
            )
            tasks_by_memory = math.ceil(
                sum(sort_bytes[stats.folder] for stats in group) / task_bytes
            )
            min_tasks = min(
                len({stats.partition for stats in group}) // 2,
                core_count(tx.base.spark),
            )
            num_tasks = max(tasks_by_file_size, tasks_by_memory, min_tasks)
            folders = [stats.folder for stats in group]
            tx.rewrite(
                table,
                folders,
                tx.base.read_folders(table, folders),
                clustered_layout(num_tasks),
                labels,
            )
