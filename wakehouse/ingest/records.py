"""Parse JSON files into records and compute a validation verdict for each file.

A file is a JSON array of records, or a single record. The functions here share one record schema:
one row per record with `record_no`, `record` and its four fields. A file without records produces one row
in which only `file_fault` is set.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakehouse.functions.json_values import is_present, member, member_text
from wakehouse.operators.evaluation import (
    MAX_TASKS_PER_SPLIT,
    split_count,
    repartition_small_scan,
)
from wakehouse.operators.json_arrays import (
    split_into_distributed_blocks,
    parse_blocks,
    parse_whole_files,
)
from wakehouse.operators.shapes import union_by_name
from wakehouse.session import core_count
from wakehouse.sources.landing import LandingArea
from wakehouse.sources.scratch import checkpoint

# Maps the four record fields to their column names.
RECORD_FIELDS = {
    "source_id": "source_id",
    "measurement": "measurement",
    "timestamp": "timestamp_text",
    "values": "payload",
}
LANDED_FILE_KEY = ["bucket_name", "file_key"]
READ_FILE_COLUMNS = [*LANDED_FILE_KEY, "in_blocks", "error_text"]
OK = "ok"

_MAX_TASK_BYTES = 128 << 20
_FILE_OPEN_COST_BYTES = 64 << 10


@dataclass(frozen=True)
class InputSize:
    """Input size statistics, used to choose the number of tasks."""

    files: int
    total_bytes: int
    largest_bytes: int

    @staticmethod
    def aggregate() -> Column:
        """Aggregate rows with `size_bytes` into a struct of the InputSize fields."""
        return F.expr(
            "struct(count(*), coalesce(try_sum(size_bytes), 0), coalesce(max(size_bytes), 0))"
        )

    def tasks(self, spark: SparkSession, min_task_bytes: int = 4 << 20) -> int:
        """Return the task count: one per core, adjusted so each reads between `min_task_bytes` and about 128 MB."""
        cost = self.total_bytes + self.files * _FILE_OPEN_COST_BYTES
        return max(
            1,
            min(core_count(spark), cost // min_task_bytes),
            math.ceil(cost / _MAX_TASK_BYTES),
        )


def repartition_files(files: DataFrame, num_tasks: int) -> DataFrame:
    """Repartition by `file_key` into `num_tasks` partitions. For a single task, coalesce to avoid a shuffle."""
    return (
        files.repartition(num_tasks, "file_key") if num_tasks > 1 else files.coalesce(1)
    )


@dataclass(frozen=True)
class ReadLimits:
    """Size thresholds for parsing a file in one task or in parallel blocks of `block_bytes`.

    Block parsing costs two shuffles, so it only pays off for a file that is too large for a task's memory or would
    create a straggler task. A file with no split point within `max_record_bytes`, such as one huge object, is not
    parsed at all.
    """

    always_whole_bytes: int = 16 << 20
    never_whole_bytes: int = 64 << 20
    block_bytes: int = 2 << 20
    max_record_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if self.block_bytes < 2 or self.block_bytes % 2:
            raise ValueError("block_bytes must be a positive even number")

    def tasks(self, spark: SparkSession, input_size: InputSize) -> int:
        """Return the number of parsing tasks, using two blocks as the minimum task size."""
        return input_size.tasks(spark, 2 * self.block_bytes)

    def whole_file_bytes(self, input_size: InputSize, num_tasks: int) -> int:
        """Return the maximum size of a file that is parsed in a single task."""
        return min(
            max(self.always_whole_bytes, input_size.total_bytes // num_tasks),
            self.never_whole_bytes,
        )


def parse_text_records(
    files: DataFrame,
    keys: Sequence[str] = ("file_key",),
    limits: ReadLimits = ReadLimits(),
) -> DataFrame:
    """Parse records from a DataFrame with `file_text` and `size_bytes`, where `keys` uniquely identify a file."""
    input_size = InputSize(*files.agg(InputSize.aggregate()).first()[0])
    num_tasks = limits.tasks(files.sparkSession, input_size)
    whole_file_bytes = limits.whole_file_bytes(input_size, num_tasks)
    is_large = F.col("size_bytes") > whole_file_bytes
    parsed = parse_whole_files(
        repartition_small_scan(files.where(~is_large).select(*keys, "file_text"), *keys)
    )
    if input_size.largest_bytes <= whole_file_bytes:
        return _records(keys, parsed)
    # Listed sizes may be wrong, but an input split cannot hold more than a few tasks' worth of text.
    num_tasks = min(num_tasks, split_count(files) * MAX_TASKS_PER_SPLIT)
    blocks = checkpoint(
        split_into_distributed_blocks(
            files.where(is_large), keys, limits.block_bytes, num_tasks
        )
    )
    return _records(
        keys, parsed, parse_blocks(blocks, keys, num_tasks, limits.max_record_bytes)
    )


def parse_block_records(
    blocks: DataFrame, keys: Sequence[str], limits: ReadLimits = ReadLimits()
) -> DataFrame:
    """Parse records from files that are given as rows of `block_no` and `content`."""
    blocks = checkpoint(blocks.select(*keys, "block_no", "content"))
    return _records(
        keys,
        parse_blocks(
            blocks, keys, max(split_count(blocks), 1), limits.max_record_bytes
        ),
    )


def read_landing_records(
    landing: LandingArea,
    files: DataFrame,
    input_size: InputSize,
    limits: ReadLimits = ReadLimits(),
) -> tuple[DataFrame, DataFrame | None]:
    """Return the records of the listed files, and the blocks of those read `in_blocks`, if any.

    A file that is currently unreadable produces one row with its `error_text`.
    """
    keys = LANDED_FILE_KEY
    num_tasks = limits.tasks(landing.spark, input_size)
    whole_file_bytes = limits.whole_file_bytes(input_size, num_tasks)
    is_large = F.col("size_bytes") > whole_file_bytes
    texts = landing.read_texts(
        repartition_files(files.where(~is_large).select(*keys), num_tasks)
    )
    parsed = parse_whole_files(texts).withColumn("in_blocks", F.lit(False))
    if input_size.largest_bytes <= whole_file_bytes:
        return _records(READ_FILE_COLUMNS, parsed), None
    blocks = checkpoint(
        landing.read_blocks(files.where(is_large), limits.block_bytes, num_tasks)
    )
    failed = blocks.where(F.isnotnull("error_text"))
    unreadable = checkpoint(
        failed.groupBy(*keys).agg(
            F.min_by("error_text", "block_no").alias("error_text")
        )
    )
    readable = (
        blocks if unreadable.isEmpty() else blocks.join(unreadable, keys, "left_anti")
    )
    chunks = union_by_name(
        parse_blocks(readable, keys, num_tasks, limits.max_record_bytes), unreadable
    )
    return (
        _records(
            READ_FILE_COLUMNS, parsed, chunks.withColumn("in_blocks", F.lit(True))
        ),
        blocks,
    )


def is_complete() -> Column:
    """Return whether all four record fields are present and non-null."""
    return F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in RECORD_FIELDS.values())
    )


def file_verdicts(
    records: DataFrame, is_usable: Column, keys: Sequence[str] = ("file_key",)
) -> DataFrame:
    """Return each file's `verdict`, its `records` count and the count of `usable_records` matching `is_usable`.

    The verdict is 'empty_file', 'malformed_file', 'oversized_record', 'schema_mismatch' if one of the four fields
    is missing from every record, 'no_valid_records' if no record is usable, or otherwise 'ok'.
    """
    verdict = F.coalesce(
        F.col("file_fault"),
        F.when(
            F.bit_count(F.bit_or("names_seen")) < len(RECORD_FIELDS), "schema_mismatch"
        ),
        F.when(F.count_if(is_usable) == 0, "no_valid_records"),
        F.lit(OK),
    )
    return (
        records.groupBy(*keys, "file_fault")
        .agg(
            verdict.alias("verdict"),
            F.count_if(F.col("file_fault").isNull()).alias("records"),
            F.count_if(is_usable).alias("usable_records"),
        )
        .drop("file_fault")
    )


def _records(keys: Sequence[str], *parsed_dfs: DataFrame) -> DataFrame:
    """Explode parsed whole files, file chunks or both into one row per record."""
    parsed = union_by_name(*parsed_dfs)
    for name, default in {
        "first_element_no": F.lit(0).cast("bigint"),
        "oversized": F.lit(False),
    }.items():
        parsed = parsed.withColumn(
            name, F.coalesce(name, default) if name in parsed.columns else default
        )
    fault = """CASE WHEN oversized THEN 'oversized_record' WHEN elements IS NULL THEN 'malformed_file'
                    WHEN size(elements) = 0 THEN 'empty_file' END"""
    exploded = parsed.withColumn("file_fault", F.expr(fault)).selectExpr(
        *keys,
        "file_fault",
        "first_element_no",
        "posexplode_outer(elements) AS (place, record)",
    )
    field_bits = (
        f"IF({member('record', name)} IS NULL, 0, {1 << bit})"
        for bit, name in enumerate(RECORD_FIELDS)
    )
    all_fields_mask = (1 << len(RECORD_FIELDS)) - 1
    text_columns = {
        column: member_text("record", name)
        for name, column in RECORD_FIELDS.items()
        if name != "values"
    }
    return (
        exploded.selectExpr(
            *keys, "file_fault", "first_element_no + place AS record_no", "record"
        )
        .withColumns({**text_columns, "payload": F.expr(member("record", "values"))})
        .withColumn("payload", F.when(is_present("payload"), F.col("payload")))
        .withColumn(
            "names_seen",
            F.when(is_complete(), all_fields_mask).otherwise(
                F.expr(" + ".join(field_bits))
            ),
        )
    )
