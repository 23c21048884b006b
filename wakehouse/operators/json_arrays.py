"""Parse arbitrarily large JSON arrays in parallel.

A task that reads one block of a file cannot know the nesting depth or whether the block starts inside a
string. Each block is therefore summarized for both cases, inside and outside a string. Running sums over
these small summaries determine which case applies and locate the block's first top-level comma.
Splitting at those commas yields chunks of about one block, each a standalone JSON array.
The file is valid if and only if all chunks are, so syntax validation is left to Spark's parser.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from wakehouse.functions.json_values import parse_elements
from wakehouse.sources.scratch import checkpoint

_NESTING_SCHEMA = "struct<change: int, comma_depth: int, commas: int, first_comma: int, end_depth: int, ends: int>"
_BLOCK_SUMMARY_SCHEMA = (
    "size int, first_byte int, quotes int, opens_with_quote boolean, ends_in_escape boolean, "
    f"if_outside {_NESTING_SCHEMA}, if_inside {_NESTING_SCHEMA}"
)
_IS_STRUCTURAL_BYTE = bytes(byte in b'"[]{},' for byte in range(256))


def parse_whole_files(files: DataFrame) -> DataFrame:
    """Parse each file whole, replacing `file_text` with `elements`, which is null for a malformed file."""
    return parse_elements(files, "file_text", "elements")


def split_into_distributed_blocks(
    files: DataFrame, keys: Sequence[str], block_bytes: int, num_tasks: int
) -> DataFrame:
    """Split each `file_text` into rows of `block_no` and `content`, distributed over `num_tasks` partitions."""
    return split_into_ordered_blocks(files, keys, block_bytes).repartition(
        num_tasks, *keys, "block_no"
    )


def split_into_ordered_blocks(
    files: DataFrame, keys: Sequence[str], block_bytes: int
) -> DataFrame:
    """Split each `file_text` into rows of `block_no` and `content`, kept in order in the file's partition."""

    def split_content(content: Column) -> Column:
        indices = F.sequence(
            F.lit(0), F.floor(F.octet_length(content) / block_bytes).cast("int")
        )
        return F.transform(
            indices, lambda i: F.substring(content, i * block_bytes + 1, block_bytes)
        )

    # Passing the text as a lambda argument copies it once instead of once per block.
    blocks = F.transform(F.array(F.col("file_text").cast("binary")), split_content)[0]
    return files.select(*keys, F.posexplode(blocks).alias("block_no", "content"))


def parse_blocks(
    blocks: DataFrame, keys: Sequence[str], num_tasks: int, max_chunk_bytes: int
) -> DataFrame:
    """Parse files from blocks of a fixed, even size. Like `parse_whole_files`, but with several rows per valid file.

    Each row holds a chunk of consecutive `elements` and `first_element_no`, the first one's index in the file.
    Chunks are repartitioned to a fixed `num_tasks`, because shuffle size is a poor estimate of parsing cost.
    A file with a chunk over `max_chunk_bytes` is not reassembled: it has no elements and is flagged `oversized`.
    """
    chunk_keys = [*keys, "first_element_no"]
    split_points = checkpoint(
        _find_split_points(_summarize_blocks(blocks, keys), keys, max_chunk_bytes)
    )
    is_parseable = F.col("plausible") & ~F.col("oversized")
    # Spark cannot estimate the size of the blocks and might broadcast them without the hint.
    parts = _split_blocks(
        blocks.join(
            split_points.where(is_parseable).hint("shuffle_hash"), [*keys, "block_no"]
        ),
        keys,
    )
    parsed = checkpoint(
        parse_whole_files(
            _concat_parts(parts.repartition(num_tasks, *chunk_keys), chunk_keys)
        )
    )

    has_stray_comma = (F.size("elements") == 0) & ~F.col("whole_file")
    invalid_chunks = parsed.where(F.isnull("elements") | has_stray_comma).select(
        *keys, F.lit(False)
    )
    rejected = checkpoint(
        split_points.where(~is_parseable)
        .select(*keys, "oversized")
        .union(invalid_chunks)
        .distinct()
    )
    if rejected.isEmpty():
        return parsed.drop("whole_file")
    # Joining the chunks directly to the rejected files would shuffle all chunks of a file into one task.
    rejected_chunks = parsed.select(*chunk_keys).join(rejected, list(keys), "left_semi")
    valid_chunks = parsed.repartition(num_tasks, *chunk_keys).join(
        rejected_chunks, chunk_keys, "left_anti"
    )
    return valid_chunks.drop("whole_file").unionByName(
        rejected, allowMissingColumns=True
    )


def _summarize_block(content: bytes) -> dict:
    """Summarize a block's quotes, brackets and commas per _BLOCK_SUMMARY_SCHEMA. Narrow dtypes save worker memory."""
    unescaped = content.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
    is_structural = np.frombuffer(unescaped.translate(_IS_STRUCTURAL_BYTE), np.bool_)
    offsets = np.flatnonzero(is_structural).astype(np.int32)
    tokens = np.frombuffer(unescaped, np.uint8)[offsets]
    is_quote = tokens == ord('"')
    after_odd_quotes = np.logical_xor.accumulate(is_quote)
    after_backslashes = content.lstrip(b"\\")
    return {
        "size": len(content),
        "first_byte": next(iter(content.lstrip()), None),
        "quotes": int(is_quote.sum()),
        "opens_with_quote": after_backslashes.startswith(b'"'),
        "ends_in_escape": unescaped.endswith(b"\\") if after_backslashes else None,
        "if_outside": _summarize_nesting(
            offsets[~after_odd_quotes], tokens[~after_odd_quotes]
        ),
        "if_inside": _summarize_nesting(
            offsets[after_odd_quotes], tokens[after_odd_quotes]
        ),
    }


def _summarize_nesting(offsets: np.ndarray, tokens: np.ndarray) -> dict:
    """Summarize a block's net change in nesting depth and its shallowest commas and closing brackets."""
    is_opening = (tokens == ord("[")) | (tokens == ord("{"))
    is_closing = (tokens == ord("]")) | (tokens == ord("}"))
    depth = np.cumsum(is_opening.astype(np.int8) - is_closing, dtype=np.int32)
    nesting = {"change": int(depth[-1]) if len(depth) else 0}
    if (is_comma := tokens == ord(",")).any():
        min_depth = depth[is_comma].min()
        comma_offsets = offsets[is_comma & (depth == min_depth)]
        nesting.update(
            comma_depth=int(min_depth),
            commas=len(comma_offsets),
            first_comma=int(comma_offsets[0]),
        )
    if is_closing.any():
        min_depth = depth[is_closing].min()
        nesting.update(
            end_depth=int(min_depth), ends=int((depth[is_closing] == min_depth).sum())
        )
    return nesting


def _summarize_blocks(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    summary_type = StructType.fromDDL(_BLOCK_SUMMARY_SCHEMA)
    arrow_type = to_arrow_type(summary_type)

    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = pa.array(
                [_summarize_block(content.as_py()) for content in batch["content"]],
                arrow_type,
            )
            yield batch.drop_columns(["content"]).append_column("outline", summaries)

    blocks = blocks.select(*keys, "block_no", "content")
    schema = StructType(
        [*blocks.drop("content").schema, StructField("outline", summary_type)]
    )
    return blocks.mapInArrow(summarize_batches, schema).select(
        *keys, "block_no", "outline.*"
    )


def _find_split_points(
    summaries: DataFrame, keys: Sequence[str], max_chunk_bytes: int
) -> DataFrame:
    """Find each block's split point, if any, and the chunks that its head and tail belong to.

    A chunk is identified by the index of its first element. A file is `plausible` if it is blank or its top-level
    brackets close exactly once. Any other file is malformed and may have no split points, so it is not reassembled.
    """
    block_window = Window.partitionBy(*keys).orderBy("block_no")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))

    # A trailing backslash in the previous block flips whether this block's leading quote is escaped.
    starts_in_escape = F.coalesce(
        F.last("ends_in_escape", ignorenulls=True).over(preceding_window), F.lit(False)
    )
    blocks = summaries.withColumn(
        "misread", (starts_in_escape & F.col("opens_with_quote")).cast("int")
    )
    inside_string = (
        sum_preceding(F.col("quotes") + F.col("misread")) + F.col("misread")
    ) % 2 == 1
    nesting = F.when(inside_string, F.col("if_inside")).otherwise(F.col("if_outside"))
    blocks = blocks.withColumn("nesting", nesting).select(
        *keys, "block_no", "size", "first_byte", "nesting.*"
    )
    blocks = blocks.withColumns(
        {
            "depth": sum_preceding(F.col("change")),
            "opener": F.first("first_byte", True).over(file_window),
        }
    )

    has_split_point = (F.col("opener") == ord("[")) & (
        F.col("depth") + F.col("comma_depth") == 1
    )
    top_level_closings = F.sum(
        F.when(F.col("depth") + F.col("end_depth") <= 0, F.col("ends"))
    ).over(file_window)
    split_points = blocks.select(
        *keys,
        "block_no",
        "size",
        sum_preceding(F.col("size")).alias("offset"),
        F.when(has_split_point, F.col("first_comma")).alias("cut"),
        F.when(
            has_split_point, sum_preceding(F.when(has_split_point, F.col("commas"))) + 1
        ).alias("tail_piece"),
        (F.col("opener").isNull() | top_level_closings.eqNullSafe(1)).alias(
            "plausible"
        ),
    )
    head_start = F.zeroifnull(
        F.max(F.col("offset") + F.col("cut")).over(preceding_window)
    )
    heads = split_points.withColumns(
        {
            "head_piece": F.zeroifnull(F.max("tail_piece").over(preceding_window)),
            "head_bytes": F.col("offset") + F.coalesce("cut", "size") - head_start,
        }
    )
    is_oversized = F.col("plausible") & (
        F.max("head_bytes").over(file_window) > max_chunk_bytes
    )
    return heads.withColumn("oversized", is_oversized).drop(
        "size", "offset", "head_bytes"
    )


def _split_blocks(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each block into a head and a tail `part`, replacing the comma at the split point with brackets."""
    content = F.col("content")
    split_offset = F.col("cut")
    head = F.coalesce(
        F.concat(F.substring(content, 1, split_offset), F.lit(b"]")), content
    )
    tail = F.concat(
        F.lit(b"["), F.substring(content, split_offset + 2, F.octet_length(content))
    )
    parts = F.array(
        F.struct(F.col("head_piece").alias("first_element_no"), head.alias("part")),
        F.struct(F.col("tail_piece").alias("first_element_no"), tail.alias("part")),
    )
    return blocks.select(*keys, "block_no", "cut", F.inline(parts)).where(
        F.isnotnull("part")
    )


def _concat_parts(parts: DataFrame, chunk_keys: Sequence[str]) -> DataFrame:
    """Concatenate the parts between consecutive split points into a chunk of about one block, or one longer record.

    A multi-byte character may cross a block boundary, so parts are only valid text once concatenated.
    """
    sorted_parts = F.array_sort(F.collect_list(F.struct("block_no", "part")))
    return parts.groupBy(*chunk_keys).agg(
        F.array_join(sorted_parts["part"].cast("array<string>"), "").alias("file_text"),
        (F.count("cut") == 0).alias("whole_file"),
    )
