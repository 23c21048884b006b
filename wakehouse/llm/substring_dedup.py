"""Find and remove repeated word sequences by level-wise doubling.

A window of words can repeat only if both of its halves do. Each level therefore checks windows of one length, and
the next level checks windows of twice that length only within the repeated spans, until no candidates remain or the
target length is reached. Based on Karp, Miller and Rosenberg, "Rapid Identification of Repeated Patterns" (1972).

Windows are compared by hash. Levels that only select candidates use 32 bits within a bucket. Levels whose results
are returned use 64 bits independent of the bucket, giving about one false positive per 10^13 windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.llm.arrays import (
    ODD_B,
    flatten_struct_lists,
    build_struct_lists,
    merge_ranges,
    mix64,
    find_runs,
    spread,
    rolling_hashes,
)
from wakehouse.llm.corpus import SPANS_TYPE, Workspace, document_bytes, total_bytes
from wakehouse.llm.exchange import BucketSpec, Exchange, Records, MapSideCombiner
from wakehouse.llm.texts import PLAIN_WORDS, TextBlock, WordIndex, iter_text_blocks
from wakehouse.sources.scratch import checkpoint

# Estimate used only to size the first level's buckets, before word counts are available.
_BYTES_PER_WORD = 6


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, first_length: int = 9, keep_layout: bool = True
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once, within or across documents.

    All occurrences are removed, including the first, and matches are computed on the original input. Words are split
    on ASCII whitespace and compared exactly. Returns `doc_id`, `n_words`, `n_removed`, the removed `spans` as word
    positions, and the remaining `text`. Whitespace is preserved if `keep_layout` is set; otherwise words are joined
    by single spaces.

    Null texts are treated as empty, and no words are removed from texts shorter than the window. Rows with a null
    `doc_id` are dropped, rows are deduplicated by `doc_id` keeping the maximum text, and other columns are ignored.
    """
    if min(window, first_length) < 1:
        raise ValueError("Windows must have at least one word")
    texts = document_bytes(docs)
    with Workspace(docs.sparkSession) as workspace:
        *_, (_, spans) = _iter_doubling_levels(
            texts, workspace, min(first_length, window), window
        )
        spans = checkpoint(spans)
    deduplicated = texts.join(spans, "doc_id", "left").mapInArrow(
        partial(_remove_word_spans, keep_layout=keep_layout),
        f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, text binary",
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def repeat_profile(docs: DataFrame, first_length: int = 8) -> DataFrame:
    """Profile repeat lengths by doubling the window until nothing repeats. Useful for choosing a window size.

    Returns, for each `length` and each `doc_id` with repeated windows of that length, the `spans` of word positions
    in which all windows repeat. Nulls and duplicate ids are handled as in `remove_repeated_windows`.
    """
    with Workspace(docs.sparkSession) as workspace:
        levels = _iter_doubling_levels(
            document_bytes(docs), workspace, first_length, None
        )
        level_spans = [
            spans.select(F.lit(length).alias("length"), "doc_id", "spans")
            for length, spans in levels
        ]
        return checkpoint(reduce(DataFrame.union, level_spans))


def _iter_doubling_levels(
    texts: DataFrame, workspace: Workspace, length: int, target_length: int | None
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each length with the spans whose windows all repeat, excluding spans under `target_length` words."""
    candidates = texts
    num_words = total_bytes(texts) / _BYTES_PER_WORD
    while True:
        spans, metrics = workspace.keep_and_measure(
            _find_repeated_spans(
                candidates,
                length,
                target_length or length,
                BucketSpec.sized_for(texts.sparkSession, num_words),
            ),
            words=F.expr(
                "sum(aggregate(spans, 0L, (total, span) -> total + span.end - span.start))"
            ),
        )
        yield length, spans
        if length == target_length or not metrics["rows"]:
            return
        candidates = workspace.keep(
            candidates.select("doc_id", "text").join(spans, "doc_id")
        )
        num_words = metrics["words"]
        length = min(2 * length, target_length or math.inf)


def _find_repeated_spans(
    candidates: DataFrame, length: int, min_words: int, buckets: BucketSpec
) -> DataFrame:
    """Run one level: shuffle windows by hash to find duplicates, then merge them into spans per document."""
    is_output_level = length == min_words
    by_window = Exchange(
        {
            "key": "u8" if is_output_level else "u4",
            "repeated": "?",
            "doc_id": "i8",
            "start": "i4",
        },
        buckets,
    )
    by_document = Exchange({"doc_id": "i8", "start": "i4"}, buckets)

    def emit_windows(blocks: Iterator[TextBlock]) -> Iterator[Records]:
        combiner = MapSideCombiner()
        for block in blocks:
            words = WordIndex(block, PLAIN_WORDS)
            rows, starts = _candidate_windows(block, words, length)
            hashes = words.hashes()
            positions = words.bounds[rows] + starts
            partition_keys = rolling_hashes(hashes, length)[positions]
            keys = (
                rolling_hashes(hashes, length, multiplier=ODD_B)[positions]
                if is_output_level
                else partition_keys
            )
            repeated, is_redundant = combiner.repeats(partition_keys)
            partition_keys = np.where(
                is_redundant,
                partition_keys ^ mix64(block.doc_ids)[rows],
                partition_keys,
            )
            yield {
                "routes": partition_keys,
                "key": keys,
                "repeated": repeated,
                "doc_id": block.doc_ids[rows],
                "start": starts,
            }

    def find_duplicate_positions(
        key: np.ndarray, repeated: np.ndarray, doc_id: np.ndarray, start: np.ndarray
    ) -> pa.Table:
        _, groups, sizes = np.unique(key, return_inverse=True, return_counts=True)
        is_duplicate = repeated | (sizes > 1)[groups]
        return by_document.pack(
            mix64(doc_id[is_duplicate]),
            doc_id=doc_id[is_duplicate],
            start=start[is_duplicate],
        )

    def build_spans(doc_id: np.ndarray, start: np.ndarray) -> pa.Table:
        doc_ids, starts, ends = merge_ranges(doc_id, start, start + 1)
        ends += length - 1
        is_long_enough = ends - starts >= min_words
        run_starts, sizes = find_runs(doc_ids[is_long_enough])
        return pa.table(
            {
                "doc_id": doc_ids[is_long_enough][run_starts],
                "spans": build_struct_lists(
                    sizes, start=starts[is_long_enough], end=ends[is_long_enough]
                ),
            }
        )

    duplicate_positions = by_window.receive(
        by_window.send(candidates, emit_windows),
        find_duplicate_positions,
        by_document.ddl,
    )
    return by_document.receive(
        duplicate_positions, build_spans, f"doc_id long, spans {SPANS_TYPE}"
    )


def _candidate_windows(
    block: TextBlock, words: WordIndex, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and start word of each window in the previous level's spans (all windows at the first level)."""
    if "spans" in block.rows.column_names:
        rows, starts, ends = flatten_struct_lists(block.rows["spans"], "start", "end")
    else:
        rows = np.arange(len(words.counts))
        starts = 0
        ends = words.counts
    counts = np.maximum(ends - starts - length + 1, 0)
    return np.repeat(rows, counts), spread(starts, counts)


def _remove_word_spans(
    batches: Iterator[pa.RecordBatch], keep_layout: bool
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = WordIndex(block, PLAIN_WORDS)
        num_rows = block.rows.num_rows
        rows, starts, ends = merge_ranges(
            *flatten_struct_lists(block.rows["spans"], "start", "end")
        )
        removed_counts = np.bincount(rows, ends - starts, num_rows).astype(np.int64)
        first_words = words.bounds[rows] + starts
        last_words = words.bounds[rows] + ends - 1
        if keep_layout:
            text = block.without(
                words.byte_starts(first_words),
                words.byte_starts(last_words) + words.sizes[last_words],
            )
        else:
            remaining_words = np.delete(
                np.arange(words.bounds[-1]), spread(first_words, ends - starts)
            )
            text = words.joined(remaining_words, words.counts - removed_counts)
        spans = build_struct_lists(
            np.bincount(rows, minlength=num_rows), start=starts, end=ends
        )
        yield pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "n_words": words.counts,
                "n_removed": removed_counts,
                "spans": spans,
                "text": text,
            }
        )
