"""Remove byte sequences duplicated from earlier documents, using sharded suffix sorting.

A single suffix array over the corpus would need one pass per byte of the longest document. Instead, documents are
split into short overlapping segments so that identical windows always land in the same shard:

1. A window's anchor (minimizer) is the minimum hash of its half-length substrings, so it depends only on the
   window's bytes. A segment is a run of consecutive windows with the same anchor.
2. Segments are deduplicated by digest before any text is shuffled, keeping the one from the earliest document. A
   segment that is then the only one with its anchor has nothing to match and skips the sort.
3. The remaining segments are partitioned into shards by anchor. Each shard's suffixes are sorted column by column
   (see `bwt`), and adjacent suffixes that share a full window identify the first document containing it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakehouse.llm.arrays import (
    ODD_B,
    flatten_struct_lists,
    min_by_group,
    build_struct_lists,
    merge_ranges,
    mix64,
    spread,
    rolling_hashes,
    rolling_min,
)
from wakehouse.llm.bwt import sort_suffixes
from wakehouse.llm.corpus import (
    SPANS_TYPE,
    Workspace,
    as_bytes,
    document_bytes,
    total_bytes,
)
from wakehouse.llm.exchange import BucketSpec, Exchange, Records, MapSideCombiner
from wakehouse.llm.texts import (
    TextBlock,
    sliding_uint64,
    flatten_binary_column,
    slice_bytes,
    iter_text_blocks,
)
from wakehouse.sources.scratch import checkpoint

_HASH_BATCH_SIZE = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 50,
    whole_characters: bool = True,
    shard_segments: int = 32_768,
) -> DataFrame:
    """Remove every sequence of `window` bytes that also occurs in a document with a smaller id.

    The first document containing a passage keeps it, and repeats within one document are not removed. Matches are
    computed on the original input and never cross document boundaries. With `whole_characters`, spans shrink to
    UTF-8 character boundaries so that valid text stays valid. A task sorts about `shard_segments` segments at a time.

    Returns `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` as byte offsets, and the `kept` bytes.
    Null texts are treated as empty, and texts shorter than the window are unchanged. Rows with a null `doc_id` are
    dropped, rows are deduplicated by `doc_id` keeping the maximum text, and other columns are ignored.
    """
    spans = find_repeated_bytes(docs, window, shard_segments)
    texts_with_spans = document_bytes(docs).join(spans, "doc_id", "left")
    ddl = f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
    return texts_with_spans.mapInArrow(
        partial(_remove_byte_spans, whole_characters=whole_characters), ddl
    )


def find_repeated_bytes(
    docs: DataFrame, window: int = 50, shard_segments: int = 32_768
) -> DataFrame:
    """Return the `spans` that `remove_repeated_bytes` removes from each affected `doc_id`. Spans may overlap."""
    if not 1 <= window <= 500:
        raise ValueError("The window must have from 1 to 500 bytes")
    texts = document_bytes(docs)
    with Workspace(docs.sparkSession) as workspace:
        classified = workspace.keep(_deduplicate_segments(texts, window))
        candidates = texts.join(
            classified.select("doc_id", "contested").where("size(contested) > 0"),
            "doc_id",
        )
        segments = workspace.keep(
            candidates.mapInArrow(
                _extract_segments, "doc_id long, start int, anchor long, bytes binary"
            )
        )
        matches = _match_segments(segments, workspace, window, shard_segments).union(
            classified.select("doc_id", "copies")
        )
        spans = (
            matches.where("size(spans) > 0")
            .groupBy("doc_id")
            .agg(F.flatten(F.collect_list("spans")).alias("spans"))
        )
        return checkpoint(spans)


def remove_text_spans(text: Column, spans: Column) -> Column:
    """Remove the characters fully covered by the byte `spans`. Null `spans` leave the text unchanged, even if null."""

    @F.arrow_udf("binary")
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        for block in iter_text_blocks(
            [pa.record_batch({"text": texts, "spans": span_lists})]
        ):
            rows, starts, ends = _merged_spans(block, whole_characters=True)
            chunks.append(
                block.without(block.bounds[rows] + starts, block.bounds[rows] + ends)
            )
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so that a downstream filter on the result does not evaluate it twice.
    remove_spans_udf = remove_spans.asNondeterministic()
    return F.when(spans.isNull(), text).otherwise(
        remove_spans_udf(as_bytes(text), spans).cast("string")
    )


def _deduplicate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Find each document's segments that duplicate earlier documents (`copies`) or share an anchor (`contested`)."""
    # The anchor changes about four times per window length.
    buckets = BucketSpec.sized_for(
        texts.sparkSession, total_bytes(texts) * min(1, 4 / window)
    )
    segment_schema = {
        "doc_id": "i8",
        "start": "i4",
        "windows": "u1",
        "anchor": "i4",
        "copy": "?",
    }
    by_anchor = Exchange({**segment_schema, "digest": "u8", "shared": "?"}, buckets)
    by_document = Exchange(segment_schema, buckets)

    def emit_segments(blocks: Iterator[TextBlock]) -> Iterator[Records]:
        digest_combiner = MapSideCombiner()
        anchor_combiner = MapSideCombiner()
        for block in blocks:
            rows, starts, window_counts, anchors, digests = _compute_segments(
                block, window
            )
            doc_ids = block.doc_ids[rows]
            is_duplicate = digest_combiner.least(digests, doc_ids)[0] < doc_ids
            shares_anchor = np.zeros_like(is_duplicate)
            is_resolved = is_duplicate.copy()
            shares_anchor[~is_duplicate], is_resolved[~is_duplicate] = (
                anchor_combiner.repeats(anchors[~is_duplicate])
            )
            partition_keys = np.where(is_resolved, anchors ^ mix64(doc_ids), anchors)
            columns = {
                "doc_id": doc_ids,
                "start": starts,
                "windows": window_counts,
                "anchor": anchors,
                "copy": is_duplicate,
            }
            yield {
                "routes": partition_keys,
                "digest": digests,
                "shared": shares_anchor,
                **columns,
            }

    def classify_segments(
        digest: np.ndarray, shared: np.ndarray, **columns: np.ndarray
    ) -> pa.Table:
        digest_groups = np.unique(digest, return_inverse=True)[1]
        columns["copy"] = is_duplicate = columns["copy"] | (
            min_by_group(digest_groups, columns["doc_id"])[digest_groups]
            < columns["doc_id"]
        )
        anchor_groups = np.unique(columns["anchor"], return_inverse=True)[1]
        should_emit = (
            is_duplicate
            | (np.bincount(anchor_groups, ~is_duplicate + 2 * shared) > 1)[
                anchor_groups
            ]
        )
        return by_document.pack(
            mix64(columns["doc_id"][should_emit]),
            **{name: values[should_emit] for name, values in columns.items()},
        )

    def group_by_document(
        doc_id: np.ndarray,
        start: np.ndarray,
        windows: np.ndarray,
        anchor: np.ndarray,
        copy: np.ndarray,
    ):
        doc_ids, rows = np.unique(doc_id, return_inverse=True)
        end = start + windows + (window - 1)
        count_per_doc = partial(np.bincount, minlength=len(doc_ids))
        duplicate_rows, duplicate_starts, duplicate_ends = merge_ranges(
            rows[copy], start[copy], end[copy]
        )
        duplicates = build_struct_lists(
            count_per_doc(duplicate_rows), start=duplicate_starts, end=duplicate_ends
        )
        candidates = build_struct_lists(
            count_per_doc(rows[~copy]),
            **_filter_and_sort_by_row(rows, ~copy, start=start, end=end, anchor=anchor),
        )
        return pa.table(
            {"doc_id": doc_ids, "copies": duplicates, "contested": candidates}
        )

    classified = by_anchor.receive(
        by_anchor.send(texts, emit_segments), classify_segments, by_document.ddl
    )
    ddl = f"doc_id long, copies {SPANS_TYPE}, contested array<struct<start: int, end: int, anchor: int>>"
    return by_document.receive(classified, group_by_document, ddl)


def _filter_and_sort_by_row(
    rows: np.ndarray, mask: np.ndarray, **columns: np.ndarray
) -> dict[str, np.ndarray]:
    order = np.flatnonzero(mask)[np.argsort(rows[mask])]
    return {name: values[order] for name, values in columns.items()}


def _compute_segments(block: TextBlock, window: int) -> tuple[np.ndarray, ...]:
    """Group all windows into segments and return each one's row, offset in its text, window count, anchor and digest."""
    ngram_size = (window + 1) // 2
    ngrams_per_window = window - ngram_size + 1
    num_windows = max(len(block.data) - window + 1, 0)
    uint64_values = sliding_uint64(block.data)
    hashes = np.empty(num_windows + ngrams_per_window - 1, np.uint64)
    min_hashes = np.empty(num_windows, np.uint64)
    for batch_start in range(0, num_windows, _HASH_BATCH_SIZE):
        batch_end = min(batch_start + _HASH_BATCH_SIZE, num_windows)
        batch_values = uint64_values[
            batch_start : batch_end + window - min(ngram_size, 8)
        ] << np.uint64(64 - 8 * min(ngram_size, 8))
        hashes[batch_start : batch_end + ngrams_per_window - 1] = batch_hashes = (
            rolling_hashes(mix64(batch_values), ngram_size, covered=8)
        )
        min_hashes[batch_start:batch_end] = rolling_min(batch_hashes, ngrams_per_window)

    # Besides anchor changes, break runs where windows start and stop crossing a document boundary.
    start_limits = np.maximum(block.bounds[1:] - window + 1, block.bounds[:-1])
    is_boundary = np.ones(num_windows + 1, bool)
    is_boundary[1:num_windows] = min_hashes[1:] != min_hashes[:-1]
    is_boundary[
        np.minimum(np.concatenate([block.bounds, start_limits]), num_windows)
    ] = True
    run_offsets = np.flatnonzero(is_boundary)
    rows = np.searchsorted(block.bounds, run_offsets[:-1], "right") - 1

    # Periodic text can keep the same anchor indefinitely, so split long runs.
    segment_counts = np.where(
        run_offsets[:-1] < start_limits[rows],
        -(-np.diff(run_offsets) // ngrams_per_window),
        0,
    )
    starts = np.repeat(run_offsets[:-1], segment_counts) + ngrams_per_window * spread(
        0, segment_counts
    )
    rows = np.repeat(rows, segment_counts)
    window_counts = np.minimum(
        np.repeat(run_offsets[1:], segment_counts) - starts, ngrams_per_window
    )

    digests = window_counts.astype(np.uint64)
    for offset in range(0, 2 * ngrams_per_window - 2 + ngram_size, ngram_size):
        digests = mix64(
            digests * ODD_B
            + hashes[starts + np.minimum(offset, window_counts + ngrams_per_window - 2)]
        )
    return (
        rows,
        starts - block.bounds[rows],
        window_counts,
        mix64(min_hashes[starts]),
        digests,
    )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        candidates = flatten_struct_lists(
            block.rows["contested"], "start", "end", "anchor"
        )
        for offset in range(0, len(candidates[0]), _HASH_BATCH_SIZE):
            rows, starts, ends, anchors = (
                values[offset : offset + _HASH_BATCH_SIZE] for values in candidates
            )
            segment_bytes = slice_bytes(
                block.data, block.bounds[rows] + starts, block.bounds[rows] + ends
            ).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": block.doc_ids[rows],
                    "start": starts,
                    "anchor": anchors.astype(np.int64),
                    "bytes": segment_bytes,
                }
            )


def _match_segments(
    segments: DataFrame, workspace: Workspace, window: int, shard_segments: int
) -> DataFrame:
    """Return the `doc_id` and `spans` of segment content that also occurs in an earlier document."""
    anchor_counts = segments.groupBy("anchor").agg(
        F.count_distinct(F.xxhash64("bytes")).alias("variants")
    )
    anchor_counts, metrics = workspace.keep_and_measure(
        anchor_counts, total=F.sum("variants"), most=F.max("variants")
    )
    total = metrics["total"] or 0
    shards = BucketSpec.sized_for(segments.sparkSession, total, shard_segments)
    skew_threshold = min(2 * total / shards.count, shard_segments)
    if (metrics["most"] or 0) > skew_threshold:
        split_segments = _split_skewed_anchors(
            segments, anchor_counts.where(F.col("variants") > skew_threshold), window
        )
        segments, metrics = workspace.keep_and_measure(
            split_segments, total=F.approx_count_distinct("bytes")
        )
        shards = BucketSpec.sized_for(
            segments.sparkSession, metrics["total"], shard_segments
        )

    bucket = F.pmod("anchor", F.lit(shards.count)).cast("int").alias("bucket")
    distinct = segments.groupBy(bucket, "bytes").agg(F.min("doc_id").alias("first_doc"))
    find_repeats = partial(
        _find_repeats_in_shard, window=window, folder=workspace.new_folder()
    )
    ddl = "bytes binary, first_doc long, low int, high int"
    repeats = shards.group(distinct).applyInArrow(
        lambda shard: find_repeats(shard), ddl
    )
    is_first_doc = F.col("doc_id") == F.col("first_doc")
    low = F.when(is_first_doc, F.col("low")).otherwise(0)
    high = F.when(is_first_doc, F.col("high")).otherwise(F.length("bytes"))
    span = F.struct(
        (F.col("start") + low).alias("start"), (F.col("start") + high).alias("end")
    )
    return (
        segments.join(repeats, "bytes")
        .where(low < high)
        .select("doc_id", F.array(span).alias("spans"))
    )


def _split_skewed_anchors(
    segments: DataFrame, skewed_anchors: DataFrame, window: int
) -> DataFrame:
    """Split segments with skewed anchors into single windows, each keyed by its own hash, to balance the shards."""
    flagged = segments.join(skewed_anchors, "anchor", "left").withColumn(
        "crowded", F.isnotnull("variants")
    )
    windows = flagged.withColumn(
        "offset",
        F.expr(f"explode(sequence(0, IF(crowded, length(bytes) - {window}, 0)))"),
    )
    windows = windows.withColumn(
        "bytes", F.expr(f"IF(crowded, substring(bytes, offset + 1, {window}), bytes)")
    )
    anchor = F.expr("IF(crowded, xxhash64(bytes), anchor) AS anchor")
    return windows.select("doc_id", F.expr("start + offset AS start"), anchor, "bytes")


def _find_repeats_in_shard(shard: pa.Table, window: int, folder: str) -> pa.Table:
    """Find each distinct segment's byte range [`low`, `high`) duplicated from documents before its `first_doc`.

    All windows in a segment overlap, so the duplicated ones always form a single range.
    """
    suffixes = sort_suffixes(
        *flatten_binary_column(shard["bytes"].combine_chunks()), window, folder
    )
    doc_ids = shard["first_doc"].to_numpy()[suffixes.string]
    window_groups = np.cumsum(suffixes.shared < window) - 1
    is_duplicate = min_by_group(window_groups, doc_ids)[window_groups] < doc_ids
    low = np.full(shard.num_rows, window, np.int32)
    high = np.zeros(shard.num_rows, np.int32)
    np.minimum.at(low, suffixes.string[is_duplicate], suffixes.start[is_duplicate])
    np.maximum.at(
        high, suffixes.string[is_duplicate], suffixes.start[is_duplicate] + window
    )
    return pa.table(
        {
            "bytes": shard["bytes"],
            "first_doc": shard["first_doc"],
            "low": low,
            "high": high,
        }
    )


def _remove_byte_spans(
    batches: Iterator[pa.RecordBatch], whole_characters: bool
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        rows, starts, ends = _merged_spans(block, whole_characters)
        num_rows = block.rows.num_rows
        yield pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "n_bytes": np.diff(block.bounds),
                "n_removed": np.bincount(rows, ends - starts, num_rows).astype(
                    np.int64
                ),
                "spans": build_struct_lists(
                    np.bincount(rows, minlength=num_rows), start=starts, end=ends
                ),
                "kept": block.without(
                    block.bounds[rows] + starts, block.bounds[rows] + ends
                ),
            }
        )


def _merged_spans(block: TextBlock, whole_characters: bool) -> tuple[np.ndarray, ...]:
    """Merge a block's spans into maximal ranges and return the row, start and end of each."""
    rows, starts, ends = merge_ranges(
        *flatten_struct_lists(block.rows["spans"], "start", "end")
    )
    if not whole_characters:
        return rows, starts, ends
    # Shrink spans to UTF-8 character boundaries. A character has at most three continuation bytes.
    is_continuation = np.append(block.data >> 6 == 0b10, False)
    is_continuation[block.bounds] = False
    for _ in range(3):
        starts += is_continuation[block.bounds[rows] + starts]
        ends -= is_continuation[block.bounds[rows] + ends]
    is_nonempty = starts < ends
    return rows[is_nonempty], starts[is_nonempty], ends[is_nonempty]
