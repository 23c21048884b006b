"""Detect benchmark contamination in a corpus using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A document span
can reach the containment threshold only if it contains one of the first few shingles (the prefix). For full
containment, the prefix is just the rarest shingle. Only prefixes are therefore joined with the corpus. Length and
position filters then reduce each joined pair to one window-sized candidate span, which is verified word by word.
See Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).

The corpus is scanned twice and never shuffled: a bounded-size Bloom filter prunes shingles that cannot match. The
benchmark remains a distributed table, so it can be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakehouse.llm.arrays import spread, rolling_hashes
from wakehouse.llm.corpus import SPANS_TYPE, Workspace, document_bytes
from wakehouse.llm.texts import ALPHANUMERIC_WORDS, WordIndex, iter_text_blocks
from wakehouse.sources.scratch import checkpoint

# Cap the Bloom filter at 2^21 64-bit cells (16 MB). Exceeding its capacity only raises the false positive rate.
_MAX_CELL_BITS = 21
_ROWS_AT_ONCE = 20_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item.

    A window is `window` consecutive words of an item's `text`; a shorter item forms a single window. It matches a
    document span of the same length if at least `min_containment` of its shingles (by default all) appear at the
    same offsets. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Returns `doc_id`, `n_words`, `n_hit`, the `spans` of matched word positions, and the distinct `item_ids` as sorted
    strings. Null text has no words. Items with a null `item_id` still match but are not listed, and duplicate items
    have no effect. Documents with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`, keeping
    the greatest text. Other columns are ignored.
    """
    if min(window, shingle) < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "Windows and shingles need at least one word, and the containment must lie in (0, 1]"
        )
    texts = document_bytes(docs)
    with Workspace(docs.sparkSession) as workspace:
        item_windows = workspace.keep(_extract_item_windows(benchmark, window))
        tokens, token_filter = _materialize_and_build_filter(
            workspace,
            _extract_shingles(item_windows.select("window").distinct(), shingle),
        )
        prefixes = _select_prefix_tokens(
            tokens, _count_corpus_shingles(texts, token_filter), min_containment
        )
        prefixes, prefix_filter = _materialize_and_build_filter(workspace, prefixes)
        probes = workspace.keep(_build_probes(texts, prefix_filter, window))
        matches = _find_occurrences(probes, prefixes).join(item_windows, "window")
        result = (
            probes.where("shingle IS NULL")
            .select("doc_id", "n_words")
            .join(_merge_spans_by_document(matches), "doc_id", "left")
        )
        defaults = {
            "n_hit": "0L",
            "spans": f"CAST(array() AS {SPANS_TYPE})",
            "item_ids": "CAST(array() AS array<string>)",
        }
        return checkpoint(
            result.withColumns(
                {
                    name: F.coalesce(name, F.expr(value))
                    for name, value in defaults.items()
                }
            )
        )


def _extract_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return distinct (`item_id`, `window`) pairs, with each window as a string of space-separated words."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = WordIndex(block, ALPHANUMERIC_WORDS)
            window_counts = np.maximum(words.counts - window + 1, words.counts > 0)
            for starts in _iter_batches(spread(words.bounds[:-1], window_counts)):
                rows = words.rows_of(starts)
                phrases = words.phrases(
                    starts, np.minimum(starts + window, words.bounds[rows + 1])
                )
                yield pa.record_batch(
                    {"item_id": block.rows["item_id"].take(rows), "window": phrases}
                )

    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    ).where("text IS NOT NULL")
    item_windows = items.mapInArrow(extract_windows, "item_id string, window binary")
    return item_windows.withColumn("window", F.col("window").cast("string")).distinct()


def _extract_shingles(windows: DataFrame, shingle: int) -> DataFrame:
    """Explode each `window` into `shingle` rows with their `offset` and `width` and the window's `length` in words."""
    return (
        windows.withColumn("words", F.split("window", " "))
        .withColumns(
            {
                "length": F.size("words"),
                "width": F.least(F.size("words"), F.lit(shingle)),
            }
        )
        .withColumn("offset", F.expr("explode(sequence(0, length - width))"))
        .withColumn(
            "shingle",
            F.expr("CAST(array_join(slice(words, offset + 1, width), ' ') AS binary)"),
        )
        .drop("words")
    )


def _count_corpus_shingles(
    texts: DataFrame, bloom_filter: _ShingleBloomFilter
) -> DataFrame:
    """Count the corpus occurrences of each `shingle` that passes the Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = WordIndex(block, ALPHANUMERIC_WORDS)
            for width, starts in bloom_filter.passing(words):
                counts = words.phrases(starts, starts + width).value_counts()
                yield pa.record_batch(counts.flatten(), ["shingle", "times"])

    return (
        texts.mapInArrow(count_shingles, "shingle binary, times long")
        .groupBy("shingle")
        .agg(F.sum("times").alias("times"))
    )


def _select_prefix_tokens(
    tokens: DataFrame, shingle_counts: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's rarest tokens (allowed misses + 1). Drop any absent from the corpus, as they cannot join."""
    num_shingles = F.col("length") - F.col("width") + 1
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("times"), "shingle", "offset"
    )
    return (
        tokens.join(shingle_counts, "shingle", "left")
        .withColumn("needed", F.ceil(F.round(num_shingles * min_containment, 9)))
        .withColumn("rank", F.row_number().over(by_frequency))
        .where(
            (F.col("rank") <= num_shingles - F.col("needed") + 1) & F.isnotnull("times")
        )
        .drop("rank", "times")
    )


def _build_probes(
    texts: DataFrame, bloom_filter: _ShingleBloomFilter, window: int
) -> DataFrame:
    """Build the probe side of the join: one row per `shingle` occurrence that passes the Bloom filter.

    Each row has the shingle's `position` and a `context` that begins at `context_start` and covers every window
    containing it. Each document also gets one row with a null shingle, so `n_words` is available without a rescan.
    """
    int_fields = dict.fromkeys(
        ("doc_id", "n_words", "position", "context_start"), pa.int64()
    )
    schema = pa.schema({**int_fields, "shingle": pa.binary(), "context": pa.binary()})

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = WordIndex(block, ALPHANUMERIC_WORDS)
            null_columns = [
                pa.nulls(block.rows.num_rows, dtype) for dtype in schema.types[2:]
            ]
            yield pa.record_batch([block.doc_ids, words.counts, *null_columns], schema)
            for width, starts in bloom_filter.passing(words):
                rows = words.rows_of(starts)
                doc_starts = words.bounds[rows]
                doc_ends = words.bounds[rows + 1]
                context_starts = np.maximum(starts + width - window, doc_starts)
                context_ends = np.minimum(starts + window, doc_ends)
                phrases = words.phrases(starts, starts + width), words.phrases(
                    context_starts, context_ends
                )
                yield pa.record_batch(
                    [
                        block.doc_ids[rows],
                        doc_ends - doc_starts,
                        starts - doc_starts,
                        context_starts - doc_starts,
                        *phrases,
                    ],
                    schema,
                )

    return texts.mapInArrow(generate_probes, from_arrow_schema(schema))


def _find_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join probes to prefixes, filter and verify candidates, and return each `window` match's `start` and `end`."""
    overlap_sql = "size(filter(sequence(1, length - width + 1), i -> slice(here, i, width) = slice(wanted, i, width)))"
    return (
        probes.join(prefixes.withColumn("wanted", F.split("window", " ")), "shingle")
        .where("length <= n_words")
        .withColumn("start", F.expr("CAST(position - offset AS int)"))
        .where("start BETWEEN 0 AND n_words - length")
        .withColumn(
            "here",
            F.expr(
                "slice(split(string(context), ' '), int(start - context_start) + 1, length)"
            ),
        )
        .where(
            f"here = wanted OR (needed <= length - width AND {overlap_sql} >= needed)"
        )
        .selectExpr("doc_id", "window", "start", "start + length AS end")
    )


def _merge_spans_by_document(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into spans."""
    by_start = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        by_start.rangeBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matches.withColumn(
            "opens",
            F.when(
                F.coalesce(F.col("start") > prev_max_end, F.lit(True)), F.col("start")
            ),
        )
        .withColumn("start_of_span", F.max("opens").over(by_start))
        .groupBy("doc_id", F.col("start_of_span").alias("start"))
        .agg(F.max("end").alias("end"), F.collect_set("item_id").alias("item_ids"))
    )
    return spans.groupBy("doc_id").agg(
        F.expr("sum(end - start) AS n_hit"),
        F.expr("sort_array(collect_list(struct(start, end))) AS spans"),
        F.expr(
            "sort_array(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
        ),
    )


@dataclass(frozen=True)
class _ShingleBloomFilter:
    """A blocked Bloom filter over shingles of the given widths. Each shingle sets three bits in one cell."""

    cells: Broadcast[np.ndarray]
    cell_bits: int
    widths: list[int]

    def passing(self, words: WordIndex) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the width and start word indices of shingles that may be in the set, in batches."""
        hashes = words.hashes()
        for width in self.widths:
            cell_indices, masks = _filter_bits(
                rolling_hashes(hashes, width), self.cell_bits
            )
            starts = np.flatnonzero(self.cells.value[cell_indices] & masks == masks)
            for batch in _iter_batches(
                starts[starts + width <= words.bounds[words.rows_of(starts) + 1]]
            ):
                yield width, batch


def _materialize_and_build_filter(
    workspace: Workspace, tokens: DataFrame
) -> tuple[DataFrame, _ShingleBloomFilter]:
    """Materialize the tokens and build a Bloom filter over their shingles."""
    tokens, metrics = workspace.keep_and_measure(tokens, widths=F.collect_set("width"))
    cell_bits = min(metrics["rows"].bit_length() + 2, _MAX_CELL_BITS)
    widths = list(metrics["widths"])

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = WordIndex(block, ALPHANUMERIC_WORDS)
            for width in widths:
                hashes = rolling_hashes(words.hashes(), width)[
                    words.bounds[:-1][words.counts == width]
                ]
                yield pa.record_batch(
                    list(_filter_bits(hashes, cell_bits)), ["cell", "bits"]
                )

    masks = tokens.select(F.col("shingle").alias("text")).mapInArrow(
        compute_masks, "cell long, bits long"
    )
    masks = masks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(1 << cell_bits, np.int64)
    cells[masks["cell"].to_numpy()] = masks["bits"].to_numpy()
    return tokens, _ShingleBloomFilter(
        tokens.sparkSession.sparkContext.broadcast(cells), cell_bits, widths
    )


def _filter_bits(hashes: np.ndarray, cell_bits: int) -> tuple[np.ndarray, np.ndarray]:
    masks = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
    return (hashes >> (64 - cell_bits)).view(np.int64), masks.view(np.int64)


def _iter_batches(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + _ROWS_AT_ONCE]
        for start in range(0, len(values), _ROWS_AT_ONCE)
    )
