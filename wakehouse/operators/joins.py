"""Key membership joins against a table that may have duplicate keys and be much larger than the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.sources.scratch import ScratchSpace

# Keys are broadcast as 8-byte hashes, so this many take tens of MB regardless of key length.
MAX_BROADCAST_KEYS = 2_000_000


def anti_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join keys are not in `right`. Either side may have heavily skewed keys.

    The right side is deduplicated before the shuffle. Spark splits a hot key in `rows` only if both sides
    come directly from the join's own shuffle. Grouping by a struct instead of the key columns ensures this.
    """
    right_keys = (
        right.select(F.struct(*keys).alias("known")).distinct().select("known.*")
    )
    return rows.join(right_keys, list(keys), "left_anti")


def anti_join_small(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Like `anti_join`, for a right side that is usually small or empty but may be of any size.

    Its keys are materialized first, so Spark knows their size and shuffles `rows` only when necessary.
    """
    right_keys, metrics = scratch.keep_and_measure(right.select(*keys).distinct())
    return rows.join(right_keys, list(keys), "left_anti") if metrics["rows"] else rows


def with_match_flag(
    rows: DataFrame, right: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add a boolean `output_col` for whether the key exists in `right`. Assumes few duplicate keys in `rows`."""
    right_keys = right.select(key).distinct().withColumn(output_col, F.lit(True))
    return rows.join(right_keys, key, "left").withColumn(
        output_col, F.isnotnull(output_col)
    )


def prefilter_by_batch_keys(
    target: DataFrame, batch: DataFrame, key: str, batch_rows: int
) -> DataFrame:
    """Filter `target` during the scan to rows whose key may occur in a batch of known size.

    Joining the result avoids shuffling the full table. All matching rows are kept, but false positives are
    possible: if the batch is too large to broadcast, `target` is returned unfiltered for the join to handle.
    """
    if batch_rows > MAX_BROADCAST_KEYS:
        return target
    hashes = F.broadcast(batch.select(F.xxhash64(key).alias("key_hash")))
    return target.join(hashes, F.xxhash64(key) == F.col("key_hash"), "left_semi")
