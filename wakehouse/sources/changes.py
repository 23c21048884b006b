"""Read a warehouse table as a streaming change feed.

A file stream over the table's own folder would pick up uncommitted writes and reprocess every row after a
compaction. The change feed streams manifests instead, each of which lists the folders its version appended.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakehouse.sources.warehouse import (
    ALL_MANIFESTS,
    MANIFEST_COLUMNS,
    Transaction,
    Warehouse,
    version_folder,
)
from wakehouse.tables import Table

_VERSIONS_PER_BATCH = 1000


@dataclass(frozen=True)
class ChangeFeedReader:
    """Reads an initial snapshot of the tables, taken when consumer `name` first starts, and all later appends.

    `combine` merges each table's new rows into one DataFrame. Rewrites, such as compactions and repairs, emit no
    rows. A consumer that pauses for longer than the version retention period fails rather than skipping data.
    """

    warehouse: Warehouse
    name: str
    tables: Sequence[Table]
    combine: Callable[..., DataFrame] = lambda df: df

    def versions(self) -> DataFrame:
        """Stream one row per `version`, with the `new_folders` of every table."""
        start_version = _first_version(self.warehouse, self.name)
        reader = self.warehouse.spark.readStream
        reader = reader.option("maxFilesPerTrigger", _VERSIONS_PER_BATCH)
        manifests_df = reader.json(
            self.warehouse.root.path(ALL_MANIFESTS), MANIFEST_COLUMNS, mode="FAILFAST"
        )
        new_folders = F.when(
            F.col("version") == start_version, F.col("folders")
        ).otherwise(F.col("appended"))
        return manifests_df.where(F.col("version") >= start_version).select(
            "version", new_folders.alias("new_folders")
        )

    def rows_of(self, batch_df: DataFrame) -> DataFrame:
        """Read the rows added by a micro-batch of the `versions` stream."""
        versions = dict(batch_df.collect())
        snapshot = self.warehouse.snapshot()
        if versions:
            self._check_for_gap(min(versions), max(versions))
        folders = (
            [name for added in versions.values() for name in added.get(table.name, ())]
            for table in self.tables
        )
        return self.combine(*map(snapshot.read_folders, self.tables, folders))

    def _check_for_gap(self, min_version: int, max_version: int) -> None:
        root = self.warehouse.root
        offset_file = f"_streams/{self.name}/reached"
        last_seen = root.read_number(offset_file)
        if (
            last_seen is not None
            and min_version > last_seen + 1
            and not root.exists(version_folder(last_seen + 1))
        ):
            raise LookupError(
                f"{self.name} has paused too long: version {last_seen + 1} is no longer kept"
            )
        root.note_number(offset_file, max(max_version, last_seen or 0))


def _first_version(warehouse: Warehouse, consumer_name: str) -> int:
    """Return a consumer's starting version, recording it in the warehouse on the first run."""
    mark_key = f"{consumer_name}_first_version"

    def get_or_set_version(tx: Transaction) -> int:
        if mark_key in tx.base.marks:
            return tx.base.marks[mark_key]
        return tx.marks.setdefault(mark_key, tx.base.version)

    return warehouse.transact(get_or_set_version)
