"""A batch of landing files: its listing, its parsed records and its writes to the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import astuple, dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakehouse.functions.file_keys import key_upload_time
from wakehouse.ingest.bronze import BRONZE
from wakehouse.ingest.merge import MERGE_KEY
from wakehouse.ingest.quarantine import QUARANTINE_KEY, quarantine_entries, with_text_id
from wakehouse.ingest.records import OK, InputSize, repartition_files
from wakehouse.ingest.registry import entries_uploaded_in, upload_hours
from wakehouse.ingest.sensors import is_loadable
from wakehouse.operators.joins import prefilter_by_batch_keys, anti_join_small
from wakehouse.operators.shapes import union_by_name
from wakehouse.session import run_concurrently, create_small_dataframe
from wakehouse.sources.landing import LandingArea
from wakehouse.sources.layouts import as_given, sized_for
from wakehouse.sources.scratch import ScratchSpace
from wakehouse.sources.warehouse import Snapshot, Transaction, labels_of
from wakehouse.tables import (
    LOADER_LABEL,
    MEASUREMENTS,
    QUARANTINE,
    QUARANTINED_PARTS,
    REGISTRY,
    Table,
)

DUPLICATE = "duplicate"

# Key of the upload-time watermark, in epoch seconds, before which retention may have deleted registry entries.
REGISTRY_CUTOFF = "registry_cutoff"

LOAD_LOG = Table(
    "load_batches",
    {
        "started_at": "timestamp",
        "duration_sec": "double",
        "offered_files": "bigint",
        "loaded_files": "bigint",
        "added_rows": "bigint",
        "quarantine_entries": "bigint",
    },
)


def is_rejected() -> Column:
    """Check whether a file's `verdict` requires it to be quarantined."""
    return ~F.col("verdict").isin(OK, DUPLICATE)


@dataclass(frozen=True)
class LoadReport:
    """Batch metrics recorded in LOAD_LOG. Listed files that were not loaded were duplicate, invalid or unreadable."""

    started_at: datetime
    duration_sec: float
    offered_files: int
    loaded_files: int
    added_rows: int
    quarantine_entries: int

    def __str__(self) -> str:
        return (
            f"Loaded {self.loaded_files} of {self.offered_files} files in {self.duration_sec:.1f} s: "
            f"{self.added_rows} rows added, {self.quarantine_entries} entries quarantined"
        )


@dataclass(frozen=True)
class BatchListing:
    """A batch's files, deduplicated by key, with statistics computed from the listing before any file is read."""

    files: DataFrame
    made_at: datetime
    volume: InputSize
    upload_hours: list[int]
    first_upload_sec: int | None

    @classmethod
    def of(cls, listing: DataFrame, scratch: ScratchSpace) -> BatchListing:
        """Deduplicate and materialize a listing, which could otherwise change during the load."""
        created_at = datetime.now(UTC)
        deduplicated = listing.groupBy("file_key").agg(
            F.expr("min(struct(bucket_name, size_bytes)) AS copy")
        )
        files, metrics = scratch.keep_and_measure(
            deduplicated.select("file_key", "copy.*"),
            volume=InputSize.aggregate(),
            upload_hours=upload_hours(),
            first_upload=F.min(F.unix_seconds(key_upload_time(F.col("file_key")))),
        )
        return cls(
            files,
            created_at,
            InputSize(*metrics["volume"]),
            metrics["upload_hours"],
            metrics["first_upload"],
        )

    def entries_in(self, snapshot: Snapshot, table: Table) -> DataFrame:
        """Read the registry or quarantine entries that may match the batch's files."""
        return self.narrow(entries_uploaded_in(snapshot, table, self.upload_hours))

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Prefilter stored rows by the batch's file keys during the scan."""
        return prefilter_by_batch_keys(rows, self.files, "file_key", self.volume.files)

    def spread(self, files: DataFrame) -> DataFrame:
        """Repartition a subset of the files, with a task count based on the size of the whole batch."""
        return repartition_files(files, self.volume.tasks(files.sparkSession))


@dataclass(frozen=True)
class FileBatch:
    """Files that are read and validated once, and whose write can be retried after commit conflicts.

    `records` holds the validation results for the records of files not yet registered in the snapshot `seen`.
    `outcomes` has one row per file, whose `verdict` is 'ok', 'duplicate' or the rejection reason. A rejected
    file's content is in `file_text` or, if it was read `in_blocks`, in `blocks`. An unreadable file has an
    `error_text` and is left for a later batch.
    """

    landing: LandingArea
    scratch: ScratchSpace
    seen: Snapshot
    offer: BatchListing
    records: DataFrame
    outcomes: DataFrame
    blocks: DataFrame | None = None
    loadable_records: int = 0
    has_faults: bool = False
    event_weeks: Collection[int] = ()
    keep_raw: bool = False

    def write(self, tx: Transaction) -> LoadReport:
        """Write rows, registry entries and quarantine entries, skipping any committed by concurrent writers."""
        spark = tx.base.spark
        for table in (MEASUREMENTS, REGISTRY, QUARANTINE):
            tx.declare(table)
        steps = [
            partial(step, tx) for step in (self._load, self._set_aside, self._store_raw)
        ]
        (file_count, row_count), quarantine_count, _ = run_concurrently(spark, steps)

        duration = datetime.now(UTC) - self.offer.made_at
        report = LoadReport(
            self.offer.made_at,
            duration.total_seconds(),
            self.offer.volume.files,
            file_count,
            row_count,
            quarantine_count,
        )
        if report.offered_files:
            tx.append(
                LOAD_LOG, create_small_dataframe(spark, [astuple(report)], LOAD_LOG.ddl)
            )
        return report

    @property
    def readable(self) -> DataFrame:
        """The outcomes of the files that were read without error."""
        return self.outcomes.where(F.isnull("error_text"))

    def only(self, filter_files: Callable[[DataFrame], DataFrame]) -> FileBatch:
        """Return a batch with a subset of the files. `filter_files` must filter rows by `file_key`."""
        return replace(
            self,
            records=filter_files(self.records),
            outcomes=filter_files(self.outcomes),
        )

    def clear_landing(self) -> DataFrame:
        """Archive the readable files and return any failures. Call this only after `write` has been committed."""
        return self.landing.archive(self.offer.spread(self.readable))

    def _load(self, tx: Transaction) -> tuple[int, int]:
        """Write the loadable records, then register their files. Return the file and row counts."""
        if not self.loadable_records:
            return 0, 0
        rows = self._still_unregistered(self.records.where(is_loadable()), tx.base)
        if folders := self._folders_to_merge_with(tx.base):
            existing = self.offer.narrow(tx.base.read_folders(MEASUREMENTS, folders))
            rows = anti_join_small(rows, existing, MERGE_KEY, self.scratch)
        rows = rows.withColumn("recorded_at", F.current_timestamp())
        row_count = tx.append(
            MEASUREMENTS,
            rows,
            sized_for(tx.base.spark, self.loadable_records),
            [LOADER_LABEL],
        )
        accepted = self._still_unregistered(
            self.outcomes.where(F.col("verdict") == OK), tx.base
        )
        return (
            tx.append(
                REGISTRY, accepted, sized_for(tx.base.spark, self.offer.volume.files)
            ),
            row_count,
        )

    def _folders_to_merge_with(self, snapshot: Snapshot) -> list[str]:
        """Return the folders that may already contain rows from the batch's unregistered files.

        Folders written by a loader cannot, so in steady state the table is not scanned at all. The exception
        is a file old enough that retention may have deleted its registry entry.
        """
        folders = snapshot.folders_of(MEASUREMENTS, self.event_weeks)
        first_upload = self.offer.first_upload_sec
        cutoff = snapshot.marks.get(REGISTRY_CUTOFF)
        if first_upload is not None and cutoff is not None and first_upload <= cutoff:
            return folders
        return [folder for folder in folders if LOADER_LABEL not in labels_of(folder)]

    def _set_aside(self, tx: Transaction) -> int:
        """Quarantine rejected files in full and invalid records from the other files, skipping existing entries."""
        if not self.has_faults:
            return 0
        rejected = self.readable.where(is_rejected())
        files = rejected.where("NOT in_blocks")
        if self.blocks is not None:
            files = union_by_name(
                files,
                rejected.where("in_blocks")
                .drop("file_text")
                .join(self._references(), "file_key"),
            )
        invalid_records = self.records.where(~is_loadable()).join(
            self.outcomes.where(is_rejected()), "file_key", "left_anti"
        )
        entries = union_by_name(
            quarantine_entries(files, "verdict", "file_text"),
            quarantine_entries(invalid_records, "fault", "raw_text"),
        )
        entries = self._not_yet_quarantined(
            with_text_id(entries), tx.base, *QUARANTINE_KEY
        )
        if self.blocks is not None:
            entries = self.scratch.keep(entries)
            self._store_parts(
                tx, entries.join(rejected.where("in_blocks"), "file_key", "left_semi")
            )
        return tx.append(QUARANTINE, entries)

    def _references(self) -> DataFrame:
        """Build a placeholder `file_text` from the size and checksum of each file that was read in blocks."""
        reference = "format_string('%d bytes in parts, %016x', sum(length(content)), bit_xor(hashed))"
        hashed = self.blocks.withColumn("hashed", F.xxhash64("block_no", "content"))
        return hashed.groupBy("file_key").agg(F.expr(reference).alias("file_text"))

    def _store_parts(self, tx: Transaction, entries: DataFrame) -> None:
        """Store the blocks that new entries reference. Joining per block keeps each file distributed across tasks."""
        block_refs = self.blocks.select("file_key", "block_no").join(
            entries, "file_key"
        )
        block_refs, metrics = self.scratch.keep_and_measure(
            block_refs.withColumnRenamed("raw_text", "reference")
        )
        if metrics["rows"]:
            parts = self.blocks.join(
                block_refs.hint("shuffle_hash"), ["file_key", "block_no"]
            )
            tx.append(QUARANTINED_PARTS, parts, as_given)

    def _store_raw(self, tx: Transaction) -> None:
        """If `keep_raw` is set, append all records from new files, valid or not, to the bronze layer."""
        if self.keep_raw:
            records = self._still_unregistered(
                self.records.where(F.isnotnull("record_no")), tx.base
            )
            records = self._not_yet_quarantined(records, tx.base, "file_key")
            records = records.join(
                self.outcomes.where(F.isnotnull("error_text")), "file_key", "left_anti"
            )
            tx.append(BRONZE, records.withColumn("loaded_at", F.current_timestamp()))

    def _still_unregistered(self, rows: DataFrame, snapshot: Snapshot) -> DataFrame:
        return rows.join(
            snapshot.read_added(REGISTRY, since=self.seen), "file_key", "left_anti"
        )

    def _not_yet_quarantined(
        self, rows: DataFrame, snapshot: Snapshot, *join_keys: str
    ) -> DataFrame:
        if not snapshot.folders_of(QUARANTINE):
            return rows
        return anti_join_small(
            rows,
            with_text_id(self.offer.entries_in(snapshot, QUARANTINE)),
            join_keys,
            self.scratch,
        )
