"""Quarantine invalid input with a rejection reason, and replay it later."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakehouse.ingest.merge import MERGE_KEY, event_weeks
from wakehouse.ingest.records import (
    OK,
    file_verdicts,
    is_complete,
    parse_block_records,
    parse_text_records,
)
from wakehouse.ingest.sensors import (
    NO_FAULT,
    validate_as_gps,
    is_loadable,
    with_payload,
)
from wakehouse.operators.evaluation import repartition_small_scan
from wakehouse.operators.joins import (
    prefilter_by_batch_keys,
    anti_join_small,
    anti_join,
)
from wakehouse.session import run_concurrently
from wakehouse.sources.layouts import sized_for
from wakehouse.sources.scratch import ScratchSpace
from wakehouse.sources.warehouse import Transaction, Warehouse
from wakehouse.tables import (
    MEASUREMENTS,
    QUARANTINE,
    QUARANTINED_PARTS,
    RAW_RECORD_KEY,
    RAW_RECORDS,
    REGISTRY,
    Table,
)

FILE_VERDICTS = Table(
    "file_verdicts",
    {
        "file_key": "string",
        "verdict": "string",
        "records": "bigint",
        "complete_records": "bigint",
    },
)
GOOD_RECORDS = Table("good_records", RAW_RECORDS.columns)
QUARANTINED_RECORDS = Table(
    "quarantined_records", {**RAW_RECORDS.columns, "reason": "string"}
)

# Deduplication key for the quarantine. Different text under the same file key is a separate entry.
QUARANTINE_KEY = ["file_key", "reason", "text_id"]


def with_text_id(entries: DataFrame) -> DataFrame:
    """Add `text_id`, the SHA-256 hash of `raw_text`."""
    return entries.withColumn("text_id", F.sha2("raw_text", 256))


def quarantine_entries(
    rows: DataFrame, reason_col: str, raw_text_col: str
) -> DataFrame:
    """Build quarantine rows from the given columns, with `first_seen` set to the current timestamp."""
    return rows.select(
        "file_key", reason_col, raw_text_col, F.current_timestamp()
    ).toDF(*QUARANTINE.columns)


def rejected_text() -> Column:
    """Return a `raw_text` column with the validated record as JSON, or null if the record is loadable."""
    return F.when(~is_loadable(), F.to_json("record")).alias("raw_text")


def validate_and_quarantine_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Validate each file's text, store and return the verdicts, and quarantine the files that fail."""
    verdicts = file_verdicts(parse_text_records(files), is_complete())
    warehouse.replace(
        FILE_VERDICTS, verdicts.withColumnRenamed("usable_records", "complete_records")
    )
    verdicts = warehouse.read(FILE_VERDICTS)

    def quarantine_invalid_files(tx: Transaction) -> None:
        invalid = verdicts.where(F.col("verdict") != OK).select(
            "file_key", F.col("verdict").alias("reason")
        )
        with ScratchSpace(warehouse.spark) as scratch:
            entries = quarantine_entries(
                files.join(scratch.keep(invalid), "file_key"), "reason", "file_text"
            )
            tx.append(
                QUARANTINE,
                anti_join(
                    with_text_id(entries),
                    with_text_id(tx.base.read(QUARANTINE)),
                    QUARANTINE_KEY,
                ),
            )

    warehouse.transact(quarantine_invalid_files)
    return verdicts


def screen_records(tx: Transaction, raw_records: DataFrame) -> tuple[int, int]:
    """Validate raw records, overwrite the good and quarantined record tables, and return both row counts."""
    validated = validate_as_gps(
        with_payload(repartition_small_scan(raw_records, *RAW_RECORD_KEY))
    )
    with ScratchSpace(tx.base.spark) as scratch:
        results = scratch.keep(
            validated.select(*RAW_RECORDS.columns, F.col("fault").alias("reason"))
        )
        write_valid = partial(
            tx.replace, GOOD_RECORDS, results.where(F.col("reason") == NO_FAULT)
        )
        write_invalid = partial(
            tx.replace, QUARANTINED_RECORDS, results.where(F.col("reason") != NO_FAULT)
        )
        valid_count, invalid_count = run_concurrently(
            tx.base.spark, [write_valid, write_invalid]
        )
    return valid_count, invalid_count


def summarize_bad_records(quarantined_records: DataFrame) -> DataFrame:
    """Return the occurrence count and first-seen time of each quarantined record."""
    return quarantined_records.groupBy("file_key", "record_no", "reason").agg(
        F.count("*").alias("times_seen"), F.min("loaded_at").alias("first_seen")
    )


def replay_quarantine(tx: Transaction) -> int:
    """Revalidate each distinct quarantined text of an unregistered file, and load the records that now pass.

    A text with a loadable record is removed from quarantine and its file is registered, so replay is idempotent.
    Its rejected records stay quarantined as individual entries. Returns the number of measurement rows added.
    """
    text_key = ["file_key", "text_id"]
    entries = with_text_id(tx.base.read(QUARANTINE))
    texts = (
        anti_join(
            entries.where(F.isnotnull("raw_text")), tx.base.read(REGISTRY), ["file_key"]
        )
        .groupBy(*text_key, F.col("raw_text").alias("file_text"))
        .agg(F.min("first_seen").alias("first_seen"))
        .withColumn("size_bytes", F.octet_length("file_text"))
    )
    with ScratchSpace(tx.base.spark) as scratch:
        texts, keys = scratch.keep(texts), [*text_key, "first_seen"]
        records = parse_text_records(texts, keys)
        if tx.base.folders_of(QUARANTINED_PARTS):
            parts = tx.base.read(QUARANTINED_PARTS).withColumn(
                "text_id", F.sha2("reference", 256)
            )
            records = records.unionByName(
                parse_block_records(parts.join(texts, keys, "left_semi"), keys)
            )
        validated = (
            validate_as_gps(records)
            .select("*", rejected_text())
            .drop("record", "payload")
        )
        records, record_stats = scratch.keep_and_measure(validated, weeks=event_weeks())

        rows = records.where(is_loadable()).withColumn(
            "recorded_at", F.current_timestamp()
        )
        recovered, recovered_stats = scratch.keep_and_measure(
            rows.select(*text_key).distinct(),
            weeks=F.collect_set(QUARANTINE.partitioning.value()),
        )
        if not recovered_stats["rows"]:
            return 0
        if tx.base.folders_of(MEASUREMENTS, record_stats["weeks"]):
            existing = prefilter_by_batch_keys(
                tx.base.read(MEASUREMENTS, record_stats["weeks"]),
                recovered,
                "file_key",
                recovered_stats["rows"],
            )
            rows = anti_join_small(rows, existing, MERGE_KEY, scratch)

        folders = tx.base.folders_of(QUARANTINE, recovered_stats["weeks"])
        entries = with_text_id(tx.base.read_folders(QUARANTINE, folders))
        rejected = records.where(~is_loadable() & F.isnull("file_fault")).join(
            recovered, text_key, "left_semi"
        )
        remaining = entries.join(recovered, text_key, "left_anti").unionByName(
            rejected.withColumnRenamed("fault", "reason").select(*entries.columns)
        )
        writes = [
            partial(
                tx.append,
                MEASUREMENTS,
                rows,
                sized_for(tx.base.spark, record_stats["rows"]),
            ),
            partial(tx.append, REGISTRY, recovered.select("file_key").distinct()),
            partial(tx.rewrite, QUARANTINE, folders, remaining),
        ]
        return run_concurrently(tx.base.spark, writes)[0]
