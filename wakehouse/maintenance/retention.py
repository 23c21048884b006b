"""Retention policies for registry entries, quarantine entries and landing files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakehouse.functions.file_keys import key_upload_time
from wakehouse.ingest.batch import REGISTRY_CUTOFF
from wakehouse.monitoring.landing import LANDING_TTL, expired_files
from wakehouse.operators.shapes import union_by_name
from wakehouse.session import run_concurrently
from wakehouse.sources.landing import LandingArea
from wakehouse.sources.layouts import as_given, balanced
from wakehouse.sources.scratch import ScratchSpace, checkpoint
from wakehouse.sources.warehouse import Transaction
from wakehouse.tables import (
    BY_UPLOAD_WEEK,
    QUARANTINE,
    QUARANTINED_PARTS,
    REGISTRY,
    Table,
)


def apply_retention(
    tx: Transaction,
    listing: DataFrame,
    now: datetime,
    retention: timedelta = timedelta(days=30),
) -> DataFrame:
    """Drop registry and quarantine entries older than `retention`, and return kept and dropped counts per file.

    A registry entry's age is based on the upload time in its key. The entry is retained if the key has no upload time,
    or if its file is still in the landing area `listing`, since it would otherwise be loaded again.
    Only weeks that contain expired entries are rewritten.
    """
    with ScratchSpace(tx.base.spark) as scratch:
        policy = _RetentionPolicy.begin(tx, listing, now - retention, scratch)
        count_job = partial(
            policy.count,
            {table: tx.base.read(table) for table in (REGISTRY, QUARANTINE)},
        )
        write_jobs = [
            partial(policy.drop_from, tx, table)
            for table in (REGISTRY, QUARANTINE, QUARANTINED_PARTS)
        ]
        return run_concurrently(tx.base.spark, [count_job, *write_jobs])[0]


def overwrite_with_retained(
    tx: Transaction,
    registry: DataFrame,
    quarantine: DataFrame,
    listing: DataFrame,
    now: datetime,
    retention: timedelta,
) -> DataFrame:
    """Like `apply_retention`, but overwrite the stored tables with the retained entries of the given DataFrames."""
    tables = {REGISTRY: registry, QUARANTINE: quarantine}
    with ScratchSpace(tx.base.spark) as scratch:
        policy = _RetentionPolicy.begin(tx, listing, now - retention, scratch)
        jobs = [
            partial(policy.count, tables),
            partial(policy.drop_from, tx, QUARANTINED_PARTS),
        ]
        for table, rows in tables.items():
            jobs.append(
                partial(
                    tx.rewrite,
                    table,
                    tx.base.folders_of(table),
                    policy.kept(table, rows),
                )
            )
        return run_concurrently(tx.base.spark, jobs)[0]


def expire_landing(
    listing: DataFrame,
    registry: DataFrame,
    now: datetime,
    ttl: timedelta = LANDING_TTL,
    clear_from: LandingArea | None = None,
) -> DataFrame:
    """Return the listed files whose TTL has expired. If `clear_from` is given, also move them to its archive."""
    expired = expired_files(listing, registry, now, ttl)
    if clear_from:
        expired = checkpoint(expired)
        clear_from.archive(expired)
    return expired


@dataclass(frozen=True)
class _RetentionPolicy:
    """Expires entries older than `cutoff`, except registry entries for files in `still_landed`."""

    cutoff: datetime
    still_landed: DataFrame

    @classmethod
    def begin(
        cls,
        tx: Transaction,
        listing: DataFrame,
        cutoff: datetime,
        scratch: ScratchSpace,
    ) -> _RetentionPolicy:
        """Materialize the listing, and record the cutoff so later loads know older registry entries may be missing."""
        tx.marks[REGISTRY_CUTOFF] = max(
            int(cutoff.timestamp()), tx.base.marks.get(REGISTRY_CUTOFF, 0)
        )
        old_files = listing.where(_uploaded_before(cutoff)).select(
            "file_key", F.lit(True).alias("landed")
        )
        return cls(cutoff, scratch.keep(old_files.distinct()))

    def mark(self, table: Table, rows: DataFrame) -> DataFrame:
        """Add a boolean `expired` column."""
        if table is not REGISTRY:
            return rows.withColumn("expired", F.col("first_seen") < self.cutoff)
        entries = rows.join(self.still_landed, "file_key", "left")
        return entries.withColumn(
            "expired", _uploaded_before(self.cutoff) & F.isnull("landed")
        )

    def kept(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the rows that have not expired."""
        return self.mark(table, rows).where("NOT expired")

    def count(self, tables: Mapping[Table, DataFrame]) -> DataFrame:
        """Count `kept_rows` and `dropped_rows` per `table_name` and `file_key`."""
        marked = (
            self.mark(table, rows).withColumn("table_name", F.lit(table.name))
            for table, rows in tables.items()
        )
        counts = F.expr("count_if(NOT expired) AS kept_rows"), F.expr(
            "count_if(expired) AS dropped_rows"
        )
        return checkpoint(
            union_by_name(*marked).groupBy("table_name", "file_key").agg(*counts)
        )

    def drop_from(self, tx: Transaction, table: Table) -> None:
        """Drop expired rows from a stored table, rewriting only the weeks that contain them."""
        if not tx.base.folders_of(table):
            return
        expired = self.mark(table, tx.base.read(table)).where("expired")
        if folders := tx.base.folders_of(
            table, set(expired.agg(F.collect_set(BY_UPLOAD_WEEK.value())).first()[0])
        ):
            layout = as_given if table is QUARANTINED_PARTS else balanced
            tx.rewrite(
                table,
                folders,
                self.kept(table, tx.base.read_folders(table, folders)),
                layout,
            )


def _uploaded_before(cutoff: datetime) -> Column:
    return F.coalesce(key_upload_time(F.col("file_key")) < cutoff, F.lit(False))
