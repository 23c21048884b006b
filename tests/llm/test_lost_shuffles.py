"""Test that jobs return the same rows when shuffle output is repeatedly lost, as happens on executor failure."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

import corpus_pipeline
from tests.comparison import rows_of
from wakehouse.llm import queries


@contextmanager
def losing_shuffles(spark, every_jobs: int = 3) -> Iterator[list[int]]:
    """Unregister all shuffle output mid-job, about once every `every_jobs` jobs. Yield the affected job IDs."""
    sc = spark.sparkContext
    affected_job_ids = []
    stop_event = Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.01):
            job_id = max(sc.statusTracker().getActiveJobsIds(), default=None)
            if job_id is not None and (
                not affected_job_ids or job_id >= affected_job_ids[-1] + every_jobs
            ):
                sc._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                affected_job_ids.append(job_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.nearest_neighbours, corpus_pipeline.run]
)
def test_lost_shuffle_output_does_not_change_results(spark, data_root, query):
    path = str(data_root / "sf0.001")
    expected = rows_of(query(spark, path))
    with losing_shuffles(spark) as affected_job_ids:
        actual = rows_of(query(spark, path))
    assert len(affected_job_ids) >= 3
    assert expected and actual == expected
