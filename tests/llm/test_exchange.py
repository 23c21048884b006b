"""Test that packed shuffles preserve all records, balance tasks and pack rows efficiently at high bucket counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wakehouse.llm.arrays import mix64
from wakehouse.llm.exchange import RECORDS_PER_BUCKET, BucketSpec, Exchange, Records


def make_numbered_batches(count: int, batch_size: int) -> list[Records]:
    batches = np.array_split(np.arange(count), range(batch_size, count, batch_size))
    return [{"routes": mix64(numbers), "number": numbers} for numbers in batches]


@pytest.mark.parametrize("records", [0, 10, 1e5, 1e7, 1e13])
def test_bucket_and_task_sizes_stay_bounded_as_corpus_grows(spark, records):
    bucket_spec = BucketSpec.sized_for(spark, records)
    assert records <= bucket_spec.count * RECORDS_PER_BUCKET
    assert bucket_spec.count / bucket_spec.tasks in range(1, 9)
    assert (bucket_spec.tasks == 1) == (records <= 10)


def test_shuffle_distributes_buckets_evenly_across_tasks(spark):
    exchange = Exchange({"number": "i8"}, BucketSpec(count=14, tasks=7))
    packed_df = spark.createDataFrame(
        pa.concat_tables(exchange.pack_all(make_numbered_batches(5_050, 100)))
    )
    received_df = exchange.receive(
        packed_df,
        lambda number: pa.table({"numbers": [number.tolist()]}),
        "numbers array<long>",
    )
    received_df = received_df.withColumn("task", F.spark_partition_id())
    rows = received_df.collect()
    assert sorted(number for row in rows for number in row.numbers) == list(
        range(5_050)
    )
    assert np.bincount([row.task for row in rows]).tolist() == [2] * 7


def test_small_batches_pack_efficiently_with_many_buckets():
    exchange = Exchange({"number": "i4"}, BucketSpec(count=2_000, tasks=250))
    packed = pa.concat_tables(exchange.pack_all(make_numbered_batches(300_500, 1_000)))
    numbers = np.frombuffer(b"".join(packed["number"].to_pylist()), "i4")
    assert np.array_equal(np.sort(numbers), np.arange(300_500))
    assert len(numbers) / packed.num_rows > 40
