"""Tests for listing, reading and cleaning up a landing area."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest

from tests.builders import ago, file_key, make_dataframe, write_landing_file
from tests.comparison import as_dict, rows_of, sorted_column_values
from wakehouse.maintenance.retention import expire_landing
from wakehouse.session import create_small_dataframe
from wakehouse.sources.landing import LandingArea
from wakehouse.tables import REGISTRY

PATH_KEYS = [
    "ship-1/a.json",
    "ship-1/deep/b 100%+é.json",
    "loose.json",
    "ship-2/_hidden",
    "ship-2/.dot",
]
ANY_KEYS = [*PATH_KEYS, "ship-1", "", "../up", "a//b:c", "long/" + "é" * 300]


@pytest.mark.parametrize(("encoded", "keys"), [(False, PATH_KEYS), (True, ANY_KEYS)])
def test_every_key_is_listed_read_and_archived(spark, tmp_path, encoded, keys):
    landing = LandingArea(spark, str(tmp_path), encoded)
    for key in keys:
        write_landing_file(landing, key, key)
    write_landing_file(landing, keys[0], "", bucket="relay")

    files = landing.read_texts(landing.listing()).drop("modified_at", "error_text")
    expected = [("telemetry", key, len(key.encode()), key) for key in keys] + [
        ("relay", keys[0], 0, "")
    ]
    assert rows_of(files) == sorted(expected)

    landing.archive(landing.listing().where("bucket_name = 'telemetry'"))
    assert sorted_column_values(landing.listing(), "bucket_name") == ["relay"]
    assert sorted(
        path.read_text()
        for path in (tmp_path / "_archive").rglob("*")
        if path.is_file()
    ) == sorted(keys)


def test_read_texts_limits_size_of_multi_file_arrow_batches(landing, monkeypatch):
    sizes = {
        file_key(index): megabytes << 20
        for index, megabytes in enumerate([1, 1, 1, 6, 3, 3, 0, 1])
    }
    for key, size in sizes.items():
        write_landing_file(landing, key, " " * size)
    files = landing.listing().coalesce(1).sortWithinPartitions("file_key")
    map_in_arrow = type(files).mapInArrow

    def check_batch_size(batch):
        if batch.num_rows > 1 and batch.nbytes > 5 << 20:
            raise MemoryError(f"a worker gathered {batch.nbytes} bytes")
        return batch

    def map_with_size_check(df, func, schema):
        return map_in_arrow(
            df, lambda batches: map(check_batch_size, func(batches)), schema
        )

    monkeypatch.setattr(type(files), "mapInArrow", map_with_size_check)
    text_lengths = landing.read_texts(files).selectExpr(
        "file_key", "length(file_text) AS size"
    )
    assert rows_of(text_lengths) == sorted(sizes.items())


def test_lookup_rejects_path_traversal_and_invalid_keys(spark, landing, tmp_path):
    (tmp_path / "outside.json").write_text("[]")
    write_landing_file(landing, "inside.json", "[]")
    lookup_keys = [
        ("telemetry", "inside.json"),
        ("telemetry", "../../outside.json"),
        ("..", "outside.json"),
    ]
    lookup_keys += [("telemetry", None), ("telemetry", "nul\0")]
    files = create_small_dataframe(
        spark, lookup_keys, "bucket_name string, file_key string"
    )
    result = landing.look_up(files)
    assert sorted_column_values(result.where("size_bytes IS NOT NULL"), "file_key") == [
        "inside.json"
    ]
    assert result.where("error_text LIKE 'FileNotFoundError:%'").count() == 4


def test_skewed_listing_is_distributed_across_partitions(landing):
    keys = [file_key(index) for index in range(600)] + [file_key(1, "ship-2")]
    for key in keys:
        write_landing_file(landing, key, "[]")
    listing = landing.listing().selectExpr("file_key", "spark_partition_id() AS task")
    assert sorted_column_values(listing, "file_key") == keys
    assert max(sorted_column_values(listing.groupBy("task").count(), "count")) < 200


def test_expired_files_are_removed_only_on_request(spark, landing):
    for key, age in (
        ("loaded", timedelta(days=2)),
        ("missed", timedelta(days=1)),
        ("young", timedelta(hours=23)),
    ):
        mtime = (ago() - age).timestamp()
        os.utime(write_landing_file(landing, key, "[]"), (mtime, mtime))
    registry = make_dataframe(spark, REGISTRY, [{"file_key": "loaded"}])

    report = expire_landing(landing.listing(), registry, ago())
    assert as_dict(report, "file_key", "processed") == {"loaded": True, "missed": False}
    assert landing.listing().count() == 3
    assert (
        expire_landing(landing.listing(), registry, ago(), clear_from=landing).count()
        == 2
    )
    assert sorted_column_values(landing.listing(), "file_key") == ["young"]
