"""Tests for warehouse storage, which commits table changes atomically even with concurrent writers."""

from __future__ import annotations

from dataclasses import replace

import pytest
from tests.comparison import rows_of
from wakehouse.maintenance.layout import compact
from wakehouse.session import create_small_dataframe
from wakehouse.sources.folders import Folder
from wakehouse.sources.scratch import ScratchSpace, get_shared_folder
from wakehouse.tables import MEASUREMENTS, Table

NOTES = Table("notes", {"note": "string"})
CLAIMS = Table("claims", {"note": "string"}, write_key="note")


@pytest.fixture
def notes(spark):
    return lambda *texts: create_small_dataframe(
        spark, [(text,) for text in texts], NOTES.ddl
    )


def test_discard_deletes_only_folders_owned_by_current_process(spark, tmp_path):
    (tmp_path / "foreign").mkdir()
    root = Folder(spark, str(tmp_path))
    owned_dir = root.reserve("own-")
    root.write_text(f"{owned_dir}/file", "text")
    assert not any(
        root.discard(name)
        for name in ("foreign", "", f"{owned_dir}/..", f"{owned_dir}/../foreign")
    )
    assert root.discard(owned_dir)
    assert root.entries() == ["foreign"]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark, notes):
    shared_folder = get_shared_folder(spark)
    with ScratchSpace(spark) as scratch:
        materialized_df, metrics = scratch.keep_and_measure(notes("a", "b"))
        table_dir = materialized_df.inputFiles()[0].split("/")[-2]
        assert metrics == {"rows": 2} and shared_folder.exists(table_dir)
    assert not shared_folder.exists(table_dir)
