"""Folder operations on any Hadoop-compatible file system.

Only folders created by this process are ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Writer option that skips the _SUCCESS marker, for folders that readers only discover once they are complete.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_created_by_this_process: set[str] = set()


class Folder:
    """A root folder. All names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root).toString().rstrip("/")

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.uri}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._at(name))

    def create(self) -> None:
        """Create the root folder if it does not exist."""
        self._fs.mkdirs(self._at(""))

    def entries(self) -> list[str]:
        """Return the sorted names of the files and folders directly under the root."""
        return sorted(entry.getPath().getName() for entry in self._list(""))

    def subfolders(self, name: str = "") -> list[str]:
        """Return the sorted names of an entry's immediate subfolders, or an empty list if it does not exist."""
        return sorted(
            entry.getPath().getName()
            for entry in self._list(name)
            if entry.isDirectory()
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or None, without iterating over the matches."""
        matches = self._fs.globStatus(self._at(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_number(self, name: str) -> int | None:
        """Read an integer written by `note_number`. Return None if the file is missing or still being written."""
        with suppress(Py4JJavaError, ValueError):
            return int(self.read_text(name)) if self.exists(name) else None

    def note_number(self, name: str, number: int) -> None:
        """Write an integer to a file as a best-effort hint. Readers must tolerate its absence."""
        with suppress(Py4JJavaError):
            self.write_text(name, str(number), overwrite=True)

    def write_text(self, name: str, text: str, overwrite: bool = False) -> None:
        """Write a small text file."""
        stream = self._fs.create(self._at(name), overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def reserve(self, prefix: str) -> str:
        """Generate a unique folder name starting with `prefix` and register it as owned by this process."""
        name = f"{prefix}{uuid.uuid4().hex}"
        _created_by_this_process.add(self.path(name))
        return name

    def publish(self, name: str, file_name: str, text: str) -> bool:
        """Atomically create folder `name` containing one file. Return False if another writer created it first.

        Renaming onto an existing folder moves the staging folder inside it and leaves the existing file intact,
        so exactly one concurrent writer reads its own text back. Each writer must supply different text.
        """
        if self.exists(name):
            return False
        parent = name.rpartition("/")[0]
        staging_folder = self.reserve(f"{parent}/_draft-")
        self.write_text(f"{staging_folder}/{file_name}", text)
        self._fs.rename(self._at(staging_folder), self._at(name))
        _created_by_this_process.discard(self.path(staging_folder))
        is_published = self.read_text(f"{name}/{file_name}") == text
        if is_published:
            _created_by_this_process.add(self.path(name))
        return is_published

    def discard(self, name: str) -> bool:
        """Delete a folder only if this process owns it or its immediate parent."""
        path = self.path(name)
        parent = name.rpartition("/")[0]
        if _created_by_this_process.isdisjoint(
            {path, path.rpartition("/")[0]}
        ) or path.endswith("/.."):
            return False
        self._fs.delete(self._at(name), True)
        _created_by_this_process.discard(path)
        if self.path(parent) in _created_by_this_process and not len(
            self._list(parent)
        ):
            self.discard(parent)
        return True

    def own_folders(self) -> list[str]:
        """Return the folders under the root that this process has created and not yet deleted."""
        prefix = self.path("")
        return [
            path.removeprefix(prefix)
            for path in list(_created_by_this_process)
            if path.startswith(prefix)
        ]

    def _list(self, name: str) -> Iterable:
        return self._fs.listStatus(self._at(name)) if self.exists(name) else []

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))


def data_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List the path, length and modificationTime of each data file under `paths`, excluding markers and logs."""
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return listing_df.select("path", "length", "modificationTime")
