"""Executor-side landing area access: list, open, read and move individual files with Arrow's file system API."""

from __future__ import annotations

import logging
import os
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import cache, cached_property
from urllib.parse import quote, unquote
from zlib import crc32

import pyarrow as pa
from pyarrow import fs as arrow_fs

ARCHIVE_FOLDER = "_archive"

# Encoded names are URL-quoted and prefixed so that they are never empty or hidden. Names that exceed the file name
# length limit are split into nested folders with NAME_BREAK.
NAME_PREFIX = "name-"
NAME_BREAK = "+/"

_HASH_FOLDERS = 256

log = logging.getLogger(__name__)


class StoreError(OSError):
    """An object store error whose message is already formatted and includes the error type."""


def format_error(error: Exception) -> str:
    """Format an exception for the attempt log."""
    return (
        str(error)
        if isinstance(error, StoreError)
        else f"{type(error).__name__}: {error}"
    )


def resolve_arrow_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), uri.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


@dataclass(frozen=True)
class ObjectStore:
    """A client for the buckets under a root URI. Its generators consume and yield rows as dictionaries.

    Per-file errors are recorded in that file's `error_text` and do not block the other files.
    """

    uri: str
    encoded: bool

    @cached_property
    def location(self) -> tuple[arrow_fs.FileSystem, str]:
        """The Arrow file system and root path."""
        return resolve_arrow_path(self.uri)

    def name_of(self, file: dict) -> str:
        """Return a file's path relative to the root. Keys come from messages, so path traversal is rejected."""
        if file["file_key"] is None:
            raise FileNotFoundError("no file key was given")
        bucket = self._stored_as(file["bucket_name"])
        key = self._stored_as(file["file_key"])
        name = (
            f"{bucket}/{crc32(key.encode()) % _HASH_FOLDERS}/{key}"
            if self.encoded
            else f"{bucket}/{key}"
        )
        if (
            "/" in bucket
            or bucket == ARCHIVE_FOLDER
            or "\0" in name
            or {"", ".", ".."} & set(name.split("/"))
        ):
            raise FileNotFoundError(f"{name!r} is not the name of a file in a bucket")
        return name

    def original_name(self, stored_path: str) -> str:
        """Decode a stored path to the original bucket name or key."""
        return (
            unquote(stored_path.partition(NAME_PREFIX)[2].replace(NAME_BREAK, ""))
            if self.encoded
            else stored_path
        )

    def open_folders(
        self, entries: Iterable[dict], recursive: bool = False
    ) -> Iterator[dict]:
        """Add metadata to files and expand folders into their contents. Entries with a size pass through as is."""
        fs, root = self.location
        for entry in entries:
            if entry["size_bytes"] is not None:
                yield entry
                continue
            bucket_path = f"{root}/{self._stored_as(entry['bucket_name'])}/"
            for info in _list_path(fs, bucket_path + entry["file_key"], recursive):
                name = info.path.removeprefix(bucket_path)
                if info.is_file:
                    key = self.original_name(name)
                    yield {
                        **entry,
                        "file_key": key,
                        "size_bytes": info.size,
                        "modified_at": info.mtime,
                    }
                elif not recursive:
                    yield {**entry, "file_key": name}

    def look_up(self, files: Iterable[dict]) -> Iterator[dict]:
        """Add each file's `size_bytes`."""
        for file in files:
            with _capture_errors(file), self._open(file) as stream:
                file["size_bytes"] = stream.size()
            yield file

    def read(
        self, files: Iterable[dict], block_bytes: int | None = None
    ) -> Iterator[dict]:
        """Add each file's `content`, reading only block `block_no` if `block_bytes` is set."""
        for file in map(dict, files):
            with _capture_errors(file):
                file["content"] = self.fetch(file, block_bytes)
            yield file

    def move(self, files: Iterable[dict], folder: str) -> Iterator[dict]:
        """Move files to a folder under the root and yield those that fail. Missing files are ignored."""
        create_folder = cache(self.location[0].create_dir)
        for file in files:
            with _capture_errors(file), suppress(FileNotFoundError):
                target = f"{self.location[1]}/{folder}/{self.name_of(file)}"
                create_folder(target.rpartition("/")[0])
                self.take_away(file, target)
            if "error_text" in file:
                log.warning("Cannot clear %s: %s", file["file_key"], file["error_text"])
                yield file

    def fetch(self, file: dict, block_bytes: int | None) -> bytes:
        """Read a whole file, or a single block if `block_bytes` is set."""
        with self._open(file) as stream:
            if block_bytes:
                stream.seek(file["block_no"] * block_bytes)
            return stream.read(block_bytes)

    def take_away(self, file: dict, target: str) -> None:
        """Move a file from its bucket to `target`."""
        fs, root = self.location
        fs.move(f"{root}/{self.name_of(file)}", target)

    def _stored_as(self, name: str) -> str:
        if not self.encoded:
            return name
        return NAME_PREFIX + NAME_BREAK.join(
            re.findall(".{1,200}", quote(name, safe=""))
        )

    def _open(self, file: dict) -> pa.NativeFile:
        fs, root = self.location
        return fs.open_input_file(f"{root}/{self.name_of(file)}")


def _list_path(
    fs: arrow_fs.FileSystem, path: str, recursive: bool
) -> Iterator[arrow_fs.FileInfo]:
    """Yield the file at `path`, or its contents if it is a folder.

    A mounted file system can stream names without metadata. The expensive per-file stat calls are deferred to the
    next step, so that even a single huge folder is processed in parallel across tasks.
    """
    if (info := fs.get_file_info(path)).is_file:
        yield info
    elif isinstance(fs, arrow_fs.LocalFileSystem) and not recursive:
        with suppress(FileNotFoundError), os.scandir(path) as entries:
            yield from (arrow_fs.FileInfo(entry.path) for entry in entries)
    else:
        yield from fs.get_file_info(
            arrow_fs.FileSelector(path, allow_not_found=True, recursive=recursive)
        )


@contextmanager
def _capture_errors(file: dict) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        file["error_text"] = format_error(error)
