"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wakehouse.llm.arrays import sizes_to_offsets, spread
from wakehouse.llm.corpus import document_bytes, total_bytes
from wakehouse.llm.texts import (
    SPACE,
    WHITESPACE,
    TextBlock,
    build_binary_column,
    flatten_binary_column,
    iter_text_blocks,
)
from wakehouse.session import core_count

TOKEN_ID_DTYPE = np.dtype("<u4")

# Limits on entries and word length for the per-task token cache. Each task needs enough text to benefit from it.
_REMEMBERED_WORDS = 690_000
_REMEMBERED_WORD_BYTES = 32
_TASK_BYTES = 128 << 20
_ENCODE_BATCH_SIZE = 256

# Byte classes. Non-ASCII whitespace starts with one of the ambiguous bytes, which are classed as _DOUBTFUL.
_OTHER, _ALPHANUMERIC, _PUNCTUATION, _DOUBTFUL, _WHITE = range(5)
_AMBIGUOUS_BYTES = bytes([*range(0x20), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str | Path, end_id: int, capacity: int = 1_024
) -> DataFrame:
    """Tokenize each whole text, append `end_id`, and split the result into chunks of `capacity` tokens.

    Only the first chunk of a document may be shorter. Returns `doc_id`, `piece` (zero-based chunk index), `start`
    (token offset in the document), `length`, and `ids` as little-endian uint32 values. The tokenizer file uses the
    `tokenizers` library format and only needs to exist on the driver.

    A null or empty text produces one chunk containing only `end_id`. Rows with a null `doc_id` are dropped, rows are
    deduplicated by `doc_id` keeping the maximum text, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = document_bytes(docs)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in iter_text_blocks(batches):
            encoder = encoder or CachingEncoder(tokenizer_json.value)
            ids, offsets = encoder.encode(block)
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // capacity)
            rows = np.repeat(np.arange(len(token_counts)), chunk_counts)
            chunk_indices = spread(0, chunk_counts)
            ends = (
                token_counts[rows] - (chunk_counts[rows] - 1 - chunk_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            chunks = build_binary_column(
                ids.view(np.uint8), sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
            ).cast(pa.binary())
            columns = [
                block.doc_ids[rows],
                chunk_indices.astype(np.int32),
                ends - lengths,
                lengths,
                chunks,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    tasks_per_core = max(round(total_bytes(texts) / _TASK_BYTES / core_count(spark)), 1)
    ddl = "doc_id long, piece int, start long, length long, ids binary"
    return texts.coalesce(tasks_per_core * core_count(spark)).mapInArrow(
        tokenize_partition, ddl
    )


class CachingEncoder:
    """A tokenizer wrapper that produces identical token ids but caches them to avoid re-encoding frequent words."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _is_plain_byte_level(config)
        self._added = [
            re.compile(re.escape(token["content"].encode()))
            for token in config["added_tokens"]
        ]
        self._kinds = bytes(map(_classify_byte, range(256)))
        self._known: dict[bytes, bytes] = {}

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of a block's texts and the token offsets of each text."""
        split_points = (
            self._safe_cuts(block)
            if self._by_word
            else np.zeros(len(block.data) + 1, bool)
        )
        split_points[block.bounds] = True
        split_points = np.flatnonzero(split_points)
        words = build_binary_column(block.data, split_points).dictionary_encode()
        ids = pa.array(
            self._ids_of(words.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        data, offsets = flatten_binary_column(ids.take(words.indices))
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(split_points, block.bounds)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _safe_cuts(self, block: TextBlock) -> np.ndarray:
        """Flag the offsets where the byte-level pre-tokenizer always splits and both sides tokenize independently."""
        raw = block.data.tobytes()
        byte_classes = np.frombuffer(raw.translate(self._kinds), np.uint8)
        in_same_text = np.ones(len(raw) + 1, bool)
        in_same_text[block.bounds] = False
        precedes_word = (
            (byte_classes[:-1] == _WHITE)
            & (byte_classes[1:] < _DOUBTFUL)
            & in_same_text[1:-1]
        )
        split_mask = np.zeros(len(raw) + 1, bool)
        split_mask[:-2] = precedes_word
        split_mask[1:-1] |= precedes_word & (block.data[:-1] != SPACE)
        split_mask[1:-1] |= (byte_classes[:-1] == _ALPHANUMERIC) & (
            byte_classes[1:] == _PUNCTUATION
        )
        for match in (
            match for pattern in self._added for match in pattern.finditer(raw)
        ):
            split_mask[max(match.start() - 1, 0) : match.end()] = False
        return split_mask

    def _ids_of(self, words: np.ndarray) -> list[bytes]:
        token_ids = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(token_ids) if ids is None]
        for offset in range(0, len(cache_misses), _ENCODE_BATCH_SIZE):
            indices = cache_misses[offset : offset + _ENCODE_BATCH_SIZE]
            texts = [words[index].decode(errors="replace") for index in indices]
            for index, encoded in zip(
                indices,
                self._tokenizer.encode_batch_fast(texts, add_special_tokens=False),
            ):
                token_ids[index] = np.array(encoded.ids, TOKEN_ID_DTYPE).tobytes()
                if (
                    len(self._known) < _REMEMBERED_WORDS
                    and len(words[index]) <= _REMEMBERED_WORD_BYTES
                ):
                    self._known[words[index]] = token_ids[index]
        return token_ids


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the config describes a plain byte-level tokenizer. Other tokenizers receive whole texts."""
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    context_sensitive = (
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in config["added_tokens"]
    )
    return (
        not config["normalizer"]
        and expected.items() <= (config["pre_tokenizer"] or {}).items()
        and not any(context_sensitive)
    )


def _classify_byte(byte: int) -> int:
    if byte in WHITESPACE:
        return _WHITE
    if byte in _AMBIGUOUS_BYTES:
        return _DOUBTFUL
    if byte >= 0x80:
        return _OTHER
    return _ALPHANUMERIC if chr(byte).isalnum() else _PUNCTUATION
