"""Executor-side text utilities: blocks of whole documents as flat byte buffers, and word indexes over them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakehouse.llm.arrays import ODD_A, mix64, sizes_to_offsets, find_runs, spread

# Small enough for the working arrays to fit in the CPU cache. Longer texts are never split.
BLOCK_BYTES = 1 << 20
SPACE = ord(" ")


def build_translation_table(separators: Iterable[int], fold_case: bool) -> bytes:
    """Build a translation table that maps separators to spaces and, if `fold_case` is set, A-Z to a-z."""
    alphabet, separators = bytes(range(256)), set(separators)
    return bytes(
        SPACE if byte in separators else byte
        for byte in (alphabet.lower() if fold_case else alphabet)
    )


WHITESPACE = b" \t\n\v\f\r"
PLAIN_WORDS = build_translation_table(WHITESPACE, fold_case=False)
CASE_FOLDED_WORDS = build_translation_table(WHITESPACE, fold_case=True)
ALPHANUMERIC_WORDS = build_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's concatenated bytes and value offsets. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and offsets. The inverse of `flatten_binary_column`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract the given byte ranges into a binary column."""
    return build_binary_column(
        data[spread(starts, ends - starts)], sizes_to_offsets(ends - starts)
    )


def concat_groups(
    values: pa.Array, sizes: np.ndarray, separator: bytes = b""
) -> pa.Array:
    """Concatenate consecutive values of a binary column in groups of the given sizes."""
    groups = pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), values)
    return pc.binary_join(groups, pa.scalar(separator, values.type)).cast(pa.binary())


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


class TextBlock:
    """A record batch with its `text` column flattened into one contiguous byte buffer."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.data, self.bounds = flatten_binary_column(rows["text"])

    @property
    def doc_ids(self) -> np.ndarray:
        """The `doc_id` of each row."""
        return self.rows["doc_id"].to_numpy()

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with byte ranges removed. Ranges must be block-relative, sorted and non-overlapping."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_before = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return build_binary_column(
            self.data[keep_mask], self.bounds - removed_before
        ).cast(pa.binary())


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TextBlock]:
    """Yield a task's rows in blocks of about BLOCK_BYTES. The `text` column must not contain nulls."""
    # Workers are reused, so release the peak memory their allocators retain from earlier tasks.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    for batch in batches:
        starts = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for first_row, num_rows in zip(*find_runs(starts // BLOCK_BYTES)):
            yield TextBlock(batch.slice(first_row, num_rows))


class WordIndex:
    """An index of the words in a text block, split using a table from `build_translation_table`.

    Words are numbered across the whole block: text i contains words `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    def __init__(self, texts: TextBlock, rule: bytes):
        translated = np.frombuffer(texts.data.tobytes().translate(rule), np.uint8)
        # Insert a space after each text so that words do not merge across document boundaries.
        self._data = np.insert(translated, texts.bounds[1:], SPACE)
        boundaries = np.flatnonzero(np.diff(self._data != SPACE, prepend=False))
        self._starts = boundaries[::2].copy()
        self.sizes = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(
            self._starts, texts.bounds + np.arange(len(texts.bounds))
        )
        self.counts = np.diff(self.bounds)

    def rows_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the row containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def byte_starts(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the byte offset of each given word within the block."""
        return self._starts[word_indices] - self.rows_of(word_indices)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading it in 8-byte chunks."""
        chunk_counts = (self.sizes + 7) >> 3
        chunk_offsets = spread(0, chunk_counts) << 3
        remaining_bytes = (np.repeat(self.sizes, chunk_counts) - chunk_offsets).view(
            np.uint64
        )
        values = sliding_uint64(self._data)[
            np.repeat(self._starts, chunk_counts) + chunk_offsets
        ]
        values <<= 64 - 8 * np.minimum(remaining_bytes, 8)
        prefix_sums = np.cumsum(mix64(values + remaining_bytes * ODD_A))[
            sizes_to_offsets(chunk_counts)[1:] - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))

    def joined(self, word_indices: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Join the selected words with single spaces, in groups of the given sizes."""
        starts = self._starts[word_indices]
        return concat_groups(
            slice_bytes(self._data, starts, starts + self.sizes[word_indices]),
            sizes,
            b" ",
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Join the words in each range with single spaces."""
        return self.joined(spread(starts, ends - starts), ends - starts)
