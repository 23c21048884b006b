"""Sort the suffixes of many short strings by building their Burrows-Wheeler transform (BWT) column by column.

Each pass inserts one more symbol of every string, from the right, and updates the longest common prefix (LCP) array.
The BWT is stored in a file that each pass reads once and rewrites, block by block. See Bauer, Cox and Rosone,
"Lightweight algorithms for constructing and inverting the BWT of string collections" (2013), and Cox, Garofalo,
Rosone and Sciortino, "Lightweight LCP construction for very large collections of strings" (2016).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np

from wakehouse.llm.arrays import sizes_to_offsets
from wakehouse.sources.object_store import resolve_arrow_path

BLOCK_ROWS = 1 << 17
# Sentinel that precedes the first symbol of a string.
_END_SYMBOL = 0


@dataclass(frozen=True)
class Suffixes:
    """Sorted suffixes: their `string` index, `start` offset, and LCP with the previous suffix (`shared`, in bytes)."""

    string: np.ndarray
    start: np.ndarray
    shared: np.ndarray


def sort_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    depth: int,
    folder: str,
    block_rows: int = BLOCK_ROWS,
) -> Suffixes:
    """Sort the suffixes of at least `depth` bytes of the strings delimited by `offsets`, capping LCPs at `depth`.

    Each file row holds the symbol preceding a suffix and the suffix's LCP with the previous row. Temporary files
    are created in `folder` with unique names, so task retries and concurrent attempts are safe.
    """
    present = np.bincount(data, minlength=256) > 0
    alphabet_size = int(present.sum()) + 1
    cell_type = np.min_scalar_type(max(alphabet_size, depth))
    codes = np.cumsum(present).astype(cell_type)[data]
    row_type = np.dtype(f"u{2 * cell_type.itemsize}")
    lengths = np.diff(offsets)

    fs, root = resolve_arrow_path(folder)
    stem = f"{root}/{uuid.uuid4().hex}"
    fs.create_dir(root)
    fs.open_output_stream(f"{stem}-0").close()

    # Empty suffixes sort first, ordered by string index.
    string_ids = rows = np.arange(len(lengths))
    patch_rows = rows
    patch_values = np.zeros(len(rows), cell_type)
    size = 0
    symbol_counts = np.zeros(alphabet_size, np.int64)
    insertions = []
    num_passes = lengths.max(initial=0) + 1
    for length in range(num_passes):
        active = lengths[string_ids] > length
        symbols = np.full(len(string_ids), _END_SYMBOL, cell_type)
        symbols[active] = codes[offsets[string_ids[active] + 1] - length - 1]
        size += len(rows)
        symbol_counts += np.bincount(symbols[active], minlength=alphabet_size)
        if length >= depth:
            insertions.append((length, string_ids, rows))

        extension = _SuffixExtension(
            len(lengths) + sizes_to_offsets(symbol_counts)[:-1], depth
        )
        old_path = f"{stem}-{length}"
        new_path = f"{stem}-{length + 1}"
        with fs.open_input_stream(old_path) as source, fs.open_output_stream(
            new_path
        ) as sink:
            for block_start in range(0, size, block_rows):
                block = np.empty(min(block_rows, size - block_start), row_type)
                inserted = slice(
                    *np.searchsorted(rows, [block_start, block_start + len(block)])
                )
                patched = slice(
                    *np.searchsorted(
                        patch_rows, [block_start, block_start + len(block)]
                    )
                )
                positions, is_existing = rows[inserted] - block_start, np.ones(
                    len(block), bool
                )
                is_existing[positions] = False
                block[is_existing] = np.frombuffer(
                    source.read((len(block) - len(positions)) * row_type.itemsize),
                    row_type,
                )
                bwt, lcp = block.view(cell_type).reshape(-1, 2).T
                bwt[positions] = symbols[inserted]
                lcp[patch_rows[patched] - block_start] = patch_values[patched]
                sink.write(block.view(np.uint8))
                extension.scan(
                    bwt.copy(),
                    lcp,
                    positions[active[inserted]],
                    string_ids[inserted][active[inserted]],
                )
        fs.delete_file(old_path)
        (rows, string_ids), (patch_rows, patch_values) = (
            extension.insertions(),
            extension.patches(),
        )

    with fs.open_input_stream(f"{stem}-{num_passes}") as source:
        lcp = np.frombuffer(source.read(), cell_type)[1::2]
    fs.delete_file(f"{stem}-{num_passes}")
    return _locate_suffixes(insertions, lengths, lcp)


class _SuffixExtension:
    """Computes the insertion rows and LCP values of the next pass's suffixes in a single scan of the BWT."""

    def __init__(self, first_rows: np.ndarray, depth: int):
        self._depth = depth
        # Per symbol: the row of the next suffix that starts with it, and the minimum LCP since its last occurrence
        # in the BWT. The minimum starts at -1 so that a first occurrence gets LCP 0 once the symbol itself is counted.
        self._next_rows = first_rows
        self._least_since = np.full(len(first_rows), -1)
        self._insertions: list[tuple[np.ndarray, np.ndarray]] = []
        self._patches: list[tuple[np.ndarray, np.ndarray]] = []

    def scan(
        self,
        symbols: np.ndarray,
        lcp: np.ndarray,
        positions: np.ndarray,
        string_ids: np.ndarray,
    ) -> None:
        """Process the next block, where `positions` locates the suffixes of `string_ids` to extend."""
        size = len(symbols)
        order = np.argsort(symbols, kind="stable")
        bounds = np.searchsorted(
            symbols,
            np.arange(len(self._next_rows) + 1, dtype=symbols.dtype),
            sorter=order,
        )
        present = bounds[1:] > bounds[:-1]
        shift = self._next_rows - bounds[:-1]

        marked = np.zeros(size, bool)
        marked[positions] = True
        marked = marked.take(order)
        by_symbol = np.argsort(symbols[positions], kind="stable")
        self._insertions.append(
            (
                np.flatnonzero(marked) + shift[symbols[positions[by_symbol]]],
                string_ids[by_symbol],
            )
        )

        # The LCP changes for a new suffix and for its successor, which may be in a later block.
        marked[1:] |= marked[:-1].copy()
        marked[bounds[:-1][present]] = True
        marked[: bounds[_END_SYMBOL + 1]] = False
        ranks = np.flatnonzero(marked)
        symbol = symbols[order[ranks]]
        is_first = ranks == bounds[symbol]
        lcp = np.concatenate([lcp, np.full(2, self._depth, lcp.dtype)])
        min_lcp = _range_minima(
            lcp, np.where(is_first, 0, order[ranks - 1] + 1), order[ranks] + 1
        )
        min_lcp[is_first] = np.minimum(
            min_lcp[is_first], self._least_since[symbol[is_first]]
        )
        self._patches.append(
            (ranks + shift[symbol], np.minimum(min_lcp + 1, self._depth))
        )

        tail_minima = _range_minima(
            lcp,
            np.where(present, order[bounds[1:] - 1] + 1, 0),
            np.full(len(present), size + 1),
        )
        self._least_since = np.where(
            present, tail_minima, np.minimum(tail_minima, self._least_since)
        )
        self._next_rows = self._next_rows + np.diff(bounds)

    def insertions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted rows of the new suffixes and their string indices."""
        return _sort_by_row(self._insertions)

    def patches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted rows that need an LCP update and their new values."""
        return _sort_by_row(self._patches)


def _sort_by_row(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    rows, values = map(np.concatenate, zip(*parts))
    order = np.argsort(rows, kind="stable")
    return rows[order], values[order]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range. Ascending ranges are reversed so `reduceat` does not scan the gaps."""
    bounds = np.column_stack([starts, ends])[::-1].ravel()
    return np.minimum.reduceat(values, bounds)[-2::-2].astype(np.int64)


def _locate_suffixes(
    insertions: list[tuple[int, np.ndarray, np.ndarray]],
    lengths: np.ndarray,
    lcp: np.ndarray,
) -> Suffixes:
    """Find the final row of each suffix by undoing the recorded insertions in reverse order."""
    string = np.full(len(lcp), -1, np.int32)
    start = np.empty(len(lcp), np.int32)
    final_rows = np.arange(len(lcp), dtype=np.int32)
    for length, string_ids, rows in reversed(insertions):
        string[final_rows[rows]], start[final_rows[rows]] = (
            string_ids,
            lengths[string_ids] - length,
        )
        final_rows = np.delete(final_rows, rows)
    selected = np.flatnonzero(string >= 0)
    range_starts = np.append(0, selected + 1)[:-1]
    return Suffixes(
        string[selected],
        start[selected],
        _range_minima(np.pad(lcp, (0, 1)), range_starts, selected + 1),
    )
