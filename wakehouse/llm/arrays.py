"""Array utilities for ranges, groups and hashes, used within a task on a single batch of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers with well-distributed bits.
ODD_A = np.uint64(0x9E3779B97F4A7C15)
ODD_B = np.uint64(0xD6E8FEB86659FD93)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def spread(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def merge_ranges(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping ranges within each group, and sort them. Positions must fit in 31 bits."""
    unique_groups, ranks = np.unique(groups, return_inverse=True)
    starts = np.sort((ranks << 32) + starts)
    ends = np.sort((ranks << 32) + ends)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_range_start]
    ends = ends[np.roll(is_range_start, -1)]
    return unique_groups[starts >> 32], starts.astype(np.int32), ends.astype(np.int32)


def min_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each group, indexed by zero-based group ID."""
    minima = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, groups, values)
    return minima


def label_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node ID in its component, given edges between `left` and `right`."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits without collisions."""
    mixed = values.astype(np.uint64)
    for multiplier in (ODD_A, ODD_B):
        mixed ^= mixed >> 32
        mixed *= multiplier
    mixed ^= mixed >> 32
    return mixed


def rolling_hashes(
    hashes: np.ndarray,
    window_size: int,
    covered: int = 1,
    multiplier: np.uint64 = ODD_A,
) -> np.ndarray:
    """Hash each sliding window of `window_size` items, given hashes that already cover `covered` items each."""
    for step in _doubling_steps(covered, window_size):
        hashes = hashes[:-step] * multiplier + hashes[step:]
        hashes ^= hashes >> 32
    return hashes


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    for step in _doubling_steps(1, window_size):
        values = np.minimum(values[:-step], values[step:])
    return values


def build_struct_lists(sizes: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build a list-of-structs column from the list sizes and the flat values of each field."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), structs)


def flatten_struct_lists(column: pa.Array, *names: str) -> tuple[np.ndarray, ...]:
    """Flatten a list-of-structs column into parent row indices, followed by the values of each named field."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    structs = column.flatten()
    return np.repeat(np.arange(len(sizes)), sizes), *(
        structs.field(name).to_numpy() for name in names
    )


def _doubling_steps(covered: int, window_size: int) -> Iterator[int]:
    while covered < window_size:
        yield (step := min(covered, window_size - covered))
        covered += step
