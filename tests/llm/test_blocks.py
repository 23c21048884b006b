"""The array routines that tasks use, against plain Python."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import positions_to_spans
from wakehouse.llm.arrays import label_connected_components, merge_ranges
from wakehouse.llm.bk_tree import BKTree
from wakehouse.llm.bwt import sort_suffixes
from wakehouse.llm.exchange import MapSideCombiner
from wakehouse.llm.texts import (
    ALPHANUMERIC_WORDS,
    TextBlock,
    WordIndex,
    flatten_binary_column,
)

no_deadline = settings(deadline=None, derandomize=True)


@no_deadline
@given(st.lists(st.text("aB0 \n.é\0", max_size=40), min_size=2, max_size=6))
def test_words_are_found_and_hashed_by_their_whole_content(texts):
    words = WordIndex(
        TextBlock(pa.record_batch({"text": texts}).slice(1)), ALPHANUMERIC_WORDS
    )
    expected = [re.findall("[ab0é]+", text.lower()) for text in texts[1:]]
    assert words.phrases(words.bounds[:-1], words.bounds[1:]).to_pylist() == [
        " ".join(w).encode() for w in expected
    ]
    flat = sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(flat)) == len(set(hashes)) == len(set(zip(flat, hashes, strict=True)))
    )


@no_deadline
@given(st.lists(st.tuples(st.integers(-1, 1), st.integers(0, 30), st.integers(1, 6))))
def test_ranges_that_touch_are_merged_per_owner(ranges):
    owners, starts, sizes = np.array(ranges, np.int64).reshape(-1, 3).T
    expected = [
        (owner, span["start"], span["end"])
        for owner in (-1, 0, 1)
        for span in positions_to_spans(
            {
                start + step
                for own, start, size in ranges
                if own == owner
                for step in range(size)
            }
        )
    ]
    assert list(zip(*merge_ranges(owners, starts, starts + sizes))) == expected


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_linked_nodes_get_their_least_member(links):
    expected = list(range(20))
    for pair in links:
        low, high = sorted(expected[node] for node in pair)
        expected = [low if root == high else root for root in expected]
    assert (
        label_connected_components(
            20, *np.array(links, np.int64).reshape(-1, 2).T
        ).tolist()
        == expected
    )


def test_a_frequent_key_leaves_a_task_for_its_own_bucket_only_once():
    sieve = MapSideCombiner()
    first, second = (
        sieve.repeats(np.array(keys, np.uint64)) for keys in ([7, 1, 7], [2, 7, 1])
    )
    assert [mask.tolist() for mask in first] == [
        [True, False, True],
        [False, False, True],
    ]
    assert [mask.tolist() for mask in second] == [
        [False, True, False],
        [False, True, False],
    ]


@no_deadline
@given(st.sets(st.integers(-300, 300), min_size=1), st.integers(0, 4))
def test_a_bk_tree_finds_exactly_the_fingerprints_within_the_radius(numbers, radius):
    tree, _ = BKTree.grow(np.array(list(numbers)))
    probes = np.arange(-40, 40)
    asking, nodes = tree.within(probes, radius)
    expected = [
        (p, n)
        for p in probes.tolist()
        for n in numbers
        if ((p ^ n) % 2**64).bit_count() <= radius
    ]
    assert sorted(zip(probes[asking].tolist(), tree.values[nodes].tolist())) == sorted(
        expected
    )


def assert_sorted_like_python(
    strings: list[bytes], depth: int, block_rows: int, folder
) -> None:
    found = sort_suffixes(
        *flatten_binary_column(pa.array(strings, pa.binary())),
        depth,
        f"file:{folder}",
        block_rows,
    )
    expected = sorted(
        (text[at:], no, at)
        for no, text in enumerate(strings)
        for at in range(len(text) - depth + 1)
    )
    assert list(zip(found.string, found.start)) == [suffix[1:] for suffix in expected]
    heads = [suffix[0][:depth] for suffix in expected]
    assert found.shared.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *heads], heads)
    ]
    assert not list(folder.iterdir())


@no_deadline
@given(
    st.lists(st.text("abc", max_size=12), min_size=1, max_size=8),
    st.integers(1, 6),
    st.sampled_from([3, 16, 999]),
)
def test_suffixes_are_sorted_whatever_the_block_size(
    tmp_path_factory, strings, depth, block_rows
):
    assert_sorted_like_python(
        [text.encode() for text in strings],
        depth,
        block_rows,
        tmp_path_factory.mktemp("bwt"),
    )


def test_suffixes_of_strings_with_every_byte_value_are_sorted(tmp_path):
    assert_sorted_like_python(
        [bytes(range(top, min(top + 24, 256))) for top in range(0, 256, 8)],
        4,
        100,
        tmp_path,
    )
