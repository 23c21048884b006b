"""Tests for SimHash clustering, using all-pairs comparison as the reference."""

from __future__ import annotations

import random

import pytest
import xxhash

from tests.llm.samples import (
    collect_by_id,
    documents,
    generate_sample_texts,
    make_dirty_documents,
)
from wakehouse.llm import simhash
from wakehouse.llm.simhash import cluster_fingerprints, find_near_duplicates
from wakehouse.session import create_small_dataframe


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = "".join(
        f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles
    )
    unsigned = int(
        "".join(
            str(int(2 * hash_bits[bit::64].count("1") > len(shingles)))
            for bit in range(64)
        ),
        2,
    )
    return unsigned - (unsigned >> 63 << 64)


def brute_force_near_duplicates(fingerprints: dict[int, int], radius: int) -> dict:
    expected = {}
    unvisited = dict(sorted(fingerprints.items()))
    while unvisited:
        component = [next(iter(unvisited))]
        del unvisited[component[0]]
        for doc_id in component:
            expected[doc_id] = {
                "fingerprint": fingerprints[doc_id],
                "component_id": component[0],
            }
            for neighbour in [
                other
                for other, bits in unvisited.items()
                if ((bits ^ fingerprints[doc_id]) % 2**64).bit_count() <= radius
            ]:
                component.append(neighbour)
                del unvisited[neighbour]
    return expected


def test_fingerprints_and_clusters_match_brute_force(spark):
    texts = generate_sample_texts()
    expected = brute_force_near_duplicates(
        {doc_id: reference_simhash(text) for doc_id, text in texts.items()}, 2
    )
    assert (
        collect_by_id(find_near_duplicates(make_dirty_documents(spark, texts)))
        == expected
    )


@pytest.mark.parametrize(("radius", "broadcast_bytes"), [(2, 0), (3, 1 << 20)])
def test_clustering_handles_transitive_matches_and_skewed_shards(
    spark, monkeypatch, radius, broadcast_bytes
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(radius)
    values = [rng.getrandbits(18) for _ in range(300)] + [rng.getrandbits(64)]
    for _ in range(200):
        values.append(
            values[-1]
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([1, 2, 2, 2, 2, 3, 4]))
            )
        )
    fingerprints = dict(
        zip(
            rng.sample(range(9_999), len(values)),
            (value - (value >> 63 << 64) for value in values),
        )
    )
    df = create_small_dataframe(
        spark, fingerprints.items(), "doc_id long, fingerprint long"
    )
    assert collect_by_id(
        cluster_fingerprints(df, radius, tree_size=8)
    ) == brute_force_near_duplicates(fingerprints, radius)


def test_empty_corpus_produces_no_clusters(spark):
    assert collect_by_id(find_near_duplicates(documents(spark, {}))) == {}
