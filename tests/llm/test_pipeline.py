"""Tests for the corpus pipeline, using a synthetic corpus seeded with one case per stage."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import (
    collect_by_id,
    documents,
    random_text,
    make_dirty_documents,
)
from wakehouse.session import create_small_dataframe

JUNK, COPY, NEAR_COPY, QUOTING, ALL_QUOTED, LEAKING, EMPTY = range(100, 107)


def write_tables(spark, folder, docs, labels, benchmark_items) -> str:
    tables = {
        "documents": docs.withColumn("n_chars", F.length("text").cast("long")),
        "labels": create_small_dataframe(spark, labels, "doc_id long, quality int"),
        "benchmark": create_small_dataframe(
            spark, benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def planted(spark, tmp_path) -> tuple[str, dict]:
    rng = random.Random(1)
    texts = {doc_id: random_text(rng, 150) for doc_id in [*range(60), JUNK, QUOTING]}
    for doc_id in [*range(0, 60, 4), JUNK]:
        texts[doc_id] = texts[doc_id].upper().replace(" ", "!! ")
    benchmark_text = random_text(rng, 12)
    texts |= {
        COPY: texts[1],
        NEAR_COPY: texts[2].replace(" ", "\n").replace("a", "A", 3),
        EMPTY: None,
    }
    texts |= {
        ALL_QUOTED: texts[5][:400],
        LEAKING: f"{random_text(rng, 90)} {benchmark_text}",
    }
    docs = make_dirty_documents(
        spark, texts | {QUOTING: f"{texts[QUOTING]}«{texts[3][:300]}»"}
    )
    return (
        write_tables(
            spark,
            tmp_path,
            docs,
            [(n, int(n % 4 > 0)) for n in range(60)],
            [(1, benchmark_text)],
        ),
        texts,
    )


def test_each_stage_removes_only_its_target_content(spark, planted):
    path, texts = planted
    docs = source_df = spark.read.parquet(f"{path}/documents.parquet")
    remaining, dropped = set(texts), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, path).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
        assert docs.dtypes == source_df.dtypes
        rows = collect_by_id(docs)
        dropped.append(remaining - set(rows))
        remaining = set(rows)
    assert dropped == [
        {*range(0, 60, 4), JUNK},
        {COPY, NEAR_COPY},
        {ALL_QUOTED},
        {LEAKING},
    ]

    texts[QUOTING] += "«»"
    expected = {
        doc_id: (texts[doc_id], texts[doc_id] and len(texts[doc_id]), "kept")
        for doc_id in remaining
    }
    assert {
        doc_id: (row["text"], row["n_chars"], row["kept"])
        for doc_id, row in rows.items()
    } == expected
    assert (
        set(
            collect_by_id(
                corpus_pipeline.pack_sequences(spark, docs, path).where("piece = 0")
            )
        )
        == remaining
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, {}), [], [])
    )
    assert packed_df.isEmpty()
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
