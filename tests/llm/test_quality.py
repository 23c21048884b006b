"""Tests for the compression-based quality classifier, including its accuracy on held-out labels."""

from __future__ import annotations

import random

import pytest

from tests.comparison import as_dict
from tests.llm.samples import documents, random_text, make_dirty_documents
from wakehouse.llm.quality import train_quality_model
from wakehouse.llm.queries import quality_scores, read
from wakehouse.session import create_small_dataframe


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int").selectExpr(
        "*", "'x' AS text"
    )


def degrade_text(text: str) -> str:
    """Simulate low-quality text by uppercasing it and inserting exclamation marks."""
    return text.upper().replace(" ", "!! ")


def test_classifies_held_out_documents_accurately(spark, data_root):
    path = str(data_root / "sf0.1")
    test_df = (
        quality_scores(spark, path)
        .where("held_out")
        .join(read(spark, path, "labels"), "doc_id")
    )
    metrics_df = test_df.selectExpr(
        "quality",
        "int(predicted = quality) AS right",
        "pow(score - quality, 2) AS error",
    )
    by_label = as_dict(
        metrics_df.groupBy("quality").avg(), "quality", "avg(right)", "avg(error)"
    )
    assert by_label[1][0] >= 0.99 and by_label[0][0] >= 0.95
    assert max(error for _, error in by_label.values()) < 0.05


def test_scores_full_text_and_handles_dirty_rows(spark):
    rng = random.Random(1)
    texts = {
        doc_id: (
            random_text(rng, 200) if doc_id % 4 else degrade_text(random_text(rng, 200))
        )
        for doc_id in range(80)
    }
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in texts] + [
        (1, 0),
        (None, 1),
        (2, None),
        (999, 0),
        (100, 0),
    ]
    texts |= {
        100: None,
        101: "",
        102: random_text(rng, 100_000),
        103: random_text(rng, 2_000) + degrade_text(random_text(rng, 50_000)),
    }
    docs = make_dirty_documents(spark, texts)
    scores = as_dict(
        train_quality_model(docs, labels(spark, label_rows), sample_rows=30).score(
            docs
        ),
        "doc_id",
        "score",
    )
    assert scores.keys() == texts.keys()
    assert 0 <= scores[103] < 0.3 < 0.7 < scores[102] <= 1
    assert 0.5 < scores[100] == scores[101] <= 1


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, known, score):
    docs = documents(spark, {1: "some text", 2: "other text"})
    model = train_quality_model(docs, labels(spark, known))
    assert as_dict(model.score(docs), "doc_id", "score") == pytest.approx(
        {1: score, 2: score}
    )
    assert model.score(documents(spark, {})).isEmpty()


def test_one_short_document_per_class_produces_valid_scores(spark):
    docs = documents(spark, {1: "a", 2: "b!!"})
    scores = as_dict(
        train_quality_model(docs, labels(spark, [(1, 1), (2, 0)])).score(docs),
        "doc_id",
        "score",
    )
    assert all(0 <= score <= 1 for score in scores.values())
