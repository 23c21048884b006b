"""Pipeline that turns raw documents into packed training sequences using the `wakehouse.llm` operators.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the dataset
directory, which also contains the labels and the benchmark. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakehouse.llm.corpus import Workspace, deduplicate_documents
from wakehouse.llm.decontamination import find_contamination
from wakehouse.llm.queries import MIN_QUALITY, pack_documents, quality_model, read
from wakehouse.llm.simhash import find_near_duplicates
from wakehouse.llm.suffix_dedup import find_repeated_bytes, remove_text_spans
from wakehouse.operators.joins import MAX_BROADCAST_KEYS
from wakehouse.sources.scratch import checkpoint


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in `sf_dir`."""
    return deduplicate_documents(docs).where(
        quality_model(spark, sf_dir).probability(F.col("text")) >= MIN_QUALITY
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the document with the lowest ID in each near-duplicate cluster."""
    return _exclude_documents(
        docs,
        find_near_duplicates(docs, shingle=3, radius=2).where("doc_id <> component_id"),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that occur in an earlier document, and drop documents this leaves empty."""
    spans_df = _pack_rows_as_struct(docs).join(
        find_repeated_bytes(docs, window=50), "doc_id", "left"
    )
    spans_df = spans_df.withColumn(
        "kept", remove_text_spans(F.col("row.text"), F.col("spans"))
    ).where("spans IS NULL OR kept <> ''")
    updated_row = F.col("row").withField("text", F.col("kept"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept").cast(docs.schema["n_chars"].dataType)
        )
    return spans_df.withColumn(
        "row", F.when(F.isnull("spans"), F.col("row")).otherwise(updated_row)
    ).select("row.*")


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return _exclude_documents(
        docs,
        find_contamination(docs, read(spark, sf_dir, "benchmark"), window=10).where(
            "n_hit > 0"
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each tokenized document to a position in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output for the next one to read."""
    docs = read(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in STAGES:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return checkpoint(docs)


def _pack_rows_as_struct(docs: DataFrame) -> DataFrame:
    """Deduplicate documents and wrap each row in a struct to avoid name collisions with a stage's columns."""
    return deduplicate_documents(docs).select("doc_id", F.struct("*").alias("row"))


def _exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join `docs` against the rejected IDs. The join shuffles only if there are too many IDs to broadcast."""
    rejected_ids = rejected_df.select("doc_id")
    rejected_ids = (
        F.broadcast(rejected_ids)
        if rejected_ids.count() <= MAX_BROADCAST_KEYS
        else rejected_ids
    )
    return (
        _pack_rows_as_struct(docs)
        .join(rejected_ids, "doc_id", "left_anti")
        .select("row.*")
    )
