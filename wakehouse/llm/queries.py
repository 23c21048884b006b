"""Queries with the signature `(spark, path)` that run each operator on a dataset directory with standard settings.

The input tables are `documents`, `labels`, `benchmark`, `pages` and `embeddings`, each stored as NAME.parquet. Results
contain digests instead of full text, so two runs over a corpus are cheap to compare. Where a query can be expressed
in DuckDB, the reference SQL follows the function, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakehouse.llm.decontamination import find_contamination
from wakehouse.llm.graph_search import search_graph
from wakehouse.llm.licenses import scan_licenses
from wakehouse.llm.nn_descent import build_graph
from wakehouse.llm.packing import place_pieces
from wakehouse.llm.quality import QualityModel, train_quality_model
from wakehouse.llm.simhash import find_near_duplicates
from wakehouse.llm.substring_dedup import remove_repeated_windows
from wakehouse.llm.suffix_dedup import remove_repeated_bytes
from wakehouse.llm.tokens import tokenize_and_chunk, tokenizer_path
from wakehouse.llm.url_filter import classify_urls, create_rule_table
from wakehouse.sources.catalog import Export

MIN_QUALITY = 0.3
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1_024
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the named table from the dataset directory."""
    return Export(spark, path).stored(name)


def benchmark_contamination(spark: SparkSession, path: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and summarize the matching items."""
    contamination = find_contamination(
        read(spark, path, "documents"), read(spark, path, "benchmark"), window=10
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0
), words AS (
    SELECT is_item, id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM words
), windows AS (
    SELECT is_item, id, place, n, array_to_string(ten[:n], ' ') AS phrase
    FROM ahead JOIN lengths ON n <= len(ten) AND (NOT is_item OR n = least(total, 10))
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.n)) AS place
    FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
"""


def substring_dedup(spark: SparkSession, path: str) -> DataFrame:
    """Remove 35-word spans that occur more than once in the corpus; return word counts and a digest per document."""
    deduped = remove_repeated_windows(
        read(spark, path, "documents"), window=35, keep_layout=False
    )
    return deduped.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS phrase
    FROM words
), repeats AS (
    SELECT *, place + 34 <= total AND count(*) OVER (PARTITION BY phrase) > 1 AS repeated FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, returning each piece's sequence assignment and a checksum of its token ids."""
    pieces = tokenize_and_chunk(
        docs, tokenizer_path(TOKENIZER, tokenizer_dir), END_ID, SEQUENCE_TOKENS
    )
    return place_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def sequence_packing(spark: SparkSession, path: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    return pack_documents(read(spark, path, "documents"))


def url_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. A page is bad if its id is labelled low-quality or toxic."""
    pages = read(spark, path, "pages").select("page_id", "url")
    labels = read(spark, path, "labels").selectExpr(
        "doc_id AS page_id", "quality = 0 OR toxic = 1 AS bad"
    )
    return classify_urls(
        pages, pages.join(labels, "page_id"), create_rule_table(spark, URL_RULES)
    )


def nearest_neighbours(spark: SparkSession, path: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = read(spark, path, "embeddings")
    return search_graph(
        build_graph(embeddings), embeddings.where("vec_id % 100 = 0"), count=10
    )


def held_out() -> Column:
    """Return a predicate that selects the 20% test split by a hash of `doc_id`."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Train the quality model on the dataset's labels, excluding the test split."""
    return train_quality_model(
        read(spark, path, "documents"), read(spark, path, "labels").where(~held_out())
    )


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's probability of being good and whether it meets the `MIN_QUALITY` threshold."""
    scores = quality_model(spark, path).score(read(spark, path, "documents"))
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def license_matches(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per license match with its character range. Documents with no match get one row of nulls."""
    matches = scan_licenses(read(spark, path, "documents")).selectExpr(
        "doc_id", "inline_outer(matches)"
    )
    return matches.selectExpr(
        "doc_id",
        "license",
        "coverage",
        "array_min(spans.start) AS span_start",
        "array_max(spans.end) AS span_end",
        "aggregate(spans, 0, (total, span) -> total + span.end - span.start) AS matched_chars",
    )


def simhash_groups(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = find_near_duplicates(read(spark, path, "documents"), shingle=3, radius=2)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def suffix_dedup(spark: SparkSession, path: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document; return counts and a digest per document."""
    deduped = remove_repeated_bytes(
        read(spark, path, "documents"), window=50, whole_characters=False
    )
    summary_exprs = ("bigint(size(spans)) AS n_spans", "sha2(kept, 256) AS kept_sha256")
    return deduped.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)
