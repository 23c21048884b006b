"""Score text quality with a compression-based classifier.

One zstandard dictionary is trained on good texts and another on bad texts. A text that compresses better with the
good dictionary is more similar to the good class. The savings rate (bytes saved per input byte) is calibrated to a
probability by logistic regression on out-of-fold scores (Platt, "Probabilistic Outputs for Support Vector Machines",
1999).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakehouse.llm.corpus import as_bytes, document_bytes, deduplicate_by_key
from wakehouse.session import create_small_dataframe

# Compress in chunks because, in a long text, back-references to the text itself soon outweigh any dictionary.
PIECE_BYTES = 2_048
# Smoothing prior: add this many bytes at the median savings rate so that very short texts avoid extreme scores.
_PRIOR_BYTES = 64
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 3


@dataclass(frozen=True)
class QualityModel:
    """Per-class compression dictionaries, the median savings rate and the logistic calibration coefficients."""

    good_dictionary: bytes
    bad_dictionary: bytes
    typical_saving: float
    slope: float
    intercept: float

    def probability(self, text: Column) -> Column:
        """Return the probability that the full text is good. Null or empty text gets the median savings rate."""

        @F.arrow_udf("double")
        def probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = _build_compressors(self.good_dictionary, self.bad_dictionary)
            for texts in batches:
                saved_bytes = _bytes_saved(
                    (text.as_py() for text in texts), *compressors
                )
                rates = _smoothed_savings_rate(
                    saved_bytes, pc.binary_length(texts).to_numpy(), self.typical_saving
                )
                yield pa.array(_sigmoid(self.slope * rates + self.intercept))

        return probabilities(as_bytes(text))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id` and its predicted probability as `score`.

        Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`, keeping the maximum text.
        Other columns are ignored.
        """
        return document_bytes(docs).select(
            "doc_id", self.probability(F.col("text")).alias("score")
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 1_500,
    sample_bytes: int = 8_192,
    dictionary_bytes: int = 256 << 10,
) -> QualityModel:
    """Fit a model to documents whose `quality` in `labels` is 1 (good) or 0 (bad).

    To bound driver memory, at most `sample_rows` documents per class are sampled by hash, and each is truncated to its
    middle `sample_bytes` bytes. Classes are weighted by their frequency in the full label set. Other label values are
    ignored, and a document with multiple labels takes the maximum. If either class has no texts, the model always
    predicts the smoothed fraction of good labels.
    """
    labels = deduplicate_by_key(
        labels.select("doc_id", "quality").where("quality IN (0, 1)"),
        "doc_id",
        "quality",
    )
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    n_bad, n_good = labels.agg(
        F.expr("count_if(quality = 0)"), F.expr("count_if(quality = 1)")
    ).first()
    texts, is_good = _sample_training_texts(docs, labels, sample_rows, sample_bytes)
    if is_good.all() or not is_good.any():
        return QualityModel(
            b"", b"", 0.0, 0.0, float(np.log((n_good + 1) / (n_bad + 1)))
        )

    saved_bytes = np.zeros(len(texts))
    folds = np.arange(len(texts)) % _NUM_FOLDS
    for fold in range(_NUM_FOLDS):
        dictionaries = _train_dictionaries(
            texts[folds != fold], is_good[folds != fold], dictionary_bytes
        )
        saved_bytes[folds == fold] = _bytes_saved(
            texts[folds == fold], *_build_compressors(*dictionaries)
        )
    sizes = np.array([len(text) for text in texts])
    weights = np.where(is_good, n_good / is_good.sum(), n_bad / (~is_good).sum())
    median_rate = float(
        np.quantile(saved_bytes / sizes, 0.5, weights=weights, method="inverted_cdf")
    )
    coefs = _fit_logistic_regression(
        _smoothed_savings_rate(saved_bytes, sizes, median_rate), is_good, weights
    )
    return QualityModel(
        *_train_dictionaries(texts, is_good, dictionary_bytes), median_rate, *coefs
    )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, rows: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample distinct texts from each class and return them with their labels, in a partition-independent order."""
    bad, good = (
        labels.where(F.col("quality") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows)
        for label in (0, 1)
    )
    sampled_labels = create_small_dataframe(
        docs.sparkSession, bad.union(good).collect(), "doc_id long, quality long"
    )
    middle_slice = F.expr(
        f"substring(text, greatest(int((length(text) - {size}) DIV 2), 0) + 1, {size}) AS text"
    )
    sample = (
        document_bytes(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("quality", middle_slice)
    )
    sample = sample.where("length(text) > 0").select(
        "quality", F.xxhash64("text"), "text"
    )
    examples = sorted(
        {(label, text_hash, bytes(text)) for label, text_hash, text in sample.collect()}
    )
    return np.array([text for *_, text in examples], object), np.array(
        [label == 1 for label, *_ in examples], bool
    )


def _train_dictionaries(
    texts: np.ndarray, is_good: np.ndarray, size: int
) -> tuple[bytes, bytes]:
    """Train the (good, bad) dictionaries, excluding lines that occur in both classes as boilerplate."""
    docs_by_class = [
        [text.splitlines(keepends=True) for text in texts[mask]]
        for mask in (is_good, ~is_good)
    ]
    boilerplate = set.intersection(
        *({line for lines in docs for line in lines} for docs in docs_by_class)
    )

    def train(docs: Iterable[list[bytes]]) -> bytes:
        cleaned_texts = (
            b"".join(line for line in lines if line not in boilerplate)
            for lines in docs
        )
        chunks = [chunk for text in cleaned_texts for chunk in _split_into_chunks(text)]
        try:
            return zstandard.train_dictionary(
                size, chunks, k=200, d=8, level=_COMPRESSION_LEVEL, split_point=1.0
            ).as_bytes()
        except zstandard.ZstdError:
            # Too few chunks to train on: fall back to using their raw content as the dictionary.
            return b"".join(chunks)[-size:]

    return train(docs_by_class[0]), train(docs_by_class[1])


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + PIECE_BYTES] for start in range(0, len(text), PIECE_BYTES)
    ]


def _build_compressors(*dictionaries: bytes) -> list[zstandard.ZstdCompressor]:
    zstd_dicts = (
        zstandard.ZstdCompressionDict(dictionary) for dictionary in dictionaries
    )
    return [
        zstandard.ZstdCompressor(_COMPRESSION_LEVEL, zstd_dict, write_dict_id=False)
        for zstd_dict in zstd_dicts
    ]


def _bytes_saved(
    texts: Iterable[bytes],
    good: zstandard.ZstdCompressor,
    bad: zstandard.ZstdCompressor,
) -> np.ndarray:
    """Return the bytes saved per text by compressing with the good dictionary instead of the bad one."""
    return np.array(
        [
            sum(
                len(bad.compress(c)) - len(good.compress(c))
                for c in _split_into_chunks(text)
            )
            for text in texts
        ]
    )


def _smoothed_savings_rate(
    saved_bytes: np.ndarray, sizes: np.ndarray, prior_rate: float
) -> np.ndarray:
    return (saved_bytes + _PRIOR_BYTES * prior_rate) / (sizes + _PRIOR_BYTES)


def _fit_logistic_regression(
    rates: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method. Label smoothing keeps them finite for separable classes."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    features, coefs = np.column_stack([rates, np.ones(len(rates))]), np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    for _ in range(50):
        probs = _sigmoid(features @ coefs)
        hessian = (features.T * weights * probs * (1 - probs)) @ features
        step = np.linalg.lstsq(hessian, features.T @ (weights * (targets - probs)))[0]
        coefs = min((coefs + step / 2**halvings for halvings in range(8)), key=log_loss)
    return float(coefs[0]), float(coefs[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
