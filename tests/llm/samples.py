"""Synthetic test corpora, including the edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakehouse.session import create_small_dataframe

_SYLLABLES = "ba che di fo gu Ka lé mi no ña pö qui ra su the 語 0 7".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "spans start row place count bucket shard kept score length n_words fingerprint window".split()


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate random words with enough variety that long n-grams do not repeat by chance."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_sample_texts(seed: int = 1) -> dict[int, str | None]:
    """Generate exact and near duplicates, shared passages, repeating patterns, empty texts and one text over 1 MB."""
    rng = random.Random(seed)
    passages = [random_text(rng, num_words) for num_words in (6, 9, 20, 34, 35, 36, 80)]
    texts = [
        rng.choice(" \n\t").join(
            rng.choice(passages) if rng.random() < 0.4 else random_text(rng, 30)
            for _ in range(4)
        )
        for _ in range(40)
    ]
    texts += [texts[0]] * 3 + [
        texts[1].replace("a", "A", 1),
        texts[2].replace(" ", "  "),
        texts[3][40:],
    ]
    texts += [
        None,
        "",
        " \n ",
        "one",
        "two words",
        "\0 \0",
        "again " * 120,
        "again " * 60,
        "x" * 3_000,
        "x" * 70,
    ]
    texts += [
        f"{passages[5]} {passages[5]}",
        "é" * 40 + "è",
        "ñ" + "é" * 40 + "ê",
        "a\u00a0b\u2003c",
    ]
    texts += [f"{random_text(rng, 170_000)} {passages[6]} {random_text(rng, 50)}"]
    return dict(zip(rng.sample([-5, 2**62, *range(len(texts) - 2)], len(texts)), texts))


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """Build a documents DataFrame from a mapping of ID to text."""
    return create_small_dataframe(spark, texts.items(), "doc_id long, text string")


def make_dirty_documents(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame with duplicate rows, duplicate IDs with null text, a null ID and extra columns."""
    rows = list(texts.items())
    rows += [
        *rows[:3],
        *((doc_id, None) for doc_id, _ in rows[3:5]),
        (None, rows[0][1]),
    ]
    df = create_small_dataframe(spark, rows, "doc_id long, text string")
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(result: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = result.toArrow().to_pylist()
    rows_by_key = {row.pop(key): row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def positions_to_spans(positions: set[int]) -> list[dict]:
    """Merge consecutive positions into maximal half-open spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]
