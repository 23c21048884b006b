"""Detect license notices in documents, including rewrapped, commented-out and slightly reworded ones.

Each notice's word shingles are winnowed (Schleimer, Wilkerson and Aiken, "Winnowing", 2003) into an inverted index,
which is probed with every shingle of a document. Hits that imply a similar start position (diagonal) form a
candidate, and a banded Smith-Waterman alignment around that diagonal determines its coverage and location. Matching
requires no shuffle.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakehouse.llm.arrays import find_runs, rolling_hashes, rolling_min
from wakehouse.llm.corpus import SPANS_TYPE, document_bytes
from wakehouse.llm.license_templates import NOTICES, Notice
from wakehouse.llm.texts import (
    ALPHANUMERIC_WORDS,
    TextBlock,
    WordIndex,
    iter_text_blocks,
)

# The index is serialized with every task, so the total size of the notices is capped.
MAX_NOTICE_BYTES = 16 << 20
# Minimum fraction of a notice's fingerprints that a candidate must match.
_MIN_VOTE_FRACTION = 0.2
_MATCH, _EDIT = 2, -1
_TABLE_BITS = 20


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    min_coverage: float = 0.8,
    shingle: int = 3,
    winnow: int = 3,
    band: int = 16,
) -> DataFrame:
    """Return each document's `doc_id` and license `matches`, ordered by position in the text.

    Each match contains the `license`, its `coverage` (the fraction of the notice's words that were aligned) and the
    character `spans` of those words. Any run of `shingle + winnow - 1` unchanged words is guaranteed to hit the index.
    An alignment may deviate up to `band` words from its diagonal, or fewer for a short notice. Case and ASCII
    punctuation are ignored. When matches overlap, the best-aligned one is kept, with ties broken by notice order.

    Null or empty text yields no matches. Rows with a null `doc_id` are dropped, and the rest are deduplicated by
    `doc_id`, keeping the maximum text. Other columns are ignored.
    """
    index = _NoticeIndex(notices, shingle, winnow)
    ddl = f"doc_id long, matches array<struct<license: string, coverage: double, spans: {SPANS_TYPE}>>"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = WordIndex(block, ALPHANUMERIC_WORDS)
            hashes = words.hashes()
            matches_by_row = defaultdict(list)
            for (row, notice_id), diagonals in index.hits(words, hashes).items():
                doc_hashes = hashes[words.bounds[row] : words.bounds[row + 1]]
                matches_by_row[row] += index.matches(
                    notice_id, doc_hashes, diagonals, band, min_coverage
                )
            results = [[] for _ in range(block.rows.num_rows)]
            for row, matches in matches_by_row.items():
                best = _remove_overlaps(matches)
                match_spans = _character_spans(block, words, row, best)
                results[row] = [
                    (index.licenses[m.notice], m.coverage, spans)
                    for m, spans in zip(best, match_spans)
                ]
            yield pa.record_batch([block.doc_ids, results], schema)

    return document_bytes(docs).mapInArrow(scan_partition, ddl)


@dataclass(frozen=True)
class _Match:
    notice: int
    score: int
    coverage: float
    places: list[int]


class _NoticeIndex:
    """Word hashes of each notice, plus an inverted index from winnowed fingerprint to (notice, offset) postings."""

    def __init__(self, notices: Sequence[Notice], shingle: int, winnow: int):
        if sum(len(notice.text.encode()) for notice in notices) > MAX_NOTICE_BYTES:
            raise ValueError(
                f"Scan for at most {MAX_NOTICE_BYTES} bytes of notices at a time"
            )
        self.licenses = [notice.license for notice in notices]
        self._shingle = shingle
        self._words = [_word_hashes(notice.text) for notice in notices]
        self._keys = [_word_hashes(notice.key).tobytes() for notice in notices]
        self._postings: dict[int, list[tuple[int, int]]] = {}
        self._fingerprints = []
        for notice_id, words in enumerate(self._words):
            if len(words) < shingle:
                raise ValueError(
                    f"A notice needs at least {shingle} words: {notices[notice_id].text!r}"
                )
            shingles = rolling_hashes(words, shingle)
            fingerprint_offsets = np.flatnonzero(
                np.isin(shingles, rolling_min(shingles, min(winnow, len(shingles))))
            )
            self._fingerprints.append(len(fingerprint_offsets))
            for offset in fingerprint_offsets.tolist():
                self._postings.setdefault(int(shingles[offset]), []).append(
                    (notice_id, offset)
                )

    def hits(
        self, words: WordIndex, hashes: np.ndarray
    ) -> dict[tuple[int, int], list[int]]:
        """Map each (row, notice) pair to the notice start positions implied by their shared fingerprints."""
        prefix_filter = np.zeros(1 << _TABLE_BITS, bool)
        prefix_filter[np.fromiter(self._postings, np.uint64) >> (64 - _TABLE_BITS)] = (
            True
        )
        shingles = rolling_hashes(hashes, self._shingle)
        positions = np.flatnonzero(
            prefix_filter[(shingles >> (64 - _TABLE_BITS)).view(np.int64)]
        )
        rows = words.rows_of(positions)
        hits = defaultdict(list)
        doc_positions = positions - words.bounds[rows]
        for row, pos, shingle in zip(
            rows.tolist(), doc_positions.tolist(), shingles[positions].tolist()
        ):
            for notice_id, offset in self._postings.get(shingle, ()):
                hits[row, notice_id].append(pos - offset)
        return hits

    def matches(
        self,
        notice_id: int,
        doc_hashes: np.ndarray,
        diagonals: list[int],
        band: int,
        min_coverage: float,
    ) -> Iterator[_Match]:
        """Yield non-overlapping matches by aligning the notice at each diagonal with enough nearby hits."""
        notice = self._words[notice_id]
        diagonals = sorted(diagonals)
        band = min(band, len(notice) // 4 + 1)
        prev_match_end = 0
        for i, diagonal in enumerate(diagonals):
            votes = bisect_right(diagonals, diagonal + band) - i
            if (
                i and diagonals[i - 1] == diagonal
            ) or votes < _MIN_VOTE_FRACTION * self._fingerprints[notice_id]:
                continue
            start = max(diagonal - band, prev_match_end)
            window = doc_hashes[start : diagonal + len(notice) + band]
            if (
                len(window) < min_coverage * len(notice)
                or self._keys[notice_id] not in window.tobytes()
            ):
                continue
            score, idxs = align(
                notice.tolist(), window.tolist(), diagonal - start, band
            )
            coverage = len(idxs) / len(notice)
            if (
                idxs
                and coverage >= min_coverage
                and self._keys[notice_id] in window[idxs[0] : idxs[-1] + 1].tobytes()
            ):
                # Penalize unmatched notice words so that a shorter, fully matched notice ranks higher.
                score += _EDIT * (len(notice) - len(idxs))
                yield _Match(notice_id, score, coverage, [start + idx for idx in idxs])
                prev_match_end = start + idxs[-1] + 1


def align(
    notice: Sequence[int], text: Sequence[int], diagonal: int, band: int
) -> tuple[int, list[int]]:
    """Return the score of the best local alignment and the text positions of its matched words.

    Word i of the notice is only compared with words within `band` positions of i + `diagonal`.
    """
    # Each cell is (score, traceback), where the traceback is a linked list of matched positions.
    best = empty = (0, None)
    prev_row: dict[int, tuple] = {}
    for offset, word in enumerate(notice, diagonal):
        curr_row = {}
        for pos in range(max(offset - band, 0), min(offset + band + 1, len(text))):
            diag_cell = prev_row.get(pos - 1, empty)
            score, trace = max(
                diag_cell,
                prev_row.get(pos, empty),
                curr_row.get(pos - 1, empty),
                key=itemgetter(0),
            )
            if word == text[pos] and diag_cell[0] + _MATCH >= score + _EDIT:
                curr_row[pos] = (diag_cell[0] + _MATCH, (pos, diag_cell[1]))
                best = max(best, curr_row[pos], key=itemgetter(0))
            elif score + _EDIT > 0:
                curr_row[pos] = (score + _EDIT, trace)
        prev_row = curr_row
    score, trace = best
    positions = []
    while trace:
        pos, trace = trace
        positions.append(pos)
    return score, positions[::-1]


def _word_hashes(text: str) -> np.ndarray:
    return WordIndex(
        TextBlock(pa.record_batch({"text": [text]})), ALPHANUMERIC_WORDS
    ).hashes()


def _remove_overlaps(matches: Iterable[_Match]) -> list[_Match]:
    selected, covered_positions = [], set()
    for match in sorted(
        matches,
        key=lambda match: (
            -match.score,
            -match.coverage,
            match.notice,
            match.places[0],
        ),
    ):
        word_range = range(match.places[0], match.places[-1] + 1)
        if covered_positions.isdisjoint(word_range):
            selected.append(match)
            covered_positions.update(word_range)
    return sorted(selected, key=lambda match: match.places[0])


def _character_spans(
    block: TextBlock, words: WordIndex, row: int, matches: list[_Match]
) -> Iterator[list[tuple[int, int]]]:
    """For each match in a document, yield the character spans of its runs of consecutive words."""
    byte_pos, char_pos = block.bounds[row], 0
    for match in matches:
        positions = words.bounds[row] + np.array(match.places)
        starts, sizes = find_runs(positions - np.arange(len(positions)))
        first = positions[starts]
        last = positions[starts + sizes - 1]
        bounds = np.column_stack(
            [words.byte_starts(first), words.byte_starts(last) + words.sizes[last]]
        ).ravel()
        char_counts = (
            np.count_nonzero(block.data[lo:hi] >> 6 != 0b10)
            for lo, hi in pairwise([byte_pos, *bounds])
        )
        _, *char_offsets = accumulate(char_counts, initial=char_pos)
        byte_pos, char_pos = bounds[-1], char_offsets[-1]
        yield list(zip(char_offsets[::2], char_offsets[1::2]))
