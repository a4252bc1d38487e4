"""Detect license notices in texts, tolerating typos and OCR errors.

Texts and notices are normalized to lowercase words separated by single spaces, so case, punctuation
and line breaks do not count as edits. A notice that allows k edits is split into k + 1 seeds. By the
pigeonhole principle at least one is unchanged, so one exact search for all seeds finds every candidate.
Fuzzy matching with the `regex` library then verifies only the text around each candidate.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennelworks.llm.arrays import struct_array
from kennelworks.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from kennelworks.llm.workers import WorkerLocal, make_text_udf


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a license, and the maximum character edit distance allowed for a match."""

    label: str
    phrase: str
    edits: int = 0


# Short phrases must match exactly. Common notices allow about one edit per 12 characters.
EXACT_NOTICES = (
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("gpl", "general public license"),
    LicenseNotice("reserved", "all rights reserved"),
)
NOTICES = (
    *EXACT_NOTICES,
    LicenseNotice("agpl", "gnu affero general public license", 2),
    LicenseNotice("apache", "apache license version", 2),
    LicenseNotice("apache", "under the apache license", 2),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc0", "cc0 1 0 universal", 1),
    LicenseNotice("creative-commons", "creative commons attribution", 2),
    LicenseNotice("gnu-gpl", "gnu general public license", 2),
    LicenseNotice("lgpl", "gnu lesser general public license", 2),
    LicenseNotice("mit", "under the mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 3),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("proprietary", "all rights reserved", 2),
    LicenseNotice("public-domain", "released into the public domain", 2),
)

_MATCH_TYPE = pa.struct(
    [
        ("label", pa.string()),
        ("first_word", pa.int64()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("edits", pa.int32()),
        ("similarity", pa.float64()),
    ]
)
_SCAN_SCHEMA = (
    "n_words long, matches array<struct<"
    "label: string, first_word: long, start: long, end: long, edits: int, similarity: double>>"
)


def _normalize_texts(words: TokenizedTexts) -> list[str]:
    """Return each text as a string of its words, each followed by a single space."""
    keep_mask = words.in_word.copy()
    keep_mask[words.ends] = True
    normalized = np.where(words.in_word, words.data, np.uint8(ord(" ")))[
        keep_mask
    ].tobytes()
    bounds = np.append(0, np.cumsum(words.ends - words.starts + 1))[
        words.offsets
    ].tolist()
    return [
        normalized[start:end].decode(errors="replace")
        for start, end in zip(bounds, bounds[1:])
    ]


@lru_cache(maxsize=50_000)
def _best_fuzzy_match(
    phrase: str, edits: int, stretch: str
) -> tuple[int, int, int] | None:
    """Return (edit distance, start, end) of the phrase's closest whole-word match in ``stretch``, or None."""
    for distance in range(edits + 1):
        pattern = rf"(?<= )(?! )(?:{regex.escape(phrase)}){{e<={distance}}}(?<! )(?= )"
        if match := regex.search(pattern, stretch):
            return distance, *match.span()
    return None


class NoticeScanner:
    """Searches batches of texts for a fixed list of notices."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self._notices = notices
        phrases = pa.array([notice.phrase for notice in notices], pa.string())
        self._phrases = [
            normalized.rstrip(" ")
            for normalized in _normalize_texts(
                TokenizedTexts(phrases, NOT_ALPHANUMERIC)
            )
        ]
        if not notices or not all(
            0 <= notice.edits < len(phrase)
            for notice, phrase in zip(notices, self._phrases)
        ):
            raise ValueError(
                "There must be a notice, and each must have more characters than it may have edits."
            )
        seed_locations = defaultdict(list)
        for notice_idx, (notice, phrase) in enumerate(zip(notices, self._phrases)):
            bounds = [
                len(phrase) * i // (notice.edits + 1) for i in range(notice.edits + 2)
            ]
            for start, end in zip(bounds, bounds[1:]):
                seed_locations[phrase[start:end]].append((notice_idx, end))
        self._seeds = ahocorasick.Automaton()
        for seed, locations in seed_locations.items():
            self._seeds.add_word(seed, locations)
        self._seeds.make_automaton()

    def _verified(self, normalized: str) -> list[tuple[int, int, int, int]]:
        """Return (start, end, notice index, edits) per match, keeping the closest of a notice's overlapping matches."""
        candidates = {
            (notice_idx, last_pos + 1 - end)
            for last_pos, locations in self._seeds.iter(normalized)
            for notice_idx, end in locations
        }
        matches = set()
        for notice_idx, start in candidates:
            phrase = self._phrases[notice_idx]
            edits = self._notices[notice_idx].edits
            offset = max(start - edits - 1, 0)
            if match := _best_fuzzy_match(
                phrase, edits, normalized[offset : start + len(phrase) + edits + 1]
            ):
                matches.add(
                    (notice_idx, offset + match[1], offset + match[2], match[0])
                )
        deduplicated: list[tuple[int, int, int, int]] = []
        for notice_idx, start, end, edits in sorted(matches):
            if (
                not deduplicated
                or deduplicated[-1][2] != notice_idx
                or deduplicated[-1][1] <= start
                or deduplicated[-1][3] == edits == 0
            ):
                deduplicated.append((start, end, notice_idx, edits))
            elif edits < deduplicated[-1][3]:
                deduplicated[-1] = (start, end, notice_idx, edits)
        return sorted(deduplicated)

    def _located(
        self, words: TokenizedTexts, text_idx: int, normalized: str
    ) -> Iterator[dict]:
        """Yield the matches in one text, with offsets mapped back to the original text."""
        matches = self._verified(normalized)
        if not matches:
            return
        spaces = np.flatnonzero(
            np.frombuffer(normalized.encode("utf-32-le"), np.uint32) == ord(" ")
        )
        byte_offset = words.text_starts[text_idx]
        word_offset = words.offsets[text_idx]
        # Every byte other than a UTF-8 continuation byte starts a character.
        char_starts = byte_offset + np.flatnonzero(
            words.data[byte_offset : words.text_starts[text_idx + 1]] & 0xC0 != 0x80
        )
        for start, end, notice_idx, edits in matches:
            first_word, last_word = np.searchsorted(spaces, (start, end)) - 1
            span = np.searchsorted(
                char_starts,
                (
                    words.starts[word_offset + first_word],
                    words.ends[word_offset + last_word],
                ),
            )
            yield {
                "label": self._notices[notice_idx].label,
                "first_word": first_word,
                "start": span[0],
                "end": span[1],
                "edits": edits,
                "similarity": 1 - edits / len(self._phrases[notice_idx]),
            }

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        matches = [
            list(self._located(words, text_idx, " " + normalized))
            for text_idx, normalized in enumerate(_normalize_texts(words))
        ]
        return struct_array(
            n_words=words.counts, matches=pa.array(matches, pa.list_(_MATCH_TYPE))
        )


def scan_licenses(
    documents: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, sorted distinct ``labels`` and ``score`` for each input row.

    Each match has a ``label``, a zero-based ``first_word``, ``start`` and ``end`` character offsets,
    the number of ``edits`` and a ``similarity`` of at most 1. ``score`` is the highest similarity, or 0.

    Rows are scanned independently and in full, with no shuffle. Null and duplicate ids pass through,
    null or empty texts have no words, other columns are ignored, and empty input gives an empty result.
    """
    # Also build a scanner on the driver, so that invalid notices fail before a job starts.
    NoticeScanner(notices)
    scanner = WorkerLocal(lambda: NoticeScanner(notices))
    scan_udf = make_text_udf(
        documents.sparkSession, lambda texts: scanner.get().scan(texts), _SCAN_SCHEMA
    )
    return documents.select("doc_id", scan_udf(F.col("text")).alias("scan")).selectExpr(
        "doc_id",
        "scan.n_words",
        "scan.matches",
        "sort_array(array_distinct(scan.matches.label)) AS labels",
        "coalesce(array_max(scan.matches.similarity), 0D) AS score",
    )
