"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cache

from tests.llm.corpora import split_words


@cache
def _index_ngrams(items, window):
    """Build an inverted index from n-gram to item ids for each n-gram length."""
    index = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = split_words(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            index[size][tuple(words[start : start + size])].add(
                "" if item_id is None else str(item_id)
            )
    return index


def benchmark_hits(text, items, window):
    """Return the text's word count, the word positions covered by benchmark n-grams, and the matching item ids."""
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for size, ngrams in _index_ngrams(items, window).items():
        for start in range(len(words)):
            if matched_ids := ngrams.get(tuple(words[start : start + size])):
                hit_positions.update(range(start, start + size))
                item_ids |= matched_ids
    return len(words), sorted(hit_positions), sorted(item_ids)


def remove_repeated_spans(documents, length=100):
    """Return each document's id, size in bytes, removed spans and remaining bytes."""
    seen, rows = set(), []
    for doc_id, text in sorted(
        documents, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        remaining_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        rows.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"\1+", removal_mask)],
                remaining_bytes,
            )
        )
    return rows
