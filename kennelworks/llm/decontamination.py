"""Detect benchmark contamination in training documents and drop the contaminated documents.

Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Each task splits
its documents into shards and builds a word-level suffix array per shard. Every suffix of every
benchmark item is then searched in it, extending one word at a time, which yields the length and
position of each exact match. A match counts if it has at least ``window`` words or covers an entire
shorter item. The documents are never shuffled, and the benchmark is broadcast in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennelworks.llm.arrays import (
    run_start_mask,
    interval_mask,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    struct_array,
)
from kennelworks.llm.corpus import store, unwrap_documents, wrap_documents
from kennelworks.llm.suffix_array import SuffixArray
from kennelworks.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from kennelworks.llm.workers import CHUNK_BYTES, WorkerLocal, map_texts, make_text_udf
from kennelworks.operators.fingerprints import fingerprint
from kennelworks.operators.frames import union_all
from kennelworks.operators.joins import lookup_join

NGRAM_SIZE = 10

# The benchmark is broadcast in blocks of about this size, each of which takes one pass over the documents.
BLOCK_BYTES = 16 * 1024**2
_ITEM_OVERHEAD_BYTES = 32

_CONTAMINATION_SCHEMA = (
    "n_words long, hit_words array<int>, item_ids array<string>, "
    "longest struct<length: int, word: int, item_id: string, item_word: int>"
)


class _BenchmarkBlock:
    """A block of tokenized benchmark items, sorted by id."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("item_id")
        self.ids = table["item_id"].combine_chunks()
        self.words = TokenizedTexts(table["text"].combine_chunks(), NOT_ALPHANUMERIC)
        self.item = parent_indices(self.words.counts)
        self.word = concat_ranges(0, self.words.counts)
        self.words_left = self.words.counts[self.item] - self.word


@dataclass
class _SuffixMatches:
    """Benchmark suffixes whose first ``length`` words occur in a shard, with their suffix array ranges."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __getitem__(self, indexer: np.ndarray) -> _SuffixMatches:
        return _SuffixMatches(
            self.length, self.suffixes[indexer], self.low[indexer], self.high[indexer]
        )


class _IndexedShard:
    """A shard of training texts and its suffix array. Positions count both words and end-of-text markers."""

    def __init__(self, texts: pa.Array):
        self.words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        self.index = SuffixArray(
            np.insert(self.words.ids + 1, self.words.offsets[1:], 0)
        )
        self.starts = lengths_to_offsets(self.words.counts + 1)
        self.text = parent_indices(self.words.counts + 1)

    def search(self, block: _BenchmarkBlock) -> Iterator[_SuffixMatches]:
        """Yield matches of increasing length, starting at one word, until none remain."""
        shard_word_ids = pc.index_in(
            block.words.vocabulary, value_set=self.words.vocabulary
        )
        symbols = (shard_word_ids.fill_null(len(self.words.vocabulary)).to_numpy() + 1)[
            block.words.ids
        ]
        suffixes = np.arange(len(symbols))
        matches = _SuffixMatches(
            0,
            suffixes,
            np.zeros_like(suffixes),
            np.full_like(suffixes, self.starts[-1]),
        )
        while len(matches.suffixes):
            low, high = self.index.narrow(
                matches.low,
                matches.high,
                matches.length,
                symbols[matches.suffixes + matches.length],
            )
            matches = _SuffixMatches(matches.length + 1, matches.suffixes, low, high)[
                low < high
            ]
            yield matches
            matches = matches[block.words_left[matches.suffixes] > matches.length]

    def places(self, matches: _SuffixMatches) -> tuple[np.ndarray, np.ndarray]:
        """Return each matched position in the shard and the index of the first match at that position."""
        low, first_idx = np.unique(matches.low, return_index=True)
        sizes = matches.high[first_idx] - low
        return self.index.order[concat_ranges(low, sizes)], np.repeat(first_idx, sizes)

    def texts_and_items(
        self, matches: _SuffixMatches, block: _BenchmarkBlock
    ) -> np.ndarray:
        """Return the distinct matching (text, item) pairs, encoded as ``text * number of items + item``."""
        positions, match_idx = self.places(matches)
        text_low, text_idx = np.unique(
            [matches.low[match_idx], self.text[positions]], axis=1
        )
        item_low, item_idx = np.unique(
            [matches.low, block.item[matches.suffixes]], axis=1
        )
        start = np.searchsorted(text_low, item_low)
        end = np.searchsorted(text_low, item_low, side="right")
        return np.unique(
            text_idx[concat_ranges(start, end - start)] * len(block.ids)
            + np.repeat(item_idx, end - start)
        )


def _scan_texts(texts: pa.Array, block: _BenchmarkBlock, window: int) -> pa.StructArray:
    shard = _IndexedShard(texts)
    max_lengths, source_suffixes = np.zeros((2, shard.starts[-1]), np.int64)
    pairs = [np.empty(0, np.int64)]
    for matches in shard.search(block):
        if matches.length < window:
            is_full_match = (
                block.words.counts[block.item[matches.suffixes]] == matches.length
            )
            matches = matches[is_full_match]
        if matches.length <= window:
            pairs.append(shard.texts_and_items(matches, block))
        positions, match_idx = shard.places(matches)
        max_lengths[positions], source_suffixes[positions] = (
            matches.length,
            matches.suffixes[match_idx],
        )

    starts = np.flatnonzero(max_lengths)
    hits = np.flatnonzero(
        interval_mask(starts, starts + max_lengths[starts], len(max_lengths))
    )
    text_idx, item_idx = np.divmod(
        np.unique(np.concatenate(pairs)), max(len(block.ids), 1)
    )
    starts = starts[np.lexsort((-max_lengths[starts], shard.text[starts]))]
    longest_starts = starts[run_start_mask(shard.text[starts])]
    longest_matches = struct_array(
        length=max_lengths[longest_starts],
        word=longest_starts - shard.starts[shard.text[longest_starts]],
        item_id=block.ids.take(block.item[source_suffixes[longest_starts]]),
        item_word=block.word[source_suffixes[longest_starts]],
    )
    hit_counts = np.bincount(shard.text[hits], minlength=len(texts))
    return struct_array(
        n_words=shard.words.counts,
        hit_words=list_array(hit_counts, hits - shard.starts[shard.text[hits]]),
        item_ids=list_array(
            np.bincount(text_idx, minlength=len(texts)), block.ids.take(item_idx)
        ),
        longest=longest_matches.take(
            pc.index_in(
                np.arange(len(texts)), value_set=pa.array(shard.text[longest_starts])
            )
        ),
    )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[WorkerLocal[_BenchmarkBlock]]:
    """Hash-partition the distinct items into one or more broadcast blocks of about ``block_bytes`` each."""
    items = store(
        benchmark.selectExpr(
            "coalesce(string(item_id), '') AS item_id", "text"
        ).distinct()
    )
    (total_bytes,) = items.agg(
        F.sum(F.octet_length(F.concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES)
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        broadcast = benchmark.sparkSession.sparkContext.broadcast(block)
        yield WorkerLocal(lambda broadcast=broadcast: _BenchmarkBlock(broadcast.value))


def _scan_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
    shard_bytes: int,
) -> DataFrame:
    """Wrap the documents and add ``found``: the scan results for the first block and any other matching block."""
    if window < 1:
        raise ValueError("A window has at least one word.")

    def scan_block(block: WorkerLocal[_BenchmarkBlock]) -> Column:
        def scan_shard(texts: pa.Array) -> pa.Array:
            return _scan_texts(texts, block.get(), window)

        return make_text_udf(
            documents.sparkSession, scan_shard, _CONTAMINATION_SCHEMA, shard_bytes
        )(F.col("text"))

    wrapped = wrap_documents(documents).withColumn("digest", fingerprint(["text"]))
    first_block, *other_blocks = _broadcast_benchmark_blocks(benchmark, block_bytes)
    scanned = wrapped.withColumn("found", F.array(scan_block(first_block)))
    if not other_blocks:
        return scanned
    block_hits = (
        wrapped.select("digest", scan_block(block).alias("hit")).filter(
            "hit.longest IS NOT NULL"
        )
        for block in other_blocks
    )
    other_hits = union_all(store(hits.distinct()) for hits in block_hits)
    other_hits = store(
        other_hits.groupBy("digest").agg(F.collect_list("hit").alias("further"))
    )
    joined = lookup_join(scanned, other_hits, ["digest"], "left")
    return joined.withColumn(
        "found", F.expr("concat(found, coalesce(further, array()))")
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return one row per input row, describing its overlap with ``benchmark`` (``item_id``, ``text``).

    The output columns are ``doc_id``, ``n_words``, ``hit_words`` (zero-based indices of matched words),
    ``item_ids`` (sorted, as strings) and ``longest``: the ``length``, starting ``word``, and source
    ``item_id`` and ``item_word`` of the earliest longest match, or null if there is no match.

    Null or empty texts have no words, and such items match nothing. Long texts are not truncated.
    Null and duplicate document ids pass through. Items that share an id are searched separately and
    reported once, and a null item id becomes ''. Other columns are ignored. Either input may be empty.
    """
    return _scan_documents(
        documents, benchmark, window, block_bytes, shard_bytes
    ).selectExpr(
        "doc_id",
        "found[0].n_words AS n_words",
        "sort_array(array_distinct(flatten(found.hit_words))) AS hit_words",
        "sort_array(array_distinct(flatten(found.item_ids))) AS item_ids",
        "array_min(transform(array_compact(found.longest), m -> struct(-m.length AS shortness, m))).m AS longest",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a match, preserving all columns regardless of name."""
    scanned = _scan_documents(documents, benchmark, window, block_bytes, shard_bytes)
    return unwrap_documents(
        scanned.filter("forall(found, findings -> findings.longest IS NULL)"), documents
    )


def _longest_match_per_item(
    documents: pa.RecordBatch, block: _BenchmarkBlock
) -> Iterator[dict]:
    documents = documents.sort_by("doc_id")
    shard = _IndexedShard(documents["text"])
    best_length, best_position, best_suffix = np.zeros((3, len(block.ids)), np.int64)
    for matches in shard.search(block):
        positions, match_idx = shard.places(matches)
        earliest = np.full(shard.starts[-1], shard.starts[-1])
        np.minimum.at(earliest, matches.low[match_idx], positions)
        matches = matches[
            np.lexsort((earliest[matches.low], block.item[matches.suffixes]))
        ]
        matches = matches[run_start_mask(block.item[matches.suffixes])]
        item_idx = block.item[matches.suffixes]
        best_length[item_idx], best_position[item_idx], best_suffix[item_idx] = (
            matches.length,
            earliest[matches.low],
            matches.suffixes,
        )
    item_idx = np.flatnonzero(best_length)
    text_idx = shard.text[best_position[item_idx]]
    yield {
        "item_id": block.ids.take(item_idx),
        "length": best_length[item_idx],
        "doc_id": documents["doc_id"].take(text_idx),
        "word": best_position[item_idx] - shard.starts[text_idx],
        "item_word": block.word[best_suffix[item_idx]],
    }


def find_longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the longest exact match for each benchmark item that shares a word with the documents.

    The output columns are ``item_id``, ``length`` in words, and the match's earliest location: ``doc_id``,
    ``word`` and ``item_word``. They show how much of an item has leaked, independent of the window size.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "item_id string, length long, doc_id long, word long, item_word long"
    shard_matches = union_all(
        map_texts(
            texts,
            lambda batch, block=block: _longest_match_per_item(batch, block.get()),
            schema,
        )
        for block in _broadcast_benchmark_blocks(benchmark, block_bytes)
    )
    best_match = F.expr(
        "min(struct(-length, doc_id IS NULL, doc_id, word, item_word, length))"
    ).alias("best")
    longest_matches = shard_matches.groupBy("item_id").agg(best_match)
    return longest_matches.select(
        "item_id", "best.length", "best.doc_id", "best.word", "best.item_word"
    )
