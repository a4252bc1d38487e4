"""Exact deduplication that shuffles only candidate duplicates.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty.
Each group keeps the row with the longest original text, breaking ties by smallest ``doc_id``
(nulls last). If rows tie on both, exactly one is kept.

The first pass adds every text's hash to a counting Bloom filter and keeps the counters that reach
two. The second probes that much smaller filter with each hash. A hash that is not in it is guaranteed
to be unique, so its row skips the shuffle. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennelworks.llm.corpus import store, unwrap_documents, wrap_documents
from kennelworks.llm.words import WHITE_SPACE
from kennelworks.operators.joins import lookup_join
from kennelworks.operators.ranking import top_n_per_group

# Maximum size of the broadcast filter in 64-bit words, enough for about 20 million duplicated
# texts. Beyond that, more false positives enter the shuffle, but the result is unchanged.
FILTER_WORDS = 4 * 1024**2

# Each block of the counting filter is one long holding 15 4-bit counters. A hash increments 3 of them.
_COUNTERS, _COUNTER_BITS, _PROBES = 15, 4, 3
_BLOCKS_PER_ROW = 16
_COUNTER_LSB_MASK = sum(1 << _COUNTER_BITS * counter for counter in range(_COUNTERS))


def text_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of a text with its ASCII whitespace removed."""
    stripped = reduce(
        lambda acc, code: F.replace(acc, F.lit(chr(code))),
        WHITE_SPACE,
        F.coalesce(text, F.lit("")),
    )
    return F.sha2(stripped, 256)


def _bitwise_or_all(values: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), values)


def _counter_mask(digest: Column) -> Column:
    """Return a filter block with the digest's counters set to one and all others zero."""
    bit_offsets = (
        F.pmod(F.hash(F.lit(probe), digest), F.lit(_COUNTERS)) * _COUNTER_BITS
        for probe in range(_PROBES)
    )
    return _bitwise_or_all(
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    )


def flag_duplicate_candidates(
    df: DataFrame, digest_col: str, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Add ``maybe_repeated``: true for all rows with a duplicate ``digest_col``, plus a few false positives.

    The input rows are not shuffled. The counting filter scales with the row count and stays
    distributed; only the counters above one, packed into ``filter_words`` words, are broadcast.
    """
    block = F.pmod(F.xxhash64(digest_col), F.lit(max(df.count(), 1) * _BLOCKS_PER_ROW))

    def to_word_index(block: Column) -> Column:
        return block % filter_words

    def to_filter_bits(block: Column, counters: Column) -> Column:
        return F.call_function(
            "shiftleft", counters, F.pmod(F.hash(block), F.lit(_COUNTER_BITS))
        )

    block_counts = df.groupBy(block.alias("block")).agg(
        F.count("*").alias("hashes"),
        F.try_sum(_counter_mask(F.col(digest_col))).alias("total"),
    )
    above_one = _bitwise_or_all(
        F.shiftright("total", bit) for bit in range(1, _COUNTER_BITS)
    )
    # If a block has enough hashes to overflow a counter, flag all of its counters as duplicates.
    duplicate_mask = (
        F.when(F.col("hashes") < 2**_COUNTER_BITS, above_one)
        .otherwise(-1)
        .bitwiseAND(_COUNTER_LSB_MASK)
    )
    blocks_by_word = block_counts.filter(duplicate_mask != 0).groupBy(
        to_word_index(F.col("block")).alias("_word")
    )
    bloom_filter = store(
        blocks_by_word.agg(
            F.bit_or(to_filter_bits(F.col("block"), duplicate_mask)).alias("_bits")
        )
    )

    probe_mask = to_filter_bits(block, _counter_mask(F.col(digest_col)))
    probed = df.join(
        F.broadcast(bloom_filter), to_word_index(block) == F.col("_word"), "left"
    )
    is_candidate = F.zeroifnull("_bits").bitwiseAND(probe_mask) == probe_mask
    return probed.withColumn("maybe_repeated", is_candidate).drop("_word", "_bits")


def _with_digest_and_rank(documents: DataFrame) -> DataFrame:
    """Wrap the documents and add ``text_sha256`` and ``rank``, which is smallest for the row to keep."""
    rank = F.expr(
        "struct(-zeroifnull(length(text)) AS shortness, doc_id IS NULL AS unnamed, doc_id)"
    )
    return wrap_documents(documents).withColumns(
        {"text_sha256": text_digest(F.col("text")), "rank": rank}
    )


def find_exact_duplicates(
    documents: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    ``keep_id`` is the id of the row kept from the duplicate group. Identical rows are counted
    separately, and at most one is kept. Null, empty and blank texts form one group, and long texts
    are hashed in full. Other columns are ignored, and empty input gives an empty result.
    """
    unique_rank = (
        F.col("rank").withField("row", F.monotonically_increasing_id()).alias("rank")
    )
    flagged = flag_duplicate_candidates(
        store(_with_digest_and_rank(documents).select("text_sha256", unique_rank)),
        "text_sha256",
        filter_words,
    )

    candidates = flagged.filter("maybe_repeated")
    groups = candidates.groupBy("text_sha256").agg(
        F.min("rank").alias("best"), F.count("*").alias("group_size")
    )
    unique = flagged.filter("NOT maybe_repeated").selectExpr(
        "*", "rank AS best", "1L AS group_size"
    )
    return unique.unionByName(
        lookup_join(candidates, store(groups), ["text_sha256"])
    ).selectExpr(
        "rank.doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "rank.row = best.row AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, preserving all columns regardless of name.

    Each task keeps only its top-ranked row per text before the shuffle, so whole groups are never collected.
    """
    flagged = flag_duplicate_candidates(
        _with_digest_and_rank(documents), "text_sha256", filter_words
    )
    deduplicated = top_n_per_group(
        flagged.filter("maybe_repeated"),
        ["text_sha256"],
        ["rank", F.xxhash64("text")],
        1,
    )
    return unwrap_documents(
        flagged.filter("NOT maybe_repeated").unionByName(deduplicated.drop("position")),
        documents,
    )
