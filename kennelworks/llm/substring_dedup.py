"""Incremental exact substring deduplication (Lee et al., 2022).

Texts are treated as UTF-8 bytes. A byte is removed if it lies in a ``length``-byte window that also occurs
earlier, either in a document with a smaller id or at a smaller offset in the same document. Windows never
cross document boundaries, and are matched against the original input rather than the deduplicated output.

The suffix index returns candidate runs of windows that may be duplicates. Only these spans are extracted
and compared byte for byte to find the first occurrence of each window. All other occurrences are duplicates.

A prefix shared by very many runs is a hot key that would overload a task. To handle this skew, identical
runs are deduplicated to their first occurrence, and the rest are split by a longer prefix and finally by
the full window, at which point each window appears only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennelworks.llm.arrays import (
    binary_array,
    flatten_bytes,
    run_start_mask,
    interval_mask,
    first_occurrence_mask,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    struct_array,
    extract_byte_windows,
)
from kennelworks.llm.corpus import has_unique_ids, store, with_unique_keys
from kennelworks.llm.suffix_index import LENGTH, PREFIX, SuffixIndex, sample_suffixes
from kennelworks.llm.workers import (
    map_batches,
    map_texts,
    make_text_udf,
    rebatch_by_key,
)
from kennelworks.operators.frames import union_all
from kennelworks.operators.joins import lookup_join
from kennelworks.storage import scratch_folder, temporary_results

NUM_BATCHES = 4

# Skew threshold: the maximum number of runs with the same prefix to compare in one task.
CROWD = 256

_COMPARED_BYTES = 256 * 1024
_SPANS_PER_BATCH = 20_000
_SPANS_SCHEMA = "tie long, text binary, key long, start int"
_RUNS_SCHEMA = "key long, start int, windows int"
_DEDUP_RESULT_SCHEMA = (
    "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
)


def _slice_bytes(
    texts: pa.Array, text: np.ndarray, start: np.ndarray, sizes: np.ndarray
) -> pa.BinaryArray:
    data, offsets = flatten_bytes(texts)
    return binary_array(sizes, data[concat_ranges(offsets[text] + start, sizes)])


def _extract_spans(rows: pa.RecordBatch, length: int) -> Iterator[dict]:
    """Yield the byte span covered by each run of windows in the ``runs`` column."""
    all_runs = rows["runs"].flatten()
    all_doc_idx = parent_indices(rows["runs"].value_lengths().to_numpy())
    for offset in range(0, len(all_doc_idx), _SPANS_PER_BATCH):
        runs = all_runs[offset : offset + _SPANS_PER_BATCH]
        doc_idx = all_doc_idx[offset : offset + _SPANS_PER_BATCH]
        start = runs.field("start").to_numpy()
        text = _slice_bytes(
            rows["text"], doc_idx, start, runs.field("windows").to_numpy() + length - 1
        )
        yield {
            "tie": runs.field("tie"),
            "text": text,
            "key": rows["key"].take(doc_idx),
            "start": start,
        }


def _split_spans(spans: DataFrame, length: int, prefix: int) -> DataFrame:
    """Split spans into shorter ones using a longer prefix, keeping the first occurrence of each distinct span."""

    def split_batch(rows: pa.RecordBatch) -> Iterator[dict]:
        for samples in sample_suffixes(rows["text"], length, prefix, _SPANS_PER_BATCH):
            yield {
                "prefix": samples.prefixes.cast(pa.binary()),
                "text": _slice_bytes(
                    rows["text"],
                    samples.text,
                    samples.start,
                    samples.windows + length - 1,
                ),
                "key": rows["key"].take(samples.text),
                "start": rows["start"].to_numpy()[samples.text] + samples.start,
            }

    subspans = map_texts(
        _deduplicate_spans(spans),
        split_batch,
        "prefix binary, text binary, key long, start int",
    )
    return _deduplicate_spans(subspans.withColumn("tie", F.xxhash64("prefix")))


def _find_first_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[dict]:
    """Yield runs of first-occurrence windows from spans sorted by ``tie``, ``key`` and ``start``."""
    for rows in rebatch_by_key(batches, "tie", _COMPARED_BYTES):
        rows = rows.filter(first_occurrence_mask(rows["text"]))
        data, offsets = flatten_bytes(rows["text"])
        starts = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
        first_offsets = starts[
            first_occurrence_mask(extract_byte_windows(data, starts, length))
        ]
        run_starts = np.flatnonzero(
            run_start_mask(first_offsets - np.arange(len(first_offsets)))
        )
        row_idx = np.searchsorted(offsets, first_offsets[run_starts], side="right") - 1
        yield {
            "key": rows["key"].take(row_idx),
            "start": rows["start"].to_numpy()[row_idx]
            + first_offsets[run_starts]
            - offsets[row_idx],
            "windows": np.diff(run_starts, append=len(first_offsets)),
        }


def _deduplicate_spans(spans: DataFrame) -> DataFrame:
    first_occurrence = F.expr("min(struct(key, start)) AS place")
    return (
        spans.groupBy("tie", "text")
        .agg(first_occurrence)
        .select("tie", "text", "place.*")
    )


def _find_first_occurrences(
    candidates: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Return the runs (``key``, ``start``, ``windows``) of candidate windows that have no earlier occurrence."""
    candidate_texts = texts.select("key", "text").join(
        candidates.hint("shuffle_hash"), "key"
    )
    spans = map_texts(
        candidate_texts, lambda rows: _extract_spans(rows, length), _SPANS_SCHEMA
    )
    unskewed_spans = []
    for longer_prefix in (length - length // 10, length):
        spans = store(spans)
        hot_keys = store(
            spans.groupBy("tie").count().filter(F.col("count") > CROWD).select("tie")
        )
        unskewed_spans.append(lookup_join(spans, hot_keys, ["tie"], "left_anti"))
        spans = _split_spans(
            lookup_join(spans, hot_keys, ["tie"], "left_semi"), length, longer_prefix
        )
    sorted_spans = (
        union_all(unskewed_spans)
        .repartition("tie")
        .sortWithinPartitions("tie", "key", "start")
    )
    first_runs = map_batches(
        sorted_spans, lambda batches: _find_first_windows(batches, length), _RUNS_SCHEMA
    )
    return first_runs.unionByName(spans.selectExpr("key", "start", "1 AS windows"))


def _remove_duplicate_spans(
    texts: pa.Array, tied: pa.ListArray, first_runs: pa.ListArray, length: int
) -> pa.StructArray:
    data, offsets = flatten_bytes(texts)

    def build_window_mask(runs: pa.ListArray) -> np.ndarray:
        flat_runs = runs.flatten()
        counts = runs.value_lengths().fill_null(0).to_numpy()
        starts = np.repeat(offsets[:-1], counts) + flat_runs.field("start").to_numpy()
        return interval_mask(
            starts, starts + flat_runs.field("windows").to_numpy(), len(data)
        )

    duplicate_offsets = np.flatnonzero(
        build_window_mask(tied) & ~build_window_mask(first_runs)
    )
    doc_idx = np.searchsorted(offsets, duplicate_offsets, side="right") - 1
    is_span_start = run_start_mask(doc_idx)
    is_span_start[1:] |= np.diff(duplicate_offsets) > length
    starts = duplicate_offsets[is_span_start]
    ends = duplicate_offsets[np.roll(is_span_start, -1)] + length
    doc_idx = doc_idx[is_span_start]
    spans = struct_array(start=starts - offsets[doc_idx], end=ends - offsets[doc_idx])
    counts = np.bincount(doc_idx, minlength=len(texts))
    bytes_removed = np.diff(
        lengths_to_offsets(ends - starts)[lengths_to_offsets(counts)]
    )
    deduplicated = binary_array(
        np.diff(offsets) - bytes_removed, data[~interval_mask(starts, ends, len(data))]
    )
    return struct_array(
        n_bytes=np.diff(offsets), removed=list_array(counts, spans), kept=deduplicated
    )


def _collect_runs_per_text(candidates: DataFrame) -> DataFrame:
    return store(
        candidates.groupBy("key").agg(
            F.expr("collect_set(struct(tie, start, windows)) AS runs")
        ),
        lasting=True,
    )


def _deduplicate_texts(
    new: DataFrame, texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    with temporary_results():
        first_runs = _find_first_occurrences(candidates, texts, length).groupBy("key")
        first_runs = store(
            first_runs.agg(F.expr("collect_list(struct(start, windows)) AS firsts")),
            lasting=True,
        )
    runs = candidates.selectExpr(
        "key", "arrays_zip(runs.start, runs.windows) AS tied"
    ).join(first_runs, "key", "left")
    dedup_udf = make_text_udf(
        new.sparkSession,
        lambda *columns: _remove_duplicate_spans(*columns, length),
        _DEDUP_RESULT_SCHEMA,
    )
    with_runs = new.select("key", "doc_id", "text").join(
        runs.hint("shuffle_hash"), "key", "left"
    )
    return with_runs.select(
        "doc_id", dedup_udf("text", "tied", "firsts").alias("remains")
    ).select("doc_id", "remains.*")


def deduplicate_substrings(
    documents: DataFrame,
    length: int = LENGTH,
    prefix: int = PREFIX,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Deduplicate a whole corpus by adding it to a new suffix index in ``batches`` id ranges.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the ``start`` and ``end`` of each maximal
    removed span) and ``kept``, the remaining bytes, which may split a multibyte character. Neither ``batches``
    nor ``prefix`` affects the result; a longer prefix gives a larger index and fewer false-positive candidates.

    Null text is treated as empty, texts shorter than ``length`` are unchanged, and long texts are not truncated.
    Rows with a null id sort last. Rows with the same id are still ordered (see `with_unique_keys`), so a duplicate
    row is deduplicated against the first. Other columns are ignored. Empty input gives an empty result.
    """
    spark = documents.sparkSession
    keyed = with_unique_keys(documents.select("doc_id", "text"))
    quantiles = F.lit([i / batches for i in range(1, batches)] + [1.0])
    boundaries = sorted(
        set(keyed.agg(F.percentile_approx("key", quantiles)).first()[0] or [0])
    )[:-1]
    is_above = [
        F.lit(True),
        *(F.col("key") > boundary for boundary in boundaries),
        F.lit(False),
    ]
    folder = scratch_folder(spark)
    index = SuffixIndex(spark, folder.path, length, prefix)
    with temporary_results():
        candidates = _collect_runs_per_text(
            union_all(
                [
                    index.add(keyed.filter(low & ~high))
                    for low, high in zip(is_above, is_above[1:])
                ]
            )
        )
    folder.remove()
    return _deduplicate_texts(keyed, keyed, candidates, length)


def deduplicate_substrings_in_batch(
    index: SuffixIndex, batch: DataFrame, indexed_docs: DataFrame
) -> DataFrame:
    """Add a batch to an index and deduplicate its rows, as `deduplicate_substrings` would on the whole corpus.

    ``indexed_docs`` holds the previously indexed documents, exactly as they were indexed. Ids must be unique,
    and the batch's ids must exceed all earlier ones, so that it cannot change earlier results.
    """
    new, existing = (
        df.selectExpr("bigint(doc_id) AS key", "doc_id", "text")
        for df in (batch, indexed_docs)
    )
    max_existing_key = existing.agg(F.max("key")).first()[0]
    if (
        not has_unique_ids(new)
        or not new.filter(F.col("key") <= F.lit(max_existing_key)).isEmpty()
    ):
        raise ValueError(
            "Every document of a batch needs an id of its own, above those of the earlier batches."
        )
    candidates = _collect_runs_per_text(index.with_partners(index.add(new)))
    return _deduplicate_texts(new, existing.unionByName(new), candidates, index.length)
