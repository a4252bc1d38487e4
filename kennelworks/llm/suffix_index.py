"""Incremental index of sparse suffix arrays, organized in levels by the logarithmic method (Bentley and Saxe, 1980).

Each window of ``length`` bytes selects one suffix that starts inside it, its minimizer, based only on
its content. Identical windows therefore select suffixes with the same first ``prefix`` bytes, while only
about one suffix in 35 is sampled. A suffix array lists the sampled suffixes sorted by those bytes, each
with the run of windows that selected it. It stores positions rather than the texts themselves.

Each array is a Parquet table with the same bucketing and sort order, so two arrays can be merge-joined
bucket by bucket without a shuffle or sort. A new batch is joined against all levels and then becomes a
level itself. Levels of similar size are merged before the next batch is added. The number of levels and
the number of times a suffix is rewritten are both logarithmic.

Salting prevents bucket skew when millions of documents share a passage. Within a chunk of text, only the
first suffix with a given prefix goes to that prefix's bucket, flagged as tied. The others are salted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kennelworks.llm.arrays import (
    flatten_bytes,
    run_start_mask,
    interval_mask,
    extract_byte_windows,
)
from kennelworks.llm.corpus import STORAGE_CONF, store
from kennelworks.llm.workers import CHUNK_BYTES, map_texts
from kennelworks.operators.frames import union_all
from kennelworks.operators.joins import prefilter_by_batch_keys
from kennelworks.session import shuffle_partitions, using_settings
from kennelworks.storage import Location, ManagedFolder, scratch_path

LENGTH, PREFIX = 100, 32

# Two levels are merged unless the older one is more than this many times the size of the newer.
LEVEL_GROWTH_FACTOR = 1.5

_SUFFIXES_SCHEMA = (
    "prefix binary, salt int, tied boolean, key long, start int, windows int"
)
_LEVEL_NAME_PATTERN = re.compile(
    r"batches-(\d+)-(\d+)-length-(\d+)-prefix-(\d+)-buckets-(\d+)-\w+"
)
_LOCATION_EXPRS = ("xxhash64(prefix) AS tie", "key", "start", "windows")
_BUCKET_KEY = ["prefix", "salt"]
_BUCKETING_CONF = {
    **STORAGE_CONF,
    # Treat single-file buckets as sorted, so a sort-merge join can skip the sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # We sort explicitly. Skip the writer's own sort, which would rehash the rows on every comparison.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # Otherwise Spark treats the union of two levels as already bucketed and writes two files per merged bucket.
    "spark.sql.unionOutputPartitioning": "false",
}

_HASHED_BYTES = 8
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)
_CACHED_WINDOWS = 32 * 1024
_SUFFIXES_PER_CHUNK = 200_000


def _minimizers(data: np.ndarray, length: int, prefix: int) -> np.ndarray:
    """Return the start of the leftmost minimum-hash prefix in each window of ``data``."""
    positions = np.empty(max(len(data) - length + 1, 0), np.int32)
    candidates_per_window = length - prefix + 1
    for start in range(0, len(positions), _CACHED_WINDOWS):
        count = min(_CACHED_WINDOWS, len(positions) - start) + candidates_per_window - 1
        # Hash the end of each prefix so that sampling does not bias the leading bytes, which drive the sort.
        tails = np.ndarray(
            count, "<u8", data, start + prefix - _HASHED_BYTES, strides=(1,)
        )
        minima = tails * _HASH_FACTOR & ~_POSITION_MASK | np.arange(
            start, start + count, dtype=np.uint64
        )
        span = 1
        while span < candidates_per_window:
            step = min(span, candidates_per_window - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        positions[start : start + len(minima)] = minima & _POSITION_MASK
    return positions


class SampledSuffixes(NamedTuple):
    """Each sampled suffix's prefix and text index, and the start and count of the windows that selected it."""

    prefixes: pa.FixedSizeBinaryArray
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def sample_suffixes(
    texts: pa.Array, length: int, prefix: int, chunk_size: int = _SUFFIXES_PER_CHUNK
) -> Iterator[SampledSuffixes]:
    """Sample the minimizer suffix of every window, yielding chunks of at most ``chunk_size`` suffixes."""
    data, offsets = flatten_bytes(texts)
    for segment_start in range(0, len(data), 2 * CHUNK_BYTES):
        segment = data[segment_start : segment_start + 2 * CHUNK_BYTES + length - 1]
        positions = _minimizers(segment, length, prefix)
        ends = offsets[1:] - segment_start
        positions[
            interval_mask(
                np.clip(ends - length + 1, 0, len(positions)),
                np.clip(ends, 0, len(positions)),
                len(positions),
            )
        ] = -1
        run_starts = np.flatnonzero(run_start_mask(positions))
        is_valid = positions[run_starts] >= 0
        run_starts, window_counts = (
            run_starts[is_valid],
            np.diff(run_starts, append=len(positions))[is_valid],
        )
        for i in range(0, len(run_starts), chunk_size):
            starts = run_starts[i : i + chunk_size]
            text_indices = (
                np.searchsorted(offsets, segment_start + starts, side="right") - 1
            )
            prefixes = extract_byte_windows(segment, positions[starts], prefix)
            yield SampledSuffixes(
                prefixes,
                text_indices,
                segment_start + starts - offsets[text_indices],
                window_counts[i : i + chunk_size],
            )


def _sample_suffix_batches(
    rows: pa.RecordBatch, length: int, prefix: int
) -> Iterator[dict]:
    for sampled in sample_suffixes(rows["text"], length, prefix):
        codes = sampled.prefixes.dictionary_encode().indices.to_numpy()
        yield {
            "prefix": sampled.prefixes.cast(pa.binary()),
            "salt": np.where(
                run_start_mask(np.maximum.accumulate(codes)), 0, np.arange(len(codes))
            ),
            "tied": np.bincount(codes)[codes] > 1,
            "key": rows["key"].take(sampled.text),
            "start": sampled.start,
            "windows": sampled.windows,
        }


@dataclass(frozen=True)
class IndexLevel:
    """The suffix array covering batches ``first`` through ``last``."""

    first: int
    last: int
    size: int
    suffixes: DataFrame
    folder: Location


class SuffixIndex:
    """Single-writer index stored in ``folder``. If omitted, a new index is created in the shared scratch folder.

    ``buckets`` should suit the eventual index size, and defaults to the number of shuffle partitions.
    An existing index keeps its bucket count. Incomplete levels are ignored, so it is safe to retry a
    batch after a failure. Levels written by this instance are deleted once it has merged them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        length: int = LENGTH,
        prefix: int = PREFIX,
        buckets: int | None = None,
    ):
        if not _HASHED_BYTES <= prefix <= length:
            raise ValueError(
                f"The prefix has at least {_HASHED_BYTES} bytes, and no more than a window."
            )
        self.spark = spark
        self.folder = folder or scratch_path(spark)
        self.length = length
        self.prefix = prefix
        self.buckets = buckets or shuffle_partitions(spark)
        self.levels: list[IndexLevel] = []
        matches = filter(
            None,
            map(_LEVEL_NAME_PATTERN.fullmatch, Location(spark, self.folder).names()),
        )
        for match in sorted(matches, key=lambda match: (int(match[1]), -int(match[2]))):
            first, last, *stored_params, buckets = map(int, match.groups())
            if (
                first >= self.batches
                and Location(spark, self.folder, match[0], "_SUCCESS").exists()
            ):
                if stored_params != [length, prefix]:
                    raise ValueError(
                        f"The index in {self.folder} has length {stored_params[0]} and prefix {stored_params[1]}."
                    )
                self.buckets = buckets
                self.levels.append(
                    self._open(Location(spark, self.folder, match[0]), first, last)
                )

    @property
    def batches(self) -> int:
        return self.levels[-1].last + 1 if self.levels else 0

    def add(self, batch: DataFrame) -> DataFrame:
        """Index a batch (``key``, ``text``) and return the new or existing suffixes that become tied on a prefix.

        The materialized result has ``tie`` (a hash of the shared prefix), ``key``, and the ``start`` and count
        of the ``windows`` that selected the suffix. A window that no call has returned is unique.
        """
        length, prefix = self.length, self.prefix
        sampled = map_texts(
            batch.select("key", "text"),
            lambda rows: _sample_suffix_batches(rows, length, prefix),
            _SUFFIXES_SCHEMA,
        )
        with using_settings(self.spark, _BUCKETING_CONF):
            while (
                len(self.levels) > 1
                and self.levels[-2].size <= LEVEL_GROWTH_FACTOR * self.levels[-1].size
            ):
                self._merge_newest()
            new_level = self._write(sampled, self.batches, self.batches)
            ties = self._scan(new_level.suffixes)
        self.levels.append(new_level)
        return ties

    def with_partners(self, ties: DataFrame) -> DataFrame:
        """Union the latest batch's ties with the matching suffixes returned by earlier calls to `add`."""
        earlier_ties = [
            level.suffixes.filter("tied").selectExpr(*_LOCATION_EXPRS)
            for level in self.levels[:-1]
        ]
        return (
            ties.unionByName(
                prefilter_by_batch_keys(union_all(earlier_ties), ties, ["tie"])
            )
            if earlier_ties
            else ties
        )

    def _scan(self, new: DataFrame) -> DataFrame:
        def find_new_ties(suffixes: DataFrame, others: DataFrame) -> DataFrame:
            return suffixes.filter("NOT tied").join(
                others.hint("merge"), _BUCKET_KEY, "left_semi"
            )

        tie_dfs = [
            new.filter("tied"),
            find_new_ties(new, new.groupBy(*_BUCKET_KEY).count().filter("count > 1")),
        ]
        for level in self.levels:
            tie_dfs += [
                find_new_ties(new, level.suffixes),
                find_new_ties(level.suffixes, new),
            ]
        return store(union_all(tie_dfs).selectExpr(*_LOCATION_EXPRS))

    def _merge_newest(self) -> None:
        older, newer = self.levels[-2:]
        self.levels[-2:] = [
            self._write(
                older.suffixes.unionByName(newer.suffixes), older.first, newer.last
            )
        ]
        for level in (older, newer):
            if isinstance(level.folder, ManagedFolder):
                level.folder.remove()

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since bucketing requires a catalog entry. Dropping it keeps the files."""
        name = f"suffix_array_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(self, suffixes: DataFrame, first: int, last: int) -> IndexLevel:
        folder_prefix = f"batches-{first}-{last}-length-{self.length}-prefix-{self.prefix}-buckets-{self.buckets}-"
        folder = ManagedFolder(self.spark, self.folder, folder_prefix)
        sorted_suffixes = suffixes.repartition(
            self.buckets, *_BUCKET_KEY
        ).sortWithinPartitions(*_BUCKET_KEY)
        # Parquet v2 delta-encodes the sorted strings, omitting the prefix shared with the previous value.
        write_options = {
            "path": folder.path,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
        }
        writer = sorted_suffixes.write.bucketBy(self.buckets, *_BUCKET_KEY).options(
            **write_options
        )
        with self._table_name() as name:
            writer.saveAsTable(name, "parquet")
        return self._open(folder, first, last)

    def _open(self, folder: Location, first: int, last: int) -> IndexLevel:
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_SUFFIXES_SCHEMA}) USING parquet CLUSTERED BY (prefix, salt) "
                f"SORTED BY (prefix, salt) INTO {self.buckets} BUCKETS LOCATION {{path}}",
                path=folder.path,
            )
            suffixes = self.spark.table(name)
        return IndexLevel(first, last, suffixes.count(), suffixes, folder)
