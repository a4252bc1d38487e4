"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. PartEnum signatures are computed for the representatives and counted. Each set keeps the ones it
   shares with another set, pruning the most frequent where it is safe to. No similar pair is lost.
3. Sets that share a signature are assigned to the neighbourhood of the first of them. A set belongs to
   only a few neighbourhoods however many signatures it shares, and no pairs are materialized.
4. Each neighbourhood is verified in blocks of bounded size, using exact intersection counts.

When computing groups, a block emits only spanning edges. A multi-block neighbourhood is first
hash-partitioned with two seeds, which connects a cluster of near-duplicates in linear time. Only the
sets left outside its largest component are compared with all its other blocks.

Shingles are compared by 64-bit hashes. A null, empty or blank text has no shingles and matches nothing,
and long texts are not truncated. Each row is a separate document, even if its id is null or
duplicated, and null ids sort last. Other columns are ignored, and empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kennelworks.llm.arrays import run_start_mask, lengths_to_offsets, parent_indices
from kennelworks.llm.corpus import store, unwrap_documents, with_unique_keys
from kennelworks.llm.partenum import BAND_BITS, PartEnum, ShingleSets
from kennelworks.llm.workers import map_batches, map_texts, rebatch_by_key
from kennelworks.operators.components import connected_components, build_star_edges
from kennelworks.operators.frames import aggregate
from kennelworks.operators.joins import lookup_join

WIDTH, THRESHOLD = 5, 0.8

# A block holds about this many sets, or fewer if they are large. A task compares at most two blocks.
SETS_PER_BLOCK = 256
_SHINGLES_PER_SET = 1000
_MATRIX_CELLS = 4 * 1024**2

_SIGNATURE_COUNTS_SCHEMA = "signature long, count long"


def _find_similar_sets(
    sets: ShingleSets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of sets with enough shared shingles, and their boolean similarity matrix."""
    numerator, denominator = threshold.as_integer_ratio()
    shingle_ids = pa.array(sets.hashes).dictionary_encode().indices.to_numpy()
    set_idx = parent_indices(sets.sizes)
    is_shared = np.bincount(shingle_ids) > 1
    is_candidate = (
        np.bincount(set_idx[is_shared[shingle_ids]], minlength=len(sets.sizes))
        * denominator
        >= sets.sizes * numerator
    )
    mask = is_shared[shingle_ids] & is_candidate[set_idx]
    row = (np.cumsum(is_candidate) - 1)[set_idx[mask]]
    column = (np.cumsum(is_shared) - 1)[shingle_ids[mask]]

    sizes = sets.sizes[is_candidate]
    num_columns = column.max(initial=-1) + 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    step = _MATRIX_CELLS // max(len(sizes), 1)
    for start in range(0, num_columns, step):
        in_chunk = (column >= start) & (column < start + step)
        membership = np.zeros((len(sizes), min(step, num_columns - start)), np.float32)
        membership[row[in_chunk], column[in_chunk] - start] = 1
        intersections += (membership @ membership.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return (
        np.flatnonzero(is_candidate),
        intersections * denominator
        >= (sizes[:, None] + sizes - intersections) * numerator,
    )


def _spanning_edges(adjacency: np.ndarray) -> np.ndarray:
    """Return edges linking the first set of each connected component to its other sets."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels,
        min_labels := np.where(adjacency, labels, len(labels)).min(
            axis=1, initial=len(labels)
        ),
    ):
        labels = min_labels[min_labels]
    non_roots = np.flatnonzero(labels != np.arange(len(labels)))
    return np.stack([non_roots, labels[non_roots]])


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction, every_link: bool
) -> Iterator[dict]:
    for batch in rebatch_by_key(batches, "tile"):
        sets = ShingleSets.of(batch["text"], width)
        keys = batch["key"].to_numpy()
        offsets = lengths_to_offsets(sets.sizes)
        bounds = [*np.flatnonzero(run_start_mask(batch["tile"].to_numpy())), len(batch)]
        edges = []
        for start, end in zip(bounds, bounds[1:]):
            tile = ShingleSets(
                sets.hashes[offsets[start] : offsets[end]], sets.sizes[start:end]
            )
            candidates, adjacency = _find_similar_sets(tile, threshold)
            pairs = (
                np.argwhere(np.tril(adjacency, -1)).T
                if every_link
                else _spanning_edges(adjacency)
            )
            edges.append(keys[start + candidates[pairs]])
        endpoints = np.concatenate(edges, axis=1)
        yield {"a": endpoints.max(axis=0), "b": endpoints.min(axis=0)}


def _find_duplicate_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Sum the counts per signature and keep totals above one. Input must be sorted by signature."""
    for batch in rebatch_by_key(batches, "signature"):
        signatures = batch["signature"].to_numpy()
        run_starts = np.flatnonzero(run_start_mask(signatures))
        counts = np.add.reduceat(batch["count"].to_numpy(), run_starts)
        yield {
            "signature": signatures[run_starts[counts > 1]],
            "count": counts[counts > 1],
        }


def _first_per_group(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return each group's size and smallest key and id. Keys follow id order, so both come from one row."""
    return aggregate(
        df, group_cols, first="min(key)", first_id="min(doc_id)", members="count(*)"
    )


def _block_id(seed: int, num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "key"), F.col(num_blocks_col))


class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``."""

    def __init__(
        self,
        documents: DataFrame,
        width: int = WIDTH,
        threshold: float = THRESHOLD,
        block_sets: int = SETS_PER_BLOCK,
    ):
        if width < 1 or block_sets < 1:
            raise ValueError(
                "A shingle has at least one word, and a block at least one set."
            )
        self._documents = documents
        self._width = width
        self._block_sets = block_sets
        self._scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
        self._rows = with_unique_keys(documents)

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``representative_id`` and ``component_id`` for each input row.

        The last two are the smallest id with the same shingle set and the smallest id in the connected component.
        """
        return self._grouped.selectExpr(
            "doc_id", "size AS n_shingles", "representative_id", "component_id"
        )

    def links(self) -> DataFrame:
        """Return every pair of similar representatives, as ``doc_id`` and the smaller ``other_id``.

        A cluster of n near-duplicates has about n^2 / 2 pairs, so prefer `groups` unless you need the pairs.
        """
        members = self._neighbourhoods.withColumn("settled", F.lit(False))
        edges = store(self._verify(self._block_pairs(members), every_link=True))
        doc_ids = self._sets.select("key", "doc_id")
        pairs = lookup_join(
            lookup_join(edges, doc_ids.toDF("a", "doc_id"), ["a"]),
            doc_ids.toDF("b", "other_id"),
            ["b"],
        )
        return pairs.select("doc_id", "other_id")

    def deduplicated(self) -> DataFrame:
        """Return the first row of each group, preserving all columns regardless of name."""
        duplicate_keys = store(self._grouped.filter("key <> component").select("key"))
        return unwrap_documents(
            lookup_join(self._rows, duplicate_keys, ["key"], "left_anti"),
            self._documents,
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """The ``key``, ``doc_id`` and ``size`` of every row, with the key and id of its ``representative``."""
        width = self._width

        def fingerprint_sets(batch: pa.RecordBatch) -> Iterator[dict]:
            sets = ShingleSets.of(batch["text"], width)
            high, low = sets.fingerprints()
            yield {
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "size": sets.sizes,
                "high": high,
                "low": low,
            }

        texts = self._rows.select("key", F.col("doc_id").cast("long"), "text")
        sets = store(
            map_texts(
                texts,
                fingerprint_sets,
                "key long, doc_id long, size long, high long, low long",
            )
        )
        duplicate_groups = _first_per_group(
            sets.filter("size > 0"), ["high", "low"]
        ).filter("members > 1")
        return store(
            lookup_join(
                sets, store(duplicate_groups), ["high", "low"], "left"
            ).selectExpr(
                "key",
                "doc_id",
                "size",
                "coalesce(first, key) AS representative",
                "coalesce(first_id, doc_id) AS representative_id",
            )
        )

    def _shared_signatures(self) -> DataFrame:
        """Return the ``signature`` and set ``key`` of each shared signature that cannot be pruned."""
        scheme, width = self._scheme, self._width

        def compute_signatures(batch: pa.RecordBatch) -> Iterator[dict]:
            for set_idx, signature in scheme.signatures(
                ShingleSets.of(batch["text"], width)
            ):
                yield {"signature": signature, "key": batch["key"].to_numpy()[set_idx]}

        def count_signatures(batch: pa.RecordBatch) -> Iterator[dict]:
            for chunk in compute_signatures(batch):
                yield dict(
                    zip(
                        ("signature", "count"),
                        np.unique(chunk["signature"], return_counts=True),
                    )
                )

        def compute_prune_limits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                for in_band, band, limit in scheme.bands(batch["size"].to_numpy()):
                    yield {
                        "key": batch["key"].filter(in_band),
                        "band": band,
                        "spare": limit,
                    }

        duplicate_keys = self._sets.filter("key <> representative").select("key")
        representatives = lookup_join(
            self._rows.select("key", "text"), duplicate_keys, ["key"], "left_anti"
        )
        # Nearly all signatures are unique, so sort-based aggregation uses far less memory than a hash table.
        partial_counts = (
            map_texts(representatives, count_signatures, _SIGNATURE_COUNTS_SCHEMA)
            .repartition("signature")
            .sortWithinPartitions("signature")
        )
        counts = store(
            map_batches(
                partial_counts, _find_duplicate_signatures, _SIGNATURE_COUNTS_SCHEMA
            )
        )
        # Signatures are cheaper to recompute than to store.
        signatures = map_texts(
            representatives, compute_signatures, "signature long, key long"
        )
        # Adaptive query execution splits the partitions skewed by frequent signatures.
        shared = store(signatures.join(counts.hint("shuffle_hash"), "signature"))

        prune_limits = map_batches(
            self._sets.select("key", "size"),
            compute_prune_limits,
            "key long, band long, spare long",
        )
        banded = shared.withColumn(
            "band", F.col("signature").bitwiseAND(2**BAND_BITS - 1)
        )
        frequency_window = Window.partitionBy("key", "band").orderBy(
            F.desc("count"), "signature"
        )
        ranked = banded.withColumn("rank", F.row_number().over(frequency_window)).join(
            prune_limits, ["key", "band"]
        )
        return store(ranked.filter("rank > spare").select("signature", "key"))

    @cached_property
    def _neighbourhoods(self) -> DataFrame:
        """Each member's ``centre``, ``key`` and ``share`` of a block. Any two similar sets have a common centre."""
        edges = store(
            build_star_edges(self._shared_signatures(), "key", ["signature"]).toDF(
                "key", "first"
            )
        )
        # Merge each centre's neighbourhood into that of its smallest neighbour. Merging never loses a pair.
        centres = store(
            edges.groupBy("key").agg(F.min("first")).toDF("first", "centre")
        )
        members = lookup_join(edges, centres, ["first"], "left").selectExpr(
            "coalesce(centre, first) AS centre", "explode(array(key, first)) AS key"
        )
        block_share = (
            F.greatest(F.col("size") / _SHINGLES_PER_SET, F.lit(1)) / self._block_sets
        )
        block_shares = self._sets.select(
            "key", F.least(block_share, F.lit(1)).alias("share")
        )
        return store(members.distinct().join(block_shares, "key"))

    @staticmethod
    def _block_pairs(members: DataFrame) -> DataFrame:
        """Build tiles (``tile``, ``key``) covering every pair in a neighbourhood, unless both are ``settled``."""
        block_counts = members.groupBy("centre").agg(
            F.expr("ceil(sum(share) FILTER (WHERE NOT settled)) AS open"),
            F.expr("zeroifnull(ceil(sum(share) FILTER (WHERE settled))) AS closed"),
        )
        block = F.when(
            F.col("settled"), F.col("open") + _block_id(0, "closed")
        ).otherwise(_block_id(0, "open"))
        blocked = lookup_join(
            members, store(block_counts.filter("open > 0")), ["centre"]
        ).withColumn("block", block)
        paired = blocked.selectExpr(
            "*",
            "explode(sequence(0L, IF(settled, open, open + closed) - 1)) AS partner",
        )
        # Every tile also compares members within each block, so a self-pair is needed only for a single block.
        tiles = paired.filter("partner <> block OR open + closed = 1")
        return tiles.selectExpr(
            "xxhash64(centre, least(block, partner), greatest(block, partner)) AS tile",
            "key",
        )

    def _verify(self, tiles: DataFrame, every_link: bool = False) -> DataFrame:
        """Return distinct edges (``a``, ``b``) within tiles: all if ``every_link``, otherwise only spanning edges."""
        width = self._width
        threshold = self._scheme.threshold
        tiles = store(tiles)
        texts = lookup_join(
            self._rows.select("key", "text"),
            store(tiles.select("key").distinct()),
            ["key"],
            "left_semi",
        )
        tiled = tiles.join(texts.hint("merge"), "key").repartition("tile")
        return map_batches(
            tiled.sortWithinPartitions("tile", "key"),
            lambda batches: _find_edges_in_tiles(batches, width, threshold, every_link),
            "a long, b long",
        ).distinct()

    def _components(self) -> DataFrame:
        """Return the ``key`` and connected component ``label`` of every representative that has an edge."""
        block_counts = store(
            self._neighbourhoods.groupBy("centre").agg(
                F.ceil(F.sum("share")).alias("blocks")
            )
        )
        members = lookup_join(self._neighbourhoods, block_counts, ["centre"])
        tile_ids = F.array(
            *(
                F.xxhash64("centre", F.lit(seed), _block_id(seed, "blocks"))
                for seed in (1, 2)
            )
        )
        tiles = F.explode(F.slice(tile_ids, 1, F.least("blocks", F.lit(2)).cast("int")))
        labels = connected_components(
            self._verify(members.select(tiles.alias("tile"), "key"))
        ).toDF("key", "label")

        multi_block = lookup_join(members.filter("blocks > 1"), labels, ["key"], "left")
        multi_block = store(
            multi_block.selectExpr(
                "centre", "key", "share", "coalesce(label, key) AS label"
            )
        )
        component_stats = (
            multi_block.groupBy("centre", "label")
            .count()
            .groupBy("centre")
            .agg(
                F.expr("max(struct(count, label)).label AS largest"),
                F.count("*").alias("labels"),
            )
        )
        disconnected = store(component_stats.filter("labels > 1").drop("labels"))
        if disconnected.isEmpty():
            return labels
        members = lookup_join(multi_block, disconnected, ["centre"]).withColumn(
            "settled", F.expr("label = largest")
        )
        known_edges = labels.filter("key <> label").toDF("a", "b")
        return connected_components(
            self._verify(self._block_pairs(members)).union(known_edges)
        ).toDF("key", "label")

    @cached_property
    def _grouped(self) -> DataFrame:
        """The sets with the key and id of the first row in their ``component``."""
        labels = self._components()
        first_rows = store(_first_per_group(labels.join(self._sets, "key"), ["label"]))
        components = store(
            lookup_join(labels, first_rows, ["label"]).selectExpr(
                "key AS representative", "first", "first_id"
            )
        )
        return lookup_join(
            self._sets, components, ["representative"], "left"
        ).withColumns(
            {
                "component": F.coalesce("first", "representative"),
                "component_id": F.coalesce("first_id", "representative_id"),
            }
        )
