"""Pack documents into training sequences with best-fit vector bin packing (Panigrahy, Talwar, Uyeda and Wieder, 2011).

A sequence has three capacity limits: tokens, documents, and attention cost, which is the squared
length for a piece that attends only to itself. Pieces are placed longest first. Among the open
sequences with enough capacity in all three dimensions, the "norm" heuristic picks the one left with
the smallest weighted norm of residual capacity, and the "dot" heuristic picks the one whose residual
has the largest weighted dot product with the piece's demand.

Pieces are sorted by length and assigned round-robin to bounded-size groups with similar length
distributions, and the groups are packed in parallel. The overhead is less than one sequence per
group, about one in three thousand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kennelworks.llm.arrays import binary_array, parent_indices, concat_ranges
from kennelworks.llm.corpus import store
from kennelworks.llm.tokens import broadcast_encoder
from kennelworks.llm.workers import map_texts, prepare_workers
from kennelworks.operators.ranking import add_row_numbers
from kennelworks.session import shuffle_partitions

PIECES_PER_GROUP = 8192


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits, and the weight of each dimension in the packing heuristic."""

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self) -> None:
        if min(self.limits) < 1 or min(self.weights) < 0:
            raise ValueError(
                "Every capacity must be positive, and no weight may be negative."
            )

    @property
    def limits(self) -> tuple[int, int, int]:
        """The token, document and attention limits. Attention defaults to the cost of one full-length piece."""
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


PackingHeuristic = Literal["norm", "dot"]


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity, rule: PackingHeuristic = "norm"
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order, and return each piece's zero-based sequence id and offset in that sequence."""
    limits = np.array(capacity.limits, np.float64)
    scale = np.array(capacity.weights) / limits**2
    min_length = lengths.min(initial=capacity.tokens)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    # The first `num_open` columns are the sequences that can still fit a piece.
    residual = np.empty((3, len(lengths)))
    open_ids = np.empty(len(lengths), np.int64)
    num_open = next_id = 0
    for piece_idx, length in enumerate(lengths.tolist()):
        demand = np.array((length, 1, length**2), np.float64)
        candidates = np.flatnonzero(residual[0, :num_open] >= length)
        candidates = candidates[residual[2, candidates] >= demand[2]]
        if not len(candidates):
            best_idx, residual[:, num_open], open_ids[num_open] = (
                num_open,
                limits,
                next_id,
            )
            num_open, next_id = num_open + 1, next_id + 1
        elif rule == "norm":
            best_idx = candidates[
                np.argmin(scale @ (residual[:, candidates] - demand[:, None]) ** 2)
            ]
        else:
            best_idx = candidates[np.argmax(scale * demand @ residual[:, candidates])]
        sequence_ids[piece_idx], offsets[piece_idx] = (
            open_ids[best_idx],
            capacity.tokens - residual[0, best_idx],
        )
        residual[:, best_idx] -= demand
        if residual[0, best_idx] < min_length or residual[1, best_idx] < 1:
            num_open -= 1
            residual[:, best_idx], open_ids[best_idx] = (
                residual[:, num_open],
                open_ids[num_open],
            )
    return sequence_ids, offsets


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds the sequence capacity.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids``. Null or empty text yields only ``end_id``. Rows are processed independently,
    including duplicates and rows with a null id. Other columns are ignored. Empty input gives an empty result.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    max_length = capacity.longest_piece

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        ids, token_counts = encoder.get().encode(batch["text"], end_id)
        piece_counts = -(-token_counts // max_length)
        doc_idx = parent_indices(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        lengths = np.minimum(token_counts[doc_idx] - piece_idx * max_length, max_length)
        yield {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": piece_idx * max_length,
            "length": lengths,
            "ids": binary_array(lengths, ids),
        }

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return map_texts(
        texts,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    rule: PackingHeuristic = "norm",
    group_size: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Offsets start at 0 and leave no gaps; sequence ids are unique but not consecutive. Other columns pass
    through, but existing ``sequence_id`` and ``offset`` columns are replaced. Ties in length are broken by
    ``doc_id`` and ``piece``, and duplicate rows are all packed. A length that is null, not positive or too
    long for an empty sequence raises an error. Empty input gives an empty result.
    """
    if rule not in ("norm", "dot"):
        raise ValueError("The rule is 'norm' or 'dot'.")
    prepare_workers(pieces.sparkSession)
    is_valid_length = F.col("length").between(1, capacity.longest_piece)
    length = F.when(is_valid_length, F.col("length")).otherwise(
        F.raise_error("A piece is empty or fits no sequence.")
    )
    pieces = store(
        pieces.drop("sequence_id", "offset").select(
            length.alias("length"), F.struct("*").alias("row")
        )
    )
    num_groups = max(math.ceil(pieces.count() / group_size), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        local_ids, offsets = pack_best_fit(group["length"].to_numpy(), capacity, rule)
        sequence_ids = local_ids * num_groups + group["group"].to_numpy()
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    ranked = add_row_numbers(pieces, [F.desc("length"), "row.doc_id", "row.piece"])
    ranked = ranked.withColumn("group", F.col("position") % num_groups)
    schema = (
        StructType([ranked.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    # Groups are small but CPU-intensive, so they must not be coalesced into a few tasks.
    num_partitions = min(num_groups, shuffle_partitions(pieces.sparkSession))
    packed = (
        ranked.repartition(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )
    return packed.select("row.*", "sequence_id", "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = packed.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return parts.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
