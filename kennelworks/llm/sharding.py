"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each shard is scored from a hash of the record's key and the shard id, and the record is assigned to the
highest-scoring shard. Scores are independent of the other shards, so adding a shard only moves records
into it, and removing one only moves its own records. Each shard receives keys in proportion to its weight.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennelworks.operators.ranking import add_row_numbers

# Either a number of equally weighted shards, or a mapping from shard id to weight.
ShardSpec = int | Mapping[int, float]

_DRAW_BITS = 52


def shard_for_key(key: Column, shards: ShardSpec) -> Column:
    """Return the shard for each key. Keys are hashed as strings, so 7 and '7' share a shard, as do all nulls."""
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and every weight must be positive and finite."
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        hash_value = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), shard), 64 - _DRAW_BITS
        )
        return F.struct(
            (-weight / F.ln((hash_value + 0.5) / 2**_DRAW_BITS)).alias("score"),
            shard.alias("shard"),
        )

    scores = F.zip_with(
        F.lit(list(weights)),
        F.lit([float(weight) for weight in weights.values()]),
        score_shard,
    )
    return F.array_max(scores)["shard"]


def assign_shards(
    records: DataFrame, shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Return one row per record: ``shard``, ``slot``, and the original row as the ``record`` struct.

    Slots are zero-based and consecutive within each shard, ordered by key with nulls last. They come
    from a distributed sort, so no shard has to go through a single task. Rows with the same key get
    the same shard and adjacent slots. Only the key is inspected, so other columns may have any name
    or type. Empty input gives an empty result.
    """
    sharded = records.select(
        shard_for_key(F.col(key), shards).alias("shard"), F.struct("*").alias("record")
    )
    numbered = add_row_numbers(
        sharded, [F.col("record")[key].asc_nulls_last()], within=["shard"]
    )
    return numbered.selectExpr("shard", "position - 1 AS slot", "record")


def find_shard_moves(
    records: DataFrame,
    old_shards: ShardSpec,
    new_shards: ShardSpec,
    key: str = "doc_id",
) -> DataFrame:
    """Return ``key``, ``from_shard`` and ``to_shard`` for every record that moves when resharding."""
    keys = records.select(F.col(key).alias("key"))
    assignments = keys.withColumns(
        {
            "from_shard": shard_for_key(keys.key, old_shards),
            "to_shard": shard_for_key(keys.key, new_shards),
        }
    )
    return assignments.filter("from_shard <> to_shard")


def write_shards(
    records: DataFrame, folder: str, shards: ShardSpec, key: str = "doc_id"
) -> None:
    """Write the result of `assign_shards` to a new folder as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    assigned = assign_shards(records, shards, key)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
