"""Distributed row numbering that avoids sending a whole table or a skewed group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kennelworks.operators.joins import null_safe_join
from kennelworks.storage import materialize

# Chunk size for numbering a run of identical rows.
ROWS_PER_PIECE = 10_000

# monotonically_increasing_id stores the row index in the lower bits and the partition id in the upper bits.
_ROW_INDEX_BITS = 33


def sort_with_salt(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort rows globally with a salted key. An unsalted sort would send all tied rows to one task.

    The salt is the input partition id, which is stable across task retries.
    """
    return rows.orderBy(*order, F.spark_partition_id())


def add_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` in the given order, restarting for each ``within`` group.

    Rows are sorted globally and materialized with their index in the partition, so task retries
    cannot change the numbering. Each partition is then offset by the number of preceding rows.
    ``within`` must have low cardinality because the offsets are broadcast; there is at most one
    per shuffle partition plus one per group.
    """
    sorted_rows = sort_with_salt(rows, [*within, *order])
    indexed = materialize(
        sorted_rows.withColumn("_place", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_partition", F.shiftright("_place", _ROW_INDEX_BITS))
    partition_stats = indexed.groupBy(*within, "_partition").agg(
        F.count("*").alias("size"), F.max("_place").alias("last")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*within).orderBy("_partition")
    )
    offsets = partition_stats.select(
        *within, "_partition", (cumulative_count - F.col("last")).alias("_shift")
    )
    with_offsets = null_safe_join(
        indexed, F.broadcast(offsets), [*within, "_partition"]
    )
    return with_offsets.withColumn("position", F.expr("_place + _shift")).drop(
        "_place", "_partition", "_shift"
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank: str = "position",
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in the ``rank`` column.

    Spark pushes the limit down to each map task, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= count)


def sequence_events(
    events: DataFrame, keys: Sequence[str], date_column: str, kind: str
) -> DataFrame:
    """Number each entity's events by date and kind, nulls last, and add the days since the previous event.

    Identical events are pre-aggregated, so the window has at most one row per entity, day and
    kind. They are then expanded and numbered in chunks distributed across the cluster.
    """
    window = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_last(date_column), F.asc_nulls_last(kind)
    )
    cumulative_count = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    runs = events.groupBy(*keys, date_column, kind).count()
    runs = runs.withColumns(
        {
            "last": cumulative_count,
            "gap": F.datediff(date_column, F.lag(date_column).over(window)),
        }
    )
    runs = runs.withColumn("first", F.expr("last - count + 1"))
    chunks = runs.withColumn(
        "start", F.explode(F.sequence("first", "last", F.lit(ROWS_PER_PIECE)))
    )
    sequence_numbers = F.sequence(
        "start", F.least("last", F.col("start") + (ROWS_PER_PIECE - 1))
    )
    numbered = chunks.repartition(*keys, "start").withColumn(
        "seq", F.explode(sequence_numbers)
    )
    days_since_previous = F.when(F.col("seq") == F.col("first"), F.col("gap")).when(
        F.isnotnull(date_column), 0
    )
    return numbered.select(
        *keys,
        "seq",
        date_column,
        kind,
        days_since_previous.alias("days_since_previous"),
    )
