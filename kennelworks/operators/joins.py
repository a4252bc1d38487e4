"""Joins between a large table and a materialized lookup table that is usually, but not always, small."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
)

from kennelworks.session import shuffle_partitions
from kennelworks.storage import materialize, stored_bytes

# Maximum in-memory size of a broadcast table, including per-row hash table overhead.
BROADCAST_BYTES = 100 * 1024**2
_ROW_OVERHEAD_BYTES = 64
_SLOT_BYTES = 8

# Maximum number of 8-byte key hashes to broadcast.
BROADCAST_HASHES = 2_000_000

# Row count at which a key is considered hot and excluded from the regular shuffle join.
HOT_KEY_ROWS = 100_000

# Expected number of sampled rows for a key at the hot key threshold. Determines the sample fraction.
_HOT_KEY_SAMPLE_HITS = 100

_SALTS_PER_PARTITION = 8

# Maximum number of values in an IN filter. Above this, a min/max range filter is used.
LISTED_VALUES = 500

CHANGE_TYPE_EXPR = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS change_type"


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's in-memory size: one fixed-width slot plus any nested or variable-length data."""
    if isinstance(kind, StructType):
        sizes = [
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        ]
    elif isinstance(kind, ArrayType):
        zero = F.lit(0).cast("long")
        sizes = [
            F.aggregate(
                value,
                zero,
                lambda acc, item: acc + _estimate_value_bytes(item, kind.elementType),
            )
        ]
    elif isinstance(kind, (NumericType, BooleanType, DateType)):
        sizes = []
    else:
        sizes = [
            F.octet_length(
                value if isinstance(kind, BinaryType) else value.cast("string")
            )
        ]
    return sum(map(F.zeroifnull, sizes), F.lit(_SLOT_BYTES).cast("long"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's on-disk and estimated in-memory sizes both fit the broadcast limit."""
    file_bytes = stored_bytes(df)
    if file_bytes is None or file_bytes > BROADCAST_BYTES:
        return False
    row_bytes = sum(
        (
            _estimate_value_bytes(df[index], field.dataType)
            for index, field in enumerate(df.schema)
        ),
        F.lit(_ROW_OVERHEAD_BYTES),
    )
    # The files are known to be small here, so read them in one task and aggregate without a shuffle.
    return (
        df.coalesce(1).agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= BROADCAST_BYTES
    )


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Detect hot keys by sampling and return their materialized hashes, which only affect the join strategy.

    The result is capped at the broadcast limit, so a key cut off has under 1 / ``BROADCAST_HASHES`` of the rows.
    """
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / HOT_KEY_ROWS)
    key_counts = (
        rows.select(key_hash.alias("_hot"))
        .sample(fraction, seed=0)
        .groupBy("_hot")
        .count()
    )
    hot_keys = key_counts.filter(F.col("count") >= HOT_KEY_ROWS * fraction).orderBy(
        F.desc("count")
    )
    return materialize(hot_keys.limit(max(BROADCAST_HASHES, 1)).select("_hot"))


def _join_hot_keys(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join hot keys by broadcasting their materialized lookup rows, or by salting if those are too large."""
    if fits_broadcast(lookup):
        return null_safe_join(rows, F.broadcast(lookup), on, how)
    num_salts = _SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    # Salt by row position to spread identical rows. Materialize so that task retries see the same salts.
    salted = materialize(
        rows.withColumn(
            "_salt",
            F.expr(f"pmod(xxhash64(monotonically_increasing_id()), {num_salts})"),
        )
    )
    replicated = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0L, {num_salts - 1}L))")
    ).hint("merge")
    return null_safe_join(salted, replicated, [*on, "_salt"], how).drop("_salt")


def _skew_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join non-skewed keys with a shuffle and hot keys separately, then union the results."""
    # The merge hint stops Spark from auto-broadcasting a lookup table based on its small file size.
    lookup = lookup.hint("merge")
    key_hash = F.xxhash64(*on)
    hot_keys = _find_hot_keys(rows, key_hash)
    if hot_keys.isEmpty():
        return null_safe_join(rows, lookup, on, how)

    def filter_by_hot_keys(table: DataFrame, kind: str) -> DataFrame:
        return table.join(F.broadcast(hot_keys), key_hash == F.col("_hot"), kind)

    hot_joined = _join_hot_keys(
        filter_by_hot_keys(rows, "left_semi"),
        materialize(filter_by_hot_keys(lookup, "left_semi").distinct()),
        on,
        how,
    )
    return hot_joined.unionByName(
        null_safe_join(filter_by_hot_keys(rows, "left_anti"), lookup, on, how)
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a materialized lookup table with one row per key.

    The join is null-safe. ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. The lookup table is
    broadcast only if its measured size is within the broadcast limit.
    """
    if fits_broadcast(lookup):
        return null_safe_join(rows, F.broadcast(lookup), on, how)
    return _skew_join(rows, lookup, on, how)


def prefilter_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter ``table`` to the keys in a materialized ``batch``. Hash collisions may add false positives.

    Keys are compared by fixed-width hash. For small batches, the table is scanned without
    a shuffle. Rows that share a key are either all kept or all dropped.
    """
    key_hash = F.xxhash64(*key).alias("_key_hash")
    hashed_table = table.select("*", key_hash)
    batch_hashes = batch.select(key_hash)
    if batch.count() <= BROADCAST_HASHES:
        return hashed_table.join(
            F.broadcast(batch_hashes), "_key_hash", "left_semi"
        ).drop("_key_hash")
    return _skew_join(
        hashed_table, batch_hashes.distinct(), ["_key_hash"], "left_semi"
    ).drop("_key_hash")


def build_pushdown_filter(batch: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate that matches every value of ``column`` in a materialized ``batch``.

    If the table is sorted by that column, the scan skips row groups and pages that cannot match.
    """
    value = F.col(column)
    data_type = batch.schema[column].dataType

    # Pass values as strings because Python and Java use different calendars for very old dates.
    def to_literals(strings: Iterable[str | None]) -> list[Column]:
        return [
            F.lit(text).cast(data_type.simpleString())
            for text in strings
            if text is not None
        ]

    distinct_values = [
        row[0]
        for row in batch.select(value.cast("string")).distinct().take(LISTED_VALUES + 1)
    ]
    if len(distinct_values) <= LISTED_VALUES:
        predicate = value.isin(to_literals(distinct_values))
        has_null = None in distinct_values
    else:
        bound_exprs = (agg_func(value).cast("string") for agg_func in (F.min, F.max))
        *bounds, has_null = batch.agg(*bound_exprs, F.bool_or(value.isNull())).first()
        predicate = value.between(*to_literals(bounds))
    return predicate | value.isNull() if has_null else predicate


def diff_snapshots(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the key and the ``old`` and ``new`` structs of each changed row. Keys must be unique and non-null."""
    old = before.select(*key, F.struct(*before.columns).alias("old"))
    new = after.select(*key, F.struct(*before.columns).alias("new"))
    return old.join(new, list(key), "full_outer").filter("NOT (old <=> new)")


def to_change_records(diff: DataFrame) -> DataFrame:
    """Flatten a diff and add ``change_type``: the new row for 'inserted' or 'updated', the old row for 'deleted'."""
    changes = diff.selectExpr(CHANGE_TYPE_EXPR, "coalesce(new, old) AS latest")
    return changes.select("change_type", "latest.*")


def get_changed_rows(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows that differ between snapshots with their ``change_type``. Keys must be unique and non-null."""
    return to_change_records(diff_snapshots(before, after, key))
