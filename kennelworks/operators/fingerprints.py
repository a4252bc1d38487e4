"""Row fingerprints for deduplicating wide rows without shuffling every column.

A record can contain kilobytes of notes. Jobs that only count distinct records use a 128-bit
fingerprint in shuffles and streaming state instead of the full row. The probability of any
collision among a trillion distinct rows is about 1e-15.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a null-safe 128-bit hash of ``columns``."""
    # Spark's hash skips nulls, so without the null flags ('x', null) would collide with (null, 'x').
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return F.expr(
        f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)"
    )


def deduplicate(
    df: DataFrame, key: Sequence[str], reads: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per ``key``. All other columns must be functionally dependent on the key.

    ``reads`` lists the columns used downstream. It only affects performance: they are added to the
    deduplication key, which enables hash aggregation and predicate pushdown on them.
    """
    fingerprinted = df.withColumn("_fingerprint", fingerprint(key))
    return fingerprinted.dropDuplicates(["_fingerprint", *reads]).drop("_fingerprint")
