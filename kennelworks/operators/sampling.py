"""Deterministic entity-level sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_entities(
    df: DataFrame, key: str, must_include: Column, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` distinct keys, each with a ``forced`` flag.

    A key is forced if any of its rows satisfies ``must_include``. All forced keys are returned, even
    if they exceed ``size``. The remainder is filled in order of the MD5 hash of key and seed, so the
    sample is independent of row order and partitioning.
    """
    entities = (
        df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg((F.count_if(must_include) > 0).alias("forced"))
    )
    seeded_hash = F.md5(F.concat(F.col(key), F.lit(str(seed))))
    sampled = entities.orderBy(F.desc("forced"), seeded_hash, key).limit(size)
    return entities.filter("forced").union(sampled.filter("NOT forced"))
