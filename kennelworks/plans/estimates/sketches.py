"""Approximate aggregations that scan each row once and shuffle only small, mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.datasets import COMPANION_TYPES, INTAKES, Dataset
from kennelworks.functions.times import truncate_to_month
from kennelworks.operators.frames import aggregate, aggregate_to_rows
from kennelworks.operators.profiles import unpivot_columns
from kennelworks.shelter import Shelter, Source, union_datasets
from kennelworks.warehouse import Warehouse

MONTHLY_ANIMALS_TABLE = "monthly_animal_sketches"

# HyperLogLog with 2 ** 14 buckets has a standard error of 0.8%.
HLL_BITS = 14

PERCENTILES = (50, 95, 99)

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

HIGH_CARDINALITY_COLUMNS = ("animal_id", "breed", "name", "found_location")

# Sketches are first merged into this many groups, so that no task receives one from every input split.
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def _distinct_sketch(column: str) -> str:
    """Return SQL for an HLL sketch of ``column``. Values are hashed first because the sketch skips empty strings."""
    return f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {HLL_BITS})"


def approx_stay_percentiles(
    spark: SparkSession, source: Source, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate length-of-stay percentiles, overall and for dogs and cats, with at most 0.05% rank error.

    Returns one row per non-empty segment and percentile. ``stays`` is an exact count, and ``days`` is
    an observed length rather than an interpolated one.
    """
    length = F.col("length_of_stay")
    segments = {"all": length} | {
        animal_type: F.when(F.col("animal_type") == animal_type, length)
        for animal_type in COMPANION_TYPES
    }
    quantiles = [percentile / 100 for percentile in percentiles]
    summaries = {
        segment: F.struct(
            F.count(days).alias("stays"),
            F.percentile_approx(days, quantiles, PERCENTILE_ACCURACY).alias("days"),
        )
        for segment, days in segments.items()
    }
    estimates = aggregate_to_rows(
        Shelter.at(spark, source).stays(["animal_type"]),
        summaries,
        "segment",
        "summary",
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "summary.days")
    ).alias("percentile", "days")
    return estimates.select("*", by_percentile).select(
        "segment", "percentile", "summary.stays", "days"
    )


def approx_column_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the approximate distinct count and exact non-null count of every raw column.

    Returns one row per dataset and column, from a single scan and with a standard error under 1%. Use this
    when ``raw_column_profile``, which shuffles every distinct value, is too expensive.
    """
    shelter = Shelter.at(spark, source)

    def estimate_cardinality(dataset: Dataset) -> DataFrame:
        partial_sketches = aggregate(
            shelter.raw(dataset),
            [_merge_group()],
            **{
                name: f"struct(count({name}) AS filled, {_distinct_sketch(name)} AS sketch)"
                for name in dataset.raw_columns
            },
        )
        merge_exprs = {
            name: F.expr(
                f"struct(zeroifnull(sum({name}.filled)) AS non_null,"
                f" hll_sketch_estimate(hll_union_agg({name}.sketch)) AS approx_distinct)"
            )
            for name in dataset.raw_columns
        }
        return aggregate_to_rows(
            partial_sketches, merge_exprs, "column_name", "counts"
        ).select("column_name", "counts.*")

    return union_datasets(estimate_cardinality)


def estimate_animals_per_period(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct animals per month, per year and overall using only the monthly sketches."""
    periods = monthly_sketches.selectExpr(
        "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', NULL) AS (level, period_start)",
        "*",
    )
    return aggregate(
        periods,
        ["level", "period_start"],
        intakes="sum(intakes)",
        approx_animals="hll_sketch_estimate(hll_union_agg(animals))",
    )


def approx_distinct_animals(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store monthly sketches of admitted animals and estimate distinct counts per month, per year and overall.

    Monthly distinct counts are not additive because animals can be readmitted, but sketches are mergeable.
    Yearly and overall counts are therefore rolled up from ``monthly_animal_sketches`` without rescanning the intakes.
    """
    intakes = Shelter.at(spark, source).silver(
        INTAKES, reads=["animal_id", "intake_date"]
    )
    monthly_sketches = aggregate(
        intakes.filter("animal_id IS NOT NULL AND intake_date IS NOT NULL"),
        [truncate_to_month("intake_date").alias("month")],
        intakes="count(*)",
        animals=_distinct_sketch("animal_id"),
    )
    return estimate_animals_per_period(
        (warehouse or Warehouse(spark)).replace(MONTHLY_ANIMALS_TABLE, monthly_sketches)
    )


def approx_frequent_values(
    spark: SparkSession,
    source: Source,
    columns: Sequence[str] = HIGH_CARDINALITY_COLUMNS,
    min_share: float = 0.005,
) -> DataFrame:
    """Find heavy hitters in raw intake columns, such as catch-all IDs, without counting every value.

    Returns every value that makes up at least ``min_share`` of a column's non-null rows, and none below half that share.
    """
    top_k = math.ceil(2 / min_share)
    # A sketch tracking k values overcounts by less than 2.7 / k of the rows, which here is a fifth of min_share.
    max_items_tracked = 7 * top_k
    partial_sketches = aggregate(
        unpivot_columns(Shelter.at(spark, source).raw(INTAKES), columns).filter(
            "value IS NOT NULL"
        ),
        ["column_name", _merge_group()],
        sketch=f"approx_top_k_accumulate(value, {max_items_tracked})",
        filled="count(*)",
    )
    merged_sketches = aggregate(
        partial_sketches,
        ["column_name"],
        sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
        non_null="sum(filled)",
    )
    counts = merged_sketches.selectExpr(
        "column_name",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, approx_count)",
        "non_null",
    )
    return counts.filter(
        F.col("approx_count") >= F.col("non_null") * (0.75 * min_share)
    )
