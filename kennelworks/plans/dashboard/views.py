"""Views for the dashboard's charts and lists.

Given a warehouse, a view only reads its gold table and raises a descriptive error if the table is
missing. Without one, it first builds the gold table from the source in a temporary warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.datasets import ADOPTION, COMPANION_TYPES
from kennelworks.operators.distributions import histogram
from kennelworks.operators.frames import aggregate
from kennelworks.operators.metrics import SEGMENT
from kennelworks.operators.profiles import unpivot_columns
from kennelworks.operators.ranking import add_row_numbers, top_n_per_group
from kennelworks.plans.models.definitions import (
    ADOPTION_METRICS,
    CAPACITY_TRENDS,
    LONG_STAYS,
    Model,
)
from kennelworks.plans.models.tables import build_missing_models
from kennelworks.shelter import Shelter, Source
from kennelworks.warehouse import Warehouse

# Below this many stays an adoption rate is too noisy to rank by.
MIN_RANKED_STAYS = 50

FILTERS = ("animal_type", "outcome_type")

# The values selected in a filter. None selects all non-null values.
Selection = Sequence[str] | None


def _read_gold_table(
    spark: SparkSession, source: Source, warehouse: Warehouse | None, model: Model
) -> DataFrame:
    if warehouse is None:
        warehouse = Warehouse(spark)
        build_missing_models(Shelter.at(spark, source), warehouse, [model])
    return warehouse.read(model.name)


def _filter_stays(
    stays: DataFrame, animal_types: Selection, outcome_types: Selection
) -> DataFrame:
    for column, selection in zip(FILTERS, (animal_types, outcome_types)):
        stays = stays.filter(
            F.isnotnull(column)
            if selection is None
            else F.col(column).isin(list(selection))
        )
    return stays


def adoption_extremes(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    per_group: int = 8,
    min_stays: int = MIN_RANKED_STAYS,
) -> DataFrame:
    """Rank the most and least adoptable dog and cat breeds among those with at least ``min_stays`` stays.

    Returns the top and bottom ``per_group`` breeds per type, or fewer to avoid overlap. A type's only breed
    counts as most adoptable. ``rate_rank`` is the rank among the type's eligible breeds, with ties broken by name.
    """
    breeds = _read_gold_table(spark, source, warehouse, ADOPTION_METRICS).filter(
        F.col("total_stays") >= min_stays
    )
    breed_counts = aggregate(breeds, ["animal_type"], breeds="int(count(*))")
    rate_desc = [F.desc("adoption_rate"), F.asc_nulls_last("breed_standardized")]
    rate_asc = [F.asc("adoption_rate"), F.desc_nulls_first("breed_standardized")]
    top = top_n_per_group(breeds, ["animal_type"], rate_desc, per_group).withColumn(
        "is_best", F.lit(True)
    )
    bottom = top_n_per_group(breeds, ["animal_type"], rate_asc, per_group).withColumn(
        "is_best", F.lit(False)
    )
    extremes = (
        top.union(bottom)
        .join(breed_counts, "animal_type")
        .filter("position <= breeds div 2 OR (breeds = 1 AND is_best)")
    )
    return extremes.selectExpr(
        *SEGMENT,
        "IF(is_best, 'Most adoptable', 'Least adoptable') AS adoptability",
        "IF(is_best, position, breeds + 1 - position) AS rate_rank",
        *(name for name in breeds.columns if name not in SEGMENT),
    )


def long_stay_filter_options(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the animal types and outcome types available for filtering long stays.

    Returns one row per filter and distinct non-null value, numbered in sorted order within the filter.
    """
    values = unpivot_columns(
        _read_gold_table(spark, source, warehouse, LONG_STAYS), FILTERS
    )
    choices = values.dropna().distinct().toDF("filter_name", "choice")
    return add_row_numbers(choices, ["choice"], within=["filter_name"]).withColumn(
        "position", F.expr("int(position)")
    )


def long_stay_detail(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    animal_types: Selection = COMPANION_TYPES,
    outcome_types: Selection = (ADOPTION, "Transfer"),
) -> DataFrame:
    """List the long stays for the selected animal types and outcome types, longest first.

    Every matching stay is returned. ``position`` is a consecutive row number, with ties broken by
    animal ID and intake date, so it can be used for pagination.
    """
    stays = _filter_stays(
        _read_gold_table(spark, source, warehouse, LONG_STAYS),
        animal_types,
        outcome_types,
    )
    numbered = add_row_numbers(
        stays, [F.desc("length_of_stay"), "animal_id", "intake_date"]
    )
    return numbered.select("position", *stays.columns).orderBy("position")


def long_stay_histogram(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    animal_types: Selection = None,
    outcome_types: Selection = None,
    bins: int = 20,
) -> DataFrame:
    """Count the long stays for the selected animal types and outcome types in equal-width bins.

    The bins range from the shortest to the longest matching stay, and empty bins are included.
    ``stay_days`` is the bin's rounded lower edge, used as the bar label.
    """
    stays = _filter_stays(
        _read_gold_table(spark, source, warehouse, LONG_STAYS),
        animal_types,
        outcome_types,
    )
    return histogram(stays, "length_of_stay", bins).withColumnsRenamed(
        {"label": "stay_days", "count": "animals"}
    )


def capacity_series_long(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Unpivot monthly intake and outcome volume to long format for a line chart.

    Each row of the capacity table becomes one row in the 'intakes' series and one in 'outcomes'.
    """
    capacity_trends = _read_gold_table(spark, source, warehouse, CAPACITY_TRENDS)
    return capacity_trends.unpivot(
        "month", ["intakes", "outcomes"], "series", "animals"
    )
