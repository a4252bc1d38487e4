"""Preview the effect of staff-defined breed rules before they are applied."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.datasets import DATASETS, Dataset
from kennelworks.operators.frames import aggregate, labelled_union, union_all
from kennelworks.operators.joins import CHANGE_TYPE_EXPR, lookup_join
from kennelworks.operators.metrics import ADOPTION_ATTRIBUTES, SEGMENT
from kennelworks.operators.pairing import EventTransform, preaggregate_hot_ids
from kennelworks.plans.breeds.standardization import with_best_matching_rule
from kennelworks.plans.models.definitions import ADOPTION_METRICS, STAYS
from kennelworks.session import run_concurrently
from kennelworks.shelter import Shelter, Source
from kennelworks.sources.tables import MAX_SETTINGS_ROWS
from kennelworks.storage import materialize
from kennelworks.warehouse import Warehouse

_BREED_KEY = ["animal_type", "breed"]


def _build_trial_tables(
    shelter: Shelter, trial_warehouse: Warehouse, max_rules: int, gather: EventTransform
) -> DataFrame:
    """Overwrite the trial's silver tables, stays and metrics. Rules are matched once per distinct type and breed."""
    breeds = union_all(
        shelter.raw(dataset).select(*_BREED_KEY) for dataset in DATASETS
    ).distinct()
    breed_lookup = materialize(
        with_best_matching_rule(breeds, shelter, max_rules).select(
            *_BREED_KEY, "rule.canonical"
        )
    )

    def apply_breed_rules(dataset: Dataset) -> DataFrame:
        joined = lookup_join(shelter.silver(dataset), breed_lookup, _BREED_KEY, "left")
        standardized = joined.withColumn(
            "breed_standardized", F.coalesce("canonical", "breed_standardized")
        )
        return trial_warehouse.replace(
            dataset.silver_table, standardized.drop("canonical")
        )

    silver_tables = run_concurrently(
        shelter.spark, [partial(apply_breed_rules, dataset) for dataset in DATASETS]
    )
    stays_model = replace(STAYS, build=partial(STAYS.build, gather=gather))
    return ADOPTION_METRICS.store(
        trial_warehouse, stays_model.store(trial_warehouse, *silver_tables)
    )


def breed_rule_trial(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    max_rules: int = MAX_SETTINGS_ROWS,
) -> DataFrame:
    """Build the adoption metrics with the rules in ``breed_rules`` and diff them against the published metrics.

    Returns one row per animal type and breed that would be 'inserted', 'updated' or 'deleted', with its metrics
    before and after. A breed that matches no rule keeps its default standardized name. Only the tables in the
    'breed-trial' warehouse section are overwritten.
    """
    shelter = Shelter.at(spark, source)
    warehouse = warehouse or Warehouse(spark)
    catch_all_ids = shelter.catch_all_ids()

    def repartition_by_animal(events: DataFrame) -> DataFrame:
        return preaggregate_hot_ids(events, catch_all_ids).repartition("animal_id")

    before = ADOPTION_METRICS.build(
        shelter.stays(ADOPTION_ATTRIBUTES, repartition_by_animal)
    )
    after = _build_trial_tables(
        shelter, warehouse.section("breed-trial"), max_rules, repartition_by_animal
    )
    metric_columns = [name for name in before.columns if name not in SEGMENT]
    combined = labelled_union("side", {"old": before, "new": after}).withColumn(
        "metrics", F.struct(*metric_columns)
    )
    suffixes = {"old": "before", "new": "after"}
    pivoted = aggregate(
        combined,
        SEGMENT,
        **{side: f"max(metrics) FILTER (WHERE side = '{side}')" for side in suffixes},
    )
    metric_exprs = (
        f"{side}.{name} AS {name}_{suffix}"
        for name in metric_columns
        for side, suffix in suffixes.items()
    )
    return pivoted.filter("NOT (old <=> new)").selectExpr(
        *SEGMENT, CHANGE_TYPE_EXPR, *metric_exprs
    )
