"""Map raw breed values to standardized names. Values are aggregated first, so each is mapped only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.datasets import DATASETS, INTAKES
from kennelworks.functions.breeds import (
    clean_breed,
    first_matching_rule,
    standardize_breed,
)
from kennelworks.operators.frames import union_all
from kennelworks.operators.profiles import count_combinations
from kennelworks.shelter import Shelter, Source
from kennelworks.sources.tables import MAX_SETTINGS_ROWS, collect_settings_rows

RULES_TABLE = "breed_rules"
RULE_COLUMNS = ("rule_id", "priority", "animal_type", "needles", "canonical")


def raw_breed_counts(shelter: Shelter) -> DataFrame:
    """Return the ``row_count`` of each distinct ``breed`` across both raw tables, including null."""
    return count_combinations(
        union_all(shelter.raw(dataset).select("breed") for dataset in DATASETS),
        ["breed"],
    )


def breed_standardization(spark: SparkSession, source: Source) -> DataFrame:
    """Map every raw breed to its standardized name: crossbreeds become mixes and known aliases are unified.

    Returns one row per distinct breed across both raw tables, including null, with its row count and its
    cleaned and standardized values. The rules apply to every animal type.
    """
    cleaned = raw_breed_counts(Shelter.at(spark, source)).withColumn(
        "breed_cleaned", clean_breed(F.col("breed"))
    )
    return cleaned.withColumn(
        "breed_standardized", standardize_breed(F.col("breed_cleaned"))
    )


def with_best_matching_rule(
    breeds: DataFrame, shelter: Shelter, max_rules: int
) -> DataFrame:
    """Add the highest-precedence matching ``rule`` for each ``animal_type`` and ``breed``, or null if none matches."""
    rule_rows = collect_settings_rows(
        shelter.table(RULES_TABLE, RULE_COLUMNS), RULES_TABLE, max_rules
    )
    rules = [
        rule.asDict()
        for rule in sorted(rule_rows, key=lambda rule: (rule.priority, rule.rule_id))
    ]
    return breeds.withColumn(
        "rule", first_matching_rule(F.col("animal_type"), F.col("breed"), rules)
    )


def breed_rule_mapping(
    spark: SparkSession, source: Source, max_rules: int = MAX_SETTINGS_ROWS
) -> DataFrame:
    """Map intake breeds using the staff-maintained ``breed_rules`` table, and report which rule matched.

    Returns one row per animal type and breed. If several rules match, the lowest priority value is used,
    with ties broken by the lowest id. If none matches, ``rule_id`` is null and the breed is unchanged.
    The rules are sent to every task, so a table with more than ``max_rules`` rows is rejected.
    """
    shelter = Shelter.at(spark, source)
    breed_counts = count_combinations(shelter.raw(INTAKES), ["animal_type", "breed"])
    with_rules = with_best_matching_rule(breed_counts, shelter, max_rules)
    return with_rules.selectExpr(
        *breed_counts.columns,
        "rule.rule_id",
        "coalesce(rule.canonical, breed) AS breed_mapped",
    )
