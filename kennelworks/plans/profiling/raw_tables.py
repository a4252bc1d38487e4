"""Raw table profiles that inform the cleaning rules. Counts include duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.datasets import INTAKES, OUTCOMES
from kennelworks.operators import profiles
from kennelworks.operators.frames import aggregate
from kennelworks.operators.metrics import filter_dogs_and_cats
from kennelworks.operators.ranking import add_row_numbers, top_n_per_group
from kennelworks.shelter import Shelter, Source, union_datasets

CATEGORY_COLUMNS = {
    INTAKES: ("breed", "intake_type", "animal_type"),
    OUTCOMES: ("breed", "outcome_type", "outcome_subtype", "animal_type"),
}

# Regex patterns for common breeds and their likely misspellings and abbreviations.
BREED_PATTERNS = (
    "pit bull",
    "pitbull",
    "labrador",
    "^lab ",
    "chihuahua",
    "dachshund",
    "german shepherd",
    "husky",
    "australian cattle",
    "staffordshire",
    "domestic shorthair",
    "domestic short hair",
    "domestic longhair",
    "domestic long hair",
    "domestic medium hair",
    "domestic mediumhair",
    " sh ",
    "oriental",
)


def raw_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every raw column: non-null, null and distinct counts, and the most frequent value.

    One row per dataset and column. Counts and string comparisons are exact, so an empty string counts as
    a value. Ties for ``top_value`` are broken by taking the smallest value.
    """
    shelter = Shelter.at(spark, source)
    return union_datasets(lambda dataset: profiles.column_profile(shelter.raw(dataset)))


def raw_duplicate_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Distinguish exact duplicate records from repeat visits, which only share an animal ID.

    One row per dataset. ``duplicate_rows`` counts rows that duplicate another in every column, and
    ``repeated_ids`` counts rows that duplicate an ID. The difference between them is why cleaning must not
    deduplicate by ID.
    """
    shelter = Shelter.at(spark, source)
    return union_datasets(
        lambda dataset: profiles.duplicate_summary(shelter.raw(dataset), "animal_id")
    )


def raw_value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all values of the raw categorical columns by frequency.

    One row per dataset, column and non-null value. Rare values are included to expose misspelled and
    unexpected categories. ``position`` is the rank within a column, with ties broken by value.
    """
    shelter = Shelter.at(spark, source)
    counts_df = union_datasets(
        lambda dataset: profiles.value_counts(
            shelter.raw(dataset), CATEGORY_COLUMNS[dataset]
        )
    )
    return add_row_numbers(
        counts_df, [F.desc("row_count"), "value"], within=["dataset", "column_name"]
    )


def top_breeds_by_type(
    spark: SparkSession, source: Source, count: int = 50
) -> DataFrame:
    """Rank the most common raw dog and cat breeds at intake, with the distinct breed count per animal type.

    Up to ``count`` rows per animal type, with ties broken by breed name. Breed values are not cleaned.
    """
    intakes_df = filter_dogs_and_cats(Shelter.at(spark, source).raw(INTAKES)).filter(
        "breed IS NOT NULL"
    )
    breed_counts_df = profiles.count_combinations(intakes_df, ["animal_type", "breed"])
    top_breeds_df = top_n_per_group(
        breed_counts_df, ["animal_type"], [F.desc("row_count"), "breed"], count
    )
    # Referencing row_count here gives both join branches the same subplan, so Spark counts the breeds only once.
    distinct_counts_df = aggregate(
        breed_counts_df, ["animal_type"], distinct_breeds="count_if(row_count > 0)"
    )
    return top_breeds_df.join(distinct_counts_df, "animal_type")


def breed_pattern_variants(
    spark: SparkSession, source: Source, patterns: Sequence[str] = BREED_PATTERNS
) -> DataFrame:
    """Find the raw intake breeds that match each pattern, and the patterns with no matches.

    Patterns are regular expressions, matched case-insensitively (ASCII only). One row per pattern and
    spelling shows which variants a cleaning rule must cover; an unmatched pattern has a null breed and a
    count of 0.
    """
    return profiles.pattern_variants(
        Shelter.at(spark, source).raw(INTAKES), "breed", patterns
    )


def age_text_profile(spark: SparkSession, source: Source, count: int = 30) -> DataFrame:
    """Rank raw age strings by frequency and return the top ``count`` plus any that mention days.

    ``position`` is the rank among all of a dataset's age strings, so it has gaps after the first ``count``.
    Ages in days are rare, and are included to confirm that the age parser must handle them.
    """
    shelter = Shelter.at(spark, source)
    ages_df = union_datasets(
        lambda dataset: shelter.raw(dataset).select(
            F.col(dataset.age_column).alias("age_text")
        )
    )
    counts_df = profiles.count_combinations(ages_df.dropna(), ages_df.columns)
    ranked_df = add_row_numbers(
        counts_df, [F.desc("row_count"), "age_text"], within=["dataset"]
    )
    flagged_df = ranked_df.withColumn(
        "mentions_day", F.col("age_text").rlike("(?i)day")
    )
    return flagged_df.filter((F.col("position") <= count) | F.col("mentions_day"))


def datetime_column_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether the two intake timestamp columns always match, so that one can be dropped.

    Returns one row. Values are compared as raw strings, and a null on either side counts as a mismatch.
    """
    return profiles.column_agreement(
        Shelter.at(spark, source).raw(INTAKES), "datetime", "datetime2"
    )


def one_sided_breeds(spark: SparkSession, source: Source) -> DataFrame:
    """Find the raw breeds that occur only in intakes or only in outcomes.

    One row per such breed, with its dataset and row count. If there are few, both datasets can share one
    set of breed cleaning rules.
    """
    shelter = Shelter.at(spark, source)
    breeds_df = union_datasets(lambda dataset: shelter.raw(dataset).select("breed"))
    return profiles.find_exclusive_values(breeds_df, "dataset", "breed")
