"""Parse raw text records into typed, standardized rows and reject malformed ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from operator import or_

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennelworks.datasets import Dataset
from kennelworks.functions.ages import age_in_days, is_malformed_age, life_stage
from kennelworks.functions.breeds import clean_breed, standardize_breed
from kennelworks.functions.times import date_part, is_malformed_timestamp


@dataclass(frozen=True)
class _CleaningRules:
    unreadable: Column
    # The rejection reason and the offending raw value.
    rejection: dict[str, Column]
    dates: list[Column]
    # Derived columns, added in two steps because `classified` depends on `parsed`.
    parsed: dict[str, Column]
    classified: dict[str, Column]


@lru_cache(maxsize=16)
def _get_cleaning_rules(context: SparkContext, dataset: Dataset) -> _CleaningRules:
    """Build a dataset's cleaning expressions, cached per context because each Column operator is a JVM call."""
    age = F.col(dataset.age_column)
    validations = [
        (
            name,
            F.col(name),
            is_malformed_timestamp(F.col(name), fraction=dataset.times_have_fraction),
        )
        for name, _ in dataset.time_columns
    ]
    validations.append(("age", age, is_malformed_age(age)))
    return _CleaningRules(
        unreadable=reduce(or_, (is_malformed for _, _, is_malformed in validations)),
        rejection={
            "reason": F.coalesce(
                *(
                    F.when(is_malformed, reason)
                    for reason, _, is_malformed in validations
                )
            ),
            "bad_value": F.coalesce(
                *(F.when(is_malformed, value) for _, value, is_malformed in validations)
            ),
        },
        dates=[
            date_part(F.col(raw_name)).alias(date_name)
            for raw_name, date_name in dataset.time_columns
        ],
        parsed={
            "breed_cleaned": clean_breed(F.col("breed")),
            "age_in_days": age_in_days(age),
        },
        classified={
            "breed_standardized": standardize_breed(F.col("breed_cleaned")),
            "age_group": life_stage(F.col("animal_type"), F.col("age_in_days")),
        },
    )


def flag_malformed(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Add an ``unreadable`` column that flags the raw rows that cleaning rejects."""
    return raw.withColumn(
        "unreadable",
        _get_cleaning_rules(raw.sparkSession.sparkContext, dataset).unreadable,
    )


def get_rejected_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the full rejected rows, with the first rejection ``reason`` and its ``bad_value``.

    A row is rejected if a timestamp or birth date is invalid or not in the dataset's format, or
    if its age has a known unit but no number. Nulls and implausible values are not rejected.
    """
    rules = _get_cleaning_rules(raw.sparkSession.sparkContext, dataset)
    return raw.filter(rules.unreadable).withColumns(rules.rejection)


def parse_valid_rows(
    raw: DataFrame, dataset: Dataset, extra_columns: Sequence[str | Column] = ()
) -> DataFrame:
    """Drop malformed rows and select the copied columns, parsed dates and ``extra_columns``."""
    rules = _get_cleaning_rules(raw.sparkSession.sparkContext, dataset)
    return raw.filter(~rules.unreadable).select(
        *dataset.copied_columns, *rules.dates, *extra_columns
    )


def standardize(
    df: DataFrame, dataset: Dataset, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Add the standardized breed, age in days and life stage to parsed rows."""
    rules = _get_cleaning_rules(df.sparkSession.sparkContext, dataset)
    return (
        df.withColumns(rules.parsed)
        .withColumns(rules.classified)
        .select(*dataset.silver_columns, *extra_columns)
    )


def clean_without_dedup(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Clean raw rows without deduplicating them.

    Use this for operations that are unaffected by duplicates, such as pairing. It avoids a
    shuffle and allows column pruning.
    """
    return standardize(parse_valid_rows(raw, dataset), dataset)


def clean(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Clean and deduplicate raw rows. Records that differ only in time of day count as duplicates.

    The derived columns depend only on the other columns, so they are added after the shuffle.
    """
    return standardize(parse_valid_rows(raw, dataset).distinct(), dataset)


def clean_or_reject(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Combine `clean` and `get_rejected_rows` in one scan. ``rejection`` is non-null only for rejected rows."""
    rules = _get_cleaning_rules(raw.sparkSession.sparkContext, dataset)
    raw_only = [
        name for name in dataset.raw_columns if name not in dataset.copied_columns
    ]
    # The unique ID prevents rejected rows from being deduplicated.
    details = F.struct(
        *raw_only,
        *(value.alias(name) for name, value in rules.rejection.items()),
        F.monotonically_increasing_id(),
    )
    flagged = raw.select(
        *dataset.copied_columns,
        *rules.dates,
        F.when(rules.unreadable, details).alias("rejection"),
    )
    return standardize(flagged.distinct(), dataset, ["rejection"])


def unpack_rejected(flagged: DataFrame, dataset: Dataset) -> DataFrame:
    """Extract the rejected rows from `clean_or_reject` output, with the same schema as `get_rejected_rows`."""
    unpacked = flagged.filter("rejection IS NOT NULL").select(
        *dataset.copied_columns, "rejection.*"
    )
    return unpacked.select(*dataset.raw_columns, "reason", "bad_value")
