"""Live release rates and intake-to-outcome flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kennelworks.datasets import OUTCOMES
from kennelworks.functions.times import month_number, truncate_to_month
from kennelworks.operators.frames import aggregate
from kennelworks.operators.metrics import filter_dogs_and_cats
from kennelworks.operators.profiles import count_combinations
from kennelworks.shelter import Shelter, Source

# Live outcomes are those where the animal leaves alive; non-live outcomes are deaths or losses in care.
# 'Disposal' is neither, since the animal was dead on arrival.
LIVE_OUTCOMES = ("Adoption", "Transfer", "Return to Owner", "Rto-Adopt", "Relocate")
NON_LIVE_OUTCOMES = ("Euthanasia", "Died", "Missing")


def live_release_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly and trailing 12-month live release rates for dogs and cats.

    One row per animal type and month with a live or non-live outcome; all other outcome types are
    excluded. The trailing rate covers the current month and the previous eleven to smooth out seasonality.
    """
    outcomes_df = Shelter.at(spark, source).silver(
        OUTCOMES, reads=["animal_type", "outcome_date", "outcome_type"]
    )
    outcomes_df = filter_dogs_and_cats(outcomes_df).filter("outcome_date IS NOT NULL")
    outcome = F.col("outcome_type")
    monthly_df = aggregate(
        outcomes_df.filter(outcome.isin(*LIVE_OUTCOMES, *NON_LIVE_OUTCOMES)).withColumn(
            "alive", outcome.isin(*LIVE_OUTCOMES)
        ),
        ["animal_type", truncate_to_month("outcome_date").alias("month")],
        live_outcomes="count_if(alive)",
        losses="count_if(NOT alive)",
    )
    live_count = F.col("live_outcomes")
    total_count = F.expr("live_outcomes + losses")
    trailing_window = (
        Window.partitionBy("animal_type")
        .orderBy(month_number("month"))
        .rangeBetween(-11, Window.currentRow)
    )
    return monthly_df.withColumns(
        {
            "monthly_rate": live_count / total_count,
            "trailing_year_rate": F.sum(live_count).over(trailing_window)
            / F.sum(total_count).over(trailing_window),
        }
    )


def intake_outcome_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the outcomes of dog and cat stays by intake type and condition.

    One row per animal type, intake type, intake condition and outcome type; nulls form their own groups.
    ``share`` is the outcome's fraction of stays with the same animal type, intake type and condition.
    ``median_days`` is exact.
    """
    intake_keys = ["animal_type", "intake_type", "intake_condition"]
    stays_df = filter_dogs_and_cats(
        Shelter.at(spark, source).stays([*intake_keys, "outcome_type"])
    )
    flows_df = aggregate(
        count_combinations(stays_df, [*intake_keys, "outcome_type", "length_of_stay"]),
        [*intake_keys, "outcome_type"],
        stays="sum(row_count)",
        median_days="percentile(length_of_stay, 0.5, row_count)",
    )
    # Each window partition holds only one row per outcome type.
    return flows_df.withColumn(
        "share", F.col("stays") / F.sum("stays").over(Window.partitionBy(*intake_keys))
    )
