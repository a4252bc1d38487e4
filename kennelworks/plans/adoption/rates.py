"""Adoption metrics by season and color, time to adoption and post-adoption return rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kennelworks.datasets import ADOPTION, COMPANION_TYPES, OUTCOMES
from kennelworks.operators import metrics
from kennelworks.operators.frames import aggregate
from kennelworks.operators.joins import null_safe_join
from kennelworks.operators.pairing import build_arrivals, build_timelines
from kennelworks.shelter import Shelter, Source
from kennelworks.storage import materialize


def december_adoption_uplift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each December's adoptions with the mean of the preceding November and following January.

    Returns one row per year in which all three months have outcomes. ``december_share`` and ``neighbour_share``
    give adoptions as a fraction of all outcomes, which separates a holiday effect from higher overall volume.
    """
    outcomes = Shelter.at(spark, source).silver(
        OUTCOMES, reads=["outcome_date", "outcome_type"]
    )
    return metrics.seasonal_uplift(outcomes, ADOPTION, month=12).withColumnsRenamed(
        {
            "before": "november",
            "during": "december",
            "after": "january",
            "share": "december_share",
        }
    )


def adoption_by_breed_and_color(
    spark: SparkSession, source: Source, min_stays: int = metrics.MIN_SEGMENT_STAYS
) -> DataFrame:
    """Compare the adoption rate of each color within a breed with the breed's overall rate.

    The overall rate of a broad breed, such as domestic shorthair, masks the effect of color. Colors with
    fewer than ``min_stays`` stays are omitted but still count toward ``breed_adoption_rate``. Color is
    taken from the intake record.
    """
    stays = Shelter.at(spark, source).stays([*metrics.ADOPTION_ATTRIBUTES, "color"])
    color_totals = materialize(
        metrics.adoption_totals(stays, [*metrics.SEGMENT, "color"]).drop(
            "days_to_adoption"
        )
    )
    # Aggregate and join back: color is free text, so a window partition for a common breed would be unbounded.
    breed_rates = aggregate(
        color_totals,
        metrics.SEGMENT,
        breed_adoption_rate="sum(adoptions) / sum(total_stays)",
    )
    common_colors = color_totals.filter(F.col("total_stays") >= min_stays)
    return null_safe_join(
        common_colors.withColumn("adoption_rate", F.expr("adoptions / total_stays")),
        breed_rates,
        metrics.SEGMENT,
    )


def returns_after_adoption(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the post-adoption return rate and time to return, by animal type and age group.

    A return is the animal's first intake after its adoption date, even if that visit is still
    open. Recent adoptions have a shorter follow-up period, so the rates are lower bounds.
    """
    # No intake falls within a stay, so the next intake is also the first one after the adoption.
    next_intake_date = (
        "lead(intake_date) OVER (PARTITION BY animal_id ORDER BY intake_date)"
    )
    visits = build_arrivals(
        Shelter.at(spark, source).visit_days(
            ["animal_type", "age_group", "outcome_type"]
        )
    )
    visits = visits.selectExpr(
        "*", f"datediff({next_intake_date}, outcome_date) AS days_to_return"
    )
    return aggregate(
        visits.filter(metrics.is_adoption()),
        ["animal_type", "age_group"],
        adoptions="count(*)",
        returned="count(days_to_return)",
        returned_within_30="count_if(days_to_return <= 30)",
        return_rate="count(days_to_return) / count(*)",
        mean_days_to_return="avg(days_to_return)",
    )


def time_to_adoption_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate Kaplan-Meier curves of the share of dogs and of cats not yet adopted, by days since intake.

    Animals with another outcome, and those still in care on the last recorded day, are right-censored.
    Using only completed stays would underestimate the time to adoption. Returns one row per animal
    type and duration at which an adoption occurred.
    """
    timelines = build_timelines(
        Shelter.at(spark, source).visit_days(["animal_type", "outcome_type"])
    )
    animal_type = F.col("intake.animal_type")
    # Aggregate unfiltered, to a few groups per calendar day, so the same pass finds the last recorded day.
    cohorts = aggregate(
        timelines,
        [
            F.when(animal_type.isin(*COMPANION_TYPES), animal_type).alias(
                "animal_type"
            ),
            F.expr("datediff(outcome_date, day) AS length_of_stay"),
            F.expr("IF(still_in_care, day, NULL) AS open_since"),
            F.col("closing.outcome_type").eqNullSafe(ADOPTION).alias("is_adoption"),
        ],
        subjects="count(*)",
        last_day="max(day)",
    )
    open_stay_days = "datediff(max(last_day) OVER (), open_since)"
    durations = cohorts.selectExpr(
        "*", f"bigint(coalesce(length_of_stay, {open_stay_days})) AS days"
    )
    duration_counts = aggregate(
        durations.dropna(subset=["animal_type", "days"]),
        ["animal_type", "days"],
        subjects="sum(subjects)",
        adopted="sum(IF(is_adoption, subjects, 0))",
    )
    type_window = Window.partitionBy("animal_type")
    risk_table = duration_counts.withColumn(
        "at_risk", F.sum("subjects").over(type_window.orderBy(F.desc("days")))
    ).filter("adopted > 0")
    survival_probability = F.product(F.expr("1 - adopted / at_risk")).over(
        type_window.orderBy("days")
    )
    return risk_table.select(
        "animal_type",
        "days",
        "at_risk",
        "adopted",
        survival_probability.alias("still_waiting"),
    )
