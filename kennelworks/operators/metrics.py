"""Shelter metrics: adoption rates, long stays and monthly flow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kennelworks.datasets import ADOPTION, COMPANION_TYPES, LONG_STAY_DAYS
from kennelworks.functions.numbers import rounded_ratio
from kennelworks.functions.times import truncate_to_month
from kennelworks.operators.frames import aggregate

SEGMENT = ("animal_type", "breed_standardized")

# Columns required by the adoption metrics, in addition to length of stay.
ADOPTION_ATTRIBUTES = (*SEGMENT, "outcome_type")

# Rates for smaller segments are mostly noise.
MIN_SEGMENT_STAYS = 10


def is_adoption() -> Column:
    return F.col("outcome_type").eqNullSafe(ADOPTION)


def filter_dogs_and_cats(df: DataFrame) -> DataFrame:
    return df.filter(F.col("animal_type").isin(*COMPANION_TYPES))


def adoption_totals(stays: DataFrame, by: Sequence[str] = SEGMENT) -> DataFrame:
    """Compute total stays, adoptions and days to adoption per group, for dogs and cats only.

    The totals are additive across disjoint sets of stays, so a stream can update them incrementally.
    """
    adopted = is_adoption()
    return (
        filter_dogs_and_cats(stays)
        .groupBy(*by)
        .agg(
            F.count("*").alias("total_stays"),
            F.count_if(adopted).alias("adoptions"),
            F.sum(F.when(adopted, F.col("length_of_stay")).otherwise(0)).alias(
                "days_to_adoption"
            ),
        )
    )


def adoption_metrics(
    totals: DataFrame, min_stays: int = MIN_SEGMENT_STAYS
) -> DataFrame:
    """Compute adoption rate (3 decimals) and mean days to adoption (1 decimal) for groups meeting ``min_stays``."""
    stays = F.col("total_stays")
    adoptions = F.col("adoptions")
    return (
        totals.filter(stays >= min_stays)
        .withColumns(
            {
                "adoption_rate": rounded_ratio(adoptions, stays, 3),
                "avg_days_to_adoption": rounded_ratio(
                    F.col("days_to_adoption"), adoptions, 1
                ),
            }
        )
        .drop("days_to_adoption")
    )


def long_stays(stays: DataFrame, threshold: int = LONG_STAY_DAYS) -> DataFrame:
    """Return stays of at least ``threshold`` days."""
    return stays.filter(F.col("length_of_stay") >= threshold).drop("outcome_subtype")


def monthly_events(
    intakes: DataFrame, outcomes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Union cleaned rows into events with the ``by`` columns, ``month`` and 0/1 intake and outcome indicators."""
    one, zero = F.lit(1), F.lit(0)
    intake_events = intakes.select(*by, truncate_to_month("intake_date"), one, zero)
    outcome_events = outcomes.select(*by, truncate_to_month("outcome_date"), zero, one)
    return intake_events.union(outcome_events).toDF(*by, "month", "intakes", "outcomes")


def sum_events(events: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    return aggregate(events, by, intakes="sum(intakes)", outcomes="sum(outcomes)")


def with_net_change(monthly_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``net_flow`` and its cumulative sum, which starts at zero and shows a trend, not the shelter population.

    Each window partition has one row per month, so its size is bounded. Rows with a null
    month sort last and all get the grand total.
    """
    net_flow = F.col("intakes") - F.col("outcomes")
    window = Window.partitionBy(*by).orderBy(F.asc_nulls_last("month"))
    return monthly_df.withColumns(
        {"net_flow": net_flow, "cumulative_net_change": F.sum(net_flow).over(window)}
    )


def compute_monthly_flow(events: DataFrame) -> DataFrame:
    """Sum events by month and add the net change. Each input row must count only intakes or only outcomes.

    Undated intakes and undated outcomes are reported in separate rows with a null month.
    """
    undated_kind = F.expr("IF(month IS NULL, intakes > 0, NULL) AS undated_kind")
    return with_net_change(
        sum_events(events, ["month", undated_kind]).drop("undated_kind")
    )


def monthly_flow(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute intakes, outcomes and net change for each month in the cleaned data, including unpaired rows."""
    return compute_monthly_flow(monthly_events(intakes, outcomes))


def seasonal_uplift(outcomes: DataFrame, outcome_type: str, month: int) -> DataFrame:
    """Compare ``outcome_type`` counts ``during`` a calendar month with the months ``before`` and ``after``, per year.

    ``share`` and ``neighbour_share`` are fractions of all outcomes, which distinguishes a real uplift from
    higher overall volume. A year is included only if all three months have an outcome of any type.
    """
    with_offsets = outcomes.withColumns(
        {
            "offset": F.pmod(F.month("outcome_date") - (month - 1), F.lit(12)) - 1,
            "counted": F.col("outcome_type").eqNullSafe(outcome_type),
        }
    )
    yearly = aggregate(
        with_offsets.filter("offset <= 1"),
        [F.expr("year(add_months(outcome_date, -offset)) AS year")],
        before="count_if(counted AND offset = -1)",
        during="count_if(counted AND offset = 0)",
        after="count_if(counted AND offset = 1)",
        share="avg(int(counted)) FILTER (WHERE offset = 0)",
        neighbour_share="avg(int(counted)) FILTER (WHERE offset <> 0)",
        complete="any(offset = -1) AND any(offset = 0) AND any(offset = 1)",
    )
    uplift = "100 * (try_divide(during, (before + after) / 2) - 1) AS uplift_percent"
    return yearly.filter("complete").selectExpr(
        "year", "before", "during", "after", uplift, "share", "neighbour_share"
    )
