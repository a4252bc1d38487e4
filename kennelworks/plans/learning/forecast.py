"""Forecast a year of intakes from historical seasonality and trend."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.datasets import COMPANION_TYPES, INTAKES
from kennelworks.functions.times import month_number, month_start
from kennelworks.operators.frames import aggregate, literal_table, sum_by
from kennelworks.operators.metrics import filter_dogs_and_cats
from kennelworks.plans.learning.predictions import CUTOFF
from kennelworks.shelter import Shelter, Source

# Exponential decay factor: each year's weight relative to the following year.
YEARLY_WEIGHT = 0.8

# Yearly damping factor for growth, which keeps the trend bounded when extrapolated over decades.
TREND_DAMPING = 0.95

# A month's weight is halved when its log count is this far from the median for that calendar month.
OUTLIER_SCALE = 0.5


def _with_forecast(monthly_df: DataFrame) -> DataFrame:
    """Add ``forecast``: the trend-adjusted, weighted geometric mean of the same calendar month in all past years.

    ``ahead`` is the month offset from the cutoff, negative for past months. Growth is the median
    year-over-year change. Older years and outliers are downweighted, but no observed month is dropped.
    Each window partition holds at most the monthly rows of one animal type.
    """
    type_partition = "PARTITION BY animal_type"
    season_partition = "PARTITION BY animal_type, pmod(ahead, 12)"
    lag_window = f"OVER ({season_partition} ORDER BY ahead)"
    column_exprs = {
        "years_ago": "IF(ahead < 0, ceil(-ahead / 12), NULL)",
        "level": "IF(ahead < 0, ln(actual), NULL)",
        "change": f"(level - lag(level) {lag_window}) / (lag(years_ago) {lag_window} - years_ago)",
        "growth": f"zeroifnull(median(change) OVER ({type_partition}))",
        "grown": f"level + growth * (1 - pow({TREND_DAMPING}, years_ago)) / (1 - {TREND_DAMPING})",
        "oddness": f"(grown - median(grown) OVER ({season_partition})) / {OUTLIER_SCALE}",
        "weight": f"pow({YEARLY_WEIGHT}, years_ago - min(years_ago) OVER ({season_partition})) / (1 + oddness * oddness)",
        "forecast": f"zeroifnull(exp(sum(weight * grown) OVER ({season_partition}) / sum(weight) OVER ({season_partition})))",
    }
    for name, expression in column_exprs.items():
        monthly_df = monthly_df.withColumn(name, F.expr(expression))
    return monthly_df


def monthly_intake_forecast(
    spark: SparkSession, source: Source, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Forecast dog and cat intakes for the twelve months from the cutoff, alongside the actual counts.

    Always returns one row per animal type and month. ``forecast`` uses only intakes from before the
    cutoff month, so it can be backtested against ``actual``, which is 0 for future months.
    """
    cutoff_month = month_number(F.lit(cutoff))
    intakes_df = filter_dogs_and_cats(
        Shelter.at(spark, source).silver(INTAKES, reads=["animal_type", "intake_date"])
    )
    with_offset_df = intakes_df.withColumn(
        "ahead", month_number("intake_date") - cutoff_month
    )
    group_keys = ["animal_type", "ahead"]
    counts_df = aggregate(
        with_offset_df.filter("ahead < 12"), group_keys, actual="count(*)"
    )
    horizon_rows = [
        (animal_type, month_offset, 0)
        for animal_type in COMPANION_TYPES
        for month_offset in range(12)
    ]
    monthly_df = sum_by(
        [
            counts_df,
            literal_table(
                spark, horizon_rows, "animal_type string, ahead int, actual bigint"
            ),
        ],
        group_keys,
    )
    forecasts_df = _with_forecast(monthly_df).withColumn(
        "month", month_start(cutoff_month + F.col("ahead"))
    )
    return forecasts_df.filter("ahead >= 0").select(
        "animal_type", "month", "actual", "forecast"
    )
