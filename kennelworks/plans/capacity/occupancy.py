"""Occupancy and flow over time. Events are pre-aggregated, so window partitions have at most one row per date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kennelworks.datasets import DATASETS, INTAKES, OUTCOMES, Dataset
from kennelworks.functions.times import month_number, month_start, parse_timestamp_ntz
from kennelworks.operators.cleaning import parse_valid_rows
from kennelworks.operators.frames import aggregate, sum_by
from kennelworks.operators.metrics import (
    SEGMENT,
    monthly_events,
    sum_events,
    with_net_change,
)
from kennelworks.shelter import Shelter, Source, union_datasets
from kennelworks.storage import materialize


def daily_census(spark: SparkSession, source: Source) -> DataFrame:
    """Count the animals in care each night by animal type, based on completed stays.

    Returns one row per type and day from the type's first intake to its last outcome, including days without
    events. A same-day stay counts as ``admitted`` and ``released`` but never as ``in_care``.

    Each stay emits rows only for its intake and outcome dates; a running sum covers the nights in between.
    """
    events = (
        Shelter.at(spark, source)
        .stays(["animal_type"])
        .selectExpr(
            "animal_type",
            "stack(2, intake_date, 1, 0, outcome_date, 0, 1) AS (day, admitted, released)",
        )
    )
    daily_counts = aggregate(
        events,
        ["animal_type", "day"],
        admitted="sum(admitted)",
        released="sum(released)",
    )
    window = "OVER (PARTITION BY animal_type ORDER BY day)"
    intervals = daily_counts.selectExpr(
        "*",
        f"sum(admitted - released) {window} AS in_care",
        f"coalesce(datediff(lead(day) {window}, day), 1) AS days",
    )
    return intervals.withColumn(
        "offset", F.expr("explode(sequence(0, days - 1))")
    ).selectExpr(
        "animal_type",
        "date_add(day, offset) AS census_date",
        "IF(offset = 0, admitted, 0) AS admitted",
        "IF(offset = 0, released, 0) AS released",
        "in_care",
    )


def capacity_by_animal_type(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly flow per animal type, with the three-month moving average and prior-year value of intakes.

    Every type has a row for each month in the overall date range, zero-filled where it has no events,
    so the types can be stacked in a chart. Lagged measures are null until enough months of history
    are available.
    """
    shelter = Shelter.at(spark, source)
    group_keys = ["animal_type", "month"]
    intakes, outcomes = (
        shelter.silver(dataset, reads=["animal_type", dataset.date_column])
        for dataset in DATASETS
    )
    events = monthly_events(intakes, outcomes, ["animal_type"])
    counts = materialize(sum_events(events, group_keys)).filter("month IS NOT NULL")

    calendar = counts.select(
        F.sequence(month_number(F.min("month")), month_number(F.max("month")))
    ).scalar()
    animal_types = (
        counts.select("animal_type").distinct().withColumn("calendar", calendar)
    )
    zero_rows = animal_types.select(
        "animal_type", F.explode_outer("calendar").alias("month")
    ).withColumns(
        {
            "month": month_start(F.col("month")),
            "intakes": F.lit(0),
            "outcomes": F.lit(0),
        }
    )

    window = Window.partitionBy("animal_type").orderBy("month")
    return with_net_change(
        sum_by([counts, zero_rows], group_keys), ["animal_type"]
    ).withColumns(
        {
            "intakes_3m_mean": sum(
                F.lag("intakes", offset).over(window) for offset in range(3)
            )
            / 3,
            "intakes_year_before": F.lag("intakes", 12).over(window),
        }
    )


def segment_month_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of months in which a breed has no events, which a running total would skip.

    Returns one row per gap between two active months of an animal type and standardized breed. Months
    before the segment's first event or after its last do not count as gaps.
    """
    shelter = Shelter.at(spark, source)
    events = monthly_events(
        shelter.cleaned(INTAKES), shelter.cleaned(OUTCOMES), SEGMENT
    )
    active_months = events.select(*SEGMENT, "month").distinct()
    lagged = active_months.withColumn(
        "previous", F.lag("month").over(Window.partitionBy(*SEGMENT).orderBy("month"))
    )
    gaps = lagged.select(
        *SEGMENT,
        F.add_months("previous", 1).alias("gap_start"),
        F.add_months("month", -1).alias("gap_end"),
        (month_number("month") - month_number("previous") - 1).alias("months_missing"),
    )
    return gaps.filter("months_missing > 0")


def hourly_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Count intakes and outcomes by weekday (1 is Monday) and hour, for shift planning.

    Each dataset is deduplicated by animal ID and timestamp. A timestamp of exactly midnight means that
    no time was entered, so those events have a null ``hour``.
    """
    shelter = Shelter.at(spark, source)

    def get_event_timestamps(dataset: Dataset) -> DataFrame:
        parsed = parse_valid_rows(
            shelter.raw(dataset),
            dataset,
            [parse_timestamp_ntz(F.col("datetime")).alias("instant")],
        )
        return parsed.select("animal_id", "instant")

    return aggregate(
        union_datasets(get_event_timestamps).distinct(),
        [
            F.expr("weekday(instant) + 1 AS weekday"),
            F.expr(
                "IF(instant = CAST(date(instant) AS TIMESTAMP_NTZ), NULL, hour(instant)) AS hour"
            ),
        ],
        intakes=f"count(instant) FILTER (WHERE dataset = '{INTAKES.name}')",
        outcomes=f"count(instant) FILTER (WHERE dataset = '{OUTCOMES.name}')",
    ).filter("intakes + outcomes > 0")
