"""Reconciliation reports for intake and outcome pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kennelworks.datasets import DATASETS, INTAKES, OUTCOMES
from kennelworks.operators.frames import aggregate, sum_by
from kennelworks.operators.pairing import build_timelines, visit_days
from kennelworks.shelter import Shelter, Source


def _deduplicated_timelines(shelter: Shelter) -> DataFrame:
    """Build timelines with daily counts based on deduplicated silver rows."""
    intakes_df, outcomes_df = (
        shelter.silver(dataset, reads=["animal_id", dataset.date_column])
        for dataset in DATASETS
    )
    return build_timelines(visit_days(intakes_df, outcomes_df))


def count_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Count animals by their intake count minus their outcome count.

    One row per ``difference``. Nearly all animals should be at 0; 1 usually means still in care, and -1
    an intake that predates the records. Larger differences suggest missing or duplicate records.
    """
    shelter = Shelter.at(spark, source)
    intakes_df = shelter.silver(INTAKES, reads=["animal_id"]).selectExpr(
        "animal_id", "1 AS intakes", "0 AS outcomes"
    )
    outcomes_df = shelter.silver(OUTCOMES, reads=["animal_id"]).selectExpr(
        "animal_id", "0 AS intakes", "1 AS outcomes"
    )
    event_counts_df = sum_by([intakes_df, outcomes_df], ["animal_id"]).filter(
        "animal_id IS NOT NULL"
    )
    differences_df = aggregate(
        event_counts_df.selectExpr("*", "intakes - outcomes AS difference"),
        ["difference"],
        animals="count(*)",
        single_visit_animals="count_if(intakes = 1 AND outcomes = 1)",
    )
    # The unpartitioned window stays small: k distinct differences require at least k * k / 4 records.
    return differences_df.selectExpr(
        "difference",
        "animals",
        "100 * animals / sum(animals) OVER () AS animal_percent",
        "single_visit_animals",
        "100 * sum(IF(difference = 0, 0, animals)) OVER () / sum(animals) OVER () AS mismatched_percent",
    )


def same_day_ambiguities(spark: SparkSession, source: Source) -> DataFrame:
    """List the days on which an animal has multiple intakes or multiple outcomes, and whether a stay is affected.

    Same-day records cannot be ordered by date alone. ``affects_stay`` flags the days on which pairing had
    to break a tie; ``stays_by_clock_time`` can distinguish these records.
    """
    return (
        _deduplicated_timelines(Shelter.at(spark, source))
        .filter("intakes > 1 OR outcomes > 1")
        .selectExpr(
            "animal_id",
            "day AS event_date",
            "intakes",
            "outcomes",
            "(intakes > 1 AND outcome_date IS NOT NULL) OR (outcomes > 1 AND ends_stay) AS affects_stay",
        )
    )


def unmatched_events(spark: SparkSession, source: Source) -> DataFrame:
    """List the intake and outcome days that are not paired into a stay, with the reason.

    For an intake, the reason is 'no_later_outcome' or 'superseded' (by a later intake). For an outcome, it
    is 'no_earlier_intake' or 'extra_outcome' (an earlier outcome already closed the stay). Rows with a null
    ID or date are excluded.
    """
    timelines_df = _deduplicated_timelines(Shelter.at(spark, source)).selectExpr(
        "*",
        "min(IF(intakes > 0, day, NULL)) OVER (PARTITION BY animal_id) AS first_intake",
        "max(IF(outcomes > 0, day, NULL)) OVER (PARTITION BY animal_id) AS last_outcome",
    )
    # A same-day intake and outcome always form a stay, so an unmatched day has only one event type.
    return timelines_df.filter("outcome_date IS NULL AND NOT ends_stay").selectExpr(
        f"IF(intakes > 0, '{INTAKES.name}', '{OUTCOMES.name}') AS dataset",
        "animal_id",
        "day AS event_date",
        "intakes + outcomes AS row_count",
        """CASE WHEN intakes > 0 THEN IF(last_outcome > day, 'superseded', 'no_later_outcome')
                ELSE IF(first_intake < day, 'extra_outcome', 'no_earlier_intake') END AS reason""",
    )
