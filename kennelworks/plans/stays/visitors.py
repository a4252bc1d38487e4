"""Per-animal visit sequences, stay histories and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.datasets import INTAKES, OUTCOMES, Dataset
from kennelworks.functions.times import parse_timestamp_ntz
from kennelworks.operators.cleaning import parse_valid_rows
from kennelworks.operators.components import connected_components, build_star_edges
from kennelworks.operators.frames import aggregate
from kennelworks.operators.joins import lookup_join
from kennelworks.operators.pairing import pair_by_timestamp
from kennelworks.operators.ranking import sequence_events
from kennelworks.shelter import Shelter, Source, union_datasets
from kennelworks.storage import materialize

# IDs whose outcomes match on all of these columns probably belong to the same animal.
IDENTIFYING_COLUMNS = ("animal_type", "name", "color", "date_of_birth")


def event_sequence(spark: SparkSession, source: Source) -> DataFrame:
    """Number each animal's intakes and outcomes chronologically, with the days since the previous event.

    Returns one row per cleaned row with a non-null ID. ``seq`` starts at 1 for each animal and dataset,
    ordered by date and then type. Rows with a null date sort last and have a null ``days_since_previous``.
    """
    shelter = Shelter.at(spark, source)

    def select_events(dataset: Dataset) -> DataFrame:
        columns = ["animal_id", dataset.date_column, dataset.type_column]
        events_df = (
            shelter.silver(dataset, reads=columns)
            .select(columns)
            .filter("animal_id IS NOT NULL")
        )
        return events_df.toDF("animal_id", "event_date", "event_type")

    # Put the ID first in the key because Spark sorts fastest on a high-cardinality leading column.
    sequenced_df = sequence_events(
        union_datasets(select_events),
        ["animal_id", "dataset"],
        "event_date",
        "event_type",
    )
    return sequenced_df.selectExpr("dataset", "* EXCEPT (dataset)")


def stays_by_clock_time(spark: SparkSession, source: Source) -> DataFrame:
    """Pair intakes and outcomes by timestamp to distinguish multiple visits on the same day.

    Applies the ``animal_stays`` pairing rule to the timestamps as recorded, so an intake is not closed
    by an outcome earlier the same day. Returns one row per stay, with its duration in ``hours``.
    """
    shelter = Shelter.at(spark, source)

    def parse_events(dataset: Dataset) -> DataFrame:
        return parse_valid_rows(
            shelter.raw(dataset),
            dataset,
            [parse_timestamp_ntz(F.col("datetime")).alias(f"{dataset.event}_time")],
        )

    return pair_by_timestamp(parse_events(INTAKES), parse_events(OUTCOMES))


def animal_history(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate completed stays into one row per animal, listing its outcomes chronologically.

    ``animal_type`` comes from the latest stay, null outcome types are listed as 'Unknown', and
    ``longest_days_away`` is the longest gap between consecutive stays.

    An ID starts at most one stay per day, so even a catch-all ID's list is bounded by the date range.
    """
    previous_outcome_expr = (
        "lag(outcome_date) OVER (PARTITION BY animal_id ORDER BY intake_date)"
    )
    stays_df = Shelter.at(spark, source).stays(["animal_type", "outcome_type"])
    history_df = aggregate(
        stays_df.selectExpr(
            "*", f"datediff(intake_date, {previous_outcome_expr}) AS days_away"
        ),
        ["animal_id"],
        animal_type="max_by(animal_type, intake_date)",
        stays="count(*)",
        total_days="sum(length_of_stay)",
        first_intake_date="min(intake_date)",
        last_outcome_date="max(outcome_date)",
        outcome_types="collect_list(struct(intake_date, coalesce(outcome_type, 'Unknown') AS type))",
        longest_days_away="max(days_away)",
    )
    return history_df.withColumn("outcome_types", F.sort_array("outcome_types")["type"])


def reregistered_animal_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group IDs linked by outcomes with the same animal type, name, color and birth date.

    A repeat visit goes undetected when a returning animal is assigned a new ID. Returns one row per ID
    that is linked to another, with the smallest ID in its connected component as ``group_id``. Links
    are transitive, with no limit on path length.
    """
    outcomes_df = Shelter.at(spark, source).cleaned(OUTCOMES)
    attributes_df = outcomes_df.select("animal_id", *IDENTIFYING_COLUMNS).dropna()
    components_df = connected_components(
        build_star_edges(attributes_df, "animal_id", IDENTIFYING_COLUMNS)
    )
    groups_df = materialize(
        aggregate(
            components_df, ["component"], group_id="min(item)", group_size="count(*)"
        )
    )
    return lookup_join(components_df, groups_df, ["component"]).selectExpr(
        "item AS animal_id", "group_id", "group_size"
    )
