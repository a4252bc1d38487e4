"""Pair each animal's intakes with its outcomes.

An intake and an outcome form a stay when the outcome is the first on or after the intake, and no
later intake falls on or before that outcome. With events sorted by date and intakes ordered before
same-day outcomes, this is an intake immediately followed by an outcome. A ``lead`` window therefore
replaces a range join, which would be quadratic in the number of visits per animal.

Events are first reduced to one row per animal and day (a "visit day") using map-side aggregation.
However skewed a hot id is, its window partition has at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kennelworks.datasets import INTAKES
from kennelworks.functions.times import hours_between
from kennelworks.operators.frames import aggregate, union_all

STAY_KEY = ("animal_id", "intake_date")
INTAKE_ATTRIBUTES = ("animal_type", "breed_standardized", "age_group")
OUTCOME_ATTRIBUTES = ("outcome_type", "outcome_subtype")
STAY_ATTRIBUTES = INTAKE_ATTRIBUTES + OUTCOME_ATTRIBUTES

# Tie-breaker for same-day intakes: a stay uses the first row by these columns, ascending with nulls last.
_INTAKE_ORDER = INTAKE_ATTRIBUTES + tuple(
    name for name in INTAKES.silver_columns if name not in STAY_KEY + INTAKE_ATTRIBUTES
)

_SECONDS_PER_DAY = 86_400

# Approximate record count at which an id is hot. The detection sample holds about _HOT_ID_SAMPLE_HITS of those records.
HOT_ID_MIN_RECORDS = 2_000
_HOT_ID_SAMPLE_HITS = 20

# Only the most frequent ids are collected; an id beyond this limit holds at most about 0.01% of the records.
MAX_HOT_IDS = 10_000

EventTransform = Callable[[DataFrame], DataFrame]


def _nulls_last_struct(alias: str, columns: Sequence[str]) -> str:
    """Return SQL for a struct that sorts by ``columns`` with nulls last; structs sort nulls first by default."""
    fields = ", ".join(
        f"{column} IS NULL AS no_{column}, {column}" for column in columns
    )
    return f"struct({fields}) AS {alias}"


def _sort_prefix(
    sort_columns: Sequence[str], attributes: Sequence[str]
) -> Sequence[str]:
    """Return the prefix of ``sort_columns`` that covers ``attributes``; later columns cannot affect their values."""
    return sort_columns[
        : 1
        + max(
            (sort_columns.index(name) for name in attributes if name in sort_columns),
            default=0,
        )
    ]


def _present_field_paths(
    days: DataFrame, struct_column: str, field_names: Sequence[str]
) -> list[str]:
    return [
        f"{struct_column}.{name}"
        for name in field_names
        if name in days.schema[struct_column].dataType.names
    ]


def _min_struct_expr(
    days: DataFrame, struct_column: str, sort_columns: Sequence[str]
) -> str:
    """Return SQL for a struct's minimum, recomputing its null flags so that only the values are shuffled and sorted."""
    names = [
        name
        for name in sort_columns
        if name in days.schema[struct_column].dataType.names
    ]
    fields = ", ".join(
        f"{struct_column}.{name} IS NULL AS no_{name}, {struct_column}.{name} AS {name}"
        for name in names
    )
    return f"min(struct({fields}))"


def merge_visit_days(days: DataFrame) -> DataFrame:
    """Merge visit days with the same animal and day, such as stored and newly ingested rows."""
    return aggregate(
        days,
        ["animal_id", "day"],
        intakes="sum(intakes)",
        outcomes="sum(outcomes)",
        intake=f"{_min_struct_expr(days, 'intake', _INTAKE_ORDER)} FILTER (WHERE intakes > 0)",
        outcome=f"{_min_struct_expr(days, 'outcome', OUTCOME_ATTRIBUTES)} FILTER (WHERE outcomes > 0)",
    )


def catch_all_ids(tables: Iterable[DataFrame]) -> list[str]:
    """Detect hot ids by sampling the tables. The ids affect only how events are shuffled, never the results."""
    ids = union_all(table.select("animal_id") for table in tables).filter(
        "animal_id IS NOT NULL"
    )
    sample_counts = (
        ids.sample(_HOT_ID_SAMPLE_HITS / HOT_ID_MIN_RECORDS, seed=0)
        .groupBy("animal_id")
        .count()
    )
    hot_id_counts = sample_counts.filter(F.col("count") >= _HOT_ID_SAMPLE_HITS).orderBy(
        F.desc("count")
    )
    return [row.animal_id for row in hot_id_counts.take(MAX_HOT_IDS)]


def preaggregate_hot_ids(events: DataFrame, hot_ids: list[str]) -> DataFrame:
    """Return all events, with ``hot_ids`` pre-aggregated by day to avoid skew when partitioning by id alone."""
    is_hot_id = F.col("animal_id").isin(hot_ids)
    return events.filter(~is_hot_id).unionByName(
        merge_visit_days(events.filter(is_hot_id))
    )


def visit_events(
    intakes: DataFrame, outcomes: DataFrame, attributes: Sequence[str] = STAY_ATTRIBUTES
) -> DataFrame:
    """Project each cleaned row with a non-null id and date to the visit-day schema. Supports streaming input."""
    intake_events = intakes.selectExpr(
        "animal_id",
        "intake_date AS day",
        "1 AS intakes",
        "0 AS outcomes",
        _nulls_last_struct("intake", _sort_prefix(_INTAKE_ORDER, attributes)),
    )
    outcome_events = outcomes.selectExpr(
        "animal_id",
        "outcome_date AS day",
        "0 AS intakes",
        "1 AS outcomes",
        _nulls_last_struct("outcome", _sort_prefix(OUTCOME_ATTRIBUTES, attributes)),
    )
    return intake_events.unionByName(outcome_events, allowMissingColumns=True).filter(
        "animal_id IS NOT NULL AND day IS NOT NULL"
    )


def visit_days(
    intakes: DataFrame,
    outcomes: DataFrame,
    attributes: Sequence[str] = STAY_ATTRIBUTES,
    gather: EventTransform | None = None,
) -> DataFrame:
    """Aggregate cleaned rows with a non-null id and date to one row per animal and day.

    The ``intakes`` and ``outcomes`` columns count the day's rows. The ``intake`` and ``outcome``
    structs hold the row selected for a stay, or at least its ``attributes``, which may be any intake
    columns, the outcome type and its subtype. Requesting fewer attributes makes pairing cheaper and
    never changes which row is selected.

    Merging and pairing each shuffle every event. If ``gather`` partitions the events by id, both
    reuse that single shuffle; see `preaggregate_hot_ids`.
    """
    events = visit_events(intakes, outcomes, attributes)
    return merge_visit_days(gather(events) if gather else events)


def build_timelines(days: DataFrame) -> DataFrame:
    """Annotate visit days with stay boundaries.

    ``outcome_date`` and ``closing`` hold the end date and outcome of the stay that starts on the day,
    or null if none starts. ``ends_stay`` flags days on which a stay ends. ``still_in_care`` flags
    an animal's last day if it has no outcome, and ``came_before_records`` flags its first day if
    it has no intake.
    """
    over_clause = "OVER (PARTITION BY animal_id ORDER BY day)"
    with_neighbours = days.selectExpr(
        "*",
        f"lead(day) {over_clause} AS next_day",
        f"lead(intakes) {over_clause} AS next_intakes",
        f"lead(outcome) {over_clause} AS next_outcome",
        f"lag(outcomes) {over_clause} AS previous_outcomes",
    )
    ends_same_day = "intakes > 0 AND outcomes > 0"
    ends_next_row = "outcomes = 0 AND next_intakes = 0"
    return with_neighbours.selectExpr(
        *days.columns,
        f"CASE WHEN {ends_same_day} THEN day WHEN {ends_next_row} THEN next_day END AS outcome_date",
        f"CASE WHEN {ends_same_day} THEN outcome WHEN {ends_next_row} THEN next_outcome END AS closing",
        "outcomes > 0 AND (intakes > 0 OR previous_outcomes <=> 0) AS ends_stay",
        "outcomes = 0 AND next_day IS NULL AS still_in_care",
        "intakes = 0 AND previous_outcomes IS NULL AS came_before_records",
    )


def pair_visit_days(days: DataFrame) -> DataFrame:
    """Add the `build_timelines` columns that stays need. Deriving stays from the stored result requires no shuffle."""
    return build_timelines(days).select(*days.columns, "outcome_date", "closing")


def build_arrivals(days: DataFrame) -> DataFrame:
    """Return one row per animal and intake date, with the available attributes and a null outcome if unpaired.

    Pairing is skipped if ``days`` already comes from `pair_visit_days`.
    """
    intake_days = (days if "closing" in days.columns else pair_visit_days(days)).filter(
        "intakes > 0"
    )
    return intake_days.selectExpr(
        "animal_id",
        *_present_field_paths(intake_days, "intake", _INTAKE_ORDER),
        "day AS intake_date",
        "outcome_date",
        *_present_field_paths(intake_days, "closing", OUTCOME_ATTRIBUTES),
        "CAST(datediff(outcome_date, day) AS BIGINT) AS length_of_stay",
    )


def completed_stays(days: DataFrame) -> DataFrame:
    """Return one row per completed stay in the given visit days."""
    return build_arrivals(days).filter("outcome_date IS NOT NULL")


def pair_stays(
    intakes: DataFrame,
    outcomes: DataFrame,
    attributes: Sequence[str] = STAY_ATTRIBUTES,
    gather: EventTransform | None = None,
) -> DataFrame:
    """Return one row per completed stay from cleaned rows. Duplicate input rows do not affect the result."""
    return completed_stays(visit_days(intakes, outcomes, attributes, gather))


def _ceil_seconds_expr(timestamp_column: str) -> str:
    """Return SQL that converts a timestamp to seconds since 0001-01-01, rounded up."""
    return f"CAST({timestamp_column} - TIMESTAMP_NTZ '0001-01-01' + INTERVAL '0.999999' SECOND AS BIGINT) AS second"


def pair_by_timestamp(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Pair intakes with outcomes by timestamp instead of date.

    ``intakes`` needs ``animal_id`` and ``intake_time``; ``outcomes`` needs ``animal_id``,
    ``outcome_time`` (whole seconds) and ``outcome_type``. Of the intakes that round up to the same
    second, only the latest can be paired, so events are aggregated to one bucket per animal and second.

    Buckets are paired within each day first, then each day's first and last bucket are paired across
    days. This bounds a window partition to one day's seconds or two buckets per calendar day.
    """
    intake_events = intakes.selectExpr(
        "animal_id", _ceil_seconds_expr("intake_time"), "intake_time"
    )
    outcome_events = outcomes.selectExpr(
        "animal_id",
        _ceil_seconds_expr("outcome_time"),
        _nulls_last_struct("outcome", ("outcome_type", "outcome_time")),
    )
    events = intake_events.unionByName(outcome_events, allowMissingColumns=True).dropna(
        subset=["animal_id", "second"]
    )
    buckets = aggregate(
        events,
        ["animal_id", "second"],
        intake_time="max(intake_time)",
        outcome="min(outcome)",
    )
    buckets = buckets.withColumn("day", F.expr(f"second div {_SECONDS_PER_DAY}"))
    outcome_without_intake = F.when(F.col("intake_time").isNull(), F.col("outcome"))
    is_stay = F.expr("intake_time IS NOT NULL AND closing IS NOT NULL")

    intraday_window = Window.partitionBy("animal_id", "day").orderBy("second")
    intraday_paired = buckets.withColumns(
        {
            "closing": F.coalesce(
                "outcome", F.lead(outcome_without_intake).over(intraday_window)
            ),
            "first_of_day": F.lag("second").over(intraday_window).isNull(),
            "last_of_day": F.lead("second").over(intraday_window).isNull(),
        }
    )
    is_boundary = F.col("first_of_day") | F.col("last_of_day")

    # Non-boundary stays are already paired and pass through unchanged, still partitioned by day.
    boundary_window = Window.partitionBy(
        "animal_id", F.when(~is_boundary, F.col("day"))
    ).orderBy("second")
    cross_day_outcome = F.when(
        F.col("last_of_day"), F.lead(outcome_without_intake).over(boundary_window)
    )
    stays = (
        intraday_paired.filter(is_stay | is_boundary)
        .withColumn("closing", F.coalesce("closing", cross_day_outcome))
        .filter(is_stay)
    )
    hours = hours_between(F.col("intake_time"), F.col("closing.outcome_time")).alias(
        "hours"
    )
    return stays.select(
        "animal_id",
        "intake_time",
        "closing.outcome_time",
        "closing.outcome_type",
        hours,
    )
