"""Stateful streaming jobs that clean, aggregate and monitor the live feeds.

None of these streams uses a watermark because results must not depend on arrival order. A watermark
would drop late records and let late duplicates through.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    Sink,
    is_late,
    run_streams,
    stream_feed,
)
from kennelworks.datasets import INTAKES, OUTCOMES, Dataset
from kennelworks.functions.ages import age_in_days
from kennelworks.functions.times import parse_timestamp_ntz
from kennelworks.operators.cleaning import (
    flag_malformed,
    parse_valid_rows,
    get_rejected_rows,
    standardize,
)
from kennelworks.operators.fingerprints import fingerprint
from kennelworks.operators.frames import aggregate, sum_by
from kennelworks.operators.metrics import monthly_events, with_net_change
from kennelworks.plans.models.definitions import CAPACITY_TRENDS
from kennelworks.shelter import Shelter, Source, union_datasets
from kennelworks.warehouse import Warehouse

WINDOWS_TABLE = "weekly_intakes"
TOO_LATE_TABLE = "too_late_intakes"
QUALITY_TABLE = "feed_quality"


def unseen(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears. Requires update mode.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task. An aggregation combines
    duplicates map-side, so a heavily duplicated record does not cause skew.
    """
    # In a stream, current_timestamp() returns the batch timestamp, which is unchanged on replay.
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    return (
        aggregate(
            timestamped_df,
            stream_df.columns,
            is_new="min(batch_time) = max(batch_time)",
        )
        .filter("is_new")
        .drop("is_new")
    )


def _add_stored_counts(
    counts_df: DataFrame, key_columns: Sequence[str], warehouse: Warehouse, table: str
) -> DataFrame:
    existing_dfs = (
        [warehouse.read(table).select(*counts_df.columns)]
        if warehouse.exists(table)
        else []
    )
    return sum_by([counts_df, *existing_dfs], key_columns)


def stream_silver_outcomes(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Clean and deduplicate the outcome stream using the ``silver_outcomes`` rules.

    Duplicates are dropped however late they arrive, while a correction adds a row. New cleaned rows and
    rejected records are appended to tables in the 'live-outcomes' section.
    """
    section = (warehouse or Warehouse(spark)).section("live-outcomes")
    feed_df = stream_feed(Shelter.at(spark, source), OUTCOMES, pace)
    cleaned_df = standardize(unseen(parse_valid_rows(feed_df, OUTCOMES)), OUTCOMES)
    run_streams(
        section,
        pace,
        Sink(
            OUTCOMES.silver_table,
            cleaned_df,
            partial(section.append, OUTCOMES.silver_table),
        ),
        Sink(
            OUTCOMES.rejected_table,
            get_rejected_rows(feed_df, OUTCOMES),
            partial(section.append, OUTCOMES.rejected_table),
        ),
    )
    return section.read(OUTCOMES.silver_table)


def stream_capacity_trends(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update monthly intake and outcome counts. Late records count toward their event month.

    Records are cleaned and deduplicated across the whole stream, and those without a date are ignored. The
    table in the 'live-capacity' section has one row per month and is overwritten after every micro-batch.
    """
    shelter = Shelter.at(spark, source)
    section = (warehouse or Warehouse(spark)).section("live-capacity")
    table = CAPACITY_TRENDS.name

    def read_with_fingerprint(dataset: Dataset) -> DataFrame:
        valid_df = parse_valid_rows(stream_feed(shelter, dataset, pace), dataset)
        return valid_df.withColumn("fingerprint", fingerprint(dataset.identity_columns))

    def update_monthly_counts(batch_df: DataFrame, label: str) -> None:
        section.replace(
            table,
            with_net_change(_add_stored_counts(batch_df, ["month"], section, table)),
            label,
        )

    events_df = monthly_events(
        read_with_fingerprint(INTAKES), read_with_fingerprint(OUTCOMES), ["fingerprint"]
    )
    run_streams(
        section,
        pace,
        Sink(
            table,
            unseen(events_df.filter("month IS NOT NULL")).drop("fingerprint"),
            update_monthly_counts,
        ),
    )
    return section.read(table)


def stream_weekly_intake_windows(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count intakes per animal type in sliding seven-day windows, quarantining records over 72 hours late.

    Windows slide by one day. Lateness is based on each record's received timestamp rather than a
    watermark, so counts do not depend on batch size. Duplicates are counted once. The tables are
    written to the 'live-weeks' section.
    """
    section = (warehouse or Warehouse(spark)).section("live-weeks")
    feed_df = flag_malformed(
        stream_feed(Shelter.at(spark, source), INTAKES, pace), INTAKES
    )
    valid_df = feed_df.filter(
        "NOT unreadable AND animal_id IS NOT NULL AND datetime IS NOT NULL"
    ).drop("unreadable")
    on_time_df = valid_df.filter(~is_late()).select(
        "animal_type", "animal_id", parse_timestamp_ntz(F.col("datetime")).alias("time")
    )

    def update_window_counts(batch_df: DataFrame, label: str) -> None:
        windowed_df = aggregate(
            batch_df,
            [F.window("time", "7 days", "1 day"), "animal_type"],
            intakes="count(*)",
        )
        date_exprs = (
            "date(window.start) AS window_start",
            "date_sub(date(window.end), 1) AS window_end",
        )
        batch_counts_df = windowed_df.selectExpr(*date_exprs, "animal_type", "intakes")
        key_columns = ["window_start", "window_end", "animal_type"]
        section.replace(
            WINDOWS_TABLE,
            _add_stored_counts(batch_counts_df, key_columns, section, WINDOWS_TABLE),
            label,
        )

    run_streams(
        section,
        pace,
        Sink(WINDOWS_TABLE, unseen(on_time_df), update_window_counts),
        Sink(
            TOO_LATE_TABLE,
            valid_df.filter(is_late()),
            partial(section.append, TOO_LATE_TABLE),
        ),
    )
    return section.read(WINDOWS_TABLE)


def stream_feed_quality(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count total, malformed, invalid and late records per feed and received date.

    Records are not deduplicated. Malformed records are excluded from the remaining checks, and one record
    can fail several: a null ID, an unlisted type, a negative age, or arrival over 72 hours after the event.
    The table is written to the 'live-quality' section.
    """
    shelter = Shelter.at(spark, source)
    section = (warehouse or Warehouse(spark)).section("live-quality")
    key_columns = ["dataset", "received_date"]

    def flag_quality_issues(dataset: Dataset) -> DataFrame:
        return flag_malformed(stream_feed(shelter, dataset, pace), dataset).select(
            F.to_date("received_at").alias("received_date"),
            "unreadable",
            F.isnull("animal_id").alias("null_ids"),
            (~F.col(dataset.type_column).isin(*dataset.listed_types)).alias(
                "unlisted_types"
            ),
            (age_in_days(F.col(dataset.age_column)) < 0).alias("negative_ages"),
            is_late().alias("late"),
        )

    def upsert_daily_metrics(batch_df: DataFrame, label: str) -> None:
        section.upsert(QUALITY_TABLE, batch_df, key_columns, label)

    quality_checks = ("null_ids", "unlisted_types", "negative_ages", "late")
    daily_metrics_df = aggregate(
        union_datasets(flag_quality_issues),
        key_columns,
        records="count(*)",
        rejected="count_if(unreadable)",
        **{check: f"count_if({check} AND NOT unreadable)" for check in quality_checks},
    )
    run_streams(
        section, pace, Sink(QUALITY_TABLE, daily_metrics_df, upsert_daily_metrics)
    )
    return section.read(QUALITY_TABLE)
