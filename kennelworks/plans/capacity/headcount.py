"""Estimate the number of animals in care, accounting for missing records.

An intake without an outcome means either that the animal is still in care or that its outcome was never
recorded. Each unpaired event is therefore weighted over the length distribution of completed stays. A length
that extends past the recorded date range already explains the missing counterpart (the stay is censored).
Any other length implies a lost record, so it is weighted by the estimated record loss rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.functions.times import month_number, month_start
from kennelworks.operators.frames import aggregate, sum_by
from kennelworks.operators.pairing import build_timelines
from kennelworks.shelter import Shelter, Source
from kennelworks.storage import materialize

# Number of equally weighted quantiles used to approximate the length distribution of completed stays.
LENGTH_QUANTILES = 500


def _daily_events(shelter: Shelter) -> DataFrame:
    """Materialize event counts by ``day``, ``direction`` (1 in, -1 out), ``state`` and, for paired intakes, ``length``.

    An unpaired event has state 'edge' if it is the animal's last intake or first outcome, and 'lone' otherwise.
    """
    events = build_timelines(shelter.visit_days([])).selectExpr(
        "day",
        """stack(2,
        intakes, 1, CASE WHEN outcome_date IS NOT NULL THEN 'paired' WHEN still_in_care THEN 'edge' ELSE 'lone' END,
            datediff(outcome_date, day),
        outcomes, -1, CASE WHEN ends_stay THEN 'paired' WHEN came_before_records THEN 'edge' ELSE 'lone' END, NULL
    ) AS (records, direction, state, length)""",
    )
    group_keys = ["day", "direction", "state", "length"]
    return materialize(
        aggregate(events.filter("records > 0"), group_keys, events="count(*)")
    )


def _estimate_missing_events(daily_counts: DataFrame) -> DataFrame:
    """Estimate the missing counterpart ``events`` per ``day``. ``direction`` is that of the unpaired event."""
    quantiles = F.expr(
        f"array{tuple((rank + 0.5) / LENGTH_QUANTILES for rank in range(LENGTH_QUANTILES))}"
    )
    lengths = F.coalesce(
        F.percentile("length", quantiles, F.col("events")).cast("array<int>"),
        F.array(F.lit(0)),
    )
    stats = daily_counts.select(
        F.struct(
            lengths.alias("lengths"),
            F.expr("min(day) AS first"),
            F.expr("max(day) AS last"),
        )
    )
    days = aggregate(
        daily_counts, ["day", "direction", "state"], events="sum(events)"
    ).withColumn("records", stats.scalar())
    # Window partitions stay small: at most three rows per calendar day.
    derived_columns = {
        "room": "IF(direction > 0, datediff(records.last, day), datediff(day, records.first))",
        "beyond": "size(filter(records.lengths, length -> length > room)) / size(records.lengths)",
        "unexplained": "sum(events * (int(state <> 'paired') - beyond)) OVER (PARTITION BY direction)",
        "loss_rate": "greatest(unexplained, 1) / sum(events) OVER (PARTITION BY direction)",
        "inside": "IF(state = 'edge', loss_rate, 1)",
        "share": "events * inside / (beyond + (1 - beyond) * inside) / size(records.lengths)",
    }
    for name, expression in derived_columns.items():
        days = days.withColumn(name, F.expr(expression))
    exploded = days.filter("state <> 'paired'").selectExpr(
        "*", "explode(records.lengths) AS length"
    )
    in_date_range = exploded.filter("length <= room")
    return in_date_range.selectExpr(
        "date_add(day, direction * length) AS day", "direction", "share AS events"
    )


def monthly_headcount(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of animals in care on the last night of each month in the recorded date range.

    ``headcount`` is the sum of the exact count ``in_completed_stays`` and the expected counts
    ``in_open_visits`` (no subsequent outcome) and ``without_intake`` (the intake predates the records or
    is missing). ``probably_lost`` covers the remaining unpaired events, which would be counted if the records
    were complete. By contrast, the capacity table's running total assumes that the shelter starts empty.
    """
    daily_counts = _daily_events(Shelter.at(spark, source))
    events = daily_counts.drop("length").unionByName(
        _estimate_missing_events(daily_counts).withColumn("state", F.lit("lost"))
    )
    flow_exprs = {
        "net_stays": "IF(state = 'paired', direction * events, 0)",
        "opened": "IF(direction > 0 AND state IN ('edge', 'lone'), events, 0)",
        "left_unseen": "IF(direction > 0 AND state = 'lost', events, 0)",
        "cleared": "IF(direction < 0 AND state IN ('edge', 'lone'), events, 0)",
        "came_unseen": "IF(direction < 0 AND state = 'lost', events, 0)",
    }
    flows = events.select(
        month_number("day").alias("number"),
        *(F.expr(expr).alias(name) for name, expr in flow_exprs.items()),
    )
    calendar = daily_counts.select(
        F.sequence(month_number(F.min("day")), month_number(F.max("day"))).alias(
            "numbers"
        )
    )
    zero_rows = calendar.select(
        F.explode("numbers").alias("number"),
        *(F.lit(0).alias(name) for name in flow_exprs),
    )
    running_window = "OVER (ORDER BY number)"
    later_months_window = (
        "OVER (ORDER BY number DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    monthly_counts = (
        sum_by([flows, zero_rows], ["number"])
        .withColumn("month", month_start(F.col("number")))
        .selectExpr(
            "month",
            f"bigint(sum(net_stays) {running_window}) AS in_completed_stays",
            f"round(sum(opened - left_unseen) {running_window}, 2) AS in_open_visits",
            f"round(zeroifnull(sum(cleared - came_unseen) {later_months_window}), 2) AS without_intake",
            f"round(sum(left_unseen) {running_window} + zeroifnull(sum(came_unseen) {later_months_window}), 2) AS probably_lost",
        )
    )
    return monthly_counts.withColumn(
        "headcount",
        F.expr("bigint(round(in_completed_stays + in_open_visits + without_intake))"),
    )
