"""Length-of-stay statistics for completed stays.

Percentiles are exact. Spark keeps one counter per distinct length to compute them, so memory usage
is bounded by the date range rather than the number of stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.datasets import LONG_STAY_DAYS
from kennelworks.functions.times import truncate_to_month
from kennelworks.operators.frames import aggregate, aggregate_to_rows
from kennelworks.operators.pairing import INTAKE_ATTRIBUTES, build_arrivals
from kennelworks.operators.profiles import count_combinations
from kennelworks.shelter import Shelter, Source

ROLLUP_LEVELS = {
    "all": (),
    "type": ("animal_type",),
    "type_age": ("animal_type", "age_group"),
    "type_breed": ("animal_type", "breed_standardized"),
}

COHORT_DEADLINES = (7, 30, LONG_STAY_DAYS)
COHORT_OUTCOMES = {
    "adoption": "Adoption",
    "transfer": "Transfer",
    "return_to_owner": "Return to Owner",
    "euthanasia": "Euthanasia",
}


def stay_length_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute length-of-stay summary statistics for all stays and for negative lengths, which should not occur.

    Returns two rows, 'all' and 'negative', with the count, mean, sample standard deviation, min, max and
    quartiles.
    """
    subset_exprs = {
        "all": "length_of_stay",
        "negative": "IF(length_of_stay < 0, length_of_stay, NULL)",
    }
    summary_exprs = {subset: F.expr(f"""struct(
            count({days}) AS stays, avg({days}) AS mean, stddev_samp({days}) AS std,
            min({days}) AS min, max({days}) AS max, percentile({days}, array(0.25, 0.5, 0.75)) AS quartiles
        )""") for subset, days in subset_exprs.items()}
    return aggregate_to_rows(
        Shelter.at(spark, source).stays(), summary_exprs, "subset", "days"
    ).selectExpr(
        "subset",
        "days.stays",
        "days.mean AS mean_days",
        "days.std AS std_days",
        "days.min AS min_days",
        "days.quartiles[0] AS p25",
        "days.quartiles[1] AS median",
        "days.quartiles[2] AS p75",
        "days.max AS max_days",
    )


def long_stay_threshold(spark: SparkSession, source: Source) -> DataFrame:
    """Derive a long-stay threshold (95th percentile) and the share of stays at or above the current threshold.

    Returns one row. If ``share_70_plus`` drifts far from 5%, the current threshold should be updated.
    """
    totals_df = aggregate(
        Shelter.at(spark, source).stays(),
        stays="count(*)",
        p95_days="percentile(length_of_stay, 0.95)",
        stays_70_plus=f"count_if(length_of_stay >= {LONG_STAY_DAYS})",
    )
    return totals_df.withColumn("share_70_plus", F.try_divide("stays_70_plus", "stays"))


def long_stay_rollup(
    spark: SparkSession, source: Source, threshold: int = LONG_STAY_DAYS
) -> DataFrame:
    """Roll up long-stay metrics by animal type, life stage and breed, with subtotals.

    One row per group at four levels: all stays, by type, by type and life stage, and by type and breed.
    Columns that a ``level`` does not group by are null.
    """
    counts_df = count_combinations(
        Shelter.at(spark, source).stays(INTAKE_ATTRIBUTES),
        [*INTAKE_ATTRIBUTES, "length_of_stay"],
    )
    dimensions = ("animal_type", "age_group", "breed_standardized")

    def build_grouping_key(level: str) -> Column:
        key_columns = (
            F.expr(name if name in ROLLUP_LEVELS[level] else "NULL").alias(name)
            for name in dimensions
        )
        return F.struct(F.lit(level).alias("level"), *key_columns)

    totals_df = aggregate(
        counts_df.select(
            F.inline(F.array(*map(build_grouping_key, ROLLUP_LEVELS))),
            "length_of_stay",
            "row_count",
        ),
        ["level", *dimensions],
        stays="sum(row_count)",
        long_stays=f"sum(IF(length_of_stay >= {threshold:d}, row_count, 0))",
        days="percentile(length_of_stay, array(0.5, 0.95), row_count)",
    )
    return totals_df.selectExpr(
        "* EXCEPT (days)",
        "long_stays / stays AS long_share",
        "days[0] AS median_days",
        "days[1] AS p95_days",
    )


def intake_cohort_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize monthly intake cohorts by completed stays, time to outcome and outcome type.

    An arrival is a distinct animal and intake date; it is ``completed`` if it is paired with an outcome.
    The ``within`` counts are cumulative, and the five outcome counts sum to ``completed``.
    """
    cohorts_df = aggregate(
        build_arrivals(Shelter.at(spark, source).visit_days(["outcome_type"])),
        [truncate_to_month("intake_date").alias("cohort_month")],
        arrivals="count(*)",
        completed="count(outcome_date)",
        **{
            f"within_{days}": f"count_if(length_of_stay <= {days})"
            for days in COHORT_DEADLINES
        },
        **{
            name: f"count_if(outcome_type = '{outcome}')"
            for name, outcome in COHORT_OUTCOMES.items()
        },
    )
    return cohorts_df.withColumn(
        "other_outcome", F.col("completed") - sum(map(F.col, COHORT_OUTCOMES))
    )
