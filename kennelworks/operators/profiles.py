"""Exact profiling of string columns. Every profile pre-aggregates its counts before shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennelworks.operators.fingerprints import fingerprint
from kennelworks.operators.frames import aggregate, literal_table
from kennelworks.storage import materialize


def count_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each distinct combination of ``columns``, treating nulls as equal."""
    return aggregate(df, columns, row_count="count(*)")


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_name`` and ``value``."""
    return df.unpivot([], list(columns), "column_name", "value")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each non-null ``value`` per ``column_name``, for categorical columns.

    These columns have low cardinality, so their combinations are counted before unpivoting.
    """
    unpivoted = count_combinations(df, columns).unpivot(
        ["row_count"], list(columns), "column_name", "value"
    )
    return aggregate(
        unpivoted.filter("value IS NOT NULL"),
        ["column_name", "value"],
        row_count="sum(row_count)",
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each string column's non-null, null and distinct counts, and its mode (the smallest value on ties)."""
    # Pad with a zero count so that every column gets a row even when the input is empty.
    zero_counts = [(name, None, 0) for name in df.columns]
    padding = literal_table(
        df.sparkSession,
        zero_counts,
        "column_name string, value string, row_count bigint",
    )
    profile = aggregate(
        count_combinations(
            unpivot_columns(df, df.columns), ["column_name", "value"]
        ).union(padding),
        ["column_name"],
        non_null="sum(nvl2(value, row_count, 0))",
        null_count="sum(nvl2(value, 0, row_count))",
        distinct_values="count(value)",
        top="min(struct(-row_count AS negated_count, value)) FILTER (WHERE value IS NOT NULL)",
    )
    return profile.selectExpr(
        "* EXCEPT (top)", "top.value AS top_value", "-top.negated_count AS top_count"
    )


def duplicate_summary(df: DataFrame, key: str) -> DataFrame:
    """Return one row counting all rows, exact duplicates and ``key`` duplicates. First occurrences are not duplicates."""
    record_counts = count_combinations(
        df.select(key, fingerprint(df.columns).alias("record")), [key, "record"]
    )
    key_counts = aggregate(
        record_counts, [key], copies="sum(row_count)", variants="count(*)"
    )
    return aggregate(
        key_counts,
        row_count="sum(copies)",
        duplicate_rows="sum(copies - variants)",
        repeated_ids="sum(copies - 1)",
    ).fillna(0)


def pattern_variants(df: DataFrame, column: str, patterns: Sequence[str]) -> DataFrame:
    """Return the values matching each regex, ignoring ASCII case, with their ``row_count``.

    A pattern with no matches gets one row with a null value and a count of 0.
    """
    matched_patterns = F.array(
        *(
            F.when(F.col(column).rlike(f"(?i){pattern}"), pattern)
            for pattern in patterns
        )
    )
    exploded = count_combinations(df, [column]).select(
        F.explode(matched_patterns).alias("pattern"), column, "row_count"
    )
    matches = materialize(exploded.filter("pattern IS NOT NULL"))
    zero_counts = [(pattern, None, 0) for pattern in patterns]
    padding = literal_table(
        df.sparkSession,
        zero_counts,
        f"pattern string, `{column}` string, row_count bigint",
    )
    return matches.union(
        padding.join(matches.select("pattern").distinct(), "pattern", "left_anti")
    )


def column_agreement(df: DataFrame, left_column: str, right_column: str) -> DataFrame:
    """Return one row counting mismatches between two columns. A null on either or both sides is a mismatch."""
    mismatch_count = f"count_if((`{left_column}` = `{right_column}`) IS NOT TRUE)"
    return aggregate(
        df,
        row_count="count(*)",
        differing_rows=mismatch_count,
        all_equal=f"{mismatch_count} = 0",
    )


def find_exclusive_values(df: DataFrame, label_column: str, column: str) -> DataFrame:
    """Return the non-null values that occur under exactly one label in ``label_column``, reported as ``only_in``."""
    counts = count_combinations(df.filter(F.isnotnull(column)), [column, label_column])
    value_stats = aggregate(
        counts,
        [column],
        sides="count(*)",
        only_in=f"min(`{label_column}`)",
        row_count="sum(row_count)",
    )
    return value_stats.filter("sides = 1").drop("sides")
