"""Declarative data quality checks, and a runner that evaluates any number of them in two scans."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import KW_ONLY, dataclass
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennelworks.functions.times import months_spanned
from kennelworks.operators.frames import aggregate_to_rows, sum_by
from kennelworks.operators.joins import lookup_join
from kennelworks.storage import materialize


def _is_out_of_range(
    value: Column, low: int | float | None, high: int | float | None
) -> Column:
    """Return whether a value is outside the inclusive bounds. Missing bounds and null values are ignored."""
    violations = [F.lit(False)]
    if low is not None:
        violations.append(value < low)
    if high is not None:
        violations.append(value > high)
    return reduce(or_, violations)


def _is_not_in_set(column: str, values: Sequence[str]) -> Column:
    return F.isnotnull(column) & ~F.col(column).isin(list(values))


@dataclass(frozen=True)
class Check:
    """A named check on ``columns``. ``only`` is an optional row filter, given as a Column or SQL expression."""

    name: str
    columns: Sequence[str]
    _: KW_ONLY
    tag: str | None = None
    only: Column | str | None = None

    def in_scope(self) -> Column:
        return (
            F.expr(self.only)
            if isinstance(self.only, str)
            else F.lit(True if self.only is None else self.only)
        )

    def breaks(self) -> Column:
        """Return the predicate for rows this check counts, ignoring the ``only`` filter."""
        return F.lit(True)

    def counted(self) -> Column:
        """Return the predicate for rows this check counts, including the ``only`` filter."""
        return self.breaks() if self.only is None else self.in_scope() & self.breaks()

    def failures(self) -> Column:
        """Return an aggregate expression for the number of failures."""
        return F.count_if(self.counted())


@dataclass(frozen=True)
class GroupCheck(Check):
    """A check that groups the counted rows by ``columns`` and reports one failure per failing group."""

    # A group fails when it has at least this many rows.
    min_occurrences = 1

    def failures(self) -> Column:
        """Return zero. ``run_checks`` counts the failing groups in a separate aggregation."""
        return F.lit(0).cast("long")


@dataclass(frozen=True)
class TableCheck(Check):
    """A table-level check whose failure cannot be attributed to individual rows."""

    def finding(self) -> Column:
        """Return an aggregate expression for the observed value, as a string."""
        return F.count_if(self.counted()).cast("string")


@dataclass(frozen=True)
class NotNull(Check):
    """Fails once per row with a null in any of the columns."""

    def breaks(self) -> Column:
        return reduce(or_, map(F.isnull, self.columns))


@dataclass(frozen=True)
class Between(Check):
    """Fails once per row whose first column is outside the inclusive bounds."""

    low: int | float | None = None
    high: int | float | None = None

    def breaks(self) -> Column:
        return _is_out_of_range(F.col(self.columns[0]), self.low, self.high)


@dataclass(frozen=True)
class InSet(Check):
    """Fails once per row whose first column is non-null and not in ``values``."""

    values: Sequence[str]

    def breaks(self) -> Column:
        return _is_not_in_set(self.columns[0], self.values)


@dataclass(frozen=True)
class AcceptedValues(GroupCheck):
    """Fails once per distinct non-null value of the first column that is not in ``values``."""

    values: Sequence[str]

    def breaks(self) -> Column:
        return _is_not_in_set(self.columns[0], self.values)


@dataclass(frozen=True)
class Unique(GroupCheck):
    """Fails once per duplicate key. Nulls compare equal, unless ``skip_nulls`` excludes keys containing them."""

    skip_nulls: bool = False

    min_occurrences = 2

    def breaks(self) -> Column:
        return (
            reduce(and_, map(F.isnotnull, self.columns))
            if self.skip_nulls
            else F.lit(True)
        )


@dataclass(frozen=True)
class RowCount(TableCheck):
    """Fails once if the row count is outside the inclusive bounds."""

    low: int | None = None
    high: int | None = None

    def failures(self) -> Column:
        return _is_out_of_range(super().failures(), self.low, self.high).cast("long")


@dataclass(frozen=True)
class NoMonthGaps(TableCheck):
    """Fails once if the row count differs from the number of months spanned. Expects one row per month."""

    def _months(self) -> Column:
        return months_spanned(F.when(self.counted(), F.col(self.columns[0])))

    def failures(self) -> Column:
        return F.coalesce(super().failures() != self._months(), F.lit(False)).cast(
            "long"
        )

    def finding(self) -> Column:
        return F.concat_ws("/", super().finding(), self._months())


def exclude_checks_by_tag(
    checks: Sequence[Check], tags: Collection[str]
) -> list[Check]:
    return [check for check in checks if check.tag not in tags]


def get_checked_columns(checks: Sequence[Check]) -> list[str]:
    """Return the checked columns, excluding those referenced only by row filters."""
    return sorted({column for check in checks for column in check.columns})


def _failing_groups(df: DataFrame, checks: Sequence[GroupCheck]) -> DataFrame:
    """Return one row per failing group, evaluating all checks in a single aggregation."""
    group_keys = (
        F.when(
            check.counted(),
            F.array(*(F.col(name).cast("string") for name in check.columns)),
        )
        for check in checks
    )
    exploded = df.select(
        F.posexplode(F.array(*group_keys)).alias("test", "combination")
    )
    group_counts = (
        exploded.filter("combination IS NOT NULL")
        .groupBy("test", "combination")
        .count()
    )
    failing = group_counts.filter(
        F.col("count")
        >= F.get(F.lit([check.min_occurrences for check in checks]), "test")
    )
    return failing.select(
        F.get(F.lit([check.name for check in checks]), "test"), F.lit(0), F.lit(1)
    )


def compute_check_metrics(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return ``test_name``, ``rows_tested``, ``failures`` and ``passed`` for every check, including passing ones."""
    metric_exprs = {
        check.name: F.array(F.count_if(check.in_scope()), check.failures())
        for check in checks
    }
    metrics = aggregate_to_rows(df, metric_exprs, "test_name", "found")
    # Spark cannot infer the metric type when there are no checks.
    typed_metrics = metrics.withColumn("found", F.col("found").cast("array<long>"))
    results = typed_metrics.selectExpr(
        "test_name", "found[0] AS rows_tested", "found[1] AS failures"
    )
    group_checks = [check for check in checks if isinstance(check, GroupCheck)]
    if group_checks:
        results = sum_by(
            [results.union(_failing_groups(df, group_checks))], ["test_name"]
        )
    return results.withColumn("passed", F.col("failures") == 0)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    return compute_check_metrics(df, checks).drop("rows_tested")


def _failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    predicates = [check.counted() for check in checks]
    violations = (
        F.when(
            predicate,
            F.array(F.lit(check.name), F.col(check.columns[0]).cast("string")),
        )
        for predicate, check in zip(predicates, checks)
    )
    failing = df.filter(reduce(or_, predicates)).withColumn(
        "found", F.explode(F.array_compact(F.array(*violations)))
    )
    return failing.selectExpr(
        "found[0] AS test_name", "found[1] AS bad_value", "* EXCEPT (found)"
    )


def failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the full rows that fail one or more checks, once per check, with ``test_name`` and ``bad_value``.

    A uniqueness check returns every row with a duplicate key, with a null ``bad_value``. A failed
    table-level check returns a single row with the observed value and nulls in the source columns.
    """
    row_checks = [
        check for check in checks if not isinstance(check, (Unique, TableCheck))
    ]
    failure_dfs = [_failing_rows(df, row_checks)] if row_checks else []
    for check in checks:
        name = F.lit(check.name).alias("test_name")
        null_value = F.lit(None).cast("string").alias("bad_value")
        if isinstance(check, Unique):
            candidates = df.filter(check.counted())
            key = sorted(set(check.columns))
            duplicate_keys = materialize(
                candidates.groupBy(*key).count().filter("count > 1").drop("count")
            )
            failure_dfs.append(
                lookup_join(candidates, duplicate_keys, key, "left_semi").select(
                    name, null_value, "*"
                )
            )
        elif isinstance(check, TableCheck):
            metrics = df.agg(
                name,
                check.finding().alias("bad_value"),
                check.failures().alias("failures"),
            )
            failure_dfs.append(metrics.filter("failures > 0").drop("failures"))
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [*failure_dfs, df.limit(0)],
    )
