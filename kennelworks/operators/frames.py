"""Small helpers for combining and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType


def aggregate(
    rows: DataFrame, by: Sequence[str | Column] = (), /, **agg_exprs: str
) -> DataFrame:
    """Group rows and compute one column per keyword argument, each a SQL aggregate expression."""
    return rows.groupBy(*by).agg(
        *(F.expr(f"{expr} AS `{name}`") for name, expr in agg_exprs.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def labelled_union(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending a column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def aggregate_to_rows(
    rows: DataFrame, agg_exprs: Mapping[str, Column], name_col: str, value_col: str
) -> DataFrame:
    """Compute aggregates of the same type in a single pass and unpivot them to one row each."""
    entries = F.create_map(
        *(entry for name, expr in agg_exprs.items() for entry in (F.lit(name), expr))
    )
    return rows.agg(entries.alias("entries")).select(
        F.explode("entries").alias(name_col, value_col)
    )


def sum_by(dfs: Iterable[DataFrame], key: Sequence[str]) -> DataFrame:
    """Union the DataFrames and sum all non-key columns by ``key``. Nulls in the key compare equal."""
    combined = union_all(dfs)
    return aggregate(
        combined,
        key,
        **{name: f"sum(`{name}`)" for name in combined.columns if name not in key},
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    schema = DataType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
