"""Exact distributions of integer columns with a bounded range, such as durations in days."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennelworks.functions.numbers import integer_divide
from kennelworks.operators.frames import aggregate, literal_table


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Count values in ``bins`` equal-width bins between the minimum and maximum, including empty bins.

    Returns ``bin_index``, both edges, ``label`` (the lower edge, rounded half to even) and ``count``.
    Only the last bin includes its upper edge. Binning uses integer arithmetic to avoid rounding errors
    at the edges. A constant column uses a range of width 1 around its value; empty input uses 0 to 1.
    """
    values = df.select(column).dropna()
    min_value, max_value = values.agg(F.min(column), F.max(column)).first()
    # Scale the range by 2 so that its bounds are always integers.
    if min_value is None:
        low, span = 0, 2
    elif min_value == max_value:
        low, span = 2 * min_value - 1, 2
    else:
        low, span = 2 * min_value, 2 * (max_value - min_value)

    edges = [(low + Fraction(span * index, bins)) / 2 for index in range(bins + 1)]
    bins_df = literal_table(
        df.sparkSession,
        [
            (index, float(edges[index]), float(edges[index + 1]), round(edges[index]))
            for index in range(bins)
        ],
        "bin_index int, lower_edge double, upper_edge double, label int",
    )
    index = integer_divide((F.col(column).cast("long") * 2 - low) * bins, F.lit(span))
    counts = aggregate(
        values,
        [F.least(index, F.lit(bins - 1)).cast("int").alias("bin_index")],
        count="count(*)",
    )
    return bins_df.join(counts, "bin_index", "left").fillna({"count": 0})
