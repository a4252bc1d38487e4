"""Connected components of items that are transitively linked by shared keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennelworks.operators.joins import lookup_join
from kennelworks.storage import materialize


def build_star_edges(
    members: DataFrame, item_column: str, key: Sequence[str]
) -> DataFrame:
    """Build edges (``a``, ``b``) from each item to the smallest item with the same key.

    Each row of ``members`` holds an item and a non-null key. A key with n items produces
    n - 1 edges, which give the same connectivity as all n * (n - 1) / 2 pairs.
    """
    bounds = members.groupBy(*key).agg(
        F.min(item_column).alias("b"), F.max(item_column).alias("largest")
    )
    centres = materialize(bounds.filter("b <> largest").drop("largest"))
    return (
        lookup_join(members, centres, key)
        .select(F.col(item_column).alias("a"), "b")
        .filter("a <> b")
        .distinct()
    )


def _choose_parents(edges: DataFrame, iteration: int) -> DataFrame:
    """Choose each vertex's parent as the minimum of itself and its neighbours.

    The first iteration uses the natural ordering, which collapses every star at once. Later
    iterations randomize the order by hash, so even a sorted chain shrinks by a constant factor.
    """
    pairs = edges.selectExpr("stack(2, a, b, b, a) AS (item, neighbour)")
    if iteration == 0:
        return pairs.groupBy("item").agg(
            F.min(F.least("item", "neighbour")).alias("parent")
        )
    src, dst = (
        F.expr(f"struct(xxhash64({iteration}, {name}) AS rank, {name} AS id)")
        for name in pairs.columns
    )
    return pairs.groupBy("item").agg(F.min(F.least(src, dst))["id"].alias("parent"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex in ``edges`` (distinct ``a``, ``b``) with a representative of its component.

    Returns a materialized DataFrame of ``item`` and ``component``. Each iteration merges vertices into
    their parents and keeps only the edges between different parents, so no edges remain after a
    logarithmic number of iterations (randomized contraction; Bögeholz, Brand and Todor, ICDE 2020).
    Every iteration is written to shared storage, so losing an executor recomputes at most one.
    """
    edges = materialize(edges)
    levels: list[DataFrame] = []
    while True:
        parents = materialize(_choose_parents(edges, len(levels)))
        levels.append(parents)
        contracted = lookup_join(edges, parents.toDF("a", "parent_a"), ["a"])
        contracted = lookup_join(
            contracted, parents.toDF("b", "parent_b"), ["b"]
        ).filter("parent_a <> parent_b")
        edges = materialize(
            contracted.selectExpr(
                "greatest(parent_a, parent_b) AS a", "least(parent_a, parent_b) AS b"
            ).distinct()
        )
        if edges.isEmpty():
            break

    # Propagate labels back down the levels. A parent absent from the next level is its own label.
    labels = levels.pop().toDF("item", "component")
    for parents in reversed(levels):
        resolved = lookup_join(
            parents, labels.toDF("parent", "component"), ["parent"], "left"
        )
        labels = materialize(
            resolved.selectExpr("item", "coalesce(component, parent) AS component")
        )
    return labels
