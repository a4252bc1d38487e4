"""Cluster breed spellings connected by single-character edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.operators.components import connected_components, build_star_edges
from kennelworks.operators.frames import aggregate
from kennelworks.operators.joins import lookup_join
from kennelworks.plans.breeds.standardization import raw_breed_counts
from kennelworks.session import shuffle_partitions
from kennelworks.shelter import Shelter, Source
from kennelworks.storage import materialize

# In shorter names, a single edit often produces a different breed.
MIN_LINKED_LENGTH = 8


def _filter_by_similar_length(spellings: DataFrame) -> DataFrame:
    """Keep spellings whose length is within 1 of another spelling's. No others can match at edit distance 1."""
    candidate_lengths = spellings.selectExpr(
        "explode(sequence(length(spelling) - 1, length(spelling) + 1)) AS size"
    )
    shared_lengths = materialize(
        candidate_lengths.groupBy("size").count().filter("count > 1").drop("count")
    )
    return lookup_join(
        spellings.withColumn("size", F.length("spelling")),
        shared_lengths,
        ["size"],
        "left_semi",
    )


def single_edit_patterns(spellings: DataFrame) -> DataFrame:
    """Generate wildcard patterns per ``item``. Two spellings share one exactly when their edit distance is 1.

    A pattern is the text with one wildcard, either replacing a character or inserted. A shared
    pattern implies a single substitution or insertion, so no pairwise comparison is needed.

    Each pattern is a 128-bit XOR of character hashes. Characters before the wildcard are hashed with
    their position from the start, and those after it with their position from the end. Cumulative XORs
    compute all of a spelling's patterns in time linear in its length.
    """
    # Repartition first because each row explodes into dozens. The appended space is an end-of-string sentinel.
    repartitioned = _filter_by_similar_length(spellings).repartition(
        shuffle_partitions(spellings.sparkSession), "item"
    )
    characters = repartitioned.selectExpr(
        "item", "size", "posexplode(split(spelling || ' ', '')) AS (place, letter)"
    )

    def build_hash64_expr(seed: int, gap_width: int) -> str:
        forward_hash = f"xxhash64({seed}, place, letter)"
        backward_hash = f"xxhash64({seed}, place - size - 1, letter)"
        running_xor = f"bit_xor({forward_hash} ^ {backward_hash}) OVER (PARTITION BY item ORDER BY place ROWS UNBOUNDED PRECEDING)"
        substitution_hash = f"bit_xor({backward_hash}) OVER (PARTITION BY item) ^ {running_xor} ^ {forward_hash}"
        return (
            substitution_hash if gap_width else f"{substitution_hash} ^ {backward_hash}"
        )

    pattern_exprs = (
        f"struct({build_hash64_expr(1, width)} AS high, {build_hash64_expr(2, width)} AS low) AS gap_{width}"
        for width in (0, 1)
    )
    patterns = characters.selectExpr("item", "place = size AS at_end", *pattern_exprs)
    return patterns.selectExpr(
        "item", "explode(IF(at_end, array(gap_0), array(gap_0, gap_1))) AS pattern"
    )


def breed_spelling_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster spellings connected by chains of single edits, and propose each cluster's most frequent spelling.

    A spelling is a trimmed, lowercased breed, and an edit is a one-character insertion, deletion or
    substitution. Returns one row per spelling; short or unmatched spellings map to themselves.
    """
    breed_counts = raw_breed_counts(Shelter.at(spark, source)).filter(
        "breed IS NOT NULL"
    )
    spelling_counts = aggregate(
        breed_counts,
        [F.expr("lower(trim(breed)) AS spelling")],
        row_count="sum(row_count)",
    )
    spellings = materialize(
        spelling_counts.withColumn("item", F.monotonically_increasing_id())
    )

    patterns = single_edit_patterns(
        spellings.filter(F.length("spelling") >= MIN_LINKED_LENGTH)
    )
    components = connected_components(build_star_edges(patterns, "item", ["pattern"]))
    clustered = lookup_join(spellings, components, ["item"], "left").withColumn(
        "component", F.coalesce("component", "item")
    )
    cluster_stats = materialize(
        aggregate(
            clustered,
            ["component"],
            proposed="min_by(spelling, struct(-row_count, spelling))",
            cluster_size="count(*)",
        )
    )
    return lookup_join(clustered, cluster_stats, ["component"]).drop(
        "item", "component"
    )
