"""Convert reply trees into conversations by selecting the best root-to-leaf paths.

``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Ancestors are found
by pointer jumping: each self-join doubles the distance covered towards the root, so a thread of n replies
takes log2(n) joins. The joins shuffle only ids and sums, and every iteration is materialized, so losing an
executor recomputes at most one. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennelworks.llm.corpus import store
from kennelworks.operators.joins import null_safe_join, lookup_join
from kennelworks.operators.ranking import add_row_numbers, top_n_per_group

_MESSAGE_KEY = ["conv_id", "message_id"]


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert flat logs (``conv_id``, ``turn``, ``role``, ``text``) to trees where each row replies to the previous one.

    Turn numbers may have gaps, and nulls sort last. Rows with the same turn, including duplicates, are all kept
    and ordered by role and text. Row numbering is distributed, so no log has to go through a single task.
    """
    sort_cols = ["conv_id", *map(F.asc_nulls_last, ("turn", "role", "text"))]
    numbered = add_row_numbers(
        turns.select("conv_id", "turn", "role", "text"), sort_cols
    )
    # The parent id of a log's first row falls outside that conversation, which makes the row a root.
    return numbered.selectExpr(
        "conv_id",
        "position AS message_id",
        "position - 1 AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def _parent_pointers(messages: DataFrame) -> DataFrame:
    """Return one row per message with its initial ``total`` and ``depth``, and ``up`` (its parent, if that exists)."""
    first_variant = F.expr("min(struct(variant, parent_id, score))").alias("first")
    nodes = store(
        messages.groupBy(*_MESSAGE_KEY)
        .agg(first_variant)
        .select(*_MESSAGE_KEY, "first.*")
    )
    parent_lookup = nodes.selectExpr(
        "conv_id", "message_id AS parent_id", "message_id AS up"
    )
    with_parents = lookup_join(nodes, parent_lookup, ["conv_id", "parent_id"], "left")
    return store(
        with_parents.selectExpr(*_MESSAGE_KEY, "up", "1L AS depth", "score AS total")
    )


def _build_ancestor_tables(parent_pointers: DataFrame) -> list[DataFrame]:
    """Build one table per level k, where ``up`` is the 2^k-th ancestor (null past the root) and sums cover that path."""
    levels, prev_unresolved = [parent_pointers], None
    # Every iteration resolves at least one message to its root, unless only cycles remain.
    while (num_unresolved := levels[-1].filter("up IS NOT NULL").count()) not in (
        0,
        prev_unresolved,
    ):
        ancestors = levels[-1].selectExpr(
            "conv_id", "message_id AS up", "struct(up, depth, total) AS above"
        )
        doubled = lookup_join(
            levels[-1].filter("up IS NOT NULL"), ancestors, ["conv_id", "up"]
        ).selectExpr(
            *_MESSAGE_KEY,
            "above.up",
            "depth + above.depth AS depth",
            "total + above.total AS total",
        )
        prev_unresolved = num_unresolved
        levels.append(
            store(
                levels[-1].filter("up IS NULL").unionByName(doubled).hint("rebalance")
            )
        )
    return levels


def select_best_paths(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's top ``max_branches`` root-to-leaf paths; None keeps every path.

    Returns one row per path and message: ``conv_id``, ``branch`` (one-based), ``path_score``, ``depth``
    (one-based), ``message_id``, ``role`` and ``text``. Paths are ranked by highest mean score, then by
    greatest length, then by smallest leaf id.

    A null or NaN score is treated as 0. A message whose parent is null or missing is a root. Messages with a
    null id, and those in or descended from a cycle, are excluded. Rows with the same ids are deduplicated by
    content hash. A null ``conv_id`` is treated as a regular conversation. Roles and texts pass through
    unchanged, including nulls. Other columns are ignored. Empty input gives an empty result.
    """
    messages = messages.filter("message_id IS NOT NULL").selectExpr(
        *_MESSAGE_KEY,
        "parent_id",
        "role",
        "text",
        "nanvl(coalesce(double(score), 0D), 0D) AS score",
        "xxhash64(parent_id, role IS NULL, role, text, score) AS variant",
    )
    levels = _build_ancestor_tables(_parent_pointers(messages))
    parents = (
        levels[0]
        .filter("up IS NOT NULL")
        .selectExpr("conv_id", "up AS message_id")
        .distinct()
    )
    leaves = null_safe_join(
        levels[-1].filter("up IS NULL"), parents, _MESSAGE_KEY, "left_anti"
    )
    leaves = leaves.withColumn("path_score", F.expr("total / depth"))
    sort_cols = [F.desc("path_score"), F.desc("depth"), "message_id"]
    if max_branches is None:
        ranked = add_row_numbers(leaves, ["conv_id", *sort_cols])
        first_positions = store(
            ranked.groupBy("conv_id").agg(F.min("position").alias("first"))
        )
        selected_leaves = lookup_join(ranked, first_positions, ["conv_id"]).withColumn(
            "branch", F.expr("position - first + 1")
        )
    else:
        selected_leaves = top_n_per_group(
            leaves, ["conv_id"], sort_cols, max_branches, "branch"
        )

    # Every distance from the leaf is a unique sum of distinct powers of two, so each message is visited once.
    path_nodes = selected_leaves.selectExpr(
        "conv_id", "bigint(branch) AS branch", "path_score", "depth", "message_id"
    )
    for power, level in reversed(list(enumerate(levels[:-1]))):
        ancestors = level.filter("up IS NOT NULL").select(*_MESSAGE_KEY, "up")
        path_nodes = (
            null_safe_join(path_nodes, ancestors, _MESSAGE_KEY, "left")
            .selectExpr(
                "conv_id",
                "branch",
                "path_score",
                f"stack(2, depth, message_id, depth - {2**power}L, up) AS (depth, message_id)",
            )
            .filter("message_id IS NOT NULL")
        )
    # Deduplicate and join on the same key, so the join reuses the partitioning instead of reshuffling the texts.
    join_key = F.struct(*_MESSAGE_KEY).alias("message")
    contents = top_n_per_group(
        messages.select(join_key, "variant", "role", "text"),
        ["message"],
        ["variant"],
        1,
    )
    return (
        path_nodes.select("*", join_key)
        .join(contents.select("message", "role", "text"), "message")
        .drop("message")
    )
