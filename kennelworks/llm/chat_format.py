"""Lossless ChatML formatting of conversations, with a loss mask for training.

A turn is serialized as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. To prevent
special token injection, an extra backslash is inserted wherever ``<`` is followed by zero or more
backslashes and then ``|``. This escaping is reversible and leaves all other text unchanged. Roles are
URL-encoded. Only built-in Spark functions are used.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kennelworks.llm.reply_trees import select_best_paths

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Fixed-width character encoding. Decoding strips one leading byte order mark.
_WIDE = "UTF-32"
_WIDE_BYTES = 4
_WIDE_MARK = codecs.BOM_UTF32_BE


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def format_conversations(
    messages_df: DataFrame,
    max_branches: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each path returned by `select_best_paths`; see that function for malformed tree handling.

    Returns one row per path: ``conv_id``, ``branch``, ``path_score``, ``message_ids``, the ``formatted`` text
    and ``loss_spans``. Each span is the zero-based ``start`` and ``length``, in characters, of a message body
    whose role is in ``loss_roles``. Null roles and texts become empty strings. Nothing is truncated, so each
    path must fit in one row.
    """
    path_keys = ["conv_id", "branch", "path_score"]
    turns_df = select_best_paths(messages_df, max_branches).withColumns(
        {
            "head": F.concat(
                F.lit(TURN_START),
                F.url_encode(F.coalesce("role", F.lit(""))),
                F.lit("\n"),
            ),
            "body": escape(F.coalesce("text", F.lit(""))),
        }
    )
    window = (
        Window.partitionBy(*path_keys)
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    body_length = F.length("body")
    body_end = F.sum(F.length("head") + body_length + len(TURN_END)).over(window) - len(
        TURN_END
    )
    span = F.struct(
        (body_end - body_length).cast("int").alias("start"), body_length.alias("length")
    )
    turn = F.struct(
        "depth",
        "message_id",
        F.concat("head", "body", F.lit(TURN_END)).alias("written"),
        F.when(F.col("role").isin(list(loss_roles)), span).alias("span"),
    )
    paths_df = (
        turns_df.withColumn("turn", turn)
        .groupBy(*path_keys)
        .agg(F.expr("sort_array(collect_list(turn)) AS turns"))
    )
    return paths_df.selectExpr(
        *path_keys,
        "turns.message_id AS message_ids",
        "array_join(turns.written, '') AS formatted",
        "array_compact(turns.span) AS loss_spans",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (``role``, ``text``) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        header, body = (F.split(turn, "\n", 2)[index] for index in (0, 1))
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the original, unescaped text of each loss span.

    Spark resolves a character offset by scanning from the start of the string, so slicing every span of
    a long conversation would take quadratic time. Spans are sliced from a fixed-width encoding instead.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substr(
            utf32, span["start"] * _WIDE_BYTES + 1, span["length"] * _WIDE_BYTES
        )
        return unescape(F.decode(F.concat(F.lit(_WIDE_MARK), span_bytes), _WIDE))

    # Bind the encoded text to a lambda variable so it is evaluated once rather than per span.
    encoded = F.array(F.encode(formatted, _WIDE))
    return F.flatten(
        F.transform(
            encoded,
            lambda utf32: F.transform(
                loss_spans, lambda span: extract_span(utf32, span)
            ),
        )
    )
