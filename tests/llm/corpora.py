"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.operators.frames import literal_table

Document = tuple[int | None, str | None]

ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPACED_WORD = r"[^\x20\x09-\x0D]+"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, or that need quoting.
CLASHING_NAMES = (
    "key",
    "others",
    "position",
    "rank",
    "score",
    "size",
    "count",
    "text_sha256",
    "maybe_repeated",
    "found",
    "digest",
    "shard",
    "slot",
    "record",
    "length",
    "start",
    "_place",
    "_word",
    "a.b",
)


def split_words(text: str | None, pattern: str = ALPHANUMERIC_WORD) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def random_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = ("ka", "mo", "ré", "vu", "zi", "ne", "pa", "ül", "go", "fe")
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with random word-level edits applied."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(2) or words[index : index + 1] * 2
    return " ".join(words)


def edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return documents with null, empty, blank, unusual and very long texts, duplicate rows, a duplicate id and null ids."""
    texts = [
        None,
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "One two",
        "İ ẞ É é 漢字 😀 a\0b \x1c",
        "ab " * 400,
        "a" * 3000,
        random_text(1, 60_000),
    ]
    duplicates = [(first_id - 1, random_text(2, 80))] * 3 + [
        (first_id - 1, random_text(3, 80))
    ]
    return [
        *enumerate(texts, first_id),
        *duplicates,
        (None, random_text(4, 60)),
        (None, random_text(2, 80)),
        (None, None),
        (-5, "Low id"),
    ]


def make_documents_df(
    spark: SparkSession, documents: Iterable[Document], partitions: int = 3
) -> DataFrame:
    return literal_table(spark, documents, "doc_id long, text string").coalesce(
        partitions
    )


def with_clashing_columns(
    df: DataFrame, names: Sequence[str] = CLASHING_NAMES
) -> DataFrame:
    return df.select(
        *(F.lit(f"my {name}").alias(name) for name in names),
        F.lit(None).cast("int").alias("gap"),
        "*",
    )


def assert_columns_preserved(result: DataFrame, input_df: DataFrame) -> list[Document]:
    """Assert that the columns added by `with_clashing_columns` are unchanged, and return the result's documents."""
    assert result.dtypes == input_df.dtypes
    rows = result.collect()
    assert all(
        row[:-2] == (*(f"my {name}" for name in CLASHING_NAMES), None) for row in rows
    )
    return [row[-2:] for row in rows]
