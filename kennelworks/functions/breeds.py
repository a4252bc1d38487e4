"""Standardize free-text breed names."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# This coat color appears in hound breed names. Its slash must not be parsed as a crossbreed delimiter.
BLACK_AND_TAN = "Black/Tan"
BLACK_AND_TAN_CLEANED = "Black-Tan"

# (required lowercase substrings, canonical name) pairs. The first match wins.
BREED_ALIASES = (
    (("american pit bull terrier", "mix"), "Pit Bull Mix"),
    (("american pit bull terrier",), "Pit Bull"),
    (("queensland heeler", "mix"), "Australian Cattle Dog Mix"),
    (("queensland heeler",), "Australian Cattle Dog"),
    (("oriental sh mix",), "Oriental Shorthair Mix"),
)

_RULES_TYPE = "array<struct<rule_id: bigint, animal_type: string, needles: array<string>, canonical: string>>"


def clean_breed(breed: Column) -> Column:
    """Replace 'Black/Tan' with 'Black-Tan' so that any remaining slash is a crossbreed delimiter."""
    return F.replace(breed, F.lit(BLACK_AND_TAN), F.lit(BLACK_AND_TAN_CLEANED))


def standardize_breed(
    breed: Column, aliases: Sequence[tuple[Sequence[str], str]] = BREED_ALIASES
) -> Column:
    """Map a cleaned crossbreed to '<first breed> Mix' and an alias to its canonical name; leave others as is."""
    breed_lower = F.lower(breed)
    case_expr = F.when(
        breed.contains("/"), F.concat(F.substring_index(breed, "/", 1), F.lit(" Mix"))
    )
    for substrings, canonical_name in aliases:
        case_expr = case_expr.when(
            reduce(and_, map(breed_lower.contains, substrings)), canonical_name
        )
    return case_expr.otherwise(breed)


def first_matching_rule(
    animal_type: Column, breed: Column, rules: Sequence[Mapping]
) -> Column:
    """Return the first matching rule as a struct, or null if none matches or the breed is null.

    A rule matches if its ``animal_type`` is null or equal to the input, and the breed contains all of
    its ``needles``. These are case-insensitive literal substrings; null entries are ignored.
    """

    def matches_rule(rule: Column) -> Column:
        has_all = F.forall(
            rule["needles"],
            lambda substr: substr.isNull() | F.lower(breed).contains(F.lower(substr)),
        )
        return (
            rule["animal_type"].isNull() | (rule["animal_type"] == animal_type)
        ) & has_all

    # A single literal adds only one node to the query plan, regardless of the number of rules.
    rules_array = F.from_json(F.lit(json.dumps(rules)), _RULES_TYPE)
    return F.when(breed.isNotNull(), F.get(F.filter(rules_array, matches_rule), 0))
