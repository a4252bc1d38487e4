"""Parse free-text ages such as '3 weeks' and bucket ages into life stages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from kennelworks.datasets import COMPANION_TYPES

# Conversion factors are approximate, so '12 months' is less than '1 year'.
DAYS_PER_UNIT = {"year": 365, "month": 30, "week": 7, "day": 1}

# Life stages for dogs and cats, with the minimum age in days for each stage after the first.
FIRST_LIFE_STAGE = {"Dog": "Puppy", "Cat": "Kitten"}
LIFE_STAGE_START_DAYS = {"Young": 365, "Adult": 1095, "Senior": 2920}
LIFE_STAGES = (*FIRST_LIFE_STAGE.values(), *LIFE_STAGE_START_DAYS)

# The first two tokens of an age. The six-digit limit prevents integer overflow when converting years to days.
_COUNT_PATTERN = r"[+-]?\d{1,6} "
_UNIT_PATTERN = rf"(?i)({'|'.join(DAYS_PER_UNIT)})s?(?: |\z)"


def _map_lookup(mapping: Mapping[str, str | int], key: Column) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(entry) for pair in mapping.items() for entry in pair)), key
    )


def age_in_days(text: Column) -> Column:
    """Convert an age string to days. Return null if it lacks an integer count or a known unit."""
    unit = F.lower(F.regexp_extract(text, f"^{_COUNT_PATTERN}{_UNIT_PATTERN}", 1))
    return _map_lookup(DAYS_PER_UNIT, unit) * F.substring_index(text, " ", 1).try_cast(
        "int"
    )


def is_malformed_age(text: Column) -> Column:
    """Return whether an age has a known unit but an invalid count, e.g. 'two years'. Never null."""
    return text.isNotNull() & text.rlike(f"^(?!{_COUNT_PATTERN})[^ ]*+ {_UNIT_PATTERN}")


def age_status(text: Column) -> Column:
    """Return the parse status: 'parsed', 'unreadable' (record is rejected) or 'no_unit' (age unknown)."""
    return (
        F.when(age_in_days(text).isNotNull(), "parsed")
        .when(is_malformed_age(text), "unreadable")
        .otherwise("no_unit")
    )


def life_stage(animal_type: Column, age_days: Column) -> Column:
    """Return the life stage of a dog or cat, or null for other animals and unknown ages."""
    stage = _map_lookup(FIRST_LIFE_STAGE, animal_type)
    for name, min_days in LIFE_STAGE_START_DAYS.items():
        stage = F.when(age_days >= min_days, name).otherwise(stage)
    return F.when(animal_type.isin(*COMPANION_TYPES) & age_days.isNotNull(), stage)
