"""Date and timestamp parsing and arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_FRACTION_PATTERN = r"\.\d{1,6}"


def date_part(text: Column) -> Column:
    """Extract the date from a timestamp string with a validated format. The cast stops at the 'T'."""
    return text.try_cast("date")


def parse_date_prefix(text: Column) -> Column:
    """Parse a leading yyyy-MM-dd date, ignoring any suffix. Return null if it is missing or invalid."""
    return F.when(text.rlike(_DATE_PATTERN), date_part(F.substring(text, 1, 10)))


def is_malformed_timestamp(text: Column, *, fraction: bool) -> Column:
    """Return whether a string is non-null and not a valid yyyy-MM-ddTHH:mm:ss timestamp. Never null.

    With ``fraction``, the seconds must be followed by a dot and one to six digits.
    """
    pattern = (
        _DATE_PATTERN + _TIME_PATTERN + (_FRACTION_PATTERN if fraction else "") + r"\z"
    )
    return F.when(text.rlike(pattern), date_part(text).isNull()).otherwise(
        text.isNotNull()
    )


def parse_timestamp_ntz(text: Column) -> Column:
    """Cast a timestamp string with a validated format to ``timestamp_ntz``."""
    return text.try_cast("timestamp_ntz")


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours between two ``timestamp_ntz`` values with microsecond precision, ignoring DST."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600


def truncate_to_month(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return the months since year 0. Subtracting two values gives the number of month boundaries crossed."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month with the given ``month_number``."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    )


def months_spanned(date: Column | str) -> Column:
    """Aggregate dates into the inclusive count of calendar months they span, or null if there are no dates."""
    return month_number(F.max(date)) - month_number(F.min(date)) + 1
