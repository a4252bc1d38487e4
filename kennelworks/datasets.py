"""Intake and outcome dataset definitions and their shared constants."""

from __future__ import annotations

from dataclasses import dataclass

COMPANION_TYPES = ("Dog", "Cat")

# Only this outcome counts as an adoption; 'Rto-Adopt' is a return to the owner.
ADOPTION = "Adoption"

# Inclusive threshold for a long stay: roughly the 95th percentile of length of stay.
LONG_STAY_DAYS = 70

DERIVED_COLUMNS = ("breed_cleaned", "age_in_days", "breed_standardized", "age_group")


@dataclass(frozen=True)
class Dataset:
    """Column names, table names and validation rules for one record type, from raw to silver."""

    name: str
    event: str
    raw_columns: tuple[str, ...]
    # (raw name, cleaned name) pairs for the timestamp columns that are converted to dates.
    time_columns: tuple[tuple[str, str], ...]
    times_have_fraction: bool
    listed_types: tuple[str, ...]

    @property
    def copied_columns(self) -> tuple[str, ...]:
        """Raw columns that pass through cleaning unchanged: all those before ``datetime``."""
        return self.raw_columns[: self.raw_columns.index("datetime")]

    @property
    def date_columns(self) -> tuple[str, ...]:
        return tuple(cleaned_name for _, cleaned_name in self.time_columns)

    @property
    def identity_columns(self) -> tuple[str, ...]:
        """Cleaned columns that form the deduplication key and fully determine the derived columns."""
        return self.copied_columns + self.date_columns

    @property
    def silver_columns(self) -> tuple[str, ...]:
        return self.copied_columns + DERIVED_COLUMNS + self.date_columns

    @property
    def feed_types(self) -> dict[str, str]:
        """Streaming feed schema, as a mapping of column names to Spark types."""
        return {"record_id": "bigint", "received_at": "timestamp_ntz"} | dict.fromkeys(
            self.raw_columns, "string"
        )

    @property
    def age_column(self) -> str:
        return f"age_upon_{self.event}"

    @property
    def type_column(self) -> str:
        return f"{self.event}_type"

    @property
    def date_column(self) -> str:
        return f"{self.event}_date"

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def feed_table(self) -> str:
        return f"{self.event}_feed"

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"

    @property
    def malformed_table(self) -> str:
        """Quarantine table for CSV records that do not match their file's header."""
        return f"malformed_{self.name}"

    @property
    def rejected_table(self) -> str:
        """Quarantine table for raw rows that cannot be parsed during cleaning."""
        return f"rejected_{self.name}"


INTAKES = Dataset(
    name="intakes",
    event="intake",
    raw_columns=(
        "animal_id",
        "animal_type",
        "intake_type",
        "intake_condition",
        "sex_upon_intake",
        "age_upon_intake",
        "found_location",
        "color",
        "name",
        "breed",
        "datetime",
        "datetime2",
    ),
    time_columns=(("datetime", "intake_date"),),
    times_have_fraction=True,
    # Accepted values for intake_type.
    listed_types=(
        "Stray",
        "Owner Surrender",
        "Public Assist",
        "Wildlife",
        "Euthanasia Request",
    ),
)

OUTCOMES = Dataset(
    name="outcomes",
    event="outcome",
    raw_columns=(
        "animal_id",
        "animal_type",
        "outcome_type",
        "outcome_subtype",
        "sex_upon_outcome",
        "age_upon_outcome",
        "name",
        "color",
        "breed",
        "datetime",
        "date_of_birth",
        "monthyear",
    ),
    time_columns=(("datetime", "outcome_date"), ("date_of_birth", "date_of_birth")),
    times_have_fraction=False,
    # Accepted values for outcome_type.
    listed_types=(
        "Adoption",
        "Transfer",
        "Return to Owner",
        "Euthanasia",
        "Died",
        "Disposal",
        "Rto-Adopt",
        "Missing",
        "Relocate",
    ),
)

DATASETS = (INTAKES, OUTCOMES)
