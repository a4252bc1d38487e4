"""Define each model's inputs, transformation and data tests."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennelworks.datasets import DATASETS, INTAKES, LONG_STAY_DAYS, OUTCOMES, Dataset
from kennelworks.functions.ages import LIFE_STAGES
from kennelworks.operators import metrics
from kennelworks.operators.checks import (
    AcceptedValues,
    Between,
    Check,
    InSet,
    NoMonthGaps,
    NotNull,
    RowCount,
    Unique,
)
from kennelworks.operators.cleaning import clean, clean_or_reject, unpack_rejected
from kennelworks.operators.pairing import STAY_KEY, pair_stays
from kennelworks.shelter import STAYS_TABLE
from kennelworks.warehouse import Warehouse

# The tag for tests that apply only to a full load, and the expected row count range of a full load.
FULL_DATA = "full_data"
FULL_LOAD_ROWS = (70_000, 85_000)


@dataclass(frozen=True)
class Model:
    """A table produced by calling ``build`` with the tables named in ``inputs``, in that order."""

    name: str
    layer: str
    description: str
    inputs: Sequence[str]
    build: Callable[..., DataFrame]
    checks: Sequence[Check]

    def store(self, warehouse: Warehouse, *inputs: DataFrame) -> DataFrame:
        """Build the model, overwrite its table, and return the stored table."""
        return warehouse.replace(self.name, self.build(*inputs))


@dataclass(frozen=True)
class CleanedModel(Model):
    """A cleaned table whose rejected rows are captured in the same pass over the raw data."""

    dataset: Dataset

    def store(self, warehouse: Warehouse, *inputs: DataFrame) -> DataFrame:
        flagged_df = clean_or_reject(*inputs, self.dataset)
        with warehouse.staging(
            flagged_df, F.expr("IF(rejection IS NULL, 'clean', 'rejected')")
        ) as staged:
            rejected_df = unpack_rejected(
                staged.rows.filter("part = 'rejected'"), self.dataset
            )
            warehouse.replace(self.dataset.rejected_table, rejected_df)
            return warehouse.replace(
                self.name, staged.part("clean", self.dataset.silver_columns)
            )


def _not_null(*columns: str) -> list[Check]:
    return [NotNull(f"{column}_not_null", [column]) for column in columns]


def _min_value_check(column: str, min_value: int) -> Check:
    return Between(f"{column}_min", [column], low=min_value)


def _silver_model(dataset: Dataset) -> Model:
    return CleanedModel(
        name=dataset.silver_table,
        layer="silver",
        description=f"Typed and standardized {dataset.name}: one row per distinct readable record, to the day.",
        inputs=[dataset.bronze_table],
        build=partial(clean, dataset=dataset),
        checks=[
            RowCount("row_count", [], *FULL_LOAD_ROWS, tag=FULL_DATA),
            *_not_null("animal_id"),
            AcceptedValues(
                "type_accepted", [dataset.type_column], dataset.listed_types
            ),
            _min_value_check("age_in_days", 0),
            InSet("age_group_in_set", ["age_group"], LIFE_STAGES),
        ],
        dataset=dataset,
    )


SILVER = {dataset: _silver_model(dataset) for dataset in DATASETS}

STAYS = Model(
    name=STAYS_TABLE,
    layer="intermediate",
    description="Intakes paired with their outcomes: one row per completed stay.",
    inputs=[INTAKES.silver_table, OUTCOMES.silver_table],
    build=pair_stays,
    checks=[
        Unique("grain_unique", STAY_KEY),
        _min_value_check("length_of_stay", 0),
        *_not_null("animal_id", "intake_date", "outcome_date"),
        AcceptedValues(
            "outcome_type_accepted", ["outcome_type"], OUTCOMES.listed_types
        ),
    ],
)

ADOPTION_METRICS = Model(
    name="gold_adoption_metrics",
    layer="gold",
    description="Adoption rate and wait: one row per dog or cat breed with at least ten stays.",
    inputs=[STAYS.name],
    build=lambda stays_df: metrics.adoption_metrics(metrics.adoption_totals(stays_df)),
    checks=[
        _min_value_check("total_stays", metrics.MIN_SEGMENT_STAYS),
        Between("adoption_rate_range", ["adoption_rate"], 0, 1),
    ],
)

LONG_STAYS = Model(
    name="gold_long_stay_animals",
    layer="gold",
    description="Stays of 70 days or more: one row per such completed stay.",
    inputs=[STAYS.name],
    build=metrics.long_stays,
    checks=[_min_value_check("length_of_stay", LONG_STAY_DAYS)],
)

# Capacity counts every event, including unpaired ones, so it reads the silver tables instead of the stays.
CAPACITY_TRENDS = Model(
    name="gold_capacity_trends",
    layer="gold",
    description="Intakes, outcomes and net change: one row per month with an event.",
    inputs=[INTAKES.silver_table, OUTCOMES.silver_table],
    build=metrics.monthly_flow,
    checks=[
        *_not_null("month", "intakes", "outcomes", "net_flow", "cumulative_net_change"),
        _min_value_check("intakes", 0),
        _min_value_check("outcomes", 0),
        Unique("month_unique", ["month"], skip_nulls=True),
        NoMonthGaps("no_month_gaps", ["month"]),
    ],
)

GOLD = (ADOPTION_METRICS, LONG_STAYS, CAPACITY_TRENDS)

# Each model depends only on earlier stages, so the models within a stage are built concurrently.
BUILD_STAGES = (
    tuple(SILVER.values()),
    (STAYS, CAPACITY_TRENDS),
    (ADOPTION_METRICS, LONG_STAYS),
)
MODELS = {model.name: model for stage in BUILD_STAGES for model in stage}
