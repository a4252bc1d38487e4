"""Streaming inference on dog and cat intake records using the saved prediction models."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from kennelworks.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    Sink,
    run_streams,
    stream_feed,
)
from kennelworks.datasets import INTAKES
from kennelworks.operators.cleaning import (
    parse_valid_rows,
    get_rejected_rows,
    standardize,
)
from kennelworks.operators.frames import aggregate
from kennelworks.operators.joins import lookup_join
from kennelworks.operators.metrics import filter_dogs_and_cats
from kennelworks.operators.pairing import STAY_KEY
from kennelworks.plans.learning.predictions import (
    CUTOFF,
    TARGETS,
    build_stay_features,
    predict,
    train,
    with_features,
)
from kennelworks.session import run_concurrently
from kennelworks.shelter import Shelter, Source
from kennelworks.storage import materialize
from kennelworks.warehouse import Warehouse

SCORES_TABLE = "intake_scores"
ARRIVALS_TABLE = "earlier_arrivals"


def _with_visit_number(intakes_df: DataFrame, section: Warehouse) -> DataFrame:
    """Add ``visit_number`` based on earlier intakes in the raw records, counting at most one per ID and day."""
    stay_keys_df = materialize(intakes_df.select(*STAY_KEY).distinct())
    with_history_df = stay_keys_df.join(
        section.touched_by(ARRIVALS_TABLE, stay_keys_df, ["animal_id"]),
        "animal_id",
        "left",
    )
    visit_number_expr = "1 + zeroifnull(array_size(filter(arrivals, day -> day < intake_date))) AS visit_number"
    return lookup_join(
        intakes_df,
        materialize(with_history_df.selectExpr(*STAY_KEY, visit_number_expr)),
        STAY_KEY,
    )


def stream_intake_scoring(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Predict adoption probability, long-stay risk and length of stay for each incoming dog and cat.

    Uses the models saved in the warehouse, first training any missing ones on the raw tables. Models are
    never updated from the feed, so a score depends only on the record and the animal's earlier raw records.
    Scores and rejected records are appended to tables in the 'live-scores' section.
    """
    shelter, warehouse = Shelter.at(spark, source), warehouse or Warehouse(spark)
    section = warehouse.section("live-scores")
    if untrained_targets := [
        target for name, target in TARGETS.items() if not warehouse.exists(name)
    ]:
        stay_features_df = build_stay_features(shelter)
        run_concurrently(
            spark,
            [
                partial(train, stay_features_df, warehouse, target, CUTOFF)
                for target in untrained_targets
            ],
        )
    models = {target: warehouse.read(name) for name, target in TARGETS.items()}
    if not section.exists(ARRIVALS_TABLE):
        intakes_df = shelter.cleaned(INTAKES).dropna(subset=STAY_KEY)
        intake_history_df = aggregate(
            intakes_df, ["animal_id"], arrivals="collect_set(intake_date)"
        )
        section.replace(ARRIVALS_TABLE, intake_history_df.orderBy("animal_id"))

    def score_batch(batch_df: DataFrame, label: str) -> None:
        section.append(
            INTAKES.rejected_table, get_rejected_rows(batch_df, INTAKES), label
        )
        cleaned_df = standardize(
            parse_valid_rows(batch_df, INTAKES, ["record_id"]), INTAKES, ["record_id"]
        )
        key_columns = ["record_id", *STAY_KEY]
        features_df = materialize(
            with_features(
                _with_visit_number(
                    filter_dogs_and_cats(cleaned_df).dropna(subset=key_columns), section
                ),
                key_columns,
            )
        )
        prediction_dfs = (
            predict(model, features_df, target, key_columns)
            for target, model in models.items()
        )
        section.append(
            SCORES_TABLE,
            reduce(lambda left, right: left.join(right, key_columns), prediction_dfs),
            label,
        )

    run_streams(
        section,
        pace,
        Sink(SCORES_TABLE, stream_feed(shelter, INTAKES, pace), score_batch),
    )
    return section.read(SCORES_TABLE)
