"""Evaluate models on held-out stays and check fitted values against direct computation."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from kennelworks.datasets import COMPANION_TYPES, DATASETS
from kennelworks.operators.frames import literal_table
from kennelworks.plans.adoption.shrinkage import adoption_rate_shrinkage
from kennelworks.plans.learning import predictions
from kennelworks.plans.learning.clusters import SHARE_CONDITIONS, breed_outcome_clusters
from kennelworks.plans.learning.forecast import monthly_intake_forecast
from kennelworks.plans.learning.predictions import CUTOFF
from kennelworks.shelter import Shelter
from kennelworks.streaming.scoring import stream_intake_scoring
from tests.comparing import assert_same_rows, statement_rows
from tests.odd_records import edge_case_tables
from tests.records import (
    add_file,
    day,
    intake,
    outcome,
    read_rows,
    as_feed_record,
    write_tables,
)
from tests.stops import stopped_after

STAY_COLUMNS = [
    "animal_id",
    "animal_type",
    "breed_standardized",
    "intake_date",
    "outcome_date",
    "outcome_type",
    "length_of_stay",
]


def dog_and_cat_stays(data_dir) -> pd.DataFrame:
    stays = pd.DataFrame(
        statement_rows(data_dir, "animal_stays", ", ".join(STAY_COLUMNS)),
        columns=STAY_COLUMNS,
    )
    stays = stays[stays.animal_type.isin(COMPANION_TYPES)]
    return stays.assign(
        adopted=stays.outcome_type == "Adoption", long_stay=stays.length_of_stay >= 70
    )


def group_by_breed(stays: pd.DataFrame):
    for (animal_type, breed), group in stays.groupby(
        ["animal_type", "breed_standardized"], dropna=False
    ):
        yield animal_type, None if pd.isna(breed) else breed, group


def assert_predictions_cover_stays(scored: pd.DataFrame, stays: pd.DataFrame) -> None:
    """Assert that the predictions cover exactly the given stays and include their ground-truth labels."""
    columns = list(scored.columns[:3])
    assert_same_rows(
        scored[columns].itertuples(index=False), stays[columns].itertuples(index=False)
    )


def area_under_curve(y_true: pd.Series, y_score: pd.Series) -> float:
    positives = y_true.sum()
    return (y_score.rank()[y_true].sum() - positives * (positives + 1) / 2) / (
        positives * (~y_true).sum()
    )


def test_adoption_model_meets_auc_and_calibration_thresholds(spark, sample_tables):
    scored = predictions.adoption_likelihood_model(spark, sample_tables).toPandas()
    stays = dog_and_cat_stays(sample_tables)
    assert_predictions_cover_stays(scored, stays[stays.intake_date >= CUTOFF])
    assert area_under_curve(scored.adopted, scored.probability) >= 0.70
    assert scored.probability.mean() == pytest.approx(scored.adopted.mean(), abs=0.05)


def test_long_stay_model_meets_auc_and_calibration_thresholds(spark, large_tables):
    scored = predictions.long_stay_risk_model(spark, large_tables).toPandas()
    stays = dog_and_cat_stays(large_tables)
    assert_predictions_cover_stays(
        scored, stays[stays.intake_date.between(CUTOFF, date(2023, 12, 31))]
    )
    assert area_under_curve(scored.long_stay, scored.risk) >= 0.63
    assert scored.risk.mean() == pytest.approx(scored.long_stay.mean(), abs=0.025)


def test_stay_length_model_beats_mean_baseline(spark, sample_tables):
    scored = predictions.stay_length_model(spark, sample_tables).toPandas()
    stays = dog_and_cat_stays(sample_tables)
    assert_predictions_cover_stays(scored, stays[stays.intake_date >= CUTOFF])
    y_true = np.log1p(scored.length_of_stay)
    mean = np.log1p(stays[stays.outcome_date < CUTOFF].length_of_stay).mean()
    assert ((np.log1p(scored.predicted_days) - y_true) ** 2).mean() <= 0.93 * (
        (mean - y_true) ** 2
    ).mean()


def test_post_cutoff_outcomes_do_not_leak_into_predictions(
    spark, awkward_tables, tmp_path
):
    tables = edge_case_tables()
    for record in tables["raw_outcomes"]:
        if (record["datetime"] or "") >= str(CUTOFF):
            record["outcome_type"] = "Transfer"
    original, altered = (
        predictions.adoption_likelihood_model(spark, data_dir).drop("adopted").collect()
        for data_dir in (awkward_tables, write_tables(tmp_path, **tables))
    )
    assert original and all(0 <= row.probability <= 1 for row in original)
    assert_same_rows(original, altered)


@pytest.mark.parametrize("name", predictions.TARGETS)
def test_model_without_training_data_is_saved_and_scores_open_stays(
    spark, warehouse, tmp_path, name
):
    unseen_intake = intake(
        "A2", 500, breed=None, age_upon_intake=None, intake_type="Parachute"
    )
    write_tables(
        tmp_path,
        raw_intakes=[intake("A1", 500), unseen_intake],
        raw_outcomes=[outcome("A1", 501)],
    )
    (held_out,) = getattr(predictions, name)(spark, tmp_path, warehouse).collect()
    scored_df = predictions.score_intakes(
        Shelter(spark, tmp_path), warehouse, predictions.TARGETS[name], day(500)
    )
    assert_same_rows(
        scored_df, [("A1", day(500), held_out[-1]), ("A2", day(500), held_out[-1])]
    )
    assert 0 <= held_out[-1] <= 1


def test_streaming_scores_predict_eventual_outcomes(
    spark, warehouse, large_tables, tmp_path
):
    scored = stream_intake_scoring(spark, large_tables, warehouse).toPandas()
    assert scored.record_id.is_unique and not scored.isna().any(axis=None)
    combined_tables = {
        dataset.raw_table: read_rows(large_tables, dataset.raw_table)
        + read_rows(large_tables, dataset.feed_table)
        for dataset in DATASETS
    }
    stays = dog_and_cat_stays(write_tables(tmp_path, **combined_tables))
    labeled = scored[scored.animal_id != "A000000000"].merge(stays)
    y_true = np.log1p(labeled.length_of_stay)
    mean = np.log1p(stays[stays.outcome_date < CUTOFF].length_of_stay).mean()
    assert area_under_curve(labeled.adopted, labeled.probability) >= 0.70
    assert area_under_curve(labeled.long_stay, labeled.risk) >= 0.55
    assert ((np.log1p(labeled.predicted_days) - y_true) ** 2).mean() <= 0.97 * (
        (mean - y_true) ** 2
    ).mean()


def test_restarted_stream_scores_each_record_exactly_once_with_saved_models(
    spark, warehouse, tmp_path
):
    for name in predictions.TARGETS:
        warehouse.replace(
            name,
            literal_table(
                spark,
                [("base", 0.0), ("visit=1", math.log(3))],
                "value string, effect double",
            ),
        )
    records = [
        intake("A1", 5),
        intake("A1", 6),
        intake("A1", 6),
        intake("A2", 9, breed=None),
        intake(None),
        intake("A3", None),
        intake("A4", animal_type="Bird"),
        intake("A5", age_upon_intake="two years"),
    ]
    feed = [
        as_feed_record(record, record_id, on=9)
        for record_id, record in enumerate(records)
    ]
    write_tables(tmp_path, raw_intakes=[intake("A1", 5)], intake_feed=feed[::2])
    with stopped_after("rejected_intakes"):
        stream_intake_scoring(spark, tmp_path, warehouse)
    add_file(tmp_path, "intake_feed", feed[1::2])
    first_visit_scores = (0.5, 0.5, 0.0)
    second_visit_scores = (0.75, 0.75, 2.0)
    assert_same_rows(
        stream_intake_scoring(spark, tmp_path, warehouse),
        [
            (0, "A1", day(5), *first_visit_scores),
            (1, "A1", day(6), *second_visit_scores),
            (2, "A1", day(6), *second_visit_scores),
            (3, "A2", day(9), *first_visit_scores),
        ],
    )
    assert_same_rows(
        warehouse.section("live-scores").read("rejected_intakes").select("record_id"),
        [(7,)],
    )


def test_forecast_error_is_within_tolerance(spark, large_tables):
    intakes = statement_rows(
        large_tables,
        "silver_intakes",
        "animal_type, date_trunc('month', intake_date)::DATE",
    )
    actuals = Counter(intakes)
    forecasts = monthly_intake_forecast(spark, large_tables).collect()
    assert len(forecasts) == 24 and all(
        row.actual == actuals[row.animal_type, row.month] for row in forecasts
    )
    for animal_type in COMPANION_TYPES:
        type_rows = [row for row in forecasts if row.animal_type == animal_type]
        assert sum(abs(row.actual - row.forecast) for row in type_rows) <= 0.09 * sum(
            row.actual for row in type_rows
        )


def test_forecast_ignores_post_cutoff_intakes(
    spark, awkward_tables, empty_tables, tmp_path
):
    history = [
        record
        for record in edge_case_tables()["raw_intakes"]
        if (record["datetime"] or "") < str(CUTOFF)
    ]
    history_only_df = monthly_intake_forecast(
        spark, write_tables(tmp_path, raw_intakes=history)
    )
    assert_same_rows(
        monthly_intake_forecast(spark, awkward_tables).drop("actual"),
        history_only_df.drop("actual"),
    )
    assert [
        row[2:] for row in monthly_intake_forecast(spark, empty_tables).collect()
    ] == [(0, 0.0)] * 24


def test_breeds_are_assigned_to_nearest_centroid(spark, sample_tables):
    clusters_df = breed_outcome_clusters(spark, sample_tables)
    outcome_types = ("Adoption", "Transfer", "Return to Owner")
    assert_same_rows(
        clusters_df.drop("cluster_id"),
        [
            (
                animal_type,
                breed,
                *((stays.outcome_type == value).mean() for value in outcome_types),
                stays.long_stay.mean(),
            )
            for animal_type, breed, stays in group_by_breed(
                dog_and_cat_stays(sample_tables)
            )
            if len(stays) >= 10
        ],
    )
    breeds = clusters_df.toPandas()
    points = breeds[list(SHARE_CONDITIONS)].to_numpy()
    labels = breeds.cluster_id.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    distances = np.linalg.norm(
        points[:, None] - [points[labels == label].mean(0) for label in range(4)],
        axis=2,
    )
    assert (distances.argmin(1) == labels).all()
    assert (distances.min(1) ** 2).sum() <= 0.5 * ((points - points.mean(0)) ** 2).sum()


def test_identical_outcome_profiles_share_a_cluster(spark, tmp_path):
    outcome_by_breed = {"Pug": "Adoption", "Boxer": "Adoption", None: "Transfer"}
    animals = [(f"{breed} {i}", breed) for breed in outcome_by_breed for i in range(10)]
    write_tables(
        tmp_path,
        raw_intakes=[intake(animal_id, breed=breed) for animal_id, breed in animals],
        raw_outcomes=[
            outcome(animal_id, outcome_type=outcome_by_breed[breed])
            for animal_id, breed in animals
        ],
    )
    clusters = {
        row.breed_standardized: row.cluster_id
        for row in breed_outcome_clusters(spark, tmp_path).collect()
    }
    assert clusters["Pug"] == clusters["Boxer"] and set(clusters.values()) == {0, 1}


def log_likelihood(breeds, strength, prior_mean):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    a = strength * prior_mean
    b = strength * (1 - prior_mean)
    return sum(
        log_beta(row.adoptions + a, row.total_stays - row.adoptions + b)
        - log_beta(a, b)
        for row in breeds
    )


def test_shrinkage_uses_maximum_likelihood_prior(spark, any_tables):
    shrunk_rates = adoption_rate_shrinkage(spark, any_tables).collect()
    assert_same_rows(
        [row[:4] for row in shrunk_rates],
        [
            (animal_type, breed, len(stays), int(stays.adopted.sum()))
            for animal_type, breed, stays in group_by_breed(
                dog_and_cat_stays(any_tables)
            )
        ],
    )
    for animal_type in {row.animal_type for row in shrunk_rates}:
        breeds = [row for row in shrunk_rates if row.animal_type == animal_type]
        prior_mean = sum(row.adoptions for row in breeds) / sum(
            row.total_stays for row in breeds
        )
        (strength,) = {row.prior_strength for row in breeds}
        max_loglik = max(
            log_likelihood(breeds, candidate, prior_mean)
            for candidate in np.geomspace(1, 1000, 1500)
        )
        assert (
            1 <= strength <= 1000
            and log_likelihood(breeds, strength, prior_mean) >= max_loglik - 0.01
        )
        expected = [
            (row.adoptions + strength * prior_mean) / (row.total_stays + strength)
            for row in breeds
        ]
        assert [row.shrunk_rate for row in breeds] == pytest.approx(expected)


def test_always_adopted_animal_type_gets_minimum_prior_strength(spark, tmp_path):
    write_tables(tmp_path, raw_intakes=[intake()], raw_outcomes=[outcome()])
    assert_same_rows(
        adoption_rate_shrinkage(spark, tmp_path), [("Dog", "Pug", 1, 1, 1.0, 1.0)]
    )


def monthly_dog_intakes(years, count):
    return [
        intake(f"A{year}-{month}-{i}", datetime=f"{year}-{month:02}-15T10:00:00.000")
        for year in years
        for month in range(1, 13)
        for i in range(count)
    ]


def dog_forecasts(spark, data_dir, intakes) -> list[float]:
    forecast_df = monthly_intake_forecast(
        spark, write_tables(data_dir, raw_intakes=intakes)
    )
    return [row.forecast for row in forecast_df.where("animal_type = 'Dog'").collect()]


def test_forecast_downweights_older_years(spark, tmp_path):
    old = monthly_dog_intakes(range(2013, 2018), 20)
    assert dog_forecasts(spark, tmp_path / "old", old) == pytest.approx([20] * 12)
    assert all(
        16.1 < count < 18
        for count in dog_forecasts(
            spark, tmp_path, old + monthly_dog_intakes(range(2018, 2023), 16)
        )
    )


def test_forecast_is_robust_to_outlier_year(spark, tmp_path):
    intakes = monthly_dog_intakes([2018, 2019, 2021, 2022], 10) + monthly_dog_intakes(
        [2020], 300
    )
    assert dog_forecasts(spark, tmp_path, intakes) == pytest.approx([10] * 12, rel=0.03)


def test_rare_breeds_get_distinct_effects_at_high_cardinality(spark, tmp_path):
    history = [(f"breed {i // 4}", i % 2) for i in range(2400)] + [
        ("loved", 1),
        ("shunned", 0),
    ] * 3
    stays = [(breed, adopted, 10) for breed, adopted in history] + [
        (breed, 0, 500) for breed in ("loved", "new", "shunned")
    ]
    write_tables(
        tmp_path,
        raw_intakes=[
            intake(f"A{i}", day_num, breed=breed)
            for i, (breed, _, day_num) in enumerate(stays)
        ],
        raw_outcomes=[
            outcome(
                f"A{i}", day_num, outcome_type="Adoption" if adopted else "Transfer"
            )
            for i, (_, adopted, day_num) in enumerate(stays)
        ],
    )
    positive, unseen, negative = (
        predictions.adoption_likelihood_model(spark, tmp_path)
        .orderBy("animal_id")
        .collect()
    )
    assert positive.probability > unseen.probability > negative.probability
