"""Predict the outcome and length of a dog or cat stay at intake time.

All three predictions use generalized linear models in which every feature value has its own effect,
however rare it is. A model is stored as a table of these effects, so it is fitted with aggregations
and applied with a join, without collecting the feature values on a single node. Stays with identical
features are aggregated into one weighted training example before fitting.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.datasets import ADOPTION, LONG_STAY_DAYS
from kennelworks.functions.ages import age_in_days
from kennelworks.operators.frames import aggregate, literal_table
from kennelworks.operators.joins import lookup_join
from kennelworks.operators.metrics import filter_dogs_and_cats
from kennelworks.operators.pairing import INTAKE_ATTRIBUTES, STAY_KEY, build_arrivals
from kennelworks.shelter import Shelter, Source
from kennelworks.storage import materialize
from kennelworks.warehouse import Warehouse

# Train/test split date: models are trained on earlier data and evaluated on data from this date on.
CUTOFF = datetime.date(2023, 4, 1)

# Features available at intake time. Counts and durations are bucketed on a log scale.
FEATURES = {
    "type": "animal_type",
    "life_stage": "concat_ws(' ', animal_type, age_group)",
    "age": "floor(log2(greatest(age_in_days, 0) + 1))",
    "way_in": "concat_ws(' ', animal_type, intake_type)",
    "health": "intake_condition",
    "sex": "sex_upon_intake",
    "breed": "trim(replace(lower(breed_standardized), ' mix', ''))",
    "season": "quarter(intake_date)",
    "visit": "least(floor(log2(visit_number)), 4)",
}
_INTAKE_INPUT_COLUMNS = (
    *INTAKE_ATTRIBUTES,
    "intake_type",
    "intake_condition",
    "sex_upon_intake",
    "age_upon_intake",
)

# Smoothing strength: each effect is shrunk toward zero as if this many extra stays had shown no effect.
PRIOR_STAYS = 30

# Token for the intercept, which applies to every stay. Unseen feature values add nothing to it.
_BASE = "base"


@dataclass(frozen=True)
class Target:
    """A prediction target. All expressions are SQL over the columns of a stay."""

    model_name: str
    family: str
    # The ground truth and its column name, the training label derived from it, and the output expression.
    truth: str
    truth_column: str
    label: str
    result: str
    # A stay is used for training or evaluation only if it began at least this long before the data ends.
    follow_up_months: int = 0


ADOPTION_TARGET = Target(
    model_name="adoption_likelihood_model",
    family="binomial",
    truth=f"outcome_type <=> '{ADOPTION}'",
    truth_column="adopted",
    label="double(adopted)",
    result="prediction AS probability",
)
LONG_STAY_TARGET = Target(
    model_name="long_stay_risk_model",
    family="binomial",
    truth=f"length_of_stay >= {LONG_STAY_DAYS}",
    truth_column="long_stay",
    label="double(long_stay)",
    result="prediction AS risk",
    follow_up_months=3,
)
STAY_LENGTH_TARGET = Target(
    model_name="stay_length_model",
    family="gaussian",
    truth="length_of_stay",
    truth_column="length_of_stay",
    label="log1p(length_of_stay)",
    result="greatest(expm1(prediction), 0) AS predicted_days",
)
TARGETS = {
    target.model_name: target
    for target in (ADOPTION_TARGET, LONG_STAY_TARGET, STAY_LENGTH_TARGET)
}


def with_features(
    visits_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_columns`` and the features for dogs and cats in cleaned intakes with a ``visit_number``."""
    return filter_dogs_and_cats(visits_df).selectExpr(
        *passthrough_columns,
        *(f"{expression} AS {name}" for name, expression in FEATURES.items()),
    )


def build_intake_features(shelter: Shelter) -> DataFrame:
    """Return every dog or cat arrival with one column per feature, plus its outcome if the stay has ended."""
    visits_df = build_arrivals(
        shelter.visit_days([*_INTAKE_INPUT_COLUMNS, "outcome_type"])
    ).withColumns(
        {
            "visit_number": F.expr(
                "row_number() OVER (PARTITION BY animal_id ORDER BY intake_date)"
            ),
            "age_in_days": age_in_days(F.col("age_upon_intake")),
        }
    )
    return with_features(
        visits_df, [*STAY_KEY, "outcome_date", "outcome_type", "length_of_stay"]
    )


def _feature_tokens() -> Column:
    """Encode a row's features as model input tokens such as 'health=Sick'. Null is its own category."""
    return F.array(
        *(F.expr(f"concat_ws('=', '{name}', string({name}))") for name in FEATURES)
    )


def _aggregate_training_examples(stays: DataFrame, target: Target) -> DataFrame:
    """Return one ``example`` per feature combination (``traits``), with its ``stays`` count and mean ``label``."""
    labelled_df = stays.withColumn(target.truth_column, F.expr(target.truth))
    combinations_df = aggregate(
        labelled_df, list(FEATURES), stays="count(*)", label=f"avg({target.label})"
    )
    # Two synthetic examples keep the fit well defined when there are no stays or all are identical.
    padding_rows = [
        ([f"no {name}" for name in FEATURES], 1, label) for label in (0.0, 1.0)
    ]
    padding_df = literal_table(
        stays.sparkSession,
        padding_rows,
        "traits array<string>, stays bigint, label double",
    )
    examples_df = combinations_df.select(
        _feature_tokens().alias("traits"), "stays", "label"
    ).union(padding_df)
    return materialize(
        examples_df.withColumn("example", F.monotonically_increasing_id())
    )


def fit(stays: DataFrame, target: Target) -> DataFrame:
    """Fit a model for ``target`` on stay features. Returns each feature ``value`` with its ``effect``.

    Each value is first target-encoded as the offset of its smoothed mean from the global mean. Features
    are correlated, so a regression on the encoded features then determines the weight of each one.
    """
    examples_df = _aggregate_training_examples(stays, target)
    total_weight, global_mean = examples_df.selectExpr(
        "sum(stays)", "sum(stays * label) / sum(stays)"
    ).first()
    exploded_df = examples_df.selectExpr(
        "example", "stays", "label", "posexplode(traits) AS (trait, value)"
    )

    def apply_link(mean: Column) -> Column:
        return F.ln(mean / (1 - mean)) if target.family == "binomial" else mean

    smoothed_mean = (F.expr("sum(stays * label)") + PRIOR_STAYS * global_mean) / (
        F.sum("stays") + PRIOR_STAYS
    )
    # Round so the regression does not fit floating-point noise between otherwise equal means.
    encoding = F.round(apply_link(smoothed_mean) - apply_link(F.lit(global_mean)), 9)
    encodings_df = materialize(
        exploded_df.groupBy("trait", "value").agg(encoding.alias("code"))
    )
    training_df = aggregate(
        lookup_join(exploded_df, encodings_df, ["trait", "value"]),
        ["example", "stays", "label"],
        codes="sort_array(collect_list(struct(trait, code))).code",
    )
    regression = GeneralizedLinearRegression(
        family=target.family, weightCol="stays", regParam=1 / total_weight, tol=1e-2
    )
    fitted_model = regression.fit(
        materialize(training_df).withColumn("features", array_to_vector("codes"))
    )
    effects_df = encodings_df.select(
        "value",
        F.col("code")
        * F.get(F.lit(fitted_model.coefficients.toArray().tolist()), "trait"),
    )
    return literal_table(
        stays.sparkSession,
        [(_BASE, fitted_model.intercept)],
        "value string, effect double",
    ).union(effects_df)


def predict(
    model: DataFrame, features_df: DataFrame, target: Target, key_columns: Sequence[str]
) -> DataFrame:
    """Score ``features_df`` with a saved model. ``key_columns`` are returned and must uniquely identify a row."""
    tokens_df = features_df.select(
        *key_columns, F.explode(F.array_append(_feature_tokens(), _BASE)).alias("value")
    )
    # Decimal sums are order-independent, so identical features get exactly the same score.
    scores_df = aggregate(
        lookup_join(tokens_df, model, ["value"]),
        key_columns,
        total="double(sum(CAST(effect AS DECIMAL(18, 12))))",
    )
    prediction_expr = (
        "1 / (1 + exp(-total))" if target.family == "binomial" else "total"
    )
    return scores_df.withColumn("prediction", F.expr(prediction_expr)).selectExpr(
        *key_columns, target.result
    )


def score_intakes(
    shelter: Shelter, warehouse: Warehouse, target: Target, since: datetime.date
) -> DataFrame:
    """Apply a saved model to all dogs and cats that arrived on or after ``since``, whether or not still in care."""
    recent_intakes_df = build_intake_features(shelter).filter(
        F.col("intake_date") >= since
    )
    return predict(
        warehouse.read(target.model_name), recent_intakes_df, target, STAY_KEY
    )


def build_stay_features(shelter: Shelter) -> DataFrame:
    return materialize(
        build_intake_features(shelter).filter("outcome_date IS NOT NULL")
    )


def train(
    stays: DataFrame, warehouse: Warehouse, target: Target, cutoff: datetime.date
) -> DataFrame:
    """Fit a model on the features of stays that ended before ``cutoff``, save it, and return the saved table."""
    has_follow_up = F.col("intake_date") < F.add_months(
        F.lit(cutoff), -target.follow_up_months
    )
    return warehouse.replace(
        target.model_name,
        fit(stays.filter(has_follow_up & (F.col("outcome_date") < cutoff)), target),
    )


def _train_and_predict(
    shelter: Shelter, warehouse: Warehouse | None, target: Target, cutoff: datetime.date
) -> DataFrame:
    """Fit and save a model on stays that ended before ``cutoff``, and score those that began on or after it."""
    stays_df = build_stay_features(shelter)
    intake_date = F.col("intake_date")
    model_df = train(stays_df, warehouse or Warehouse(shelter.spark), target, cutoff)
    holdout_df = stays_df.filter(intake_date >= cutoff).withColumn(
        target.truth_column, F.expr(target.truth)
    )
    if target.follow_up_months:
        holdout_df = holdout_df.filter(
            intake_date < F.add_months(F.lit(cutoff), 12 - target.follow_up_months)
        )
    return predict(model_df, holdout_df, target, [*STAY_KEY, target.truth_column])


def adoption_likelihood_model(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Train and save an adoption probability model, and score the held-out stays.

    Trains on stays that ended before ``cutoff``. Returns each dog or cat stay that began on or after it,
    with its ``probability`` and actual ``adopted`` flag. Use ``score_intakes`` to apply the saved model.
    """
    return _train_and_predict(
        Shelter.at(spark, source), warehouse, ADOPTION_TARGET, cutoff
    )


def long_stay_risk_model(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Train and save a long-stay risk model, and score stays that began in the nine months from the cutoff.

    The three months before ``cutoff`` are excluded from training because they are right-censored: only
    the short stays had ended by then. Returns each held-out stay's ``risk`` and actual ``long_stay`` flag.
    """
    return _train_and_predict(
        Shelter.at(spark, source), warehouse, LONG_STAY_TARGET, cutoff
    )


def stay_length_model(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Train and save a length-of-stay model, and score the held-out stays.

    Lengths are log-transformed, so ``predicted_days`` is a typical length rather than a mean skewed by
    a few very long stays. Each stay that began on or after ``cutoff`` is returned with its actual length.
    """
    return _train_and_predict(
        Shelter.at(spark, source), warehouse, STAY_LENGTH_TARGET, cutoff
    )
