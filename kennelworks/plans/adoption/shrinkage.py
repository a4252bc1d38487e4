"""Empirical Bayes shrinkage of adoption rates for rare breeds, using a beta-binomial model per animal type."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.functions.numbers import log_gamma
from kennelworks.operators.frames import aggregate, literal_table
from kennelworks.operators.metrics import ADOPTION_ATTRIBUTES, adoption_totals
from kennelworks.shelter import Shelter, Source
from kennelworks.storage import materialize

# Lower and upper bounds on the prior strength, as a pseudo-count of stays.
STRENGTH_RANGE = (1.0, 1000.0)

# Grid size per pass. The search converges when the best point's neighbours are within the log-likelihood tolerance.
STRENGTHS_PER_PASS = 500
LIKELIHOOD_TOLERANCE = 0.005

# Five passes narrow the search range to the limit of floating-point precision.
MAX_PASSES = 5


def _log_likelihood() -> Column:
    """Return a breed's log-likelihood, omitting the binomial coefficient, which is independent of the prior strength."""

    def log_rising_factorial(base: str, num_factors: str) -> Column:
        return log_gamma(F.expr(f"{base} + {num_factors}")) - log_gamma(F.expr(base))

    return (
        log_rising_factorial("prior_strength * rate", "adoptions")
        + log_rising_factorial(
            "prior_strength * (1 - rate)", "(total_stays - adoptions)"
        )
        - log_rising_factorial("prior_strength", "total_stays")
    )


def _broadcast_priors(
    spark: SparkSession, priors: list[tuple[str, float, float]]
) -> DataFrame:
    return F.broadcast(
        literal_table(
            spark, priors, "animal_type string, rate double, prior_strength double"
        )
    )


def fit_prior_strengths(
    breed_totals: DataFrame, rates: Mapping[str, float]
) -> dict[str, float]:
    """Fit each animal type's maximum-likelihood prior strength, given its overall rate, by iterative grid search.

    Breeds with identical counts have the same likelihood, so each distinct pair of counts is evaluated once.
    """
    counts = aggregate(
        breed_totals, ["animal_type", "total_stays", "adoptions"], breeds="count(*)"
    )
    total_log_likelihood = F.sum(F.col("breeds") * _log_likelihood())
    best_strengths = dict.fromkeys(rates, STRENGTH_RANGE[0])
    search_bounds = {
        animal_type: STRENGTH_RANGE
        for animal_type, rate in rates.items()
        if 0 < rate < 1
    }
    for _ in range(MAX_PASSES):
        if not search_bounds:
            break
        grids = {
            animal_type: np.unique(np.geomspace(*bounds, STRENGTHS_PER_PASS))
            for animal_type, bounds in search_bounds.items()
        }
        candidates = [
            (animal_type, rates[animal_type], strength)
            for animal_type, grid in grids.items()
            for strength in grid
        ]
        with_priors = counts.join(
            _broadcast_priors(breed_totals.sparkSession, candidates), "animal_type"
        )
        score_rows = (
            with_priors.groupBy("animal_type", "prior_strength")
            .agg(total_log_likelihood)
            .collect()
        )
        log_likelihoods = {
            (animal_type, strength): score
            for animal_type, strength, score in score_rows
        }
        search_bounds = {}
        for animal_type, grid in grids.items():
            scores = np.array(
                [log_likelihoods[animal_type, strength] for strength in grid]
            )
            best_index = int(scores.argmax())
            bracket = slice(max(best_index - 1, 0), best_index + 2)
            best_strengths[animal_type] = float(grid[best_index])
            if np.ptp(scores[bracket]) > LIKELIHOOD_TOLERANCE:
                search_bounds[animal_type] = (grid[bracket][0], grid[bracket][-1])
    return best_strengths


def adoption_rate_shrinkage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate every dog and cat breed's adoption rate, shrinking small samples toward their animal type's rate.

    Unlike the gold table, this includes breeds with few stays. ``shrunk_rate`` treats a breed as if it had
    ``prior_strength`` additional stays at its type's overall rate. The strength is fitted by maximum
    likelihood, so it is high when between-breed variance is low.
    """
    stays = Shelter.at(spark, source).stays(ADOPTION_ATTRIBUTES)
    breed_totals = materialize(adoption_totals(stays).drop("days_to_adoption"))
    # Safe to collect: one row for dogs and one for cats.
    rates = dict(
        aggregate(
            breed_totals, ["animal_type"], rate="sum(adoptions) / sum(total_stays)"
        ).collect()
    )
    priors = [
        (animal_type, rates[animal_type], strength)
        for animal_type, strength in fit_prior_strengths(breed_totals, rates).items()
    ]
    shrunk_rate = F.expr(
        "(adoptions + prior_strength * rate) / (total_stays + prior_strength)"
    )
    return (
        breed_totals.join(_broadcast_priors(spark, priors), "animal_type")
        .withColumn("shrunk_rate", shrunk_rate)
        .drop("rate")
    )
