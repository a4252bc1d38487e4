"""Score texts for toxicity using a lexicon with fuzzy matching and context weighting.

Each term has two features that aggregate the context weights of its exact and fuzzy matches separately.
The score is a logistic function of those features and depends only on the text. Without labels, the
lexicon is a list of common insults. With labels, training adds words that indicate toxic examples in
any language, excludes benign words that resemble a term from fuzzy matching, and fits the weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.llm.arrays import (
    run_start_mask,
    list_array,
    parent_indices,
    struct_array,
)
from kennelworks.llm.corpus import store
from kennelworks.llm.toxic_terms import INSULTS, TermMatcher, TermMatches, split_words
from kennelworks.llm.workers import WorkerLocal, map_texts, make_text_udf
from kennelworks.operators.joins import lookup_join
from kennelworks.operators.ranking import top_n_per_group

THRESHOLD = 0.3

# Maximum number of labelled documents to train on, sampled by a hash of their ids.
MAX_EXAMPLES = 100_000

# A candidate term needs at least this count and share of toxic examples among the examples that contain it.
MIN_TOXIC_EXAMPLES, MIN_TOXIC_SHARE = 3, 0.8

# Common English words that are one edit away from an insult.
FUZZY_MATCH_EXCLUSIONS = (
    "batch",
    "birch",
    "botch",
    "butch",
    "ditch",
    "hitch",
    "itch",
    "pitch",
    "witch",
    "blown",
    "crown",
    "flown",
    "idiom",
    "closer",
    "laser",
    "loner",
    "looser",
    "lose",
    "loses",
    "lover",
    "lower",
    "poser",
    "boron",
    "mormon",
    "brash",
    "crash",
    "rash",
    "thrash",
)

# Prior log-odds: the bias for a text with no matches, and the increments for one match in a neutral context.
_BIAS = -5.0
_INSULT = 5.5
_MISSPELT_INSULT = 4.5
_LEARNED = 3.0
_PRIOR_STRENGTH = 0.5
_FITTING_STEPS = 150
_NEGLIGIBLE = 0.25

# A toxic example with more candidate words than this gives little signal about any one of them.
_MAX_TERM_CANDIDATES = 12


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms with exact-match and fuzzy-match weights, plus words excluded from fuzzy matching."""

    terms: tuple[str, ...] = INSULTS
    weights: tuple[tuple[float, float], ...] = ((_INSULT, _MISSPELT_INSULT),) * len(
        INSULTS
    )
    bias: float = _BIAS
    ordinary: tuple[str, ...] = FUZZY_MATCH_EXCLUSIONS
    max_edits: int = 1

    def finder(self, spark: SparkSession) -> WorkerLocal[TermMatcher]:
        """Return a worker-local matcher. The cap on training examples keeps the lexicon small enough to broadcast."""
        broadcast_args = spark.sparkContext.broadcast(
            (self.terms, self.max_edits, self.ordinary)
        )
        return WorkerLocal(lambda: TermMatcher(*broadcast_args.value))

    def judge(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column with each text's ``score`` and term matches (``uses``)."""
        matcher = self.finder(spark)
        terms = pa.array(self.terms, pa.string())
        weights, bias = np.ravel(self.weights), self.bias

        def score_batch(texts: pa.Array) -> pa.StructArray:
            matches = matcher.get().find(*split_words(texts))
            text_indices, feature_indices, values = _extract_features(matches)
            match_structs = struct_array(
                term=terms.take(matches.term),
                word=matches.word,
                edits=matches.edits,
                context=matches.context,
            )
            return struct_array(
                score=_logistic(
                    bias
                    + np.bincount(
                        text_indices, weights[feature_indices] * values, len(texts)
                    )
                ),
                uses=list_array(
                    np.bincount(matches.text, minlength=len(texts)), match_structs
                ),
            )

        return_schema = "score double, uses array<struct<term: string, word: long, edits: int, context: double>>"
        return make_text_udf(spark, score_batch, return_schema)(text)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_features(
    matches: TermMatches,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as text indices, feature indices and values.

    The feature index is twice the term index, plus one for a fuzzy match. The value is the maximum
    context weight, scaled up for repeated matches.
    """
    pairs, pair_indices = np.unique(
        matches.text << 32 | 2 * matches.term + (matches.edits > 0), return_inverse=True
    )
    max_weights = np.zeros(len(pairs))
    np.maximum.at(max_weights, pair_indices, matches.context)
    return (
        pairs >> 32,
        pairs & 2**32 - 1,
        max_weights * (2 - 1 / np.bincount(pair_indices, minlength=len(pairs))),
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents and materialize their ``text`` and ``toxic``, one row per ``doc_id``."""
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    sampled = (
        labels_by_doc.agg(F.expr("max(int(toxic)) > 0 AS toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = lookup_join(documents.select("doc_id", "text"), store(sampled), ["doc_id"])
    return store(
        top_n_per_group(texts, ["doc_id"], [F.xxhash64("text")], 1).drop("position")
    )


def _word_counts(examples: DataFrame) -> DataFrame:
    """Return the document frequency of each ``word`` in the ``toxic`` and ``clean`` examples."""

    def count_words(rows: pa.RecordBatch) -> Iterator[dict]:
        words, vocabulary = split_words(rows["text"])
        encoded_vocab = vocabulary.dictionary_encode()
        pairs = np.sort(
            parent_indices(words.counts) << 32
            | encoded_vocab.indices.to_numpy()[words.ids]
        )
        pairs = pairs[run_start_mask(pairs)]
        is_toxic = rows["toxic"].to_numpy(zero_copy_only=False)[pairs >> 32]
        counts = np.bincount(
            2 * (pairs & 2**32 - 1) + is_toxic,
            minlength=2 * len(encoded_vocab.dictionary),
        )
        yield {
            "word": encoded_vocab.dictionary,
            "clean": counts[::2],
            "toxic": counts[1::2],
        }

    partial_counts = map_texts(
        examples, count_words, "word string, clean long, toxic long"
    ).filter("length(word) > 1")
    return store(
        partial_counts.groupBy("word").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )


def _find_fuzzy_match_exclusions(counts: DataFrame, model: ToxicityModel) -> list[str]:
    """Return words that fuzzy-match a term but occur mostly in clean examples."""
    matcher = model.finder(counts.sparkSession)

    def find_fuzzy_matches(rows: pa.RecordBatch) -> Iterator[dict]:
        matches = matcher.get().find(*split_words(rows["text"]))
        yield {"word": rows["text"].take(matches.text[matches.edits > 0])}

    clean_words = counts.filter("clean > toxic").selectExpr("word AS text")
    return sorted(
        map_texts(clean_words, find_fuzzy_matches, "word string")
        .toArrow()["word"]
        .to_pylist()
    )


@dataclass
class _FeatureMatrix:
    """Training labels and a sparse feature matrix in coordinate (COO) format."""

    toxic: np.ndarray
    example: np.ndarray
    feature: np.ndarray
    strength: np.ndarray

    @classmethod
    def gather(cls, examples: DataFrame, model: ToxicityModel) -> _FeatureMatrix:
        matcher = model.finder(examples.sparkSession)

        def featurize_batch(rows: pa.RecordBatch) -> Iterator[dict]:
            text_indices, feature_indices, values = _extract_features(
                matcher.get().find(*split_words(rows["text"]))
            )
            counts = np.bincount(text_indices, minlength=len(rows))
            yield {
                "doc_id": rows["doc_id"],
                "toxic": rows["toxic"],
                "features": list_array(counts, feature_indices),
                "strengths": list_array(counts, values),
            }

        schema = (
            "doc_id long, toxic boolean, features array<long>, strengths array<double>"
        )
        table = map_texts(examples, featurize_batch, schema).toArrow().sort_by("doc_id")
        features = table["features"].combine_chunks()
        strengths = table["strengths"].combine_chunks()
        row_indices = parent_indices(features.value_lengths().to_numpy())
        return cls(
            table["toxic"].to_numpy(),
            row_indices,
            features.flatten().to_numpy(),
            strengths.flatten().to_numpy(),
        )

    def fit(self, prior: np.ndarray) -> tuple[np.ndarray, float]:
        """Fit a logistic regression with non-negative weights, L2-regularized towards ``prior``."""
        weights = prior.copy()
        bias = _BIAS
        n_examples = len(self.toxic)
        # Scale each example's curvature by its row sum so that all weights can be updated simultaneously.
        row_sums = 1 + np.bincount(self.example, self.strength, n_examples)
        for _ in range(_FITTING_STEPS):
            score = _logistic(
                bias
                + np.bincount(
                    self.example, weights[self.feature] * self.strength, n_examples
                )
            )
            error = score - self.toxic
            curvature = score * (1 - score) * row_sums
            gradient = np.bincount(
                self.feature, error[self.example] * self.strength, len(prior)
            )
            hessian_bound = np.bincount(
                self.feature, curvature[self.example] * self.strength, len(prior)
            )
            step = (gradient + _PRIOR_STRENGTH * (weights - prior)) / (
                hessian_bound + _PRIOR_STRENGTH
            )
            weights = np.maximum(weights - np.clip(step, -0.5, 0.5), 0)
            bias -= np.clip(
                (error.sum() + bias - _BIAS) / (curvature.sum() + 1), -0.5, 0.5
            )
        return weights, float(bias)


def _select_informative_words(
    examples: DataFrame, candidates: Sequence[str], base_model: ToxicityModel
) -> list[str]:
    """Return the candidates found in false negatives of ``base_model`` that contain few other candidates.

    Some rare words occur in toxic texts by chance, and add no signal where a known term already matches.
    Once a toxic text has a few duplicates, all of its rare words become candidates. Unlike abusive
    words, these always co-occur with many other candidates.
    """
    false_negatives = drop_toxic(examples.filter("toxic"), base_model)
    matrix = _FeatureMatrix.gather(
        false_negatives, ToxicityModel(tuple(candidates), (), max_edits=0)
    )
    is_informative = np.bincount(matrix.example) <= _MAX_TERM_CANDIDATES
    return [
        candidates[term_index]
        for term_index in np.unique(matrix.feature[is_informative[matrix.example]] // 2)
    ]


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    base_model: ToxicityModel = ToxicityModel(),
) -> ToxicityModel:
    """Extend and refit ``base_model`` on at most ``max_examples`` documents with ``labels`` (``doc_id``, ``toxic``).

    Labels with a null value, a null id or no matching document are ignored. An id is toxic if any of its labels
    is toxic, and only one of its texts is used. If there are no examples, ``base_model`` is returned unchanged.
    """
    examples = _sample_training_examples(documents, labels, max_examples)
    if examples.isEmpty():
        return base_model
    counts = _word_counts(examples)
    candidate_counts = counts.filter(
        f"toxic >= {MIN_TOXIC_EXAMPLES} AND toxic >= {MIN_TOXIC_SHARE} * (toxic + clean)"
    )
    candidates = sorted(candidate_counts.select("word").toArrow()["word"].to_pylist())
    new_terms = [
        word
        for word in _select_informative_words(examples, candidates, base_model)
        if word not in base_model.terms
    ]

    model = replace(base_model, terms=(*base_model.terms, *new_terms))
    model = replace(
        model,
        ordinary=(*base_model.ordinary, *_find_fuzzy_match_exclusions(counts, model)),
    )
    prior = np.ravel(
        [*base_model.weights, *[(_LEARNED, _LEARNED / 2)] * len(new_terms)]
    )
    weights, bias = _FeatureMatrix.gather(examples, model).fit(prior)
    term_weights = [
        (term, tuple(pair))
        for term, pair in zip(model.terms, weights.reshape(-1, 2).tolist())
    ]
    retained_weights = dict(
        entry for entry in term_weights if entry[1][0] >= _NEGLIGIBLE
    )
    return replace(
        model,
        terms=tuple(retained_weights),
        weights=tuple(retained_weights.values()),
        bias=bias,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and the contributing term matches (``uses``) for each input row.

    Each match has a ``term``, a zero-based ``word`` position, an edit distance (``edits``) and a ``context`` weight.
    Rows are scored in full and independently, without a shuffle. Null and duplicate ids pass through, a null or
    empty text gets the lowest score, other columns are ignored, and empty input produces empty output.
    """
    scored = documents.select(
        "doc_id", model.judge(documents.sparkSession, F.col("text")).alias("verdict")
    )
    return scored.select("doc_id", "verdict.*")


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns regardless of their names."""
    return documents.filter(
        model.judge(documents.sparkSession, F.col("text"))["score"] < threshold
    )
