"""Tests for toxicity scoring. All abusive sentences are synthetic test data."""

from __future__ import annotations

import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kennelworks.llm.levenshtein import LexiconTrie
from kennelworks.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from kennelworks.operators.frames import literal_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@cache
def distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    costs = [distance(left[1:], right) + 1, distance(left, right[1:]) + 1]
    costs.append(distance(left[1:], right[1:]) + (left[0] != right[0]))
    if len(left) > 1 and left[:2] == right[1::-1]:
        costs.append(distance(left[2:], right[2:]) + 1)
    return min(costs)


@settings(deadline=None, database=None, max_examples=300)
@given(
    lexicon=st.dictionaries(
        st.text("abé😀", min_size=1, max_size=6), st.integers(0, 2), max_size=8
    ),
    words=st.lists(st.text("abcé😀", max_size=7), max_size=20),
)
def test_trie_finds_nearest_term_within_max_edits(lexicon, words):
    expected = []
    for word_index, word in enumerate(words):
        candidates = [
            (distance(word, term), term_index)
            for term_index, term in enumerate(lexicon)
            if distance(word, term) <= lexicon[term]
        ]
        expected += [
            (word_index, term_index, edits)
            for edits, term_index in sorted(candidates)[:1]
        ]
    trie = LexiconTrie(list(lexicon), list(lexicon.values()))
    assert list(zip(*trie.match(pa.array(words, pa.string())))) == expected


def score_texts(spark, texts, model=ToxicityModel()) -> list[float]:
    return [
        row.score
        for row in score_toxicity(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_flags_misspelled_abuse_but_not_similar_harmless_words(spark):
    abusive = [
        "You IDIOT!",
        "what an idi0t",
        "such a stpuid plan",
        "id*ot",
        "worthles junk",
        "***scum***",
        "the—moron",
    ]
    harmless = [
        "a closer look at the crash",
        "an idiom about a crown",
        "scam",
        "she studied idiosyncrasy",
    ]
    scores = score_texts(spark, abusive + harmless)
    assert [score >= THRESHOLD for score in scores] == [True] * len(abusive) + [
        False
    ] * len(harmless)


def test_context_distinguishes_quotation_from_abuse(spark):
    targeted, baseline, distant_cue, unclosed_quote, reported, quoted, curly_quoted = (
        score_texts(
            spark,
            [
                "you are an idiot",
                "he is an idiot",
                "she said it on a cold and rainy day, the idiot",
                'a 5" nail, idiot\n"',
                "the referee called him an idiot",
                'the sign read "you idiot" in red',
                "the sign read “you idiot” in red",
            ],
        )
    )
    assert (
        targeted
        > baseline
        == distant_cue
        == unclosed_quote
        >= THRESHOLD
        > reported
        > quoted
        == curly_quoted
    )


def test_matches_report_term_position_and_edit_distance(spark):
    (row,) = score_toxicity(
        make_documents_df(spark, [(1, "well, that morron left")])
    ).collect()
    assert [tuple(match) for match in row.uses] == [("moron", 2, 1, 1.0)]


def test_edge_case_documents_are_scored_and_retained_with_all_columns(spark):
    documents_df = with_clashing_columns(
        make_documents_df(
            spark, [*edge_case_documents(), (1, random_text(5, 50_000) + " you moron")]
        )
    )
    scores = score_toxicity(documents_df).collect()
    assert len(scores) == len(edge_case_documents()) + 1 and all(
        0 < row.score < 1 for row in scores
    )
    assert_same_rows(
        assert_columns_preserved(drop_toxic(documents_df), documents_df),
        edge_case_documents(),
    )


def test_training_without_examples_returns_default_model(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        train_toxicity(empty_df, literal_table(spark, [(1, 1)], LABELS_SCHEMA))
        == ToxicityModel()
    )
    assert (
        train_toxicity(
            make_documents_df(spark, [(1, "a")]),
            literal_table(spark, [], LABELS_SCHEMA),
        )
        == ToxicityModel()
    )
    assert score_toxicity(empty_df).count() == drop_toxic(empty_df).count() == 0


@pytest.mark.parametrize("label", [0, 1])
def test_training_handles_edge_cases_and_single_class(spark, label):
    labels = [(doc_id, label) for doc_id, _ in edge_case_documents()] + [
        (9000, None),
        (77, 1),
    ]
    model = train_toxicity(
        with_clashing_columns(make_documents_df(spark, edge_case_documents())),
        literal_table(spark, labels, LABELS_SCHEMA),
    )
    clean_score, abusive_score = score_texts(
        spark, ["good morning", "you idiot"], model
    )
    assert 0 < clean_score < abusive_score < 1


def test_training_learns_new_terms_but_ignores_filler_in_duplicated_text(spark):
    rng = random.Random(0)
    slurs = ["blorfing", "snarglé", "quibbet", "zorchful"]
    duplicated_text = random_text(999, 60, vocabulary=10**9)
    texts = [
        random_text(seed, 60, 300)
        + " "
        + " ".join(rng.sample(slurs, 2 * (seed % 8 == 0)))
        for seed in range(400)
    ]
    labels = [(seed, int(seed % 8 == 0 or seed >= 400)) for seed in range(420)]
    documents_df = make_documents_df(
        spark, enumerate(texts + [duplicated_text + " you idiot"] * 20)
    )
    model = train_toxicity(documents_df, literal_table(spark, labels, LABELS_SCHEMA))
    assert set(model.terms) - set(ToxicityModel().terms) == set(slurs)
    unseen = [
        random_text(500, 60, 300) + suffix
        for suffix in (" quibbet blorfing", " Snarglé zorchfull", "")
    ] + [duplicated_text]
    assert [score >= THRESHOLD for score in score_texts(spark, unseen, model)] == [
        True,
        True,
        False,
        False,
    ]


def test_training_ignores_words_that_only_cooccur_with_known_insults(spark):
    suffixes = ["idiot on the gazebo"] * 5 + ["quibbet"] * 5 + [""] * 40
    texts = [
        f"{random_text(seed, 60, 100)} {suffix}" for seed, suffix in enumerate(suffixes)
    ]
    labels_df = literal_table(
        spark,
        [(seed, int(bool(suffix))) for seed, suffix in enumerate(suffixes)],
        LABELS_SCHEMA,
    )
    model = train_toxicity(make_documents_df(spark, enumerate(texts)), labels_df)
    assert [
        score >= THRESHOLD
        for score in score_texts(spark, ["a gazebo", "a quibbet"], model)
    ] == [False, True]
