"""Tests for splitting, chunking and tokenizing batches of texts."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kennelworks.llm import tokens
from kennelworks.llm.tokens import TextEncoder, resolve_tokenizer_path
from kennelworks.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, TokenizedTexts
from kennelworks.llm.workers import chunk_slices, rebatch_by_key
from tests.llm.corpora import ALPHANUMERIC_WORD, SPACED_WORD, random_text, split_words

FRAGMENTS = [
    *"aAIJtTsS1 .,;!'~<=\n\t\v\0\x1c\x85\xa0\u030c\u0308\u0307\u0338éİΣ漢😀",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=6,
)


@pytest.mark.parametrize(
    "separators, pattern",
    [(NOT_ALPHANUMERIC, ALPHANUMERIC_WORD), (WHITE_SPACE, SPACED_WORD)],
)
@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_word_splitting_matches_reference_regex(separators, pattern, texts):
    tokenized = TokenizedTexts(
        pa.array(["skipped", *texts], pa.string())[1:], separators
    )
    expected = [split_words(text, pattern) for text in texts]
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert [
        word.decode() for word in tokenized.vocabulary.take(tokenized.ids).to_pylist()
    ] == sum(expected, [])
    assert len(set(tokenized.hashes())) == len(tokenized.vocabulary)


def test_word_hash_is_independent_of_batch():
    first, second = (
        TokenizedTexts(pa.array([text]), WHITE_SPACE).hashes()
        for text in ("ab ba", "c BA ab")
    )
    assert first.tolist() == [second[2], second[1]]


def test_chunks_cover_all_rows_and_rebatching_does_not_split_groups():
    batch = pa.record_batch(
        {
            "group": [1, 1, 1, 1, 2, 3, 3, 4],
            "text": ["aaaa", None, "a" * 50, "", *"bcde"],
        }
    )
    assert (
        sum(
            (
                batch["text"][chunk].to_pylist()
                for chunk in chunk_slices(batch["text"], 3)
            ),
            [],
        )
        == batch["text"].to_pylist()
    )
    keys_per_batch = [
        chunk["group"].to_pylist()
        for chunk in rebatch_by_key([batch[:2], batch[2:6], batch[6:]], "group", 1)
    ]
    assert keys_per_batch == [[1, 1, 1, 1], [2], [3, 3], [4]]


@cache
def encoders(name: str) -> tuple[TextEncoder, Tokenizer]:
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_encoding_matches_tokenizer(name: str, texts: list[str | None]) -> None:
    encoder, tokenizer = encoders(name)
    ids, lengths = encoder.encode(pa.array(texts, pa.string()), end_id=2)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, database=None, max_examples=400)
@given(texts=TEXTS)
def test_encoding_matches_tokenizer(name, texts):
    assert_encoding_matches_tokenizer(name, texts)


def test_encoding_matches_tokenizer_for_uppercase_with_combining_marks():
    assert_encoding_matches_tokenizer(
        "word_bpe_49k.json", ["J\u030c j\u030c T\u0308. I\u0307t i\u0307t"]
    )


def test_per_word_encoding_requires_tokenizer_that_respects_word_boundaries():
    assert (
        encoders("word_bpe_49k.json")[0].by_word
        and not encoders("byte_bpe_50k.json")[0].by_word
    )


def test_encoding_matches_tokenizer_when_word_cache_overflows(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 100)
    for seed in range(4):
        assert_encoding_matches_tokenizer("word_bpe_49k.json", [random_text(seed, 90)])
