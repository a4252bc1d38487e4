"""Lossless round-trip tests for the range coder and token files."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from kennelworks.llm.range_coder import MAX_VOCABULARY, decode, encode
from kennelworks.llm.token_files import (
    DIRECTORY_ENTRY,
    CorruptBlockError,
    pack_block,
    read_blocks,
    read_tokens,
    unpack_block,
    write_tokens,
)
from kennelworks.llm.tokens import TextEncoder
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)


def bits_per_id(ids: np.ndarray, vocab_size: int) -> float:
    encoded = encode(ids, vocab_size)
    assert np.array_equal(decode(encoded, len(ids), vocab_size), ids)
    return 8 * len(encoded) / max(len(ids), 1)


@settings(deadline=None, database=None, max_examples=30)
@given(
    ids=st.lists(st.sampled_from([0, 1, 2, MAX_VOCABULARY - 1]), max_size=40),
    repeats=st.sampled_from([1, 1, 40]),
)
def test_token_ids_round_trip(ids, repeats):
    bits_per_id(np.array(ids * repeats, np.uint32), max(ids, default=0) + 1)


def test_compresses_patterns_at_each_context_order():
    rng = np.random.default_rng(0)
    noise, (first, second) = rng.integers(0, 4096, 120_000), rng.integers(
        0, 32, (2, 60_000)
    )
    assert 12 < bits_per_id(noise, 4096) < 12.6
    assert bits_per_id(first, 4096) < 5.3
    # Order 1: every second ID is determined by the previous ID. Order 2: every third ID by the previous two.
    assert bits_per_id(np.stack([first, 32 + first], axis=1).ravel(), 64) < 3.4
    assert (
        bits_per_id(
            np.stack([first, 32 + second, 64 + (first + second) % 32], axis=1).ravel(),
            96,
        )
        < 5
    )
    assert bits_per_id(np.zeros(100_000, int), 4096) < 0.2


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="vocabulary"):
        encode(np.array([5]), 5)


def test_detects_corruption_in_any_byte():
    block = pack_block(
        np.array([(7, True, 20)], DIRECTORY_ENTRY), np.arange(20, dtype=np.uint32)
    )
    # Intentionally corrupt the block by truncating it or flipping a single bit.
    flipped = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupted in (b"", block[:-1], *flipped):
        with pytest.raises(CorruptBlockError):
            unpack_block(corrupted)


def test_encoding_matches_tokenizer_for_any_char_between_uppercase_and_punctuation(
    tokenizer_path, token_ids
):
    texts = [
        ".",
        *(
            f"Ja{char}. I{char}, {char}! {char}J? 5{char}; {char} ."
            for char in map(chr, range(0x3100))
        ),
    ]
    encoder = TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    ids, _ = encoder.encode(pa.array(texts), end_id=2)
    assert encoder.by_word and np.array_equal(
        ids, [token_id for text in texts for token_id in (*token_ids(text), 2)]
    )


def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer_path, token_ids
):
    session = spark.newSession()
    output_dir = str(tmp_path / "tokens")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    documents = [
        *edge_case_documents(),
        *((500 - i, random_text(i, 3 * i)) for i in range(60)),
    ]
    write_tokens(
        with_clashing_columns(make_documents_df(session, documents)),
        output_dir,
        tokenizer_path,
        end_id=2,
        block_ids=3000,
    )

    rows = read_tokens(session, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in documents), key=lambda n: (n is None, n or 0)
    )
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows)]
    )[:-1].tolist()
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows],
        [(doc_id, token_ids(text) + [2]) for doc_id, text in documents],
    )
    blocks = read_blocks(session, output_dir).collect()
    assert len(blocks) > len({block.shard for block in blocks}) > 1
    assert all(
        len(unpack_block(bytes(block.data))[1]) == block.n_tokens
        for block in reversed(blocks)
    )


def test_empty_dataset_round_trips_and_is_not_overwritten(
    spark, tmp_path, tokenizer_path
):
    write_tokens(make_documents_df(spark, []), str(tmp_path), tokenizer_path, end_id=2)
    assert read_tokens(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            make_documents_df(spark, [(1, "a")]),
            str(tmp_path),
            tokenizer_path,
            end_id=2,
        )
