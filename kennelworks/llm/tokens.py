"""Encode texts as token ids using a tokenizer file from the `tokenizers` library.

Ids are packed into binary values as little-endian unsigned 32-bit integers, because Spark copies
binary values in bulk but processes arrays element by element.
"""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kennelworks.llm.arrays import binary_array, list_array, lengths_to_offsets
from kennelworks.llm.words import WHITE_SPACE, TokenizedTexts
from kennelworks.llm.workers import WorkerLocal

ID_TYPE = np.dtype("<u4")

# Each worker caches the token ids of this many words (about 50 MB) before clearing its cache.
REMEMBERED_WORDS = 1_500_000

_WORDS_PER_CALL = 64
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))

# Lookup table for whether a byte pair ends in a lowercase letter, ASCII or two-byte (e.g. accented Latin, Cyrillic).
_TWO_BYTE_LETTERS = [
    char.encode()
    for char in map(chr, range(0x80, 0x800))
    if char.isalpha() and char.islower()
]
_ENDS_IN_LETTER = np.tile(
    np.isin(np.arange(256), range(ord("a"), ord("z") + 1)), (256, 1)
)
_ENDS_IN_LETTER[tuple(zip(*_TWO_BYTE_LETTERS))] = True

# Texts used to detect whether a tokenizer is sensitive to case, whitespace or adjacent words.
_PROBE_TEXTS = (
    " One  two\tTHREE\n\nfour.\r\nIt's five, 56 é\v(x)\f'll ",
    "a. b, c; d: e! f? a a",
    "\u0301e \u0301 漢 字 <|x|>",
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes batches of texts without adding special tokens.

    Some tokenizers fold case, discard whitespace and never merge across words. For those, each distinct
    word is encoded once and cached, which is several times faster. Other tokenizers encode the full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        self._last_ids = np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ],
            ID_TYPE,
        )
        self._forget()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            *_PROBE_TEXTS,
            *(f"a {token} {token.swapcase()} b{token}c" for token in added_tokens),
        ]
        self.by_word = self._encode_by_word(pa.array(probes)).equals(
            self._encode_whole(probes)
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids, with ``end_id`` after each text, and per-text counts. Treat nulls as empty."""
        texts = texts.fill_null("")
        encoded = (
            self._encode_by_word(texts)
            if self.by_word
            else self._encode_whole(texts.to_pylist())
        )
        lengths = encoded.value_lengths().to_numpy()
        return (
            np.insert(
                encoded.flatten().to_numpy(), lengths_to_offsets(lengths)[1:], end_id
            ),
            lengths + 1,
        )

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _encode_whole(self, texts: list[str]) -> pa.ListArray:
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return list_array(
            np.fromiter(map(len, encoded), np.int64),
            np.fromiter(chain.from_iterable(encoded), ID_TYPE),
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = TokenizedTexts(texts, WHITE_SPACE, lower=False)
        # Split off trailing punctuation so that a word is not cached once per punctuation mark.
        split_indices = np.flatnonzero(
            _IS_CLOSING_PUNCTUATION[words.data[words.ends - 1]]
        )
        preceding_bytes = (
            words.data.take(words.ends[split_indices] - offset, mode="clip")
            for offset in (3, 2)
        )
        split_indices = split_indices[_ENDS_IN_LETTER[tuple(preceding_bytes)]]
        lengths = words.ends - words.starts
        lengths[split_indices] -= 1
        pieces = binary_array(
            np.insert(lengths, split_indices + 1, 1), words.data[words.in_word]
        ).dictionary_encode()
        raw_pieces = pieces.dictionary.cast(pa.string())
        # Lowercase only alphabetic words: case affects added-token matching and accent composition.
        normalized = pc.if_else(
            pc.utf8_is_alpha(raw_pieces), pc.ascii_lower(raw_pieces), raw_pieces
        ).dictionary_encode()
        ids = (
            self._ids_of(normalized.dictionary)
            .take(normalized.indices)
            .take(pieces.indices)
        )
        piece_offsets = words.offsets + np.searchsorted(split_indices, words.offsets)
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)

    def _ids_of(self, vocabulary: pa.StringArray) -> pa.ListArray:
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        vocab_indices = pc.index_in(self._words, value_set=vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._words = pa.concat_arrays([self._words, vocabulary.take(cache_misses)])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(vocabulary.take(cache_misses))]
        )
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words, batching the alphabetic ones when the vocabulary has end-of-word markers."""
        is_non_alpha = ~pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_words = words.filter(~is_non_alpha)
        batches = pa.ListArray.from_arrays(
            [*range(0, len(alpha_words), _WORDS_PER_CALL), len(alpha_words)],
            alpha_words,
        )
        ids = self._encode_whole(
            pc.binary_join(batches, " ").to_pylist()
        ).values.to_numpy()
        word_ends = np.flatnonzero(np.isin(ids, self._last_ids))
        if len(word_ends) != len(alpha_words):
            return self._encode_whole(words.to_pylist())
        alpha_ids = list_array(np.diff(word_ends, prepend=-1), ids)
        all_ids = pa.concat_arrays(
            [alpha_ids, self._encode_whole(words.filter(is_non_alpha).to_pylist())]
        )
        return all_ids.take(
            np.where(
                is_non_alpha,
                len(alpha_words) + np.cumsum(is_non_alpha),
                np.cumsum(~is_non_alpha),
            )
            - 1
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> WorkerLocal[TextEncoder]:
    """Return a worker-local encoder for one job. The driver broadcasts the file, so executors need no local copy."""
    broadcast_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return WorkerLocal(lambda: TextEncoder(broadcast_json.value))
