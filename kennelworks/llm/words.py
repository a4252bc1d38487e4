"""Split a batch of texts into words without creating a Python object per word."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kennelworks.llm.arrays import (
    binary_array,
    flatten_bytes,
    mix,
    lengths_to_offsets,
    concat_ranges,
    runs,
)

# Word separator bytes. All other bytes, including those of non-ASCII characters, are part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters + string.digits
)


class TokenizedTexts:
    """A batch of texts split into words, in order. A null text has no words.

    ``data`` holds the newline-terminated texts, and text ``i`` begins at byte ``text_starts[i]``.
    ``starts`` and ``ends`` are the byte offsets of each word. The words of text ``i`` have the
    indices from ``offsets[i]`` up to, but excluding, ``offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes, lower: bool = True):
        encoded = (pc.ascii_lower(texts) if lower else texts).cast(pa.binary())
        self.data, self.text_starts = flatten_bytes(
            pc.binary_join_element_wise(encoded.fill_null(b""), b"", b"\n")
        )
        is_word_byte = bytes(code not in separators for code in range(256))
        self.in_word = np.frombuffer(self.data.tobytes().translate(is_word_byte), bool)
        self.starts, self.ends = runs(self.in_word)
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return binary_array(
            self.ends - self.starts, self.data[self.in_word]
        ).dictionary_encode()

    @property
    def vocabulary(self) -> pa.BinaryArray:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike word ids, hashes are stable across batches."""
        data, offsets = flatten_bytes(self.vocabulary)
        prefix_sums = lengths_to_offsets(
            mix(concat_ranges(0, np.diff(offsets)) << 8 | data).view(np.int64)
        )
        return mix(np.diff(prefix_sums[offsets]))[self.ids]
