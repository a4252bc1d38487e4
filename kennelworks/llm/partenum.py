"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Sets of similar size form a band, within which the Jaccard threshold bounds the Hamming distance
between two similar sets. Shingles are hashed into enough partitions that two such sets differ by at
most one shingle in some of them. Each partition is hashed into subpartitions, and every leave-one-out
subset of those yields a signature. The subset that omits the differing subpartition matches in both sets.

Slightly more partitions are used than required, so similar sets share several signatures. Each set can
therefore prune its most frequent signatures, which come from empty partitions and boilerplate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from kennelworks.llm.arrays import (
    run_start_mask,
    mix,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from kennelworks.llm.words import WHITE_SPACE, TokenizedTexts

# A signature's lowest bits hold its band.
BAND_BITS = 7

_BAND_GROWTH = Fraction(3, 2)
_EXTRA_SHARE, _EXTRA_PARTS = Fraction(1, 5), 2
_WORD_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text in a batch, stored as a flat array with per-text sizes."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ``width``-word shingles, splitting on whitespace and lowercasing A-Z. A shorter text is one shingle."""
        words = TokenizedTexts(texts, WHITE_SPACE)
        # Zero-pad each text so that a short text still yields one full-width shingle.
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
        rolling_hashes = padded.copy()
        for shift in range(1, width):
            rolling_hashes *= _WORD_HASH_MULTIPLIER
            rolling_hashes[:-shift] += padded[shift:]
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = mix(
            rolling_hashes[
                concat_ranges(lengths_to_offsets(words.counts + width - 1)[:-1], counts)
            ]
        )
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        distinct_mask = run_start_mask(hashes)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return cls(
            hashes[distinct_mask], np.diff(lengths_to_offsets(distinct_mask)[offsets])
        )

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two 64-bit hash sums per set, which together form its fingerprint."""
        offsets = lengths_to_offsets(self.sizes)
        first, second = (
            lengths_to_offsets(values.view(np.int64))[offsets]
            for values in (self.hashes, mix(self.hashes))
        )
        return np.diff(first), np.diff(second)


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme in which two non-empty sets share signatures if their Jaccard similarity reaches ``threshold``."""

    threshold: Fraction
    subparts: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.subparts < 2:
            raise ValueError(
                "The threshold lies above 0 and up to 1, and a part has at least two subparts."
            )

    @cached_property
    def _largest(self) -> np.ndarray:
        """The maximum set size of each band. Similar sets fall in the same band or in adjacent bands."""
        max_sizes = [8]
        while max_sizes[-1] < 2**32 / self.threshold:
            max_sizes.append(
                math.ceil(max_sizes[-1] * max(_BAND_GROWTH, 1 / self.threshold))
            )
        return np.array(max_sizes)

    @cached_property
    def _parts(self) -> np.ndarray:
        min_parts = (
            Fraction(int(max_distance) + 1, 2)
            for max_distance in self._differences(2 * self._largest)
        )
        return np.array(
            [
                math.ceil(num_parts * (1 + _EXTRA_SHARE)) + _EXTRA_PARTS
                for num_parts in min_parts
            ]
        )

    def _differences(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets, given the sum of their sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def bands(
        self, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (set mask, band, number of prunable signatures) for each set's own band, then for the next band.

        A pair is matched in the band of its larger set.
        """
        max_match_size = sizes * self.threshold.denominator // self.threshold.numerator
        own_band = np.searchsorted(self._largest, sizes)
        max_band = np.searchsorted(self._largest, max_match_size)
        for mask, band in ((sizes > 0, own_band), (max_band > own_band, max_band)):
            num_parts = self._parts[band]
            max_distance = self._differences(
                sizes + np.minimum(max_match_size, self._largest[band])
            )
            # The first difference in a partition changes all but one of its signatures; the second changes the last.
            min_shared = np.maximum(
                2 * num_parts - max_distance,
                self.subparts * num_parts - (self.subparts - 1) * max_distance,
            )
            yield mask, band[mask], min_shared[mask] - 1

    def signatures(self, sets: ShingleSets) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of set indices and signatures, covering every signature of every set."""
        for mask, band, _ in self.bands(sets.sizes):
            hashes = sets.hashes[np.repeat(mask, sets.sizes)]
            sizes = sets.sizes[mask]
            num_buckets = self._parts[band] * self.subparts
            bucket_idx = (hashes >> np.uint64(33)).view(np.int64) * np.repeat(
                num_buckets, sizes
            ) >> 31
            bucket_sums = np.zeros(num_buckets.sum(), np.uint64)
            np.add.at(
                bucket_sums,
                bucket_idx + np.repeat(lengths_to_offsets(num_buckets)[:-1], sizes),
                hashes,
            )
            part_sums = np.repeat(
                bucket_sums.reshape(-1, self.subparts).sum(axis=1), self.subparts
            )
            subset_hashes = mix(
                part_sums - bucket_sums + mix(concat_ranges(0, num_buckets))
            ).view(np.int64)
            set_idx = parent_indices(num_buckets)
            yield np.flatnonzero(mask)[set_idx], subset_hashes << BAND_BITS | band[
                set_idx
            ]
