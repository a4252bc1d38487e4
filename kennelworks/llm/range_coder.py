"""An adaptive context-mixing range coder for one block of token ids.

Three models predict each id. The order-0 model counts all ids seen so far. The order-1 and order-2
models each predict the id that recently followed the previous one or two ids, with a confidence
counter. Mixing weights are learned from the hit rate at each confidence level, and the mixed
distribution drives the range coder.

The block is split into lanes that advance in lockstep, so each NumPy call processes thousands of
ids. The lanes share the models, which are reset for every block. Only integer arithmetic is used,
so a block decodes identically on any machine.
"""

from __future__ import annotations

import numpy as np

from kennelworks.llm.arrays import lengths_to_offsets

IDS_PER_LANE = 512

# A probability is an 8-bit weight times a 20-bit frequency. Every id has a frequency of at least 1.
_WEIGHT_BITS, _FREQUENCY_BITS = 8, 20
_PROBABILITY_BITS = _WEIGHT_BITS + _FREQUENCY_BITS
MAX_VOCABULARY = 1 << (_FREQUENCY_BITS - 1)

# The coder renormalizes by one 32-bit word whenever its range drops below 2^31.
_WORD_BITS = 32
_RENORM_THRESHOLD = 1 << (_WORD_BITS - 1)

# A context entry packs the predicted id above a 4-bit confidence counter. Order-2 contexts are hashed to entries.
_TRUST_BITS, _MOST_TRUST, _REWARD = 4, 15, 3
_PAIR_BITS, _PAIR_FACTOR = 19, 0x9E3779B1
_NUM_CONTEXTS = 2 << 2 * _TRUST_BITS


def _block_shape(count: int) -> tuple[int, int]:
    """Return the number of lanes and steps for a block of ``count`` ids."""
    num_lanes = max(-(-count // IDS_PER_LANE), 1)
    return num_lanes, -(-count // num_lanes)


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[..., indices]`` without the bounds check, which costs as much as the lookup."""
    return table.take(indices, axis=-1, mode="clip")


class _MixtureModel:
    """Model state for one block. At each step, call `predict`, `find` (when decoding), `interval`, then `learn`."""

    def __init__(self, vocabulary: int, num_lanes: int):
        self._vocabulary = vocabulary
        self._steps = 0
        self._next_refresh = 0
        self._counts = np.zeros(vocabulary, np.int64)
        self._entries = np.zeros(vocabulary + (1 << _PAIR_BITS), np.int32)
        # Row 0 is for order 1 and row 1 for order 2.
        self._slots = np.zeros((2, num_lanes), np.int64)
        self._slots[1] = vocabulary
        # Per mixing context, how often neither prediction, only the first, only the second, or both were correct.
        self._outcomes = np.zeros((_NUM_CONTEXTS, 4), np.int64)

    def _refresh(self) -> None:
        """Recompute frequencies and weights from the counts, at increasing intervals as they converge."""
        self._next_refresh = self._steps + self._steps // 2 + 1
        smoothed_counts = self._counts * 64 + 1
        self._frequencies = (
            1
            + smoothed_counts
            * ((1 << _FREQUENCY_BITS) - self._vocabulary)
            // smoothed_counts.sum()
        )
        self._below, self._owners = lengths_to_offsets(self._frequencies), None
        _, order1_hits, order2_hits, both_hits = self._outcomes.T
        totals = self._outcomes.sum(axis=1) + 8
        weights = (
            np.stack([order1_hits, order2_hits + both_hits])
            * ((1 << _WEIGHT_BITS) - 1)
            // totals
        )
        self._bonuses = (weights << _FREQUENCY_BITS).astype(np.int32)
        self._base_weights = (1 << _WEIGHT_BITS) - weights.sum(axis=0)

    def predict(self) -> None:
        if self._steps == self._next_refresh:
            self._refresh()
        entries = _take_unchecked(self._entries, self._slots)
        self._guesses, self._trust = entries >> _TRUST_BITS, entries & _MOST_TRUST
        models_agree = self._guesses[0] == self._guesses[1]
        self._situation = (
            (self._trust[0] << _TRUST_BITS | self._trust[1]) << 1 | models_agree
        ).astype(np.int64)
        self._bonus = _take_unchecked(self._bonuses, self._situation)
        self._base = _take_unchecked(self._base_weights, self._situation)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative probability of all smaller ids, and the probability of the id itself."""
        self._hits = self._guesses == ids
        mass_below = self._bonus * (self._guesses < ids)
        hit_mass = self._bonus * self._hits
        indices = ids.astype(np.int64)
        start = self._base * _take_unchecked(self._below, indices) + (
            mass_below[0] + mass_below[1]
        )
        return start, self._base * _take_unchecked(self._frequencies, indices) + (
            hit_mass[0] + hit_mass[1]
        )

    def find(self, target: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains ``target``, by order-0 lookup after subtracting the higher-order mass."""
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(self._vocabulary, dtype=np.int32), self._frequencies
            )
        offsets = (
            target - self._base * _take_unchecked(self._below, self._guesses)
        ).astype(np.int32)
        is_swapped = self._guesses[1] < self._guesses[0]
        offsets[0] -= self._bonus[1] * is_swapped
        offsets[1] -= self._bonus[0] * ~is_swapped
        mass_below = np.minimum(np.maximum(offsets, 0), self._bonus)
        return _take_unchecked(
            self._owners, (target - (mass_below[0] + mass_below[1])) // self._base
        )

    def learn(self, ids: np.ndarray) -> None:
        """Update the models. A hit raises confidence; a miss lowers it, or replaces the prediction if already zero."""
        confidence = np.minimum(
            self._trust + self._hits * np.int32(_REWARD + 1) - 1, _MOST_TRUST
        )
        entries = self._guesses << _TRUST_BITS | confidence
        # When lanes share an entry, the last lane's update overwrites the others.
        self._entries[self._slots.ravel()] = (
            entries + ((ids << _TRUST_BITS) - entries) * (confidence < 0)
        ).ravel()
        outcome_idx = self._situation * 4 + (
            self._hits[0] + self._hits[1] * np.uint8(2)
        )
        np.add.at(self._outcomes.reshape(-1), outcome_idx, 1)
        self._slots[1] = (
            (self._slots[0] * _PAIR_FACTOR >> 8) + ids & (1 << _PAIR_BITS) - 1
        ) + self._vocabulary
        self._slots[0] = ids
        np.add.at(self._counts, self._slots[0], 1)
        self._steps += 1


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """Encode ids in ``[0, vocabulary)`` as a 16-bit word count per lane, followed by all the 32-bit words."""
    if (
        not 0 < vocabulary <= MAX_VOCABULARY
        or ids.max(initial=0) >= vocabulary
        or ids.min(initial=0) < 0
    ):
        raise ValueError(
            f"Ids must lie within a vocabulary of at most {MAX_VOCABULARY}."
        )
    num_lanes, num_steps = _block_shape(len(ids))
    ids_by_step = (
        np.pad(ids.astype(np.int32), (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.copy()
    )
    model = _MixtureModel(vocabulary, num_lanes)
    words, (write_pos, low) = np.zeros((num_steps + 1, num_lanes), np.int64), np.zeros(
        (2, num_lanes), np.int64
    )
    width = np.full(num_lanes, 1 << _WORD_BITS)
    for step_ids in ids_by_step:
        model.predict()
        start, size = model.interval(step_ids)
        unit = width >> _PROBABILITY_BITS
        low += start * unit
        width = size * unit
        renorm_lanes = np.flatnonzero(width < _RENORM_THRESHOLD)
        words.ravel()[write_pos[renorm_lanes] * num_lanes + renorm_lanes] = low[
            renorm_lanes
        ]
        write_pos[renorm_lanes] += 1
        low[renorm_lanes] = 0
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(step_ids)
    words[write_pos, np.arange(num_lanes)] = low

    # Words were stored with their overflow bits, so propagate the carries into the preceding words.
    words = words[: write_pos.max() + 1]
    for word_idx in range(len(words) - 1, 0, -1):
        words[word_idx - 1] += words[word_idx] >> _WORD_BITS
    written_mask = np.arange(len(words)) <= write_pos[:, None]
    return (write_pos + 1).astype("<u2").tobytes() + words.astype("<u4").T[
        written_mask
    ].tobytes()


def decode(encoded: bytes, count: int, vocabulary: int) -> np.ndarray:
    """Decode ``count`` token ids from the output of `encode`."""
    num_lanes, num_steps = _block_shape(count)
    words = np.frombuffer(encoded, "<u4", offset=2 * num_lanes).copy()
    read_pos = lengths_to_offsets(np.frombuffer(encoded, "<u2", num_lanes))[:-1]
    model = _MixtureModel(vocabulary, num_lanes)
    ids_by_step = np.empty((num_steps, num_lanes), np.int32)
    code = words[read_pos].astype(np.int64)
    width = np.full(num_lanes, 1 << _WORD_BITS)
    for step_ids in ids_by_step:
        model.predict()
        unit = width >> _PROBABILITY_BITS
        step_ids[:] = model.find(code // unit)
        start, size = model.interval(step_ids)
        code -= start * unit
        width = size * unit
        renorm_lanes = np.flatnonzero(width < _RENORM_THRESHOLD)
        read_pos[renorm_lanes] += 1
        code[renorm_lanes] = (
            code[renorm_lanes] << _WORD_BITS | words[read_pos[renorm_lanes]]
        )
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(step_ids)
    return ids_by_step.T.astype("<u4", order="C").reshape(-1)[:count]
