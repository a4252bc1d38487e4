"""Batch fuzzy matching of words against a lexicon (Schulz and Mihov, 2002).

A word's Levenshtein automaton has states (characters consumed, edits used). It is intersected with
the lexicon's trie by traversing both together, so only prefixes within the edit budget are visited.
An edit is an insertion, deletion, substitution, or transposition of adjacent characters. The
traversal is vectorized over thousands of words at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from kennelworks.llm.arrays import (
    flatten_bytes,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
)

_CODE_POINT_BITS = 21
_END_MARKER = ord("\n")
_WORDS_PER_TRAVERSAL = 2048

# Each state of the intersection is the position of the word's next character and a trie node.
States = tuple[np.ndarray, np.ndarray]


def _concat_states(parts: Sequence[States]) -> States:
    positions, nodes = zip(*parts)
    return np.concatenate(positions), np.concatenate(nodes)


class LexiconTrie:
    """A trie of distinct terms, each with its own maximum edit distance."""

    def __init__(self, terms: Sequence[str], edits: Sequence[int]):
        self._edits = np.array([*edits, -1])
        edges: dict[int, int] = {}
        # Per node: the term that ends there, and the maximum edits allowed by any term in its subtree.
        node_terms, budget = [-1], [max(edits, default=0)]
        for term_idx, term in enumerate(terms):
            node = 0
            for char in term:
                node = edges.setdefault(
                    node << _CODE_POINT_BITS | ord(char), len(node_terms)
                )
                if node == len(node_terms):
                    node_terms.append(-1)
                    budget.append(0)
                budget[node] = max(budget[node], edits[term_idx])
            node_terms[node] = term_idx
        keys = np.array(sorted(edges), np.int64)
        self._edges = pd.Index(keys)
        self._children = np.array([edges[key] for key in keys.tolist()], np.int64)
        self._fan_out = np.bincount(keys >> _CODE_POINT_BITS, minlength=len(node_terms))
        self._first_edge = lengths_to_offsets(self._fan_out)
        self._ending = np.array(node_terms)
        self._budget = np.array(budget)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each matching word's index, its closest term's index (first on ties), and the edit distance."""
        results = [np.empty((3, 0), np.int64)]
        for batch_start in range(0, len(words), _WORDS_PER_TRAVERSAL):
            data, offsets = flatten_bytes(
                words[batch_start : batch_start + _WORDS_PER_TRAVERSAL]
            )
            lines = (
                np.insert(data, offsets[1:], _END_MARKER)
                .tobytes()
                .decode(errors="replace")
            )
            chars = np.frombuffer(lines.encode("utf-32-le"), np.uint32).astype(np.int64)
            ends = np.flatnonzero(chars == _END_MARKER)
            states = np.append(0, ends[:-1] + 1), np.zeros(len(ends), np.int64)
            for distance in range(self._budget[0] + 1):
                pos, node = states = self._follow(
                    chars, self._edit(chars, states, distance) if distance else states
                )
                accepted = (chars[pos] == _END_MARKER) & (
                    self._edits[self._ending[node]] >= distance
                )
                word_idx = batch_start + np.searchsorted(ends, pos[accepted])
                results.append(
                    np.stack(
                        [
                            word_idx,
                            self._ending[node[accepted]],
                            np.full_like(word_idx, distance),
                        ]
                    )
                )
        word_idx, term_idx, edits = matches = np.concatenate(results, axis=1)
        matches = matches[:, np.lexsort((term_idx, edits, word_idx))]
        return tuple(matches[:, run_start_mask(matches[0])])

    def _step(self, pos: np.ndarray, node: np.ndarray, char: np.ndarray) -> States:
        """Advance one character in both the word and the trie, dropping states with no matching edge."""
        edge = self._edges.get_indexer(node << _CODE_POINT_BITS | char)
        matched = np.flatnonzero(edge >= 0)
        return pos[matched] + 1, self._children[edge[matched]]

    def _follow(self, chars: np.ndarray, states: States) -> States:
        """Return the given states and all states reachable from them without an edit."""
        reachable = [states]
        while len(reachable[-1][0]):
            pos, node = reachable[-1]
            reachable.append(self._step(pos, node, chars[pos]))
        return _concat_states(reachable)

    def _edit(self, chars: np.ndarray, states: States, distance: int) -> States:
        """Return the states reachable with one more edit, where the node's edit budget allows it."""
        pos, node = (values[self._budget[states[1]] >= distance] for values in states)
        has_next = chars[pos] != _END_MARKER
        deletions = pos[has_next] + 1, node[has_next]
        fan_out = self._fan_out[node]
        child_pos, child = insertions = (
            np.repeat(pos, fan_out),
            self._children[concat_ranges(self._first_edge[node], fan_out)],
        )
        can_substitute = np.repeat(has_next, fan_out)
        substitutions = child_pos[can_substitute] + 1, child[can_substitute]
        mid_pos, mid_node = self._step(
            pos[has_next], node[has_next], chars[pos[has_next] + 1]
        )
        transpositions = self._step(mid_pos, mid_node, chars[mid_pos - 1])
        return _concat_states([deletions, insertions, substitutions, transpositions])
