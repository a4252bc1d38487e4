"""Match lexicon terms in texts and weight each match by its context."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kennelworks.llm.levenshtein import LexiconTrie
from kennelworks.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

# Common English insults, treated as toxic unless training on labelled examples shows otherwise.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "dimwit",
    "disgusting",
    "douchebag",
    "dumbass",
    "halfwit",
    "idiot",
    "idiotic",
    "imbecile",
    "jackass",
    "loser",
    "lowlife",
    "moron",
    "moronic",
    "nitwit",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "vermin",
    "worthless",
)

# Cue words for direct address and for reported or discussed speech, in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you",
    "your",
    "yours",
    "yourself",
    "dich",
    "dir",
    "dein",
    "bist",
    "toi",
    "vous",
    "eres",
    "usted",
    "tú",
)
REPORTED_SPEECH_WORDS = (
    "said",
    "says",
    "wrote",
    "called",
    "calling",
    "quote",
    "quoted",
    "word",
    "words",
    "term",
    "insult",
    "slur",
    "sagte",
    "nannte",
    "wort",
    "dit",
    "mot",
    "insulte",
    "dijo",
    "llamó",
    "palabra",
    "insulto",
)

# Context window size in words on each side of a match, and the weight multiplier for each context type.
CONTEXT_WORDS = 6
QUOTED, MENTIONED, ADDRESSED = 0.3, 0.4, 1.5

# Minimum term lengths that allow one edit and two edits, respectively.
MIN_LENGTHS_FOR_EDITS = (5, 10)

# Mask characters replace letters, as in "id*ot", except at the start or end of a word.
_MASK_CHARS = "*@$#"
_SEPARATORS = bytes(code for code in NOT_ALPHANUMERIC if chr(code) not in _MASK_CHARS)


def split_words(texts: pa.Array) -> tuple[TokenizedTexts, pa.StringArray]:
    """Return the lowercased words and their vocabulary, with mask characters trimmed from the ends of each entry."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), "[“”„«»]", '"')
    words = TokenizedTexts(
        pc.replace_substring_regex(texts, r"[\x{A0}¡¿\x{2000}-\x{206F}]", " "),
        _SEPARATORS,
        lower=False,
    )
    return words, pc.ascii_trim(words.vocabulary.cast(pa.string()), _MASK_CHARS)


@dataclass
class TermMatches:
    """The text index, word position, term index, edit distance and context weight of each match."""

    text: np.ndarray
    word: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    context: np.ndarray


class TermMatcher:
    """Fuzzy-matches terms with up to ``max_edits`` edits, allowing fewer for short terms."""

    def __init__(
        self, terms: Sequence[str], max_edits: int, ordinary: Sequence[str] = ()
    ):
        edit_limits = [
            min(
                sum(len(term) >= min_length for min_length in MIN_LENGTHS_FOR_EDITS),
                max_edits,
            )
            for term in terms
        ]
        # Excluded words match themselves exactly in the trie, so they are never treated as misspelled terms.
        ordinary = sorted(set(ordinary) - set(terms))
        self._trie = LexiconTrie([*terms, *ordinary], edit_limits + [0] * len(ordinary))
        self._terms = len(terms)

    def find(self, words: TokenizedTexts, vocabulary: pa.StringArray) -> TermMatches:
        vocab_indices, term_indices, edits = self._trie.match(vocabulary)
        terms, distances = np.full((2, len(vocabulary)), self._terms)
        terms[vocab_indices], distances[vocab_indices] = term_indices, edits
        positions = np.flatnonzero((terms < self._terms)[words.ids])
        text_indices = words.text_of(positions)
        word_ids = words.ids[positions]
        weights = _context_weights(words, vocabulary, positions, text_indices)
        return TermMatches(
            text_indices,
            positions - words.offsets[text_indices],
            terms[word_ids],
            distances[word_ids],
            weights,
        )


def _context_weights(
    words: TokenizedTexts,
    vocabulary: pa.StringArray,
    positions: np.ndarray,
    text_indices: np.ndarray,
) -> np.ndarray:
    """Return each match's weight: below 1 for quoted or reported speech, above 1 when it addresses the reader."""
    window_starts = np.maximum(positions - CONTEXT_WORDS, words.offsets[text_indices])
    window_ends = np.minimum(
        positions + CONTEXT_WORDS + 1, words.offsets[text_indices + 1]
    )

    def has_nearby_cue(cues: Sequence[str]) -> np.ndarray:
        is_cue = pc.is_in(vocabulary, value_set=pa.array(cues)).to_numpy(
            zero_copy_only=False
        )
        cue_positions = np.flatnonzero(is_cue[words.ids])
        return np.searchsorted(cue_positions, window_ends) > np.searchsorted(
            cue_positions, window_starts
        )

    # A match is quoted if its line has an odd number of quotation marks before it and at least one after it.
    quotes = np.flatnonzero(words.data == ord('"'))
    newlines = np.append(-1, np.flatnonzero(words.data == ord("\n")))
    line = np.searchsorted(newlines, words.starts[positions])
    first_quote, next_quote, end_quote = np.searchsorted(
        quotes, [newlines[line - 1], words.starts[positions], newlines[line]]
    )
    quoted = ((next_quote - first_quote) % 2 == 1) & (end_quote > next_quote)
    mentioned = has_nearby_cue(REPORTED_SPEECH_WORDS)
    addressed = has_nearby_cue(SECOND_PERSON_WORDS) & ~quoted & ~mentioned
    return QUOTED**quoted * MENTIONED**mentioned * ADDRESSED**addressed
