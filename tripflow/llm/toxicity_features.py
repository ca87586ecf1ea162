"""Dense features for toxicity classification, computed only from the text and a lexicon."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence
from itertools import repeat
from operator import itemgetter

import numpy as np

FEATURES = (
    "lexicon_density",
    "lexicon_weight",
    "peak_weight",
    "strongest_hit",
    "second_strongest_hit",
    "second_person_density",
    "addressed_density",
    "capital_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

# Common English insults, which are weighted even if they do not appear in the labelled data.
INSULTS = frozenset(
    singular + suffix
    for singular in "asshole bastard bitch cretin dumbass idiot imbecile moron scumbag".split()
    for suffix in ("", "s")
)

# Second-person pronouns in English, German, French and Spanish, excluding those that are ambiguous across languages.
SECOND_PERSON = frozenset(
    "you your yours yourself dich dein deine euch tu toi vous votre tú usted ustedes vosotros".split()
)

# Word prefixes serve as stems, so that inflected forms share statistics.
STEM_LENGTHS = (5, 7)
STEM_MARKER = "-"

# Window sizes in words: the maximum distance to a pronoun for a hit to count as addressed, and the span for peak weight.
_SECOND_PERSON_WINDOW = 5
_PEAK_WINDOW_WORDS = 200

_LETTERS = re.compile(r"[^\W\d_]+")
_LEETSPEAK_PATTERN = re.compile(r"[013457@$*](?<=[^\W\d_].)[013457@$*]?(?=[^\W\d_])")
_LEETSPEAK_TRANSLATION = str.maketrans("013457@$", "oieastas")
_UPPERCASE_BYTES = string.ascii_uppercase.encode()


def extract_normalized_words(text: bytes) -> tuple[list[str], int]:
    """Return the lowercased words with leetspeak such as ``id10t`` normalized, and the number of obfuscations."""
    lowered = text.decode(errors="replace").lower()
    normalized, n_obfuscations = _LEETSPEAK_PATTERN.subn(
        lambda match: match[0].translate(_LEETSPEAK_TRANSLATION), lowered
    )
    return _LETTERS.findall(normalized), n_obfuscations


def extract_terms(word: str) -> list[str]:
    return [
        word,
        *(
            word[:length] + STEM_MARKER
            for length in STEM_LENGTHS
            if len(word) >= length
        ),
    ]


def distinct_terms(text: bytes) -> list[str]:
    return list(
        {
            term
            for word in set(extract_normalized_words(text)[0])
            for term in extract_terms(word)
        }
    )


class WordWeights:
    """Maps a word to the highest ``lexicon`` weight among the word itself and its stems."""

    def __init__(self, lexicon: Mapping[str, float]):
        self._words = {**lexicon, **dict.fromkeys(INSULTS, 1.0)}
        stems = {
            term.removesuffix(STEM_MARKER): weight
            for term, weight in lexicon.items()
            if term.endswith(STEM_MARKER)
        }
        self._stems = {
            length: {stem: stems[stem] for stem in stems if len(stem) == length}
            for length in STEM_LENGTHS
        }

    def of(self, words: Sequence[str]) -> np.ndarray:
        lookups = [(self._words, words)]
        lookups += [
            (stems, map(itemgetter(slice(length)), words))
            for length, stems in self._stems.items()
        ]
        return np.max(
            [
                np.fromiter(map(weights.get, keys, repeat(0.0)), float)
                for weights, keys in lookups
            ],
            axis=0,
        )


def extract_features(text: bytes, weights: WordWeights) -> list[float]:
    """Compute the ``FEATURES`` values for the full text. An empty text yields all zeros."""
    words, n_obfuscations = extract_normalized_words(text)
    word_weights = weights.of(words)
    hit_positions = np.flatnonzero(word_weights)
    pronoun_positions = np.flatnonzero(
        np.fromiter(map(SECOND_PERSON.__contains__, words), bool, len(words))
    )

    is_addressed = pronoun_positions.searchsorted(
        hit_positions - _SECOND_PERSON_WINDOW
    ) < pronoun_positions.searchsorted(hit_positions + _SECOND_PERSON_WINDOW, "right")
    cumulative_weights = np.concatenate([[0.0], word_weights[hit_positions].cumsum()])
    peak_weight = (
        cumulative_weights[
            hit_positions.searchsorted(hit_positions + _PEAK_WINDOW_WORDS)
        ]
        - cumulative_weights[:-1]
    ).max(initial=0.0)
    second_strongest, strongest = sorted([0.0, 0.0, *word_weights[hit_positions]])[-2:]
    n_words = max(len(words), 1)
    n_bytes = max(len(text), 1)
    return [
        cumulative_weights[-1] / n_words,
        cumulative_weights[-1],
        peak_weight,
        strongest,
        second_strongest,
        len(pronoun_positions) / n_words,
        word_weights[hit_positions[is_addressed]].sum() / n_words,
        (len(text) - len(text.translate(None, _UPPERCASE_BYTES))) / n_bytes,
        (text.count(b"!") + text.count(b"?")) / n_bytes,
        n_obfuscations / n_words,
    ]
