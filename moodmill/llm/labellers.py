"""Heuristic labelling functions that vote on whether a text is prose, and a label model of their accuracies."""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from moodmill.llm.words import CASE_PRESERVING_TABLE, Words, combine_hashes

GOOD, BAD, ABSTAIN = 1, -1, 0
LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL = (1 << bit for bit in range(5))

_KINDS = {
    LOWER: string.ascii_lowercase,
    UPPER: string.ascii_uppercase,
    DIGIT: string.digits,
    PUNCTUATION: ".,;:?'\"()-",
}
# Treat non-ASCII bytes as lowercase letters so that non-Latin scripts are not classified as noise.
_KIND_OF_BYTE = bytes(
    next(
        (flag for flag, chars in _KINDS.items() if chr(byte) in chars),
        LOWER if byte >= 0x80 else SYMBOL,
    )
    * (chr(byte) != " ")
    for byte in range(256)
)
_SENTENCE_ENDS = list(b".!?")
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


class WordFeatures(Words):
    """Tokenized texts with per-word character class and repetition features."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts, CASE_PRESERVING_TABLE)
        self.byte_kinds = np.frombuffer(
            self.data.tobytes().translate(_KIND_OF_BYTE), np.uint8
        )
        self.kinds = np.bitwise_or.reduceat(self.byte_kinds, self.starts)
        self.word_hashes = self.hashes()
        self.in_text = combine_hashes(self.owners(), self.word_hashes)
        prev_word = self.previous(self.in_text)
        prev_bigram = self.previous(combine_hashes(prev_word, self.in_text))
        self.echoes = prev_word == self.in_text
        self.ends_known_phrase = is_repeat(combine_hashes(prev_bigram, self.in_text))

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word values by one position, filling with 0 at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1][self.counts > 0]] = 0
        return shifted

    def share(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of the per-word values for each text."""
        return self.total(values) / np.maximum(self.counts, 1)

    def share_of_bytes(self, char_class_mask: int) -> np.ndarray:
        positions = np.flatnonzero(self.byte_kinds & char_class_mask != 0)
        text_starts = np.append(self.starts, len(self.data))[self.bounds]
        return np.diff(np.searchsorted(positions, text_starts)) / np.maximum(
            self.total(self.sizes), 1
        )


def is_repeat(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for every occurrence of a value except the first."""
    sort_indices = np.argsort(values)
    sorted_values = values[sort_indices]
    mask = np.ones(len(values), bool)
    mask[
        np.minimum.reduceat(
            sort_indices,
            np.flatnonzero(np.diff(sorted_values, prepend=sorted_values[:1] + 1)),
        )
    ] = False
    return mask


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes ``GOOD`` if ``measure`` is within ``typical``, ``BAD`` if outside ``tolerated``.

    It abstains in between and on texts with fewer than ``min_words`` words. ``fault`` is the fault type it detects.
    """

    name: str
    fault: str
    measure: Callable[[WordFeatures], np.ndarray]
    typical: tuple[float, float]
    tolerated: tuple[float, float]
    min_words: int = 3

    def votes(self, words: WordFeatures) -> np.ndarray:
        metric = self.measure(words)
        is_typical, is_tolerated = (
            (low <= metric) & (metric <= high)
            for low, high in (self.typical, self.tolerated)
        )
        return np.select(
            [words.counts < self.min_words, is_typical, ~is_tolerated],
            [ABSTAIN, GOOD, BAD],
            ABSTAIN,
        )


def _vocabulary_growth(words: WordFeatures) -> np.ndarray:
    """Return Herdan's C, log(distinct words) / log(words), which is largely independent of text length."""
    return np.log(np.maximum(words.total(~is_repeat(words.in_text)), 1)) / np.log(
        np.maximum(words.counts, 2)
    )


def _function_word_ratio(words: WordFeatures) -> np.ndarray:
    """Return the fraction of very short words, a language-agnostic proxy for stop words."""
    return words.share((words.sizes <= 3) & (words.kinds & LOWER > 0))


def _sentence_end_ratio(words: WordFeatures) -> np.ndarray:
    return words.share(np.isin(words.data[words.ends - 1], _SENTENCE_ENDS))


LABELLERS = (
    Labeller(
        "symbols", "noise", lambda w: w.share_of_bytes(SYMBOL), (0, 0.03), (0, 0.08)
    ),
    Labeller(
        "non_letters",
        "noise",
        lambda w: w.share_of_bytes(DIGIT | PUNCTUATION | SYMBOL),
        (0, 0.1),
        (0, 0.3),
    ),
    Labeller(
        "words_with_symbols",
        "noise",
        lambda w: w.share(w.kinds & SYMBOL > 0),
        (0, 0.1),
        (0, 0.3),
    ),
    Labeller(
        "words_without_lower_case",
        "shouting",
        lambda w: w.share(w.kinds & LOWER == 0),
        (0, 0.15),
        (0, 0.35),
    ),
    Labeller(
        "capitals", "shouting", lambda w: w.share_of_bytes(UPPER), (0, 0.2), (0, 0.45)
    ),
    Labeller(
        "echoed_words",
        "repetition",
        lambda w: w.share(w.echoes),
        (0, 0.05),
        (0, 0.3),
        5,
    ),
    Labeller(
        "repeated_phrases",
        "repetition",
        lambda w: w.share(w.ends_known_phrase),
        (0, 0.15),
        (0, 0.5),
        8,
    ),
    Labeller(
        "vocabulary_growth",
        "repetition",
        _vocabulary_growth,
        (0.8, math.inf),
        (0.65, math.inf),
        8,
    ),
    Labeller(
        "function_words",
        "no_sentences",
        _function_word_ratio,
        (0.15, 0.65),
        (0.03, 0.85),
        30,
    ),
    Labeller(
        "sentence_ends",
        "no_sentences",
        _sentence_end_ratio,
        (0.02, 0.3),
        (0.004, 0.6),
        50,
    ),
)


def apply_labellers(words: WordFeatures, labellers: Sequence[Labeller]) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    return np.column_stack([labeller.votes(words) for labeller in labellers]).astype(
        np.int8
    )


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``shares``) and the per-class ``accuracies`` of the labellers when they do not abstain.

    Class 0 is good text, and each fault type has its own class. With a single bad class, the many labellers that
    cannot detect a given fault would outvote the few that can.
    """

    shares: np.ndarray
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, n_texts: np.ndarray, faults: Sequence[str]
    ) -> LabelModel:
        """Fit by expectation-maximization (Dawid and Skene 1979), weighting each row of ``votes`` by ``n_texts``.

        The initial probability that a text is good decreases with each ``BAD`` vote. Pseudo-counts of two correct
        votes and one incorrect vote per labeller prevent label switching, even if the corpus lacks some classes.
        """
        fault_votes = (votes == BAD) @ np.equal.outer(
            faults, sorted(set(faults))
        ).astype(float)
        n_bad_votes = fault_votes.sum(axis=1, keepdims=True)
        posteriors = np.hstack(
            [
                0.25**n_bad_votes,
                (1 - 0.25**n_bad_votes) * fault_votes / np.maximum(n_bad_votes, 1),
            ]
        )
        for _ in range(_MAX_ITERATIONS):
            soft_counts = posteriors.T * n_texts
            n_correct = np.vstack(
                [soft_counts[:1] @ (votes == GOOD), soft_counts[1:] @ (votes == BAD)]
            )
            class_sizes = soft_counts.sum(axis=1) + np.append(
                2, np.full(len(soft_counts) - 1, 1 / (len(soft_counts) - 1))
            )
            model = cls(
                class_sizes / class_sizes.sum(),
                (n_correct + 2) / (soft_counts @ (votes != ABSTAIN) + 3),
            )
            prev_posteriors = posteriors
            posteriors = model.class_probabilities(votes)
            if np.abs(posteriors - prev_posteriors).max(initial=0) < _TOLERANCE:
                break
        return model

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.shares[0] / (1 - self.shares[0]))

    def class_probabilities(self, votes: np.ndarray) -> np.ndarray:
        p_good_vote = np.vstack([self.accuracies[:1], 1 - self.accuracies[1:]]).T
        log_joint = (
            np.log(self.shares)
            + (votes == GOOD) @ np.log(p_good_vote)
            + (votes == BAD) @ np.log1p(-p_good_vote)
        )
        return np.exp(log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its votes."""
        return self.class_probabilities(votes)[:, 0]
