"""Find and match pairs of nearby words that discriminate between two classes of text when neither word does alone."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

from ledgerloom.llm.words import concat_ranges

# The second word of a phrase must follow the first within this many words, in the same sentence.
MAX_PAIR_DISTANCE = 3

# Thresholds for a discriminative pair: minimum document frequency, ratio to the other class, and -log(p-value).
_LEAST_TEXTS = 5
_LEAST_RATIO = 10
_LEAST_SURPRISE = 18

# A text encoded as (word ids, sentence lengths).
EncodedText = tuple[np.ndarray, np.ndarray]


class PhraseMatcher:
    """Matches a set of word pairs against tokenized sentences."""

    def __init__(self, pairs: Iterable[Sequence[str]] = ()):
        self._seconds = defaultdict(set)
        for first, second in pairs:
            self._seconds[first].add(second)

    def __bool__(self) -> bool:
        return bool(self._seconds)

    def __contains__(self, phrase: str) -> bool:
        first, _, second = phrase.partition(" ")
        return second in self._seconds.get(first, ())

    def may_begin_in(self, words: Sequence[str]) -> bool:
        """Return whether any of the words is the first word of a phrase."""
        return bool(self._seconds) and not self._seconds.keys().isdisjoint(words)

    def within(self, words: Sequence[str]) -> list[str]:
        """Return every phrase occurrence as its two words joined by a space."""
        if not self.may_begin_in(words):
            return []
        return [
            f"{first} {second}"
            for next_index, first in enumerate(words, 1)
            if first in self._seconds
            for second in words[next_index : next_index + MAX_PAIR_DISTANCE]
            if second in self._seconds[first]
        ]


def find_discriminative_pairs(
    target_texts: Sequence[EncodedText], other_texts: Sequence[EncodedText]
) -> np.ndarray:
    """Return the word id pairs, one per row, that occur in significantly more ``target_texts`` than ``other_texts``."""
    pairs, counts = np.unique(
        _distinct_pairs_per_text(target_texts), return_counts=True
    )
    target_total = counts.sum()
    is_frequent = counts >= _LEAST_TEXTS
    pairs = pairs[is_frequent]
    target_freq = counts[is_frequent]
    if len(pairs):
        other_pairs = np.sort(_distinct_pairs_per_text(other_texts))
        other_freq = np.searchsorted(other_pairs, pairs, "right") - np.searchsorted(
            other_pairs, pairs
        )
        prior = (target_total + 1) / (target_total + len(other_pairs) + 2)
        # Negative log of the Chernoff bound on the probability of a split at least this uneven.
        neg_log_p = target_freq * np.log(
            target_freq / (target_freq + other_freq) / prior
        )
        neg_log_p += other_freq * np.log(
            np.maximum(other_freq, 1) / (target_freq + other_freq) / (1 - prior)
        )
        pairs = pairs[
            (target_freq >= _LEAST_RATIO * other_freq)
            & (target_freq > prior * (target_freq + other_freq))
            & (neg_log_p > _LEAST_SURPRISE)
        ]
    return np.column_stack(np.divmod(pairs, 2**32))


def _distinct_pairs_per_text(texts: Iterable[EncodedText]) -> np.ndarray:
    """Return each text's distinct pairs within ``MAX_PAIR_DISTANCE``, with both word ids packed into one integer."""
    packed_pairs = [np.zeros(0, np.int64)]
    for word_ids, sentence_lengths in texts:
        pair_counts = np.minimum(
            np.repeat(sentence_lengths, sentence_lengths)
            - concat_ranges(1, sentence_lengths),
            MAX_PAIR_DISTANCE,
        )
        second_ids = word_ids[
            concat_ranges(np.arange(1, len(word_ids) + 1), pair_counts)
        ]
        packed_pairs.append(
            np.unique(np.repeat(word_ids, pair_counts) << 32 | second_ids)
        )
    return np.concatenate(packed_pairs)
