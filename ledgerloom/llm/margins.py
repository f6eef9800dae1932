"""Tokenization for the string kernel model, and batch scoring of the top two margins per text."""

import re
from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from ledgerloom.llm.phrases import PhraseMatcher
from ledgerloom.llm.string_kernel import KernelMachine
from ledgerloom.llm.words import Words, find_run_starts, concat_ranges

_SYMBOLS = re.compile(r"[^\w\s]+")
_ASCII_SYMBOLS = bytes(
    byte for byte in range(128) if not (chr(byte).isalnum() or chr(byte).isspace())
)
_LEAST_SPACED_LETTERS, _LONGEST_WORD = 3, 32
_WORD = re.compile(
    rf"(?:\S ){{{_LEAST_SPACED_LETTERS - 1},15}}\S(?!\S)|\S{{1,{_LONGEST_WORD}}}"
)
_SENTENCE_END = re.compile(r"(?<=\w\w[.!?])\s+|\n")

# Number of entries in each task's token cache, at 24 bytes per entry.
_SLOTS = 2**20
_SECOND, _HIGHEST, _HAS_LONE_LETTER, _MAY_BEGIN_PHRASE = _FACTS = range(4)


def words_of(text: str) -> list[str]:
    """Tokenize text into normalized words for the kernel. Very long words are split into several."""
    lowered = text.lower()
    if len(lowered) <= _LONGEST_WORD and lowered.isalnum():
        return [lowered]
    return _WORD.findall(_SYMBOLS.sub("", lowered.replace("_", "")))


def split_sentences(text: str) -> list[list[str]]:
    """Split text into tokenized sentences, dropping those with no words."""
    return [
        sentence for sentence in map(words_of, _SENTENCE_END.split(text)) if sentence
    ]


def collapse_spaced_letters(words: Iterable[str]) -> list[str]:
    """Remove the spaces from spaced-out words and phrases before they are passed to the kernel."""
    return [word.replace(" ", "") for word in words]


def two_highest(values: np.ndarray, counts: Sequence[int]) -> np.ndarray:
    """Return the second highest and highest value of each consecutive group. Missing and negative values count as zero."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    second_highest, highest = result = np.zeros((2, len(counts)), values.dtype)
    np.maximum.at(highest, group_ids, values)
    max_indices = np.flatnonzero(values == highest[group_ids])
    remaining = values.copy()
    remaining[max_indices[find_run_starts(group_ids[max_indices])]] = 0
    np.maximum.at(second_highest, group_ids, remaining)
    return result.T


class TopMarginScorer:
    """Computes the two highest margins, excluding the bias term, among the words and phrases of each text.

    Texts are split on whitespace. Each token's features are cached by its hash, so only cache misses are processed in
    Python and scored by the kernel. The cache affects performance only, never results.
    """

    def __init__(self, machine: KernelMachine, phrases: PhraseMatcher):
        self._kernel = machine.kernel
        self._weights = machine.weights()
        self._phrases = phrases
        self._hashes = np.zeros(_SLOTS, np.uint64)
        self._known = np.zeros((_SLOTS, len(_FACTS)), np.float32)

    def of(self, texts: Sequence[str]) -> np.ndarray:
        """Return one row per text with its second highest and highest margin."""
        tokens = Words(
            pa.array(
                [text.encode().translate(None, _ASCII_SYMBOLS) for text in texts],
                pa.binary(),
            )
        )
        text_indices = np.repeat(np.arange(len(texts)), tokens.counts)
        features = self._recall(tokens)
        self._join_spaced_letters(tokens, text_indices, features)
        top_margins = two_highest(
            features[:, [_SECOND, _HIGHEST]].ravel(), 2 * tokens.counts
        )
        phrase_candidates = np.unique(text_indices[features[:, _MAY_BEGIN_PHRASE] > 0])
        matches = [
            list(
                chain.from_iterable(
                    map(self._phrases.within, split_sentences(texts[i]))
                )
            )
            for i in phrase_candidates
        ]
        top_margins[phrase_candidates] = np.sort(
            np.hstack([top_margins[phrase_candidates], self._worst_of(matches)])
        )[:, -2:]
        return top_margins.astype(float)

    def _recall(self, tokens: Words) -> np.ndarray:
        hashes = tokens.hashes()
        slots = hashes.view(np.int64) & _SLOTS - 1
        features = self._known.take(slots, axis=0)
        misses = np.flatnonzero(self._hashes[slots] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        words = [
            words_of(token.decode())
            for token in tokens.spelled(unique_misses).to_numpy(zero_copy_only=False)
        ]
        flags = [1 in map(len, token_words) for token_words in words], list(
            map(self._phrases.may_begin_in, words)
        )
        features[misses] = np.column_stack([self._worst_of(words), *flags])[inverse]
        to_cache = unique_misses[np.unique(slots[unique_misses], return_index=True)[1]]
        self._hashes[slots[to_cache]], self._known[slots[to_cache]] = (
            hashes[to_cache],
            features[to_cache],
        )
        return features

    def _join_spaced_letters(
        self, tokens: Words, text_indices: np.ndarray, features: np.ndarray
    ) -> None:
        """Score each run of single letters as a whole, overwriting the per-letter margins in place."""
        letter_indices = np.flatnonzero(features[:, _HAS_LONE_LETTER])
        run_starts = find_run_starts(
            letter_indices
            - np.arange(len(letter_indices))
            + text_indices[letter_indices]
        )
        lengths = np.diff(run_starts, append=len(letter_indices))
        run_starts, lengths = (
            values[lengths >= _LEAST_SPACED_LETTERS]
            for values in (letter_indices[run_starts], lengths)
        )
        byte_ranges = zip(
            tokens.starts[run_starts], tokens.ends[run_starts + lengths - 1]
        )
        words = [
            words_of(tokens.data[start:end].tobytes().decode())
            for start, end in byte_ranges
        ]
        features[concat_ranges(run_starts, lengths), : _HIGHEST + 1] = 0
        features[run_starts, : _HIGHEST + 1] = self._worst_of(words)

    def _worst_of(self, words: Sequence[Sequence[str]]) -> np.ndarray:
        margins = self._kernel.project(
            collapse_spaced_letters(chain.from_iterable(words)), self._weights
        )
        return two_highest(margins, np.fromiter(map(len, words), np.int64, len(words)))
