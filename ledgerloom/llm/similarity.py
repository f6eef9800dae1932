"""MinHash sketches of word shingles for candidate generation, and exact similarity checks for verification."""

import math
from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.words import (
    LOW_32_BITS_MASK,
    permutation_multipliers,
    find_run_starts,
    concat_ranges,
    splitmix64,
)

# Floating-point tolerance, so that a similarity of exactly 4/5 meets a threshold of 0.8.
_EPSILON = 1e-9
_INITIAL_BAND_WIDTH = 64
_ROWS_PER_BATCH = 128


@dataclass(frozen=True)
class Similarity:
    """Similarity criterion: ``matched / (size + other_size - matched)`` over shingles must reach ``threshold``.

    Without ``in_order``, distinct shingles are matched, which gives the Jaccard similarity. With it, all shingles
    count and are matched by sequence alignment, so a moved passage is penalised as much as a rewritten one.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    in_order: bool = False

    def elements(self, shingles: np.ndarray) -> np.ndarray:
        """Convert a text's shingles to a set. The overlap of two such sets is an upper bound on their matches."""
        return (
            hash_occurrences(shingles, np.array([0, len(shingles)]))
            if self.in_order
            else np.unique(shingles)
        )

    def needed(self, size: int, other_size: int) -> int:
        """Return the minimum number of matching shingles for two texts to be similar."""
        return math.ceil(
            self.threshold / (1 + self.threshold) * (size + other_size) - _EPSILON
        )

    def spare(self, size: int) -> int:
        """Return the maximum number of a text's shingles that can be missing from a similar text."""
        return size - math.ceil(self.threshold * size - _EPSILON)

    def largest_partner(self, sizes: np.ndarray, max_matches: np.ndarray) -> np.ndarray:
        """Return the maximum size of a text similar to each input, given at most ``max_matches`` matching shingles."""
        return np.floor(
            max_matches * (1 + self.threshold) / self.threshold - sizes + 1e-6
        ).astype(np.int64)


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Choose LSH ``(bands, rows)`` that reach ``recall`` at the threshold, maximising rows to limit false positives."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
    )


def minhash_bands(
    shingles: np.ndarray, offsets: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Compute one LSH key per text and band of ``rows`` MinHash values. Every text must have at least one shingle."""
    keys = np.zeros((bands, len(offsets) - 1), np.uint64)
    for band, multipliers in enumerate(
        permutation_multipliers(bands * rows).reshape(bands, rows)
    ):
        for multiplier in multipliers:
            keys[band] = splitmix64(
                keys[band] ^ np.minimum.reduceat(shingles * multiplier, offsets[:-1])
            )
    return keys.T.view(np.int64)


def hash_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its number of earlier occurrences in the same text."""
    salted = shingles + np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets)
    )
    order = np.argsort(salted, kind="stable")
    occurrences = np.empty(len(shingles), np.uint64)
    occurrences[order] = concat_ranges(
        0, np.diff(find_run_starts(salted[order]), append=len(shingles))
    )
    return splitmix64(shingles + occurrences)


def order_minhash(
    shingles: np.ndarray, offsets: np.ndarray, sketches: int, length: int
) -> np.ndarray:
    """Compute ``sketches`` Order MinHash keys per text (Marçais, DeBlasio, Pandey and Kingsford, 2019).

    A key hashes the ``length`` lowest occurrence-labelled shingles under one permutation, in text order.
    Every text is left-padded with ``length - 1`` shingles, so that short texts collide as reliably as long ones.
    """
    padding = np.tile(splitmix64(np.arange(length - 1)), len(offsets) - 1)
    elements = np.insert(
        hash_occurrences(shingles, offsets),
        np.repeat(offsets[:-1], length - 1),
        padding,
    )
    starts = offsets[:-1] + np.arange(len(offsets) - 1) * (length - 1)
    positions = np.arange(len(elements), dtype=np.uint64)
    keys = np.zeros((sketches, len(starts)), np.uint64)
    for sketch, multiplier in enumerate(permutation_multipliers(sketches)):
        ranks = (elements * multiplier) & ~LOW_32_BITS_MASK | positions
        min_positions = np.empty((length, len(starts)), np.int64)
        for selected in min_positions:
            selected[:] = np.minimum.reduceat(ranks, starts) & LOW_32_BITS_MASK
            ranks[selected] |= ~LOW_32_BITS_MASK
        keys[sketch] = multiplier
        for selected in np.sort(min_positions, axis=0):
            keys[sketch] = splitmix64(keys[sketch] ^ elements[selected])
    return keys.T.view(np.int64)


def has_alignment(seq_a: np.ndarray, seq_b: np.ndarray, min_matches: int) -> bool:
    """Check whether two sequences have an alignment with at least ``min_matches`` matching elements.

    A narrow band is usually enough to find one. Otherwise the band widens until it covers every feasible alignment.
    """
    band = _INITIAL_BAND_WIDTH
    max_band = min(len(seq_a), len(seq_b)) - min_matches
    while count_banded_matches(seq_a, seq_b, min(band, max(max_band, 0))) < min_matches:
        if band >= max_band:
            return False
        band *= 4
    return True


def count_banded_matches(seq_a: np.ndarray, seq_b: np.ndarray, band: int) -> int:
    """Count the matches of an alignment at least as good as the best one within a band around the main diagonals.

    Uses the bit-parallel longest common subsequence recurrence (Hyyrö, 2004) on a sliding window of columns that
    follows the band. A zero bit marks a column at which the match count increases.
    """
    rows, columns = sorted((seq_a, seq_b), key=len)
    state, left, right, matches = 0, 0, 0, 0
    for top in range(0, len(rows), _ROWS_PER_BATCH):
        start = max(top - band, 0)
        end = min(top + _ROWS_PER_BATCH + len(columns) - len(rows) + band, len(columns))
        state = (state | ((1 << end - right) - 1) << right - left) >> start - left
        left = start
        right = end
        window_mask = (1 << end - start) - 1
        prev_bit_count = state.bit_count()
        masks = np.packbits(
            rows[top : top + _ROWS_PER_BATCH, None] == columns[left:right],
            axis=1,
            bitorder="little",
        )
        for row_mask in masks.view(f"V{masks.shape[1]}").ravel().tolist():
            match_bits = state & int.from_bytes(row_mask, "little")
            state = (state + match_bits | state - match_bits) & window_mask
        matches += prev_bit_count - state.bit_count()
    return matches
