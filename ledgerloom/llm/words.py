"""Vectorized tokenization, shingling and hashing of a batch of texts, using flat NumPy arrays."""

from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from ledgerloom.llm.batches import get_text_buffers

# An alphabet is a translation table that maps each UTF-8 byte to its lowercase form, or to 0 for a word delimiter.
_LOWER_CASE = bytes(range(256)).lower()
NON_WHITESPACE_ALPHABET = bytes(byte if byte > 0x20 else 0 for byte in _LOWER_CASE)
ALPHANUMERIC_ALPHABET = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in _LOWER_CASE
)

LOW_32_BITS_MASK = np.uint64(2**32 - 1)

_HASH_BASE = 0x9E3779B97F4A7C15
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def permutation_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers, each of which defines a pseudorandom permutation of 64-bit hashes."""
    return splitmix64(np.arange(count)) | np.uint64(1)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets, from 0 to their total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Text ``i`` contains the words in ``[bounds[i], bounds[i + 1])``. ``starts`` and ``ends`` are byte offsets into
    ``data``, where text ``i`` begins at ``text_starts[i]``.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes = NON_WHITESPACE_ALPHABET):
        self.data, self.text_starts = get_text_buffers(texts)
        self._folded = np.frombuffer(
            self.data.tobytes().translate(alphabet) + bytes(8), np.uint8
        )
        is_word_byte = self._folded[: len(self.data)] != 0
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_starts] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the lowercased bytes of the given words."""
        lengths = self.ends[word_indices] - self.starts[word_indices]
        buffers = [
            counts_to_offsets(lengths).astype(np.int32),
            self._folded[concat_ranges(self.starts[word_indices], lengths)],
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(word_indices), [None, *map(pa.py_buffer, buffers)]
        )

    def digests(self, span_starts: np.ndarray, span_ends: np.ndarray) -> pa.Array:
        """Return a 128-bit digest of the raw bytes of each word span, wide enough that collisions can be ignored."""
        spans = (
            self.data[self.starts[start] : self.ends[end - 1]] if end > start else b""
            for start, end in zip(span_starts.tolist(), span_ends.tolist())
        )
        return pa.array(
            [blake2b(span, digest_size=16).digest() for span in spans], pa.binary()
        )

    def span_hashes(self, span_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of the words in each span ``[start, end)``."""
        prefix_sums, inverse_powers = self._polynomial
        return splitmix64(
            (prefix_sums[span_ends] - prefix_sums[span_starts])
            * inverse_powers[span_starts]
        )

    def shingles(
        self, size: int, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles in each span, and each span's offsets into those hashes.

        A span with fewer than ``size`` words yields one shingle, and an empty span yields none.
        """
        counts = np.maximum(span_ends - span_starts - size + 1, span_ends > span_starts)
        starts = concat_ranges(span_starts, counts)
        return self.span_hashes(
            starts, np.minimum(starts + size, np.repeat(span_ends, counts))
        ), counts_to_offsets(counts)

    def winnow(
        self, ngram_size: int, window_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``window_size``-word window and of its minimum-hash n-gram.

        Ties go to the leftmost n-gram, so identical windows select the same one regardless of position.
        """
        window_starts = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - window_size + 1, 0)
        )
        positions = np.arange(max(len(self.starts) - ngram_size + 1, 0))
        min_hashes = self.span_hashes(
            positions, positions + ngram_size
        ) & ~LOW_32_BITS_MASK | positions.astype(np.uint64)
        covered = 1
        ngrams_per_window = window_size - ngram_size + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        return window_starts, (min_hashes[window_starts] & LOW_32_BITS_MASK).astype(
            np.int64
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        word_count = len(self.starts)
        prefix_sums = np.zeros(word_count + 1, np.uint64)
        np.cumsum(
            self.hashes() * np.cumprod(np.full(word_count, _HASH_BASE, np.uint64)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(
            np.full(word_count, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def hashes(self) -> np.ndarray:
        """Hash each word in 8-byte blocks. Most words fit in a single block."""
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", self._folded, strides=(1,))

        def read_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return (
                uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(ends - starts, 8)]
            )

        hashes = splitmix64(read_blocks(self.starts, self.ends))
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        extra_block_counts = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_block_counts)
        block_indices = concat_ranges(1, extra_block_counts)
        block_hashes = splitmix64(
            read_blocks(
                self.starts[word_indices] + 8 * block_indices, self.ends[word_indices]
            )
            ^ splitmix64(block_indices)
        )
        hashes[long_words] += np.add.reduceat(
            block_hashes, counts_to_offsets(extra_block_counts)[:-1]
        )
        return hashes


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
