"""The gap-weighted subsequence kernel (Lodhi et al., 2002), and a support vector machine on its Nyström features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.words import (
    counts_to_offsets,
    permutation_multipliers,
    find_run_starts,
    concat_ranges,
    splitmix64,
)

# Subsequences are hashed to this many bits.
FEATURE_BITS = 21

_STRINGS_PER_BATCH = 4000
_NEWTON_STEPS = 25


class FeatureMatrix(NamedTuple):
    """A sparse COO matrix with one L2-normalised row per string and one column per hashed subsequence."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector of subsequence weights."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel over shared subsequences of ``length`` characters, including start and end markers.

    An occurrence may skip up to ``most_gaps`` characters, and each gap multiplies its weight by ``decay``. A string
    with inserted characters therefore keeps most of its subsequences.
    """

    length: int = 4
    most_gaps: int = 2
    decay: float = 0.7

    def features(self, strings: Sequence[str]) -> FeatureMatrix:
        """Compute the explicit feature vectors, whose inner products give the normalised kernel."""
        sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 2
        padded = "".join(f"\x02{string}\x03" for string in strings)
        char_hashes = splitmix64(
            np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), "<u4")
        )
        terms = [
            char_hashes * multiplier
            for multiplier in permutation_multipliers(self.length)
        ]
        rows = np.repeat(np.arange(len(sizes)), sizes)
        remaining = np.repeat(sizes, sizes) - concat_ranges(0, sizes)

        occurrences = []
        for gaps in range(self.most_gaps + 1):
            span = self.length + gaps
            starts = np.flatnonzero(remaining >= span)
            endpoint_hashes = terms[0][starts] + terms[-1][starts + span - 1]
            prefix = rows[starts] << FEATURE_BITS
            for inner in combinations(range(1, span - 1), self.length - 2):
                hashes = sum(
                    (term[starts + offset] for term, offset in zip(terms[1:], inner)),
                    endpoint_hashes,
                )
                occurrences.append(
                    (prefix | (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64))
                    << 4
                    | gaps
                )

        ordered = np.sort(np.concatenate(occurrences))
        run_starts = find_run_starts(ordered >> 4)
        values = np.add.reduceat(
            (self.decay ** np.arange(16))[ordered & 15], run_starts
        )
        rows = ordered[run_starts] >> 4 + FEATURE_BITS
        columns = ordered[run_starts] >> 4 & 2**FEATURE_BITS - 1
        return FeatureMatrix(
            rows,
            columns,
            values / np.sqrt(np.bincount(rows, values**2))[rows],
            len(strings),
        )

    def in_parts(self, strings: Sequence[str]) -> Iterator[FeatureMatrix]:
        """Yield the feature matrices of the strings in batches of bounded size."""
        return (
            self.features(strings[i : i + _STRINGS_PER_BATCH])
            for i in range(0, len(strings), _STRINGS_PER_BATCH)
        )

    def project(self, strings: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Return the inner product of each string's features with a vector of subsequence weights."""
        return np.concatenate(
            [np.zeros(0), *(batch.times(weights) for batch in self.in_parts(strings))]
        )

    def matrix(self, strings: Sequence[str], others: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``strings`` and ``others``. ``others`` is not batched, so keep it small."""
        right = self.features(others)
        order = np.argsort(right.columns, kind="stable")
        offsets = counts_to_offsets(
            np.bincount(right.columns, minlength=2**FEATURE_BITS)
        )
        blocks = []
        for left in self.in_parts(strings):
            counts = offsets[left.columns + 1] - offsets[left.columns]
            matches = order[concat_ranges(offsets[left.columns], counts)]
            cells = np.repeat(left.rows, counts) * len(others) + right.rows[matches]
            products = np.repeat(left.values, counts) * right.values[matches]
            blocks.append(
                np.bincount(cells, products, left.count * len(others)).reshape(
                    left.count, len(others)
                )
            )
        return np.concatenate(blocks)


@dataclass(frozen=True)
class KernelMachine:
    """Kernel SVM. A string's margin is ``bias`` plus the coefficient-weighted sum of its kernel with each landmark."""

    kernel: SubsequenceKernel
    landmarks: Sequence[str]
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: Sequence[str],
        strings: Sequence[str],
        labels: np.ndarray,
        costs: np.ndarray,
    ) -> "KernelMachine":
        """Train in the span of the landmarks (Williams and Seeger, 2001), on strings labelled 1 or -1."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
        whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )
        features = np.column_stack(
            [kernel.matrix(strings, landmarks) @ whitening, np.ones(len(strings))]
        )
        weights = _fit_linear_svm(features, labels, costs)
        return cls(kernel, landmarks, whitening @ weights[:-1], float(weights[-1]))

    def weights(self) -> np.ndarray:
        """Collapse the landmarks into one weight per subsequence, so inference cost is independent of their number."""
        landmark_features = self.kernel.features(self.landmarks)
        contributions = (
            landmark_features.values * self.coefficients[landmark_features.rows]
        )
        return np.bincount(
            landmark_features.columns, contributions, 2**FEATURE_BITS
        ).astype(np.float32)


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM using Newton's method in the primal (Chapelle, 2007)."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        active = labels * (features @ weights) < 1
        weighted = features[active].T * costs[active]
        step = (
            np.linalg.solve(
                weighted @ features[active] + np.eye(len(weights)),
                weighted @ labels[active],
            )
            - weights
        )
        weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=objective
        )
        if np.abs(step).max() < 1e-4:
            break
    return weights
