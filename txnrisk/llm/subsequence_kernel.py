"""A support vector machine over short strings with the subsequence kernel (Lodhi et al., 2002).

Similarity is based on shared three-byte subsequences. Each skipped byte multiplies a subsequence's weight by
`DECAY`, so an inserted character weakens a match instead of breaking it. The Nystroem approximation (Williams
and Seeger, 2001) turns the kernel into a few hundred dense features for training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from txnrisk.llm.words import to_byte_buffer, byte_sizes, chunk_slices, segment_ids

DECAY = 0.5
MAX_SKIPPED = 3
SUBSEQUENCE_CODES = 2**24

BLOCK_BYTES = 2**15
MAX_NEWTON_STEPS = 25

_SKIP_WEIGHTS = DECAY ** np.arange(MAX_SKIPPED + 1)


def _subsequence_features(
    strings: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield L2-normalised sparse features per block as (row slice, row ids, subsequence codes, weights).

    Strings are padded with a space at both ends so that subsequences capture prefixes and suffixes.
    """
    for rows in chunk_slices(byte_sizes(strings), BLOCK_BYTES):
        data, offsets = to_byte_buffer(strings[rows], b" ", b" ")
        symbols, text_ids = data.astype(np.int64), segment_ids(np.diff(offsets))
        # Pack the text id, the three bytes and the skip count into one key so that sorting groups duplicates.
        heads, middles, tails = (
            text_ids << 26 | symbols << 18,
            symbols << 10,
            symbols << 2,
        )
        key_arrays = [
            (heads[:-last] | middles[mid : mid - last] | tails[last:] | last - 2)[
                text_ids[:-last] == text_ids[last:]
            ]
            for mid, last in combinations(range(1, MAX_SKIPPED + 3), 2)
        ]
        keys = np.sort(np.concatenate(key_arrays))
        features = keys >> 2
        group_ends = np.flatnonzero(np.diff(features, append=-1) != 0)
        weights = np.diff(np.cumsum(_SKIP_WEIGHTS[keys & 3])[group_ends], prepend=0)
        row_ids = features[group_ends] >> 24
        codes = features[group_ends] & (SUBSEQUENCE_CODES - 1)
        yield rows, row_ids, codes, weights / np.sqrt(
            np.bincount(row_ids, weights**2)
        )[row_ids]


def _to_dense_blocks(strings: pa.Array, vocabulary: np.ndarray) -> Iterator[np.ndarray]:
    """Yield dense feature blocks, restricted to the sorted subsequence codes in `vocabulary`."""
    for rows, row_ids, codes, weights in _subsequence_features(strings):
        column_ids = np.searchsorted(vocabulary[:-1], codes)
        in_vocabulary = vocabulary[column_ids] == codes
        block = np.zeros((rows.stop - rows.start, len(vocabulary)), np.float32)
        block[row_ids[in_vocabulary], column_ids[in_vocabulary]] = weights[
            in_vocabulary
        ]
        yield block


class Landmarks:
    """Nystroem landmark strings that span the kernel subspace in which the SVM is trained."""

    def __init__(self, strings: pa.Array):
        self.strings = strings
        self.codes = np.unique(
            np.concatenate([codes for _, _, codes, _ in _subsequence_features(strings)])
        )
        self.vectors = np.vstack(list(_to_dense_blocks(strings, self.codes)))
        eigenvalues, eigenvectors = np.linalg.eigh(
            (self.vectors @ self.vectors.T).astype(float)
        )
        is_stable = eigenvalues > 1e-4
        self.whitening = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])

    def kernel(self, strings: pa.Array) -> np.ndarray:
        """Compute the normalised kernel matrix between the strings and the landmarks."""
        return np.vstack(
            [block @ self.vectors.T for block in _to_dense_blocks(strings, self.codes)]
        )


@dataclass(frozen=True)
class SubsequenceSVM:
    """A trained SVM in primal form, with the weighted sum of landmarks stored as one weight per subsequence."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        strings: pa.Array,
        labels: np.ndarray,
        costs: np.ndarray,
        landmarks: Landmarks,
    ) -> SubsequenceSVM:
        """Minimise the squared hinge loss over the Nystroem features with Newton's method (Chapelle, 2007)."""
        features = np.column_stack(
            [landmarks.kernel(strings) @ landmarks.whitening, np.ones(len(strings))]
        )
        penalty = np.diag(np.append(np.ones(features.shape[1] - 1), 1e-3))
        is_support = np.ones(len(strings), bool)
        for _ in range(MAX_NEWTON_STEPS):
            weighted = features[is_support].T * costs[is_support]
            coef = np.linalg.solve(
                penalty + weighted @ features[is_support], weighted @ labels[is_support]
            )
            is_support, was_support = labels * (features @ coef) < 1, is_support
            if (is_support == was_support).all() or not is_support.any():
                break
        return cls(
            landmarks.codes,
            landmarks.whitening @ coef[:-1] @ landmarks.vectors,
            float(coef[-1]),
        )

    def margins(self, strings: pa.Array) -> np.ndarray:
        """Return the decision value of each string. The cost is independent of the number of landmarks."""
        weight_lookup = np.zeros(SUBSEQUENCE_CODES, np.float32)
        weight_lookup[self.codes] = self.weights
        margins = np.full(len(strings), self.bias)
        for rows, row_ids, codes, weights in _subsequence_features(strings):
            margins[rows] += np.bincount(
                row_ids, weights * weight_lookup[codes], rows.stop - rows.start
            )
        return margins
