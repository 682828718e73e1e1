"""Shingle sets and their SetSketches (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each element is hashed to an exponentially distributed value per register. A register stores the minimum over
the set, quantised to a power of `BASE`, in two bytes. The register collision probability approximates the
Jaccard similarity, and the sketch of a union is the element-wise maximum of the two sketches.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from txnrisk.llm.words import GOLDEN_RATIO_64, LOWER_CASE_MAP, TokenizedTexts, mix64

BASE = 1.001
RATE = 20
MAX_REGISTER = 2**16 - 1

_SEARCH_STEPS = 16


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def shingle_sets(
    texts: pa.Array, shingle_words: int, texts_per_set: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return set ids and hashes for the distinct shingles in each group of `texts_per_set` consecutive texts.

    A text shorter than `shingle_words` forms a single shingle. Shingles are deduplicated by their words rather
    than their hashes, so set cardinalities are exact.
    """
    words = TokenizedTexts.split(texts, LOWER_CASE_MAP)
    remaining = words.remaining()
    text_ids = words.owners()
    starts = np.flatnonzero(
        remaining >= np.minimum(words.counts(), shingle_words)[text_ids]
    )
    # Append a padding word, with id and hash 0, for the shingles of short texts.
    word_ids = np.append(_factorize(words.strings()) + 1, 0)
    hashes = np.append(words.hashes(), np.uint64(0))
    radix = int(word_ids.max()) + 1
    remaining = remaining[starts]
    set_ids = text_ids[starts] // texts_per_set
    dedup_keys = set_ids
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        if dedup_keys.max(initial=0) >= 2**62 // radix:
            dedup_keys = _factorize(pa.array(dedup_keys))
        word_idx = np.where(offset < remaining, starts + offset, -1)
        dedup_keys = dedup_keys * radix + word_ids[word_idx]
        shingles = shingles * GOLDEN_RATIO_64 + hashes[word_idx]
    is_first = (
        np.diff(np.maximum.accumulate(_factorize(pa.array(dedup_keys))), prepend=-1) > 0
    )
    return set_ids[is_first], mix64(shingles[is_first])


def build_sketches(
    set_ids: np.ndarray, elements: np.ndarray, num_sets: int, num_registers: int
) -> np.ndarray:
    """Build a SetSketch for each set, returning one row of registers per set.

    Each element generates ascending points with exponential spacings, each assigned to a random register, and
    stops once it cannot lower any register of its set. Large sets therefore cost about one point per element.
    """
    minima = np.full(num_sets * num_registers, np.inf, np.float32)
    last_points = np.zeros(len(elements), np.float32)
    num_draws = 0
    while len(elements):
        steps = num_draws // 3 + 2
        row_offsets = set_ids * num_registers
        for draw_ids in np.array_split(
            np.arange(num_draws, num_draws + steps, dtype=np.uint64), min(steps, 8)
        ):
            bits = mix64(elements + draw_ids[:, None] * GOLDEN_RATIO_64)
            points = -np.log(
                (bits.astype(np.uint32).astype(np.float32) + 0.5) * 2.0**-32
            )
            for row in points:
                row += last_points
                last_points = row
            register_idx = ((bits >> 32) * num_registers >> 32).view(
                np.int64
            ) + row_offsets
            np.minimum.at(minima, register_idx.ravel(), points.ravel())
        active = np.flatnonzero(
            last_points < minima.reshape(num_sets, num_registers).max(axis=1)[set_ids]
        )
        set_ids = set_ids[active]
        elements = elements[active]
        last_points = last_points[active]
        num_draws = num_draws + steps
    levels = np.floor(
        1 - np.log(np.maximum(minima, 1e-30) / (RATE * num_registers)) / math.log(BASE)
    )
    return levels.clip(0, MAX_REGISTER).astype("<u2").reshape(num_sets, num_registers)


def merge_sketches(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two arrays of sketches pairwise into the sketches of the set unions."""
    return np.maximum(first, second)


class JointLikelihood:
    """Likelihood of the Jaccard similarity of pairs of non-empty sets, given their sketches and cardinalities.

    Uses the counts of greater, smaller and equal registers, which are more informative than collisions alone.
    """

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_sizes: np.ndarray,
        second_sizes: np.ndarray,
    ):
        self._outcomes = np.sum(
            [first > second, first < second, first == second], axis=2
        )
        self._share = first_sizes / (first_sizes + second_sizes)
        self._highest = np.minimum(first_sizes, second_sizes) / np.maximum(
            first_sizes, second_sizes
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of `similarity`, which must be feasible for the set cardinalities."""
        first_share = self._share
        second_share = 1 - self._share
        p_greater, p_less = (
            -np.log1p(-exclusive_share * (1 - 1 / BASE)) / math.log(BASE)
            for exclusive_share in (
                first_share - second_share * similarity,
                second_share - first_share * similarity,
            )
        )
        probabilities = np.maximum([p_greater, p_less, 1 - p_greater - p_less], 1e-12)
        return (self._outcomes * np.log(probabilities)).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by bisection on the slope of the concave log-likelihood."""
        low = np.zeros(len(self._share))
        width = self._highest
        for _ in range(_SEARCH_STEPS):
            width = width / 2
            low += width * (
                self.log_likelihood(low + 1.001 * width)
                > self.log_likelihood(low + width)
            )
        return low + width / 2
