"""A maximum-entropy model that predicts the next word's class for a batch of texts (after Mikolov et al., 2011).

A two-level hierarchical softmax predicts a group of classes, then a class within that group. The most frequent
words each have their own class, and all others are hashed into shared classes by their first and last byte. Each
(context, softmax node) pair has a weight row with one logit per child. With all weights zero, the model reduces
to the unigram class distribution.

This module only handles class contexts, which are few enough for every task to hold in memory. Word contexts
grow with the corpus, and `word_contexts` adds their logits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from txnrisk.llm.words import LOWER_CASE_MAP, TokenizedTexts, mix64

BRANCHING_FACTOR = 24
NUM_CLASSES = BRANCHING_FACTOR**2
NUM_FREQUENT_WORDS = NUM_CLASSES // 2
NUM_SOFTMAX_NODES = BRANCHING_FACTOR + 1

# Pairs of the most frequent words are hot keys, too large to train in one task each, so their trigram rows are kept here.
NUM_PAIRED_WORDS = 64
# Contexts for the lag-1 class, the lag-2 class and the frequent pairs, plus one fallback for all other pairs.
NUM_CONTEXTS = 2 * (NUM_CLASSES + 1) + (NUM_PAIRED_WORDS + 1) ** 2 + 1
BLOCK_ROWS = 1024
WEIGHT_ROWS = -(-NUM_CONTEXTS * NUM_SOFTMAX_NODES // BLOCK_ROWS) * BLOCK_ROWS

BATCH_TOKENS = 2048
INITIAL_LEARNING_RATE = 0.1
LEARNING_RATE_HALVING_VISITS = 200
MAX_LOGIT = 30

_ROW_STARTS = np.arange(2 * BATCH_TOKENS) * BRANCHING_FACTOR
_ROW_DTYPE = np.dtype((np.void, 4 * BRANCHING_FACTOR))

# Class lookup for words without a dedicated class, indexed by their first and last byte.
_SHARED_CLASSES = NUM_FREQUENT_WORDS + (
    (mix64(np.arange(2**16, dtype=np.uint64)) >> 32)
    * (NUM_CLASSES - NUM_FREQUENT_WORDS)
    >> 32
).astype(np.int16)


@dataclass(frozen=True)
class WordClasses:
    """Word-to-class mapping that stores the sorted hashes and class ids of words with a dedicated class."""

    hashes: np.ndarray
    classes: np.ndarray

    @classmethod
    def of(cls, frequent_words: pa.Array) -> WordClasses:
        """Assign class ids to up to `NUM_FREQUENT_WORDS` words in the given order."""
        hashes = TokenizedTexts.split(
            frequent_words[:NUM_FREQUENT_WORDS], LOWER_CASE_MAP
        ).hashes()
        return cls(np.sort(hashes), np.argsort(hashes))

    @cached_property
    def _places(self) -> np.ndarray:
        """Lookup table from a 16-bit hash prefix to its only candidate index in `hashes`, or -1 on a collision."""
        prefixes, first_indices, counts = np.unique(
            self.hashes >> 48, return_index=True, return_counts=True
        )
        index_by_prefix = np.zeros(2**16, np.int16)
        index_by_prefix[prefixes] = np.where(counts == 1, first_indices, -1)
        return index_by_prefix

    def classify(self, words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
        """Return the class id of every word, including out-of-vocabulary words."""
        first_last_bytes = words.data.take(words.bounds[:-1]).astype(
            np.uint16
        ) << 8 | words.data.take(words.bounds[1:] - 2)
        classes = _SHARED_CLASSES.take(first_last_bytes).astype(np.int64)
        if len(self.hashes):
            hash_indices = self._places.take((hashes >> 48).view(np.int64))
            collisions = np.flatnonzero(hash_indices < 0)
            hash_indices[collisions] = np.searchsorted(
                self.hashes[:-1], hashes[collisions]
            )
            matches = np.flatnonzero(self.hashes.take(hash_indices) == hashes)
            classes[matches] = self.classes.take(hash_indices.take(matches))
        return classes


def lag_values(values: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the previous token's value for each token, or 0 at the text starts given by `text_offsets`."""
    shifted = np.empty(len(values) + 1, values.dtype)
    shifted[1:] = values
    shifted[text_offsets] = 0
    return shifted[:-1]


def _with_context_classes(classes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Stack each token's class with the 1-based classes of the two preceding tokens."""
    lag1 = lag_values(classes + 1, text_offsets)
    return np.stack([classes, lag1, lag_values(lag1, text_offsets)])


def batch_slices(stop: int, start: int = 0) -> list[slice]:
    """Split a token range into slices of at most `BATCH_TOKENS` tokens."""
    return [
        slice(offset, min(offset + BATCH_TOKENS, stop))
        for offset in range(start, stop, BATCH_TOKENS)
    ]


def get_softmax_paths(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax node ids and targets for all tokens at the root level, then at the group level."""
    classes = classes.astype(np.int64, copy=False)
    groups = classes // BRANCHING_FACTOR
    nodes = np.concatenate([np.zeros(len(groups), np.int64), groups + 1])
    return nodes, np.concatenate([groups, classes - groups * BRANCHING_FACTOR])


def clip_logits(logits: np.ndarray) -> np.ndarray:
    """Clip logits to +/-`MAX_LOGIT`. Clipping is rarely needed, so it is faster to check the range first."""
    return (
        logits.clip(-MAX_LOGIT, MAX_LOGIT)
        if max(logits.max(), -logits.min()) > MAX_LOGIT
        else logits
    )


def _softmax(
    logits: np.ndarray, out: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unnormalised softmax probabilities and their row sums."""
    exp_logits = np.exp(clip_logits(logits), out=out)
    return exp_logits, np.einsum("ij->i", exp_logits)


def class_probabilities(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return P(group) * P(class | group) for each token in a batch."""
    exp_logits, totals = _softmax(logits)
    target_probs = (
        (exp_logits.take(_ROW_STARTS[: len(exp_logits)] + targets) / totals)
        .astype(float)
        .reshape(2, -1)
    )
    return target_probs[0] * target_probs[1]


def _scale_errors(errors: np.ndarray, step_sizes: np.ndarray) -> np.ndarray:
    updates = step_sizes.repeat(BRANCHING_FACTOR).reshape(errors.shape)
    updates *= errors
    return updates


def _scatter_add_rows(
    weights: np.ndarray, rows: np.ndarray, updates: np.ndarray
) -> None:
    """Add `updates` to the given weight rows. Viewing weight pairs as complex numbers halves the scattered writes."""
    for column, update in zip(
        weights.view(np.complex64).T, updates.view(np.complex64).T
    ):
        np.add.at(column, rows, update)


def _update_visit_counts(
    visits: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Increment the visit counts of a batch's `rows` in place, and return their counts before and after."""
    visits_before = visits.take(rows, mode="wrap")
    np.add.at(visits, rows.ravel(), 1.0)
    return visits_before, visits.take(rows, mode="wrap")


def _damping(visits_before: np.ndarray, visits_after: np.ndarray) -> np.ndarray:
    """Return inverse learning rates. Rates decay with visits, and rows used often in a batch follow their mean gradient."""
    return (
        (1 + visits_before / LEARNING_RATE_HALVING_VISITS) / INITIAL_LEARNING_RATE
        + visits_after
        - visits_before
    )


class Gradient:
    """Softmax cross-entropy gradient for one batch. Overwrites the input logits."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        self._errors, self._totals = _softmax(logits, out=logits)
        self._errors.ravel()[_ROW_STARTS[: len(logits)] + targets] -= self._totals

    def take_step(
        self, weights: np.ndarray, visits: np.ndarray, rows: np.ndarray
    ) -> None:
        """Apply a gradient descent step to each feature's weight `rows` and update their visit counts."""
        step_sizes = (
            -1 / (_damping(*_update_visit_counts(visits, rows)) * self._totals)
        ).astype(np.float32)
        for feature_rows, feature_step_sizes in zip(rows, step_sizes):
            _scatter_add_rows(
                weights, feature_rows, _scale_errors(self._errors, feature_step_sizes)
            )

    def _changes(self, flat_indices: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Compute weight updates. `flat_indices` run by feature, then logit row, so they wrap around the logit rows."""
        step_sizes = (
            -1 / (damping * self._totals.take(flat_indices, mode="wrap"))
        ).astype(np.float32)
        return _scale_errors(
            self._errors.take(flat_indices, axis=0, mode="wrap"), step_sizes
        )

    def take_sparse_step(
        self,
        weights: np.ndarray,
        visits: np.ndarray,
        rows: np.ndarray,
        flat_indices: np.ndarray,
    ) -> None:
        """Like `take_step`, but only for `flat_indices`. Optimised for batches in which most rows occur once."""
        visits_before, visits_after = _update_visit_counts(visits, rows)
        damping = _damping(visits_before, visits_after)
        is_unique = visits_after - visits_before == 1
        unique_indices = np.flatnonzero(is_unique)
        duplicate_indices = np.flatnonzero(~is_unique)
        unique_rows = rows.take(unique_indices)
        new_weights = self._changes(
            flat_indices.take(unique_indices), damping.take(unique_indices)
        )
        new_weights += weights.take(unique_rows, axis=0, mode="clip")
        weights.ravel().view(_ROW_DTYPE)[unique_rows] = new_weights.ravel().view(
            _ROW_DTYPE
        )
        _scatter_add_rows(
            weights,
            rows.take(duplicate_indices),
            self._changes(
                flat_indices.take(duplicate_indices), damping.take(duplicate_indices)
            ),
        )

    def first_weights(self, flat_indices: np.ndarray) -> np.ndarray:
        """Return the weights of new rows after a single update, one row per entry in `flat_indices`."""
        return self._changes(flat_indices, _damping(np.zeros(1), np.ones(1)))


@dataclass(frozen=True)
class UnpairedContextWeights:
    """Class model weights (about a fifth) used unless both preceding words are in the top `NUM_PAIRED_WORDS`."""

    by_last: np.ndarray
    by_before: np.ndarray
    by_choice: np.ndarray

    def logits(
        self, lag1: np.ndarray, lag2: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the logits at `nodes` given the two preceding classes (1-based, with 0 for the start of a text)."""
        nodes_by_level = nodes.reshape(2, -1)
        logits = self.by_last.take(
            (lag1 * NUM_SOFTMAX_NODES + nodes_by_level).ravel(), axis=0, mode="clip"
        )
        logits += self.by_before.take(
            (lag2 * NUM_SOFTMAX_NODES + nodes_by_level).ravel(), axis=0, mode="clip"
        )
        logits += self.by_choice.take(nodes, axis=0, mode="clip")
        return logits


class ClassModel:
    """Model of a token's class probability, given the classes of the two preceding tokens."""

    def __init__(self, classes: WordClasses, masses: np.ndarray):
        self.classes, self.masses = classes, masses
        self.weights = np.zeros((WEIGHT_ROWS, BRANCHING_FACTOR), np.float32)
        masses_by_group = masses.reshape(BRANCHING_FACTOR, BRANCHING_FACTOR)
        masses_by_node = np.vstack([masses_by_group.sum(axis=1), masses_by_group])
        self._unigram_logits = np.log(
            masses_by_node / masses_by_node.sum(axis=1, keepdims=True)
        ).astype(np.float32)

    def __getstate__(self) -> dict:
        """Compress the weights for pickling. Many are zero, and every executor keeps each stage's copy on disk."""
        return vars(self) | {
            "weights": pa.compress(self.weights.ravel(), "lz4", asbytes=True)
        }

    def __setstate__(self, state: dict) -> None:
        weights = np.frombuffer(
            pa.decompress(state["weights"], 4 * WEIGHT_ROWS * BRANCHING_FACTOR, "lz4"),
            np.float32,
        )
        vars(self).update(state, weights=weights.reshape(WEIGHT_ROWS, BRANCHING_FACTOR))

    @staticmethod
    def _rows(lag1: np.ndarray, lag2: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the weight row index for each feature and softmax node."""
        pair_ids = (1 + lag1 * (NUM_PAIRED_WORDS + 1) + lag2) * (
            np.maximum(lag1, lag2) <= NUM_PAIRED_WORDS
        )
        contexts = np.stack(
            [lag1, lag2 + NUM_CLASSES + 1, pair_ids + 2 * (NUM_CLASSES + 1)]
        )
        return ((contexts * NUM_SOFTMAX_NODES)[:, None] + nodes.reshape(2, -1)).reshape(
            len(contexts), -1
        )

    def _batches(
        self, classes: np.ndarray, lag1: np.ndarray, lag2: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the node ids, targets and weight row indices of each token batch, covering both softmax levels."""
        for batch in batch_slices(len(classes)):
            nodes, targets = get_softmax_paths(classes[batch])
            yield nodes, targets, self._rows(lag1[batch], lag2[batch], nodes)

    def _logits(
        self, weights: np.ndarray, nodes: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        logits = self._unigram_logits.take(nodes, axis=0)
        for feature_rows in rows:
            logits += weights.take(feature_rows, axis=0, mode="clip")
        return logits

    def unpaired(self) -> UnpairedContextWeights:
        """Return the current weights for tokens that have a word context."""
        lag1_weights, lag2_weights, pair_weights = np.split(
            self.weights, np.array([1, 2]) * (NUM_CLASSES + 1) * NUM_SOFTMAX_NODES
        )
        return UnpairedContextWeights(
            np.tile(self._unigram_logits, (NUM_CLASSES + 1, 1)) + lag1_weights,
            lag2_weights,
            pair_weights[:NUM_SOFTMAX_NODES],
        )

    def log10_factors(
        self,
        words: TokenizedTexts,
        classes: np.ndarray | None = None,
        paired_only: bool = False,
    ) -> np.ndarray:
        """Sum log10(class probability / class mass) over the tokens of each text.

        Pass `classes` if the words are already classified. With `paired_only`, the probabilities
        covered by `unpaired` are omitted.
        """
        classes = (
            self.classes.classify(words, words.hashes()) if classes is None else classes
        )
        trigrams = _with_context_classes(classes, words.firsts)
        factors = -np.log10(self.masses).take(classes)
        scored_indices = np.flatnonzero(
            trigrams[1:].max(axis=0)
            <= (NUM_PAIRED_WORDS if paired_only else NUM_CLASSES)
        )
        probabilities = [
            class_probabilities(self._logits(self.weights, nodes, rows), targets)
            for nodes, targets, rows in self._batches(
                *trigrams.take(scored_indices, axis=1)
            )
        ]
        factors[scored_indices] += np.log10(np.concatenate([[], *probabilities]))
        return np.add.reduceat(factors, words.firsts[:-1])

    def descend(
        self, chunks: Iterable[TokenizedTexts]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one mini-batch gradient descent pass on a copy of the weights. Return the deltas and row visit counts."""
        weights = self.weights.copy()
        visits = np.zeros(WEIGHT_ROWS)
        for words in chunks:
            trigrams = _with_context_classes(
                self.classes.classify(words, words.hashes()), words.firsts
            )
            for nodes, targets, rows in self._batches(*trigrams):
                gradient = Gradient(self._logits(weights, nodes, rows), targets)
                gradient.take_step(weights, visits, rows)
        return weights - self.weights, visits
