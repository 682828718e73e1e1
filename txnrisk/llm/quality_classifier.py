"""Document quality classifier: a factorisation machine over hashed words, text statistics and metadata."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.functions.sql import array_of, quote
from txnrisk.llm.corpus import DOC_ID, TEXT, sample_labelled_documents, select_texts
from txnrisk.llm.factorization_machine import FactorizationMachine, SparseRows
from txnrisk.llm.words import (
    LOWER_CASE_MAP,
    TokenizedTexts,
    byte_sizes,
    chunk_slices,
    hash_ngrams,
    segment_offsets,
    release_freed_memory,
    translate_bytes,
)
from txnrisk.session import clean_up_shuffle_files

MAX_TRAINING_ROWS = 5000
MAX_TRAINING_BYTES = 16 * 2**20
# Feature extraction needs a few dozen times a text's size in memory, so the sample is processed in small chunks.
TRAINING_CHUNK_BYTES = 2**16
RANK = 7
EPOCHS = 3
KEEP_THRESHOLD = 0.5

WORD_BITS = 17
METADATA_BUCKETS = 2**12
MIN_STDDEV = 0.1
MAX_Z_SCORE = 4

# Character classes for the ratio features: uppercase, digits, sentence punctuation, other punctuation, newlines.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    string.punctuation,
    "\n",
)
_BYTE_CLASSES = bytes(
    next((i for i, chars in enumerate(_CHAR_CLASSES, 1) if chr(code) in chars), 0)
    for code in range(256)
)


class _TextFeatures(NamedTuple):
    """Word bucket count and statistics per text; index and square root of the relative term frequency per bucket."""

    sizes: np.ndarray
    statistics: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def _extract_features(texts: pa.Array) -> _TextFeatures:
    words = TokenizedTexts.split(texts, LOWER_CASE_MAP)
    hashes = words.hashes()
    text_ids = words.owners()
    word_counts = words.counts()
    keys, term_counts = np.unique(
        text_ids << WORD_BITS | (hashes >> (64 - WORD_BITS)).view(np.int64),
        return_counts=True,
    )
    bucket_counts = np.bincount(keys >> WORD_BITS, minlength=len(texts))

    trigrams = np.sort(
        (text_ids << 40 | (hash_ngrams(hashes, 3) >> 24).view(np.int64))[
            words.remaining() >= 3
        ]
    )
    repeated_trigrams = np.bincount(
        trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 40, minlength=len(texts)
    )
    adjacent_repeats = np.bincount(
        text_ids[1:][(hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])],
        minlength=len(texts),
    )

    byte_classes = translate_bytes(words.raw, _BYTE_CLASSES)
    lengths = byte_sizes(texts)
    positions = np.flatnonzero(byte_classes != 0)
    class_ids = byte_classes[positions]
    offsets = segment_offsets(lengths + 2)
    class_counts = [
        np.diff(np.searchsorted(positions[class_ids == i + 1], offsets))
        for i in range(len(_CHAR_CLASSES))
    ]

    # Smooth the denominators so that very short texts do not produce extreme ratios.
    ratios = [count / (lengths + 40) for count in class_counts]
    ratios += [
        count / (word_counts + 5)
        for count in (word_counts - bucket_counts, repeated_trigrams, adjacent_repeats)
    ]
    statistics = np.column_stack(
        [
            *np.sqrt(ratios),
            np.log((lengths + 30) / (word_counts + 5)),
            np.log1p(word_counts),
        ]
    )
    buckets = keys & (2**WORD_BITS - 1)
    values = np.sqrt(term_counts / word_counts[keys >> WORD_BITS])
    return _TextFeatures(
        bucket_counts, statistics, buckets.astype(np.int32), values.astype(np.float32)
    )


def _build_sparse_rows(
    features: _TextFeatures, metadata: pa.Array, means: np.ndarray, stddevs: np.ndarray
) -> SparseRows:
    """Assemble sparse feature vectors, indexed with words first, then metadata, then standardised statistics."""
    z_scores = ((features.statistics - means) / stddevs).clip(-MAX_Z_SCORE, MAX_Z_SCORE)
    metadata_indices = 2**WORD_BITS + metadata.flatten().to_numpy().reshape(
        len(z_scores), -1
    )
    stat_indices = np.broadcast_to(
        2**WORD_BITS + METADATA_BUCKETS + np.arange(len(means)), z_scores.shape
    )
    indices = np.hstack([metadata_indices, stat_indices])
    values = np.hstack([np.ones(metadata_indices.shape), z_scores])
    insert_positions = np.repeat(np.cumsum(features.sizes), indices.shape[1])
    return SparseRows(
        segment_offsets(features.sizes + indices.shape[1]),
        np.insert(features.buckets, insert_positions, indices.ravel()),
        np.insert(features.values, insert_positions, values.ravel()),
    )


def _extract_sample_features(sample: pa.Table) -> _TextFeatures:
    chunk_features = [
        _extract_features(texts[row_slice])
        for texts in sample["text"].chunks
        for row_slice in chunk_slices(byte_sizes(texts), TRAINING_CHUNK_BYTES)
    ]
    return _TextFeatures(*map(np.concatenate, zip(*chunk_features)))


def _metadata_buckets(docs: DataFrame, columns: Sequence[str]) -> str:
    """Build SQL that hashes each column to one indicator. Numbers are binned by signed log2; null is its own value."""

    def to_category(name: str) -> str:
        column = quote(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            return f"rint(signum({column}) * log2(1 + abs(double({column}))))"
        return f"CAST({column} AS STRING)"

    buckets = (
        f"pmod(xxhash64({i}, {to_category(name)}), {METADATA_BUCKETS})"
        for i, name in enumerate(columns)
    )
    return f"CAST({array_of(buckets)} AS ARRAY<BIGINT>)"


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model with its metadata columns and scaling parameters. Uses `fixed_score` if there is no model."""

    machine: FactorizationMachine | None
    metadata: Sequence[str] = ()
    centres: np.ndarray | None = None
    spreads: np.ndarray | None = None
    fixed_score: float = KEEP_THRESHOLD

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        rank: int = RANK,
        max_rows: int = MAX_TRAINING_ROWS,
        max_bytes: int = MAX_TRAINING_BYTES,
        seed: int = DEFAULT_SEED,
    ) -> QualityClassifier:
        """Train on at most `max_rows` documents and `max_bytes` of text, drawn by `sample_labelled_documents`.

        `labels` has `doc_id` and `label`, 1 for good and 0 for poor. If either class is missing, every document's
        score is the smoothed fraction of good labels, which is 0.5 when there are no labels.
        """
        texts = select_texts(docs, f"{_metadata_buckets(docs, metadata)} AS metadata")
        sample = sample_labelled_documents(
            texts, labels.filter("label IN (0, 1)"), max_rows, max_bytes, seed
        )
        is_good = sample.rows["label"].to_numpy() == 1
        num_poor, num_good = (sample.class_sizes.get(label, 0) for label in (0, 1))
        if is_good.all() or not is_good.any():
            return cls(None, fixed_score=(num_good + 1) / (num_good + num_poor + 2))

        clean_up_shuffle_files(docs.sparkSession)
        features = _extract_sample_features(sample.rows)
        metadata_buckets = sample.column("metadata")
        # Free each representation of the sample as soon as the next is built, to limit peak memory.
        del sample
        release_freed_memory()
        means = features.statistics.mean(axis=0)
        stddevs = np.maximum(features.statistics.std(axis=0), MIN_STDDEV)
        examples = _build_sparse_rows(features, metadata_buckets, means, stddevs)
        del features
        num_features = 2**WORD_BITS + METADATA_BUCKETS + len(means)
        model = FactorizationMachine.fit(
            examples, is_good, num_features, rank, EPOCHS, seed
        )
        del examples
        release_freed_memory()
        # Sampling balances the classes, so correct the bias to restore the true prior odds.
        model.bias += math.log(num_good / num_poor * (~is_good).sum() / is_good.sum())
        return cls(model, tuple(metadata), means, stddevs)

    def probability(self, docs: DataFrame) -> Column:
        """Return a column with the probability that each row of `docs` is good."""
        model = self.machine
        means = self.centres
        stddevs = self.spreads
        if model is None:
            return F.lit(self.fixed_score)

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            log_odds = np.zeros(len(texts))
            for row_slice in chunk_slices(byte_sizes(texts)):
                features = _build_sparse_rows(
                    _extract_features(texts[row_slice]),
                    metadata[row_slice],
                    means,
                    stddevs,
                )
                log_odds[row_slice] = model.log_odds(features)
            return pa.array((1 + np.tanh(log_odds / 2)) / 2)

        return predict_quality(
            F.expr(TEXT), F.expr(_metadata_buckets(docs, self.metadata))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` from 0 to 1 for each row, based on its full text and metadata.

        A null text is treated as empty and scored on its statistics alone, and null metadata is its own category.
        The id is not a feature, so rows with null or duplicate ids are scored normally and identical rows tie.
        Other columns are ignored. Empty input gives empty output.
        """
        return docs.select(
            F.expr(DOC_ID).alias("doc_id"), self.probability(docs).alias("score")
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = KEEP_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least `threshold`, with all columns unchanged."""
        return docs.filter(self.probability(docs) >= threshold)
