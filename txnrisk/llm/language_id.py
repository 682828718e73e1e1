"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed byte n-grams. Spherical k-means fits a few
centroids per language, so that different scripts or styles need not share one. A text is rejected as an outlier
if it is further from its nearest centroid than nearly all training texts of that language and length.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.functions.sql import literal, named_columns, with_columns
from txnrisk.llm.corpus import TEXT, sample_labelled_documents, select_texts
from txnrisk.llm.words import (
    NOT_ALPHANUMERIC,
    to_byte_buffer,
    build_byte_map,
    byte_sizes,
    chunk_slices,
    iter_text_chunks,
    translate_bytes,
)
from txnrisk.session import run_concurrently
from txnrisk.sources.workspace import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 15
NGRAM_CHUNK_BYTES = 2**16

MAX_TRAINING_ROWS = 4000
MAX_TRAINING_BYTES = 32 * 2**20
CENTROIDS_PER_LANGUAGE = 4
KMEANS_ITERATIONS = 6

ACCEPTANCE_QUANTILE = 0.995
MAX_DISTANCE = 0.9
DISTANCE_STEPS = 200
MIN_RADIUS_ROWS = 20

_LETTERS_ONLY = build_byte_map(NOT_ALPHANUMERIC + string.digits.encode())
_HAS_LETTER = rf"{TEXT} RLIKE r'\p{{L}}'"
_NO_NGRAM = 2**32 - 1
_HASH_MULTIPLIER = 0x9E3779B1

SparseVector = tuple[np.ndarray, np.ndarray]


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the hashed n-grams in each text and return feature indices, counts and row offsets in CSR layout."""
    raw, byte_offsets = to_byte_buffer(texts, b" ", b" ")
    data = translate_bytes(raw, _LETTERS_ONLY)
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(byte_offsets)
    )
    ngrams = np.zeros(len(data), np.uint32)
    keys = np.empty((MAX_NGRAM_LENGTH, len(data)), np.uint32)
    for shift, ngram_keys in enumerate(keys):
        ngrams <<= 8
        ngrams[: len(data) - shift] |= data[shift:]
        np.bitwise_or(
            ngrams * _HASH_MULTIPLIER >> (32 - FEATURE_BITS),
            row_prefixes,
            out=ngram_keys,
        )
        # N-grams that are all spaces or cross a text boundary get a sentinel key, which sorts last and is dropped.
        ngram_keys[np.flatnonzero(ngrams == int.from_bytes(b" " * (shift + 1)))] = (
            _NO_NGRAM
        )
        ngram_keys[(byte_offsets[1:, None] - np.arange(1, shift + 1)).ravel()] = (
            _NO_NGRAM
        )
    keys = keys.ravel()
    keys.sort()
    run_ends = np.flatnonzero(keys[:-1] != keys[1:])
    distinct_keys = keys[run_ends].astype(np.int64)
    row_offsets = np.searchsorted(
        distinct_keys, np.arange(len(texts) + 1) << FEATURE_BITS
    )
    return (
        distinct_keys & (2**FEATURE_BITS - 1),
        np.diff(run_ends, prepend=-1),
        row_offsets,
    )


def _compute_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[SparseVector]:
    for row_slice in chunk_slices(byte_sizes(texts), NGRAM_CHUNK_BYTES):
        features, counts, row_offsets = _count_ngrams(texts[row_slice])
        weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
        for start, end in pairwise(row_offsets.tolist()):
            text_weights = weights[start:end]
            yield features[start:end], text_weights / np.sqrt(
                text_weights @ text_weights
            )


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every feature. An extra feature index carries the total document count."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(2**FEATURE_BITS + 1, np.int64)
        for chunk in iter_text_chunks(batches, NGRAM_CHUNK_BYTES):
            np.add.at(doc_counts, _count_ngrams(chunk["text"])[0], 1)
            doc_counts[-1] += len(chunk)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts_df = texts.select("text").mapInArrow(
        count_doc_frequencies, "feature BIGINT, texts BIGINT"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(*named_columns(texts="sum(texts)"))
        .toArrow()
    )
    doc_counts = np.bincount(
        totals["feature"].to_numpy(), totals["texts"].to_numpy(), 2**FEATURE_BITS + 1
    )
    return (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)


def _cosine_similarities(
    vectors: list[SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(features, axis=0) for features, weights in vectors]
    )


def _fit_spherical_kmeans(vectors: list[SparseVector], num_clusters: int) -> np.ndarray:
    """Fit spherical k-means with round-robin initialisation. Return one centroid column per non-empty cluster."""
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros((num_clusters, 2**FEATURE_BITS), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster][features] += weights
        sums = sums[np.unique(assignments)]
        centroids = np.ascontiguousarray(sums.T / np.linalg.norm(sums, axis=1))
        assignments = _cosine_similarities(vectors, centroids).argmax(axis=1)
    return centroids


@dataclass(frozen=True)
class LanguageIdentifier:
    """Nearest-centroid classifier holding IDF weights and one `centroids` column per entry in `languages`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        language: str = "lang",
        centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
        max_rows: int = MAX_TRAINING_ROWS,
        max_bytes: int = MAX_TRAINING_BYTES,
        seed: int = DEFAULT_SEED,
    ) -> LanguageIdentifier:
        """Train on rows whose text contains a letter and for which the SQL expression `language` is not null.

        The IDF is computed over all such rows. The centroids are fitted on a sample of at most `max_rows`
        rows and `max_bytes` of text, taken with `sample_labelled_documents`.
        """
        labelled_df = select_texts(docs, f"CAST({language} AS STRING) AS label").filter(
            "label IS NOT NULL"
        )
        train_df = labelled_df.filter(_HAS_LETTER).drop("label")
        labels_df = labelled_df.select("doc_id", "label")
        idf, sample = run_concurrently(
            docs.sparkSession,
            lambda: _compute_idf(train_df),
            lambda: sample_labelled_documents(
                train_df, labels_df, max_rows, max_bytes, seed
            ),
        )
        language_centroids, languages = [], []
        for label in sorted(sample.column("label").unique().to_pylist()):
            texts = sample.column("text").filter(
                pc.equal(sample.column("label"), label)
            )
            language_centroids.append(
                _fit_spherical_kmeans(
                    list(_compute_tfidf_vectors(texts, idf)), centroids_per_language
                )
            )
            languages += [label] * language_centroids[-1].shape[1]
        if not languages:
            return cls(idf, np.zeros((len(idf), 1), np.float32), [UNDETERMINED])
        return cls(idf, np.hstack(language_centroids), languages)

    def _nearest(self, docs: DataFrame, known_language: str) -> DataFrame:
        idf = self.idf
        centroids = self.centroids
        languages = pa.array(self.languages)

        def assign_nearest_language(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches, row_bytes=centroids[0].nbytes + 256):
                similarities = _cosine_similarities(
                    list(_compute_tfidf_vectors(chunk["text"], idf)), centroids
                )
                nearest = languages.take(similarities.argmax(axis=1))
                max_similarity = similarities.max(axis=1).astype(float).clip(0, 1)
                predictions = chunk.drop_columns("text").append_column(
                    "nearest", nearest
                )
                yield predictions.append_column("cosine", pa.array(max_similarity))

        texts = select_texts(
            docs,
            f"CAST({known_language} AS STRING) AS known",
            f"{_HAS_LETTER} AS has_letter",
            f"int(log(4, octet_length({TEXT}) + 1)) AS size_class",
        )
        schema = "doc_id BIGINT, known STRING, has_letter BOOLEAN, size_class INT, nearest STRING, cosine DOUBLE"
        return materialize(
            texts.mapInArrow(assign_nearest_language, schema), "nearest_languages"
        )

    def identify(
        self,
        docs: DataFrame,
        known_language: str = "NULL",
        acceptance_quantile: float = ACCEPTANCE_QUANTILE,
        max_distance: float = MAX_DISTANCE,
    ) -> DataFrame:
        """Predict each row's language, returning `doc_id`, `nearest`, `score`, `rejected` and `language`.

        `score` is the cosine similarity to the `nearest` language. A text is rejected, with `language` set to
        'und', if its cosine distance exceeds `max_distance` or that language's radius. The radius is the
        `acceptance_quantile` of the distances of similar-length rows for which the SQL expression `known_language`
        confirms that language. It only applies if there are at least `MIN_RADIUS_ROWS` such rows.

        Null, empty and letterless texts get 'und' with score 0, as do all texts if there was no training data.
        Long texts are not truncated. Ties between languages are broken alphabetically. Null or duplicate ids get
        no special handling. Other columns are ignored, and empty input gives an empty result.
        """
        nearest_df = self._nearest(docs, known_language)
        group_keys = ["nearest", "size_class"]
        distance_bin = named_columns(
            distance=f"ceil((1 - cosine) * {DISTANCE_STEPS}) / {DISTANCE_STEPS}"
        )
        histogram_df = (
            nearest_df.filter("has_letter AND known = nearest")
            .groupBy(*group_keys, *distance_bin)
            .count()
        )
        cumulative_df = with_columns(
            histogram_df,
            inside="sum(count) OVER (PARTITION BY nearest, size_class ORDER BY distance)",
            total="sum(count) OVER (PARTITION BY nearest, size_class)",
        )
        candidate_radii_df = cumulative_df.filter(
            f"total >= {MIN_RADIUS_ROWS} AND inside >= {literal(acceptance_quantile)} * total"
        )
        # Safe to broadcast: one row per trained language and power-of-four length bucket, a few thousand at most.
        radii_df = F.broadcast(
            candidate_radii_df.groupBy(*group_keys).agg(
                *named_columns(radius="min(distance)")
            )
        )
        predictions_df = nearest_df.join(radii_df, group_keys, "left").select(
            "doc_id",
            *named_columns(
                nearest=f"IF(has_letter, nearest, '{UNDETERMINED}')",
                score="IF(has_letter, cosine, 0D)",
                rejected=f"NOT has_letter OR 1 - cosine > least(radius, {literal(max_distance)})",
            ),
        )
        return with_columns(
            predictions_df, language=f"IF(rejected, '{UNDETERMINED}', nearest)"
        )
