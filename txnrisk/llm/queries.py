"""Jobs that run each operator with production settings on the full `documents` table of a data directory."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.numeric import flag
from txnrisk.functions.sql import literal, named_columns
from txnrisk.llm.corpus import is_held_out, read_corpus_table, small_batches
from txnrisk.llm.decontamination import BenchmarkIndex
from txnrisk.llm.language_id import LanguageIdentifier
from txnrisk.llm.language_model import LanguageModel
from txnrisk.llm.mixing import SIZE_EXPONENT, mix_sources
from txnrisk.llm.near_duplicates import near_duplicate_groups
from txnrisk.llm.quality_classifier import KEEP_THRESHOLD, QualityClassifier
from txnrisk.llm.quality_rules import apply_quality_rules
from txnrisk.llm.substring_dedup import remove_repeated_passages
from txnrisk.llm.token_files import write_token_files
from txnrisk.llm.toxicity import ToxicityModel
from txnrisk.sources.workspace import resolve_job_dir, materialize

TOXIC_THRESHOLD = 0.3

# Predicates for the rows held out from each model's training data.
TOXICITY_HOLDOUT = is_held_out(folds=4, fold=2)
LANGUAGE_HOLDOUT = is_held_out(folds=4, fold=2)
LANGUAGE_MODEL_HOLDOUT = is_held_out(folds=10, fold=0)
QUALITY_HOLDOUT = is_held_out(folds=3, fold=1)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_training_labels(
    spark: SparkSession, data_dir: str, column: str, holdout: str = "false"
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(f"NOT {holdout}").select(
        "doc_id", *named_columns(label=f"CAST({column} AS INT)")
    )


def _with_predictions(scores: DataFrame, holdout: str, threshold: float) -> DataFrame:
    predicted = named_columns(predicted=flag(f"score >= {literal(threshold)}"))
    return scores.select(
        "doc_id", *named_columns(held_out=holdout), "score", *predicted
    )


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train on the quality labels in `data_dir`, excluding the holdout. The only metadata is `n_chars`, if present."""
    labels = _read_training_labels(
        docs.sparkSession, data_dir, "quality", QUALITY_HOLDOUT
    )
    return QualityClassifier.fit(
        docs, labels, metadata=[name for name in docs.columns if name == "n_chars"]
    )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace each stored document's `ids` with `ids_crc32`, the CRC-32 of the ids as little-endian 32-bit integers."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
            checksums = [
                zlib.crc32(token_ids[start:end])
                for start, end in pairwise(batch["ids"].offsets.to_pylist())
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    doc_checksums = tokens.mapInArrow(
        compute_checksums,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT",
    )
    with small_batches(tokens.sparkSession):
        return materialize(doc_checksums, "token_checksums")


def mix_corpus(
    spark: SparkSession,
    data_dir: str,
    epochs: float = 1.0,
    size_exponent: float = SIZE_EXPONENT,
) -> DataFrame:
    """Build the shuffled training mix, one row per copy, weighting sources by the square root of their size by default."""
    return mix_sources(
        _read_documents(spark, data_dir), epochs=epochs, size_exponent=size_exponent
    )


def judge_by_rules(
    spark: SparkSession, data_dir: str, stratum: str = "lang"
) -> DataFrame:
    """Compute text statistics and apply the quality rules, with cutoffs calibrated per language."""
    return apply_quality_rules(
        _read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir, "quality"),
        stratum,
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% Jaccard similarity of word bigrams."""
    return near_duplicate_groups(_read_documents(spark, data_dir), shingle_words)


def score_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = TOXIC_THRESHOLD
) -> DataFrame:
    """Return each document's toxicity score and prediction, training with a quarter of the labels held out."""
    docs = _read_documents(spark, data_dir)
    model = ToxicityModel.fit(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT)
    )
    return _with_predictions(model.score(docs), TOXICITY_HOLDOUT, threshold)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's nearest language and flag outliers, training with a quarter of the labels held out."""
    docs = _read_documents(spark, data_dir)
    label_expr = f"IF({LANGUAGE_HOLDOUT}, NULL, lang)"
    predictions = LanguageIdentifier.fit(docs, label_expr).identify(docs, label_expr)
    return predictions.select(
        "doc_id",
        *named_columns(held_out=LANGUAGE_HOLDOUT, lang_pred="nearest"),
        "score",
        "rejected",
    )


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and maximum-entropy models trained on 90% of the corpus."""
    docs = _read_documents(spark, data_dir)
    is_training = f"NOT {LANGUAGE_MODEL_HOLDOUT}"
    model = LanguageModel.fit(docs.filter(is_training))
    held_out, train_tokens = named_columns(
        held_out=LANGUAGE_MODEL_HOLDOUT, train_tokens=f"{model.train_tokens}L"
    )
    scores = model.score(docs, is_training)
    return scores.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def tokenize_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the token files in id order, then read them back to return each document's offset, length and checksum."""
    job_dir = resolve_job_dir(spark, output_dir, "tokenize_corpus")
    return token_checksums(
        write_token_files(_read_documents(spark, data_dir), job_dir, tokenizer_path)
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a digest of the matched item ids."""
    overlaps = BenchmarkIndex(read_corpus_table(spark, data_dir, "benchmark")).overlaps(
        _read_documents(spark, data_dir)
    )
    item_cols = named_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    return overlaps.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def score_quality(
    spark: SparkSession, data_dir: str, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return each document's quality score and prediction, training with a third of the labels held out."""
    docs = _read_documents(spark, data_dir)
    return _with_predictions(
        fit_quality_classifier(docs, data_dir).score(docs), QUALITY_HOLDOUT, threshold
    )


def strip_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words in each document repeat an earlier passage, with a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, data_dir), keep_spacing=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", *named_columns(kept_sha256="sha2(text, 256)")
    )
