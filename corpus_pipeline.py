"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents into shuffled token files.

Each stage takes a SparkSession, the previous stage's output and the data directory containing `labels` and
`benchmark`. All stages except the last preserve their input columns, including extra columns with any name.
Null text is treated as empty, long text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.corpus import WHOLE_ROW, read_corpus_table
from txnrisk.llm.decontamination import BenchmarkIndex
from txnrisk.llm.mixing import mix_sources, restore_shuffle_keys
from txnrisk.llm.near_duplicates import drop_near_duplicates
from txnrisk.llm.queries import fit_quality_classifier, token_checksums
from txnrisk.llm.token_files import estimate_shard_count, write_token_files
from txnrisk.sources.storage import write_table
from txnrisk.sources.workspace import resolve_job_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a quality score below 0.5. Rows are scored independently; all are kept if there are no labels."""
    return fit_quality_classifier(docs, sf_dir).keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one lowest-ID row per group and all null-ID rows."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that are at least 5% benchmark text. Each row is evaluated independently."""
    return BenchmarkIndex(
        read_corpus_table(spark, sf_dir, "benchmark")
    ).drop_contaminated(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle rows, weighting each source (including null) by the square root of its volume."""
    return mix_sources(docs.selectExpr("doc_id", "text", "source", WHOLE_ROW)).select(
        "whole_row.*"
    )


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files in the mixing stage's shuffle order and read back each row's position, length and checksum."""
    job_dir = resolve_job_dir(spark, output_dir, "tokenize")
    keyed_df = restore_shuffle_keys(docs)
    return token_checksums(
        write_token_files(
            keyed_df, job_dir, order_by="shuffle_key", shards=estimate_shard_count(docs)
        )
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix),
    ("token_output", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet alongside the token files."""
    job_dir = resolve_job_dir(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        run_stage = partial(stage, output_dir=job_dir) if stage is tokenize else stage
        docs = write_table(run_stage(spark, docs, sf_dir), job_dir, name)
    return docs
