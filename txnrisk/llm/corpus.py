"""Shared helpers for corpus operators: input columns, folds, labelled samples and passthrough columns."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.draws import random_fraction
from txnrisk.functions.sql import lookup, named_columns, with_columns

MAX_CLASSES = 256

# Spark's defaults suit short rows. With full documents, each batch uses several off-heap buffers of up to 64 MB.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.orc.columnarReaderBatchSize": "256",
}

DOC_ID = "CAST(doc_id AS BIGINT)"
TEXT = "coalesce(CAST(text AS STRING), '')"
# Nest the caller's columns in a struct to avoid name collisions with intermediate columns.
WHOLE_ROW = "struct(*) AS whole_row"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels` or `benchmark` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the `SMALL_BATCH_CONF` settings that the session has not set. Results are unaffected."""
    unset_keys = [key for key in SMALL_BATCH_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, SMALL_BATCH_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def select_texts(docs_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `doc_id`, `text` and any extra expressions, replacing null text with an empty string."""
    return docs_df.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT} AS text", *extra_exprs)


def is_held_out(folds: int, fold: int) -> str:
    """Build a predicate for rows whose `doc_id` hashes to the given fold. Rows with a null id are always held out."""
    return f"coalesce(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % {folds} = {fold}, true)"


class LabelledSample(NamedTuple):
    """Sampled documents with their `label`, plus the number of labelled documents per class before sampling."""

    rows: pa.Table
    class_sizes: dict[Any, int]

    def column(self, name: str) -> pa.Array:
        """Return a column of the sample as a contiguous array."""
        return self.rows[name].combine_chunks()


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> LabelledSample:
    """Sample up to `max_rows` labelled documents and `max_bytes` of text, with an equal budget per class.

    `docs_df` comes from `select_texts`, and `labels_df` has `doc_id` and `label`. Null ids and labels are dropped,
    and an id with several labels gets the highest. Texts are never truncated; any larger than a quarter of the
    per-class byte budget are skipped. The sample depends on the ids and the seed, not on the partitioning.
    """
    deduped_labels_df = (
        labels_df.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(*named_columns(label="max(label)"))
    )
    matched_df = deduped_labels_df.join(docs_df.select("doc_id"), "doc_id", "left_semi")
    class_sizes = dict(
        matched_df.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"The labels have more than {MAX_CLASSES} distinct values")

    rows_per_class, bytes_per_class = (
        limit // max(len(class_sizes), 1) for limit in (max_rows, max_bytes)
    )
    sort_key = f"{random_fraction(seed, 'labelled sample', 'doc_id')} * {lookup('label', class_sizes)}"
    sampled_df = (
        with_columns(matched_df, place=sort_key)
        .filter(f"place < {rows_per_class}")
        .orderBy("place", "doc_id")
        .limit(max_rows)
    )
    window = "OVER (PARTITION BY label ORDER BY place, doc_id, text ROWS UNBOUNDED PRECEDING)"
    candidates_df = with_columns(
        docs_df.join(F.broadcast(sampled_df), "doc_id").filter(
            f"octet_length(text) <= {bytes_per_class // 4}"
        ),
        fits=f"count(*) {window} <= {rows_per_class} AND sum(octet_length(text)) {window} <= {bytes_per_class}",
    )
    rows = candidates_df.filter("fits").drop("fits").toArrow()
    return LabelledSample(
        rows.sort_by([("place", "ascending"), ("text", "ascending")]), class_sizes
    )
