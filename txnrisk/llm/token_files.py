"""Read and write a tokenised corpus as ORC files, one row per document.

ORC compresses token ids with integer run-length encoding. Stripes let several tasks read one file. Row indexes
and Bloom filters on `doc_id` let point lookups skip other rows, even when the corpus is in shuffled order.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.sql import named_columns, quote
from txnrisk.llm.corpus import small_batches, select_texts
from txnrisk.llm.tokenization import BatchEncoder
from txnrisk.llm.words import release_freed_memory, iter_text_chunks
from txnrisk.sources.storage import reserve_output_path, write_table

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0

SHARD_TEXT_BYTES = 128 * 2**20
MIN_SHARD_TEXT_BYTES = 2 * 2**20
MAX_SHARDS = 2**20

STRIPE_BYTES = 16 * 2**20
ROWS_PER_INDEX_ENTRY = 1000

_TOKENS_SCHEMA = (
    "doc_id BIGINT, shard INT, start_in_shard BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
)
_SHARDS_SCHEMA = "shard INT, shard_start BIGINT"


def estimate_shard_count(docs: DataFrame) -> int:
    """Estimate a shard count that fills whole task waves, subject to the minimum shard size and `MAX_SHARDS`."""
    total_bytes = (
        select_texts(docs)
        .selectExpr("coalesce(sum(octet_length(text) + 1L), 0)")
        .first()[0]
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    target_shards = parallelism * math.ceil(
        total_bytes / SHARD_TEXT_BYTES / parallelism
    )
    return max(min(target_shards, total_bytes // MIN_SHARD_TEXT_BYTES, MAX_SHARDS), 1)


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_path: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
    order_by: str = "doc_id",
    shards: int | None = None,
    stripe_bytes: int = STRIPE_BYTES,
) -> DataFrame:
    """Encode the texts, write `tokens.orc` and `shards.parquet` to `corpus_dir`, and return `read_token_files`.

    Documents are range-partitioned and sorted in ascending order of the `order_by` column. The tokenizer
    file is read on the driver and defaults to `TOKENIZER_FILE` in `$TOKENIZER_DIR`.

    A null or empty text encodes to just the EOS token, and long texts are never truncated. Null keys sort last,
    ties are broken by id and text, and duplicate rows are preserved. Other columns are ignored. Empty input
    produces an empty but readable corpus.
    """
    tokenizer_json = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ).read_text("utf-8")

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens_written = None, 0
        for chunk in iter_text_chunks(batches):
            encoder = encoder or BatchEncoder(tokenizer_json)
            ids = encoder.encode(chunk["text"], eos_token_id)
            offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
            tokens_written = offsets[-1]
            token_columns = {
                "start_in_shard": offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "shard": chunk["shard"]} | token_columns
            )
        del encoder
        release_freed_memory()

    sort_key = F.asc_nulls_last("sort_key")
    sorted_texts = (
        select_texts(docs, f"{quote(order_by)} AS sort_key")
        .repartitionByRange(
            min(shards or estimate_shard_count(docs), MAX_SHARDS), sort_key
        )
        .sortWithinPartitions(sort_key, "doc_id", "text")
        .selectExpr("doc_id", "spark_partition_id() AS shard", "text")
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    spark = docs.sparkSession
    path = reserve_output_path(spark, corpus_dir, "tokens.orc")
    with small_batches(spark):
        sorted_texts.mapInArrow(encode_shard, _TOKENS_SCHEMA).write.mode(
            "overwrite"
        ).options(**orc_options).orc(path)

    sizes = (
        spark.read.schema(_TOKENS_SCHEMA)
        .orc(path)
        .groupBy("shard")
        .agg(*named_columns(tokens="sum(n_tokens)"))
    )
    shard_offsets = sizes.select(
        "shard",
        *named_columns(shard_start="sum(tokens) OVER (ORDER BY shard) - tokens"),
    )
    write_table(shard_offsets, corpus_dir, "shards")
    return read_token_files(spark, corpus_dir)


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the global token stream, `n_tokens` and token `ids`.

    Filters on `doc_id` are pushed down to the ORC indexes. The broadcast side has at most `MAX_SHARDS` small rows.
    """
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{corpus_dir}/shards.parquet")
    tokens = (
        spark.read.schema(_TOKENS_SCHEMA)
        .orc(f"{corpus_dir}/tokens.orc")
        .join(F.broadcast(shards), "shard")
    )
    return tokens.selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
    )
