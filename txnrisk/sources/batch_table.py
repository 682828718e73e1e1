"""A Parquet table written in numbered batches, for merges and streaming sinks."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from txnrisk.functions.sql import named_columns
from txnrisk.sources.storage import list_directory, exists, write_text
from txnrisk.sources.tables import create_small_dataframe

SNAPSHOT_INTERVAL = 32
COMMIT_MARKER = "_COMMITTED"
# Hadoop's success marker also indicates a committed batch, but a session can disable it.
SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class BatchTable:
    """A table with one `batch_no=N` directory per batch, visible only after the batch is committed.

    Writes are idempotent per batch number and partial batches are never read, so restarting a job neither
    loses nor duplicates rows. Assumes a single writer that writes batches in order.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def _folder(self, batch_no: int) -> str:
        return f"{self.path}/batch_no={batch_no}"

    def has(self, batch_no: int) -> bool:
        """Return whether the batch is committed."""
        return any(
            exists(self.spark, f"{self._folder(batch_no)}/{marker}")
            for marker in (COMMIT_MARKER, SUCCESS_MARKER)
        )

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order. Only the latest directory can be uncommitted."""
        matches = (
            re.fullmatch(r"batch_no=(\d+)", name)
            for name in list_directory(self.spark, self.path)
        )
        batch_numbers = sorted(int(match[1]) for match in matches if match)
        return (
            batch_numbers
            if not batch_numbers or self.has(batch_numbers[-1])
            else batch_numbers[:-1]
        )

    def write(self, rows: DataFrame, batch_no: int) -> None:
        """Write and commit a batch, unless it is already committed."""
        if not self.has(batch_no):
            batch_dir = self._folder(batch_no)
            rows.select(*self.schema.names).write.mode("overwrite").partitionBy(
                *self.partition_by
            ).parquet(batch_dir)
            write_text(self.spark, f"{batch_dir}/{COMMIT_MARKER}", "")

    def _scan(self, batches: Sequence[int]) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch_no", LongType())])
        if not batches:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, batches))
        )

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (by default, all committed batches) without deduplication."""
        return self._scan(self.batches() if batches is None else batches).drop(
            "batch_no"
        )

    def append_compacted(self, rows: DataFrame, batch_no: int) -> None:
        """Append the next consecutive batch, compacting earlier batches into it. Read with `compacted_before`.

        Compaction follows the carry pattern of a binary counter. After n batches, at most log2(n) + 1
        directories cover all rows, and each row has been written at most that many times.
        """
        batches_to_compact = sorted(
            set(_iter_covering_batches(batch_no))
            - set(_iter_covering_batches(batch_no + 1))
        )
        compacted_df = rows.select(*self.schema.names).unionByName(
            self.read(batches_to_compact)
        )
        self.write(compacted_df.hint("rebalance", *self.partition_by), batch_no)

    def compacted_before(self, batch_no: int) -> DataFrame:
        """Return each row written by `append_compacted` before the given batch exactly once."""
        return self.read(list(_iter_covering_batches(batch_no)))

    def _since_snapshot(self) -> list[int]:
        batches = self.batches()
        snapshot_batch_no = max(
            (batch_no for batch_no in batches if batch_no % SNAPSHOT_INTERVAL == 0),
            default=0,
        )
        return [batch_no for batch_no in batches if batch_no >= snapshot_batch_no]

    def upsert(self, updates_df: DataFrame, batch_no: int, *key: str) -> None:
        """Upsert a batch with one row per key, writing a full snapshot every `SNAPSHOT_INTERVAL` batches."""
        if batch_no % SNAPSHOT_INTERVAL == 0 and (
            previous_batches := self._since_snapshot()
        ):
            versioned_df = updates_df.select(
                *self.schema.names, *named_columns(batch_no=f"{batch_no}L")
            )
            updates_df = _get_latest_records(
                self._scan(previous_batches).unionByName(versioned_df), key
            )
        self.write(updates_df, batch_no)

    def latest(self, *key: str) -> DataFrame:
        """Return the latest record for each key, skipping batches before the last snapshot."""
        batches = self._since_snapshot()
        return (
            _get_latest_records(self._scan(batches), key)
            if len(batches) > 1
            else self.read(batches)
        )


def _iter_covering_batches(batch_count: int) -> Iterator[int]:
    """Yield the numbers of the compacted batches that cover the first `batch_count` batches."""
    while batch_count:
        yield batch_count - 1
        batch_count &= batch_count - 1


def _get_latest_records(versioned_df: DataFrame, key: Sequence[str]) -> DataFrame:
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY batch_no DESC)"
    )
    return (
        versioned_df.select("*", *named_columns(recency=row_number_expr))
        .filter("recency = 1")
        .drop("batch_no", "recency")
    )
