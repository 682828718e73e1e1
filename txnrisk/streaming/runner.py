"""Streaming file sources for the input tables, and exactly-once sinks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnrisk.sources.batch_table import BatchTable
from txnrisk.sources.schemas import TABLE_SCHEMAS
from txnrisk.sources.storage import reserve_output_path, is_directory
from txnrisk.sources.tables import nans_to_nulls

BYTES_PER_BATCH = 64 * 2**30
# By default, Spark skips files modified more than a week before the newest file.
MAX_FILE_AGE = "36500d"


def read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema, replacing NaN with null."""
    path = f"{data_dir}/{name}.parquet"
    # The file source requires a directory or a glob, so match a single file with a glob pattern.
    source_path = (
        path if is_directory(spark, path) else f"{data_dir}/{{{name}.parquet}}"
    )
    options = {"maxBytesPerTrigger": BYTES_PER_BATCH, "maxFileAge": MAX_FILE_AGE}
    return nans_to_nulls(
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**options)
        .parquet(source_path)
    )


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries, storing tables and checkpoints in the job directory so that reruns can resume.

    By default, a query processes all available data and stops. With a trigger `interval`, such as '1 minute',
    it polls for new data until stopped. If one query fails, the job's other queries are stopped too.
    """

    folder: str
    interval: str | None = None
    _started: list[StreamingQuery] = field(default_factory=list, init=False)

    def _run(self, writer: DataStreamWriter, name: str) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoints/{name}"
        )
        self._started.append(query)
        try:
            query.awaitTermination()
        except Exception:
            for started_query in self._started:
                started_query.stop()
            raise

    def append(self, stream_df: DataFrame, name: str) -> DataFrame:
        """Append the stream to the Parquet table `name` and return the table."""
        path = reserve_output_path(
            stream_df.sparkSession, self.folder, f"{name}.parquet"
        )
        self._run(stream_df.writeStream.format("parquet").option("path", path), name)
        return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)

    def for_each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], None], name: str
    ) -> None:
        """Call `handler` on each micro-batch. It must be idempotent, since a restart can replay a batch."""
        self._run(
            stream_df.writeStream.outputMode("update").foreachBatch(handler), name
        )

    def upsert(self, aggregated_df: DataFrame, name: str, *key: str) -> DataFrame:
        """Upsert each micro-batch's updated aggregates into the table `name` and return the latest record per key."""
        table = BatchTable(
            aggregated_df.sparkSession, f"{self.folder}/{name}", aggregated_df.schema
        )

        def upsert_batch(updates_df: DataFrame, batch_no: int) -> None:
            if table.has(batch_no):
                # The batch is already written, but Spark only commits its state if the batch is consumed.
                updates_df.write.format("noop").mode("append").save()
            else:
                table.upsert(updates_df, batch_no, *key)

        self.for_each_batch(aggregated_df, upsert_batch, name)
        return table.latest(*key)
