"""Storage helpers for Parquet tables and small JSON reports on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


class TemporaryDirectory:
    """A uniquely named directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
        fs, hadoop_path = _get_filesystem_and_path(spark, self._path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def new_path(self, label: str) -> str:
        """Return a unique path inside the directory."""
        return f"{self._path}/{label}-{uuid.uuid4().hex[:12]}"

    def store(
        self,
        rows: DataFrame,
        label: str,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Write the rows to a unique path and return a DataFrame backed by the written files."""
        path = self.new_path(label)
        stored_df = write_parquet(
            rows, path, partition_by=partition_by, compression=compression
        )
        self._tables[stored_df] = path
        return stored_df

    def discard(self, stored_df: DataFrame) -> None:
        """Delete the files backing a DataFrame returned by `store`."""
        fs, hadoop_path = _get_filesystem_and_path(
            stored_df.sparkSession, self._tables.pop(stored_df)
        )
        fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def reserve_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Reserve and return an output path that a rerun may overwrite.

    A hidden marker file next to the output records that a job created it. An existing path without a marker
    raises `FileExistsError`, so a wrong output directory cannot overwrite an input table or another tool's files.
    """
    path = f"{folder}/{name}"
    marker_path = f"{folder}/.{name}.txnrisk"
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} exists and is not the output of an earlier run"
            )
        write_text(spark, marker_path, "")
    return path


def write_parquet(
    rows: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write the rows as Parquet and return a DataFrame backed by the written files."""
    rows.write.mode(mode).partitionBy(*partition_by).parquet(
        path, compression=compression
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `<folder>/<name>.parquet`, overwriting any previous run's output, and return the stored table."""
    return write_parquet(
        rows,
        reserve_output_path(rows.sparkSession, folder, f"{name}.parquet"),
        "overwrite",
    )


def write_report(
    spark: SparkSession, report: dict[str, Any], folder: str, name: str
) -> None:
    """Log a small report and write it to `<folder>/<name>.json`."""
    report_json = json.dumps(report, indent=2, default=str)
    log.info("%s: %s", name, report_json)
    write_text(spark, f"{folder}/{name}.json", report_json)


def read_report(spark: SparkSession, folder: str, name: str) -> dict[str, Any]:
    """Read a report written by `write_report`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{name}.json")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
