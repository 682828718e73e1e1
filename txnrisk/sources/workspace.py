"""The application's work folder, inside the shared folder named by `spark.checkpoint.dir`.

Intermediate results that several jobs read are written here as Parquet. That cuts their lineage, lets
later scans prune columns, and survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources.storage import TemporaryDirectory

_work_dirs: dict[tuple[str, str], TemporaryDirectory] = {}
_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")


def _get_or_create_work_dir(spark: SparkSession) -> TemporaryDirectory:
    shared_dir = get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    with _lock:
        if cache_key not in _work_dirs:
            _work_dirs[cache_key] = TemporaryDirectory(spark, shared_dir, "txnrisk")
        return _work_dirs[cache_key]


def resolve_job_dir(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return `output_dir` if given, otherwise a new temporary path that is deleted when the application exits."""
    return (
        str(output_dir)
        if output_dir is not None
        else _get_or_create_work_dir(spark).new_path(job_name)
    )


def materialize(
    rows: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write the rows to the work directory and read them back. Compression defaults to the session's codec."""
    return _get_or_create_work_dir(rows.sparkSession).store(
        rows, label, partition_by, compression
    )


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        _get_or_create_work_dir(df.sparkSession).discard(df)
