"""Helpers for creating a SparkSession, running independent jobs concurrently and cleaning up shuffle files."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Whole-stage codegen emits one Java method per stage. For rows as wide as the feature table, that method is too
    # large to JIT-compile, and scans run ten times slower than with one small method per group of columns.
    "spark.sql.codegen.maxFields": "24",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state grows with the data, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SHUFFLE_CLEANUP_SECONDS = 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, applying `DEFAULT_SPARK_CONF` for any keys not already set.

    The defaults only affect performance, so any other session also works. No job leaves the session config modified.
    """
    builder = SparkSession.builder.appName("txnrisk").config(map=dict(settings or {}))
    spark = (builder if master is None else builder.master(master)).getOrCreate()
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in submission order.

    This overlaps the low-parallelism final stages of one job with the highly parallel stages of another.
    All tasks finish before the first exception is re-raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger a driver JVM garbage collection, as Spark only removes finished jobs' shuffle files after one."""
    spark._jvm.System.gc()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Call `clean_up_shuffle_files` periodically so that shuffle files do not accumulate in long multi-pass jobs."""
    stop_event = threading.Event()

    def run_cleanup_loop() -> None:
        while not stop_event.wait(SHUFFLE_CLEANUP_SECONDS):
            clean_up_shuffle_files(spark)

    cleanup_thread = threading.Thread(target=run_cleanup_loop)
    cleanup_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        cleanup_thread.join()
