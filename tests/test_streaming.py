"""Streams end with the same tables however the rows arrive and wherever they are stopped."""

import random
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.helpers import assert_same_rows, read_rows, run_sql, write_rows
from txnrisk.plans.ingestion_sql import PARSED_PURCHASE_LINES
from txnrisk.session import run_concurrently
from txnrisk.sources import batch_table
from txnrisk.sources.batch_table import BatchTable
from txnrisk.sources.tables import read_with_stored_schema
from txnrisk.streaming import monitoring, monitoring_sql, runner

STREAMS = {
    monitoring.stream_ingest_purchases: (
        "purchase_csv_lines",
        monitoring_sql.STORED_PURCHASES,
    ),
    monitoring.stream_enrich_purchases: (
        "purchases",
        monitoring_sql.ENRICHED_PURCHASES,
    ),
    monitoring.stream_country_risk: ("purchases", monitoring_sql.DAILY_COUNTRY_RISK),
    monitoring.stream_user_profiles: (
        "purchases",
        monitoring_sql.RUNNING_USER_PROFILES,
    ),
    monitoring.stream_burst_alerts: ("purchases", monitoring_sql.BURST_ALERTS),
    monitoring.stream_card_alerts: ("card_payments", monitoring_sql.CARD_ALERTS),
}
UPSERT_STREAMS = [
    monitoring.stream_country_risk,
    monitoring.stream_user_profiles,
    monitoring.stream_burst_alerts,
]


class StreamingFileSource:
    """A data folder in which one table arrives in three files of shuffled rows."""

    def __init__(self, source_dir, folder, table):
        self.folder, self._table = str(folder), table
        self._rows = read_rows(source_dir, table)
        random.Random(1).shuffle(self._rows)
        for fixed in ("ip_ranges", "model_features", "forest_nodes"):
            write_rows(folder / f"{fixed}.parquet", fixed, read_rows(source_dir, fixed))

    def deliver(self, *parts):
        """Each file is written under a hidden name first, so that a running stream never sees half of it."""
        for part in parts:
            hidden = Path(self.folder, f"{self._table}.parquet", f"_{part}")
            write_rows(hidden, self._table, self._rows[part::3])
            hidden.rename(hidden.with_name(f"{part}.parquet"))


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_late_rows_restarts_and_replays_change_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(runner, "BYTES_PER_BATCH", 1)
    monkeypatch.setattr(batch_table, "SNAPSHOT_INTERVAL", 2)
    table, expected = STREAMS[job]
    inbox = StreamingFileSource(awkward_dir, tmp_path / "in", table)
    output = tmp_path / "out"
    inbox.deliver(0, 1)
    job(spark, inbox.folder, output)

    # As if the stream had died after writing its last batch but before recording that.
    commits = list(output.glob("checkpoints/*/commits/*1*"))
    assert commits
    for commit in commits:
        commit.unlink()
    inbox.deliver(2)
    assert_same_rows(job(spark, inbox.folder, output), run_sql(awkward_dir, expected))


@pytest.mark.parametrize("job", UPSERT_STREAMS, ids=lambda job: job.__name__)
def test_a_half_written_batch_is_redone(spark, awkward_dir, tmp_path, monkeypatch, job):
    inbox = StreamingFileSource(awkward_dir, tmp_path / "in", "purchases")
    output = tmp_path / "out"
    inbox.deliver(0)
    job(spark, inbox.folder, output)

    def die_midway(table, rows, batch_no):
        unmarked = rows.select(*table.schema.names).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        unmarked.parquet(f"{table.path}/batch_no={batch_no}")
        raise RuntimeError("stopped on purpose")

    inbox.deliver(1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(BatchTable, "write", die_midway)
        job(spark, inbox.folder, output)
    assert_same_rows(
        job(spark, inbox.folder, output), run_sql(awkward_dir, STREAMS[job][1])
    )


def test_with_an_interval_a_stream_keeps_running_until_it_is_stopped(
    spark, awkward_dir, tmp_path
):
    inbox = StreamingFileSource(awkward_dir, tmp_path / "in", "card_payments")
    inbox.deliver(0)
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            monitoring.stream_card_alerts,
            spark,
            inbox.folder,
            interval="100 milliseconds",
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            inbox.deliver(1, 2)
            query.processAllAvailable()
            query.stop()
    assert_same_rows(running.result(), run_sql(awkward_dir, monitoring_sql.CARD_ALERTS))


def test_a_failing_stream_ends_the_other_streams_of_its_job(
    spark, awkward_dir, tmp_path
):
    sinks = runner.StreamRunner(str(tmp_path), interval="100 milliseconds")
    ids = runner.read_input_stream(spark, awkward_dir, "purchases").select("txn_id")
    sound_stream_runs = threading.Event()

    def fail(batch, batch_no):
        sound_stream_runs.wait(60)
        raise RuntimeError("stopped on purpose")

    with pytest.raises(Exception, match="stopped on purpose"):
        run_concurrently(
            spark,
            lambda: sinks.for_each_batch(ids, fail, "failing"),
            lambda: sinks.for_each_batch(
                ids, lambda batch, batch_no: sound_stream_runs.set(), "sound"
            ),
        )
    assert not spark.streams.active


def test_bad_lines_are_quarantined_once(spark, awkward_dir, tmp_path):
    monitoring.stream_ingest_purchases(spark, awkward_dir, tmp_path)
    expected = run_sql(
        awkward_dir,
        f"SELECT line_id, status FROM ({PARSED_PURCHASE_LINES}) WHERE status <> 'ok'",
    )
    assert_same_rows(
        read_with_stored_schema(spark, tmp_path, "quarantine").select(
            "line_id", "status"
        ),
        expected,
    )
