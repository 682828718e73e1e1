"""Test empty inputs, non-default session settings and library limits."""

from datetime import datetime, timedelta

import pytest

from tests.helpers import write_rows
from txnrisk.models.classifiers import score
from txnrisk.operators.metrics import ThresholdSweep, compute_confusion_metrics
from txnrisk.plans import geolocation
from txnrisk.session import DEFAULT_SPARK_CONF
from txnrisk.sources.batch_table import BatchTable
from txnrisk.sources.tables import read_table, create_small_dataframe
from txnrisk.streaming import monitoring, runner

SCORES_SCHEMA = "model STRING, class INT, probability DOUBLE"
HISTORY_SCHEMA = (
    "txn_id BIGINT, user_id BIGINT, purchase_time TIMESTAMP_NTZ, slot BIGINT, day INT"
)


def test_metrics_include_all_models_when_labels_are_null(spark):
    scores_df = create_small_dataframe(
        spark, [("a", None, 0.9), ("b", None, 0.1)], SCORES_SCHEMA
    )
    sweep = ThresholdSweep(scores_df, ["b", "a"])
    assert sorted(
        map(tuple, compute_confusion_metrics(scores_df, ["b", "a"]).collect())
    ) == [(name, *[0] * 8) for name in "ab"]
    assert sorted(map(tuple, sweep.curve().collect())) == [
        (name, 0, None, 0, 0, 1, 0) for name in "ab"
    ]
    leaderboard = (
        sweep.leaderboard()
        .select("model", "scored_rows", "average_precision", "f1", "rank")
        .collect()
    )
    assert sorted(map(tuple, leaderboard)) == [
        ("a", 0, None, 0, 2),
        ("b", 0, None, 0, 1),
    ]


def test_roc_auc_counts_tied_pair_as_half(spark):
    scores_df = create_small_dataframe(
        spark,
        [("a", 1, 0.9), ("a", 1, 0.4), ("a", 0, 0.4), ("a", 0, 0.1)],
        SCORES_SCHEMA,
    )
    assert ThresholdSweep(scores_df, ["a"]).totals().first().roc_auc == 3.5 / 4


def test_overall_reach_is_zero_for_empty_input(spark, tmp_path):
    for table in ("purchases", "ip_ranges"):
        write_rows(tmp_path / f"{table}.parquet", table, [])
    assert list(
        map(tuple, geolocation.approx_country_reach(spark, tmp_path).collect())
    ) == [("all", "", 0, 0, 0, 0)]


def test_readers_do_not_modify_session_conf(spark, small_dir):
    session = spark.newSession()
    read_table(session, small_dir, "purchases")
    runner.read_input_stream(session, small_dir, "purchases")
    assert all(session.conf.get(key, None) is None for key in DEFAULT_SPARK_CONF)


def test_late_purchase_lookup_prunes_partitions_of_compacted_history(spark, tmp_path):
    def make_midnight_purchase_df(day):
        row = (day, 1, datetime(1970, 1, 1) + timedelta(days=day), 288 * day, day)
        return create_small_dataframe(spark, [row], HISTORY_SCHEMA)

    history = BatchTable(
        spark, str(tmp_path), make_midnight_purchase_df(0).schema, partition_by=("day",)
    )
    for day in range(5):
        history.append_compacted(make_midnight_purchase_df(day), day)
    history_df = history.compacted_before(5)
    assert sorted(row.txn_id for row in history_df.collect()) == [0, 1, 2, 3, 4]
    assert {path.split("/")[-3] for path in history_df.inputFiles()} == {
        "batch_no=3",
        "batch_no=4",
    }

    # Corrupt the partitions that should be pruned, so that reading them fails the test.
    for part_file in tmp_path.glob("*/day=[034]/part-*"):
        part_file.write_bytes(b"not Parquet")
    assert [
        row.txn_id
        for row in monitoring.get_history_near_arrivals(
            history_df, make_midnight_purchase_df(2)
        ).collect()
    ] == [2]


@pytest.fixture
def noisy_rows(spark):
    columns = ["id AS txn_id", "double(hash(id, 1)) AS x", "double(hash(id, 2)) AS y"]
    return spark.range(400).selectExpr(
        *columns, "int(hash(id, 1) / 2 + hash(id, 3) / 2 > 0) AS class"
    )
