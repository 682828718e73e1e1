"""Test corpus jobs on sample tables: exact jobs against reference SQL, classifiers on holdout rows."""

import numpy as np
import pytest

from tests.helpers import assert_same_rows, read_rows, run_sql
from txnrisk import cli
from txnrisk.llm import queries, queries_sql


def collect_holdout_pairs(result_df, prediction_col, data_dir, table, label_col):
    labels = {row["doc_id"]: row[label_col] for row in read_rows(data_dir, table)}
    return [
        (row[prediction_col], labels[row.doc_id])
        for row in result_df.collect()
        if row.held_out and row.doc_id in labels
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (queries.find_contamination, queries_sql.BENCHMARK_OVERLAPS),
        (queries.strip_repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["contamination", "passages"],
)
def test_job_matches_reference_sql(spark, small_dir, job, expected):
    assert_same_rows(
        job(spark, small_dir), run_sql(small_dir, expected, ["documents", "benchmark"])
    )


@pytest.mark.parametrize(
    ("job", "column", "table", "truth", "accuracy"),
    [
        (queries.score_quality, "predicted", "labels", "quality", 0.98),
        (queries.score_toxicity, "predicted", "labels", "toxic", 0.95),
        (queries.identify_languages, "lang_pred", "documents", "lang", 0.98),
    ],
    ids=["quality", "toxicity", "language"],
)
def test_holdout_accuracy_meets_threshold(
    spark, medium_dir, job, column, table, truth, accuracy
):
    pairs = collect_holdout_pairs(
        job(spark, medium_dir), column, medium_dir, table, truth
    )
    assert (
        len(pairs) > 50
        and np.mean([prediction == label for prediction, label in pairs]) >= accuracy
    )


def test_cli_discovers_all_jobs():
    assert len(cli.discover_jobs([queries])) == 10
