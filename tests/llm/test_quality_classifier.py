"""Test the factorization machine against its definition, and quality scores on held-out text."""

import tracemalloc
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    random_text,
)
from txnrisk.llm.corpus import sample_labelled_documents, select_texts
from txnrisk.llm.factorization_machine import FactorizationMachine, SparseRows
from txnrisk.llm.quality_classifier import QualityClassifier


def test_linear_time_score_matches_pairwise_sum():
    weights = np.random.default_rng(0).normal(size=(6, 4))
    values = np.array([0.5, -1, 2, 1])
    terms = weights[[0, 2, 3, 5]] * values[:, None]
    expected = (
        0.3
        + terms[:, 0].sum()
        + sum(left[1:] @ right[1:] for left, right in combinations(terms, 2))
    )
    row = SparseRows(np.array([0, 4]), np.array([0, 2, 3, 5]), values)
    assert FactorizationMachine(0.3, weights).log_odds(row) == pytest.approx([expected])


def test_feature_interactions_learn_xor():
    rows = SparseRows(
        np.arange(0, 9, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8, np.float32)
    )
    xor_labels = np.array([False, True, True, False])
    model = FactorizationMachine.fit(
        rows.take(np.arange(64) % 4), np.tile(xor_labels, 16), 4, 4, 300, seed=0
    )
    assert ((model.log_odds(rows) > 0) == xor_labels).all()


def test_classifier_uses_text_structure_and_metadata(spark):
    transforms = [
        str,
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", "$$ "),
        lambda text: text[:7] * 50,
        str,
    ]
    rows = [(i, transforms[i % 7](random_text(20 + i % 50, i))) for i in range(700)]
    docs = make_documents_df(
        spark, rows + EDGE_CASE_ROWS, source="IF(doc_id % 7 = 6, 'content farm', NULL)"
    )
    model = QualityClassifier.fit(
        docs,
        make_labels_df(spark, [(i, int(i % 7 < 3)) for i in range(-2, 560)]),
        ["source"],
    )
    scores = model.score(docs).collect()
    assert len(scores) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert all(
        (score >= 0.5) == (doc_id % 7 < 3)
        for doc_id, score in scores
        if doc_id in range(560, 700)
    )
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_fit_peak_memory_is_small_multiple_of_sample_size(spark):
    text_expr = "concat_ws(' ', transform(sequence(1, 500), no -> pmod(hash(id, no), 9999))) AS text"
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", text_expr, "int(id % 2) AS label"
    )
    text_bytes = docs.selectExpr("sum(length(text))").first()[0]
    tracemalloc.start()
    try:
        model = QualityClassifier.fit(docs, docs.select("doc_id", "label"))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert model.machine is not None and peak_bytes < 6 * text_bytes


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    docs = select_texts(
        make_documents_df(
            spark, [(i, "x" * (10 if i % 10 else 100)) for i in range(1000)]
        )
    )
    labels_df = make_labels_df(spark, [(i, int(i % 10 == 0)) for i in range(1000)])
    sample, repartitioned_sample = (
        sample_labelled_documents(
            docs.repartition(num_partitions), labels_df, 100, 4000, seed=1
        )
        for num_partitions in (1, 5)
    )
    sampled_labels = sample.rows["label"].to_pylist()
    assert sample == repartitioned_sample and sample.class_sizes == {0: 900, 1: 100}
    assert 30 < sampled_labels.count(0) <= 50 and sampled_labels.count(1) == 20
