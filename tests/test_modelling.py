"""Test training convergence, better-than-chance holdout performance and scoring parity of saved models."""

import math
import threading

import numpy as np
import pytest

from tests.helpers import average_precision
from txnrisk.models.classifiers import score
from txnrisk.models.inputs import ModelInputs
from txnrisk.models.store import load_forest, load_logistic
from txnrisk.operators.metrics import ThresholdSweep
from txnrisk.plans.features import engineer_features
from txnrisk.sources.schemas import SchemaError
from txnrisk.sources.tables import read_table, create_small_dataframe

WAVE_INPUTS = ModelInputs({"x": 0.0, "y": 0.0})


@pytest.fixture
def waves(spark):
    return spark.range(400).selectExpr(
        "id AS txn_id",
        "sin(id) AS x",
        "3 * cos(id * 7) AS y",
        "int(sin(id) + cos(id * 7) + sin(id * 31) > 0.8) AS class",
    )


@pytest.mark.parametrize("load", [load_logistic, load_forest])
def test_scoring_requires_all_model_features(spark, small_dir, load):
    with pytest.raises(SchemaError, match="v7"):
        score(
            read_table(spark, small_dir, "card_payments").drop("v7"),
            [load(spark, small_dir)],
        )


def test_leaderboard_uses_stepwise_average_precision_and_breaks_ties_by_model_order(
    spark,
):
    scores = [
        (model, *row)
        for model in "ab"
        for row in [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8), (None, 0.9)]
    ]
    sweep = ThresholdSweep(
        create_small_dataframe(
            spark, scores, "model STRING, class INT, probability DOUBLE"
        ),
        ["b", "a"],
    )
    best = sweep.leaderboard().filter("is_best").first()
    assert (best.model, best.average_precision, best.f1) == (
        "b",
        pytest.approx(5 / 6),
        pytest.approx(2 / 3),
    )
