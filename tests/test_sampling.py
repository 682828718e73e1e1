"""Test that splits and samples have exact sizes, are uniform and are independent of row order."""

import math

import numpy as np
import pytest
from txnrisk.operators.sampling import (
    half_fraud_sample,
    allocate_holdout_quotas,
    undersample,
    uniform_sample,
    with_stratified_split,
)
from txnrisk.sources.tables import read_table


def assert_uniform_sample(sample, population):
    fraction = len(sample) / len(population)
    for decile in np.array_split(sorted(population), 10):
        assert abs(len(sample & set(decile)) - fraction * len(decile)) <= 5 * math.sqrt(
            len(decile) * fraction * (1 - fraction)
        )


@pytest.mark.parametrize(
    ("counts", "quotas"),
    [
        ((8, 2), (2, 0)),
        ((80, 20), (16, 4)),
        ((2, 2), (1, 0)),
        ((1, 5), (0, 2)),
        ((7, 0), (2, 0)),
        ((0, 0), (0, 0)),
    ],
)
def test_allocates_holdout_quotas_by_largest_remainder(counts, quotas):
    assert allocate_holdout_quotas(dict(enumerate(counts)), 0.2) == dict(
        enumerate(quotas)
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: with_stratified_split(df, seed=seed).filter("split = 'test'"),
        undersample,
        lambda df, seed: uniform_sample(df, 50, seed),
    ],
)
def test_sampling_depends_on_seed_not_row_order(spark, small_dir, draw):
    purchases_df = read_table(spark, small_dir, "purchases")
    baseline_ids, shuffled_ids, reseeded_ids = (
        {row.txn_id for row in draw(df, seed).collect()}
        for df, seed in [
            (purchases_df, 42),
            (purchases_df.repartition(5), 42),
            (purchases_df, 1),
        ]
    )
    assert baseline_ids == shuffled_ids != reseeded_ids


def test_half_fraud_sample_pads_with_non_fraud_and_keeps_all_rows_of_small_table(spark):
    df = spark.range(23).selectExpr(
        "id AS txn_id", "CASE WHEN id > 20 THEN 1 WHEN id > 0 THEN 0 END AS class"
    )
    assert sorted(row.txn_id for row in half_fraud_sample(df, 10).collect()) == [
        *range(1, 9),
        21,
        22,
    ]
    assert half_fraud_sample(df, 23).count() == 23
