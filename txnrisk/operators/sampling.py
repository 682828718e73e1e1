"""Deterministic, exact-size splits and samples that do not depend on row order.

Each row gets a pseudorandom sort key derived from its id. An exact quota is then a threshold on that key, which
`RankedValues` finds by counting, so the rows themselves are never sorted or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.draws import DEFAULT_SEED, random_sort_key
from txnrisk.functions.sql import lookup, with_columns
from txnrisk.operators.quantiles import RankedValues

ClassCounts = Mapping[int, int]


def class_counts(rows: DataFrame) -> dict[int, int]:
    """Return the row counts for classes 0 and 1."""
    return dict(
        enumerate(rows.selectExpr("count_if(class = 0)", "count_if(class = 1)").first())
    )


def minority_class(counts: ClassCounts) -> int:
    """Return the class with fewer rows, or the fraud class (1) on a tie."""
    return int(counts[1] <= counts[0])


def imbalance_ratio(counts: ClassCounts) -> float | None:
    """Return the majority-to-minority class ratio, or None if either class is empty."""
    minority_count, majority_count = sorted(counts.values())
    return majority_count / minority_count if minority_count else None


def _stratified_sample_condition(
    rows: DataFrame,
    get_quotas: Callable[[ClassCounts], ClassCounts],
    seed: int,
    purpose: str,
) -> str:
    """Build a SQL predicate that selects exactly each class's quota. `get_quotas` maps class counts to quotas."""
    sort_key = random_sort_key(seed, purpose, "txn_id")
    ranked_keys = RankedValues(rows, "class", sort_key)
    quotas = get_quotas({0: 0, 1: 0} | ranked_keys.counts)
    cutoff_keys = ranked_keys.at(
        (label, quota - 1) for label, quota in quotas.items() if quota
    )
    thresholds = {label: value for (label, _), value in cutoff_keys.items()}
    return f"coalesce({sort_key} <= {lookup('class', thresholds, 'BIGINT')}, false)"


def allocate_holdout_quotas(
    counts: ClassCounts, test_fraction: float
) -> dict[int, int]:
    """Allocate test rows across classes using the largest remainder method.

    The test set size is rounded up, and ties go to the lower class label.
    """
    total = max(sum(counts.values()), 1)
    test_size = math.ceil(Fraction(str(test_fraction)) * sum(counts.values()))
    quotas = {label: test_size * count // total for label, count in counts.items()}
    labels_by_remainder = sorted(
        counts, key=lambda label: (-(test_size * counts[label] % total), label)
    )
    for label in labels_by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def with_stratified_split(
    rows: DataFrame, test_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the labelled rows with a `split` column ('train' or 'test') that preserves class proportions."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}"
        )
    labelled_df = rows.filter("class IS NOT NULL")
    is_test = _stratified_sample_condition(
        labelled_df,
        lambda counts: allocate_holdout_quotas(counts, test_fraction),
        seed,
        "split",
    )
    return with_columns(labelled_df, split=f"IF({is_test}, 'test', 'train')")


def undersample(rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return all minority class rows and an equally sized random sample of the majority class."""
    labelled_df = rows.filter("class IS NOT NULL")
    return labelled_df.filter(
        _stratified_sample_condition(
            labelled_df,
            lambda counts: dict.fromkeys(counts, min(counts.values())),
            seed,
            "keep",
        )
    )


def uniform_sample(rows: DataFrame, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return a uniform random sample of exactly `size` rows, or all rows if there are fewer."""
    return rows.orderBy(F.expr(random_sort_key(seed, "sample", "txn_id"))).limit(size)


def half_fraud_sample(rows: DataFrame, size: int) -> DataFrame:
    """Fill up to half the sample with fraud rows and the rest with legitimate rows, each in `txn_id` order.

    An input with at most `size` rows is returned unchanged.
    """
    row_count, fraud_count = rows.selectExpr("count(*)", "count_if(class = 1)").first()
    if row_count <= size:
        return rows
    fraud_quota = min(fraud_count, size // 2)
    fraud_sample_df = rows.filter("class = 1").orderBy("txn_id").limit(fraud_quota)
    return fraud_sample_df.unionByName(
        rows.filter("class = 0").orderBy("txn_id").limit(size - fraud_quota)
    )
