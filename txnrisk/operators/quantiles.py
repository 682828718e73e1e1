"""Exact order statistics and quantiles without sorting or shuffling the values.

Spark's exact `percentile` collects every distinct value of a group in one task. Instead, the first pass here
builds a histogram with logarithmic buckets, and each later pass splits only the buckets containing a target rank.
Only bucket counts are shuffled. Two passes are enough for millions of values, and three for trillions.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from txnrisk.functions.sql import (
    array_literal,
    array_of,
    literal,
    named_columns,
    quote,
    unpivot,
)
from txnrisk.sources.tables import create_small_dataframe

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))

# Doubles span fewer than 1,500 factors of e, which bounds the number of buckets in the first pass.
BUCKETS_PER_FACTOR_E = 32
SPLIT_FACTOR = 2**18


class _RankTarget(NamedTuple):
    """A target rank, at zero-based `offset` within a bucket of `size` values between `low` and `high`."""

    low: Any
    high: Any
    size: int
    offset: int

    @property
    def is_settled(self) -> bool:
        return self.low == self.high or self.offset in (0, self.size - 1)

    @property
    def value(self) -> Any:
        return self.low if self.offset == 0 else self.high


class Quantile(NamedTuple):
    """A quantile interpolated at `fraction` of the distance between two adjacent values."""

    below: float
    above: float
    fraction: Fraction

    def __float__(self) -> float:
        if self.below == self.above:
            return float(self.below)
        return self.below * float(1 - self.fraction) + self.above * float(self.fraction)

    def exact(self) -> Fraction:
        """Return the quantile as an exact fraction, using the decimal representations of the two values."""
        return (
            Fraction(str(self.below)) * (1 - self.fraction)
            + Fraction(str(self.above)) * self.fraction
        )


class RankedValues:
    """Look up non-null values by rank within each key.

    Keys are a small set of integers starting at 0, such as class labels or column indices.
    `key`, `value` and `weight` are SQL expressions; each row counts `weight` times. The input is scanned once
    per pass, so it should be materialized or cheap to recompute.
    """

    def __init__(self, rows: DataFrame, key: str, value: str, weight: str = "1L"):
        self._values = rows.select(
            *named_columns(key=key, value=value, weight=weight)
        ).filter("value IS NOT NULL")
        self._buckets = defaultdict(list)
        magnitude_expr = f"floor(ln(abs(double(value))) * {BUCKETS_PER_FACTOR_E})"
        histogram_df = (
            self._values.groupBy(
                "key", *named_columns(is_positive="value > 0", magnitude=magnitude_expr)
            )
            .agg(
                *named_columns(low="min(value)", high="max(value)", size="sum(weight)")
            )
            .select("key", "low", "high", "size")
        )
        for bucket in histogram_df.toArrow().sort_by("low").to_pylist():
            self._buckets[bucket.pop("key")].append(bucket)
        self.counts = {
            key: sum(bucket["size"] for bucket in buckets)
            for key, buckets in self._buckets.items()
        }

    def _first_target(self, key: int, rank: int) -> _RankTarget:
        buckets = self._buckets[key]
        start_ranks = [0, *accumulate(bucket["size"] for bucket in buckets)]
        bucket_index = bisect_right(start_ranks, rank) - 1
        return _RankTarget(
            **buckets[bucket_index], offset=rank - start_ranks[bucket_index]
        )

    def _narrow(self, targets: Mapping[tuple, _RankTarget]) -> dict[tuple, _RankTarget]:
        """Split each target's bucket into equal-width sub-buckets and keep the one containing its rank."""
        targets_by_key = [[] for _ in range(max(self.counts) + 1)]
        for (key, rank), target in targets.items():
            targets_by_key[key].append(
                {
                    "rank": rank,
                    "start": target.low,
                    "stop": target.high,
                    "offset": target.offset,
                }
            )
        value_type = dict(self._values.dtypes)["value"]
        targets_expr = array_literal(
            targets_by_key,
            f"array<struct<rank:bigint,start:{value_type},stop:{value_type},offset:bigint>>",
        )
        sub_bucket_expr = (
            f"floor(double(value - start) / double(stop - start) * {SPLIT_FACTOR})"
        )
        preceding_count_expr = "sum(size) OVER (PARTITION BY key, rank ORDER BY low ROWS UNBOUNDED PRECEDING) - size"
        sub_buckets_df = (
            self._values.selectExpr("*", f"inline_outer(get({targets_expr}, key))")
            .filter("value BETWEEN start AND stop")
            .groupBy("key", "rank", "offset", *named_columns(part=sub_bucket_expr))
            .agg(
                *named_columns(low="min(value)", high="max(value)", size="sum(weight)")
            )
            .selectExpr(
                "key",
                "rank",
                "low",
                "high",
                "size",
                f"offset - ({preceding_count_expr}) AS offset",
            )
            .filter("offset >= 0 AND offset < size")
        )
        return {
            (key, rank): _RankTarget(*target)
            for key, rank, *target in sub_buckets_df.collect()
        }

    def at(self, ranks: Iterable[tuple[int, int]]) -> dict[tuple, Any]:
        """Return the value at each (key, rank). Ranks are zero-based, in ascending order of value."""
        targets = {(key, rank): self._first_target(key, rank) for key, rank in ranks}
        while unresolved := {
            key_rank: target
            for key_rank, target in targets.items()
            if not target.is_settled
        }:
            narrowed = self._narrow(unresolved)
            if narrowed.keys() != unresolved.keys() or narrowed == unresolved:
                raise ValueError(
                    "Ranked values must be finite and must not change between passes"
                )
            targets.update(narrowed)
        return {key_rank: target.value for key_rank, target in targets.items()}

    def quantiles(self, probabilities: Sequence[Fraction]) -> dict[int, list[Quantile]]:
        """Return each quantile p per key, linearly interpolated at position p * (n - 1) of the sorted values."""
        positions = {
            key: [divmod(p * (count - 1), 1) for p in probabilities]
            for key, count in self.counts.items()
        }
        values = self.at(
            (key, rank + step)
            for key in positions
            for rank, fraction in positions[key]
            for step in (0, fraction > 0)
        )
        return {
            key: [
                Quantile(
                    values[key, rank], values[key, rank + (fraction > 0)], fraction
                )
                for rank, fraction in positions[key]
            ]
            for key in positions
        }


def unpivot_numeric_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into one row (`column_no`, `value`) per non-null value."""
    return unpivot(rows, (f"double({quote(name)})" for name in columns)).filter(
        "value IS NOT NULL"
    )


def column_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each numeric column in the given order, omitting all-null columns."""
    if not columns:
        return {}
    medians = RankedValues(
        unpivot_numeric_columns(rows, columns), "column_no", "value"
    ).quantiles([Fraction(1, 2)])
    return {
        name: float(medians[index][0])
        for index, name in enumerate(columns)
        if index in medians
    }


def approximate_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75, 95),
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate percentiles of multiple columns in one pass, with a relative rank error of at most 1 / accuracy."""
    probabilities_expr = array_of(
        literal(percentile / 100) for percentile in percentiles
    )
    estimates_df = (
        unpivot_numeric_columns(rows, columns)
        .groupBy("column_no")
        .agg(
            *named_columns(
                value_count="count(*)",
                estimates=f"approx_percentile(value, {probabilities_expr}, {accuracy})",
            )
        )
    )
    requested_df = create_small_dataframe(
        rows.sparkSession,
        [
            (column_index, name, percentile_index, percentile)
            for column_index, name in enumerate(columns)
            for percentile_index, percentile in enumerate(percentiles)
        ],
        "column_no INT, column_name STRING, place INT, percent INT",
    )
    return requested_df.join(estimates_df, "column_no", "left").select(
        "column_name",
        "percent",
        *named_columns(
            value_count="coalesce(value_count, 0)", estimate="get(estimates, place)"
        ),
    )
