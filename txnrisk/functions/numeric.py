"""Expressions for missing values, rounding, decimal amounts, flags and bucketing."""

from __future__ import annotations

from collections.abc import Sequence

from txnrisk.functions.sql import literal

MONEY_TYPE = "DECIMAL(28, 6)"
MONEY_LIMIT = 1e22


def nan_to_null(value: str) -> str:
    """Replace NaN so that all missing values are null; NaN would otherwise sort above all numbers."""
    return f"nanvl({value}, NULL)"


def round_half_even(value: str, decimals: int) -> str:
    """Round to `decimals` places by scaling, rounding half to even and scaling back. Normalizes -0.0 to 0.0."""
    return f"(rint(({value}) * 1e{decimals}) / 1e{decimals} + 0D)"


def to_money(value: str) -> str:
    """Cast an amount to an exact decimal so that sums do not depend on row order. Yields null on overflow."""
    return f"try_cast({value} AS {MONEY_TYPE})"


def money_overflow(value: str) -> str:
    """Return the amount if it overflows `to_money`, else 0. These amounts are summed separately as doubles."""
    return f"IF(abs({value}) >= {literal(MONEY_LIMIT)}, {value}, 0D)"


def total_sort_key(exact_sum: str, overflow_sum: str) -> str:
    """Build a decimal sort key for a `to_money` sum plus a `money_overflow` sum, equal to the total if it fits."""
    total = f"(double({exact_sum}) + {overflow_sum})"
    key_type = "DECIMAL(38, 6)"
    log_key = f"CAST(signum({total}) * 1e30 AS {key_type}) + CAST(signum({total}) * ln(abs({total})) * 1e12 AS {key_type})"
    return f"IF({overflow_sum} = 0, {exact_sum}, IF(abs({total}) < 1e30, CAST({total} AS {key_type}), {log_key}))"


def flag(condition: str) -> str:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def bucketize(
    value: str,
    edges: Sequence[float],
    labels: Sequence[str | int],
    include_zero: bool = True,
) -> str:
    """Label a value using right-closed buckets starting at zero; values above the last edge get the last label."""
    cases = " ".join(
        f"WHEN {value} <= {literal(float(edge))} THEN {literal(label)}"
        for edge, label in zip(edges, labels[:-1], strict=True)
    )
    return f"IF({value} {'>=' if include_zero else '>'} 0, CASE {cases} ELSE {literal(labels[-1])} END, NULL)"


def sample_stddev(value: str) -> str:
    """Aggregate to the sample standard deviation: exactly 0 for constant input, null for fewer than two values."""
    return f"IF(count({value}) > 1 AND min({value}) = max({value}), 0D, stddev_samp({value}))"


def pearson(x: str, y: str) -> str:
    """Aggregate rows where both values are non-null to their Pearson correlation, or null if either is constant."""
    correlation = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    clamped = f"IF(abs({correlation}) > 1, signum({correlation}), {correlation})"
    return f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {clamped}, NULL)"
