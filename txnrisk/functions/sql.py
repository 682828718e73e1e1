"""Helpers for quoting identifiers, formatting literals and converting SQL expressions to columns."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any) -> str:
    """Format a Python value as a SQL expression that evaluates to exactly that value."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return f"({value})"
        case float():
            return (
                f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
            )
        case Decimal():
            return f"({value:f}BD)"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        case str():
            # Hex-encode so the SQL parser does not interpret quotes, backslashes or ${variables} in the data.
            return f"CAST(X'{value.encode().hex()}' AS STRING)"
    raise TypeError(f"Cannot write a {type(value).__name__} as a literal")


def array_of(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def array_literal(values: list, element_type: str) -> str:
    """Build a constant array of any length; dictionaries become structs."""
    return f"from_json({literal(json.dumps(values, default=str))}, 'array<{element_type}>')"


def lookup(key: str, mapping: Mapping[Any, Any], value_type: str = "DOUBLE") -> str:
    """Build a CASE lookup for a small mapping, such as per-class values; unmatched keys yield null."""
    cases = " ".join(
        f"WHEN {literal(map_key)} THEN {literal(value)}"
        for map_key, value in mapping.items()
    )
    return (
        f"CAST(CASE {key} {cases} END AS {value_type})"
        if mapping
        else f"CAST(NULL AS {value_type})"
    )


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for use in `select` or `agg`."""
    return [
        F.expr(f"{expression} AS {quote(name)}")
        for name, expression in expressions.items()
    ]


def unpivot(rows: DataFrame, value_exprs: Iterable[str], *id_columns: str) -> DataFrame:
    """Unpivot to one (`column_no`, `value`) row per input row and expression, keeping plans small on wide tables."""
    # Building the array first keeps the wide row out of the generated loop, and posexplode_outer stops
    # Spark from building it a second time for an emptiness check.
    array_df = rows.selectExpr(*id_columns, f"{array_of(value_exprs)} AS _cells")
    return array_df.selectExpr(
        *id_columns, "posexplode_outer(_cells) AS (column_no, value)"
    )


def unpivoted_column_name(columns: Iterable[str], index: str = "column_no") -> str:
    """Map a column index produced by `unpivot` back to its column name."""
    return f"get({array_of(map(literal, columns))}, {index})"


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )
