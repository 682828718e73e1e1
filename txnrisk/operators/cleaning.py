"""Missing value handling, deduplication and type casting."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType, StructType, TimestampNTZType

from txnrisk.functions.sql import literal, named_columns, quote, unpivot, with_columns
from txnrisk.operators.quantiles import column_medians
from txnrisk.session import run_concurrently
from txnrisk.sources.schemas import get_columns_of_type

MISSING_VALUE_STRATEGIES = ("impute", "drop")
ID_COLUMNS = ("txn_id", "user_id")


def is_incomplete(columns: Sequence[str]) -> str:
    """Return a SQL predicate that is true when any of the columns is null."""
    return "(" + " OR ".join(f"{quote(name)} IS NULL" for name in columns) + ")"


def drop_incomplete(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of `columns` (all columns by default)."""
    # Use one predicate per column: planning a single negated OR over many columns takes exponential time.
    return rows.filter(
        " AND ".join(f"{quote(name)} IS NOT NULL" for name in columns or rows.columns)
    )


def column_modes(rows: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return the mode of each column, using the lowest value on ties and None if there are no non-null values.

    The columns must share a data type. Values are counted with `groupBy` because Spark's `mode` holds all of a
    column's values in one task.
    """
    if not columns:
        return {}
    counts_df = (
        unpivot(rows, map(quote, columns))
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .count()
    )
    ranked_df = with_columns(
        counts_df,
        place="row_number() OVER (PARTITION BY column_no ORDER BY count DESC, value)",
    )
    modes = dict(ranked_df.filter("place = 1").select("column_no", "value").collect())
    return {name: modes.get(index) for index, name in enumerate(columns)}


def compute_fill_values(
    rows: DataFrame, label_column: str = "class", exclude: Sequence[str] = ID_COLUMNS
) -> dict[str, Any]:
    """Compute exact medians for numeric columns (floored for the label) and modes for string and timestamp columns."""
    medians, string_modes, timestamp_modes = run_concurrently(
        rows.sparkSession,
        partial(column_medians, rows, get_columns_of_type(rows, NumericType, exclude)),
        *(
            partial(column_modes, rows, get_columns_of_type(rows, dtype, exclude))
            for dtype in (StringType, TimestampNTZType)
        ),
    )
    if label_column in medians:
        medians[label_column] = math.floor(medians[label_column])
    return medians | string_modes | timestamp_modes


def fill_missing(
    rows: DataFrame,
    fill_values: Mapping[str, Any],
    label_column: str = "class",
    exclude: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Replace nulls with `fill_values`. Numeric features such as age are cast to double, as a median can be fractional."""
    numeric_features = set(
        get_columns_of_type(rows, NumericType, [*exclude, label_column])
    )
    column_exprs = {
        name: f"double({quote(name)})" if name in numeric_features else quote(name)
        for name in rows.columns
    }
    return rows.selectExpr(
        *(
            f"coalesce({expr}, {literal(fill_values.get(name))}) AS {quote(name)}"
            for name, expr in column_exprs.items()
        )
    )


def deduplicate(rows: DataFrame, key: str = "txn_id") -> DataFrame:
    """Deduplicate on all columns except `key`, keeping the lowest key and adding the group size as `copies`."""
    data_columns = [quote(name) for name in rows.columns if name != key]
    deduplicated_df = rows.groupBy(*data_columns).agg(
        *named_columns(**{key: f"min({quote(key)})"}, copies="count(*)")
    )
    return deduplicated_df.selectExpr(*map(quote, rows.columns), "copies")


def handle_missing(rows: DataFrame, strategy: str) -> DataFrame:
    """Apply a missing value strategy: 'impute' fills nulls from the input's statistics; 'drop' removes rows with nulls."""
    if strategy not in MISSING_VALUE_STRATEGIES:
        raise ValueError(
            f"Unknown strategy {strategy!r}; choose one of {', '.join(MISSING_VALUE_STRATEGIES)}"
        )
    return (
        drop_incomplete(rows)
        if strategy == "drop"
        else fill_missing(rows, compute_fill_values(rows))
    )


def clean(rows: DataFrame, strategy: str = "impute") -> DataFrame:
    """Handle missing values, then remove duplicates, including any created by imputation."""
    return deduplicate(handle_missing(rows, strategy)).drop("copies")


def coerce_types(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their types in `schema`, skipping absent columns. A value that cannot be cast fails the job."""
    casts = {}
    for field in schema:
        if field.name in rows.columns:
            column = quote(field.name)
            type_name = field.dataType.simpleString()
            error_expr = f"raise_error(concat({literal(f'{field.name} must be {type_name}, not ')}, string({column})))"
            casts[field.name] = (
                f"IF({column} IS NULL, NULL, coalesce(try_cast({column} AS {type_name}), {error_expr}))"
            )
    return with_columns(rows, **casts)
