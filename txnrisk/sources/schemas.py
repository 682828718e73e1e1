"""Input table schemas and schema validation helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


MEASUREMENTS = [f"v{number}" for number in range(1, 29)]
CARD_PREDICTORS = ["time_seconds", *MEASUREMENTS, "amount"]

PURCHASES_SCHEMA = _build_schema(
    txn_id=LongType(),
    user_id=LongType(),
    signup_time=TimestampNTZType(),
    purchase_time=TimestampNTZType(),
    purchase_value=DoubleType(),
    device_id=StringType(),
    source=StringType(),
    browser=StringType(),
    sex=StringType(),
    age=IntegerType(),
    ip_address=StringType(),
    **{"class": IntegerType()},
)
CARD_PAYMENTS_SCHEMA = _build_schema(
    txn_id=LongType(),
    **dict.fromkeys(CARD_PREDICTORS, DoubleType()),
    **{"class": IntegerType()},
)
IP_RANGES_SCHEMA = _build_schema(
    range_id=LongType(),
    lower_bound_ip_address=StringType(),
    upper_bound_ip_address=StringType(),
    country=StringType(),
)

# CSV exports contain every column except `txn_id`, which is assigned at ingestion.
PURCHASE_CSV_SCHEMA = PURCHASES_SCHEMA[1:]
CARD_CSV_SCHEMA = CARD_PAYMENTS_SCHEMA[1:]
CSV_LINES_SCHEMA = _build_schema(
    line_id=LongType(),
    file_name=StringType(),
    line_no=IntegerType(),
    line_text=StringType(),
)
WHOLE_FILES_SCHEMA = _build_schema(
    file_id=LongType(), file_name=StringType(), content=StringType()
)

MODEL_FEATURES_SCHEMA = _build_schema(
    feature=StringType(), feature_no=IntegerType(), fill_value=DoubleType()
)
LOGISTIC_WEIGHTS_SCHEMA = _build_schema(term=StringType(), weight=DoubleType())
FOREST_NODES_SCHEMA = _build_schema(
    node_id=LongType(),
    tree_no=IntegerType(),
    node_depth=IntegerType(),
    is_leaf=BooleanType(),
    feature=StringType(),
    threshold=DoubleType(),
    left_id=LongType(),
    right_id=LongType(),
    cover=DoubleType(),
    fraud_share=DoubleType(),
)

TABLE_SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "card_payments": CARD_PAYMENTS_SCHEMA,
    "ip_ranges": IP_RANGES_SCHEMA,
    "purchase_csv_lines": CSV_LINES_SCHEMA,
    "card_csv_lines": CSV_LINES_SCHEMA,
    "model_features": MODEL_FEATURES_SCHEMA,
    "logistic_weights": LOGISTIC_WEIGHTS_SCHEMA,
    "forest_nodes": FOREST_NODES_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an unexpected type."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise `SchemaError` if any of the given columns is missing."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise SchemaError(
            f"{table_name} lacks the columns {', '.join(missing_columns)}"
        )


def require_schema(
    df: DataFrame, schema: StructType, table_name: str = "The table"
) -> None:
    """Raise `SchemaError` if any column in `schema` is missing or has a different type."""
    require_columns(df, schema.names, table_name)
    type_mismatches = [
        f"{field.name} is {df.schema[field.name].dataType.simpleString()}, not {field.dataType.simpleString()}"
        for field in schema
        if df.schema[field.name].dataType != field.dataType
    ]
    if type_mismatches:
        raise SchemaError(
            f"{table_name} has unexpected types: {'; '.join(type_mismatches)}"
        )


def get_columns_of_type(
    df: DataFrame, data_types: type | tuple[type, ...], exclude: Iterable[str] = ()
) -> list[str]:
    """Return the names of the columns with the given Spark types, in schema order."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_types) and field.name not in excluded
    ]
