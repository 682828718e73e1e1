"""Readers for the input tables at `<data_dir>/<name>.parquet`, each a single file or a directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, StructType

from txnrisk.functions.numeric import nan_to_null
from txnrisk.functions.sql import quote, with_columns
from txnrisk.sources.schemas import TABLE_SCHEMAS, get_columns_of_type, require_schema


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since all operators expect missing values to be null."""
    float_columns = get_columns_of_type(df, (DoubleType, FloatType))
    return (
        with_columns(df, **{name: nan_to_null(quote(name)) for name in float_columns})
        if float_columns
        else df
    )


def read_with_stored_schema(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, validate it against its declared schema and replace NaN with null."""
    df = read_with_stored_schema(spark, data_dir, name)
    schema = TABLE_SCHEMAS[name]
    require_schema(df, schema, name)
    return nans_to_nulls(df if df.columns == schema.names else df.select(*schema.names))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local data, such as fitted values or report rows, using Arrow to avoid Python tasks."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
