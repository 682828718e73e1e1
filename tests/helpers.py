"""Helpers for building test tables and comparing results."""

import csv
import io
import json
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from txnrisk.sources.schemas import MEASUREMENTS, TABLE_SCHEMAS


def collect_as_dicts(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def write_rows(path, table_name, rows):
    """Write dictionaries to a single Parquet file using the input table's declared schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def read_rows(data_dir, table_name):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql, tables=TABLE_SCHEMAS):
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def _is_close(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def _sorted_rows(table):
    """Sort rows by exact-valued columns first, so floating-point error does not affect the order."""
    exact_cols = [
        field.name
        for field in table.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    return sorted(
        table.to_pylist(),
        key=lambda row: [
            (row[name] is not None, row[name]) for name in exact_cols + float_cols
        ],
    )


def assert_same_rows(result, expected):
    """Assert that columns and rows match the expected Arrow table, ignoring row order and floating-point error."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {row}"


def brute_force_knn(ids, vectors, k):
    """Map each ID to its k nearest neighbors (excluding itself) as (id, distance), ordered by distance, then ID."""
    ids, vectors, neighbors = np.array(ids), np.array(vectors), {}
    for query_id, vector in zip(ids.tolist(), vectors):
        distances = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
        indices = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
        ][:k]
        neighbors[query_id] = list(
            zip(ids[indices].tolist(), distances[indices].tolist())
        )
    return neighbors


def read_complete_payments(data_dir):
    """Return card payments whose measurements are all finite, keyed by ID, with the measurements as `vector`."""
    rows = [
        row | {"vector": np.array([row[name] for name in MEASUREMENTS], dtype=float)}
        for row in read_rows(data_dir, "card_payments")
    ]
    return {row["txn_id"]: row for row in rows if np.isfinite(row["vector"]).all()}


def average_precision(predictions):
    """Compute the stepwise area under the precision-recall curve for rows with `class` and `probability`."""
    labels, scores = np.array(
        [
            (row["class"], round(row["probability"], 9))
            for row in predictions
            if row["class"] is not None
        ]
    ).T
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def read_json(output_dir, name):
    """Read a job's JSON report."""
    return json.loads(Path(output_dir, f"{name}.json").read_text())


def read_csv_rows(output_dir, name):
    """Read a job's CSV part files as dictionaries of strings."""
    parts = sorted(Path(output_dir, f"{name}.csv").glob("part-*"))
    return [
        row
        for part in parts
        for row in csv.DictReader(io.StringIO(part.read_bytes().decode(), newline=""))
    ]


def list_intermediate_tables(spark, label):
    """Return the existing directories of intermediate tables with the given label."""
    return set(
        Path(spark.conf.get("spark.checkpoint.dir")).glob(f"txnrisk-*/{label}-*")
    )


def get_shuffle_columns(df):
    """Return the column names of each shuffle exchange in a DataFrame's physical plan."""
    stack = [df._jdf.queryExecution().executedPlan()]
    shuffles = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.initialPlan())
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffles
