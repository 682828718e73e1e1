"""Model persistence as plain Parquet tables: `model_features` plus either `logistic_weights` or `forest_nodes`.

Table sizes are validated on load, which bounds the data later sent to every executor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txnrisk.models.classifiers import ForestModel, LogisticModel, Model, TreeArrays
from txnrisk.models.inputs import ModelInputs
from txnrisk.session import run_concurrently
from txnrisk.sources.schemas import (
    FOREST_NODES_SCHEMA,
    LOGISTIC_WEIGHTS_SCHEMA,
    MODEL_FEATURES_SCHEMA,
    TABLE_SCHEMAS,
    SchemaError,
)
from txnrisk.sources.storage import read_report, write_report, write_table
from txnrisk.sources.tables import create_small_dataframe

MAX_MODEL_ROWS = 2_000_000


def fetch_bounded(
    df: DataFrame, table_name: str, max_rows: int = MAX_MODEL_ROWS
) -> pa.Table:
    """Collect a model table to the driver, raising if it exceeds `max_rows` or contains nulls."""
    table = df.limit(max_rows + 1).toArrow()
    if len(table) > max_rows:
        raise ValueError(
            f"{table_name} has more than {max_rows} rows, too many to hand to every executor"
        )
    if columns_with_nulls := [
        column for column in table.column_names if table[column].null_count
    ]:
        raise SchemaError(
            f"{table_name} lacks values in {', '.join(columns_with_nulls)}"
        )
    return table


def _fetch_with_inputs(
    spark: SparkSession, folder: str, table_name: str, max_rows: int = MAX_MODEL_ROWS
) -> tuple[ModelInputs, pa.Table]:
    def fetch_table(name: str) -> pa.Table:
        return fetch_bounded(
            spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet"),
            name,
            max_rows,
        )

    features, parameters = run_concurrently(
        spark, lambda: fetch_table("model_features"), lambda: fetch_table(table_name)
    )
    sorted_features = features.sort_by("feature_no").to_pylist()
    return (
        ModelInputs({row["feature"]: row["fill_value"] for row in sorted_features}),
        parameters,
    )


def load_logistic(spark: SparkSession, folder: str) -> LogisticModel:
    """Load a logistic regression model from `folder`. Missing weights default to 0."""
    inputs, weights_table = _fetch_with_inputs(spark, folder, "logistic_weights")
    weights = {row["term"]: row["weight"] for row in weights_table.to_pylist()}
    return LogisticModel(
        inputs,
        [weights.get(name, 0.0) for name in inputs.features],
        weights.get("intercept", 0.0),
    )


def forest_from_nodes(inputs: ModelInputs, nodes: pa.Table) -> ForestModel:
    """Build a forest model from a `forest_nodes` table. The rows may be in any order."""
    if not len(nodes):
        raise ValueError("The forest has no trees")
    sorted_nodes = nodes.sort_by(
        [
            ("tree_no", "ascending"),
            ("node_depth", "ascending"),
            ("node_id", "ascending"),
        ]
    )
    columns = {
        name: sorted_nodes[name].to_numpy() for name in sorted_nodes.column_names
    }
    id_order = np.argsort(columns["node_id"])
    child_ids = np.column_stack([columns["left_id"], columns["right_id"]])
    feature_index = {name: index for index, name in enumerate(inputs.features)}
    trees = TreeArrays(
        roots=np.flatnonzero(columns["node_depth"] == 0),
        depth=columns["node_depth"],
        feature=np.array(
            [
                0 if is_leaf else feature_index[name]
                for name, is_leaf in zip(columns["feature"], columns["is_leaf"])
            ]
        ),
        threshold=columns["threshold"],
        children=id_order[
            np.searchsorted(columns["node_id"], child_ids, sorter=id_order)
        ],
        cover=columns["cover"],
        fraud_share=columns["fraud_share"],
    )
    return ForestModel(inputs, trees)


def load_forest(
    spark: SparkSession, folder: str, max_nodes: int = MAX_MODEL_ROWS
) -> ForestModel:
    """Load a forest model from `folder`."""
    return forest_from_nodes(
        *_fetch_with_inputs(spark, folder, "forest_nodes", max_nodes)
    )


def _forest_to_nodes(spark: SparkSession, forest: ForestModel) -> DataFrame:
    trees = forest.trees
    node_ids = np.arange(len(trees.depth))
    is_leaf = trees.children[:, 0] == node_ids
    nodes = {
        "node_id": node_ids,
        "tree_no": np.cumsum(trees.depth == 0) - 1,
        "node_depth": trees.depth,
        "is_leaf": is_leaf,
        "feature": np.where(
            is_leaf, "", np.array(forest.inputs.features)[trees.feature]
        ),
        "threshold": trees.threshold,
        "left_id": trees.children[:, 0],
        "right_id": trees.children[:, 1],
        "cover": trees.cover,
        "fraud_share": trees.fraud_share,
    }
    return spark.createDataFrame(pa.table(nodes), FOREST_NODES_SCHEMA)


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Save a model's parameters, ordered features and fill values, along with a report recording the model type."""
    features = [
        (name, index, fill_value)
        for index, (name, fill_value) in enumerate(model.inputs.fill_values.items())
    ]
    if isinstance(model, ForestModel):
        table_name, params_df = "forest_nodes", _forest_to_nodes(spark, model)
    else:
        table_name, params_df = "logistic_weights", create_small_dataframe(
            spark, model.terms().items(), LOGISTIC_WEIGHTS_SCHEMA
        )
    run_concurrently(
        spark,
        lambda: write_table(
            create_small_dataframe(spark, features, MODEL_FEATURES_SCHEMA).coalesce(1),
            folder,
            "model_features",
        ),
        lambda: write_table(params_df.coalesce(1), folder, table_name),
    )
    write_report(
        spark, {"model": model.name, "features": model.inputs.features}, folder, "model"
    )


def load_model(
    spark: SparkSession, folder: str, max_nodes: int = MAX_MODEL_ROWS
) -> Model:
    """Load the model most recently written to `folder` by `save_model`."""
    is_forest = read_report(spark, folder, "model")["model"] == ForestModel.name
    return (
        load_forest(spark, folder, max_nodes)
        if is_forest
        else load_logistic(spark, folder)
    )
