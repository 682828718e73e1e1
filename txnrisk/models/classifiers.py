"""Fitted logistic regression and random forest models, and batch scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.sql import array_of, literal, named_columns
from txnrisk.functions.vectors import to_matrix
from txnrisk.models.inputs import ModelInputs
from txnrisk.operators.metrics import PREDICTED_CLASS


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model whose fraud log-odds are linear in the unscaled features."""

    name: ClassVar[str] = "logistic"

    inputs: ModelInputs
    weights: list[float]
    intercept: float

    def terms(self) -> dict[str, float]:
        """Return the coefficients keyed by feature name, plus 'intercept'."""
        return dict(zip(self.inputs.features, self.weights, strict=True)) | {
            "intercept": self.intercept
        }

    def log_odds(self, df: DataFrame) -> str:
        """Return the linear predictor as a SQL expression over `df`."""
        products = (
            f"{literal(weight)} * {value}"
            for weight, value in zip(self.weights, self.inputs.values(df))
        )
        return f"({' + '.join([literal(self.intercept), *products])})"

    def probability(self, df: DataFrame) -> Column:
        """Return the fraud probability as a column over `df`."""
        return F.expr(f"1 / (1 + exp(-{self.log_odds(df)}))")


class TreeArrays(NamedTuple):
    """The nodes of a forest as parallel arrays, ordered by tree with parents before their children.

    `children[node]` holds the indices of the left and right child; for a leaf, both point to the leaf itself.
    """

    roots: np.ndarray
    depth: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    cover: np.ndarray
    fraud_share: np.ndarray

    def heights(self) -> np.ndarray:
        """Return the maximum depth of each tree."""
        return np.maximum.reduceat(self.depth, self.roots)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the mean fraud rate of the leaves reached by each row of the feature matrix."""
        flat_features = features.ravel()
        children = self.children.ravel()
        row_starts = np.arange(len(features)) * features.shape[1]
        total = np.zeros(len(features))
        for root, height in zip(self.roots, self.heights()):
            node = root
            for _ in range(height):
                node = children[
                    2 * node
                    + (
                        flat_features[row_starts + self.feature[node]]
                        > self.threshold[node]
                    )
                ]
            total += self.fraud_share[node]
        return total / len(self.roots)


@dataclass(frozen=True)
class ForestModel:
    """A random forest that averages leaf fraud rates. Values at or below a split threshold go to the left child."""

    name: ClassVar[str] = "forest"

    inputs: ModelInputs
    trees: TreeArrays

    def probability(self, df: DataFrame) -> Column:
        """Return the fraud probability as a column over `df`.

        Spark's code generator cannot handle thousands of nested conditions, so an Arrow UDF traverses the trees in NumPy.
        """
        trees = self.trees
        num_features = len(self.inputs.features)

        @F.arrow_udf("double")
        def forest_probability(vectors: pa.Array) -> pa.Array:
            return pa.array(trees.predict(to_matrix(vectors, num_features)))

        return forest_probability(F.expr(self.inputs.vector(df)))


Model = LogisticModel | ForestModel


def score(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return one row per transaction and model, with the fraud `probability` and the `predicted_class`."""
    scored_df = df.select(
        "txn_id",
        "class",
        *(model.probability(df).alias(model.name) for model in models),
    )
    predictions = array_of(
        f"struct('{model.name}' AS model, class, {model.name} AS probability)"
        for model in models
    )
    return scored_df.selectExpr("txn_id", f"inline({predictions})").select(
        "*", *named_columns(predicted_class=PREDICTED_CLASS)
    )
