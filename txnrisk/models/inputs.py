"""Model inputs: ordered features, imputation values for nulls, and class weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from txnrisk.functions.sql import array_of, literal, lookup, quote
from txnrisk.operators.profiling import predictor_columns
from txnrisk.operators.quantiles import column_medians
from txnrisk.operators.sampling import ClassCounts, class_counts
from txnrisk.sources.schemas import require_columns


@dataclass(frozen=True)
class ModelInputs:
    """The imputation value of each feature, in the order the model expects."""

    fill_values: dict[str, float]

    @classmethod
    def fit(
        cls, training_df: DataFrame, columns: Sequence[str] | None = None
    ) -> ModelInputs:
        """Compute the exact training medians of `columns` (default: all predictors). All-null columns are excluded."""
        return cls(
            column_medians(
                training_df,
                predictor_columns(training_df) if columns is None else columns,
            )
        )

    @property
    def features(self) -> list[str]:
        """The feature names in order."""
        return list(self.fill_values)

    def left_out(self, df: DataFrame) -> list[str]:
        """Return the columns of `df` that are not model features."""
        return [name for name in df.columns if name not in self.fill_values]

    def values(self, df: DataFrame) -> list[str]:
        """Return one SQL expression per feature, with nulls imputed. Raises if `df` is missing a feature column."""
        require_columns(df, self.features, "The table to score")
        return [
            f"coalesce(double({quote(name)}), {literal(fill_value)})"
            for name, fill_value in self.fill_values.items()
        ]

    def vector(self, df: DataFrame) -> str:
        """Return a SQL expression that assembles the imputed features into an array."""
        return f"CAST({array_of(self.values(df))} AS ARRAY<DOUBLE>)"


def require_both_classes(df: DataFrame) -> ClassCounts:
    """Return the class counts of the training data. Raises ValueError unless both classes are present."""
    counts = class_counts(df)
    if not all(counts.values()):
        raise ValueError(
            f"Training needs rows of both classes, but the counts are {counts}"
        )
    return counts


def balanced_class_weight(counts: ClassCounts) -> str:
    """Return a SQL expression for sample weights that balance the classes present and sum to the row count."""
    nonzero_counts = {label: count for label, count in counts.items() if count}
    return lookup(
        "class",
        {
            label: sum(nonzero_counts.values()) / (len(nonzero_counts) * count)
            for label, count in nonzero_counts.items()
        },
    )
