"""Evaluation metrics for fraud scores. Inputs need `model`, `class` and `probability`; unlabelled rows are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txnrisk.functions.numeric import flag, round_half_even
from txnrisk.functions.sql import array_of, literal, lookup, named_columns, with_columns
from txnrisk.operators.ordering import OrderedGroups
from txnrisk.sources.tables import create_small_dataframe
from txnrisk.sources.workspace import materialize

DECISION_THRESHOLD = 0.5
SCORE_DECIMALS = 9

PREDICTED_CLASS = flag(f"probability > {literal(DECISION_THRESHOLD)}")
_CONFUSION_COUNTS = {
    name: f"count_if(class = {actual} AND {PREDICTED_CLASS} = {predicted})"
    for name, (actual, predicted) in {
        "tn": (0, 0),
        "fp": (0, 1),
        "fn": (1, 0),
        "tp": (1, 1),
    }.items()
}


def _share(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


_F1 = _share("2 * tp", "2 * tp + fp + fn")


def _fill_missing_models(
    counts_df: DataFrame, models: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Return one row per model in `models`, with zero counts for models that have no labelled scores."""
    models_df = create_small_dataframe(
        counts_df.sparkSession, zip(models), "model STRING"
    )
    return models_df.join(counts_df, "model", "left").fillna(0, list(count_columns))


def compute_confusion_metrics(scores_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, accuracy, and fraud-class precision, recall and F1 for each model in `models`."""
    confusion_df = (
        scores_df.filter("class IS NOT NULL")
        .groupBy("model")
        .agg(*named_columns(**_CONFUSION_COUNTS))
    )
    return with_columns(
        _fill_missing_models(confusion_df, models, list(_CONFUSION_COUNTS)),
        precision_score=_share("tp", "tp + fp"),
        recall_score=_share("tp", "tp + fn"),
        accuracy=_share("tp + tn", "tp + tn + fp + fn"),
        f1=_F1,
    )


class ThresholdSweep:
    """Evaluates each model with its distinct scores as decision thresholds, highest first. Scores are scanned once."""

    def __init__(self, scores_df: DataFrame, models: Sequence[str]):
        self._models = models
        sort_columns = named_columns(
            descending=f"-{round_half_even('probability', SCORE_DECIMALS)}"
        )
        counts_df = (
            scores_df.filter("class IS NOT NULL")
            .groupBy("model", *sort_columns)
            .agg(*named_columns(**_CONFUSION_COUNTS))
        )
        self._steps = materialize(counts_df, "score_steps")
        self._swept = OrderedGroups(self._steps, "model", ["descending"]).with_running(
            point_no=("sum", "1L"),
            flagged=("sum", "tn + fp + fn + tp"),
            caught=("sum", "fn + tp"),
        )

    def curve(self) -> DataFrame:
        """Return the precision-recall curve: one point per threshold, plus point 0 where no rows are flagged."""
        fraud_counts = dict(
            self._steps.groupBy("model")
            .agg(*named_columns(frauds="sum(fn + tp)"))
            .collect()
        )
        points_df = self._swept.select(
            "model",
            "point_no",
            *named_columns(
                threshold="0D - descending",
                flagged="flagged",
                tp="caught",
                precision_score="caught / flagged",
                recall_score=f"try_divide(caught, {lookup('model', fraud_counts)})",
            ),
        )
        start_points = [(model, 0, None, 0, 0, 1.0, 0.0) for model in self._models]
        schema = ", ".join(
            f"{name} {type_name}" for name, type_name in points_df.dtypes
        )
        return points_df.unionByName(
            create_small_dataframe(points_df.sparkSession, start_points, schema)
        )

    def totals(self) -> DataFrame:
        """Return row counts, confusion matrix counts, `average_precision` and `roc_auc` per model.

        Average precision is the step-wise sum over the precision-recall curve, which differs from the trapezoidal area.
        ROC-AUC is the fraction of (fraud, legitimate) pairs in which the fraud scores higher, with ties counting as half.
        """
        totals_df = self._swept.groupBy("model").agg(
            *named_columns(
                scored_rows="max(flagged)",
                fraud_rows="max(caught)",
                **{name: f"sum({name})" for name in _CONFUSION_COUNTS},
                average_precision="try_divide(sum((fn + tp) * (caught / flagged)), max(caught))",
                roc_auc="try_divide(sum((tn + fp) * (caught - (fn + tp) / 2)), double(max(caught)) * sum(tn + fp))",
            )
        )
        return _fill_missing_models(
            totals_df, self._models, ["scored_rows", "fraud_rows", *_CONFUSION_COUNTS]
        )

    def leaderboard(self) -> DataFrame:
        """Rank models by average precision, breaking ties by F1 and then by position in `models`."""
        order_by = (
            f"{round_half_even('coalesce(average_precision, 0D)', 12)} DESC, {_F1} DESC, "
            f"array_position({array_of(map(literal, self._models))}, model)"
        )
        rank_expr = f"row_number() OVER (ORDER BY {order_by})"
        return with_columns(
            self.totals(), f1=_F1, rank=rank_expr, is_best=f"{rank_expr} = 1"
        )
