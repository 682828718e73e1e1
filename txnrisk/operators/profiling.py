"""Exploratory data profiling for labelled tables, and summaries derived from the profiles."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from txnrisk.functions.sql import literal, named_columns
from txnrisk.operators import fraud_rates
from txnrisk.operators.amounts import describe_amounts_by_class
from txnrisk.operators.cleaning import ID_COLUMNS
from txnrisk.operators.correlation import correlations_with_label
from txnrisk.sources.schemas import SchemaError, get_columns_of_type

# Candidate column names for each role, in order of preference.
LABEL_NAMES = ("class", "Class")
AMOUNT_NAMES = ("amount", "Amount", "purchase_value")
TIME_NAMES = ("Time", "purchase_time", "signup_time")

SEVERE_IMBALANCE = 0.1
MODERATE_IMBALANCE = 0.3
STRONG_CORRELATION = 0.3
REPORTED_COUNTRIES = 5


@dataclass(frozen=True)
class ColumnRoles:
    """Names of a table's label, amount, time and country columns."""

    label: str
    amount: str | None
    time: str | None
    country: str | None

    @classmethod
    def detect(cls, rows: DataFrame) -> ColumnRoles:
        """Detect column roles by name, raising `SchemaError` if there is no label column.

        The time column must be a timestamp; elapsed seconds do not qualify.
        """

        def find_first_match(
            candidates: Iterable[str], columns: list[str]
        ) -> str | None:
            return next((name for name in candidates if name in columns), None)

        label = find_first_match(LABEL_NAMES, rows.columns)
        if label is None:
            raise SchemaError(
                f"The table has no label column; expected one of {', '.join(LABEL_NAMES)}"
            )
        return cls(
            label=label,
            amount=find_first_match(
                AMOUNT_NAMES, get_columns_of_type(rows, NumericType)
            ),
            time=find_first_match(
                TIME_NAMES, get_columns_of_type(rows, (TimestampNTZType, TimestampType))
            ),
            country=next(
                (name for name in rows.columns if "country" in name.lower()), None
            ),
        )


def predictor_columns(rows: DataFrame) -> list[str]:
    """Return the numeric columns in schema order, excluding identifiers and the label."""
    return get_columns_of_type(rows, NumericType, [*ID_COLUMNS, "class"])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _combine_summaries(summaries: Iterable[DataFrame]) -> DataFrame:
    """Merge summaries of at most one row each into a single row with all of their columns."""
    unioned_df = union_all(summaries)
    return unioned_df.agg(
        *named_columns(**{name: f"max({name})" for name in unioned_df.columns})
    )


def profile_table(rows: DataFrame, dataset: str) -> dict[str, DataFrame]:
    """Return every analysis supported by the table's schema, keyed by name."""
    roles = ColumnRoles.detect(rows)
    rows = rows.withColumnRenamed(roles.label, "class")
    analyses = {"class_distribution": fraud_rates.class_balance(rows, dataset)}
    if roles.time:
        analyses["fraud_by_hour"] = fraud_rates.rates_by_hour(rows, roles.time)
        analyses["fraud_by_weekday"] = fraud_rates.rates_by_weekday(rows, roles.time)
        analyses["fraud_by_day_of_month"] = fraud_rates.rates_by_day_of_month(
            rows, roles.time
        )
        analyses["fraud_by_month"] = fraud_rates.rates_by_month(rows, roles.time)
    if roles.amount:
        analyses["amount_by_class"] = describe_amounts_by_class(rows, roles.amount)
    if roles.country:
        analyses["fraud_by_country"] = fraud_rates.country_risk_ranking(
            rows, roles.country
        )
    if predictors := predictor_columns(rows):
        analyses["label_correlations"] = correlations_with_label(rows, predictors)
    return analyses


def summarize_profile(rows: DataFrame, analyses: dict[str, DataFrame]) -> DataFrame:
    """Return a one-row summary of row and class counts, column types, amount differences and the peak fraud hour."""
    roles = ColumnRoles.detect(rows)
    summaries = [analyses["class_distribution"]]
    if roles.amount:
        summaries.append(
            analyses["amount_by_class"]
            .filter("class = 1")
            .select("mean_diff", "median_diff")
        )
    if roles.time:
        summaries.append(
            analyses["fraud_by_hour"].filter("peak_rank = 1").select("hour_of_day")
        )
    return _combine_summaries(summaries).select(
        "dataset",
        *named_columns(
            total_transactions="total_samples",
            fraud_transactions="fraud_count",
            legitimate_transactions="legitimate_count",
            fraud_percentage="fraud_percentage",
            numerical_features=literal(
                len(get_columns_of_type(rows, NumericType, ["txn_id"]))
            ),
            categorical_features=literal(len(get_columns_of_type(rows, StringType))),
            has_time_features=literal(roles.time is not None),
            has_amount_features=literal(roles.amount is not None),
            has_geographic_features=literal(roles.country is not None),
            mean_diff="mean_diff" if roles.amount else "double(NULL)",
            median_diff="median_diff" if roles.amount else "double(NULL)",
            peak_hour="hour_of_day" if roles.time else "int(NULL)",
        ),
    )


def rank_findings(rows: DataFrame, analyses: dict[str, DataFrame]) -> DataFrame:
    """Return a profile's ranked findings, with columns `section`, `rank`, `subject`, `figure` and `verdict`."""
    imbalance_expr = (
        f"CASE WHEN figure < {SEVERE_IMBALANCE}D THEN 'severe' "
        f"WHEN figure < {MODERATE_IMBALANCE}D THEN 'moderate' ELSE 'balanced' END"
    )
    direction_expr = "CASE WHEN figure > 0 THEN 'higher' WHEN figure < 0 THEN 'lower' ELSE 'equal' END"
    strength_expr = f"IF(abs(figure) > {STRONG_CORRELATION}D, 'strong', 'weak')"
    sections = []

    def add_section(
        section: str,
        analysis: str,
        rank: str,
        subject: str,
        metric: str,
        verdict: str = "string(NULL)",
    ) -> None:
        if analysis in analyses:
            findings_df = analyses[analysis].select(
                *named_columns(
                    section=literal(section), rank=rank, subject=subject, figure=metric
                )
            )
            sections.append(
                findings_df.filter("rank IS NOT NULL AND figure IS NOT NULL").select(
                    "*", *named_columns(verdict=verdict)
                )
            )

    amount_subject = literal(ColumnRoles.detect(rows).amount)
    add_section(
        "imbalance",
        "class_distribution",
        "1",
        "'class'",
        "minority_to_majority",
        imbalance_expr,
    )
    add_section(
        "amount",
        "amount_by_class",
        "IF(class = 1, 1, NULL)",
        amount_subject,
        "mean_diff",
        direction_expr,
    )
    add_section(
        "peak_hour",
        "fraud_by_hour",
        "peak_rank",
        "lpad(hour_of_day, 2, '0')",
        "fraud_rate",
    )
    add_section(
        "peak_day", "fraud_by_weekday", "peak_rank", "day_of_week", "fraud_rate"
    )
    add_section(
        "country",
        "fraud_by_country",
        f"IF(rank <= {REPORTED_COUNTRIES}, rank, NULL)",
        "country",
        "fraud_rate",
    )
    add_section(
        "correlation",
        "label_correlations",
        "rank",
        "feature",
        "correlation",
        strength_expr,
    )
    return union_all(sections)


def combined_summary(
    country_rates: DataFrame, purchases: DataFrame, cards: DataFrame
) -> DataFrame:
    """Return one row of purchase and card fraud totals, with the top countries by volume and by fraud rate."""
    country_counts_df = purchases.groupBy("country").agg(
        *named_columns(records="count(*)", frauds="count_if(class = 1)")
    )
    summaries = [
        country_counts_df.agg(
            *named_columns(
                purchase_records="coalesce(sum(records), 0)",
                purchase_frauds="coalesce(sum(frauds), 0)",
                country_count="count(country)",
                top_country="min_by(country, struct(-records, country))",
            )
        ),
        country_rates.filter(f"fraud_rate > {literal(fraud_rates.HIGH_RISK_RATE)}").agg(
            *named_columns(
                high_risk_count="count(*)",
                worst_country="min_by(country, struct(-fraud_rate, country))",
            )
        ),
        cards.agg(
            *named_columns(
                card_records="count(*)",
                card_frauds="count_if(class = 1)",
                mean_card_amount="avg(amount)",
            )
        ),
    ]
    return _combine_summaries(summaries).select(
        "purchase_records",
        "purchase_frauds",
        "card_records",
        "card_frauds",
        *named_columns(
            total_transactions="purchase_records + card_records",
            total_fraud_records="purchase_frauds + card_frauds",
            fraud_dataset_fraud_rate="try_divide(purchase_frauds, purchase_records)",
            credit_dataset_fraud_rate="try_divide(card_frauds, card_records)",
            overall_fraud_rate="try_divide(purchase_frauds + card_frauds, purchase_records + card_records)",
        ),
        "country_count",
        "top_country",
        "high_risk_count",
        "worst_country",
        "mean_card_amount",
    )
