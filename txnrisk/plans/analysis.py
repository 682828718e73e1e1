"""Exploratory analysis jobs: fraud rates, amount distributions and feature correlations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.sql import named_columns
from txnrisk.operators import amounts, fraud_rates, profiling
from txnrisk.operators.anomalies import flag_outliers
from txnrisk.operators.correlation import correlation_matrix, correlations_with_label
from txnrisk.operators.quantiles import approximate_quantiles
from txnrisk.plans.cleaning import processed_cards, processed_purchases
from txnrisk.plans.features import load_or_build_features
from txnrisk.session import run_concurrently
from txnrisk.sources.csv_files import write_csv
from txnrisk.sources.schemas import CARD_CSV_SCHEMA, CARD_PREDICTORS, MEASUREMENTS
from txnrisk.sources.storage import write_report, write_table
from txnrisk.sources.tables import read_table
from txnrisk.sources.workspace import resolve_job_dir, materialize


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class imbalance statistics for each raw dataset."""
    tables = {"purchases": "purchases", "cards": "card_payments"}
    return profiling.union_all(
        fraud_rates.class_balance(read_table(spark, data_dir, table), dataset)
        for dataset, table in tables.items()
    )


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase fraud rate by hour of day, ranking the top three hours."""
    return fraud_rates.rates_by_hour(read_table(spark, data_dir, "purchases"))


def fraud_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase fraud rate by day of week, ranking the top three days."""
    return fraud_rates.rates_by_weekday(read_table(spark, data_dir, "purchases"))


def fraud_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase volume and fraud rate by month."""
    return fraud_rates.rates_by_month(read_table(spark, data_dir, "purchases"))


def fraud_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card payment fraud rate for each of six amount bands."""
    return fraud_rates.rates_by_amount_band(
        read_table(spark, data_dir, "card_payments")
    )


def fraud_by_risk_flag(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Return the purchase fraud rate for each flag and flag value in the feature table."""
    return fraud_rates.rates_by_flag(
        load_or_build_features(spark, data_dir, features_dir)
    )


def card_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for card amounts, including exact quartiles."""
    return amounts.describe_amounts(
        read_table(spark, data_dir, "card_payments"), "amount"
    )


def approx_card_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of each card predictor in a single pass."""
    return approximate_quantiles(
        read_table(spark, data_dir, "card_payments"), CARD_PREDICTORS
    )


def amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for purchase amounts per class."""
    return amounts.describe_amounts_by_class(
        read_table(spark, data_dir, "purchases"), "purchase_value"
    )


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of purchase amounts with 50 equal-width bins per class."""
    return amounts.histogram(read_table(spark, data_dir, "purchases"), "purchase_value")


def _purchase_box_plot(spark: SparkSession, data_dir: str) -> amounts.BoxPlot:
    purchases = read_table(spark, data_dir, "purchases").select(
        "txn_id", "class", "purchase_value"
    )
    return amounts.BoxPlot(purchases, "purchase_value")


def amount_box_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `outliers` table and return purchase amount quartiles, whiskers and outlier counts per class."""
    box_plot = _purchase_box_plot(spark, data_dir)
    write_table(
        box_plot.outliers(),
        resolve_job_dir(spark, output_dir, "amount_box_stats"),
        "outliers",
    )
    return box_plot.statistics()


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose amount is more than 1.5 * IQR below Q1 or above Q3 for their class."""
    return _purchase_box_plot(spark, data_dir).outliers()


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of purchase amounts per class."""
    return amounts.density(read_table(spark, data_dir, "purchases"), "purchase_value")


def amount_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the empirical cumulative distribution of purchase amounts per class."""
    return amounts.cumulative_distribution(
        read_table(spark, data_dir, "purchases"), "purchase_value"
    )


def label_correlations(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Rank numeric features by correlation with the fraud label, flagging the top and bottom ten."""
    features = load_or_build_features(spark, data_dir, features_dir)
    return correlations_with_label(features, profiling.predictor_columns(features))


def feature_correlation_matrix(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Return pairwise correlations of the numeric features and label, to help identify redundant features."""
    features = load_or_build_features(spark, data_dir, features_dir)
    return correlation_matrix(
        features, [*profiling.predictor_columns(features), "class"]
    )


def card_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the card measurements, amount, time and label."""
    return correlation_matrix(
        read_table(spark, data_dir, "card_payments"), CARD_CSV_SCHEMA.names
    )


def detect_card_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute an unsupervised anomaly score for each processed card payment from its measurements and amount.

    Writes the `outliers` table and a report comparing the fraud rates of outliers and inliers.
    """
    job_dir = resolve_job_dir(spark, output_dir, "detect_card_anomalies")
    payments = materialize(processed_cards(spark, data_dir), "processed_cards")
    scored_df = flag_outliers(payments, [*MEASUREMENTS, "amount"])
    write_table(scored_df.filter("is_outlier").drop("is_outlier"), job_dir, "outliers")
    agg_exprs = {
        name: f"struct(count_if({condition}) AS row_count, avg(IF({condition}, class, NULL)) AS fraud_rate)"
        for name, condition in {
            "outliers": "is_outlier",
            "others": "NOT is_outlier",
        }.items()
    }
    write_report(
        spark,
        scored_df.agg(*named_columns(**agg_exprs)).first().asDict(recursive=True),
        job_dir,
        "anomaly_report",
    )
    return scored_df.select(
        "txn_id", "class", "anomaly_score", "threshold", "is_outlier"
    )


def _materialize_processed_tables(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: materialize(
            processed_purchases(spark, data_dir), "processed_purchases"
        ),
        lambda: materialize(processed_cards(spark, data_dir), "processed_cards"),
    )


def write_combined_analysis(
    purchases: DataFrame, cards: DataFrame, folder: str
) -> DataFrame:
    """Write the country, card amount and summary reports for the processed tables as CSV; return the summary."""
    country_rates = fraud_rates.rates_by_country(purchases)

    def sort_by_volume(country_stats: DataFrame) -> DataFrame:
        return country_stats.orderBy(F.desc("total_transactions"), "country")

    def write_summary() -> DataFrame:
        summary = materialize(
            profiling.combined_summary(country_rates, purchases, cards), "summary"
        )
        write_csv(summary, folder, "summary")
        return summary

    summary, *_ = run_concurrently(
        purchases.sparkSession,
        write_summary,
        lambda: write_csv(
            sort_by_volume(fraud_rates.country_summary(purchases)),
            folder,
            "geolocation_summary",
        ),
        lambda: write_csv(sort_by_volume(country_rates), folder, "country_analysis"),
        lambda: write_csv(
            amounts.describe_amounts(cards, "amount"), folder, "card_amounts"
        ),
        lambda: write_csv(
            fraud_rates.rates_by_amount_band(cards).orderBy("band_no"),
            folder,
            "card_amount_bands",
        ),
    )
    return summary


def combined_fraud_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write five CSV reports and return a one-row fraud summary of the processed purchases and card payments."""
    job_dir = resolve_job_dir(spark, output_dir, "combined_fraud_analysis")
    return write_combined_analysis(
        *_materialize_processed_tables(spark, data_dir), job_dir
    )


def write_profile(rows: DataFrame, dataset: str, folder: str) -> DataFrame:
    """Write all applicable analyses for a table to `folder/dataset` and return a one-row profile summary."""
    analyses = profiling.profile_table(rows, dataset)
    write_tasks = (
        partial(write_table, analysis, f"{folder}/{dataset}", name)
        for name, analysis in analyses.items()
    )
    return profiling.summarize_profile(
        rows, dict(zip(analyses, run_concurrently(rows.sparkSession, *write_tasks)))
    )


def write_profiles(purchases: DataFrame, cards: DataFrame, folder: str) -> DataFrame:
    """Write profiles of both processed tables and return one summary row for each."""
    tasks = partial(write_profile, purchases, "purchases", folder), partial(
        write_profile, cards, "cards", folder
    )
    return profiling.union_all(run_concurrently(purchases.sparkSession, *tasks))


def profile_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full exploratory profile on each processed table. Writes the analyses and returns their summaries."""
    return write_profiles(
        *_materialize_processed_tables(spark, data_dir),
        resolve_job_dir(spark, output_dir, "profile_datasets"),
    )


def risk_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked purchase profile findings: class imbalance, amounts, peak times, countries and correlations."""
    purchases = materialize(processed_purchases(spark, data_dir), "processed_purchases")
    return profiling.rank_findings(
        purchases, profiling.profile_table(purchases, "purchases")
    )
