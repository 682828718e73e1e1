"""Cleaning jobs and data quality reports for the raw tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.sql import named_columns
from txnrisk.operators.cleaning import (
    MISSING_VALUE_STRATEGIES,
    clean,
    deduplicate,
    is_incomplete,
)
from txnrisk.operators.profiling import union_all
from txnrisk.operators.quality import (
    audit_strategy,
    missing_value_profile,
    find_purchase_issues,
)
from txnrisk.plans.geolocation import load_geolocator, load_purchases_and_geolocator
from txnrisk.session import run_concurrently
from txnrisk.sources.storage import write_report, write_table
from txnrisk.sources.tables import read_table
from txnrisk.sources.workspace import resolve_job_dir


def processed_purchases(
    spark: SparkSession,
    data_dir: str,
    strategy: str = "impute",
    ranges_dir: str | None = None,
) -> DataFrame:
    """Return cleaned, geolocated purchases without writing them. IP ranges are read from `ranges_dir` if set."""
    cleaned_df, geolocator = run_concurrently(
        spark,
        lambda: clean(read_table(spark, data_dir, "purchases"), strategy),
        lambda: load_geolocator(spark, ranges_dir or data_dir),
    )
    return geolocator.locate(cleaned_df)


def processed_cards(
    spark: SparkSession, data_dir: str, strategy: str = "impute"
) -> DataFrame:
    """Return cleaned card payments without writing them."""
    return clean(read_table(spark, data_dir, "card_payments"), strategy)


def _write_table_and_report(
    processed_df: DataFrame,
    data_dir: str,
    table: str,
    strategy: str,
    job_dir: str,
    **extra_metrics: str,
) -> DataFrame:
    """Write `processed_<table>` and a report reconciling the input and output row counts."""
    spark = processed_df.sparkSession

    def count_raw_rows() -> dict:
        raw_df = read_table(spark, data_dir, table)
        dropped_expr = (
            f"count_if({is_incomplete(raw_df.columns)})" if strategy == "drop" else "0"
        )
        return (
            raw_df.agg(
                *named_columns(rows_in="count(*)", dropped_incomplete=dropped_expr)
            )
            .first()
            .asDict()
        )

    output_df, input_metrics = run_concurrently(
        spark,
        lambda: write_table(processed_df, job_dir, f"processed_{table}"),
        count_raw_rows,
    )
    agg_exprs = named_columns(
        rows_out="count(*)",
        legitimate="count_if(class = 0)",
        frauds="count_if(class = 1)",
        **extra_metrics,
    )
    output_metrics = output_df.agg(*agg_exprs).first().asDict()
    duplicate_count = (
        input_metrics["rows_in"]
        - input_metrics["dropped_incomplete"]
        - output_metrics["rows_out"]
    )
    write_report(
        spark,
        {
            "strategy": strategy,
            **input_metrics,
            "repeats_removed": duplicate_count,
            **output_metrics,
        },
        job_dir,
        f"{table}_report",
    )
    return output_df


def preprocess_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: str = "impute",
    ranges_dir: str | None = None,
) -> DataFrame:
    """Impute or drop missing values, deduplicate and geolocate. Writes `processed_purchases` and a report."""
    processed_df = processed_purchases(spark, data_dir, strategy, ranges_dir)
    job_dir = resolve_job_dir(spark, output_dir, "preprocess_purchases")
    return _write_table_and_report(
        processed_df,
        data_dir,
        "purchases",
        strategy,
        job_dir,
        countries_found="count(DISTINCT country)",
    )


def drop_incomplete_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess purchases, dropping rows with any missing value instead of imputing."""
    return preprocess_purchases(spark, data_dir, output_dir, strategy="drop")


def preprocess_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: str = "impute",
) -> DataFrame:
    """Impute or drop missing values and deduplicate. Writes `processed_card_payments` and a report."""
    processed_df = processed_cards(spark, data_dir, strategy)
    return _write_table_and_report(
        processed_df,
        data_dir,
        "card_payments",
        strategy,
        resolve_job_dir(spark, output_dir, "preprocess_cards"),
    )


def deduplicate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct purchase with its lowest `txn_id` and its occurrence count."""
    return deduplicate(read_table(spark, data_dir, "purchases"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the three raw tables."""
    table_names = ("purchases", "ip_ranges", "card_payments")
    tables = run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in table_names)
    )
    return union_all(map(missing_value_profile, tables, table_names))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of each cleaning strategy on each dataset, to help users choose a strategy."""
    purchases = read_table(spark, data_dir, "purchases")
    cards = read_table(spark, data_dir, "card_payments")
    datasets = [
        (purchases, "purchases", load_geolocator(spark, data_dir)),
        (cards, "cards", None),
    ]
    audit_tasks = [
        partial(audit_strategy, df, name, strategy, geolocator)
        for df, name, geolocator in datasets
        for strategy in MISSING_VALUE_STRATEGIES
    ]
    return union_all(run_concurrently(spark, *audit_tasks))


def validate_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find data quality and geolocation issues in raw purchases. Writes the `problems` table and counts by type."""
    job_dir = resolve_job_dir(spark, output_dir, "validate_purchases")
    issues_df = write_table(
        find_purchase_issues(*load_purchases_and_geolocator(spark, data_dir)),
        job_dir,
        "problems",
    )
    write_report(
        spark,
        dict(sorted(issues_df.groupBy("problem").count().collect())),
        job_dir,
        "problem_counts",
    )
    return issues_df
