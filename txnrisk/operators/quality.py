"""Data quality checks for the raw tables, and audits of the cleaning strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnrisk.functions.sql import (
    array_of,
    unpivoted_column_name,
    literal,
    named_columns,
    quote,
    with_columns,
)
from txnrisk.operators.cleaning import deduplicate, handle_missing, is_incomplete
from txnrisk.operators.geolocation import Geolocator


def missing_value_profile(rows: DataFrame, table_name: str) -> DataFrame:
    """Count nulls in a single pass, returning one row per column."""
    null_counts_expr = array_of(
        f"count(*) - count({quote(name)})" for name in rows.columns
    )
    return (
        rows.agg(*named_columns(row_count="count(*)", missing=null_counts_expr))
        .selectExpr("row_count", "posexplode(missing) AS (column_no, missing_count)")
        .select(
            *named_columns(
                table_name=literal(table_name),
                column_name=unpivoted_column_name(rows.columns),
            ),
            "row_count",
            "missing_count",
            *named_columns(
                any_missing="missing_count > 0", all_missing="missing_count = row_count"
            ),
        )
    )


def audit_strategy(
    rows: DataFrame, dataset: str, strategy: str, geolocator: Geolocator | None = None
) -> DataFrame:
    """Return one row that reconciles input and output row counts for a cleaning strategy.

    If a geolocator is given, also count the distinct countries.
    """
    cleaned_df = deduplicate(handle_missing(rows, strategy))
    cleaned_df = (
        geolocator.locate(cleaned_df)
        if geolocator
        else with_columns(cleaned_df, country="string(NULL)")
    )
    input_counts_df = rows.agg(
        *named_columns(
            rows_in="count(*)",
            rows_incomplete=f"count_if({is_incomplete(rows.columns)})",
        )
    )
    output_counts_df = cleaned_df.groupBy("country").agg(
        *named_columns(
            copies="sum(copies)", kept="count(*)", frauds="count_if(class = 1)"
        )
    )
    return input_counts_df.unionByName(output_counts_df, allowMissingColumns=True).agg(
        *named_columns(
            dataset=literal(dataset),
            strategy=literal(strategy),
            rows_in="max(rows_in)",
            rows_incomplete="max(rows_incomplete)",
            dropped_missing="max(rows_in) - coalesce(sum(copies), 0)",
            removed_duplicates="coalesce(sum(copies - kept), 0)",
            rows_out="coalesce(sum(kept), 0)",
            fraud_out="coalesce(sum(frauds), 0)",
            countries_found="count(country)" if geolocator else "bigint(NULL)",
        )
    )


def find_purchase_issues(purchases: DataFrame, geolocator: Geolocator) -> DataFrame:
    """Return one row (`txn_id`, `problem`) per data quality issue that affects cleaning, geolocation or binning."""
    conditions = {
        "missing_value": is_incomplete(purchases.columns),
        "unreadable_ip": "ip_address IS NOT NULL AND ip_number IS NULL",
        "unlocated_ip": "ip_number IS NOT NULL AND range_id IS NULL",
        "purchase_before_signup": "purchase_time < signup_time",
        "nonpositive_value": "purchase_value <= 0",
    }
    issues_expr = array_of(
        f"IF({condition}, '{issue}', NULL)" for issue, condition in conditions.items()
    )
    row_issues_df = (
        geolocator.match(purchases)
        .select("txn_id", *named_columns(problem=f"explode({issues_expr})"))
        .filter("problem IS NOT NULL")
    )
    # Anti-join on the unique id so that a large group of duplicates is not shuffled to a single task.
    duplicates_df = purchases.select("txn_id").join(
        deduplicate(purchases).select("txn_id"), "txn_id", "left_anti"
    )
    return row_issues_df.unionByName(with_columns(duplicates_df, problem="'duplicate'"))
