"""Feature engineering jobs for purchases and accounts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import row_features, user_features
from txnrisk.operators.linking import group_linked_accounts
from txnrisk.plans.cleaning import processed_purchases
from txnrisk.plans.geolocation import load_purchases_and_geolocator
from txnrisk.sources.csv_files import write_csv
from txnrisk.sources.storage import write_table
from txnrisk.sources.tables import nans_to_nulls, read_with_stored_schema, read_table
from txnrisk.sources.workspace import resolve_job_dir, materialize


def _select_derived_features(
    purchases: DataFrame, add_features: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `add_features` and return only `txn_id` and the added columns."""
    return add_features(purchases).drop(
        *(name for name in purchases.columns if name != "txn_id")
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's date parts, time of day, and weekend, business-hour and night flags."""
    return _select_derived_features(
        read_table(spark, data_dir, "purchases"), row_features.with_calendar_features
    )


def signup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time-since-signup features for each purchase."""
    return _select_derived_features(
        read_table(spark, data_dir, "purchases"), row_features.with_signup_features
    )


def cyclical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cyclical (sine/cosine) encodings of each purchase's hour, weekday, month, day and week."""
    return _select_derived_features(
        read_table(spark, data_dir, "purchases"), row_features.with_cyclical_features
    )


def frequency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's purchase count, lifetime and daily purchase rate for each purchase."""
    return _select_derived_features(
        read_table(spark, data_dir, "purchases"), user_features.with_frequency_features
    )


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time since the account's previous purchase, account velocity, and rapid and burst flags per purchase."""
    purchases = read_table(spark, data_dir, "purchases").select(
        "txn_id", "user_id", "purchase_time"
    )
    return _select_derived_features(purchases, user_features.with_velocity_features)


def behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's device, location and time diversity, spending statistics and risk flags per purchase."""
    purchases, geolocator = load_purchases_and_geolocator(spark, data_dir)
    return _select_derived_features(
        purchases, lambda df: user_features.with_behavior_features(df, geolocator)
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of frequency and behavior features per account, for case review and lookups."""
    return user_features.build_user_profiles(
        *load_purchases_and_geolocator(spark, data_dir)
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account features from past purchases only, to avoid data leakage in model evaluation."""
    return user_features.build_point_in_time_features(
        *load_purchases_and_geolocator(spark, data_dir)
    )


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared devices and return each account's group and group fraud rate."""
    return group_linked_accounts(read_table(spark, data_dir, "purchases"))


def load_or_build_features(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Load the `engineer_features` output from `features_dir` if set, or build the features for single-pass use."""
    if features_dir is not None:
        return nans_to_nulls(read_with_stored_schema(spark, features_dir, "features"))
    purchases = materialize(
        processed_purchases(spark, data_dir), "processed_purchases", compression="zstd"
    )
    return user_features.build_feature_table(purchases)


def load_or_materialize_features(
    spark: SparkSession, source_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Load the feature table from `features_dir` if set, or build and materialize it for reuse across passes."""
    features = load_or_build_features(spark, source_dir, features_dir)
    return (
        materialize(features, "features", compression="zstd")
        if features_dir is None
        else features
    )


def engineer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Clean and geolocate the purchases and add all 60 features. Writes and returns the `features` table.

    To reuse the table in downstream jobs, pass `output_dir` as their `features_dir`. If `csv_dir` is set,
    a CSV copy is exported there for external tools.
    """
    job_dir = resolve_job_dir(spark, output_dir, "engineer_features")
    features = write_table(load_or_build_features(spark, data_dir), job_dir, "features")
    if csv_dir is not None:
        write_csv(features, csv_dir, "features")
    return features
