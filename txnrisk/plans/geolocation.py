"""Jobs that geolocate purchases by IP address, compute per-country metrics and audit the IP range table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import fraud_rates
from txnrisk.operators.geolocation import Geolocator
from txnrisk.session import run_concurrently
from txnrisk.sources.tables import read_table


def load_geolocator(spark: SparkSession, data_dir: str) -> Geolocator:
    """Build a `Geolocator` from the `ip_ranges` table in `data_dir`."""
    return Geolocator(read_table(spark, data_dir, "ip_ranges"))


def load_purchases_and_geolocator(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Geolocator]:
    """Load the raw purchases and the `Geolocator` from `data_dir` concurrently."""
    purchases, geolocator = run_concurrently(
        spark,
        lambda: read_table(spark, data_dir, "purchases"),
        lambda: load_geolocator(spark, data_dir),
    )
    return purchases, geolocator


def load_geolocated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw purchases and add `ip_integer` and `country`."""
    purchases, geolocator = load_purchases_and_geolocator(spark, data_dir)
    return geolocator.locate(purchases)


def geolocate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's integer IP address and the country of the first matching IP range."""
    return load_geolocated_purchases(spark, data_dir).select(
        "txn_id", "ip_address", "ip_integer", "country"
    )


def audit_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invalid or shadowed IP ranges and count the purchases resolved by each range."""
    purchases, geolocator = load_purchases_and_geolocator(spark, data_dir)
    return geolocator.audit(purchases)


def country_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled purchase count, fraud count and rounded fraud rate per country."""
    return fraud_rates.rates_by_country(load_geolocated_purchases(spark, data_dir))


def top_countries_by_volume(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top `count` countries by labelled purchase count, with their fraud rates."""
    return fraud_rates.busiest_countries(country_fraud_rates(spark, data_dir), count)


def high_risk_countries(
    spark: SparkSession, data_dir: str, threshold: float = fraud_rates.HIGH_RISK_RATE
) -> DataFrame:
    """Rank the countries whose fraud rate exceeds `threshold` (10% by default)."""
    return fraud_rates.rank_high_risk_countries(
        country_fraud_rates(spark, data_dir), threshold
    )


def geolocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise transaction volume, fraud, spending and distinct users per country."""
    return fraud_rates.country_summary(load_geolocated_purchases(spark, data_dir))


def geographic_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by fraud rate and flag those above the mean country rate."""
    return fraud_rates.country_risk_ranking(load_geolocated_purchases(spark, data_dir))


def approx_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, device and IP counts per country and overall, without shuffling the raw values."""
    return fraud_rates.approx_distinct_by_country(
        load_geolocated_purchases(spark, data_dir)
    )
