"""Fraud counts and rates by class, country, time, amount band and risk flag.

Each is a single aggregation over the transactions. Ranking windows run on the aggregated result, whose size
depends on the number of time periods or countries rather than the number of transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnrisk.functions.numeric import (
    bucketize,
    money_overflow,
    to_money,
    round_half_even,
)
from txnrisk.functions.sql import (
    array_of,
    unpivoted_column_name,
    literal,
    named_columns,
    quote,
    with_columns,
)
from txnrisk.functions.times import day_name
from txnrisk.sources.schemas import require_columns
from txnrisk.sources.tables import create_small_dataframe

HIGH_RISK_RATE = 0.10
PEAK_COUNT = 3
# Upper bounds and labels of the amount bands.
AMOUNT_BANDS = (
    (10, 50, 100, 500, 1000),
    ("Very Low", "Low", "Medium", "High", "Very High", "Extreme"),
)

FRAUD_COUNTS = {
    "total_transactions": "count(class)",
    "fraud_count": "count_if(class = 1)",
}
ROUNDED_RATE = round_half_even("try_divide(fraud_count, total_transactions)", 4)
PERCENT_RATE = "100 * fraud_count / total_transactions"


def class_balance(rows: DataFrame, dataset: str) -> DataFrame:
    """Return a single-row summary of class imbalance. Unlabelled rows count towards the total only."""
    require_columns(rows, ["class"], dataset)
    minority_count = "least(fraud_count, legitimate_count)"
    majority_count = "greatest(fraud_count, legitimate_count)"
    counts_df = rows.agg(
        *named_columns(
            dataset=literal(dataset),
            total_samples="count(*)",
            fraud_count="count_if(class = 1)",
            legitimate_count="count_if(class = 0)",
        )
    )
    return with_columns(
        counts_df,
        fraud_percentage="try_divide(100 * fraud_count, total_samples)",
        legitimate_percentage="try_divide(100 * legitimate_count, total_samples)",
        minority_class="IF(fraud_count <= legitimate_count, 1, 0)",
        majority_class="IF(fraud_count <= legitimate_count, 0, 1)",
        minority_to_majority=f"try_divide({minority_count}, {majority_count})",
        majority_to_minority=f"try_divide({majority_count}, {minority_count})",
    )


def fraud_counts_by(
    rows: DataFrame, rate_expr: str = PERCENT_RATE, **keys: str
) -> DataFrame:
    """Compute transaction counts, fraud counts and `fraud_rate` by the key expressions, excluding null keys and labels."""
    keyed_df = rows.select("class", *named_columns(**keys)).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in ["class", *keys])
    )
    return with_columns(
        keyed_df.groupBy(*keys).agg(*named_columns(**FRAUD_COUNTS)),
        fraud_rate=rate_expr,
    )


def _with_peak_rank(rates_df: DataFrame, key: str) -> DataFrame:
    rank_expr = f"row_number() OVER (ORDER BY fraud_rate DESC, {key})"
    return with_columns(
        rates_df, peak_rank=f"IF({rank_expr} <= {PEAK_COUNT}, {rank_expr}, NULL)"
    )


def rates_by_hour(rows: DataFrame, time_column: str = "purchase_time") -> DataFrame:
    """Compute the fraud percentage per hour of the day and rank the peak hours."""
    return _with_peak_rank(
        fraud_counts_by(rows, hour_of_day=f"hour({quote(time_column)})"), "hour_of_day"
    )


def rates_by_weekday(rows: DataFrame, time_column: str = "purchase_time") -> DataFrame:
    """Compute the fraud percentage per day of the week and rank the peak days."""
    rates_df = _with_peak_rank(
        fraud_counts_by(rows, day_order=f"weekday({quote(time_column)})"), "day_order"
    )
    return rates_df.select(
        "day_order",
        *named_columns(day_of_week=day_name("day_order")),
        *rates_df.columns[1:],
    )


def rates_by_month(rows: DataFrame, time_column: str = "purchase_time") -> DataFrame:
    """Compute the fraud percentage per calendar month."""
    return fraud_counts_by(
        rows, year=f"year({quote(time_column)})", month=f"month({quote(time_column)})"
    )


def rates_by_day_of_month(
    rows: DataFrame, time_column: str = "purchase_time"
) -> DataFrame:
    """Compute the fraud percentage per day of the month."""
    return fraud_counts_by(rows, day_of_month=f"day({quote(time_column)})")


def rates_by_country(geolocated_df: DataFrame) -> DataFrame:
    """Compute the fraud rate per country as a fraction rounded to four decimal places."""
    return fraud_counts_by(geolocated_df, ROUNDED_RATE, country="country")


def busiest_countries(country_rates_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` countries ranked by transaction count."""
    rank_expr = "row_number() OVER (ORDER BY total_transactions DESC, country)"
    return country_rates_df.select(*named_columns(rank=rank_expr), "*").filter(
        f"rank <= {top_n}"
    )


def rank_high_risk_countries(
    country_rates_df: DataFrame, threshold: float = HIGH_RISK_RATE
) -> DataFrame:
    """Rank the countries whose rounded fraud rate exceeds `threshold`, regardless of transaction volume."""
    high_risk_df = country_rates_df.filter(f"fraud_rate > {literal(threshold)}")
    return high_risk_df.select(
        *named_columns(rank="row_number() OVER (ORDER BY fraud_rate DESC, country)"),
        "*",
    )


def country_risk_ranking(rows: DataFrame, country_column: str = "country") -> DataFrame:
    """Rank all countries by fraud percentage and compare each with the unweighted mean across countries."""
    ranked_df = with_columns(
        fraud_counts_by(rows, country=quote(country_column)),
        rank="row_number() OVER (ORDER BY fraud_rate DESC, country)",
        is_top_ten="row_number() OVER (ORDER BY fraud_rate DESC, country) <= 10",
        mean_country_rate="avg(fraud_rate) OVER ()",
        # The tolerance prevents floating-point error from flagging a country whose rate equals the mean.
        is_above_mean="fraud_rate > avg(fraud_rate) OVER () + 1e-11",
    )
    return with_columns(
        ranked_df,
        total_countries="count(*) OVER ()",
        above_mean_countries="count_if(is_above_mean) OVER ()",
    )


def country_summary(geolocated_df: DataFrame) -> DataFrame:
    """Aggregate transaction volume, fraud, spend and exact distinct user counts per country."""
    spend_expr = f"coalesce(double(sum({to_money('purchase_value')})), 0D) + sum({money_overflow('purchase_value')})"
    totals_df = geolocated_df.groupBy("country").agg(
        *named_columns(
            **FRAUD_COUNTS,
            amounts="count(purchase_value)",
            spent=round_half_even(spend_expr, 4),
            unique_users="count(DISTINCT user_id)",
        )
    )
    return totals_df.select(
        "country",
        *FRAUD_COUNTS,
        *named_columns(
            avg_purchase_value=round_half_even("try_divide(spent, amounts)", 4),
            total_purchase_value="spent",
            unique_users="unique_users",
            fraud_rate=ROUNDED_RATE,
            avg_transaction_value=round_half_even(
                "try_divide(spent, total_transactions)", 2
            ),
        ),
    )


def approx_distinct_by_country(
    geolocated_df: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct users, devices and IP addresses per country and overall using HyperLogLog sketches.

    The error is typically under 1% at the default precision. The overall row merges the per-country sketches,
    so the input is scanned only once.
    """
    source_columns = {
        "approx_users": "user_id",
        "approx_devices": "device_id",
        "approx_addresses": "ip_address",
    }
    # Hash values first so that empty strings are counted; the sketch would otherwise skip them.
    sketches = {
        name: f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {precision_bits})"
        for name, column in source_columns.items()
    }
    scopes_expr = "inline(array(struct('country' AS scope, country), struct('all' AS scope, '' AS country)))"
    default_total_df = geolocated_df.sparkSession.sql(
        "SELECT 'all' AS scope, '' AS country, 0L AS purchase_count"
    )
    return (
        geolocated_df.groupBy("country")
        .agg(*named_columns(purchase_count="count(*)", **sketches))
        .selectExpr(scopes_expr, "purchase_count", *source_columns)
        .unionByName(default_total_df, allowMissingColumns=True)
        .groupBy("scope", "country")
        .agg(
            *named_columns(
                purchase_count="sum(purchase_count)",
                **{
                    name: f"hll_sketch_estimate(hll_union_agg({name}, true))"
                    for name in source_columns
                },
            )
        )
    )


def rates_by_amount_band(
    rows: DataFrame, amount_column: str = "amount", include_zero: bool = False
) -> DataFrame:
    """Compute the rounded fraud rate per amount band, including empty bands. Zero amounts count only if `include_zero`."""
    upper_bounds, labels = AMOUNT_BANDS
    band_numbers = range(1, len(labels) + 1)
    bands_df = create_small_dataframe(
        rows.sparkSession,
        zip(band_numbers, labels),
        "band_no INT, amount_category STRING",
    )
    rates_df = fraud_counts_by(
        rows,
        ROUNDED_RATE,
        band_no=bucketize(
            quote(amount_column), upper_bounds, band_numbers, include_zero
        ),
    )
    return bands_df.join(rates_df, "band_no", "left").fillna(0, list(FRAUD_COUNTS))


def rates_by_flag(features_df: DataFrame) -> DataFrame:
    """Compute the fraud percentage and the share of all frauds for each value of every `is_` flag column."""
    flag_columns = [name for name in features_df.columns if name.startswith("is_")]
    # Pre-aggregate by flag combination so that only a few hundred rows are exploded instead of all purchases.
    counts_df = (
        features_df.filter("class IS NOT NULL")
        .groupBy(*flag_columns)
        .agg(*named_columns(**FRAUD_COUNTS))
        .selectExpr(
            f"posexplode({array_of(flag_columns)}) AS (column_no, flag_value)",
            *FRAUD_COUNTS,
        )
        .groupBy(*named_columns(flag=unpivoted_column_name(flag_columns)), "flag_value")
        .agg(*named_columns(**{name: f"sum({name})" for name in FRAUD_COUNTS}))
    )
    return with_columns(
        counts_df,
        fraud_rate=PERCENT_RATE,
        share_of_frauds="try_divide(100 * fraud_count, sum(fraud_count) OVER (PARTITION BY flag))",
    )
