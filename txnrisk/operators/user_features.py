"""User-level features for each purchase.

Purchases can be heavily skewed by user, so nothing here collects all of a user's rows in one task:
profiles use partial aggregation, distinct values are counted by grouping, and window operations go through
`OrderedGroups`. A purchase with a null `user_id` belongs to no user and gets null features and flags of 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame

from txnrisk.functions.numeric import (
    bucketize,
    money_overflow,
    flag,
    to_money,
    sample_stddev,
    total_sort_key,
)
from txnrisk.functions.sql import array_of, literal, named_columns, quote, with_columns
from txnrisk.functions.times import lifetime_days, seconds_between
from txnrisk.operators.geolocation import Geolocator
from txnrisk.operators.ordering import OrderedGroups
from txnrisk.operators.quantiles import RankedValues
from txnrisk.operators.row_features import (
    CALENDAR_FEATURES,
    CYCLICAL_FEATURES,
    SIGNUP_FEATURES,
)
from txnrisk.operators.skew import MeasuredTable, lookup_join
from txnrisk.sources.workspace import materialize

# Upper bin edges (purchases per day for frequency, minutes for velocity) and the bin labels.
FREQUENCY_BANDS = ((0.1, 1, 10), ("Very Low", "Low", "Medium", "High"))
VELOCITY_BANDS = ((1, 60, 1440), ("Very Fast", "Fast", "Normal", "Slow"))
RAPID_SECONDS = 60
BURST_SECONDS = 300
HIGH_VALUE_QUANTILE = Fraction(95, 100)

# Per-user aggregate expressions.
ACTIVITY_AGGREGATES = {
    "purchases": "count(*)",
    "first_time": "min(purchase_time)",
    "last_time": "max(purchase_time)",
}
VELOCITY_AGGREGATES = {
    "gaps": "count(gap_seconds)",
    "gap_deviation": sample_stddev("gap_seconds"),
    "shortest_gap": "min(gap_seconds)",
    "longest_gap": "max(gap_seconds)",
}
SPENDING_AGGREGATES = {
    "spent": f"coalesce(sum({to_money('purchase_value')}), 0)",
    "excess": f"sum({money_overflow('purchase_value')})",
    "amounts": "count(purchase_value)",
    "amount_deviation": sample_stddev("purchase_value"),
    "lowest_amount": "min(purchase_value)",
    "highest_amount": "max(purchase_value)",
}
TIME_PATTERN_AGGREGATES = {
    "hours": "coalesce(bit_count(bit_or(1L << hour(purchase_time))), 0)",
    "weekdays": "coalesce(bit_count(bit_or(1L << weekday(purchase_time))), 0)",
}
# Maps the name of each per-user distinct count to its source column.
DISTINCT_COUNT_COLUMNS = {
    "devices": "device_id",
    "browsers": "browser",
    "sources": "source",
    "countries": "country",
    "addresses": "ip_address",
}

TOTAL_SPENT = "(double(spent) + excess)"
TIME_ORDER = ("purchase_time", "txn_id")

_SPENDING_ORDER = total_sort_key("spent", "excess")
_LIFETIME = lifetime_days("first_time", "last_time")
# The gaps sum to the time between a user's first and last purchase, so their mean needs no floating-point sum.
_MEAN_GAP = f"try_divide({seconds_between('first_time', 'last_time')}, gaps * 60)"

FREQUENCY_FEATURES = {
    "total_transactions": "purchases",
    "first_transaction": "first_time",
    "last_transaction": "last_time",
    "user_lifetime_days": f"IF(purchases IS NULL, NULL, {_LIFETIME})",
    "transactions_per_day": f"purchases / {_LIFETIME}",
    "transaction_frequency_category": bucketize(
        f"purchases / {_LIFETIME}", *FREQUENCY_BANDS
    ),
}
VELOCITY_FEATURES = {
    "time_since_previous_transaction_seconds": "gap_seconds",
    "time_since_previous_transaction_minutes": "gap_seconds / 60",
    "time_since_previous_transaction_hours": "gap_seconds / 3600",
    "avg_time_between_transactions_min": _MEAN_GAP,
    "std_time_between_transactions_min": "gap_deviation / 60",
    "min_time_between_transactions_min": "shortest_gap / 60",
    "max_time_between_transactions_min": "longest_gap / 60",
    "transaction_velocity_category": bucketize(_MEAN_GAP, *VELOCITY_BANDS),
    "is_rapid_transaction": flag(f"gap_seconds <= {RAPID_SECONDS}"),
    "is_burst_transaction": flag(f"gap_seconds <= {BURST_SECONDS}"),
}


def behavior_features(high_value_threshold: Decimal | None) -> dict[str, str]:
    """Return the behaviour features as SQL expressions over the per-user aggregates."""
    return {
        "user_activity_hours": "bigint(hours)",
        "user_activity_days": "bigint(weekdays)",
        "user_device_count": "devices",
        "user_browser_count": "browsers",
        "user_source_count": "sources",
        "user_country_count": "countries",
        "user_ip_count": "addresses",
        "avg_purchase_value": f"IF(lowest_amount = highest_amount, lowest_amount, try_divide({TOTAL_SPENT}, amounts))",
        "std_purchase_value": "amount_deviation",
        "min_purchase_value": "lowest_amount",
        "max_purchase_value": "highest_amount",
        "total_purchase_value": TOTAL_SPENT,
        "is_high_value_user": flag(
            f"{_SPENDING_ORDER} > {literal(high_value_threshold)}"
        ),
        "is_multi_device_user": flag("devices > 1"),
        "is_multi_country_user": flag("countries > 1"),
        "is_multi_ip_user": flag("addresses > 1"),
    }


def user_timelines(
    purchases: DataFrame, order_by: Sequence[str] = TIME_ORDER
) -> OrderedGroups:
    """Group purchases by user, ordered by purchase time and transaction id by default."""
    return OrderedGroups(purchases, "user_id", order_by)


def with_time_gaps(timelines: OrderedGroups) -> DataFrame:
    """Add `previous` (the time and id of the user's previous purchase) and `gap_seconds` (the time since then)."""
    gap_expr = seconds_between("previous.purchase_time", "purchase_time")
    return with_columns(
        timelines.with_previous("previous"),
        gap_seconds=f"IF(user_id IS NULL, NULL, {gap_expr})",
    )


def _materialize_with_time_gaps(
    purchases: DataFrame, order_by: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Add `gap_seconds` and materialize the result, so the window runs once for both the rows and the profiles."""
    gaps_df = with_time_gaps(user_timelines(purchases, order_by))
    return materialize(
        gaps_df.selectExpr(*map(quote, purchases.columns), "gap_seconds"),
        "gaps",
        compression="zstd",
    )


def aggregate_by_user(purchases: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    """Compute the named aggregates for each non-null `user_id`."""
    return (
        purchases.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*named_columns(**aggregates))
    )


def unpivot_user_values(
    purchases: DataFrame, count_columns: Mapping[str, str], *passthrough_columns: str
) -> DataFrame:
    """Unpivot to one row (`user_id`, `kind`, `value`) per purchase and counted column; `kind` is the column index."""
    unpivot_expr = f"posexplode({array_of(f'string({name})' for name in count_columns.values())}) AS (kind, value)"
    return purchases.filter("user_id IS NOT NULL").selectExpr(
        "user_id", unpivot_expr, *passthrough_columns
    )


def count_by_kind(count_columns: Mapping[str, str]) -> dict[str, str]:
    """Build aggregate expressions that count each column's non-null values in the output of `unpivot_user_values`."""
    return {
        name: f"count_if(kind = {index} AND value IS NOT NULL)"
        for index, name in enumerate(count_columns)
    }


def _join_distinct_counts(
    geolocated_df: DataFrame, aggregates_df: DataFrame
) -> DataFrame:
    distinct_counts_df = aggregate_by_user(
        unpivot_user_values(geolocated_df, DISTINCT_COUNT_COLUMNS).distinct(),
        count_by_kind(DISTINCT_COUNT_COLUMNS),
    )
    return materialize(
        aggregates_df.join(distinct_counts_df, "user_id"), "user_profiles"
    )


def high_value_threshold(
    profiles: DataFrame, quantile: Fraction = HIGH_VALUE_QUANTILE
) -> Decimal | None:
    """Return the total spend above which a user is high-value, weighting each user by purchase count.

    No total lies between the two values that the quantile interpolates, so exceeding the quantile
    is equivalent to exceeding the lower value, and the comparison stays in exact decimals.
    """
    spend_expr = _SPENDING_ORDER if "excess" in profiles.columns else "spent"
    ranked_totals = RankedValues(
        profiles, key="0", value=spend_expr, weight="purchases"
    )
    ranks = [
        (key, int(quantile * (count - 1)))
        for key, count in ranked_totals.counts.items()
    ]
    return next(iter(ranked_totals.at(ranks).values()), None)


def build_user_profiles(purchases: DataFrame, geolocator: Geolocator) -> DataFrame:
    """Return one row per user with frequency and behaviour features."""
    profiles = _join_distinct_counts(
        geolocator.locate(purchases),
        aggregate_by_user(
            purchases,
            ACTIVITY_AGGREGATES | SPENDING_AGGREGATES | TIME_PATTERN_AGGREGATES,
        ),
    )
    return profiles.select(
        "user_id",
        *named_columns(
            **FREQUENCY_FEATURES, **behavior_features(high_value_threshold(profiles))
        ),
    )


def _select_features(
    joined_df: DataFrame, purchases: DataFrame, features: Mapping[str, str]
) -> DataFrame:
    return joined_df.selectExpr(
        *map(quote, purchases.columns),
        *(f"{expr} AS {name}" for name, expr in features.items()),
    )


def with_frequency_features(purchases: DataFrame) -> DataFrame:
    """Add the user's purchase count, lifetime and purchases per day."""
    profiles = MeasuredTable.store(
        aggregate_by_user(purchases, ACTIVITY_AGGREGATES), "user_activity"
    )
    return _select_features(
        lookup_join(purchases, profiles, ["user_id"], ["txn_id"]),
        purchases,
        FREQUENCY_FEATURES,
    )


def with_velocity_features(purchases: DataFrame) -> DataFrame:
    """Add the time since the user's previous purchase, per-user velocity statistics, and the rapid and burst flags."""
    gaps_df = _materialize_with_time_gaps(purchases)
    profiles = MeasuredTable.store(
        aggregate_by_user(gaps_df, ACTIVITY_AGGREGATES | VELOCITY_AGGREGATES),
        "user_pace",
    )
    return _select_features(
        lookup_join(gaps_df, profiles, ["user_id"], ["txn_id"]),
        purchases,
        VELOCITY_FEATURES,
    )


def with_behavior_features(purchases: DataFrame, geolocator: Geolocator) -> DataFrame:
    """Add the user's distinct counts of devices, locations and active times, spending statistics and risk flags."""
    aggregates_df = aggregate_by_user(
        purchases,
        {"purchases": "count(*)"} | SPENDING_AGGREGATES | TIME_PATTERN_AGGREGATES,
    )
    profiles = _join_distinct_counts(geolocator.locate(purchases), aggregates_df)
    features = behavior_features(high_value_threshold(profiles))
    return _select_features(
        lookup_join(purchases, profiles, ["user_id"], ["txn_id"]), purchases, features
    )


def build_feature_table(
    geolocated_df: DataFrame, order_by: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Add all sixty features: calendar, signup, frequency, velocity, behaviour and cyclical, in that order.

    User features cover the user's full history, including later purchases. This data leakage inflates
    holdout scores; `build_point_in_time_features` uses only the data available at each purchase.
    """
    gaps_df = _materialize_with_time_gaps(geolocated_df, order_by)
    # Rows are already clustered by user, so partial aggregation removes most duplicates before the shuffle.
    profiles = _join_distinct_counts(
        gaps_df,
        aggregate_by_user(
            gaps_df,
            ACTIVITY_AGGREGATES
            | VELOCITY_AGGREGATES
            | SPENDING_AGGREGATES
            | TIME_PATTERN_AGGREGATES,
        ),
    )
    user_features = (
        FREQUENCY_FEATURES
        | VELOCITY_FEATURES
        | behavior_features(high_value_threshold(profiles))
    )
    features = CALENDAR_FEATURES | SIGNUP_FEATURES | user_features | CYCLICAL_FEATURES
    return _select_features(
        lookup_join(gaps_df, profiles, ["user_id"], ["txn_id"]), geolocated_df, features
    )


def build_point_in_time_features(
    purchases: DataFrame, geolocator: Geolocator
) -> DataFrame:
    """Compute user features as of each timestamped purchase, so later purchases never affect an earlier row.

    Running distinct counts are cumulative sums of first occurrences, which are found with a group-by.
    """
    count_columns = {
        "devices": "device_id",
        "ips": "ip_address",
        "countries": "country",
    }
    valid_df = purchases.filter("user_id IS NOT NULL AND purchase_time IS NOT NULL")
    first_occurrences_df = (
        unpivot_user_values(
            geolocator.locate(valid_df), count_columns, "purchase_time", "txn_id"
        )
        .groupBy("user_id", "kind", "value")
        .agg(*named_columns(txn_id="min(struct(purchase_time, txn_id)).txn_id"))
        .groupBy("txn_id")
        .agg(*named_columns(**count_by_kind(count_columns)))
    )
    flagged_df = valid_df.select(
        "txn_id", "user_id", "purchase_time", "purchase_value"
    ).join(first_occurrences_df, "txn_id", "left")
    cumulative_df = user_timelines(
        materialize(flagged_df, "first_sightings")
    ).with_running(
        transactions_so_far=("sum", "1L"),
        first_time=("min", "purchase_time"),
        spent=("sum", f"coalesce({to_money('purchase_value')}, 0)"),
        excess=("sum", money_overflow("purchase_value")),
        amounts=("sum", flag("purchase_value IS NOT NULL")),
        **{f"{name}_so_far": ("sum", f"coalesce({name}, 0)") for name in count_columns},
    )
    return cumulative_df.select(
        "txn_id",
        "user_id",
        "transactions_so_far",
        *named_columns(
            lifetime_days_so_far=lifetime_days("first_time", "purchase_time"),
            total_value_so_far=TOTAL_SPENT,
            avg_value_so_far=f"try_divide({TOTAL_SPENT}, amounts)",
        ),
        *(f"{name}_so_far" for name in count_columns),
    )
