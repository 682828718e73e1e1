"""Tests against hand-calculated results on small sets of synthetic purchases."""

import math
from datetime import datetime, timedelta

import pytest

from tests.helpers import read_rows, collect_as_dicts, write_rows
from txnrisk.models.inputs import balanced_class_weight
from txnrisk.plans import analysis, features, geolocation

NOON = datetime(2020, 6, 1, 12)
RANGES = [
    {
        "range_id": i,
        "lower_bound_ip_address": f"{i}.0.0.0",
        "upper_bound_ip_address": f"{i}.9.9.9",
        "country": name,
    }
    for i, name in enumerate(["Aland", "Borduria"], start=1)
]


@pytest.fixture
def shop(tmp_path):
    """Provide a factory that writes purchases from column values plus defaults and returns the data directory."""

    def write_purchases(**columns):
        defaults = {
            "user_id": 1,
            "signup_time": NOON,
            "purchase_time": NOON,
            "purchase_value": 10.0,
            "age": 30,
        }
        defaults |= {
            "device_id": "d",
            "source": "s",
            "browser": "b",
            "sex": "F",
            "ip_address": "1.0.0.1",
            "class": 0,
        }
        names = ["class" if name == "label" else name for name in columns]
        rows = [
            defaults | {"txn_id": i} | dict(zip(names, row))
            for i, row in enumerate(zip(*columns.values()))
        ]
        write_rows(tmp_path / "data" / "purchases.parquet", "purchases", rows)
        write_rows(tmp_path / "data" / "ip_ranges.parquet", "ip_ranges", RANGES)
        return str(tmp_path / "data")

    return write_purchases


def collect_columns(df, *sort_columns):
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_columns or ["txn_id"]])
        .to_pydict()
    )


def timestamps_after_noon(*seconds):
    return [NOON + timedelta(seconds=offset) for offset in seconds]


def test_calendar_features_at_boundaries(spark, shop):
    times = [
        "2021-01-03 06:59:59",
        "2021-01-04 07:00:00",
        "2020-12-31 17:59:59",
        "2020-02-29 22:00:00",
    ]
    actual = collect_columns(
        features.calendar_features(
            spark, shop(purchase_time=map(datetime.fromisoformat, times))
        )
    )
    assert actual["week_of_year"] == [53, 1, 53, 9]
    assert actual["day_of_week"] == [6, 0, 3, 5] and actual["is_weekend"] == [
        1,
        0,
        0,
        1,
    ]
    assert actual["time_of_day"] == ["Night", "Morning", "Afternoon", "Evening"]
    assert actual["is_night_hours"] == [1, 0, 0, 1] and actual["is_business_hours"] == [
        0,
        0,
        1,
        0,
    ]


def test_signup_features_at_boundaries(spark, shop):
    actual = collect_columns(
        features.signup_features(
            spark,
            shop(purchase_time=timestamps_after_noon(-1, 3600, 3601, 86401, 604801)),
        )
    )
    assert actual["time_since_signup_category"] == [
        None,
        "Immediate",
        "Same Day",
        "Same Week",
        "Long Term",
    ]
    assert actual["is_immediate_transaction"] == [1, 1, 0, 0, 0]
    assert actual["is_same_day_transaction"] == [1, 1, 1, 0, 0]


def test_cyclical_features_at_quarter_periods(spark, shop):
    times = [datetime(2020, 3, 2, 6), datetime(2020, 12, 31, 12)]
    actual = collect_columns(
        features.cyclical_features(spark, shop(purchase_time=times))
    )
    assert (actual["hour_sin"], actual["hour_cos"]) == ([1, 0], [0, -1])
    assert (actual["month_sin"], actual["month_cos"]) == ([1, 0], [0, 1])
    assert (
        actual["day_of_week_cos"][0],
        actual["day_of_month_cos"][1],
        actual["week_of_year_cos"][1],
    ) == (1, 1, 1)


def test_frequency_uses_minimum_lifetime_of_one_day(spark, shop):
    data_dir = shop(
        user_id=[1, 1, 2, 2, 3],
        purchase_time=timestamps_after_noon(0, 20 * 86400, 0, 60, 0),
    )
    actual = collect_columns(features.frequency_features(spark, data_dir))
    assert actual["transactions_per_day"] == [0.1, 0.1, 2, 2, 1]
    assert actual["transaction_frequency_category"] == [
        "Very Low",
        "Very Low",
        "Medium",
        "Medium",
        "Low",
    ]


def test_gaps_of_exactly_one_and_five_minutes_are_flagged(spark, shop):
    result_df = features.velocity_features(
        spark, shop(purchase_time=timestamps_after_noon(0, 60, 121, 421, 722))
    )
    actual = collect_columns(result_df)
    assert actual["time_since_previous_transaction_seconds"] == [None, 60, 61, 300, 301]
    assert (actual["is_rapid_transaction"], actual["is_burst_transaction"]) == (
        [0, 1, 0, 0, 0],
        [0, 1, 1, 1, 0],
    )
    assert actual["avg_time_between_transactions_min"] == pytest.approx(
        [722 / 4 / 60] * 5
    )
    # The gaps are materialized, so the window is not recomputed for either the rows or the profiles.
    assert "lag(" not in result_df._jdf.queryExecution().optimizedPlan().toString()


def test_point_in_time_features_accumulate_in_time_order(spark, shop):
    data_dir = shop(
        purchase_time=timestamps_after_noon(3 * 86400, 0, 60),
        purchase_value=[5.0, 10.0, None],
        device_id=["a", "a", "b"],
        ip_address=["2.0.0.1", "1.0.0.1", "1.0.0.2"],
    )
    actual = collect_columns(features.point_in_time_features(spark, data_dir))
    assert actual["transactions_so_far"] == [3, 1, 2] and actual[
        "lifetime_days_so_far"
    ] == [3, 1, 1]
    assert actual["total_value_so_far"] == [15, 10, 10] and actual[
        "avg_value_so_far"
    ] == [7.5, 10, 10]
    assert actual["devices_so_far"] == [2, 1, 2] and actual["ips_so_far"] == [3, 1, 2]
    assert actual["countries_so_far"] == [2, 1, 1]


def test_value_on_bin_edge_falls_in_upper_bin(spark, shop):
    actual = collect_columns(
        analysis.amount_histogram(spark, shop(purchase_value=[0.0, 0.29, 0.3, 5.0])),
        "bin_no",
    )
    assert [i for i, count in enumerate(actual["value_count"]) if count] == [
        0,
        2,
        3,
        49,
    ]
    assert (actual["bin_start"][3], actual["bin_end"][49]) == (0.3, 5)


def test_value_on_iqr_fence_is_not_an_outlier(spark, shop, tmp_path):
    data_dir = shop(purchase_value=[-0.21, 0.1, 0.1, 0.2, 0.2, 0.2, 0.3, 0.6, 0.61])
    (stats,) = collect_as_dicts(analysis.amount_box_stats(spark, data_dir, tmp_path))
    assert (
        stats["q25"],
        stats["q75"],
        stats["whisker_low"],
        stats["whisker_high"],
    ) == (0.1, 0.3, 0.1, 0.6)
    assert sorted(row["purchase_value"] for row in read_rows(tmp_path, "outliers")) == [
        -0.21,
        0.61,
    ]


def test_amount_ecdf_and_kernel_density(spark, shop):
    data_dir = shop(purchase_value=[0.0, 0.0, 3.0])
    assert collect_columns(analysis.amount_ecdf(spark, data_dir), "purchase_value")[
        "cumulative_share"
    ] == [2 / 3, 1]
    kde = collect_columns(analysis.amount_density(spark, data_dir), "point_no")
    bandwidth = math.sqrt(3) * 3**-0.2
    kernel_sum = 2 * math.exp(-2) + math.exp(-((2 + 3 / bandwidth) ** 2) / 2)
    assert kde["grid_value"][::99] == pytest.approx([-2 * bandwidth, 3 + 2 * bandwidth])
    assert kde["density"][0] == pytest.approx(
        kernel_sum / (3 * bandwidth * math.sqrt(2 * math.pi))
    )


def test_fraud_rate_rounds_half_to_even(spark, shop):
    assert (
        geolocation.country_fraud_rates(spark, shop(label=[1] + [0] * 31))
        .first()
        .fraud_rate
        == 0.0312
    )


def test_risk_findings_on_small_dataset(spark, shop):
    data_dir = shop(
        user_id=range(5),
        label=[1, 0, 0, 0, 0],
        purchase_value=[50.0, 10.0, 10.0, 10.0, 10.0],
        purchase_time=timestamps_after_noon(0, 0, 3600, 3600, 3600),
        ip_address=["2.0.0.1"] * 4 + ["1.0.0.1"],
    )
    actual = {
        (row.section, row.rank): tuple(row)[2:]
        for row in analysis.risk_findings(spark, data_dir).collect()
    }
    assert actual == {
        ("imbalance", 1): ("class", 0.25, "moderate"),
        ("amount", 1): ("purchase_value", 40, "higher"),
        ("peak_hour", 1): ("12", 50, None),
        ("peak_hour", 2): ("13", 0, None),
        ("peak_day", 1): ("Monday", 20, None),
        ("country", 1): ("Borduria", 25, None),
        ("country", 2): ("Aland", 0, None),
        ("correlation", 1): ("purchase_value", pytest.approx(1), "strong"),
        ("correlation", 2): ("ip_integer", pytest.approx(0.25), "weak"),
    }


def test_balanced_class_weight_is_one_for_single_class(spark):
    assert (
        spark.sql(
            f"SELECT {balanced_class_weight({0: 7, 1: 0})} FROM (SELECT 0 AS class)"
        ).first()[0]
        == 1
    )


def test_aggregates_include_amounts_that_overflow_decimal(spark, shop):
    data_dir = shop(user_id=range(50), purchase_value=[1e22, 4e40, *[1.5] * 48])
    assert geolocation.geolocation_summary(
        spark, data_dir
    ).first().total_purchase_value == pytest.approx(4e40)
    assert collect_columns(analysis.amount_histogram(spark, data_dir), "bin_no")[
        "value_count"
    ][::49] == [49, 1]
    profiles = collect_columns(features.user_profiles(spark, data_dir), "user_id")
    assert profiles["total_purchase_value"][:3] == [1e22, 4e40, 1.5]
    assert profiles["is_high_value_user"] == [1, 1, *[0] * 48]
