"""Test IP address parsing, first-match range lookup and approximate distinct counts by country."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import collect_as_dicts
from txnrisk.operators.geolocation import BLOCK_BITS, Geolocator, with_ip_integer
from txnrisk.plans.geolocation import approx_country_reach, load_geolocated_purchases
from txnrisk.sources.tables import create_small_dataframe

NUMERIC_RANGES_SCHEMA = "range_id BIGINT, lower_bound_ip_address DOUBLE, upper_bound_ip_address DOUBLE, country STRING"
BLOCK_BOUNDARY_IPS = [
    (block << BLOCK_BITS) + offset
    for block in (1, 2, 256, 800)
    for offset in range(-3, 4)
]


def test_parses_ip_addresses_and_maps_invalid_to_zero(spark):
    expected = {
        "192.168.1.1": 3232235777,
        "255.255.255.255": 2**32 - 1,
        "1.2": 16908288,
        " 0. 0.1.300 ": 556,
    }
    expected |= dict.fromkeys(
        ["abc", "", None, "1.2.3.4.5", "1.2.", "1000.1", "1.2\n", "+1"], 0
    )
    result_df = with_ip_integer(
        create_small_dataframe(
            spark, [(address,) for address in expected], "ip_address STRING"
        )
    )
    assert dict(result_df.collect()) == expected


@given(
    st.lists(
        st.tuples(
            st.sampled_from(BLOCK_BOUNDARY_IPS), st.sampled_from(BLOCK_BOUNDARY_IPS)
        ),
        min_size=5,
        max_size=30,
    )
)
def test_lookup_uses_first_matching_range(spark, bounds):
    ranges = [
        (range_id, float(low), float(high), f"country {range_id}")
        for range_id, (low, high) in enumerate(bounds)
    ]
    addresses_df = create_small_dataframe(
        spark, [(ip + 0.75,) for ip in BLOCK_BOUNDARY_IPS], "ip_address DOUBLE"
    )
    geolocated_df = Geolocator(
        create_small_dataframe(spark, ranges, NUMERIC_RANGES_SCHEMA)
    ).locate(addresses_df)
    expected = [
        (
            ip,
            next(
                (country for _, low, high, country in ranges if low <= ip <= high),
                "Unknown",
            ),
        )
        for ip in BLOCK_BOUNDARY_IPS
    ]
    assert (
        sorted(map(tuple, geolocated_df.select("ip_integer", "country").collect()))
        == expected
    )


def test_geolocation_uses_broadcast_hash_join_without_shuffle(spark, small_dir):
    plan = (
        load_geolocated_purchases(spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_reach_is_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    purchases_by_scope = defaultdict(list)
    for purchase in collect_as_dicts(load_geolocated_purchases(spark, data_dir)):
        purchases_by_scope["all", ""].append(purchase)
        purchases_by_scope["country", purchase["country"]].append(purchase)
    estimates = collect_as_dicts(approx_country_reach(spark, data_dir))
    assert len(estimates) == len(purchases_by_scope)
    for row in estimates:
        purchases = purchases_by_scope[row["scope"], row["country"]]
        assert row["purchase_count"] == len(purchases)
        for metric, column in {
            "approx_users": "user_id",
            "approx_devices": "device_id",
            "approx_addresses": "ip_address",
        }.items():
            assert row[metric] == pytest.approx(
                len({purchase[column] for purchase in purchases} - {None}), rel=0.03
            )
