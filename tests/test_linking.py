"""Test connected components that span multiple partitions."""

import random

import pytest

from txnrisk.operators import linking
from txnrisk.operators.linking import connected_components, device_uses
from txnrisk.sources.tables import create_small_dataframe


@pytest.fixture
def separate_tasks(spark, monkeypatch):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 600)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_long_chain_star_and_ring_each_form_one_component(spark, separate_tasks):
    nodes = random.Random(3).sample(range(-5000, 5000), 2400)
    chain = nodes[:1500]
    star = nodes[1500:2300]
    ring = nodes[2300:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    actual = connected_components(
        create_small_dataframe(spark, edges, "node BIGINT, parent BIGINT")
    ).rows.collect()
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_high_volume_account_is_deduplicated_before_device_join(spark):
    purchases_df = spark.range(3000).selectExpr(
        "IF(id < 1000, 0, id) AS user_id", "'kiosk' AS device_id"
    )
    user_devices_df = device_uses(purchases_df)
    assert (user_devices_df.filter("user_id = 0").count(), user_devices_df.count()) == (
        1,
        2001,
    )
