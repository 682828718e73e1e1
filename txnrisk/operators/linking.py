"""Grouping of accounts linked by shared devices.

The groups are the connected components of the account graph, computed with the alternating large-star and
small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnrisk.functions.sql import named_columns
from txnrisk.operators.skew import MeasuredTable, lookup_join
from txnrisk.operators.user_features import aggregate_by_user
from txnrisk.session import run_concurrently
from txnrisk.sources.workspace import discard, materialize

BATCHES_PER_CONTRACTION = 100
LINKS_PER_TASK = 500_000


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges in bounded chunks, pointing each node at the lowest node reachable within its chunk."""
    for chunk in batched(batches, BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            [edges["node"].to_numpy(), edges["parent"].to_numpy()], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        has_parent = root != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
        )


def _materialize_edges(links: DataFrame) -> MeasuredTable:
    """Deduplicate, contract and materialize edges. Coalescing before contraction reduces the number of iterations."""
    distinct_edges = MeasuredTable.store(
        links.filter("node != parent").distinct(), "distinct_links"
    )
    coalesced_df = distinct_edges.rows.coalesce(
        distinct_edges.count // LINKS_PER_TASK + 1
    )
    contracted_edges = MeasuredTable.store(
        coalesced_df.mapInArrow(_contract_edges, "node BIGINT, parent BIGINT"), "links"
    )
    discard(distinct_edges.rows)
    return contracted_edges


def _rewire_edges(links: DataFrame, join_key: str, **edge_exprs: str) -> MeasuredTable:
    """Replace materialized edges with new ones defined by `edge_exprs`.

    The expressions can reference `lowest`: the minimum parent of the `join_key` endpoint, or null if it has none.
    """
    parents_df = links.groupBy(*named_columns(**{join_key: "node"})).agg(
        *named_columns(lowest="min(parent)")
    )
    min_parents = MeasuredTable.store(parents_df, "lowest_parents")
    rewired = _materialize_edges(
        lookup_join(links, min_parents, [join_key], ["node", "parent"]).select(
            *named_columns(**edge_exprs)
        )
    )
    discard(links, min_parents.rows)
    return rewired


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node is either a root or has a single edge pointing directly to its root."""
    endpoints_df = links.selectExpr(
        "inline(array(struct(node AS id, 1 AS parents), struct(parent AS id, 0 AS parents)))"
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        *named_columns(parents="sum(parents)", links="count(*)")
    )
    return degrees_df.filter("parents > 0 AND links > 1").isEmpty()


def connected_components(links: DataFrame) -> MeasuredTable:
    """Reduce (`node`, `parent`) edges to one edge from each node to its root, the lowest node in its component.

    Root nodes have no row of their own in the result.
    """
    edges = _materialize_edges(links)
    while not _has_converged(edges.rows):
        large_star = _rewire_edges(
            edges.rows, "parent", node="node", parent="coalesce(lowest, parent)"
        )
        edges = _rewire_edges(
            large_star.rows,
            "node",
            node="IF(parent = lowest, node, parent)",
            parent="lowest",
        )
    return edges


def device_uses(purchases: DataFrame) -> DataFrame:
    """Return distinct account-device pairs, so that salting by account spreads out any skewed device key."""
    return (
        purchases.filter("user_id IS NOT NULL AND device_id != ''")
        .select("user_id", "device_id")
        .distinct()
    )


def group_linked_accounts(purchases: DataFrame) -> DataFrame:
    """Return one row per account with its `group_id` (the lowest `user_id` in the group) and the group's totals."""
    user_devices_df = materialize(device_uses(purchases), "device_uses")
    devices_df, accounts_df = run_concurrently(
        purchases.sparkSession,
        lambda: materialize(
            user_devices_df.groupBy("device_id").agg(
                *named_columns(parent="min(user_id)", last="max(user_id)")
            ),
            "devices",
        ),
        lambda: materialize(
            aggregate_by_user(
                purchases,
                {
                    "purchases": "count(*)",
                    "labelled": "count(class)",
                    "frauds": "count_if(class = 1)",
                },
            ),
            "accounts",
        ),
    )
    # Link each device's accounts to its lowest user ID, which connects them without enumerating all pairs.
    shared_devices_df = devices_df.filter("parent < last").drop("last")
    edges_df = lookup_join(
        user_devices_df, shared_devices_df, ["device_id"], ["user_id"]
    ).selectExpr("user_id AS node", "parent")
    roots_df = connected_components(edges_df).rows.selectExpr(
        "node AS user_id", "parent AS root"
    )

    # All accounts on a device belong to the same group, so count the device once, under its lowest user ID.
    device_counts_df = devices_df.groupBy(*named_columns(user_id="parent")).agg(
        *named_columns(devices="count(*)")
    )
    members_df = accounts_df.join(device_counts_df, "user_id", "left").join(
        roots_df, "user_id", "left"
    )
    members_df = materialize(
        members_df.selectExpr("*", "coalesce(root, user_id) AS group_id"),
        "group_members",
    )
    groups_df = members_df.groupBy("group_id").agg(
        *named_columns(
            group_users="count(*)",
            group_devices="coalesce(sum(devices), 0)",
            group_purchases="sum(purchases)",
            group_frauds="sum(frauds)",
            group_fraud_rate="try_divide(sum(frauds), sum(labelled))",
        )
    )
    joined_df = lookup_join(
        members_df.select("user_id", "group_id"),
        materialize(groups_df, "groups"),
        ["group_id"],
        ["user_id"],
    )
    return joined_df.select("user_id", *groups_df.columns)
