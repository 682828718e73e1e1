"""IP geolocation against a prioritised lookup table of address ranges.

Overlapping ranges are first flattened into disjoint segments, each contained in one address block.
A hash join on the block then matches each address to at most one segment. The join never duplicates
purchases, and it does not shuffle them as long as the lookup table is small enough to broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.addresses import ip_to_number
from txnrisk.functions.sql import named_columns, quote, with_columns
from txnrisk.operators.skew import MeasuredTable, salt_skewed_keys

UNKNOWN_COUNTRY = "Unknown"
BLOCK_BITS = 14
REGION_BITS = 22


def _ip_to_int_expr(df: DataFrame, column: str) -> str:
    return ip_to_number(quote(column), df.schema[column].dataType)


def parse_range_bounds(ranges: DataFrame) -> DataFrame:
    """Parse the range bounds into integer columns `lower_int` and `upper_int`. Unparseable bounds become null."""
    return ranges.select(
        "range_id",
        "country",
        *named_columns(
            lower_int=_ip_to_int_expr(ranges, "lower_bound_ip_address"),
            upper_int=_ip_to_int_expr(ranges, "upper_bound_ip_address"),
        ),
    )


def _split_into_blocks(intervals_df: DataFrame, bits: int) -> DataFrame:
    """Split each [`start`, `stop`) interval into one row per `block` of 2^bits addresses that it overlaps."""
    return with_columns(
        intervals_df.select(
            "*",
            *named_columns(
                block=f"explode_outer(sequence(start >> {bits}, (stop - 1) >> {bits}))"
            ),
        ),
        start=f"greatest(start, block << {bits})",
        stop=f"least(stop, (block + 1) << {bits})",
    )


def _resolve_overlaps(ranges: pa.Table) -> pa.Table:
    """Split a region at every range boundary and assign each segment to the lowest `range_id` that covers it."""
    ranges = ranges.sort_by([("range_id", "descending")])
    boundaries, boundary_indices = np.unique(
        [ranges["start"].to_numpy(), ranges["stop"].to_numpy()], return_inverse=True
    )
    range_indices = np.full(len(boundaries), -1)
    for range_index, (start_index, stop_index) in enumerate(
        boundary_indices.reshape(2, -1).T.tolist()
    ):
        range_indices[start_index:stop_index] = range_index
    covered_indices = np.flatnonzero(range_indices >= 0)
    matched_ranges = ranges.take(range_indices[covered_indices])
    segment_bounds = {
        "start": boundaries[covered_indices],
        "stop": boundaries[covered_indices + 1],
    }
    return pa.table(
        {
            "range_id": matched_ranges["range_id"],
            "country": matched_ranges["country"],
            **segment_bounds,
        }
    )


def flatten_ranges(ranges: DataFrame) -> DataFrame:
    """Return disjoint [`segment_start`, `segment_end`) segments, each with the lowest `range_id` that covers it.

    Overlaps are resolved per region, so range pairs are never enumerated, however deeply the ranges nest.
    """
    intervals_df = parse_range_bounds(ranges).selectExpr(
        "range_id",
        "country",
        "IF(lower_int <= upper_int, lower_int, NULL) AS start",
        "upper_int + 1 AS stop",
    )
    grouped_by_region = (
        _split_into_blocks(intervals_df, REGION_BITS)
        .filter("block IS NOT NULL")
        .groupBy("block")
    )
    segments_df = grouped_by_region.applyInArrow(
        _resolve_overlaps, "range_id BIGINT, country STRING, start BIGINT, stop BIGINT"
    )
    return _split_into_blocks(segments_df, BLOCK_BITS).withColumnsRenamed(
        {"block": "segment_block", "start": "segment_start", "stop": "segment_end"}
    )


class Geolocator:
    """An IP-to-country lookup that flattens the ranges once for reuse across batch and streaming DataFrames."""

    def __init__(self, ranges: DataFrame):
        self._ranges = ranges
        segments = MeasuredTable.store(flatten_ranges(ranges), "ip_segments")
        self._segments = segments.rows
        self._is_small = segments.is_small

    def match(self, df: DataFrame, ip_column: str = "ip_address") -> DataFrame:
        """Add `ip_number` (null if unparseable) and the `range_id` and `country` of the highest-priority match."""
        keyed_df = with_columns(df, ip_number=_ip_to_int_expr(df, ip_column))
        keyed_df = with_columns(keyed_df, _block=f"ip_number >> {BLOCK_BITS}")
        segments_df, join_keys = with_columns(
            self._segments, _block="bigint(segment_block)"
        ).drop("segment_block"), ["_block"]
        if self._is_small:
            segments_df = F.broadcast(segments_df)
        elif not df.isStreaming:
            keyed_df, segments_df, join_keys = salt_skewed_keys(
                keyed_df, segments_df, join_keys, df.columns
            )
        key_condition = " AND ".join(
            f"placed.{key} = listed.{key}" for key in join_keys
        )
        join_condition = F.expr(
            f"{key_condition} AND ip_number >= segment_start AND ip_number < segment_end"
        )
        joined_df = keyed_df.alias("placed").join(
            segments_df.alias("listed"), join_condition, "left"
        )
        return joined_df.drop(*join_keys, "segment_start", "segment_end")

    def locate(self, df: DataFrame, ip_column: str = "ip_address") -> DataFrame:
        """Add `ip_integer` (0 if the address is unparseable) and `country` ('Unknown' if none is found)."""
        return self.match(df, ip_column).selectExpr(
            *map(quote, df.columns),
            "coalesce(ip_number, 0) AS ip_integer",
            f"coalesce(country, '{UNKNOWN_COUNTRY}') AS country",
        )

    def audit(self, purchases_df: DataFrame) -> DataFrame:
        """Report whether each range is invalid or shadowed by earlier ones, with its matched address and purchase counts."""
        addresses_df = self._segments.selectExpr(
            "range_id", "segment_end - segment_start AS addresses", "0L AS purchases"
        )
        matches_df = self.match(purchases_df).selectExpr(
            "range_id", "0L AS addresses", "1L AS purchases"
        )
        range_totals_df = (
            addresses_df.unionByName(matches_df)
            .groupBy("range_id")
            .agg(*named_columns(addresses="sum(addresses)", purchases="sum(purchases)"))
        )
        status_expr = """CASE
            WHEN lower_int IS NULL OR upper_int IS NULL THEN 'unreadable'
            WHEN lower_int > upper_int THEN 'reversed'
            WHEN addresses IS NULL THEN 'hidden'
            WHEN addresses <= upper_int - lower_int THEN 'partial'
            ELSE 'whole' END"""
        return (
            parse_range_bounds(self._ranges)
            .join(range_totals_df, "range_id", "left")
            .select(
                "range_id",
                "lower_int",
                "upper_int",
                *named_columns(
                    status=status_expr,
                    addresses_won="coalesce(addresses, 0)",
                    purchases_won="coalesce(purchases, 0)",
                ),
            )
        )


def with_ip_integer(df: DataFrame, ip_column: str = "ip_address") -> DataFrame:
    """Add only `ip_integer`, for jobs that do not need the country lookup."""
    return with_columns(df, ip_integer=f"coalesce({_ip_to_int_expr(df, ip_column)}, 0)")
