"""Skew-resistant lag, running aggregates and row numbers over ordered groups of any size.

A regular window sorts each group in a single task. Here, large groups are detected by sampling and
range-partitioned into slices. Windows run within each slice, and a table with one row per slice carries the
aggregates across slice boundaries. Sampling affects only the boundaries, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from txnrisk.functions.sql import named_columns, quote, with_columns
from txnrisk.operators.skew import (
    MAX_SLICES,
    SAMPLES_PER_SLICE,
    MeasuredTable,
    sample_for_slices,
)
from txnrisk.sources.schemas import get_columns_of_type

SLICE_COLUMN = "_slice"

# Rows are assigned to slices through a few joins, each searching up to this many boundaries.
BOUNDARIES_PER_JOIN = 64
# A string prefix is also a valid boundary, so strings are truncated to limit the size of the boundaries.
MAX_BOUNDARY_CHARS = 128

# SQL templates that combine the aggregate of preceding slices with the running aggregate in the current slice.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({earlier}, 0) + {within}",
    "min": "least({earlier}, {within})",
}


def _sample_slice_boundaries(
    rows: DataFrame, group_column: str, order_columns: Sequence[str]
) -> MeasuredTable | None:
    """Sample up to `MAX_SLICES` slice boundaries for the large groups, or return None if no group needs splitting.

    `_cut` holds a boundary's `order_columns` values and `_cut_no` its 1-based position within the group.
    """
    string_columns = set(map(quote, get_columns_of_type(rows, StringType)))
    fields = (
        (
            f"left({name}, {MAX_BOUNDARY_CHARS}) AS {name}"
            if name in string_columns
            else name
        )
        for name in map(quote, order_columns)
    )
    keys_df = rows.select(
        *named_columns(
            _group_hash=f"xxhash64({quote(group_column)})",
            _cut=f"struct({', '.join(fields)})",
        )
    )
    if (sample_result := sample_for_slices(keys_df)) is None:
        return None
    sample_df, skew_threshold = sample_result
    ranked_df = with_columns(
        sample_df,
        place="row_number() OVER (PARTITION BY _group_hash ORDER BY _cut)",
        sampled="count(*) OVER (PARTITION BY _group_hash)",
    )
    boundaries_df = ranked_df.filter(
        f"sampled > {skew_threshold} AND place % {SAMPLES_PER_SLICE} = 0"
    )
    numbered_df = boundaries_df.selectExpr(
        "_group_hash", "_cut", f"int(place div {SAMPLES_PER_SLICE}) AS _cut_no"
    )
    boundary_table = MeasuredTable.store(
        numbered_df.orderBy("_cut_no").limit(MAX_SLICES), "cuts"
    )
    return boundary_table if boundary_table.count else None


class OrderedGroups:
    """Window operations over groups sorted ascending by `order_columns`, which must uniquely identify a row in its group.

    Nulls sort first, and rows with a null group key form their own group. The input is scanned more
    than once, so it should be materialized or cheap to recompute.
    """

    def __init__(
        self, rows: DataFrame, group_column: str, order_columns: Sequence[str]
    ):
        self._group = group_column
        self._order = ", ".join(map(quote, order_columns))
        self._cuts = _sample_slice_boundaries(rows, group_column, order_columns)
        self._rows = self._with_slices(rows) if self._cuts else rows
        self._partition = (
            f"{quote(group_column)}, {SLICE_COLUMN}"
            if self._cuts
            else quote(group_column)
        )

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice index (the number of its group's boundaries at or before it) by coarse-to-fine search."""
        strides = ", ".join(
            str(BOUNDARIES_PER_JOIN >> shift)
            for shift in range(1, BOUNDARIES_PER_JOIN.bit_length())
        )
        search_step_expr = f"IF(get(_cuts, _passed + _stride - 1) <= struct({self._order}), _passed + _stride, _passed)"
        offset_expr = f"IF(_cuts IS NULL, 0, aggregate(array({strides}), 0, (_passed, _stride) -> {search_step_expr}))"
        join_condition = F.expr(
            f"xxhash64({quote(self._group)}) = _group_hash AND {SLICE_COLUMN} = _first_slice"
        )
        rows = with_columns(rows, **{SLICE_COLUMN: "0"})
        steps = [1]
        while steps[0] * BOUNDARIES_PER_JOIN <= self._cuts.count:
            steps.insert(0, steps[0] * BOUNDARIES_PER_JOIN)
        for step in steps:
            position_in_range = f"_cut_no % {step * BOUNDARIES_PER_JOIN}"
            ranges_df = (
                self._cuts.rows.filter(
                    f"_cut_no % {step} = 0 AND {position_in_range} > 0"
                )
                .groupBy(
                    "_group_hash",
                    *named_columns(_first_slice=f"_cut_no - {position_in_range}"),
                )
                .agg(*named_columns(_cuts="sort_array(collect_list(_cut))"))
            )
            joined_df = rows.join(F.broadcast(ranges_df), join_condition, "left")
            rows = with_columns(
                joined_df, **{SLICE_COLUMN: f"{SLICE_COLUMN} + {step} * {offset_expr}"}
            ).drop(*ranges_df.columns)
        return rows

    def _with_earlier_slices(
        self, aggregates: Mapping[str, tuple[str, str]]
    ) -> DataFrame:
        """Add an `_earlier_<name>` column for each aggregate, computed over the preceding slices of the row's group.

        The broadcast side has one row per slice, so its size is bounded by `skew.MAX_SLICES`.
        """
        group_key = quote(self._group)
        window_spec = f"OVER (PARTITION BY {group_key} ORDER BY {SLICE_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        slice_aggs = {
            f"_earlier_{name}": f"{function}({expr})"
            for name, (function, expr) in aggregates.items()
        }
        preceding_aggs = {
            f"_earlier_{name}": f"{function}(_earlier_{name}) {window_spec}"
            for name, (function, _) in aggregates.items()
        }
        sliced_groups_df = F.broadcast(
            self._cuts.rows.filter("_cut_no = 1").select("_group_hash")
        )
        slices_df = (
            self._rows.join(
                sliced_groups_df,
                F.expr(f"xxhash64({group_key}) = _group_hash"),
                "left_semi",
            )
            .groupBy(self._group, SLICE_COLUMN)
            .agg(*named_columns(**slice_aggs))
            .select(
                *named_columns(
                    _cut_group=group_key, _cut_slice=SLICE_COLUMN, **preceding_aggs
                )
            )
        )
        join_condition = F.expr(
            f"{group_key} <=> _cut_group AND {SLICE_COLUMN} = _cut_slice"
        )
        return self._rows.join(F.broadcast(slices_df), join_condition, "left")

    def with_previous(self, name: str) -> DataFrame:
        """Add a struct column holding the previous row's `order_columns`, or null for the first row of a group."""
        sort_key = f"struct({self._order})"
        lag_expr = f"lag({sort_key}) OVER (PARTITION BY {self._partition} ORDER BY {self._order})"
        if not self._cuts:
            return with_columns(self._rows, **{name: lag_expr})
        joined_df = self._with_earlier_slices({name: ("max", sort_key)})
        return joined_df.select(
            *self._rows.columns,
            *named_columns(**{name: f"coalesce({lag_expr}, _earlier_{name})"}),
        )

    def with_running(self, **aggregates: tuple[str, str]) -> DataFrame:
        """Add running aggregates within each group, up to and including the current row.

        Each keyword maps an output column name to a ('sum' or 'min', expression) pair.
        """
        window_spec = f"OVER (PARTITION BY {self._partition} ORDER BY {self._order} ROWS UNBOUNDED PRECEDING)"
        running_aggs = {
            name: f"{function}({expr}) {window_spec}"
            for name, (function, expr) in aggregates.items()
        }
        if not self._cuts:
            return with_columns(self._rows, **running_aggs)
        combined_aggs = {
            name: _COMBINE_TEMPLATES[function].format(
                earlier=f"_earlier_{name}", within=running_aggs[name]
            )
            for name, (function, _) in aggregates.items()
        }
        return (
            self._with_earlier_slices(aggregates)
            .select(*self._rows.columns, *named_columns(**combined_aggs))
            .drop(SLICE_COLUMN)
        )
