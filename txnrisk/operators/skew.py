"""Skew handling that keeps task size independent of key frequency: sampling, broadcast checks and salted joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from txnrisk.functions.sql import named_columns, quote, with_columns
from txnrisk.operators.key_filter import split_by_bloom_filter
from txnrisk.sources.schemas import get_columns_of_type
from txnrisk.sources.workspace import materialize

BROADCAST_LIMIT_BYTES = 48 * 2**20

# The slice size is the maximum number of rows per key that a task should process.
# Smaller groups are not worth splitting.
MIN_GROUP_ROWS = 24_000
MIN_SLICE_ROWS = 4000
MAX_SLICE_ROWS = 2_000_000
MAX_SLICES = 65_536
SLICES_PER_CORE = 64
SAMPLES_PER_SLICE = 16


def _total_bytes_expr(df: DataFrame) -> str:
    """Build an aggregate expression for the size in bytes of a table of scalars and numeric arrays."""
    size_exprs = [f"{8 * len(df.columns) + 16}L"]
    size_exprs += [
        f"coalesce(octet_length({quote(name)}), 0)"
        for name in get_columns_of_type(df, (StringType, BinaryType))
    ]
    size_exprs += [
        f"8 * coalesce(array_size({quote(name)}), 0)"
        for name in get_columns_of_type(df, ArrayType)
    ]
    return f"coalesce(sum({' + '.join(size_exprs)}), 0)"


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a table of scalars and numeric arrays and return whether it is small enough to broadcast."""
    return df.selectExpr(_total_bytes_expr(df)).first()[0] <= BROADCAST_LIMIT_BYTES


@dataclass(frozen=True)
class MeasuredTable:
    """A materialized table with its row count and size in bytes."""

    rows: DataFrame
    count: int
    total_bytes: int

    @classmethod
    def store(cls, df: DataFrame, label: str) -> MeasuredTable:
        """Materialize the DataFrame in the work directory and compute its size statistics."""
        materialized_df = materialize(df, label)
        # An `Observation` would avoid this scan, but leaves the session unable to serialise fitted MLlib models.
        return cls(
            materialized_df,
            *materialized_df.selectExpr(
                "count(*)", _total_bytes_expr(materialized_df)
            ).first(),
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.total_bytes <= BROADCAST_LIMIT_BYTES

    @property
    def has_small_partitions(self) -> bool:
        """Whether each partition fits in a task's memory when the table is shuffled on distinct keys."""
        num_partitions = self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        return (
            num_partitions.isdigit()
            and self.total_bytes <= BROADCAST_LIMIT_BYTES * int(num_partitions)
        )

    def select(self, *expressions: str) -> MeasuredTable:
        """Select and optionally rename columns, keeping the original size as an upper bound."""
        return replace(self, rows=self.rows.selectExpr(*expressions))


def repartition_small_scan(df: DataFrame, splits_per_core: int = 2) -> DataFrame:
    """Repartition a scan with too few splits across all cores before expensive per-row work.

    Large scans are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if df.rdd.getNumPartitions() < splits_per_core * num_cores
        else df
    )


def sample_for_slices(df: DataFrame) -> tuple[DataFrame, float] | None:
    """Sample about `SAMPLES_PER_SLICE` rows per slice for skew detection.

    Return the sample and the sampled row count above which a group is skewed, or None for a small table.
    Slices grow with the input once there are `MAX_SLICES` of them, which bounds the sample size.
    """
    row_count = df.count()
    if row_count <= MIN_GROUP_ROWS:
        return None
    target_slice_rows = row_count / (
        SLICES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    slice_rows = max(
        min(target_slice_rows, MAX_SLICE_ROWS), MIN_SLICE_ROWS, row_count / MAX_SLICES
    )
    fraction = SAMPLES_PER_SLICE / slice_rows
    return df.sample(fraction=fraction, seed=0), fraction * max(
        slice_rows, MIN_GROUP_ROWS
    )


def _estimate_salt_counts(key_hashes_df: DataFrame) -> DataFrame | None:
    """Return up to `MAX_SLICES` skewed `_key_hash` values with their salt counts (`_salts`), or None if none is skewed."""
    if (sample_result := sample_for_slices(key_hashes_df)) is None:
        return None
    sample_df, skew_threshold = sample_result
    skewed_keys_df = (
        sample_df.groupBy("_key_hash")
        .count()
        .filter(F.col("count") > skew_threshold)
        .orderBy(F.desc("count"))
    )
    salt_counts_df = skewed_keys_df.limit(MAX_SLICES).select(
        "_key_hash", *named_columns(_salts=f"int(ceil(count / {SAMPLES_PER_SLICE}))")
    )
    salt_table = MeasuredTable.store(salt_counts_df, "salts")
    return salt_table.rows if salt_table.count else None


def salt_skewed_keys(
    df: DataFrame,
    lookup_table: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    keys_df: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a shuffle join and the join keys, adding `_salt` if sampling detects skewed keys."""
    key_hash_expr = f"xxhash64({', '.join(map(quote, on))})"
    salt_counts_df = _estimate_salt_counts(
        (df if keys_df is None else keys_df).select(
            *named_columns(_key_hash=key_hash_expr)
        )
    )
    if salt_counts_df is None:
        return df, lookup_table, list(on)

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = with_columns(side_df, _key_hash=key_hash_expr).join(
            F.broadcast(salt_counts_df), "_key_hash", "left"
        )
        return with_columns(joined_df, _salt=salt_expr).drop("_key_hash", "_salts")

    left_df = add_salt(
        df, f"pmod(hash({', '.join(map(quote, salt_by))}), coalesce(_salts, 1))"
    )
    return (
        left_df,
        add_salt(lookup_table, "explode(sequence(0, coalesce(_salts, 1) - 1))"),
        [*on, "_salt"],
    )


def lookup_join(
    df: DataFrame,
    lookup_table: DataFrame | MeasuredTable,
    on: Sequence[str],
    salt_by: Sequence[str],
    keys_df: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Left-join a materialized lookup table with few rows per key, handling key skew in `df`.

    The lookup table is broadcast if its measured size allows. Otherwise each skewed key, including
    null, is salted by hashing the `salt_by` columns, and only those keys' lookup rows are replicated.
    Pass `keys_df` to detect skew from a source that has the same keys as `df` but is cheaper to scan.
    With `hashed`, a shuffle hash join holds each lookup partition in memory instead of sorting both sides.
    """
    if isinstance(lookup_table, MeasuredTable):
        lookup_table, can_broadcast = lookup_table.rows, lookup_table.is_small
    else:
        can_broadcast = fits_broadcast(lookup_table)
    if can_broadcast:
        return df.join(F.broadcast(lookup_table), list(on), "left")
    df, lookup_table, on = salt_skewed_keys(df, lookup_table, on, salt_by, keys_df)
    return df.join(
        lookup_table.hint("shuffle_hash") if hashed else lookup_table, on, "left"
    ).drop("_salt")


def sparse_lookup_join(
    df: DataFrame,
    lookup_table: MeasuredTable,
    on: Sequence[str],
    salt_by: Sequence[str],
) -> DataFrame:
    """Run a `lookup_join` suited to wide rows with a low match rate.

    If the lookup table is too large to broadcast, a Bloom filter on its keys lets most unmatched rows skip the shuffle.
    This requires a second scan, so `df` must be deterministic.
    """
    if lookup_table.is_small:
        return lookup_join(df, lookup_table, on, salt_by)
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, lookup_table.rows.select(*on), lookup_table.count
    )
    return lookup_join(candidates_df, lookup_table, on, salt_by, df).unionByName(
        unmatched_df, allowMissingColumns=True
    )
