"""Prefix filtering: exact candidate generation for groups too large for an all-pairs comparison.

Shingles are ordered from rare to common. Two sets can only overlap from their first shared shingle onwards, so a
similar pair must share a shingle in the prefix of both sets (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008). The prefix of a heavily edited copy holds only its own edits, so it yields no pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnrisk.functions.sql import named_columns, with_columns
from txnrisk.operators.skew import MeasuredTable, lookup_join
from txnrisk.sources.workspace import materialize

BLOCK_DOCUMENTS = 2000


def _select_prefix_shingles(shingles: DataFrame, min_percent: int) -> DataFrame:
    """Return the shingles that could be a similar pair's first match, with the resulting upper bound on `overlap`."""
    frequencies = (
        shingles.groupBy("shingle")
        .agg(*named_columns(frequency="count(*)"))
        .filter("frequency > 1")
    )
    joined = lookup_join(
        shingles,
        MeasuredTable.store(frequencies, "shingle_frequencies"),
        ["shingle"],
        ["doc_id"],
    )
    max_overlap = "bigint(row_number() OVER (PARTITION BY doc_id ORDER BY frequency DESC, shingle DESC))"
    ranked = with_columns(joined.filter("frequency IS NOT NULL"), overlap=max_overlap)
    return materialize(
        ranked.filter(f"100 * overlap >= {min_percent} * n_shingles").drop("frequency"),
        "front_shingles",
    )


def find_candidate_pairs(shingles: DataFrame, min_percent: int) -> DataFrame:
    """Return every cross-group pair (`doc_id`, `other_id`) whose similarity could reach `min_percent`.

    `shingles` is a materialised table with `doc_id`, `group_id`, `n_shingles` and one row per `shingle`. The result
    may contain duplicate pairs. Members of a shingle's largest group are never paired with each other.
    """
    prefixes = _select_prefix_shingles(shingles, min_percent)
    group_stats = prefixes.groupBy("shingle", "group_id").agg(
        *named_columns(members="count(*)", smallest="min(n_shingles)")
    )
    shingle_stats = group_stats.groupBy("shingle").agg(
        *named_columns(
            groups="count(*)",
            largest_group="max_by(group_id, struct(members, group_id))",
            smallest="min(smallest)",
            blocks=f"ceil(sum(members) / {BLOCK_DOCUMENTS})",
        )
    )
    cross_group_shingles = MeasuredTable.store(
        shingle_stats.filter("groups > 1"), "contested_shingles"
    )

    def meets_min_overlap(overlap: str, other_size: str) -> str:
        return f"{100 + min_percent} * {overlap} >= {min_percent} * (n_shingles + {other_size})"

    entries = lookup_join(
        prefixes, cross_group_shingles, ["shingle"], ["doc_id"]
    ).filter(meets_min_overlap("overlap", "smallest"))
    replicated = with_columns(
        entries.filter("group_id != largest_group"),
        block="explode(sequence(0L, blocks - 1))",
    )
    salted = entries.select(
        "shingle",
        *named_columns(
            block="pmod(xxhash64(doc_id), blocks)",
            other_id="doc_id",
            other_group="group_id",
            other_size="n_shingles",
            other_overlap="overlap",
        ),
    )
    pairs = replicated.join(salted, ["shingle", "block"]).filter(
        "group_id != other_group"
    )
    return pairs.filter(
        meets_min_overlap("least(overlap, other_overlap)", "other_size")
    ).select("doc_id", "other_id")
