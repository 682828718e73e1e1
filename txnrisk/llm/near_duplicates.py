"""Near-duplicate detection using locality-sensitive hashing (LSH) over SetSketch registers.

1. Link exact duplicates to their lowest id and exclude them from the remaining steps.
2. Assign texts with a matching band of registers to the same LSH bucket.
3. Compare each text with one bucket centre. This connects most of each group with only one pair per member.
4. In buckets that still contain several groups, compare the cross-group pairs: directly for small buckets, and
   via `prefix_filter` for large ones. No candidate is dropped because of its bucket's size.

Each comparison first estimates the pair's similarity from the registers. Pairs that the estimate does not rule
out are then verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.sql import array_of, named_columns, with_columns
from txnrisk.llm.corpus import DOC_ID, TEXT, WHOLE_ROW, small_batches, select_texts
from txnrisk.llm.prefix_filter import find_candidate_pairs
from txnrisk.llm.set_sketch import JointLikelihood, shingle_sets, build_sketches
from txnrisk.llm.words import (
    to_byte_buffer,
    to_string_array,
    byte_sizes,
    chunk_slices,
    iter_text_chunks,
)
from txnrisk.operators.linking import connected_components
from txnrisk.operators.skew import (
    MeasuredTable,
    lookup_join,
    salt_skewed_keys,
    sparse_lookup_join,
    repartition_small_scan,
)
from txnrisk.session import run_concurrently
from txnrisk.sources.workspace import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

# The probability that a pair shares no band is 2e-6 at 80% similarity and below 1e-9 at 85%.
BANDS = 56
BAND_REGISTERS = 7
# A pair at the similarity threshold exceeds this log-likelihood ratio with probability below 1e-6.
MAX_LOG_LIKELIHOOD_RATIO = 14

SMALL_BUCKET = 8
SKETCH_ROW_BYTES = 1024

_DIGEST = f"unhex(sha2({TEXT}, 256))"
_PAIR_SCHEMA = "doc_id BIGINT, other_id BIGINT"
# Column names for each side of a pair: its id, the other side's id, its set size, and its registers or text.
_PAIR_SIDES = (
    ("doc_id", "other_id", "size", "ours"),
    ("other_id", "doc_id", "other_size", "theirs"),
)


def _compute_sketches(
    docs: DataFrame, shingle_words: int, num_registers: int
) -> DataFrame:
    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, row_bytes=SKETCH_ROW_BYTES):
            set_ids, shingles = shingle_sets(chunk["text"], shingle_words)
            sketch_bytes = build_sketches(
                set_ids, shingles, len(chunk), num_registers
            ).view(np.uint8)
            packed = to_string_array(
                sketch_bytes.ravel(), np.arange(len(chunk) + 1) * sketch_bytes.shape[1]
            ).cast(pa.binary())
            sketch_cols = {
                "n_shingles": np.bincount(set_ids, minlength=len(chunk)),
                "registers": packed,
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "digest": chunk["digest"]} | sketch_cols
            )

    schema = "doc_id BIGINT, digest BINARY, n_shingles BIGINT, registers BINARY"
    with small_batches(docs.sparkSession):
        return materialize(
            select_texts(docs, f"{_DIGEST} AS digest").mapInArrow(sketch_texts, schema),
            "sketches",
        )


def _get_bucket_members(
    sketches: DataFrame, bands: int, band_registers: int
) -> DataFrame:
    """Return the members of multi-row buckets, with `bucket_size` and their collision count over all buckets (`mates`)."""
    band_bytes = 2 * band_registers
    keys = array_of(
        f"xxhash64({band}, substring(registers, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(bands)
    )
    banded = sketches.selectExpr("doc_id", f"explode({keys}) AS bucket")
    bucket_sizes = (
        banded.groupBy("bucket")
        .agg(*named_columns(bucket_size="count(*)"))
        .filter("bucket_size > 1")
    )
    members = lookup_join(
        banded,
        MeasuredTable.store(bucket_sizes, "shared_buckets"),
        ["bucket"],
        ["doc_id"],
    )
    deduplicated = (
        members.filter("bucket_size IS NOT NULL").repartition("doc_id").distinct()
    )
    return materialize(
        with_columns(
            deduplicated, mates="sum(bucket_size - 1) OVER (PARTITION BY doc_id)"
        ),
        "members",
    )


def _select_candidates(
    docs: DataFrame, sketches: DataFrame, members: DataFrame
) -> MeasuredTable:
    """Return the sketch and text of every document that shares a bucket."""
    member_ids = MeasuredTable.store(
        members.selectExpr("doc_id", "true AS is_member").distinct(), "member_ids"
    )
    member_sketches, member_texts = (
        sparse_lookup_join(df, member_ids, ["doc_id"], ["doc_id"])
        .filter("is_member")
        .drop("is_member")
        for df in (sketches, select_texts(docs).filter("doc_id IS NOT NULL"))
    )
    joined = with_columns(member_texts, digest=_DIGEST).join(
        member_sketches, ["doc_id", "digest"]
    )
    return MeasuredTable.store(
        joined.dropDuplicates(["doc_id", "digest"]).drop("digest"), "candidates"
    )


def _pair_with_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair each text with its most frequent bucket centre, where a centre is the member with the most collisions."""
    centres = members.groupBy("bucket").agg(
        *named_columns(other_id="min_by(doc_id, struct(-mates, doc_id))")
    )
    joined = lookup_join(
        members, MeasuredTable.store(centres, "bucket_centres"), ["bucket"], ["doc_id"]
    )
    pairs = (
        joined.filter("doc_id != other_id")
        .groupBy("doc_id")
        .agg(*named_columns(other_id="mode(other_id, true)"))
    )
    return materialize(pairs, "central_pairs")


def _find_cross_group_pairs(
    members: DataFrame,
    candidates: MeasuredTable,
    groups: MeasuredTable,
    shingle_words: int,
    min_percent: int,
) -> DataFrame:
    """Return all cross-group pairs that share a bucket and could reach the similarity threshold."""
    labelled = lookup_join(
        members, groups.select("node AS doc_id", "parent"), ["doc_id"], ["bucket"]
    )
    grouped = labelled.selectExpr(
        "bucket", "bucket_size", "doc_id", "coalesce(parent, doc_id) AS group_id"
    )
    mixed_buckets = (
        grouped.groupBy("bucket")
        .agg(*named_columns(is_mixed="min(group_id) < max(group_id)"))
        .filter("is_mixed")
    )
    flagged = lookup_join(
        grouped,
        MeasuredTable.store(mixed_buckets, "mixed_buckets"),
        ["bucket"],
        ["doc_id"],
        members,
    )

    small_bucket_docs = flagged.filter(f"is_mixed AND bucket_size <= {SMALL_BUCKET}")
    member_lists = small_bucket_docs.groupBy("bucket").agg(
        *named_columns(mates="collect_list(struct(doc_id, group_id))")
    )
    direct_pairs = member_lists.selectExpr("mates", "inline(mates)").select(
        "doc_id",
        *named_columns(
            other_id="explode(filter(mates, mate -> mate.group_id < group_id).doc_id)"
        ),
    )

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            set_ids, shingles = shingle_sets(chunk["text"], shingle_words)
            yield chunk.drop_columns("text").take(set_ids).append_column(
                "shingle", pa.array(shingles.view(np.int64))
            )

    large_bucket_docs = (
        flagged.filter(f"is_mixed AND bucket_size > {SMALL_BUCKET}")
        .select("doc_id", "group_id")
        .distinct()
    )
    texts = candidates.rows.join(large_bucket_docs, "doc_id").select(
        "doc_id", "group_id", "n_shingles", "text"
    )
    schema = "doc_id BIGINT, group_id BIGINT, n_shingles BIGINT, shingle BIGINT"
    shingles = MeasuredTable.store(
        texts.mapInArrow(explode_shingles, schema), "crowded_shingles"
    )
    pairs = (
        direct_pairs.unionByName(find_candidate_pairs(shingles.rows, min_percent))
        if shingles.count
        else direct_pairs
    )
    canonical_pairs = pairs.selectExpr(
        "greatest(doc_id, other_id) AS doc_id", "least(doc_id, other_id) AS other_id"
    )
    return materialize(canonical_pairs.distinct(), "crossing_pairs")


def _with_registers(pairs: DataFrame, candidates: MeasuredTable) -> DataFrame:
    """Add both documents' set sizes to each pair, along with their registers as `ours` and `theirs`."""
    df = repartition_small_scan(pairs, splits_per_core=1)
    for join_key, other_key, size_col, value_col in _PAIR_SIDES:
        sketches = candidates.select(
            f"doc_id AS {join_key}",
            f"n_shingles AS {size_col}",
            f"registers AS {value_col}",
        )
        df = lookup_join(df, sketches, [join_key], [other_key], pairs)
    return df


def _with_texts(pairs: MeasuredTable, candidates: MeasuredTable) -> DataFrame:
    """Add both documents' set sizes and texts. Texts are large, so they are filtered at the scan and never broadcast."""
    df = pairs.rows
    for join_key, other_key, size_col, value_col in _PAIR_SIDES:
        texts = candidates.rows.selectExpr(
            f"doc_id AS {join_key}", f"n_shingles AS {size_col}", f"text AS {value_col}"
        )
        if pairs.is_small:
            texts = texts.join(
                F.broadcast(pairs.rows.select(join_key)), join_key, "left_semi"
            )
        df, texts, salted_keys = salt_skewed_keys(
            df, texts, [join_key], [other_key], pairs.rows
        )
        df = df.join(texts, salted_keys, "left").drop("_salt")
    return df


def _build_similarity_edges(
    pairs: DataFrame, candidates: MeasuredTable, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return `node`/`parent` edges for the materialised pairs that meet the similarity threshold."""

    def filter_by_estimate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sketches = [
                to_byte_buffer(batch[side])[0].view("<u2").reshape(len(batch), -1)
                for side in ("ours", "theirs")
            ]
            joint = JointLikelihood(
                *sketches, batch["size"].to_numpy(), batch["other_size"].to_numpy()
            )
            similarity = joint.estimate()
            log_ratio = joint.log_likelihood(similarity) - joint.log_likelihood(
                np.maximum(similarity, min_percent / 100)
            )
            yield batch.select(["doc_id", "other_id"]).filter(
                log_ratio <= MAX_LOG_LIKELIHOOD_RATIO
            )

    def filter_by_exact_jaccard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(
                byte_sizes(batch["ours"]) + byte_sizes(batch["theirs"])
            ):
                chunk = batch[row_slice]
                interleaved_indices = np.arange(2 * len(chunk)).reshape(2, -1).T.ravel()
                texts = pa.concat_arrays([chunk["ours"], chunk["theirs"]]).take(
                    interleaved_indices
                )
                union_sizes = np.bincount(
                    shingle_sets(texts, shingle_words, texts_per_set=2)[0],
                    minlength=len(chunk),
                )
                intersection_sizes = (
                    chunk["size"].to_numpy()
                    + chunk["other_size"].to_numpy()
                    - union_sizes
                )
                yield chunk.select(["doc_id", "other_id"]).filter(
                    100 * intersection_sizes >= min_percent * union_sizes
                )

    size_filter = (
        f"100 * least(size, other_size) >= {min_percent} * greatest(size, other_size)"
    )
    likely_pairs = (
        _with_registers(pairs, candidates)
        .filter(size_filter)
        .mapInArrow(filter_by_estimate, _PAIR_SCHEMA)
    )
    text_pairs = _with_texts(
        MeasuredTable.store(likely_pairs, "likely_pairs"), candidates
    )
    return text_pairs.mapInArrow(filter_by_exact_jaccard, _PAIR_SCHEMA).toDF(
        "node", "parent"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity_percent: int = MIN_SIMILARITY_PERCENT,
    bands: int = BANDS,
    band_registers: int = BAND_REGISTERS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the lowest id in the connected component) and `kept` per row.

    Two documents are linked if the Jaccard similarity of their word shingle sets, after ASCII lowercasing, is
    at least `min_similarity_percent`. Every link is verified on the full sets. A link is missed only if the pair
    shares no band or its sketches underestimate the similarity; the default bands suit thresholds of 80% and above.

    Null or empty texts have no shingles and are never linked, and long texts are not truncated. Rows with a null
    id are never linked, have no component and are kept. Rows that share an id count as one document with the links
    of all their texts, and each produces an output row. Other columns are ignored. Empty input gives empty output.
    """
    if (
        min(shingle_words, bands, band_registers) < 1
        or not 0 < min_similarity_percent <= 100
    ):
        raise ValueError(
            "Shingles and bands need a positive size, and the similarity must lie in (0, 100]"
        )
    sketches = _compute_sketches(docs, shingle_words, bands * band_registers)
    linkable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    duplicate_digests = (
        linkable.groupBy("digest")
        .agg(*named_columns(parent="min(doc_id)", last="max(doc_id)"))
        .filter("parent < last")
    )
    flagged = lookup_join(
        linkable,
        MeasuredTable.store(duplicate_digests.drop("last"), "copied_texts"),
        ["digest"],
        ["doc_id"],
    )
    exact_edges = flagged.filter("parent < doc_id").selectExpr(
        "doc_id AS node", "parent"
    )

    members = _get_bucket_members(
        flagged.filter("parent IS NULL OR parent = doc_id"), bands, band_registers
    )
    candidates, central_pairs = run_concurrently(
        docs.sparkSession,
        lambda: _select_candidates(docs, linkable, members),
        lambda: _pair_with_bucket_centres(members),
    )
    params = (shingle_words, min_similarity_percent)
    with small_batches(docs.sparkSession):
        groups = connected_components(
            _build_similarity_edges(central_pairs, candidates, *params)
        )
        cross_edges = _build_similarity_edges(
            _find_cross_group_pairs(members, candidates, groups, *params),
            candidates,
            *params,
        )
        components = connected_components(
            groups.rows.unionByName(cross_edges).unionByName(exact_edges)
        )

    shingle_counts = sketches.select("doc_id", "digest", "n_shingles")
    return lookup_join(
        shingle_counts,
        components.select("node AS doc_id", "parent"),
        ["doc_id"],
        ["digest"],
    ).select(
        "doc_id",
        "n_shingles",
        *named_columns(component_id="coalesce(parent, doc_id)", kept="parent IS NULL"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the row with the lowest id in each group from `near_duplicate_groups`, with its columns unchanged.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, min_similarity_percent).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = groups.groupBy("doc_id").agg(
        *named_columns(kept="bool_and(kept)", copies="count(*)")
    )
    duplicate_ids = MeasuredTable.store(
        id_stats.filter("NOT kept OR copies > 1").drop("copies"), "duplicate_ids"
    )
    keyed_docs = docs.selectExpr(
        WHOLE_ROW, f"{DOC_ID} AS doc_id", f"hash({TEXT}) AS text_tag"
    )
    flagged = sparse_lookup_join(keyed_docs, duplicate_ids, ["doc_id"], ["text_tag"])
    unique_docs = flagged.filter("kept IS NULL").select("whole_row.*")
    if duplicate_ids.rows.filter("kept").isEmpty():
        return unique_docs
    first_row_agg = named_columns(
        whole_row="min_by(whole_row, struct(whole_row.text, to_json(whole_row)))"
    )
    return unique_docs.union(
        flagged.filter("kept")
        .groupBy("doc_id")
        .agg(*first_row_agg)
        .select("whole_row.*")
    )
