"""Test SetSketch, and check near-duplicate groups against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    sorted_rows,
    random_text,
    extract_words,
)
from txnrisk.llm import prefix_filter
from txnrisk.llm.near_duplicates import near_duplicate_groups
from txnrisk.llm.set_sketch import JointLikelihood, merge_sketches, build_sketches
from txnrisk.llm.words import mix64
from txnrisk.sources.tables import create_small_dataframe


def sketch_range(start, stop):
    elements = mix64(np.arange(start, stop, dtype=np.uint64) + 1)
    return build_sketches(np.zeros(len(elements), int), elements, 1, 4096)


def extract_shingles(text, shingle_size):
    words = extract_words(text, lower_case=True)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def is_similar(left, right):
    return bool(left) and 100 * len(left & right) >= 80 * (
        len(left) + len(right) - len(left & right)
    )


def reference_groups(rows, shingle_size):
    shingle_sets, roots = [
        (doc_id, extract_shingles(text, shingle_size)) for doc_id, text in rows
    ], {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and roots[left_id] != roots[right_id]
            and is_similar(left, right)
        ):
            min_root, max_root = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return sorted_rows(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def test_merged_sketches_equal_sketch_of_union():
    assert (
        merge_sketches(sketch_range(0, 3), sketch_range(2, 9000))
        == sketch_range(0, 9000)
    ).all()


@pytest.mark.parametrize(
    ("size", "shift"), [(9, 1), (1000, 0), (1000, 100), (1000, 700), (50_000, 50_000)]
)
def test_register_collision_rate_and_estimate_approximate_jaccard_similarity(
    size, shift
):
    left = sketch_range(0, size)
    right = sketch_range(shift, size + shift)
    similarity = (size - shift) / (size + shift)
    assert (left == right).mean() == pytest.approx(similarity, abs=0.025)
    estimate = JointLikelihood(
        left, right, np.array([size]), np.array([size])
    ).estimate()
    assert estimate == pytest.approx([similarity], abs=0.025)


def test_groups_match_brute_force_for_dense_clusters_chains_and_threshold_cases(spark):
    base_text = random_text(100, "base")
    chain = [random_text(100, "chain")]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 5, step))
    texts = (
        [replace_random_words(base_text, i % 9, i) for i in range(250)]
        + chain
        + [random_text(40, i) for i in range(20)]
    )
    texts += [
        "a b c d e f",
        "A  b\nc d e",
        "p q r s t",
        "p q r s",
        "SOLO",
        "ÉTÉ",
        "été",
    ]
    rows = [((i * 7919) % 1000, text) for i, text in enumerate(texts)] + EDGE_CASE_ROWS
    expected = reference_groups(rows, 2)
    assert (
        sorted_rows(
            near_duplicate_groups(
                make_documents_df(spark, rows), shingle_words=2
            ).collect()
        )
        == expected
    )
    assert 50 < sum(row[-1] for row in expected) < 200


def test_prefix_filter_prunes_candidates_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(prefix_filter, "BLOCK_DOCUMENTS", 10)
    shingle_sets = [
        extract_shingles(
            replace_random_words(random_text(60 + i % 7, "base"), i % 8, i), 2
        )
        for i in range(120)
    ]
    group_ids = [0 if i % 8 < 2 else i for i in range(120)]
    rows = [
        (i, group_ids[i], len(shingles), hash(shingle))
        for i, shingles in enumerate(shingle_sets)
        for shingle in shingles
    ]
    shingles_df = create_small_dataframe(
        spark, rows, "doc_id BIGINT, group_id BIGINT, n_shingles BIGINT, shingle BIGINT"
    )
    candidates = {
        tuple(sorted(pair))
        for pair in prefix_filter.find_candidate_pairs(shingles_df, 80).collect()
    }
    cross_group_pairs = [
        (a, b) for a, b in combinations(range(120), 2) if group_ids[a] != group_ids[b]
    ]
    assert (
        {
            (a, b)
            for a, b in cross_group_pairs
            if is_similar(shingle_sets[a], shingle_sets[b])
        }
        <= candidates
        <= set(cross_group_pairs)
    )
    assert 0 < len(candidates) < len(cross_group_pairs) / 2
