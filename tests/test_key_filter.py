"""Test that the Bloom filter has no false negatives and lets most unmatched rows skip the shuffle."""

import pytest

from txnrisk.operators import key_filter
from txnrisk.operators.key_filter import split_by_bloom_filter


@pytest.mark.parametrize(
    ("max_blocks", "false_share"), [(key_filter.MAX_BLOCKS, 0.015), (6, 0.3), (1, 1.0)]
)
def test_split_emits_each_row_once_with_no_false_negatives(
    spark, monkeypatch, max_blocks, false_share
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    keys_df = spark.range(0, 20_000, 10).selectExpr("int(id) AS id")
    splits = split_by_bloom_filter(
        spark.range(20_000).union(spark.range(2**40, 2**40 + 1)), keys_df, 2000
    )
    assert all(df.columns == ["id"] for df in splits)
    candidate_ids, unmatched_ids = (df.toArrow()["id"].to_pylist() for df in splits)
    assert sorted(candidate_ids + unmatched_ids) == [*range(20_000), 2**40]
    assert set(range(0, 20_000, 10)) <= set(candidate_ids)
    assert len(candidate_ids) - 2000 <= false_share * 18_001


def test_empty_key_set_rejects_all_rows_without_shuffle(spark, capsys):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100), spark.range(0), 0
    )
    unmatched_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert (candidates_df.count(), unmatched_df.count()) == (0, 100)
