"""Test that copy counts follow a Poisson distribution and source proportions match their weights."""

import math
from collections import Counter

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, sorted_rows
from txnrisk.functions.draws import DEFAULT_SEED, random_fraction
from txnrisk.llm import mixing
from txnrisk.llm.mixing import mix_sources, restore_shuffle_keys


def poisson_quantile(rate, probability):
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_copy_counts_match_poisson_quantiles_and_source_weights(spark):
    source_expr = "CASE WHEN doc_id = 0 THEN 'tiny' WHEN doc_id < 200 THEN 'unlisted' WHEN doc_id % 4 > 0 THEN 'hot' END"
    docs = make_documents_df(
        spark, [(i, "abc") for i in range(4200)], source=source_expr
    )
    weights = {"hot": 1, None: 2, "tiny": 1}
    mixed_rows = mix_sources(docs, weights | {"absent": 9}).collect()
    rates = {"hot": 1050 / 3000, None: 2100 / 1000, "tiny": 1050}
    draws = docs.selectExpr(
        "doc_id", "source", random_fraction(DEFAULT_SEED, "mix count", "doc_id")
    ).collect()
    expected = {
        doc_id: poisson_quantile(rates[source], draw)
        for doc_id, source, draw in draws
        if source in rates
    }
    assert Counter(row.doc_id for row in mixed_rows) == Counter(expected)
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"hot": 1050, None: 2100, "tiny": 1050}, rel=0.1
    )
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        {row.shuffle_key for row in mixed_rows}
    )
    assert (
        400
        < sum(row.source == "tiny" for row in mixed_rows[: len(mixed_rows) // 2])
        < 650
    )


def test_block_replication_matches_local_replication(spark, monkeypatch):
    docs = make_documents_df(
        spark,
        [(i, "abc") for i in range(3000)],
        source="IF(doc_id = 0, 'tiny', 'large')",
    )
    monkeypatch.setattr(mixing, "MAX_LOCAL_RATE", 10**9)
    expected = mix_sources(docs, {"tiny": 1, "large": 1}).collect()
    monkeypatch.setattr(mixing, "MAX_LOCAL_RATE", 8)
    monkeypatch.setattr(mixing, "BLOCK_BYTES", 2000)
    mixed_df = mix_sources(docs, {"tiny": 1, "large": 1})
    assert (
        mixed_df.collect() == expected
        and sum(row.doc_id == 0 for row in expected) > mixing.MAX_LOCAL_COPIES
    )
    expected_keys = [(row.doc_id, row.text, row.shuffle_key) for row in expected]
    assert sorted_rows(restore_shuffle_keys(mixed_df).collect()) == sorted_rows(
        expected_keys
    )


def test_skewed_document_copies_are_spread_across_partitions(spark):
    df = spark.range(3).selectExpr(
        "id AS identity", "100000L AS copy_bytes", "array(0L, 2L, 99998L)[id] AS copies"
    )
    blocks_df = mixing._split_into_copy_blocks(df, "copies > 8", df).selectExpr(
        "spark_partition_id() AS task", "copies"
    )
    copies_per_task = [
        copies for _, copies in blocks_df.groupBy("task").sum("copies").collect()
    ]
    assert sum(copies_per_task) == 100_000 and max(copies_per_task) < 33_000


def test_handles_duplicates_and_empty_input_and_rejects_negative_weights(spark):
    copies = Counter(
        row.copy_no
        for row in mix_sources(
            make_documents_df(spark, [EDGE_CASE_ROWS[6]] * 2), epochs=5
        ).collect()
    )
    assert set(copies.values()) == {2}
    assert mix_sources(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(make_documents_df(spark, []), {"a": -1})
