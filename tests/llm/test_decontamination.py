"""Test benchmark overlap detection against a brute-force n-gram search."""

import random

import pytest
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    extract_words,
)
from txnrisk.llm.decontamination import BenchmarkIndex
from txnrisk.sources.tables import create_small_dataframe


def build_index(spark, items):
    return BenchmarkIndex(
        create_small_dataframe(spark, items, "item_id BIGINT, text STRING").coalesce(1)
    )


def reference_overlaps(text, items):
    words = extract_words(text, True, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = extract_words(item_text, True, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1 if ngram_size else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_empty_benchmark_keeps_all_documents(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    assert sorted_rows(
        build_index(spark, []).drop_contaminated(docs).collect()
    ) == sorted_rows(docs.collect())
