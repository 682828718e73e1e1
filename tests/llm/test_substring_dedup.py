"""Test substring deduplication against a brute-force index of all word windows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    random_text,
    extract_words,
)
from txnrisk.llm import substring_dedup
from txnrisk.llm.substring_dedup import remove_repeated_passages
from txnrisk.llm.words import CASE_SENSITIVE_MAP, TokenizedTexts


def reference_removals(rows, width):
    def sliding_windows(doc_id, words):
        return [
            ((doc_id, start), tuple(words[start : start + width]))
            for start in range(len(words) - width + 1)
        ]

    docs = [(doc_id, extract_words(text)) for doc_id, text in rows]
    first_seen = {}
    for position, window in sorted(
        entry
        for doc_id, words in docs
        if doc_id is not None
        for entry in sliding_windows(doc_id, words)
    ):
        first_seen.setdefault(window, position)
    for doc_id, words in docs:
        duplicate_starts = [
            position[1]
            for position, window in sliding_windows(doc_id, words)
            if doc_id is not None and first_seen[window] < position
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize(
    ("width", "bucket_bytes"),
    [(20, substring_dedup.BUCKET_BYTES), (20, 20_000), (3, 20_000)],
)
def test_removed_passages_match_reference(spark, width, bucket_bytes):
    rng = random.Random(3)
    passage = random_text(70, "passage").split()
    rows = [
        (500, "la " * 90),
        (501, "tick tock " * 40),
        (502, " ".join(rng.choices("ab", k=4000))),
    ]
    for i in range(300):
        excerpt = "\n".join(passage[rng.randrange(30) :][: rng.randrange(15, 45)])
        excerpt = excerpt if i % 50 else excerpt.upper()
        rows.append(
            (i * 7 % 300, f"{random_text(i % 25, i)}  {excerpt} {random_text(9, -i)}")
        )
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), width, False, bucket_bytes
    )
    assert sorted_rows(result_df.drop("removed").collect()) == sorted_rows(
        reference_removals(rows + EDGE_CASE_ROWS, width)
    )


def test_hot_phrase_windows_are_spread_across_keys():
    texts = [
        f"{random_text(20, i)} {random_text(12, 'hot')} {random_text(20, -i)}"
        for i in range(200)
    ]
    words = TokenizedTexts.split(pa.array(texts), CASE_SENSITIVE_MAP)
    keys, counts = np.unique(
        substring_dedup._super_kmers(words, 20, np.empty(0, np.uint32))[2],
        return_counts=True,
    )
    rebalanced_counts = np.unique(
        substring_dedup._super_kmers(words, 20, keys[counts > 5])[2], return_counts=True
    )[1]
    assert counts.max() > 100 and rebalanced_counts.max() <= 5


def test_preserves_whitespace_around_removed_passage(spark):
    docs_df = make_documents_df(
        spark, [(1, " a b c\n"), (2, "X\n\na\tb  c Y\nZ a b c")]
    )
    first, second = (
        remove_repeated_passages(docs_df, window_words=3).orderBy("doc_id").collect()
    )
    assert (first.text, second.text, second.removed) == (
        " a b c\n",
        "X\n\nY\nZ ",
        [(1, 4), (6, 9)],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
