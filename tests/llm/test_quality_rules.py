"""Test text statistics against a brute-force reference, and the cutoffs' bound on the false rejection rate."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    make_labels_df,
    random_text,
    extract_words,
)
from txnrisk.llm.quality_rules import (
    BASE_COUNTS,
    Rule,
    apply_quality_rules,
    binomial_p_value,
    select_cutoffs,
    text_statistics,
)
from txnrisk.sources.tables import create_small_dataframe


def reference_counts(text):
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_counts_match_brute_force_without_python_udfs(spark):
    rng, fragments = random.Random(1), [
        "a",
        "b",
        "a b",
        "é#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\xa0",
    ]
    rows = EDGE_CASE_ROWS + [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(300)
    ]
    stats_df = text_statistics(make_documents_df(spark, rows).repartition(2))
    actual = stats_df.select("doc_id", *BASE_COUNTS, "base_failed").collect()
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert not any(
        keyword in stats_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )


def test_p_values_are_exact(spark):
    cases = [(0, 5), (0, 90), (3, 200), (21, 500), (24, 500), (25, 500), (130, 3000)]
    df = create_small_dataframe(spark, cases, "events BIGINT, trials BIGINT")
    for events, trials, actual in df.selectExpr(
        "*", binomial_p_value("events", "trials", 0.05)
    ).collect():
        exact_cdf = Fraction(
            sum(math.comb(trials, k) * 19 ** (trials - k) for k in range(events + 1)),
            20**trials,
        )
        assert actual == pytest.approx(
            float(exact_cdf) if events < trials / 20 else 1, rel=1e-9
        )


def test_false_rejection_rate_is_bounded_per_stratum(spark):
    # The signal is uniform for good documents, so a cutoff c has a false rejection rate of 1 - c. Low-quality
    # documents are the majority, which biases selection towards the strictest cutoff that passes.
    signal_expr = "pmod(xxhash64(id), 100000) / 100000 AS signal"
    stats_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "id % 20 AS stratum", signal_expr, "false AS base_failed"
    )
    labels_df = stats_df.selectExpr("doc_id", "int(doc_id % 3 = 0) AS label")
    cutoff_rows = select_cutoffs(
        stats_df, labels_df, [Rule("noise", "signal", 1.0, 0.9)]
    ).collect()
    assert len(cutoff_rows) == 20 and all(
        0.95 < row.cutoffs[0] < 0.99 and row.p_value <= 0.05 / 20 for row in cutoff_rows
    )


def test_rules_apply_only_to_strata_with_validated_cutoffs(spark):
    clean_text, boundary_text = random_text(60, 0), "#" * 6 + random_text(60, 0)
    rows = [(i, random_text(60, i)) for i in range(110)]
    rows += [
        (200, clean_text.replace(" ", "### ")),
        (201, clean_text.upper()),
        (202, boundary_text),
        (-20, clean_text.upper()),
    ]
    docs = make_documents_df(
        spark, rows + EDGE_CASE_ROWS, lang="IF(doc_id >= 10, 'many', NULL)"
    )
    results = apply_quality_rules(
        docs, make_labels_df(spark, [(i, 1) for i in range(110)])
    ).collect()
    results_by_id = {
        row.doc_id: (row.kept, row.step, row.broken_rules) for row in results
    }
    assert len(results) == len(rows + EDGE_CASE_ROWS) and all(
        results_by_id[i][0] for i in range(110)
    )
    assert [results_by_id[i] for i in (200, 201, 202)] == [
        (False, 20, "symbols"),
        (False, 20, "capitals"),
        (True, 20, ""),
    ]
    assert (results_by_id[-20], results_by_id[-1]) == (
        (True, None, ""),
        (False, None, ""),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_quality_rules(
            make_documents_df(spark, []), make_labels_df(spark, [])
        ).collect()
        == []
    )
