"""Test unigram scores against a brute-force reference, and the maximum-entropy model's score adjustments."""

import math
import random
import tracemalloc
from collections import Counter
from dataclasses import replace
from itertools import batched, product
from string import printable
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, list_intermediate_tables
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    extract_words,
)
from txnrisk.llm import language_model, max_entropy, word_contexts
from txnrisk.llm.language_model import LanguageModel
from txnrisk.llm.max_entropy import (
    BRANCHING_FACTOR,
    NUM_CLASSES,
    NUM_FREQUENT_WORDS,
    ClassModel,
    WordClasses,
)
from txnrisk.llm.words import LOWER_CASE_MAP, TokenizedTexts


def generate_markov_text(num_words, seed):
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng, state = random.Random(seed), seed
    return " ".join(
        f"W{(state := (state + rng.choice([1, 2])) % 40)}" for _ in range(num_words)
    )


def tokenize(text):
    return [*extract_words(text, lower_case=True), None]


def test_next_class_probabilities_sum_to_one():
    frequent_words = [f"w{i}".encode() for i in range(NUM_FREQUENT_WORDS)]
    classes = WordClasses.of(pa.array(frequent_words))
    rng = np.random.default_rng(0)
    candidates = frequent_words + [
        bytes([first, last]) for first in range(128, 256) for last in range(128, 256)
    ]
    words = TokenizedTexts.split(pa.array(candidates), LOWER_CASE_MAP)
    class_ids, first_indices = np.unique(
        classes.classify(words, words.hashes()), return_index=True
    )
    model = ClassModel(classes, rng.uniform(1, 9, NUM_CLASSES))
    model.weights += rng.normal(size=model.weights.shape)
    texts = [b"w1 w2", *(b"w1 w2 " + candidates[i] for i in first_indices)]
    prefix_score, *full_scores = model.log10_factors(
        TokenizedTexts.split(pa.array(texts), LOWER_CASE_MAP)
    )
    assert len(class_ids) == NUM_CLASSES and (
        10 ** (full_scores - prefix_score) * model.masses
    ).sum() == pytest.approx(1, abs=1e-4)


def test_base_scores_match_reference_and_model_learns_word_order(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_COMMON_WORDS", 50)
    train_rows = [
        (i, generate_markov_text(200, i)) for i in range(200)
    ] + EDGE_CASE_ROWS
    unseen_text = generate_markov_text(200, 999)
    rows = [
        (500, unseen_text),
        (501, " ".join(reversed(unseen_text.split()))),
        (502, "new NEW w1"),
    ] + EDGE_CASE_ROWS
    model = LanguageModel.fit(make_documents_df(spark, train_rows), mixing_steps=2)
    results = model.score(make_documents_df(spark, rows)).collect()

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            repr(doc_id),
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 0.1) / total) for count in freqs),
        )
        for doc_id, freqs in (
            (doc_id, [counts[token] for token in tokenize(text)])
            for doc_id, text in rows
        )
    ]
    actual = sorted(
        (repr(row.doc_id), row.n_tokens, row.n_known, row.base_score) for row in results
    )
    assert model.train_tokens == counts.total() and actual == list(
        map(pytest.approx, sorted(expected))
    )
    scores = {row.doc_id: row for row in results}
    assert (
        scores[500].perplexity < 4
        and scores[501].score < scores[501].base_score < scores[500].score
    )


@pytest.mark.parametrize(
    "pattern", ["{filler} {cue} {answer}", "{cue} {filler} {answer}"]
)
def test_distinguishes_context_words_in_same_class(spark, pattern):
    # Fillers are unique, so trigrams carry no signal, and the cues are too rare to get their own classes.
    def make_text(filler, cue, answer):
        return pattern.format(
            filler=f"f{filler}f", cue=f"q{cue}q", answer=["yes", "no"][answer % 2]
        )

    frequent_text = " ".join(f"w{i}" for i in range(NUM_FREQUENT_WORDS))
    train_texts = [frequent_text] * 101 + [make_text(i, i % 20, i) for i in range(2000)]
    model = LanguageModel.fit(
        make_documents_df(spark, list(enumerate(train_texts))), mixing_steps=1
    )
    texts = [
        make_text("new", cue, cue + is_wrong)
        for cue in range(20)
        for is_wrong in (0, 1)
    ]
    scores = np.array(
        [
            row.score
            for row in sorted(
                model.score(make_documents_df(spark, list(enumerate(texts)))).collect()
            )
        ]
    )
    assert (scores[::2] - scores[1::2]).min() > 0.5


def test_model_capacity_scales_with_corpus_to_distinguish_trigrams(spark):
    # The answer is only predictable from both preceding words, and there are 90,000 such pairs.
    answers = np.random.default_rng(0).integers(2, size=(300, 300))

    def make_text(first_id, is_wrong=0):
        return " ".join(
            f"a{first_id}a b{i}b {['yes', 'no'][bit ^ is_wrong]}"
            for i, bit in enumerate(answers[first_id])
        )

    model = LanguageModel.fit(
        make_documents_df(spark, [(i, make_text(i % 300)) for i in range(2400)]),
        mixing_steps=1,
    )
    trigrams = [
        words
        for is_wrong in (0, 1)
        for i in (7, 250)
        for words in batched(make_text(i, is_wrong).split(), 3)
    ]
    rows = [(i, " ".join(words)) for i, words in enumerate(trigrams)]
    correct_scores, wrong_scores = np.reshape(
        [
            row.score
            for row in sorted(model.score(make_documents_df(spark, rows)).collect())
        ],
        (2, -1),
    )
    assert (correct_scores > wrong_scores).mean() > 0.9
    assert model.contexts.grams.count() == model.contexts.layout.blocks > 1


def test_full_model_is_normalized_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr("txnrisk.llm.word_contexts.BLOCK_TOKENS", 1000)
    train_df = make_documents_df(
        spark,
        [(i, f"{random_text(99, i // 3)} {'qaq qbq' * (i < 2)}") for i in range(20)],
    )
    model, repartitioned_model = (
        LanguageModel.fit(docs, mixing_steps=1)
        for docs in (train_df, train_df.repartition(5))
    )
    candidates = model.common["word"].to_pylist() + [
        f"{a}{b}".encode() for a, b in product(printable[:94], repeat=2)
    ]
    words = TokenizedTexts.split(pa.array(candidates), LOWER_CASE_MAP)
    class_ids, first_indices = np.unique(
        model.model.classes.classify(words, words.hashes()), return_index=True
    )
    texts = [b"qaq qbq", *(b"qaq qbq " + candidates[i] for i in first_indices)]
    texts_df = spark.createDataFrame(
        pa.table({"row_no": range(len(texts)), "text": texts})
    )

    def compute_gains(contexts, num_tokens):
        layout_without_eos = replace(
            contexts.layout,
            split=lambda chunk: TokenizedTexts.split(chunk["text"], LOWER_CASE_MAP),
        )
        return np.array(
            [
                gain
                for _, gain in sorted(
                    replace(contexts, layout=layout_without_eos)
                    .gains(texts_df, num_tokens)
                    .collect()
                )
            ]
        )

    gains = compute_gains(model.contexts, 2000)
    prefix_score, *full_scores = (
        model.model.log10_factors(TokenizedTexts.split(pa.array(texts), LOWER_CASE_MAP))
        + gains
    )
    assert (
        len(class_ids) == NUM_CLASSES
        and np.ptp(gains) > 0.05
        and (gains == compute_gains(repartitioned_model.contexts, 9000)).all()
    )
    assert (
        10 ** (full_scores - prefix_score) * model.model.masses
    ).sum() == pytest.approx(1, abs=1e-4)


def test_model_fit_on_empty_input_has_empty_vocabulary(spark):
    model = LanguageModel.fit(make_documents_df(spark, []))
    (row,) = model.score(make_documents_df(spark, [(1, "a b")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and row.perplexity == pytest.approx(NUM_CLASSES)
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_batched_scoring_matches_single_pass_without_materializing_ngram_weights(
    spark, monkeypatch
):
    monkeypatch.setattr(word_contexts, "BLOCK_TOKENS", 1000)
    monkeypatch.setattr(word_contexts, "MIN_WAVE_BLOCKS", 2)
    materialize_spy = Mock(wraps=word_contexts.materialize)
    monkeypatch.setattr(word_contexts, "materialize", materialize_spy)
    rng = random.Random(0)
    texts = [" ".join(f"w{rng.randrange(600)}" for _ in range(99)) for _ in range(40)]
    docs = make_documents_df(
        spark, [*enumerate(texts), (None, texts[1]), (41, None)]
    ).coalesce(2)
    model = LanguageModel.fit(docs.filter("doc_id % 10 > 0"), mixing_steps=1)

    def score_and_count_writes(*score_args):
        return model.score(docs, *score_args).toArrow(), Counter(
            call.args[1] for call in materialize_spy.call_args_list
        )

    batched_scores, write_counts = score_and_count_writes("doc_id % 10 > 0")
    assert write_counts == {"skip_weights": 1, "context_gains": 2}
    single_pass_scores, write_counts = score_and_count_writes()
    assert write_counts["gram_weights"] == 1
    assert_same_rows(batched_scores, single_pass_scores)


def test_batched_scoring_of_encoded_words_matches_text_scores(spark, monkeypatch):
    monkeypatch.setattr(word_contexts, "BLOCK_TOKENS", 200)
    monkeypatch.setattr(word_contexts, "TASKS_PER_CORE", 1)
    rng = random.Random(1)
    texts = [
        "",
        *(" ".join(f"w{rng.randrange(600)}" for _ in range(99)) for _ in range(29)),
    ]
    docs = make_documents_df(spark, list(enumerate(texts))).coalesce(2)
    existing_dirs = list_intermediate_tables(spark, "partial_scores")
    model = LanguageModel.fit(docs.filter("doc_id % 10 > 0"), mixing_steps=1)
    scores = [
        row.score for row in sorted(model.score(docs, "doc_id % 10 > 0").collect())
    ]
    (partial_scores_dir,) = (
        list_intermediate_tables(spark, "partial_scores") - existing_dirs
    )
    assert "text" not in spark.read.parquet(str(partial_scores_dir)).columns

    counts = Counter(
        token for i, text in enumerate(texts) if i % 10 for token in tokenize(text)
    )
    factors = model.model.log10_factors(
        TokenizedTexts.split(pa.array(texts), LOWER_CASE_MAP, language_model.END_TOKEN)
    )
    gains = dict(
        model.contexts.gains(
            docs.selectExpr("doc_id AS row_no", "text"), 2901
        ).collect()
    )
    expected = [
        sum(math.log10(counts[token] + 0.1) for token in tokenize(text))
        + factors[i]
        + gains.get(i, 0)
        for i, text in enumerate(texts)
    ]
    assert scores == pytest.approx(expected, abs=100 * word_contexts.GAIN_UNIT)


def test_tokens_without_skip_context_have_no_logits(spark):
    frequent_text = " ".join(f"w{i}" for i in range(NUM_FREQUENT_WORDS - 1))
    docs = make_documents_df(
        spark, [(0, frequent_text), (1, frequent_text), (2, "rare w1 w2")]
    ).coalesce(1)
    contexts = LanguageModel.fit(docs, mixing_steps=1).contexts
    payloads_df = contexts.layout.parcels(
        docs.selectExpr("doc_id AS row_no", "true AS is_training", "text")
    )
    output_payloads = contexts.layout.past_skips(contexts.skips, payloads_df).collect()
    assert (
        sum(payload.size for payload in output_payloads)
        == sum(payload.size for payload in payloads_df.collect())
        > 400
    )
    assert (
        sum(payload.size for payload in output_payloads if payload.levels is not None)
        == 1
    )


def test_single_use_weight_rows_are_not_stored_in_full_precision():
    num_tokens = 200_000
    model = ClassModel(
        WordClasses.of(pa.array([b"a"])), np.ones(NUM_CLASSES)
    ).unpaired()
    tokens = np.zeros(num_tokens, word_contexts._TOKEN_DTYPE)
    tokens["last"], tokens["is_training"] = (
        1024 * np.arange(num_tokens) + NUM_CLASSES,
        1,
    )
    payloads = [word_contexts._encode_payload(0, tokens, None)]
    tracemalloc.start()
    try:
        (gains,) = word_contexts._GradientDescent(
            model, payloads, word_contexts._ngram_contexts, 0
        ).gains(False)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    num_rows = 4 * num_tokens
    row_bytes = 4 * BRANCHING_FACTOR
    assert gains["gain"] > 0 and peak_bytes < num_rows * row_bytes


def test_sparse_gradient_step_matches_dense_step():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(200, BRANCHING_FACTOR)).astype(np.float32)
    targets = rng.integers(BRANCHING_FACTOR, size=200)
    indices = rng.integers(300, size=(2, 200))
    initial_weights = rng.normal(size=(300, BRANCHING_FACTOR)).astype(np.float32)
    dense = initial_weights.copy()
    sparse = initial_weights.copy()
    max_entropy.Gradient(logits.copy(), targets).take_step(
        dense, np.arange(300.0), indices
    )
    max_entropy.Gradient(logits, targets).take_sparse_step(
        sparse, np.arange(300.0), indices.ravel(), np.arange(400)
    )
    assert (dense == sparse).all() and (dense != initial_weights).any()
