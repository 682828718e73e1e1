"""Test the subsequence kernel against a reference implementation, and toxicity scoring on unseen text."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_labels_df,
    random_text,
)
from txnrisk.llm.subsequence_kernel import DECAY, MAX_SKIPPED, Landmarks, SubsequenceSVM
from txnrisk.llm.toxicity import (
    ToxicityModel,
    _find_explicit_insults,
    _extract_spans,
    _top_k_margins,
)


def reference_kernel(word_a, word_b):
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for a, b, c in combinations(range(len(padded)), 3):
            weights[padded[a] + padded[b] + padded[c]] += DECAY ** (c - a - 2) * (
                c - a - 2 <= MAX_SKIPPED
            )
        return weights

    def dot_product(left, right):
        return sum(
            weight * extract_features(right)[key]
            for key, weight in extract_features(left).items()
        )

    return (
        dot_product(word_a, word_b)
        / (dot_product(word_a, word_a) * dot_product(word_b, word_b)) ** 0.5
    )


def test_kernel_and_nystroem_features_match_reference():
    words = ["dolt", "doxlt", "banana", "a", "told"]
    landmarks = Landmarks(pa.array(words))
    expected = np.array([[reference_kernel(a, b) for b in words] for a in words])
    features = landmarks.kernel(pa.array(words)) @ landmarks.whitening
    assert landmarks.kernel(pa.array(words)) == pytest.approx(expected, abs=1e-6)
    assert features @ features.T == pytest.approx(expected, abs=1e-5)
    labels = np.array([1.0, 1, -1, -1, -1])
    svm = SubsequenceSVM.fit(pa.array(words), labels, np.full(5, 1e3), landmarks)
    assert (labels * svm.margins(pa.array(words)) > 0.99).all()


def test_detects_insults_with_gaps_and_inserted_characters(spark):
    # The insults are synthetic.
    insults = ["grubnork", "snarfhead", "plonkwit"]
    train_rows = [
        (i, f"{random_text(5, i)} {insults[i % 3] * (i < 90)} {random_text(4, -i)}.")
        for i in range(400)
    ]
    model = ToxicityModel.fit(
        make_documents_df(spark, train_rows + EDGE_CASE_ROWS),
        make_labels_df(spark, [(i, int(0 <= i < 90)) for i in range(-4, 400)]),
    )
    obfuscated = [
        "GRUBNORK!",
        "g r u b n o r k",
        "s.n.a.r.f-h.e.a.d",
        "snarrfhead",
        "plonxkwit",
    ]
    toxic = [
        (i, f"{random_text(20, i)} {word} {random_text(3000 * i, 'rest')}")
        for i, word in enumerate(obfuscated)
    ]
    clean = [(i, random_text(200, i)) for i in range(1000, 1020)] + EDGE_CASE_ROWS
    scores = model.score(make_documents_df(spark, toxic + clean)).collect()
    assert len(scores) == len(toxic + clean) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert sorted(row.doc_id for row in scores if row.score >= 0.3) == list(
        range(len(obfuscated))
    )
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_detects_fragmented_multibyte_and_boundary_spanning_insults(spark):
    # The insults and their obfuscated variants are synthetic.
    insults = ["grubnork", "snarfhead", "pléonkéwit"]
    train_rows = [
        (i, f"{random_text(5, i)} {insults[i % 3] * (i < 90)} {random_text(4, -i)}.")
        for i in range(400)
    ]
    model = ToxicityModel.fit(
        make_documents_df(spark, train_rows),
        make_labels_df(spark, [(i, int(i < 90)) for i in range(400)]),
    )
    obfuscated = [
        "gru bnork",
        "gr ub no rk",
        "g rubnork",
        "sn arf. head",
        "p l é o n k é w i t",
        "grub bnork",
    ]
    plain = ["grubnork"] * 3 + insults[1:] + ["grubbnork"]
    test_rows = [
        (i, f"{random_text(20, 0)} {word} {random_text(20, 1)}")
        for i, word in enumerate(obfuscated + plain)
    ]
    scores = [
        row.score
        for row in sorted(model.score(make_documents_df(spark, test_rows)).collect())
    ]
    assert min(scores) >= 0.3 and scores[: len(obfuscated)] == pytest.approx(
        scores[len(obfuscated) :], abs=0.01
    )
    assert not np.isfinite(
        _top_k_margins(model.machine, pa.array(["grub", "nork"]), model.outright)[1]
    ).any()
    assert _extract_spans(pa.array(["d é 語 t"]))[0].to_pylist() == ["dé語t".encode()]
    for offset in range(70):
        assert any(
            b"grubnork" in span
            for span in _extract_spans(pa.array(["x" * offset + "grubnork"]))[
                0
            ].to_pylist()
        )


def test_flags_single_explicit_insult_but_not_single_ambiguous_word(spark):
    # The insults are synthetic. Every toxic text contains several, and some clean texts contain an ambiguous one.
    explicit = ["grubnork", "snarfhead"]
    ambiguous = ["wuffle", "quagmox", "jibbick"]
    toxic = [
        (i, f"{random_text(9, i)} {explicit[i % 2]} {' '.join(ambiguous)}.")
        for i in range(60)
    ]
    clean = [
        (i, f"{random_text(9, i)} {ambiguous[i // 20 % 3] * (i % 20 == 0)}.")
        for i in range(60, 600)
    ]
    model = ToxicityModel.fit(
        make_documents_df(spark, toxic + clean),
        make_labels_df(spark, [(i, int(i < 60)) for i in range(600)]),
    )
    test_words = ["Grubnork!", "s n a r f h e a d", "grubbnork", *ambiguous]
    test_rows = [
        (i, f"{random_text(40, i)} {word}") for i, word in enumerate(test_words)
    ] + EDGE_CASE_ROWS
    assert sorted(
        row.doc_id
        for row in model.score(make_documents_df(spark, test_rows)).collect()
        if row.score >= 0.3
    ) == [0, 1, 2]
    # Words that only resemble an explicit insult fall back to the calibrated score.
    _, lower_bounds = _top_k_margins(
        model.machine, pa.array(["grubnork", "grubfork", "scarfhead"]), model.outright
    )
    assert np.isfinite(lower_bounds).tolist() == [True, False, False]


def test_flags_single_insult_in_minority_language(spark):
    # The insults are synthetic. Each inflected form is too rare to qualify on its own.
    inflections = [f"schwurg{suffix}" for suffix in ("e", "en", "er", "es", "em", "in")]
    insults = ["grubnork"] * 120 + ["plonkwit"] * 15 + inflections * 3
    toxic = [
        f"{random_text(9, i)} {insult} wuffle quagmox jibbick."
        for i, insult in enumerate(insults)
    ]
    benign = ["wuffle", "quagmox", "jibbick", "schwan"]
    texts = toxic + [
        f"{random_text(9, i)} {benign[i // 10 % 4] * (i % 10 == 0)}."
        for i in range(200, 1400)
    ]
    labels_df = make_labels_df(
        spark, [(i, int(i < len(toxic))) for i in range(len(texts))]
    )
    model = ToxicityModel.fit(
        make_documents_df(spark, list(enumerate(texts))), labels_df
    )
    test_rows = [
        (i, f"{random_text(40, i)} {word}")
        for i, word in enumerate(["plonkwit", "schwurgen", *benign])
    ]
    assert sorted(
        row.doc_id
        for row in model.score(make_documents_df(spark, test_rows)).collect()
        if row.score >= 0.3
    ) == [0, 1]


def test_near_duplicate_toxic_texts_do_not_add_explicit_insults():
    # The insult is synthetic.
    near_duplicates = [
        replace_random_words(
            random_text(100, "copied", ["gor", "fu", "nix", "el"]), 1, i
        )
        for i in range(40)
    ]
    toxic = near_duplicates + [
        f"{random_text(5, i)} grubnork {random_text(5, -i)}" for i in range(30)
    ]
    texts = pa.array(toxic + [random_text(30, i) for i in range(100, 700)])
    assert _find_explicit_insults(
        texts, np.arange(len(texts)) < len(toxic)
    ).to_pylist() == [b"grubnork"]


def test_scores_are_zero_without_toxic_training_examples(spark):
    model = ToxicityModel.fit(make_documents_df(spark, []), make_labels_df(spark, []))
    assert {
        row.score
        for row in model.score(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    } == {0}
