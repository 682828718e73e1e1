"""Toxicity scoring with a subsequence-kernel support vector machine (SVM).

The SVM classifies short spans: words with punctuation stripped and consecutive single letters merged, so that
"d.o.l.t" and "d o l t" are one span each. Training uses multiple-instance learning (Andrews et al., 2002) over
labelled sentences: each is represented by its highest-scoring span, which is reselected on every training pass.
A text's score is calibrated on its top-k spans, so the labels determine the weight of a single match.
Most single matches are words that also have benign uses. An explicit insult, which rarely occurs in clean
texts, is enough by itself to flag a text.

To detect insults obfuscated with spaces, adjacent short spans are also joined and scored ("do lt"), as is any
sequence of spans, of any length, that spells an explicit insult.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.llm.corpus import TEXT, sample_labelled_documents, select_texts
from txnrisk.llm.subsequence_kernel import Landmarks, SubsequenceSVM
from txnrisk.llm.words import (
    LOWER_CASE_MAP,
    NOT_ALPHANUMERIC,
    SPACE,
    TokenizedTexts,
    to_byte_buffer,
    to_string_array,
    byte_sizes,
    chunk_slices,
    hash_ngrams,
    mix64,
    segment_offsets,
    segment_positions,
    translate_bytes,
)

MAX_TRAINING_ROWS = 5000
MAX_TRAINING_BYTES = 20 * 2**20
NUM_LANDMARKS = 512
TRAINING_PASSES = 4
SPANS_PER_PASS = 1000
ERROR_COST = 10.0

TOP_K_SPANS = 3
CALIBRATION_PENALTY = 0.1
# Hold out every nth clean text from SVM training to estimate the false positive rate on unseen words.
CALIBRATION_STRIDE = 3

# Longer spans are split into windows with 50% overlap.
MAX_SPAN_BYTES = 32
SHORT_SPAN_LETTERS = 5
SCORING_BYTES = 8 * 2**20

# Prefix lengths used to aggregate evidence across inflected forms.
STEM_BYTES = (4, 5, 6, MAX_SPAN_BYTES)
BENIGN_USE_RATE = 0.1
# To label its sentence toxic, a span needs this log-likelihood ratio and this fraction of the maximum in its text.
MIN_EVIDENCE = 7.0
MIN_EVIDENCE_SHARE = 0.08

# An insult is explicit if its toxic-to-clean frequency ratio reaches this threshold, and if the probability that any
# benign word has as much evidence is at most roughly this significance level.
EXPLICIT_INSULT_RATIO = 50
EXPLICIT_INSULT_SIGNIFICANCE = 0.05
# Minimum kernel similarity for a span to count as a spelling variant of an explicit insult, not just a similar word.
EXPLICIT_INSULT_SIMILARITY = 0.8

_PUNCTUATION = NOT_ALPHANUMERIC.replace(b" ", b"")
# Non-leading bytes of multi-byte UTF-8 characters.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the byte slice for each [start, end) range. Ranges may overlap."""
    sizes = ends - starts
    return to_string_array(
        data[np.repeat(starts, sizes) + segment_positions(sizes)],
        segment_offsets(sizes),
    )


def _extract_chunk_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the spans in a chunk of texts, with each span's text index and end-of-sentence flag."""
    tokens = TokenizedTexts.split(texts, LOWER_CASE_MAP)
    stripped = translate_bytes(tokens.data, None, _PUNCTUATION)
    sizes = np.diff(np.flatnonzero(stripped == SPACE), prepend=-1) - 1
    char_counts = (
        np.diff(
            np.flatnonzero(
                translate_bytes(stripped, None, _UTF8_CONTINUATION_BYTES) == SPACE
            ),
            prepend=-1,
        )
        - 1
    )
    token_idx = np.flatnonzero(sizes > 0)
    sizes = sizes[token_idx]
    char_counts = char_counts[token_idx]
    text_ids = tokens.owners()[token_idx]
    is_span_end = np.ones(len(token_idx), bool)
    is_span_end[:-1] = (
        (char_counts[:-1] > 1) | (char_counts[1:] > 1) | (text_ids[:-1] != text_ids[1:])
    )
    token_idx = token_idx[is_span_end]
    text_ids = text_ids[is_span_end]
    offsets = np.append(0, np.cumsum(sizes)[is_span_end])
    ends = tokens.raw_ends[token_idx]
    is_sentence_end = np.isin(tokens.raw[ends - 1], list(b".!?"), kind="sort") | (
        tokens.raw[ends] != SPACE
    )
    data = translate_bytes(stripped, None, b" ")
    stride = MAX_SPAN_BYTES // 2
    if (num_windows := np.maximum((np.diff(offsets) - 1) // stride, 1)).max(
        initial=0
    ) > 1:
        starts = np.repeat(offsets[:-1], num_windows) + stride * segment_positions(
            num_windows
        )
        spans = _slice_bytes(
            data,
            starts,
            np.minimum(starts + MAX_SPAN_BYTES, np.repeat(offsets[1:], num_windows)),
        )
        return (
            spans,
            np.repeat(text_ids, num_windows).astype(np.int32),
            np.repeat(is_sentence_end, num_windows),
        )
    return to_string_array(data, offsets), text_ids.astype(np.int32), is_sentence_end


def _extract_spans(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct spans, plus the span ID, text ID and end-of-sentence flag of each occurrence."""
    chunks = chunk_slices(byte_sizes(texts))
    spans, text_ids, is_sentence_end = zip(
        *(_extract_chunk_spans(texts[chunk]) for chunk in chunks)
    )
    encoded = pa.concat_arrays(spans).dictionary_encode()
    text_ids = np.concatenate(
        [local_ids + chunk.start for local_ids, chunk in zip(text_ids, chunks)]
    )
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_ids,
        np.concatenate(is_sentence_end),
    )


def _highest(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    group_max = np.full(num_groups, -np.inf)
    np.maximum.at(group_max, group_ids, values)
    return group_max


def _is_in(strings: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(strings, value_set).to_numpy(zero_copy_only=False)


def _distinct_text_span_pairs(
    text_ids: np.ndarray, span_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort (text ID, span ID) pairs."""
    pairs = np.sort(text_ids.astype(np.int64) << 32 | span_ids)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 2**32)


def _compute_stem_ids(spans: pa.Array) -> list[np.ndarray]:
    """Return the stem ID of every span for each prefix length in `STEM_BYTES`."""
    return [
        pc.binary_slice(spans, 0, size).dictionary_encode().indices.to_numpy()
        for size in STEM_BYTES
    ]


def _evidence_per_occurrence(in_toxic_text: np.ndarray) -> tuple[float, float]:
    """Return the log-likelihood ratios of one toxic and one clean occurrence, given all occurrences' labels."""
    toxic_rate = (in_toxic_text.sum() + 1) / (len(in_toxic_text) + 2)
    return math.log((1 - BENIGN_USE_RATE) / toxic_rate), math.log(
        BENIGN_USE_RATE / (1 - toxic_rate)
    )


def _compute_span_evidence(
    spans: pa.Array, span_ids: np.ndarray, text_ids: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood ratio that each span, or one of its stems, indicates toxicity versus being unrelated."""
    text_ids, span_ids = _distinct_text_span_pairs(text_ids, span_ids)
    in_toxic_text = is_toxic[text_ids]
    span_evidence = np.bincount(
        span_ids,
        np.where(in_toxic_text, *_evidence_per_occurrence(in_toxic_text)),
        len(spans),
    )
    stem_evidence = np.max(
        [
            np.bincount(stem_ids, span_evidence)[stem_ids]
            for stem_ids in _compute_stem_ids(spans)
        ],
        axis=0,
    )
    return np.where(span_evidence > 0, stem_evidence, span_evidence)


def _is_first_in_context(span_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Flag each span's first occurrence in a centred trigram. In near-duplicate texts, flag only the changed words."""
    is_first = np.zeros(len(span_ids), bool)
    is_first[
        np.unique(
            np.roll(hash_ngrams(mix64(span_ids.astype(np.uint64)), 3), 1),
            return_index=True,
        )[1]
    ] = True
    is_near_duplicate = 2 * np.bincount(text_ids, is_first) < np.bincount(text_ids)
    return is_first & (
        ~is_near_duplicate[text_ids] | np.roll(is_first, 1) & np.roll(is_first, -1)
    )


def _find_explicit_insults(texts: pa.Array, is_toxic: np.ndarray) -> pa.Array:
    """Return spans that, individually or grouped by stem, are frequent in toxic texts and rare in clean ones.

    Each span is tested on its own evidence, regardless of how common other insults are. Toxic occurrences are
    deduplicated by context, so near-duplicates of one toxic text do not cause its words to be flagged.
    """
    spans, span_ids, text_ids, _ = _extract_spans(texts)
    toxic_idx = np.flatnonzero(is_toxic[text_ids])
    deduped_idx = toxic_idx[
        _is_first_in_context(span_ids[toxic_idx], text_ids[toxic_idx])
    ]
    pairs_by_class = [
        _distinct_text_span_pairs(text_ids[subset], span_ids[subset])
        for subset in (deduped_idx, ~is_toxic[text_ids])
    ]
    toxic_weight, clean_weight = _evidence_per_occurrence(
        is_toxic[_distinct_text_span_pairs(text_ids, span_ids)[0]]
    )
    # Correct for multiple comparisons: the more spans are tested, the more evidence one can reach by chance.
    threshold = max(MIN_EVIDENCE, math.log(len(spans) / EXPLICIT_INSULT_SIGNIFICANCE))

    def count_texts_by_class(stem_ids: np.ndarray) -> list[np.ndarray]:
        return [
            np.bincount(
                _distinct_text_span_pairs(text_idx, stem_ids[span_idx])[1],
                minlength=len(spans),
            )[stem_ids]
            for text_idx, span_idx in pairs_by_class
        ]

    span_toxic_freq, span_clean_freq = count_texts_by_class(np.arange(len(spans)))
    is_significant = np.zeros(len(spans), bool)
    parent_toxic_rate = 0
    for stem_ids in _compute_stem_ids(spans):
        toxic_freq, clean_freq = count_texts_by_class(stem_ids)
        expected_freq = np.maximum(
            clean_freq, (clean_freq + 1) * is_toxic.sum() / (~is_toxic).sum()
        )
        is_candidate = (toxic_freq >= EXPLICIT_INSULT_RATIO * expected_freq) & (
            toxic_freq * toxic_weight + clean_freq * clean_weight >= threshold
        )
        # If an insult also occurs in clean texts, some of its forms may be absent from them by chance. Exclude those.
        is_significant |= is_candidate & (
            parent_toxic_rate**toxic_freq <= EXPLICIT_INSULT_SIGNIFICANCE
        )
        toxic_total, clean_total = (
            np.bincount(stem_ids, freq * (span_toxic_freq > span_clean_freq))[stem_ids]
            for freq in (span_toxic_freq, span_clean_freq)
        )
        parent_toxic_rate = np.where(
            toxic_total < EXPLICIT_INSULT_RATIO * clean_total,
            toxic_total / np.maximum(toxic_total + clean_total, 1),
            0,
        )
    return spans.filter(
        is_significant
        & (span_toxic_freq >= np.maximum(EXPLICIT_INSULT_RATIO * span_clean_freq, 1))
    )


def _join_adjacent_spans(
    spans: pa.Array,
    span_ids: np.ndarray,
    can_join_next: np.ndarray,
    insults: pa.Array | None,
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield joined spans and their end positions for all adjacent short pairs and all sequences that spell `insults`."""

    def append_next_span(
        joined: pa.Array, end_idx: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        return (
            pc.binary_join_element_wise(
                joined, spans.take(span_ids[end_idx + 1]), pa.scalar(b"", spans.type)
            ),
            end_idx + 1,
        )

    data, offsets = to_byte_buffer(spans)
    is_short = (
        np.diff(
            segment_offsets(~np.isin(data, list(_UTF8_CONTINUATION_BYTES)))[offsets]
        )
        <= SHORT_SPAN_LETTERS
    )[span_ids]
    end_idx = np.flatnonzero(can_join_next & is_short & np.roll(is_short, -1))
    yield append_next_span(spans.take(span_ids[end_idx]), end_idx)
    if insults is None:
        return
    prefixes = pa.array(
        {word[:size] for word in insults.to_pylist() for size in range(1, len(word))},
        spans.type,
    )
    end_idx = np.flatnonzero(can_join_next & _is_in(spans, prefixes)[span_ids])
    joined = spans.take(span_ids[end_idx])
    while len(end_idx):
        joined, end_idx = append_next_span(joined, end_idx)
        is_match = _is_in(joined, insults)
        can_extend = _is_in(joined, prefixes) & can_join_next[end_idx]
        yield joined.filter(is_match), end_idx[is_match]
        joined, end_idx = joined.filter(can_extend), end_idx[can_extend]


def _append_joined_spans(
    spans: pa.Array,
    span_ids: np.ndarray,
    can_join_next: np.ndarray,
    insults: pa.Array | None,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return `spans` extended with distinct `_join_adjacent_spans` results, plus each result's ID and end position."""
    joined, end_idx = zip(
        *_join_adjacent_spans(spans, span_ids, can_join_next, insults)
    )
    encoded = pa.concat_arrays([spans, *joined]).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy()[len(spans) :],
        np.concatenate(end_idx),
    )


def _train(
    texts: pa.Array,
    is_toxic: np.ndarray,
    explicit_insults: pa.Array,
    num_landmarks: int,
    seed: int,
) -> SubsequenceSVM:
    """Train the SVM with multiple-instance learning over sentences.

    All sentences in a clean text are labelled clean. In a toxic text, sentences with sufficient evidence are
    labelled toxic and the rest stay unlabelled. Spans in `explicit_insults` count as toxic examples even when
    another span in the same toxic sentence scores higher.
    """
    spans, span_ids, text_ids, is_sentence_end = _extract_spans(texts)
    sentence_ids = segment_offsets(
        is_sentence_end | (np.diff(text_ids, append=-1) != 0)
    )[:-1]
    evidence = _compute_span_evidence(spans, span_ids, text_ids, is_toxic)
    text_evidence = _highest(text_ids, evidence[span_ids], len(texts))
    max_evidence = text_evidence[is_toxic].max()
    thresholds = np.maximum(
        MIN_EVIDENCE_SHARE * text_evidence, min(MIN_EVIDENCE, 0.75 * max_evidence)
    ).clip(max=max_evidence)
    is_witness = is_toxic[text_ids] & (evidence[span_ids] >= thresholds[text_ids])
    in_toxic_sentence, in_clean_sentence = (np.bincount(sentence_ids, is_witness) > 0)[
        sentence_ids
    ], ~is_toxic[text_ids]

    rng = np.random.default_rng(seed)
    clean_ids = np.empty(0, np.int64)
    # The first pass has no SVM to rank with, so each clean sentence is represented by an arbitrary span.
    scores = np.where(
        np.bincount(span_ids, is_witness) > 0,
        evidence - evidence.min(),
        -rng.random(len(spans)),
    )
    # Adjacent words joined in clean texts also serve as negative examples.
    spans, joined_ids, end_idx = _append_joined_spans(
        spans, span_ids, in_clean_sentence & (np.diff(text_ids, append=-1) == 0), None
    )
    span_ids = np.append(span_ids, joined_ids)
    scores = np.pad(scores, (0, len(spans) - len(scores)), constant_values=-1)
    sentence_ids, in_toxic_sentence, in_clean_sentence = (
        np.append(values, values[end_idx])
        for values in (sentence_ids, in_toxic_sentence, in_clean_sentence)
    )
    svm = None
    is_explicit = _is_in(spans, explicit_insults)[span_ids]
    for _ in range(TRAINING_PASSES):
        scores = svm.margins(spans) if svm else scores
        is_top_span = (
            scores[span_ids]
            == _highest(sentence_ids, scores[span_ids], sentence_ids.max() + 1)[
                sentence_ids
            ]
        )
        toxic_ids, counts = np.unique(
            span_ids[(is_top_span | is_explicit) & in_toxic_sentence],
            return_counts=True,
        )
        most_frequent = np.argsort(-counts, kind="stable")[:SPANS_PER_PASS]
        toxic_ids = toxic_ids[most_frequent]
        counts = counts[most_frequent]
        unseen_ids = np.setdiff1d(span_ids[is_top_span & in_clean_sentence], clean_ids)
        clean_ids = np.append(
            clean_ids,
            unseen_ids[np.argsort(-scores[unseen_ids], kind="stable")[:SPANS_PER_PASS]],
        )
        clean_ids = clean_ids[np.argsort(-scores[clean_ids], kind="stable")]
        svm = SubsequenceSVM.fit(
            spans.take(np.append(toxic_ids, clean_ids)),
            np.append(np.ones(len(toxic_ids)), -np.ones(len(clean_ids))),
            ERROR_COST * np.append(1 + np.log(counts), np.ones(len(clean_ids))),
            Landmarks(
                spans.take(
                    np.append(toxic_ids[: num_landmarks // 2], clean_ids)[
                        :num_landmarks
                    ]
                )
            ),
        )
    return svm


def _score_spans(
    svm: SubsequenceSVM, texts: pa.Array, insult_landmarks: Landmarks | None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct single and joined spans, their margins, and the span ID and text ID of each occurrence.

    A joined span is kept if it spells an explicit insult, or if its margin is positive and exceeds those of its
    parts. This avoids double-counting an insult when the adjacent word does not raise its margin.
    """
    spans, span_ids, text_ids, _ = _extract_spans(texts)
    spans, joined_ids, end_idx = _append_joined_spans(
        spans,
        span_ids,
        np.diff(text_ids, append=-1) == 0,
        insult_landmarks and insult_landmarks.strings,
    )
    margins = svm.margins(spans)
    keep_mask = margins[joined_ids] > np.maximum(
        margins[span_ids[end_idx - 1]], margins[span_ids[end_idx]]
    ).clip(min=0)
    if insult_landmarks is not None:
        keep_mask |= _is_in(spans, insult_landmarks.strings)[joined_ids]
    return (
        spans,
        margins,
        np.append(span_ids, joined_ids[keep_mask]),
        np.append(text_ids, text_ids[end_idx[keep_mask]]),
    )


def _top_k_margins(
    svm: SubsequenceSVM, texts: pa.Array, insult_landmarks: Landmarks | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the margins of each text's `TOP_K_SPANS` highest-scoring distinct spans, clipped and scaled to [0, 1].

    Also return each text's highest positive margin among spans matching `insult_landmarks`, or -inf if there is none.
    Each distinct span is scored once per chunk of texts.
    """
    top_margins = np.zeros((len(texts), TOP_K_SPANS))
    insult_margins = np.full(len(texts), -np.inf)
    for chunk in chunk_slices(byte_sizes(texts), SCORING_BYTES):
        spans, margins, span_ids, text_ids = _score_spans(
            svm, texts[chunk], insult_landmarks
        )
        scaled_margins = (margins.clip(-1, 1) + 1) / 2
        is_candidate = (scaled_margins > 0)[span_ids]
        text_ids, span_ids = _distinct_text_span_pairs(
            text_ids[is_candidate], span_ids[is_candidate]
        )
        span_ids = span_ids[np.lexsort((-scaled_margins[span_ids], text_ids))]
        rank = segment_positions(np.bincount(text_ids))
        top_margins[chunk][text_ids[rank < TOP_K_SPANS], rank[rank < TOP_K_SPANS]] = (
            scaled_margins[span_ids[rank < TOP_K_SPANS]]
        )
        if insult_landmarks is not None and (is_explicit := margins > 0).any():
            is_explicit[margins > 0] = (
                insult_landmarks.kernel(spans.filter(is_explicit)).max(axis=1)
                >= EXPLICIT_INSULT_SIMILARITY
            )
            insult_margins[chunk] = _highest(
                text_ids,
                np.where(is_explicit, margins, -np.inf)[span_ids],
                chunk.stop - chunk.start,
            )
    return top_margins, insult_margins


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _calibrate(margins: np.ndarray, is_toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit Platt scaling with a non-negative slope per rank. The L2 penalty keeps slopes finite for separable classes."""
    features = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(TOP_K_SPANS + 1)
    penalty = np.append(np.full(TOP_K_SPANS, CALIBRATION_PENALTY), 1e-6)
    for _ in range(30):
        probs = _sigmoid(features @ coefs)
        hessian = (features.T * probs * (1 - probs)) @ features + np.diag(penalty)
        coefs += np.linalg.solve(
            hessian, features.T @ (is_toxic - probs) - penalty * coefs
        )
    if (coefs[:-1] < 0).any():
        return _calibrate(margins * (coefs[:-1] > 0), is_toxic)
    return coefs[:-1], float(coefs[-1])


def _fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    toxic_odds: float,
    num_landmarks: int,
    seed: int,
) -> tuple:
    """Fit and return the `ToxicityModel` fields, calibrated to the corpus's prior odds of a toxic text."""
    is_holdout = ~is_toxic & (np.cumsum(~is_toxic) % CALIBRATION_STRIDE == 0)
    explicit_insults = _find_explicit_insults(texts, is_toxic)
    svm = _train(
        texts.filter(~is_holdout),
        is_toxic[~is_holdout],
        explicit_insults,
        num_landmarks,
        seed,
    )
    calibration_mask = is_toxic | is_holdout | (not is_holdout.any())
    insult_landmarks = Landmarks(explicit_insults) if len(explicit_insults) else None
    slopes, intercept = _calibrate(
        _top_k_margins(svm, texts.filter(calibration_mask), insult_landmarks)[0],
        is_toxic[calibration_mask],
    )
    intercept += math.log(
        toxic_odds * (calibration_mask & ~is_toxic).sum() / is_toxic.sum()
    )
    return svm, slopes, intercept, insult_landmarks


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM and a calibration from a text's top-k margins to log-odds. The score is constant if `machine` is None.

    The margin of a span matching one of the explicit insults in `outright` is a lower bound on the log-odds.
    """

    machine: SubsequenceSVM | None
    slopes: np.ndarray | None
    intercept: float
    outright: Landmarks | None = None

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        max_bytes: int = MAX_TRAINING_BYTES,
        num_landmarks: int = NUM_LANDMARKS,
        seed: int = DEFAULT_SEED,
    ) -> ToxicityModel:
        """Fit the model on a labelled sample of at most `max_rows` sentences or documents and `max_bytes` of text.

        `labels_df` has columns `doc_id` and `label` (1 for toxic, 0 for clean). If no toxic example contains a
        word, every score is 0. If all examples are toxic, every score is 1.
        """
        sample = sample_labelled_documents(
            select_texts(docs_df),
            labels_df.filter("label IN (0, 1)"),
            max_rows,
            max_bytes,
            seed,
        )
        rows_with_words = sample.rows.filter(
            pc.match_substring_regex(sample.rows["text"], r"[[:alnum:]]|[^[:ascii:]]")
        )
        deduped = rows_with_words.group_by("text", use_threads=False).aggregate(
            [("label", "max")]
        )
        is_toxic = deduped["label_max"].to_numpy() == 1
        if is_toxic.all() or not is_toxic.any():
            return cls(None, None, math.inf if is_toxic.any() else -math.inf)
        toxic_odds = sample.class_sizes[1] / sample.class_sizes[0]
        return cls(
            *_fit(
                deduped["text"].combine_chunks(),
                is_toxic,
                toxic_odds,
                num_landmarks,
                seed,
            )
        )

    def probability(self) -> Column:
        """Return a column expression for the probability that a row's `text` is toxic."""
        svm = self.machine
        slopes = self.slopes
        intercept = self.intercept
        insult_landmarks = self.outright
        if svm is None:
            return F.lit(float(_sigmoid(intercept)))

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            top_margins, insult_margins = _top_k_margins(svm, texts, insult_landmarks)
            return pa.array(
                _sigmoid(np.maximum(top_margins @ slopes + intercept, insult_margins))
            )

        return toxicity(F.expr(TEXT))

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return `doc_id` and a toxicity `score` in [0, 1] for the full text of each row.

        Null, empty and wordless texts get the lowest score, and an insult has the same weight regardless of text
        length. Scores do not depend on `doc_id`, so rows with null or duplicate IDs are scored normally and identical
        texts get identical scores. Other columns are ignored, and empty input returns an empty DataFrame.
        """
        return select_texts(docs_df).select("doc_id", self.probability().alias("score"))
