"""Exact substring deduplication across a corpus, using super-k-mer partitioning.

Follows disk-based k-mer counters (Deorowicz et al., "KMC 2", 2015), with words in place of bases. A window's
minimiser is its word n-gram with the lowest hash, so equal windows have equal minimisers. Consecutive windows
with the same minimiser form a run and are shuffled to its bucket as one string, about a sixth of the size of
the individual windows. Sorting the windows within each bucket then finds the exact first occurrence of each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.sql import named_columns
from txnrisk.llm.corpus import TEXT, select_texts
from txnrisk.llm.words import (
    CASE_SENSITIVE_MAP,
    TokenizedTexts,
    to_byte_buffer,
    to_string_array,
    byte_sizes,
    hash_ngrams,
    sliding_argmin,
    mix64,
    segment_offsets,
    segment_ids,
    iter_text_chunks,
)
from txnrisk.operators.skew import MeasuredTable, sparse_lookup_join
from txnrisk.session import run_concurrently

WINDOW_WORDS = 20
MINIMISER_WORDS = 5
BUCKET_BYTES = 16 * 2**20
PACKING_BYTES = 4 * 2**20
TYPICAL_RUN_BYTES = 200

# A minimiser is a hot key if it would fill a quarter of a bucket, equivalent to this many runs in the sample.
HOT_SAMPLE_RUNS = 64
MAX_HOT_MINIMISERS = 2**20

# Metadata shuffled with each run. `text_tag` distinguishes different texts that share a `doc_id`.
_HEADER_DTYPE = np.dtype(
    [
        ("key", "<u4"),
        ("doc_id", "<i8"),
        ("text_tag", "<i4"),
        ("start", "<i4"),
        ("stop", "<i4"),
    ]
)
_SPAN_COLUMNS = _HEADER_DTYPE.names[1:]
_TEXT_TAG = f"hash({TEXT}) AS text_tag"


def _super_kmers(
    words: TokenizedTexts, window: int, hot_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and stop word offsets and the partition key of each run of windows.

    To avoid skew, windows with a hot minimiser are keyed individually by their own hash across all buckets.
    """
    word_hashes = words.hashes()
    ngram_size = min(MINIMISER_WORDS, window)
    ngram_hashes = hash_ngrams(word_hashes, ngram_size)
    starts = np.flatnonzero(words.remaining() >= window)
    minimisers = sliding_argmin(ngram_hashes, window - ngram_size + 1)[starts]
    is_run_start = np.diff(minimisers, prepend=-1) != 0
    keys = ngram_hashes[minimisers].astype(np.uint32)
    if (
        len(hot_keys)
        and (is_hot := hot_keys[np.searchsorted(hot_keys[:-1], keys)] == keys).any()
    ):
        is_run_start |= is_hot
        keys[is_hot] = hash_ngrams(word_hashes, window)[starts[is_hot]]
    first_idx = np.flatnonzero(is_run_start)
    return (
        starts[first_idx],
        starts[first_idx] + np.diff(first_idx, append=len(starts)) + window - 1,
        keys[first_idx],
    )


def _extract_runs(
    source: pa.Table,
    words: TokenizedTexts,
    starts: np.ndarray,
    stops: np.ndarray,
    keys: np.ndarray,
) -> pa.Table:
    """Extract word spans from the texts in `source`, whose `start` column is each text's offset in its document."""
    text_ids = np.searchsorted(words.firsts, starts, "right") - 1
    shift = source["start"].to_numpy()[text_ids] - words.firsts[text_ids]
    return pa.table(
        {
            "key": keys,
            "doc_id": source["doc_id"].to_numpy()[text_ids],
            "text_tag": source["text_tag"].to_numpy()[text_ids],
            "start": (starts + shift).astype(np.int32),
            "stop": (stops + shift).astype(np.int32),
            "words": words.runs(starts, stops),
        }
    )


def _has_duplicate_key(runs: pa.Table) -> np.ndarray:
    key_ids = runs["key"].combine_chunks().dictionary_encode().indices.to_numpy()
    return np.bincount(key_ids)[key_ids] > 1


def _find_duplicate_runs(runs: pa.Table, candidate_idx: np.ndarray) -> np.ndarray:
    """Return the indices of candidate runs whose words exactly match an earlier candidate."""
    if not len(candidate_idx):
        return candidate_idx
    candidates = runs.take(candidate_idx).combine_chunks()
    order = pc.sort_indices(
        candidates,
        [(name, "ascending") for name in ("key", "words", "doc_id", "start")],
    )
    sorted_runs = candidates.take(order)
    is_group_start = np.append(
        True,
        pc.not_equal(sorted_runs["words"][1:], sorted_runs["words"][:-1]).to_numpy(),
    )
    first_idx = np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1]
    doc_id = sorted_runs["doc_id"].to_numpy()
    start = sorted_runs["start"].to_numpy()
    return candidate_idx[order.to_numpy()][
        (doc_id != doc_id[first_idx]) | (start != start[first_idx])
    ]


def _merge_ranges(
    doc_id: np.ndarray, text_tag: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> dict[str, np.ndarray]:
    """Sort word spans and merge adjacent or overlapping spans within each document."""
    order = np.lexsort((start, text_tag, doc_id))
    doc_id = doc_id[order]
    text_tag = text_tag[order]
    start = start[order]
    stop = stop[order]
    doc_offset = (
        np.cumsum((doc_id != np.roll(doc_id, 1)) | (text_tag != np.roll(text_tag, 1)))
        << 32
    )
    max_stop = np.maximum.accumulate(doc_offset + stop)
    first_idx = np.flatnonzero(doc_offset + start > np.append(-1, max_stop)[:-1])
    return dict(
        zip(
            _SPAN_COLUMNS,
            (
                doc_id[first_idx],
                text_tag[first_idx],
                start[first_idx],
                np.maximum.reduceat(stop, first_idx),
            ),
        )
    )


def _deduplicate_runs(runs: pa.Table) -> pa.Table:
    """Pre-aggregate runs: keep the earliest occurrence and reduce duplicates to removal spans with empty `words`."""
    is_duplicate = byte_sizes(runs["words"]) == 0
    is_duplicate[
        _find_duplicate_runs(
            runs, np.flatnonzero(_has_duplicate_key(runs) & ~is_duplicate)
        )
    ] = True
    spans = _merge_ranges(
        *(runs[name].to_numpy()[is_duplicate] for name in _SPAN_COLUMNS)
    )
    keys = mix64(spans["doc_id"].view(np.uint64)).astype(np.uint32)
    duplicates = pa.table(
        {
            "key": keys,
            **spans,
            "words": pa.repeat(pa.scalar(b"", pa.large_binary()), len(keys)),
        }
    )
    return pa.concat_tables([runs.filter(~is_duplicate), duplicates])


def _serialize_runs(runs: pa.Table, num_buckets: int) -> pa.RecordBatch:
    """Serialize the runs' headers, byte sizes and words into one compressed payload per bucket."""
    bucket = runs["key"].to_numpy() % num_buckets
    sorted_runs = runs.take(np.argsort(bucket, kind="stable"))
    headers = np.rec.fromarrays(
        [sorted_runs[name].to_numpy() for name in _HEADER_DTYPE.names], _HEADER_DTYPE
    ).view(np.ndarray)
    data, offsets = to_byte_buffer(sorted_runs["words"].combine_chunks())
    sizes = np.diff(offsets).astype("<u4")
    compress = zstandard.ZstdCompressor(level=1).compress
    bucket_ids, counts = np.unique(bucket, return_counts=True)
    payloads = [
        compress(
            b"".join(
                [
                    headers[start:end].view(np.uint8),
                    sizes[start:end],
                    data[offsets[start] : offsets[end]],
                ]
            )
        )
        for start, end in pairwise(segment_offsets(counts))
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids.astype(int),
            "runs": counts,
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_runs(batch: pa.RecordBatch) -> pa.Table:
    headers = []
    sizes = []
    data = []
    decompress = zstandard.ZstdDecompressor().decompress
    for count, payload in zip(batch["runs"].to_pylist(), batch["parcel"].to_pylist()):
        content = memoryview(decompress(payload))
        sizes_start = count * _HEADER_DTYPE.itemsize
        headers.append(content[:sizes_start])
        sizes.append(content[sizes_start : sizes_start + 4 * count])
        data.append(content[sizes_start + 4 * count :])
    header = np.frombuffer(b"".join(headers), _HEADER_DTYPE)
    words = to_string_array(
        np.frombuffer(b"".join(data), np.uint8),
        segment_offsets(np.frombuffer(b"".join(sizes), "<u4")),
    )
    return pa.table(
        {name: header[name].copy() for name in _HEADER_DTYPE.names} | {"words": words}
    )


def _find_hot_minimisers(
    texts: DataFrame, window: int, bucket_bytes: int
) -> np.ndarray:
    """Return the sorted minimisers with the highest sampled document frequency. They only affect partitioning."""

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = TokenizedTexts.split(chunk["text"], CASE_SENSITIVE_MAP)
            starts, _, keys = _super_kmers(words, window, np.empty(0, np.uint32))
            yield pa.record_batch(
                {"key": np.unique(words.owners()[starts] << 32 | keys) & 0xFFFFFFFF}
            )

    sample = texts.sample(
        fraction=min(HOT_SAMPLE_RUNS * 4 * TYPICAL_RUN_BYTES / bucket_bytes, 1.0),
        seed=0,
    )
    counts = (
        sample.select("text")
        .mapInArrow(extract_keys, "key BIGINT")
        .groupBy("key")
        .count()
    )
    hot_keys = (
        counts.filter(F.col("count") >= HOT_SAMPLE_RUNS)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_MINIMISERS)
    )
    return np.sort(hot_keys.toArrow()["key"].to_numpy()).astype(np.uint32)


def _find_repeated_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return word spans (`doc_id`, `text_tag`, `start`, `stop`) that together cover exactly the duplicate windows."""
    hot_keys, total_bytes = run_concurrently(
        texts.sparkSession,
        lambda: _find_hot_minimisers(texts, window, bucket_bytes),
        lambda: texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0],
    )
    windows_per_run = (max(window - MINIMISER_WORDS, 0) + 2) / 2
    shuffle_bytes = total_bytes * (1 + (window - 1) / windows_per_run)
    num_buckets = max(
        math.ceil(shuffle_bytes / bucket_bytes),
        4 * texts.sparkSession.sparkContext.defaultParallelism,
    )

    def partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, PACKING_BYTES):
            words = TokenizedTexts.split(chunk["text"], CASE_SENSITIVE_MAP)
            yield _serialize_runs(
                _deduplicate_runs(
                    _extract_runs(chunk, words, *_super_kmers(words, window, hot_keys))
                ),
                num_buckets,
            )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Deduplicate whenever the buffer doubles, so a passage emitted by every task cannot exhaust memory.
        buffer = []
        buffer_bytes = 0
        max_bytes = 2 * bucket_bytes
        for batch in batches:
            buffer.append(_deserialize_runs(batch))
            if (buffer_bytes := buffer_bytes + buffer[-1].nbytes) > max_bytes:
                buffer = [_deduplicate_runs(pa.concat_tables(buffer))]
                buffer_bytes = buffer[0].nbytes
                max_bytes = max(max_bytes, 2 * buffer[0].nbytes)
        runs = _deduplicate_runs(pa.concat_tables(buffer))
        # A run with a unique minimiser has no duplicate windows, even within the run itself.
        candidates = runs.filter(_has_duplicate_key(runs))
        words = TokenizedTexts.split(
            candidates["words"].combine_chunks(), CASE_SENSITIVE_MAP
        )
        starts = np.flatnonzero(words.remaining() >= window)
        keys = hash_ngrams(words.hashes(), window)[starts].astype(np.uint32)
        for table in (
            runs,
            _deduplicate_runs(
                _extract_runs(candidates, words, starts, starts + window, keys)
            ),
        ):
            yield from table.select(_SPAN_COLUMNS).filter(
                byte_sizes(table["words"]) == 0
            ).to_batches()

    payloads = texts.selectExpr("*", "0 AS start").mapInArrow(
        partition_runs, "bucket BIGINT, runs BIGINT, parcel BINARY"
    )
    return payloads.groupBy("bucket").applyInArrow(
        find_duplicates, "doc_id BIGINT, text_tag INT, start INT, stop INT"
    )


def _remove_spans(chunk: pa.RecordBatch, keep_spacing: bool) -> pa.RecordBatch:
    """Remove the word spans given by the `starts` and `stops` columns from each text."""
    words = TokenizedTexts.split(chunk["text"], CASE_SENSITIVE_MAP)
    row_ids = segment_ids(chunk["starts"].value_lengths().fill_null(0).to_numpy())
    spans = _merge_ranges(
        row_ids,
        row_ids,
        chunk["starts"].flatten().to_numpy(),
        chunk["stops"].flatten().to_numpy(),
    )
    row_ids = spans["doc_id"]
    starts = spans["start"]
    stops = spans["stop"]
    first_word = words.firsts[row_ids] + starts
    last_word = words.firsts[row_ids] + stops - 1
    if keep_spacing:
        content, offsets = words.raw.tobytes(), segment_offsets(
            byte_sizes(chunk["text"]) + 2
        )
        doc_starts = offsets[:-1] + 1
        doc_ends = offsets[1:] - 1
        splits = [
            words.raw_ends[first_word] + 1 - np.diff(words.bounds)[first_word],
            words.raw_ends[last_word] + 1,
        ]
    else:
        content, doc_starts, doc_ends = (
            words.data.tobytes(),
            words.bounds[words.firsts[:-1]],
            words.bounds[words.firsts[1:]],
        )
        splits = [words.bounds[first_word], words.bounds[last_word + 1]]
    splits = np.column_stack(splits).ravel().tolist()
    span_offsets = np.searchsorted(row_ids, np.arange(len(chunk) + 1))
    cleaned_texts = []
    for doc_start, doc_end, (low, high) in zip(
        doc_starts.tolist(), doc_ends.tolist(), pairwise(span_offsets.tolist())
    ):
        boundaries = [doc_start, *splits[2 * low : 2 * high], doc_end]
        text = b"".join(
            content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        cleaned_texts.append(text if keep_spacing else text[:-1])
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts(),
            "n_removed": np.diff(segment_offsets(stops - starts)[span_offsets]),
            "removed": pa.ListArray.from_arrays(
                span_offsets,
                pa.StructArray.from_arrays([starts, stops], _SPAN_COLUMNS[2:]),
            ),
            "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        }
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    keep_spacing: bool = True,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove duplicate passages, returning `doc_id`, `n_words`, `n_removed`, `removed` spans and `text` per row.

    Words are split on ASCII whitespace and compared verbatim. A word is removed if it lies in a window of
    `window_words` words that also occurs earlier: under a lower id, or earlier in the same document. Windows are
    matched against the original input. Without `keep_spacing`, the remaining words are joined by single spaces.

    Null or empty texts produce an empty text, and long texts are processed in full. Rows with a null id cannot
    be ordered, so they are excluded from matching and lose no words. Rows that share an id are ordered only by
    word position, so duplicate rows tie and get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    texts = select_texts(docs, _TEXT_TAG)
    spans = _find_repeated_spans(
        texts.filter("doc_id IS NOT NULL"), window_words, bucket_bytes
    )
    spans_by_doc = spans.groupBy("doc_id", "text_tag").agg(
        *named_columns(spans="collect_set(struct(start, stop))")
    )
    span_arrays = spans_by_doc.select(
        "doc_id", "text_tag", *named_columns(starts="spans.start", stops="spans.stop")
    )
    span_lookup = MeasuredTable.store(span_arrays, "repeated_spans")

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_spans(chunk, keep_spacing) for chunk in iter_text_chunks(batches)
        )

    texts_with_spans = sparse_lookup_join(
        texts, span_lookup, ["doc_id", "text_tag"], ["doc_id"]
    )
    schema = "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start INT, stop INT>>, text STRING"
    return texts_with_spans.mapInArrow(remove_duplicates, schema)
