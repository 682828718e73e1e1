"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words is fingerprinted by the minimum hash of its word k-grams. Identical windows select the same
k-gram, so joining document and benchmark fingerprints finds every shared window. Each fingerprint is stored with
its surrounding words and each hit is extended word by word, so hash collisions cannot cause false matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnrisk.functions.sql import named_columns, with_columns
from txnrisk.llm.corpus import DOC_ID, TEXT, WHOLE_ROW, small_batches, select_texts
from txnrisk.llm.words import (
    ALPHANUMERIC_MAP,
    TokenizedTexts,
    hash_ngrams,
    sliding_argmin,
    iter_text_chunks,
)
from txnrisk.operators.skew import MeasuredTable, lookup_join, sparse_lookup_join
from txnrisk.sources.workspace import materialize

WINDOW_WORDS = 13
GRAM_WORDS = 8
MIN_HIT_PERCENT = 5

# The Bloom filter only reduces the join input. Once its size is capped, its false positive rate rises.
FILTER_BITS_PER_FINGERPRINT = 256
MAX_FILTER_BITS = 2**28

_FINGERPRINT_SCHEMA = (
    "width INT, fingerprint BIGINT, place BIGINT, lead_in STRING, onwards STRING"
)
# Use a composite key of id and text hash to handle null and duplicate ids.
_ROW_KEY = {"id_key": f"coalesce({DOC_ID}, 0)", "text_key": f"xxhash64({TEXT})"}
_ROW_KEY_COLUMNS = [f"{expression} AS {name}" for name, expression in _ROW_KEY.items()]


def _winnow(
    word_hashes: np.ndarray, is_start: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimum-hash k-grams for the windows marked by `is_start`."""
    ngram_size = min(GRAM_WORDS, width)
    hashes = hash_ngrams(word_hashes, ngram_size)
    positions = sliding_argmin(hashes, width - ngram_size + 1)[is_start]
    positions = positions[np.diff(positions, prepend=-1) != 0]
    return positions, hashes[positions]


def _build_fingerprint_columns(
    words: TokenizedTexts, positions: np.ndarray, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, dict]:
    """Return each selected k-gram's text index and columns, including the words of any window that contains it."""
    text_indices = np.searchsorted(words.firsts, positions, "right") - 1
    starts = words.firsts[text_indices]
    ends = words.firsts[text_indices + 1]
    return text_indices, {
        "width": np.full(len(positions), width, np.int32),
        "fingerprint": hashes.view(np.int64),
        "place": positions - starts,
        "lead_in": words.runs(
            np.maximum(positions - max(width - GRAM_WORDS, 0), starts), positions
        ).cast(pa.string()),
        "onwards": words.runs(positions, np.minimum(positions + width, ends)).cast(
            pa.string()
        ),
    }


def _count_matching_words(context_column: str, backwards: bool = False) -> str:
    """Count consecutive matching words in a document and an item, moving away from their shared k-gram's start."""
    word_arrays = [
        f"array_remove(split({column}, ' '), '')"
        for column in (context_column, f"item_{context_column}")
    ]
    doc_words, item_words = [
        f"reverse({words})" if backwards else words for words in word_arrays
    ]
    matches = f"zip_with({doc_words}, {item_words}, (ours, theirs) -> ours <=> theirs)"
    return f"array_position(array_append({matches}, false), false) - 1"


class BenchmarkIndex:
    """A fingerprint index over a benchmark table of any size with `item_id` and `text` columns.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is `window_words`
    consecutive words of an item, or the entire item if it is shorter. Items without words match nothing.
    """

    def __init__(self, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS):
        if window_words < 1:
            raise ValueError("A window needs at least one word")

        def compute_fingerprints(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                words = TokenizedTexts.split(chunk["text"], ALPHANUMERIC_MAP)
                hashes = words.hashes()
                remaining = words.remaining()
                widths = np.minimum(words.counts(), window_words)[words.owners()]
                for width in np.unique(widths).tolist():
                    selected_ngrams = _winnow(
                        hashes, (widths == width) & (remaining >= width), width
                    )
                    item_indices, columns = _build_fingerprint_columns(
                        words, *selected_ngrams, width
                    )
                    yield pa.record_batch(
                        {"item_id": chunk["item_id"].take(item_indices)} | columns
                    )

        items_df = benchmark_df.selectExpr(
            "CAST(item_id AS STRING) AS item_id", f"{TEXT} AS text"
        )
        fingerprints_df = (
            items_df.mapInArrow(
                compute_fingerprints, f"item_id STRING, {_FINGERPRINT_SCHEMA}"
            )
            .drop("place")
            .distinct()
        )
        renamed_df = fingerprints_df.withColumnsRenamed(
            {"lead_in": "item_lead_in", "onwards": "item_onwards"}
        )
        self._fingerprints = MeasuredTable.store(renamed_df, "benchmark_fingerprints")
        self._widths = self._fingerprints.rows.selectExpr(
            "sort_array(collect_set(width))"
        ).first()[0]
        self._filter = self._bloom_filter()

    def _bloom_filter(self) -> np.ndarray:
        """Build a Bloom filter as a uint64 array, setting one bit for each 32-bit half of every fingerprint."""
        num_bits = min(
            2
            ** (
                FILTER_BITS_PER_FINGERPRINT * (self._fingerprints.count + 1)
            ).bit_length(),
            MAX_FILTER_BITS,
        )
        halves_df = self._fingerprints.rows.selectExpr(
            "explode(array(fingerprint, shiftright(fingerprint, 32))) AS half"
        )
        grouped = halves_df.groupBy(
            *named_columns(cell=f"shiftright(half & {num_bits - 1}, 6)")
        )
        bitmasks = grouped.agg(
            *named_columns(bits="bit_or(shiftleft(1L, int(half & 63)))")
        ).toArrow()
        bloom_filter = np.zeros(num_bits // 64, np.int64)
        bloom_filter[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
        return bloom_filter.view(np.uint64)

    def _scan(self, docs_df: DataFrame) -> DataFrame:
        """Scan the texts once, emitting one row per document and one per fingerprint that passes the Bloom filter."""
        widths, bloom_filter = self._widths, self._filter

        def probe_bloom_filter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                words = TokenizedTexts.split(chunk["text"], ALPHANUMERIC_MAP)
                hashes = words.hashes()
                remaining = words.remaining()
                keys = {name: chunk[name] for name in ("doc_id", *_ROW_KEY)}
                tables = [pa.table(keys | {"n_words": words.counts()})]
                for width in widths or [WINDOW_WORDS]:
                    positions, fingerprints = _winnow(hashes, remaining >= width, width)
                    for shift in (0, 32):
                        bit_indices = (fingerprints >> shift) & (
                            64 * len(bloom_filter) - 1
                        )
                        is_set = (
                            bloom_filter[(bit_indices >> 6).view(np.int64)]
                            >> (bit_indices & 63)
                        ) & 1 == 1
                        positions = positions[is_set]
                        fingerprints = fingerprints[is_set]
                    row_indices, columns = _build_fingerprint_columns(
                        words, positions, fingerprints, width
                    )
                    tables.append(
                        pa.table(
                            {name: key.take(row_indices) for name, key in keys.items()}
                            | columns
                        )
                    )
                yield from pa.concat_tables(
                    tables, promote_options="default"
                ).combine_chunks().to_batches()

        schema = f"doc_id BIGINT, id_key BIGINT, text_key BIGINT, n_words BIGINT, {_FINGERPRINT_SCHEMA}"
        with small_batches(docs_df.sparkSession):
            return materialize(
                select_texts(docs_df, *_ROW_KEY_COLUMNS).mapInArrow(
                    probe_bloom_filter, schema
                ),
                "benchmark_probes",
            )

    def _judge(self, docs_df: DataFrame, min_hit_percent: float) -> DataFrame:
        scanned_df = self._scan(docs_df)
        probes_df = scanned_df.filter("n_words IS NULL")
        hits_df = lookup_join(
            probes_df,
            self._fingerprints,
            ["width", "fingerprint"],
            [*_ROW_KEY, "place"],
        )
        spans_df = with_columns(
            hits_df.filter("item_onwards IS NOT NULL"),
            start=f"place - ({_count_matching_words('lead_in', backwards=True)})",
            stop=f"place + ({_count_matching_words('onwards')})",
        )
        aggregates = named_columns(
            spans="sort_array(collect_set(struct(start, stop)))",
            item_ids="sort_array(collect_set(item_id))",
        )
        matches_df = (
            spans_df.filter("stop - start >= width").groupBy(*_ROW_KEY).agg(*aggregates)
        )
        max_stop = "greatest(span.stop, sums.reach)"
        merge_expr = f"struct(sums.total + {max_stop} - greatest(span.start, sums.reach) AS total, {max_stop} AS reach)"
        word_counts_df = scanned_df.filter("n_words IS NOT NULL").select(
            "doc_id", *_ROW_KEY, "n_words"
        )
        coverage_df = with_columns(
            word_counts_df.join(matches_df, list(_ROW_KEY), "left"),
            n_hit=f"coalesce(aggregate(spans, struct(0L AS total, 0L AS reach), (sums, span) -> {merge_expr}).total, 0)",
            spans="coalesce(spans, array())",
            item_ids="coalesce(item_ids, array())",
        )
        return with_columns(
            coverage_df,
            contaminated=f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words",
        )

    def overlaps(
        self, docs_df: DataFrame, min_hit_percent: float = MIN_HIT_PERCENT
    ) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_hit`, `item_ids`, the matched word `spans` and `contaminated` for each row.

        A word is a hit if it lies inside any occurrence of a benchmark window. A document is contaminated if
        hits make up at least `min_hit_percent` of its words. Item ids are deduplicated and sorted as strings;
        an item with a null id contributes hits but is not listed.

        Null or empty texts have no words and are never contaminated, and long texts are searched in full. Rows
        with null or duplicate ids are each evaluated on their own text. Other columns are ignored. Empty input
        returns no rows, and an empty benchmark flags no documents.
        """
        overlaps_df = self._judge(docs_df, min_hit_percent)
        return overlaps_df.select(
            "doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated"
        )

    def drop_contaminated(
        self, docs_df: DataFrame, min_hit_percent: float = MIN_HIT_PERCENT
    ) -> DataFrame:
        """Drop the rows that `overlaps` flags as contaminated, preserving all input columns."""
        flagged_df = (
            self._judge(docs_df, min_hit_percent)
            .filter("contaminated")
            .select(*_ROW_KEY, "contaminated")
        )
        keyed_df = docs_df.selectExpr(WHOLE_ROW, *_ROW_KEY_COLUMNS)
        join_keys = list(_ROW_KEY)
        joined_df = sparse_lookup_join(
            keyed_df,
            MeasuredTable.store(flagged_df.distinct(), "contaminated"),
            join_keys,
            ["id_key"],
        )
        return joined_df.filter("contaminated IS NULL").select("whole_row.*")
