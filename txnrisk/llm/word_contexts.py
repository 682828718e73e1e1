"""Word-level bigram, trigram and skip-gram features, stored in hash tables that scale with the corpus.

Each hash table is a Spark table of blocks, one per `BLOCK_TOKENS` training tokens. A block has 2**32 slots and
stores only those in use, so every observed context has its own rows. No task holds more than one block in memory:
tokens are shuffled to their weights. A token is first looked up in the skip-gram table, partitioned by its
second-to-last context word, then shuffled with those logits to the block that holds the bigram and trigram rows
of its last context word.

Each table is trained on the residual of the class model and the preceding tables. Words with a dedicated class,
and pairs of the most frequent words, already have rows in the class model, which keeps hot keys out of the blocks.

The n-gram (bigram and trigram) table is larger than the corpus, so it is not materialized when scoring the corpus
itself. Instead, each task trains a block and immediately scores its tokens, and the blocks are processed in
sequential groups called waves. In that case the texts are tokenized and hashed once for both tables, which read
the precomputed word codes and each token's wave number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.sql import named_columns, with_columns
from txnrisk.llm.corpus import small_batches
from txnrisk.llm.max_entropy import (
    BRANCHING_FACTOR,
    NUM_CLASSES,
    NUM_FREQUENT_WORDS,
    MAX_LOGIT,
    NUM_PAIRED_WORDS,
    ClassModel,
    Gradient,
    UnpairedContextWeights,
    batch_slices,
    get_softmax_paths,
    class_probabilities,
    lag_values,
)
from txnrisk.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    to_byte_buffer,
    to_string_array,
    mix64,
    segment_offsets,
    release_freed_memory,
    iter_text_chunks,
)
from txnrisk.session import clean_up_shuffle_files
from txnrisk.sources.workspace import materialize

BLOCK_TOKENS = 2**19
TOKENS_PER_SHUFFLE_BATCH = 2**19
# Text chunk size at which the derived arrays fit in the CPU cache.
CPU_CACHE_BYTES = 2**17
# Only one wave's tokens are on disk at a time, but each wave scans the codes of all tokens.
MAX_WAVES = 6
MIN_WAVE_BLOCKS = 8
# Task startup costs as much as a short pass over a block, so each task processes up to this many blocks in sequence.
BLOCKS_PER_TASK = 8
TASKS_PER_CORE = 2
# Gains and class log probabilities are multiples of these, so sums are exact in any order and identical texts tie.
GAIN_UNIT = 2.0**-20
CLASS_UNIT = 2.0**-32

# A word code holds the 1-based class in its low bits and, above them, a hash that identifies the word within its class.
_CLASS_BITS = NUM_CLASSES.bit_length()
_CLASS_MASK = 2**_CLASS_BITS - 1
_NO_WAVE = np.uint8(255)
_TOKEN_DTYPE = np.dtype(
    [
        ("last", "<u8"),
        ("before", "<u8"),
        ("row_no", "<i8"),
        ("class", "<u4"),
        ("is_training", "<u4"),
    ],
    align=True,
)
_GAIN_DTYPE = np.dtype([("row_no", "<i8"), ("gain", "<f8")])
_SLOT_DTYPE = np.dtype("<u4")
# Offsets that turn the sum of a frequent word's code and the preceding code into their trigram hash; 0 for other words.
_FREQUENT_CODES = np.arange(NUM_FREQUENT_WORDS + 1, dtype=np.uint64)
_TRIGRAM_OFFSETS = np.pad(
    mix64(_FREQUENT_CODES + 1) * GOLDEN_RATIO_64 - _FREQUENT_CODES, (0, 1)
)

# A payload holds one of: a block's slots and weights, tokens with optional skip-gram logits, or gains.
_PAYLOAD_SCHEMA = (
    "block INT, is_weights BOOLEAN, size INT, records BINARY, levels BINARY"
)
_PAYLOAD_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "is_weights": pa.bool_(),
        "size": pa.int32(),
        "records": pa.binary(),
        "levels": pa.binary(),
    }
)

# Trained weights are quantized to one byte. The levels span the full logit range and are densest around zero.
_QUANTIZATION_STEP = math.asinh(2 * MAX_LOGIT) / 127
_LEVELS = (
    np.sinh(np.arange(256, dtype=np.uint8).view(np.int8) * _QUANTIZATION_STEP) / 2
).astype(np.float32)
_LEVEL_PAIRS = _LEVELS[np.arange(2**16, dtype=np.uint16).view(np.uint8)].view(np.uint64)


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    """Quantize each weight to the nearest level. Most weights are small enough to round to 0 and are skipped."""
    levels = np.zeros(weights.shape, np.int8)
    large_indices = np.flatnonzero(np.abs(weights) > _QUANTIZATION_STEP * 0.249)
    scaled = (
        np.arcsinh(
            2 * weights.take(large_indices, mode="wrap").clip(-MAX_LOGIT, MAX_LOGIT)
        )
        / _QUANTIZATION_STEP
    )
    levels.ravel()[large_indices] = np.rint(scaled).astype(np.int8)
    return levels.view(np.uint8)


def _dequantize_weights(levels: np.ndarray) -> np.ndarray:
    """Convert quantization levels back to weight rows, looking up two levels at a time."""
    return (
        _LEVEL_PAIRS.take(levels.view(np.uint16), mode="wrap")
        .view(np.float32)
        .reshape(-1, BRANCHING_FACTOR)
    )


def _encode_payload(
    block: int, records: np.ndarray, levels: np.ndarray | None, is_weights: bool = False
) -> dict:
    """Build a compressed payload. Records are transposed into byte planes to group their many constant bytes."""
    byte_planes = np.ascontiguousarray(
        records.view(np.uint8).reshape(-1, records.itemsize).T
    )
    compressed = [
        None if part is None else pa.compress(part.ravel(), "zstd", asbytes=True)
        for part in (byte_planes, levels)
    ]
    return dict(
        zip(_PAYLOAD_ARROW_SCHEMA.names, (block, is_weights, len(records), *compressed))
    )


def _hash_to_blocks(keys: np.ndarray, blocks: int) -> np.ndarray:
    return ((mix64(keys) & 0xFFFFFFFF) * blocks >> 32).astype(
        np.min_scalar_type(blocks)
    )


def _partition_records(
    keys: np.ndarray,
    blocks: int,
    records: np.ndarray,
    levels: np.ndarray | None = None,
    first: int = 0,
) -> pa.RecordBatch:
    """Hash-partition records by key into one payload per non-empty block. Block IDs start at `first`."""
    block_ids = _hash_to_blocks(keys, blocks)
    order = np.argsort(block_ids, kind="stable")
    sizes = np.bincount(block_ids)
    offsets, payloads = segment_offsets(sizes), []
    for block in np.flatnonzero(sizes).tolist():
        indices = order[offsets[block] : offsets[block + 1]]
        payloads.append(
            _encode_payload(
                first + block,
                records.take(indices),
                None if levels is None else levels.take(indices, axis=1),
            )
        )
    return pa.RecordBatch.from_pylist(payloads, _PAYLOAD_ARROW_SCHEMA)


def _iter_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()
    release_freed_memory()


def _group_payloads_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[dict]]]:
    return groupby(_iter_payloads(batches), itemgetter("block"))


def _batch_payloads(payloads: Iterable[dict]) -> Iterator[list[dict]]:
    """Group payloads into batches of about twice `BLOCK_TOKENS` records, so most blocks need only one batch."""
    batch, size = [], 0
    for payload in payloads:
        batch.append(payload)
        if (size := size + payload["size"]) >= 2 * BLOCK_TOKENS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _decompress_array(data: bytes | None, *shape: int) -> np.ndarray:
    if data is None:
        return np.zeros(shape, np.uint8)
    return np.frombuffer(
        pa.decompress(data, math.prod(shape), "zstd", asbytes=True), np.uint8
    ).reshape(shape)


def _decode_records(payloads: list[dict], dtype: np.dtype) -> np.ndarray:
    offsets = segment_offsets([payload["size"] for payload in payloads]).tolist()
    rows = np.empty((offsets[-1], dtype.itemsize), np.uint8)
    for payload, start, stop in zip(payloads, offsets, offsets[1:]):
        rows[start:stop] = _decompress_array(
            payload["records"], dtype.itemsize, payload["size"]
        ).T
    return rows.ravel().view(dtype)


def _carried(payloads: list[dict]) -> np.ndarray:
    """Decode the quantized skip-gram logits, indexed by softmax step, token and branch; zero for tokens with none."""
    return np.concatenate(
        [
            _decompress_array(payload["levels"], 2, payload["size"], BRANCHING_FACTOR)
            for payload in payloads
        ],
        axis=1,
    )


def _encode_words(
    hashes: np.ndarray, classes: np.ndarray, hash_bits: int
) -> np.ndarray:
    return (
        (hashes >> (64 - hash_bits) << _CLASS_BITS) * (classes >= NUM_FREQUENT_WORDS)
        + classes.view(np.uint64)
        + 1
    )


def _previous_two_codes(
    codes: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    last = lag_values(codes, text_offsets)
    return last, lag_values(last, text_offsets)


def _has_context(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    return (last > NUM_PAIRED_WORDS) | (before > NUM_PAIRED_WORDS)


def _tokens(
    chunk: pa.RecordBatch,
    counts: np.ndarray,
    codes: np.ndarray,
    last: np.ndarray,
    before: np.ndarray,
) -> np.ndarray:
    """Build token records, where `counts` is the number of tokens from each row of the chunk."""
    tokens = np.empty(len(codes), _TOKEN_DTYPE)
    tokens["last"], tokens["before"], tokens["class"] = (
        last,
        before,
        (codes & _CLASS_MASK) - 1,
    )
    for name in ("row_no", "is_training"):
        tokens[name] = np.repeat(chunk[name].to_numpy(zero_copy_only=False), counts)
    return tokens


def _concat_tokens(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([part.view(np.uint8) for part in parts]).view(_TOKEN_DTYPE)


def _skip_contexts(tokens: np.ndarray) -> np.ndarray:
    """Return each token's skip-gram context, or 0 if the class model covers it."""
    before = tokens["before"]
    return (before * (before > NUM_FREQUENT_WORDS))[None]


def _hash_trigrams(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mix64(last + 1) * GOLDEN_RATIO_64 + before


def _ngram_contexts(tokens: np.ndarray) -> np.ndarray:
    """Return each token's bigram context (0 if the class model covers it) and trigram context."""
    last = tokens["last"]
    return np.stack(
        [last * (last > NUM_FREQUENT_WORDS), _hash_trigrams(last, tokens["before"])]
    )


def _ngram_keys(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Return each token's partition key: its bigram context if it has one, otherwise its trigram context."""
    keys = _TRIGRAM_OFFSETS.take(
        np.minimum(last, NUM_FREQUENT_WORDS + 1).view(np.int64), mode="wrap"
    )
    keys += last
    keys += before * (last <= NUM_FREQUENT_WORDS)
    return keys


def _base_slots(contexts: np.ndarray) -> np.ndarray:
    return (mix64(contexts) >> 32).astype(_SLOT_DTYPE)


def _slots(tokens: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Return hash slots indexed by feature, softmax step and token. Context 0 maps to slot 0, whose weights stay zero."""
    base_slots = _base_slots(contexts)
    return np.stack(
        [
            base_slots,
            (base_slots + tokens["class"] // BRANCHING_FACTOR + 1) * (contexts > 0),
        ],
        axis=1,
    )


def _sort_slots(slots: np.ndarray) -> np.ndarray:
    """Return the stable sort indices and the sorted slots. Sorting both as one packed key is faster than `argsort`."""
    keys = slots.astype("<u8")
    keys <<= 32
    keys |= np.arange(len(slots), dtype=_SLOT_DTYPE)
    keys.sort()
    return keys.view(_SLOT_DTYPE).reshape(-1, 2).T


def _reindex_slots(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Assign dense IDs to slots: repeated slots first in ascending order, then singletons in input order.

    Returns the ID of each occurrence, the slot of each ID, and the number of distinct repeated slots.
    """
    order, sorted_slots = _sort_slots(slots)
    equals_previous = np.pad(sorted_slots[1:] == sorted_slots[:-1], 1)
    repeated = np.flatnonzero(equals_previous[:-1] | equals_previous[1:])
    is_first = ~equals_previous.take(repeated)
    dense_ids = np.full(len(slots), -1, np.int32)
    dense_ids[order[repeated]] = np.cumsum(is_first, dtype=np.int32) - 1
    repeated_slots = sorted_slots[repeated.compress(is_first)]
    singletons = np.flatnonzero(dense_ids < 0)
    dense_ids[singletons] = np.arange(
        len(repeated_slots), len(repeated_slots) + len(singletons), dtype=np.int32
    )
    return (
        dense_ids,
        np.concatenate([repeated_slots, slots.take(singletons)]),
        len(repeated_slots),
    )


def _class_logits(
    model: UnpairedContextWeights, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class model's logits and the target branches along each token's softmax path."""
    nodes, targets = get_softmax_paths(tokens["class"])
    last, before = (
        (tokens[field] & _CLASS_MASK).view(np.int64) for field in ("last", "before")
    )
    return model.logits(last, before, nodes), targets


def _compute_gains(
    model: UnpairedContextWeights,
    tokens: np.ndarray,
    features: Iterable,
    with_classes: bool,
) -> np.ndarray:
    """Compute the gain in each token's log10 class probability from the quantized feature logits.

    If `with_classes` is set, return the full log10 probability instead.
    """
    logits, targets = _class_logits(model, tokens)
    base_probs = class_probabilities(logits, targets)
    for levels in features:
        logits += _dequantize_weights(levels)
    gains = (
        np.rint(np.log10(class_probabilities(logits, targets) / base_probs) / GAIN_UNIT)
        * GAIN_UNIT
    )
    return (
        gains + np.rint(np.log10(base_probs) / CLASS_UNIT) * CLASS_UNIT
        if with_classes
        else gains
    )


def _sum_gains_by_row(row_nos: np.ndarray, gains: np.ndarray) -> np.ndarray:
    rows = pa.array(np.ascontiguousarray(row_nos)).dictionary_encode()
    sums = np.empty(len(rows.dictionary), _GAIN_DTYPE)
    sums["row_no"], sums["gain"] = rows.dictionary.to_numpy(), np.bincount(
        rows.indices.to_numpy(), gains
    )
    return sums


class _GradientDescent:
    """One epoch of gradient descent over a block's training tokens, independent of their input order.

    Most weight rows are used only once and need a single update, so they are quantized and written sequentially.
    Only repeated rows are kept in full precision during training.
    """

    def __init__(
        self,
        model: UnpairedContextWeights,
        payloads: list[dict],
        context_fn: Callable,
        seed: int,
    ):
        tokens = _decode_records(payloads, _TOKEN_DTYPE)
        training = np.flatnonzero(tokens["is_training"])
        held_out = np.flatnonzero(tokens["is_training"] == 0)
        content_order = np.argsort(
            (
                mix64(_hash_trigrams(tokens["last"], tokens["before"]))
                + tokens["class"]
            ).take(training)
        )
        order = np.append(
            np.random.default_rng(seed % 2**64).permutation(
                training.take(content_order)
            ),
            held_out,
        )
        self._model, self._tokens = model, (tokens := tokens.take(order))
        self._carried = (
            _carried(payloads).take(order, axis=1)
            if any(map(itemgetter("levels"), payloads))
            else None
        )

        training_batches = batch_slices(len(training))
        self._batches = training_batches + batch_slices(len(order), start=len(training))
        batch_slots = (
            _slots(tokens[batch], context_fn(tokens[batch])).ravel()
            for batch in self._batches
        )
        # Prepend slot 0 twice so it counts as repeated and always maps to row 0.
        rows, self._slots, num_repeated = _reindex_slots(
            np.concatenate([np.zeros(2, _SLOT_DTYPE), *batch_slots])
        )
        self._rows, self._levels = rows[2:].reshape(len(order), -1), np.zeros(
            (len(self._slots), BRANCHING_FACTOR), np.uint8
        )
        self._learn(training_batches, num_repeated)

    def _learn(self, batches: list[slice], num_repeated: int) -> None:
        # The extra row stays zero and is a placeholder for all singleton rows.
        weights = np.zeros((num_repeated + 1, BRANCHING_FACTOR), np.float32)
        update_counts = np.zeros(num_repeated)
        for batch in batches:
            (logits, targets), rows = _class_logits(
                self._model, self._tokens[batch]
            ), self._rows_of(batch)
            if self._carried is not None:
                logits += _dequantize_weights(self._carried[:, batch])
            for feature_rows in rows:
                logits += weights.take(feature_rows, axis=0, mode="clip")
            gradient = Gradient(logits, targets)
            rows = rows.ravel()
            repeated = np.flatnonzero((rows > 0) & (rows < num_repeated))
            singletons = np.flatnonzero(rows >= num_repeated)
            gradient.take_sparse_step(
                weights, update_counts, rows.take(repeated), repeated
            )
            if len(singletons):
                self._levels[rows[singletons[0]] : rows[singletons[-1]] + 1] = (
                    _quantize_weights(gradient.first_weights(singletons))
                )
        for row_slice in batch_slices(num_repeated):
            self._levels[row_slice] = _quantize_weights(weights[row_slice])

    def _rows_of(self, batch: slice) -> np.ndarray:
        """Return the weight row of each softmax step, per feature. A batch's row indices are stored contiguously."""
        return (
            self._rows[batch]
            .reshape(-1, 2 * (batch.stop - batch.start))
            .astype(np.int64)
        )

    def _features(self, batch: slice) -> list[np.ndarray]:
        """Return the quantized logits of each feature."""
        skip_levels = [] if self._carried is None else [self._carried[:, batch]]
        return [
            *skip_levels,
            *self._levels.take(self._rows_of(batch), axis=0, mode="clip"),
        ]

    def block(self) -> _WeightBlock:
        """Return the trained weights in their storage format."""
        order, slots = _sort_slots(self._slots)
        return _WeightBlock(slots.copy(), self._levels.take(order, axis=0))

    def gains(self, with_classes: bool) -> np.ndarray:
        """Compute the same result as `_WeightBlock.gains` for all tokens, without repeating the slot lookups."""
        gains = [
            _compute_gains(
                self._model, self._tokens[batch], self._features(batch), with_classes
            )
            for batch in self._batches
        ]
        return _sum_gains_by_row(self._tokens["row_no"], np.concatenate(gains))


@dataclass(frozen=True)
class _WeightBlock:
    """A block's occupied slots, in ascending order from 0, and their quantized weights."""

    slots: np.ndarray
    levels: np.ndarray

    @classmethod
    def unpack(cls, parcel: dict) -> _WeightBlock:
        return cls(
            _decode_records([parcel], _SLOT_DTYPE),
            _decompress_array(parcel["levels"], parcel["size"], BRANCHING_FACTOR),
        )

    def pack(self, block: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [_encode_payload(block, self.slots, self.levels, is_weights=True)],
            _PAYLOAD_ARROW_SCHEMA,
        )

    def look_up(self, tokens: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Return quantized weights by feature, softmax step, token and branch; zero for contexts unseen in training."""
        slots = _slots(tokens, contexts)
        rows = self.slots[:-1].searchsorted(slots)
        return self.levels.take(rows * (self.slots.take(rows) == slots), axis=0)

    def gains(
        self,
        model: UnpairedContextWeights,
        tokens: np.ndarray,
        skip_levels: np.ndarray,
        with_classes: bool,
    ) -> np.ndarray:
        """Compute each row's log10 probability gain from this block's n-grams and the given skip-gram logits."""
        features = [skip_levels, *self.look_up(tokens, _ngram_contexts(tokens))]
        gains = [
            _compute_gains(
                model,
                tokens[batch],
                (levels[:, batch] for levels in features),
                with_classes,
            )
            for batch in batch_slices(len(tokens))
        ]
        return _sum_gains_by_row(tokens["row_no"], np.concatenate(gains))


def _iter_block_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_WeightBlock, list[dict]]]:
    """Yield each block's weights with each batch of token payloads that follows them. Untrained blocks are empty."""
    for _, payloads in _group_payloads_by_block(batches):
        block = _WeightBlock(
            np.zeros(1, _SLOT_DTYPE), np.zeros((1, BRANCHING_FACTOR), np.uint8)
        )
        for is_weights, group in groupby(payloads, itemgetter("is_weights")):
            if is_weights:
                block = _WeightBlock.unpack(next(group))
            else:
                yield from (
                    (block, payload_batch) for payload_batch in _batch_payloads(group)
                )


def _repartition_by_block(payloads: DataFrame, blocks: int) -> DataFrame:
    """Repartition payloads by block, sorted so that each block's weights immediately precede its tokens."""
    cores = payloads.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        blocks,
        cores * max(math.ceil(blocks / (cores * BLOCKS_PER_TASK)), TASKS_PER_CORE),
    )
    return payloads.repartitionById(
        num_partitions, F.col("block") % num_partitions
    ).sortWithinPartitions("block", F.desc("is_weights"))


@dataclass(frozen=True)
class ContextLayout:
    """Hash table configuration: the class model, tokenizer, number of blocks per table and word hash width."""

    model: ClassModel
    split: Callable[[pa.RecordBatch], TokenizedTexts]
    blocks: int
    hash_bits: int

    @classmethod
    def sized(
        cls, model: ClassModel, split: Callable, tokens: int, vocab_size: int
    ) -> ContextLayout:
        """Size a layout for a corpus, giving each class a hash space over 256 times the vocabulary size."""
        hash_bits = min(vocab_size.bit_length() + 8, 64 - _CLASS_BITS)
        return cls(model, split, max(math.ceil(tokens / BLOCK_TOKENS), 1), hash_bits)

    @property
    def _code_bytes(self) -> int:
        return math.ceil((self.hash_bits + _CLASS_BITS) / 8)

    @property
    def waves(self) -> int:
        """The number of waves used to process the n-gram blocks when they are not materialized."""
        return min(math.ceil(self.blocks / MIN_WAVE_BLOCKS), MAX_WAVES)

    def coder(
        self,
    ) -> Callable[[TokenizedTexts, np.ndarray, np.ndarray], dict[str, pa.Array]]:
        """Return a function that encodes words, hashes and classes as the columns `parcels` accepts instead of text.

        The columns hold each text's token `codes` and their `waves`, where `_NO_WAVE` marks tokens without a context.
        """
        blocks = self.blocks
        hash_bits = self.hash_bits
        code_bytes = self._code_bytes
        wave_by_block = (np.arange(blocks) % self.waves).astype(np.uint8)

        def encode(
            words: TokenizedTexts, hashes: np.ndarray, classes: np.ndarray
        ) -> dict[str, pa.Array]:
            codes = _encode_words(hashes, classes, hash_bits)
            last, before = _previous_two_codes(codes, words.firsts)
            waves = wave_by_block.take(
                _hash_to_blocks(_ngram_keys(last, before), blocks)
            )
            waves |= ~_has_context(last, before) * _NO_WAVE
            data = (
                np.ndarray(len(codes), f"V{code_bytes}", codes, strides=(8,))
                .copy()
                .view(np.uint8)
            )
            return {
                "codes": to_string_array(data, words.firsts * code_bytes).cast(
                    pa.binary()
                ),
                "waves": to_string_array(waves, words.firsts).cast(pa.binary()),
            }

        return encode

    def parcels(
        self, rows: DataFrame, wave: int | None = None, only_skipping: bool = False
    ) -> DataFrame:
        """Partition the tokens that have a word context into payloads by skip-gram block.

        `wave` filters to one wave, and `only_skipping` to tokens with a skip-gram context. Tokens without one are
        routed directly to their n-gram block, numbered after the skip-gram blocks here. `rows` must have either
        the columns produced by `coder` or a `text` column.
        """
        word_classes = self.model.classes
        split = self.split
        blocks = self.blocks
        hash_bits = self.hash_bits
        is_encoded = "codes" in rows.columns
        code_bytes = self._code_bytes
        num_waves = self.waves
        use_stored_waves = is_encoded and wave is not None
        code_mask = 256**code_bytes - 1

        def read_stored_codes(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            """Return overlapping 64-bit values that hold the codes in their low bytes, and the text offsets."""
            data, byte_offsets = to_byte_buffer(chunk["text"])
            padded = np.concatenate([data, np.zeros(8, np.uint8)])
            return (
                np.ndarray(
                    len(data) // code_bytes, "<u8", padded, strides=(code_bytes,)
                ),
                byte_offsets // code_bytes,
            )

        def get_codes(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            if is_encoded:
                unmasked_codes, text_offsets = read_stored_codes(chunk)
                return unmasked_codes & code_mask, text_offsets
            words = split(chunk)
            hashes = words.hashes()
            return (
                _encode_words(hashes, word_classes.classify(words, hashes), hash_bits),
                words.firsts,
            )

        def select_by_context(chunk: pa.RecordBatch) -> np.ndarray:
            codes, text_offsets = get_codes(chunk)
            last, before = _previous_two_codes(codes, text_offsets)
            mask = (
                before > NUM_FREQUENT_WORDS
                if only_skipping
                else _has_context(last, before)
            )
            if wave is not None:
                mask &= (
                    _hash_to_blocks(_ngram_keys(last, before), blocks) % num_waves
                    == wave
                )
            indices = np.flatnonzero(mask)
            counts = np.diff(np.searchsorted(indices, text_offsets))
            return _tokens(
                chunk,
                counts,
                codes.take(indices),
                last.take(indices),
                before.take(indices),
            )

        def select_by_stored_wave(chunk: pa.RecordBatch) -> np.ndarray:
            (codes, text_offsets), indices = read_stored_codes(chunk), np.flatnonzero(
                to_byte_buffer(chunk["waves"])[0] == wave
            )
            counts = np.diff(np.searchsorted(indices, text_offsets))
            positions = indices - text_offsets[:-1].repeat(counts)
            lagged_codes = (
                (codes[np.maximum(indices - lag, 0)] & code_mask) * (positions >= lag)
                for lag in range(3)
            )
            return _tokens(chunk, counts, *lagged_codes)

        def partition_buffers(
            skip_buffer: list[np.ndarray], ngram_buffer: list[np.ndarray]
        ) -> Iterator[pa.RecordBatch]:
            if len(tokens := _concat_tokens(skip_buffer)):
                yield _partition_records(tokens["before"], blocks, tokens)
            if len(tokens := _concat_tokens(ngram_buffer)):
                yield _partition_records(
                    _ngram_keys(tokens["last"], tokens["before"]),
                    blocks,
                    tokens,
                    first=blocks,
                )

        def partition_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            select_tokens, chunk_bytes = (
                (select_by_stored_wave, CPU_CACHE_BYTES * num_waves)
                if use_stored_waves
                else (select_by_context, CPU_CACHE_BYTES)
            )
            skip_buffer = []
            ngram_buffer = []
            num_buffered = 0
            for tokens in map(select_tokens, iter_text_chunks(batches, chunk_bytes)):
                has_skip = tokens["before"] > NUM_FREQUENT_WORDS
                skip_buffer.append(
                    tokens if only_skipping else tokens.compress(has_skip)
                )
                ngram_buffer.append(tokens.compress(~has_skip))
                if (
                    num_buffered := num_buffered + len(tokens)
                ) >= TOKENS_PER_SHUFFLE_BATCH:
                    yield from partition_buffers(skip_buffer, ngram_buffer)
                    skip_buffer = []
                    ngram_buffer = []
                    num_buffered = 0
            if num_buffered:
                yield from partition_buffers(skip_buffer, ngram_buffer)

        content_columns = [
            "codes AS text" if is_encoded else "text",
            *(["waves"] if use_stored_waves else []),
        ]
        return rows.selectExpr("row_no", "is_training", *content_columns).mapInArrow(
            partition_tokens, _PAYLOAD_SCHEMA
        )

    def learned(
        self,
        payloads: DataFrame,
        context_fn: Callable[[np.ndarray], np.ndarray],
        seed: int,
    ) -> DataFrame:
        """Train each block's weights on the contexts that `context_fn` extracts from its tokens."""
        model = self.model.unpaired()

        def train_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, block_payloads in _group_payloads_by_block(batches):
                yield _GradientDescent(
                    model, list(block_payloads), context_fn, seed
                ).block().pack(block)

        return _repartition_by_block(payloads, self.blocks).mapInArrow(
            train_blocks, _PAYLOAD_SCHEMA
        )

    def visited(
        self, weights: DataFrame, payloads: DataFrame, map_fn: Callable, copies: int
    ) -> DataFrame:
        """Replicate each block's weights `copies` times and run `map_fn` on each replica followed by its share of tokens."""
        replicated_df = with_columns(
            weights, copy=f"explode(sequence(0, {copies - 1}))"
        )
        combined_df = replicated_df.union(
            with_columns(
                payloads, copy=f"pmod(hash(records), {copies})" if copies > 1 else "0"
            )
        )
        salted_df = combined_df.withColumn(
            "block", F.expr(f"block * {copies} + copy")
        ).drop("copy")
        return _repartition_by_block(salted_df, self.blocks * copies).mapInArrow(
            map_fn, _PAYLOAD_SCHEMA
        )

    def past_skips(
        self, skip_weights: DataFrame, payloads: DataFrame, copies: int = 1
    ) -> DataFrame:
        """Attach skip-gram logits to the tokens and regroup them by n-gram block."""
        blocks = self.blocks

        def add_skip_logits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, payload_batch in _iter_block_batches(batches):
                if (ngram_block := payload_batch[0]["block"] // copies - blocks) >= 0:
                    yield pa.RecordBatch.from_pylist(
                        [payload | {"block": ngram_block} for payload in payload_batch],
                        _PAYLOAD_ARROW_SCHEMA,
                    )
                    continue
                tokens = _decode_records(payload_batch, _TOKEN_DTYPE)
                # Sort by slot: lookups are faster in order, and identical logits compress better when adjacent.
                tokens = tokens.take(
                    _sort_slots(_base_slots(_skip_contexts(tokens)[0]))[0]
                )
                (levels,) = block.look_up(tokens, _skip_contexts(tokens))
                yield _partition_records(
                    _ngram_keys(tokens["last"], tokens["before"]),
                    blocks,
                    tokens,
                    levels,
                )

        return self.visited(skip_weights, payloads, add_skip_logits, copies)


def _materialize_shuffle(rows: DataFrame, label: str) -> DataFrame:
    """Clean up the previous step's shuffle files, then materialize a step that shuffles tokens."""
    clean_up_shuffle_files(rows.sparkSession)
    with small_batches(rows.sparkSession):
        return materialize(rows, label)


def _aggregate_gains(gains: DataFrame, num_partitions: int) -> DataFrame:
    """Sum gain payloads per row and materialize the result. The payloads must be hashed into `num_partitions` blocks."""

    def sum_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload_batch in _batch_payloads(_iter_payloads(batches)):
            records = _decode_records(payload_batch, _GAIN_DTYPE)
            sums = _sum_gains_by_row(records["row_no"], records["gain"])
            yield pa.record_batch(
                {name: np.ascontiguousarray(sums[name]) for name in _GAIN_DTYPE.names}
            )

    partial_sums = gains.repartitionById(num_partitions, F.col("block")).mapInArrow(
        sum_gains, "row_no BIGINT, gain DOUBLE"
    )
    return _materialize_shuffle(
        partial_sums.groupBy("row_no").agg(*named_columns(context_gain="sum(gain)")),
        "context_gains",
    )


@dataclass(frozen=True)
class WordContexts:
    """Training tokens for the skip-gram and n-gram tables, which are trained lazily."""

    layout: ContextLayout
    skip_tokens: DataFrame
    gram_tokens: DataFrame
    seed: int

    @classmethod
    def fit(cls, texts: DataFrame, layout: ContextLayout, seed: int) -> WordContexts:
        """Fit on every token of every `text`. All occurrences of a context go to one task, so no averaging is needed."""
        rows = with_columns(texts, row_no="0L", is_training="true")
        return cls(
            layout, layout.parcels(rows, only_skipping=True), layout.parcels(rows), seed
        )

    def _learned_skips(self, tokens: DataFrame) -> DataFrame:
        return _materialize_shuffle(
            self.layout.learned(tokens, _skip_contexts, self.seed), "skip_weights"
        )

    @cached_property
    def skips(self) -> DataFrame:
        """The materialized skip-gram weight blocks."""
        return self._learned_skips(self.skip_tokens)

    @property
    def grams(self) -> DataFrame:
        """The n-gram weight blocks, trained when the DataFrame is evaluated."""
        return self.layout.learned(
            self.layout.past_skips(self.skips, self.gram_tokens),
            _ngram_contexts,
            self.seed,
        )

    @cached_property
    def _stored_grams(self) -> DataFrame:
        return _materialize_shuffle(self.grams, "gram_weights")

    def gains(
        self,
        rows: DataFrame,
        token_count: int,
        has_training: bool = False,
        with_classes: bool = False,
    ) -> DataFrame:
        """Compute `context_gain` per `row_no`: the gain in the log10 probability of its `text` over the class model.

        `rows` may have the columns produced by `coder` instead of `text`. Rows whose contexts are all covered by
        the class model are omitted. If `token_count` is several times the training token count, each block is
        replicated to that many tasks. `has_training` indicates that the rows flagged `is_training` are exactly
        those passed to `fit`. `with_classes` adds the class model's own log10 probability for the tokens with a
        word context, since it is computed here anyway.
        """
        layout = self.layout
        model = self.layout.model.unpaired()
        copies = max(token_count // (layout.blocks * BLOCK_TOKENS), 1)
        if has_training and copies == 1:
            training_df = rows.filter("is_training").withColumn("row_no", F.expr("0L"))
            skip_weights = self._learned_skips(
                layout.parcels(training_df, only_skipping=True)
            )
            wave_gains = [
                self._gains_while_learning(rows, skip_weights, wave, with_classes)
                for wave in range(layout.waves)
            ]
            clean_up_shuffle_files(rows.sparkSession)
            return (
                reduce(DataFrame.union, wave_gains)
                .groupBy("row_no")
                .agg(*named_columns(context_gain="sum(context_gain)"))
            )
        num_partitions = layout.blocks * copies

        def score_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, payload_batch in _iter_block_batches(batches):
                sums = block.gains(
                    model,
                    _decode_records(payload_batch, _TOKEN_DTYPE),
                    _carried(payload_batch),
                    with_classes,
                )
                yield _partition_records(
                    sums["row_no"].astype(np.uint64), num_partitions, sums
                )

        token_payloads = layout.past_skips(
            self.skips, layout.parcels(with_columns(rows, is_training="false")), copies
        )
        return _aggregate_gains(
            layout.visited(self._stored_grams, token_payloads, score_ngrams, copies),
            num_partitions,
        )

    def _gains_while_learning(
        self, rows: DataFrame, skip_weights: DataFrame, wave: int, with_classes: bool
    ) -> DataFrame:
        """Compute the gains for one wave of n-gram blocks, training and scoring each block in the same task."""
        layout = self.layout
        model = self.layout.model.unpaired()
        num_waves = self.layout.waves
        seed = self.seed
        blocks = math.ceil(layout.blocks / num_waves)
        num_partitions = math.ceil(blocks / BLOCKS_PER_TASK)

        def train_and_score(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if payloads := list(_iter_payloads(batches)):
                sums = _GradientDescent(model, payloads, _ngram_contexts, seed).gains(
                    with_classes
                )
                yield _partition_records(
                    sums["row_no"].astype(np.uint64), num_partitions, sums
                )

        token_payloads = layout.past_skips(skip_weights, layout.parcels(rows, wave))
        partitioned_df = token_payloads.repartitionById(
            blocks, F.expr(f"int(block div {num_waves})")
        )
        return _aggregate_gains(
            partitioned_df.mapInArrow(train_and_score, _PAYLOAD_SCHEMA), num_partitions
        )
