"""Encode batches of texts as token ids with the `tokenizers` library.

A byte-level BPE tokenizer never merges across pre-tokenizer boundaries. Texts are therefore split at those
boundaries and each distinct piece is encoded once, which is several times faster and produces the same ids.
"""

from __future__ import annotations

import os
import string
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from txnrisk.llm.words import (
    to_byte_buffer,
    to_string_array,
    segment_offsets,
    translate_bytes,
)

PIECES_PER_STRING = 64
STRINGS_PER_CALL = 16
# Per-task limit on the cache kept between calls, counting both the pieces and their token ids.
MAX_REMEMBERED_BYTES = 8 * 2**20

_SPACE, _NEWLINE, _UNSURE, _LETTER, _MARK, _VISIBLE = range(6)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _classify_byte(code: int) -> int:
    if code <= 0x20 or code in _UNICODE_SPACE_LEAD_BYTES:
        return {ord(" "): _SPACE, ord("\n"): _NEWLINE}.get(code, _UNSURE)
    return (
        _VISIBLE
        if code > 0x7F
        else _LETTER if chr(code) in string.ascii_letters else _MARK
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class BatchEncoder:
    """A caching tokenizer loaded from JSON. Special tokens are neither added nor recognised in the text."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if isinstance(tokenizer.model, models.BPE):
            # Disable the built-in word cache: it outlives the model, so a reused worker would leak one per task.
            tokenizer.model._resize_cache(0)
        pre_tokenizer = tokenizer.pre_tokenizer
        vocabulary = tokenizer.get_vocab()
        self._can_cut = (
            isinstance(tokenizer.model, models.BPE)
            and not (
                tokenizer.model.end_of_word_suffix
                or tokenizer.model.continuing_subword_prefix
            )
            and tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(symbol in vocabulary for symbol in pre_tokenizer.alphabet())
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._pieces = self._piece_ids = pa.array([], pa.large_binary())
        self._reuses = np.zeros(0, np.int32)

    @property
    def remembered_bytes(self) -> int:
        """Size in bytes of the cached pieces and their token ids."""
        return self._pieces.nbytes + self._piece_ids.nbytes

    def _forget_rare_pieces(self) -> None:
        """Evict the least frequently used half of the cache. Halve the hit counts so newer entries can compete."""
        retained_idx = np.argsort(-self._reuses, kind="stable")[
            : len(self._pieces) // 2
        ]
        self._pieces, self._piece_ids = self._pieces.take(
            retained_idx
        ), self._piece_ids.take(retained_idx)
        self._reuses = self._reuses[retained_idx] // 2

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts, returning the pieces and the offset of each text's first piece."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._can_cut:
            byte_classes = translate_bytes(data, _BYTE_CLASSES)
            current = byte_classes[:-1]
            following = byte_classes[1:]
            is_last_space = (
                (current <= _NEWLINE) & (following >= _LETTER) & ~is_boundary[1:-1]
            )
            is_boundary[:-2] |= is_last_space
            is_boundary[1:-1] |= (is_last_space & (current == _NEWLINE)) | (
                (current == _LETTER) & (following == _MARK)
            )
        boundaries = np.flatnonzero(is_boundary)
        return to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _encode_each(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all strings and the token count of each."""
        ids, counts = [np.empty(0, np.int32)], []
        for batch in batched(
            strings.cast(pa.large_string()).to_pylist(), STRINGS_PER_CALL
        ):
            batch_ids = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    list(batch), add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.int32))
            counts += map(len, batch_ids)
        return np.concatenate(ids), np.array(counts, np.int64)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as bytes. Space-prefixed pieces never merge, so are joined to save calls."""
        data, byte_offsets = to_byte_buffer(pieces, after=b" ")
        first_class, second_class = (
            translate_bytes(data[byte_offsets[:-1] + i], _BYTE_CLASSES) for i in (0, 1)
        )
        is_joinable = (
            (first_class == _SPACE) & (second_class >= _LETTER) & self._can_cut
        )
        data, byte_offsets = to_byte_buffer(pieces.filter(is_joinable))
        joined_ids, _ = self._encode_each(
            to_string_array(
                data, np.append(byte_offsets[:-1:PIECES_PER_STRING], byte_offsets[-1])
            )
        )
        joined_counts = np.diff(
            np.searchsorted(
                segment_offsets(self._token_bytes[joined_ids]), byte_offsets
            )
        )
        other_ids, other_counts = self._encode_each(pieces.filter(~is_joinable))
        token_offsets = segment_offsets(np.append(joined_counts, other_counts))
        ids = np.append(joined_ids, other_ids)
        order = (
            np.where(
                is_joinable,
                np.cumsum(is_joinable),
                len(joined_counts) + np.cumsum(~is_joinable),
            )
            - 1
        )
        return to_string_array(ids.view(np.uint8), ids.itemsize * token_offsets).take(
            order
        )

    def _look_up(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces as bytes, encoding only cache misses."""
        matches = pc.index_in(self._pieces, distinct_pieces)
        hit_idx = pc.indices_nonzero(matches.is_valid()).to_numpy()
        self._reuses[hit_idx] += 1
        cache_idx = np.full(len(distinct_pieces), -1)
        cache_idx[matches.drop_null().to_numpy()] = hit_idx
        misses = distinct_pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._pieces) + np.arange(len(misses))
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._piece_ids = pa.concat_arrays(
            [self._piece_ids, self._encode_pieces(misses)]
        )
        self._reuses = np.pad(self._reuses, (0, len(misses)))
        ids = self._piece_ids.take(cache_idx)
        while self.remembered_bytes > MAX_REMEMBERED_BYTES:
            self._forget_rare_pieces()
        return ids

    def encode(self, texts: pa.Array, eos_token_id: int) -> pa.ListArray:
        """Encode each text as token ids, followed by `eos_token_id`."""
        pieces, piece_offsets = self._cut(texts)
        dict_encoded = pieces.dictionary_encode()
        _, byte_offsets, data = (
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices).buffers()
        )
        token_offsets = (
            np.frombuffer(byte_offsets, np.int64, len(pieces) + 1)[piece_offsets] // 4
        )
        ids = np.insert(
            np.frombuffer(data, np.int32, token_offsets[-1]),
            token_offsets[1:],
            eos_token_id,
        )
        return pa.ListArray.from_arrays(
            token_offsets + np.arange(len(token_offsets)), ids
        )
