"""Vectorized tokenization, word hashing and sliding-window minima over batches of texts, using NumPy.

Texts are processed as UTF-8 bytes, in chunks of about a megabyte. A longer text is never split across chunks,
so a task's memory usage depends on its longest text rather than its row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20
ROW_OVERHEAD_BYTES = 16

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def build_byte_map(separators: bytes, lower_case: bool = True) -> bytes:
    """Build a translation table that maps separators to spaces and, if `lower_case` is set, A-Z to a-z."""
    codes = bytes(range(256))
    return bytes(
        SPACE if code in separators else code
        for code in (codes.lower() if lower_case else codes)
    )


CASE_SENSITIVE_MAP = build_byte_map(WHITESPACE, lower_case=False)
LOWER_CASE_MAP = build_byte_map(WHITESPACE)
ALPHANUMERIC_MAP = build_byte_map(NOT_ALPHANUMERIC)


def byte_sizes(strings: pa.Array) -> np.ndarray:
    """Return the byte length of each string, or 0 for null."""
    return pc.binary_length(strings).fill_null(0).to_numpy().astype(np.int64)


def chunk_slices(
    sizes: np.ndarray,
    chunk_bytes: int = CHUNK_BYTES,
    row_bytes: int = ROW_OVERHEAD_BYTES,
) -> list[slice]:
    """Split rows into slices of about `chunk_bytes` bytes, adding `row_bytes` of overhead per row."""
    starts = np.cumsum(sizes + row_bytes) - sizes - row_bytes
    chunk_starts = np.flatnonzero(np.diff(starts // chunk_bytes, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*chunk_starts, len(sizes)])]


def release_freed_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers, which would otherwise stay at their peak size."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    row_bytes: int = ROW_OVERHEAD_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield the batches in chunks sized by their `text` column, then release unused memory."""
    for batch in batches:
        for row_slice in chunk_slices(
            byte_sizes(batch["text"]), chunk_bytes, row_bytes
        ):
            yield batch[row_slice]
    release_freed_memory()


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the sizes of consecutive segments."""
    offsets = segment_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a byte buffer and its offsets as a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_byte_buffer(
    strings: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each string in `before` and `after` and return the concatenated bytes and offsets. Nulls count as empty."""
    parts = [pa.scalar(part, pa.large_binary()) for part in (before, after, b"")]
    joined = pc.binary_join_element_wise(
        parts[0], strings.cast(pa.large_binary()), *parts[1:], null_handling="replace"
    )
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(joined) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def translate_bytes(
    data: np.ndarray, table: bytes | None, delete: bytes = b""
) -> np.ndarray:
    """Remove the bytes in `delete` and map the rest through a translation table."""
    return np.frombuffer(data.tobytes().translate(table, delete), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of `length` words starting at each word. Callers drop n-grams that cross a text boundary."""
    hashes = word_hashes.copy()
    for step in range(1, length):
        hashes *= GOLDEN_RATIO_64
        hashes[:-step] += word_hashes[step:]
    return mix64(hashes)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in the window of `width` hashes starting at each position; the first on ties."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & 0xFFFFFFFF).view(np.int64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with the words stored in order in a flat byte buffer.

    Word i is `data[bounds[i]:bounds[i + 1]]` and includes one trailing space, so a span of words is also a
    slice. Text j contains the words from `firsts[j]` up to `firsts[j + 1]`. `raw` holds the original texts, each
    padded with a space on both sides, and `raw_ends[i]` is the end offset of word i in `raw`.
    """

    data: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray
    raw: np.ndarray
    raw_ends: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, table: bytes, end_token: bytes = b""
    ) -> TokenizedTexts:
        """Tokenize on bytes that a `build_byte_map` table maps to spaces. Append `end_token`, if given, to every text."""
        raw, text_offsets = to_byte_buffer(
            texts, b" ", b" " + end_token + b" " if end_token else b" "
        )
        translated = translate_bytes(raw, table)
        keep_mask = translated != SPACE
        raw_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        keep_mask[raw_ends] = True
        data = translated[keep_mask]
        word_offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(
            data, word_offsets, np.searchsorted(raw_ends, text_offsets), raw, raw_ends
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return segment_ids(self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.firsts[1:], self.counts()) - np.arange(self.firsts[-1])

    def strings(self) -> pa.Array:
        """Return the words as an Arrow array, each with its trailing space."""
        return to_string_array(self.data, self.bounds)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return each word span [start, end) as one string. Spans may overlap."""
        data = self.data.tobytes()
        byte_ranges = zip(self.bounds[starts].tolist(), self.bounds[ends].tolist())
        return pa.array(
            [data[start:end] for start, end in byte_ranges], pa.large_binary()
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        starts = self.bounds[:-1]
        sizes = np.diff(self.bounds)
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_words = np.flatnonzero(sizes > 8)
        num_extra_blocks = (sizes[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, num_extra_blocks)
        byte_offsets = 8 * segment_positions(num_extra_blocks) + 8
        extra_blocks = (
            blocks[starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(mix64(extra_blocks) + byte_offsets.view(np.uint64)),
        )
        return hashes
