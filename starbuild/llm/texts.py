"""Vectorized text processing on NumPy arrays of bytes, code points, words and lines.

Each task processes its texts in chunks sized to fit the CPU cache. A text larger than the chunk
size gets its own chunk.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from starbuild.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets, places

CHUNK_BYTES = 1 << 18
MAX_TEXTS_PER_CHUNK = 1 << 12

# A word is a run of characters other than ASCII whitespace (space, tab through carriage return).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WORD_END = re.compile(rb"[^ \n](?=[ \n])")
_SPANS_AT_ONCE = 1 << 17
_LANE_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n) - 1 for n in range(_LANE_BYTES + 1)], dtype=np.uint64
)


class Spans(NamedTuple):
    """Word or line spans in text order: text index, byte offset, byte length and hash."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    hash: np.ndarray


class TextChunk:
    """A UTF-8 buffer of texts, each followed by a newline. Nulls are treated as empty texts."""

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        self._texts = [text or b"" for text in texts.to_pylist()]
        self._offsets = lengths_to_offsets([len(text) + 1 for text in self._texts])
        padded = b"\n".join([*self._texts, bytes(_LANE_BYTES)])
        self._padded = padded.lower() if lower_ascii else padded
        self.bytes = np.frombuffer(self._padded, np.uint8)[:-_LANE_BYTES]

    def __len__(self) -> int:
        return len(self._texts)

    def words(self) -> Spans:
        is_space = (self.bytes == 0x20) | ((self.bytes >= 0x09) & (self.bytes <= 0x0D))
        boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
        return self._spans(boundaries[::2].copy(), boundaries[1::2])

    def lines(self) -> Spans:
        """Return the spans of non-empty lines."""
        boundaries = np.flatnonzero(np.diff(self.bytes == 0x0A, prepend=True))
        return self._spans(boundaries[::2].copy(), boundaries[1::2])

    def word_chars(self, words: Spans) -> np.ndarray:
        """Return the number of code points in each word."""
        continuation_offsets = np.flatnonzero(self.bytes & 0xC0 == 0x80)
        word_indices = (
            np.searchsorted(words.start, continuation_offsets, side="right") - 1
        )
        return words.length - np.bincount(word_indices, minlength=len(words.start))

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes in each text that match any of `byte_values`."""
        counts = [
            len(text) - len(text.translate(None, byte_values)) for text in self._texts
        ]
        return np.array(counts, dtype=np.int64)

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all code points and the count per text, including its trailing newline.

        Invalid UTF-8 is decoded as U+FFFD.
        """
        texts = [text.decode(errors="replace") for text in self._texts]
        points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        return points.astype(np.int64), np.array(
            [len(text) + 1 for text in texts], dtype=np.int64
        )

    def total(
        self, text_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum integer `values` per text, or count entries per text if `values` is omitted."""
        return np.bincount(text_indices, values, minlength=len(self)).astype(np.int64)

    def most(self, text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the maximum value per text, or 0 for texts with no values."""
        max_values = np.zeros(len(self), dtype=np.int64)
        np.maximum.at(max_values, text_indices, values)
        return max_values

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        spans_per_text = np.diff(np.searchsorted(starts, self._offsets))
        text_indices = np.repeat(np.arange(len(self)), spans_per_text)
        lengths = ends - starts
        hashes = np.empty(len(starts), np.uint64)
        for block_start in range(0, len(starts), _SPANS_AT_ONCE):
            block = slice(block_start, block_start + _SPANS_AT_ONCE)
            hashes[block] = self._hashes(starts[block], lengths[block])
        return Spans(text_indices, starts, lengths, hashes)

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash spans in 8-byte lanes, mixing each lane with its distance from the span's end."""
        lane_view = np.ndarray(len(self.bytes), "<u8", self._padded, strides=(1,))
        n_lanes = (lengths + _LANE_BYTES - 1) // _LANE_BYTES
        lane_offsets = places(n_lanes) * _LANE_BYTES
        remaining = np.repeat(lengths, n_lanes) - lane_offsets
        lanes = (
            lane_view[np.repeat(starts, n_lanes) + lane_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, _LANE_BYTES)]
        )
        lane_hashes = mix64(lanes ^ remaining.astype(np.uint64) * GOLDEN_RATIO_64)
        return np.add.reduceat(lane_hashes, lengths_to_offsets(n_lanes)[:-1])


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        size_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, side="right"))
            - 1
        )
        end = min(max(size_limit_end, start + 1), start + MAX_TEXTS_PER_CHUNK)
        yield slice(start, end)
        start = end


def iter_text_segments(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a chunk holding one long text at word boundaries; yield other chunks unchanged."""
    if len(texts) > 1 or not texts[0].is_valid:
        yield texts
        return
    text, start = texts[0].as_py(), 0
    while word_end := _WORD_END.search(text, start + CHUNK_BYTES):
        yield pa.array([text[start : word_end.end()]])
        start = word_end.end()
    yield pa.array([text[start:]])


def apply_text_udf(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *extra_columns: Column,
) -> Column:
    """Apply `func` as an Arrow UDF to chunks of `text` (cast to binary) and any extra columns."""

    def process_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        # Yield each result immediately so a task never buffers the output of a whole batch.
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk_slice in chunk_slices(columns[0]):
                yield func(*(column[chunk_slice] for column in columns))

    return arrow_udf(process_chunks, result_type)(text.cast("binary"), *extra_columns)


def map_chars(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map `func` over the code points, calling it once per distinct character."""
    distinct_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct_points[-1] + 1, dtype)
    lookup[distinct_points] = [func(chr(point)) for point in distinct_points.tolist()]
    return lookup[code_points]
