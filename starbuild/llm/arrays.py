"""Vectorised steps on the flat NumPy arrays that a task holds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

UINT64_MASK = (1 << 64) - 1

# More keys than this are counted in blocks, by their highest bits, to keep the hash table small.
_KEYS_AT_ONCE = 1 << 18
_BLOCK_BITS = 4


def mix64(values):
    """Scramble unsigned 64-bit values one to one: an array of them, or a single Python integer."""
    values = (values ^ values >> 30) * _HASH_MULTIPLIERS[0] & UINT64_MASK
    values = (values ^ values >> 27) * _HASH_MULTIPLIERS[1] & UINT64_MASK
    return values ^ values >> 31


def salt_hashes_by_group(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that are equal only where the group is too."""
    return hashes + groups.astype(np.uint64) * _HASH_MULTIPLIERS[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def places(lengths: np.ndarray) -> np.ndarray:
    """The place of every item in its piece: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value and the length of every run of equal neighbours."""
    starts = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    starts = np.flatnonzero(starts)
    return values[starts], np.diff(starts, append=len(values))


def count_occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every unsigned 64-bit hash, how often it occurs in all and whether this is the first."""
    if len(keys) <= _KEYS_AT_ONCE:
        return _count_occurrences(keys)
    blocks = (keys >> (64 - _BLOCK_BITS)).astype(np.uint8)
    times = np.empty(len(keys), np.int64)
    is_first = np.empty(len(keys), bool)
    for block in range(1 << _BLOCK_BITS):
        inside = np.flatnonzero(blocks == block)
        times[inside], is_first[inside] = _count_occurrences(keys[inside])
    return times, is_first


def _count_occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, _ = pd.factorize(keys)
    # Codes are handed out in order of appearance, so a new key raises their running maximum.
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return np.bincount(codes)[codes], is_first


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of every consecutive piece; 0 for an empty one. Unsigned sums wrap around."""
    running = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, running.dtype), running])[
            lengths_to_offsets(lengths)
        ]
    )


def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """The ratio of two counts, with 0 out of 0 as 0."""
    return part / np.maximum(whole, 1)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The items of all lists in a row, and each list's length."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.table(fields).to_struct_array().combine_chunks()
