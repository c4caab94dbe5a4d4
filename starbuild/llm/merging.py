"""Apply byte-pair encoding (BPE) merges, with dropout determined by a keyed hash.

A priority queue holds every pair of adjacent symbols that the vocabulary can merge. The best-ranked
pair is popped, leftmost first on ties, and is either dropped permanently or merged, which enqueues
up to two new pairs (Provilkov et al., "BPE-Dropout", 2020).

Two characters that are not adjacent in any piece can never merge, so a text splits into
independent runs, mostly words. Short runs are vectorised as the columns of a matrix, while each
long run uses its own heap. Both paths produce the same result.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

from starbuild.llm.arrays import mix64

# A queue entry is packed into one integer so that the minimum is the next merge: the merged piece's
# rank in the high 32 bits, then the pair's offset within a short run, then the piece id.
_ID_BITS = 24
_ID_MASK = (1 << _ID_BITS) - 1
_RANK_SHIFT = 32
_NO_MERGE = 1 << 62

# Sentinel values for positions that hold no piece id.
NO_PIECE = _ID_MASK
ABSORBED = _ID_MASK - 1

# Length bucket boundaries. Runs in the same bucket share a matrix.
_RUN_LENGTHS = (1, 4, 7, 10, 14, 24, 64)


class MergeTable:
    """Lookup table from each mergeable pair of pieces to its packed queue entry."""

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]):
        ranks = {
            score: rank
            for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
        }
        entries = {pair: _NO_MERGE for piece in ids for pair in pairwise(piece)}
        for piece, piece_id in ids.items():
            for split in range(1, len(piece)):
                entries[piece[:split], piece[split:]] = (
                    ranks[scores[piece]] << _RANK_SHIFT | piece_id
                )
        valid_pairs = [
            (left, right) for left, right in entries if left in ids and right in ids
        ]
        self._pairs = pd.Index(
            [ids[a] << _ID_BITS | ids[b] for a, b in valid_pairs], dtype=np.int64
        )
        self._entries = np.array(
            [*(entries[pair] for pair in valid_pairs), _NO_MERGE + 1]
        )

    def entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the queue entry for each pair of symbols.

        Characters that are adjacent only within longer pieces map to `_NO_MERGE`. Pairs missing
        from the table map to `_NO_MERGE + 1`.
        """
        return self._entries[self._pairs.get_indexer(left << _ID_BITS | right)]

    def entry(self, left: int, right: int) -> int:
        pair = left << _ID_BITS | right
        return int(
            self._entries[self._pairs.get_loc(pair) if pair in self._pairs else -1]
        )


def merge(
    table: MergeTable, symbols: np.ndarray, keys: np.ndarray, dropout: float
) -> np.ndarray:
    """Return the merged symbols: each piece id at its first character, `ABSORBED` at the rest.

    Args:
        symbols: the id of each character, or `NO_PIECE`. Each text must also be terminated by
            `NO_PIECE`.
        keys: an unsigned 64-bit hash per character, which determines dropout for merges whose
            right symbol starts at that character.
    """
    linked_list = _SymbolLinkedList(table, symbols, keys, dropout)
    pair_entries = table.entries(symbols[:-1], symbols[1:])
    ends = np.flatnonzero(pair_entries > _NO_MERGE) + 1
    lengths = np.diff(ends, prepend=0)
    starts = ends - lengths
    for lower_bound, upper_bound in pairwise(_RUN_LENGTHS):
        bucket_runs = np.flatnonzero((lengths > lower_bound) & (lengths <= upper_bound))
        offsets = np.arange(upper_bound)[:, None]
        queues = pair_entries[
            np.minimum(starts[bucket_runs] + offsets, ends[bucket_runs] - 1)
        ]
        linked_list.merge_side_by_side(
            queues | offsets << _ID_BITS, starts[bucket_runs]
        )
    for run in np.flatnonzero(lengths > _RUN_LENGTHS[-1]):
        linked_list.merge_by_heap(starts[run], ends[run])
    return linked_list.symbols


def is_merge_dropped(key, piece_id, left_length, dropout: float):
    """Return whether dropout skips a merge, given the key at the boundary between its symbols.

    Accepts integers or unsigned arrays.
    """
    return mix64(key ^ (left_length << _ID_BITS | piece_id)) >> 32 < int(
        dropout * 2**32
    )


class _SymbolLinkedList:
    """A doubly linked list of symbols, indexed by character position."""

    def __init__(
        self, table: MergeTable, symbols: np.ndarray, keys: np.ndarray, dropout: float
    ):
        self.symbols = symbols.copy()
        self._table = table
        self._keys = keys
        self._dropout = dropout
        self._next = np.arange(len(symbols)) + 1
        self._previous = np.arange(len(symbols)) - 1

    def merge_side_by_side(self, queues: np.ndarray, starts: np.ndarray) -> None:
        """Process a matrix of merge queues, with one column per run and one row per offset."""
        while len(
            runs := np.flatnonzero((best_entries := queues.min(axis=0)) < _NO_MERGE)
        ):
            best_entries = best_entries[runs]
            offsets = best_entries >> _ID_BITS & 0xFF
            piece_ids = best_entries & _ID_MASK
            queues[offsets, runs] = _NO_MERGE
            left = starts[runs] + offsets
            right = self._next[left]
            candidates = (
                self._keys[right],
                piece_ids.view(np.uint64),
                (right - left).view(np.uint64),
            )
            accepted = np.flatnonzero(~is_merge_dropped(*candidates, self._dropout))
            runs = runs[accepted]
            left = left[accepted]
            right = right[accepted]
            piece_ids = piece_ids[accepted]
            run_starts = starts[runs]
            before = self._previous[left]
            after = self._next[right]
            self.symbols[left], self.symbols[right] = piece_ids, ABSORBED
            self._next[left], self._previous[after] = after, left
            queues[right - run_starts, runs] = _NO_MERGE
            # At the start of a run, the first pair is written to row 0 and the second overwrites it.
            for first, second in ((before, left), (left, after)):
                rows = np.maximum(first - run_starts, 0)
                entries = self._table.entries(self.symbols[first], self.symbols[second])
                queues[rows, runs] = entries | rows << _ID_BITS

    def merge_by_heap(self, start: int, end: int) -> None:
        symbols = [*self.symbols[start:end].tolist(), NO_PIECE]
        keys = self._keys[start:end].tolist()
        next_idx = list(range(1, len(symbols) + 1))
        prev_idx = list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def push_candidate(left: int, right: int) -> None:
            entry = self._table.entry(symbols[left], symbols[right])
            if entry < _NO_MERGE:
                rank = entry >> _RANK_SHIFT
                piece_id = entry & _ID_MASK
                heapq.heappush(heap, (rank, left, right, next_idx[right], piece_id))

        for left, right in pairwise(range(end - start)):
            push_candidate(left, right)
        while heap:
            _, left, right, after, piece_id = heapq.heappop(heap)
            is_stale = (
                ABSORBED in (symbols[left], symbols[right]) or next_idx[right] != after
            )
            if not is_stale and not is_merge_dropped(
                keys[right], piece_id, right - left, self._dropout
            ):
                symbols[left], symbols[right] = piece_id, ABSORBED
                next_idx[left], prev_idx[after] = after, left
                push_candidate(prev_idx[left], left)
                push_candidate(left, after)
        self.symbols[start:end] = symbols[:-1]
