"""Prefix-filter signatures: any two sufficiently similar sets share at least one signature.

Based on Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local Similarity Search for Unstructured Text"
(2016). Tokens are grouped into classes by document frequency, and all sets use the same token
order, rare classes first. Within a set's prefix, each class 1 token is a signature by itself. In
class k, a signature is a combination of k tokens, which far fewer documents share.

A similar set is missing at most `size - overlap` of this set's tokens. To share none of the
k-combinations of n tokens, it must be missing at least n - k + 1 of them. This count is the
coverage, and the prefix is extended until its total coverage exceeds `size - overlap`.

Combinations are generated only within small hash buckets of a class, which keeps their number
linear in the set size. Both sets must use the same buckets, so the bucket count is derived from a
size band. A set emits signatures for every band that could hold a match of equal or smaller size.
"""

from __future__ import annotations

import numpy as np

from starbuild.llm.arrays import places, run_length_encode
from starbuild.llm.shingles import HIGH_FREQUENCY_THRESHOLD

# Minimum document frequencies for class 2 (token pairs) and class 3 (token triples).
CLASS_STARTS = (32, HIGH_FREQUENCY_THRESHOLD)


def min_required_overlap(size, percent: int):
    """Return the minimum number of shared tokens a set needs to reach `percent` similarity."""
    return (size * percent + 99) // 100


def signatures(
    size: int,
    tokens: np.ndarray,
    frequencies: np.ndarray,
    percent: int,
    class_starts: tuple[int, ...] = CLASS_STARTS,
) -> np.ndarray:
    """Compute the signatures of a set of `size` tokens, given those that also occur elsewhere."""
    overlap = min_required_overlap(size, percent)
    # Tokens unique to this set come first in the prefix and need no signatures.
    required_coverage = len(tokens) - overlap + 1
    classes = 1 + np.searchsorted(class_starts, frequencies, side="right")
    uncovered_per_bucket = max(1, sum(range(len(class_starts) + 1)))
    signature_arrays = []
    for band in range(overlap.bit_length() - 1, size.bit_length()):
        # Limit the bucket count so even the band's smallest set has enough tokens for its prefix.
        n_buckets = (
            min_required_overlap(1 << band, percent) - 1
        ) // uncovered_per_bucket
        is_single = (classes == 1) | (n_buckets == 0)
        rare_tokens = tokens[is_single][
            np.lexsort((tokens[is_single], frequencies[is_single]))
        ]
        signature_arrays.append(rare_tokens[:required_coverage] + band)
        if len(rare_tokens) < required_coverage:
            frequent = (tokens[~is_single], classes[~is_single])
            signature_arrays.append(
                _sum_token_combinations(
                    *frequent, n_buckets, required_coverage - len(rare_tokens)
                )
                + band
            )
    return np.concatenate(signature_arrays)


def _sum_token_combinations(
    tokens: np.ndarray, classes: np.ndarray, n_buckets: int, required_coverage: int
) -> np.ndarray:
    """Sum each k-combination of class k tokens per bucket, up to the required prefix coverage."""
    buckets = classes * n_buckets + ((tokens >> 32) % n_buckets).view(np.int64)
    order = np.lexsort((tokens, buckets))
    tokens = tokens[order]
    classes = classes[order]
    bucket_pos = places(run_length_encode(buckets[order])[1])
    prefix_end = (
        np.searchsorted(np.cumsum(bucket_pos >= classes - 1), required_coverage) + 1
    )
    first_idx = np.arange(prefix_end)
    sums = tokens[:prefix_end]
    signature_arrays = []
    for k in range(2, classes[prefix_end - 1] + 1):
        # Extend each combination with every token that precedes its first token in the bucket.
        n_before = bucket_pos[first_idx]
        first_idx = np.repeat(first_idx, n_before) - 1 - places(n_before)
        sums = np.repeat(sums, n_before) + tokens[first_idx]
        is_complete = classes[first_idx] == k
        signature_arrays.append(sums[is_complete])
        first_idx = first_idx[~is_complete]
        sums = sums[~is_complete]
    return np.concatenate(signature_arrays)
