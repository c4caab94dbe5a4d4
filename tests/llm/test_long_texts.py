"""Tests that chunked processing of multi-megabyte texts matches unchunked processing."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import numpy as np
import pytest

from starbuild.llm.arrays import mix64, count_occurrences
from starbuild.llm.quality_classifier import extract_text_features
from starbuild.llm.shingles import build_shingle_sets
from tests.llm.builders import EDGE_CASE_TEXTS, to_binary_array, prose


@pytest.fixture(scope="module")
def long_text() -> str:
    return " ".join(
        [prose(1, 500_000), *filter(None, EDGE_CASE_TEXTS), prose(1, 100_000)]
    )


def test_count_occurrences_handles_large_arrays():
    keys = mix64(np.random.default_rng(0).integers(0, 200_000, 400_000, np.uint64))
    counts, is_first = count_occurrences(keys)
    expected_counts = Counter(keys.tolist())
    assert counts.tolist() == [expected_counts[key] for key in keys.tolist()]
    assert np.array_equal(
        np.flatnonzero(is_first), np.sort(np.unique(keys, return_index=True)[1])
    )


def test_features_are_independent_of_chunk_boundaries(long_text, monkeypatch):
    chunked_features = extract_text_features(to_binary_array([long_text]))
    for limit in ("texts.CHUNK_BYTES", "texts._SPANS_AT_ONCE", "arrays._KEYS_AT_ONCE"):
        monkeypatch.setattr(f"starbuild.llm.{limit}", 1 << 30)
    assert np.array_equal(
        chunked_features, extract_text_features(to_binary_array([long_text]))
    )


def test_shingles_span_chunk_boundaries_with_bounded_peak_memory(long_text):
    texts = to_binary_array([long_text])
    words = long_text.encode().lower().split()
    tracemalloc.start()
    try:
        _, sizes = build_shingle_sets(texts, 5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sizes.tolist() == [len(set(zip(*(words[offset:] for offset in range(5)))))]
    assert peak_bytes < 8 * len(long_text)
