"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from starbuild.llm import verification
from starbuild.llm.jaccard import (
    JaccardJoin,
    SimilarityConfig,
    drop_near_duplicates,
    similar_documents,
)
from starbuild.llm.prefixes import signatures
from starbuild.llm.shingles import build_shared_postings, summarise_sets
from tests.builders import create_df
from tests.comparing import collect_sorted_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    prose,
    with_clashing_columns,
)


def brute_force_jaccard(
    texts: list[str | None], similarity: SimilarityConfig
) -> tuple[list, list]:
    """Return the expected component rows and similar-pair rows by comparing all pairs."""

    def build_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        n_windows = max(len(words) - similarity.words + 1, bool(words))
        return {
            tuple(words[start : start + similarity.words]) for start in range(n_windows)
        }

    shingle_sets, components, pairs = (
        list(map(build_shingles, texts)),
        list(range(len(texts))),
        [],
    )
    classes = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        intersection_size = len(a & b)
        union_size = len(a) + len(b) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= similarity.percent * union_size
        ):
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
            if (classes[i], classes[j]) == (i, j):
                pairs.append((i, j, intersection_size / union_size))
    return (
        list(
            zip(range(len(shingle_sets)), map(len, shingle_sets), components, classes)
        ),
        pairs,
    )


def generate_near_duplicates(seed: int, n_texts: int) -> list[str]:
    """Generate texts by randomly editing earlier ones, so many pairs fall near any threshold."""
    rng = Random(seed)
    texts = [
        f"{prose(0, 25)} {prose(n, n_words)}".split()
        for n, n_words in enumerate((3, 10, 45))
    ]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            start = rng.randrange(len(words))
            words[start : start + rng.randrange(3)] = rng.choices(
                "xyz", k=rng.randrange(3)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_sets_at_threshold_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for _ in range(1500):
        n_tokens = int(rng.integers(1, 140))
        tokens = rng.integers(0, 2**64, n_tokens, np.uint64)
        frequencies = rng.choice([2, 3, 40, 1024], n_tokens, p=rng.dirichlet([0.3] * 4))
        # Worst case for prefix filtering: the sets differ in the tokens that sort first.
        order = np.lexsort((tokens, frequencies))
        n_differing = n_tokens * (100 - percent) // 100
        split_index = rng.integers(n_differing + 1)
        index_sets = order[split_index:], np.concatenate(
            [order[:split_index], order[n_differing:]]
        )
        a, b = (
            signatures(len(indices), tokens[indices], frequencies[indices], percent)
            for indices in index_sets
        )
        assert np.intersect1d(a, b).size


def test_signature_count_is_linear_and_two_frequent_tokens_yield_no_candidate():
    tokens = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    small, large = (
        signatures(len(subset), subset, np.full(len(subset), 1024), 80)
        for subset in (tokens[:10_000], tokens[9_998:])
    )
    assert len(large) == pytest.approx(4 * len(small), rel=0.1)
    assert not np.intersect1d(small, large).size


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(words=4, percent=85, class_starts=(4, 12), tile_tokens=4000),
        SimilarityConfig(words=2, percent=90, class_starts=(2, 2)),
        SimilarityConfig(),
    ],
    ids=["small tiles", "only triples", "defaults"],
)
def test_components_and_pairs_match_brute_force(cluster, similarity):
    long_text = prose(9, 60_000)
    texts = [
        *generate_near_duplicates(1, 400),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"{prose(8, 3_000)} {long_text}",
    ]
    texts.append(f"{long_text[:200_000]} {prose(7, 30_000)}")
    components, pairs = brute_force_jaccard(texts, similarity)
    assert 30 < len({row[2] for row in components}) < 330
    join = JaccardJoin(documents(cluster, texts), similarity)
    assert collect_sorted_rows(join.components()) == components
    assert collect_sorted_rows(join.pairs()) == pairs


def test_capping_task_count_does_not_change_components(cluster, monkeypatch):
    monkeypatch.setattr("starbuild.llm.shingles.MAX_COUNTING_TASKS", 1)
    texts = [*generate_near_duplicates(3, 150), *EDGE_CASE_TEXTS]
    similarity = SimilarityConfig(tokens_per_task=20)
    docs = documents(cluster, texts)
    assert (
        build_shared_postings(
            docs, summarise_sets(docs, 5), 5, 500
        ).rdd.getNumPartitions()
        == 3
    )
    assert (
        collect_sorted_rows(JaccardJoin(docs, similarity).components())
        == brute_force_jaccard(texts, similarity)[0]
    )


def test_link_counts_include_duplicates_and_members_of_linked_classes(cluster):
    texts = [*generate_near_duplicates(2, 150), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    components, pairs = brute_force_jaccard(texts, SimilarityConfig())
    classes = [row[3] for row in components]
    linked_classes = {pair[:2] for pair in pairs} | set(zip(classes, classes))
    n_links = [
        sum(tuple(sorted((a, b))) in linked_classes for b in classes) - 1
        for a in classes
    ]
    docs = create_df(
        cluster, "doc_id long, text string", [*enumerate(texts), (None, texts[0])]
    )
    expected = [(None, None, 0), *zip(range(len(texts)), classes, n_links)]
    assert pairs and collect_sorted_rows(JaccardJoin(docs).link_counts()) == expected


def test_large_near_duplicate_group_scales_linearly(spark, monkeypatch):
    row_counts = []
    original_materialize = verification.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(verification, "materialize", materialize_spy)
    words = prose(1, 150).split()
    texts = [
        " ".join([*words[: n % 150], f"own{n}", *words[n % 150 :]]) for n in range(4000)
    ]
    components = JaccardJoin(documents(spark, texts + [texts[5]] * 2000)).components()
    assert collect_sorted_rows(components.groupBy("component_id").count()) == [
        (0, 6000)
    ]
    assert max(row_counts) < 4 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    five_words, four_words = "a b c d e", "A b c d"
    rows = [
        (7, five_words),
        (7, five_words),
        (-3, four_words),
        (9, "a b c"),
        (9, None),
        (None, five_words),
    ]
    rows += [(4, ""), (5, "")]
    docs = with_clashing_columns(
        create_df(spark, "doc_id long, text string", rows), "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs, SimilarityConfig(words=1))
    assert deduplicated_df.columns == docs.columns
    expected = [(None, five_words), (-3, four_words), (4, ""), (5, ""), (9, "a b c")]
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == expected


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().isEmpty() and join.link_counts().isEmpty()


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(spark, similar_documents, corpus_dir)
