"""Tests for multi-index nearest-neighbour search against brute force."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pandas as pd

from starbuild.llm.multi_index import Codebooks
from starbuild.llm.neighbours import (
    build_index,
    nearest_embeddings,
    nearest_neighbours,
    get_valid_vectors,
)
from tests.builders import create_df
from tests.comparing import get_data_dir, collect_sorted_rows
from tests.llm.builders import with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, start=1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with exactly the expected score."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    hits = {(row[0], *row[2:]) for row in actual} & {
        (row[0], *row[2:]) for row in expected
    }
    return len(hits) / len(expected)


def test_traverse_visits_each_cell_once_in_summed_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 3)))
    query = np.arange(6)
    dot_products = np.add.outer(
        codebooks.first @ query[:3], codebooks.second @ query[3:]
    )
    assert list(codebooks.traverse(query)) == np.argsort(-dot_products.ravel()).tolist()


def test_query_meets_recall_target(spark):
    data_dir = get_data_dir("sf0.1")
    embeddings = pd.read_parquet(f"{data_dir}/embeddings.parquet").sort_values("vec_id")
    expected = brute_force_neighbours(
        np.stack(embeddings["embedding"]).astype(float),
        range(0, len(embeddings), 20),
        20,
    )
    assert (
        recall(collect_sorted_rows(nearest_embeddings(spark, data_dir)), expected)
        >= 0.93
    )


def test_clustered_vectors_with_varying_norms_need_few_index_entries(
    cluster, monkeypatch
):
    monkeypatch.setattr("starbuild.llm.neighbours.QUERIES_PER_BLOCK", 150)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20, 15))[rng.integers(20, size=6000)]
    vectors = (vectors + 0.2 * rng.normal(size=vectors.shape)) * rng.uniform(
        0.8, 1.2, (6000, 1)
    )
    embeddings = get_valid_vectors(
        create_df(cluster, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    )
    index = build_index(embeddings, shard_rows=500)
    queries = embeddings.where("vec_id % 15 = 0")
    n_entries = index.entries_for_recall(queries, 10, 0.97)
    neighbours = index.search(queries, 10, n_entries).select(
        "query_id", "position", "vec_id", "score"
    )
    assert len(index) == 6000 and n_entries < 6000 / 5
    assert (
        recall(
            collect_sorted_rows(neighbours),
            brute_force_neighbours(vectors, range(0, 6000, 15), 10),
        )
        >= 0.9
    )


def test_heavily_duplicated_vector_spans_shards_and_ties_break_by_lowest_id(cluster):
    vectors = np.random.default_rng(2).normal(size=(600, 6))
    vectors[::2] = [3.1, 0.7, -1.3, 2.9, 0.1, 1.7]
    embeddings = create_df(cluster, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    neighbours = nearest_neighbours(
        embeddings, embeddings.where("vec_id % 7 = 0"), 5, recall=1, shard_rows=40
    )
    assert collect_sorted_rows(neighbours) == brute_force_neighbours(
        vectors, range(0, 600, 7), 5
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [-inf, 1.0],
    ]
    valid_vector_rows = [
        (10, [1.0, 2.0, 1.0]),
        (11, [-1.0]),
        *[(12, [0.0, 1.0])] * 2,
        (None, [9.0]),
    ]
    embeddings = with_clashing_columns(
        create_df(
            spark, EMBEDDINGS_SCHEMA, [*enumerate(invalid_vectors), *valid_vector_rows]
        )
    )
    neighbours = nearest_neighbours(embeddings, embeddings.where("vec_id <= 10"), 20)
    assert collect_sorted_rows(neighbours) == [(10, 1, 12, 2.0), (10, 2, 11, -1.0)]


def test_empty_inputs_return_no_rows(spark):
    empty_df = create_df(spark, EMBEDDINGS_SCHEMA, [])
    single_row_df = create_df(spark, EMBEDDINGS_SCHEMA, [(1, [1.0])])
    for embeddings, queries in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert nearest_neighbours(embeddings, queries, 3).isEmpty()
