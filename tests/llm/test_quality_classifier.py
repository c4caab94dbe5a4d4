"""Tests for the additive model on known functions and the quality classifier on held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pytest

from starbuild.llm import additive_model
from starbuild.llm.additive_model import BoostingParams
from starbuild.llm.quality_classifier import (
    document_quality,
    drop_low_quality,
    quality_score,
    extract_text_features,
    train_quality_model,
)
from tests.builders import create_df
from tests.comparing import get_data_dir, collect_sorted_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    documents,
    prose,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def spam(seed: int, n_words: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return prose(seed, n_words).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(prose if n % 2 else spam)(n, 40 + n) for n in range(120)] + [None]
    )
    edge_case_labels = [(1, None), (3, 7), (None, 1), (999, 0), (5, 1), (120, 0)]
    labels = create_df(
        spark, LABELS_SCHEMA, [(n, n % 2) for n in range(120)] + edge_case_labels
    )
    return train_quality_model(*map(with_clashing_columns, (docs.union(docs), labels)))


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def fit_and_evaluate(n_pairs: int) -> tuple[float, list]:
        model = additive_model.fit(
            features[:3000], labels[:3000], BoostingParams(n_pairs=n_pairs)
        )
        is_correct = (model.probabilities(features[3000:]) >= 0.5) == labels[3000:]
        return is_correct.mean(), [term for term in model.tables if len(term) == 2]

    assert fit_and_evaluate(0)[0] < 0.6
    assert fit_and_evaluate(1) == (pytest.approx(1, abs=0.03), [(1, 3)])


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = get_data_dir("sf0.1")
    scored_df = (
        document_quality(spark, data_dir).toPandas().set_index("doc_id").sort_index()
    )
    assert list(scored_df["held_out"]) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scored_df.index
    ]
    labels = pd.read_parquet(f"{data_dir}/labels.parquet").join(scored_df, on="doc_id")
    held_out = labels[labels["held_out"]]
    recalls = (
        (held_out["predicted"] == held_out["quality"])
        .groupby(held_out["quality"])
        .mean()
    )
    assert recalls.min() > 0.95

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    labels.loc[labels["held_out"], "quality"] ^= 1
    labels[["doc_id", "quality"]].to_parquet(tmp_path / "labels.parquet")
    rescored_df = (
        document_quality(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert rescored_df.equals(scored_df)


def test_long_text_is_scored_without_truncation(spark, model):
    docs = documents(spark, [prose(1, 100), f"{prose(1, 3_000)} {spam(2, 60_000)}"])
    assert collect_sorted_rows(drop_low_quality(docs, model).select("doc_id")) == [(0,)]


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, model):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scores = [
        row[1]
        for row in collect_sorted_rows(
            docs.select("doc_id", quality_score(docs.text, model))
        )
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]


def test_features_are_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS, "a b a b", "a b a b", prose(1, 80)]
    unbatched_features = np.vstack(
        [extract_text_features(to_binary_array([text])) for text in texts]
    )
    assert np.array_equal(
        extract_text_features(to_binary_array(texts)), unbatched_features
    )


def test_filter_preserves_columns_and_duplicate_rows(spark, model):
    high_quality_df = with_clashing_columns(documents(spark, [prose(500, 90)]))
    docs = high_quality_df.union(high_quality_df).union(
        with_clashing_columns(documents(spark, [spam(501, 90)]))
    )
    assert (
        collect_sorted_rows(drop_low_quality(docs, model))
        == collect_sorted_rows(high_quality_df) * 2
    )


def test_untrained_model_keeps_all_texts_at_threshold(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    empty_df = documents(spark, [])
    untrained_model = train_quality_model(empty_df, create_df(spark, LABELS_SCHEMA, []))
    assert drop_low_quality(docs, untrained_model).count() == len(EDGE_CASE_TEXTS)
    assert drop_low_quality(empty_df, untrained_model).isEmpty()


def test_training_set_is_capped_at_max_rows(spark):
    labels = create_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(50)])
    capped_model = train_quality_model(
        documents(spark, ["text"] * 50), labels, max_rows=9
    )
    assert capped_model.intercept == pytest.approx(np.log(9 + 1))
