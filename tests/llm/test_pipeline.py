"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import pytest

import corpus_pipeline
from starbuild.llm.pieces import Vocabulary, decode, default_model_file
from starbuild.workspace import materialize
from tests.builders import create_df
from tests.comparing import get_data_dir, collect_sorted_rows
from tests.llm.builders import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def ids(docs) -> set[int | None]:
    return {doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))}


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    clean = {n: prose(n, 100 + n) for n in range(60)} | {
        60: prose(60, 50_000),
        None: prose(61, 99),
    }
    # Synthetic test data: deliberately corrupted and duplicated texts.
    spam = {n: prose(n, n).upper().replace(" ", "### ") for n in range(100, 160)}
    repetitive = {200: f"{prose(200, 90)} {prose(200, 30)}"}
    duplicates = {300: clean[1], 301: f"{clean[2]} and more"}
    texts = (
        clean
        | spam
        | repetitive
        | duplicates
        | dict(enumerate(EDGE_CASE_TEXTS, start=400))
    )
    rows = [(n, text, None, None, None) for n, text in texts.items()]
    labels = [(n, 1) for n in range(10, 61)] + [(n, 0) for n in range(110, 160)]
    create_df(spark, LABELS_SCHEMA, labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs = with_clashing_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows + rows[:3]), "epoch", "domain"
    )
    columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        ids_by_stage.append(ids(docs))
    assert ids_by_stage[0] - set(range(400, 500)) == {*clean, *repetitive, *duplicates}
    assert ids_by_stage[1:] == [{*clean, *duplicates}, {*clean}, {*clean}, {*clean}]
    assert docs.count() == len(clean)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_input_with_only_edge_case_texts(spark, stage):
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert ids(stage(spark, docs.union(docs), get_data_dir("sf0.001"))) <= ids(docs)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, LABELS_SCHEMA, []).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_output_decodes_to_distinct_high_quality_documents(spark):
    data_dir = get_data_dir("sf0.01")
    encoded_df = corpus_pipeline.run(spark, data_dir)
    text_col = decode(encoded_df.ids, Vocabulary(default_model_file()))
    decoded_texts = dict(collect_sorted_rows(encoded_df.select("doc_id", text_col)))
    source_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    assert decoded_texts.items() <= dict(collect_sorted_rows(source_df)).items()
    assert len(set(decoded_texts.values())) == len(decoded_texts) > 500
    low_quality_ids = ids(
        spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality = 0")
    )
    assert not low_quality_ids & decoded_texts.keys()
