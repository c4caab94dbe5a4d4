"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables.
Every stage except the last preserves its input columns, regardless of their names. Long texts are
not truncated, and empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starbuild.llm import (
    corpus,
    jaccard,
    mixing,
    pieces,
    quality_classifier,
    repetition,
)
from starbuild.workspace import IterationState


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring at least 0.5 on a quality classifier trained on `labels`.

    Without labels, all rows are kept. Null text is scored as empty, and duplicates are preserved.
    """
    model = quality_classifier.train_quality_model(
        docs, corpus.table(spark, sf_dir, "labels")
    )
    return quality_classifier.drop_low_quality(docs, model)


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is repetitive, null, empty or shorter than ten words.

    Text exactly at a threshold is kept. Duplicate rows are kept or dropped together.
    """
    return repetition.drop_repetitive(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Rows sharing an id are deduplicated. Rows with no words or no id are always kept.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to their target weights, with one row per sampled copy.

    Rows with no words are dropped, a null language or source forms its own group, and rows sharing
    an id are sampled together.
    """
    required_cols = {name: col(name) for name in ("doc_id", "text", "lang", "source")}
    return mixing.mix_sources(
        corpus.nest_row(docs, **required_cols), mixing.DEFAULT_MIX_CONFIG
    ).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into (doc_id, n_tokens, ids, lossless) with the model in `TOKENIZER_DIR`.

    `ids` is null for null text and empty for empty text. Duplicate rows get the same ids.
    """
    return pieces.encode(docs, pieces.Vocabulary(pieces.default_model_file()))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_unrepetitive),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to Parquet for the next."""
    docs = corpus.table(spark, sf_dir, "documents")
    checkpoint = IterationState(spark)
    for _, stage in STAGES:
        docs = checkpoint.replace(
            stage(spark, corpus.repartition_if_small(docs), sf_dir)
        )
    return docs
