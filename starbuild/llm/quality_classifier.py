"""Score document quality with an additive model over full-text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from starbuild.llm import additive_model, corpus
from starbuild.llm.additive_model import AdditiveModel, BoostingParams
from starbuild.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    flatten_list_array,
    count_occurrences,
    share,
    salt_hashes_by_group,
)
from starbuild.llm.texts import TextChunk, map_chars, apply_text_udf, iter_text_segments
from starbuild.workspace import materialize

MAX_TRAINING_ROWS = 30_000
THRESHOLD = 0.5

CHAR_CLASSES = ("upper", "letter", "digit", "space", "stop", "comma", "symbol")
FEATURES = (
    *(f"{char_class}_share" for char_class in CHAR_CLASSES),
    "log_words",
    "log_words_per_line",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_pair_share",
    "repeated_line_share",
)

_SHORT_WORD_LENGTH = 3


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
    seed: int = 0,
) -> AdditiveModel:
    """Train a quality classifier on (doc_id, text) documents and (doc_id, quality) labels.

    The model is fitted on at most `max_rows` labelled documents, sampled by a seeded hash of the
    id. Only their ids are broadcast and only their features are collected; no text is shuffled.

    Labels other than 0 and 1, and labels with no matching document, are ignored. A document with
    multiple labels uses the lowest, and duplicate rows count once. With no labels, every score is
    0.5. Extra columns in either table are ignored.
    """
    valid_labels = labels.select("doc_id", "quality").filter(col("quality").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    valid_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = broadcast(
        corpus.bounded_sample(valid_labels, "doc_id", max_rows, seed)
    )
    features = apply_text_udf(
        _extract_feature_lists, "array<double>", col("text")
    ).alias("features")
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = examples.select("doc_id", "label", features).groupBy("doc_id", "label")
    sample = (
        examples.agg(F.max("features").alias("features")).toArrow().sort_by("doc_id")
    )
    feature_matrix = flatten_list_array(sample["features"])[0].reshape(
        -1, len(FEATURES)
    )
    return additive_model.fit(feature_matrix, sample["label"].to_numpy(), boosting)


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Return the predicted probability of label 1, based only on the full, untruncated text.

    Null is scored as empty text, whose features are all 0. Identical texts get identical scores.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return apply_text_udf(score_batch, "double", text)


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose `text` scores at least `threshold`, preserving all columns and duplicates.

    The names and values of other columns do not affect the filter. Empty input returns no rows.
    """
    return docs.filter(quality_score(col("text"), model) >= threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels for evaluation."""
    held_out = corpus.in_fold(1, n_folds=3)
    docs = corpus.documents(spark, data_dir)
    model = train_quality_model(
        docs, corpus.table(spark, data_dir, "labels").filter(~held_out)
    )
    score = quality_score(col("text"), model)
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. All are language-agnostic and use no word lists."""
    features = {
        **_extract_char_features(texts),
        **_extract_word_features(TextChunk(texts)),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _extract_feature_lists(texts: pa.Array) -> pa.ListArray:
    return to_list_array(
        extract_text_features(texts).ravel(), np.full(len(texts), len(FEATURES))
    )


def _classify_char(char: str) -> int:
    """Return the index of the first matching class in `CHAR_CLASSES`."""
    matches = (char.isupper(), char.isalpha(), char.isdigit(), char.isspace())
    return (*matches, char in ".?。", char in ",;:、，", True).index(True)


def _extract_char_features(texts: pa.Array) -> dict[str, np.ndarray]:
    counts = sum(
        _count_char_classes(TextChunk(segment)) for segment in iter_text_segments(texts)
    )
    return {
        f"{char_class}_share": share(n, counts.sum(axis=1))
        for char_class, n in zip(CHAR_CLASSES, counts.T)
    }


def _count_char_classes(chunk: TextChunk) -> np.ndarray:
    code_points, lengths = chunk.code_points()
    n_classes = len(CHAR_CLASSES)
    bin_indices = np.repeat(np.arange(len(chunk)) * n_classes, lengths)
    bin_indices += map_chars(code_points, _classify_char, np.uint8)
    counts = np.bincount(bin_indices, minlength=len(chunk) * n_classes).reshape(
        -1, n_classes
    )
    # Exclude the newline terminator appended to each text.
    counts[:, CHAR_CLASSES.index("space")] -= 1
    return counts


def _extract_word_features(chunk: TextChunk) -> dict[str, np.ndarray]:
    words, lines = chunk.words(), chunk.lines()
    n_words = chunk.total(words.text)
    n_lines = chunk.total(lines.text)
    word_lengths = chunk.word_chars(words)
    word_keys = salt_hashes_by_group(words.text, words.hash)
    occurrences, is_new_word = count_occurrences(word_keys)
    _, is_new_bigram = count_occurrences(
        word_keys[:-1] * GOLDEN_RATIO_64 + word_keys[1:]
    )
    _, is_new_line = count_occurrences(salt_hashes_by_group(lines.text, lines.hash))
    return {
        "log_words": np.log1p(n_words),
        "log_words_per_line": np.log1p(share(n_words, n_lines)),
        "mean_word_length": share(chunk.total(words.text, word_lengths), n_words),
        "short_word_share": share(
            chunk.total(words.text, word_lengths <= _SHORT_WORD_LENGTH), n_words
        ),
        "distinct_word_share": share(chunk.total(words.text, is_new_word), n_words),
        "top_word_share": share(chunk.most(words.text, occurrences), n_words),
        "repeated_pair_share": share(
            chunk.total(words.text[1:], ~is_new_bigram), n_words
        ),
        "repeated_line_share": share(chunk.total(lines.text, ~is_new_line), n_lines),
    }
