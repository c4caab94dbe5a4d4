"""Tests for language profiles against a reference implementation and held-out documents."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pandas as pd
import pytest

from starbuild.llm.arrays import UINT64_MASK, GOLDEN_RATIO_64, mix64
from starbuild.llm.language import document_languages, identify_language, learn_profiles
from tests.builders import create_df
from tests.comparing import assert_same_rows, get_data_dir, collect_sorted_rows
from tests.llm.builders import documents, prose, with_clashing_columns

LABELLED_SCHEMA = "text string, lang string"

# Syllables for synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ne ru sa",
    "bb": "sch ung ne ö ber ka",
    "cc": "да не ли то ра",
}


def predict_languages(spark, texts, profiles, **options) -> list[tuple]:
    docs = documents(spark, texts).coalesce(1)
    predictions = docs.select(
        "doc_id", identify_language(docs.text, profiles, **options).alias("found")
    )
    return [
        row[1:] for row in collect_sorted_rows(predictions.select("doc_id", "found.*"))
    ]


def reference_profile(texts: list[str], size: int) -> list[str]:
    def hash_ngram(ngram: str) -> int:
        value = 0
        for char in ngram:
            value = (
                value * GOLDEN_RATIO_64 + (mix64(ord(char)) | 1) * (char != " ")
                & UINT64_MASK
            )
        return value >> 35

    words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    ngrams = (
        w[i : i + n] for w in words for n in (1, 2, 3, 4) for i in range(len(w) - n + 1)
    )
    counts = Counter(ngram for ngram in ngrams if ngram != " ")
    return sorted(
        counts, key=lambda ngram: (-counts[ngram], len(ngram), hash_ngram(ngram))
    )[:size]


def test_distances_match_reference(spark):
    rows = [
        (prose(n, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in (1, 2, 2)
    ]
    edge_case_rows = [(None, "dd"), ("12 !", "dd"), (prose(1, 900, "xy zw"), None)]
    labelled_df = with_clashing_columns(
        create_df(spark, LABELLED_SCHEMA, rows + edge_case_rows)
    )
    profiles = learn_profiles(labelled_df, size=60)
    expected_profiles = {
        lang: reference_profile([text for text, label in rows if label == lang], 60)
        for lang in SYLLABLES
    }

    def reference_predict(text: str) -> tuple[str, float]:
        doc_profile = reference_profile([text], 25)
        distance, lang = min(
            (
                sum(
                    abs(lang_profile.index(g) - r) if g in lang_profile else 60
                    for r, g in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, lang_profile in expected_profiles.items()
        )
        return lang, 1 - distance / (60 * len(doc_profile))

    texts = [
        prose(n, n, syllables).title()
        for syllables in SYLLABLES.values()
        for n in (1, 5, 300)
    ]
    texts += [
        "q",
        f"{prose(1, 2_000, SYLLABLES['aa'])} {prose(1, 40_000, SYLLABLES['cc'])}",
    ]
    assert_same_rows(
        predict_languages(spark, texts, profiles, size=25),
        map(reference_predict, texts),
    )


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    profiles = learn_profiles(
        create_df(spark, LABELLED_SCHEMA, [("same words", "zz"), ("same words", "mm")])
    )
    texts = [None, "", " \n", "12 + 3 🎶", "\u0301", "Same words"]
    assert predict_languages(spark, texts, profiles) == [("und", 0.0)] * 5 + [
        ("mm", 1.0)
    ]
    assert predict_languages(spark, [None], profiles) == [("und", 0.0)]


def test_empty_training_set_predicts_undetermined(spark):
    profiles = learn_profiles(create_df(spark, LABELLED_SCHEMA, []))
    assert predict_languages(spark, ["words"], profiles) == [("und", 0.0)]
    assert predict_languages(spark, [], profiles) == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        learn_profiles(
            create_df(spark, LABELLED_SCHEMA, [("a", lang) for lang in "xyz"]),
            max_languages=2,
        )


def test_identifies_language_of_held_out_documents(spark):
    data_dir = get_data_dir("sf0.1")
    predictions = document_languages(spark, data_dir).toPandas()
    assert list(predictions["held_out"]) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in predictions["doc_id"]
    ]
    assert predictions["score"].between(0, 1).all()
    held_out = predictions[predictions["held_out"]].merge(
        pd.read_parquet(f"{data_dir}/documents.parquet")
    )
    assert (held_out["lang_pred"] == held_out["lang"]).groupby(
        held_out["lang"]
    ).mean().min() > 0.98
