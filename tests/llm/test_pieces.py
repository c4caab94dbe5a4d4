"""Tests for BPE-dropout using SentencePiece, a reference encoder and round-trip decoding."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from starbuild.llm.merging import (
    ABSORBED,
    NO_PIECE,
    MergeTable,
    is_merge_dropped,
    merge,
)
from starbuild.llm.pieces import (
    Vocabulary,
    decode,
    default_model_file,
    encode,
    encoded_documents,
)
from tests.builders import create_df
from tests.comparing import get_data_dir, collect_sorted_rows
from tests.llm.builders import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

TEXTS = [
    *EDGE_CASE_TEXTS,
    "<s> </s><unk> <0x41>",
    "if x:\n" + " " * 150 + "return   y  ",
    "internationalisation" * 400,
    "=" * 333,
    "".join(map(chr, [*range(1, 0x900, 3), 0xFFFD, 0x10FFFF])),
    prose(1, 50_000),
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(default_model_file())


def encode_to_ids(docs, vocabulary, **options) -> list:
    return [
        ids
        for _, ids in collect_sorted_rows(
            encode(docs, vocabulary, **options).select("doc_id", "ids")
        )
    ]


def reference_bpe_encode(
    text: str, ids: dict, scores: dict, keys: list, dropout: float
) -> list[int]:
    """Encode text by greedily applying the top-scoring merge not skipped by hash-based dropout."""
    boundaries = list(range(len(text) + 1))
    while True:
        candidate_merges = [
            (-scores[text[left:end]], mid)
            for left, mid, end in zip(boundaries, boundaries[1:], boundaries[2:])
            if text[left:end] in ids
            and not is_merge_dropped(
                keys[mid], ids[text[left:end]], mid - left, dropout
            )
        ]
        if not candidate_merges:
            return [
                ids[text[start:end]] for start, end in zip(boundaries, boundaries[1:])
            ]
        boundaries.remove(min(candidate_merges)[1])


@pytest.mark.parametrize("dropout", [0, 0.1, 0.5, 1])
def test_merge_matches_reference_for_short_and_long_runs(dropout):
    pieces = [
        "a",
        "b",
        "|",
        "aa",
        "ab",
        "ba",
        "aab",
        "bab",
        "aaaa",
        "abab",
        "abba",
        "baab",
    ]
    ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    scores = {piece: -(piece_id // 2) for piece, piece_id in ids.items()}
    rng = Random(1)
    text = "|".join(
        "".join(rng.choices("aab", k=length)) for length in [*range(70), 200]
    )
    keys = [rng.getrandbits(64) for _ in range(len(text) + 1)]
    symbols = np.array([*map(ids.get, text), NO_PIECE])
    merged_ids = merge(
        MergeTable(ids, scores), symbols, np.array(keys, np.uint64), dropout
    )[:-1]
    assert merged_ids[merged_ids != ABSORBED].tolist() == reference_bpe_encode(
        text, ids, scores, keys, dropout
    )


def test_ids_match_sentencepiece_without_dropout(spark, vocabulary):
    processor = SentencePieceProcessor(model_file=default_model_file())
    expected = [None if text is None else processor.encode(text) for text in TEXTS]
    assert (
        encode_to_ids(documents(spark, TEXTS).coalesce(1), vocabulary, dropout=0)
        == expected
    )


@pytest.mark.parametrize("dropout", [0.1, 1])
def test_encode_decode_round_trip_is_lossless(spark, vocabulary, dropout):
    texts = [*TEXTS, "▁a ▁▁ b"]
    encoded_df = encode(documents(spark, texts), vocabulary, dropout)
    decoded_df = encoded_df.select(
        "doc_id", decode(encoded_df.ids, vocabulary), "lossless"
    )
    assert collect_sorted_rows(decoded_df) == [
        (doc_id, text, True) for doc_id, text in enumerate(texts)
    ]


def test_segmentation_depends_on_seed_and_key_but_not_partitioning(spark, vocabulary):
    docs = documents(spark, [prose(1, 200)] * 20)
    baseline_ids = encode_to_ids(docs.coalesce(1), vocabulary)
    assert encode_to_ids(docs.repartition(7), vocabulary) == baseline_ids
    assert (
        len(
            {
                tuple(ids)
                for ids in baseline_ids + encode_to_ids(docs, vocabulary, seed=1)
            }
        )
        == 40
    )
    assert min(map(len, baseline_ids)) > len(
        encode_to_ids(docs, vocabulary, dropout=0)[0]
    )


def test_chunked_encoding_matches_unchunked_encoding(spark, vocabulary, monkeypatch):
    docs = documents(spark, [prose(1, 120_000).replace(". ", ".   é ")])
    chunked_ids = encode_to_ids(docs, vocabulary)
    monkeypatch.setattr(vocabulary, "joins_words", True)
    assert encode_to_ids(docs, vocabulary) == chunked_ids


def test_decode_handles_special_and_invalid_ids(spark, vocabulary):
    ids_df = create_df(
        spark,
        "n int, ids array<int>",
        enumerate([[1, 2], [None], [-1], [10**6], [258]]),
    )
    texts = [
        text
        for _, text in collect_sorted_rows(
            ids_df.select("n", decode(ids_df.ids, vocabulary))
        )
    ]
    assert texts == ["", "⁇ ", "⁇ ", "⁇ ", "\ufffd"]


def test_handles_null_ids_duplicates_extra_columns_and_empty_input(spark, vocabulary):
    docs = create_df(spark, "doc_id long, text string", [(None, prose(1, 50))] * 2)
    first, second = encode_to_ids(
        with_clashing_columns(docs, "ids", "n_tokens"), vocabulary
    )
    assert first == second
    assert encode_to_ids(documents(spark, []), vocabulary) == []


def test_query_encodes_every_document(spark):
    encoded_df = encoded_documents(spark, get_data_dir("sf0.01"))
    valid_df = encoded_df.filter("lossless AND n_tokens = size(ids)")
    assert (
        valid_df.count()
        == spark.read.parquet(f"{get_data_dir('sf0.01')}/documents.parquet").count()
    )
