"""Tests for the repetition rules against a reference implementation."""

from __future__ import annotations

from collections import Counter
from random import Random

from starbuild.llm.repetition import (
    Rules,
    document_repetition,
    drop_repetitive,
    measure_repetition,
)
from tests.builders import create_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    prose,
    with_clashing_columns,
    split_words,
)


def reference_repetition_metrics(text: str | None) -> tuple:
    words = split_words(text)
    line_counts = Counter((text or "").split("\n"))
    n_chars = len("".join(words))
    char_counts = [
        sum(
            (n - 1) * len("".join(split_words(line))) for line, n in line_counts.items()
        )
    ]
    for n in range(2, 11):
        ngrams = list(zip(*(words[offset:] for offset in range(n))))
        ngram_counts, first_pos = Counter(ngrams), {
            ngram: pos for pos, ngram in reversed(list(enumerate(ngrams)))
        }
        if n < 5:
            totals = [
                k * len("".join(ngram)) for ngram, k in ngram_counts.items() if k > 1
            ]
            char_counts.append(min(max(totals, default=0), n_chars))
            continue
        duplicate_positions = {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if pos > first_pos[ngram]
            for i in range(n)
        }
        char_counts.append(sum(len(words[pos]) for pos in duplicate_positions))
        if n == 5:
            covered_positions = {
                pos + i
                for pos, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for i in range(n)
            }
    char_fractions = [count / max(n_chars, 1) for count in char_counts]
    base_failed = len(words) < 10 or 5 * len(covered_positions) > len(words)
    is_kept = not base_failed and all(
        map(float.__le__, char_fractions, Rules().limits().values())
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_duplicate_lines = sum(
        n - 1 for line, n in line_counts.items() if split_words(line)
    )
    return (
        len(words),
        n_chars,
        n_symbols,
        n_duplicate_lines,
        len(covered_positions),
        base_failed,
        is_kept,
        *char_fractions,
    )


def test_metrics_match_reference(spark):
    rng = Random(1)
    fragments = ["a ", "b ", "é\n", "12345678 ", "123456789 ", "\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    long_text = f"{prose(2, 50_000)} {prose(2, 4_000)}"
    texts += [*EDGE_CASE_TEXTS, prose(3, 200), long_text, "x" * 400_000]
    expected = [
        (doc_id, *reference_repetition_metrics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        collect_sorted_rows(measure_repetition(documents(spark, texts).coalesce(1))),
        expected,
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(spark, document_repetition, corpus_dir)


def test_text_exactly_at_threshold_passes(spark):
    def build_text_with_unique_words(n: int) -> str:
        return " ".join(["a b c d e", *(f"word{i}" for i in range(n)), "a b c d e"])

    texts = [
        build_text_with_unique_words(40),
        build_text_with_unique_words(39),
        prose(1, 10),
        prose(1, 9),
    ]
    assert collect_sorted_rows(
        drop_repetitive(documents(spark, texts)).select("doc_id")
    ) == [(0,), (2,)]


def test_coverage_rules_reject_text_that_passes_base_rules(spark):
    keyword_stuffed_text = " ".join(f"buy cheap {n}" for n in range(30))
    result_df = measure_repetition(documents(spark, [keyword_stuffed_text])).select(
        "base_failed", "kept"
    )
    assert collect_sorted_rows(result_df) == [(False, False)]


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [(1, prose(1, 50))] * 2 + [(None, prose(2, 50)), (None, None)]
    docs = with_clashing_columns(
        create_df(spark, "doc_id long, text string", rows), "kept", "n_words"
    )
    assert collect_sorted_rows(drop_repetitive(docs)) == collect_sorted_rows(
        docs.filter("text IS NOT NULL")
    )
    result_df = measure_repetition(docs).select("doc_id", "kept")
    assert collect_sorted_rows(result_df) == [
        (None, False),
        (None, True),
        (1, True),
        (1, True),
    ]
    assert measure_repetition(documents(spark, [])).isEmpty()
