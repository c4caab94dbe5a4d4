"""Quality rules that filter out documents with repetitive text."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from starbuild.llm import corpus
from starbuild.llm.arrays import (
    GOLDEN_RATIO_64,
    to_struct_array,
    count_occurrences,
    lengths_to_offsets,
    share,
    salt_hashes_by_group,
)
from starbuild.llm.texts import TextChunk, Spans, apply_text_udf

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Maximum character fractions by n-gram length, from table A1 of Rae et al., "Scaling Language
# Models: Methods, Analysis & Insights from Training Gopher" (2021).
TOP_NGRAM_LIMITS = {2: 0.20, 3: 0.18, 4: 0.16}
DUP_NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
DUP_LINE_LIMIT = 0.20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rules:
    min_words: int = 10
    max_repeat_percent: int = 20
    top_ngram_limits: Mapping[int, float] = field(default_factory=TOP_NGRAM_LIMITS.copy)
    dup_ngram_limits: Mapping[int, float] = field(default_factory=DUP_NGRAM_LIMITS.copy)
    dup_line_limit: float = DUP_LINE_LIMIT

    def limits(self) -> dict[str, float]:
        """Return the maximum allowed value of each share metric, keyed by column name."""
        top = {
            f"top_{n}gram_share": limit for n, limit in self.top_ngram_limits.items()
        }
        dup = {
            f"dup_{n}gram_share": limit for n, limit in self.dup_ngram_limits.items()
        }
        return {"dup_line_share": self.dup_line_limit, **top, **dup}


def measure_repetition(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Compute repetition metrics and filter flags for each (doc_id, text) row, without a shuffle.

    - `n_words`, `word_chars` (code points in words) and `n_symbols`.
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: words in repeated five-word windows, including the first occurrence.
    - `base_failed`: the text has too few words or too many repeated words.
    - `kept`: the base rules pass and none of the shares below exceeds its limit.
    - `dup_line_share`, `dup_<n>gram_share`: the fraction of `word_chars` in lines or n-grams that
      occurred earlier in the text. Characters in overlapping n-grams count once.
    - `top_<n>gram_share`: the largest fraction for one repeated n-gram, summed over occurrences.

    Null or blank text has no words, so its metrics are 0 and it fails. Long texts are not
    truncated. Limits are inclusive. Duplicate rows and rows with a null id are evaluated normally.
    Empty input returns no rows, and extra columns are ignored.
    """
    with_metrics = docs.select("doc_id", _measures(rules).alias("measures"))
    metrics = col("measures")
    return with_metrics.select(
        "doc_id",
        *(metrics[name].alias(name) for name in COUNTS),
        _base_failed(metrics, rules).alias("base_failed"),
        _kept(metrics, rules).alias("kept"),
        *(metrics[name].alias(name) for name in rules.limits()),
    )


def drop_repetitive(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return the rows that `measure_repetition` marks as `kept`, preserving all columns."""
    return docs.filter(_kept(_measures(rules), rules))


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics and filter flags for every document in the corpus."""
    return measure_repetition(corpus.documents(spark, data_dir))


def _base_failed(metrics: Column, rules: Rules) -> Column:
    n_words = metrics["n_words"]
    n_repeated = metrics["n_repeat_words"]
    return (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )


def _kept(metrics: Column, rules: Rules) -> Column:
    within_limits = (metrics[name] <= limit for name, limit in rules.limits().items())
    return reduce(and_, within_limits, ~_base_failed(metrics, rules))


def _measures(rules: Rules) -> Column:
    fields = [f"{name} long" for name in COUNTS] + [
        f"{name} double" for name in rules.limits()
    ]
    return apply_text_udf(
        partial(_measure_chunk, rules), ", ".join(fields), col("text")
    )


def _measure_chunk(rules: Rules, texts: pa.Array) -> pa.StructArray:
    chunk = TextChunk(texts)
    words, lines = chunk.words(), chunk.lines()
    word_lengths = chunk.word_chars(words)
    char_offsets = lengths_to_offsets(word_lengths)

    def count_chars_between(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return chunk.total(words.text[start], char_offsets[end] - char_offsets[start])

    first_word = np.searchsorted(words.start, lines.start)
    end_word = np.searchsorted(words.start, lines.start + lines.length)
    is_dup_line = (end_word > first_word) & ~count_occurrences(
        salt_hashes_by_group(lines.text, lines.hash)
    )[1]
    counts = {
        "n_words": chunk.total(words.text),
        "word_chars": chunk.total(words.text, word_lengths),
        "n_symbols": chunk.count_bytes(SYMBOLS),
        "n_dup_lines": chunk.total(lines.text[is_dup_line]),
    }
    char_counts = {
        "dup_line_share": count_chars_between(
            first_word[is_dup_line], end_word[is_dup_line]
        )
    }

    max_n = max([REPEAT_WINDOW, *rules.top_ngram_limits, *rules.dup_ngram_limits])
    for n, starts, occurrences, is_first in _repeated_ngrams(words, max_n):
        if n == REPEAT_WINDOW:
            covered_words = _disjoint_ends(starts, n) - starts
            counts["n_repeat_words"] = chunk.total(words.text[starts], covered_words)
        if n in rules.top_ngram_limits:
            ngram_chars = occurrences * (
                char_offsets[starts + n] - char_offsets[starts]
            )
            top_ngram_chars = chunk.most(words.text[starts], ngram_chars)
            char_counts[f"top_{n}gram_share"] = np.minimum(
                top_ngram_chars, counts["word_chars"]
            )
        if n in rules.dup_ngram_limits:
            dup_starts = starts[~is_first]
            char_counts[f"dup_{n}gram_share"] = count_chars_between(
                dup_starts, _disjoint_ends(dup_starts, n)
            )
    shares = {
        name: share(char_counts[name], counts["word_chars"]) for name in rules.limits()
    }
    return to_struct_array(**counts, **shares)


def _repeated_ngrams(words: Spans, max_n: int) -> Iterator[tuple]:
    """For each n, yield (n, starts, occurrences, is_first) for n-grams repeated within a text.

    A rolling hash is extended by one word for each n. An n-gram can only repeat if its prefix does,
    so ordinary prose has very few candidates left after the first few lengths.
    """
    text_ids = np.append(words.text, -1)
    starts = np.arange(len(words.text))
    hashes = salt_hashes_by_group(words.text, words.hash)
    for n in range(1, max_n + 1):
        occurrences, is_first = count_occurrences(hashes)
        repeated = np.flatnonzero(occurrences > 1)
        starts = starts[repeated]
        hashes = hashes[repeated]
        yield n, starts, occurrences[repeated], is_first[repeated]
        can_extend = text_ids[starts + n] == text_ids[starts]
        starts = starts[can_extend]
        hashes = hashes[can_extend] * GOLDEN_RATIO_64 + words.hash[starts + n]


def _disjoint_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the end offsets of n-word windows, clipped so that no window overlaps the next."""
    ends = starts + n
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends
