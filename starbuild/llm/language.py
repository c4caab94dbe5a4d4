"""Identify languages by the rank order of character n-grams.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). Words are sequences of
letters and combining marks, lowercased and padded with a space on both sides. A profile lists
n-grams by descending frequency, with ties broken by ascending length and then by hash.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_list, desc, lit, pmod, struct

from starbuild.llm import corpus
from starbuild.llm.arrays import (
    GOLDEN_RATIO_64,
    to_struct_array,
    mix64,
    places,
    run_length_encode,
    share,
)
from starbuild.llm.texts import (
    TextChunk,
    chunk_slices,
    map_chars,
    apply_text_udf,
    iter_text_segments,
)
from starbuild.operators.ordering import top_rows

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MAX_LANGUAGES = 500

_NUM_TOP_K_BUCKETS = 16

# An n-gram is encoded in 32 bits: three for its length and the rest for a hash of its characters.
_HASH_BITS = 29
_NGRAM_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class LanguageProfiles:
    """The most frequent n-grams of each language in rank order, keyed by language name."""

    grams: dict[str, np.ndarray]
    size: int
    longest: int


def learn_profiles(
    docs: DataFrame,
    size: int = LANGUAGE_PROFILE_SIZE,
    longest: int = MAX_NGRAM_LENGTH,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Count the n-grams in (text, lang) rows and keep the `size` most frequent per language.

    Counts are pre-aggregated before the shuffle, so a dominant language does not become a hot key.
    Rows with a null `lang` or no letters contribute nothing, duplicate rows are all counted, and
    other columns are ignored. Raises ValueError if `lang` has more than `max_languages` values.
    """
    if not 1 <= longest <= 7:
        raise ValueError("n-grams can have 1 to 7 characters")
    labelled = docs.select(col("lang").cast("string"), col("text").cast("binary"))
    labelled = labelled.where(col("lang").isNotNull())
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, longest), "lang string, gram long, n long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Use a two-stage, salted top-k to avoid sending every task's top rows to one task per language.
    top_ngrams = counts.withColumn("heat", pmod("gram", lit(_NUM_TOP_K_BUCKETS)))
    for group_cols in (["lang", "heat"], ["lang"]):
        top_ngrams = top_rows(top_ngrams, group_cols, [desc("n"), "gram"], size)
    ranked_ngrams = array_sort(collect_list(struct("position", "gram")))["gram"]
    profiles = (
        top_ngrams.groupBy("lang")
        .agg(ranked_ngrams)
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(profiles) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; raise max_languages"
        )
    return LanguageProfiles(
        {lang: np.array(ngrams, np.uint64) for lang, ngrams in profiles}, size, longest
    )


def identify_language(
    text: Column, profiles: LanguageProfiles, size: int = DOCUMENT_PROFILE_SIZE
) -> Column:
    """Return a (`lang_pred`, `score`) struct for the language profile nearest to the text.

    The distance is the sum of rank differences (the out-of-place measure) over the full text's
    `size` most frequent n-grams. An n-gram missing from the language profile incurs a penalty equal
    to the larger profile size. The score ranges from 1 at distance 0 to 0 at the maximum distance.
    Ties go to the language that sorts first. The result is `und` with score 0 if the text is null
    or has no letters, or if there are no profiles.
    """
    return apply_text_udf(
        partial(_identify_chunk_languages, profiles, size),
        "lang_pred string, score double",
        text,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents for evaluation."""
    is_held_out = corpus.in_fold(2, n_folds=4)
    docs = corpus.documents(spark, data_dir)
    prediction = identify_language(
        col("text"), learn_profiles(docs.where(~is_held_out))
    )
    predicted_docs = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    )
    return predicted_docs.select("doc_id", "held_out", "found.*")


def _letter_hash(char: str) -> int:
    """Return a case-insensitive hash: odd for letters, even for marks, 0 for other characters."""
    category = unicodedata.category(char)[0]
    return (
        mix64(ord(char.lower()[0])) & ~1 | (category == "L") if category in "LM" else 0
    )


def _hash_letters(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's `_letter_hash` and text index, with a separator around each text."""
    code_points, lengths = chunk.code_points()
    letter_hashes = map_chars(np.append(0, code_points), _letter_hash, np.uint64)
    lengths[-1] += 1
    return letter_hashes, np.repeat(np.arange(len(chunk), dtype=np.uint64), lengths)


def _extract_ngrams(
    letter_hashes: np.ndarray, text_idx: np.ndarray, longest: int
) -> np.ndarray:
    """Return all n-grams, each packed into the low 32 bits with its text index in the high 32."""
    in_word = letter_hashes != 0
    text_bits = text_idx << 32
    hashes = letter_hashes
    is_valid = in_word
    ngram_arrays = []
    for n in range(1, longest + 1):
        ngrams = (
            hashes >> (64 - _HASH_BITS) | n << _HASH_BITS | text_bits[: len(hashes)]
        )
        ngram_arrays.append(ngrams[np.flatnonzero(is_valid)])
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + letter_hashes[n:]
        # A separator may only appear at the start or end of an n-gram.
        is_valid = (
            in_word[:-1] | in_word[1:]
            if n == 1
            else is_valid[:-1] & in_word[n - 1 : -1]
        )
    return np.concatenate(ngram_arrays)


def _count_ngrams(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for segment in (
                seg
                for chunk in chunk_slices(texts)
                for seg in iter_text_segments(texts[chunk])
            ):
                ngrams = _extract_ngrams(*_hash_letters(TextChunk(segment)), longest)
                ngrams, counts = run_length_encode(np.sort(ngrams.astype(np.uint32)))
                columns = [
                    pa.repeat(lang, len(ngrams)),
                    ngrams.astype(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, names=["lang", "gram", "n"])


def _count_chunk_ngrams(
    texts: pa.Array, longest: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's sorted distinct packed n-grams, their counts, and which texts have letters."""
    distinct_ngrams = None
    counts = None
    has_letter = False
    for chunk in map(TextChunk, iter_text_segments(texts)):
        letter_hashes, text_idx = _hash_letters(chunk)
        has_letter |= chunk.total(text_idx.view(np.int64), letter_hashes & 1 == 1) > 0
        ngrams, ngram_counts = run_length_encode(
            np.sort(_extract_ngrams(letter_hashes, text_idx, longest))
        )
        if distinct_ngrams is not None:
            ngrams, inverse_idx = np.unique(
                np.append(distinct_ngrams, ngrams), return_inverse=True
            )
            ngram_counts = np.bincount(
                inverse_idx, np.append(counts, ngram_counts)
            ).astype(np.int64)
        distinct_ngrams, counts = ngrams, ngram_counts
    return distinct_ngrams, counts, has_letter


def _build_document_profiles(
    distinct_ngrams: np.ndarray, counts: np.ndarray, size: int
) -> tuple:
    """Return (text index, rank, n-gram) arrays for each text's `size` most frequent n-grams."""
    text_idx = (distinct_ngrams >> 32).astype(np.int64)
    # The text index and count fit in 32 bits together: a chunk has few texts, and is only large
    # in bytes when it holds a single text.
    max_count = counts.max(initial=0)
    ranked_ngrams = np.sort(
        ((text_idx + 1) * max_count - counts).astype(np.uint64) << 32
        | distinct_ngrams & _NGRAM_MASK
    )
    ranks = places(np.bincount(text_idx))
    top_idx = np.flatnonzero(ranks < size)
    return text_idx[top_idx], ranks[top_idx], ranked_ngrams[top_idx] & _NGRAM_MASK


def _identify_chunk_languages(
    profiles: LanguageProfiles, size: int, texts: pa.Array
) -> pa.StructArray:
    distinct_ngrams, counts, has_letter = _count_chunk_ngrams(texts, profiles.longest)
    text_idx, ranks, ngrams = _build_document_profiles(distinct_ngrams, counts, size)
    max_penalty = max(size, profiles.size)
    # Row 0 is reserved for the undetermined language.
    distances = np.full((len(profiles.grams) + 1, len(texts)), np.inf)
    for row, profile in enumerate(profiles.grams.values(), start=1):
        profile_ranks = pd.Index(profile).get_indexer(ngrams)
        penalties = np.where(
            profile_ranks < 0, max_penalty, np.abs(profile_ranks - ranks)
        )
        distances[row] = np.bincount(text_idx, penalties, len(texts))
    nearest_idx = np.where(has_letter, distances.argmin(axis=0), 0)
    scores = 1 - share(
        distances.min(axis=0), max_penalty * np.bincount(text_idx, minlength=len(texts))
    )
    languages = pa.array([UNDETERMINED, *profiles.grams])
    return to_struct_array(
        lang_pred=languages.take(nearest_idx),
        score=np.where(nearest_idx > 0, scores, 0.0),
    )
