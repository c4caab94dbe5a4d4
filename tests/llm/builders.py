"""Builders for small test corpora. All words, messages and malformed texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starbuild.crosscheck import get_sql_path
from starbuild.llm.texts import WORD_PATTERN
from tests.builders import create_df
from tests.comparing import assert_same_rows, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    " Two  WORDS ",
    "two words",
    "Été ÉTÉ été\u00a0x 🎶 日本語 İ ß\x85y",
    "nul\x00byte nul\x00 nul",
    "12 34.5 #*$%&|<> !!",
    "a\r\na\na\r\n \n \n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key rank id it node root part score measures summary features label group member place "
    "weight size draw last filler vector cell message parent lines passages tie _slice _salt"
).split()


def prose(
    seed: int, n_words: int, syllables: str = "ka lo mi ne ru sa te vo bi du fe gan"
) -> str:
    """Generate seeded random words with occasional sentence and line breaks."""
    rng = Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ".\n"]) for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def to_binary_array(texts: Iterable[str | None]) -> pa.Array:
    return pa.array(list(texts), pa.string()).cast(pa.binary())


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with `doc_id` starting at 0."""
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def with_clashing_columns(rows: DataFrame, *more: str) -> DataFrame:
    return rows.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *more)}
    )


def assert_matches_sql(spark: SparkSession, job: Callable, data_dir: str) -> None:
    with duckdb.connect() as conn:
        conn.read_parquet(str(Path(data_dir, "documents.parquet"))).to_view("documents")
        expected = conn.sql(get_sql_path(job).read_text(encoding="utf-8"))
        result = job(spark, data_dir)
        assert result.columns == expected.columns
        assert_same_rows(collect_sorted_rows(result), expected.fetchall())
