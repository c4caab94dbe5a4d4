"""The EOS token scan recovers every document regardless of block boundaries."""

from __future__ import annotations

from pathlib import Path
from random import Random
from urllib.parse import unquote

import numpy as np
import pytest

from starbuild.llm.token_counts import count_tokens
from tests.comparing import collect_sorted_rows

EOS_TOKEN_ID = 0x0100


def write_tokens(
    file: Path, lengths: list[int], dtype: str, tail: int = 0
) -> list[tuple]:
    """Write documents of the given lengths plus an unterminated tail; return the expected rows."""
    tokens, expected = [], []
    for length in lengths:
        expected.append((file.name, len(expected), len(tokens), length, True))
        # Two adjacent tokens with ID 1 contain the EOS byte pattern at an unaligned offset.
        tokens += [1] * length + [EOS_TOKEN_ID]
    if tail:
        expected.append((file.name, len(expected), len(tokens), tail, False))
    file.parent.mkdir(exist_ok=True)
    np.array(tokens + [7] * tail, dtype).tofile(file)
    return expected


def collect_token_counts(spark, path: Path | str, **options) -> list[tuple]:
    rows = collect_sorted_rows(count_tokens(spark, str(path), EOS_TOKEN_ID, **options))
    return sorted((unquote(file.rpartition("/")[2]), *rest) for file, *rest in rows)


@pytest.mark.parametrize(
    ("block_tokens", "dtype"), [(1, "<u2"), (7, "<u4"), (1 << 22, "<u2")]
)
def test_counts_documents_across_block_boundaries(
    cluster, tmp_path, block_tokens, dtype
):
    lengths = Random(1).choices([0, 0, 1, 6, 7, 8, 50], k=40)
    expected = [
        *write_tokens(tmp_path / "a.bin", lengths, dtype),
        *write_tokens(
            tmp_path / "length=3" / "b ü+%41.bin", [3, 3, 900], dtype, tail=20
        ),
        *write_tokens(tmp_path / "only tail.bin", [], dtype, tail=15),
        *write_tokens(tmp_path / "only end.bin", [0], dtype),
        *write_tokens(tmp_path / "empty.bin", [], dtype),
    ]
    assert collect_token_counts(
        cluster, tmp_path, dtype=dtype, block_tokens=block_tokens
    ) == sorted(expected)


def test_counts_long_document_and_ignores_partial_token(spark, tmp_path):
    expected = write_tokens(tmp_path / "a.bin", [3_000_000, 2], "<u2")
    with open(tmp_path / "a.bin", "ab") as file:
        file.write(b"\0")
    assert collect_token_counts(spark, tmp_path, block_tokens=100_000) == expected


def test_reads_files_from_viewfs_mount(spark, tmp_path):
    expected = write_tokens(tmp_path / "tokens" / "a.bin", [4, 2], "<u2")
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.corpus.link./in", tmp_path.as_uri())
    assert collect_token_counts(session, "viewfs://corpus/in/tokens/*.bin") == expected


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert collect_token_counts(spark, tmp_path) == []


def test_rejects_eos_token_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError, match="not an id"):
        count_tokens(spark, str(tmp_path), 70_000)
