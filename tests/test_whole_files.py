"""Tests that whole-file reads of small files return the same lines as Spark's text reader."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import DataFrameReader

from starbuild.sources import feeds
from tests.comparing import collect_sorted_rows

# The invalid UTF-8 is synthetic test data.
CONTENTS = [
    b"",
    b"\n",
    b"a",
    b"a\r\n",
    b"a\rb\r\n\nc\n\n",
    b"\xff\xc3\nx",
    "\ufeffü\x85".encode(),
]


@pytest.mark.parametrize(
    "others",
    [{}, {"packed.json.gz": gzip.compress(b"a\nb")}, {"long.json": b"x" * 70_000}],
)
def test_only_compressed_or_large_files_use_text_reader(
    spark, tmp_path, monkeypatch, others
):
    files = {f"{n}.json": content for n, content in enumerate(CONTENTS)} | others
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    expected = collect_sorted_rows(
        feeds.read_lines(spark, str(tmp_path), "*").selectExpr("path", "hex(body)")
    )
    original_format = DataFrameReader.format
    formats_used = set()

    def spy_format(reader, source):
        formats_used.add(source)
        return original_format(reader, source)

    monkeypatch.setattr(DataFrameReader, "format", spy_format)
    lines_df = feeds.read_tiny_files(spark, str(tmp_path), "*")
    assert collect_sorted_rows(lines_df.selectExpr("path", "hex(body)")) == expected
    assert ("text" in formats_used) == bool(others)
