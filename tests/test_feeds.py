"""Tests for reading JSON files by glob pattern and restoring them from an archive."""

from __future__ import annotations

import gzip
from pathlib import Path

from starbuild.plans.ingest import read_feed
from starbuild.schemas import LOG_RECORD
from starbuild.sources import archive, feeds
from starbuild.sources.tables import Table
from tests.builders import event, create_df, line, write_files
from tests.comparing import collect_sorted_rows

ARCHIVE_SCHEMA = "path string, line_no bigint, body string"


def test_reads_only_files_at_glob_depth(spark, tmp_path):
    included_paths = ["song_data/A/B/C/1.json", "song_data/A/B/a+b ü%20/2.txt"]
    excluded_paths = [
        "song_data/A/B/3.json",
        "song_data/A/B/C/D/4.json",
        "song_data/A/B/C/.backup/5.json",
    ]
    root = write_files(
        tmp_path / "my delivery",
        {path: ["x"] for path in included_paths + excluded_paths},
    )
    for location in (root, f"{root}/", f"file://{root}"):
        actual = feeds.read_lines(spark, location, feeds.SONG_FILES)
        assert collect_sorted_rows(actual) == [(path, "x") for path in included_paths]


def test_reads_gzip_compressed_files(spark, tmp_path):
    (tmp_path / "a.json.gz").write_bytes(gzip.compress(b"{}\n"))
    assert collect_sorted_rows(feeds.read_lines(spark, str(tmp_path), "*.gz")) == [
        ("a.json.gz", "{}")
    ]


def test_bad_lines_are_quarantined_with_their_path_and_text(spark, tmp_path):
    # The invalid lines are synthetic.
    lines = [
        line(event(song="kept")),
        "",
        '{"song": "cut',
        '{"song": "half", "ts": "soon"}',
    ]
    root = write_files(tmp_path / "in", {"log_data/a.json": lines})
    quarantine = Table(spark, str(tmp_path), feeds.BAD_LOG_LINES)
    valid_df = read_feed(
        feeds.read_lines(spark, root, feeds.FLAT_LOG_FILES), LOG_RECORD, quarantine
    )
    assert collect_sorted_rows(valid_df.select("path", "song")) == [
        ("log_data/a.json", "kept")
    ]
    assert collect_sorted_rows(quarantine.read()) == [
        ("log_data/a.json", "malformed", lines[2]),
        ("log_data/a.json", "mistyped", lines[3]),
    ]


def test_quarantine_retains_earlier_batches_and_is_idempotent_per_file(spark, tmp_path):
    quarantine = Table(spark, str(tmp_path), feeds.BAD_LOG_LINES)
    for path in ("a.json", "b.json", "a.json"):
        # The malformed lines are synthetic.
        lines = create_df(spark, "path string, body string", [(path, "{")] * 2)
        read_feed(lines, LOG_RECORD, quarantine)
    assert collect_sorted_rows(quarantine.read().groupBy("path").count()) == [
        ("a.json", 2),
        ("b.json", 2),
    ]


def test_validates_full_schema_when_selecting_field_subset(spark):
    lines = create_df(
        spark, "path string, body string", [("a", '{"song": "x", "status": "ok"}')]
    )
    assert feeds.select_good_records(
        feeds.typed_lines(lines, LOG_RECORD, ["song"])
    ).isEmpty()


def test_restore_preserves_line_order_across_volumes(spark):
    rows = [("logs/a.json", line_no, f"ü{line_no}") for line_no in (5, 1, 4, 2, 3)]
    root = archive.restore_files(
        create_df(spark, ARCHIVE_SCHEMA, rows), lines_per_volume=3
    )
    parts = [
        file.read_text("utf-8") for file in sorted(Path(root).glob("*/logs/a.json"))
    ]
    assert parts == ["ü1\nü2\n", "ü3\nü4\nü5\n"]


def test_unsafe_paths_stay_under_restore_root_and_round_trip(spark):
    paths = ["../../x.json", "a/.b/_c.json", "a/*/[1]{2}?.json", "a:b/c d+e/%2F ü.json"]
    paths += ["/a/", "a/~/plain.json.gz"]
    archive_rows = [(path, 1, path) for path in [*paths, "a", ""]]
    root = archive.restore_files(create_df(spark, ARCHIVE_SCHEMA, archive_rows))
    lines = archive.with_archived_paths(
        feeds.read_lines(spark, root, archive.in_volumes("*/*/*"))
    )
    assert collect_sorted_rows(lines) == sorted(zip(paths, paths))
