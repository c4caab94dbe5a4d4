"""Tests that feeds with one file per record are listed in tasks, or in batches as a fallback."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameReader

from starbuild.registry import find_job
from starbuild.session import IGNORE_LOCALITY
from starbuild.sources import feeds
from starbuild.sources.files import Location
from tests.builders import event, line, song, write_files, write_staging
from tests.comparing import collect_sorted_rows

JOBS = [
    "read_song_json",
    "read_json_inferred",
    "star_schema_check",
    "etl_song_data",
    "etl_log_data",
    "etl_full_load",
]


@pytest.fixture
def listings(monkeypatch) -> list[int]:
    """Set the listing batch size to 8 and record how many song files each reader lists."""
    original_load = DataFrameReader.load
    file_counts = []

    def spy_load(reader, path, **options):
        df = original_load(reader, path, **options)
        file_counts.append(sum("/song_data/" in file for file in df.inputFiles()))
        return df

    monkeypatch.setattr(feeds, "FILES_PER_LISTING", 8, raising=False)
    monkeypatch.setattr(DataFrameReader, "load", spy_load)
    return file_counts


@pytest.mark.parametrize("name", JOBS)
def test_jobs_do_not_list_song_files_with_spark_reader(spark, tmp_path, listings, name):
    song_files = [
        {
            "path": f"song_data/A/B/{n // 2}/{n}.json",
            "body": line(song(song_id=f"SO{n}")),
        }
        for n in range(20)
    ]
    log_lines = [
        {"path": "log_data/2024/12/a.json", "line_no": 1, "body": line(event())}
    ]
    data_dir = write_staging(tmp_path, song_files=song_files, log_lines=log_lines)
    job = find_job(name)
    result_df = job(spark, data_dir)
    assert [n_files for n_files in listings if n_files] == []
    assert not result_df.isEmpty()


def test_read_tiny_files_matches_read_lines(spark, tmp_path, listings):
    folders = [
        "C",
        "[C]",
        "{C,D}",
        "*",
        "a+b ü%20",
        "_C",
        ".C",
        "C/deeper",
        "C/.backup",
    ]
    files = {
        f"song_data/A/B/{folder}/{n}.json": ["x", ""]
        for folder in folders
        for n in range(3)
    }
    root = write_files(
        tmp_path / "my delivery", files | {"song_data/A/B/shallow.json": ["x"]}
    )
    for location in (root, f"file://{root}/"):
        expected = collect_sorted_rows(
            feeds.read_lines(spark, location, feeds.SONG_FILES)
        )
        assert (
            collect_sorted_rows(
                feeds.read_tiny_files(spark, location, feeds.SONG_FILES)
            )
            == expected
        )
    with pytest.raises(FileNotFoundError):
        feeds.read_tiny_files(spark, root, "song_data/*/*.txt")


def test_distributed_listing_selects_same_files_as_spark_reader(spark, tmp_path):
    names = [
        "a.json",
        "_a.json",
        "_a=1.json",
        ".a.json",
        "a.json._COPYING_",
        "_metadata",
        "[b]",
    ]
    files = {
        f"{folder}/{name}": [name]
        for folder in ("x", "y", "z.json/x")
        for name in names
    }
    root = write_files(tmp_path, files | {"shallow.json": ["x"]})
    (tmp_path / "empty").mkdir()
    for pattern in ("*/*", "{x,q}/?.json", "[!x]/*.json", "*.json", "z.json/x/a.json"):
        expected = collect_sorted_rows(feeds.read_lines(spark, root, pattern))
        assert (
            collect_sorted_rows(feeds.read_tiny_files(spark, root, pattern)) == expected
        )


def test_only_large_file_paths_are_collected_to_driver(spark, tmp_path, listings):
    files = {f"song_data/A/B/C/{n}.json": [str(n)] for n in range(20)}
    files["song_data/A/B/C/[long] ü%20.json"] = ["x" * 70_000]
    lines_df = feeds.read_tiny_files(
        spark, write_files(tmp_path, files), feeds.SONG_FILES
    )
    assert collect_sorted_rows(lines_df) == sorted(
        (path, body) for path, (body,) in files.items()
    )
    assert listings == [1]


def test_unsupported_filesystem_falls_back_to_batched_reads(
    spark, tmp_path, listings, monkeypatch
):
    files = {f"song_data/A/B/{n // 2}/{n}.json": [str(n)] for n in range(20)}
    original_load = DataFrameReader.load
    ignore_locality_values = set()

    def spy_load(reader, path, **options):
        ignore_locality_values.add(reader._spark.conf.get(IGNORE_LOCALITY))
        return original_load(reader, path, **options)

    monkeypatch.setattr(DataFrameReader, "load", spy_load)
    monkeypatch.setattr(Location, "unmounted", lambda _: "unknown://store/songs")
    lines_df = feeds.read_tiny_files(
        spark, write_files(tmp_path, files), feeds.SONG_FILES
    )
    assert collect_sorted_rows(lines_df) == sorted(
        (path, body) for path, (body,) in files.items()
    )
    assert listings == [8, 8, 4]
    assert ignore_locality_values == {"true"}
