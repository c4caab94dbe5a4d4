"""Test how many files each load lists on the driver."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrameReader

from starbuild.registry import find_job
from tests.builders import event, line, song, write_staging
from tests.comparing import assert_matches_sql

N_SONGS = 6


@pytest.fixture
def listed_by(spark, tmp_path, monkeypatch):
    """Return a helper that verifies a job and counts the raw and Parquet song files it lists."""
    song_files = [
        {
            "path": f"song_data/A/B/{n // 2}/{n}.json",
            "body": line(song(artist_id=f"AR{n}")),
        }
        for n in range(N_SONGS)
    ]
    log_lines = [
        {"path": "log_data/2024/12/a.json", "line_no": 1, "body": line(event())}
    ]
    data_dir = write_staging(tmp_path, song_files=song_files, log_lines=log_lines)
    file_counts = Counter()

    def spy_on(read_method):
        def wrapper(reader, *paths, **options):
            df = read_method(reader, *paths, **options)
            for name in ("song_data", "songs_table"):
                file_counts.update(
                    name for file in df.inputFiles() if f"/{name}" in file
                )
            return df

        return wrapper

    def run_job(name: str) -> dict[str, int]:
        job = find_job(name)
        assert_matches_sql(job(spark, data_dir), job, data_dir)
        return dict(file_counts)

    for method in ("load", "parquet"):
        monkeypatch.setattr(
            DataFrameReader, method, spy_on(getattr(DataFrameReader, method))
        )
    return run_job


def test_schema_check_lists_songs_table_once(listed_by):
    assert listed_by("star_schema_check") == {"songs_table": N_SONGS}


def test_song_load_does_not_list_song_files_on_driver(listed_by):
    assert listed_by("etl_song_data") == {}


def test_log_load_does_not_list_song_files_on_driver(listed_by):
    assert listed_by("etl_log_data") == {}


def test_full_load_does_not_list_song_files_on_driver(listed_by):
    assert listed_by("etl_full_load") == {}
