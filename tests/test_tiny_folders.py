"""Tests that I/O on a table partitioned by year and artist does not overload the driver."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameReader, DataFrameWriter

from starbuild.schemas import SONGS
from starbuild.session import (
    IGNORE_LOCALITY,
    get_shuffle_parallelism,
    clone_session,
    will_broadcast,
)
from starbuild.sources.files import Location
from starbuild.sources.tables import Table
from tests.builders import data_files, create_df
from tests.comparing import sort_rows, collect_sorted_rows

ROWS = [("SO1", "Dawn", "AR1", 1999, 1.5), ("SO2", None, "AR2", None, None)]


def songs(spark, rows=ROWS):
    return create_df(spark, SONGS.schema.toDDL(), rows)


def generate_songs(spark, n_songs: int, artist_id_expr: str):
    return spark.range(n_songs).selectExpr(
        "string(id) AS song_id",
        "sha(string(id)) AS title",
        f"{artist_id_expr} AS artist_id",
        # Always 0. With a literal partition value, Spark drops the sort within partitions.
        f"id div {n_songs} AS year",
        "double(id) AS duration",
    )


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "my lake ü"), SONGS)


@pytest.fixture
def readers(monkeypatch) -> list[str]:
    """Record the IGNORE_LOCALITY setting for each Spark Parquet read of the songs table."""
    original_parquet = DataFrameReader.parquet
    ignore_locality_values = []

    def spy_parquet(reader, *paths, **options):
        if SONGS.folder in str(paths):
            ignore_locality_values.append(reader._spark.conf.get(IGNORE_LOCALITY))
        return original_parquet(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", spy_parquet)
    return ignore_locality_values


def test_values_round_trip_without_driver_side_listing(spark, table, readers):
    artist_ids = [
        "",
        "a+b",
        "50%",
        "%2B",
        "a/year=7/b",
        "a\nb",
        "[x]*{y}?",
        "日本 🎵",
        "_a",
        ".a",
        "..",
    ]
    rows = [
        ("SO1", artist_id, artist_id, year, None)
        for artist_id in artist_ids
        for year in (None, -1, 2**40)
    ] * 2
    table.replace(songs(spark, rows))
    assert collect_sorted_rows(table.read()) == sort_rows(rows)
    assert table.read().schema == SONGS.schema
    assert readers == []


def test_unsupported_filesystem_falls_back_to_spark_reader(
    spark, table, readers, monkeypatch
):
    table.replace(songs(spark))
    monkeypatch.setattr(Location, "unmounted", lambda _: "unknown://store/songs")
    assert collect_sorted_rows(table.read()) == ROWS
    assert readers == ["true"]
    assert spark.conf.get(IGNORE_LOCALITY) == "false"


def test_read_skips_temporary_hidden_and_empty_files(spark, table):
    table.replace(songs(spark))
    for hidden_dir in (
        "_temporary/0",
        "year=1999/.staging",
        "year=1999/artist_id=AR1/_old",
    ):
        songs(spark).write.parquet(str(table.location / hidden_dir))
    Path(str(table.location), "year=1999/artist_id=AR1/empty.parquet").touch()
    assert collect_sorted_rows(table.read()) == ROWS


@pytest.mark.parametrize(
    "folders", [[], ["artist_id", "year"], ["year", "artist_id", "extra"]]
)
def test_read_returns_all_rows_when_partition_layout_differs(spark, table, folders):
    modified_df = songs(spark).selectExpr(
        "* EXCEPT (title, duration)", "float(duration) AS Duration", "1 AS extra"
    )
    modified_df.write.parquet(str(table.location), partitionBy=folders)
    assert collect_sorted_rows(table.read()) == [
        (row[0], None, *row[2:]) for row in ROWS
    ]


def test_read_raises_on_type_mismatch_or_corrupt_file(spark, table):
    table.replace(songs(spark).selectExpr("* EXCEPT (duration)", "'1.5' AS duration"))
    with pytest.raises(PythonException, match="duration is string"):
        table.read()
    table.replace(songs(spark))
    # Simulate a truncated Parquet file.
    Path(str(table.location), min(data_files(table.location))).write_bytes(b"PAR1")
    with pytest.raises(PythonException, match="Parquet file size"):
        table.read()


def test_large_partition_is_fully_read_and_exceeds_broadcast_threshold(spark, tmp_path):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"})
    table = Table(session, str(tmp_path), SONGS)
    songs_df = generate_songs(session, 50_000, "'AR1'")
    table.replace(songs_df)
    stored_df = table.read()
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(songs_df)
    assert not will_broadcast(stored_df)


def test_write_samples_only_hashed_keys_for_range_partitioning(
    spark, table, monkeypatch, capsys
):
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda writer, _: writer._df.explain()
    )
    table.replace(songs(spark))
    (range_keys,) = re.findall(
        r"rangepartitioning\((.*), \d+\)", capsys.readouterr().out
    )
    assert (
        re.sub(r"xxhash64\(.*?\)", "hash", range_keys).split(", ")
        == ["hash ASC NULLS FIRST"] * 3
    )


def test_write_splits_only_large_partitions_across_files(spark, table):
    table.replace(
        generate_songs(spark, 20_000, "if(id < 40, string(id % 10), 'large')")
    )
    files = [Path(str(table.location), name) for name in data_files(table.location)]
    files_per_partition = Counter(file.parent.name for file in files)
    assert files_per_partition.pop("artist_id=large") == get_shuffle_parallelism(spark)
    assert list(files_per_partition.values()) == [1] * 10
    for file in files:
        song_ids = pq.ParquetFile(file).read()["song_id"].to_pylist()
        assert song_ids == sorted(song_ids)
