"""Test loading from JSON files through the library and the command line."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starbuild.config import LoadConfig, read_config
from starbuild.plans.load import StarLoad
from starbuild.plans.star import dim_time, fact_songplays
from starbuild.plans.subset import dev_subset
from starbuild.plans.warehouse import dim_time_sql, etl_sql_load
from starbuild.quality.star import LayoutMismatch, verify_layout
from starbuild.schemas import LOG_TABLES, SONG_TABLES, SONGPLAYS, SONGS, STAR, TIME
from starbuild.session import clone_session
from starbuild.sources import feeds
from starbuild.sources.tables import Table
from tests.builders import data_files
from tests.comparing import get_data_dir, query, collect_sorted_rows
from tests.stops import stopping

EXPECTED_ROW_COUNTS = {"songs": 2, "artists": 2, "users": 2, "time": 2, "songplays": 3}


def count_table_rows(tables) -> dict[str, int]:
    return {name: df.count() for name, df in tables.items()}


def folders(config: LoadConfig, layout) -> set[str]:
    return {
        str(Path(name).parent)
        for name in data_files(Path(config.output, layout.folder))
    }


def test_load_writes_five_tables_with_expected_partitions(spark, config):
    assert count_table_rows(StarLoad(spark, config).run()) == EXPECTED_ROW_COUNTS
    month_partitions = {"year=2024/month=12", "year=2025/month=1"}
    assert {layout.name: folders(config, layout) for layout in STAR} == {
        "songs": {"year=1999/artist_id=AR1", "year=0/artist_id=AR2"},
        "artists": {"."},
        "users": {"."},
        "time": month_partitions,
        "songplays": month_partitions,
    }


def test_second_load_removes_stale_partitions(spark, config):
    StarLoad(spark, config).run()
    StarLoad(spark, replace(config, logs=config.logs.replace("*/*/", "2025/*/"))).run(
        LOG_TABLES
    )
    assert folders(config, TIME) == folders(config, SONGPLAYS) == {"year=2025/month=1"}


def test_song_and_log_loads_require_only_their_own_feed(spark, config):
    song_tables = StarLoad(spark, replace(config, logs=None)).run(SONG_TABLES)
    log_tables = StarLoad(spark, replace(config, songs=None)).run(LOG_TABLES)
    assert count_table_rows(song_tables | log_tables) == EXPECTED_ROW_COUNTS


def test_log_load_fails_before_writing_if_songs_are_missing(spark, config):
    with pytest.raises(FileNotFoundError, match="load the songs first"):
        StarLoad(spark, config).run(LOG_TABLES)
    assert not Path(config.output).exists()


def test_mistyped_input_path_does_not_truncate_tables(spark, config):
    StarLoad(spark, config).run()
    files_before = data_files(config.output)
    for typo in (("log_data", "logs"), (".json", ".jsn")):
        with pytest.raises(FileNotFoundError, match="no files"):
            StarLoad(spark, replace(config, logs=config.logs.replace(*typo))).run()
    assert data_files(config.output) == files_before


def test_wrong_glob_depth_does_not_truncate_tables(spark, config):
    StarLoad(spark, config).run()
    files_before = data_files(config.output)
    for invalid_config in (
        replace(config, songs=config.songs.removesuffix("*/").removesuffix("*/")),
        replace(config, logs=config.logs.replace("*/*/", "")),
        replace(config, logs=config.logs.replace("*/*/", "*/*/*/")),
    ):
        with pytest.raises(FileNotFoundError, match="no files"):
            StarLoad(spark, invalid_config).run()
    assert data_files(config.output) == files_before


def test_quarantines_bad_lines_from_both_feeds(spark, config, tmp_path):
    StarLoad(spark, replace(config, quarantine=str(tmp_path))).run()
    quarantine_tables = [
        Table(spark, str(tmp_path), layout)
        for layout in (feeds.BAD_SONG_LINES, feeds.BAD_LOG_LINES)
    ]
    assert [
        collect_sorted_rows(table.read().drop("body")) for table in quarantine_tables
    ] == [
        [("A/B/C/3.json", "malformed")],
        [("2025/01/b.json", "mistyped")],
    ]


@pytest.mark.parametrize("n_finished", [0, 3])
def test_restart_rewrites_only_unfinished_tables(spark, config, n_finished):
    StarLoad(spark, config, "earlier load").run()
    with stopping(StarLoad, "write", n_finished + 1):
        StarLoad(spark, config, "tonight").run()
    finished_paths = [
        Path(config.output, layout.folder) for layout in STAR[:n_finished]
    ]
    files_before = list(map(data_files, finished_paths))

    restarted_load = StarLoad(spark, config, "tonight")
    assert count_table_rows(restarted_load.run()) == EXPECTED_ROW_COUNTS
    assert list(map(restarted_load.written_in_run, STAR)) == [1] * n_finished + [2] * (
        5 - n_finished
    )
    assert list(map(data_files, finished_paths)) == files_before


def test_reused_load_id_does_not_resume_when_inputs_differ(spark, config):
    StarLoad(
        spark, replace(config, logs=config.logs.replace("*/*/", "2025/*/")), "tonight"
    ).run()
    assert (
        count_table_rows(StarLoad(spark, config, "tonight").run())
        == EXPECTED_ROW_COUNTS
    )


def test_time_files_are_sorted_and_do_not_overlap(spark, tmp_path):
    dim_time(spark, get_data_dir("sf0.001"), str(tmp_path))
    arrow_tables = [
        pq.ParquetFile(tmp_path / name).read() for name in data_files(tmp_path)
    ]
    times_per_file = sorted(table["start_time"].to_pylist() for table in arrow_tables)
    start_times = [ts for file_times in times_per_file for ts in file_times]
    assert len(times_per_file) > 1
    assert start_times == sorted(set(start_times))


def test_file_count_stays_low_with_many_shuffle_partitions(spark, tmp_path):
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    dim_time(
        clone_session(spark, shuffle_settings), get_data_dir("sf0.01"), str(tmp_path)
    )
    no_coalesce_settings = shuffle_settings | {
        "spark.sql.adaptive.coalescePartitions.enabled": "false"
    }
    fact_songplays(
        clone_session(spark, no_coalesce_settings),
        get_data_dir("sf0.01"),
        str(tmp_path),
    )
    files_per_partition = Counter(Path(name).parent for name in data_files(tmp_path))
    assert len(files_per_partition) > 8 and max(files_per_partition.values()) <= 2


def test_warehouse_tables_are_queryable_by_unqualified_name(spark):
    session = spark.newSession()
    data_dir = get_data_dir("sf0.001")
    for name, n_rows, _ in collect_sorted_rows(etl_sql_load(session, data_dir)):
        assert session.sql(f"SELECT * FROM {name}").count() == n_rows > 0
    assert not session.sql(
        "FROM staging_events JOIN staging_songs ON song = title"
    ).isEmpty()
    start_times = dim_time_sql(session, data_dir).toArrow()["start_time"].to_pylist()
    assert start_times == sorted(start_times)


@pytest.mark.parametrize(
    ("columns", "partitions", "mode", "complaint"),
    [
        ("* EXCEPT (title)", SONGS.partition_by, "overwrite", "title is missing"),
        ("*, 1 AS extra", SONGS.partition_by, "append", "extra is int"),
        (
            "* EXCEPT (duration), 1 AS duration",
            SONGS.partition_by,
            "overwrite",
            "duration is int",
        ),
        (
            "* EXCEPT (duration), 'x' AS duration",
            SONGS.partition_by,
            "append",
            "files disagree",
        ),
        (
            "* EXCEPT (year), 'x' AS year",
            SONGS.partition_by,
            "append",
            "not partitioned by",
        ),
        ("*", ("artist_id", "year"), "overwrite", "not partitioned by"),
    ],
)
def test_verify_layout_rejects_schema_or_partitioning_changes(
    spark, tmp_path, columns, partitions, mode, complaint
):
    table = Table(spark, str(tmp_path), SONGS)
    songs_df = spark.createDataFrame([("SO1", "Dawn", "AR1", 1999, 1.0)], SONGS.schema)
    table.replace(songs_df)
    verify_layout(table)
    changed_df = spark.sql(f"SELECT {columns} FROM {{rows}}", rows=songs_df)
    changed_df.write.parquet(
        str(table.location), mode=mode, partitionBy=list(partitions)
    )
    with pytest.raises(LayoutMismatch, match=complaint):
        verify_layout(table)


def test_dev_subset_preserves_songplay_count_of_sampled_sessions(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    root = str(tmp_path)
    dev_subset(spark, data_dir, root)
    songs_glob = f"{root}/{feeds.SONG_FILES}"
    logs_glob = f"{root}/{feeds.MONTHLY_LOG_FILES}"
    fact_df = StarLoad(spark, LoadConfig(f"{root}/out", songs_glob, logs_glob)).run()[
        "songplays"
    ]
    sample_count_sql = "SELECT count(*) FROM fact WHERE sessionId % 20 = 0"
    assert query(data_dir, sample_count_sql) == [(fact_df.count(),)]


def test_example_config_has_local_and_cluster_profiles():
    config_path = str(Path(__file__).parent.parent / "starbuild.example.ini")
    for profile in ("local", "cluster"):
        locations, settings = read_config(config_path, profile)
        assert LoadConfig(**locations).songs.endswith("song_data/*/*/*/")
        assert settings == {"spark.sql.parquet.compression.codec": "zstd"}
    with pytest.raises(ValueError, match="no profile"):
        read_config(config_path, "elsewhere")
