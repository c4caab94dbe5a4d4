"""Test incremental data lake loads on a ViewFS mount that only the session config can resolve."""

from __future__ import annotations

from dataclasses import replace
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameReader, SparkSession

from starbuild.config import LoadConfig
from starbuild.plans.deliveries import append_logs, catch_up, reload_month
from starbuild.plans.fact_table import FactTable
from starbuild.plans.load import StarLoad
from starbuild.sources import archive, feeds
from starbuild.sources.files import Location
from starbuild.sources.tables import read_star
from tests.builders import data_files, event, create_df, line, ms, write_files
from tests.comparing import collect_sorted_rows
from tests.stops import stopping

LATE_FILES = {
    "log_data/2025/01/late [1] {ü}+%41.json": [
        line(event(userId="3")),
        line(event(ts=ms("2025-01-09"))),
    ],
    "log_data/2025/01/quiet.json": [line(event(page="Home"))],
}


@pytest.fixture
def session(spark) -> SparkSession:
    return spark.newSession()


@pytest.fixture
def lake(session, config, tmp_path) -> LoadConfig:
    """Mount the small test dataset on ViewFS, load it through December and return its config."""
    mount_table = f"store{uuid4().hex}"
    session.conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./lake", tmp_path.as_uri()
    )
    local_paths = (config.output, config.songs, config.logs)
    lake = LoadConfig(
        *(
            path.replace(str(tmp_path), f"viewfs://{mount_table}/lake")
            for path in local_paths
        )
    )
    StarLoad(session, replace(lake, logs=lake.logs.replace("*/*/", "2024/*/"))).run()
    write_files(tmp_path / "in", LATE_FILES)
    return lake


def assert_matches_full_load(session, lake: LoadConfig, config: LoadConfig) -> None:
    expected_tables = StarLoad(
        session, replace(config, output=f"{config.output}-whole")
    ).run()
    actual_tables = read_star(session, lake.output)
    for name, df in expected_tables.items():
        assert collect_sorted_rows(
            actual_tables[name].drop("songplay_id")
        ) == collect_sorted_rows(df.drop("songplay_id"))
    ids = collect_sorted_rows(actual_tables["songplays"].select("songplay_id"))
    assert len(set(ids)) == len(ids)


def test_catch_up_ingests_each_file_exactly_once(session, lake, config):
    fact_table = FactTable(session, lake.output)
    initial_rows = collect_sorted_rows(fact_table.read())
    assert catch_up(session, lake, files_per_batch=2) == 3
    fact_table.compact()
    assert set(initial_rows) < set(collect_sorted_rows(fact_table.read()))
    assert collect_sorted_rows(fact_table.month_sizes().select("n_files")) == [
        (1,),
        (1,),
    ]
    files_before = data_files(config.output)
    assert catch_up(session, lake) == 0
    assert data_files(config.output) == files_before
    assert_matches_full_load(session, lake, config)


def test_catch_up_skips_appended_and_reloaded_plays(session, lake, config):
    append_logs(
        session, replace(lake, logs=lake.logs.replace("*/*/*", "2025/01/b")), "b"
    )
    reload_month(session, lake, 2024, 12)
    assert catch_up(session, lake) == 2
    assert_matches_full_load(session, lake, config)


@pytest.mark.parametrize("step", ["_commit", "_with_change"])
def test_catch_up_recovers_from_failure_before_and_after_commit(
    session, lake, config, step
):
    with stopping(FactTable, step):
        catch_up(session, lake)
    catch_up(session, lake)
    assert_matches_full_load(session, lake, config)


def test_catch_up_rejects_fact_table_without_source_file_manifest(session, lake):
    with stopping(Location, "move_to"):
        StarLoad(session, lake).run()
    with pytest.raises(ValueError, match="no record"):
        catch_up(session, lake)


def test_restores_archived_files_through_mount(session, lake, monkeypatch):
    monkeypatch.setattr(
        "starbuild.workspace.shared_folder", lambda _: f"{lake.output}-shared"
    )
    archived_df = create_df(
        session, "path string, line_no long, body string", [("a", 1, "{}")]
    )
    root = archive.restore_files(archived_df)
    assert root.startswith("viewfs:")
    assert collect_sorted_rows(
        feeds.read_lines(session, root, "*/a").select("body")
    ) == [("{}",)]


def test_small_file_listing_skips_block_location_lookups(session, lake, monkeypatch):
    setting = "spark.sql.sources.ignoreDataLocality"
    values_by_source = {}

    def spy_on(read_method):
        def wrapper(reader, path, *args, **options):
            for name in ("song_data", "songs_table", "log_data"):
                if name in str(path):
                    values_by_source.setdefault(name, set()).add(
                        reader._spark.conf.get(setting)
                    )
            return read_method(reader, path, *args, **options)

        return wrapper

    for method in ("load", "parquet"):
        monkeypatch.setattr(
            DataFrameReader, method, spy_on(getattr(DataFrameReader, method))
        )
    StarLoad(session, lake).run()
    assert values_by_source == {"log_data": {"false"}}
    assert session.conf.get(setting) == "false"
