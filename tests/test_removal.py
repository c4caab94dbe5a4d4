"""Test retention purges and user erasure on stored tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import isnull, raise_error

from starbuild.operators import dimensions
from starbuild.plans.deliveries import append_logs, catch_up, reload_month
from starbuild.plans.fact_table import FactTable
from starbuild.plans.fact_upkeep import replace_log_tables
from starbuild.plans.load import StarLoad
from starbuild.plans.removal import erase_users, purge_before
from starbuild.schemas import LOG_TABLES, USERS
from starbuild.sources.files import Location
from starbuild.sources.journal import RewritableTable
from starbuild.sources.tables import Table, read_star
from starbuild.streaming import live
from tests.builders import (
    data_files,
    event,
    events,
    create_df,
    line,
    ms,
    song,
    song_records,
    write_files,
)
from tests.comparing import collect_sorted_rows
from tests.stops import stopping

RETENTION_CUTOFF = date(2024, 12, 15)

# Synthetic personal data.
PII_FIELDS = {
    "userId": "secret",
    "lastName": "secret",
    "location": "secret",
    "userAgent": "secret",
}


@pytest.fixture
def output(spark, tmp_path) -> str:
    plays_df = events(
        spark,
        event(ts=ms("2024-11-05"), **PII_FIELDS),
        event(ts=ms("2024-12-15") - 1, userId="gone"),
        event(ts=ms("2024-12-15"), level="paid"),
        event(ts=ms("2025-01-05")),
        event(ts=None, **PII_FIELDS),
    )
    replace_log_tables(
        plays_df, dimensions.songs(song_records(spark, song())), str(tmp_path)
    )
    return str(tmp_path)


def read_stored_rows(spark, output: str, table_name: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        read_star(spark, output, LOG_TABLES)[table_name].select(*columns or "*")
    )


def list_data_files(output: str, partition: str) -> dict[str, int]:
    return {
        path: mtime for path, mtime in data_files(output).items() if partition in path
    }


@pytest.mark.parametrize(
    "stop",
    [
        (Location, "move_to"),
        (Table, "clear_partition"),
        (RewritableTable, "_replace_from"),
    ],
)
def test_interrupted_purge_completes_on_retry(spark, output, stop):
    fact_rows = read_stored_rows(spark, output, "songplays")
    january_files = list_data_files(output, "year=2025")
    with stopping(*stop):
        purge_before(spark, output, RETENTION_CUTOFF)
    purge_before(spark, output, RETENTION_CUTOFF)
    retained_rows = [
        row for row in fact_rows if row[1] is None or row[1].date() >= RETENTION_CUTOFF
    ]
    assert (
        read_stored_rows(spark, output, "songplays") == retained_rows
        and len(retained_rows) == 3
    )
    assert read_stored_rows(spark, output, "time", "day") == [(5,), (15,)]
    assert read_stored_rows(spark, output, "users", "user_id") == [
        ("1",),
        ("1",),
        ("secret",),
    ]
    assert list_data_files(
        output, "year=2025"
    ) == january_files and not list_data_files(output, "month=11")
    files_after_purge = data_files(output)
    purge_before(spark, output, RETENTION_CUTOFF)
    assert data_files(output) == files_after_purge


@pytest.mark.parametrize(
    "stop",
    [
        (Location, "write_note"),
        (Location, "move_to"),
        (RewritableTable, "_replace_from"),
    ],
)
def test_interrupted_erasure_removes_pii_from_all_files_on_retry(spark, output, stop):
    non_pii_columns = ("songplay_id", "start_time", "level", "song_id", "artist_id")
    plays = read_stored_rows(spark, output, "songplays", *non_pii_columns)
    january_files = list_data_files(output, "year=2025")
    requests_df = create_df(
        spark, "userId string", zip(["secret", "secret", "unknown", "", None])
    )
    with stopping(*stop):
        erase_users(requests_df, output)
    erase_users(requests_df, output)
    assert read_stored_rows(spark, output, "songplays", *non_pii_columns) == plays
    assert read_stored_rows(spark, output, "users", "user_id") == [
        ("1",),
        ("1",),
        ("gone",),
    ]
    contents = (
        pq.ParquetFile(file).read().to_pylist() for file in Path(output).rglob("part-*")
    )
    assert "secret" not in str(list(contents))
    assert list_data_files(output, "year=2025") == january_files
    files_after_erasure = data_files(output)
    erase_users(requests_df, output)
    assert data_files(output) == files_after_erasure


def test_erasure_reports_orphaned_copy_from_another_job(spark, output):
    fact_table = FactTable(spark, output)
    with stopping(Location, "write_note"):
        fact_table.rewrite_partitions(fact_table.read())
    with pytest.raises(ValueError, match="delete these copies: .*_journal/work-"):
        erase_users(create_df(spark, "userId string", [("secret",)]), output)
    assert ("secret",) not in read_stored_rows(spark, output, "songplays", "user_id")


def test_table_recovers_from_interrupted_rewrite(spark, output):
    users_table = RewritableTable(spark, output, USERS)
    with stopping(RewritableTable, "_replace_from"):
        users_table.rewrite(users_table.read().filter("user_id = 'gone'"))
    failing_columns = dict.fromkeys(
        USERS.columns, raise_error("broke off").cast("string")
    )
    with pytest.raises(Exception, match="broke off"):
        users_table.replace(spark.range(1).withColumns(failing_columns))
    assert not users_table.is_complete()
    assert collect_sorted_rows(
        RewritableTable(spark, output, USERS).read().select("user_id")
    ) == [("gone",)]


def stream_once(spark, config) -> None:
    live.start_log_stream(
        live.open_job(spark, "songplays", config), config
    ).awaitTermination()


LATER_LOADS = {
    "load": lambda spark, config: StarLoad(spark, config).run(LOG_TABLES),
    "append": lambda spark, config: append_logs(
        spark, replace(config, logs=config.logs.replace("*/*/", "2025/02/")), "february"
    ),
    "catch-up": catch_up,
    "reload-month": lambda spark, config: reload_month(spark, config, 2025, 2),
    "stream": stream_once,
}


@pytest.mark.parametrize("way", LATER_LOADS)
def test_later_loads_do_not_reintroduce_erased_users(spark, config, tmp_path, way):
    config = replace(config, erasures=str(tmp_path / "requests"))
    requests_df = create_df(spark, "userId string", zip(["secret", "secret", "", None]))
    requests_df.write.parquet(config.erasures)
    StarLoad(spark, config).run()
    february_events = [
        event(ts=ms("2025-02-03"), **PII_FIELDS),
        event(ts=ms("2025-02-04"), userId=""),
    ]
    write_files(
        tmp_path / "in", {"log_data/2025/02/d.json": list(map(line, february_events))}
    )
    LATER_LOADS[way](spark, config)
    plays = read_stored_rows(
        spark, config.output, "songplays", "month", "user_id", isnull("session_id")
    )
    # Two songs share the title, so each matched play has two rows.
    december_rows = [(12, "1", False)] * 2
    assert plays == [
        (1, "2", False),
        *[(2, None, True)] * 2,
        *[(2, "", False)] * 2,
        *december_rows,
    ]
    assert read_stored_rows(spark, config.output, "users", "user_id") == [
        ("",),
        ("1",),
        ("2",),
    ]
    files = Path(config.output).rglob("part-*")
    assert "secret" not in str(
        [pq.ParquetFile(file).read().to_pylist() for file in files]
    )


def test_load_writes_nothing_when_erasure_requests_are_unreadable(
    spark, config, tmp_path
):
    with pytest.raises(AnalysisException, match="mistyped"):
        StarLoad(spark, replace(config, erasures=str(tmp_path / "mistyped"))).run()
    assert not Path(config.output).exists()
