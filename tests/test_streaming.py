"""Test that streaming jobs produce the same tables regardless of batching, failures and restarts."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from starbuild.functions.clock import DAY_MS, MINUTE_MS, utc_date
from starbuild.schemas import BIGINT, struct
from starbuild.sources import feeds, staging
from starbuild.sources.files import Location
from starbuild.sources.tables import Table
from starbuild.streaming import counts, journeys, star
from starbuild.streaming.ingest import LogIngest
from starbuild.streaming.runner import StreamJob, replay_events
from starbuild.streaming.state import daily_partitioned_layout, read_time_range
from starbuild.workspace import shared_folder
from tests.builders import event, events, create_df, line, ms, write_files, write_table
from tests.comparing import assert_matches_sql, query, collect_sorted_rows
from tests.stops import stopping

JOBS = {
    star.stream_dedup_plays: star.UniquePlays,
    star.stream_users_upsert: star.CurrentUsers,
    counts.stream_hourly_plays: counts.HourlyPlays,
    counts.stream_trending_songs: counts.TrendingSongs,
    journeys.stream_listening_spells: journeys.ListeningSpells,
    journeys.stream_plays_before_upgrade: journeys.PlaysBeforeUpgrade,
}


class Inbox:
    """A streaming source directory that tests write event batches to."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.n_files = 0

    def drop(self, rows: list[dict]) -> None:
        self.n_files += 1
        write_table(self.folder / f"{self.n_files}.parquet", "staging_events", rows)

    def run(self, job: StreamJob) -> None:
        reader = self.spark.readStream.schema(staging.SCHEMAS["staging_events"])
        job.start(reader.parquet(str(self.folder))).awaitTermination()


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "inbox")


def run_with_interruptions(job: StreamJob, inbox: Inbox, data_dir: str) -> None:
    """Run the job on out-of-order events, injecting failures during and just after batch writes."""
    rows = pq.read_table(f"{data_dir}/staging_events.parquet").to_pylist()
    Random(4).shuffle(rows)
    inbox.drop(rows[:300])
    inbox.run(job)
    inbox.drop(rows[300:500])
    with stopping(type(job.result()), "unpersist"):
        inbox.run(job)
    inbox.run(job)
    inbox.drop(rows[500:])
    if not isinstance(job, star.UniquePlays):
        with stopping(Location, "move_to"):
            inbox.run(job)
    inbox.run(job)


@pytest.mark.parametrize("replay", JOBS, ids=lambda replay: replay.__name__)
def test_restarts_and_arrival_order_do_not_change_result(spark, inbox, odd_dir, replay):
    job = JOBS[replay](spark)
    run_with_interruptions(job, inbox, odd_dir)
    assert_matches_sql(job.result(), replay, odd_dir)
    if isinstance(job, counts.HourlyPlays):
        rejected_count_sql = "SELECT count(*) FROM plays WHERE file_date - event_date NOT BETWEEN 0 AND 2"
        assert query(odd_dir, rejected_count_sql) == [
            (job.table(counts.REJECTED_PLAYS).read().count(),)
        ]


def test_second_replay_into_same_tables_is_rejected(spark, tmp_path):
    events_df = events(spark, event())
    replay_events(star.CurrentUsers(spark, str(tmp_path)), events_df)
    with pytest.raises(ValueError, match="fed before"):
        replay_events(star.CurrentUsers(spark, str(tmp_path)), events_df)


def test_late_play_merges_sessions_across_week_boundary(spark, inbox):
    job = journeys.ListeningSpells(spark)
    inbox.drop([event(ts=ms("2024-12-29 23:40")), event(ts=ms("2024-12-30 00:40"))])
    inbox.run(job)
    assert collect_sorted_rows(job.result().select("n_plays")) == [(1,), (1,)]
    inbox.drop([event(ts=ms("2024-12-30 00:10")), event(ts=ms("2024-12-30 01:10") + 1)])
    inbox.run(job)
    assert collect_sorted_rows(job.result().select("n_plays")) == [(1,), (3,)]


def test_running_ingest_picks_up_new_files_and_ignores_temp_files(spark, tmp_path):
    root = write_files(tmp_path, {"log_data/2024/12/a.json": [line(event(ts=5))]})
    job = LogIngest(spark)
    streaming_query = job.start(
        feeds.stream_lines(spark, root, feeds.MONTHLY_LOG_FILES), "1 second"
    )
    try:
        streaming_query.processAllAvailable()
        # The malformed line is synthetic.
        new_files = {
            "log_data/2025/01/b.json": ["{", ""],
            "log_data/2025/01/c.json.tmp": ["{}"],
        }
        write_files(tmp_path / ".upload", new_files)
        (tmp_path / ".upload/log_data/2025").rename(tmp_path / "log_data/2025")
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert collect_sorted_rows(job.result()) == [
        ("log_data/2024/12/a.json", 1, 1, 0, 5),
        ("log_data/2025/01/b.json", 0, 0, 1, None),
    ]


def test_file_is_ingested_once_regardless_of_modification_time(spark, tmp_path):
    job = LogIngest(spark)
    file_ages = {"a.json": 0, "b.json": 45, "c.json": -3650, "d.json": 3650}
    for name, age_days in file_ages.items():
        root = write_files(tmp_path, {name: [line(event())]})
        mtime = (datetime.now() - timedelta(days=age_days)).timestamp()
        os.utime(tmp_path / name, (mtime, mtime))
        job.start(feeds.stream_lines(spark, root, "*.json")).awaitTermination()
    assert collect_sorted_rows(job.result().select("path", "n_good")) == [
        (name, 1) for name in file_ages
    ]


@pytest.mark.parametrize(
    ("kind", "days"),
    [
        (star.UniquePlays, {11}),
        (counts.TrendingSongs, {10, 11}),
        (journeys.PlaysBeforeUpgrade, {10, 11}),
        (journeys.ListeningSpells, set()),
    ],
)
def test_late_event_reads_only_relevant_day_partitions(
    spark, inbox, monkeypatch, kind, days
):
    def make_day_events(day: int) -> list[dict]:
        timestamp_ms = ms(f"2024-12-{day:02} 00:30")
        return [event(ts=timestamp_ms), event(ts=timestamp_ms, page="Submit Upgrade")]

    job = kind(spark)
    scanned_partitions = set()
    original_read = Table._read

    def read_spy(table, folders, base=None):
        df = original_read(table, folders, base)
        if base is None and table.layout is not counts.TRENDING:
            scanned_partitions.update(
                Path(file).parent.name for file in df.inputFiles()
            )
        return df

    inbox.drop([row for day in range(9, 16) for row in make_day_events(day)])
    inbox.run(job)
    scratch_before = set(map(str, Location(spark, shared_folder(spark)).children()))
    monkeypatch.setattr(Table, "_read", read_spy)
    inbox.drop(make_day_events(11))
    inbox.run(job)
    assert scanned_partitions == {f"day=2024-12-{day}" for day in days}
    assert (
        set(map(str, Location(spark, shared_folder(spark)).children()))
        == scratch_before
    )


def test_read_time_range_pushes_down_filters_and_handles_many_hours(
    spark, tmp_path, capsys
):
    table = Table(
        spark, str(tmp_path), daily_partitioned_layout("seen", struct(ts=BIGINT))
    )
    minutes_df = spark.range(0, 6 * DAY_MS, MINUTE_MS).toDF("ts")
    table.replace(minutes_df.withColumn("day", utc_date("ts")))
    in_range_df = read_time_range(
        table, create_df(spark, "ts long", [(DAY_MS,), (None,)]), before_ms=MINUTE_MS
    )
    assert collect_sorted_rows(in_range_df.select("ts")) == [
        (DAY_MS - MINUTE_MS,),
        (DAY_MS,),
    ]
    in_range_df.explain("formatted")
    assert f"LessThanOrEqual(ts,{DAY_MS})" in capsys.readouterr().out
    sparse_batch_df = minutes_df.filter(f"ts % {97 * MINUTE_MS} = 0")
    assert sparse_batch_df.subtract(
        read_time_range(table, sparse_batch_df).select("ts")
    ).isEmpty()
