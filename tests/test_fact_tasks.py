"""Tests for building the fact table when the song catalogue is too large to broadcast."""

from __future__ import annotations

import re

import pytest

from starbuild.operators import facts
from starbuild.plans import star
from starbuild.quality import star as quality
from starbuild.session import clone_session
from starbuild.sources import staging
from tests.builders import event, ms, song, write_staging
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def data_dir(tmp_path, monkeypatch, without_broadcasts) -> str:
    """Stage plays in two months and with null timestamps; half have a title shared by two songs."""
    monkeypatch.setattr(facts, "PLAYS_PER_TASK", 100, raising=False)
    timestamps = (ms("2024-11-30"), ms("2024-12-01"), None)
    titles = ("Dawn", "Unknown", "Dawn", None, "Dawn", "")
    play_events = [
        event(ts=ts, song=title, sessionId=session_id or None)
        for ts in timestamps
        for title in titles
        for session_id in range(50)
    ]
    songs = [
        song(),
        song(song_id="SO2"),
        song(song_id="SO3", title=""),
        song(title=None),
    ]
    return write_staging(tmp_path, staging_events=play_events, staging_songs=songs)


def test_full_play_rows_are_shuffled_once_before_write(spark, data_dir, capsys):
    plays = staging.plays(spark, data_dir)
    songs = staging.songs(spark, data_dir)
    fact_df = facts.build_songplays_for_write(plays, songs)
    fact_df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("user_agent" in columns for columns in exchange_inputs) == 1
    expected = facts.songplays(plays, songs)
    assert collect_sorted_rows(fact_df.drop("songplay_id")) == collect_sorted_rows(
        expected.drop("songplay_id")
    )


def test_referential_integrity_check_bounds_partition_size(
    spark, data_dir, monkeypatch, capsys
):
    monkeypatch.setattr(quality, "KEYS_PER_TASK", 2, raising=False)
    events = staging.events(spark, data_dir)
    records = staging.song_records(spark, data_dir)
    tables = star.build_star_tables(events, records)
    partition_sizes = (
        tables["songplays"]
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in collect_sorted_rows(partition_sizes)) <= 250
    report = quality.check_referential_integrity(tables)
    report.explain()
    assert "RoundRobinPartitioning(5)" in capsys.readouterr().out
    assert_matches_sql(report, quality.star_integrity_check, data_dir)


def test_fact_table_has_one_file_per_task_and_unique_ids(spark, data_dir):
    fact_df = star.fact_songplays(spark, data_dir)
    monthly_counts = fact_df.groupBy("year", "month").count()
    assert collect_sorted_rows(monthly_counts) == [
        (None, None, 450),
        (2024, 11, 450),
        (2024, 12, 450),
    ]
    assert fact_df.select("songplay_id").dropna().distinct().count() == 3 * 450
    assert len(fact_df.inputFiles()) == 3 * 3


def test_plays_of_hot_titles_are_not_shuffled(spark, tmp_path, monkeypatch):
    play_counts = {
        "Dawn": 40,
        "Unknown": 30,
        "": 20,
        "Covered": 10,
        "Rare": 1,
        "Lost": 1,
        None: 3,
    }
    play_events = [
        event(song=title, sessionId=n)
        for title in play_counts
        for n in range(play_counts[title])
    ]
    titles = ["Dawn", "Dawn", "", "Rare", None, *["Covered"] * 100]
    songs = [song(song_id=f"SO{n}", title=title) for n, title in enumerate(titles)]
    data_dir = write_staging(tmp_path, staging_events=play_events, staging_songs=songs)
    original_with_monthly_tasks = facts._with_monthly_tasks
    shuffled_counts = {}

    def monthly_tasks_spy(df):
        shuffled_counts.update(df.groupBy("song").count().collect())
        return original_with_monthly_tasks(df)

    monkeypatch.setattr(facts, "_with_monthly_tasks", monthly_tasks_spy)
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "400"})
    fact_df = star.fact_songplays(session, data_dir)
    # "Covered" is shuffled because only some of its catalogue rows would fit in the broadcast.
    assert shuffled_counts == {"Covered": 10, "Rare": 1, "Lost": 1, None: 3}
    expected = facts.songplays(
        staging.plays(spark, data_dir), staging.songs(spark, data_dir)
    )
    assert collect_sorted_rows(fact_df.drop("songplay_id")) == collect_sorted_rows(
        expected.drop("songplay_id")
    )
    assert fact_df.select("songplay_id").dropna().distinct().count() == expected.count()
