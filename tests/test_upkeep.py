"""Tests for incremental updates and table maintenance between full loads."""

from __future__ import annotations

from datetime import date
from itertools import permutations
from math import ceil

import pytest
from pyspark.sql.functions import lit

from starbuild.operators import dimensions, facts
from starbuild.plans.dimension_upkeep import current_songs, insert_new_rows, merge_songs
from starbuild.plans.fact_table import REPAIRABLE_SONGPLAYS, FactTable
from starbuild.plans.rollup import DAILY_SONG_PLAYS, daily_song_plays, refresh_rollup
from starbuild.schemas import USERS
from starbuild.sources import staging
from starbuild.sources.files import Location
from starbuild.sources.tables import Table
from tests.builders import (
    data_files,
    event,
    events,
    ms,
    song,
    song_records,
    song_updates,
)
from tests.comparing import get_data_dir, collect_sorted_rows
from tests.stops import stopping

NOVEMBER = event(ts=ms("2024-11-05"))
DECEMBER = event()
UNDATED = event(ts=None)


@pytest.fixture
def songs(spark):
    return dimensions.songs(song_records(spark, song()))


@pytest.fixture
def fact(spark, songs, tmp_path) -> FactTable:
    table = FactTable(spark, str(tmp_path))
    table.replace(facts.songplays(events(spark, NOVEMBER, DECEMBER, UNDATED), songs))
    return table


def list_data_files(table, partition_path: str) -> dict[str, int]:
    return data_files(table.location / partition_path)


def count_unique_ids(fact: FactTable) -> int:
    ids = collect_sorted_rows(fact.read().select("songplay_id"))
    assert len(set(ids)) == len(ids)
    return len(ids)


def test_append_preserves_existing_rows_and_keeps_ids_unique(
    spark, fact, songs, tmp_path
):
    files_before = data_files(fact.location)
    for batch_id in ("a", "b", "a"):
        songplays_df = facts.songplays(events(spark, NOVEMBER, DECEMBER), songs)
        FactTable(spark, str(tmp_path)).append_batch(batch_id, songplays_df)
    assert count_unique_ids(fact) == 7
    assert files_before.items() <= data_files(fact.location).items()


def test_append_assigns_consecutive_ids(spark, fact, songs, uncoalesced):
    (max_id,) = collect_sorted_rows(fact.read().select("songplay_id"))[-1]
    plays_df = events(spark, *[NOVEMBER, DECEMBER, UNDATED, DECEMBER] * 10).repartition(
        7
    )
    for batch_id in "ab":
        fact.append_batch(batch_id, facts.songplays(plays_df, songs))
    assert collect_sorted_rows(fact.read().select("songplay_id"))[3:] == [
        (max_id + n,) for n in range(1, 81)
    ]


def test_rebuild_month_is_repeatable_and_preserves_other_months(spark, fact, songs):
    november_files = list_data_files(fact, "year=2024/month=11")
    for _ in range(2):
        fact.rebuild_month(2024, 12, events(spark, *[NOVEMBER, DECEMBER] * 3), songs)
        assert count_unique_ids(fact) == 5
    assert list_data_files(fact, "year=2024/month=11") == november_files


def test_rebuild_month_without_plays_clears_partition(spark, fact, songs):
    fact.rebuild_month(2024, 12, events(spark, NOVEMBER), songs)
    assert collect_sorted_rows(fact.read().select("month")) == [(None,), (11,)]


def test_backfill_preserves_ids_and_rewrites_only_changed_months(
    spark, songs, tmp_path
):
    plays_df = events(spark, NOVEMBER | {"song": "Never"}, DECEMBER, event(song="Late"))
    songplays_df = facts.songplays(
        plays_df, songs, item_in_session="itemInSession", song="song"
    )
    fact = FactTable(spark, str(tmp_path), REPAIRABLE_SONGPLAYS)
    fact.replace(songplays_df.withColumn("backfilled", lit(False)))
    ids_before = collect_sorted_rows(fact.read().select("song", "songplay_id"))
    november_files = list_data_files(fact, "year=2024/month=11")
    updates_df = song_updates(
        spark,
        song(title="Late", song_id="SO9", file_date=date(2025, 1, 6)),
        song(title="Late", song_id="SO2", file_date=date(2025, 1, 13)),
        song(title="Dawn", song_id="SO0", file_date=date(2025, 1, 6)),
    )

    fact.backfill(updates_df)
    assert collect_sorted_rows(fact.read().select("song", "song_id", "backfilled")) == [
        ("Dawn", "SO1", False),
        ("Late", "SO9", True),
        ("Never", None, False),
    ]
    assert collect_sorted_rows(fact.read().select("song", "songplay_id")) == ids_before
    assert list_data_files(fact, "year=2024/month=11") == november_files
    files_after_backfill = data_files(fact.location)
    fact.backfill(updates_df)
    assert data_files(fact.location) == files_after_backfill


def test_compaction_derives_file_count_from_partition_size(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    target_file_bytes = 100_000
    fact = FactTable(spark, str(tmp_path))
    songplays_df = facts.songplays(
        staging.plays(spark, data_dir), staging.songs(spark, data_dir)
    )
    fact.replace(songplays_df.repartition(12))
    rows_before = collect_sorted_rows(fact.read())
    partition_sizes = collect_sorted_rows(
        fact.files().groupBy("year", "month").sum("bytes")
    )

    fact.compact(target_file_bytes)
    expected = [
        (year, month, ceil(size / target_file_bytes))
        for year, month, size in partition_sizes
    ]
    assert (
        collect_sorted_rows(fact.files().groupBy("year", "month").count()) == expected
    )
    assert {min(n_files, 2) for *_, n_files in expected} == {1, 2}
    assert collect_sorted_rows(fact.read()) == rows_before


@pytest.mark.parametrize("step", ["write_note", "move_to"])
def test_crash_during_compaction_does_not_lose_or_duplicate_rows(
    spark, fact, songs, tmp_path, step
):
    fact.append_batch("more", facts.songplays(events(spark, DECEMBER, UNDATED), songs))
    rows_before = collect_sorted_rows(fact.read())
    november_files = list_data_files(fact, "year=2024/month=11")
    with stopping(Location, step):
        fact.compact()
    reopened = FactTable(spark, str(tmp_path))
    assert collect_sorted_rows(reopened.read()) == rows_before
    reopened.compact()
    assert collect_sorted_rows(reopened.read()) == rows_before
    assert len(data_files(fact.location)) == 3
    assert list_data_files(fact, "year=2024/month=11") == november_files


def test_rollup_matches_fact_table_and_refreshes_only_changed_months(
    spark, fact, songs, tmp_path
):
    def refresh_and_verify() -> set:
        refreshed_months = refresh_rollup(spark, str(tmp_path))
        rollup_df = Table(spark, str(tmp_path), DAILY_SONG_PLAYS).read()
        assert collect_sorted_rows(rollup_df) == collect_sorted_rows(
            daily_song_plays(fact.read()).select(*rollup_df.columns)
        )
        return refreshed_months

    assert refresh_and_verify() == {(2024, 11), (2024, 12), (None, None)}
    assert refresh_and_verify() == set()
    fact.append_batch("late", facts.songplays(events(spark, NOVEMBER), songs))
    with stopping(Location, "write_note"):
        refresh_and_verify()
    assert refresh_and_verify() == {(2024, 11)}
    fact.rebuild_month(2024, 12, events(spark), songs)
    assert refresh_and_verify() == {(2024, 12)}


def test_dimension_insert_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), USERS)
    table.create()
    users_df = dimensions.users(events(spark, event(), event(gender=None)))
    assert [insert_new_rows(table, users_df) for _ in range(2)] == [(2, 2), (2, 0)]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(users_df)


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_merge_songs_is_order_independent_and_idempotent(spark, tmp_path, order):
    updates = [
        song(file_date=None),
        song(year=2010, file_date=date(2024, 11, 4)),
        song(year=None, artist_id="AR2", file_date=date(2024, 11, 11)),
    ]
    table = current_songs(spark, str(tmp_path))
    for index in (*order, order[0]):
        merge_songs(table, song_updates(spark, updates[index]))
    expected = ("SO1", "Dawn", "AR2", None, 200.0, date(2024, 11, 11), False)
    assert collect_sorted_rows(table.read()) == [expected]
