"""Test the business rules of the five star schema tables on small, hand-written datasets."""

from __future__ import annotations

from datetime import datetime

from starbuild.operators import dimensions, facts
from starbuild.plans.star import build_star_tables
from starbuild.plans.warehouse import Warehouse, stage
from starbuild.schemas import STAR
from starbuild.sources import staging
from tests.builders import event, events, ms, song, song_records
from tests.comparing import sort_rows, collect_sorted_rows


def star(spark, log_events=(), records=()):
    return build_star_tables(events(spark, *log_events), song_records(spark, *records))


def test_tables_match_declared_schemas(spark):
    tables = star(spark)
    for layout in STAR:
        assert tables[layout.name].schema.simpleString() == layout.schema.simpleString()


def test_songs_drop_null_ids_but_keep_empty_ids(spark):
    records = [song(), song(), song(year=0), song(song_id=None), song(artist_id=None)]
    songs_df = star(spark, records=[*records, song(artist_id="")])["songs"]
    assert collect_sorted_rows(songs_df.select("artist_id", "year")) == [
        ("", 1999),
        ("AR1", 0),
        ("AR1", 1999),
    ]


def test_artists_keep_name_variants_and_allow_null_song_id(spark):
    records = [song(), song(song_id="SO2"), song(song_id=None, artist_name="VELA")]
    artists_df = star(spark, records=[*records, song(artist_id=None)])["artists"]
    assert collect_sorted_rows(artists_df) == [
        ("AR1", "VELA", "", None, None),
        ("AR1", "Vela", "", None, None),
    ]


def test_users_have_one_row_per_level_from_play_events_only(spark):
    plays = [
        event(),
        event(),
        event(level="paid"),
        event(userId=""),
        event(userId=None),
    ]
    page_views = [
        event(userId="2", page=page) for page in ("Home", "nextsong", "NextSong ", None)
    ]
    users_df = star(spark, plays + page_views)["users"]
    assert collect_sorted_rows(users_df.select("user_id", "level")) == [
        ("", "free"),
        ("1", "free"),
        ("1", "paid"),
    ]


def test_time_dimension_deduplicates_plays_in_same_second(spark):
    start_ms = ms("2024-12-30 23:00")
    time_df = star(
        spark, [event(ts=start_ms), event(ts=start_ms + 999), event(ts=None)]
    )["time"]
    assert collect_sorted_rows(time_df) == [
        (datetime(2024, 12, 30, 23), 23, 30, 1, 12, 2024, 2)
    ]


def test_songplays_fans_out_on_shared_title_and_keeps_duplicate_plays(spark):
    records = [
        song(),
        song(),
        song(song_id="SO2", artist_id="AR2", artist_name="Other"),
    ]
    songplays_df = star(spark, [event(), event()], records)["songplays"]
    assert (
        collect_sorted_rows(songplays_df.select("song_id", "year"))
        == [("SO1", 2024)] * 2 + [("SO2", 2024)] * 2
    )
    assert songplays_df.select("songplay_id").distinct().count() == 4


def test_songplays_keeps_unmatched_titles_and_null_timestamps(spark):
    plays = [event(song=title, ts=None) for title in ("dawn", "Dawn ", None)]
    songplays_df = star(spark, plays, [song(), song(title=None)])["songplays"]
    assert (
        collect_sorted_rows(
            songplays_df.select("song_id", "artist_id", "start_time", "month")
        )
        == [(None,) * 4] * 3
    )


def test_strict_songplays_requires_artist_match_and_deduplicates(spark):
    plays_df = events(spark, event(), event(), event(artist="Other"), event(song=None))
    records_df = song_records(
        spark, song(), song(year=0), song(song_id=None), song(title=None)
    )
    assert collect_sorted_rows(
        facts.strict_songplays(plays_df, records_df).select("song_id")
    ) == [(None,), ("SO1",)]


def test_sql_load_matches_dataframe_implementation(spark, odd_dir, tmp_path):
    records_df = staging.song_records(spark, odd_dir)
    plays_df = staging.plays(spark, odd_dir)
    warehouse = Warehouse(spark, "twin")
    for _ in range(2):
        warehouse.create(str(tmp_path))
    stage(records_df, staging.events(spark, odd_dir))
    warehouse.load_catalogue()
    warehouse.load_plays()

    songs_df = dimensions.songs(records_df)
    null_artist_df = records_df.filter("song_id IS NOT NULL AND artist_id IS NULL")
    expected = {
        "dim_song": songs_df.union(null_artist_df.select(*songs_df.columns).distinct()),
        "dim_artist": dimensions.artists(records_df),
        "dim_user": dimensions.users(plays_df),
        "dim_time": dimensions.time(plays_df),
        "fact_songplay": facts.strict_songplays(plays_df, records_df),
    }
    assert not null_artist_df.isEmpty()
    for table, expected_df in expected.items():
        stored_df = spark.sql(f"SELECT * FROM twin.{table}")
        assert stored_df.dtypes == expected_df.dtypes
        assert collect_sorted_rows(stored_df) == sort_rows(
            collect_sorted_rows(expected_df)
        )
