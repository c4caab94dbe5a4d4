"""The four dimension tables of the star schema.

Dimensions are deduplicated by full row, not by key: a user who played on both levels, or an
artist with two spellings, has several rows. Null keys are dropped and empty ones are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starbuild.functions.clock import calendar_fields, millis_to_truncated_timestamp
from starbuild.functions.events import is_play
from starbuild.functions.text import all_not_null

# Required source fields. Records with a null in any of them are dropped.
SONG_KEYS = ("song_id", "artist_id")
ARTIST_KEYS = ("artist_id",)
USER_KEYS = ("userId",)
TIME_KEYS = ("ts",)


def plays(events: DataFrame) -> DataFrame:
    """Filter the event log to song plays."""
    return events.filter(is_play())


def filter_songs_with_ids(song_records: DataFrame) -> DataFrame:
    """Return the song records that have both a song id and an artist id."""
    return song_records.filter(all_not_null(*SONG_KEYS))


def songs(song_records: DataFrame) -> DataFrame:
    columns = ("song_id", "title", "artist_id", "year", "duration")
    return filter_songs_with_ids(song_records).select(*columns).distinct()


def artists(song_records: DataFrame) -> DataFrame:
    fields = ("name", "location", "latitude", "longitude")
    columns = [col(f"artist_{field}").alias(field) for field in fields]
    return (
        song_records.filter(all_not_null(*ARTIST_KEYS))
        .select("artist_id", *columns)
        .distinct()
    )


def users(play_records: DataFrame) -> DataFrame:
    columns = (
        col("userId").alias("user_id"),
        col("firstName").alias("first_name"),
        col("lastName").alias("last_name"),
        "gender",
        "level",
    )
    return play_records.filter(all_not_null(*USER_KEYS)).select(*columns).distinct()


def time(play_records: DataFrame) -> DataFrame:
    """Return one row per distinct play start second, adding calendar fields after the shuffle."""
    start_times = play_records.filter(all_not_null(*TIME_KEYS)).select(
        millis_to_truncated_timestamp("ts").alias("start_time")
    )
    distinct_times = start_times.distinct().filter(all_not_null("start_time"))
    return distinct_times.withColumns(calendar_fields("start_time"))
