"""Build individual star schema tables and derived tables from the staging area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, row_number, unix_millis

from starbuild.functions.clock import (
    calendar_fields,
    utc_date,
    millis_to_truncated_timestamp,
)
from starbuild.functions.text import empty_to_null, all_not_null
from starbuild.operators import dimensions, facts
from starbuild.operators.ordering import add_ordered_row_numbers
from starbuild.operators.skew import skew_join
from starbuild.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, Layout
from starbuild.sources import staging
from starbuild.sources.tables import Table, store
from starbuild.workspace import materialize, resolve_output_folder


def build_star_tables(
    events: DataFrame, song_records: DataFrame
) -> dict[str, DataFrame]:
    """Return all five tables keyed by name, without writing them."""
    plays = dimensions.plays(events)
    songs = dimensions.songs(song_records)
    return {
        "songs": songs,
        "artists": dimensions.artists(song_records),
        "users": dimensions.users(plays),
        "time": dimensions.time(plays),
        "songplays": facts.build_songplays_by_month(plays, songs),
    }


def dim_songs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the songs dimension, partitioned by release year and artist.

    One row per distinct (song_id, title, artist_id, year, duration) that has both ids, so a
    corrected song keeps both versions. The result is read back from the written partitions.
    """
    return store(staging.songs(spark, data_dir), SONGS, output)


def dim_artists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the artists dimension.

    One row per distinct (artist_id, name, location, latitude, longitude) with an id. Values are not
    validated or merged; use `artists_golden_record` for one row per artist.
    """
    return store(
        dimensions.artists(staging.song_records(spark, data_dir)), ARTISTS, output
    )


def dim_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the users dimension, covering all users with at least one play.

    One row per distinct (user_id, first_name, last_name, gender, level), so a user who upgraded has
    two rows. The empty id of logged-out visitors is retained.
    """
    return store(dimensions.users(staging.plays(spark, data_dir)), USERS, output)


def dim_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sorted time dimension, partitioned by year and month.

    One row per second in which a play started, with its UTC hour, day, ISO week, month, year and
    weekday (1 = Sunday).
    """
    return store(dimensions.time(staging.plays(spark, data_dir)), TIME, output)


def fact_songplays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fact table of plays left-joined to songs on title, partitioned by year and month.

    The log has no song ids, so a play produces one row per exact title match, regardless of artist,
    or one row with null ids if unmatched. Resent plays are not deduplicated. `year` and `month` are
    derived from `start_time`, and `songplay_id` is unique but not consecutive.
    """
    fact = facts.build_songplays_for_write(
        staging.plays(spark, data_dir), staging.songs(spark, data_dir)
    )
    return store(fact, SONGPLAYS, output)


def fact_songplays_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append plays that match the catalogue on title and artist name to the strict fact table.

    Unlike `fact_songplays`, this drops unmatched plays, deduplicates rows and has no id column. Use
    it for analyses that must not attribute plays to a cover version.
    """
    plays = staging.plays(spark, data_dir)
    song_records = staging.song_records(spark, data_dir)
    fact = facts.strict_songplays(plays, song_records)
    table = Table(
        spark,
        resolve_output_folder(spark, output),
        Layout("strict_songplays", fact.schema),
    )
    table.append(fact)
    return table.read()


def get_earliest_rows(time_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` earliest time rows with row numbers. Each task emits at most `n` rows."""
    position = row_number().over(Window.orderBy("start_time"))
    return (
        time_df.orderBy("start_time").limit(n).select(position.alias("position"), "*")
    )


def time_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five earliest rows of the time dimension.

    Rows are numbered by `position`. Misconfigured clocks show up here as timestamps around 1970.
    """
    return get_earliest_rows(dimensions.time(staging.plays(spark, data_dir)))


def compute_daily_totals(fact: Table, year: int, month: int) -> DataFrame:
    """Count fact rows, matches, songs and users per day and level, reading one month partition."""
    month_df = fact.read_partitions([(year, month)])
    return month_df.groupBy(
        utc_date(unix_millis("start_time")).alias("play_date"), "level"
    ).agg(
        count("*").alias("n_rows"),
        count("song_id").alias("n_matched"),
        count_distinct("song_id").alias("n_songs"),
        count_distinct(empty_to_null("user_id")).alias("n_users"),
    )


def songplays_month_read(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = 2024,
    month: int = 12,
) -> DataFrame:
    """Write the fact table, then return one month's daily totals without scanning other partitions.

    One row per day and level, with counts of fact rows, matched rows, distinct songs and distinct
    logged-in users. Late-arriving plays are assigned to a month by event time.
    """
    output = resolve_output_folder(spark, output)
    fact_songplays(spark, data_dir, output)
    return compute_daily_totals(Table(spark, output, SONGPLAYS), year, month)


def with_stable_ids(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the fact rows' key columns, numbered deterministically from 1 in key order."""
    keys = plays.select(
        "song",
        "ts",
        col("sessionId").alias("session_id"),
        col("itemInSession").alias("item_in_session"),
        col("userId").alias("user_id"),
    )
    joined = facts.join_songs_by_title(keys, songs, "song_id", "artist_id").drop("song")
    return add_ordered_row_numbers(joined, joined.columns, "songplay_id")


def songplays_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to fact rows, deterministic across reruns and clusters.

    Rows are numbered from 1 by (ts, session_id, item_in_session, user_id, song_id, artist_id),
    nulls first, and returned with these columns. This requires a sort that `fact_songplays` avoids,
    so it is meant for exports that need dense keys.
    """
    return with_stable_ids(
        staging.plays(spark, data_dir), staging.songs(spark, data_dir)
    )


def denormalize_songplays(plays: DataFrame, song_records: DataFrame) -> DataFrame:
    """Return the fact rows enriched with dimension attributes.

    Artists and users are first aggregated to one row per join key to prevent fan-out.
    """
    artist_names = song_records.groupBy("artist_id").agg(
        F.min("artist_name").alias("artist_name")
    )
    songs = skew_join(
        dimensions.songs(song_records), artist_names, ["artist_id"], "left"
    )
    users = (
        plays.filter(all_not_null("userId"))
        .select("userId", "lastName", "gender")
        .distinct()
        .groupBy("userId")
        .agg(F.min("lastName").alias("last_name"), F.min("gender").alias("gender"))
    )
    projected_plays = plays.select("sessionId", "userId", "level", "ts", "song")
    plays_with_users = skew_join(
        projected_plays, materialize(users), ["userId"], "left"
    )
    song_lookup = materialize(songs.filter(all_not_null("title"))).withColumn(
        "song", col("title")
    )
    joined = skew_join(
        plays_with_users,
        song_lookup,
        ["song"],
        "left",
        sample_from=projected_plays,
        fans_out=True,
    )
    calendar = calendar_fields(millis_to_truncated_timestamp("ts"))
    return joined.select(
        col("sessionId").alias("session_id"),
        col("userId").alias("user_id"),
        "level",
        millis_to_truncated_timestamp("ts").alias("start_time"),
        calendar["hour"].alias("hour"),
        calendar["weekday"].alias("weekday"),
        "song_id",
        "title",
        col("year").alias("release_year"),
        "duration",
        "artist_name",
        "last_name",
        "gender",
    )


def songplays_wide(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a denormalized table for analysts, with exactly one row per fact row.

    Each row has the play's hour and weekday, the song's title, release year and duration, the
    artist's name, and the user's last name and gender. If a dimension has several values for a
    key, the minimum is used.
    """
    wide_df = denormalize_songplays(
        staging.plays(spark, data_dir), staging.song_records(spark, data_dir)
    )
    return store(wide_df, Layout("wide_songplays", wide_df.schema), output)
