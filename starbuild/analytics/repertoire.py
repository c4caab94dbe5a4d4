"""Catalogue play distribution by release decade, artist origin and popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lit,
    struct,
    try_divide,
    when,
)

from starbuild.catalogue.artists import has_coordinates
from starbuild.functions.events import TRACK_COLUMNS, count_listeners
from starbuild.functions.numbers import floor_to, sum_or_zero
from starbuild.functions.text import all_not_null
from starbuild.operators import dimensions
from starbuild.operators.ordering import (
    add_running_aggregates_by_order,
    sum_after,
    sum_before,
)
from starbuild.operators.skew import skew_join
from starbuild.sources import staging
from starbuild.workspace import materialize


def compute_decade_shares(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Aggregate plays by level and release decade, split evenly among songs sharing a title."""
    decade = when(col("year") > 0, floor_to("year", 10))
    song_decades = songs.select(
        col("title").alias("song"), "song_id", decade.alias("decade")
    )
    songs_per_title = song_decades.groupBy("song").agg(count("*").alias("n_sharers"))
    weights = (
        plays.groupBy("song", "level")
        .count()
        .join(songs_per_title, "song")
        .select("song", "level", (col("count") / col("n_sharers")).alias("weight"))
    )
    decade_totals = (
        skew_join(song_decades, weights, ["song"])
        .groupBy("decade", "level")
        .agg(F.sum("weight").alias("plays"), count_distinct("song_id").alias("n_songs"))
    )
    level_total = F.sum("plays").over(Window.partitionBy("level"))
    return decade_totals.withColumn("share", col("plays") / level_total)


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of plays across release decades for each subscription level.

    One row per decade and level, with a null decade for unknown years. If k songs share a title,
    each gets 1/k of a play, so `plays` sums to the matched play count, not the fact row count.
    """
    return compute_decade_shares(
        staging.plays(spark, data_dir), staging.songs(spark, data_dir)
    )


def build_origin_grid(
    plays: DataFrame, song_records: DataFrame, cell_degrees: int = 10
) -> DataFrame:
    """Count artists, plays and listeners per grid cell; unknown origins map to a null cell."""
    point = when(has_coordinates(), struct("artist_latitude", "artist_longitude"))
    by_artist = song_records.filter(all_not_null("artist_id")).groupBy("artist_id")
    artist_points = by_artist.agg(F.min(point).alias("at"))
    corner_cols = [
        floor_to(floor(f"at.artist_{axis}"), cell_degrees).cast("int").alias(name)
        for axis, name in (("latitude", "cell_lat"), ("longitude", "cell_lon"))
    ]
    # Wrap the coordinates in a struct so that the null cell still matches as a join key.
    artist_cells = artist_points.select("artist_id", struct(*corner_cols).alias("cell"))
    titles = dimensions.filter_songs_with_ids(song_records).select(
        col("title").alias("song"), "artist_id"
    )
    title_cells = (
        skew_join(titles, artist_cells, ["artist_id"]).select("song", "cell").distinct()
    )
    play_stats = (
        skew_join(plays.select("song", "userId"), materialize(title_cells), ["song"])
        .groupBy("cell")
        .agg(count("*").alias("n_plays"), count_listeners().alias("n_listeners"))
    )
    artist_counts = artist_cells.groupBy("cell").agg(count("*").alias("n_artists"))
    return (
        artist_counts.join(play_stats, "cell", "left")
        .fillna({"n_plays": 0, "n_listeners": 0})
        .select("cell.*", "n_artists", "n_plays", "n_listeners")
    )


def artist_origin_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by artist origin on a ten-degree grid.

    Returns one row per cell, keyed by its south-west corner, with artist, play and listener counts.
    A play counts once in every cell containing an artist with a matching song title.
    """
    return build_origin_grid(
        staging.plays(spark, data_dir), staging.song_records(spark, data_dir)
    )


def compute_long_tail(plays: DataFrame, song_records: DataFrame) -> DataFrame:
    """Rank all songs by descending play count, with the cumulative share of plays at each rank."""
    tracks = dimensions.filter_songs_with_ids(song_records).select(
        "artist_name", "title", "song_id"
    )
    tracks = tracks.toDF(*TRACK_COLUMNS, "song_id").distinct()
    play_counts = (
        skew_join(tracks, plays.groupBy(*TRACK_COLUMNS).count(), TRACK_COLUMNS, "left")
        .groupBy("song_id")
        .agg(sum_or_zero("count").alias("n_plays"))
    )
    ordered = add_running_aggregates_by_order(
        play_counts.withColumn("minus_plays", -col("n_plays")),
        [],
        ["minus_plays", "song_id"],
        n_ahead=sum_before(lit(1)),
        plays_ahead=sum_before("n_plays"),
        plays_behind=sum_after("n_plays"),
    )
    cumulative_plays = col("plays_ahead") + col("n_plays")
    return ordered.select(
        "song_id",
        "n_plays",
        (col("n_ahead") + 1).alias("position"),
        try_divide(cumulative_plays, cumulative_plays + col("plays_behind")).alias(
            "cumulative_share"
        ),
    )


def catalogue_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the whole catalogue by play count to show how concentrated listening is.

    Returns one row per song id, including unplayed songs. Plays are joined on title and artist
    name. `cumulative_share` is the fraction of all plays covered by songs up to this `position`.
    """
    return compute_long_tail(
        staging.plays(spark, data_dir), staging.song_records(spark, data_dir)
    )
