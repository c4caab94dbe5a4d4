"""Link each play to at most one song.

Songs with the play's normalised title are candidates. Those by the same artist are preferred, and
among them the one closest in length. Comparing every play with every song of its title would be
quadratic for common titles, so plays and songs are sorted together by length instead: the best
song is then the last one before the play or the first one after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    least,
    lit,
    stack,
    struct,
    when,
)

from starbuild.functions.text import all_non_empty, normalise_text, all_not_null
from starbuild.operators import dimensions
from starbuild.operators.ordering import (
    add_running_aggregates_by_order,
    max_before,
    min_after,
)
from starbuild.operators.skew import skew_join
from starbuild.sources import staging
from starbuild.workspace import materialize

# A block holds the songs with one title: either all of them, or only those with one artist name.
_BLOCKING_KEYS = ("title", "any_artist", "name")


def _with_blocking_keys(
    df: DataFrame, title_col: str, artist_col: str, *extra_cols: Column | str
) -> DataFrame:
    blocks = stack(lit(2), lit(False), normalise_text(artist_col), lit(True), lit(""))
    keyed = df.select(
        normalise_text(title_col).alias("title"),
        blocks.alias("any_artist", "name"),
        *extra_cols,
    )
    return keyed.filter(all_non_empty("title") & all_not_null("name"))


def _get_candidate_songs(song_records: DataFrame) -> DataFrame:
    """Return the song with the lowest id per block and duration.

    Each block also gets a null-duration fallback: its song with the lowest id overall.
    """
    durations = array_distinct(array("duration", lit(None)))
    records = dimensions.filter_songs_with_ids(song_records).withColumn(
        "seconds", explode(durations)
    )
    keyed = _with_blocking_keys(
        records, "title", "artist_name", "seconds", "song_id", "artist_id"
    )
    first_song = F.min(struct("seconds", "song_id", "artist_id"))
    return keyed.groupBy(*_BLOCKING_KEYS, "seconds").agg(first_song.alias("candidate"))


def _match_cost(candidate: Column) -> Column:
    """Return a sort key by artist match, then distance from `seconds`; lower is better."""
    distance = coalesce(F.abs(candidate["seconds"] - col("seconds")), lit(float("inf")))
    ids = [candidate[name].alias(name) for name in ("song_id", "artist_id")]
    return when(
        candidate.isNotNull(), struct("any_artist", distance.alias("distance"), *ids)
    )


def _find_best_songs(played_tracks: DataFrame, song_records: DataFrame) -> DataFrame:
    """Return (played, best) for each distinct (song, artist, length) that has a candidate."""
    seconds = col("played.length").alias("seconds")
    keyed = _with_blocking_keys(
        played_tracks, "played.song", "played.artist", "played", seconds
    )
    combined = keyed.unionByName(
        _get_candidate_songs(song_records), allowMissingColumns=True
    )
    neighbours = add_running_aggregates_by_order(
        combined.withColumn("is_play", all_not_null("played")),
        _BLOCKING_KEYS,
        ["seconds", "is_play"],
        shorter=max_before("candidate"),
        longer=min_after("candidate"),
    )
    nearest = least(_match_cost(col("shorter")), _match_cost(col("longer")))
    best_matches = (
        neighbours.filter("is_play").groupBy("played").agg(F.min(nearest).alias("best"))
    )
    return best_matches.filter(all_not_null("best"))


def match_plays_to_songs(plays: DataFrame, song_records: DataFrame) -> DataFrame:
    """Return exactly one row per play, with its best matching song and `match_kind`."""
    keyed = plays.select(
        col("sessionId").alias("session_id"),
        col("itemInSession").alias("item_in_session"),
        "ts",
        struct("song", "artist", "length").alias("played"),
    )
    best_matches = materialize(
        _find_best_songs(keyed.select("played").distinct(), song_records)
    )
    match_kind = (
        when(col("best").isNull(), "none")
        .when(col("best.any_artist"), "title")
        .otherwise("title_artist")
    )
    return skew_join(keyed, best_matches, ["played"], "left").select(
        "session_id",
        "item_in_session",
        "ts",
        "played.song",
        "best.song_id",
        "best.artist_id",
        match_kind.alias("match_kind"),
    )


def songplays_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match plays so that shared titles do not inflate counts and spelling variants still count.

    Exactly one row per play. Titles and artist names are compared ignoring case and spacing.
    `match_kind` is `title_artist` if both match, `title` if only the title does, and `none` if the
    play is unmatched, in which case its song and artist ids are null.
    """
    return match_plays_to_songs(
        staging.plays(spark, data_dir), staging.song_records(spark, data_dir)
    )
