"""Catalogue coverage of the log: join fan-out from shared titles, and play match rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    stack,
    struct,
    when,
)

from starbuild.functions.numbers import sum_or_zero
from starbuild.functions.text import normalise_text, all_not_null
from starbuild.operators import dimensions
from starbuild.operators.skew import skew_join
from starbuild.sources import staging
from starbuild.workspace import materialize


def compute_title_fanout(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return titles shared by several songs, with the number of extra fact rows each causes."""
    shared_titles = (
        songs.filter(all_not_null("title"))
        .groupBy("title")
        .agg(
            count("*").alias("n_songs"), count_distinct("artist_id").alias("n_artists")
        )
        .filter(col("n_songs") > 1)
    )
    play_counts = plays.groupBy(col("song").alias("title")).agg(
        count("*").alias("n_plays")
    )
    report = shared_titles.join(play_counts, "title", "left").fillna({"n_plays": 0})
    return report.withColumn("extra_rows", col("n_plays") * (col("n_songs") - 1))


def title_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shared titles that cause join fan-out in the fact table.

    One row per title shared by two or more songs. The sum of `extra_rows` equals the fact table's
    row count minus the number of plays.
    """
    return compute_title_fanout(
        staging.plays(spark, data_dir), staging.songs(spark, data_dir)
    )


_MATCH_RULES = ("n_title", "n_title_artist", "n_title_artist_length", "n_folded")


def _match_keys(title_col: str, artist_col: str, duration_col: str) -> Column:
    """Emit one (rule, title, name, seconds) join key per rule; ignored fields are constants."""
    any_name, any_seconds = lit(""), lit(0.0)
    rule_keys = [
        (col(title_col), any_name, any_seconds),
        (col(title_col), col(artist_col), any_seconds),
        (col(title_col), col(artist_col), col(duration_col)),
        (normalise_text(title_col), normalise_text(artist_col), any_seconds),
    ]
    values = [
        part for rule, key in zip(_MATCH_RULES, rule_keys) for part in (lit(rule), *key)
    ]
    return stack(lit(len(_MATCH_RULES)), *values).alias(
        "rule", "title", "name", "seconds"
    )


def compute_match_rates(plays: DataFrame, song_records: DataFrame) -> DataFrame:
    """Count the plays that match a song under each of the four rules, per delivery day."""
    song_keys = dimensions.filter_songs_with_ids(song_records).select(
        _match_keys("title", "artist_name", "duration")
    )
    track_columns = ("song", "artist", "length")
    daily_counts = plays.groupBy("file_date", *track_columns).count()
    # Collect daily counts so each track is looked up once; the date range bounds the array size.
    counts = collect_list(struct("file_date", "count")).alias("counts")
    tracks = materialize(daily_counts.groupBy(*track_columns).agg(counts))
    play_keys = tracks.select("counts", _match_keys(*track_columns))
    lookup = song_keys.distinct().withColumn("found", lit(True))
    joined = skew_join(play_keys, lookup, song_keys.columns, "left")
    rule = col("rule")
    n_plays = col("count")
    is_matched = col("found")
    match_counts = [
        sum_or_zero(when((rule == name) & is_matched, n_plays)).alias(name)
        for name in _MATCH_RULES
    ]
    daily_matches = (
        joined.select("rule", "found", inline("counts"))
        .groupBy("file_date")
        .agg(
            F.sum(when(rule == _MATCH_RULES[0], n_plays)).alias("n_plays"),
            *match_counts,
        )
    )
    return daily_matches.withColumn("match_rate", col("n_title") / col("n_plays"))


def song_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many plays match a catalogue song each day, under loose to strict rules.

    One row per delivery day. A play counts once under each rule it matches: same title; same title
    and artist; same title, artist and length; and same title and artist ignoring case and spacing.
    A falling `match_rate` means that the catalogue is becoming stale.
    """
    return compute_match_rates(
        staging.plays(spark, data_dir), staging.song_records(spark, data_dir)
    )
