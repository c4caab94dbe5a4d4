"""Estimate unknown release years from the other songs of the same artist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    percentile_approx,
    right,
    when,
)

from starbuild.functions.text import empty_to_null, normalise_text, all_not_null
from starbuild.operators.skew import skew_join
from starbuild.sources import staging
from starbuild.workspace import materialize

# Ids end in hexadecimal digits, so these hold out about a fifth of the songs with a known year.
TEST_ID_ENDINGS = ("0", "1", "2")


def estimate_release_years(song_records: DataFrame) -> DataFrame:
    """Return each song's known year, split (`role`) and year estimated from the training set.

    The estimate is the median year for the artist id, falling back to the artist name and then to
    the whole catalogue. The median is used because it minimises absolute error.
    """
    songs = (
        song_records.filter(all_not_null("song_id"))
        .groupBy("song_id")
        .agg(
            F.max(when(col("year") > 0, col("year"))).alias("known_year"),
            F.min(empty_to_null("artist_id")).alias("artist_id"),
            F.min(empty_to_null(normalise_text("artist_name"))).alias("name"),
        )
    )
    role = (
        when(isnull("known_year"), "unknown")
        .when(right("song_id", lit(1)).isin(*TEST_ID_ENDINGS), "test")
        .otherwise("train")
    )
    songs = materialize(songs.withColumn("role", role))
    training = songs.filter(col("role") == "train")
    median = percentile_approx("known_year", 0.5)
    for key in ("artist_id", "name"):
        medians = training.groupBy(key).agg(median.alias(f"by_{key}"))
        songs = skew_join(songs, medians, [key], "left")
    global_median = lit(training.agg(median).first()[0])
    estimate = coalesce("by_artist_id", "by_name", global_median).cast("double")
    return songs.select(
        "song_id", "known_year", "role", estimate.alias("estimated_year")
    )


def release_year_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a release year for every song, holding out some known years as a test set.

    One row per song id. Its `role` is `unknown` without a positive year, and otherwise `train` or
    `test`; comparing `estimated_year` with `known_year` on test songs gives the expected error.
    """
    return estimate_release_years(staging.song_records(spark, data_dir))
