"""Suggest catalogue titles for played titles that look misspelt.

Titles are not compared pairwise. As in Pass-Join (Li et al., 2011), a catalogue title is split into
three segments; two edits leave at least one intact and close to its original position. An equi-join
on the segments therefore finds every title within the edit distance, and the Levenshtein distance
is computed only for those candidates.

When many of an artist's titles share a segment, as in a series, it is removed from both strings and
the remainder is split again, this time within the part where those titles differ. Many titles in a
series are within two edits, so distance two is searched only for tracks with no match at one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    levenshtein,
    lit,
    reverse,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from starbuild.functions.events import TRACK_COLUMNS
from starbuild.functions.numbers import truncating_div
from starbuild.functions.text import all_non_empty, all_not_null
from starbuild.operators import dimensions
from starbuild.operators.skew import pair_join, skew_join
from starbuild.sources import staging
from starbuild.workspace import materialize

MAX_EDIT_DISTANCE = 2

# Buckets with more titles than this are split further before edit distances are computed.
SKEW_THRESHOLD = 16


def _get_segment_placements(distance: int) -> list[list[int]]:
    """List each [length_diff, segment, shift] at which a title's segment can occur in a string.

    `length_diff` is the string's length minus the title's. If segment i is the first intact one, at
    most i edits fall before it and the rest fall after it.
    """
    return [
        [length_diff, segment, shift]
        for length_diff in range(-distance, distance + 1)
        for segment in range(distance + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= distance - segment
    ]


def _bucket_by_segments(
    df: DataFrame, n_segments: int, placements: list[list[int]]
) -> DataFrame:
    """For each placement, remove the candidate segment from `rest` and hash it into `bucket`.

    Segment boundaries fall between the prefix (`head`) and suffix (`tail`) shared by all titles in
    the bucket.
    """
    exploded = df.withColumn("placement", explode(lit(placements)))
    length_diff, segment, shift = (col("placement")[index] for index in range(3))
    length = F.length("rest") - length_diff

    def get_boundary(index: Column) -> Column:
        offset = truncating_div(
            (length - col("head") - col("tail")) * index, n_segments
        )
        outer_boundary = when(index == 0, 0).when(index == n_segments, length)
        return outer_boundary.otherwise(col("head") + offset).cast("int")

    start = get_boundary(segment) + shift
    end = get_boundary(segment + 1) + shift
    has_valid_length = (length == coalesce("length", length)) & (length >= 0)
    updated_columns = {
        "bucket": xxhash64(
            "bucket", length, segment, substr("rest", start + 1, end - start)
        ),
        "rest": concat(left("rest", start), substr("rest", end + 1)),
    }
    exploded = exploded.filter(
        has_valid_length & (start >= 0) & (end <= F.length("rest"))
    )
    return exploded.withColumns(updated_columns).drop(
        "placement", "length", "head", "tail"
    )


def _common_prefix_length(a: Column, b: Column) -> Column:
    """Return the length of the common prefix of two equal-length strings."""
    mismatches = zip_with(split(a, ""), split(b, ""), lambda x, y: x != y)
    return array_position(array_append(mismatches, True), True) - 1


def _find_oversized_buckets(
    titles: DataFrame, n_segments: int, crowded: int
) -> DataFrame:
    """Return splittable oversized buckets, with the `length`, `head` and `tail` of their titles."""
    reversed_rest = reverse("rest")
    buckets = titles.groupBy("bucket").agg(
        count("*").alias("n_titles"),
        array(
            F.min("rest"), F.max("rest"), F.min(reversed_rest), F.max(reversed_rest)
        ).alias("extremes"),
    )
    extremes = col("extremes")
    oversized = buckets.filter(col("n_titles") > crowded).select(
        "bucket",
        F.length(extremes[0]).alias("length"),
        _common_prefix_length(extremes[0], extremes[1]).alias("head"),
        _common_prefix_length(extremes[2], extremes[3]).alias("tail"),
    )
    return oversized.filter(col("length") - col("head") - col("tail") >= n_segments)


def find_candidate_titles(
    tracks: DataFrame, titles: DataFrame, distance: int, crowded: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return candidate pairs of (artist, song) and (artist, title) rows.

    The result includes every pair within the edit distance and may contain false positives.
    """
    initial_bounds = {"length": lit(None).cast("int"), "head": lit(0), "tail": lit(0)}
    tracks, titles = (
        df.withColumns(
            {"bucket": xxhash64("artist"), "rest": col(text_col), **initial_bounds}
        )
        for df, text_col in ((tracks, "song"), (titles, "title"))
    )
    candidates, n_segments = [], distance + 1
    while True:
        tracks = _bucket_by_segments(
            tracks, n_segments, _get_segment_placements(distance)
        )
        titles = _bucket_by_segments(
            titles, n_segments, [[0, segment, 0] for segment in range(n_segments)]
        )
        oversized = materialize(_find_oversized_buckets(titles, n_segments, crowded))
        joinable = skew_join(titles, oversized, ["bucket"], "left_anti")
        candidates.append(
            pair_join(tracks.drop("rest"), joinable.drop("rest"), ["artist", "bucket"])
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, candidates)
        tracks, titles = (
            materialize(skew_join(df, oversized, ["bucket"]).distinct())
            for df in (tracks, titles)
        )


def suggest_title_corrections(
    plays: DataFrame, song_records: DataFrame, crowded: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return played tracks with no exact title match, each with the same artist's nearest title."""
    records = dimensions.filter_songs_with_ids(song_records).filter(
        all_not_null("title")
    )
    tracks = (
        plays.filter(all_non_empty(*TRACK_COLUMNS))
        .groupBy(*TRACK_COLUMNS)
        .agg(count("*").alias("n_plays"))
    )
    known_titles = records.select(col("title").alias("song")).distinct()
    unmatched = materialize(skew_join(tracks, known_titles, ["song"], "left_anti"))
    titles = records.groupBy(col("artist_name").alias("artist"), "title")
    titles = materialize(titles.agg(F.min("song_id").alias("song_id")))
    remaining = unmatched.select(*TRACK_COLUMNS)
    suggestions = []
    for distance in range(1, MAX_EDIT_DISTANCE + 1):
        nearest = materialize(
            find_candidate_titles(remaining, titles, distance, crowded)
            .withColumn("distance", levenshtein("song", "title", distance))
            .filter(col("distance") >= 0)
            .groupBy(*TRACK_COLUMNS)
            .agg(F.min(struct("distance", "title", "song_id")).alias("best"))
        )
        remaining = remaining.join(nearest, list(TRACK_COLUMNS), "left_anti")
        suggestions.append(nearest)
    return unmatched.join(
        reduce(DataFrame.union, suggestions), list(TRACK_COLUMNS), "left"
    ).select(
        *TRACK_COLUMNS,
        "n_plays",
        col("best.title").alias("suggested_title"),
        col("best.song_id").alias("suggested_song_id"),
        "best.distance",
    )


def unmatched_title_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List played tracks missing from the catalogue, each with a likely correction.

    One row per track whose title matches no song record. The suggestion is the same artist's
    nearest title within two edits. If it is null, the song is probably missing, not misspelt.
    """
    return suggest_title_corrections(
        staging.plays(spark, data_dir), staging.song_records(spark, data_dir)
    )
