"""Diff two versions of the star schema to review a change before it is deployed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from starbuild.functions.numbers import sum_or_zero
from starbuild.operators import dimensions, facts
from starbuild.operators.summaries import compare_counts, union_with_label
from starbuild.sources import staging
from starbuild.workspace import materialize


def compare_stars(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's row count in both versions and the number of rows added and removed.

    Duplicates are counted and the comparison is null-safe. `songplay_id` is excluded because every
    load regenerates it. If a table has a `count` column, it is used as the row weight.
    """
    return union_with_label(
        "table_name",
        {name: _count_row_changes(before[name], after[name]) for name in before},
    )


def _count_row_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    def prepare_for_comparison(df: DataFrame) -> DataFrame:
        df = df.drop("songplay_id")
        return df if "count" in df.columns else df.withColumn("count", lit(1))

    n_before = col("n_before")
    n_after = col("n_after")
    n_common = least(n_before, n_after)
    return compare_counts(
        prepare_for_comparison(before_df), prepare_for_comparison(after_df)
    ).agg(
        sum_or_zero(n_before).alias("n_before"),
        sum_or_zero(n_after).alias("n_after"),
        sum_or_zero(n_before - n_common).alias("n_removed"),
        sum_or_zero(n_after - n_common).alias("n_added"),
    )


def measure_update_impact(
    plays: DataFrame, song_records: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compare the catalogue-dependent tables before and after adding new song records."""
    # Plays with the same title join identically, so pre-aggregate instead of building both fact tables.
    title_counts = materialize(plays.groupBy("song").count())

    def build_tables(records: DataFrame) -> dict[str, DataFrame]:
        songs = dimensions.songs(records)
        return {
            "songs": songs,
            "artists": dimensions.artists(records),
            "songplays": facts.join_songs_by_title(
                title_counts, songs, "song_id", "artist_id"
            ),
        }

    updated_records = song_records.unionByName(updates.select(*song_records.columns))
    return compare_stars(build_tables(song_records), build_tables(updated_records))


def catalogue_update_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how including the catalogue updates would change the result of a full load.

    Returns one row each for songs, artists and songplays. Removed fact rows are previously
    unmatched plays that now match a song. Added rows beyond those come from join fan-out on titles
    that the updates share with other songs.
    """
    records = staging.song_records(spark, data_dir)
    updates = staging.song_updates(spark, data_dir)
    return measure_update_impact(staging.plays(spark, data_dir), records, updates)
