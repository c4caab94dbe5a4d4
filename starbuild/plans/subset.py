"""Create a small, referentially consistent sample of both feeds for local development."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starbuild.operators import dimensions
from starbuild.operators.skew import skew_join
from starbuild.operators.summaries import union_with_label
from starbuild.schemas import LOG_RECORD, SONG_RECORD
from starbuild.sources import feeds, staging
from starbuild.workspace import resolve_output_folder


def sample_sessions(
    events: DataFrame, song_records: DataFrame, one_in: int
) -> tuple[DataFrame, DataFrame]:
    """Return all events of every `one_in`-th session, and song records for the titles played."""
    sampled_events = events.filter(col("sessionId") % one_in == 0)
    titles = (
        dimensions.plays(sampled_events).select(col("song").alias("title")).distinct()
    )
    matched_songs = skew_join(song_records, titles, ["title"], "left_semi")
    return sampled_events, matched_songs.select(*song_records.columns)


def export_feed(
    df: DataFrame, root: str, pattern: str, schema: StructType
) -> DataFrame:
    """Write JSON files matching the glob pattern, then read them back with the load's parser."""
    subdir = pattern.rpartition("/")[0].replace("*", "all")
    df.write.json(f"{root}/{subdir}", mode="overwrite", ignoreNullFields=False)
    lines = feeds.read_lines(df.sparkSession, root, pattern)
    return feeds.select_good_records(feeds.typed_lines(lines, schema))


def dev_subset(
    spark: SparkSession, data_dir: str, output: str | None = None, one_in: int = 20
) -> DataFrame:
    """Export a sample of sessions and their songs as JSON feeds, and list the exported records.

    The sample contains complete sessions and every song record their plays can match, so loading it
    behaves like loading the full dataset. One row per written record, with its `feed` and
    identifying fields.
    """
    output = resolve_output_folder(spark, output)
    events, songs = sample_sessions(
        staging.events(spark, data_dir), staging.song_records(spark, data_dir), one_in
    )
    events = export_feed(events, output, feeds.MONTHLY_LOG_FILES, LOG_RECORD).select(
        col("sessionId").alias("session_id"),
        col("itemInSession").alias("item_in_session"),
        col("song").alias("title"),
    )
    songs = export_feed(songs, output, feeds.SONG_FILES, SONG_RECORD).select(
        "song_id", "title"
    )
    exported = union_with_label("feed", {"log_data": events, "song_data": songs})
    return exported.select("feed", "session_id", "item_in_session", "song_id", "title")
