"""Artist entity resolution: build a golden record per id and cluster ids of the same artist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from starbuild.functions.text import all_non_empty, normalise_text, all_not_null
from starbuild.operators import dimensions
from starbuild.operators.components import connected_components
from starbuild.operators.skew import skew_join
from starbuild.sources import staging
from starbuild.workspace import materialize


def has_coordinates() -> Column:
    """Return whether a song record's artist latitude and longitude are both in range."""
    return col("artist_latitude").between(-90, 90) & col("artist_longitude").between(
        -180, 180
    )


def _get_most_frequent_values(records: DataFrame, *fields: str) -> DataFrame:
    """Return each artist's most frequent combination of `artist_` fields; the smallest on a tie."""
    columns = [col(f"artist_{field}").alias(field) for field in fields]
    counts = records.groupBy("artist_id", *columns).count()
    most_frequent = F.min(struct(-col("count"), *fields))
    return counts.groupBy("artist_id").agg(
        *[most_frequent[field].alias(field) for field in fields]
    )


def build_artist_golden_records(song_records: DataFrame) -> DataFrame:
    """Return one row per artist id, with its most frequent name, location and coordinates."""
    records = song_records.filter(all_not_null("artist_id"))
    artists = records.groupBy("artist_id").agg(
        count_distinct("song_id").alias("n_songs")
    )
    attribute_dfs = [
        _get_most_frequent_values(records.filter(all_non_empty("artist_name")), "name"),
        _get_most_frequent_values(
            records.filter(all_non_empty("artist_location")), "location"
        ),
        _get_most_frequent_values(
            records.filter(has_coordinates()), "latitude", "longitude"
        ),
        dimensions.artists(records)
        .groupBy("artist_id")
        .agg(count("*").alias("n_versions")),
    ]
    for attribute_df in attribute_dfs:
        artists = artists.join(attribute_df, "artist_id", "left")
    return artists.select(*artists.drop("n_songs").columns, "n_songs")


def artists_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the artists dimension to one row per id, so it joins to plays without fan-out.

    Name, location and coordinates each take the most frequent value in the song records, ignoring
    empty strings and out-of-range coordinates. `n_versions` counts the rows that `dim_artists` has
    for the id.
    """
    return build_artist_golden_records(staging.song_records(spark, data_dir))


def cluster_artist_ids(song_records: DataFrame) -> DataFrame:
    """Cluster artist ids linked transitively by shared names, ignoring case and spacing."""
    raw_names = song_records.filter(all_non_empty("artist_id")).select(
        "artist_id", "artist_name"
    )
    aliases = raw_names.distinct().select(
        "artist_id", normalise_text("artist_name").alias("name")
    )
    aliases = materialize(aliases)
    valid_aliases = aliases.filter(all_non_empty("name"))
    # Linking each id to the smallest id with its name connects them without generating all pairs.
    min_ids = valid_aliases.groupBy("name").agg(F.min("artist_id").alias("first_id"))
    edges = skew_join(valid_aliases, min_ids, ["name"]).select("artist_id", "first_id")
    roots = connected_components(edges).withColumnRenamed("node", "artist_id")
    members = aliases.select("artist_id").distinct().join(roots, "artist_id", "left")
    clusters = members.select(
        "artist_id", coalesce("root", "artist_id").alias("cluster_id")
    )
    cluster_sizes = roots.groupBy(col("root").alias("cluster_id")).count()
    return skew_join(clusters, cluster_sizes, ["cluster_id"], "left").select(
        "artist_id", "cluster_id", (coalesce("count", lit(0)) + 1).alias("cluster_size")
    )


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists that are registered under several ids.

    One row per artist id. Ids that share a name, directly or transitively, form a cluster whose
    `cluster_id` is its smallest artist id.
    """
    return cluster_artist_ids(staging.song_records(spark, data_dir))
