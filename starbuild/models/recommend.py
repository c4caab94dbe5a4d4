"""Recommend tracks from a mixture model of each user's preferences.

A user's next new track comes either from an artist they already play, in proportion to how many
of that artist's tracks they have played, or from the whole catalogue. In both cases, a track's
probability is its share of the listeners. The per-artist and global popularity rankings are the
same for all users, so a user's best unplayed tracks are near the top of those rankings, and the
exact top ten can be found without a cross join of users and tracks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    least,
    lit,
    sequence,
    when,
)

from starbuild.functions.clock import midnight_ms
from starbuild.functions.events import TRACK_COLUMNS
from starbuild.functions.numbers import floor_to
from starbuild.operators.listening import track_plays, filter_logged_in_events
from starbuild.operators.ordering import (
    add_running_aggregates_by_order,
    sum_after,
    sum_before,
    top_rows,
)
from starbuild.operators.skew import skew_join
from starbuild.sources import staging
from starbuild.workspace import materialize

# Mixture weight of the artists a user has already played.
ARTIST_AFFINITY_WEIGHT = 0.4

# The `shelf` key of the ranking of all tracks. Other rankings are keyed by artist name.
_GLOBAL_RANKING_KEY = ""

# Maximum number of played ranks collected into one array, per user and ranking.
BLOCK_SIZE = 1024


def _build_popularity_rankings(user_tracks: DataFrame) -> DataFrame:
    """Return each track's zero-based rank (`place`) and listener `share`, by artist and overall."""
    tracks = user_tracks.groupBy(*TRACK_COLUMNS).agg(count("*").alias("listeners"))
    keyed_tracks = tracks.withColumn(
        "shelf", explode(array("artist", lit(_GLOBAL_RANKING_KEY)))
    )
    ranked = add_running_aggregates_by_order(
        keyed_tracks.withColumn("minus_listeners", -col("listeners")),
        ["shelf"],
        ["minus_listeners", *TRACK_COLUMNS],
        place=sum_before(lit(1)),
        ahead=sum_before("listeners"),
        behind=sum_after("listeners"),
    )
    share = col("listeners") / (col("ahead") + col("listeners") + col("behind"))
    return ranked.select(
        "shelf", "place", *TRACK_COLUMNS, "listeners", share.alias("share")
    )


def _find_unplayed_ranks(
    user_tracks: DataFrame, rankings: DataFrame, size: int, block_size: int
) -> DataFrame:
    """Return (user_id, shelf, affinity, places) with the top `size` unplayed ranks per ranking.

    Each row covers one block of ranks, so a ranking can span several rows.
    """
    played_ranks = skew_join(
        user_tracks, rankings.select(*TRACK_COLUMNS, "shelf", "place"), TRACK_COLUMNS
    )
    block_keys = ["user_id", "shelf", "first"]
    played_blocks = materialize(
        played_ranks.withColumn("first", floor_to("place", block_size))
        .groupBy(*block_keys)
        .agg(collect_list("place").alias("taken"))
    )
    played_counts = played_blocks.groupBy("user_id", "shelf").agg(
        F.sum(F.size("taken")).alias("n_heard")
    )
    is_global = col("shelf") == _GLOBAL_RANKING_KEY
    totals = played_counts.filter(is_global).select(
        "user_id", col("n_heard").alias("total")
    )
    affinity = when(is_global, 0.0).otherwise(col("n_heard") / col("total"))
    max_rank = col("n_heard") + size - 1
    candidate_blocks = skew_join(
        played_counts, totals, ["user_id"], sample_from=played_blocks
    ).withColumn("first", explode(sequence(lit(0), max_rank, lit(block_size))))
    block_ranks = sequence("first", least(max_rank, col("first") + block_size - 1))
    unplayed_ranks = F.slice(
        array_except(block_ranks, coalesce("taken", array())), 1, size
    )
    return candidate_blocks.join(played_blocks, block_keys, "left").select(
        "user_id", "shelf", affinity.alias("affinity"), unplayed_ranks.alias("places")
    )


def _prune_candidates(
    unplayed_ranks: DataFrame, rankings: DataFrame, score: Column, size: int
) -> DataFrame:
    """Truncate the lists of unplayed ranks to those that can reach a user's top `size`.

    Each list starts with its best track, and artist lists are disjoint, so every list with a
    better first track lowers all tracks of another list by one position. Global lists overlap
    with the artist lists, so they are only compared with each other.
    """
    list_heads = unplayed_ranks.withColumn("place", get("places", 0))
    list_heads = skew_join(list_heads, rankings, ["shelf", "place"])
    list_heads = list_heads.withColumns(
        {"score": score, "at_large": col("shelf") == _GLOBAL_RANKING_KEY}
    )
    top_lists = top_rows(
        list_heads, ["user_id", "at_large"], [desc("score"), *TRACK_COLUMNS], size
    )
    pruned_ranks = F.slice("places", 1, size + 1 - col("position"))
    return top_lists.withColumn("places", pruned_ranks).select(*unplayed_ranks.columns)


def recommendations(
    events: DataFrame, cutoff: date, size: int = 10, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the top `size` unplayed tracks for each user with plays before the cutoff."""
    training = track_plays(filter_logged_in_events(events)).filter(
        col("ts") < midnight_ms(cutoff)
    )
    user_tracks = materialize(
        training.select(col("userId").alias("user_id"), *TRACK_COLUMNS).distinct()
    )
    rankings = materialize(_build_popularity_rankings(user_tracks))
    unplayed_ranks = materialize(
        _find_unplayed_ranks(user_tracks, rankings, size, block_size)
    )

    artist_score = col("affinity") * col("share")
    global_score = col("listeners") / max(user_tracks.count(), 1)
    score = (
        ARTIST_AFFINITY_WEIGHT * artist_score
        + (1 - ARTIST_AFFINITY_WEIGHT) * global_score
    )
    pruned_lists = materialize(_prune_candidates(unplayed_ranks, rankings, score, size))
    candidate_ranks = pruned_lists.withColumn("place", explode("places")).drop("places")
    candidates = skew_join(candidate_ranks, rankings, ["shelf", "place"])
    scored = candidates.select("user_id", *TRACK_COLUMNS, score.alias("score"))
    score_order = [desc("score"), *TRACK_COLUMNS]
    # Deduplicate tracks found in both rankings; the row from the artist ranking has the full score.
    top_candidates = top_rows(scored, ["user_id"], score_order, 2 * size)
    tracks = top_candidates.groupBy("user_id", *TRACK_COLUMNS).agg(
        F.max("score").alias("score")
    )
    top_tracks = top_rows(tracks, ["user_id"], score_order, size)
    return top_tracks.select("user_id", "position", *TRACK_COLUMNS, "score")


def recommend_songs(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 2, 1)
) -> DataFrame:
    """Train on the plays before the cutoff and recommend ten new tracks to each user.

    `position` starts at 1 and follows descending `score`, the model's probability that the track
    is the user's next new one. A user with fewer than ten unplayed tracks gets all of them.
    """
    return recommendations(staging.events(spark, data_dir), cutoff)
