"""Artist co-occurrence within sessions: nearest neighbours, frequent itemsets and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, size, stack

from starbuild.operators.baskets import (
    LARGE_BASKET_THRESHOLD,
    find_frequent_itemsets,
    find_cooccurrences,
)
from starbuild.operators.communities import detect_communities
from starbuild.operators.crowds import LargeBasketGroups, add_large_basket_counts
from starbuild.operators.listening import session_artists
from starbuild.operators.ordering import top_rows
from starbuild.operators.skew import skew_join
from starbuild.sources import staging
from starbuild.workspace import materialize


def find_similar_artists(
    events: DataFrame,
    top_n: int = 5,
    min_shared: int = 2,
    crowded: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return each artist's nearest neighbours by Jaccard similarity of their session sets."""
    memberships = materialize(session_artists(events))
    session_counts = memberships.groupBy("member").agg(count("*").alias("n_sessions"))
    large_sessions = materialize(
        memberships.groupBy("basket").count().filter(col("count") > crowded)
    )
    if large_sessions.isEmpty():
        pairs = _count_cooccurrences(memberships, min_shared, crowded)
    else:
        groups = LargeBasketGroups.of(
            materialize(skew_join(memberships, large_sessions, ["basket"], "left_semi"))
        )
        regular_memberships = materialize(
            skew_join(memberships, large_sessions, ["basket"], "left_anti")
        )
        large_session_candidates = _get_large_session_candidates(
            groups, session_counts, top_n, min_shared
        )
        candidates = _count_cooccurrences(regular_memberships, 1, crowded).union(
            large_session_candidates
        )
        candidates = candidates.groupBy("first", "second").agg(
            F.max("count").alias("count")
        )
        pairs = materialize(
            add_large_basket_counts(materialize(candidates), groups, groups)
        )
    neighbours = pairs.toDF("artist", "other_artist", "n_shared")
    neighbours = neighbours.filter(col("n_shared") >= min_shared)
    for side in ("artist", "other_artist"):
        neighbours = skew_join(
            neighbours, session_counts.toDF(side, f"n_{side}"), [side]
        )
    union_size = col("n_artist") + col("n_other_artist") - col("n_shared")
    scored = neighbours.withColumn("similarity", col("n_shared") / union_size)
    top_neighbours = top_rows(
        scored, ["artist"], [desc("similarity"), "other_artist"], top_n
    )
    return top_neighbours.select(
        "artist", "position", "other_artist", "n_shared", "similarity"
    )


def _count_cooccurrences(
    memberships: DataFrame, min_shared: int, crowded: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return symmetric (first, second, count) pairs that share at least `min_shared` baskets."""
    pairs = (
        find_cooccurrences(memberships, min_shared, crowded)
        .groupBy("first", "second")
        .count()
    )
    symmetric_pairs = stack(lit(2), "first", "second", "second", "first").alias(
        "first", "second"
    )
    return materialize(pairs.filter(col("count") >= min_shared)).select(
        symmetric_pairs, "count"
    )


def _get_large_session_candidates(
    groups: LargeBasketGroups, session_counts: DataFrame, top_n: int, min_shared: int
) -> DataFrame:
    """Return (first, second, 0) for pairs that could reach the top N through large sessions alone.

    For a given shared-session count, only the candidates with the fewest total sessions can
    qualify. One extra candidate is kept because the self-pair is filtered out afterwards.
    """
    self_overlaps = (
        groups.baskets.select("crowd")
        .distinct()
        .select("crowd", "crowd", "crowd.n_baskets")
    )
    overlaps = _count_cooccurrences(
        groups.baskets.toDF("basket", "member"), min_shared
    ).union(self_overlaps)
    overlaps = overlaps.filter(col("count") >= min_shared).toDF(
        "own_crowd", "crowd", "count"
    )
    sort_keys = ["n_sessions", "member"]
    least_frequent = top_rows(
        groups.members.join(session_counts, "member"), ["crowd"], sort_keys, top_n + 1
    )
    candidates = skew_join(overlaps, materialize(least_frequent), ["crowd"])
    top_candidates = top_rows(candidates, ["own_crowd", "count"], sort_keys, top_n + 1)
    top_candidates = materialize(
        top_candidates.select("own_crowd", "member").toDF("crowd", "second")
    )
    pairs = skew_join(groups.members, top_candidates, ["crowd"]).filter(
        col("member") != col("second")
    )
    return pairs.select("member", "second", lit(0))


def artist_co_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar artists for each artist, based on session co-occurrence.

    `similarity` is the Jaccard index of the two artists' sessions, which stops popular artists
    from dominating every neighbour list. A pair needs at least two shared sessions.
    """
    return find_similar_artists(staging.events(spark, data_dir))


def mine_frequent_artist_sets(
    events: DataFrame, min_sessions: int = 10, support_denominator: int = 10_000
) -> DataFrame:
    """Find artist sets in at least `min_sessions` sessions with support >= 1 / `support_denominator`."""
    memberships = materialize(session_artists(events))
    n_sessions = memberships.select("basket").distinct().count()
    itemsets = find_frequent_itemsets(
        memberships, max(min_sessions, -(-n_sessions // support_denominator))
    )
    return itemsets.select(
        col("members").alias("artists"),
        size("members").alias("set_size"),
        col("n_baskets").alias("n_sessions"),
        (col("n_baskets") / n_sessions).alias("support"),
    )


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of artists that frequently co-occur in sessions, for use as playlist seeds.

    Returns one row per set of two or more artists that appears in at least ten sessions and at
    least 0.01% of all sessions. `support` is the fraction of sessions containing the entire set.
    """
    return mine_frequent_artist_sets(staging.events(spark, data_dir))


def detect_artist_communities(events: DataFrame) -> DataFrame:
    """Return (artist, degree, community), clustering artists that co-occur more than by chance."""
    return detect_communities(materialize(session_artists(events))).withColumnRenamed(
        "member", "artist"
    )


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect genre-like communities of artists, since the catalogue has no genres.

    Returns one row per artist. `degree` counts its session co-occurrences with other artists.
    `community` identifies the cluster it co-occurs with more than expected by chance, labelled by
    the artist name that sorts first.
    """
    return detect_artist_communities(staging.events(spark, data_dir))
