"""Track-to-track transitions within sessions.

A session step normally holds one track and yields one transition. If many listeners share a session
id, every track in a step is followed by every track in the next. These skewed steps are never
cross-joined track by track. Instead, tracks that occur in the same skewed steps form one group.
Each group's largest step is excluded from the pair join: all its successors tie, so only the first
few by name are needed as extra candidates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from starbuild.functions.events import TRACK_COLUMNS
from starbuild.operators.crowds import LargeBasketGroups, add_large_basket_counts
from starbuild.operators.listening import (
    SESSION_STEP_KEYS,
    shift_to_previous_step,
    session_tracks,
)
from starbuild.operators.ordering import top_rows
from starbuild.operators.skew import pair_join, skew_join
from starbuild.sources import staging
from starbuild.workspace import materialize

# A session step with more successor tracks than this is treated as skewed.
SKEW_THRESHOLD = 32

_PAIR_COLUMNS = ("first", "second")


def find_top_next_tracks(
    events: DataFrame, top_n: int = 3, crowded: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return each track's `top_n` most frequent immediate successors within a session."""
    plays = materialize(session_tracks(events))
    steps, successors = (
        df.select(
            struct(*SESSION_STEP_KEYS).alias("basket"),
            struct(*TRACK_COLUMNS).alias(side),
        )
        for df, side in zip((plays, shift_to_previous_step(plays)), _PAIR_COLUMNS)
    )
    skewed_steps = materialize(
        successors.groupBy("basket").count().filter(col("count") > crowded)
    )
    if skewed_steps.isEmpty():
        pairs = outgoing = (
            skew_join(steps, successors, ["basket"]).groupBy(*_PAIR_COLUMNS).count()
        )
    else:
        pairs, outgoing = _count_skewed_transitions(
            steps, successors, skewed_steps, top_n
        )
    totals = outgoing.groupBy("first").agg(F.sum("count").alias("total"))
    return (
        _get_top_pairs(pairs, top_n)
        .join(totals, "first")
        .select(
            "first.*",
            "position",
            *(col("second")[name].alias(f"next_{name}") for name in TRACK_COLUMNS),
            col("count").alias("n_transitions"),
            (col("count") / col("total")).alias("probability"),
        )
    )


def _get_top_pairs(pairs: DataFrame, top_n: int) -> DataFrame:
    return top_rows(pairs, ["first"], [desc("count"), "second"], top_n)


def _sum_pair_counts(*counts: DataFrame) -> DataFrame:
    return (
        reduce(DataFrame.union, counts)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("count").alias("count"))
    )


def _count_skewed_transitions(
    steps: DataFrame, successors: DataFrame, skewed_steps: DataFrame, top_n: int
) -> tuple[DataFrame, DataFrame]:
    """Return exact counts for top-N candidate pairs, and counts that sum to each track's total."""
    sides = (steps, successors)
    unskewed = (skew_join(df, skewed_steps, ["basket"], "left_anti") for df in sides)
    unskewed_counts = materialize(
        skew_join(*unskewed, ["basket"]).groupBy(*_PAIR_COLUMNS).count()
    )
    sources, targets = (
        materialize(skew_join(df, skewed_steps, ["basket"])) for df in sides
    )
    source_groups = LargeBasketGroups.of(sources.withColumnRenamed("first", "member"))
    target_groups = LargeBasketGroups.of(targets.withColumnRenamed("second", "member"))

    top_successors = materialize(
        _get_top_group_successors(source_groups, target_groups, top_n).toDF(
            "crowd", "second"
        )
    )
    candidates = skew_join(source_groups.members, top_successors, ["crowd"]).select(
        "member", "second", lit(0)
    )
    pairs = add_large_basket_counts(
        materialize(_sum_pair_counts(unskewed_counts, candidates)),
        source_groups,
        target_groups,
    )
    return pairs, unskewed_counts.drop("second").union(sources.select("first", "count"))


def _get_top_group_successors(
    source_groups: LargeBasketGroups, target_groups: LargeBasketGroups, top_n: int
) -> DataFrame:
    """Return (group, track) rows for the tracks that follow each group in the most steps."""
    top_members = top_rows(target_groups.members, ["crowd"], ["member"], top_n)
    successors = skew_join(target_groups.baskets, top_members, ["crowd"]).select(
        "basket", "member"
    )
    successors = materialize(successors.toDF("basket", "second"))
    steps = source_groups.baskets.toDF("basket", "first")
    step_sizes = skew_join(steps, successors.groupBy("basket").count(), ["basket"])
    largest_steps = top_rows(step_sizes, ["first"], [desc("count"), "basket"], 1)
    largest_steps = materialize(largest_steps.select(*steps.columns))
    other_steps = steps.join(largest_steps, steps.columns, "left_anti")
    pair_counts = materialize(
        pair_join(other_steps, successors, ["basket"]).groupBy(*_PAIR_COLUMNS).count()
    )

    tied_pairs = skew_join(
        largest_steps, top_rows(successors, ["basket"], ["second"], top_n), ["basket"]
    )
    overlapping_pairs = skew_join(pair_counts, largest_steps, ["first"]).join(
        successors, ["basket", "second"], "semi"
    )
    largest_step_pairs = (
        tied_pairs.select(*_PAIR_COLUMNS)
        .union(overlapping_pairs.select(*_PAIR_COLUMNS))
        .distinct()
    )
    return _get_top_pairs(
        _sum_pair_counts(pair_counts, largest_step_pairs.withColumn("count", lit(1))),
        top_n,
    ).select(*_PAIR_COLUMNS)


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three tracks most often played immediately after each track.

    Only consecutive session positions count, so a missing event cannot create a false transition.
    `probability` is the share of all transitions from the track and can be used for autoplay.
    """
    return find_top_next_tracks(staging.events(spark, data_dir))
