"""PageRank on the track transition graph, where edges link consecutive plays in a session."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from starbuild.functions.events import TRACK_COLUMNS
from starbuild.functions.numbers import sum_or_zero
from starbuild.operators.listening import (
    SESSION_STEP_KEYS,
    shift_to_previous_step,
    session_tracks,
)
from starbuild.operators.skew import IterativeSkewJoin, skew_join
from starbuild.sources import staging
from starbuild.workspace import IterationState, materialize

# Maximum number of tracks at one session step for which edges are enumerated explicitly.
SKEW_THRESHOLD = 8


class PlayGraph(ExitStack):
    """Weighted graph of transitions between distinct tracks, using space linear in the play count.

    Every track at a session step links to every track at the next step. For skewed steps, these
    edges are implicit: the step becomes a hub node that sums its tracks' contributions and passes
    the total to each track at the next step. Use as a context manager to release cached data.
    """

    def __init__(self, steps: DataFrame, crowded: int):
        super().__init__()
        sources = steps.withColumnRenamed("track", "source")
        targets = shift_to_previous_step(steps).withColumnRenamed("track", "target")
        hubs = materialize(
            steps.groupBy(*SESSION_STEP_KEYS).count().filter(col("count") > crowded)
        )
        transitions = skew_join(
            targets,
            skew_join(sources, hubs, SESSION_STEP_KEYS, "left_anti"),
            SESSION_STEP_KEYS,
        )
        edges = transitions.filter("source != target").select(
            "source", "target", lit(1).alias("n")
        )
        self._spokes = {}
        if not hubs.isEmpty():
            hub_sources = materialize(
                skew_join(sources, hubs, SESSION_STEP_KEYS, "left_semi")
            )
            hub_targets = materialize(
                skew_join(targets, hubs, SESSION_STEP_KEYS, "left_semi")
            )
            self._spokes = {"source": hub_sources, "target": hub_targets}
            # Hubs introduce implicit self-loops. Cancel them with negative-weight edges.
            self_loops = hub_sources.withColumn("target", col("source")).join(
                hub_targets, [*SESSION_STEP_KEYS, "target"]
            )
            edges = edges.union(self_loops.select("source", "target", lit(-1)))
        self._edges = materialize(
            edges.groupBy("source", "target").agg(F.sum("n").alias("weight"))
        )

    def sender(self, from_col: str, to_col: str) -> Callable[[DataFrame], DataFrame]:
        """Return a function that propagates (track, amount) rows along edges, scaled by weight.

        Propagation runs from `source` to `target` or in reverse, and yields the contributions
        received by each destination track.
        """
        edge_join = self.enter_context(IterativeSkewJoin(self._edges, [from_col]))
        if self._spokes:
            hub_in_join = self.enter_context(
                IterativeSkewJoin(self._spokes[from_col], [from_col])
            )
            hub_out_join = self.enter_context(
                IterativeSkewJoin(self._spokes[to_col], SESSION_STEP_KEYS)
            )

        def propagate(amounts: DataFrame) -> DataFrame:
            amounts = amounts.select(col("track").alias(from_col), "amount")
            contributions = edge_join.join(amounts).select(
                col(to_col).alias("track"),
                (col("weight") * col("amount")).alias("amount"),
            )
            if not self._spokes:
                return contributions
            hub_totals = (
                hub_in_join.join(amounts).groupBy(*SESSION_STEP_KEYS).sum("amount")
            )
            return contributions.union(
                hub_out_join.join(hub_totals).drop(*SESSION_STEP_KEYS)
            )

        return propagate


def compute_track_pagerank(
    events: DataFrame,
    damping: float = 0.85,
    iterations: int = 10,
    crowded: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Return (artist, song, score) after a fixed number of PageRank iterations; scores sum to 1."""
    plays = materialize(session_tracks(events))
    tracks = (
        plays.select(*TRACK_COLUMNS)
        .distinct()
        .withColumn("track", monotonically_increasing_id())
    )
    tracks = materialize(tracks)
    n_tracks = max(tracks.count(), 1)
    with PlayGraph(
        materialize(skew_join(plays, tracks, TRACK_COLUMNS).drop(*TRACK_COLUMNS)),
        crowded,
    ) as graph:
        propagate_backward = graph.sender("target", "source")
        propagate_forward = graph.sender("source", "target")
        outgoing = propagate_backward(tracks.withColumn("amount", lit(1)))
        out_weights = outgoing.groupBy("track").agg(F.sum("amount").alias("out_weight"))
        checkpoint = IterationState(events.sparkSession)
        state = checkpoint.replace(out_weights.withColumn("received", lit(0.0)))
        score = lit(1 / n_tracks)
        for _ in range(iterations):
            contributions = state.filter("out_weight > 0").withColumn(
                "amount", score / col("out_weight")
            )
            combined = propagate_forward(contributions).unionByName(
                state.drop("received"), allowMissingColumns=True
            )
            state = checkpoint.replace(
                combined.groupBy("track").agg(
                    F.max("out_weight").alias("out_weight"),
                    sum_or_zero("amount").alias("received"),
                )
            )
            # Redistribute the remaining rank mass (teleportation and dangling nodes) uniformly.
            propagated_mass = damping * state.agg(sum_or_zero("received")).first()[0]
            score = (1 - propagated_mass) / n_tracks + damping * coalesce(
                "received", lit(0.0)
            )
    return tracks.join(state, "track", "left").select(
        *TRACK_COLUMNS, score.alias("score")
    )


def song_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tracks by PageRank over song-to-song transitions.

    Returns one row per track, with its score after ten iterations at a damping factor of 0.85.
    Self-loops are excluded, so playing a track on repeat does not inflate its score.
    """
    return compute_track_pagerank(staging.events(spark, data_dir))
