"""Compute the depth-first order of messages in reply trees of any depth or width.

Both traversals use pointer jumping, so a chain of n replies takes log n iterations and no iteration
collects a whole tree in one task. Each iteration materializes only the messages deep enough to need
it, so one long thread does not cause all the short ones to be rewritten.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starbuild.operators.ordering import add_running_aggregates_by_number, sum_before
from starbuild.operators.skew import skew_join
from starbuild.session import will_broadcast
from starbuild.workspace import IterationState, materialize, scratch


def compute_thread_order(replies: DataFrame) -> DataFrame:
    """Return (message, root, depth, position) for each (message, parent) edge in a forest.

    Positions follow a pre-order traversal, with the root at position 0. Roots have no row of their
    own. Siblings are ordered by message number, which must be non-negative.
    """
    with_sizes = replies.join(
        _materialize_traversal(_compute_subtree_sizes, replies), "message"
    )
    with_offsets = add_running_aggregates_by_number(
        with_sizes, ["parent"], ["message"], replies, before=sum_before("size")
    )
    steps = with_offsets.select(
        "message",
        col("parent").alias("root"),
        lit(1).alias("depth"),
        (col("before") + 1).alias("position"),
    )
    return _materialize_traversal(_sum_paths_to_roots, steps)


def _materialize_traversal(
    traverse: Callable[[DataFrame], DataFrame], rows: DataFrame
) -> DataFrame:
    """Materialize the result of a traversal and clean up its intermediate tables."""
    state = IterationState(rows.sparkSession)
    with scratch(rows.sparkSession):
        return state.replace(traverse(rows))


def _compute_subtree_sizes(replies: DataFrame) -> DataFrame:
    """Compute the subtree size of each message by pointer jumping.

    After iteration k, `size` counts descendants at a distance below 2^k, and `up` is the ancestor
    at distance 2^k. A message with no such ancestor leaves the active set; counts propagated to it
    in later iterations are added in the final aggregation.
    """
    active = replies.select("message", col("parent").alias("up"), lit(1).alias("size"))
    completed = []
    while not completed or not active.isEmpty():
        ancestors = active.select(col("message").alias("up"), col("up").alias("higher"))
        advanced = skew_join(active, ancestors, ["up"], "left").select(
            "message", "higher", "size"
        )
        contributions = active.select("up", lit(None).cast("long"), "size")
        sums = advanced.union(contributions).groupBy("message")
        sums = materialize(
            sums.agg(F.max("higher").alias("up"), F.sum("size").alias("size"))
        )
        completed.append(sums.filter(col("up").isNull()))
        active = sums.filter(col("up").isNotNull())
    return _union_all(completed).groupBy("message").agg(F.sum("size").alias("size"))


def _sum_paths_to_roots(steps: DataFrame) -> DataFrame:
    """Sum `depth` and `position` along each path until `root` has no parent."""
    steps = materialize(steps)
    jump_distance = 1
    completed = []
    while not steps.isEmpty():
        ancestor_paths = _union_all([steps, *completed]).toDF(
            "root", "next_root", "more_depth", "more_position"
        )
        if will_broadcast(steps) and not will_broadcast(ancestor_paths):
            # Pre-filter with a semi join: the outer join cannot broadcast the few active paths
            # and would shuffle all completed ones.
            ancestor_paths = ancestor_paths.join(steps, "root", "left_semi")
        extended = skew_join(steps, ancestor_paths, ["root"], "left").select(
            "message",
            coalesce("next_root", "root").alias("root"),
            (col("depth") + coalesce("more_depth", lit(0))).alias("depth"),
            (col("position") + coalesce("more_position", lit(0))).alias("position"),
        )
        extended = materialize(extended)
        jump_distance = 2 * jump_distance
        # A path shorter than the jump distance has reached its root.
        completed.append(extended.filter(col("depth") < jump_distance))
        steps = extended.filter(col("depth") == jump_distance)
    return _union_all([steps, *completed])


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.union(right), dfs)
