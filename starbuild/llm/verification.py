"""Verify similarity join candidates without enumerating every pair that shares a hot signature.

The most representative set for each signature is chosen as its pivot. All sets assigned to a pivot
through any signature form its candidate group, so every candidate pair shares a group. Each member
is verified against the pivot, which connects a cluster of near-duplicates in linear time. Only
members that remain unconnected and cannot be pruned by the triangle inequality are then compared
pairwise, in tiles of bounded size. No link that would merge two connected components is missed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starbuild.llm.arrays import flatten_list_array
from starbuild.operators.skew import skew_join
from starbuild.workspace import materialize

# Token budget for one side of a tile. Each set adds a fixed overhead, which bounds the row count.
TILE_TOKENS = 400_000
_TOKENS_PER_ROW = 256
_MATRIX_COLUMNS = 2048

_LINKS_SCHEMA = "doc_id long, other_id long, similarity double"


def find_spanning_links(
    sets: DataFrame, percent: int, tile_tokens: int = TILE_TOKENS
) -> DataFrame:
    """Return enough similar pairs (doc_id, other_id, similarity) to preserve connected components.

    Args:
        sets: materialized rows of `doc_id`, `size`, the shared `tokens`, their `signatures`, and
            `rarity`, which is lowest for the most representative set in a group.
    """
    comparisons = materialize(_compare_with_pivots(sets, percent))
    # Label members with their lowest-rarity linked pivot, so members sharing a label are connected.
    best_pivot = F.min(struct("pivot_rarity", "pivot"))["pivot"]
    labels = (
        comparisons.where("linked").groupBy("doc_id").agg(best_pivot.alias("label"))
    )
    members = comparisons.join(labels, "doc_id", "left")
    members = members.withColumn("label", coalesce("label", "doc_id"))
    tiles = _build_tiles(sets, members, percent, tile_tokens)
    links = tiles.applyInArrow(
        lambda tile: _find_tile_links(tile, percent, _select_spanning_pairs),
        _LINKS_SCHEMA,
    )
    return links.union(_select_pivot_links(comparisons))


def find_all_links(
    sets: DataFrame, percent: int, tile_tokens: int = TILE_TOKENS
) -> DataFrame:
    """Return every similar pair once, smaller id first, even if already transitively connected."""
    comparisons = materialize(_compare_with_pivots(sets, percent))
    tiles = _build_tiles(
        sets, comparisons.withColumn("label", col("doc_id")), percent, tile_tokens
    )
    links = tiles.applyInArrow(
        lambda tile: _find_tile_links(tile, percent, _select_all_pairs), _LINKS_SCHEMA
    )
    ordered_ids = {
        "doc_id": least("doc_id", "other_id"),
        "other_id": greatest("doc_id", "other_id"),
    }
    return (
        links.union(_select_pivot_links(comparisons))
        .withColumns(ordered_ids)
        .distinct()
    )


def _select_pivot_links(comparisons: DataFrame) -> DataFrame:
    return comparisons.where("linked").select("doc_id", "pivot", "similarity")


def _meets_jaccard_threshold(overlap, size, other_size, percent: int):
    return 100 * overlap >= percent * (size + other_size - overlap)


def _compare_with_pivots(sets: DataFrame, percent: int) -> DataFrame:
    postings = sets.select("doc_id", "rarity", explode("signatures").alias("signature"))
    pivot_id = F.min(struct("rarity", "doc_id"))["doc_id"]
    pivots = postings.groupBy("signature").agg(
        pivot_id.alias("pivot"), count("*").alias("n")
    )
    pivots = pivots.where(col("n") > 1).drop("n")
    assignments = skew_join(postings.drop("rarity"), pivots, ["signature"])
    candidates = assignments.where(col("doc_id") != col("pivot")).select(
        "pivot", "doc_id"
    )
    candidates = materialize(candidates.distinct())

    doc_sets = sets.select("doc_id", "size", "tokens", "rarity")
    pivot_sets = doc_sets.toDF("pivot", "pivot_size", "pivot_tokens", "pivot_rarity")
    pairs = skew_join(
        candidates.join(doc_sets, "doc_id"),
        pivot_sets,
        ["pivot"],
        sample_from=candidates,
    )
    pairs = pairs.withColumn(
        "overlap", F.size(array_intersect("tokens", "pivot_tokens"))
    )
    overlap = col("overlap").cast("long")
    size = col("size")
    pivot_size = col("pivot_size")
    return pairs.select(
        "pivot",
        "pivot_rarity",
        "doc_id",
        "size",
        F.size("tokens").cast("long").alias("n_shared"),
        (overlap / (size + pivot_size - overlap)).alias("similarity"),
        _meets_jaccard_threshold(overlap, size, pivot_size, percent).alias("linked"),
    )


def _build_tiles(
    sets: DataFrame, members: DataFrame, percent: int, tile_tokens: int
) -> GroupedData:
    """Group sets into two-sided tiles that cover each pivot's remaining candidate pairs."""
    members = materialize(_assign_subgroups(members, tile_tokens))
    subgroup_pairs = materialize(
        _find_candidate_subgroup_pairs(members, percent, tile_tokens)
    )

    def build_side(side: str, other_side: str) -> DataFrame:
        """Replicate one side of each subgroup pair across the other side's partitions."""
        keyed_pairs = subgroup_pairs.withColumn("party", col(side))
        partition_columns = {
            f"{side}_part": pmod(xxhash64("doc_id"), f"{side}_parts"),
            f"{other_side}_part": col("opposite"),
        }
        side_members = skew_join(members, keyed_pairs, ["pivot", "party"])
        other_partition = explode(sequence(lit(0), col(f"{other_side}_parts") - 1))
        side_members = side_members.withColumn("opposite", other_partition).withColumns(
            partition_columns
        )
        tile = xxhash64("pivot", "left", "right", "left_part", "right_part").alias(
            "tile"
        )
        return side_members.select(
            "doc_id", "label", tile, lit(side == "left").alias("is_left")
        )

    tile_members = build_side("left", "right").union(build_side("right", "left"))
    return tile_members.join(sets.select("doc_id", "size", "tokens"), "doc_id").groupBy(
        "tile"
    )


def _assign_subgroups(members: DataFrame, tile_tokens: int) -> DataFrame:
    """Assign subgroups (`party`) per pivot: one for each large label and one for all the rest."""
    members = members.withColumn("weight", col("n_shared") + _TOKENS_PER_ROW)
    label_weights = members.groupBy("pivot", "label").agg(
        F.sum("weight").alias("label_weight")
    )
    large_labels = label_weights.where(col("label_weight") > tile_tokens // 4)
    members = skew_join(members, large_labels, ["pivot", "label"], "left")
    subgroup_id = xxhash64(when(col("label_weight").isNotNull(), col("label")))
    return members.withColumn("party", subgroup_id)


def _find_candidate_subgroup_pairs(
    members: DataFrame, percent: int, tile_tokens: int
) -> DataFrame:
    """Return each pivot's subgroup pairs that may still contain undiscovered links."""
    # Only shared tokens can overlap, so the margins of two similar sets must sum to at least 0.
    margin = (100 + percent) * col("n_shared") - 2 * percent * col("size")
    subgroups = members.groupBy("pivot", "party").agg(
        ceil(F.sum("weight") / tile_tokens).alias("n_parts"),
        (F.min("label") != F.max("label")).alias("is_mixed"),
        F.min("similarity").alias("lowest"),
        F.max("similarity").alias("highest"),
        F.max(margin).alias("margin"),
    )
    # Triangle inequality: the gap in pivot similarity is a lower bound on the Jaccard distance.
    min_distance = greatest("a.lowest", "b.lowest") - least("a.highest", "b.highest")
    left, right = col("a.party"), col("b.party")
    return (
        subgroups.alias("a")
        .join(subgroups.alias("b"), "pivot")
        .where((left < right) | (left == right) & col("a.is_mixed"))
        .where(
            (min_distance <= 1 - percent / 100 + 1e-9)
            & (col("a.margin") + col("b.margin") >= 0)
        )
        .select("pivot", left, right, "a.n_parts", "b.n_parts")
        .toDF("pivot", "left", "right", "left_parts", "right_parts")
    )


def _find_tile_links(tile: pa.Table, percent: int, select_pairs: Callable) -> pa.Table:
    is_left = tile["is_left"].to_numpy()
    left = tile.filter(is_left)
    right = tile.filter(~is_left)
    overlaps = _compute_intersection_sizes(left["tokens"], right["tokens"])
    left_sizes = left["size"].to_numpy()
    right_sizes = right["size"].to_numpy()
    similar = _meets_jaccard_threshold(
        overlaps, left_sizes[:, None], right_sizes, percent
    )
    rows, columns = select_pairs(
        similar, left["label"].to_numpy(), right["label"].to_numpy()
    )
    pair_overlaps = overlaps[rows, columns]
    return pa.table(
        {
            "doc_id": left["doc_id"].to_numpy()[rows],
            "other_id": right["doc_id"].to_numpy()[columns],
            "similarity": pair_overlaps
            / (left_sizes[rows] + right_sizes[columns] - pair_overlaps),
        }
    )


def _select_all_pairs(
    similar: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple:
    return np.nonzero(similar & (left[:, None] != right))


def _select_spanning_pairs(
    similar: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple:
    """Return row and column indices of similar pairs that form a spanning forest of the labels."""
    labels = np.concatenate([left, right])
    rows = []
    columns = []
    right = labels[len(left) :]
    for row in np.flatnonzero(similar.any(axis=1)):
        matches = np.flatnonzero(similar[row] & (right != labels[row]))
        matched_labels, first_indices = np.unique(right[matches], return_index=True)
        labels[np.isin(labels, matched_labels)] = labels[row]
        rows += [row] * len(first_indices)
        columns += matches[first_indices].tolist()
    return rows, columns


def _compute_intersection_sizes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Compute all left-right intersection sizes by multiplying the sets' incidence matrices."""
    sides = [flatten_list_array(left), flatten_list_array(right)]
    common_tokens = pd.Index(sides[0][0]).intersection(pd.Index(sides[1][0]))
    coordinates = [
        (
            len(sizes),
            np.repeat(np.arange(len(sizes)), sizes),
            common_tokens.get_indexer(tokens),
        )
        for tokens, sizes in sides
    ]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_tokens), _MATRIX_COLUMNS):
        matrices = []
        for n_sets, rows, columns in coordinates:
            in_block = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
            matrix = np.zeros(
                (n_sets, min(_MATRIX_COLUMNS, len(common_tokens) - start)), np.float32
            )
            matrix[rows[in_block], columns[in_block] - start] = 1
            matrices.append(matrix)
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps
