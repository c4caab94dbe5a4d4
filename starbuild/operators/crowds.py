"""Group members that belong to exactly the same large baskets.

Pairing the members of a few very large baskets takes quadratic work. However, k such baskets
partition their members into fewer than 2^k groups, and the number of large baskets two members
share depends only on their groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, coalesce, col, count, lit, struct, xxhash64

from starbuild.operators.skew import skew_join
from starbuild.workspace import materialize


@dataclass(frozen=True)
class LargeBasketGroups:
    """Materialized (member, crowd) and (basket, crowd) mappings.

    `crowd` is the group key, a fingerprint of the group's set of baskets.
    """

    members: DataFrame
    baskets: DataFrame

    @classmethod
    def of(cls, memberships: DataFrame) -> LargeBasketGroups:
        """Build the groups from the distinct (basket, member) rows of the large baskets."""
        hashes = [bit_xor(xxhash64("basket", lit(salt))).alias(salt) for salt in "ab"]
        group_key = struct(count("*").alias("n_baskets"), *hashes)
        members = materialize(
            memberships.groupBy("member").agg(group_key.alias("crowd"))
        )
        baskets = (
            skew_join(memberships, members, ["member"])
            .select("basket", "crowd")
            .distinct()
        )
        return cls(members, materialize(baskets))


def add_large_basket_counts(
    pairs: DataFrame, first_groups: LargeBasketGroups, second_groups: LargeBasketGroups
) -> DataFrame:
    """Add the number of shared large baskets to `count` for materialized (first, second) pairs."""
    group_columns = ["first_crowd", "second_crowd"]
    pairs_with_groups = pairs
    for side, groups in (("first", first_groups), ("second", second_groups)):
        members = groups.members.toDF(side, f"{side}_crowd")
        pairs_with_groups = skew_join(
            pairs_with_groups, members, [side], "left", sample_from=pairs
        )
    group_pairs = materialize(
        pairs_with_groups.select(*group_columns).dropna().distinct()
    )
    baskets = [
        first_groups.baskets.toDF("basket", group_columns[0]),
        second_groups.baskets.toDF("basket", group_columns[1]),
    ]

    def find_shared_baskets(df: DataFrame, side: int) -> DataFrame:
        candidates = skew_join(df, baskets[side], [group_columns[side]])
        return candidates.join(
            baskets[1 - side], ["basket", group_columns[1 - side]], "left_semi"
        ).select(*group_columns)

    # Expand the group with fewer baskets, then semi-join against the other group's baskets.
    first_has_fewer = col(group_columns[0]) <= col(group_columns[1])
    shared = find_shared_baskets(group_pairs.filter(first_has_fewer), 0)
    shared = shared.union(find_shared_baskets(group_pairs.filter(~first_has_fewer), 1))
    overlaps = materialize(
        shared.groupBy(*group_columns).agg(count("*").alias("overlap"))
    )
    total = col("count") + coalesce("overlap", lit(0))
    return skew_join(pairs_with_groups, overlaps, group_columns, "left").select(
        "first", "second", total.alias("count")
    )
