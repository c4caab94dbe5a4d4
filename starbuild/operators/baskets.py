"""Market basket analysis of co-occurring members, such as artists played in the same session.

Functions here take memberships: distinct (basket, member) rows without nulls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from starbuild.operators.ordering import top_rows
from starbuild.operators.skew import pair_join, skew_join
from starbuild.session import get_shuffle_parallelism
from starbuild.workspace import IterationState, materialize

# Baskets up to this size produce a bounded number of pairs per member.
LARGE_BASKET_THRESHOLD = 256

_MEMBERSHIP_COLUMNS = ["basket", "member"]
_PAIR_COLUMNS = ["first", "second"]


def find_cooccurrences(
    memberships: DataFrame,
    min_shared: int,
    size_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return (basket, first, second) co-occurrences with first < second.

    The result is complete for pairs that share at least `min_shared` baskets. Baskets larger than
    `size_threshold` are prefix-filtered, as in set-similarity joins (Bayardo et al., 2007). Each
    member's `min_shared - 1` largest ones form its suffix, which is excluded from the self-join.
    Two members that share enough baskets still match in the smallest of them, and suffixes are
    looked up only for these candidate pairs. The result is exact without self-joining the largest
    baskets.
    """
    large_basket_sizes = materialize(
        memberships.groupBy("basket").count().filter(col("count") > size_threshold)
    )
    if large_basket_sizes.isEmpty():
        # No salting is needed, and both sides of the join can reuse one shuffle.
        repartitioned = memberships.repartition(
            get_shuffle_parallelism(memberships.sparkSession), "basket"
        )
        return _generate_pairs(repartitioned, salted=False)
    large_memberships = skew_join(memberships, large_basket_sizes, ["basket"])
    largest_first = [desc("count"), "basket"]
    suffixes = top_rows(large_memberships, ["member"], largest_first, min_shared - 1)
    suffixes = materialize(suffixes.select(*_MEMBERSHIP_COLUMNS))
    prefixes = materialize(memberships.join(suffixes, _MEMBERSHIP_COLUMNS, "left_anti"))
    prefix_matches = _generate_pairs(prefixes, salted=True)
    candidate_pairs = materialize(prefix_matches.select(*_PAIR_COLUMNS).distinct())
    matches = [
        prefix_matches,
        _find_suffix_matches(candidate_pairs, "first", suffixes, "second", memberships),
        _find_suffix_matches(candidate_pairs, "second", suffixes, "first", prefixes),
    ]
    return reduce(DataFrame.unionByName, matches)


def _generate_pairs(memberships: DataFrame, salted: bool) -> DataFrame:
    left, right = (
        memberships.withColumnRenamed("member", side) for side in _PAIR_COLUMNS
    )
    pairs = pair_join(left, right, ["basket"]) if salted else left.join(right, "basket")
    return pairs.filter(col("first") < col("second"))


def _find_suffix_matches(
    pairs: DataFrame,
    suffix_side: str,
    suffixes: DataFrame,
    other_side: str,
    memberships: DataFrame,
) -> DataFrame:
    """Return the suffix baskets of one side of each pair that also contain the other side."""
    candidates = skew_join(
        pairs, suffixes.withColumnRenamed("member", suffix_side), [suffix_side]
    )
    return candidates.join(
        memberships.withColumnRenamed("member", other_side),
        ["basket", other_side],
        "semi",
    )


def find_frequent_itemsets(
    memberships: DataFrame,
    min_baskets: int,
    size_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return (members, n_baskets) for itemsets of size 2 or more in at least `min_baskets` baskets.

    Itemsets grow one member at a time, as in Eclat (Zaki, 2000): two frequent itemsets with the
    same parent are merged in the baskets that contain both. Baskets are never collected into
    arrays, so their size is not limited by task memory, and the joins carry only itemset ids.
    """
    itemsets = _filter_by_support(memberships, ["member"], min_baskets).withColumn(
        "members", array("member")
    )
    itemsets = materialize(itemsets)
    occurrences = skew_join(memberships, itemsets.select("member", "id"), ["member"])
    occurrences = occurrences.select("basket", lit(0).alias("parent"), "id")
    levels = [itemsets]
    iteration_state = IterationState(memberships.sparkSession)
    # A frequent itemset of k + 1 members has k + 1 frequent subsets of k members.
    while itemsets.count() > len(levels):
        siblings = occurrences.select(struct("basket", "parent"), "id").toDF(
            *_MEMBERSHIP_COLUMNS
        )
        # Pairs are computed twice, to count and then to filter, so only frequent ones are stored.
        candidates = find_cooccurrences(
            iteration_state.replace(siblings), min_baskets, size_threshold
        )
        candidates = candidates.select("basket.basket", *_PAIR_COLUMNS)
        itemsets = materialize(
            _with_members(
                _filter_by_support(candidates, _PAIR_COLUMNS, min_baskets), itemsets
            )
        )
        occurrences = skew_join(
            candidates, itemsets.select(*_PAIR_COLUMNS, "id"), _PAIR_COLUMNS
        )
        occurrences = occurrences.withColumnRenamed("first", "parent")
        levels.append(itemsets)
    all_itemsets = reduce(
        DataFrame.union, [level.select("members", "n_baskets") for level in levels]
    )
    return all_itemsets.filter(size("members") > 1)


def _filter_by_support(
    occurrences: DataFrame, keys: list[str], min_baskets: int
) -> DataFrame:
    counts = occurrences.groupBy(*keys).agg(count("*").alias("n_baskets"))
    frequent = counts.filter(col("n_baskets") >= min_baskets)
    return frequent.withColumn("id", monotonically_increasing_id())


def _with_members(pairs: DataFrame, itemsets: DataFrame) -> DataFrame:
    for side in _PAIR_COLUMNS:
        pairs = pairs.join(
            itemsets.select("id", "members").toDF(side, f"of_{side}"), side
        )
    members = sort_array(array_union("of_first", "of_second"))
    return pairs.withColumn("members", members).drop("of_first", "of_second")
