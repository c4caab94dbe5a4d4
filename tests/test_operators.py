"""Test the skew-resistant operators against plain Spark or brute-force reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from starbuild.functions.clock import HOUR_MS
from starbuild.operators import ordering
from starbuild.operators.baskets import find_frequent_itemsets, find_cooccurrences
from starbuild.operators.communities import detect_communities
from starbuild.operators.components import connected_components
from starbuild.operators.skew import IterativeSkewJoin, SaltingPlan, pair_join
from tests.builders import create_df
from tests.comparing import sort_rows, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, how):
    keys = ["hot"] * 300 + [None] * 200 + ["unmatched"] * 100 + ["cold", "alone"]
    left_df = create_df(
        spark, "key string, n int", [(key, n % 50) for n, key in enumerate(keys)]
    )
    right_df = create_df(
        spark, "key string, m int", [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)]
    )
    salting = SaltingPlan.of(left_df, ["key"], rows_per_salt=20)
    assert sorted(salting.salts.values()) == [5, 10, 15]
    assert collect_sorted_rows(
        salting.join(left_df, right_df, how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


def test_high_fanout_key_is_salted_despite_few_rows(spark):
    left_df = create_df(
        spark, "key string", zip(["shared"] * 10 + ["rare"] * 2 + ["plain"] * 10)
    )
    right_df = create_df(
        spark, "key string", zip(["shared"] * 8 + ["rare"] * 500 + ["plain"])
    )
    salting = SaltingPlan.of(left_df, ["key"], rows_per_salt=20, multiplied_by=right_df)
    assert sorted(salting.salts.values()) == [2, 4]


def test_salting_distributes_identical_rows(spark):
    df = spark.range(0, 8000, numPartitions=40).selectExpr(
        "'hot' AS key", "map(1, 2) AS other"
    )
    salted_df = SaltingPlan.of(df, ["key"], rows_per_salt=500).split(df)
    assert (
        max(
            count
            for _, count in collect_sorted_rows(salted_df.groupBy("_salt").count())
        )
        <= 8000 / 5
    )


def test_salted_join_rejects_full_outer_join(spark):
    df = spark.range(1)
    with pytest.raises(ValueError, match="full"):
        SaltingPlan(("id",), {}).join(df, df, "full")


def test_iterative_join_shuffles_only_right_side(spark, without_broadcasts, capsys):
    df = spark.range(600_000).selectExpr("if(id % 2 = 0, 0, id) AS key")
    with IterativeSkewJoin(df, ["key"]) as skew_join:
        for n_right_rows in (2, 10):
            joined_df = skew_join.join(spark.range(n_right_rows).toDF("key"))
            assert joined_df.count() == 300_000 + n_right_rows / 2
        joined_df.explain()
        plan = capsys.readouterr().out
        assert "_salt" in plan and plan.count("ENSURE_REQUIREMENTS") == 1


def test_pair_join_distributes_single_key_across_partitions(spark):
    df = spark.range(2000).select(lit(1).alias("key"), "id")
    pairs_df = pair_join(df, df.toDF("key", "other").where("other < 10"), ["key"])
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            pairs_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 10_000


@pytest.fixture
def timed_rows() -> list[tuple]:
    rng = Random(3)
    timestamps = [
        hours * HOUR_MS + offset_ms
        for hours in (-2, -1, 0, 1, 50)
        for offset_ms in (-1, 0, 1)
    ]
    values = [None, 1, 2, 5]
    return [
        (n, rng.choice("aaab"), rng.choice(timestamps), rng.choice(values))
        for n in range(120)
    ]


OUTPUTS = {
    "a": ordering.sum_before("value"),
    "b": ordering.sum_after("value"),
    "c": ordering.max_before("value"),
    "d": ordering.min_after("value"),
}


def reference_scan(rows: list[tuple], sort_key) -> list[tuple]:
    result = []
    for row in rows:
        group = [other for other in rows if other[1] == row[1] and other[3] is not None]
        preceding = [other[3] for other in group if sort_key(other) < sort_key(row)]
        following = [other[3] for other in group if sort_key(other) > sort_key(row)]
        extremes = max(preceding, default=None), min(following, default=None)
        result.append((*row, sum(preceding), sum(following), *extremes))
    return result


def test_running_aggregates_span_hours_and_exclude_ties(spark, timed_rows):
    df = create_df(spark, "id int, key string, ts bigint, value bigint", timed_rows)
    result_df = ordering.add_running_aggregates_by_time(df, ["key"], **OUTPUTS).select(
        *df.columns, *OUTPUTS
    )
    assert collect_sorted_rows(result_df) == reference_scan(
        timed_rows, lambda row: row[2]
    )


def test_running_aggregates_span_range_partitions(spark, timed_rows, uncoalesced):
    df = create_df(spark, "id int, key string, ts bigint, value bigint", timed_rows)
    result_df = ordering.add_running_aggregates_by_order(
        df, ["key"], ["ts", "id"], **OUTPUTS
    )
    assert len(result_df.inputFiles()) > 4
    expected = reference_scan(timed_rows, lambda row: (row[2], row[0]))
    assert collect_sorted_rows(result_df.select(*df.columns, *OUTPUTS)) == expected


def test_row_numbering_is_global_and_splits_duplicates_across_partitions(
    spark, uncoalesced
):
    values = [None] * 20 + [7] * 400 + list(range(100))
    Random(1).shuffle(values)
    df = create_df(spark, "value int", zip(values)).repartition(16)
    numbered_df = ordering.add_ordered_row_numbers(df, ["value"], "n")
    assert collect_sorted_rows(numbered_df) == [
        (n, *row) for n, row in enumerate(sort_rows(zip(values)), start=1)
    ]
    slice_counts_df = (
        spark.read.parquet(*numbered_df.inputFiles()).groupBy("_slice").count()
    )
    assert max(count for _, count in collect_sorted_rows(slice_counts_df)) < 200


def test_medians_are_exact(spark, uncoalesced):
    groups = {
        "one": [4],
        "even": [1, 9],
        "tied": [1, 1, 2, 2],
        "heavy": [1, 5, 5, 5, 9, 9],
    }
    groups["long"] = [Random(seed).randrange(1000) for seed in range(200)]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = ordering.compute_exact_medians(
        create_df(spark, "key string, value int", rows), ["key"], "value"
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: median(values) for key, values in groups.items()
    }


def test_connected_components_handle_long_chains_and_ignore_self_loops(spark):
    nodes = list(range(300))
    Random(2).shuffle(nodes)
    chains = [nodes[:200], nodes[200:298]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges += [edges[0], edges[1][::-1], (nodes[299], nodes[299])]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert collect_sorted_rows(
        connected_components(create_df(spark, "a int, b int", edges))
    ) == sorted(expected)


@pytest.fixture
def baskets() -> dict[int, list[int]]:
    rng = Random(5)
    sizes = [9, 9, 8, 7, 6, 5, 5, 4, 3, 3, 2, 2, 1, 1]
    return {
        basket: sorted(rng.sample(range(10), size)) for basket, size in enumerate(sizes)
    }


def create_memberships_df(spark, baskets: dict[int, list[int]]):
    rows = [
        (basket, member) for basket, members in baskets.items() for member in members
    ]
    return create_df(spark, "basket int, member int", rows)


@pytest.mark.parametrize(
    ("min_shared", "crowded"), list(product([1, 2, 5], [0, 4, 100]))
)
def test_cooccurrences_include_all_baskets_for_frequent_pairs(
    spark, baskets, min_shared, crowded
):
    expected = defaultdict(list)
    actual = defaultdict(list)
    for basket, members in baskets.items():
        for pair in combinations(members, 2):
            expected[pair].append(basket)
    cooccurrences_df = find_cooccurrences(
        create_memberships_df(spark, baskets), min_shared, crowded
    )
    for basket, *pair in collect_sorted_rows(
        cooccurrences_df.select("basket", "first", "second")
    ):
        actual[tuple(pair)].append(basket)

    def filter_frequent_pairs(pairs: dict) -> dict:
        return {
            pair: basket_ids
            for pair, basket_ids in pairs.items()
            if len(basket_ids) >= min_shared
        }

    assert filter_frequent_pairs(actual) == filter_frequent_pairs(expected)


def test_cooccurrences_avoid_pair_explosion_for_large_basket(spark):
    baskets = {0: list(range(20_000)), 1: [3, 4], 2: [4, 5]}
    cooccurrences_df = find_cooccurrences(
        create_memberships_df(spark, baskets), min_shared=2
    )
    assert collect_sorted_rows(cooccurrences_df) == [
        (0, 3, 4),
        (0, 4, 5),
        (1, 3, 4),
        (2, 4, 5),
    ]


@pytest.mark.parametrize("crowded", [3, 100])
def test_finds_all_frequent_itemsets(spark, baskets, crowded):
    counts = Counter(
        itemset
        for members in baskets.values()
        for size in range(2, 10)
        for itemset in combinations(members, size)
    )
    expected = sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 4
    )
    assert max(len(itemset) for itemset, _ in expected) >= 4
    assert (
        collect_sorted_rows(
            find_frequent_itemsets(create_memberships_df(spark, baskets), 4, crowded)
        )
        == expected
    )


def test_community_detection_separates_loosely_connected_groups(spark):
    left, right = list(range(6)), list(range(10, 16))
    baskets = dict(enumerate([left] * 5 + [right] * 5 + [[5, 10], [99]]))
    expected = [
        (m, 25 + (m in (5, 10)), min(group)) for group in (left, right) for m in group
    ]
    assert collect_sorted_rows(
        detect_communities(create_memberships_df(spark, baskets))
    ) == [*expected, (99, 0, 99)]


def test_disconnected_groups_never_share_a_community(spark):
    groups = {n: list(range(10 * n, 10 * n + 2 + n % 4)) for n in range(300)}
    groups[300] = list(range(10_000, 30_000))
    expected = [
        (member, len(group) - 1, group[0])
        for group in groups.values()
        for member in group
    ]
    assert (
        collect_sorted_rows(detect_communities(create_memberships_df(spark, groups)))
        == expected
    )


@pytest.mark.parametrize("n_rows", [0, 300, 30_000])
def test_running_aggregates_by_number_match_window_function(
    spark, without_broadcasts, uncoalesced, n_rows
):
    group_col = when(col("id") % 3 == 0, -1).otherwise(col("id") % 100)
    df = spark.range(n_rows).withColumn("group", group_col)
    result_df = ordering.add_running_aggregates_by_number(
        df, ["group"], ["id"], before=ordering.sum_before("id")
    )
    expected_df = df.selectExpr(
        "*", "sum(id) OVER (PARTITION BY `group` ORDER BY id) - id"
    )
    assert collect_sorted_rows(
        result_df.select("id", "group", "before")
    ) == collect_sorted_rows(expected_df)
    result_pdf = result_df.withColumn("task", spark_partition_id()).toPandas()
    assert (result_pdf.groupby(["group", "task"]).size() < 3000).all()
