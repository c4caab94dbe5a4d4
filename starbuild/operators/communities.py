"""Detect communities by label propagation, without building the member co-occurrence graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    inline_outer,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starbuild.functions.numbers import sum_or_zero
from starbuild.operators.baskets import LARGE_BASKET_THRESHOLD
from starbuild.operators.ordering import add_ordered_row_numbers, top_rows
from starbuild.operators.skew import IterativeSkewJoin, get_rows_per_salt, skew_join
from starbuild.session import will_broadcast
from starbuild.workspace import IterationState, materialize, scratch

# How many of a basket's most frequent labels are candidates for its members in each iteration.
MAX_CANDIDATE_LABELS = 16

# Synchronous updates can make two neighbours swap labels forever, so one in five members skips.
_SKIP_UPDATE_ONE_IN = 5

# Messages aggregated per task. A message is one membership plus its basket's candidate labels.
_MESSAGES_PER_TASK = 100_000


def detect_communities(
    memberships: DataFrame,
    min_gain: float = 0.01,
    crowded: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return (member, degree, community) from distinct (basket, member) rows.

    Two members have one edge for every basket that contains both. Each starts with a unique label
    and repeatedly adopts the candidate label with the highest modularity gain (Barber and Clark,
    2009), until an iteration's relative gain is at most `min_gain`. Labels only propagate along
    edges, so a community lies within one connected component. Edge counts per label are sums of
    the label counts of a member's baskets, so an iteration produces a bounded number of rows per
    membership, regardless of basket size. Baskets of more than `crowded` members are aggregated
    across tasks, which does not affect the result.

    A community is identified by its smallest member; an isolated member forms a singleton.
    """
    spark = memberships.sparkSession
    iteration_state = IterationState(spark)
    sized_memberships = materialize(
        skew_join(memberships, memberships.groupBy("basket").count(), ["basket"])
    )
    state = iteration_state.replace(
        _assign_member_ids(sized_memberships).withColumn("label", col("id"))
    )
    basket_members = skew_join(
        sized_memberships, state.select("member", "id"), ["member"]
    )
    basket_members = materialize(
        basket_members.select("basket", "id", (col("count") > crowded).alias("crowded"))
    )
    n_memberships, has_large_baskets = basket_members.agg(
        F.count("*"), bool_or("crowded")
    ).first()
    n_tasks = max(
        spark.sparkContext.defaultParallelism, n_memberships // _MESSAGES_PER_TASK
    )
    total = float(state.agg(sum_or_zero("degree")).first()[0])
    modularity = float("-inf")
    with IterativeSkewJoin(basket_members, ["id"]) as member_join:
        for iteration in count() if total else ():
            with scratch(spark):
                member_labels = materialize(_select_member_labels(state))
                labelled = member_join.join(member_labels)
                messages = _build_label_messages(
                    labelled.filter(~col("crowded")).drop("crowded")
                )
                if has_large_baskets:
                    large_memberships = labelled.filter("crowded").drop("crowded")
                    messages = messages.unionByName(
                        _build_large_basket_messages(large_memberships)
                    )
                candidates = _score_candidate_labels(
                    state, _links(messages, member_labels, total, n_tasks), total
                )
                state = iteration_state.replace(
                    _select_best_labels(candidates, iteration)
                )
            previous_modularity, modularity = (
                modularity,
                state.agg(F.sum("held")).first()[0] / total,
            )
            if modularity - previous_modularity <= min_gain * abs(modularity):
                break
    community_ids = state.groupBy("label").agg(F.min("member").alias("community"))
    return skew_join(state, community_ids, ["label"]).select(
        "member", "degree", "community"
    )


def _assign_member_ids(sized_memberships: DataFrame) -> DataFrame:
    """Return each member's degree, a compact `id` in hash order, and its number of salt buckets."""
    n_salts = ceil(
        F.count("*") / get_rows_per_salt(sized_memberships.sparkSession)
    ).alias("n_salts")
    members = sized_memberships.groupBy("member").agg(
        F.sum(col("count") - 1).alias("degree"), n_salts
    )
    members = add_ordered_row_numbers(
        members.withColumn("lot", xxhash64("member")), ["lot"], "id"
    )
    id_type = "int" if members.count() < 2**31 else "bigint"
    return members.withColumn("id", col("id").cast(id_type)).drop("lot")


def _labels(state: DataFrame) -> DataFrame:
    labels = state.groupBy(col("label").alias("offer"))
    return labels.agg(
        F.sum("degree").alias("label_degree"), F.count("*").alias("n_members")
    )


def _select_member_labels(state: DataFrame) -> DataFrame:
    """Return each member's id, degree, salt count and label, with the label's total degree."""
    degrees = _labels(state).select(col("offer").alias("label"), "label_degree")
    return skew_join(
        state.select("id", "degree", "n_salts", "label"), degrees, ["label"]
    )


def _candidate_struct(tally: Column | DataFrame) -> Column:
    """Build a candidate label struct that sorts the most frequent labels first."""
    label = tally["label"].alias("label")
    degree = tally["label_degree"].alias("label_degree")
    return struct((-tally["count"]).alias("minus_count"), label, degree)


def _candidate_arrays() -> list[Column]:
    """Return one array per candidate field, which is much smaller than an array of structs."""
    fields = ("minus_count", "label", "label_degree")
    return [col("proposals")[field].alias(f"{field}s") for field in fields]


def _build_label_messages(labelled: DataFrame) -> DataFrame:
    """Add the `count` of each member's label in the basket, and the basket's candidate labels."""

    def with_label_count(member: Column) -> Column:
        same_label = F.filter("voters", lambda other: other["label"] == member["label"])
        return member.withField("count", size(same_label))

    members = collect_list(struct(*labelled.drop("basket").columns)).alias("voters")
    baskets = labelled.groupBy("basket").agg(members)
    baskets = baskets.select(
        "basket", transform("voters", with_label_count).alias("tallies")
    )
    ranked = sort_array(array_distinct(transform("tallies", _candidate_struct)))
    baskets = baskets.withColumn("proposals", F.slice(ranked, 1, MAX_CANDIDATE_LABELS))
    baskets = baskets.select("basket", "tallies", *_candidate_arrays())
    # inline_outer stops Spark from recomputing `tallies` to filter out empty arrays.
    return baskets.select("*", inline_outer("tallies")).drop("tallies")


def _build_large_basket_messages(labelled: DataFrame) -> DataFrame:
    """Build messages like `_build_label_messages` for baskets too large to collect into one row."""
    keys = ["basket", "label", "label_degree"]
    label_counts = materialize(labelled.groupBy(*keys).count())
    top_labels = top_rows(
        label_counts, ["basket"], [desc("count"), "label"], MAX_CANDIDATE_LABELS
    )
    baskets = top_labels.groupBy("basket").agg(
        collect_list(_candidate_struct(top_labels)).alias("proposals")
    )
    baskets = materialize(baskets.select("basket", *_candidate_arrays()))
    return skew_join(
        skew_join(labelled, label_counts, keys),
        baskets,
        ["basket"],
        sample_from=labelled,
    )


def _shuffle_and_explode_messages(
    ballots: DataFrame, voters: DataFrame, n_tasks: int
) -> DataFrame:
    """Repartition messages by member and salt, then explode to a row per candidate (`offer`)."""

    def explode_candidates(df: DataFrame) -> DataFrame:
        # Index -1 represents the member's current label.
        df = df.withColumn("place", explode(sequence(lit(-1), size("labels") - 1)))
        return df.withColumn("offer", coalesce(get("labels", "place"), "label"))

    salted = ballots.withColumn("salt", pmod(xxhash64("basket"), "n_salts")).drop(
        "basket"
    )
    if not will_broadcast(voters):
        exploded = explode_candidates(salted.repartition(n_tasks, "id", "salt"))
        return exploded.withColumn("offer_degree", get("label_degrees", "place"))
    # Reduce shuffle size by dropping the columns that a broadcast join can restore.
    projected = salted.select("id", "salt", "count", "labels", "minus_counts")
    exploded = explode_candidates(
        projected.repartition(n_tasks, "id", "salt").join(broadcast(voters), "id")
    )
    degrees = (
        voters.select("label", "label_degree").distinct().toDF("offer", "offer_degree")
    )
    return exploded.join(broadcast(degrees), "offer")


def _links(
    ballots: DataFrame, voters: DataFrame, total: float, n_tasks: int
) -> DataFrame:
    """Return (id, offer, links) for each member's current label and at least its best candidate.

    A task that has all of a member's messages emits only the best candidate. For a salted member,
    the partial edge counts are summed across its tasks.
    """
    exploded = _shuffle_and_explode_messages(ballots, voters, n_tasks)
    is_current = col("place") < 0
    # A basket's label count includes the member itself, so subtract one to exclude the self-loop.
    edge_count = when(is_current, col("count") - 1).otherwise(
        -get("minus_counts", "place")
    )
    expected_edges = col("degree") * (col("offer_degree") / total)
    candidates = exploded.filter(is_current | (col("offer") != col("label"))).groupBy(
        "id", "salt", "offer"
    )
    candidates = candidates.agg(
        F.sum(edge_count).alias("links"),
        (F.sum(edge_count) - F.max(expected_edges)).alias("surplus"),
        F.max(when(is_current | (col("n_salts") > 1), col("offer"))).alias("exempt"),
    )
    top_candidates = top_rows(
        candidates, ["id", "salt", "exempt"], [desc("surplus"), desc("offer")], 1
    )
    return top_candidates.groupBy("id", "offer").agg(F.sum("links").alias("links"))


def _score_candidate_labels(
    state: DataFrame, edge_counts: DataFrame, total: float
) -> DataFrame:
    """Score current and candidate labels by observed minus expected edges (`surplus`)."""
    current_labels = state.select(col("label").alias("offer"))
    candidates = skew_join(
        edge_counts.join(state, "id"),
        _labels(state),
        ["offer"],
        sample_from=current_labels,
    )
    candidates = candidates.withColumn("is_own", col("offer") == col("label"))
    others_degree = col("label_degree") - when(col("is_own"), col("degree")).otherwise(
        0
    )
    return candidates.withColumn(
        "surplus", col("links") - col("degree") * (others_degree / total)
    )


def _select_best_labels(candidates: DataFrame, iteration: int) -> DataFrame:
    """Return each member's next label and the score of its previous label (`held`)."""
    member_columns = ("member", "id", "degree", "n_salts")
    best_candidates = candidates.groupBy(*member_columns, "label").agg(
        F.max(struct("surplus", "is_own", "offer", "n_members")).alias("best"),
        F.max(when(col("is_own"), col("surplus"))).alias("held"),
        bool_or(col("is_own") & (col("n_members") == 1)).alias("is_alone"),
    )
    random_skip = (
        pmod(xxhash64("member", lit(iteration)), lit(_SKIP_UPDATE_ONE_IN)) == 0
    )
    # Singletons need no random skip: between two of them, only the lower label is updated.
    singleton_skip = (col("best.n_members") == 1) & (col("best.offer") < col("label"))
    skip_update = when(col("is_alone"), singleton_skip).otherwise(random_skip)
    label = when(skip_update, col("label")).otherwise(col("best.offer"))
    return best_candidates.select(*member_columns, label.alias("label"), "held")
