"""Mix sources to target weights by allocating token budgets over a domain/language/source tree."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat_ws,
    create_map,
    expr,
    lag,
    least,
    lit,
    posexplode,
    regexp_count,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from starbuild.llm import corpus
from starbuild.llm.texts import WORD_PATTERN
from starbuild.operators.ordering import add_running_aggregates_by_order, sum_before
from starbuild.operators.skew import skew_join
from starbuild.workspace import materialize

LEVELS = ("domain", "lang", "source")

# Node name used for a null language or source.
UNKNOWN = "unknown"


@dataclass(frozen=True)
class MixConfig:
    """The target size and composition of a data mix.

    Attributes:
        domains: the domain of each source. Unlisted sources belong to `default_domain`.
        weights: each node's weight relative to its siblings, keyed by path: `web`, `web/en` or
            `web/en/news`. Unlisted nodes default to 1, and nodes with weight 0 are excluded.
        tokens: the total token budget. Defaults to the size of the corpus.
        max_epochs: the maximum number of times a document may be used.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    weights: Mapping[str, float] = field(default_factory=dict)
    tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if min([0, self.tokens or 0, self.max_epochs - 1, *self.weights.values()]) < 0:
            raise ValueError(
                "weights and tokens cannot be negative, and a mix needs an epoch"
            )


# 50% web text. Within each domain, English has three times the weight of any other language.
DEFAULT_MIX_CONFIG = MixConfig(
    domains={
        **dict.fromkeys(["src1", "src2", "src3", "src4", "src5"], "wiki"),
        **dict.fromkeys(["src6", "src7", "src8"], "books"),
    },
    weights={"web": 5, "wiki": 3, "books": 2, "web/en": 3, "wiki/en": 3, "books/en": 3},
)


def mix_sources(
    docs: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Sample rows for the mix, adding `domain`, `n_tokens` and a zero-based `epoch` column.

    Each leaf iterates over its documents in a different seeded order per epoch and selects those
    that start within its budget, so it exceeds the budget by less than one document. Only document
    sizes are sorted; the texts are filtered in place.

    `tokens` is a row's token count and defaults to the word count of its full `text`. Rows with a
    zero or null count, such as null and blank texts, use no budget and are excluded. A null `lang`
    or `source` maps to the `unknown` node. Rows in one leaf with the same or a null `doc_id` are
    each counted, and are selected or dropped together. Empty input returns no rows. The three added
    columns overwrite existing columns of the same name.
    """
    token_count = (
        regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens
    ).cast("long")
    lang, source = (
        coalesce(col(name).cast("string"), lit(UNKNOWN)) for name in LEVELS[1:]
    )
    domain = _look_up(config.domains, source, config.default_domain)
    nested_docs = corpus.nest_row(
        docs,
        domain=domain,
        lang=lang,
        source=source,
        id=col("doc_id"),
        n_tokens=token_count,
    )
    doc_sizes = materialize(nested_docs.drop("row")).filter(col("n_tokens") > 0)
    leaves = doc_sizes.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("available"))
    cutoffs = materialize(
        _compute_epoch_cutoffs(
            doc_sizes, materialize(allocate_budgets(leaves, config)), config.seed
        )
    )

    joined_docs = skew_join(nested_docs, cutoffs, LEVELS, sample_from=doc_sizes)
    in_partial_epoch = coalesce(
        struct(_sampling_key(config.seed), "id") <= col("last"), lit(False)
    )
    n_epochs = when(
        col("n_tokens") > 0, col("whole_epochs") + in_partial_epoch.cast("int")
    )
    epoch = posexplode(array_repeat(lit(0), n_epochs)).alias("epoch", "filler")
    return corpus.unnest_row(
        joined_docs.select("*", epoch), "domain", "n_tokens", "epoch"
    )


def allocate_budgets(leaves: DataFrame, config: MixConfig) -> DataFrame:
    """Add a token `budget` to every (domain, lang, source, available) leaf.

    Each node splits its budget among its children by weight. A node's shortfall is redistributed to
    its siblings first, and to an ancestor's siblings only once those are at capacity. Budgets sum
    to the configured token count, capped by the tokens available within `max_epochs`.
    """
    weights = {
        f"{level}_weight": _look_up(
            config.weights, concat_ws("/", *LEVELS[: depth + 1]), 1.0
        )
        for depth, level in enumerate(LEVELS)
    }
    capacity = when(
        least(*weights) > 0, col("available") * config.max_epochs
    ).otherwise(0)
    leaves = materialize(leaves.withColumns(weights).withColumn("capacity", capacity))
    total_tokens = config.tokens
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("available")).first()[0] or 0

    budgets = None
    for depth, weight_col in enumerate(weights):
        parent_cols = list(LEVELS[:depth])
        path_cols = LEVELS[: depth + 1]
        nodes = leaves.groupBy(*path_cols, col(weight_col).alias("weight"))
        nodes = nodes.agg(F.sum("capacity").alias("capacity")).filter(
            col("capacity") > 0
        )
        nodes = (
            nodes.join(budgets, parent_cols)
            if parent_cols
            else nodes.withColumn("budget", lit(total_tokens))
        )
        budgets = _split_parent_budget(nodes, parent_cols, path_cols[-1])
    leaf_budgets = leaves.join(budgets, list(LEVELS), "left")
    return leaf_budgets.select(
        *LEVELS, "available", coalesce("budget", lit(0)).alias("budget")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight the corpus by domain and language, targeting the same total word count."""
    return mix_sources(corpus.documents(spark, data_dir), DEFAULT_MIX_CONFIG)


def _look_up(mapping: Mapping, key: Column, default: object) -> Column:
    if not mapping:
        return lit(default)
    map_col = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(try_element_at(map_col, key), lit(default))


def _split_parent_budget(
    nodes: DataFrame, parent_cols: list[str], node_col: str
) -> DataFrame:
    """Replace the parent's `budget` on each node with that node's share, using water-filling."""
    sibling_window = Window.partitionBy(*parent_cols)
    ordered_window = sibling_window.orderBy(col("capacity") / col("weight"), node_col)
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    capacity = col("capacity")
    weight = col("weight")
    is_full = col("is_full")

    # A node is full if its share of the budget left by more constrained siblings reaches capacity.
    remaining_budget = col("budget") - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(sibling_window) - F.sum(weight).over(running_window) + weight
    )
    nodes = nodes.withColumn(
        "is_full", capacity * remaining_weight <= remaining_budget * weight
    )

    # Split the remainder among the other nodes. Rounding running totals keeps the sum exact.
    shared_budget = col("budget") - F.sum(when(is_full, capacity).otherwise(0)).over(
        sibling_window
    )
    nodes = nodes.withColumn(
        "reach", F.sum(when(~is_full, weight)).over(running_window)
    )
    running_budget = F.round(
        shared_budget * (col("reach") / F.max("reach").over(sibling_window))
    ).cast("long")
    nodes = nodes.withColumn("reached", coalesce(running_budget, lit(0)))
    allocation = least(
        col("reached") - lag("reached", default=0).over(ordered_window), capacity
    )
    return nodes.select(
        *parent_cols,
        node_col,
        when(is_full, capacity).otherwise(allocation).alias("budget"),
    )


def _sampling_key(seed: int) -> Column:
    """Return a document's seeded sort key for its leaf's final, partial epoch."""
    return xxhash64(lit(seed), "whole_epochs", "id").alias("draw")


def _compute_epoch_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Compute each leaf's `whole_epochs` and the `last` (draw, id) in its partial epoch."""
    epochs = budgets.select(
        *LEVELS,
        expr("budget div available").cast("int").alias("whole_epochs"),
        (col("budget") % col("available")).alias("remainder"),
    )
    candidates = skew_join(doc_sizes, epochs.filter(col("remainder") > 0), LEVELS)
    candidates = candidates.select(
        *LEVELS, _sampling_key(seed), "id", "n_tokens", "remainder"
    )
    running_totals = add_running_aggregates_by_order(
        candidates, LEVELS, ["draw", "id"], before=sum_before("n_tokens")
    )
    selected = running_totals.filter(col("before") < col("remainder"))
    cutoffs = selected.groupBy(*LEVELS).agg(F.max(struct("draw", "id")).alias("last"))
    return epochs.drop("remainder").join(cutoffs, list(LEVELS), "left")
