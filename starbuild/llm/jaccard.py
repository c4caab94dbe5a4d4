"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

`shingles` finds the tokens that documents share, `prefixes` builds signatures from single tokens
and token combinations, and `verification` checks the candidate pairs that share a signature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, when

from starbuild.llm import corpus
from starbuild.llm.prefixes import CLASS_STARTS, min_required_overlap, signatures
from starbuild.llm.shingles import (
    TOKENS_PER_TASK,
    compute_num_partitions,
    partition_for_doc,
    build_shared_postings,
    summarise_sets,
    unpack_postings,
)
from starbuild.llm.verification import TILE_TOKENS, find_all_links, find_spanning_links
from starbuild.operators.components import connected_components
from starbuild.operators.skew import skew_join
from starbuild.workspace import materialize

_SET_FINGERPRINT_COLUMNS = ["n_shingles", "print_a", "print_b"]
_SETS_SCHEMA = (
    "doc_id long, size long, rarity float, tokens array<long>, signatures array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`words`) and minimum Jaccard similarity (`percent`) for documents to match.

    The remaining fields control how work is partitioned and do not affect the result.
    """

    words: int = 5
    percent: int = 80
    class_starts: tuple[int, ...] = CLASS_STARTS
    tokens_per_task: int = TOKENS_PER_TASK
    tile_tokens: int = TILE_TOKENS

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage lies from 1 to 100"
            )


class JaccardJoin:
    """Similarity self-join of (doc_id, text) rows. The constructor eagerly materializes signatures.

    Documents with identical shingle sets form an equivalence class, represented by its smallest ID.

    Text is split on ASCII whitespace and only A-Z are lowercased. Text shorter than a shingle
    yields one shingle. Null or blank text yields none and matches nothing. Long text is not
    truncated, and the similarity threshold is inclusive. Rows are deduplicated by ID, keeping the
    lexicographically greatest text; rows with a null ID get a null class and component. Empty input
    produces empty output, and other columns are ignored.
    """

    def __init__(
        self, docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ):
        self._spark = docs_df.sparkSession
        self._similarity = similarity
        docs_df = docs_df.select(col("doc_id").cast("long"), "text")
        docs_df = corpus.deduplicate_by_key(docs_df, "doc_id", "text")
        self._summaries = summaries_df = materialize(
            summarise_sets(docs_df, similarity.words)
        )
        valid_df = summaries_df.filter(
            (col("n_shingles") > 0) & col("doc_id").isNotNull()
        )
        self._classes = materialize(
            valid_df.groupBy(*_SET_FINGERPRINT_COLUMNS).agg(
                F.min("doc_id").alias("node")
            )
        )
        with corpus.shuffle_cleanup(self._spark):
            self._sets = materialize(
                _build_candidate_sets(docs_df, summaries_df, self._classes, similarity)
            )

    def pairs(self) -> DataFrame:
        """Return (doc_id, other_id, similarity) for each matching class pair, smaller ID first."""
        return find_all_links(
            self._sets, self._similarity.percent, self._similarity.tile_tokens
        )

    def link_counts(self) -> DataFrame:
        """Return each document's `class_id` and `n_links`, the count of other documents it matches.

        Exact duplicates are counted without generating pairs, but matches between classes are
        enumerated. Rows with no words or a null ID have no matches.
        """
        valid_df = self._summaries.filter(
            (col("n_shingles") > 0) & col("doc_id").isNotNull()
        )
        classes_df = valid_df.groupBy(*_SET_FINGERPRINT_COLUMNS)
        classes_df = classes_df.agg(
            F.min("doc_id").alias("node"), count("*").alias("n_members")
        )
        classes_df = materialize(classes_df)
        both_directions = stack(
            lit(2), "doc_id", "other_id", "other_id", "doc_id"
        ).alias("node", "other")
        edges_df = materialize(self.pairs()).select(both_directions)
        class_sizes_df = classes_df.select(col("node").alias("other"), "n_members")
        neighbours_by_node = skew_join(edges_df, class_sizes_df, ["other"]).groupBy(
            "node"
        )
        counts_df = classes_df.join(
            neighbours_by_node.agg(F.sum("n_members").alias("n_beyond")), "node", "left"
        )
        n_links = coalesce("n_members", lit(1)) - 1 + coalesce("n_beyond", lit(0))
        return self._members(counts_df).select(
            "doc_id", "class_id", n_links.alias("n_links")
        )

    def components(self) -> DataFrame:
        """Return each document's `n_shingles`, `component_id` and `class_id`.

        `component_id` is the smallest ID in the connected component. Only a spanning subset of
        pairs is needed, so the cost stays linear for large clusters of near-duplicates.
        """
        percent = self._similarity.percent
        tile_tokens = self._similarity.tile_tokens
        with corpus.shuffle_cleanup(self._spark):
            edges_df = find_spanning_links(self._sets, percent, tile_tokens)
            roots_df = connected_components(edges_df.drop("similarity"))
        members_df = self._members(self._classes.join(roots_df, "node", "left"))
        component_id = coalesce("root", "class_id").alias("component_id")
        return members_df.select("doc_id", "n_shingles", component_id, "class_id")

    def _members(self, classes_df: DataFrame) -> DataFrame:
        """Join each document to its `class_id` and class columns, which are null for a null ID."""
        docs_df = self._summaries.select("doc_id", *_SET_FINGERPRINT_COLUMNS)
        docs_df = docs_df.withColumn(
            "print_a", when(col("doc_id").isNotNull(), col("print_a"))
        )
        members_df = skew_join(docs_df, classes_df, _SET_FINGERPRINT_COLUMNS, "left")
        return members_df.withColumn("class_id", coalesce("node", "doc_id"))


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per connected component: the document with the smallest ID, with all columns.

    Rows with no words or a null ID match nothing and are kept.
    """
    components_df = JaccardJoin(docs_df, similarity).components()
    duplicates_df = components_df.filter(col("component_id") != col("doc_id")).select(
        "doc_id"
    )
    nested_df = corpus.nest_row(
        corpus.deduplicate_by_key(docs_df, "doc_id", "text"), doc_id=col("doc_id")
    )
    return nested_df.join(materialize(duplicates_df), "doc_id", "left_anti").select(
        "row.*"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 85 percent Jaccard similarity on four-word shingles."""
    similarity = SimilarityConfig(words=4, percent=85)
    return JaccardJoin(corpus.documents(spark, data_dir), similarity).components()


def _build_candidate_sets(
    docs_df: DataFrame,
    summaries_df: DataFrame,
    classes_df: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return one representative per equivalence class with enough shared tokens to have a match."""
    n_partitions = compute_num_partitions(summaries_df, similarity.tokens_per_task)
    postings_df = build_shared_postings(
        docs_df, summaries_df, similarity.words, n_partitions
    )
    partition_id = partition_for_doc(col("node"), n_partitions).cast("int")
    representatives_df = classes_df.select(
        partition_id.alias("part"), "node", "n_shingles"
    )
    cogrouped = postings_df.groupBy("part").cogroup(representatives_df.groupBy("part"))
    return cogrouped.applyInArrow(
        lambda left, right: _compute_signatures(left, right, similarity), _SETS_SCHEMA
    )


def _compute_signatures(
    postings: pa.Table, representatives: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    doc_ids, tokens, frequencies = unpack_postings(postings.to_batches())
    order = np.argsort(doc_ids)
    doc_ids = doc_ids[order]
    tokens = tokens[order]
    frequencies = frequencies[order]
    class_ids = representatives["node"].to_numpy()
    sizes = representatives["n_shingles"].to_numpy()
    starts = np.searchsorted(doc_ids, class_ids)
    ends = np.searchsorted(doc_ids, class_ids, side="right")
    candidates = np.flatnonzero(
        ends - starts >= min_required_overlap(sizes, similarity.percent)
    )
    rarities = []
    token_arrays = []
    signature_arrays = []
    for size, start, end in zip(
        sizes[candidates].tolist(), starts[candidates], ends[candidates]
    ):
        doc_postings = tokens[start:end], frequencies[start:end]
        doc_signatures = signatures(
            size, *doc_postings, similarity.percent, similarity.class_starts
        )
        # Rarity is the mean of 1 / frequency over all tokens; unshared tokens contribute 1.
        rarities.append(1 - np.sum(1 - 1 / doc_postings[1]) / size)
        token_arrays.append(doc_postings[0].view(np.int64))
        signature_arrays.append(doc_signatures.view(np.int64))
    list_columns = [
        pa.array(values, pa.list_(pa.int64()))
        for values in (token_arrays, signature_arrays)
    ]
    columns = [
        class_ids[candidates],
        sizes[candidates],
        np.array(rarities, np.float32),
        *list_columns,
    ]
    return pa.table(columns, names=["doc_id", "size", "rarity", "tokens", "signatures"])
