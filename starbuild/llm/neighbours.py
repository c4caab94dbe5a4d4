"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Index cells are concatenated and split into equal-sized shards, so a large cell spans several
shards. Each query traverses the cells once and is routed to the shards containing its nearest
cells, where their entries are reranked. Only the codebooks and per-cell counts are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from starbuild.llm import corpus
from starbuild.llm.arrays import (
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    places,
    run_length_encode,
)
from starbuild.llm.multi_index import Codebooks
from starbuild.operators.ordering import top_rows
from starbuild.operators.skew import skew_join
from starbuild.session import repartition_small_input, get_shuffle_parallelism
from starbuild.workspace import materialize

# Size of the codebook training sample, in total vector components (rows times dimensions).
SAMPLE_COMPONENTS = 2_000_000
MAX_CENTROIDS = 512
ROWS_PER_CELL = 16

# Shards shrink from SHARD_ROWS towards _MIN_SHARD_ROWS only as needed to give every core a shard.
SHARD_ROWS = 8192
_MIN_SHARD_ROWS = 1024
QUERIES_PER_BLOCK = 8192
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.97

_QUERY_BATCH_SIZE = 256
_PROBES_SCHEMA = "shard long, query_id long, query array<double>, cells array<long>"
_RESULTS_SCHEMA = "query_id long, vec_id long, score double, cell long"


@dataclass(frozen=True)
class ShardLayout:
    """Mapping from each cell to the shards that store its entries."""

    codebooks: Codebooks
    width: int
    cell_sizes: np.ndarray
    shard_rows: int

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.cell_sizes)

    def shards(self, cells: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return each entry's shard, using its salt to pick a position within its cell."""
        return (self.offsets[cells] + salts % self.cell_sizes[cells]) // self.shard_rows

    def nearest_cells(self, query: np.ndarray, n_entries: int) -> np.ndarray:
        """Return non-empty cells in traversal order, stopping once they cover `n_entries` entries."""
        visited = []
        for cell in self.codebooks.traverse(query):
            if size := self.cell_sizes.item(cell):
                visited.append(cell)
                n_entries -= size
                if n_entries <= 0:
                    break
        return np.array(visited, dtype=np.int64)


@dataclass(frozen=True)
class VectorIndex:
    """Materialized (vec_id, vector, cell) entries for all vectors, with their shard layout."""

    entries: DataFrame
    layout: ShardLayout

    def __len__(self) -> int:
        return int(self.layout.offsets[-1])

    def search(self, queries: DataFrame, k: int, n_entries: int) -> DataFrame:
        """Return the top `k` of at least `n_entries` candidates for each (vec_id, vector) query."""
        layout, width = self.layout, self.layout.width
        route_queries = partial(_route_queries, layout, max(n_entries, k + 1))
        probes = repartition_small_input(queries.select("vec_id", "vector")).mapInArrow(
            route_queries, _PROBES_SCHEMA
        )
        probes = materialize(probes)
        # Replicate each shard once per block of queries that probe it. Unprobed shards are skipped.
        n_blocks = ceil(count("*") / QUERIES_PER_BLOCK).alias("n_blocks")
        block_counts = materialize(probes.groupBy("shard").agg(n_blocks))
        query_block = pmod(xxhash64("query_id"), "n_blocks")
        all_blocks = explode(sequence(lit(0), col("n_blocks") - 1))
        shard_udf = arrow_udf(
            lambda *columns: pa.array(layout.shards(*map(np.asarray, columns))), "long"
        )
        entries = self.entries.withColumn(
            "shard", shard_udf("cell", xxhash64("vec_id"))
        )
        entries = entries.join(block_counts, "shard").withColumn("block", all_blocks)
        probes = skew_join(probes, block_counts, ["shard"]).withColumn(
            "block", query_block
        )
        task_key = struct("shard", "block")
        grouped_probes = probes.select(
            task_key.alias("task"), "query_id", "query", "cells"
        ).groupBy("task")
        grouped_entries = entries.select(
            task_key.alias("task"), "vec_id", "vector", "cell"
        ).groupBy("task")
        cogrouped = grouped_probes.cogroup(grouped_entries)
        candidates = cogrouped.applyInArrow(
            lambda left, right: _rerank(left, right, width, k), _RESULTS_SCHEMA
        )
        return top_rows(candidates, ["query_id"], [desc("score"), "vec_id"], k)

    def entries_for_recall(self, queries: DataFrame, k: int, recall: float) -> int:
        """Estimate how many entries a search must rerank to reach the target recall.

        Calibrated against an exhaustive search for at most `CALIBRATION_QUERIES` queries, so
        well-clustered vectors get a short candidate list and evenly distributed ones a long one.
        """
        sample = materialize(
            corpus.bounded_sample(queries, "vec_id", CALIBRATION_QUERIES)
        )
        ground_truth = self.search(sample, k, len(self)).groupBy(
            col("query_id").alias("vec_id")
        )
        calibration = (
            ground_truth.agg(collect_list("cell").alias("cells"))
            .join(sample, "vec_id")
            .toArrow()
        )
        depths = []
        cell_depths = np.zeros(self.layout.codebooks.n_cells, np.int64)
        for query, cells in zip(
            _to_padded_matrix(calibration["vector"], self.layout.width),
            calibration["cells"],
        ):
            visited = self.layout.nearest_cells(query, len(self))
            cell_depths[visited] = (
                lengths_to_offsets(self.layout.cell_sizes[visited])[:-1] + 1
            )
            depths += cell_depths[cells.as_py()].tolist()
        return int(np.quantile(depths or [1], recall, method="higher"))


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Filter and deduplicate (vec_id, embedding) rows into double-precision (vec_id, vector) rows."""
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    is_zero = forall("vector", lambda x: x == 0)
    vectors = vectors.where(col("vec_id").isNotNull() & is_finite & ~is_zero)
    return corpus.deduplicate_by_key(vectors, "vec_id", "vector")


def build_index(
    vectors: DataFrame,
    shard_rows: int = SHARD_ROWS,
    sample_components: int = SAMPLE_COMPONENTS,
) -> VectorIndex:
    """Fit the codebooks on a bounded sample and assign every vector to its cell.

    Expects the output of `get_valid_vectors`.
    """
    spark = vectors.sparkSession
    n_rows, max_dim = vectors.agg(count("*"), F.max(F.size("vector"))).first()
    width = max_dim + max_dim % 2 if n_rows else 2
    sample = corpus.bounded_sample(
        vectors, "vec_id", max(1, sample_components // width)
    )
    sample = _to_padded_matrix(sample.toArrow()["vector"], width)
    n_centroids = min(isqrt(n_rows // ROWS_PER_CELL) + 1, MAX_CENTROIDS)
    codebooks = Codebooks.fit(sample if n_rows else np.zeros((1, width)), n_centroids)
    cell_udf = arrow_udf(
        lambda batch: pa.array(codebooks.cells(_to_padded_matrix(batch, width))), "long"
    )
    entries = materialize(vectors.withColumn("cell", cell_udf("vector")))
    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.n_cells, int)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    shard_rows = min(
        shard_rows, max(_MIN_SHARD_ROWS, -(-n_rows // get_shuffle_parallelism(spark)))
    )
    return VectorIndex(entries, ShardLayout(codebooks, width, cell_sizes, shard_rows))


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate top `k` by inner product.

    Both inputs have (vec_id, embedding) rows, and a query never matches the row with its own id.
    Scores are exact, in double precision, and ties go to the smaller id. If a query has fewer than
    `k` candidates, all of them are returned.

    Rows with a null id are excluded, as are vectors that are null, all zero, or contain null or
    non-finite components. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    greatest vector. Empty input returns no rows, and other columns are ignored.
    """
    index = build_index(get_valid_vectors(embeddings), shard_rows)
    queries = materialize(get_valid_vectors(queries))
    neighbours = index.search(queries, k, index.entries_for_recall(queries, k, recall))
    return neighbours.select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose `vec_id` is a multiple of 20."""
    embeddings = corpus.table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 20 == 0), k=20
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to `width`.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    values, lengths = flatten_list_array(vectors)
    if np.all(lengths == width):
        return values.reshape(-1, width)
    matrix = np.zeros((len(lengths), max(width, lengths.max())))
    matrix[np.repeat(np.arange(len(lengths)), lengths), places(lengths)] = values
    return matrix[:, :width]


def _route_queries(
    layout: ShardLayout, n_entries: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each query, emit one probe row per shard containing any of its nearest cells."""
    for batch in batches:
        for query_id, query in zip(
            batch["vec_id"], _to_padded_matrix(batch["vector"], layout.width)
        ):
            cells = np.sort(layout.nearest_cells(query, n_entries))
            first_shards = layout.shards(cells, 0)
            last_shards = layout.shards(cells, -1)
            shards_per_cell = last_shards - first_shards + 1
            shards, n_cells = run_length_encode(
                np.repeat(first_shards, shards_per_cell) + places(shards_per_cell)
            )
            yield pa.record_batch(
                {
                    "shard": shards,
                    "query_id": pa.repeat(query_id, len(shards)),
                    "query": to_list_array(
                        np.tile(query, len(shards)), [len(query)] * len(shards)
                    ),
                    "cells": to_list_array(np.repeat(cells, shards_per_cell), n_cells),
                }
            )


def _rerank(probes: pa.Table, entries: pa.Table, width: int, k: int) -> pa.Table:
    """Return each query's top `k` entries from the cells it probes in one shard."""
    entries = entries.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
    vectors = _to_padded_matrix(entries["vector"], width)
    # Among duplicate vectors only the k lowest ids can rank. Keep one extra in case of a self-match.
    vector_bytes = pd.Series([vector.tobytes() for vector in vectors], dtype=object)
    is_eligible = vector_bytes.groupby(vector_bytes).cumcount().to_numpy() <= k
    vectors = vectors[is_eligible]
    ids = entries["vec_id"].to_numpy()[is_eligible]
    cells = entries["cell"].to_numpy()[is_eligible]
    results = []
    max_abs_value = np.abs(vectors).max(initial=0)
    for start in range(0, max(len(probes), 1), _QUERY_BATCH_SIZE):
        batch = probes.slice(start, _QUERY_BATCH_SIZE)
        query_ids, queries = batch["query_id"].to_numpy(), _to_padded_matrix(
            batch["query"], width
        )
        products = _compute_cell_inner_products(queries, batch["cells"], vectors, cells)
        products[query_ids[:, None] == ids] = -np.inf
        query_idx, entry_idx = _select_top_k_candidates(
            products, k, np.abs(queries).sum(axis=1) * max_abs_value
        )
        # Sum in a fixed order so that scores do not depend on the batch shape.
        scores = sum(
            queries[query_idx, dim] * vectors[entry_idx, dim] for dim in range(width)
        )
        top_idx = np.lexsort((ids[entry_idx], -scores, query_idx))[
            places(np.bincount(query_idx)) < k
        ]
        columns = [
            query_ids[query_idx[top_idx]],
            ids[entry_idx[top_idx]],
            scores[top_idx],
            cells[entry_idx[top_idx]],
        ]
        results.append(pa.table(columns, names=["query_id", "vec_id", "score", "cell"]))
    return pa.concat_tables(results)


def _compute_cell_inner_products(
    queries: np.ndarray,
    query_cells: pa.ChunkedArray,
    vectors: np.ndarray,
    cells: np.ndarray,
) -> np.ndarray:
    """Compute each query's inner products with the entries in its probed cells; -inf elsewhere."""
    probed_cells, cells_per_query = flatten_list_array(query_cells)
    order = np.argsort(probed_cells)
    distinct_cells, queries_per_cell = run_length_encode(probed_cells[order])
    query_rows_by_cell = np.split(
        np.repeat(np.arange(len(queries)), cells_per_query)[order],
        np.cumsum(queries_per_cell),
    )
    starts = np.searchsorted(cells, distinct_cells)
    ends = np.searchsorted(cells, distinct_cells, side="right")
    products = np.full((len(queries), len(vectors)), -np.inf)
    for rows, start, end in zip(query_rows_by_cell, starts, ends):
        products[rows, start:end] = queries[rows] @ vectors[start:end].T
    return products


def _select_top_k_candidates(
    products: np.ndarray, k: int, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's `k` largest products, plus any within rounding tolerance."""
    thresholds = np.full(len(products), -np.inf)
    if products.shape[1] > k:
        thresholds = np.partition(products, -k, axis=1)[:, -k] - 1e-12 * scales
    return np.nonzero((products >= thresholds[:, None]) & (products > -np.inf))
