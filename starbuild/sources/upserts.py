"""A merge-on-read table with one current row per key, where upsert cost scales with batch size."""

from __future__ import annotations

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starbuild.schemas import INT, Layout
from starbuild.sources.journal import JournaledTable, Transform

# Compaction is not worthwhile with fewer deltas than this.
MIN_DELTAS_TO_COMPACT = 6


class UpsertTable:
    """A table that appends each reduced batch as a delta and applies `merge_fn` on read.

    Newer deltas are compacted into an older one once their total size reaches its size. Delta sizes
    therefore decrease geometrically, so read and write amplification are roughly logarithmic in
    the table size. `merge_fn` must be associative and commutative.
    """

    def __init__(
        self, spark: SparkSession, root: str, layout: Layout, merge_fn: Transform
    ):
        delta_layout = replace(layout.with_columns(delta=INT), partition_by=("delta",))
        self.deltas = JournaledTable(spark, root, delta_layout)
        self._columns = layout.columns
        self._combine = merge_fn

    def read(self) -> DataFrame:
        return self._combine(self.deltas.read()).select(*self._columns)

    def upsert(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Upsert `df`. Pass a `batch_id` if the merge is not idempotent, as with counts."""
        delta_df = self._combine(df).withColumn("delta", lit(self._fold()))
        self.deltas.append_once(batch_id or uuid4().hex, delta_df)

    def _fold(self) -> int:
        """Compact any eligible deltas and return the next delta ID."""
        delta_sizes = sorted(
            self.deltas.files().groupBy("delta").sum("bytes").collect()
        )
        for index, (base_delta, n_bytes) in enumerate(
            delta_sizes[: 1 - MIN_DELTAS_TO_COMPACT]
        ):
            newer_sizes = dict(delta_sizes[index + 1 :])
            if sum(newer_sizes.values()) >= n_bytes:
                compacted_df = self._combine(
                    self.deltas.read_partitions(zip([base_delta, *newer_sizes]))
                )
                compacted_df = compacted_df.withColumn("delta", lit(base_delta))
                self.deltas.rewrite_partitions(
                    compacted_df, emptied=list(zip(newer_sizes))
                )
                return base_delta + 1
        return delta_sizes[-1].delta + 1 if delta_sizes else 0
