"""Partition a corpus into shards of equal byte size using a k-d tree over its metadata.

Each shard covers a bounding box in metadata space, so readers that filter by language, source or
length range can skip most shards. The tree is built level by level, splitting all nodes of a level
in parallel. Neither the tree nor its rows are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    greatest,
    lit,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField

from starbuild.llm import corpus
from starbuild.operators.ordering import add_running_aggregates_by_order, sum_before
from starbuild.operators.skew import SaltingPlan, skew_join
from starbuild.workspace import IterationState, materialize, resolve_output_folder

TARGET_BYTES = 256 * 1024 * 1024
DIMENSIONS = ("lang", "source", "n_chars")

# A group larger than this fraction of a shard may be split if a median falls inside it.
_WHOLE_GROUP_SHARE = 0.02
_POINT_KEY_COLUMNS = ["group", "member"]


def text_bytes() -> Column:
    """Return the UTF-8 byte length of `text` plus one for a separator, or 1 for null text."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    target_bytes: int = TARGET_BYTES,
    n_shards: int | None = None,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Assign each row a 0-based `shard`, preserving its other columns.

    A node larger than the target is split at the `size`-weighted median of its widest dimension,
    measured relative to the whole corpus. For an odd number of leaves, the split point is shifted
    to keep them balanced. If `n_shards` is set, the target is the total size divided by `n_shards`.
    Otherwise, enough shards are used to keep their mean size within `target_bytes`.

    Rows in the same `group` (by default, identical texts) form a single point at their minimum
    metadata. A group is split, by `doc_id`, only if a median falls inside it and it is too large
    for either side. Ties in a dimension are broken by the other dimensions and then by group, so
    even a single-source corpus is split evenly. Nulls sort first, and null text has size 1. A very
    long text is never split, so it may leave other shards undersized or empty. Duplicate rows go to
    the same shard. Empty input returns no rows, and an existing `shard` column is replaced.
    """
    rows = corpus.nest_row(
        docs,
        id=xxhash64("doc_id"),
        group=xxhash64(col("text") if group is None else group),
        weight=greatest((text_bytes() if size is None else size).cast("long"), lit(1)),
        place=struct(
            *(col(name).alias(f"d{axis}") for axis, name in enumerate(dimensions))
        ),
    )
    sizes = materialize(rows.drop("row"))
    total_size, max_row_size = (
        value or 1 for value in sizes.agg(F.sum("weight"), F.max("weight")).first()
    )
    n_leaves = n_shards or -(-total_size // target_bytes)
    oversized_groups = _find_oversized_groups(
        sizes, max(max_row_size, _WHOLE_GROUP_SHARE * total_size / n_leaves)
    )

    def add_point_columns(df: DataFrame) -> DataFrame:
        joined = skew_join(df, oversized_groups, ["group"], "left", sample_from=sizes)
        member = when(col("group_place").isNotNull(), col("id")).otherwise(0)
        return joined.withColumns(
            {"member": member, "place": coalesce("group_place", "place")}
        )

    points = add_point_columns(sizes).groupBy(*_POINT_KEY_COLUMNS)
    points = points.agg(F.sum("weight").alias("weight"), F.min("place").alias("place"))
    assignments = _build_partition_tree(points, n_leaves).select(
        *_POINT_KEY_COLUMNS, col("node").alias("shard")
    )
    # Never broadcast the shard assignments: they contain a row for every distinct text.
    sharded = SaltingPlan.of(add_point_columns(sizes), _POINT_KEY_COLUMNS).join(
        add_point_columns(rows), assignments.hint("merge")
    )
    return corpus.unnest_row(sharded, "shard")


def with_slots(sharded: DataFrame) -> DataFrame:
    """Add `slot`, a gapless 0-based row number per shard, ordered by `doc_id` with nulls first."""
    rows = corpus.nest_row(sharded, shard=col("shard"), doc_id=col("doc_id"))
    numbered = add_running_aggregates_by_order(
        rows, ["shard"], ["doc_id"], slot=sum_before(lit(1))
    )
    return corpus.unnest_row(numbered, "slot")


def write_shards(
    sharded: DataFrame, folder: str, n_writers: int | None = None
) -> DataFrame:
    """Write Parquet partitioned by `shard` to a new folder, and return the data read back from it.

    Each file is sorted by `doc_id`. By default, each shard is one file written by a single task.
    Set `n_writers` for shards far above the target size: the input is then coalesced to at most
    that many tasks, without a shuffle, and each task writes one file per shard.
    """
    partitioned = (
        sharded.repartition("shard")
        if n_writers is None
        else sharded.coalesce(n_writers)
    )
    partitioned.sortWithinPartitions("shard", "doc_id").write.partitionBy(
        "shard"
    ).parquet(folder)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(folder)


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 8, output: str | None = None
) -> DataFrame:
    """Write `n_shards` byte-balanced shards; return a manifest of document locations and checksums.

    Null text is treated as empty, so its size is 1 and its checksum is 0.
    """
    docs = corpus.table(spark, data_dir, "documents")
    folder = resolve_output_folder(spark, output)
    n_input_partitions = max(docs.rdd.getNumPartitions(), 1)
    stored = write_shards(
        assign_shards(docs, n_shards=n_shards), f"{folder}/shards", n_input_partitions
    )
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    manifest = materialize(
        stored.select("doc_id", text_bytes().alias("size"), checksum, "shard")
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return with_slots(manifest).select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def _find_oversized_groups(sizes: DataFrame, limit: float) -> DataFrame:
    groups = sizes.groupBy("group")
    groups = groups.agg(
        F.sum("weight").alias("weight"), F.min("place").alias("group_place")
    )
    return materialize(groups.filter(col("weight") > limit).drop("weight"))


def _extent(dimension: StructField) -> Column:
    """Return a dimension's range if numeric, otherwise its approximate distinct count minus one."""
    value = col("place")[dimension.name]
    if isinstance(dimension.dataType, NumericType):
        return coalesce(F.max(value).cast("double") - F.min(value), lit(0.0))
    return approx_count_distinct(xxhash64(value)) - 1.0


def _build_partition_tree(points: DataFrame, n_leaves: int) -> DataFrame:
    """Assign each point to a leaf `node`. A node's id is the index of its leftmost leaf."""
    state = IterationState(points.sparkSession)
    points = state.replace(
        points.withColumns({"node": lit(0), "n_leaves": lit(n_leaves)})
    )
    extents = [_extent(dimension) for dimension in points.schema["place"].dataType]
    global_extents = points.agg(*extents).first()
    relative_extents = array(
        *(
            extent / (global_extent or 1)
            for extent, global_extent in zip(extents, global_extents)
        )
    )
    for _ in range((n_leaves - 1).bit_length()):
        points = state.replace(_split_nodes(points, relative_extents))
    return points


def _split_nodes(points: DataFrame, relative_extents: Column) -> DataFrame:
    split_axis = array_position(relative_extents, array_max(relative_extents)) - 1
    nodes = points.groupBy("node").agg(
        split_axis.alias("axis"), F.sum("weight").alias("node_weight")
    )
    dimension_names = points.schema["place"].dataType.names
    sort_key_fields = (
        when(col("axis") == axis, col("place")[name]).alias(name)
        for axis, name in enumerate(dimension_names)
    )
    keyed = skew_join(points, materialize(nodes), ["node"]).withColumn(
        "key", struct(*sort_key_fields)
    )
    with_offsets = add_running_aggregates_by_order(
        keyed,
        ["node"],
        ["key", "place", *_POINT_KEY_COLUMNS],
        before=sum_before("weight"),
    )

    n_leaves = col("n_leaves")
    n_left = shiftright("n_leaves", 1)
    split_weight = col("node_weight") * (n_left / n_leaves)
    is_left = col("before") + col("weight") / 2 <= split_weight
    child_cols = {
        "node": when(is_left, col("node")).otherwise(col("node") + n_left),
        "n_leaves": when(is_left, n_left).otherwise(n_leaves - n_left),
    }
    return with_offsets.withColumns(child_cols).select(*points.columns)
