"""Tests that k-d tree partitioning balances shards by byte size regardless of skew."""

from __future__ import annotations

import zlib
from itertools import accumulate
from random import Random

import pandas as pd
from pyspark.sql.functions import collect_list, sort_array

from starbuild.llm.sharding import (
    assign_shards,
    document_shards,
    text_bytes,
    with_slots,
    write_shards,
)
from tests.builders import data_files, create_df
from tests.comparing import get_data_dir, collect_sorted_rows
from tests.llm.builders import DOCUMENTS_SCHEMA, documents, with_clashing_columns


def reference_shard_assignments(
    points: list[tuple], root_extents: list[float], first_shard: int, n_leaves: int
) -> list[tuple]:
    """Partition (doc_id, weight, x, y) points with a k-d tree and return (doc_id, shard) pairs."""
    if n_leaves == 1:
        return [(point[0], first_shard) for point in points]
    widths = [
        extent / root_extent
        for extent, root_extent in zip(extents(points), root_extents)
    ]
    sorted_points = sorted(
        points, key=lambda point: point[2 + widths.index(max(widths))]
    )
    n_left = n_leaves // 2
    total_weight = sum(point[1] for point in points)
    cumulative_weights = accumulate((point[1] for point in sorted_points), initial=0)
    imbalances = [
        abs(weight - total_weight * n_left / n_leaves) for weight in cumulative_weights
    ]
    split_index = imbalances.index(min(imbalances))
    left = reference_shard_assignments(
        sorted_points[:split_index], root_extents, first_shard, n_left
    )
    return left + reference_shard_assignments(
        sorted_points[split_index:],
        root_extents,
        first_shard + n_left,
        n_leaves - n_left,
    )


def extents(points: list[tuple]) -> list[float]:
    return [max(values) - min(values) for values in list(zip(*points))[2:]]


def test_shards_match_reference_tree_for_target_size(cluster):
    rng = Random(1)
    points = [
        (n, rng.randint(1, 9999), rng.random() ** 3, rng.gauss(0, 50))
        for n in range(300)
    ]
    docs = create_df(cluster, "doc_id long, bytes long, x double, y double", points)
    target_bytes = int(sum(point[1] for point in points) / 4.5)
    sharded_df = assign_shards(
        docs, ["x", "y"], target_bytes, size=docs.bytes, group=docs.doc_id
    )
    expected = reference_shard_assignments(points, extents(points), 0, 5)
    assert collect_sorted_rows(sharded_df.select("doc_id", "shard")) == sorted(expected)


def test_shards_are_balanced_despite_source_and_text_skew(cluster):
    texts = [
        "copy of one text" if n % 3 == 0 else f"text {n // 2:11}" for n in range(1200)
    ]
    sharded_df = assign_shards(documents(cluster, texts), n_shards=4).withColumn(
        "size", text_bytes()
    )
    result_df = sharded_df.toPandas()
    shard_sizes = result_df.groupby("shard")["size"].sum()
    assert len(shard_sizes) == 4 and shard_sizes.max() - shard_sizes.min() <= 4 * 17
    shards_per_text = result_df.groupby("text")["shard"].nunique()
    assert list(shards_per_text[shards_per_text > 1].index) == ["copy of one text"]


def test_query_assigns_all_documents_to_balanced_shards(spark):
    data_dir = get_data_dir("sf0.1")
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    result_df = document_shards(spark, data_dir).toPandas().merge(docs, validate="1:1")
    assert len(result_df) == len(docs)
    assert list(result_df["size"]) == [
        len(text.encode()) + 1 for text in result_df["text"]
    ]
    assert list(result_df["text_crc32"]) == [
        zlib.crc32(text.encode()) for text in result_df["text"]
    ]
    shards = result_df.groupby("shard")
    assert list(shards.groups) == list(range(8))
    assert shards["size"].sum().max() < 1.05 * shards["size"].sum().min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards["slot"])
    assert result_df.groupby("text")["shard"].nunique().max() == 1


def test_edge_case_rows_are_written_exactly_once(spark, tmp_path):
    rows = [(None, None, None, None, None)] * 2 + [(1, "", "en", None, 0)] * 2
    rows += [(2, "é" * 300_000, None, "x", 300_000), (3, "a", "de", "y", None)]
    docs = with_clashing_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "shard", "slot"
    )
    write_shards(with_slots(assign_shards(docs, n_shards=3)), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df.drop("shard", "slot")) == collect_sorted_rows(
        docs.drop("shard", "slot")
    )
    shards = collect_sorted_rows(
        written_df.groupBy("shard").agg(sort_array(collect_list("slot")))
    )
    assert all(
        0 <= shard < 3 and slots == list(range(len(slots))) for shard, slots in shards
    )
    assert len(data_files(tmp_path)) == len(shards)


def test_query_manifest_matches_written_files(spark, corpus_dir, tmp_path):
    manifest_df = document_shards(spark, corpus_dir, n_shards=2, output=str(tmp_path))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    source_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert collect_sorted_rows(written_df.drop("shard")) == collect_sorted_rows(
        source_df
    )
    contents = [
        (row.doc_id, row.shard, (row.text or "").encode())
        for row in written_df.collect()
    ]
    expected = [
        (*assignment, len(text) + 1, zlib.crc32(text)) for *assignment, text in contents
    ]
    assert collect_sorted_rows(
        manifest_df.select("doc_id", "shard", "size", "text_crc32")
    ) == sorted(expected)


def test_large_shard_is_written_by_multiple_tasks(cluster, tmp_path):
    sharded_df = assign_shards(
        documents(cluster, [f"text {n}" for n in range(300)]), n_shards=1
    )
    written_df = write_shards(sharded_df, str(tmp_path / "shards"), n_writers=3)
    rows_per_file = [
        n
        for _, n in collect_sorted_rows(
            written_df.groupBy("_metadata.file_name").count()
        )
    ]
    assert sum(rows_per_file) == 300 and max(rows_per_file) < 150


def test_empty_input_returns_no_rows(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, []), n_shards=2)
    assert with_slots(sharded_df).isEmpty()
    assert write_shards(sharded_df, str(tmp_path / "shards"), n_writers=3).isEmpty()
