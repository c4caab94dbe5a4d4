"""Corpus table readers and DataFrame helpers shared by the operators."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, max_by, struct, xxhash64

from starbuild.session import repartition_small_input, setting

# Spark's minimum file split size. A table with less data than this per core leaves cores idle.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: (doc_id, text, lang, source, n_chars)."""
    return repartition_if_small(table(spark, data_dir, "documents"))


def repartition_if_small(docs_df: DataFrame) -> DataFrame:
    """Repartition a table of a few megabytes across all cores. Larger tables are not shuffled."""
    return repartition_small_input(docs_df, _MIN_SPLIT_BYTES)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each query finishes. Use for steps that materialize their output."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the `doc_id` string's CRC-32 modulo `n_folds` is `fold`; false for null IDs."""
    assigned_fold = crc32(col("doc_id").cast("string")) % n_folds
    return assigned_fold.eqNullSafe(fold)


def bounded_sample(
    rows: DataFrame, key: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample up to `max_rows` rows, ordered by a seeded hash of the key. Assumes unique keys.

    Prefilters to about twice `max_rows` so that each of many tasks sends only a few rows.
    """
    sample_score = xxhash64(key, lit(seed)) / 2.0**64 + 0.5
    candidates_df = rows.filter(sample_score * rows.count() <= 2 * max_rows + 50)
    return candidates_df.orderBy(sample_score, key).limit(max_rows)


def nest_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return rows.select(struct("*").alias("row"), *aliased_columns)


def unnest_row(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `result_cols`, replacing fields of the same name."""
    return rows.withColumn("row", col("row").dropFields(*result_cols)).select(
        "row.*", *result_cols
    )


def deduplicate_by_key(rows: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep the row with the greatest `order_by` value per key. Rows with a null key are all kept.

    If there are no duplicates, only the keys are shuffled.
    """
    keyed_df = rows.filter(col(key).isNotNull())
    if keyed_df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return rows
    # Wrap the value in a non-null struct so that `max_by` ranks nulls lowest but never skips them.
    ranked_df = nest_row(keyed_df, key=col(key), rank=struct(order_by))
    deduplicated_df = ranked_df.groupBy("key").agg(max_by("row", "rank").alias("row"))
    return deduplicated_df.select("row.*").union(rows.filter(col(key).isNull()))
