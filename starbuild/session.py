"""SparkSession setup for the CLI, and helpers that jobs can use with any session."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import RLock
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Results do not depend on these settings: jobs also run on any caller-provided session.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming and iterative jobs plan the same steps many times. These settings avoid capturing
    # the Python call stack for every expression and recompiling the same generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

IGNORE_LOCALITY = "spark.sql.sources.ignoreDataLocality"

# Serializes IGNORE_LOCALITY overrides, so that no thread restores another thread's temporary value.
_FILE_LISTING_LOCK = RLock()

_ROW_GROUP_BYTES = 128 * 1024 * 1024


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from `spark-submit`."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("starbuild").config(map=options).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the same config plus overrides that do not affect other jobs."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def in_session_with(
    rows: DataFrame, settings: Mapping[str, str]
) -> Iterator[DataFrame]:
    """Yield the DataFrame in an isolated session, so `settings` do not affect concurrent jobs."""
    view_name = f"rows_{uuid4().hex}"
    spark = rows.sparkSession
    database = spark.conf.get("spark.sql.globalTempDatabase")
    rows.createGlobalTempView(view_name)
    try:
        yield clone_session(spark, settings).table(f"{database}.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def listing_tiny_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily skip block location lookups when listing files.

    The lookups can cost one request per file, and locality does not help when a task reads many files.
    """
    with _FILE_LISTING_LOCK, setting(spark, IGNORE_LOCALITY, "true"):
        yield


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def will_broadcast(rows: DataFrame) -> bool:
    """Whether the planner's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return _estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if it is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def repartition_small_input(
    rows: DataFrame, row_group_bytes: int = _ROW_GROUP_BYTES
) -> DataFrame:
    """Repartition a small input before work that costs far more than a shuffle, such as parsing.

    Parquet reads are split by row group, so an input large enough to have one row group per core
    is returned unchanged.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores)
        if _estimate_size_bytes(rows) < n_cores * row_group_bytes
        else rows
    )


def count_input_files(rows: DataFrame) -> int:
    """Count the DataFrame's input files without fetching their paths from the JVM."""
    return len(rows._jdf.inputFiles())


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of literal rows that has size statistics and needs no Python workers."""
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
