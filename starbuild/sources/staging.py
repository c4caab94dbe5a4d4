"""The staging area: a directory with one Parquet table per feed, parsed but not cleaned."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, md5, trunc

from starbuild.operators import dimensions
from starbuild.schemas import (
    BIGINT,
    DATE,
    LOG_RECORD,
    SONG_RECORD,
    STRING,
    extend_schema,
    struct,
)

SCHEMAS = {
    "staging_events": extend_schema(LOG_RECORD, file_date=DATE),
    "staging_songs": SONG_RECORD,
    "song_updates": extend_schema(SONG_RECORD, file_date=DATE),
    "log_lines": struct(path=STRING, line_no=BIGINT, body=STRING),
    "song_files": struct(path=STRING, body=STRING),
    "erasure_requests": struct(request_id=BIGINT, userId=STRING, request_date=DATE),
}


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .parquet(f"{folder}/{name}.parquet")
        .select(*schema.names)
    )


def write(rows: DataFrame, folder: str, name: str) -> None:
    """Overwrite a staging table, or only the affected partitions if it has a `file_date` column.

    If `rows` has a `file` column, only those source files' rows are overwritten within each date.
    """
    columns = SCHEMAS[name].fieldNames()
    partition_cols = ["file_date"]
    if "file" in rows.columns:
        rows = rows.withColumn("source", concat(lit("f"), md5("file")))
        columns = [*columns, "source"]
        partition_cols = [*partition_cols, "source"]
    writer = rows.select(*columns).write.mode("overwrite")
    if "file_date" in columns:
        writer = writer.partitionBy(*partition_cols).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.parquet(f"{folder}/{name}.parquet")


def events(spark: SparkSession, folder: str) -> DataFrame:
    """Read page request events, each with the `file_date` of its source log file."""
    return _read(spark, folder, "staging_events")


def song_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read song records from the initial catalogue load."""
    return _read(spark, folder, "staging_songs")


def plays(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staged events, filtered to song plays."""
    return dimensions.plays(events(spark, folder))


def songs(spark: SparkSession, folder: str) -> DataFrame:
    """Build the songs dimension from the staged song records."""
    return dimensions.songs(song_records(spark, folder))


def song_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Read song records from incremental loads, each with its `file_date`."""
    return _read(spark, folder, "song_updates")


def erasure_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read users' requests to erase their personal data."""
    return _read(spark, folder, "erasure_requests")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read archived log files as raw (path, line_no, body) rows."""
    return _read(spark, folder, "log_lines")


def song_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read archived single-line song files as raw (path, line_no, body) rows."""
    files_df = _read(spark, folder, "song_files")
    return files_df.select("path", lit(1).cast(BIGINT).alias("line_no"), "body")


def iter_monthly_deliveries(rows: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield (month start, rows) for each calendar month of `file_date`, oldest first."""
    months = rows.select(trunc("file_date", "month")).distinct().collect()
    for (month,) in sorted(months):
        next_month = (month + timedelta(days=31)).replace(day=1)
        yield month, rows.filter(
            (col("file_date") >= month) & (col("file_date") < next_month)
        )
