"""Summary statistics for every column, before and after a load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starbuild.operators import dimensions
from starbuild.operators.summaries import compute_column_statistics, union_with_label
from starbuild.plans.star import build_star_tables
from starbuild.sources import staging


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw song records, the raw log events and the plays among them.

    Returns one row per dataset and column, with its non-null count. Numeric columns also get the
    mean, sample standard deviation and range; string columns get the min and max by code point.
    Invalid values are deliberately included, since the profile is meant to expose them.
    """
    events = staging.events(spark, data_dir).drop("file_date")
    datasets = {
        "songs": staging.song_records(spark, data_dir),
        "events": events,
        "plays": dimensions.plays(events),
    }
    return union_with_label(
        "dataset",
        {name: compute_column_statistics(df) for name, df in datasets.items()},
    )


def compute_star_statistics(
    tables: Mapping[str, DataFrame], **examples: DataFrame
) -> DataFrame:
    """Compute statistics for each table's numeric and string columns, except the surrogate key."""
    statistics = {
        name: compute_column_statistics(
            df.drop("start_time", "songplay_id"), examples.get(name)
        )
        for name, df in tables.items()
    }
    return union_with_label("table_name", statistics)


def profile_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five star-schema tables built from the staging area.

    Returns one row per table and numeric or string column, with the same statistics as
    `profile_staging` so that the two reports can be compared.
    """
    events = staging.events(spark, data_dir)
    tables = build_star_tables(events, staging.song_records(spark, data_dir))
    return compute_star_statistics(
        tables, songplays=events.select("sessionId").toDF("session_id")
    )
