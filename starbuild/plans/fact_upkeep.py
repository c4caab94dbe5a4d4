"""Fact table maintenance jobs, each returning a report of its changes."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, last_day, lit

from starbuild.operators import dimensions, facts
from starbuild.operators.summaries import compare_counts, union_with_label
from starbuild.plans.fact_table import REPAIRABLE_SONGPLAYS, FactTable
from starbuild.schemas import DATE, LOG_TABLES, SONGPLAYS, TIME, USERS
from starbuild.sources import staging
from starbuild.sources.tables import Table, read_star
from starbuild.workspace import materialize, resolve_output_folder

# Fact layout that records which monthly delivery each row came from.
BATCHED_SONGPLAYS = SONGPLAYS.with_columns(batch_month=DATE)

_MONTH_COLUMNS = SONGPLAYS.partition_by


def replace_log_tables(plays: DataFrame, songs: DataFrame, output: str) -> DataFrame:
    """Fully overwrite users, time and songplays, and return row counts by table and month."""
    spark = plays.sparkSession
    Table(spark, output, USERS).replace(dimensions.users(plays))
    Table(spark, output, TIME).replace(dimensions.time(plays))
    Table(spark, output, SONGPLAYS).replace(
        facts.build_songplays_for_write(plays, songs)
    )
    return count_rows_by_month(spark, output)


def count_rows_by_month(spark: SparkSession, output: str) -> DataFrame:
    tables = read_star(spark, output, LOG_TABLES)
    return (
        union_with_label("table_name", tables)
        .groupBy("table_name", *_MONTH_COLUMNS)
        .count()
    )


def etl_overwrite_rerun(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_run: date = date(2025, 2, 1),
) -> DataFrame:
    """Load the older log files, overwrite with the newer ones, and compare monthly row counts.

    Returns one row per table and month written by either run, with `n_before` and `n_after`. Each
    run overwrites entire tables, so a month found only in the older files ends up with 0 rows.
    """
    output = resolve_output_folder(spark, output)
    plays = staging.plays(spark, data_dir)
    songs = materialize(staging.songs(spark, data_dir))
    in_first_run = col("file_date") < second_run
    counts_before = materialize(
        replace_log_tables(plays.filter(in_first_run), songs, output)
    )
    return compare_counts(
        counts_before, replace_log_tables(plays.filter(~in_first_run), songs, output)
    )


def append_deliveries(
    fact_table: FactTable,
    deliveries: Iterable[tuple[date, DataFrame]],
    songs: DataFrame,
) -> None:
    """Append the plays from each monthly delivery, skipping deliveries already committed."""
    for month, plays in deliveries:
        fact_rows = facts.songplays(plays, songs).withColumn("batch_month", lit(month))
        fact_table.append_batch(f"{month:%Y-%m}", fact_rows)


def build_batch_report(fact_rows: DataFrame) -> DataFrame:
    """Count total rows, matched rows and rows with a unique id per delivery and month."""
    duplicate_ids = fact_rows.groupBy("songplay_id").count().filter(col("count") > 1)
    joined = fact_rows.join(duplicate_ids, "songplay_id", "left")
    return joined.groupBy("batch_month", *_MONTH_COLUMNS).agg(
        count("*").alias("n_rows"),
        count("song_id").alias("n_matched"),
        count_if(col("count").isNull()).alias("n_unique_ids"),
    )


def songplays_month_reload(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = 2024,
    month: int = 12,
) -> DataFrame:
    """Load the fact table as of month end, then rebuild that month with its late-arriving plays.

    Returns the before and after row counts for each month. Only the selected month's partition is
    rewritten, even if other months also have late-arriving plays. Ids remain unique.
    """
    plays = staging.plays(spark, data_dir)
    songs = materialize(staging.songs(spark, data_dir))
    fact_table = FactTable(spark, resolve_output_folder(spark, output))
    on_time_plays = plays.filter(
        col("file_date") <= last_day(lit(date(year, month, 1)))
    )
    fact_table.replace(facts.build_songplays_for_write(on_time_plays, songs))
    counts_before = materialize(fact_table.read().groupBy(*_MONTH_COLUMNS).count())
    fact_table.rebuild_month(year, month, plays, songs)
    return compare_counts(
        counts_before, fact_table.read().groupBy(*_MONTH_COLUMNS).count()
    )


def songplays_backfill_songs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the fact table, then backfill song and artist ids for late-arriving songs.

    Returns every fact row, with `backfilled` flagging the updated ones. The backfill uses the
    earliest delivered song with a matching title, so it adds no rows and preserves every
    `songplay_id`.
    """
    plays = staging.plays(spark, data_dir)
    songs = staging.songs(spark, data_dir)
    fact_rows = facts.build_songplays_for_write(
        plays, songs, item_in_session="itemInSession", song="song"
    )
    fact_table = FactTable(
        spark, resolve_output_folder(spark, output), REPAIRABLE_SONGPLAYS
    )
    fact_table.replace(fact_rows.withColumn("backfilled", lit(False)))
    fact_table.backfill(staging.song_updates(spark, data_dir))
    return fact_table.read().select(
        "session_id",
        "item_in_session",
        "start_time",
        "song",
        "song_id",
        "artist_id",
        "backfilled",
    )


def songplays_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append monthly log deliveries, compact small files, and report row and file counts by month.

    Each month ends up with one file per 128 MB, with its rows and ids unchanged. Compaction is
    journaled, so an interruption cannot lose or duplicate rows.
    """
    fact_table = FactTable(spark, resolve_output_folder(spark, output))
    deliveries = staging.iter_monthly_deliveries(staging.plays(spark, data_dir))
    append_deliveries(
        fact_table, deliveries, materialize(staging.songs(spark, data_dir))
    )
    files_before = materialize(fact_table.files())
    fact_table.compact()
    report_inputs = {
        "before": files_before,
        "after": fact_table.files(),
        "row": fact_table.read(),
    }
    label = col("part")
    return (
        union_with_label("part", report_inputs)
        .groupBy(*_MONTH_COLUMNS)
        .agg(
            count_if(label == "row").alias("n_rows"),
            count("song_id").alias("n_matched"),
            count_if(label == "before").alias("files_before"),
            count_if(label == "after").alias("files_after"),
        )
    )
