"""Incremental ingestion of JSON file deliveries between full loads."""

from __future__ import annotations

from datetime import date
from itertools import islice
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from starbuild.config import LoadConfig
from starbuild.functions.clock import (
    calendar_fields,
    month_filter,
    millis_to_truncated_timestamp,
)
from starbuild.functions.paths import split_pattern
from starbuild.operators import dimensions, facts
from starbuild.operators.skew import skew_join
from starbuild.plans.dimension_upkeep import insert_new_rows
from starbuild.plans.fact_table import FactTable
from starbuild.schemas import TIME, USERS
from starbuild.sources import feeds, staging
from starbuild.sources.delivery import Delivery
from starbuild.sources.journal import JournaledTable, RewritableTable
from starbuild.sources.tables import require_songs
from starbuild.workspace import materialize, scratch

FILES_PER_BATCH = 10_000


def append_logs(spark: SparkSession, config: LoadConfig, batch_id: str) -> None:
    """Load the configured log files into users, time and songplays, exactly once per `batch_id`.

    A batch already committed to the fact table is skipped before any file is read.
    """
    songs = require_songs(spark, config.output)
    fact_table = FactTable(spark, config.output)
    delivery = Delivery(spark, config)
    if not fact_table.has_batch(batch_id):
        _extend_dimensions(delivery.plays, config.output)
        fact_rows = facts.songplays(
            delivery.plays, facts.build_title_index(songs.read())
        )
        fact_table.append_batch(batch_id, fact_rows, delivery.log_files)


def catch_up(
    spark: SparkSession, config: LoadConfig, files_per_batch: int = FILES_PER_BATCH
) -> int:
    """Load all log files not yet ingested into the star schema and return the file count.

    Only those files are opened, so this is a no-op if there are none. An interrupted run can be
    retried.
    """
    songs_table = require_songs(spark, config.output)
    root, pattern = split_pattern(config.location("logs"))
    listed_files = feeds.list_files(spark, root, pattern).withColumn(
        "file", feeds.file_uri(spark, root)
    )
    fully_ingested = (
        FactTable(spark, config.output).taken_files().filter(isnull("month"))
    )
    pending_files = (
        materialize(listed_files.join(fully_ingested, "file", "left_anti"))
        .orderBy("path")
        .toLocalIterator()
    )
    n_files, title_index = 0, None
    while paths := [file.path for file in islice(pending_files, files_per_batch)]:
        title_index = title_index or facts.build_title_index(songs_table.read())
        with scratch(spark):
            lines = feeds.read_listed_lines(spark, root, paths)
            extend_star(Delivery(spark, config, lines), title_index, uuid4().hex)
        n_files += len(paths)
    return n_files


def extend_star(delivery: Delivery, songs: DataFrame, batch_id: str) -> None:
    """Append a delivery's plays, skipping those already ingested from the same files."""
    fact_table = FactTable(delivery.spark, delivery.config.output)
    files = materialize(delivery.log_files)
    ingested = materialize(fact_table.taken_files().join(files, "file", "left_semi"))
    fully_ingested = ingested.filter(isnull("month"))
    plays = delivery.plays.withColumns(
        calendar_fields(millis_to_truncated_timestamp("ts"))
    )
    plays = skew_join(plays, fully_ingested.select("file"), ["file"], "left_anti")
    plays = skew_join(plays, ingested, ingested.columns, "left_anti")
    _extend_dimensions(plays, delivery.config.output)
    fact_table.append_batch(
        batch_id,
        facts.songplays(plays, songs),
        files.join(fully_ingested, "file", "left_anti"),
    )


def reload_month(
    spark: SparkSession, config: LoadConfig, year: int, month: int
) -> None:
    """Rebuild one month of the fact table. The log files must contain all plays for that month."""
    songs = require_songs(spark, config.output)
    delivery = Delivery(spark, config)
    plays = delivery.plays.filter(month_filter("ts", year, month))
    _extend_dimensions(plays, config.output)
    fact_table = FactTable(spark, config.output)
    files = plays.select("file").distinct()
    fact_table.rebuild_month(
        year, month, plays, facts.build_title_index(songs.read()), files
    )


def _extend_dimensions(plays: DataFrame, output: str) -> None:
    """Insert new users and time rows. Call before writing facts to keep referential integrity."""
    spark = plays.sparkSession
    insert_new_rows(RewritableTable(spark, output, USERS), dimensions.users(plays))
    insert_new_rows(JournaledTable(spark, output, TIME), dimensions.time(plays))


def stage_delivery(
    spark: SparkSession, config: LoadConfig, update_date: date | None = None
) -> dict[str, DataFrame]:
    """Parse the configured feeds into the staging area `config.output`; return the rows by table.

    Each log file is staged under the date in its name, replacing only rows previously staged from
    that file. Song files replace the catalogue or, if `update_date` is given, are staged as the
    catalogue updates for that date.
    """
    delivery, staged = Delivery(spark, config), {}
    if config.songs and update_date:
        staged["song_updates"] = delivery.song_records.withColumn(
            "file_date", lit(update_date)
        )
    elif config.songs:
        staged["staging_songs"] = delivery.song_records
    if config.logs or not staged:
        staged["staging_events"] = feeds.with_file_date(delivery.events)
    for name, df in staged.items():
        staging.write(df, config.output, name)
    return staged
