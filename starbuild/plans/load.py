"""Load the two JSON feeds into the five Parquet tables of the star schema."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cached_property
from time import monotonic
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from starbuild.config import LoadConfig
from starbuild.operators import dimensions, facts
from starbuild.operators.summaries import count_table_rows, union_with_label
from starbuild.plans.fact_table import FactTable
from starbuild.schemas import (
    INT,
    LOG_TABLES,
    SONG_TABLES,
    SONGPLAYS,
    SONGS,
    STAR,
    Layout,
)
from starbuild.sources import archive, feeds, staging
from starbuild.sources.delivery import Delivery
from starbuild.sources.files import Location
from starbuild.sources.tables import Table, require_songs
from starbuild.workspace import resolve_output_folder

log = logging.getLogger(__name__)


class StarLoad:
    """One run of a resumable load. Each feed is parsed at most once, and only if a table needs it.

    Each finished table gets a completion marker with the load id and input locations. A later run
    with the same id and inputs skips the marked tables; any other run overwrites them all. The
    marker is stored in the table's directory, so it is deleted as soon as any overwrite starts.
    """

    def __init__(
        self, spark: SparkSession, config: LoadConfig, load_id: str | None = None
    ):
        self.spark = spark
        self.config = config
        self.load_id = load_id or uuid4().hex
        self.delivery = Delivery(spark, config)
        self._identity = {
            "id": self.load_id,
            "songs": config.songs,
            "logs": config.logs,
        }
        if config.erasures:
            self._identity["erasures"] = config.erasures

    def run(self, layouts: Sequence[Layout] = STAR) -> dict[str, DataFrame]:
        """Write this load's pending tables, then read back all requested tables."""
        self.write_unfinished(layouts)
        return {layout.name: self._stored(layout) for layout in layouts}

    def write_unfinished(self, layouts: Sequence[Layout] = STAR) -> None:
        """Write pending tables like `run`, but skip the read-back and its partition discovery."""
        pending = [layout for layout in layouts if not self.written_in_run(layout)]
        self._find_inputs(pending)
        run_number = self._register_run()
        log.info(
            "load %s, run %d: %d tables to write",
            self.load_id,
            run_number,
            len(pending),
        )
        for layout in pending:
            started = monotonic()
            self.write(layout, self._rows(layout))
            self._stamp(layout).write_note({"load": self._identity, "run": run_number})
            log.info("%s: written in %.1f s", layout.name, monotonic() - started)

    def table(self, layout: Layout) -> Table:
        return Table(self.spark, self.config.output, layout)

    def write(self, layout: Layout, rows: DataFrame) -> None:
        if layout is SONGPLAYS:
            fact = FactTable(self.spark, self.config.output)
            fact.replace_from_files(rows, self.delivery.log_files)
        else:
            self.table(layout).replace(rows)

    def written_in_run(self, layout: Layout) -> int | None:
        """Return the 1-based number of the run in which this load completed the table, or None."""
        return self._noted_run(self._stamp(layout))

    def status(self) -> DataFrame:
        """Return (table_name, n_rows, written_in_run) for each of the five stored tables."""
        status_by_table = {
            layout.name: self._stored(layout).agg(
                count("*").alias("n_rows"),
                lit(self.written_in_run(layout)).cast(INT).alias("written_in_run"),
            )
            for layout in STAR
        }
        return union_with_label("table_name", status_by_table)

    def _find_inputs(self, layouts: Sequence[Layout]) -> None:
        """Fail fast on missing inputs, before any table is modified."""
        if SONGPLAYS in layouts and SONGS not in layouts:
            require_songs(self.spark, self.config.output)
        if any(layout in LOG_TABLES for layout in layouts):
            self.delivery.erasure_requests()
        for layout in layouts:
            self.delivery.lines("songs" if layout in SONG_TABLES else "logs")

    def _rows(self, layout: Layout) -> DataFrame:
        builders = {
            "songs": lambda: dimensions.songs(self.delivery.song_records),
            "artists": lambda: dimensions.artists(self.delivery.song_records),
            "users": lambda: dimensions.users(self.delivery.plays),
            "time": lambda: dimensions.time(self.delivery.plays),
            "songplays": lambda: facts.build_songplays_for_write(
                self.delivery.plays, facts.build_title_index(self._stored_songs)
            ),
        }
        return builders[layout.name]()

    def _stored(self, layout: Layout) -> DataFrame:
        return self._stored_songs if layout is SONGS else self.table(layout).read()

    @cached_property
    def _stored_songs(self) -> DataFrame:
        """The songs table, memoized because listing its year and artist partitions is slow."""
        return self.table(SONGS).read()

    def _stamp(self, layout: Layout) -> Location:
        return self.table(layout).location / "_LOAD"

    def _register_run(self) -> int:
        run_marker = Location(self.spark, self.config.output) / "_LATEST_RUN"
        run_number = (self._noted_run(run_marker) or 0) + 1
        run_marker.write_note({"load": self._identity, "run": run_number})
        return run_number

    def _noted_run(self, location: Location) -> int | None:
        """Return the marker's run number, or None if it is missing or belongs to another load."""
        marker = location.read_note()
        return (
            marker["run"] if marker and marker.get("load") == self._identity else None
        )


def restore_archived_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> LoadConfig:
    """Restore both archived feeds from the staging area and return a config for loading them."""
    songs = archive.restore_feed(staging.song_lines(spark, data_dir), feeds.SONG_FILES)
    logs = archive.restore_feed(
        staging.log_lines(spark, data_dir), feeds.MONTHLY_LOG_FILES
    )
    return LoadConfig(resolve_output_folder(spark, output), songs, logs)


def etl_full_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all five tables from the archived JSON files and return their row counts.

    Five rows of (table_name, n_rows), counted from the written tables. Malformed lines and files
    that do not match the feeds' glob patterns are excluded. For files already in storage, use
    `StarLoad` or `starbuild load`.
    """
    return count_table_rows(
        StarLoad(spark, restore_archived_delivery(spark, data_dir, output)).run()
    )


def etl_song_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load songs and artists from the archived song files and return their union.

    `table_name` identifies each row's source table; the other table's columns are null. This part
    of the load does not depend on the logs and can be scheduled independently.
    """
    songs = archive.restore_feed(staging.song_lines(spark, data_dir), feeds.SONG_FILES)
    load = StarLoad(
        spark, LoadConfig(resolve_output_folder(spark, output), songs=songs)
    )
    return union_with_label("table_name", load.run(SONG_TABLES))


def etl_log_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load users, time and songplays after a separate song load, and return monthly counts.

    One row per table and month partition, with null year and month for users and for plays without
    a timestamp. `n_users` counts distinct user ids and `n_matched` counts fact rows matched to a
    song; each is null for a table that lacks the column.
    """
    config = restore_archived_delivery(spark, data_dir, output)
    StarLoad(spark, config).write_unfinished(SONG_TABLES)
    tables = StarLoad(spark, config).run(LOG_TABLES)
    n_rows = count("*").alias("n_rows")
    n_users = count_distinct("user_id").alias("n_users")
    n_matched = count("song_id").alias("n_matched")
    counts = {
        "songplays": tables["songplays"]
        .groupBy("year", "month")
        .agg(n_rows, n_users, n_matched),
        "time": tables["time"].groupBy("year", "month").agg(n_rows),
        "users": tables["users"].agg(n_rows, n_users).filter(col("n_rows") > 0),
    }
    return union_with_label("table_name", counts)
