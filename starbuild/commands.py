"""CLI command handlers. A command may return a DataFrame to print or save."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from starbuild import registry
from starbuild.config import LoadConfig, read_config
from starbuild.functions.paths import split_pattern
from starbuild.operators.summaries import count_table_rows, union_with_label
from starbuild.plans import deliveries, removal
from starbuild.plans.fact_table import FactTable
from starbuild.plans.load import StarLoad
from starbuild.plans.rollup import refresh_rollup
from starbuild.quality.changes import compare_stars
from starbuild.quality.deliveries import audit_lines
from starbuild.quality.profile import compute_star_statistics
from starbuild.quality.star import check_stored_star, check_referential_integrity
from starbuild.schemas import (
    LOG_RECORD,
    LOG_TABLES,
    SONG_RECORD,
    SONG_TABLES,
    SONGPLAYS,
    STAR,
    USERS,
)
from starbuild.session import build_session
from starbuild.sources import feeds
from starbuild.sources.tables import read_star, require_tables
from starbuild.streaming import live

TABLE_GROUPS = {"all": STAR, "songs": SONG_TABLES, "logs": LOG_TABLES}

_LOCATION_KEYS = ("songs", "logs", "output", "quarantine", "erasures")


def _init_session_and_config(
    arguments: Namespace, needs_output: bool = True
) -> tuple[SparkSession, LoadConfig]:
    """Build the Spark session and load config. CLI arguments override the profile's locations."""
    locations, settings = {}, {}
    if arguments.config:
        locations, settings = read_config(arguments.config, arguments.profile)
    overrides = {name: getattr(arguments, name, None) for name in _LOCATION_KEYS}
    locations |= {name: location for name, location in overrides.items() if location}
    if not locations.setdefault("output", "") and needs_output:
        raise ValueError(
            "name the tables' folder with --output or in the --config file"
        )
    return build_session(settings), LoadConfig(**locations)


def load(arguments: Namespace) -> DataFrame:
    """Load the JSON feeds into the star schema, overwriting its tables."""
    loader = StarLoad(*_init_session_and_config(arguments), arguments.load_id)
    return count_table_rows(loader.run(TABLE_GROUPS[arguments.part]))


def append(arguments: Namespace) -> DataFrame:
    """Append new log files to users, time and songplays. Idempotent per batch name."""
    spark, config = _init_session_and_config(arguments)
    deliveries.append_logs(spark, config, arguments.batch)
    return count_table_rows(read_star(spark, config.output, LOG_TABLES))


def catch_up(arguments: Namespace) -> DataFrame:
    """Incrementally load unprocessed log files into users, time and songplays."""
    spark, config = _init_session_and_config(arguments)
    print(f"new log files: {deliveries.catch_up(spark, config)}")
    return count_table_rows(read_star(spark, config.output, LOG_TABLES))


def reload_month(arguments: Namespace) -> DataFrame:
    """Rebuild one monthly partition of the fact table from the log files."""
    spark, config = _init_session_and_config(arguments)
    deliveries.reload_month(spark, config, arguments.year, arguments.month)
    return count_table_rows(read_star(spark, config.output, LOG_TABLES))


def compact(arguments: Namespace) -> DataFrame:
    """Compact small files in the fact table's monthly partitions."""
    spark, config = _init_session_and_config(arguments)
    require_tables(spark, config.output, SONGPLAYS)
    fact_table = FactTable(spark, config.output)
    fact_table.compact(arguments.file_mb * 1024 * 1024)
    return fact_table.month_sizes().orderBy(*SONGPLAYS.partition_by)


def purge(arguments: Namespace) -> DataFrame:
    """Delete plays before a cutoff date, and the time and users rows only they referenced."""
    spark, config = _init_session_and_config(arguments)
    removal.purge_before(spark, config.output, arguments.keep_from)
    return count_table_rows(read_star(spark, config.output, LOG_TABLES))


def erase(arguments: Namespace) -> DataFrame:
    """Remove the personal data of the requested users from users and songplays."""
    spark, config = _init_session_and_config(arguments)
    removal.erase_users(spark.read.parquet(arguments.requests), config.output)
    return count_table_rows(read_star(spark, config.output, [USERS, SONGPLAYS]))


def rollup(arguments: Namespace) -> None:
    """Refresh the daily rollup of the fact table."""
    spark, config = _init_session_and_config(arguments)
    print(f"months refreshed: {len(refresh_rollup(spark, config.output))}")


def stream(arguments: Namespace) -> DataFrame:
    """Run a streaming job that updates its tables as log files arrive."""
    spark, config = _init_session_and_config(arguments)
    job = live.open_job(spark, arguments.job, config)
    live.start_log_stream(job, config, arguments.every).awaitTermination()
    return job.result()


def audit(arguments: Namespace) -> DataFrame:
    """Count valid and invalid lines per directory, including files the globs do not match."""
    spark, config = _init_session_and_config(arguments, needs_output=False)
    audits = {}
    for feed, schema in (("songs", SONG_RECORD), ("logs", LOG_RECORD)):
        root, pattern = split_pattern(config.location(feed))
        audits[feed] = audit_lines(feeds.read_all_lines(spark, root), schema, pattern)
    return union_with_label("feed", audits).orderBy("feed", "folder", "selected")


def check(arguments: Namespace) -> DataFrame:
    """Validate the schemas and partition layout of the stored tables."""
    spark, config = _init_session_and_config(arguments)
    return check_stored_star(spark, config.output)


def links(arguments: Namespace) -> DataFrame:
    """Count orphaned rows and duplicate keys between the fact table and its dimensions."""
    spark, config = _init_session_and_config(arguments)
    return check_referential_integrity(read_star(spark, config.output))


def profile(arguments: Namespace) -> DataFrame:
    """Show statistics for every column of the stored tables."""
    spark, config = _init_session_and_config(arguments)
    return compute_star_statistics(read_star(spark, config.output))


def diff(arguments: Namespace) -> DataFrame:
    """Count rows that differ between the stored tables and those in another directory."""
    spark, config = _init_session_and_config(arguments)
    return compare_stars(
        read_star(spark, arguments.before), read_star(spark, config.output)
    )


def sql(arguments: Namespace) -> DataFrame:
    """Run a SQL query against the stored tables, registered as temporary views."""
    spark, config = _init_session_and_config(arguments)
    for name, df in read_star(spark, config.output).items():
        df.createOrReplaceTempView(name)
    return spark.sql(arguments.statement)


def stage(arguments: Namespace) -> DataFrame:
    """Parse the JSON feeds into a staging area for jobs started with `run`."""
    return count_table_rows(
        deliveries.stage_delivery(
            *_init_session_and_config(arguments), arguments.update_day
        )
    )


def jobs(arguments: Namespace) -> None:
    """List the jobs that run on a staging area, or describe one."""
    if arguments.job is None:
        for name, job in registry.jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    job = registry.find_job(arguments.job)
    print(inspect.getdoc(job))
    for name, default in registry.get_default_settings(job).items():
        print(f"  {name}={default}")


def run(arguments: Namespace) -> DataFrame:
    """Run one job on a staging area."""
    job = registry.find_job(arguments.job)
    settings = dict(
        registry.parse_setting(job, setting) for setting in arguments.settings
    )
    return job(build_session(), arguments.data_dir, **settings)
