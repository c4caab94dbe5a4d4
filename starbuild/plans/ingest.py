"""Read the JSON feeds into typed records, without building any table from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starbuild.schemas import LOG_RECORD, SONG_RECORD, Layout
from starbuild.sources import archive, feeds, staging
from starbuild.sources.tables import Table
from starbuild.workspace import materialize, resolve_output_folder


def read_feed(lines: DataFrame, schema: StructType, quarantine: Table) -> DataFrame:
    """Return the path and typed fields of each valid line, and quarantine malformed lines."""
    parsed = materialize(feeds.typed_lines(lines, schema))
    feeds.quarantine(parsed, quarantine)
    return feeds.select_good_records(parsed)


def _read_archived(
    archived: DataFrame,
    patterns: Sequence[str],
    schema: StructType,
    quarantine_layout: Layout,
    output: str | None,
) -> DataFrame:
    spark = archived.sparkSession
    read = feeds.read_tiny_files if schema is SONG_RECORD else feeds.read_lines
    lines = read(
        spark, archive.restore_files(archived), *map(archive.in_volumes, patterns)
    )
    quarantine = Table(spark, resolve_output_folder(spark, output), quarantine_layout)
    return read_feed(archive.with_archived_paths(lines), schema, quarantine)


def read_song_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read typed records from the nested song directories, quarantining malformed files.

    One row per valid file: its relative `path` and the ten song fields. No cleaning is applied, so
    null ids and duplicate records are retained.
    """
    archived = staging.song_lines(spark, data_dir)
    return _read_archived(
        archived, [feeds.SONG_FILES], SONG_RECORD, feeds.BAD_SONG_LINES, output
    )


def read_log_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read typed records from logs in the flat and monthly layouts, quarantining malformed lines.

    One row per valid line, regardless of page: its file's relative `path` and the 18 log fields.
    Blank lines are skipped, and a malformed line never produces a partially parsed row.
    """
    patterns = [feeds.FLAT_LOG_FILES, feeds.MONTHLY_LOG_FILES]
    archived = staging.log_lines(spark, data_dir)
    return _read_archived(archived, patterns, LOG_RECORD, feeds.BAD_LOG_LINES, output)
