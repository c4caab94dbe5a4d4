"""Apply retention purges and user erasure requests to the stored star schema.

Each step is journaled or idempotent, so an interrupted job can be rerun. Neither job modifies the
source feeds: reloading old log files restores expired plays, and also restores erased users unless
the load config sets `erasures`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    timestamp_millis,
)

from starbuild.functions.clock import midnight_ms
from starbuild.operators import dimensions, facts, privacy
from starbuild.operators.summaries import compare_counts, union_with_label
from starbuild.plans.dimension_upkeep import insert_new_rows
from starbuild.plans.fact_table import FactTable
from starbuild.plans.fact_upkeep import count_rows_by_month, replace_log_tables
from starbuild.schemas import LOG_TABLES, SONGPLAYS, STRING, TIME, USERS, struct
from starbuild.session import will_broadcast
from starbuild.sources import staging
from starbuild.sources.files import Location
from starbuild.sources.journal import JournaledTable, RewritableTable
from starbuild.sources.tables import Table, read_star, require_tables
from starbuild.workspace import materialize, resolve_output_folder, scratch

# Fact table columns that contain personally identifiable information (PII).
PERSONAL_COLUMNS = ("user_id", "session_id", "location", "user_agent")


def purge_before(spark: SparkSession, output: str, keep_from: date) -> None:
    """Delete songplays and time rows before a UTC cutoff date, and users with no remaining plays.

    Rows with a null start time are retained. Earlier month partitions are cleared without being
    read, at most one month is rewritten, and all other files are left untouched.
    """
    users = RewritableTable(spark, output, USERS)
    require_tables(spark, output, *LOG_TABLES)
    fact = FactTable(spark, output)
    # Purge the fact table first to preserve referential integrity.
    for table in (fact, JournaledTable(spark, output, TIME)):
        _delete_expired_rows(table, keep_from)
    with scratch(spark):
        referenced_ids = materialize(fact.read().select("user_id").distinct())
        if not users.read().join(referenced_ids, "user_id", "left_anti").isEmpty():
            users.rewrite(users.read().join(referenced_ids, "user_id", "left_semi"))


def _delete_expired_rows(table: JournaledTable, keep_from: date) -> None:
    cutoff_month = (keep_from.year, keep_from.month)
    months = table.files().select("year", "month").dropna().distinct().collect()
    expired_months = [month for month in months if tuple(month) < cutoff_month]
    cutoff_month_df = table.read_partitions([cutoff_month])
    is_retained = col("start_time") >= timestamp_millis(lit(midnight_ms(keep_from)))
    n_retained, n_rows = cutoff_month_df.agg(count_if(is_retained), count("*")).first()
    if n_retained == 0 < n_rows:
        expired_months.append(cutoff_month)
    elif n_retained < n_rows:
        table.rewrite_partitions(cutoff_month_df.filter(is_retained))
    for month in expired_months:
        table.clear_partition(month)


def star_retention_purge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keep_from: date = date(2024, 12, 15),
) -> DataFrame:
    """Write the three log tables, then purge expired plays and unreferenced dimension rows.

    One row per table and month written, with row counts before and after; year and month are null
    for users and for plays without a timestamp. For existing tables, use `starbuild purge`.
    """
    output = resolve_output_folder(spark, output)
    plays = staging.plays(spark, data_dir)
    songs = staging.songs(spark, data_dir)
    counts_before = materialize(replace_log_tables(plays, songs, output))
    purge_before(spark, output, keep_from)
    return compare_counts(counts_before, count_rows_by_month(spark, output))


def erase_users(requests: DataFrame, output: str) -> None:
    """Delete each requested `userId` from users and redact the PII columns of their plays.

    Plays and their ids are retained, so charts and royalties are unaffected. Only month partitions
    containing those users are rewritten. Null, empty, unknown and duplicate ids have no effect.

    Working copies created here contain only post-erasure rows. If a copy left by another,
    interrupted job still contains a requested user, a ValueError with its path is raised after
    the tables have been updated.
    """
    spark = requests.sparkSession
    users = RewritableTable(spark, output, USERS)
    require_tables(spark, output, USERS, SONGPLAYS)
    fact = FactTable(spark, output)
    with scratch(spark):
        erasure_ids = privacy.get_erasure_user_ids(requests)
        user_partitions = (
            fact.read().select("user_id", *SONGPLAYS.partition_by).distinct()
        )
        if months := fact.partitions_of(
            user_partitions.join(erasure_ids, "user_id", "left_semi")
        ):
            fact.rewrite_partitions(
                _redact_songplays(fact.read_partitions(months), erasure_ids)
            )
        if not users.read().join(erasure_ids, "user_id", "left_semi").isEmpty():
            users.rewrite(users.read().join(erasure_ids, "user_id", "left_anti"))
        stale_dirs = [
            *fact.journal.matching("work-*"),
            *users.journal.matching("work-*"),
        ]
        if pii_paths := [
            str(work_dir)
            for work_dir in stale_dirs
            if _may_contain_users(work_dir, erasure_ids)
        ]:
            raise ValueError(
                f"the tables are erased, but delete these copies: {' '.join(pii_paths)}"
            )


def _redact_songplays(df: DataFrame, erasure_ids: DataFrame) -> DataFrame:
    df = privacy.redact_columns(df, "user_id", erasure_ids, PERSONAL_COLUMNS)
    return (
        df
        if will_broadcast(erasure_ids)
        else df.hint("rebalance", *SONGPLAYS.partition_by)
    )


def _may_contain_users(work_dir: Location, erasure_ids: DataFrame) -> bool:
    """Check a working copy for the ids. An incomplete copy is unreadable, so assume it has them."""
    if (work_dir / "_temporary").exists():
        return True
    reader = erasure_ids.sparkSession.read.schema(struct(user_id=STRING))
    stored_ids = reader.parquet(str(work_dir), recursiveFileLookup=True)
    return not stored_ids.distinct().join(erasure_ids, "user_id", "left_semi").isEmpty()


def users_erasure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write users and songplays, apply the erasure requests, and return the union of both tables.

    `table_name` identifies each row's source table; the other table's columns are null. For
    existing tables, use `starbuild erase`.
    """
    output = resolve_output_folder(spark, output)
    _write_log_tables(
        staging.plays(spark, data_dir), staging.songs(spark, data_dir), output
    )
    erase_users(staging.erasure_requests(spark, data_dir), output)
    tables = read_star(spark, output, [USERS, SONGPLAYS])
    return union_with_label("table_name", tables).drop(*SONGPLAYS.partition_by)


def erasure_suppression(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    erased_on: date = date(2025, 1, 1),
) -> DataFrame:
    """Erase users from the stored tables, then append later batches without reintroducing them.

    Many users stay active after their request, and old plays can arrive late. These plays are
    anonymized on ingestion, so no partition is rewritten for them. One row per table and month,
    with counts of rows, distinct users and anonymous rows; year and month are null for users and
    for plays without a timestamp. For JSON files, pass `--erasures` to any load command.
    """
    output = resolve_output_folder(spark, output)
    plays = staging.plays(spark, data_dir)
    songs = facts.build_title_index(staging.songs(spark, data_dir))
    requests = staging.erasure_requests(spark, data_dir)
    _write_log_tables(plays.filter(col("file_date") < erased_on), songs, output)
    erase_users(requests, output)
    new_plays = privacy.anonymize_plays(
        plays.filter(col("file_date") >= erased_on), requests
    )
    insert_new_rows(RewritableTable(spark, output, USERS), dimensions.users(new_plays))
    FactTable(spark, output).append_batch(
        str(erased_on), facts.songplays(new_plays, songs)
    )
    combined = union_with_label(
        "table_name", read_star(spark, output, [USERS, SONGPLAYS])
    )
    return combined.groupBy("table_name", *SONGPLAYS.partition_by).agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_if(isnull("user_id")).alias("n_anonymous"),
    )


def _write_log_tables(plays: DataFrame, songs: DataFrame, output: str) -> None:
    Table(plays.sparkSession, output, USERS).replace(dimensions.users(plays))
    Table(plays.sparkSession, output, SONGPLAYS).replace(
        facts.build_songplays_for_write(plays, songs)
    )
