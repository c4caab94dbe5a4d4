"""Dimension maintenance between full loads: incremental inserts, song upserts and SCD history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat_ws,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from starbuild.functions.clock import millis_to_timestamp
from starbuild.functions.events import FREE, PAID, has_valid_timestamp
from starbuild.functions.text import all_non_empty
from starbuild.operators import dimensions
from starbuild.operators.ordering import (
    add_running_aggregates_by_time,
    max_before,
    min_after,
    sum_before,
)
from starbuild.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    SONGS,
    STRING,
    TIME,
    USERS,
    Layout,
    extend_schema,
    struct,
)
from starbuild.session import create_literal_df
from starbuild.sources import staging
from starbuild.sources.tables import Table, store
from starbuild.sources.upserts import UpsertTable
from starbuild.workspace import materialize, resolve_output_folder

CURRENT_SONGS = Layout(
    "current_songs", extend_schema(SONGS.schema, updated_on=DATE, is_new=BOOLEAN)
)

# Tie-breakers for a song's same-day records: the greatest is kept, and nulls sort lowest.
_SONG_DETAILS = ("year", "duration", "title", "artist_id")

_INSERT_REPORT_SCHEMA = struct(
    batch_month=DATE,
    table_name=STRING,
    n_offered=BIGINT,
    n_inserted=BIGINT,
    n_total=BIGINT,
)


def insert_new_rows(table: Table, df: DataFrame) -> tuple[int, int]:
    """Append rows not yet in the table and return the (incoming, inserted) row counts.

    `df` must already be deduplicated.
    """
    table.create()
    incoming_rows = materialize(df)
    new_rows = materialize(table.missing(incoming_rows))
    n_new = new_rows.count()
    if n_new:
        table.append(new_rows)
    return incoming_rows.count(), n_new


def dims_incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load each monthly log delivery into users and time, and report row counts.

    Returns one row per delivery month and table, with the distinct incoming rows, the inserted
    rows and the resulting table size. The final tables match those of a full load, and replaying
    a delivery inserts nothing.
    """
    output = resolve_output_folder(spark, output)
    deliveries = list(staging.iter_monthly_deliveries(staging.events(spark, data_dir)))
    report = []
    for layout, build_dimension in ((USERS, dimensions.users), (TIME, dimensions.time)):
        table = Table(spark, output, layout)
        table.create()
        n_total = table.read().count()
        for month, events in deliveries:
            n_incoming, n_inserted = insert_new_rows(
                table, build_dimension(dimensions.plays(events))
            )
            n_total += n_inserted
            report.append((month, layout.name, n_incoming, n_inserted, n_total))
    return create_literal_df(spark, report, _INSERT_REPORT_SCHEMA)


def current_songs(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, output, CURRENT_SONGS, _get_latest_versions)


def merge_songs(table: UpsertTable, song_records: DataFrame) -> None:
    """Upsert song records. A null `file_date` marks a record from the initial catalogue.

    Each song's record is selected with a max aggregate, so the merge is idempotent and independent
    of delivery order.
    """
    versions = dimensions.filter_songs_with_ids(song_records).select(
        *SONGS.columns,
        col("file_date").alias("updated_on"),
        col("file_date").isNotNull().alias("is_new"),
    )
    table.upsert(versions)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    precedence = F.struct("updated_on", *_SONG_DETAILS)
    songs = versions.groupBy("song_id").agg(
        F.max(precedence).alias("winner"), bool_and("is_new").alias("is_new")
    )
    return songs.select("song_id", "winner.*", "is_new")


def _with_null_file_date(song_records: DataFrame) -> DataFrame:
    return song_records.withColumn("file_date", lit(None).cast(DATE))


def songs_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the catalogue with one current row per song, upserting its updates month by month.

    The latest delivery replaces the entire record, including with nulls. `updated_on` is that
    delivery's date (null for the initial catalogue), and `is_new` flags songs that were not in the
    initial catalogue.
    """
    table = current_songs(spark, resolve_output_folder(spark, output))
    merge_songs(table, _with_null_file_date(staging.song_records(spark, data_dir)))
    for _, delivery in staging.iter_monthly_deliveries(
        staging.song_updates(spark, data_dir)
    ):
        merge_songs(table, delivery)
    return table.read()


def song_versions(song_records: DataFrame) -> DataFrame:
    """Build each song's version history. A null `file_date` marks the initial catalogue.

    Records are first deduplicated to one per song and day, so the number of days bounds the size
    of each window partition.
    """
    daily_records = (
        dimensions.filter_songs_with_ids(song_records)
        .groupBy("song_id", "file_date")
        .agg(F.max(F.struct(*_SONG_DETAILS)).alias("new"))
    )
    song_window = Window.partitionBy("song_id").orderBy("file_date")
    new, old = col("new"), col("old")
    versions = daily_records.withColumn("old", lag(new).over(song_window)).filter(
        ~new.eqNullSafe(old)
    )
    tracked_columns = SONGS.columns[1:]
    changed_columns = [
        when(~new[name].eqNullSafe(old[name]), name) for name in tracked_columns
    ]
    valid_to = lead("file_date").over(song_window)
    return versions.select(
        "song_id",
        row_number().over(song_window).alias("version"),
        *[new[name].alias(name) for name in tracked_columns],
        when(old.isNotNull(), concat_ws(",", *changed_columns)).alias("changed"),
        col("file_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def songs_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the catalogue as a type 2 slowly changing dimension for point-in-time queries.

    Returns one row per song and `version`; an unchanged record does not create a version. `changed`
    lists the fields that differ from the previous version. `valid_from` is null for the initial
    catalogue. `valid_to` is null for the current version, whose values match `songs_upsert`.
    """
    initial_catalogue = _with_null_file_date(staging.song_records(spark, data_dir))
    versions = song_versions(
        initial_catalogue.unionByName(staging.song_updates(spark, data_dir))
    )
    return store(versions, Layout("song_versions", versions.schema), output)


def build_level_periods(events: DataFrame) -> DataFrame:
    """Build each user's contiguous free and paid periods. Timestamp ties resolve to paid."""
    valid_events = events.filter(
        all_non_empty("userId") & has_valid_timestamp() & col("level").isin(FREE, PAID)
    )
    levels_by_ts = valid_events.groupBy(col("userId").alias("user_id"), "ts").agg(
        bool_or(col("level") == PAID).alias("paid")
    )
    with_previous = add_running_aggregates_by_time(
        levels_by_ts, ["user_id"], previous=max_before(F.struct("ts", "paid"))
    )
    level_changes = with_previous.filter(
        ~col("paid").eqNullSafe(col("previous.paid"))
    ).drop("previous")
    periods = add_running_aggregates_by_time(
        materialize(level_changes),
        ["user_id"],
        n_earlier=sum_before(lit(1)),
        next_ts=min_after("ts"),
    )
    return periods.select(
        "user_id",
        (col("n_earlier") + 1).cast(INT).alias("version"),
        when(col("paid"), PAID).otherwise(FREE).alias("level"),
        millis_to_timestamp("ts").alias("valid_from"),
        millis_to_timestamp("next_ts").alias("valid_to"),
        col("next_ts").isNull().alias("is_current"),
    )


def users_level_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write subscription levels as a type 2 slowly changing dimension.

    Returns one row per user and contiguous free or paid period, numbered by `version`. A period
    runs from its first event to the first event of the next; the current one has a null `valid_to`.
    """
    periods = build_level_periods(staging.events(spark, data_dir))
    return store(periods, Layout("user_levels", periods.schema), output)
