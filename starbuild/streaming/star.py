"""Incrementally update star schema tables from a stream of parsed log records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from starbuild.functions.clock import millis_to_timestamp, utc_date
from starbuild.functions.events import TRACK_COLUMNS
from starbuild.operators import dimensions, facts
from starbuild.operators.listening import user_plays
from starbuild.plans.fact_table import FactTable
from starbuild.schemas import (
    BIGINT,
    STRING,
    TIMESTAMP,
    USERS,
    Layout,
    extend_schema,
    struct,
)
from starbuild.sources import staging
from starbuild.sources.upserts import UpsertTable
from starbuild.streaming.runner import StreamJob, replay_events
from starbuild.streaming.state import daily_partitioned_layout, read_time_range

# Duplicate plays share a timestamp, so deduplication only scans the hours present in a batch.
UNIQUE_PLAYS = daily_partitioned_layout(
    "unique_plays",
    struct(
        session_id=BIGINT,
        item_in_session=BIGINT,
        ts=BIGINT,
        user_id=STRING,
        artist=STRING,
        song=STRING,
    ),
)

CURRENT_USERS = Layout(
    "current_users",
    extend_schema(
        USERS.schema, first_seen=TIMESTAMP, last_seen=TIMESTAMP, n_plays=BIGINT
    ),
)

_PLAY_DEDUP_KEY = ("sessionId", "itemInSession", "ts", "userId", *TRACK_COLUMNS)
_USER_COLUMNS = ("userId", "firstName", "lastName", "gender", "level")


class LiveSongplays(StreamJob):
    """Matches plays against a static songs dimension and appends every play to the fact table."""

    name = "songplays"
    fields = ("page", *facts.PLAY_FIELDS)

    def __init__(self, songs: DataFrame, output: str | None = None):
        super().__init__(songs.sparkSession, output)
        self.songs = facts.build_title_index(songs)

    def select(self, stream: DataFrame) -> DataFrame:
        return dimensions.plays(stream).select(*facts.PLAY_FIELDS)

    def apply(self, batch_df: DataFrame, batch_key: str) -> None:
        FactTable(self.spark, self.output).append_batch(
            batch_key, facts.songplays(batch_df, self.songs)
        )

    def result(self) -> DataFrame:
        return FactTable(self.spark, self.output).read()


def stream_songplays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the log as a stream into the songplays fact table and return its contents.

    The rows match `fact_songplays`. Each batch is appended exactly once, late plays go to the
    partition for their event month, and `songplay_id` is unique across batches.
    """
    job = LiveSongplays(staging.songs(spark, data_dir), output)
    return replay_events(job, staging.events(spark, data_dir))


class UniquePlays(StreamJob):
    """Deduplicates plays across batches, regardless of how late a duplicate arrives."""

    name = "unique_plays"
    fields = ("page", *_PLAY_DEDUP_KEY)

    def select(self, stream: DataFrame) -> DataFrame:
        plays = dimensions.plays(stream).select(*_PLAY_DEDUP_KEY, utc_date("ts"))
        return plays.toDF(*UNIQUE_PLAYS.columns)

    def apply(self, batch_df: DataFrame, batch_key: str) -> None:
        table = self.table(UNIQUE_PLAYS)
        stored_plays = read_time_range(table, batch_df)
        if not batch_df.filter(isnull("day")).isEmpty():
            stored_plays = stored_plays.union(table.read_partitions([(None,)]))
        table.append(table.missing(batch_df.distinct(), among=stored_plays))

    def result(self) -> DataFrame:
        return self.table(UNIQUE_PLAYS).read().drop("day")


def stream_dedup_plays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the log as a stream and return the deduplicated plays.

    Returns one row per distinct session, position, timestamp, user and track. Duplicates are dropped
    however late they arrive; a retry with a new timestamp counts as a separate play.
    """
    return replay_events(UniquePlays(spark, output), staging.events(spark, data_dir))


class CurrentUsers(StreamJob):
    """Upserts one row per user. Late plays are counted but never overwrite newer attributes."""

    name = "current_users"
    fields = ("page", "ts", *_USER_COLUMNS)

    def select(self, stream: DataFrame) -> DataFrame:
        event_time = millis_to_timestamp("ts")
        play_count = lit(1).cast(BIGINT)
        user_updates = user_plays(stream).select(
            *_USER_COLUMNS, event_time, event_time, play_count
        )
        return user_updates.toDF(*CURRENT_USERS.columns)

    def apply(self, batch_df: DataFrame, batch_key: str) -> None:
        self._users().upsert(batch_df, batch_key)

    def result(self) -> DataFrame:
        return self._users().read()

    def _users(self) -> UpsertTable:
        return UpsertTable(
            self.spark, self.output, CURRENT_USERS, _get_latest_user_details
        )


def _get_latest_user_details(sightings: DataFrame) -> DataFrame:
    users = sightings.groupBy("user_id").agg(
        F.max(
            F.struct("last_seen", "level", "last_name", "first_name", "gender")
        ).alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.sum("n_plays").alias("n_plays"),
    )
    return users.select("user_id", "latest.*", "first_seen", "n_plays")


def stream_users_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the log as a stream and upsert one current row per user into a users table.

    Name, gender and level come from the user's latest play by event time, not arrival time. Each
    row also includes the user's first and last play times and play count.
    """
    return replay_events(CurrentUsers(spark, output), staging.events(spark, data_dir))
