"""Streaming user journey analysis: listening sessions and plays preceding an upgrade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode

from starbuild.functions.clock import HOUR_MS, MINUTE_MS, millis_to_timestamp, utc_date
from starbuild.functions.events import (
    PLAY_PAGE,
    SUBMIT_UPGRADE_PAGE,
    TRACK_COLUMNS,
    is_play,
    sum_seconds,
)
from starbuild.functions.numbers import floor_to
from starbuild.operators.listening import filter_logged_in_events, user_plays
from starbuild.operators.skew import skew_join
from starbuild.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, Layout, struct
from starbuild.sources import staging
from starbuild.sources.upserts import UpsertTable
from starbuild.streaming.runner import StreamJob, replay_events
from starbuild.streaming.state import daily_partitioned_layout, read_time_range

IDLE_TIMEOUT_MS = 30 * MINUTE_MS

# Partial sessions from individual batches. A late play adds a fragment that is merged on read.
SESSION_FRAGMENTS = Layout(
    "spell_pieces",
    struct(
        user_id=STRING, first_ts=BIGINT, last_ts=BIGINT, n_plays=BIGINT, seconds=DOUBLE
    ),
)

LOOKBACK_MS = HOUR_MS

SEEN_PLAYS = daily_partitioned_layout(
    "seen_plays", struct(user_id=STRING, ts=BIGINT, artist=STRING, song=STRING)
)
SEEN_UPGRADES = daily_partitioned_layout(
    "seen_upgrades", struct(user_id=STRING, ts=BIGINT)
)
UPGRADE_PLAYS = Layout(
    "upgrade_plays",
    struct(
        user_id=STRING,
        upgraded_at=TIMESTAMP,
        played_at=TIMESTAMP,
        artist=STRING,
        song=STRING,
    ),
)


class ListeningSpells(StreamJob):
    """Sessionizes each user's plays, ending a session after more than 30 minutes of inactivity."""

    name = "listening_spells"
    fields = ("page", "userId", "ts", "length")

    def select(self, stream: DataFrame) -> DataFrame:
        return user_plays(stream).select(col("userId").alias("user_id"), "ts", "length")

    def apply(self, batch_df: DataFrame, batch_key: str) -> None:
        # Plays in the same half hour always share a session. Pre-aggregating them caps each user
        # at 48 rows per day, which limits skew in the window functions below.
        half_hour = floor_to("ts", IDLE_TIMEOUT_MS).alias("half_hour")
        fragments = batch_df.groupBy("user_id", half_hour).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_plays"),
            sum_seconds().alias("seconds"),
        )
        self._spells().upsert(fragments, batch_key)

    def result(self) -> DataFrame:
        """Return the merged sessions, including those that are still open."""
        return (
            self._spells()
            .read()
            .select(
                "user_id",
                millis_to_timestamp("first_ts").alias("first_play"),
                millis_to_timestamp("last_ts").alias("last_play"),
                "n_plays",
                "seconds",
            )
        )

    def _spells(self) -> UpsertTable:
        return UpsertTable(
            self.spark, self.output, SESSION_FRAGMENTS, _merge_session_fragments
        )


def _merge_session_fragments(pieces: DataFrame) -> DataFrame:
    """Merge each user's session fragments that overlap or are at most the idle timeout apart."""
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        user_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = pieces.withColumn(
        "opens", col("first_ts") - previous_end > IDLE_TIMEOUT_MS
    )
    with_session_ids = with_start_flags.withColumn(
        "spell", count_if("opens").over(user_window)
    )
    sessions = with_session_ids.groupBy("user_id", "spell").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_plays").alias("n_plays"),
        F.sum("seconds").alias("seconds"),
    )
    return sessions.drop("spell")


def stream_listening_spells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the log as a stream and build listening sessions, ignoring the app's session IDs.

    Returns one row per user and session, with its first and last play, play count and seconds.
    A session ends after more than 30 idle minutes; a late play can extend one or merge two.
    """
    return replay_events(
        ListeningSpells(spark, output), staging.events(spark, data_dir)
    )


class PlaysBeforeUpgrade(StreamJob):
    """Joins each upgrade to the user's plays in the preceding hour, regardless of arrival order.

    Each pair is written by the batch containing whichever of its two rows arrives last.
    """

    name = "plays_before_upgrade"
    fields = ("page", "userId", "ts", *TRACK_COLUMNS)

    def select(self, stream: DataFrame) -> DataFrame:
        events = filter_logged_in_events(stream).filter(
            col("page").isin(PLAY_PAGE, SUBMIT_UPGRADE_PAGE)
        )
        user_id = col("userId").alias("user_id")
        day = utc_date("ts").alias("day")
        return events.select("page", user_id, "ts", *TRACK_COLUMNS, day)

    def apply(self, batch_df: DataFrame, batch_key: str) -> None:
        plays = batch_df.filter(is_play()).select(*SEEN_PLAYS.columns)
        upgrades = batch_df.filter(~is_play()).select(*SEEN_UPGRADES.columns)
        seen_plays = read_time_range(
            self.table(SEEN_PLAYS), upgrades, before_ms=LOOKBACK_MS
        )
        seen_upgrades = read_time_range(
            self.table(SEEN_UPGRADES), plays, after_ms=LOOKBACK_MS
        )
        pairs = _pairs(plays, upgrades.union(seen_upgrades)).union(
            _pairs(seen_plays, upgrades)
        )
        # Write the pairs first: this batch must not appear in the state tables until they are stored.
        self.table(UPGRADE_PLAYS).append_once(batch_key, pairs)
        self.table(SEEN_PLAYS).append_once(batch_key, plays)
        self.table(SEEN_UPGRADES).append_once(batch_key, upgrades)

    def result(self) -> DataFrame:
        return self.table(UPGRADE_PLAYS).read()


def _pairs(plays: DataFrame, upgrades: DataFrame) -> DataFrame:
    """Interval-join plays to upgrades using an equi-join on two hourly buckets per upgrade."""
    hour = floor_to("ts", LOOKBACK_MS)
    upgrades = upgrades.select(
        "user_id",
        col("ts").alias("upgrade_ts"),
        explode(array(hour - LOOKBACK_MS, hour)).alias("hour"),
    )
    candidates = skew_join(
        plays.withColumn("hour", hour), upgrades, ["user_id", "hour"]
    )
    return candidates.filter(
        (col("upgrade_ts") - col("ts")).between(0, LOOKBACK_MS)
    ).select(
        "user_id",
        millis_to_timestamp("upgrade_ts").alias("upgraded_at"),
        millis_to_timestamp("ts").alias("played_at"),
        *TRACK_COLUMNS,
    )


def stream_plays_before_upgrade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the log as a stream and join each upgrade to the songs played just before it.

    Returns one row per upgrade and play by the same user in the preceding hour (bounds inclusive),
    across all sessions. This shows which music drives paid conversions.
    """
    return replay_events(
        PlaysBeforeUpgrade(spark, output), staging.events(spark, data_dir)
    )
