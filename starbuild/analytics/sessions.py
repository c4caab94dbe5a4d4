"""Session analytics: per-session summaries and track skip rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from starbuild.functions.clock import SECOND_MS, millis_to_timestamp
from starbuild.functions.events import (
    TRACK_COLUMNS,
    has_valid_timestamp,
    is_play,
    user_id_or_null,
)
from starbuild.functions.text import all_non_empty, all_not_null
from starbuild.operators import dimensions
from starbuild.operators.ordering import add_running_aggregates_by_time, min_after
from starbuild.operators.skew import skew_join
from starbuild.sources import staging
from starbuild.workspace import materialize


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its user, time range, counts, and entry and exit pages."""
    sort_key = struct("ts", "itemInSession", "page")
    session_users = (
        events.filter(all_not_null("sessionId") & has_valid_timestamp())
        .groupBy(
            col("sessionId").alias("session_id"), user_id_or_null().alias("user_id")
        )
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            count("*").alias("n_events"),
            count_if(is_play()).alias("n_plays"),
        )
    )
    first_event = F.min("first")
    last_event = F.max("last")
    return session_users.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        count("user_id").alias("n_users"),
        millis_to_timestamp(first_event["ts"]).alias("started_at"),
        millis_to_timestamp(last_event["ts"]).alias("ended_at"),
        F.sum("n_events").alias("n_events"),
        F.sum("n_plays").alias("n_plays"),
        first_event["page"].alias("entry_page"),
        last_event["page"].alias("exit_page"),
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a session-level table from the event log.

    Returns one row per session with its minimum user id, user count, start and end times, event
    and play counts, and entry and exit pages.
    """
    return summarise_sessions(staging.events(spark, data_dir))


def with_next_start(plays: DataFrame) -> DataFrame:
    """Add `next_ts`, the start time of the next play in the same session.

    Only distinct timestamps are sorted, which bounds the rows per hour. Joining them back spreads
    a skewed session across all tasks, even if its plays fall within a single hour.
    """
    join_keys = ["sessionId", "ts"]
    next_starts = add_running_aggregates_by_time(
        plays.select(*join_keys).distinct(), ["sessionId"], next_ts=min_after("ts")
    )
    return skew_join(plays, next_starts, join_keys)


def compute_skip_rates(events: DataFrame) -> DataFrame:
    """Compute how often the session's next play starts before each track's halfway point."""
    valid_plays = dimensions.plays(events).filter(
        all_not_null("sessionId") & has_valid_timestamp()
    )
    plays = materialize(
        valid_plays.select("sessionId", "ts", *TRACK_COLUMNS, "length").distinct()
    )
    plays_with_next = with_next_start(plays)
    measurable_plays = plays_with_next.filter(
        all_not_null("next_ts") & (col("length") > 0) & all_non_empty(*TRACK_COLUMNS)
    )
    is_skipped = col("next_ts") - col("ts") < col("length") * (SECOND_MS / 2)
    skip_counts = measurable_plays.groupBy(*TRACK_COLUMNS).agg(
        count("*").alias("n_measured"), count_if(is_skipped).alias("n_skipped")
    )
    return skip_counts.withColumn("skip_rate", col("n_skipped") / col("n_measured"))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each track's skip rate; the event log does not record listening duration.

    A play is measurable if its session has a later play, and skipped if the next play starts before
    half the song's length has elapsed. Returns one row per track with a measurable play.
    """
    return compute_skip_rates(staging.events(spark, data_dir))
