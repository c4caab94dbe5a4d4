"""Views of the event log shared by several analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, try_subtract

from starbuild.functions.events import TRACK_COLUMNS, has_valid_timestamp, is_play
from starbuild.functions.text import all_non_empty, all_not_null

# Identifies a step in a session. Sessions can be shared, so a step can have several tracks.
SESSION_STEP_KEYS = ("sessionId", "itemInSession")


def filter_logged_in_events(events: DataFrame) -> DataFrame:
    """Return events from logged-in users that have a valid timestamp."""
    return events.filter(all_non_empty("userId") & has_valid_timestamp())


def user_plays(events: DataFrame) -> DataFrame:
    """Return plays from logged-in users that have a valid timestamp."""
    return filter_logged_in_events(events).filter(is_play())


def track_plays(events: DataFrame) -> DataFrame:
    """Return plays with a non-empty artist and song."""
    return events.filter(is_play() & all_non_empty(*TRACK_COLUMNS))


def session_tracks(events: DataFrame) -> DataFrame:
    """Return each session's play sequence as distinct (sessionId, itemInSession, artist, song)."""
    return (
        track_plays(events)
        .filter(all_not_null(*SESSION_STEP_KEYS))
        .select(*SESSION_STEP_KEYS, *TRACK_COLUMNS)
        .distinct()
    )


def session_artists(events: DataFrame) -> DataFrame:
    """Return distinct (basket, member) rows, with sessions as baskets and artists as members."""
    artist_plays = events.filter(
        is_play() & all_not_null("sessionId") & all_non_empty("artist")
    )
    return (
        artist_plays.select("sessionId", "artist").distinct().toDF("basket", "member")
    )


def shift_to_previous_step(steps: DataFrame) -> DataFrame:
    """Decrement `itemInSession` so that rows can be joined to the previous step of their session."""
    return steps.withColumn("itemInSession", try_subtract("itemInSession", lit(1)))
