"""Activity log constants and column expressions for plays, listeners, tracks and listening time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count_distinct, when

from starbuild.functions.clock import MAX_TIMESTAMP_MS
from starbuild.functions.numbers import sum_or_zero
from starbuild.functions.text import empty_to_null

# Page names and subscription levels, exactly as the app logs them.
PLAY_PAGE = "NextSong"
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"
SUBMIT_DOWNGRADE_PAGE = "Submit Downgrade"
FREE = "free"
PAID = "paid"

# The log has no song IDs, so tracks are keyed by the artist and title that the player reports.
TRACK_COLUMNS = ("artist", "song")


def is_play() -> Column:
    return col("page") == PLAY_PAGE


def has_valid_timestamp() -> Column:
    """Check that `ts` is within the timestamp range. Out-of-range values are placeholders."""
    return col("ts").between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS)


def user_id_or_null() -> Column:
    """Return the user ID, or null for the empty ID shared by all logged-out visitors."""
    return empty_to_null("userId")


def count_listeners() -> Column:
    return count_distinct(user_id_or_null())


def sum_seconds() -> Column:
    """Sum the durations of played songs, ignoring null and non-positive values."""
    return sum_or_zero(when(col("length") > 0, col("length")))
