"""Artist shares of subscription revenue under the pro rata and user-centric payout models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from starbuild.functions.clock import month_start
from starbuild.functions.events import PAID, TRACK_COLUMNS
from starbuild.functions.text import all_not_null
from starbuild.operators.listening import (
    SESSION_STEP_KEYS,
    track_plays,
    filter_logged_in_events,
)
from starbuild.operators.skew import skew_join
from starbuild.sources import staging
from starbuild.workspace import materialize


def compute_payout_shares(events: DataFrame) -> DataFrame:
    """Compute each artist's monthly share of paid plays and of subscriptions."""
    paid_plays = track_plays(filter_logged_in_events(events)).filter(
        col("level") == PAID
    )
    # Deduplicate resent plays so they are not paid twice, even if the duplicate has a later
    # timestamp. If a session step key is null, duplicates must also have identical timestamps.
    fallback_ts = when(~all_not_null(*SESSION_STEP_KEYS), col("ts"))
    by_dedup_key = paid_plays.groupBy(
        "userId", *SESSION_STEP_KEYS, *TRACK_COLUMNS, fallback_ts
    )
    deduped_plays = by_dedup_key.agg(month_start(F.min("ts")).alias("month_start"))
    play_counts = materialize(
        deduped_plays.groupBy("month_start", "userId", "artist").count()
    )
    subscriber_keys = ["month_start", "userId"]
    subscriber_totals = play_counts.groupBy(*subscriber_keys).agg(
        F.sum("count").alias("own_plays")
    )
    artist_totals = (
        skew_join(play_counts, subscriber_totals, subscriber_keys)
        .groupBy("month_start", "artist")
        .agg(
            F.sum("count").alias("n_plays"),
            count("*").alias("n_subscribers"),
            F.sum(col("count") / col("own_plays")).alias("subscriptions"),
        )
    )
    monthly_totals = subscriber_totals.groupBy("month_start").agg(
        F.sum("own_plays").alias("all_plays"), count("*").alias("all_subscribers")
    )
    return artist_totals.join(monthly_totals, "month_start").select(
        "month_start",
        "artist",
        "n_plays",
        "n_subscribers",
        (col("n_plays") / col("all_plays")).alias("pro_rata_share"),
        (col("subscriptions") / col("all_subscribers")).alias("user_centric_share"),
    )


def artist_royalty_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's monthly pro rata and user-centric shares of subscription revenue.

    One row per month and artist with paid-tier plays; resent plays are deduplicated. The pro rata
    model weights every play equally. The user-centric model weights every subscriber equally and
    splits their fee among the artists they played, so a heavy user cannot allocate more than their
    own fee. Each share column sums to 1 per month.
    """
    return compute_payout_shares(staging.events(spark, data_dir))
