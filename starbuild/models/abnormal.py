"""Detect shared and automated accounts from anomalous listening behaviour.

High play volume alone is not suspicious. Each signal measures something a single person rarely or
never does, so a flag can be explained to the account owner and does not depend on other users.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    stack,
    when,
    xxhash64,
)

from starbuild.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from starbuild.functions.events import TRACK_COLUMNS
from starbuild.functions.numbers import floor_div
from starbuild.functions.text import (
    extract_user_agent_field,
    empty_to_null,
    all_non_empty,
    all_not_null,
)
from starbuild.operators.listening import SESSION_STEP_KEYS, user_plays
from starbuild.sources import staging
from starbuild.workspace import materialize

# An account is flagged when any signal reaches its threshold.
ANOMALY_THRESHOLDS = {
    # Days with plays from different user agents in the same five-minute slot.
    "parallel_days": 10,
    # Peak number of user agents active over the same days. An app update replaces the old agent.
    "installations": 6,
    # Distinct combinations of platform and device type.
    "n_devices": 6,
    # Maximum number of clock hours with a play in one day.
    "hours_in_a_day": 20,
    # Maximum number of plays in one clock hour.
    "plays_in_an_hour": 120,
    # Maximum number of plays of a single track in one day.
    "loops_in_a_day": 100,
}

_SLOT_MS = 5 * MINUTE_MS


def compute_account_signals(events: DataFrame) -> DataFrame:
    """Return each user's deduplicated play count and the signals in `ANOMALY_THRESHOLDS`."""
    raw_plays = user_plays(events).withColumnRenamed("userId", "user_id")
    day = floor_div("ts", DAY_MS)
    user_agents = materialize(
        raw_plays.filter(all_non_empty("userAgent"))
        .groupBy("user_id", "userAgent")
        .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    )
    # Tracks and user agents are only compared for equality, so hashes replace the long strings.
    track_hash = when(all_non_empty(*TRACK_COLUMNS), xxhash64(*TRACK_COLUMNS)).alias(
        "track"
    )
    agent_hash = when(all_non_empty("userAgent"), xxhash64("userAgent")).alias("agent")
    plays = materialize(
        raw_plays.select("user_id", *SESSION_STEP_KEYS, "ts", track_hash, agent_hash)
        .distinct()
        .drop(*SESSION_STEP_KEYS)
    )
    plays = plays.withColumn("day", day)

    signals = _compute_activity_signals(plays)
    for extra_signal in (
        _count_max_daily_repeats(plays),
        _count_devices(user_agents),
        _count_concurrent_installations(user_agents),
    ):
        signals = signals.join(extra_signal, "user_id", "left")
    return signals.fillna(0).select("user_id", "n_plays", *ANOMALY_THRESHOLDS)


def _compute_activity_signals(plays: DataFrame) -> DataFrame:
    hour = floor_div("ts", HOUR_MS).alias("hour")
    slot = floor_div("ts", _SLOT_MS)
    slot_stats = plays.groupBy("user_id", "day", hour, slot).agg(
        count("*").alias("n"), (F.min("agent") != F.max("agent")).alias("parallel")
    )
    aggregations = F.sum("n").alias("n"), bool_or("parallel").alias("parallel")
    hourly_stats = slot_stats.groupBy("user_id", "day", "hour").agg(*aggregations)
    daily_stats = hourly_stats.groupBy("user_id", "day").agg(
        *aggregations, count("*").alias("n_hours"), F.max("n").alias("busiest_hour")
    )
    return daily_stats.groupBy("user_id").agg(
        F.sum("n").alias("n_plays"),
        count_if("parallel").alias("parallel_days"),
        F.max("n_hours").alias("hours_in_a_day"),
        F.max("busiest_hour").alias("plays_in_an_hour"),
    )


def _count_max_daily_repeats(plays: DataFrame) -> DataFrame:
    repeats = (
        plays.filter(all_not_null("track")).groupBy("user_id", "day", "track").count()
    )
    return repeats.groupBy("user_id").agg(F.max("count").alias("loops_in_a_day"))


def _count_devices(user_agents: DataFrame) -> DataFrame:
    device = concat_ws(
        ";",
        extract_user_agent_field("userAgent", 0),
        extract_user_agent_field("userAgent", 1),
    )
    return user_agents.groupBy("user_id").agg(
        count_distinct(empty_to_null(device)).alias("n_devices")
    )


def _count_concurrent_installations(user_agents: DataFrame) -> DataFrame:
    """Return peak concurrent user agents per user, each active over [first_day, last_day)."""
    deltas = stack(lit(2), "first_day", lit(1), "last_day", lit(-1)).alias(
        "day", "step"
    )
    daily_deltas = (
        user_agents.select("user_id", deltas)
        .groupBy("user_id", "day")
        .agg(F.sum("step").alias("net"))
    )
    active_count = F.sum("net").over(Window.partitionBy("user_id").orderBy("day"))
    peak_count = greatest(F.max("in_use"), lit(1)).alias("installations")
    return (
        daily_deltas.withColumn("in_use", active_count)
        .groupBy("user_id")
        .agg(peak_count)
    )


def flag_abnormal_accounts(
    events: DataFrame, thresholds: Mapping[str, int] = ANOMALY_THRESHOLDS
) -> DataFrame:
    """Return each user's signals, `score` (highest signal-to-threshold ratio), flag and reasons."""
    ratios = {
        signal: col(signal) / threshold for signal, threshold in thresholds.items()
    }
    score = array_max(array(*ratios.values()))
    reasons = concat_ws(
        ",", *[when(ratio >= 1, signal) for signal, ratio in ratios.items()]
    )
    anomaly_columns = {
        "score": score,
        "is_abnormal": score >= 1,
        "reasons": empty_to_null(reasons),
    }
    return compute_account_signals(events).withColumns(anomaly_columns)


def abnormal_listener_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shared or automated accounts, whose plays distort charts and recommendations.

    Returns one row per listener with the signals in `ANOMALY_THRESHOLDS`. `score` is the highest
    signal-to-threshold ratio. A score of 1 or more sets `is_abnormal`, and `reasons` lists the
    signals that reached their thresholds.
    """
    return flag_abnormal_accounts(staging.events(spark, data_dir))
