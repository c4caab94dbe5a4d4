"""Service traffic metrics: plays by weekday and hour, audience, platform and peak concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    grouping_id,
    least,
    lit,
    stack,
    struct,
)

from starbuild.functions.clock import (
    MAX_TIMESTAMP_MS,
    SECOND_MS,
    calendar_fields,
    millis_to_timestamp,
    month_start,
    utc_date,
    millis_to_truncated_timestamp,
)
from starbuild.functions.events import (
    count_listeners,
    has_valid_timestamp,
    is_play,
    sum_seconds,
)
from starbuild.functions.text import extract_user_agent_field
from starbuild.operators import dimensions
from starbuild.operators.ordering import add_running_aggregates_by_time, sum_before
from starbuild.sources import staging

MIN_ERROR_STATUS = 400


def aggregate_by_weekday_hour(events: DataFrame) -> DataFrame:
    """Count plays and listeners by weekday, hour and level, with the share of the level's plays."""
    calendar = calendar_fields(millis_to_truncated_timestamp("ts"))
    hourly_counts = (
        dimensions.plays(events)
        .filter(has_valid_timestamp())
        .groupBy(
            calendar["weekday"].alias("weekday"),
            calendar["hour"].alias("hour"),
            "level",
        )
        .agg(count("*").alias("n_plays"), count_listeners().alias("n_listeners"))
    )
    level_total = F.sum("n_plays").over(Window.partitionBy("level"))
    return hourly_counts.withColumn("share", col("n_plays") / level_total)


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listening activity by weekday and hour.

    One row per UTC weekday (1 is Sunday), hour and level, with plays, listeners and the row's
    `share` of that level's plays.
    """
    return aggregate_by_weekday_hour(staging.events(spark, data_dir))


def build_audience_cube(events: DataFrame) -> DataFrame:
    """Build a cube of totals by month, level and gender; `rolled_up` is the grouping id."""
    cube_columns = ("month_start", "level", "gender")
    # Pre-aggregate to sessions, because the cube replicates each input row per grouping set.
    sessions = (
        dimensions.plays(events)
        .withColumn("month_start", month_start("ts"))
        .groupBy(*cube_columns, "userId", "sessionId")
        .agg(count("*").alias("n_plays"), sum_seconds().alias("seconds"))
    )
    cube = sessions.cube(*cube_columns).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("n_plays").alias("n_plays"),
        count_listeners().alias("n_listeners"),
        count_distinct("sessionId").alias("n_sessions"),
        (F.sum("seconds") / 3600).alias("hours"),
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays, listeners, sessions and hours for every combination of month, level and gender.

    A rolled-up column is null. To distinguish that from an unknown value, the `rolled_up` bitmask
    adds 4 for the month, 2 for the level and 1 for the gender, so 7 marks the grand total.
    """
    return build_audience_cube(staging.events(spark, data_dir))


def aggregate_by_platform(events: DataFrame) -> DataFrame:
    """Count events, plays, users and errors by the platform and device in the user agent."""
    # A user's events mostly share a user agent, so pre-aggregating leaves few strings to parse.
    agent_counts = events.groupBy("userAgent", "userId").agg(
        count("*").alias("n_events"),
        count_if(is_play()).alias("n_plays"),
        count_if(col("status") >= MIN_ERROR_STATUS).alias("n_errors"),
    )
    platform, device = (
        extract_user_agent_field("userAgent", index) for index in (0, 1)
    )
    totals = agent_counts.groupBy(
        platform.alias("platform"), device.alias("device")
    ).agg(
        F.sum("n_events").alias("n_events"),
        F.sum("n_plays").alias("n_plays"),
        count_listeners().alias("n_users"),
        F.sum("n_errors").alias("n_errors"),
    )
    return totals.withColumn("error_rate", col("n_errors") / col("n_events"))


def platform_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and error rates by platform and device.

    Platform and device are parsed from the first parenthesised part of the user agent and are null
    if absent. All pages are included, and a status of 400 or above counts as an error.
    """
    return aggregate_by_platform(staging.events(spark, data_dir))


def compute_daily_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute each day's peak number of concurrent plays and when it was first reached.

    Uses a sweep line: each play emits +1 at its start and -1 at its end, and concurrency is the
    running sum.
    """
    plays = dimensions.plays(events).filter(
        has_valid_timestamp() & (col("length") >= 1)
    )
    # Cap the length to avoid overflow; a capped play still ends after every valid timestamp.
    seconds = floor(least("length", lit(2 * MAX_TIMESTAMP_MS / SECOND_MS)))
    end = col("ts") + seconds * SECOND_MS
    deltas = plays.select(stack(lit(2), "ts", lit(1), end, lit(-1)).alias("ts", "step"))
    net_deltas = deltas.groupBy("ts").agg(
        F.sum("step").alias("change"), count_if(col("step") > 0).alias("n_started")
    )
    running = add_running_aggregates_by_time(
        net_deltas, [], load_before=sum_before("change")
    )
    concurrency = (col("load_before") + col("change")).alias("load")
    daily_peaks = (
        running.filter(col("n_started") > 0)
        .groupBy(utc_date("ts").alias("play_date"))
        .agg(
            F.sum("n_started").alias("n_started"),
            F.max(struct(concurrency, -col("ts"), "ts")).alias("top"),
        )
    )
    peak_columns = {"peak": col("top.load"), "peak_at": millis_to_timestamp("top.ts")}
    return daily_peaks.withColumns(peak_columns).drop("top")


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent plays per day, for capacity planning.

    A play is assumed to run for its full length, even past midnight. One row per day on which a
    play starts, with the `peak` and the timestamp at which it was first reached.
    """
    return compute_daily_peak_concurrency(staging.events(spark, data_dir))
