"""User analytics: listening profiles, active users, growth, retention and conversion.

Windows here run over a user's days, never their raw events, so the date range bounds their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from starbuild.functions.clock import (
    HOUR_MS,
    millis_to_timestamp,
    month_start,
    utc_date,
    week_start,
)
from starbuild.functions.events import (
    FREE,
    SUBMIT_DOWNGRADE_PAGE,
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    is_play,
    sum_seconds,
)
from starbuild.functions.numbers import sum_or_zero
from starbuild.functions.text import all_non_empty, all_not_null
from starbuild.operators.listening import filter_logged_in_events, user_plays
from starbuild.operators.ordering import compute_exact_medians
from starbuild.operators.skew import SaltingPlan
from starbuild.operators.summaries import union_with_label
from starbuild.sources import staging
from starbuild.workspace import materialize


def build_listening_profiles(events: DataFrame) -> DataFrame:
    """Compute each user's play totals, longest daily streak and most played artist."""
    plays = user_plays(events).withColumnRenamed("userId", "user_id")
    user_days = plays.groupBy("user_id", utc_date("ts").alias("day")).agg(
        count("*").alias("n_plays"),
        sum_seconds().alias("seconds"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    window = Window.partitionBy("user_id").orderBy("day")
    is_consecutive = datediff("day", lag("day").over(window)).eqNullSafe(1)
    user_days = user_days.withColumn("start", when(~is_consecutive, col("day")))
    user_days = user_days.withColumn(
        "streak", datediff("day", F.max("start").over(window)) + 1
    )
    play_stats = user_days.groupBy("user_id").agg(
        F.sum("n_plays").alias("n_plays"),
        F.sum("seconds").alias("seconds"),
        millis_to_timestamp(F.min("first_ts")).alias("first_play"),
        millis_to_timestamp(F.max("last_ts")).alias("last_play"),
        count("*").alias("n_days"),
        F.max("streak").cast("bigint").alias("longest_streak"),
    )
    artist_counts = (
        plays.filter(all_non_empty("artist")).groupBy("user_id", "artist").count()
    )
    artist_stats = artist_counts.groupBy("user_id").agg(
        count("*").alias("n_artists"),
        F.min(struct(-col("count"), "artist"))["artist"].alias("top_artist"),
    )
    return play_stats.join(artist_stats, "user_id", "left").fillna({"n_artists": 0})


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one listening profile per user.

    Each row holds the user's plays and seconds played, first and last play, active days, longest
    streak of consecutive days, distinct artist count and most played artist.
    """
    return build_listening_profiles(staging.events(spark, data_dir))


def count_rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 28-day listener counts without exploding per-user rows.

    On any date, a user is counted only through their latest active day, which applies until their
    next one. Users can therefore be aggregated by (day, days until return) before exploding dates.
    """
    lookbacks = (1, 7, 28)
    max_lookback = max(lookbacks)
    window = Window.partitionBy("userId").orderBy("day")
    user_days = (
        user_plays(events).select("userId", utc_date("ts").alias("day")).distinct()
    )
    intervals = user_days.select(
        "day",
        least(datediff(lead("day").over(window), "day"), lit(max_lookback)).alias(
            "lasts"
        ),
        lag("day").over(window).isNull().alias("is_first"),
    )
    counts = intervals.groupBy("day", "lasts", "is_first").count()
    exploded = counts.withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
    age, n_users = col("age"), col("count")
    daily_counts = exploded.groupBy(date_add("day", age).alias("activity_date")).agg(
        *[
            sum_or_zero(when(age < days, n_users)).alias(f"users_{days}d")
            for days in lookbacks
        ],
        sum_or_zero(when((age == 0) & col("is_first"), n_users)).alias("new_users"),
    )
    active_days = daily_counts.filter(col("users_1d") > 0)
    return active_days.withColumn("stickiness", col("users_1d") / col("users_28d"))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active and first-time listeners per day.

    One row per day with plays, with exact listener counts over the trailing 1, 7 and 28 days.
    `stickiness` is the ratio of daily to 28-day listeners.
    """
    return count_rolling_active_users(staging.events(spark, data_dir))


def compute_weekly_growth(events: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed listeners per week."""
    user_weeks = (
        user_plays(events).select("userId", week_start("ts").alias("week")).distinct()
    )
    window = Window.partitionBy("userId").orderBy("week")
    gap_days = datediff("week", lag("week").over(window))
    next_week = date_add("week", 7)
    classified = user_weeks.select(
        "week",
        when(gap_days == 7, "n_retained")
        .when(gap_days > 7, "n_returned")
        .otherwise("n_new")
        .alias("arrival"),
        when(~lead("week").over(window).eqNullSafe(next_week), "n_lapsed").alias(
            "leaving"
        ),
    )
    states = classified.select(
        stack(lit(2), "week", "arrival", next_week, "leaving").alias(
            "week_start", "move"
        )
    )
    active_states = ("n_new", "n_retained", "n_returned")
    counts = states.groupBy("week_start").agg(
        count_if(col("move").isin(*active_states)).alias("n_active"),
        *[
            count_if(col("move") == state).alias(state)
            for state in (*active_states, "n_lapsed")
        ],
    )
    # Drop the latest row: it holds only the lapses of a week that has not been logged yet.
    latest_week = F.max("week_start").over(Window.partitionBy())
    return (
        counts.withColumn("latest", latest_week)
        .filter("week_start < latest")
        .drop("latest")
    )


def listener_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the weekly change in listeners into new, returned and lapsed users.

    One row per week (starting Monday) with plays or lapses, up to the last week with plays. The
    `n_active` listeners are new, retained from the previous week, or returned after a gap.
    `n_lapsed` counts those who played in the previous week but not this one, so the net change is
    `n_new + n_returned - n_lapsed`.
    """
    return compute_weekly_growth(staging.events(spark, data_dir))


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute active users and retention for each weekly cohort by weeks since sign-up."""
    cohorts = (
        events.filter(all_non_empty("userId") & all_not_null("registration"))
        .groupBy("userId")
        .agg(week_start(F.min("registration")).alias("cohort_week"))
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(count("*").alias("cohort_size"))
    user_weeks = (
        user_plays(events).select("userId", week_start("ts").alias("week")).distinct()
    )
    active_counts = (
        user_weeks.join(cohorts, "userId")
        .withColumn("week_offset", (datediff("week", "cohort_week") / 7).cast("int"))
        .filter(col("week_offset") >= 0)
        .groupBy("cohort_week", "week_offset")
        .agg(count("*").alias("n_active"))
    )
    retention = (col("n_active") / col("cohort_size")).alias("retention")
    return active_counts.join(cohort_sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "n_active", retention
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each weekly sign-up cohort that still plays music in later weeks.

    One row per sign-up week and week offset with at least one play. `cohort_size` includes users
    who never played, so `retention` can start below 1.
    """
    return compute_weekly_retention(staging.events(spark, data_dir))


_FUNNEL_PAGES = {
    "n_viewed": UPGRADE_PAGE,
    "n_upgraded": SUBMIT_UPGRADE_PAGE,
    "n_downgraded": SUBMIT_DOWNGRADE_PAGE,
}


def build_subscription_funnel(events: DataFrame) -> DataFrame:
    """Count the users who reach each funnel step in order, by month of their first free play."""
    events = filter_logged_in_events(events)
    visits = events.filter(col("page").isin(*_FUNNEL_PAGES.values()))
    visits = materialize(visits.select("userId", "page", "ts"))
    salting_plan = SaltingPlan.of(visits, ["userId"])
    free_plays = events.filter(is_play() & (col("level") == FREE)).groupBy("userId")
    reached = materialize(
        free_plays.agg(F.min("ts").alias("start"), F.min("ts").alias("at"))
    )
    steps = {"n_free": reached}
    for name, page in _FUNNEL_PAGES.items():
        eligible = salting_plan.join(
            visits.filter(col("page") == page), reached
        ).filter("ts >= at")
        reached = steps[name] = eligible.groupBy("userId", "start").agg(
            F.min("ts").alias("at")
        )

    start_month = month_start("start").alias("start_month")
    counts = [count_if(col("step") == name).alias(name) for name in steps]
    funnel = union_with_label("step", steps).groupBy(start_month).agg(*counts)
    hours = ((col("at") - col("start")) / HOUR_MS).alias("median_hours")
    medians = compute_exact_medians(
        steps["n_upgraded"].select(start_month, hours), ["start_month"], "median_hours"
    )
    conversion = col("n_upgraded") / col("n_free")
    return funnel.withColumn("conversion", conversion).join(
        medians, "start_month", "left"
    )


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track free listeners through viewing the upgrade page, upgrading and downgrading.

    One row per month of the users' first free play. A step counts only if it occurs at or after the
    previous step. `median_hours` is the exact median time from that play to the upgrade.
    """
    return build_subscription_funnel(staging.events(spark, data_dir))
