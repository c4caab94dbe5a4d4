"""Charts: the most played tracks by week and by state, and the most played artists by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc,
    explode_outer,
    lit,
    month,
    year,
)

from starbuild.functions.clock import month_start, week_start
from starbuild.functions.events import (
    TRACK_COLUMNS,
    count_listeners,
    has_valid_timestamp,
)
from starbuild.functions.text import all_non_empty, all_not_null, extract_states
from starbuild.operators import dimensions
from starbuild.operators.listening import track_plays
from starbuild.operators.ordering import (
    add_running_aggregates_by_order,
    sum_before,
    top_rows,
)
from starbuild.operators.skew import skew_join
from starbuild.sources import staging
from starbuild.workspace import materialize


def build_weekly_song_chart(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's top tracks, with their position in the previous week's full ranking."""
    chart_keys = ["week_start", *TRACK_COLUMNS]
    plays = (
        track_plays(events)
        .filter(has_valid_timestamp())
        .withColumn("week_start", week_start("ts"))
    )
    counts = plays.groupBy(*chart_keys).agg((-count("*")).alias("minus_plays"))
    ordered = add_running_aggregates_by_order(
        counts,
        ["week_start"],
        ["minus_plays", *TRACK_COLUMNS],
        n_ahead=sum_before(lit(1)),
    )
    ranked = ordered.withColumn("position", (col("n_ahead") + 1).cast("int"))
    chart = materialize(ranked.filter(col("position") <= top_n))
    # Rescanning the log for the top tracks is cheaper than shuffling user ids for every track.
    chart_plays = skew_join(
        plays.select(*chart_keys, "userId"),
        chart.select(*chart_keys),
        chart_keys,
        "left_semi",
    )
    listener_counts = chart_plays.groupBy(*chart_keys).agg(
        count_listeners().alias("n_listeners")
    )
    previous_positions = ranked.select(
        date_add("week_start", 7).alias("week_start"),
        *TRACK_COLUMNS,
        col("position").alias("previous_position"),
    )
    n_plays = (-col("minus_plays")).alias("n_plays")
    return (
        chart.join(listener_counts, chart_keys)
        .join(previous_positions, chart_keys, "left")
        .select(
            "week_start",
            "position",
            *TRACK_COLUMNS,
            n_plays,
            "n_listeners",
            "previous_position",
        )
    )


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 20 tracks, with listener counts and the previous week's position.

    Weeks start on Monday, and ties are broken by artist and title. `previous_position` is the rank
    among all of the previous week's tracks, so it can exceed 20; it is null if there were no plays.
    """
    return build_weekly_song_chart(staging.events(spark, data_dir))


def build_monthly_artist_chart(
    events: DataFrame, song_records: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's top catalogue artists by fact row count; ties share a rank."""
    plays = dimensions.plays(events).filter(
        has_valid_timestamp() & all_not_null("song")
    )
    plays = plays.select(month_start("ts").alias("month_start"), "song", "userId")
    titles = (
        dimensions.songs(song_records)
        .groupBy(col("title").alias("song"), "artist_id")
        .agg(count("*").alias("n_songs"))
    )
    chart_keys = ["month_start", "artist_id"]
    # Pre-aggregate plays and songs before the join to avoid generating individual fact rows.
    counts = materialize(
        skew_join(titles, plays.groupBy("month_start", "song").count(), ["song"])
        .groupBy(*chart_keys)
        .agg(F.sum(col("count") * col("n_songs")).alias("n_rows"))
    )
    rank = F.rank().over(Window.partitionBy("month_start").orderBy(desc("n_rows")))
    chart = counts.withColumn("rank", rank).filter(col("rank") <= top_n)
    chart_titles = skew_join(titles, chart.select(*chart_keys), ["artist_id"])
    listener_counts = (
        skew_join(plays, materialize(chart_titles), ["month_start", "song"])
        .groupBy(*chart_keys)
        .agg(count_listeners().alias("n_listeners"))
    )
    monthly_totals = counts.groupBy("month_start").agg(F.sum("n_rows").alias("total"))
    named_records = song_records.filter(all_non_empty("artist_name"))
    artist_names = named_records.groupBy("artist_id").agg(
        F.min("artist_name").alias("name")
    )
    report = chart.join(listener_counts, chart_keys).join(monthly_totals, "month_start")
    return report.join(artist_names, "artist_id", "left").select(
        year("month_start").alias("year"),
        month("month_start").alias("month"),
        "artist_id",
        "name",
        "rank",
        "n_rows",
        "n_listeners",
        (col("n_rows") / col("total")).alias("share"),
    )


def monthly_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played catalogue artists of each month.

    Artists are ranked by fact row count, so a shared title counts for each of its artists; ties
    share a rank. `share` is the artist's fraction of the month's matched fact rows.
    """
    return build_monthly_artist_chart(
        staging.events(spark, data_dir), staging.song_records(spark, data_dir)
    )


def build_state_song_chart(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top tracks per state. Multi-state areas count in each; unknown states are null."""
    state_plays = track_plays(events).withColumn(
        "state", explode_outer(extract_states("location"))
    )
    counts = state_plays.groupBy("state", *TRACK_COLUMNS).agg(
        count("*").alias("n_plays")
    )
    chart = top_rows(counts, ["state"], [desc("n_plays"), *TRACK_COLUMNS], top_n)
    state_totals = counts.groupBy(col("state").alias("of_state")).agg(
        F.sum("n_plays").alias("total")
    )
    return chart.join(state_totals, col("state").eqNullSafe(col("of_state"))).select(
        "state",
        "position",
        *TRACK_COLUMNS,
        "n_plays",
        (col("n_plays") / col("total")).alias("share"),
    )


def top_songs_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played tracks per state, based on listener location.

    Plays from a multi-state area count in each state, and plays without a state are grouped under
    null. `share` is the fraction of the state's plays. Ties are broken by artist and title.
    """
    return build_state_song_chart(staging.events(spark, data_dir))
