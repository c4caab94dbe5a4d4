"""Single-pass approximate aggregations over the event log using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from starbuild.functions.clock import month_start, utc_date
from starbuild.functions.events import has_valid_timestamp
from starbuild.functions.text import all_non_empty, all_not_null
from starbuild.operators import dimensions
from starbuild.operators.listening import user_plays
from starbuild.schemas import BIGINT, BINARY, DATE, Layout, struct
from starbuild.sources import staging
from starbuild.sources.tables import store

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

DAILY_AUDIENCE_LAYOUT = Layout(
    "daily_audience", struct(day=DATE, n_plays=BIGINT, audience=BINARY)
)

PERCENTILES = (25, 50, 75, 95, 99)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# With this many counters, the frequent-items sketch has an error below 0.05% of all plays.
_TITLE_SKETCH_SIZE = 6000
_NUM_MERGE_TASKS = 512


def _listener_sketch_agg() -> Column:
    return hll_sketch_agg("userId", _HLL_LG_CONFIG_K)


def estimate_artist_listeners(events: DataFrame) -> DataFrame:
    """Return the exact play count and approximate distinct listener count per artist."""
    plays = dimensions.plays(events).filter(all_non_empty("artist", "userId"))
    return plays.groupBy("artist").agg(
        count("*").alias("n_plays"),
        hll_sketch_estimate(_listener_sketch_agg()).alias("listeners"),
    )


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per artist without storing user id sets.

    Returns one row per artist, with an exact play count and `listeners` from a HyperLogLog sketch
    with a standard error of 0.8%.
    """
    return estimate_artist_listeners(staging.events(spark, data_dir))


def build_daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Return one row per day with its play count and a HyperLogLog sketch of its listeners."""
    by_day = user_plays(events).groupBy(utc_date("ts").alias("day"))
    return by_day.agg(
        count("*").alias("n_plays"), _listener_sketch_agg().alias("audience")
    )


def roll_up_audience_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into listener counts by day, week, month and all time."""
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": trunc("day", "month"),
        "all": lit(None).cast(DATE),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    exploded = daily_sketches.select(
        explode(periods).alias("grain", "period_start"), "n_plays", "audience"
    )
    return exploded.groupBy("grain", "period_start").agg(
        F.sum("n_plays").alias("n_plays"),
        hll_sketch_estimate(hll_union_agg("audience")).alias("listeners"),
    )


def approx_audience_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily audience sketches and roll them up to longer periods without rescanning events.

    Returns one row per day, week and month, plus an all-time row, identified by `grain`. Daily
    distinct counts are not additive, but their sketches can be merged, with a 0.8% standard error.
    """
    daily_sketches = store(
        build_daily_audience_sketches(staging.events(spark, data_dir)),
        DAILY_AUDIENCE_LAYOUT,
        output,
    )
    return roll_up_audience_sketches(daily_sketches)


def estimate_length_quantiles(events: DataFrame) -> DataFrame:
    """Estimate percentiles of played song length by month and level; each is an observed value."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    quantiles = (
        dimensions.plays(events)
        .filter(has_valid_timestamp() & all_not_null("length"))
        .groupBy(month_start("ts").alias("month_start"), "level")
        .agg(
            count("*").alias("n_plays"),
            percentile_approx("length", probabilities, _QUANTILE_ACCURACY).alias(
                "lengths"
            ),
        )
    )
    length_by_percentile = map_from_arrays(lit(list(PERCENTILES)), "lengths")
    exploded = quantiles.select(
        "*", explode(length_by_percentile).alias("percent", "length")
    )
    return exploded.select("month_start", "level", "percent", "n_plays", "length")


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the length distribution of played songs.

    Returns one row per month, level and `percent` (25, 50, 75, 95 and 99). The rank error of each
    `length` is at most 0.05% of the group's plays.
    """
    return estimate_length_quantiles(staging.events(spark, data_dir))


def find_heavy_hitter_titles(events: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return titles whose estimated play count is at least `min_share` of all plays.

    No event rows are shuffled. Each task builds one sketch, and sketches are merged in two stages
    so that the final task does not receive one from every upstream task.
    """
    partial_sketches = (
        dimensions.plays(events)
        .filter(all_not_null("song"))
        .groupBy((spark_partition_id() % _NUM_MERGE_TASKS).alias("merge_task"))
        .agg(
            count("*").alias("n_plays"),
            expr(f"approx_top_k_accumulate(song, {_TITLE_SKETCH_SIZE})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so empty input gives an empty result; merging zero sketches would fail.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("n_plays").alias("total_plays"),
        expr(f"approx_top_k_combine(sketch, {_TITLE_SKETCH_SIZE})").alias("sketch"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {_TITLE_SKETCH_SIZE})")
    titles = merged.select(
        inline(top_k).alias("song", "estimated_plays"), "total_plays"
    )
    return titles.filter(col("estimated_plays") >= min_share * col("total_plays"))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter titles: all above 0.5% of plays, and none below 0.4%.

    These are the hot keys that skew the fact table join. The error in `estimated_plays` is below
    0.05% of `total_plays`, which is exact.
    """
    return find_heavy_hitter_titles(staging.events(spark, data_dir))
