"""Streaming play counts over event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    when,
)

from starbuild.functions.clock import (
    HOUR_MS,
    millis_to_timestamp,
    month_start,
    utc_date,
    week_start,
)
from starbuild.functions.events import TRACK_COLUMNS, has_valid_timestamp, sum_seconds
from starbuild.functions.numbers import floor_to
from starbuild.functions.text import all_not_null
from starbuild.operators import dimensions
from starbuild.operators.listening import track_plays
from starbuild.operators.ordering import top_rows
from starbuild.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    LOG_RECORD,
    STRING,
    TIMESTAMP,
    Layout,
    extend_schema,
    struct,
)
from starbuild.session import will_broadcast
from starbuild.sources import staging
from starbuild.streaming.runner import StreamJob, replay_events
from starbuild.streaming.state import daily_partitioned_layout, read_time_range
from starbuild.workspace import materialize

ALLOWED_DELAY_DAYS = 2

HOURLY_PLAYS = Layout(
    "hourly_plays",
    struct(
        hour_start=TIMESTAMP,
        level=STRING,
        n_plays=BIGINT,
        seconds=DOUBLE,
        n_rejected=BIGINT,
        month=DATE,
    ),
    partition_by=("month",),
)
REJECTED_PLAYS = Layout("rejected_plays", extend_schema(LOG_RECORD, file_date=DATE))

SLOT_MS = 6 * HOUR_MS
SLOTS_PER_WINDOW = 4
TRENDING_TOP_N = 3

# Offset between the start times of a window's first and last slots.
_WINDOW_OVERLAP_MS = (SLOTS_PER_WINDOW - 1) * SLOT_MS

# `ts` is the slot start time.
SLOT_COUNTS = daily_partitioned_layout(
    "slot_counts", struct(ts=BIGINT, artist=STRING, song=STRING, n_plays=BIGINT)
)
TRENDING = Layout(
    "trending",
    struct(
        window_start=TIMESTAMP,
        position=INT,
        artist=STRING,
        song=STRING,
        n_plays=BIGINT,
        week=DATE,
    ),
    partition_by=("week",),
)


class HourlyPlays(StreamJob):
    """Counts plays per hour and level, and quarantines those that arrive too late or too early.

    Lateness is based on each play's `file_date`, so it does not depend on batch boundaries.
    """

    name = "hourly_plays"
    fields = REJECTED_PLAYS.columns

    def select(self, stream: DataFrame) -> DataFrame:
        delay_days = datediff("file_date", utc_date("ts"))
        is_on_time = delay_days.between(0, ALLOWED_DELAY_DAYS).eqNullSafe(True)
        plays = dimensions.plays(stream).filter(has_valid_timestamp())
        return plays.select(
            "ts",
            "level",
            when(is_on_time, col("length")).alias("length"),
            when(~is_on_time, F.struct(*self.fields)).alias("rejected"),
        )

    def apply(self, batch_df: DataFrame, batch_key: str) -> None:
        rejected = batch_df.filter(all_not_null("rejected")).select("rejected.*")
        self.table(REJECTED_PLAYS).append_once(batch_key, rejected)
        hour_start = millis_to_timestamp(floor_to("ts", HOUR_MS)).alias("hour_start")
        hourly_totals = batch_df.groupBy(
            month_start("ts").alias("month"), hour_start, "level"
        ).agg(
            count_if(isnull("rejected")).alias("n_plays"),
            sum_seconds().alias("seconds"),
            count("rejected").alias("n_rejected"),
        )
        self.table(HOURLY_PLAYS).merge(hourly_totals, _sum_hourly_totals, batch_key)

    def result(self) -> DataFrame:
        return self.table(HOURLY_PLAYS).read().drop("month")


def _sum_hourly_totals(hours: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("n_plays", "seconds", "n_rejected")]
    return hours.groupBy("month", "hour_start", "level").agg(*totals)


def stream_hourly_plays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the log as a stream and compute hourly play counts per level.

    Returns one row per hour and level. Plays that arrive within two days count toward `n_plays` and
    `seconds`; the rest count toward `n_rejected` and are stored in full in a quarantine table.
    """
    return replay_events(HourlyPlays(spark, output), staging.events(spark, data_dir))


class TrendingSongs(StreamJob):
    """Maintains the top tracks for 24-hour windows that slide every six hours.

    Each batch appends its counts per six-hour slot. Counts only increase, so a window's new top
    tracks come from its previous top tracks or the batch's, and only the latter need reaggregating.
    """

    name = "trending_songs"
    fields = ("page", "ts", *TRACK_COLUMNS)

    def select(self, stream: DataFrame) -> DataFrame:
        plays = track_plays(stream).filter(has_valid_timestamp())
        return plays.select(floor_to("ts", SLOT_MS).alias("ts"), *TRACK_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_key: str) -> None:
        slot_table = self.table(SLOT_COUNTS)
        trending_table = self.table(TRENDING)
        counts = batch_df.groupBy("ts", *TRACK_COLUMNS).agg(count("*").alias("n_plays"))
        slot_table.append_once(batch_key, counts.withColumn("day", utc_date("ts")))

        affected_windows = materialize(
            _explode_sliding_windows(batch_df.select("ts")).drop("ts").distinct()
        )
        stored_counts = read_time_range(
            slot_table,
            batch_df,
            before_ms=_WINDOW_OVERLAP_MS,
            after_ms=_WINDOW_OVERLAP_MS,
        )
        batch_tracks = batch_df.select(*TRACK_COLUMNS).distinct()
        if will_broadcast(batch_tracks):
            stored_counts = stored_counts.join(
                batch_tracks, list(TRACK_COLUMNS), "left_semi"
            )
        totals = (
            _explode_sliding_windows(stored_counts)
            .join(affected_windows, "window", "left_semi")
            .groupBy(
                "week",
                millis_to_timestamp("window").alias("window_start"),
                *TRACK_COLUMNS,
            )
            .agg(F.sum("n_plays").alias("n_plays"))
        )
        affected_weeks = trending_table.partitions_of(affected_windows)
        trending_table.merge(
            _get_top_tracks(totals), _merge_top_tracks, partitions=affected_weeks
        )

    def result(self) -> DataFrame:
        return self.table(TRENDING).read().drop("week")


def _explode_sliding_windows(slots: DataFrame) -> DataFrame:
    """Explode each row into every `window` covering its slot, adding the window's start `week`."""
    window_starts = sequence(col("ts") - _WINDOW_OVERLAP_MS, "ts", lit(SLOT_MS))
    return slots.withColumn("window", explode(window_starts)).withColumn(
        "week", week_start("window")
    )


def _get_top_tracks(totals: DataFrame) -> DataFrame:
    return top_rows(
        totals, ["window_start"], [desc("n_plays"), *TRACK_COLUMNS], TRENDING_TOP_N
    )


def _merge_top_tracks(old_and_new: DataFrame) -> DataFrame:
    grouped = old_and_new.groupBy("week", "window_start", *TRACK_COLUMNS)
    return _get_top_tracks(grouped.agg(F.max("n_plays").alias("n_plays")))


def stream_trending_songs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the log as a stream and rank the three most played tracks per sliding window.

    Returns one row per 24-hour window and position, with a six-hour slide. A late-arriving play
    updates all four windows that contain its event time, regardless of the delay.
    """
    return replay_events(TrendingSongs(spark, output), staging.events(spark, data_dir))
