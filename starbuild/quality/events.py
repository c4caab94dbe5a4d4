"""Data quality checks on the parsed activity log: invalid, duplicate, late and missing events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnull,
    least,
    lit,
    percentile,
    sequence,
    struct,
    unix_date,
    weekday,
    when,
)

from starbuild.functions.clock import DAY_MS, utc_date
from starbuild.functions.events import FREE, PAID, has_valid_timestamp, is_play
from starbuild.functions.numbers import sum_or_zero
from starbuild.functions.text import all_non_empty, all_not_null
from starbuild.schemas import BIGINT, Layout
from starbuild.sources import staging
from starbuild.sources.tables import store
from starbuild.workspace import resolve_output_folder

# Number of preceding weeks in the same-weekday baseline for daily volume checks.
BASELINE_WEEKS = 4

_REPORT_COLUMN_MAPPING = {
    "sessionId": "session_id",
    "itemInSession": "item_in_session",
    "userId": "user_id",
}


def _build_validation_rules() -> dict[str, Column]:
    """Return the failure condition of each validation rule, in reporting order."""

    def is_not_true(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    ts = col("ts")
    end_of_file_day = (unix_date("file_date").cast(BIGINT) + 1) * DAY_MS
    return {
        "no_key": is_not_true(all_not_null("sessionId", "itemInSession")),
        "no_page": is_not_true(all_not_null("page")),
        "bad_time": ts.isNull() | (ts < col("registration")) | (ts >= end_of_file_day),
        "bad_level": is_not_true(col("level").isin(FREE, PAID)),
        "no_user": is_play() & is_not_true(all_non_empty("userId")),
        "no_song": is_play() & is_not_true(all_non_empty("song", "artist")),
        "bad_length": is_play() & is_not_true(col("length") > 0),
    }


def validate_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into valid and invalid records, adding a `reasons` column to the invalid ones."""
    violations = [
        when(condition, name) for name, condition in _build_validation_rules().items()
    ]
    checked_df = events.withColumn("reasons", concat_ws(",", *violations))
    return checked_df.filter(~all_non_empty("reasons")).drop(
        "reasons"
    ), checked_df.filter(all_non_empty("reasons"))


def log_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each log record to a clean or a quarantine table and return the quarantined records.

    A valid record has a key, a page, a level and a timestamp between the user's registration and
    the end of its delivery day. A play also needs a user, a track and a positive length. `reasons`
    lists every rule that a record violates.
    """
    output = resolve_output_folder(spark, output)
    valid_df, invalid_df = validate_events(staging.events(spark, data_dir))
    store(valid_df, Layout("clean_events", valid_df.schema), output)
    quarantined_df = store(
        invalid_df, Layout("quarantined_events", invalid_df.schema), output
    )
    report_cols = ("sessionId", "itemInSession", "ts", "userId", "file_date", "reasons")
    return quarantined_df.select(*report_cols).withColumnsRenamed(
        _REPORT_COLUMN_MAPPING
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep one complete row per (sessionId, itemInSession, userId) and count its occurrences.

    Rows with a null `sessionId` or `itemInSession` cannot be identified, so they are all kept.
    """
    key_cols = ("sessionId", "itemInSession", "userId")
    has_key = all_not_null("sessionId", "itemInSession")
    order_cols = ("file_date", "ts", "page", "song")
    nulls_last = [expr for name in order_cols for expr in (isnull(name), col(name))]
    other_cols = events.drop(*key_cols, *order_cols).columns
    # Unlike a window, an aggregation combines duplicates map-side, before the shuffle.
    deduplicated_df = (
        events.filter(has_key)
        .groupBy(*key_cols)
        .agg(
            F.min(struct(*nulls_last, *other_cols)).alias("first"),
            count("*").alias("n_copies"),
        )
        .select(*key_cols, "first.*", "n_copies")
    )
    null_key_df = events.filter(~has_key).withColumn("n_copies", lit(1))
    return deduplicated_df.select(*null_key_df.columns).union(null_key_df)


def log_dedup_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated log, keeping the first delivery of each event.

    A resent event can have a later timestamp, so events are deduplicated on session, position and
    user rather than on all fields. The table stores complete rows; the returned DataFrame has their
    main columns and `n_copies`.
    """
    deduplicated_df = deduplicate_events(staging.events(spark, data_dir))
    stored_df = store(
        deduplicated_df, Layout("unique_events", deduplicated_df.schema), output
    )
    report_cols = (
        "sessionId",
        "itemInSession",
        "userId",
        "ts",
        "page",
        "song",
        "file_date",
        "n_copies",
    )
    return stored_df.select(*report_cols).withColumnsRenamed(_REPORT_COLUMN_MAPPING)


def compute_delivery_delays(events: DataFrame) -> DataFrame:
    """Compute delivery delays and the number of missing events per event date.

    Missing events are detected as gaps in `itemInSession` and attributed to the session start date.
    """
    delay = datediff("file_date", "event_date")
    daily_delays = (
        events.filter(has_valid_timestamp())
        .withColumn("event_date", utc_date("ts"))
        .groupBy("event_date")
        .agg(
            count("*").alias("n_rows"),
            count_if(delay > 0).alias("n_late"),
            count_if(delay < 0).alias("n_early"),
            F.max(delay).alias("max_delay"),
        )
    )
    item_index = when(col("itemInSession") >= 0, col("itemInSession"))
    session_gaps = (
        events.filter(all_not_null("sessionId"))
        .groupBy("sessionId")
        .agg(
            utc_date(F.min("ts")).alias("event_date"),
            (F.max(item_index) - count_distinct(item_index) + 1).alias("n_holes"),
        )
    )
    # Sum as decimal and cap the result so a few extreme positions cannot overflow and fail the report.
    n_lost = least(sum_or_zero(col("n_holes").cast("decimal(28)")), lit(2**63 - 1))
    daily_losses = session_gaps.groupBy("event_date").agg(
        n_lost.cast(BIGINT).alias("n_lost")
    )
    return daily_delays.join(daily_losses, "event_date", "left").fillna({"n_lost": 0})


def log_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving and missing events per day, to decide which days to backfill.

    Returns one row per event date: the number of events delivered in a later day's file or, due to
    clock skew, an earlier one; the maximum delay in days; and `n_lost`, the number of positions
    missing from sessions that started that day.
    """
    return compute_delivery_delays(staging.events(spark, data_dir))


def check_daily_volumes(events: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Count rows per delivery date, with an `alert` if not within a factor `tolerance` of baseline."""
    daily_counts = events.groupBy("file_date").agg(count("*").alias("n_rows"))
    date_range = daily_counts.agg(
        sequence(F.min("file_date"), F.max("file_date")).alias("dates")
    )
    date_spine = date_range.select(explode("dates").alias("file_date"))
    weekday_window = Window.partitionBy(weekday("file_date")).orderBy("file_date")
    baseline = percentile("n_rows", 0.5).over(
        weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    )
    n_rows = col("n_rows")
    alert = (
        when(n_rows.isNull(), "missing")
        .when(n_rows * tolerance < col("usual_rows"), "low")
        .when(n_rows > col("usual_rows") * tolerance, "high")
    )
    counts_with_baseline = date_spine.join(
        daily_counts, "file_date", "left"
    ).withColumn("usual_rows", baseline)
    return counts_with_baseline.withColumn("alert", alert).fillna({"n_rows": 0})


def log_volume_alerts(
    spark: SparkSession, data_dir: str, tolerance: float = 2.0
) -> DataFrame:
    """Detect missing, truncated or duplicated log deliveries before they are loaded.

    Returns one row per day from the first `file_date` to the last. `usual_rows` is the median row
    count for the same weekday over the previous four weeks. `alert` is `missing` for a day without
    rows, `low` or `high` if the count deviates by more than a factor of `tolerance`, and null
    otherwise.
    """
    return check_daily_volumes(staging.events(spark, data_dir), tolerance)
