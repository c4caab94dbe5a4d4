"""Aggregate the fact table by day and song, so that dashboards avoid scanning individual plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, count_distinct, unix_millis, xxhash64

from starbuild.functions.clock import utc_date
from starbuild.functions.text import empty_to_null
from starbuild.plans.star import fact_songplays
from starbuild.schemas import BIGINT, DATE, INT, SONGPLAYS, STRING, Layout, struct
from starbuild.sources.tables import Table
from starbuild.workspace import resolve_output_folder

DAILY_SONG_PLAYS = Layout(
    "daily_song_plays",
    struct(
        play_date=DATE,
        song_id=STRING,
        artist_id=STRING,
        level=STRING,
        n_rows=BIGINT,
        n_listeners=BIGINT,
        year=INT,
        month=INT,
    ),
    partition_by=SONGPLAYS.partition_by,
)

Month = tuple[int | None, int | None]


def daily_song_plays(fact: DataFrame) -> DataFrame:
    """Count fact rows and distinct logged-in users per day, song and level."""
    play_date = utc_date(unix_millis("start_time")).alias("play_date")
    return fact.groupBy(
        "year", "month", play_date, "song_id", "artist_id", "level"
    ).agg(
        count("*").alias("n_rows"),
        count_distinct(empty_to_null("user_id")).alias("n_listeners"),
    )


def refresh_rollup(spark: SparkSession, output: str) -> set[Month]:
    """Recompute and return the months whose fact partitions changed since the last refresh.

    Every write creates new file names, so a fingerprint of the names detects changes by any job.
    The fingerprints are saved last, so an interrupted refresh is repeated on the next run.
    """
    fact = Table(spark, output, SONGPLAYS)
    rollup = Table(spark, output, DAILY_SONG_PLAYS)
    fingerprint = bit_xor(xxhash64("file"))
    current = set(
        map(tuple, fact.files().groupBy("year", "month").agg(fingerprint).collect())
    )
    state_file = rollup.location / "_SUMMARISED"
    previous = set(map(tuple, (state_file.read_note() or {}).get("months", [])))
    changed_months = {entry[:2] for entry in current - previous}
    removed_months = {entry[:2] for entry in previous - current} - changed_months

    rollup.create()
    rollup.replace_partitions(daily_song_plays(fact.read_partitions(changed_months)))
    for month in removed_months:
        rollup.clear_partition(month)
    state_file.write_note({"months": list(current)})
    return changed_months | removed_months


def songplays_daily_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fact table and a daily rollup that can be refreshed incrementally.

    One row per day, song and level, with fact row and listener counts; unmatched plays are grouped
    under null ids. When the fact table changes, `starbuild rollup` recomputes only affected months.
    """
    output = resolve_output_folder(spark, output)
    fact_songplays(spark, data_dir, output)
    refresh_rollup(spark, output)
    return Table(spark, output, DAILY_SONG_PLAYS).read().drop("year", "month")
