"""The songplays fact table: plays joined to the catalogue by name, as the log has no song ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    unix_millis,
    when,
)

from starbuild.functions.clock import (
    HOUR_MS,
    calendar_fields,
    millis_to_truncated_timestamp,
)
from starbuild.functions.events import TRACK_COLUMNS
from starbuild.functions.numbers import truncating_div
from starbuild.functions.text import all_not_null
from starbuild.operators.skew import skew_join
from starbuild.schemas import INT, SONGPLAYS, struct
from starbuild.session import get_broadcast_threshold, create_literal_df, will_broadcast
from starbuild.workspace import materialize

# Maps fact columns to the log fields they are copied from.
_PLAY_COLUMN_MAPPING = {
    "user_id": "userId",
    "level": "level",
    "session_id": "sessionId",
    "location": "location",
    "user_agent": "userAgent",
}

PLAY_FIELDS = ("ts", "song", *_PLAY_COLUMN_MAPPING.values())

# Plays joined and written per task. Smaller tasks are used only to keep all cores busy.
PLAYS_PER_TASK = 500_000
_MIN_PLAYS_PER_TASK = 100_000

# Typical size of a title and its ids, and the number of plays sampled per broadcast title.
_BYTES_PER_HOT_TITLE = 50
_SAMPLED_PLAYS_PER_HOT_TITLE = 10

STRICT_COLUMNS = tuple(
    name for name in SONGPLAYS.columns if name not in ("songplay_id", "year", "month")
)


def build_title_index(songs: DataFrame) -> DataFrame:
    """Materialize a compact copy of the song columns that the fact table needs.

    The dimension is stored as one small file per year and artist. That slows reads and inflates
    its size estimate, which would force a shuffle of all plays instead of a broadcast join.
    """
    return materialize(songs.select("title", "song_id", "artist_id").hint("rebalance"))


def join_songs_by_title(rows: DataFrame, songs: DataFrame, *columns: str) -> DataFrame:
    """Left-join song columns on an exact match between `song` and the song title.

    Duplicate titles produce one row per matching song. Unmatched rows are kept with nulls.
    """
    return skew_join(
        rows, _select_songs_with_title(songs, *columns), ["song"], "left", fans_out=True
    )


def songplays(plays: DataFrame, songs: DataFrame, **extra: str) -> DataFrame:
    """Build the fact rows for the plays, followed by `extra` columns copied from log fields.

    Ids are unique and non-negative. They require no shuffle, but are not consecutive.
    """
    joined = join_songs_by_title(
        _project_play_columns(plays, "song", **extra), songs, "song_id", "artist_id"
    )
    return _build_fact_rows(joined, *extra)


def build_songplays_for_write(
    plays: DataFrame, songs: DataFrame, **extra: str
) -> DataFrame:
    """Build `songplays`, partitioned to write few files per month.

    Log files are organised by date, and a broadcast join preserves that partitioning. For a large
    catalogue, the most played titles are still broadcast and only the other plays are shuffled.
    """
    song_lookup = _select_songs_with_title(songs, "song_id", "artist_id")
    broadcast_threshold = get_broadcast_threshold(plays.sparkSession)
    if will_broadcast(song_lookup) or broadcast_threshold < _BYTES_PER_HOT_TITLE:
        return build_songplays_by_month(plays, songs, **extra)
    rows = _project_play_columns(plays, "song", **extra)
    hot_titles = broadcast(_find_hot_titles(rows, song_lookup, broadcast_threshold))
    cold_plays = _join_titles_by_month(
        rows.join(hot_titles, "song", "left_anti"), song_lookup
    )
    return _build_fact_rows(
        rows.join(hot_titles, "song").unionByName(cold_plays), *extra
    )


def build_songplays_by_month(
    plays: DataFrame, songs: DataFrame, **extra: str
) -> DataFrame:
    """Build `songplays`, in single-month partitions of bounded size if the catalogue is large.

    A shuffle by title would spread every month over all partitions. Instead, plays are shuffled
    once, by month, and each partition receives the songs that its plays reference.
    """
    song_lookup = _select_songs_with_title(songs, "song_id", "artist_id")
    if will_broadcast(song_lookup):
        return songplays(plays, songs, **extra)
    return _build_fact_rows(
        _join_titles_by_month(
            _project_play_columns(plays, "song", **extra), song_lookup
        ),
        *extra,
    )


def strict_songplays(plays: DataFrame, song_records: DataFrame) -> DataFrame:
    """Return the distinct plays that match a song record on both title and artist name."""
    tracks = song_records.select(
        col("artist_name").alias("artist"),
        col("title").alias("song"),
        "song_id",
        "artist_id",
    )
    joined = skew_join(
        _project_play_columns(plays, *TRACK_COLUMNS), tracks.distinct(), TRACK_COLUMNS
    )
    return joined.select(*STRICT_COLUMNS).distinct()


def _build_fact_rows(joined: DataFrame, *extra: str) -> DataFrame:
    calendar = calendar_fields("start_time")
    derived_columns = {
        "songplay_id": monotonically_increasing_id(),
        "year": calendar["year"],
        "month": calendar["month"],
    }
    return joined.withColumns(derived_columns).select(*SONGPLAYS.columns, *extra)


def _find_hot_titles(
    rows: DataFrame, song_lookup: DataFrame, max_bytes: int
) -> DataFrame:
    """Return the most played titles that fit in `max_bytes`, each with all its songs or null ids.

    Sampling affects only which join strategy a play uses, never the join result.
    """
    titles = rows.select("song").filter(all_not_null("song"))
    max_titles = max_bytes // _BYTES_PER_HOT_TITLE
    fraction = min(
        1.0, _SAMPLED_PLAYS_PER_HOT_TITLE * max_titles / max(titles.count(), 1)
    )
    popularity_order = (desc("count"), "song")
    counts = titles.sample(fraction, seed=0).groupBy("song").count()
    top_titles = materialize(
        counts.filter(col("count") > 1).orderBy(*popularity_order).limit(max_titles)
    )
    hot_titles = top_titles.join(
        song_lookup.join(broadcast(top_titles), "song", "left_semi"), "song", "left"
    )
    # Songs with the same title tie, so they share a running total and are kept or dropped together.
    cumulative_bytes = F.sum(octet_length(concat_ws("", *song_lookup.columns))).over(
        Window.orderBy(*popularity_order)
    )
    within_limit = hot_titles.withColumn("_used", cumulative_bytes).filter(
        col("_used") <= max_bytes
    )
    return materialize(within_limit.select(*song_lookup.columns))


def _join_titles_by_month(rows: DataFrame, song_lookup: DataFrame) -> DataFrame:
    rows, n_tasks = _with_monthly_tasks(rows)
    join_keys = ["_task", "song"]
    task_songs = (
        rows.select(*join_keys)
        .distinct()
        .join(song_lookup, "song")
        .repartitionById(n_tasks, "_task")
    )
    joined = rows.repartitionById(n_tasks, "_task").join(
        task_songs.hint("shuffle_hash"), join_keys, "left"
    )
    return joined.drop("_task")


def _with_monthly_tasks(rows: DataFrame) -> tuple[DataFrame, int]:
    """Assign each row to one of its month's tasks (`_task`); return the rows and total task count.

    The assignment depends only on a row's values, so it is deterministic across scans. Rows from
    the same session and hour are co-located so that their repeated values compress well.
    """
    spark = rows.sparkSession
    calendar = calendar_fields("start_time")
    rows = rows.withColumn("_month", calendar["year"] * 12 + calendar["month"])
    month_counts = dict(rows.groupBy("_month").count().collect())
    rows_per_core = sum(month_counts.values()) // spark.sparkContext.defaultParallelism
    rows_per_task = min(PLAYS_PER_TASK, max(_MIN_PLAYS_PER_TASK, rows_per_core))
    task_ranges, n_tasks = [], 0
    for month, n_rows in month_counts.items():
        n_month_tasks = -(-n_rows // rows_per_task)
        task_ranges.append((month, n_tasks, n_month_tasks))
        n_tasks += n_month_tasks
    # Safe to broadcast: the lookup has one row per month.
    task_lookup = broadcast(
        create_literal_df(spark, task_ranges, struct(_of=INT, _first=INT, _n=INT))
    )
    joined = rows.join(task_lookup, col("_month").eqNullSafe(col("_of")), "left")
    hour = truncating_div(unix_millis("start_time"), HOUR_MS)
    row_hash = when(
        all_not_null("session_id", "start_time"), F.hash("session_id", "user_id", hour)
    )
    row_hash = row_hash.otherwise(F.hash("session_id", "user_id", "start_time", "song"))
    task_id = coalesce(col("_first") + pmod(row_hash, col("_n")), lit(0))
    return joined.withColumn("_task", task_id).drop(
        "_month", *task_lookup.columns
    ), max(n_tasks, 1)


def _select_songs_with_title(songs: DataFrame, *columns: str) -> DataFrame:
    return songs.filter(all_not_null("title")).select(
        col("title").alias("song"), *columns
    )


def _project_play_columns(plays: DataFrame, *keys: str, **extra: str) -> DataFrame:
    """Select only the play columns that the fact table needs, to keep the join input small."""
    fields = {key: key for key in keys} | _PLAY_COLUMN_MAPPING | extra
    renamed = [col(field).alias(name) for name, field in fields.items()]
    return plays.select(
        millis_to_truncated_timestamp("ts").alias("start_time"), *renamed
    )
