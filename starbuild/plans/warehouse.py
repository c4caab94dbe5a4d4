"""Load warehouse catalog tables from staging views using SQL inserts.

This differs from the file-based load in two ways: songs may have a null artist id, and the fact
table uses strict matching. Inserts are append-only, so a row present in two loads is duplicated.
"""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from starbuild.functions.clock import MAX_TIMESTAMP_MS
from starbuild.functions.events import PLAY_PAGE
from starbuild.functions.numbers import sum_or_zero
from starbuild.operators.facts import STRICT_COLUMNS
from starbuild.operators.skew import MAX_HOT_KEYS, get_rows_per_salt
from starbuild.operators.summaries import union_with_label
from starbuild.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from starbuild.sources import staging
from starbuild.workspace import resolve_output_folder

TABLE_SCHEMAS = {
    "dim_song": SONGS.schema,
    "dim_artist": ARTISTS.schema,
    "dim_user": USERS.schema,
    "dim_time": TIME.schema,
    "fact_songplay": StructType([SONGPLAYS.schema[name] for name in STRICT_COLUMNS]),
}

_CATALOGUE_QUERIES = {
    "dim_song": """
        SELECT song_id, title, artist_id, year, duration
        FROM staging_songs
        WHERE song_id IS NOT NULL
        GROUP BY ALL
    """,
    "dim_artist": """
        SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
        FROM staging_songs
        WHERE artist_id IS NOT NULL
        GROUP BY ALL
    """,
}

# To reduce join skew, salt the plays of hot tracks and replicate their song rows for each salt.
_PLAYS_CTE = """
    WITH plays AS (
        SELECT *,
               if(ts BETWEEN -:latest_ms AND :latest_ms, timestamp_seconds(ts DIV 1000), NULL)
                   AS start_time
        FROM staging_events
        WHERE page = :play_page
          AND (:since IS NULL OR file_date >= :since)
          AND (:before IS NULL OR file_date < :before)
    ),
    hot_tracks AS (
        SELECT xxhash64(song, artist) AS track, ceil(count(*) / :rows_per_salt) AS n_salts
        FROM plays
        GROUP BY track
        HAVING n_salts > 1
        ORDER BY n_salts DESC, track
        LIMIT :max_hot_tracks
    ),
    salted_plays AS (
        SELECT /*+ BROADCAST(hot_tracks) */ *,
               pmod(xxhash64(ts, sessionId, userId), coalesce(n_salts, 1)) AS salt
        FROM plays LEFT JOIN hot_tracks ON track = xxhash64(song, artist)
    ),
    salted_tracks AS (
        SELECT /*+ BROADCAST(hot_tracks) */ song, artist, song_id, artist_id,
               explode(sequence(0, coalesce(n_salts, 1) - 1)) AS salt
        FROM (
            SELECT title AS song, artist_name AS artist, song_id, artist_id
            FROM staging_songs
            GROUP BY ALL
        )
        LEFT JOIN hot_tracks ON track = xxhash64(song, artist)
    )
"""

_PLAY_QUERIES = {
    "dim_user": """
        SELECT userId, firstName, lastName, gender, level
        FROM plays
        WHERE userId IS NOT NULL
        GROUP BY ALL
    """,
    "dim_time": """
        SELECT start_time,
               int(pmod(unix_seconds(start_time), 86400) DIV 3600),
               extract(DAY FROM utc_date),
               extract(WEEK FROM utc_date),
               extract(MONTH FROM utc_date),
               extract(YEAR FROM utc_date),
               extract(DAYOFWEEK FROM utc_date)
        FROM (
            SELECT start_time,
                   date_from_unix_date(int(floor(unix_seconds(start_time) / 86400))) AS utc_date
            FROM plays
            WHERE start_time IS NOT NULL
            GROUP BY start_time
        )
        ORDER BY start_time
    """,
    "fact_songplay": """
        SELECT start_time, userId, level, song_id, artist_id, sessionId, location, userAgent
        FROM salted_plays JOIN salted_tracks USING (song, artist, salt)
        GROUP BY ALL
    """,
}


def stage(song_records: DataFrame, events: DataFrame) -> None:
    """Register the inputs as the temp views `staging_songs` and `staging_events`."""
    song_records.createOrReplaceTempView("staging_songs")
    events.createOrReplaceTempView("staging_events")


def _build_query(table: str) -> str:
    return _CATALOGUE_QUERIES.get(table) or _PLAYS_CTE + _PLAY_QUERIES[table]


def _build_query_parameters(
    spark: SparkSession, since: date | None = None, before: date | None = None
) -> dict[str, object]:
    return {
        "play_page": PLAY_PAGE,
        "latest_ms": MAX_TIMESTAMP_MS,
        "since": since,
        "before": before,
        "rows_per_salt": get_rows_per_salt(spark),
        "max_hot_tracks": MAX_HOT_KEYS,
    }


def query_staged(spark: SparkSession, statement: str) -> DataFrame:
    """Run a SQL statement that can reference `plays` and the other CTEs used by the inserts."""
    return spark.sql(_PLAYS_CTE + statement, _build_query_parameters(spark))


class Warehouse:
    """Five Parquet tables in one database of the session's catalog."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def create(self, location: str) -> None:
        """Create the database and its tables if they do not exist."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": self.database, "location": location},
        )
        for table, schema in TABLE_SCHEMAS.items():
            if not self.spark.catalog.tableExists(self.name(table)):
                self.spark.catalog.createTable(
                    self.name(table), source="parquet", schema=schema
                )

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def use(self) -> None:
        """Register temp views so queries can use unqualified table names, as in `FROM dim_song`."""
        for table in TABLE_SCHEMAS:
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {table} AS TABLE {self.name(table)}"
            )

    def load_catalogue(self) -> None:
        """Append songs and artists from `staging_songs`."""
        for table in _CATALOGUE_QUERIES:
            self._insert(table, {})

    def load_plays(self, since: date | None = None, before: date | None = None) -> None:
        """Append log data with `file_date` in [since, before). None leaves that side unbounded."""
        for table in _PLAY_QUERIES:
            self._insert(table, _build_query_parameters(self.spark, since, before))

    def sizes(self) -> DataFrame:
        """Return (table_name, n_rows, n_distinct). The counts differ by cross-load duplicates."""
        counts_by_table = {}
        for table, schema in TABLE_SCHEMAS.items():
            occurrences = (
                self.spark.table(self.name(table)).groupBy(*schema.fieldNames()).count()
            )
            n_rows = sum_or_zero("count").alias("n_rows")
            counts_by_table[table] = occurrences.agg(
                n_rows, count("*").alias("n_distinct")
            )
        return union_with_label("table_name", counts_by_table)

    def _insert(self, table: str, parameters: dict[str, object]) -> None:
        statement = f"INSERT INTO IDENTIFIER(:table) {_build_query(table)}"
        self.spark.sql(statement, {"table": self.name(table), **parameters})


def etl_sql_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
    second_load: date = date(2025, 1, 1),
) -> DataFrame:
    """Load the song catalogue and two log batches into a new warehouse, and return row counts.

    Log files dated before `second_load` form the first batch. Five rows of (table_name, n_rows,
    n_distinct); the counts differ by the rows present in both batches. Afterwards, the five tables
    and both staging views can be queried by unqualified name in this session.
    """
    warehouse = Warehouse(spark, database or f"star_{uuid4().hex}")
    warehouse.create(resolve_output_folder(spark, output))
    warehouse.use()
    stage(staging.song_records(spark, data_dir), staging.events(spark, data_dir))
    warehouse.load_catalogue()
    warehouse.load_plays(before=second_load)
    warehouse.load_plays(since=second_load)
    return warehouse.sizes()


def _preview(table: str, spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a full load of the staging area would insert into the table."""
    stage(staging.song_records(spark, data_dir), staging.events(spark, data_dir))
    df = query_staged(spark, (_CATALOGUE_QUERIES | _PLAY_QUERIES)[table])
    return df.toDF(*TABLE_SCHEMAS[table].fieldNames())


def dim_songs_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the warehouse songs dimension. Unlike `dim_songs`, it allows null artist ids."""
    return _preview("dim_song", spark, data_dir)


def dim_artists_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the warehouse artists dimension, the SQL equivalent of `dim_artists`."""
    return _preview("dim_artist", spark, data_dir)


def dim_users_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the warehouse users dimension, the SQL equivalent of `dim_users`."""
    return _preview("dim_user", spark, data_dir)


def dim_time_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the warehouse time dimension, the SQL equivalent of `dim_time`."""
    return _preview("dim_time", spark, data_dir)
