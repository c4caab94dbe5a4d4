"""Schemas of the two feeds, and schemas and storage layouts of the five star-schema tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of the schema with the given fields appended."""
    return StructType(schema.fields + struct(**fields).fields)


@dataclass(frozen=True)
class Layout:
    """Storage layout of a Parquet table.

    Attributes:
        partition_by: partition columns, outermost first.
        sort_by: sort order within a partition. When set, rows are range-partitioned before a
            write, so that small partitions get few files and large ones get many writers.
        blank_partitions: string partition columns that can be empty but never null. Spark writes
            both values to the same default partition, so readers need to know which one it holds.
        tiny_folders: whether there are so many small partitions that their overhead, rather than
            data volume, dominates write time. If so, all cores write and each file in a partition
            is sorted independently; otherwise adaptive query execution sizes the files.
        large: whether a task writes too many rows to sort them by the partition columns first.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    blank_partitions: tuple[str, ...] = ()
    tiny_folders: bool = False
    large: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def folder(self) -> str:
        return f"{self.name}_table.parquet"

    def with_columns(self, **fields: DataType) -> Layout:
        return replace(self, schema=extend_schema(self.schema, **fields))


SONG_RECORD = struct(
    song_id=STRING,
    title=STRING,
    artist_id=STRING,
    artist_name=STRING,
    artist_location=STRING,
    artist_latitude=DOUBLE,
    artist_longitude=DOUBLE,
    duration=DOUBLE,
    year=BIGINT,
    num_songs=BIGINT,
)

LOG_RECORD = struct(
    artist=STRING,
    auth=STRING,
    firstName=STRING,
    gender=STRING,
    itemInSession=BIGINT,
    lastName=STRING,
    length=DOUBLE,
    level=STRING,
    location=STRING,
    method=STRING,
    page=STRING,
    registration=DOUBLE,
    sessionId=BIGINT,
    song=STRING,
    status=BIGINT,
    ts=BIGINT,
    userAgent=STRING,
    userId=STRING,
)

SONGS = Layout(
    "songs",
    struct(
        song_id=STRING, title=STRING, artist_id=STRING, year=BIGINT, duration=DOUBLE
    ),
    partition_by=("year", "artist_id"),
    sort_by=("song_id", "title"),
    blank_partitions=("artist_id",),
    tiny_folders=True,
)

ARTISTS = Layout(
    "artists",
    struct(
        artist_id=STRING,
        name=STRING,
        location=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
)

USERS = Layout(
    "users",
    struct(
        user_id=STRING, first_name=STRING, last_name=STRING, gender=STRING, level=STRING
    ),
)

TIME = Layout(
    "time",
    struct(
        start_time=TIMESTAMP,
        hour=INT,
        day=INT,
        week=INT,
        month=INT,
        year=INT,
        weekday=INT,
    ),
    partition_by=("year", "month"),
    sort_by=("start_time",),
)

# The fact table is by far the largest, so it has no sort order, which avoids a full shuffle.
SONGPLAYS = Layout(
    "songplays",
    struct(
        songplay_id=BIGINT,
        start_time=TIMESTAMP,
        year=INT,
        month=INT,
        user_id=STRING,
        level=STRING,
        song_id=STRING,
        artist_id=STRING,
        session_id=BIGINT,
        location=STRING,
        user_agent=STRING,
    ),
    partition_by=("year", "month"),
    large=True,
)

# In load order: plays are joined to the stored songs table, so songs are loaded first.
SONG_TABLES = (SONGS, ARTISTS)
LOG_TABLES = (USERS, TIME, SONGPLAYS)
STAR = SONG_TABLES + LOG_TABLES
