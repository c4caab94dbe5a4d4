"""Parquet tables with a declared layout whose schema and values round-trip unchanged."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    xxhash64,
)

from starbuild.functions.paths import partition_value
from starbuild.schemas import SONGS, STAR, Layout
from starbuild.session import (
    in_session_with,
    listing_tiny_files,
    get_shuffle_parallelism,
    create_literal_df,
    will_broadcast,
)
from starbuild.sources import task_files
from starbuild.sources.files import Location
from starbuild.workspace import materialize, resolve_output_folder

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Concurrent file writers per task. Past this limit, Spark sorts the remaining rows by partition.
MAX_OPEN_FILES = 16
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class Table:
    """A Parquet table under an output directory. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self.location = Location(spark, root) / layout.folder

    def create(self) -> None:
        """Create the table directory if it does not exist, so that a new table reads as empty."""
        self.location.make_folder()

    def is_complete(self) -> bool:
        """Return whether the `_SUCCESS` marker exists. A full overwrite deletes it first."""
        return (self.location / "_SUCCESS").exists()

    def read(self) -> DataFrame:
        """Read all rows, using PyArrow on the executors for tiny partitions where possible."""
        if self.layout.tiny_folders and task_files.tasks_can_open(self.location):
            return self._read_in_tasks()
        return self._read([self.location])

    def read_partitions(self, partitions: Iterable[Sequence]) -> DataFrame:
        """Read the given numeric or date partitions without listing the others."""
        partition_dirs = [self._folder(values) for values in partitions]
        return self._read([path for path in partition_dirs if path.exists()])

    def partitions_of(self, df: DataFrame) -> list[Sequence]:
        """Collect the distinct partition values in `df`, one small row per partition."""
        if not self.layout.partition_by:
            return [()]
        partition_cols = [col(name).cast("string") for name in self.layout.partition_by]
        return df.select(*partition_cols).distinct().collect()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table, removing all existing rows and partitions."""
        self._write(self._arranged(df), self.location, "overwrite")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._write(self._arranged(df), self.location, "overwrite", scope="dynamic")

    def clear_partition(self, partition_values: Sequence) -> None:
        """Truncate a single partition."""
        self._write(self._read([]), self._folder(partition_values), "overwrite")

    def append(self, df: DataFrame) -> None:
        self._write(self._arranged(df), self.location, "append")

    def missing(self, df: DataFrame, among: DataFrame | None = None) -> DataFrame:
        """Return the rows of `df` that are not yet in the table, using a null-safe anti-join.

        Appending the result is an idempotent insert, even after a partial write. `among` holds
        the existing rows to compare against and defaults to the partitions present in `df`.
        """
        among = self.read_partitions(self.partitions_of(df)) if among is None else among
        new_df = df.alias("new")
        existing_df = among.alias("old")
        join_condition = [
            expr(f"new.`{name}` <=> old.`{name}`") for name in self.layout.columns
        ]
        if will_broadcast(new_df) and not will_broadcast(existing_df):
            # An anti-join cannot broadcast its left side and would shuffle all existing rows.
            existing_df = existing_df.join(new_df, join_condition, "left_semi")
        return new_df.join(existing_df, join_condition, "left_anti")

    def files(self) -> DataFrame:
        """List data files without opening them: numeric or date partition, `file` and `bytes`."""
        partition_cols = [
            regexp_extract("path", f".*/{name}=([^/]*)/", 1)
            .try_cast(self.layout.schema[name].dataType)
            .alias(name)
            for name in self.layout.partition_by
        ]
        file_name = substring_index("path", "/", -1)
        file_size = col("length")
        files_df = self.spark.read.format("binaryFile").load(str(self.location))
        return files_df.select(
            *partition_cols, file_name.alias("file"), file_size.alias("bytes")
        )

    def listing(self) -> AbstractContextManager:
        """Return a context manager that configures file listing for readers of this table."""
        return (
            listing_tiny_files(self.spark)
            if self.layout.tiny_folders
            else nullcontext()
        )

    def _folder(self, partition_values: Sequence) -> Location:
        partition_dir = self.location
        for name, value in zip(self.layout.partition_by, partition_values, strict=True):
            partition_dir /= f"{name}={NULL_PARTITION if value is None else value}"
        return partition_dir

    def _read(self, paths: list[Location], base: Location | None = None) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], self.layout.schema)
        # An explicit schema prevents Spark from inferring partition column types.
        reader = self.spark.read.schema(self.layout.schema)
        with self.listing():
            df = reader.option("basePath", str(base or self.location)).parquet(
                *map(str, paths)
            )
        return self._as_declared(df)

    def _read_in_tasks(self) -> DataFrame:
        """Read and compact rows on the executors to avoid keeping every file path on the driver."""
        schema = self.layout.schema
        partition_cols = self.layout.partition_by
        files_df = task_files.find_all_files(self.location, len(partition_cols))
        df = task_files.read_parquet(self.location, files_df, schema)
        for name in partition_cols:
            value = nullif(partition_value("_path", name), lit(NULL_PARTITION))
            df = df.withColumn(name, coalesce(value.cast(schema[name].dataType), name))
        return materialize(self._as_declared(df))

    def _as_declared(self, df: DataFrame) -> DataFrame:
        filled_cols = {
            name: coalesce(name, lit("")) for name in self.layout.blank_partitions
        }
        return df.withColumns(filled_cols).select(*self.layout.columns)

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.layout.columns)
        if not self.layout.sort_by:
            return df
        sort_cols = self.layout.partition_by + self.layout.sort_by
        if not self.layout.tiny_folders:
            return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        # Range partitioning collects a sample of keys on the driver, so use hashes, not strings.
        range_keys = [
            *map(xxhash64, self.layout.partition_by),
            xxhash64(*self.layout.sort_by),
        ]
        return df.repartitionByRange(
            get_shuffle_parallelism(self.spark), *range_keys
        ).sortWithinPartitions(*sort_cols)

    def _write(
        self, df: DataFrame, target: Location, mode: str, scope: str = "static"
    ) -> None:
        conf = {MAX_OPEN_FILES_SETTING: str(MAX_OPEN_FILES)}
        with (
            in_session_with(df, conf) if self.layout.large else nullcontext(df)
        ) as source_df:
            writer = source_df.write.mode(mode).option("partitionOverwriteMode", scope)
            writer.partitionBy(*self.layout.partition_by).parquet(str(target))


def store(df: DataFrame, layout: Layout, output_dir: str | None) -> DataFrame:
    """Overwrite a table in the output directory with `df` and read it back."""
    table = Table(
        df.sparkSession, resolve_output_folder(df.sparkSession, output_dir), layout
    )
    table.replace(df)
    return table.read()


def read_star(
    spark: SparkSession, output_dir: str, layouts: Sequence[Layout] = STAR
) -> dict[str, DataFrame]:
    """Read the star schema tables, keyed by table name."""
    return {layout.name: Table(spark, output_dir, layout).read() for layout in layouts}


def require_tables(spark: SparkSession, output_dir: str, *layouts: Layout) -> None:
    """Raise if a table is missing, so an update cannot silently succeed on a mistyped path."""
    for layout in layouts:
        if not Table(spark, output_dir, layout).location.exists():
            raise FileNotFoundError(f"there is no {layout.name} table in {output_dir}")


def require_songs(spark: SparkSession, output_dir: str) -> Table:
    """Return the songs table, which must be fully written before plays are matched against it."""
    songs = Table(spark, output_dir, SONGS)
    if not songs.is_complete():
        raise FileNotFoundError(
            f"load the songs first: no complete table at {songs.location}"
        )
    return songs
