"""List and read small files on executors. Spark readers would collect every path on the driver."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, exists, lit, split, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starbuild.functions.paths import matches_glob
from starbuild.schemas import STRING, extend_schema
from starbuild.sources.files import Location
from starbuild.sources.task_storage import make_filesystem_resolver

Batches = Iterator[pa.RecordBatch]

# Matches the file names that Spark readers skip.
_IGNORED_NAME_REGEX = r"\A(\.|_[^=]*\z)|\._COPYING_\z"

# Maximum number of files a task holds in memory at once.
_FILES_PER_BATCH = 256

# Maximum number of rows a task decodes from a Parquet file at once.
_ROWS_PER_BATCH = 4096


def tasks_can_open(root: Location) -> bool:
    """Return whether `root` exists and executors have a client and credentials to access it."""
    if not root.exists():
        return False
    uri = root.unmounted()
    resolve_filesystem = make_filesystem_resolver(root.spark, uri)

    def probe_access(batches: Batches) -> Batches:
        try:
            filesystem, base_path = resolve_filesystem(uri)
            is_accessible = (
                filesystem.get_file_info(base_path).type == fs.FileType.Directory
            )
        except (OSError, pa.ArrowException):
            is_accessible = False
        return (batch for batch in batches if is_accessible)

    return bool(_create_root_df(root).mapInArrow(probe_access, "path string").collect())


def find_files(root: Location, pattern: str) -> DataFrame:
    """Return (path, size) for the matching files Spark would read, with paths relative to `root`.

    The tree is listed one level at a time, with each level's directories spread across all cores.
    """
    *dir_globs, file_glob = pattern.split("/")
    name = substring_index("path", "/", -1)
    dirs_df = _create_root_df(root)
    for dir_glob in dir_globs:
        dirs_df = _distribute_subfolders(
            _entries(root, dirs_df).where(matches_glob(name, dir_glob))
        )
    is_match = (
        (col("size") > 0)
        & matches_glob(name, file_glob)
        & ~name.rlike(_IGNORED_NAME_REGEX)
    )
    return _entries(root, dirs_df).where(is_match).select("path", "size")


def find_all_files(root: Location, depth: int) -> DataFrame:
    """Return (path, size) for all files under `root` that Spark would read, at any depth.

    Directories in the first `depth` levels are spread across all cores.
    """
    is_ignored = exists(
        split("path", "/"), lambda name: name.rlike(_IGNORED_NAME_REGEX)
    )
    level_dfs, dirs_df = [], _create_root_df(root)
    for level in range(depth + 1):
        level_dfs.append(
            _entries(root, dirs_df, recursive=level == depth).where(~is_ignored)
        )
        dirs_df = _distribute_subfolders(level_dfs[-1])
    return (
        reduce(DataFrame.union, level_dfs).where(col("size") > 0).select("path", "size")
    )


def read_files(root: Location, files_df: DataFrame) -> DataFrame:
    """Return (path, content) for each small file in `files_df`. Fails if a file is missing."""
    uri = root.unmounted()
    resolve_filesystem = make_filesystem_resolver(root.spark, uri)

    def read_partition(batches: Batches) -> Batches:
        filesystem, base_path = resolve_filesystem(uri)

        def read_bytes(path: str) -> bytes:
            with filesystem.open_input_file(f"{base_path.rstrip('/')}/{path}") as file:
                return file.read()

        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                paths = batch["path"].slice(start, _FILES_PER_BATCH)
                contents = pa.array(map(read_bytes, paths.to_pylist()), pa.binary())
                yield pa.record_batch([paths, contents], ["path", "content"])

    return files_df.select("path").mapInArrow(
        read_partition, "path string, content binary"
    )


def read_parquet(root: Location, files_df: DataFrame, schema: StructType) -> DataFrame:
    """Read the Parquet files in `files_df`, appending each row's source path as `_path`.

    Missing columns are filled with nulls. Fails on missing or corrupt files, and on column type
    mismatches unless the cast is lossless, such as numeric widening.
    """
    uri = root.unmounted()
    output_schema = extend_schema(schema, _path=STRING)
    resolve_filesystem = make_filesystem_resolver(root.spark, uri)
    arrow_schema = to_arrow_schema(schema)
    compatible_types = {
        pa.string(): (pa.binary(), pa.large_string()),
        pa.int32(): (pa.int8(), pa.int16()),
        pa.int64(): (pa.int8(), pa.int16(), pa.int32()),
        pa.float64(): (pa.int8(), pa.int16(), pa.int32(), pa.float32()),
    }

    def conform_column(
        record_batch: pa.RecordBatch, field: pa.Field, path: str
    ) -> pa.Array:
        names = [name.lower() for name in record_batch.schema.names]
        if field.name.lower() not in names:
            return pa.nulls(len(record_batch), field.type)
        values = record_batch.column(names.index(field.name.lower()))
        if values.type not in (field.type, *compatible_types.get(field.type, ())):
            raise TypeError(
                f"{field.name} is {values.type} in {path}, expected {field.type}"
            )
        return values.cast(field.type)

    def read_partition(batches: Batches) -> Batches:
        filesystem, base_path = resolve_filesystem(uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with filesystem.open_input_file(f"{base_path.rstrip('/')}/{path}") as file:
                for record_batch in pq.ParquetFile(file).iter_batches(
                    _ROWS_PER_BATCH, use_threads=False
                ):
                    columns = [
                        conform_column(record_batch, field, path)
                        for field in arrow_schema
                    ]
                    yield pa.record_batch(
                        [*columns, pa.repeat(path, len(record_batch))],
                        output_schema.names,
                    )

    paths_df = files_df.select("path").repartition(
        root.spark.sparkContext.defaultParallelism
    )
    return paths_df.mapInArrow(read_partition, output_schema)


def _create_root_df(root: Location) -> DataFrame:
    return root.spark.range(1, numPartitions=1).select(lit("").alias("path"))


def _distribute_subfolders(entries_df: DataFrame) -> DataFrame:
    dirs_df = entries_df.where("is_folder").select(
        concat("path", lit("/")).alias("path")
    )
    return dirs_df.repartition(entries_df.sparkSession.sparkContext.defaultParallelism)


def _entries(root: Location, dirs_df: DataFrame, recursive: bool = False) -> DataFrame:
    """List the entries of each directory, optionally recursively. `size` is only set for files."""
    uri = root.unmounted()
    resolve_filesystem = make_filesystem_resolver(root.spark, uri)

    def list_directories(batches: Batches) -> Batches:
        filesystem, base_path = resolve_filesystem(uri)
        for batch in batches:
            pending = batch["path"].to_pylist()
            while pending:
                directory = pending.pop()
                file_infos = filesystem.get_file_info(
                    fs.FileSelector(f"{base_path.rstrip('/')}/{directory}")
                )
                columns = [
                    pa.array(
                        [directory + info.base_name for info in file_infos], pa.string()
                    ),
                    pa.array(
                        [info.type == fs.FileType.Directory for info in file_infos],
                        pa.bool_(),
                    ),
                    pa.array(
                        [info.size if info.is_file else None for info in file_infos],
                        pa.int64(),
                    ),
                ]
                yield pa.record_batch(columns, ["path", "is_folder", "size"])
                if recursive:
                    subdirs = (
                        info
                        for info in file_infos
                        if info.type == fs.FileType.Directory
                    )
                    pending.extend(f"{directory}{info.base_name}/" for info in subdirs)

    return dirs_df.mapInArrow(
        list_directories, "path string, is_folder boolean, size bigint"
    )
