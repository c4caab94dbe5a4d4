"""Restore the JSON files of a delivery that was archived as (path, line_no, body) rows.

A restored delivery is a directory of shards (volumes), each mirroring the original directory tree.
Large files are split across shards so that no single task has to write one in full. All files in a
shard have the same depth, so a name can be both a file and a directory, as in an object store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    xxhash64,
)

from starbuild.functions.numbers import truncating_div
from starbuild.session import get_shuffle_parallelism
from starbuild.sources.feeds import MONTHLY_LOG_FILES, SONG_FILES
from starbuild.sources.files import Location
from starbuild.sources.task_storage import make_filesystem_resolver
from starbuild.workspace import create_temp_folder

LINES_PER_SHARD = 250_000

# Prefix or suffix that escapes names readers would treat specially. It is stripped on read.
_PAD = "~"

# Creating a directory costs requests even if it exists, so each task caches the ones it has created.
_FOLDER_CACHE_SIZE = 100_000


def restore_files(lines: DataFrame, lines_per_volume: int = LINES_PER_SHARD) -> str:
    """Write the files to a new temporary directory on shared storage and return its path."""
    spark = lines.sparkSession
    root = Location(spark, create_temp_folder(spark, "delivery"))
    for pattern in (SONG_FILES, MONTHLY_LOG_FILES):
        # Write an empty placeholder so a feed missing from the archive reads as empty instead of failing.
        (root / in_volumes(pattern).replace("*", "none")).write_bytes(b"")
    sorted_lines = (
        lines.withColumn("part", truncating_div("line_no", lines_per_volume))
        .repartition(get_shuffle_parallelism(spark), "path", "part")
        # Sort by path hash: in path order, all tasks would contend for the same directory at once.
        .sortWithinPartitions(xxhash64("path"), "path", "line_no")
        .select("path", "part", concat("body", lit("\n")).cast("binary").alias("line"))
    )
    result_df = sorted_lines.mapInArrow(_make_file_writer(root), "file string")
    result_df.write.format("noop").mode("append").save()
    return str(root)


def restore_feed(lines: DataFrame, pattern: str) -> str:
    """Restore the files and return a glob path for those that match the pattern."""
    return f"{restore_files(lines)}/{in_volumes(pattern)}"


def in_volumes(pattern: str) -> str:
    """Extend a glob pattern to match files in every shard of a restored delivery."""
    return f"*/{pattern}"


def with_archived_paths(df: DataFrame, depth: int = 1) -> DataFrame:
    """Convert `path` back to its archived value. `depth` is the shard directory's 1-based level."""
    relative_path = substr("path", length(substring_index("path", "/", depth)) + 2)
    return df.withColumn("path", url_decode(replace(relative_path, lit(_PAD))))


def _make_file_writer(
    root: Location,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a function that writes sorted (path, part, line) rows to files.

    It is a closure, so the executors do not need this package installed.
    """
    uri = root.unmounted()
    resolve_filesystem = make_filesystem_resolver(root.spark, uri)

    def escape_path_segment(name: str) -> str:
        """Escape a name so it cannot traverse directories or be read as hidden, a glob or compressed."""
        escaped = quote(name).replace(_PAD, "%7E")
        prefix = "" if escaped[:1].isalnum() else _PAD
        suffix = _PAD if "." in name and not name.endswith(".json") else ""
        return prefix + escaped + suffix

    def iter_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[str, int], bytes]]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
            for file_key, lines in groupby(rows, key=itemgetter(0, 1)):
                yield file_key, b"".join(map(itemgetter(2), lines))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(uri)
        create_folder = lru_cache(_FOLDER_CACHE_SIZE)(filesystem.create_dir)
        for (path, part), chunks in groupby(iter_chunks(batches), key=itemgetter(0)):
            *folders, file_name = map(escape_path_segment, path.split("/"))
            folder = "/".join([base_path, f"{len(folders)}-{part}", *folders])
            # Readers skip names that start with a dot, so a failed task leaves no visible partial file.
            temp_path = f"{folder}/.{uuid4().hex}"
            create_folder(folder)
            with filesystem.open_output_stream(temp_path) as stream:
                stream.writelines(chunk for _, chunk in chunks)
            filesystem.move(temp_path, f"{folder}/{file_name}")
        yield from ()

    return write_files
