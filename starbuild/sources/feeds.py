"""JSON Lines feeds: select files by glob pattern, parse their lines and quarantine invalid ones."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import islice
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    current_timestamp,
    decode,
    encode,
    explode,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    unix_millis,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from starbuild.functions.clock import utc_date
from starbuild.functions.json_lines import BLANK, VALID, parse_lines
from starbuild.functions.paths import extract_file_date, matches_glob
from starbuild.schemas import STRING, Layout, struct
from starbuild.session import IGNORE_LOCALITY, count_input_files, clone_session
from starbuild.sources import task_files
from starbuild.sources.files import Location
from starbuild.sources.tables import Table
from starbuild.workspace import materialize, create_temp_folder

# Glob patterns for the input files, relative to the delivery root.
SONG_FILES = "song_data/*/*/*/*"
MONTHLY_LOG_FILES = "log_data/*/*/*.json"
FLAT_LOG_FILES = "log_data/*.json"

# File streams skip files more than maxFileAge (default: one week) older than the newest file.
# Use the maximum value so that no file is dropped because of its modification time.
_UNLIMITED_FILE_AGE = f"{2**63 - 1}ms"

# Estimated cost of opening a small file. Spark's 4 MB default would launch a task per 32 files.
_OPEN_COST = "64k"

# Target number of files per listing. Directory batches start small and grow toward this target.
FILES_PER_LISTING = 200_000
_INITIAL_BATCH_SIZE = 4
_BATCH_GROWTH = 4

# Looking up one file by path costs about as much as this many entries in a directory listing.
_LISTED_PER_LOOKUP = 10

_FILES_PER_TASK = 20_000
_WHOLE_FILE_BYTES = 64 * 1024
_BYTE_ORDER_MARK = r"\xEF\xBB\xBF"
_LINE_END = r"\r\n|\r|\n"

_BAD_LINE_SCHEMA = struct(path=STRING, verdict=STRING, body=STRING)
BAD_SONG_LINES = Layout("bad_song_lines", _BAD_LINE_SCHEMA)
BAD_LOG_LINES = Layout("bad_log_lines", _BAD_LINE_SCHEMA)


def read_lines(spark: SparkSession, root: str, *patterns: str) -> DataFrame:
    """Return (path, body) for each line of the matching files, with paths relative to `root`.

    Raises FileNotFoundError if no file matches, so a mistyped path cannot empty the target tables.
    """
    dfs = []
    for pattern in patterns:
        try:
            dfs.append(
                _load_matching_files(
                    spark.read.format("text"), Location(spark, root), pattern
                )
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    lines = reduce(DataFrame.union, dfs) if dfs else None
    return _require_input_files(lines, Location(spark, root), patterns)


def read_tiny_files(spark: SparkSession, root: str, *patterns: str) -> DataFrame:
    """Like `read_lines`, but for feeds with one file per record. Compacts the lines into Parquet.

    Spark readers keep every file path on the driver, and here the paths are as large as the data,
    so files are listed and read on the executors instead. Compressed files, large files and file
    systems that only have a Hadoop client fall back to Spark readers, in batches.
    """
    conf = {IGNORE_LOCALITY: "true", "spark.sql.files.openCostInBytes": _OPEN_COST}
    base = Location(clone_session(spark, conf), root)
    compacted_dir = create_temp_folder(spark, "lines")
    read_fn = _read_in_tasks if task_files.tasks_can_open(base) else _read_by_folders
    for pattern in patterns:
        for lines in read_fn(base, pattern):
            lines.write.parquet(compacted_dir, mode="append")
    lines = spark.read.schema(struct(path=STRING, body=STRING)).parquet(compacted_dir)
    return _require_input_files(lines, base, patterns)


def _read_in_tasks(root: Location, pattern: str) -> Iterator[DataFrame]:
    files_df = materialize(task_files.find_files(root, pattern))
    is_plain = _is_small_plain_file(col("path"), col("size"))
    n_plain, n_fallback = files_df.agg(count_if(is_plain), count_if(~is_plain)).first()
    if n_plain:
        parallelism = root.spark.sparkContext.defaultParallelism
        n_tasks = max(min(parallelism, n_plain), n_plain // _FILES_PER_TASK)
        yield _split_lines(
            task_files.read_files(root, files_df.filter(is_plain).repartition(n_tasks))
        )
    if n_fallback:
        use_file_paths = n_fallback * _LISTED_PER_LOOKUP < n_plain
        path_col = (
            col("path") if use_file_paths else regexp_replace("path", r"[^/]+\z", "")
        )
        paths = files_df.filter(~is_plain).select(path_col).distinct().toLocalIterator()
        yield from _read_in_batches(
            _read_remaining_lines,
            root,
            pattern,
            (f"{root}/{path}" for (path,) in paths),
        )


def _read_by_folders(root: Location, pattern: str) -> Iterator[DataFrame]:
    folders = (root / pattern.rpartition("/")[0]).matching_folders()
    return _read_in_batches(_read_small_file_lines, root, pattern, folders)


def _read_in_batches(
    read_fn: Callable[[Location, str, list[str]], DataFrame],
    root: Location,
    pattern: str,
    places: Iterator[str],
) -> Iterator[DataFrame]:
    """Read directories or files in batches, sizing each from the previous batch's file count."""
    batch_size = _INITIAL_BATCH_SIZE
    while batch := [_escape_glob(path) for path in islice(places, batch_size)]:
        lines = read_fn(root, pattern, batch)
        yield lines
        target_size = batch_size * FILES_PER_LISTING // max(count_input_files(lines), 1)
        batch_size = max(1, min(batch_size * _BATCH_GROWTH, target_size))


def _is_small_plain_file(name: Column, size: Column) -> Column:
    """Match small uncompressed JSON files, which are read whole to avoid line reader overhead."""
    return name.endswith(".json") & (size <= _WHOLE_FILE_BYTES)


def _exclude_small_plain_files(rows: DataFrame) -> DataFrame:
    metadata = rows.metadataColumn("_metadata")
    return rows.filter(
        ~_is_small_plain_file(metadata["file_name"], metadata["file_size"])
    )


def _read_remaining_lines(root: Location, pattern: str, places: list[str]) -> DataFrame:
    return _exclude_small_plain_files(
        _load_matching_files(root.spark.read.format("text"), root, pattern, places)
    )


def _read_small_file_lines(
    root: Location, pattern: str, folders: list[str]
) -> DataFrame:
    files_df = _load_matching_files(
        root.spark.read.format("binaryFile"), root, pattern, folders
    )
    if not _exclude_small_plain_files(files_df).isEmpty():
        return _load_matching_files(
            root.spark.read.format("text"), root, pattern, folders
        )
    return _split_lines(files_df)


def _split_lines(files_df: DataFrame) -> DataFrame:
    # Latin-1 maps every byte to a character, so even malformed UTF-8 round-trips unchanged.
    text = decode("content", "ISO-8859-1")
    text = regexp_replace(text, rf"\A{_BYTE_ORDER_MARK}|({_LINE_END})\z", "")
    lines = files_df.select("path", explode(split(text, _LINE_END)).alias("body"))
    return lines.withColumn("body", encode("body", "ISO-8859-1").cast(STRING))


def _require_input_files(
    lines: DataFrame | None, root: Location, patterns: Sequence[str]
) -> DataFrame:
    # Any line proves that a file matched, so only glob for empty files when there are no lines.
    pattern_matches = ((root / pattern).matches_a_file() for pattern in patterns)
    if lines is None or lines.isEmpty() and not any(pattern_matches):
        raise FileNotFoundError(f"no files in {root} fit {' or '.join(patterns)}")
    return lines


def list_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Return the `path` of each non-empty file matching the pattern, without opening it."""
    return _load_matching_files(
        spark.read.format("binaryFile"), Location(spark, root), pattern
    ).select("path")


def read_listed_lines(
    spark: SparkSession, root: str, paths: Sequence[str]
) -> DataFrame:
    """Like `read_lines`, but for an explicit list of files."""
    escaped_paths = [_escape_glob(f"{root}/{path}") for path in paths]
    return _with_paths(spark.read.text(escaped_paths), Location(spark, root))


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def file_uri(spark: SparkSession, root: str) -> Column:
    """Return the absolute URI of `path`, which identifies a file whichever pattern matched it."""
    return concat(
        lit(unquote(Location(spark, root).qualified()).rstrip("/") + "/"), "path"
    )


def stream_lines(
    spark: SparkSession, root: str, pattern: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Like `read_lines`, but stream the files as they arrive."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return _load_matching_files(reader.format("text"), Location(spark, root), pattern)


def read_all_lines(spark: SparkSession, root: str) -> DataFrame:
    """Return (path, body) for each line of every file under `root`, even files never ingested."""
    return _with_paths(
        spark.read.text(root, recursiveFileLookup=True), Location(spark, root)
    )


def _load_matching_files(
    reader: DataFrameReader | DataStreamReader,
    root: Location,
    pattern: str,
    search_paths: list[str] | None = None,
) -> DataFrame:
    # Glob only the directories so that the executors list the files. This also finds files at
    # other depths, which the path filter prunes before they are opened.
    dir_glob, _, file_glob = pattern.rpartition("/")
    load_paths = search_paths or str(root / dir_glob)
    df = reader.load(load_paths, pathGlobFilter=file_glob, recursiveFileLookup=True)
    return _with_paths(df, root).filter(matches_glob("path", pattern))


def _with_paths(df: DataFrame, root: Location) -> DataFrame:
    prefix = root.qualified().rstrip("/") + "/"
    encoded_path = substr("_metadata.file_path", lit(len(prefix) + 1))
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    content = col("value").alias("body") if "value" in df.columns else "content"
    return df.select(path.alias("path"), content)


def typed_lines(
    lines: DataFrame, schema: StructType, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse each non-blank line into path, verdict, raw body (if invalid) and fields (if valid).

    Lines are always validated against the full schema, even when only some `fields` are selected.
    """
    parsed_df = parse_lines(lines, schema).filter(col("verdict") != BLANK)
    return parsed_df.select(
        "path",
        "verdict",
        when(col("verdict") != VALID, col("body")).alias("body"),
        *[f"record.{name}" for name in fields or schema.fieldNames()],
    )


def select_good_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("verdict") == VALID).drop("verdict", "body")


def select_bad_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("verdict") != VALID).select(
        *_BAD_LINE_SCHEMA.fieldNames()
    )


def quarantine(parsed_df: DataFrame, table: Table) -> None:
    """Append invalid lines to the quarantine table. Reprocessing a file is idempotent."""
    table.create()
    table.append(table.missing(select_bad_lines(parsed_df)))


def with_file_date(records: DataFrame) -> DataFrame:
    """Replace `path` with the `file_date` parsed from the file name, defaulting to today (UTC)."""
    today = utc_date(unix_millis(current_timestamp()))
    return records.withColumn(
        "file_date", coalesce(extract_file_date("path"), today)
    ).drop("path")
