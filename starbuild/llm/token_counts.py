"""Count tokens per document in flat, unindexed token files.

Each file is a single array of token ids with a separator id after each document. Blocks are
scanned for separators independently. A prefix scan over one summary row per block then gives each
block the number of preceding documents and the start offset of its first document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
)

from starbuild.functions.paths import split_pattern
from starbuild.llm.arrays import to_list_array
from starbuild.session import get_shuffle_parallelism
from starbuild.sources.files import Location
from starbuild.sources.task_storage import FileSystemResolver, make_filesystem_resolver
from starbuild.workspace import materialize

BLOCK_TOKENS = 1 << 22


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return (file, doc_index, start, n_tokens, terminated) for each document in the token files.

    `doc_index` is zero-based within each file, `start` is the document's offset in tokens, and
    `n_tokens` excludes the separator. Consecutive separators produce an empty document, and a
    document may span any number of blocks. Tokens after the last separator form a document with
    `terminated` set to false; a trailing partial token is ignored. Documents are not
    deduplicated. Empty files and empty directories produce no rows.

    Args:
        path: a file, directory or glob pattern. Tasks read byte ranges through pyarrow, so the
            files must be on a shared disk, HDFS, S3 or GCS, or behind a Hadoop mount of those.
        dtype: the NumPy dtype of the token ids.
    """
    dtype_info = np.iinfo(dtype)
    if not dtype_info.min <= separator <= dtype_info.max:
        raise ValueError(f"{separator} is not an id of type {dtype}")
    root, pattern = split_pattern(path.rstrip("/"))
    path = f"{unquote(Location(spark, root).unmounted()).rstrip('/')}/{pattern}"
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    length = expr(f"length div {np.dtype(dtype).itemsize}").alias("length")
    file_lengths = files.select(
        col("_metadata.file_path").alias("file"), length
    ).filter("length > 0")
    offsets = sequence(lit(0), col("length") - 1, lit(block_tokens))
    blocks = file_lengths.withColumn("offset", explode(offsets))
    blocks = blocks.repartition(get_shuffle_parallelism(spark), "file", "offset")
    scan = partial(
        _scan_blocks,
        make_filesystem_resolver(spark, path),
        separator,
        np.dtype(dtype),
        block_tokens,
    )
    scanned_blocks = blocks.mapInArrow(
        scan, "file string, length long, offset long, ends array<long>"
    )
    return _blocks_to_document_spans(materialize(scanned_blocks))


def _scan_blocks(
    open_storage: FileSystemResolver,
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block that contains document ends, with their token offsets in the file."""
    for batch in batches:
        for row_index, (file, length, offset) in enumerate(
            zip(*batch.to_pydict().values())
        ):
            filesystem, path = open_storage(file)
            n_tokens = min(block_tokens, length - offset)
            with filesystem.open_input_file(path) as stream:
                content = stream.read_at(
                    n_tokens * dtype.itemsize, offset * dtype.itemsize
                )
            tokens = np.frombuffer(content, dtype, count=n_tokens)
            ends = offset + np.flatnonzero(tokens == separator)
            if offset + n_tokens == length and tokens[-1] != separator:
                ends = np.append(ends, length)
            if len(ends):
                yield batch.slice(row_index, 1).append_column(
                    "ends", to_list_array(ends, [len(ends)])
                )


def _blocks_to_document_spans(scanned_blocks: DataFrame) -> DataFrame:
    summaries = scanned_blocks.select(
        "file",
        "offset",
        size("ends").alias("n_ends"),
        element_at("ends", -1).alias("last_end"),
    )
    preceding_window = Window.partitionBy("file").orderBy("offset")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_stats = summaries.select(
        "file",
        "offset",
        coalesce(F.sum("n_ends").over(preceding_window), lit(0)).alias("n_before"),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    previous_ends = F.slice(array_prepend("ends", col("end_before")), 1, size("ends"))
    blocks = scanned_blocks.join(prefix_stats, ["file", "offset"]).withColumn(
        "previous", previous_ends
    )
    spans = posexplode(arrays_zip("previous", "ends")).alias("in_block", "span")
    start = col("span.previous") + 1
    end = col("span.ends")
    return blocks.select("file", "length", "n_before", spans).select(
        "file",
        (col("n_before") + col("in_block")).alias("doc_index"),
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (end < col("length")).alias("terminated"),
    )
