"""Build word shingle sets and keep only the shingles shared between documents.

Each shingle is identified by a 64-bit hash, called a token. A token unique to one document is never
in an intersection, so an exact Jaccard join needs only each set's size and its shared tokens.
The texts are read twice and never shuffled. Their tokens are shuffled once, in packed arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, desc, inline

from starbuild.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    to_struct_array,
    mix64,
    count_occurrences,
    lengths_to_offsets,
    sum_segments,
    places,
    run_length_encode,
    salt_hashes_by_group,
)
from starbuild.llm.texts import (
    TextChunk,
    chunk_slices,
    apply_text_udf,
    iter_text_segments,
)
from starbuild.session import get_shuffle_parallelism

# Document frequencies are exact below this threshold; no step distinguishes higher values.
HIGH_FREQUENCY_THRESHOLD = 1024

# Counting uses about 100 bytes of task memory per token, and packing uses about half that.
TOKENS_PER_TASK = 1_500_000
_TOKENS_PER_BATCH = 750_000

# Up to this many partitions get one task each, which avoids a sort. Above the limit (e.g. terabytes
# of text), they share the session's shuffle partitions and run sequentially, with the same result.
MAX_COUNTING_TASKS = 20_000

# Hot tokens bypass counting, where each would overload a single task. At most this many (8 MB) are
# broadcast; any others are counted normally, with the same result.
MAX_HOT_TOKENS = 1 << 20
_HOT_TOKEN_MIN_COUNT = 3

POSTINGS_SCHEMA = "part int, doc_id binary, token binary, frequency binary"
_POSTING_DTYPES = {"doc_id": np.int64, "token": np.uint64, "frequency": np.uint16}


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct tokens, and the token count per text."""
    tokens, n_windows = _hash_windows(*_hash_words(texts), width)
    _, is_first = count_occurrences(
        salt_hashes_by_group(np.repeat(np.arange(len(texts)), n_windows), tokens)
    )
    return mix64(tokens[is_first]), sum_segments(is_first, n_windows)


def summarise_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each `doc_id` with `n_shingles`, a 128-bit fingerprint and hot token candidates."""
    schema = "n_shingles long, print_a long, print_b long, hot array<long>, hot_n array<long>"
    summary = apply_text_udf(partial(_summarise_chunk, width), schema, col("text"))
    return docs.select("doc_id", summary.alias("summary")).select("doc_id", "summary.*")


def build_shared_postings(
    docs: DataFrame, summaries: DataFrame, width: int, n_parts: int
) -> DataFrame:
    """Build packed (doc_id, token, frequency) postings for tokens in at least two documents.

    The `part` column is the document's partition, as computed by `partition_for_doc`.
    """
    hot_candidates = summaries.select(inline(arrays_zip("hot", "hot_n")))
    lower_bounds = hot_candidates.groupBy("hot").agg(F.sum("hot_n").alias("n"))
    ranked_tokens = lower_bounds.where(col("n") >= HIGH_FREQUENCY_THRESHOLD).orderBy(
        desc("n"), "hot"
    )
    hot_tokens = (
        ranked_tokens.limit(MAX_HOT_TOKENS)
        .select("hot")
        .toArrow()["hot"]
        .to_numpy()
        .view(np.uint64)
    )
    emit_postings = partial(
        _partition_postings,
        width,
        n_parts,
        docs.sparkSession.sparkContext.broadcast(hot_tokens),
    )
    texts = docs.select("doc_id", col("text").cast("binary")).where(
        col("doc_id").isNotNull()
    )
    postings = texts.mapInArrow(emit_postings, POSTINGS_SCHEMA)
    filter_shared = partial(_filter_shared_postings, n_parts)
    if n_parts <= max(MAX_COUNTING_TASKS, get_shuffle_parallelism(docs.sparkSession)):
        return postings.repartitionById(n_parts, "part").mapInArrow(
            filter_shared, POSTINGS_SCHEMA
        )
    return postings.groupBy("part").applyInArrow(
        lambda partition: pa.Table.from_batches(filter_shared(partition.to_batches())),
        POSTINGS_SCHEMA,
    )


def compute_num_partitions(summaries: DataFrame, tokens_per_task: int) -> int:
    """Return the number of partitions needed for each partition's tokens to fit in one task."""
    n_tokens = summaries.agg(F.sum("n_shingles")).first()[0] or 0
    return max(
        get_shuffle_parallelism(summaries.sparkSession), -(-n_tokens // tokens_per_task)
    )


def partition_for_doc(doc_id, n_parts: int):
    """Hash ids evenly across partitions, with identical results for Spark columns and arrays."""
    prime = 2**31 - 1
    return (doc_id % prime + prime) * 1_327_217_885 % prime % n_parts


def unpack_postings(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
    """Decode packed postings into doc_id, token and frequency arrays."""
    packed = {name: bytearray() for name in _POSTING_DTYPES}
    for batch in batches:
        for name, buffer in packed.items():
            buffer += b"".join(batch[name].to_pylist())
    return [
        np.frombuffer(packed[name], dtype) for name, dtype in _POSTING_DTYPES.items()
    ]


def _pack_postings(partition_ids: np.ndarray, *postings: np.ndarray) -> pa.RecordBatch:
    """Pack postings into one row per partition, storing its slice of each array as bytes."""
    sorted_keys = np.sort(
        partition_ids.astype(np.int64) << 32 | np.arange(len(partition_ids))
    )
    (partition_ids, lengths), order = (
        run_length_encode(sorted_keys >> 32),
        sorted_keys & 0xFFFFFFFF,
    )
    columns = {"part": pa.array(partition_ids, pa.int32())}
    for (name, dtype), values in zip(_POSTING_DTYPES.items(), postings, strict=True):
        values = values.astype(dtype, copy=False)[order]
        offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(partition_ids), buffers)
    return pa.record_batch(columns)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of hashes of the lowercased words, and the word count per text."""
    hashes, n_words = [], 0
    for segment in iter_text_segments(texts):
        chunk = TextChunk(segment, lower_ascii=True)
        words = chunk.words()
        hashes.append(words.hash)
        n_words += chunk.total(words.text)
    return np.concatenate(hashes), n_words


def _hash_windows(
    hashes: np.ndarray, n_words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token for each sliding window of words, and the window count per text."""
    # Zero-pad each text so that a short text fills one window and no window spans two texts.
    padded = np.insert(hashes, np.repeat(lengths_to_offsets(n_words)[1:], width - 1), 0)
    tokens = np.zeros(len(padded), np.uint64)
    for offset in range(width):
        tokens *= GOLDEN_RATIO_64
        tokens[: len(padded) - offset] += padded[offset:]
    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    run_lengths = np.column_stack([n_windows, n_words + width - 1 - n_windows])
    return (
        tokens[np.repeat([True, False] * len(n_words), run_lengths.ravel())],
        n_windows,
    )


def _summarise_chunk(width: int, texts: pa.Array) -> pa.StructArray:
    tokens, sizes = build_shingle_sets(texts, width)
    hot_tokens, hot_counts = _find_hot_tokens(tokens)
    # Store the hot token candidates for the whole chunk in its first row.
    list_lengths = [len(hot_tokens)] + [0] * (len(texts) - 1)
    return to_struct_array(
        n_shingles=sizes,
        print_a=sum_segments(tokens, sizes).view(np.int64),
        print_b=sum_segments(mix64(tokens), sizes).view(np.int64),
        hot=to_list_array(hot_tokens.view(np.int64), list_lengths),
        hot_n=to_list_array(hot_counts, list_lengths),
    )


def _find_hot_tokens(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens that occur at least `_HOT_TOKEN_MIN_COUNT` times, and their counts."""
    sorted_tokens = np.sort(tokens)
    lag = _HOT_TOKEN_MIN_COUNT - 1
    hot_tokens, n_matches = run_length_encode(
        sorted_tokens[lag:][sorted_tokens[lag:] == sorted_tokens[:-lag]]
    )
    return hot_tokens, n_matches + lag


def _partition_postings(
    width: int, n_parts: int, hot: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition postings by token for counting, or by document for hot tokens."""
    hot_tokens = pd.Index(hot.value)
    buffered, n_buffered = [], 0
    for doc_ids, tokens in _iter_postings(width, batches):
        is_hot = hot_tokens.get_indexer(tokens) >= 0
        partition_ids = (tokens % n_parts).view(np.int64)
        partition_ids[is_hot] = partition_for_doc(doc_ids[is_hot], n_parts)
        buffered.append(
            (
                partition_ids,
                doc_ids,
                tokens,
                is_hot * np.uint16(HIGH_FREQUENCY_THRESHOLD),
            )
        )
        n_buffered += len(tokens)
        if n_buffered >= _TOKENS_PER_BATCH:
            yield _pack_postings(*map(np.concatenate, zip(*buffered)))
            buffered, n_buffered = [], 0
    if buffered:
        yield _pack_postings(*map(np.concatenate, zip(*buffered)))


def _iter_postings(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield doc_id and token arrays of at most `_TOKENS_PER_BATCH` items, even for long texts."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            tokens, sizes = build_shingle_sets(batch["text"][chunk], width)
            doc_ids = np.repeat(batch["doc_id"][chunk].to_numpy(), sizes)
            split_indices = range(_TOKENS_PER_BATCH, len(tokens), _TOKENS_PER_BATCH)
            yield from zip(
                np.split(doc_ids, split_indices), np.split(tokens, split_indices)
            )


def _filter_shared_postings(
    n_parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_ids, tokens, lower_bounds = unpack_postings(batches)
    frequencies = np.clip(
        count_occurrences(tokens)[0], lower_bounds, HIGH_FREQUENCY_THRESHOLD
    )
    shared = np.flatnonzero(frequencies > 1)
    doc_ids = doc_ids[shared]
    yield _pack_postings(
        partition_for_doc(doc_ids, n_parts),
        doc_ids,
        tokens[shared],
        frequencies[shared],
    )
