"""Train track embeddings on listening sequences by iterated random projection (Chen et al., 2019).

Sessions are split into short context windows (the `stretch` column), each initialized with a random
vector. Each iteration averages context vectors into tracks and track vectors into contexts, so
tracks with similar contexts get similar embeddings. Each step is a join and an aggregation: unlike
in word2vec, no single machine has to hold all track vectors.

Large logs are partitioned into blocks of complete contexts, and both steps run within each block.
A block receives one vector and returns one partial sum per track, regardless of its play count.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    mode,
    monotonically_increasing_id,
    nullif,
    pmod,
    spark_partition_id,
    sqrt,
    xxhash64,
)

from starbuild.functions.events import TRACK_COLUMNS
from starbuild.functions.numbers import truncating_div
from starbuild.operators.listening import session_tracks
from starbuild.operators.skew import (
    ROWS_PER_SALT,
    IterativeSkewJoin,
    SaltingPlan,
    skew_join,
)
from starbuild.session import will_broadcast
from starbuild.sources import staging
from starbuild.workspace import IterationState, materialize

DIMENSIONS = 32
ITEMS_PER_CONTEXT = 16
PLAYS_PER_BLOCK = 1_000_000

# Subtracting nearly all of the mean prevents embedding collapse without producing zero vectors.
_CENTRING_FACTOR = 0.99

# One column per dimension, so vector sums use Spark's built-in code generation.
_VECTOR_COLUMNS = [f"v{axis}" for axis in range(DIMENSIONS)]

# Vectors are shuffled to and from blocks as scaled 32-bit integers, with nine digits of precision.
_QUANTIZATION_MAX = 2**31 - 2

# Maps track vectors to rows that, summed by track, give the sum of the track's context vectors.
Propagator = Callable[[DataFrame], DataFrame]


def _sum_vectors_by(
    vectors: DataFrame, *keys: str, weight: str = "1", divisor: str = "1"
) -> DataFrame:
    sums = [expr(f"sum({v} * {weight}) / {divisor} AS {v}") for v in _VECTOR_COLUMNS]
    return vectors.groupBy(*keys).agg(*sums)


def _quantize_vectors(vectors: DataFrame) -> DataFrame:
    scale = nullif(greatest(*map(F.abs, _VECTOR_COLUMNS)), lit(0.0)) / _QUANTIZATION_MAX
    quantized = array(*[expr(f"int(rint({v} / unit))") for v in _VECTOR_COLUMNS]).alias(
        "multiples"
    )
    return vectors.withColumn("unit", coalesce(scale, lit(1.0))).select(
        "track", "unit", quantized
    )


def _dequantize_vectors(quantized: DataFrame, *keys: str) -> DataFrame:
    components = [
        f"multiples[{axis}] * unit AS {v}" for axis, v in enumerate(_VECTOR_COLUMNS)
    ]
    return quantized.selectExpr(*keys, *components)


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    with_norm = vectors.withColumn(
        "norm", sqrt(expr(" + ".join(f"{v} * {v}" for v in _VECTOR_COLUMNS)))
    )
    normalized = [
        f"coalesce(try_divide({v}, norm), {DIMENSIONS**-0.5}D) AS {v}"
        for v in _VECTOR_COLUMNS
    ]
    return with_norm.selectExpr("track", *normalized)


def _centre_vectors(vectors: DataFrame) -> DataFrame:
    mean = [
        _CENTRING_FACTOR * (value or 0.0)
        for value in vectors.groupBy().avg(*_VECTOR_COLUMNS).first()
    ]
    centred = [f"{v} - mean[{axis}] AS {v}" for axis, v in enumerate(_VECTOR_COLUMNS)]
    return _normalize_vectors(
        vectors.withColumn("mean", lit(mean)).selectExpr("track", *centred)
    )


def _build_join_propagator(edges: DataFrame, cache_stack: ExitStack) -> Propagator:
    """Build a join-based propagator for inputs with few edges or few contexts.

    In those cases, per-edge vectors are either cheap to shuffle or aggregated immediately.
    """
    by_track = cache_stack.enter_context(IterativeSkewJoin(edges, ["track"]))
    by_context = cache_stack.enter_context(IterativeSkewJoin(edges, ["stretch"]))

    def propagate(vectors: DataFrame) -> DataFrame:
        context_vectors = _sum_vectors_by(
            by_track.join(vectors), "stretch", weight="weight", divisor="count(*)"
        )
        return by_context.join(context_vectors).select("track", *_VECTOR_COLUMNS)

    return propagate


def _build_block_propagator(edges: DataFrame, cache_stack: ExitStack) -> Propagator:
    """Build a block-partitioned propagator for many contexts that each fit in one task."""
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(parallelism, -(-edges.count() // PLAYS_PER_BLOCK))
    # Contexts with the same top artist share tracks, so co-locating them replicates fewer vectors.
    top_artist = mode("artist", deterministic=True).alias("lead")
    top_artists = edges.repartition("stretch").groupBy("stretch").agg(top_artist)
    context_blocks = top_artists.repartitionByRange(n_blocks, "lead", "stretch")
    context_blocks = materialize(
        context_blocks.select("stretch", spark_partition_id().alias("block"))
    )
    # Materialize so a lost cache partition can be rebuilt without repeating the join on context.
    edges = materialize(
        edges.join(context_blocks, "stretch").select(
            "block", "stretch", "track", "weight"
        )
    )
    blocks = edges.repartitionById(n_blocks, "block")
    cache_stack.callback(blocks.persist().unpersist)
    # The planner only knows a cache's partitioning once the cache is populated.
    blocks.count()
    track_blocks = blocks.select("block", "track").distinct().groupBy("track")
    track_blocks = materialize(track_blocks.agg(collect_list("block").alias("homes")))

    def propagate(vectors: DataFrame) -> DataFrame:
        replicas = (
            _quantize_vectors(vectors)
            .join(track_blocks, "track")
            .withColumn("block", explode("homes"))
        )
        replicas = replicas.drop("homes").repartitionById(n_blocks, "block")
        edge_vectors = blocks.join(replicas.hint("shuffle_hash"), ["block", "track"])
        edge_vectors = _dequantize_vectors(edge_vectors, "block", "stretch", "weight")
        context_vectors = _sum_vectors_by(
            edge_vectors, "block", "stretch", weight="weight", divisor="count(*)"
        )
        contributions = blocks.join(
            context_vectors.hint("shuffle_hash"), ["block", "stretch"]
        )
        return _dequantize_vectors(
            _quantize_vectors(
                _sum_vectors_by(contributions, "block", "track")
            ).repartition("track"),
            "track",
        )

    return propagate


def _build_propagators(edges: DataFrame, cache_stack: ExitStack) -> list[Propagator]:
    """Return propagators that together cover each context exactly once."""
    if will_broadcast(edges):
        return [_build_join_propagator(edges, cache_stack)]
    hot_key_hashes = list(SaltingPlan.of(edges, ["stretch"]).salts)
    if not hot_key_hashes:
        return [_build_block_propagator(edges, cache_stack)]
    is_hot_key = xxhash64("stretch").isin(hot_key_hashes)
    return [
        _build_block_propagator(edges.filter(~is_hot_key), cache_stack),
        _build_join_propagator(edges.filter(is_hot_key), cache_stack),
    ]


def train_track_embeddings(
    events: DataFrame, min_plays: int = 5, iterations: int = 4
) -> DataFrame:
    """Return (artist, song, n_plays, vector) for tracks with at least `min_plays` plays.

    Vectors are L2-normalized.
    """
    plays = materialize(session_tracks(events))
    play_counts = plays.groupBy(*TRACK_COLUMNS).agg(count("*").alias("n_plays"))
    tracks = play_counts.filter(col("n_plays") >= min_plays)
    tracks = materialize(tracks.withColumn("track", monotonically_increasing_id()))
    context_id = xxhash64(
        "sessionId", truncating_div("itemInSession", ITEMS_PER_CONTEXT)
    )
    # Downweight popular tracks: they appear in many contexts, so they are less informative.
    weight = (1 / sqrt("n_plays")).alias("weight")
    edges = skew_join(plays, tracks, TRACK_COLUMNS).withColumn(
        "artist", F.hash("artist")
    )
    edges = edges.select("track", "artist", context_id.alias("stretch"), weight)
    edges = materialize(edges)
    state = IterationState(events.sparkSession)

    def update_track_vectors(contributions: DataFrame) -> DataFrame:
        return _centre_vectors(
            state.replace(_normalize_vectors(_sum_vectors_by(contributions, "track")))
        )

    random_components = [
        f"hash(stretch, {axis}) / 2147483648D AS {v}"
        for axis, v in enumerate(_VECTOR_COLUMNS)
    ]
    # Generate the random vectors after the shuffle. Salt popular tracks, identified by their
    # weight, to spread them across tasks.
    salt = pmod("stretch", ceil(F.pow("weight", -2) / ROWS_PER_SALT))
    salted_edges = edges.select("track", "stretch", salt.alias("salt")).repartition(
        "track", "salt"
    )
    vectors = update_track_vectors(salted_edges.selectExpr("track", *random_components))
    with ExitStack() as cache_stack:
        propagators = _build_propagators(edges, cache_stack)
        for _ in range(iterations - 1):
            partial_results = [propagate(vectors) for propagate in propagators]
            vectors = update_track_vectors(reduce(DataFrame.union, partial_results))
    return tracks.join(vectors, "track").select(
        *TRACK_COLUMNS, "n_plays", array(*_VECTOR_COLUMNS).alias("vector")
    )


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedding for each track, for similar-song search and radio.

    Returns one row per track with at least five plays. `vector` is a 32-dimensional unit vector, so
    the dot product equals cosine similarity. Training uses only play sequences, not name text.
    """
    return train_track_embeddings(staging.events(spark, data_dir))
