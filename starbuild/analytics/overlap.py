"""Find artist pairs with overlapping audiences using MinHash LSH banding (Broder, 1997)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
    zip_with,
)

from starbuild.functions.text import all_non_empty, all_not_null
from starbuild.operators import dimensions
from starbuild.operators.baskets import find_cooccurrences
from starbuild.operators.skew import skew_join
from starbuild.session import get_shuffle_parallelism
from starbuild.sources import staging
from starbuild.workspace import materialize

# At a Jaccard similarity of 0.25, about one band in 18 matches, giving a 99% probability of at
# least two matches. Requiring two avoids generating pairs from the largest buckets.
NUM_BANDS = 128
MIN_MATCHING_BANDS = 2

# One byte per MinHash value gives a 256-byte signature, which estimates overlap to within about
# 0.027. Candidates estimated more than this tolerance below the overlap threshold are pruned.
_SIGNATURE_TOLERANCE = 0.02

# Theta sketches are exact up to 2^12 listeners; beyond that the overlap error is about 0.007.
_SKETCH_BITS = 12


def _compute_lsh_bands(artist_users: DataFrame) -> DataFrame:
    """Return the LSH bucket (`basket`) and signature segment for each artist and band.

    Each band splits users into two halves and takes the audience's minimum hash in each. A bucket
    thus depends on two distinct listeners, so one user who plays everything cannot make it hot.
    """
    # Range partitioning keeps most artists in one task, which then shuffles one row per band,
    # while splitting large artists across tasks.
    partitioned = artist_users.repartitionByRange(
        get_shuffle_parallelism(artist_users.sparkSession), "member", "user"
    )
    banded = partitioned.withColumn("band", explode(sequence(lit(1), lit(NUM_BANDS))))
    hashed = banded.withColumn("hash", xxhash64("user", "band"))
    minhash_aggs = [
        F.min(when(col("hash").bitwiseAND(1) == parity, col("hash"))).alias(
            f"lowest_{parity}"
        )
        for parity in (0, 1)
    ]
    minhash_cols = ("lowest_0", "lowest_1")
    bucket = when(all_not_null(*minhash_cols), xxhash64(*minhash_cols)).alias("basket")
    signature_bytes = [
        when(all_not_null(c), shiftright(xxhash64(c), 56).cast("tinyint"))
        for c in minhash_cols
    ]
    segment = struct("band", array(*signature_bytes).alias("marks")).alias("part")
    return (
        hashed.groupBy("member", "band")
        .agg(*minhash_aggs)
        .select(bucket, "member", segment)
    )


def find_candidate_pairs(artist_users: DataFrame, min_overlap: float) -> DataFrame:
    """Return (first, second) pairs from (member, user) rows that pass the band and signature filters."""
    bands = materialize(_compute_lsh_bands(artist_users))
    buckets = bands.select("basket", "member").filter(all_not_null("basket"))
    band_matches = (
        find_cooccurrences(buckets, MIN_MATCHING_BANDS)
        .groupBy("first", "second")
        .count()
    )
    pairs = candidates = materialize(
        band_matches.filter(col("count") >= MIN_MATCHING_BANDS)
    )
    signature = flatten(array_sort(collect_list("part"))["marks"])
    signatures = materialize(bands.groupBy("member").agg(signature.alias("signature")))
    for side in ("first", "second"):
        side_signatures = signatures.toDF(side, f"of_{side}")
        pairs = skew_join(pairs, side_signatures, [side], sample_from=candidates)
    byte_matches = zip_with(
        "of_first",
        "of_second",
        lambda a, b: when(coalesce(a, b).isNotNull(), a.eqNullSafe(b)),
    )
    pairs = pairs.withColumn("agrees", array_compact(byte_matches))
    n_matching = size(array_remove("agrees", False))
    filtered_pairs = pairs.filter(
        n_matching >= (min_overlap - _SIGNATURE_TOLERANCE) * size("agrees")
    )
    return materialize(filtered_pairs.select("first", "second"))


def compute_audience_overlap(
    events: DataFrame, min_listeners: int = 10, min_overlap: float = 0.2
) -> DataFrame:
    """Return artist pairs with the estimated Jaccard similarity of their audiences.

    Finds nearly all pairs with an overlap of at least 0.25, and most with at least `min_overlap`.
    """
    plays = dimensions.plays(events).filter(all_non_empty("artist", "userId"))
    artist_users = materialize(plays.select("artist", "userId").distinct())
    audiences = artist_users.groupBy("artist").agg(
        count("*").alias("listeners"),
        theta_sketch_agg("userId", _SKETCH_BITS).alias("sketch"),
    )
    audiences = audiences.filter(col("listeners") >= min_listeners)
    audiences = materialize(
        audiences.withColumn("member", monotonically_increasing_id())
    )

    indexed = skew_join(artist_users, audiences.select("artist", "member"), ["artist"])
    pairs = find_candidate_pairs(
        indexed.select("member", xxhash64("userId").alias("user")), min_overlap
    )
    for side in ("first", "second"):
        artist_struct = struct("artist", "listeners").alias(f"{side}_artist")
        sketches = audiences.select(
            col("member").alias(side),
            artist_struct,
            col("sketch").alias(f"{side}_sketch"),
        )
        pairs = skew_join(pairs, sketches, [side])

    intersection_size = theta_sketch_estimate(
        theta_intersection("first_sketch", "second_sketch")
    )
    union_size = theta_sketch_estimate(
        theta_union("first_sketch", "second_sketch", _SKETCH_BITS)
    )
    a = least("first_artist", "second_artist")
    b = greatest("first_artist", "second_artist")
    return pairs.select(
        a["artist"].alias("artist_a"),
        b["artist"].alias("artist_b"),
        a["listeners"].alias("listeners_a"),
        b["listeners"].alias("listeners_b"),
        (intersection_size / union_size).alias("overlap"),
    ).filter(col("overlap") >= min_overlap)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists with overlapping audiences without an all-pairs comparison.

    Returns one row per pair found among artists with ten or more listeners, with both exact
    audience sizes and their Jaccard similarity as `overlap`. Recall is about 99% at an overlap of
    0.25, and pairs estimated below 0.2 are excluded.
    """
    return compute_audience_overlap(staging.events(spark, data_dir))
