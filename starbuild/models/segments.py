"""Segment listeners by when they listen."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit, weekday

from starbuild.functions.clock import utc_date, utc_hour
from starbuild.functions.numbers import truncating_div
from starbuild.operators.listening import user_plays
from starbuild.sources import staging
from starbuild.workspace import materialize

# Six-hour buckets, starting at midnight UTC.
DAY_PARTS = ("night", "morning", "afternoon", "evening")

_SATURDAY = 5


def compute_listening_time_shares(events: DataFrame) -> DataFrame:
    """Return each user's share of plays in each part of the day and at the weekend."""
    day_part = truncating_div(utc_hour("ts"), 24 // len(DAY_PARTS))
    conditions = {name: day_part == index for index, name in enumerate(DAY_PARTS)}
    conditions["weekend"] = weekday(utc_date("ts")) >= _SATURDAY
    shares = [
        (count_if(condition) / count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    return user_plays(events).groupBy(col("userId").alias("user_id")).agg(*shares)


def cluster_by_listening_time(events: DataFrame, n_segments: int = 6) -> DataFrame:
    """Return each user's listening time shares and k-means cluster (`segment`)."""
    users = materialize(compute_listening_time_shares(events))
    # MLlib's k-means fails unless there are at least two distinct points.
    if len(users.drop("user_id").distinct().take(2)) < 2:
        return users.withColumn("segment", lit(0))
    user_features = users.withColumn(
        "features", array_to_vector(array(*DAY_PARTS, "weekend"))
    )
    model = KMeans(k=n_segments, predictionCol="segment", seed=1, tol=0.005).fit(
        user_features
    )
    return model.transform(user_features).drop("features")


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into six segments by when they listen.

    One row per listener, with the shares of their plays at night, in the morning, afternoon and
    evening (UTC) and at the weekend, and the resulting `segment` from 0 to 5.
    """
    return cluster_by_listening_time(staging.events(spark, data_dir))
