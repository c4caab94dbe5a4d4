"""Predict user churn and upgrades in the four weeks starting at a cutoff date.

Both models are logistic regressions trained on historical snapshots: features are computed as of
earlier dates, and labels come from the following four weeks. All training label windows end by the
cutoff, so no later data can leak into a prediction.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    log1p,
    when,
)

from starbuild.functions.clock import DAY_MS, midnight_ms
from starbuild.functions.events import PAID, SUBMIT_UPGRADE_PAGE, UPGRADE_PAGE
from starbuild.functions.numbers import floor_div, sum_or_zero
from starbuild.operators.listening import filter_logged_in_events
from starbuild.sources import staging
from starbuild.workspace import materialize

DEFAULT_CUTOFF = date(2025, 2, 1)
HORIZON_DAYS = 28

# Training snapshot offsets in days before the cutoff. Must be >= HORIZON_DAYS to avoid leakage.
_TRAINING_OFFSETS = (HORIZON_DAYS, HORIZON_DAYS + 14)

_FEATURES = (
    "idle_days",
    "days_known",
    "active_days_7",
    "active_days_28",
    "active_days_56",
    "events_28",
    "events_56",
    "n_upgrade_views",
    "paid_days",
)


def build_user_snapshots(events: DataFrame, cutoff: date) -> DataFrame:
    """Build each user's features as of `offset` days before the cutoff, with outcome labels."""
    cutoff_ms = midnight_ms(cutoff)
    is_upgrade = col("page") == SUBMIT_UPGRADE_PAGE
    daily_activity = (
        filter_logged_in_events(events)
        .filter(col("ts") < cutoff_ms + HORIZON_DAYS * DAY_MS)
        .groupBy(col("userId").alias("user_id"), floor_div("ts", DAY_MS).alias("day"))
        .agg(
            count("*").alias("events"),
            count_if(col("page") == UPGRADE_PAGE).alias("views"),
            bool_or(is_upgrade).alias("upgrades"),
            bool_or(is_upgrade | (col("level") == PAID)).alias("pays"),
        )
    )
    snapshot_days = daily_activity.withColumn(
        "offset", explode(lit([0, *_TRAINING_OFFSETS]))
    )
    snapshot_days = snapshot_days.withColumn(
        "age", cutoff_ms // DAY_MS - col("offset") - col("day")
    )
    age = col("age")
    in_history = age > 0
    in_horizon = age.between(1 - HORIZON_DAYS, 0)
    snapshots = snapshot_days.groupBy("user_id", "offset").agg(
        sum_or_zero(when(in_history, col("events"))).alias("n_events"),
        sum_or_zero(when(in_history, col("views"))).alias("n_upgrade_views"),
        count_if(in_history & col("pays")).alias("paid_days"),
        least(F.min(when(in_history, age)), lit(56)).alias("idle_days"),
        least(F.max(age), lit(56)).alias("days_known"),
        *[count_if(age.between(1, n)).alias(f"active_days_{n}") for n in (7, 28, 56)],
        *[
            sum_or_zero(when(age.between(1, n), col("events"))).alias(f"events_{n}")
            for n in (28, 56)
        ],
        (count_if(in_horizon) == 0).alias("churned"),
        (count_if(in_horizon & col("upgrades")) > 0).alias("upgraded"),
    )
    return snapshots.filter(col("n_events") > 0)


def _train_and_predict(
    snapshots: DataFrame, label_column: str, *extra_columns: str
) -> DataFrame:
    """Train on the historical snapshots and score the snapshot at the cutoff."""
    features = array_to_vector(array(*map(log1p, _FEATURES)))
    examples = materialize(snapshots).withColumn("features", features)
    scoring_set = examples.filter(col("offset") == 0)
    label = col(label_column).cast("double").alias("label")
    training_set = examples.filter(col("offset") > 0).select("features", label)
    n_examples, n_positive = training_set.agg(count("*"), sum_or_zero("label")).first()
    if 0 < n_positive < n_examples:
        scoring_set = (
            LogisticRegression(regParam=0.05, tol=1e-4)
            .fit(training_set)
            .transform(scoring_set)
        )
        # Round off floating-point noise caused by nondeterministic gradient aggregation order.
        probability = F.round(vector_to_array("probability")[1], 6)
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = lit((n_positive + 1) / (n_examples + 2))
    return scoring_set.select(
        "user_id", *extra_columns, label_column, probability.alias("probability")
    )


def churn_risks(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the churn probability and actual outcome for each user seen before the cutoff."""
    return _train_and_predict(
        build_user_snapshots(events, cutoff), "churned", "n_events"
    )


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict which users will be inactive for the four weeks starting at the cutoff.

    Returns one row per user with an event before the cutoff. `probability` uses only pre-cutoff
    data; `churned` is the observed outcome, included for model evaluation.
    """
    return churn_risks(staging.events(spark, data_dir), cutoff)


def upgrade_chances(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the upgrade probability and actual outcome for each user who had never paid."""
    never_paid = build_user_snapshots(events, cutoff).filter(col("paid_days") == 0)
    return _train_and_predict(never_paid, "upgraded", "n_upgrade_views")


def upgrade_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Score free users by how likely they are to upgrade in the four weeks starting at the cutoff.

    Returns one row per user who had never paid before the cutoff. `probability` uses only
    pre-cutoff data; `upgraded` is the observed outcome, included for model evaluation.
    """
    return upgrade_chances(staging.events(spark, data_dir), cutoff)
