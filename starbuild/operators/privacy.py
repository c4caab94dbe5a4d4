"""Redact the personal data of users who requested erasure, preserving row counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from starbuild.functions.text import all_non_empty
from starbuild.operators.skew import skew_join
from starbuild.workspace import materialize

# Log fields that carry personally identifiable information (PII) into the star schema.
PERSONAL_FIELDS = (
    "userId",
    "firstName",
    "lastName",
    "gender",
    "sessionId",
    "location",
    "userAgent",
)


def get_erasure_user_ids(requests: DataFrame) -> DataFrame:
    """Materialize the distinct `user_id`s to erase, ignoring any null or empty `userId`."""
    user_ids = requests.filter(all_non_empty("userId")).select(
        col("userId").alias("user_id")
    )
    return materialize(user_ids.distinct())


def redact_columns(
    df: DataFrame, key: str, erasure_user_ids: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Set `columns` to null where `key` is in `erasure_user_ids`, keeping all rows."""
    erasure_flags = erasure_user_ids.select(
        col("user_id").alias(key), lit(True).alias("_asked")
    )
    redacted_columns = {name: when(isnull("_asked"), col(name)) for name in columns}
    return (
        skew_join(df, erasure_flags, [key], "left")
        .withColumns(redacted_columns)
        .select(*df.columns)
    )


def anonymize_plays(plays: DataFrame, requests: DataFrame) -> DataFrame:
    """Redact plays so that loading them yields the same users and songplays as a later erasure."""
    return redact_columns(
        plays, "userId", get_erasure_user_ids(requests), PERSONAL_FIELDS
    )
