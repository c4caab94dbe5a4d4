"""Salted joins that distribute hot keys across multiple tasks.

A single title, user or session can account for much of the log. Adaptive query execution handles
skew only for some join shapes, and detects it by input bytes rather than output rows. This module
detects hot keys by sampling, salts their rows, and replicates only the matching right-side rows
for each salt. Sampling affects partitioning only: the result is the same as an unsalted join.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from starbuild.schemas import BIGINT, struct
from starbuild.session import get_shuffle_parallelism, create_literal_df, will_broadcast

# Default row count above which a key is salted, and the Spark setting that overrides it.
ROWS_PER_SALT = 100_000
ROWS_PER_SALT_SETTING = "spark.starbuild.rowsPerSalt"
PAIRED_ROWS_PER_SALT = 64

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000

_SAMPLED_ROWS_PER_SALT = 100
_PAIRED_SAMPLE_FRACTION = 0.05


def get_rows_per_salt(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SALT_SETTING, str(ROWS_PER_SALT)))


@dataclass(frozen=True)
class SaltingPlan:
    """The number of salts for each hot key, indexed by key hash."""

    keys: tuple[str, ...]
    salts: dict[int, int]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        rows_per_salt: int | None = None,
        multiplied_by: DataFrame | None = None,
        max_fraction: float = 1.0,
    ) -> SaltingPlan:
        """Build a plan by detecting hot keys in a sample of at most `max_fraction` of the rows.

        If `multiplied_by` is given, each row is weighted by its number of matches in that DataFrame.
        """
        spark = rows.sparkSession
        if rows_per_salt is None:
            rows_per_salt = get_rows_per_salt(spark)
        fraction = min(max_fraction, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
        key_hash = xxhash64(*keys).alias("key")
        sampled = rows.select(key_hash).sample(fraction, seed=0)
        key_counts = sampled.groupBy("key").agg((count("*") / fraction).alias("n_rows"))
        estimated_rows = col("n_rows")
        if multiplied_by is not None:
            duplicate_keys = (
                multiplied_by.groupBy(key_hash).count().filter(col("count") > 1)
            )
            key_counts = key_counts.join(duplicate_keys, "key", "left")
            estimated_rows *= coalesce("count", lit(1))
        max_salts = lit(4 * get_shuffle_parallelism(spark))
        n_salts = ceil(least(estimated_rows / rows_per_salt, "n_rows", max_salts))
        hot_keys = (
            key_counts.filter(estimated_rows > rows_per_salt)
            .orderBy(estimated_rows.desc())
            .limit(MAX_HOT_KEYS)
        )
        return cls(tuple(keys), dict(hot_keys.select("key", n_salts).collect()))

    @property
    def join_keys(self) -> list[str]:
        return [*self.keys, "_salt"] if self.salts else list(self.keys)

    def split(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts."""
        if not self.salts:
            return rows
        # Hashing the partition id spreads identical rows across salts. Unlike a random number, it
        # is stable across task retries.
        hashable_columns = [
            name for name, dtype in rows.dtypes if not re.search("map<|variant", dtype)
        ]
        row_hash = xxhash64(*hashable_columns, spark_partition_id())
        return self._with_salts(rows).select(
            *rows.columns, pmod(row_hash, "_salts").alias("_salt")
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        if not self.salts:
            return rows
        exploded_salts = explode(sequence(lit(0), col("_salts") - 1))
        return self._with_salts(rows).select(
            *rows.columns, exploded_salts.alias("_salt")
        )

    def join(self, rows: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would repeat the partners of hot keys")
        return (
            self.split(rows)
            .join(self.replicate(right), self.join_keys, how)
            .drop("_salt")
        )

    def _with_salts(self, rows: DataFrame) -> DataFrame:
        hot_keys = create_literal_df(
            rows.sparkSession, self.salts.items(), struct(_hot=BIGINT, _salts=BIGINT)
        )
        joined = rows.join(
            broadcast(hot_keys), xxhash64(*self.keys) == col("_hot"), "left"
        )
        return joined.withColumn("_salts", coalesce("_salts", lit(1)))


def skew_join(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    sample_from: DataFrame | None = None,
    fans_out: bool = False,
) -> DataFrame:
    """Join `rows` to `right`, salting any hot keys in `rows`.

    The join keys must have the same names and types on both sides. If `right` is small enough to
    broadcast, there is no shuffle and salting is skipped. Otherwise the key columns of `rows` are
    computed a second time for sampling.

    Args:
        sample_from: a cheaper DataFrame with the same keys, such as the input of an earlier join.
        fans_out: whether a key can have so many matches in `right` that a few rows make it hot.
    """
    if will_broadcast(right):
        return rows.join(right, list(keys), how)
    sample_source = rows if sample_from is None else sample_from
    salting = SaltingPlan.of(
        sample_source, keys, multiplied_by=right if fans_out else None
    )
    return salting.join(rows, right, how)


class IterativeSkewJoin:
    """A `skew_join` of a fixed, materialized left side with a new right side on each iteration.

    If neither side can be broadcast, the left side is sampled, salted, shuffled, sorted and cached
    once, so later iterations shuffle only the right side. Exiting the `with` block unpersists the
    cache; partitions lost before then are recomputed from the materialized rows.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows, self._keys = rows, list(keys)
        self._salting: SaltingPlan | None = None
        self._arranged: DataFrame | None = None

    def __enter__(self) -> IterativeSkewJoin:
        return self

    def __exit__(self, *_: object) -> None:
        if self._arranged is not None:
            self._arranged.unpersist()

    def join(self, right: DataFrame) -> DataFrame:
        if will_broadcast(self._rows) or will_broadcast(right):
            return self._rows.join(right, self._keys)
        if self._arranged is None:
            self._arrange()
        replicated = self._salting.replicate(right)
        return self._arranged.join(replicated, self._salting.join_keys).drop("_salt")

    def _arrange(self) -> None:
        self._salting = SaltingPlan.of(self._rows, self._keys)
        keys = self._salting.join_keys
        n_partitions = get_shuffle_parallelism(self._rows.sparkSession)
        salted = self._salting.split(self._rows).repartition(n_partitions, *keys)
        self._arranged = salted.sortWithinPartitions(*keys).persist()
        # The planner only knows a cache's partitioning once the cache is populated.
        self._arranged.count()


def pair_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, where small inputs can produce a large output.

    Keys are salted at a low threshold, and the partition count does not shrink for small inputs.
    """
    salting = SaltingPlan.of(
        rows, keys, PAIRED_ROWS_PER_SALT, max_fraction=_PAIRED_SAMPLE_FRACTION
    )
    salted = salting.split(rows).repartition(
        get_shuffle_parallelism(rows.sparkSession), *salting.join_keys
    )
    return salted.join(salting.replicate(right), salting.join_keys).drop("_salt")
