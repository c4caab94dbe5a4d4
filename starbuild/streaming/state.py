"""Prune reads of streaming state tables to the time ranges relevant to a batch."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    greatest,
    least,
    lit,
    sequence,
    transform,
    unix_date,
)
from pyspark.sql.types import StructType

from starbuild.functions.clock import HOUR_MS, MAX_TIMESTAMP_MS, utc_date
from starbuild.functions.events import has_valid_timestamp
from starbuild.functions.numbers import floor_div
from starbuild.schemas import DATE, Layout, extend_schema
from starbuild.sources.tables import Table

# Maximum number of time ranges per scan. Beyond this, ranges are merged across the smallest gaps.
MAX_RANGES = 32


def daily_partitioned_layout(name: str, schema: StructType) -> Layout:
    """Build a layout partitioned by the `day` of `ts` and sorted by `ts` for data skipping."""
    return Layout(
        name, extend_schema(schema, day=DATE), partition_by=("day",), sort_by=("ts",)
    )


def read_time_range(
    table: Table, batch_df: DataFrame, before_ms: int = 0, after_ms: int = 0
) -> DataFrame:
    """Read the stored rows within `[ts - before_ms, ts + after_ms]` of any row in `batch_df`.

    The table must use `daily_partitioned_layout`. Only the relevant day partitions are listed, and
    the time ranges are pushed down to the scan. The result may include extra rows.
    """
    lower_bound = greatest(F.min("ts") - before_ms, lit(-MAX_TIMESTAMP_MS))
    upper_bound = least(F.max("ts") + after_ms, lit(MAX_TIMESTAMP_MS))
    epoch_days = sequence(
        unix_date(utc_date(lower_bound)), unix_date(utc_date(upper_bound))
    )
    days = transform(
        epoch_days, lambda epoch_day: date_from_unix_date(epoch_day).cast("string")
    )
    hours = batch_df.filter(has_valid_timestamp()).groupBy(floor_div("ts", HOUR_MS))
    hours = hours.agg(
        lower_bound.alias("first"), upper_bound.alias("last"), days.alias("days")
    ).collect()
    hours.sort()
    stored_df = table.read_partitions({(day,) for hour in hours for day in hour.days})
    if not hours:
        return stored_df
    gaps = sorted((hours[i].first - hours[i - 1].last, i) for i in range(1, len(hours)))
    split_indices = sorted(i for gap, i in gaps[1 - MAX_RANGES :] if gap > 0)
    ranges = zip([0, *split_indices], [*split_indices, len(hours)])
    predicates = (
        col("ts").between(hours[start].first, hours[end - 1].last)
        for start, end in ranges
    )
    return stored_df.filter(reduce(or_, predicates))
