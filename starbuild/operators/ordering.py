"""Row numbers and running aggregates that scale to groups of any size.

A standard window sorts an entire group in one task. This module splits each group into contiguous
slices and evaluates the window within each slice. A second window over the per-slice aggregates
then carries the result across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.window import WindowSpec

from starbuild.functions.clock import HOUR_MS
from starbuild.functions.numbers import truncating_div
from starbuild.operators.skew import SaltingPlan, get_rows_per_salt
from starbuild.workspace import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)

# With high-cardinality group keys, groups of up to roughly this many rows are not sliced.
_MAX_UNSLICED_ROWS = 2000
_UNSLICED_ID = -1


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows in a group that strictly precede or follow the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool

    def window(self, by: Sequence[str], order: Sequence[str]) -> WindowSpec:
        # Reverse the sort to turn a following frame into a preceding one, which Spark computes
        # in a single pass.
        direction = desc if self.looks_ahead else asc
        return Window.partitionBy(*by).orderBy(*map(direction, order))


def _null_safe_add(inside: Column, carried: Column) -> Column:
    return coalesce(inside, lit(0)) + coalesce(carried, lit(0))


def sum_before(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=False)


def sum_after(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def max_before(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest, looks_ahead=False)


def min_after(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def add_running_aggregates_by_time(
    rows: DataFrame, by: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates ordered by `ts`, splitting each group into hourly slices.

    Rows with the same `ts` are excluded from each other's window frames. `ts` and the `by` columns
    must not be null.
    """
    sliced = rows.withColumn("_slice", truncating_div("ts", HOUR_MS))
    return _prefix_scan(
        sliced,
        by,
        ["ts"],
        lambda window: window.rangeBetween(*_PRECEDING_FRAME),
        aggregates,
    )


def add_running_aggregates_by_order(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates in ascending `order`, using range partitions as slices.

    The order of tied rows is nondeterministic. The `by` columns must not be null.
    """
    range_partitioned = rows.repartitionByRange(*by, *order)
    # Range boundaries are sampled, so materialize the slices before they are read twice.
    sliced = materialize(range_partitioned.withColumn("_slice", spark_partition_id()))
    return _prefix_scan(
        sliced,
        by,
        order,
        lambda window: window.rowsBetween(*_PRECEDING_FRAME),
        aggregates,
    )


def add_running_aggregates_by_number(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sample_from: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates like `add_running_aggregates_by_order`, but with a single shuffle.

    Use this when most groups are small and the first `order` column is a non-null, non-negative
    sequence number. Only hot groups, detected by sampling, are sliced, by the square root of that
    number. Both slice size and slice count therefore grow at most with the square root of the
    highest number. `sample_from` is a cheaper DataFrame with the same groups to sample instead.
    """
    max_unsliced_rows = min(_MAX_UNSLICED_ROWS, get_rows_per_salt(rows.sparkSession))
    salting = SaltingPlan.of(
        rows if sample_from is None else sample_from, by, max_unsliced_rows
    )
    is_hot = xxhash64(*by).isin(list(salting.salts))
    sliced = rows.withColumn(
        "_slice", when(is_hot, floor(sqrt(order[0]))).otherwise(_UNSLICED_ID)
    )
    return _prefix_scan(
        sliced,
        by,
        order,
        lambda window: window.rowsBetween(*_PRECEDING_FRAME),
        aggregates,
        is_hot,
    )


def _prefix_scan(
    sliced: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    apply_frame: Callable[[WindowSpec], WindowSpec],
    aggregates: dict[str, RunningAggregate],
    is_sliced: Column | None = None,
) -> DataFrame:
    slice_keys = [*by, "_slice"]
    slice_aggs = []
    carry_columns = {}
    output_columns = {}
    for name, spec in aggregates.items():
        carry_name = f"_carried_{name}"
        agg_expr = spec.aggregate(spec.value)
        cross_slice_window = spec.window(by, ["_slice"]).rowsBetween(*_PRECEDING_FRAME)
        slice_aggs.append(agg_expr.alias(carry_name))
        carry_columns[carry_name] = spec.aggregate(carry_name).over(cross_slice_window)
        within_slice = agg_expr.over(apply_frame(spec.window(slice_keys, order)))
        output_columns[name] = spec.combine(within_slice, col(carry_name))
    carry_input, how = (
        (sliced, "inner") if is_sliced is None else (sliced.filter(is_sliced), "left")
    )
    carry_df = (
        carry_input.groupBy(*slice_keys).agg(*slice_aggs).withColumns(carry_columns)
    )
    return (
        sliced.join(carry_df, slice_keys, how)
        .withColumns(output_columns)
        .drop("_slice", *carry_columns)
    )


def add_ordered_row_numbers(
    rows: DataFrame, order: Sequence[str], output_column: str
) -> DataFrame:
    """Add consecutive 1-based row numbers in ascending `order`, using a single shuffle."""
    # Break ties by input partition id so that many identical rows can be split across partitions.
    range_partitioned = rows.withColumn(
        "_task", spark_partition_id()
    ).repartitionByRange(*order, "_task")
    return add_row_numbers_without_shuffle(
        range_partitioned.drop("_task").sortWithinPartitions(*order), output_column
    )


def add_row_numbers_without_shuffle(rows: DataFrame, output_column: str) -> DataFrame:
    """Add consecutive 1-based row numbers in partition order, without shuffling the rows."""
    position_columns = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sliced = materialize(rows.withColumns(position_columns))
    slice_stats = sliced.groupBy("_slice").agg(
        count("*").alias("n"), F.max("_place").alias("last")
    )
    offset = F.sum("n").over(Window.orderBy("_slice")) - col("last")
    # Safe to broadcast: one row per partition, regardless of data size.
    offsets = broadcast(slice_stats.select("_slice", offset.alias("_shift")))
    row_number = col("_place") + col("_shift")
    return sliced.join(offsets, "_slice").select(
        row_number.alias(output_column), *rows.columns
    )


def top_rows(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based `position` column.

    Spark also applies the `row_number` limit before the shuffle, so a hot group shuffles at most
    `n` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= n)


def compute_exact_medians(
    rows: DataFrame, by: Sequence[str], value_column: str
) -> DataFrame:
    """Compute each group's exact median, ignoring nulls, without moving the group to one task."""
    counts = (
        rows.filter(col(value_column).isNotNull()).groupBy(*by, value_column).count()
    )
    cumulative_counts = add_running_aggregates_by_order(
        counts, by, [value_column], below=sum_before("count"), above=sum_after("count")
    )
    middle_values = cumulative_counts.filter(
        F.abs(col("below") - col("above")) <= col("count")
    )
    return middle_values.groupBy(*by).agg(avg(value_column).alias(value_column))
