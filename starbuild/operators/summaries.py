"""Row counts and column statistics for multiple tables, unioned into one result."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField

from starbuild.functions.numbers import sum_or_zero
from starbuild.schemas import BIGINT, DOUBLE, STRING


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column with each one's name. Missing columns are null."""
    labelled = [
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (table_name, n_rows) for each table, including empty ones."""
    counts = {name: df.agg(count("*").alias("n_rows")) for name, df in tables.items()}
    return union_with_label("table_name", counts)


def compare_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two `groupBy(...).count()` results side by side, using 0 for missing groups."""
    keys = before.drop("count").columns
    combined = union_with_label("side", {"n_before": before, "n_after": after})
    count_columns = [
        sum_or_zero(when(col("side") == side, col("count"))).alias(side)
        for side in ("n_before", "n_after")
    ]
    return combined.groupBy(*keys).agg(*count_columns)


def compute_column_statistics(
    df: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    """Compute one row of typed statistics per column in one pass, shuffling only aggregates.

    Ids and timestamps are large relative to their spread, so their standard deviation loses
    precision. Subtracting the values of an arbitrary row preserves it. If even one row of `df` is
    expensive to compute, pass a cheaper `reference_df` with similar values.
    """
    reference_df = df if reference_df is None else reference_df
    offset_columns = [
        field.name
        for field in reference_df.schema
        if field.dataType in (BIGINT, DOUBLE)
    ]
    offsets = (
        dict(zip(offset_columns, reference_df.select(*offset_columns).first() or ()))
        if offset_columns
        else {}
    )
    column_stats = [
        _build_statistics_struct(field, offsets.get(field.name) or 0)
        for field in df.schema
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def _build_statistics_struct(field: StructField, offset: float) -> Column:
    value = col(field.name)
    statistics = {
        "column_name": lit(field.name),
        "n_values": count(value),
        **dict.fromkeys(
            ("mean", "stddev", "min_number", "max_number"), lit(None).cast(DOUBLE)
        ),
        **dict.fromkeys(("min_text", "max_text"), lit(None).cast(STRING)),
    }
    if isinstance(field.dataType, NumericType):
        numeric_value = value.cast(DOUBLE)
        statistics.update(
            mean=avg(numeric_value),
            stddev=stddev_samp(numeric_value - offset),
            min_number=F.min(numeric_value),
            max_number=F.max(numeric_value),
        )
    elif field.dataType == STRING:
        statistics.update(min_text=F.min(value), max_text=F.max(value))
    return struct(*[statistic.alias(name) for name, statistic in statistics.items()])
