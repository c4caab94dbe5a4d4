"""Checks on the loaded star schema: storage layout, referential integrity and row reconciliation."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    isnull,
    lit,
    unix_micros,
    when,
)

from starbuild.functions.events import is_play
from starbuild.functions.numbers import sum_or_zero
from starbuild.functions.text import all_not_null
from starbuild.operators import dimensions
from starbuild.operators.summaries import union_with_label
from starbuild.plans.load import StarLoad, restore_archived_delivery
from starbuild.plans.star import build_star_tables
from starbuild.schemas import INT, STAR, STRING, TIMESTAMP, Layout, struct
from starbuild.session import create_literal_df
from starbuild.sources import staging
from starbuild.sources.tables import NULL_PARTITION, Table
from starbuild.workspace import materialize

# The fact table's foreign key column for each dimension.
FOREIGN_KEYS = {
    "songs": "song_id",
    "artists": "artist_id",
    "users": "user_id",
    "time": "start_time",
}

KEYS_PER_TASK = 250_000


class LayoutMismatch(ValueError):
    """A stored table does not have the expected columns, types or partitioning."""


def verify_layout(table: Table) -> None:
    """Validate all Parquet footers and partition directory names against the table's layout."""
    layout = table.layout
    try:
        # Recursive file lookup disables partition discovery, so the schema comes only from the footers.
        reader = table.spark.read.options(recursiveFileLookup=True, mergeSchema=True)
        with table.listing():
            stored_df = reader.parquet(str(table.location))
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA" and table.is_complete():
            return
        raise LayoutMismatch(f"{layout.name}: no table at {table.location}") from error
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise LayoutMismatch(
            f"{layout.name}: files disagree about a column's type"
        ) from error
    actual_types = dict(stored_df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in layout.schema
        if field.name not in layout.partition_by
    }
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_types.get(name, 'no such column')}"
        for name in {**expected_types, **actual_types}
        if actual_types.get(name) != expected_types.get(name)
    ]
    paths = stored_df.select("_metadata.file_path")
    misplaced_file = paths.filter(
        ~col("file_path").rlike(_file_path_regex(layout))
    ).first()
    if misplaced_file:
        mismatches.append(
            f"{misplaced_file.file_path} is not partitioned by {list(layout.partition_by)}"
        )
    if mismatches:
        raise LayoutMismatch(f"{layout.name}: " + "; ".join(mismatches))


def _file_path_regex(layout: Layout) -> str:
    numeric_pattern = rf"(-?\d+|{NULL_PARTITION})"
    partition_patterns = [
        f"{name}={'[^/]+' if layout.schema[name].dataType == STRING else numeric_pattern}"
        for name in layout.partition_by
    ]
    return "/".join(["", re.escape(layout.folder), *partition_patterns, "[^/]+$"])


def describe_stored_columns(table: Table, rows: DataFrame | None = None) -> DataFrame:
    """Verify the table's layout and return each column's type, partition level and null count.

    If the table has just been read, pass that DataFrame as `rows` to avoid another file listing.
    """
    verify_layout(table)
    rows = table.read() if rows is None else rows
    partition_levels = {
        name: level for level, name in enumerate(table.layout.partition_by, start=1)
    }
    column_stats = [
        F.struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            lit(partition_levels.get(name)).cast(INT).alias("partition_level"),
            count_if(isnull(name)).alias("n_null"),
        )
        for name, data_type in rows.dtypes
    ]
    return rows.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def check_stored_star(spark: SparkSession, output: str) -> DataFrame:
    """Describe the columns of the five stored tables; raise `LayoutMismatch` on an invalid layout."""
    tables = {layout.name: Table(spark, output, layout) for layout in STAR}
    return union_with_label(
        "table_name",
        {name: describe_stored_columns(table) for name, table in tables.items()},
    )


def star_schema_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full load, then validate the layout of the stored tables and count their nulls.

    Returns one row per table and column, with its type, partition level and null count. Raises
    `LayoutMismatch` for a missing or extra column, a wrong type or an incorrectly partitioned file.
    """
    load = StarLoad(spark, restore_archived_delivery(spark, data_dir, output))
    tables = load.run()
    reports = {
        layout.name: describe_stored_columns(load.table(layout), tables[layout.name])
        for layout in STAR
    }
    return union_with_label("table_name", reports)


def check_referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate and unused keys, and null and orphaned foreign keys, for each dimension.

    Fact and dimension rows are counted per key in a single aggregation. There are no joins, so the
    fact table is scanned once and a hot key costs no more than any other.
    """
    fact = tables["songplays"]
    map_args = [
        expr
        for name, key in FOREIGN_KEYS.items()
        for expr in (lit(name), _cast_key_to_string(fact, key))
    ]
    fact_keys = fact.select(explode(create_map(*map_args)).alias("dimension", "key"))
    keys_by_dimension = {
        name: tables[name].select(_cast_key_to_string(tables[name], key).alias("key"))
        for name, key in FOREIGN_KEYS.items()
    }
    dimension_names = create_literal_df(
        fact.sparkSession, zip(FOREIGN_KEYS), struct(dimension=STRING)
    )
    # Repartition by row count: keys compress so well that size-based splits would each hold many millions.
    dimension_keys = materialize(union_with_label("dimension", keys_by_dimension))
    dimension_keys = dimension_keys.repartition(
        dimension_keys.count() // KEYS_PER_TASK + 1
    )
    all_keys = union_with_label(
        "end", {"fact": fact_keys, "dimension": dimension_keys, "none": dimension_names}
    )
    key_counts = all_keys.groupBy("dimension", "key").agg(
        count_if(col("end") == "dimension").alias("n_rows"),
        count_if(col("end") == "fact").alias("n_refs"),
    )
    n_rows = col("n_rows")
    n_refs = col("n_refs")
    has_key = all_not_null("key")
    return key_counts.groupBy("dimension").agg(
        count_if(has_key & (n_rows > 0)).alias("n_keys"),
        count_if(has_key & (n_rows > 1)).alias("n_repeated_keys"),
        count_if(has_key & (n_refs == 0)).alias("n_unused_keys"),
        sum_or_zero(when(~has_key, n_refs)).alias("n_null_refs"),
        sum_or_zero(when(has_key & (n_rows == 0), n_refs)).alias("n_orphan_refs"),
        sum_or_zero(when(has_key, n_rows * n_refs)).alias("n_joined"),
    )


def _cast_key_to_string(rows: DataFrame, key: str) -> Column:
    # Use the epoch value for timestamps, since local time is ambiguous when daylight saving time ends.
    value = unix_micros(key) if rows.schema[key].dataType == TIMESTAMP else col(key)
    return value.cast(STRING)


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the four foreign keys of the star schema built from the staging area.

    Returns one row per dimension, with counts of its distinct, duplicate and unreferenced keys and
    of fact rows with a null or orphaned foreign key. `n_joined` is the row count an inner join
    would produce, which shows the fan-out caused by duplicate keys.
    """
    tables = build_star_tables(
        staging.events(spark, data_dir), staging.song_records(spark, data_dir)
    )
    return check_referential_integrity(tables)


def reconcile_row_counts(
    source: DataFrame,
    is_eligible: Column,
    key_cols: Sequence[str],
    dimension: DataFrame,
) -> DataFrame:
    """Return one row splitting the source count into filtered, null-key, duplicate and kept rows."""
    is_eligible = is_eligible.eqNullSafe(True)
    source_counts = source.agg(
        count("*").alias("n_input"),
        count_if(~is_eligible).alias("n_not_play"),
        count_if(is_eligible & ~all_not_null(*key_cols)).alias("n_null_key"),
    )
    all_counts = source_counts.unionByName(
        dimension.agg(count("*").alias("n_kept")), allowMissingColumns=True
    )
    totals = all_counts.agg(*[F.sum(name).alias(name) for name in all_counts.columns])
    n_duplicates = (
        col("n_input") - col("n_not_play") - col("n_null_key") - col("n_kept")
    )
    return totals.select(
        *source_counts.columns, n_duplicates.alias("n_repeats"), "n_kept"
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows were filtered out, dropped, deduplicated and kept for each dimension.

    Returns one row per dimension, in which `n_not_play`, `n_null_key`, `n_repeats` and `n_kept` sum
    to `n_input`. This explains why a table has fewer rows than its source feed.
    """
    records = staging.song_records(spark, data_dir)
    events = staging.events(spark, data_dir)
    plays = dimensions.plays(events)
    include_all = lit(True)
    reports = {
        "songs": reconcile_row_counts(
            records, include_all, dimensions.SONG_KEYS, dimensions.songs(records)
        ),
        "artists": reconcile_row_counts(
            records, include_all, dimensions.ARTIST_KEYS, dimensions.artists(records)
        ),
        "users": reconcile_row_counts(
            events, is_play(), dimensions.USER_KEYS, dimensions.users(plays)
        ),
        "time": reconcile_row_counts(
            events, is_play(), dimensions.TIME_KEYS, dimensions.time(plays)
        ),
    }
    return union_with_label("table_name", reports)
