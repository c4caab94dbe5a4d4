"""Audits of the raw JSON deliveries: file and line counts, schema inference and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_sort,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    inline,
    regexp_extract,
    when,
)
from pyspark.sql.types import NumericType, StructType

from starbuild.functions.json_lines import (
    BLANK,
    VALID,
    MALFORMED,
    MISTYPED,
    infer_field_types,
    extract_field_values,
    parse_lines,
)
from starbuild.functions.paths import extract_file_date, matches_glob
from starbuild.functions.text import all_not_null
from starbuild.operators.summaries import union_with_label
from starbuild.schemas import LOG_RECORD, SONG_RECORD
from starbuild.session import repartition_small_input
from starbuild.sources import feeds, staging


def audit_lines(lines: DataFrame, schema: StructType, pattern: str) -> DataFrame:
    """Count files, and lines by parse status, per folder and whether the path matches `pattern`."""
    statuses = (BLANK, MALFORMED, MISTYPED, VALID)
    status_counts = [
        count_if(col("verdict") == status).alias(f"n_{status}") for status in statuses
    ]
    file_counts = (
        parse_lines(lines, schema)
        .groupBy("path")
        .agg(count("*").alias("n_lines"), *status_counts)
    )
    by_folder = file_counts.groupBy(
        regexp_extract("path", r"(?s)\A(.*)/", 1).alias("folder"),
        matches_glob("path", pattern).alias("selected"),
    )
    totals = [F.sum(name).alias(name) for name in file_counts.drop("path").columns]
    return by_folder.agg(count("*").alias("n_files"), *totals)


def ingest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every delivered file and line of both feeds.

    Returns one row per feed, folder and `selected` flag (whether the file matches the load's glob).
    Each line is classified as blank, malformed (not a single JSON object), mistyped (invalid value
    in a numeric field) or valid, so the report shows everything a load skips.
    """
    song_lines = repartition_small_input(staging.song_lines(spark, data_dir))
    log_lines = repartition_small_input(staging.log_lines(spark, data_dir))
    audits = {
        "song_data": audit_lines(song_lines, SONG_RECORD, feeds.SONG_FILES),
        "log_data": audit_lines(log_lines, LOG_RECORD, feeds.MONTHLY_LOG_FILES),
    }
    return union_with_label("feed", audits)


def field_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each top-level field, as (field, data_type)."""
    observed_types = lines.select(inline(infer_field_types(col("body")))).distinct()
    json_types = array_sort(array_remove(collect_set("kind"), "null"))
    type_signature = array_join("kinds", " ")
    data_type = (
        when(type_signature == "integer", "bigint")
        .when(type_signature.isin("fraction", "fraction integer"), "double")
        .when(type_signature == "object", "struct")
        .when(type_signature.isin("boolean", "array"), type_signature)
        .otherwise("string")
    )
    fields = observed_types.groupBy("field").agg(json_types.alias("kinds"))
    return fields.select("field", data_type.alias("data_type"))


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of both feeds from all their records.

    Returns one row per feed and top-level field. The type is `bigint`, `double`, `boolean`,
    `struct` or `array` if all values are compatible with it, and `string` otherwise. The input is
    not sampled, because a single nonconforming record is enough to break a declared type.
    """
    types_by_feed = {
        "song_data": field_types(
            repartition_small_input(staging.song_lines(spark, data_dir))
        ),
        "log_data": field_types(
            repartition_small_input(staging.log_lines(spark, data_dir))
        ),
    }
    return union_with_label("feed", types_by_feed)


def build_field_history(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the date range of each field and JSON type, and whether the schema expects the pair."""
    # A file has few distinct record schemas, so aggregate them before exploding into fields.
    record_schema = infer_field_types(col("body"), "number", "number").alias("shape")
    schema_counts = lines.select("path", record_schema).groupBy("path", "shape").count()
    dated_counts = schema_counts.withColumn("day", extract_file_date("path"))
    field_counts = dated_counts.select("day", "count", inline(array_distinct("shape")))
    history = field_counts.groupBy("field", "kind").agg(
        F.sum("count").alias("n_lines"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    numeric_fields = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    declared_type = when(col("field").isin(numeric_fields), "number").otherwise(
        "string"
    )
    is_expected = col("field").isin(schema.fieldNames()) & col("kind").isin(
        "null", declared_type
    )
    return history.withColumn("expected", is_expected)


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when new fields or new value types appeared in the log files.

    Returns one row per field and JSON type, with its line count and the first and last date seen,
    taken from the file names. `expected` is false if the declared schema lacks the field or gives
    it a different type.
    """
    return build_field_history(
        repartition_small_input(staging.log_lines(spark, data_dir)), LOG_RECORD
    )


def extract_undeclared_values(lines: DataFrame, schema: StructType) -> DataFrame:
    """Explode each `body` into one (field, value) row per non-null field missing from the schema."""
    entries = explode_outer(extract_field_values(col("body"))).alias("field", "value")
    field_values = lines.select(*lines.drop("body").columns, entries)
    return field_values.filter(
        ~col("field").isin(schema.fieldNames()) & all_not_null("value")
    )


def log_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the log values that a load drops because their fields are not in the schema.

    Returns one row per line and undeclared field, identified by `path` and `line_no`. Non-string
    values are serialized as JSON. Use this to analyse a new field before adding it to the tables.
    """
    return extract_undeclared_values(
        repartition_small_input(staging.log_lines(spark, data_dir)), LOG_RECORD
    )
