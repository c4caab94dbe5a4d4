"""Write a JSON feed with an inferred schema, so that new fields become typed columns."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    flatten,
    inline,
    lit,
    parse_json,
    schema_of_variant_agg,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    StructField,
    StructType,
)

from starbuild.functions.json_lines import BLANK, VALID, parse_lines
from starbuild.operators.summaries import union_with_label
from starbuild.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, struct
from starbuild.session import clone_session
from starbuild.sources import archive, feeds, staging
from starbuild.sources.tables import Table
from starbuild.workspace import materialize, create_temp_folder, resolve_output_folder

# JSON keys are case-sensitive (`page` vs. `Page`) and may be duplicated within an object. Tables
# with inferred schemas are written with these session settings and are best read with them too.
SCHEMA_INFERENCE_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Parquet does not support empty structs, so objects that are always empty get this null field.
PLACEHOLDER_FIELD = "_no_fields"


def write_with_inferred_schema(
    lines: DataFrame, table_path: str, quarantine: Table
) -> DataFrame:
    """Overwrite a table with the lines that parse as a single JSON object, and read it back.

    Types are inferred from all values of a field, at any depth: bigint, double, boolean, struct or
    array. Conflicting types fall back to string, and non-string values keep their raw JSON text.
    """
    spark = lines.sparkSession
    parsed = parse_lines(lines, struct(**{PLACEHOLDER_FIELD: STRING})).drop("record")
    parsed = materialize(parsed.filter(col("verdict") != BLANK))
    feeds.quarantine(parsed, quarantine)
    json_objects = parsed.filter(col("verdict") == VALID).select("body")
    temp_dir = create_temp_folder(spark, "json")
    # Only Spark's JSON file reader preserves the raw text of values, and it requires valid lines.
    json_objects.write.mode("append").text(temp_dir)
    reader = spark.read.schema(infer_schema(json_objects))
    records = reader.json(
        temp_dir, mode="FAILFAST", columnNameOfCorruptRecord=uuid4().hex
    )
    records.write.parquet(table_path, mode="overwrite")
    return spark.read.schema(records.schema).parquet(table_path)


def infer_schema(json_objects: DataFrame) -> StructType:
    """Infer a schema that fits every `body`. Each task merges locally and shuffles only one row."""
    (merged_schema,) = json_objects.agg(
        schema_of_variant_agg(parse_json("body"))
    ).first()
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", merged_schema
    )
    return _to_storage_type(struct() if ddl == "VOID" else DataType.fromDDL(ddl))


def _to_storage_type(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        fields = [
            StructField(field.name, _to_storage_type(field.dataType)) for field in dtype
        ]
        return StructType(fields or [StructField(PLACEHOLDER_FIELD, STRING)])
    if isinstance(dtype, ArrayType):
        return ArrayType(_to_storage_type(dtype.elementType))
    if isinstance(dtype, FractionalType):
        return DOUBLE
    return dtype if dtype in (BIGINT, BOOLEAN) else STRING


def value_counts(records: DataFrame) -> DataFrame:
    """Count each non-null scalar value per field. Nested fields are named `a.b` and `a[]`."""
    struct_df = records.select(F.struct("*").alias("record"))
    values = struct_df.select(
        inline(_flatten_scalars(col("record"), records.schema, None))
    )
    non_null = values.filter(
        col("text_value").isNotNull() | col("double_value").isNotNull()
    )
    return non_null.groupBy(*values.columns).agg(count("*").alias("n_values"))


def _flatten_scalars(value: Column, dtype: DataType, path: str | None) -> Column:
    """Recursively flatten a value into an array with one entry per scalar."""
    if isinstance(dtype, StructType):
        prefix = "" if path is None else f"{path}."
        return concat(
            *(
                _flatten_scalars(value[field.name], field.dataType, prefix + field.name)
                for field in dtype
            )
        )
    if isinstance(dtype, ArrayType):
        nested = transform(
            value, lambda item: _flatten_scalars(item, dtype.elementType, f"{path}[]")
        )
        return coalesce(flatten(nested), array())
    text, number = (lit(None), value) if dtype == DOUBLE else (value, lit(None))
    entry = F.struct(
        lit(path).alias("field"),
        lit(dtype.simpleString()).alias("data_type"),
        text.cast(STRING).alias("text_value"),
        number.cast(DOUBLE).alias("double_value"),
    )
    return array(entry)


def read_json_inferred(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both feeds with inferred schemas and return value counts for each field.

    One row per feed, field and distinct value, with the field's type. Doubles are in
    `double_value`, all others in `text_value`. Lines that are not JSON objects are quarantined.
    """
    inference_spark = clone_session(spark, SCHEMA_INFERENCE_SETTINGS)
    output = resolve_output_folder(spark, output)
    counts = {}
    for feed, read_archive, pattern, quarantine_layout in (
        ("song_data", staging.song_lines, feeds.SONG_FILES, feeds.BAD_SONG_LINES),
        ("log_data", staging.log_lines, feeds.MONTHLY_LOG_FILES, feeds.BAD_LOG_LINES),
    ):
        root = archive.restore_files(read_archive(spark, data_dir))
        read = feeds.read_tiny_files if feed == "song_data" else feeds.read_lines
        restored = read(inference_spark, root, archive.in_volumes(pattern))
        lines = archive.with_archived_paths(restored)
        table_path = f"{output}/{feed}_table.parquet"
        quarantine = Table(inference_spark, output, quarantine_layout)
        counts[feed] = value_counts(
            write_with_inferred_schema(lines, table_path, quarantine)
        )
    # The report's column names need no special settings, so return it in the caller's session.
    report = union_with_label("feed", counts)
    temp_dir = create_temp_folder(spark, "report")
    report.write.parquet(temp_dir, mode="append")
    return spark.read.schema(report.schema).parquet(temp_dir)
