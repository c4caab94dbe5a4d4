"""Strict JSON Lines parsing.

Spark's JSON reader is permissive: it expands an array into several rows and ignores anything after
the first object, so two records with a missing newline between them would silently become one.
This module wraps each line in an array and appends a sentinel. A line is a single JSON object if
and only if that array holds one object followed by the sentinel. The sentinel and the array use a
random key, so input cannot pass validation by closing the array early or injecting a replacement.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    from_json,
    get,
    greatest,
    length,
    lit,
    map_entries,
    regexp_extract_all,
    replace,
    reverse,
    split,
    substr,
    substring_index,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from starbuild.schemas import STRING, extend_schema, struct

VALID = "good"
BLANK = "blank"
MALFORMED = "malformed"
MISTYPED = "mistyped"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

_SENTINEL = f"seal{uuid4().hex[:16]}"

# Matches a string literal, a single bracket or separator, or a run of any other characters.
_JSON_TOKEN_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[\[\]{},:]|[^\[\]{},:"]++'
# Control characters are safe delimiters because JSON only allows them when escaped.
_NEXT_FIELD, _NEXT_VALUE = "\x1e", "\x1f"


def _extract_single_object(envelope: Column) -> Column:
    values = envelope[_SENTINEL]
    is_valid = envelope["error"].isNull() & get(values, 1)[_SENTINEL].isNotNull()
    return when(is_valid, values[0])


def _parse_json_object(line: Column, schema: DataType) -> Column:
    """Return a one-element array holding the line parsed as a struct or map, or null if invalid."""
    element_type = (
        extend_schema(schema, **{_SENTINEL: STRING})
        if isinstance(schema, StructType)
        else schema
    )
    wrapped = concat(lit(f'{{"{_SENTINEL}":['), line, lit(f',{{"{_SENTINEL}":""}}]}}'))
    envelope = from_json(
        wrapped,
        struct(**{_SENTINEL: ArrayType(element_type)}, error=STRING),
        _STRICT_JSON_OPTIONS,
    )
    return transform(array(envelope), _extract_single_object)


def _parse_record(line: Column, schema: StructType) -> Column:
    """Parse like `_parse_json_object`, but preserve the source text of values in string fields.

    Spark reformats such values (1.50 becomes 1.5). Only the rare lines that may be affected are
    parsed a second time.
    """
    string_fields = [field.name for field in schema if field.dataType == STRING]

    def restore_raw_values(record: Column) -> Column:
        def replace_string_fields(raw_values: Column) -> Column:
            sources = {
                name: raw_values if name in string_fields else record
                for name in schema.fieldNames()
            }
            return F.struct(
                *(source[name].alias(name) for name, source in sources.items())
            )

        needs_reparse = reduce(
            or_,
            (_may_be_reformatted(record[name]) for name in string_fields),
            lit(False),
        )
        restored = transform(array(_extract_raw_values(line)), replace_string_fields)[0]
        return when(needs_reparse, restored).otherwise(record.dropFields(_SENTINEL))

    return transform(_parse_json_object(line, schema), restore_raw_values)


def _may_be_reformatted(text: Column) -> Column:
    may_be_decimal = text.between("-", ":") & text.contains(".")
    return may_be_decimal | (text == "0") | text.startswith("{") | text.startswith("[")


def _extract_raw_values(line: Column) -> Column:
    """Map each top-level field to its decoded string, or to its raw JSON text for other types."""

    def mark_delimiters(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        is_top_level = (greatest(depth, acc["depth"]) == 1) & (length(token) == 1)
        replacement = when(
            is_top_level, translate(token, "{},:", _NEXT_FIELD * 3 + _NEXT_VALUE)
        )
        text = concat(acc["text"], coalesce(replacement, token))
        return F.struct(depth.alias("depth"), text.alias("text"))

    def quote_value(field: Column) -> Column:
        value = btrim(substring_index(field, _NEXT_VALUE, -1), lit(" \t\r\n"))
        as_string = btrim(to_json(array(value)), lit("[]"))
        value = when(value.rlike('^["n]'), value).otherwise(as_string)
        return concat_ws(":", substring_index(field, _NEXT_VALUE, 1), value)

    initial = F.struct(lit(0).alias("depth"), lit("").alias("text"))
    delimited = aggregate(
        regexp_extract_all(line, lit(_JSON_TOKEN_PATTERN), 0), initial, mark_delimiters
    )["text"]
    fields = F.filter(
        split(delimited, _NEXT_FIELD), lambda field: field.contains(_NEXT_VALUE)
    )
    # Reverse the fields: for duplicate keys, a struct keeps the last value but a map the first.
    members = array_join(reverse(transform(fields, quote_value)), ",")
    return from_json(concat(lit("{"), members, lit("}")), MapType(STRING, STRING))


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse `body`, adding its validation status (`verdict`) and, if valid, the typed `record`.

    A line is mistyped if it is an object where a numeric field is neither null nor a number that
    fits the field's type. Missing fields are null, unknown fields are ignored, and non-string
    values in string fields keep their original JSON text.
    """
    body = col("body")
    status = (
        when(col("record").isNotNull(), VALID)
        .when(btrim(body, lit(" \t")) == "", BLANK)
        .when(_parse_json_object(body, struct())[0].isNull(), MALFORMED)
        .otherwise(MISTYPED)
    )
    # The generator blocks pushdown of downstream filters, so valid lines are parsed only once.
    parsed_df = lines_df.withColumn(
        "record", explode_outer(_parse_record(body, schema))
    )
    return parsed_df.withColumn("verdict", status)


def extract_field_values(body: Column) -> Column:
    """Return the top-level fields as a string map, or null if the line is not a single object."""
    return _parse_json_object(body, MapType(STRING, STRING))[0]


def infer_field_types(
    body: Column, integer_label: str = "integer", float_label: str = "fraction"
) -> Column:
    """Return (field, kind) for each top-level field, or null if the line is not a single object.

    `kind` is `string`, `boolean`, `object`, `array` or `null`. Numbers use `float_label` if they
    have a fractional part or exponent, and `integer_label` otherwise.
    """

    def infer_type(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            when(value.isNull(), "null")
            .when(value.startswith(" "), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .when(value.contains("."), float_label)
            .otherwise(integer_label)
        )
        field = replace(substr(entry["key"], lit(2)), lit('" '), lit('"'))
        return F.struct(field.alias("field"), json_type.alias("kind"))

    # Values are read as strings, where numbers with an exponent always get a decimal point. Adding
    # a space after every quote distinguishes "1" from 1 and is harmless after a closing quote.
    padded_body = replace(body, lit('"'), lit('" '))
    return transform(map_entries(extract_field_values(padded_body)), infer_type)
