"""Strict JSON parsing using VARIANT, which distinguishes the number 1 from the string "1"."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    create_map,
    explode,
    is_variant_null,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

JSON_OBJECT_TYPE = "map<string, variant>"
# Randomly generated per process so that stored input cannot end with it.
_END_SENTINEL = uuid.uuid4().hex
# The parser's smallest size limit: the maximum number of digits in a number.
_SAFE_PARSE_BYTES = 1000
_NEXT_STRING_PATTERN = (
    r'\G([^"]*+)"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter that references it, but does
    not inline generator output.
    """
    return df.select("*", explode(array(value)).alias(name))


def _parse_wrapped_in_array(text: Column) -> Column:
    """Parse JSON inside an array to reject trailing text, which Spark otherwise ignores after the first value."""
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))


def _is_fully_parsed(wrapped: Column) -> Column:
    return try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL


def _is_valid_ignoring_size(text: Column) -> Column:
    """Check whether a large document parses after emptying its strings and truncating its numbers."""
    reduced_json = regexp_replace(
        regexp_replace(text, _NEXT_STRING_PATTERN, '$1""'), r"(\d\d)\d++", "$1"
    )
    return (octet_length(text) > _SAFE_PARSE_BYTES) & _is_fully_parsed(
        _parse_wrapped_in_array(reduced_json)
    )


def with_parsed_json(
    df: DataFrame, name: str, text: Column, schema: str = JSON_OBJECT_TYPE
) -> DataFrame:
    """Add a column with `text` parsed as a struct or map, or null if it is not a valid JSON object.

    Fields that do not match the schema are null. JSON allows duplicate keys, so this enables them
    in the session config; the last value is used.

    A valid document that exceeds Spark's parser limits (e.g. a string of over 20 million characters)
    is never treated as malformed. Instead, the job fails and identifies the row by its first column.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    row_id = to_json(struct(df.columns[0]))
    size_error = raise_error(
        concat(
            lit("the valid JSON document of "), row_id, lit(" is too large to parse")
        )
    )
    parsed = when(_is_fully_parsed(col(name)), try_variant_get(name, "$[0]", schema))
    validated = parsed.when(
        col(name).isNull() & _is_valid_ignoring_size(text), size_error
    )
    return with_column_evaluated_once(
        df, name, _parse_wrapped_in_array(text)
    ).withColumn(name, explode(array(validated)))


def try_cast_variant(value: Column, schema: str) -> Column:
    """Cast a VARIANT to the given type, such as an array, map or struct, returning null on a mismatch."""
    return try_variant_get(value, "$", schema)


def as_text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", try_cast_variant(value, "string"))


def as_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    data_type = schema_of_variant(value)
    return when(
        substring_index(data_type, "(", 1).isin("BIGINT", "DECIMAL", "DOUBLE"),
        try_cast_variant(value, "double"),
    )


def as_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", try_cast_variant(value, "bigint"))


def json_null_to_sql_null(value: Column) -> Column:
    """Convert JSON null to SQL null, leaving other values unchanged."""
    return when(~is_variant_null(value), value)


def serialize_json_value(value: Column, source_json: Column) -> Column:
    """Serialize a value parsed from `source_json` back to JSON.

    Spark serializes numbers that overflow a double as the string "Infinity". These are converted back
    to numbers, unless they are nested and the source also contains "Infinity".
    """
    serialized = to_json(value)
    has_overflow = serialized.contains("Infinity") & (
        as_number(value).isNotNull() | ~source_json.contains("Infinity")
    )
    return when(
        has_overflow,
        regexp_replace(serialized, '"(?<sign>-?)Infinity"', "${sign}1e999"),
    ).otherwise(serialized)


def serialize_json_member(key: Column, value: Column) -> Column:
    """Serialize a `"key":value` pair, for building JSON objects with mixed value types."""
    return regexp_replace(to_json(create_map(key, value)), r"\A\{|\}\z", "")


def serialize_json_object(members: Column) -> Column:
    """Build a JSON object string from an array of `serialize_json_member` results."""
    return concat(lit("{"), array_join(members, ","), lit("}"))
