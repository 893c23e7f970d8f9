"""Strict JSON parsing using Spark's variant type, which preserves each value's JSON type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    create_map,
    is_variant_null,
    lit,
    ltrim,
    regexp_replace,
    schema_of_variant,
    substring,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
)

from loadbay.frames import with_column_computed_once
from loadbay.functions.values import TIMESTAMP_TYPES, parse_value

# Maps the first four letters of a variant's Spark type name to its JSON type.
_JSON_TYPES = {
    "OBJE": "object",
    "ARRA": "array",
    "STRI": "string",
    "BIGI": "number",
    "DECI": "number",
    "DOUB": "number",
    "BOOL": "boolean",
    "VOID": "null",
}
_JSON_WHITESPACE = " \t\r\n"


def with_json_object(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add ``text`` as a variant column, or null unless it is exactly one valid JSON object."""
    return _with_json(df, name, text, "{")


def with_json_array(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add ``text`` as a variant column, or null unless it is exactly one valid JSON array."""
    return _with_json(df, name, text, "[")


def _with_json(df: DataFrame, name: str, text: Column, prefix: str) -> DataFrame:
    # Keep the last value for duplicate keys. Spark only exposes this as a session config.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark stops parsing after the first value. To reject trailing content, parse [text, hash]
    # and check that the hash is the second element.
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    has_prefix = ltrim(text, lit(_JSON_WHITESPACE)).startswith(prefix)
    is_single_value = try_variant_get("_sealed", "$[1]", "string") == sentinel
    value = when(is_single_value, try_variant_get("_sealed", "$[0]", "variant"))
    parsed_df = df.withColumn("_sealed", when(has_prefix, wrapped))
    return with_column_computed_once(parsed_df, name, value).drop("_sealed")


def quote_numbers(text: Column) -> Column:
    """Convert each number in valid JSON text to a string, preserving its exact representation."""
    prefix_pattern = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    return regexp_replace(text, prefix_pattern + "([-+.0-9eE]++)", '$1"$2"')


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: object, array, string, number, boolean or null."""
    type_map = create_map(*(lit(text) for pair in _JSON_TYPES.items() for text in pair))
    return type_map[substring(schema_of_variant(value), 1, 4)]


def get_json_member(document: Column, keys: Sequence[str]) -> Column:
    """Return the value at a nested key path, or null if it is missing. Keys must match exactly."""
    path = "".join(f"['{key}']" if '"' in key else f'["{key}"]' for key in keys)
    return try_variant_get(document, "$" + path, "variant")


def members(value: Column) -> Column:
    """Return a JSON object's members as a map, or null if the value is not an object."""
    return try_variant_get(value, "$", "map<string,variant>")


def elements(value: Column) -> Column:
    """Return a JSON array's elements, or null if the value is not an array."""
    return try_variant_get(value, "$", "array<variant>")


def is_json_value_present(value: Column) -> Column:
    """Return whether a value is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast a JSON value to ``data_type``, returning null on a type mismatch or failed cast.

    String, date and timestamp types require a JSON string, integral types require an integer, and
    other numeric types accept any number. Nested types use Spark's built-in cast.
    """
    source_type = schema_of_variant(value)
    if isinstance(data_type, (StringType, DateType, *TIMESTAMP_TYPES)):
        return when(
            source_type == "STRING", parse_value(value.cast("string"), data_type)
        )
    if isinstance(data_type, IntegralType):
        return when(source_type == "BIGINT", value.try_cast(data_type))
    if isinstance(data_type, NumericType):
        return when(json_type(value) == "number", value.try_cast(data_type))
    if isinstance(data_type, BooleanType):
        return when(source_type == "BOOLEAN", value.try_cast(data_type))
    return value.try_cast(data_type)
