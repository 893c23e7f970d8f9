"""File reader and writer options for lossless round trips.

With Spark's defaults, a CSV round trip trims whitespace, conflates null with the empty string,
truncates timestamps to milliseconds and splits records at line breaks. These exports follow the
common convention instead: quotes are escaped by doubling, null is an empty field, the empty string
is ``""``, and numbers never use scientific notation.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from loadbay.functions.columns import column, quoted
from loadbay.functions.nested import (
    MICROSECOND_FORMATS,
    deserialize_from_text,
    needs_text_serialization,
    serialize_to_text,
)
from loadbay.functions.values import (
    FLOATING_TYPES,
    TIMESTAMP_TYPES,
    format_plain_decimal,
)

Reader = DataFrameReader | DataStreamReader

CSV_DIALECT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's reader substitutes nullValue for an unquoted empty field. With a sentinel that matches no
# real value, that field becomes null while "" stays a string. The sentinel is never written.
_UNUSED_NULL_SENTINEL = uuid.uuid4().hex
# In a single-column file a null would be an empty line, which writers and readers skip.
_SINGLE_COLUMN_NULL = r"\N"


def prepare_export(df: DataFrame, file_type: str) -> DataFrame:
    if file_type != "csv":
        return df
    return df.select(*(_to_csv_value(f).alias(f.name) for f in df.schema))


def export_options(file_type: str, column_count: int) -> dict[str, str]:
    if file_type == "csv":
        null_value = _SINGLE_COLUMN_NULL if column_count == 1 else ""
        return (
            CSV_DIALECT_OPTIONS
            | MICROSECOND_FORMATS
            | {"lineSep": "\n", "nullValue": null_value}
        )
    if file_type == "json":
        return dict(MICROSECOND_FORMATS)
    if file_type == "xml":
        return MICROSECOND_FORMATS | {"rowTag": "row"}
    return {}


def read_export(
    reader: Reader,
    path: str | list[str],
    file_type: str,
    schema: StructType | None,
    options: Mapping[str, str],
    partition_column_count: int = 0,
) -> DataFrame:
    """Read files written with ``export_options``, failing on malformed values."""
    if file_type == "csv":
        return _read_csv_export(reader, path, schema, options, partition_column_count)
    if schema is not None:
        reader = reader.schema(schema)
    defaults = (
        {"rowTag": "row", "ignoreSurroundingSpaces": "false"}
        if file_type == "xml"
        else {}
    )
    df = reader.options(**{"mode": "FAILFAST", **defaults, **options}).load(
        path, file_type
    )
    # Spark moves partition columns to the end, so restore the schema's column order.
    return df if schema is None else df.select(*map(quoted, schema.names))


def _to_csv_value(field: StructField) -> Column:
    if isinstance(field.dataType, FLOATING_TYPES):
        return format_plain_decimal(column(field.name))
    return serialize_to_text(column(field.name), field.dataType)


def _may_contain_line_breaks(field: StructField) -> bool:
    is_single_line = isinstance(
        field.dataType, (NumericType, BooleanType, DateType, *TIMESTAMP_TYPES)
    )
    return not (is_single_line and field.name.strip() and field.name.isprintable())


def _read_csv_export(
    reader: Reader,
    path: str | list[str],
    schema: StructType | None,
    options: Mapping[str, str],
    partition_column_count: int,
) -> DataFrame:
    is_single_column = schema is not None and len(schema) - partition_column_count == 1
    defaults = CSV_DIALECT_OPTIONS | {
        # Enable multiLine only when needed: it makes files unsplittable, so each is read by one task.
        "multiLine": str(
            schema is None or any(map(_may_contain_line_breaks, schema))
        ).lower(),
        "mode": "FAILFAST",
        "inferSchema": "true",
        "nullValue": _SINGLE_COLUMN_NULL if is_single_column else _UNUSED_NULL_SENTINEL,
    }
    reader = reader.options(**{**defaults, **options})
    if schema is None:
        return reader.csv(path)
    csv_fields = [
        StructField(f.name, StringType()) if needs_text_serialization(f.dataType) else f
        for f in schema
    ]
    df = reader.schema(StructType(csv_fields)).csv(path)
    return df.select(
        *(
            deserialize_from_text(column(f.name), f.dataType).alias(f.name)
            for f in schema
        )
    )
