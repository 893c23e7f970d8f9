"""Serialize nested and binary values as text for targets that only support flat types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import base64, from_json, to_json, unbase64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructType,
    VariantType,
)

NESTED_TYPES = (StructType, ArrayType, MapType, VariantType)

# Spark's default timestamp formats for text files truncate to milliseconds.
MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def needs_text_serialization(data_type: DataType) -> bool:
    return isinstance(data_type, (*NESTED_TYPES, BinaryType))


def serialize_to_text(value: Column, data_type: DataType) -> Column:
    """Serialize nested values as JSON and binary values as Base64. Other values are unchanged."""
    if isinstance(data_type, NESTED_TYPES):
        return to_json(value, MICROSECOND_FORMATS)
    return base64(value) if isinstance(data_type, BinaryType) else value


def deserialize_from_text(value: Column, data_type: DataType) -> Column:
    """Deserialize a value produced by ``serialize_to_text``."""
    if isinstance(data_type, NESTED_TYPES):
        return from_json(value, data_type)
    return unbase64(value) if isinstance(data_type, BinaryType) else value
