"""Strict parsing of strings into typed values.

Spark's casts are lenient: they trim whitespace and accept ``5d`` as a number and ``2018`` as a
date. Here each type has one accepted format, and anything else parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    concat,
    concat_ws,
    date_format,
    greatest,
    isnan,
    left,
    length,
    lit,
    nanvl,
    regexp_replace,
    repeat,
    rpad,
    substr,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from loadbay.errors import ConfigError
from loadbay.functions.columns import first_matching_label

# Accepted input formats.
INTEGER_PATTERN = "-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP = DATE + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
BOOLEAN = "(?i:true|false)"

FLOATING_TYPES = (FloatType, DoubleType)
TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)

_TYPE_PATTERNS = (
    (IntegralType, INTEGER_PATTERN),
    (FractionalType, NUMBER_PATTERN),
    (DateType, DATE),
    (TIMESTAMP_TYPES, TIMESTAMP),
    (BooleanType, BOOLEAN),
)

# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "decimal": DecimalType(38, 0),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "boolean": BooleanType(),
    "string": StringType(),
}
_TYPE_BITS = {name: 1 << index for index, name in enumerate(INFERRED_TYPES)}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    return trim(text) == ""


def is_missing(value: Column, data_type: DataType) -> Column:
    """Check whether a value is null, NaN, or a string that is empty or contains only spaces."""
    if isinstance(data_type, StringType):
        return value.isNull() | is_blank(value)
    if isinstance(data_type, FLOATING_TYPES):
        return value.isNull() | isnan(value)
    return value.isNull()


def as_number(value: Column) -> Column:
    """Cast a value to double, returning null for NaN or non-numeric input."""
    return nanvl(value.try_cast("double"), lit(None).cast("double"))


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, or return null. Decimals round half up to their scale."""
    if isinstance(data_type, StringType):
        return text
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            return when(is_full_match(text, pattern), text.try_cast(data_type))
    raise ConfigError(
        f"values of type {data_type.simpleString()} cannot be read from plain text"
    )


def to_lossless_string(value: Column, data_type: DataType) -> Column:
    """Format a value as a string that casts back to the same value in any session.

    Time-zone-aware timestamps therefore include their UTC offset.
    """
    if isinstance(data_type, TimestampType):
        return date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX")
    return value.cast("string")


def format_plain_decimal(number: Column) -> Column:
    """Format a float using its shortest round-trip digits, without scientific notation."""
    text = number.cast("string")
    digits = regexp_replace(substring_index(text, "E", 1), r"[-.]|0\z", "")
    point_pos = substring_index(text, "E", -1).cast("int") + 1
    padded = rpad(digits, greatest(length(digits), point_pos + 1), "0")
    large = concat(left(padded, point_pos), lit("."), substr(padded, point_pos + 1))
    small = concat(lit("0."), repeat(lit("0"), -point_pos), digits)
    expanded = concat_ws(
        "", when(number < 0, "-"), when(point_pos > 0, large).otherwise(small)
    )
    is_plain = F.abs(number).between(0.01, 1e6) | ~text.contains("E")
    return when(is_plain | number.isNull(), text).otherwise(expanded)


def convert_value(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Convert a value to the target type, returning null if that type cannot represent it."""
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType):
        return parse_value(value, target_type)
    converted = value.try_cast(target_type)
    return when(converted.try_cast(source_type) == value, converted)


def inferred_type(text: Column) -> Column:
    """Aggregate a group to the first of ``INFERRED_TYPES`` compatible with all its values.

    Each value's compatible types are encoded as a bitmask, so the aggregation state is one integer.
    """
    common_mask = bit_and(_compatible_type_mask(text))
    candidates = (
        (common_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    )
    return first_matching_label(candidates, otherwise="string")


def _compatible_type_mask(text: Column) -> Column:
    def build_mask(*names: str) -> int:
        return sum(_TYPE_BITS[name] for name in (*names, "string"))

    def can_parse_as(name: str) -> Column:
        return parse_value(text, INFERRED_TYPES[name]).isNotNull()

    decimal_value = text.try_cast(INFERRED_TYPES["decimal"])
    integer_mask = (
        when(
            (length(text) < 10) | decimal_value.between(-(2**31), 2**31 - 1),
            build_mask("int", "bigint", "decimal", "double"),
        )
        .when(
            decimal_value.between(-(2**63), 2**63 - 1),
            build_mask("bigint", "decimal", "double"),
        )
        .when(decimal_value.isNotNull(), build_mask("decimal", "double"))
        .otherwise(build_mask("double"))
    )
    return (
        when(is_full_match(text, INTEGER_PATTERN), integer_mask)
        .when(is_full_match(text, NUMBER_PATTERN), build_mask("double"))
        .when(can_parse_as("date"), build_mask("date", "timestamp"))
        .when(can_parse_as("timestamp"), build_mask("timestamp"))
        .when(is_full_match(text, BOOLEAN), build_mask("boolean"))
        .when(text.isNotNull(), build_mask())
    )


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts exactly to the cent, treating nulls and empty groups as 0."""
    return coalesce(F.sum(amount), lit(0)).cast("decimal(20,2)")
