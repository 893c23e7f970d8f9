"""Lossless type widening for schema evolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, transform, transform_values, when
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

from loadbay.errors import LoadError
from loadbay.functions.columns import column

# Minimum precision Parquet requires to read each integral type as a decimal.
_INTEGRAL_PRECISION = {
    ByteType(): 10,
    ShortType(): 10,
    IntegerType(): 10,
    LongType(): 20,
}
_EXACT_AS_DOUBLE = {ByteType(), ShortType(), IntegerType(), FloatType(), DoubleType()}
_MAX_DECIMAL_PRECISION = 38


def find_wider_type(old: DataType, new: DataType, name: str = "") -> DataType:
    """Return the narrowest type that represents both input types without loss.

    Struct fields are matched by name, case-insensitively, and new fields are appended.
    """
    dtypes = {old, new}
    if all(isinstance(dtype, StructType) for dtype in dtypes):
        fields = {
            f.name.lower(): (f.name, find_wider_type(f.dataType, f.dataType))
            for f in old
        }
        for f in new:
            field_name, old_type = fields.get(f.name.lower(), (f.name, f.dataType))
            fields[f.name.lower()] = field_name, find_wider_type(
                old_type, f.dataType, field_name
            )
        return StructType([StructField(*field) for field in fields.values()])
    if all(isinstance(dtype, ArrayType) for dtype in dtypes):
        return ArrayType(find_wider_type(old.elementType, new.elementType, name))
    if (
        all(isinstance(dtype, MapType) for dtype in dtypes)
        and old.keyType == new.keyType
    ):
        return MapType(old.keyType, find_wider_type(old.valueType, new.valueType, name))
    if old == new or new == NullType():
        return old
    if dtypes <= _INTEGRAL_PRECISION.keys():
        return max(dtypes, key=list(_INTEGRAL_PRECISION).index)
    if dtypes <= _EXACT_AS_DOUBLE:
        return DoubleType()
    if dtypes == {DateType(), TimestampNTZType()}:
        return TimestampNTZType()
    decimals = [
        DecimalType(_INTEGRAL_PRECISION[t]) if t in _INTEGRAL_PRECISION else t
        for t in dtypes
    ]
    if all(isinstance(dtype, DecimalType) for dtype in decimals):
        scale = max(dtype.scale for dtype in decimals)
        precision = scale + max(dtype.precision - dtype.scale for dtype in decimals)
        if precision <= _MAX_DECIMAL_PRECISION:
            return DecimalType(precision, scale)
    raise LoadError(
        f"no type holds both {old.simpleString()} and {new.simpleString()} for {name}"
    )


def widen_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a DataFrame to a schema from ``find_wider_type``, filling missing fields with null."""
    return df.select(
        *_fields({name: column(name) for name in df.columns}, df.schema, schema)
    )


def _fields(
    values: Column | dict, source: StructType, target: StructType
) -> list[Column]:
    by_name = {f.name.lower(): (values[f.name], f.dataType) for f in source}
    default = lit(None), NullType()
    return [
        _widen(*by_name.get(f.name.lower(), default), f.dataType).alias(f.name)
        for f in target
    ]


def _widen(value: Column, source: DataType, target: DataType) -> Column:
    if isinstance(source, StructType):
        return when(value.isNotNull(), struct(*_fields(value, source, target)))
    if isinstance(source, ArrayType):
        return transform(
            value, lambda item: _widen(item, source.elementType, target.elementType)
        )
    if isinstance(source, MapType):
        return transform_values(
            value, lambda _, v: _widen(v, source.valueType, target.valueType)
        )
    return value.cast(target)
