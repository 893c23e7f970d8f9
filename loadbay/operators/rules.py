"""Data quality rules for individual values. A null fails every rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import DataType

from loadbay.functions.columns import all_of
from loadbay.functions.values import as_number, is_full_match, parse_value


def is_present(value: Column) -> Column:
    return value.isNotNull()


def is_in_range(value: Column, low: float | None, high: float | None) -> Column:
    """Check the value against inclusive bounds. None means unbounded, and NaN always fails."""
    number = as_number(value)
    bound_checks = ([] if low is None else [number >= low]) + (
        [] if high is None else [number <= high]
    )
    return all_of([number.isNotNull(), *bound_checks])


def is_in_set(value: Column, allowed: Sequence[str]) -> Column:
    return holds(value.isin(list(allowed)))


def has_pattern(value: Column, pattern: str) -> Column:
    return holds(is_full_match(value, pattern))


def has_type(value: Column, data_type: DataType) -> Column:
    """Check whether the value's string representation can be parsed as ``data_type``."""
    return parse_value(value.cast("string"), data_type).isNotNull()


def holds(condition: Column) -> Column:
    """Convert a condition into a rule, treating a null result as a failure."""
    return coalesce(condition, lit(False))
