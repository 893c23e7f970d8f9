"""Range filters that cover the keys of a batch and can be pushed down to the Parquet scan."""

from __future__ import annotations

from itertools import pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    lit,
    rpad,
    substring,
    unix_date,
    width_bucket,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from loadbay.functions.columns import column

MAX_RANGES = 32
BUCKETS = 4096
# Gaps of this many buckets or fewer do not justify an extra range.
MIN_GAP = 8
# Hex digits used for a string's ordinal; a double represents this many exactly.
TEXT_DIGITS = 12


def build_range_filter(df: DataFrame, name: str) -> Column:
    """Build a predicate matching null and every value of a column, with few false positives.

    Values are bucketed and ranges are split at the widest gaps between buckets, so a few
    late-arriving rows add narrow ranges instead of widening the main one. Types other than
    strings, integers, decimals, dates and ``timestamp_ntz`` get an always-true predicate.
    """
    value = column(name)
    data_type = df.schema[name].dataType
    non_null_df = df.filter(value.isNotNull())
    ordinal = _to_ordinal(non_null_df, value, data_type)
    if ordinal is None:
        return lit(True)
    min_ordinal, max_ordinal = (
        non_null_df.agg(agg_fn(ordinal)).scalar() for agg_fn in (F.min, F.max)
    )
    bucket = zeroifnull(width_bucket(ordinal, min_ordinal, max_ordinal, BUCKETS))
    bounds = (agg_fn(value).cast("string") for agg_fn in (F.min, F.max))
    bucketed_df = non_null_df.select(bucket.alias("_bucket"), value)
    buckets = sorted(bucketed_df.groupBy("_bucket").agg(*bounds).collect())
    gaps = {
        index: buckets[index][0] - buckets[index - 1][0]
        for index in range(1, len(buckets))
    }
    split_points = sorted(
        (index for index in gaps if gaps[index] > MIN_GAP), key=gaps.get, reverse=True
    )
    predicate = value.isNull()
    for start, end in pairwise(
        sorted({0, *split_points[: MAX_RANGES - 1], len(buckets)})
    ):
        (_, low, _), (_, _, high) = buckets[start], buckets[end - 1]
        predicate |= value.between(lit(low).cast(data_type), lit(high).cast(data_type))
    return predicate


def _to_ordinal(df: DataFrame, value: Column, data_type: DataType) -> Column | None:
    """Map values to non-decreasing numbers, for types that round-trip through a string cast."""
    if isinstance(data_type, (IntegralType, DecimalType)):
        return value.cast("double")
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return unix_date(value.cast("date")).cast("double")
    if data_type == StringType():
        hex_digits = F.hex(value)
        bounds = df.agg(F.hex(F.min(value)), F.hex(F.max(value))).first()
        prefix_length = len(commonprefix([bound or "" for bound in bounds]))
        significant_digits = rpad(
            substring(hex_digits, prefix_length + 1, TEXT_DIGITS), TEXT_DIGITS, "0"
        )
        return conv(significant_digits, 16, 10).cast("double")
    # Strings with a non-default collation do not sort in byte order, so they get a single range.
    return lit(0.0) if isinstance(data_type, StringType) else None
