"""Star schema dimension tables and surrogate key lookups for fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from loadbay.errors import LoadError
from loadbay.frames import create_literal_df
from loadbay.functions.columns import column
from loadbay.operators.consistency import classify_duplicate_keys
from loadbay.storage import materialize

UNKNOWN = "unknown"
UNKNOWN_KEY = 0


def build_dimension(members_df: DataFrame, natural_key: str, key: str) -> DataFrame:
    """Build a dimension table with surrogate keys and a single unknown member.

    The surrogate key is a hash of the natural key with the lowest bit set, so it is stable across
    runs and needs no sequence. Null strings are replaced with ``unknown``.
    """
    surrogate_key = xxhash64(column(natural_key)).bitwiseOR(1).alias(key)
    known_df = (
        members_df.filter(column(natural_key).isNotNull())
        .distinct()
        .select(surrogate_key, "*")
    )
    unknown_df = create_literal_df(
        members_df.sparkSession, [{key: UNKNOWN_KEY}], known_df.schema
    )
    dimension_df = materialize(known_df.unionByName(unknown_df).fillna(UNKNOWN))
    if not classify_duplicate_keys(dimension_df, [key]).isEmpty():
        raise LoadError(f"several members of the dimension would share one {key}")
    return dimension_df


def with_dimension_key(
    facts_df: DataFrame,
    value: Column,
    dimension_df: DataFrame,
    natural_key: str,
    key: str,
) -> DataFrame:
    """Add the surrogate key for the natural key ``value``, or ``UNKNOWN_KEY`` if unmatched."""
    lookup_df = dimension_df.select(
        column(natural_key).alias("_natural_key"), column(key)
    )
    joined_df = facts_df.join(lookup_df, value == col("_natural_key"), "left")
    return joined_df.drop("_natural_key").fillna(UNKNOWN_KEY, [key])
