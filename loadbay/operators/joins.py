"""Skew-aware many-to-many join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count_if, explode, lit, pmod, sequence

from loadbay.functions.columns import column, row_hash
from loadbay.storage import materialize_counted

TILE_SIDE = 4096


def join_many_to_many(
    left_df: DataFrame, right_df: DataFrame, key: str, most_pairs: int | None = None
) -> DataFrame:
    """Inner join on ``key``, salting skewed keys to distribute their output across all tasks.

    Spark partitions a join by input size, which can be small even when a skewed key produces a
    huge output. This counts rows per key on both sides and splits each skewed key into tiles of
    at most about ``TILE_SIDE`` rows per side. Counting is skipped if ``most_pairs``, an upper
    bound on the output row count, fits in one tile. Both inputs are read several times and must
    share no column other than the join key.
    """
    if most_pairs is not None and most_pairs <= TILE_SIDE**2:
        return left_df.join(right_df, key)
    skewed_keys_df, skewed_key_count = materialize_counted(
        _find_skewed_keys(left_df, right_df, key)
    )
    if not skewed_key_count:
        return left_df.join(right_df, key)
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_key = [key, "_left_part", "_right_part"]

    def salt_and_replicate(
        df: DataFrame, salt_column: str, other_salt_column: str
    ) -> DataFrame:
        return (
            df.join(skewed_keys_df, key)
            .withColumn(salt_column, pmod(row_hash(df.columns), col(salt_column)))
            .withColumn(
                other_salt_column, explode(sequence(lit(0), col(other_salt_column) - 1))
            )
            # An explicit partition count stops AQE from coalescing these small partitions.
            .repartition(num_partitions, *map(column, salted_key))
        )

    salted_df = salt_and_replicate(left_df, "_left_part", "_right_part").join(
        salt_and_replicate(right_df, "_right_part", "_left_part"), salted_key
    )
    unsalted_df = left_df.join(skewed_keys_df, key, "left_anti").join(
        right_df.join(skewed_keys_df, key, "left_anti"), key
    )
    return unsalted_df.unionByName(salted_df.drop("_left_part", "_right_part"))


def _find_skewed_keys(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose join output exceeds one tile, with the salt bucket count per side."""
    keys_df = left_df.select(column(key), lit(True).alias("_is_left")).union(
        right_df.select(column(key), lit(False))
    )
    left_buckets = col("_lefts")
    right_buckets = col("_rights")
    return (
        keys_df.filter(column(key).isNotNull())
        .groupBy(column(key))
        .agg(
            (count_if("_is_left") / TILE_SIDE).alias("_lefts"),
            (count_if(~col("_is_left")) / TILE_SIDE).alias("_rights"),
        )
        .filter(left_buckets * right_buckets > 1)
        .select(
            column(key),
            ceil(left_buckets).alias("_left_part"),
            ceil(right_buckets).alias("_right_part"),
        )
    )
