"""Helpers for creating and partitioning DataFrames and collecting metrics."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, explode, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

Schema = StructType | str
Item = TypeVar("Item")
Result = TypeVar("Result")

# Byte thresholds refer to compressed file sizes.
SMALL_INPUT_BYTES = 256 * 1024 * 1024
MIN_BYTES_PER_TASK = 96 * 1024
TARGET_BYTES_PER_TASK = 16 * 1024 * 1024
MAX_CONCURRENT_JOBS = 8


def to_struct_type(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in to_struct_type(schema)
    ]
    return spark.range(1).select(*columns).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few metadata rows without requiring a Python worker."""
    parsed = from_json(
        lit(json.dumps(rows, default=str)), ArrayType(to_struct_type(schema))
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing downstream filters from re-evaluating it."""
    return df.withColumn(name, explode(array(value)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate based on file sizes. It is very large if the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def choose_num_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, or as few as one per core for small inputs."""
    spark = df.sparkSession
    partitions_by_size = estimate_size_bytes(df) // TARGET_BYTES_PER_TASK
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max_partitions, max(spark.sparkContext.defaultParallelism, partitions_by_size)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row processing.

    A small Parquet file often has a single row group and is read by a single task. Larger inputs
    and inputs of unknown size keep the reader's partitioning and are returned without a shuffle.
    """
    size = estimate_size_bytes(df)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size // MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(num_tasks) if num_tasks > 1 and size < SMALL_INPUT_BYTES else df
    )


def prepare_skew_join_lookup(agg_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping key with potentially skewed data.

    Spark splits a skewed partition only if both sides are shuffled for the join. An aggregate too
    large to broadcast would reuse its existing partitioning instead, so it is rebalanced.
    """
    can_broadcast = (
        estimate_size_bytes(agg_df)
        <= agg_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    return agg_df if can_broadcast else agg_df.hint("rebalance")


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


class ObservedMetrics:
    """Metrics collected during a write, without an extra pass over the data."""

    def __init__(self) -> None:
        self._observations: list[Observation] = []
        self._noted: dict[str, Any] = {}

    def note(self, **metrics: Any) -> None:
        """Record precomputed metrics."""
        self._noted.update(metrics)

    def watch(self, df: DataFrame, /, **metrics: Column) -> DataFrame:
        observation = Observation()
        self._observations.append(observation)
        return df.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )

    def figures(self) -> dict[str, Any]:
        """Return all metrics, blocking until the write completes.

        Stages that Spark pruned as empty report no metrics.
        """
        reported = [obs for obs in self._observations if obs._jo.getRow().length()]
        return self._noted | {
            name: value for obs in reported for name, value in obs.get.items()
        }

    def __getitem__(self, name: str) -> Any:
        return self.figures()[name]
