"""Target for a MongoDB collection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    col,
    concat_ws,
    count,
    explode,
    extract,
    least,
    lit,
    md5,
    sequence,
    sha2,
    struct,
    timestamp_add,
    transform,
    transform_values,
    uuid,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from loadbay.connections.mongodb import Collection
from loadbay.frames import Schema, choose_num_partitions
from loadbay.functions.columns import column, build_struct
from loadbay.functions.nested import serialize_to_text
from loadbay.functions.values import TIMESTAMP_TYPES
from loadbay.targets.base import Target

DOCUMENT_ID = "_id"
COPIES_PER_RUN = 65_536


@dataclass(frozen=True)
class CollectionTarget(Target):
    """Appends to a collection, truncating timestamps to MongoDB's millisecond precision.

    The connector upserts by ``_id``. Rows without one get an ID that is stable across task retries
    and replays with the same load ID, so neither creates duplicates.
    """

    takes_streams = True

    collection: Collection

    def has_load(self, spark: SparkSession, load_id: str) -> bool:
        return self.collection.has_load(spark, load_id)

    def write(self, rows: DataFrame, load_id: str | None = None) -> dict[str, int]:
        ts_fields = [f for f in rows.schema if "timestamp" in f.dataType.simpleString()]
        rows = rows.withColumns(
            {f.name: _truncate_to_millis(column(f.name), f.dataType) for f in ts_fields}
        )
        if DOCUMENT_ID not in rows.columns:
            rows = (
                with_deterministic_ids(rows, load_id)
                if load_id
                else _with_random_ids(rows)
            )
        return {"written": self.collection.append(rows, load_id)}

    def read(self, spark: SparkSession, schema: Schema | None = None) -> DataFrame:
        return self.collection.read(spark, schema)


def with_deterministic_ids(rows: DataFrame, load_id: str) -> DataFrame:
    """Add an ``_id`` hashed from the load ID, the row content and its index among duplicates.

    The IDs do not depend on partitioning. Identical rows are shuffled as one row with a count, then
    exploded in chunks of ``COPIES_PER_RUN``. Chunks after the first are repartitioned across tasks
    to avoid skew.
    """
    row_struct = build_struct(rows.columns)
    distinct_df = rows.groupBy(
        sha2(serialize_to_text(row_struct, rows.schema), 256).alias("content")
    ).agg(any_value(row_struct).alias("row"), count("*").alias("copies"))
    total, start = col("copies"), col("start")
    overflow_start = explode(
        sequence(lit(COPIES_PER_RUN + 1), total, lit(COPIES_PER_RUN))
    )
    overflow_df = distinct_df.filter(total > COPIES_PER_RUN).withColumn(
        "start", overflow_start
    )
    chunks_df = distinct_df.withColumn("start", lit(1)).union(
        overflow_df.repartition(choose_num_partitions(rows), "content", start)
    )
    copy_numbers = sequence(start, least(start + (COPIES_PER_RUN - 1), total))
    exploded_df = chunks_df.withColumn("copy_no", explode(copy_numbers))
    document_id = md5(concat_ws("/", lit(load_id), "content", "copy_no"))
    return exploded_df.select(document_id.alias(DOCUMENT_ID), "row.*")


def _with_random_ids(rows: DataFrame) -> DataFrame:
    """Add a random ``_id`` that is stable across task retries.

    A retried task generates the same UUID sequence, so only the row order must be deterministic.
    """
    values = (serialize_to_text(column(f.name), f.dataType) for f in rows.schema)
    row_hash = xxhash64(*values, *(column(name).isNull() for name in rows.columns))
    return rows.sortWithinPartitions(row_hash).select(uuid().alias(DOCUMENT_ID), "*")


def _truncate_to_millis(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TIMESTAMP_TYPES):
        micros = (extract(lit("SECOND"), value) * 1_000_000).cast("int") % 1000
        return timestamp_add("MICROSECOND", -micros, value)
    if isinstance(data_type, StructType):
        fields = (
            _truncate_to_millis(value[f.name], f.dataType).alias(f.name)
            for f in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _truncate_to_millis(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, item: _truncate_to_millis(item, data_type.valueType)
        )
    return value
