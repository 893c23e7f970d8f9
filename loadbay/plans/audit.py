"""Round-trip audits that check whether a target preserves values and data types."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    bit_xor,
    broadcast,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField

from loadbay.errors import LoadError
from loadbay.frames import (
    SMALL_INPUT_BYTES,
    create_empty_df,
    estimate_size_bytes,
    create_literal_df,
    union_all,
)
from loadbay.functions.columns import column, first_matching_label, quoted, build_struct
from loadbay.functions.nested import (
    NESTED_TYPES,
    deserialize_from_text,
    needs_text_serialization,
    serialize_to_text,
)
from loadbay.storage import materialize, scratch_folder
from loadbay.targets import Target

TargetFactory = Callable[[], Target | AbstractContextManager[Target]]

ROW_ID = "audit_row"
ROWS_PER_SMALL_FILE = 32_768
# Runs of consecutive rows are hashed into few enough buckets to always broadcast the bucket list.
ROWS_PER_RUN = 256
BUCKETS = 65_536

_COLUMNS_SCHEMA = "column_name string, source_type string, returned_type string"
_CHANGES_SCHEMA = "column_name string, changed_rows bigint, example_sent string, example_returned string"
_WRITE_ERRORS = (LoadError, PySparkException, Py4JJavaError)


def audit_targets(
    rows: DataFrame, target_factories: Mapping[str, TargetFactory]
) -> DataFrame:
    """Round-trip rows through each target and return one row per ``target_system`` and column.

    Rows are read back without an explicit schema, as a downstream consumer would see them. The
    ``verdict`` is ``refused`` if the target cannot store the column, ``changed`` if any value
    differs, ``retyped`` if only the data type differs, and ``kept`` otherwise.

    Targets are audited sequentially, and each factory call must create a new one. A factory may
    return a context manager, which is exited before the next target is created so that only one
    copy of the data uses storage at a time.
    """
    with _numbered(rows) as source_df:
        results = [
            _audit_target(source_df, factory) for factory in target_factories.values()
        ]
    return union_all(
        [
            result_df.select(lit(name).alias("target_system"), "*")
            for name, result_df in zip(target_factories, results)
        ]
    )


@contextmanager
def _numbered(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows materialized with stable row IDs.

    Small inputs are split across files to increase parallelism without a shuffle.
    """
    spark = rows.sparkSession
    indexed_df = rows.withColumn(ROW_ID, monotonically_increasing_id())
    writer = indexed_df.write.mode("append").option("compression", "zstd")
    if estimate_size_bytes(rows) < SMALL_INPUT_BYTES:
        writer = writer.option("maxRecordsPerFile", ROWS_PER_SMALL_FILE)
    with scratch_folder(spark, "audited").as_work_folder() as folder:
        writer.save(folder.uri, "parquet")
        yield spark.read.schema(indexed_df.schema).parquet(folder.uri)


def _audit_target(source_df: DataFrame, factory: TargetFactory) -> DataFrame:
    rejected_cols = []
    with ExitStack() as stack:
        try:
            returned_df = stack.enter_context(_round_trip(source_df, factory))
        except _WRITE_ERRORS:
            rejected_cols = _find_rejected_columns(
                source_df.drop(ROW_ID).columns, source_df, factory
            )
            # If the failure was unrelated to the columns, this retry raises it again.
            returned_df = stack.enter_context(
                _round_trip(source_df.drop(*rejected_cols), factory)
            )
        return materialize(_build_verdicts(source_df, returned_df, rejected_cols))


def _build_verdicts(
    source_df: DataFrame, returned_df: DataFrame, rejected_cols: list[str]
) -> DataFrame:
    spark = source_df.sparkSession
    fields = [f for f in source_df.schema if f.name != ROW_ID]
    column_types = [
        {
            "column_name": f.name,
            "source_type": f.dataType.simpleString(),
            "returned_type": dict(returned_df.dtypes).get(f.name),
        }
        for f in fields
    ]
    changes_df = _changes(
        source_df, returned_df, [f for f in fields if f.name not in rejected_cols]
    )
    verdict = first_matching_label(
        [
            (col("column_name").isin(rejected_cols), "refused"),
            (col("changed_rows") > 0, "changed"),
            (~col("source_type").eqNullSafe(col("returned_type")), "retyped"),
        ],
        otherwise="kept",
    )
    return (
        create_literal_df(spark, column_types, _COLUMNS_SCHEMA)
        .join(changes_df, "column_name", "left")
        .fillna(0, ["changed_rows"])
        .withColumn("verdict", verdict)
    )


def _open_target(factory: TargetFactory) -> AbstractContextManager[Target]:
    target = factory()
    return target if isinstance(target, AbstractContextManager) else nullcontext(target)


@contextmanager
def _round_trip(rows: DataFrame, factory: TargetFactory) -> Iterator[DataFrame]:
    with _open_target(factory) as target:
        yield target.read(rows.sparkSession) if target.write(rows)["written"] else rows


def _find_rejected_columns(
    names: list[str], rows: DataFrame, factory: TargetFactory
) -> list[str]:
    """Bisect the columns of a failed write to find those rejected for their type or values."""
    if len(names) == 1:
        return names
    rejected_cols = []
    for half in (names[: len(names) // 2], names[len(names) // 2 :]):
        try:
            with _open_target(factory) as target:
                target.write(rows.select(*map(quoted, half)))
        except _WRITE_ERRORS:
            rejected_cols += _find_rejected_columns(half, rows, factory)
    return rejected_cols


def _changes(
    sent: DataFrame, returned_df: DataFrame, fields: list[StructField]
) -> DataFrame:
    """Return the mismatch count and one example for each column with changed values.

    Values are first compared by checksum per column and row bucket. Only those with a checksum
    mismatch are shuffled for a row-level comparison.
    """
    restored_df = returned_df.select(
        col(ROW_ID).cast("bigint"),
        *(_restore_type(returned_df, f).alias(f.name) for f in fields),
    )
    buckets_df = materialize(_find_mismatched_buckets(sent, restored_df, fields))
    names = [
        name
        for (name,) in buckets_df.select(explode("_differing")).distinct().collect()
    ]
    if not names:
        return create_empty_df(sent.sparkSession, _CHANGES_SCHEMA)

    def select_candidates(rows: DataFrame) -> DataFrame:
        values = (
            when(array_contains("_differing", n), column(n)).alias(n) for n in names
        )
        candidates_df = rows.join(broadcast(buckets_df), _bucket() == col("_bucket"))
        return candidates_df.select(ROW_ID, *values)

    def build_mismatch(name: str) -> Column:
        before, after = column(name), col("_back")[name]
        example = struct(
            before.cast("string").alias("example_sent"),
            after.cast("string").alias("example_returned"),
        )
        mismatch = struct(lit(name).alias("column_name"), example.alias("example"))
        return when(~before.eqNullSafe(after), mismatch)

    return (
        select_candidates(sent)
        .join(
            select_candidates(restored_df).select(
                ROW_ID, build_struct(names).alias("_back")
            ),
            ROW_ID,
            "left",
        )
        .select(inline(array_compact(array(*map(build_mismatch, names)))))
        .groupBy("column_name")
        .agg(count("*").alias("changed_rows"), F.min("example").alias("example"))
        .select("column_name", "changed_rows", "example.*")
    )


def _find_mismatched_buckets(
    sent: DataFrame, restored_df: DataFrame, fields: list[StructField]
) -> DataFrame:
    """Return buckets with a checksum or row count mismatch, and the columns that may differ."""
    checksums = {f"_checksum_{index}": f for index, f in enumerate(fields)}

    def hash_rows(rows: DataFrame, sign: int) -> DataFrame:
        hashes = (_cell_hash(f).alias(name) for name, f in checksums.items())
        return rows.select(
            _bucket().alias("_bucket"), lit(sign).alias("_sign"), *hashes
        )

    # Equal hashes XOR to zero. So would a row returned three times, so compare row counts too.
    count_mismatch = F.sum("_sign") != 0
    names = (
        when(count_mismatch | (bit_xor(name) != 0), f.name)
        for name, f in checksums.items()
    )
    return (
        hash_rows(sent, 1)
        .union(hash_rows(restored_df, -1))
        .groupBy("_bucket")
        .agg(array_compact(array(*names).cast("array<string>")).alias("_differing"))
        .filter(array_size("_differing") > 0)
    )


def _bucket() -> Column:
    return pmod(xxhash64(floor(col(ROW_ID) / ROWS_PER_RUN)), BUCKETS)


def _cell_hash(field: StructField) -> Column:
    """Hash a value together with its row ID.

    Spark's hash ignores nulls at any depth, so nested values are also hashed as JSON to capture
    null positions.
    """
    value = column(field.name)
    is_nested = isinstance(field.dataType, NESTED_TYPES)
    null_marker = (
        serialize_to_text(value, field.dataType) if is_nested else value.isNull()
    )
    return xxhash64(ROW_ID, value, null_marker)


def _restore_type(returned_df: DataFrame, field: StructField) -> Column:
    """Convert a column read from the target back to its source type."""
    if field.name not in returned_df.columns:
        return lit(None).cast(field.dataType)
    value = column(field.name)
    returned_type = returned_df.schema[field.name].dataType
    if returned_type.simpleString() == field.dataType.simpleString():
        return value
    if needs_text_serialization(field.dataType) and isinstance(
        returned_type, (StringType, *NESTED_TYPES)
    ):
        return deserialize_from_text(
            serialize_to_text(value, returned_type), field.dataType
        )
    return value.cast("string").try_cast(field.dataType)
