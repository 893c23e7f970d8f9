"""CSV type inference, header drift detection, and loading of files with different headers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_union,
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    posexplode,
    transform,
)
from pyspark.sql.types import StructType

from loadbay.frames import (
    Schema,
    ObservedMetrics,
    to_struct_type,
    with_column_computed_once,
)
from loadbay.functions.columns import column, first_matching_label, resolve_column_names
from loadbay.functions.csv_text import csv_fields, get_field_at, header_name
from loadbay.functions.values import (
    INFERRED_TYPES,
    convert_value,
    inferred_type,
    parse_value,
)
from loadbay.operators.lines import csv_header_lines, csv_record_lines
from loadbay.storage import materialize


def with_inferred_types(df: DataFrame, names: Sequence[str] = ("*",)) -> DataFrame:
    """Cast each named string column to the narrowest type that fits, inferred in a single pass."""
    names = list(dict.fromkeys(resolve_column_names(df, names)))
    values = array(*(column(name).cast("string") for name in names))
    cells_df = df.select(posexplode(values).alias("place", "text"))
    type_names = dict(
        cells_df.groupBy("place").agg(inferred_type(col("text"))).collect()
    )
    return df.withColumns(
        {
            name: column(name).cast(INFERRED_TYPES[type_names.get(position, "string")])
            for position, name in enumerate(names)
        }
    )


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns and cast them to its types. Invalid values become null."""
    return df.select(
        *(
            convert_value(column(f.name), df.schema[f.name].dataType, f.dataType).alias(
                f.name
            )
            for f in to_struct_type(schema)
        )
    )


def cast_to_schema_with_metrics(
    df: DataFrame, schema: StructType, metrics: ObservedMetrics
) -> DataFrame:
    """Apply ``cast_to_schema`` and count values cast to null in the ``nulled_value`` metric."""
    cast_columns = [f.name for f in schema if f.dataType != df.schema[f.name].dataType]

    def count_non_null() -> Column:
        return sum(
            (column(name).isNotNull().cast("int") for name in cast_columns), lit(0)
        )

    schema_with_count = StructType([*schema]).add("_given", "integer")
    typed_df = cast_to_schema(
        df.withColumn("_given", count_non_null()), schema_with_count
    )
    return metrics.watch(
        typed_df, nulled_value=F.sum(col("_given") - count_non_null())
    ).drop("_given")


def infer_types_per_file(
    lines_df: DataFrame, file_key: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Return one row per file and header field, with its value count and inferred type."""
    fields = posexplode(csv_fields(col("raw_line"))).alias("_place", "_text")
    types_df = (
        csv_record_lines(lines_df)
        .select(*file_key, fields)
        .filter(col("_text") != "")
        .groupBy(*file_key, "_place")
        .agg(count("*").alias("_values"), inferred_type(col("_text")).alias("_type"))
    )
    headers_df = csv_header_lines(lines_df).select(*file_key, fields)
    return headers_df.join(types_df, [*file_key, "_place"], "left").select(
        *file_key,
        (col("_place") + 1).alias("field_no"),
        nullif("_text", lit("")).alias("field_name"),
        coalesce("_values", lit(0)).alias("value_count"),
        coalesce("_type", lit("string")).alias("inferred_type"),
    )


def detect_header_drift(
    lines_df: DataFrame, expected_names: Sequence[str]
) -> DataFrame:
    """Return one row per file and header field that is missing, added or moved."""
    expected_header = array(*(header_name(lit(name)) for name in expected_names))
    names = explode(array_remove(array_union(expected_header, "_names"), "")).alias(
        "field_name"
    )

    def find_position(header: Column) -> Column:
        return nullif(array_position(header, col("field_name")), lit(0)).cast("int")

    expected_no = col("expected_no")
    found_no = col("found_no")
    drift = first_matching_label(
        [
            (found_no.isNull(), "missing"),
            (expected_no.isNull(), "added"),
            (expected_no != found_no, "moved"),
        ]
    )
    return (
        _header_names(lines_df)
        .select("*", names)
        .withColumns(
            {
                "expected_no": find_position(expected_header),
                "found_no": find_position(col("_names")),
            }
        )
        .select("file_name", "field_name", drift.alias("drift"), expected_no, found_no)
        .filter(col("drift").isNotNull())
    )


def read_by_position(
    lines_df: DataFrame, schema: Schema, positions: Sequence[Column | int]
) -> DataFrame:
    """Return each record's file name, line number and fields at the given 1-based positions.

    A value is null if the field is missing, empty or cannot be parsed as its type.
    """
    split_df = with_column_computed_once(
        csv_record_lines(lines_df), "_fields", csv_fields(col("raw_line"))
    )
    values = (
        parse_value(get_field_at(col("_fields"), position), f.dataType).alias(f.name)
        for position, f in zip(positions, to_struct_type(schema), strict=True)
    )
    return split_df.select("file_name", "line_no", *values)


def read_by_header(
    lines_df: DataFrame, schema: Schema, header_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Read all files into one schema in a single pass, matching columns by each file's header.

    ``header_names`` maps schema column names to header names where the two differ. A value is
    null if its file lacks the field or it cannot be parsed. Each row includes ``file_name``.
    """
    schema = to_struct_type(schema)
    expected_names = [
        header_name(lit((header_names or {}).get(name, name))) for name in schema.names
    ]
    positions = array(
        *(array_position("_names", name).cast("int") for name in expected_names)
    )
    layouts_df = materialize(
        _header_names(lines_df).select("file_name", positions.alias("_places"))
    )
    field_positions = [col("_places")[index] for index in range(len(schema))]
    records_df = read_by_position(
        lines_df.join(layouts_df, "file_name", "left"), schema, field_positions
    )
    return records_df.drop("line_no")


def _header_names(lines_df: DataFrame) -> DataFrame:
    names = transform(csv_fields(col("raw_line")), header_name)
    return csv_header_lines(lines_df).select("file_name", names.alias("_names"))
