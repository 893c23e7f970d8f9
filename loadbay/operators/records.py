"""Parse CSV and JSON lines against a schema and identify malformed records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    nullif,
    nvl2,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from loadbay.errors import ConfigError
from loadbay.frames import ObservedMetrics, with_column_computed_once
from loadbay.functions.columns import first_matching_label
from loadbay.functions.csv_text import csv_fields, csv_values, header_name
from loadbay.functions.json_text import (
    is_json_value_present,
    get_json_member,
    cast_json_value,
    with_json_object,
)
from loadbay.functions.values import parse_value
from loadbay.operators.lines import csv_header_lines, csv_record_lines, non_blank_lines
from loadbay.storage import materialize

TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"
NOT_OBJECT = "not_object"
BAD_VALUE = "bad_value"
REASONS = (TOO_FEW_FIELDS, TOO_MANY_FIELDS, NOT_OBJECT, BAD_VALUE)

QUARANTINE_SCHEMA = (
    "file_name string, line_no bigint, reason string, bad_field string, raw_line string"
)


@dataclass(frozen=True)
class RecordLayout:
    """The expected schema and parsing options for an input line.

    ``json_paths`` gives the dotted path of each column that is not a top-level key of the same
    name. An unparseable value makes a record malformed only in ``checked_fields`` (default: all).
    ``file_name_column`` adds the source file name to each record. CSV fields are matched by
    position unless ``by_header`` is set. With ``keeps_empty_text``, a quoted empty field is read
    as an empty string rather than null.
    """

    schema: StructType
    json_paths: Mapping[str, str] = field(default_factory=dict)
    checked_fields: Sequence[str] = ()
    file_name_column: str | None = None
    by_header: bool = False
    keeps_empty_text: bool = False

    def __post_init__(self) -> None:
        unknown_fields = {*self.json_paths, *self.checked_fields} - set(
            self.schema.names
        )
        if unknown_fields:
            raise ConfigError(
                f"the schema lacks the fields {', '.join(sorted(unknown_fields))}"
            )

    def json_keys(self, name: str) -> list[str]:
        return self.json_paths[name].split(".") if name in self.json_paths else [name]


def screen_csv_records(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse CSV records into typed values, tagging malformed records with a reason."""
    split_df, raw_values, structure_error = _split_csv(lines, layout)
    is_present = {name: raw_value.isNotNull() for name, raw_value in raw_values.items()}
    return _validate_records(
        split_df, layout, _csv_values(layout, raw_values), is_present, structure_error
    )


def inspect_csv_records(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse each CSV record and list all its ``problems``. Unparseable values become null."""

    def build_problem(problem_type: Column, name: str | None) -> Column:
        problem = struct(
            problem_type.alias("problem"), lit(name).cast("string").alias("field_name")
        )
        return when(problem_type.isNotNull(), problem)

    split_df, raw_values, structure_error = _split_csv(lines, layout)
    parse_errors = (
        build_problem(
            when(raw_value.isNotNull() & col("record")[name].isNull(), BAD_VALUE), name
        )
        for name, raw_value in raw_values.items()
    )
    problems = array_compact(
        array(build_problem(structure_error, None), *parse_errors)
    ).alias("problems")
    parsed_df = split_df.withColumn(
        "record",
        struct(*_csv_values(layout, raw_values), *_source_file_columns(layout)),
    )
    return parsed_df.select("file_name", "line_no", problems, "record")


def summarize_problems_per_file(inspected_df: DataFrame) -> DataFrame:
    """Return the record count and first line number for each file, problem and field."""
    return (
        inspected_df.select("file_name", "line_no", inline("problems"))
        .groupBy("file_name", "problem", "field_name")
        .agg(count("*").alias("record_count"), F.min("line_no").alias("first_line_no"))
    )


def read_quarantined(quarantine_df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Reparse quarantined CSV records with the given layout, usually a more lenient one."""
    split_df, raw_values, _ = _fields_by_name(quarantine_df, layout)
    return split_df.select(*_csv_values(layout, raw_values))


def screen_json_records(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse JSON lines into typed values by key, tagging malformed records with a reason."""
    parsed_df = with_json_object(non_blank_lines(lines), "_document", col("raw_line"))
    structure_error = when(col("_document").isNull(), NOT_OBJECT)
    is_present = {
        name: is_json_value_present(_member_column(layout, name))
        for name in layout.schema.names
    }
    return _validate_records(
        _with_members(parsed_df, layout),
        layout,
        _json_values(layout),
        is_present,
        structure_error,
    )


def get_well_formed_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("reason").isNull()).select("record.*")


def get_malformed_records(validated_df: DataFrame) -> DataFrame:
    """Return the malformed records with their raw text, in ``QUARANTINE_SCHEMA``.

    Records parsed by header also include their file's ``header``.
    """
    return validated_df.filter(col("reason").isNotNull()).drop("record")


def reason_counts() -> dict[str, Column]:
    """Return aggregate expressions that count malformed records by reason."""
    return {reason: count_if(col("reason") == reason) for reason in REASONS}


def read_json_objects(
    lines: DataFrame, layout: RecordLayout, metrics: ObservedMetrics
) -> DataFrame:
    """Parse each line holding a JSON object into a row. Values that cannot be cast become null.

    Other non-blank lines are dropped and counted in ``metrics`` as ``not_object``.
    """
    parsed_df = with_json_object(non_blank_lines(lines), "_document", col("raw_line"))
    is_object = col("_document").isNotNull()
    objects_df = metrics.watch(parsed_df, not_object=count_if(~is_object)).filter(
        is_object
    )
    return _with_members(objects_df, layout).select(
        *_json_values(layout), *_source_file_columns(layout)
    )


def _split_csv(
    lines: DataFrame, layout: RecordLayout
) -> tuple[DataFrame, dict[str, Column], Column]:
    records_df = csv_record_lines(lines)
    if layout.by_header:
        headers_df = csv_header_lines(lines).select(
            "file_name", col("raw_line").alias("header")
        )
        records_df = records_df.join(materialize(headers_df), "file_name", "left")
    return _fields_by_name(records_df, layout)


def _fields_by_name(
    records_df: DataFrame, layout: RecordLayout
) -> tuple[DataFrame, dict[str, Column], Column]:
    """Return the tokenized records, the raw values by column name, and any field count error."""
    col_names = layout.schema.names
    indices, expected_count = [lit(i) for i in range(len(col_names))], lit(
        len(col_names)
    )
    if layout.by_header:
        header = transform(csv_fields(col("header")), header_name)
        records_df = records_df.withColumn("_names", header)
        positions = (
            array_position("_names", header_name(lit(name))) for name in col_names
        )
        indices, expected_count = [pos.cast("int") - 1 for pos in positions], size(
            "_names"
        )
    fields = (csv_values if layout.keeps_empty_text else csv_fields)(col("raw_line"))
    raw_values = {
        name: get("_fields", index) for name, index in zip(col_names, indices)
    }
    if not layout.keeps_empty_text:
        raw_values = {
            name: nullif(raw_value, lit("")) for name, raw_value in raw_values.items()
        }
    count_diff = size("_fields") - expected_count
    structure_error = first_matching_label(
        [(count_diff < 0, TOO_FEW_FIELDS), (count_diff > 0, TOO_MANY_FIELDS)]
    )
    return (
        with_column_computed_once(records_df, "_fields", fields),
        raw_values,
        structure_error,
    )


def _csv_values(layout: RecordLayout, raw_values: Mapping[str, Column]) -> list[Column]:
    return [
        parse_value(raw_values[f.name], f.dataType).alias(f.name) for f in layout.schema
    ]


def _with_members(parsed_df: DataFrame, layout: RecordLayout) -> DataFrame:
    return parsed_df.withColumns(
        {
            f"_member_{i}": get_json_member(col("_document"), layout.json_keys(name))
            for i, name in enumerate(layout.schema.names)
        }
    )


def _member_column(layout: RecordLayout, name: str) -> Column:
    return col(f"_member_{layout.schema.names.index(name)}")


def _json_values(layout: RecordLayout) -> list[Column]:
    return [
        cast_json_value(_member_column(layout, f.name), f.dataType).alias(f.name)
        for f in layout.schema
    ]


def _source_file_columns(layout: RecordLayout) -> list[Column]:
    return (
        [col("file_name").alias(layout.file_name_column)]
        if layout.file_name_column
        else []
    )


def _validate_records(
    lines: DataFrame,
    layout: RecordLayout,
    values: Sequence[Column],
    is_present: Mapping[str, Column],
    structure_error: Column,
) -> DataFrame:
    first_invalid_field = first_matching_label(
        (is_present[name] & col("record")[name].isNull(), name)
        for name in layout.checked_fields or layout.schema.names
    )
    header_cols = ["header"] if layout.by_header else []
    return (
        lines.withColumns(
            {
                "record": struct(*values, *_source_file_columns(layout)),
                "reason": structure_error,
            }
        )
        .withColumn("bad_field", when(col("reason").isNull(), first_invalid_field))
        .withColumn("reason", nvl2("bad_field", lit(BAD_VALUE), "reason"))
        .withColumn("raw_line", when(col("reason").isNotNull(), col("raw_line")))
        .select(
            "file_name",
            "line_no",
            "reason",
            "bad_field",
            "raw_line",
            *header_cols,
            "record",
        )
    )
