"""File sources: a file, directory or glob at any URI that Spark can read."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv, lit, struct
from pyspark.sql.types import StringType, StructField, StructType

from loadbay.connections.file_formats import CSV_DIALECT_OPTIONS, Reader, read_export
from loadbay.errors import ConfigError
from loadbay.frames import ObservedMetrics, spread
from loadbay.operators import records
from loadbay.operators.csv_layouts import (
    read_by_header,
    cast_to_schema_with_metrics,
    with_inferred_types,
)
from loadbay.operators.lines import (
    LINE_SCHEMA,
    count_odd_lines,
    is_only_controls,
    number_lines,
    number_records,
    scan_lines,
)
from loadbay.operators.records import RecordLayout
from loadbay.sources.base import Source


@dataclass(frozen=True, kw_only=True)
class FileSource(Source):
    path: str
    file_type: str
    schema: StructType | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def scan(self, spark: SparkSession) -> DataFrame:
        return self._scan(spark.read)

    def scan_arrivals(self, spark: SparkSession) -> DataFrame:
        if self.schema is None:
            raise ConfigError("a source needs a schema to be read as a stream")
        return self._scan(spark.readStream)

    @abstractmethod
    def _scan(self, reader: Reader) -> DataFrame:
        """Scan the files with a batch or streaming reader."""


class SparkFiles(FileSource):
    """Files read with Spark's defaults. CSV uses a header and Spark's schema inference."""

    @property
    def is_cheap_to_reread(self) -> bool:
        return self.file_type == "parquet"

    def _scan(self, reader: Reader) -> DataFrame:
        defaults = (
            {"header": "true", "inferSchema": "true"} if self.file_type == "csv" else {}
        )
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return (
            reader.format(self.file_type)
            .options(**{**defaults, **self.options})
            .load(self.path)
        )


class ExportedFiles(FileSource):
    """Files in the lossless export format written by file targets."""

    def _scan(self, reader: Reader) -> DataFrame:
        return read_export(reader, self.path, self.file_type, self.schema, self.options)


@dataclass(frozen=True, kw_only=True)
class CsvFiles(FileSource):
    """CSV files with a header and one record per line, read with a declared or inferred schema.

    Fields are matched by position. Missing, empty and unparseable fields become null, and extra
    fields are dropped. Parse failures are counted.
    """

    needed: Sequence[str] = ("*",)

    def needed_for(self, columns: Sequence[str]) -> CsvFiles:
        return replace(self, needed=columns)

    def _scan(self, reader: Reader) -> DataFrame:
        if self.schema is not None:
            string_fields = [
                StructField(name, StringType()) for name in self.schema.names
            ]
            reader = reader.schema(StructType(string_fields))
        return reader.options(**{**CSV_DIALECT_OPTIONS, **self.options}).csv(self.path)

    def decode(self, raw_df: DataFrame, metrics: ObservedMetrics) -> DataFrame:
        if self.schema is None:
            return with_inferred_types(raw_df, self.needed)
        return cast_to_schema_with_metrics(raw_df, self.schema, metrics)


class CheckedCsvFiles(CsvFiles):
    """CSV files with a quick check of the raw lines for issues Spark's CSV reader doesn't report.

    The check counts lines with an unclosed quote, which indicate split records, and mismatched
    headers. It also recovers tab-only records, which Spark skips as blank lines.
    """

    def _scan(self, reader: Reader) -> DataFrame:
        lines_df = scan_lines(reader.options(**self.options), self.path)
        tagged_df = lines_df.select(
            lit(True).alias("_is_line"), struct("*").alias("_line")
        )
        csv_df = super()._scan(reader).withColumn("_is_line", lit(False))
        return csv_df.unionByName(tagged_df, allowMissingColumns=True)

    def decode(self, raw_df: DataFrame, metrics: ObservedMetrics) -> DataFrame:
        lines_df = raw_df.filter("_is_line").select("_line.*")
        csv_df = raw_df.filter("NOT _is_line").drop("_is_line", "_line")
        counts = count_odd_lines(
            lines_df, self.options.get("sep", self.options.get("delimiter", ","))
        )
        metrics.note(
            open_quote=counts["open_quote"], other_header=max(counts["headers"] - 1, 0)
        )
        if counts["only_controls"]:
            line = col("raw_line")
            fields = from_csv(
                line, csv_df.schema.toDDL(), {**CSV_DIALECT_OPTIONS, **self.options}
            )
            skipped_df = lines_df.filter(is_only_controls(line)).select(
                fields.alias("fields")
            )
            csv_df = csv_df.union(skipped_df.select("fields.*"))
        return super().decode(csv_df, metrics)


@dataclass(frozen=True, kw_only=True)
class LineSource(FileSource):
    """Line-delimited records from text files or a Parquet landing table of raw lines."""

    @property
    def is_line_table(self) -> bool:
        return self.file_type == "parquet"

    def _scan(self, reader: Reader) -> DataFrame:
        reader = reader.options(**self.options)
        if self.is_line_table:
            return reader.schema(LINE_SCHEMA).parquet(self.path)
        return scan_lines(reader, self.path)

    def _numbered(self, raw_df: DataFrame) -> DataFrame:
        return spread(raw_df) if self.is_line_table else number_lines(raw_df)


@dataclass(frozen=True, kw_only=True)
class CsvByHeader(LineSource):
    """CSV files with varying columns, each mapped to the declared schema by its own header."""

    header_names: Mapping[str, str]

    def decode(self, raw_df: DataFrame, metrics: ObservedMetrics) -> DataFrame:
        return read_by_header(self._numbered(raw_df), self.schema, self.header_names)


@dataclass(frozen=True, kw_only=True)
class JsonLines(LineSource):
    """JSON Lines with a declared schema. Lines that aren't JSON objects are counted and dropped."""

    layout: RecordLayout

    def decode(self, raw_df: DataFrame, metrics: ObservedMetrics) -> DataFrame:
        lines_df = spread(raw_df) if self.is_line_table else raw_df
        return records.read_json_objects(lines_df, self.layout, metrics)


@dataclass(frozen=True, kw_only=True)
class ValidatedRecords(LineSource):
    """CSV or JSON records, with an error reason attached to each malformed record."""

    layout: RecordLayout
    record_type: str
    multi_line: bool = False

    def decode(self, raw_df: DataFrame, metrics: ObservedMetrics) -> DataFrame:
        is_csv = self.record_type == "csv"
        validate = records.screen_csv_records if is_csv else records.screen_json_records
        return validate(self._numbered(raw_df), self.layout)

    def loadable(self, validated_df: DataFrame) -> DataFrame:
        return records.get_well_formed_records(validated_df)

    def faults(self, validated_df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return the error rows to store and the aggregates over them for the load report."""
        return records.get_malformed_records(validated_df), records.reason_counts()

    def _scan(self, reader: Reader) -> DataFrame:
        return super()._scan(
            reader.option("lineSep", "\n") if self.multi_line else reader
        )

    def _numbered(self, raw_df: DataFrame) -> DataFrame:
        return number_records(raw_df) if self.multi_line else super()._numbered(raw_df)


class InspectedRecords(ValidatedRecords):
    """CSV records that are loaded even if malformed, with format errors summarized per file."""

    def decode(self, raw_df: DataFrame, metrics: ObservedMetrics) -> DataFrame:
        return records.inspect_csv_records(self._numbered(raw_df), self.layout)

    def loadable(self, validated_df: DataFrame) -> DataFrame:
        return validated_df.select("record.*")

    def faults(self, validated_df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        return records.summarize_problems_per_file(validated_df), {
            "format_error": F.sum("record_count")
        }
