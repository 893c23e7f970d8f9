"""Build sources from their config sections."""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import ParseException
from pyspark.sql.types import DataType, StructType

from loadbay.connections import (
    FILE_SYSTEM,
    MONGODB,
    SOURCE_FILE_TYPES,
    SOURCE_CONNECTION_TYPES,
)
from loadbay.connections.database import Database
from loadbay.connections.mongodb import Collection
from loadbay.operators.records import RecordLayout
from loadbay.settings import Settings
from loadbay.sources.base import Source
from loadbay.sources.databases import (
    CollectionSource,
    RangePartitioning,
    create_relational_source,
)
from loadbay.sources.files import (
    CheckedCsvFiles,
    CsvByHeader,
    CsvFiles,
    ExportedFiles,
    InspectedRecords,
    JsonLines,
    ValidatedRecords,
    SparkFiles,
)
from loadbay.sources.queries import QuerySource

DIALECTS = ("strict", "export", "spark")

_LINE_PARSING_OPTIONS = {"charset", "encoding", "header", "multiline", "quote"}


def source_from_settings(settings: Settings) -> Source:
    connection_type = settings.choice("connectionType", SOURCE_CONNECTION_TYPES)
    if connection_type == FILE_SYSTEM:
        return (
            _query_source(settings) if "query" in settings else _file_source(settings)
        )
    if connection_type == MONGODB:
        return CollectionSource(Collection.from_settings(settings), _schema(settings))
    database = Database.from_settings(settings, connection_type)
    if "query" in settings:
        relation = f"(\n{_query(settings)}\n) source_query"
    else:
        relation = database.table(settings.text("tableName"))
    return create_relational_source(
        database, relation, RangePartitioning.from_settings(settings)
    )


def screened_source_from_settings(settings: Settings) -> ValidatedRecords:
    """Build a source whose malformed records go to a ``quarantine`` or an ``errorReport``."""
    settings.choice("connectionType", [FILE_SYSTEM])
    settings.choice("dialect", ["strict"], "strict")
    file_args = _file_settings(settings)
    record_type = _record_type(settings)
    if record_type == "parquet" or file_args["schema"] is None:
        raise settings.error(
            "a quarantine or errorReport needs CSV or JSON records and a schema"
        )
    report_only = "errorReport" in settings
    if report_only and (record_type != "csv" or "quarantine" in settings):
        raise settings.error("an errorReport needs CSV records and no quarantine")
    layout = _layout(settings)
    if record_type == "csv":
        layout = replace(
            layout,
            by_header=settings.flag("byHeader", False),
            keeps_empty_text=settings.flag("keepEmptyText", False),
        )
    multi_line = file_args["file_type"] == "csv" and settings.flag("multiLine", False)
    source_cls = InspectedRecords if report_only else ValidatedRecords
    return source_cls(
        **file_args, layout=layout, record_type=record_type, multi_line=multi_line
    )


def read_type(settings: Settings, key: str) -> DataType:
    """Parse the Spark DDL string at ``key`` into a data type or schema."""
    try:
        return DataType.fromDDL(settings.text(key))
    except ParseException:
        raise settings.error(f"{key} is not in Spark's notation for types") from None


def _file_source(settings: Settings) -> Source:
    file_args = _file_settings(settings)
    record_type = _record_type(settings)
    dialect = settings.choice("dialect", DIALECTS, "strict")
    if (
        dialect == "strict"
        and record_type == "json"
        and file_args["schema"] is not None
    ):
        return JsonLines(**file_args, layout=_layout(settings))
    if settings.flag("byHeader", False):
        if (dialect, record_type) != ("strict", "csv") or file_args["schema"] is None:
            raise settings.error("byHeader needs strict CSV records and a schema")
        return CsvByHeader(**file_args, header_names=settings.mapping("headerNames"))
    if record_type != file_args["file_type"]:
        raise settings.error(
            "recordType needs a schema and, for CSV, byHeader or a quarantine"
        )
    if dialect == "strict" and record_type == "csv":
        is_line_based = not _LINE_PARSING_OPTIONS & set(
            map(str.lower, file_args["options"])
        )
        check_lines = is_line_based and settings.flag("checkLines", True)
        return CheckedCsvFiles(**file_args) if check_lines else CsvFiles(**file_args)
    return (
        ExportedFiles(**file_args) if dialect == "export" else SparkFiles(**file_args)
    )


def _query_source(settings: Settings) -> Source:
    inputs = settings.section("inputs")
    if not inputs.keys():
        raise settings.error("inputs must name at least one source")
    sources = {
        name: source_from_settings(inputs.section(name)) for name in inputs.keys()
    }
    return QuerySource(_query(settings), sources)


def _file_settings(settings: Settings) -> dict:
    return {
        "path": settings.text("filePath"),
        "file_type": settings.choice("fileType", SOURCE_FILE_TYPES),
        "schema": _schema(settings),
        "options": settings.mapping("options"),
    }


def _record_type(settings: Settings) -> str:
    file_type = settings.choice("fileType", SOURCE_FILE_TYPES)
    return settings.choice("recordType", ("csv", "json"), file_type)


def _layout(settings: Settings) -> RecordLayout:
    return RecordLayout(
        schema=_schema(settings),
        json_paths=settings.mapping("jsonPaths"),
        checked_fields=settings.texts("checkedFields", ()),
        file_name_column=settings.text("fileNameColumn", None),
    )


def _schema(settings: Settings) -> StructType | None:
    if "schema" not in settings:
        return None
    schema = read_type(settings, "schema")
    if not isinstance(schema, StructType):
        raise settings.error("schema must list columns and their types")
    return schema


def _query(settings: Settings) -> str:
    return settings.text("query").strip().rstrip(";")
