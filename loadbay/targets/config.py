"""Build a target from its config section."""

from __future__ import annotations

from loadbay.connections import (
    CLOUD_POSTGRESQL,
    FILE_SYSTEM,
    MONGODB,
    SOURCE_FILE_TYPES,
    TARGET_CONNECTION_TYPES,
)
from loadbay.connections.database import Database
from loadbay.connections.mongodb import Collection
from loadbay.settings import Settings
from loadbay.sources.databases import RangePartitioning
from loadbay.targets import folders
from loadbay.targets.base import Target
from loadbay.targets.databases import (
    DEFAULT_CONNECTIONS,
    StandInTableTarget,
    TableTarget,
)
from loadbay.targets.documents import CollectionTarget
from loadbay.targets.files import FileTarget

FILE_MODES = (
    "create",
    "append",
    "replace",
    "incremental",
    "appendNew",
    "upsert",
    "changes",
)

# Spark accepts these as format names, but they do not write files.
_NON_FILE_FORMATS = ("console", "jdbc", "kafka", "memory", "mongodb", "noop")


def target_from_settings(settings: Settings) -> Target:
    """Build a target. The default mode is create for files, replace for cloud tables, else append."""
    connection_type = settings.choice("connectionType", TARGET_CONNECTION_TYPES)
    if connection_type == FILE_SYSTEM:
        mode = settings.choice("mode", FILE_MODES, "create")
        return (
            _build_file_target(settings)
            if mode == "create"
            else _build_folder_target(settings, mode)
        )
    if connection_type == MONGODB:
        settings.choice("mode", ["append"], "append")
        return CollectionTarget(Collection.from_settings(settings))
    is_cloud = connection_type == CLOUD_POSTGRESQL
    mode = settings.choice(
        "mode", ("append", "replace"), "replace" if is_cloud else "append"
    )
    database = Database.from_settings(settings, connection_type)
    return (StandInTableTarget if database.stand_in_folder else TableTarget)(
        database=database,
        table=settings.text("tableName"),
        replace=mode == "replace",
        staged=mode == "replace" or settings.flag("staged", True),
        create_schema=settings.flag("createSchema", is_cloud),
        connections=settings.whole("maxConnections", DEFAULT_CONNECTIONS, minimum=1),
        nested_as_json=settings.flag("nestedAsJson", True),
        indexes=settings.texts("indexes", ()),
        read_ranges=RangePartitioning.from_settings(settings),
    )


def _build_file_target(settings: Settings) -> Target:
    file_type = settings.text("fileType").lower()
    if file_type in _NON_FILE_FORMATS:
        raise settings.error(f"{file_type} is no file format")
    partition_by = settings.texts("partitionBy", ())
    single_file = settings.flag("singleFile", file_type == "csv" and not partition_by)
    if single_file and partition_by:
        raise settings.error("singleFile and partitionBy exclude each other")
    return FileTarget(
        path=settings.text("filePath"),
        file_type=file_type,
        single_file=single_file,
        partition_by=partition_by,
        nested_as_json=settings.flag("nestedAsJson", True),
        options=settings.mapping("options"),
        spreads_text=settings.flag("spread", True),
    )


def _build_folder_target(settings: Settings, mode: str) -> Target:
    evolve_schema = mode == "append" and settings.flag("evolveSchema", False)
    supports_text = mode in ("append", "replace") and not evolve_schema
    file_type = settings.choice(
        "fileType", SOURCE_FILE_TYPES if supports_text else ["parquet"]
    )
    partition_column, *extra_columns = settings.texts("partitionBy", (None,))
    if extra_columns:
        raise settings.error(f"mode {mode} takes one column in partitionBy")
    common_args = {
        "path": settings.text("filePath"),
        "file_type": file_type,
        "folder_by": partition_column,
        "keep_replaced": settings.whole("keepReplaced", None),
    }
    if mode == "append":
        return folders.AppendTarget(**common_args, evolve=evolve_schema)
    if mode == "replace":
        return folders.ReplaceTarget(**common_args)
    if mode == "incremental":
        return folders.IncrementalTarget(
            **common_args,
            position=settings.text("positionColumn"),
            run_column=settings.text("runColumn", None),
        )
    if mode == "changes":
        run_column = settings.text("runColumn", "extract_no")
        return folders.ChangeCaptureTarget(
            **common_args, key=settings.texts("key"), run_column=run_column
        )
    if mode == "appendNew":
        return folders.AppendNewKeysTarget(
            **common_args,
            key=settings.texts("key"),
            version=settings.texts("version", ()),
        )
    return folders.UpsertTarget(
        **common_args,
        key=settings.texts("key"),
        version=settings.texts("version"),
        deleted_when=settings.text("deletedWhen", None),
    )
