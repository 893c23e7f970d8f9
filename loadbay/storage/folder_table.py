"""A directory-based table with appends and partial overwrites that are safe to retry."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from os import PathLike
from posixpath import dirname
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from loadbay.connections.file_formats import export_options, prepare_export, read_export
from loadbay.errors import LoadError
from loadbay.frames import Schema, ObservedMetrics, create_empty_df
from loadbay.functions.columns import quoted
from loadbay.functions.widening import widen_to_schema, find_wider_type
from loadbay.storage.layout import (
    cluster_files,
    rebalance_partitions,
    parse_partition_value,
)
from loadbay.storage.location import Location
from loadbay.storage.retention import own_files

# Moves run in parallel because each one is a slow request on an object store.
MOVES_AT_ONCE = 32
MOVES_PER_THREAD = 16
LOADS_PER_COMPACTION = 16
SMALL_FILE_BYTES = 8 * 1024 * 1024
FILES_PER_COMPACTION = 1000
# Parquet readers take a directory's schema from this file if it exists.
SCHEMA_FILE = "_common_metadata"

Move = tuple[Location, Location]


class FolderTable:
    """A single-writer table of files, optionally partitioned by ``folder_by``.

    Spark writes new rows to a hidden staging directory. A manifest then records which entries
    they replace, and only then are the files moved into place. A load that fails before writing
    the manifest changes nothing; one that fails afterwards is completed by the next ``open``, and
    reads raise an error until then. Between loads, the directory can be read by any tool that
    skips names starting with an underscore, as Spark does.

    Replaced files are archived under ``_replaced``. If ``keep_replaced`` is set, those written by
    the current application are deleted once that many later loads have replaced files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | PathLike,
        folder_by: str | None = None,
        *,
        file_type: str = "parquet",
        keep_replaced: int | None = None,
        compression: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder_by = folder_by
        self.root = Location(spark, path)
        self._file_type = file_type
        self._keep_replaced = keep_replaced
        self._compression = compression
        self._loads = self.root / "_loads"

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str | PathLike,
        folder_by: str | None = None,
        **kwargs,
    ) -> FolderTable:
        """Open the table for writing, completing any interrupted commit."""
        table = cls(spark, path, folder_by, **kwargs)
        for pending_file in (table._loads / "pending").entries():
            table._publish(pending_file)
        return table

    def exists(self) -> bool:
        return self._description_file.exists() or bool(self.root.entries())

    def has_load(self, load_id: str) -> bool:
        return self._done_record(load_id).exists()

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata that earlier loads committed with their rows."""
        return self._description().get("notes", {})

    def schema(self) -> StructType:
        schema_json = self._description().get("schema")
        if schema_json:
            return StructType.fromJson(schema_json)
        return read_export(
            self.spark.read, self.root.uri, self._file_type, None, {}
        ).schema

    def read(self, default_schema: Schema | None = None) -> DataFrame:
        """Read the current rows. Consume the result before the next load replaces its files."""
        if (self._loads / "pending").entries():
            raise LoadError(
                f"a load into {self.root} is unfinished; wait, or run it again"
            )
        if default_schema is not None and not self.exists():
            return create_empty_df(self.spark, default_schema)
        return self._read([self.root])

    def read_folders(self, partition_values: Collection[str]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        return self._read(self._folders(partition_values))

    def read_files(self, paths: Collection[str]) -> DataFrame:
        """Read the given files, identified by their ``_metadata.file_path`` values."""
        return self._read([self.root / self._name_within(path) for path in paths])

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows added by one load. The table must be unpartitioned and append-only."""
        added_files = json.loads(self._done_record(load_id).read_text())["added"]
        return self._read([self.root / name for name in added_files])

    def append(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        notes: Mapping[str, Any] | None = None,
        *,
        cluster_by: Sequence[str] = (),
        evolve: bool = False,
    ) -> int:
        """Append rows and return the row count. ``notes`` are committed atomically with the rows.

        ``cluster_by`` gives each new file its own range of those columns. ``evolve`` allows new
        columns and type widening; existing Parquet files are upcast on read, not rewritten.
        """
        aligned_df = self.fitted(rows, evolve)
        return self._load(
            aligned_df, [], load_id, notes, cluster_by, states_schema=evolve
        )

    def replace(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> int:
        """Overwrite the whole table with ``rows``, which may be derived from the table itself."""
        names = [entry.name for entry in self.root.entries()]
        if not all(
            "=" in name or name.endswith(f".{self._file_type}") for name in names
        ):
            format_name = self._file_type.capitalize()
            raise LoadError(
                f"{self.root} holds more than a {format_name} table, and is not replaced"
            )
        return self._load(rows, names, load_id, notes)

    def replace_folders(
        self,
        partition_values: Collection[str],
        rows: DataFrame,
        load_id: str | None = None,
    ) -> int:
        """Overwrite the given partitions with ``rows``, leaving all other files untouched."""
        names = [
            partition_dir.name for partition_dir in self._folders(partition_values)
        ]
        return self._load(self.fitted(rows), names, load_id)

    def replace_files(
        self, paths: Collection[str], rows: DataFrame, cluster_by: Sequence[str] = ()
    ) -> int:
        """Replace the given files, identified as in ``read_files``, with ``rows``."""
        names = list(map(self._name_within, paths))
        return self._load(self.fitted(rows), names, None, cluster_by=cluster_by)

    def compact_if_due(self, cluster_by: Sequence[str]) -> None:
        """Compact small files every few loads so that they do not accumulate."""
        load_count = self._description().get("loads", 0)
        if load_count < self.notes().get("compacted_at", 0) + LOADS_PER_COMPACTION:
            return
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="part-*"
        )
        small_files_df = reader.load(self.root.uri, "binaryFile").filter(
            col("length") < SMALL_FILE_BYTES
        )
        paths = [
            path
            for (path,) in small_files_df.select("_metadata.file_path").take(
                FILES_PER_COMPACTION
            )
        ]
        files_per_partition = Counter(map(dirname, paths))
        if paths := [path for path in paths if files_per_partition[dirname(path)] > 1]:
            names = list(map(self._name_within, paths))
            self._load(
                self.read_files(paths),
                names,
                None,
                {"compacted_at": load_count},
                cluster_by,
            )

    def fitted(self, rows: DataFrame, evolve: bool = False) -> DataFrame:
        """Align ``rows`` with the table schema, raising on a schema or partitioning mismatch."""
        if not self.exists():
            return rows
        for entry in self.root.entries()[:1]:
            if (
                entry.name.partition("=")[0] if "=" in entry.name else None
            ) != self.folder_by:
                raise LoadError(f"{self.root} is divided into folders in another way")
        table_schema = self.schema()
        if evolve:
            return widen_to_schema(rows, find_wider_type(table_schema, rows.schema))
        mismatches = {(f.name, f.dataType.simpleString()) for f in table_schema} ^ set(
            rows.dtypes
        )
        if mismatches:
            names = ", ".join(sorted({name for name, _ in mismatches}))
            raise LoadError(f"the rows differ from {self.root} in the columns {names}")
        return rows.select(*map(quoted, table_schema.names))

    def _name_within(self, file_path: str) -> str:
        depth = 2 if self.folder_by else 1
        return unquote("/".join(file_path.split("/")[-depth:]))

    def _folders(self, partition_values: Collection[str]) -> list[Location]:
        return [
            entry
            for entry in self.root.entries()
            if parse_partition_value(entry.name) in partition_values
        ]

    def _read(self, locations: list[Location]) -> DataFrame:
        schema = self.schema()
        if not locations:
            return create_empty_df(self.spark, schema)
        paths = list(map(str, locations))
        options = {"basePath": self.root.uri}
        partition_depth = 1 if self.folder_by else 0
        return read_export(
            self.spark.read, paths, self._file_type, schema, options, partition_depth
        )

    def _done_record(self, load_id: str) -> Location:
        return self._loads / "done" / f"{load_id}.json"

    @property
    def _description_file(self) -> Location:
        return self._loads / "table.json"

    def _description(self) -> dict[str, Any]:
        metadata_file = self._description_file
        return json.loads(metadata_file.read_text()) if metadata_file.exists() else {}

    def _load(
        self,
        rows: DataFrame,
        replaced: list[str],
        load_id: str | None,
        notes: Mapping[str, Any] | None = None,
        cluster_by: Sequence[str] = (),
        states_schema: bool = False,
    ) -> int:
        attempt = uuid.uuid4().hex
        staging_dir = self._loads / "staging" / attempt
        row_count = self._write(rows, staging_dir, cluster_by)
        if (states_schema and self.exists()) or (self.root / SCHEMA_FILE).exists():
            create_empty_df(self.spark, rows.schema).write.parquet(
                (staging_dir / "_schema").uri
            )

        previous_metadata = self._description()
        manifest = {
            "attempt": attempt,
            "added": [entry.name for entry in staging_dir.entries()],
            "replaced": replaced,
            "table": {
                "schema": rows.schema.jsonValue(),
                "notes": previous_metadata.get("notes", {}) | dict(notes or {}),
                "loads": previous_metadata.get("loads", 0) + 1,
            },
        }
        temp_file = staging_dir / "_record.json"
        temp_file.write_text(json.dumps(manifest))
        pending_file = (
            self._loads / "pending"
        ).make_folder() / f"{load_id or attempt}.json"
        temp_file.move_to(pending_file)
        if self._keep_replaced is None:
            self._publish(pending_file)
        else:
            tracker = own_files(self.spark.sparkContext.applicationId, self.root.uri)
            tracker.note_written(staging_dir.data_files())
            self._publish(pending_file)
            if replaced:
                tracker.note_replaced(
                    self._replaced_by(attempt).data_files(), self._keep_replaced
                )
        return row_count

    def _write(
        self, rows: DataFrame, staging_dir: Location, cluster_by: Sequence[str]
    ) -> int:
        partition_cols = [self.folder_by] if self.folder_by else []
        rows = prepare_export(rows, self._file_type)
        if cluster_by:
            rows = cluster_files(rows, partition_cols, cluster_by)
        else:
            rows = rebalance_partitions(rows, partition_cols)
        metrics = ObservedMetrics()
        options = export_options(
            self._file_type, len(rows.columns) - len(partition_cols)
        )
        if self._compression:
            options["compression"] = self._compression
        writer = metrics.watch(rows, rows=count("*")).write.options(**options)
        writer.partitionBy(*partition_cols).save(staging_dir.uri, self._file_type)
        return metrics["rows"]

    def _replaced_by(self, attempt: str) -> Location:
        return self.root / "_replaced" / attempt

    def _publish(self, pending_file: Location) -> None:
        """Commit the load described by a pending manifest. Every step is idempotent."""
        manifest = json.loads(pending_file.read_text())
        archive_dir = self._replaced_by(manifest["attempt"])
        if manifest["replaced"]:
            archive_dir.make_folder()
        archived = {unquote(entry.name) for entry in archive_dir.entries()}

        def archive_entries(names: Iterable[str]) -> None:
            _move_all(
                [
                    (self.root / n, archive_dir / quote(n, safe="="))
                    for n in set(names) - archived
                ]
            )

        archive_entries(manifest["replaced"])
        _move_all(
            list(_plan_moves(self.root, self._loads / "staging" / manifest["attempt"]))
        )
        affected_dirs = {
            name.partition("/")[0] for name in manifest["replaced"] if "/" in name
        }
        archive_entries(
            dir_name
            for dir_name in affected_dirs
            if not (self.root / dir_name).entries()
        )
        for schema_file in (
            self._loads / "staging" / manifest["attempt"] / "_schema"
        ).entries():
            (self.root / SCHEMA_FILE).write_bytes(schema_file.read_bytes())
        self._description_file.write_text(json.dumps(manifest["table"]))
        pending_file.move_to((self._loads / "done").make_folder() / pending_file.name)


def _plan_moves(destination: Location, source: Location) -> Iterator[Move]:
    """Yield the moves that merge two directories, moving new subdirectories as a whole."""
    existing_names = {entry.name for entry in destination.entries()}
    for entry in source.entries():
        if entry.name in existing_names and entry.is_folder():
            yield from _plan_moves(destination / entry.name, entry)
        else:
            yield entry, destination / entry.name


def _move_all(moves: list[Move]) -> None:
    with ThreadPoolExecutor(
        min(MOVES_AT_ONCE, 1 + len(moves) // MOVES_PER_THREAD)
    ) as pool:
        for future in [
            pool.submit(source.move_to, destination) for source, destination in moves
        ]:
            future.result()
