"""Targets backed by a directory of files that persists across loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadbay.frames import Schema
from loadbay.functions.columns import resolve_column_name, resolve_column_names
from loadbay.operators import merging
from loadbay.operators.snapshots import append_changes
from loadbay.storage import FolderTable
from loadbay.targets.base import Target


@dataclass(frozen=True, kw_only=True)
class FolderTarget(Target):
    path: str
    file_type: str = "parquet"
    folder_by: str | None = None
    keep_replaced: int | None = None

    def check_fits(self, df: DataFrame) -> None:
        self._open(df)

    def has_load(self, spark: SparkSession, load_id: str) -> bool:
        return FolderTable.open(spark, self.path).has_load(load_id)

    def read(self, spark: SparkSession, schema: Schema | None = None) -> DataFrame:
        return FolderTable(
            spark, self.path, self.folder_by, file_type=self.file_type
        ).read(schema)

    def _open(self, df: DataFrame) -> FolderTable:
        partition_col = self.folder_by and resolve_column_name(df, self.folder_by)
        options = {"file_type": self.file_type, "keep_replaced": self.keep_replaced}
        return FolderTable.open(df.sparkSession, self.path, partition_col, **options)


@dataclass(frozen=True, kw_only=True)
class AppendTarget(FolderTarget):
    """Appends all rows. ``evolve`` enables schema evolution: new columns and type widening."""

    takes_streams = True

    evolve: bool = False

    def check_fits(self, df: DataFrame) -> None:
        self._open(df).fitted(df, self.evolve)

    def write(self, df: DataFrame, load_id: str | None = None) -> dict[str, int]:
        return {"written": self._open(df).append(df, load_id, evolve=self.evolve)}


class ReplaceTarget(FolderTarget):
    def write(self, df: DataFrame, load_id: str | None = None) -> dict[str, int]:
        return {"written": self._open(df).replace(df, load_id)}


@dataclass(frozen=True, kw_only=True)
class IncrementalTarget(FolderTarget):
    """Appends the rows past the previous run's high-water mark."""

    narrows_source = True

    position: str
    run_column: str | None = None

    def check_fits(self, df: DataFrame) -> None:
        super().check_fits(df)
        resolve_column_name(df, self.position)

    def write(self, df: DataFrame, load_id: str | None = None) -> dict[str, int]:
        watermark_col = resolve_column_name(df, self.position)
        return merging.append_increment(
            self._open(df), df, watermark_col, self.run_column
        )


@dataclass(frozen=True, kw_only=True)
class KeyedTarget(FolderTarget):
    takes_streams = True

    key: Sequence[str]
    version: Sequence[str] = ()

    def check_fits(self, df: DataFrame) -> None:
        self._open(df).fitted(df)
        resolve_column_names(df, [*self.key, *self.version])


class AppendNewKeysTarget(KeyedTarget):
    """Appends one row for each key that is not yet in the target."""

    def write(self, df: DataFrame, load_id: str | None = None) -> dict[str, int]:
        key_cols = resolve_column_names(df, self.key)
        version_cols = resolve_column_names(df, self.version)
        return merging.append_new_keys(self._open(df), df, key_cols, version_cols)


@dataclass(frozen=True, kw_only=True)
class UpsertTarget(KeyedTarget):
    """Upserts rows, keeping the latest version of each key."""

    deleted_when: str | None = None

    def write(self, df: DataFrame, load_id: str | None = None) -> dict[str, int]:
        key_cols = resolve_column_names(df, self.key)
        version_cols = resolve_column_names(df, self.version)
        delete_condition = expr(self.deleted_when) if self.deleted_when else None
        return merging.upsert(
            self._open(df), df, key_cols, version_cols, delete_condition
        )


@dataclass(frozen=True, kw_only=True)
class ChangeCaptureTarget(FolderTarget):
    """Records the inserts, updates and deletes between successive full snapshots."""

    key: Sequence[str]
    run_column: str

    def check_fits(self, df: DataFrame) -> None:
        resolve_column_names(df, self.key)

    def write(self, df: DataFrame, load_id: str | None = None) -> dict[str, int]:
        key_cols = resolve_column_names(df, self.key)
        return append_changes(self._open(df), df, key_cols, self.run_column, load_id)
