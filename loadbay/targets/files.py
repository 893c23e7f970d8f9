"""Target that writes a new directory of files in any format Spark supports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import count

from loadbay.connections.file_formats import export_options, prepare_export, read_export
from loadbay.errors import ConfigError, LoadError
from loadbay.frames import (
    Schema,
    ObservedMetrics,
    to_struct_type,
    create_empty_df,
    spread,
)
from loadbay.functions.columns import resolve_column_names
from loadbay.storage import Location, scratch_folder
from loadbay.storage.layout import rebalance_partitions
from loadbay.targets.base import Target


@dataclass(frozen=True)
class FileTarget(Target):
    """Writes files to a path that must not exist yet. Existing data is never modified."""

    path: str
    file_type: str
    single_file: bool = False
    partition_by: Sequence[str] = ()
    nested_as_json: bool = True
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    spreads_text: bool = True

    def check_writable(self, spark: SparkSession, load_id: str | None = None) -> None:
        target_dir = Location(spark, self.path)
        if target_dir.exists() and (
            not self._is_claimed(target_dir, load_id) or target_dir.entries()
        ):
            raise LoadError(f"the target {self.path} already exists")

    def check_fits(self, df: DataFrame) -> None:
        spark = df.sparkSession
        with scratch_folder(spark, "trial").as_work_folder() as temp_dir:
            replace(self, path=(temp_dir / "files").uri).write(
                create_empty_df(spark, df.schema)
            )

    def has_load(self, spark: SparkSession, load_id: str) -> bool:
        target_dir = Location(spark, self.path)
        return (
            self._is_claimed(target_dir, load_id) and (target_dir / "_SUCCESS").exists()
        )

    def write(self, df: DataFrame, load_id: str | None = None) -> dict[str, int]:
        self.check_writable(df.sparkSession, load_id)
        partition_cols = resolve_column_names(df, self.partition_by)
        if self.nested_as_json:
            df = prepare_export(df, self.file_type)
        metrics = ObservedMetrics()
        writer = self._writer(df, partition_cols, metrics)
        if load_id:
            # A failed write leaves its directory behind. The marker lets the same load retry.
            (
                Location(df.sparkSession, self.path) / _get_load_marker_name(load_id)
            ).write_text("")
            writer = writer.mode("append")
        try:
            writer.save(self.path)
        except Exception as error:
            if "DATA_SOURCE_NOT_FOUND" in str(error):
                raise ConfigError(
                    f"Spark knows no file format {self.file_type}"
                ) from None
            raise
        return metrics.figures()

    def read(self, spark: SparkSession, schema: Schema | None = None) -> DataFrame:
        struct = None if schema is None else to_struct_type(schema)
        return read_export(
            spark.read,
            self.path,
            self.file_type,
            struct,
            self.options,
            len(self.partition_by),
        )

    def _writer(
        self, df: DataFrame, partition_cols: Sequence[str], metrics: ObservedMetrics
    ) -> DataFrameWriter:
        options = export_options(self.file_type, len(df.columns) - len(partition_cols))
        if self.single_file:
            # Unlike coalesce, repartition shuffles, so the upstream stages stay parallel.
            df = df.repartition(1)
        elif partition_cols:
            df = rebalance_partitions(df, partition_cols)
        elif self.spreads_text and self.file_type in ("csv", "json"):
            df = spread(df)
        writer = metrics.watch(df, written=count("*")).write.format(self.file_type)
        return writer.options(**{**options, **self.options}).partitionBy(
            *partition_cols
        )

    @staticmethod
    def _is_claimed(target_dir: Location, load_id: str | None) -> bool:
        return (
            load_id is not None
            and (target_dir / _get_load_marker_name(load_id)).exists()
        )


def _get_load_marker_name(load_id: str) -> str:
    return f"_load-{load_id}"
