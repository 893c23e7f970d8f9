"""An isolated scratch folder for running job configs against emulated database backends."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    floor,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from loadbay.connections import FILE_SYSTEM, MONGODB
from loadbay.frames import (
    SMALL_INPUT_BYTES,
    Schema,
    ObservedMetrics,
    estimate_size_bytes,
    spread,
)
from loadbay.functions.nested import MICROSECOND_FORMATS
from loadbay.jobs.stand_ins import (
    DatabaseBackend,
    Endpoint,
    get_database_backend,
    build_connection_settings,
)
from loadbay.jobs.tables import read_table, table_path
from loadbay.plans.report import Report
from loadbay.plans.run_log import RunLog
from loadbay.plans.runner import run_job
from loadbay.settings import Settings
from loadbay.storage import Location, scratch_folder
from loadbay.streaming.runner import stream_job
from loadbay.targets import Target, target_from_settings

# If set, job configs, targets and logs are retained in this folder instead of scratch space.
OUTPUT_FOLDER_CONF = "spark.loadbay.outputFolder"

NUM_DELIVERIES = 3
ROWS_PER_ARRAY = 10_000

# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_PARTITION_ROW_MASK = 2**33 - 1
_LINE_SEP_OPTIONS = {"lineSep": "\n"}


class Sandbox:
    """Builds endpoints and runs jobs between them. Keyword arguments add endpoint settings."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        output_folder = spark.conf.get(OUTPUT_FOLDER_CONF, None)
        self.folder = (
            Location(spark, output_folder)
            if output_folder
            else scratch_folder(spark, "sandbox")
        )
        self._keeps_output = bool(output_folder)

    @contextmanager
    def throwaway(self) -> Iterator[Sandbox]:
        """Yield a temporary sandbox that is deleted on exit, or this one if output is retained."""
        if self._keeps_output:
            yield self
            return
        with scratch_folder(self.spark, "sandbox").as_work_folder() as folder:
            sandbox = copy(self)
            sandbox.folder = folder
            yield sandbox

    @property
    def run_log(self) -> str:
        return self.path("run_log")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return (self.folder / name).uri

    def given(self, table: str, **settings: Any) -> Endpoint:
        """Return a source endpoint for an input table in the data folder."""
        return self.files(table, filePath=table_path(self.data_dir, table), **settings)

    def selection(self, query: str, table: str) -> Endpoint:
        """Return a source endpoint for a SQL query on an input table in the data folder."""
        return {
            "connectionType": FILE_SYSTEM,
            "query": query,
            "inputs": {table: self.given(table)},
        }

    def files(self, name: str, file_type: str = "parquet", **settings: Any) -> Endpoint:
        file_settings = {"filePath": self.path(name), "fileType": file_type}
        return {"connectionType": FILE_SYSTEM, **file_settings, **settings}

    def collection(self, name: str, **settings: Any) -> Endpoint:
        collection_settings = {
            "serverDetails": "localhost",
            "collection": name,
            "standInFolder": self.folder.uri,
        }
        return {
            **build_connection_settings(MONGODB, "documents"),
            **collection_settings,
            **settings,
        }

    @property
    def databases(self) -> DatabaseBackend:
        return get_database_backend(self.spark, self.folder)

    def config(
        self, source: Endpoint, target: Endpoint, name: str | None = None
    ) -> str:
        """Write a config file with the target entry first and return its path."""
        config_file = self.folder / "configs" / f"{name or uuid.uuid4().hex}.json"
        entries = [{"type": "target", **target}, {"type": "source", **source}]
        config_file.write_text(json.dumps(entries, indent=2))
        return config_file.uri

    def run(self, source: Endpoint, target: Endpoint) -> Report:
        return run_job(self.spark, self.config(source, target))

    def run_stream(
        self, source: Endpoint, target: Endpoint, name: str = "stream"
    ) -> None:
        """Run the named stream over all available data and wait for it to terminate."""
        checkpoint = self.path(f"checkpoints/{name}")
        config_path = self.config(source, {**target, "checkpoint": checkpoint}, name)
        stream_job(self.spark, config_path).awaitTermination()

    def copy(self, source: Endpoint, target: Endpoint, times: int = 1) -> DataFrame:
        """Run a job and read its target back using the schema that was written."""
        config_path = self.config(source, target)
        reports = [run_job(self.spark, config_path) for _ in range(times)]
        return self.read(target, reports[-1].schema)

    def hold(self, table: str, endpoint: Endpoint) -> Endpoint:
        """Seed an endpoint with an unmodified input table so a job can use it as a source."""
        self.run(self.given(table), endpoint)
        return endpoint

    def export(self, table: str, file_type: str) -> Endpoint:
        """Export an input table and return a source endpoint for the export, with its schema."""
        target = self.files(table, file_type, singleFile=False)
        report = self.run(self.given(table), target)
        return {**target, "dialect": "export", "schema": report.schema.toDDL()}

    def store(self, df: DataFrame, endpoint: Endpoint) -> DataFrame:
        """Write a DataFrame to an endpoint and read it back."""
        self.target(endpoint).write(df)
        return self.read(endpoint, df.schema)

    def store_and_log(
        self,
        job_name: str,
        df: DataFrame,
        endpoint: Endpoint,
        dropped_metrics: ObservedMetrics,
    ) -> DataFrame:
        """Like ``store``, but also record written and dropped row counts in the run log."""

        def write() -> Report:
            return Report(
                self.target(endpoint).write(df)["written"], dropped_metrics.figures()
            )

        RunLog(self.spark, self.run_log).record(job_name, write)
        return self.read(endpoint, df.schema)

    def target(self, endpoint: Endpoint) -> Target:
        return target_from_settings(Settings(endpoint, "target"))

    def read(self, endpoint: Endpoint, schema: Schema | None = None) -> DataFrame:
        return self.target(endpoint).read(self.spark, schema)

    def unpack_json(self, table: str, **settings: Any) -> Endpoint:
        """Stage a table of raw lines as JSON files and return their endpoint."""
        spread(self.table(table).select("raw_line")).write.text(self.path(table))
        return self.files(table, "json", options=_LINE_SEP_OPTIONS, **settings)

    def unpack_json_arrays(self, table: str) -> Endpoint:
        """Stage a table as one indented JSON array per file; return an endpoint with its schema."""
        df = self.table(table)
        file_index = floor(col("_metadata.row_index") / ROWS_PER_ARRAY)
        json_array = to_json(
            collect_list(struct("*")), {**MICROSECOND_FORMATS, "pretty": "true"}
        )
        json_df = (
            df.groupBy("_metadata.file_path", file_index)
            .agg(json_array.alias("text"))
            .select("text")
        )
        json_df.write.option("maxRecordsPerFile", 1).text(self.path(table))
        settings = {"dialect": "export", "options": {"multiLine": True}}
        return self.files(table, "json", schema=df.schema.toDDL(), **settings)

    def unpack_csv(self, table: str, header: str, **settings: Any) -> Endpoint:
        """Stage a table of raw lines as evenly sized CSV files, each with a header row."""
        records_df = self.table(table).filter(col("line_no") > 1).select("raw_line")
        if estimate_size_bytes(records_df) < SMALL_INPUT_BYTES:
            records_df = records_df.repartition(self._file_count())
        is_first_in_partition = (
            monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK) == 0
        )
        text = concat_ws("\n", when(is_first_in_partition, header), "raw_line")
        records_df.select(text).write.text(self.path(table))
        # A header-only file provides the column names even when there are no records.
        (self.folder / table / "header.csv").write_text(header + "\n")
        return self.files(table, "csv", options=_LINE_SEP_OPTIONS, **settings)

    def unpack_parquet(self, table: str, order_by: str, **settings: Any) -> Endpoint:
        """Stage a table as Parquet files range-partitioned by ``order_by``, in file name order."""
        df = self.table(table)
        # Use the source row index as a tiebreaker so that even a skewed key is split across files.
        indexed_df = df.withColumn("_place", col("_metadata.row_index"))
        partitioned_df = indexed_df.repartitionByRange(
            self._file_count(), order_by, "_place"
        )
        partitioned_df.drop("_place").write.parquet(self.path(table))
        return self.files(table, **{"schema": df.schema.toDDL(), **settings})

    def deliver(self, staged_source: Endpoint) -> Iterator[Endpoint]:
        """Move staged files to a landing folder in batches, yielding its endpoint after each."""
        files = Location(self.spark, staged_source["filePath"]).entries()
        landing = (self.folder / "landing").make_folder()
        for delivery in range(NUM_DELIVERIES):
            start, end = (
                len(files) * n // NUM_DELIVERIES for n in (delivery, delivery + 1)
            )
            for file in files[start:end]:
                file.move_to(landing / file.name)
            yield {**staged_source, "filePath": landing.uri}

    def _file_count(self) -> int:
        return max(self.spark.sparkContext.defaultParallelism, NUM_DELIVERIES)
