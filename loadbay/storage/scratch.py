"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from loadbay.errors import ConfigError
from loadbay.frames import ObservedMetrics
from loadbay.storage.location import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    shared_uri = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_uri:
        return Location(spark, shared_uri)
    if is_local_mode(spark):
        return Location(spark, Path(tempfile.gettempdir()).as_uri())
    raise ConfigError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    root = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, root.uri)
    with _run_folders_lock:
        if key not in _run_folders:
            _run_folders[key] = (
                (root / f"loadbay-{uuid.uuid4().hex}").make_temporary_folder().uri
            )
    return Location(spark, _run_folders[key]) / f"{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the data this thread materializes within the context when the context exits.

    This keeps long-running streams from filling the disk.
    """
    with ExitStack() as stack:
        token = _scope.set(stack)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, pins non-deterministic values,
    and gives Spark accurate size statistics, so it broadcasts the data only if it is small and can
    otherwise split skewed partitions when joining against it.
    """
    scratch_dir = scratch_folder(rows.sparkSession, "rows")
    scope = _scope.get()
    if scope is not None:
        scope.enter_context(scratch_dir.as_work_folder())
    rows.write.parquet(scratch_dir.uri, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.uri)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count observed during the write."""
    metrics = ObservedMetrics()
    materialized_df = materialize(metrics.watch(rows, rows=count("*")))
    return materialized_df, metrics.figures().get("rows", 0)
