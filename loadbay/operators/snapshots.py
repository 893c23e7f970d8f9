"""Change data capture (CDC) for sources that only provide full snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    max_by,
    raise_error,
    when,
)

from loadbay.errors import ConfigError
from loadbay.frames import ObservedMetrics
from loadbay.functions.columns import column, first_matching_label, quoted, build_struct
from loadbay.storage import FolderTable

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def append_changes(
    table: FolderTable,
    snapshot_df: DataFrame,
    key: Sequence[str],
    run_column: str,
    load_id: str | None = None,
) -> dict[str, int]:
    """Diff a full snapshot against the previous one and append one row per changed key.

    Each row holds the run number, the key, ``op``, the new values and, for updates,
    ``changed_columns``. Comparison is exact and null-safe. A duplicate key fails the load.

    The previous snapshot is rebuilt from the latest change per key, so there is no second table
    to keep in sync. Old and new values come from a single aggregation, which partially aggregates
    each key's history before the shuffle.
    """
    reserved_cols = (run_column, "op", "changed_columns")
    if {name.lower() for name in reserved_cols} & {
        name.lower() for name in snapshot_df.columns
    }:
        raise ConfigError(
            f"an extract must not have the columns {', '.join(reserved_cols)}"
        )
    current_run = table.notes().get("runs", 0) + 1
    value_cols = [name for name in snapshot_df.columns if name not in key]
    incoming_df = snapshot_df.select(
        lit(current_run).alias(run_column),
        *map(quoted, key),
        lit(INSERT).alias("op"),
        *map(quoted, value_cols),
        lit(None).cast("string").alias("changed_columns"),
    )
    run = column(run_column)
    old = col("_old")
    new = col("_new")
    row_struct = when(col("op") != DELETE, build_struct(snapshot_df.columns))
    comparison_df = (
        table.fitted(incoming_df)
        .unionByName(table.read(incoming_df.schema))
        .groupBy(*map(quoted, key))
        .agg(
            max_by(row_struct, when(run < current_run, run)).alias("_old"),
            max_by(row_struct, when(run == current_run, run)).alias("_new"),
            count_if(run == current_run).alias("_copies"),
        )
    )
    op = when(
        col("_copies") > 1, raise_error("a key occurs twice in the extract")
    ).otherwise(
        first_matching_label(
            [
                (old.eqNullSafe(new), "same"),
                (old.isNull(), INSERT),
                (new.isNull(), DELETE),
            ],
            UPDATE,
        )
    )
    changed_cols = (when(~old[name].eqNullSafe(new[name]), name) for name in value_cols)
    metrics = ObservedMetrics()
    classified_df = metrics.watch(
        comparison_df.withColumn("op", op),
        rows=count(new),
        written=count_if(col("op").isin(INSERT, UPDATE)),
    )
    changes_df = classified_df.filter(col("op") != "same").select(
        lit(current_run).alias(run_column),
        *map(quoted, key),
        "op",
        *(new[name].alias(name) for name in value_cols),
        when(col("op") == UPDATE, concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
    )
    appended = table.append(changes_df, load_id, {"runs": current_run})
    total, written = (metrics.figures().get(name, 0) for name in ("rows", "written"))
    return {
        "written": written,
        "skipped": total - written,
        "vanished": appended - written,
    }
