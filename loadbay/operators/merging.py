"""Incremental load strategies for tables that already contain data.

Each strategy is idempotent: it can be interrupted at any point and rerun without losing or
duplicating rows. Each returns a dict of row counts. Keyed tables are stored in files sorted by key,
so a load reads and rewrites only the affected key ranges rather than the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit

from loadbay.errors import LoadError
from loadbay.frames import ObservedMetrics
from loadbay.functions.columns import column, null_safe_join, quoted
from loadbay.functions.values import to_lossless_string
from loadbay.operators.versions import (
    filter_newer_than_stored,
    get_latest_per_key,
    exclude_existing_keys,
)
from loadbay.storage import FolderTable, materialize


def append_new_keys(
    table: FolderTable, df: DataFrame, key: Sequence[str], version: Sequence[str] = ()
) -> dict[str, int]:
    """Append the latest row for each key not already in the table, and skip all other rows."""
    table.compact_if_due(key)
    input_metrics = ObservedMetrics()
    latest_df = get_latest_per_key(
        input_metrics.watch(df, rows=count("*")), key, version
    )
    if table.exists():
        latest_df = exclude_existing_keys(latest_df, table.read(), key)
    else:
        latest_df = materialize(latest_df)
    written_count = table.append(latest_df, cluster_by=key)
    return {
        "written": written_count,
        "skipped": input_metrics.figures().get("rows", 0) - written_count,
    }


def append_increment(
    table: FolderTable,
    df: DataFrame,
    watermark_column: str,
    run_column: str | None = None,
) -> dict[str, int]:
    """Append the rows whose ``watermark_column`` exceeds the stored high watermark.

    The new watermark is committed together with the rows. If ``run_column`` is set, a column of
    that name is added with the run number.
    """
    metadata = table.notes()
    run_no = metadata.get("runs", 0) + 1
    watermark = metadata.get("reached")
    value = column(watermark_column)
    value_type = df.schema[watermark_column].dataType
    if watermark is not None:
        df = df.filter((value > lit(watermark).cast(value_type)) | value.isNull())
    max_value = to_lossless_string(F.max(value), value_type)
    new_watermark, read_count, null_count = df.agg(
        max_value, count("*"), count_if(value.isNull())
    ).first()
    if null_count:
        raise LoadError(
            f"{null_count} rows have no {watermark_column}, so no run could tell if they are new"
        )
    # Defer rows that arrive in the source after this point to the next run.
    df = df.filter(value <= lit(new_watermark).cast(value_type))
    if run_column:
        df = df.withColumn(run_column, lit(run_no))
    new_metadata = {
        "runs": run_no,
        "reached": watermark if new_watermark is None else new_watermark,
    }
    return {"written": table.append(df, notes=new_metadata), "read": read_count}


def upsert(
    table: FolderTable,
    df: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    deleted: Column | None = None,
) -> dict[str, int]:
    """Upsert the latest version of each key, rewriting only files that contain superseded rows.

    A new version may move its key to another partition. A row for which ``deleted`` is true
    deletes its key. Its version is stored as a hidden tombstone, so that a late-arriving older
    row does not restore the key.
    """
    table.compact_if_due(key)
    input_metrics = ObservedMetrics()
    changes_df = get_latest_per_key(
        input_metrics.watch(df, rows=count("*")), key, version
    )
    is_delete = lit(False) if deleted is None else deleted.eqNullSafe(True)
    key_version_columns = [quoted(name) for name in dict.fromkeys([*key, *version])]
    tombstone_table = FolderTable.open(table.spark, table.root / "_deleted" / "keys")
    superseded_file = lit(None).cast("string")
    if table.exists():
        stored_df = table.read().select(
            *key_version_columns, col("_metadata.file_path").alias("_file")
        )
        if tombstone_table.exists():
            stored_df = stored_df.unionByName(
                tombstone_table.read(), allowMissingColumns=True
            )
        changes_df = filter_newer_than_stored(changes_df, stored_df, key, version)
        superseded_file = col("_previous._file")

    change_metrics = ObservedMetrics()
    observed_df = change_metrics.watch(
        changes_df,
        written=count_if(~is_delete),
        deleted=count_if(is_delete),
        files=collect_set(superseded_file),
    )
    changes_df = materialize(observed_df.drop("_previous"))
    counts = change_metrics.figures()
    files_to_rewrite = counts.pop("files")
    upserts_df = changes_df.filter(~is_delete)

    if files_to_rewrite:
        changed_keys_df = changes_df.select(*map(quoted, key))
        unchanged_df = null_safe_join(
            table.read_files(files_to_rewrite), changed_keys_df, key, "left_anti"
        )
        table.replace_files(
            files_to_rewrite, unchanged_df.unionByName(upserts_df), cluster_by=key
        )
    elif counts["written"] or not table.exists():
        table.append(upserts_df, cluster_by=key)
    # Write tombstones last, so that a rerun after a failure still sees and applies the deletes.
    if counts["deleted"]:
        tombstone_table.compact_if_due(key)
        tombstone_table.append(
            changes_df.filter(is_delete).select(*key_version_columns), cluster_by=key
        )
    return counts | {
        "skipped": input_metrics.figures().get("rows", 0) - sum(counts.values())
    }
