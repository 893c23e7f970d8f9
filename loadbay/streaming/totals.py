"""Incremental grouped sums that stay exact with duplicate, corrected and late rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from loadbay.functions.columns import column, quoted
from loadbay.operators.versions import filter_newer_than_stored, get_latest_per_key
from loadbay.storage import FolderTable
from loadbay.storage.layout import format_partition_value

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, kw_only=True)
class RunningTotals:
    """Maintains ``totals`` incrementally, counting only the latest version of each key.

    ``postings`` maps rows to their contributions: the ``measures``, the first of which is a row
    count, and the grouping columns, including the partition column of ``totals``. ``describe`` can
    enrich the totals with additional columns.

    Each micro-batch appends its new versions to ``versions``, adds their contributions, retracts
    those of the superseded versions, and overwrites only the affected partitions of ``totals``.
    """

    versions: FolderTable
    totals: FolderTable
    key: Sequence[str]
    version: Sequence[str] = ()
    postings: Transform
    measures: Sequence[str]
    describe: Transform = lambda df: df

    def update(self, batch_df: DataFrame, load_id: str) -> set[str]:
        """Apply a micro-batch, resuming if partly applied, and return the affected partitions."""
        latest_df = self._record_versions(batch_df, load_id)
        previous_df = latest_df.filter(col("_previous").isNotNull()).select(
            "_previous.*"
        )
        retractions_df = self.postings(previous_df).withColumns(
            {m: -column(m) for m in self.measures}
        )
        changes_df = self.postings(latest_df).unionByName(retractions_df)
        partition_values = collect_set(
            format_partition_value(column(self.totals.folder_by))
        )
        partitions = set(changes_df.agg(partition_values).first()[0])
        if not self.totals.has_load(load_id):
            if self.totals.exists():
                existing_df = self.totals.read_folders(partitions).select(
                    *map(quoted, changes_df.columns)
                )
                changes_df = changes_df.unionByName(existing_df)
            self.totals.replace_folders(
                partitions, self.describe(self._add_up(changes_df)), load_id
            )
        return partitions

    def _record_versions(self, batch_df: DataFrame, load_id: str) -> DataFrame:
        """Return the batch's new versions, each with the row it supersedes in ``_previous``.

        The result is stored so that a replay returns the same rows.
        """
        if not self.versions.has_load(load_id):
            self.versions.compact_if_due(self.key)
            latest_df = get_latest_per_key(batch_df, self.key, self.version)
            if self.versions.exists():
                existing_df = self.versions.read().select(
                    *map(quoted, batch_df.columns)
                )
                latest_df = filter_newer_than_stored(
                    latest_df, existing_df, self.key, self.version
                )
            else:
                latest_df = latest_df.withColumn(
                    "_previous", lit(None).cast(batch_df.schema)
                )
            self.versions.append(latest_df, load_id, cluster_by=self.key)
        return self.versions.read_load(load_id)

    def _add_up(self, df: DataFrame) -> DataFrame:
        def sum_measure(name: str) -> Column:
            return F.sum(quoted(name)).cast(df.schema[name].dataType).alias(name)

        group_columns = [
            quoted(name) for name in df.columns if name not in self.measures
        ]
        totals_df = df.groupBy(*group_columns).agg(*map(sum_measure, self.measures))
        return totals_df.filter(column(self.measures[0]) > 0)
