"""Row count reporting for job runs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.frames import ObservedMetrics
from loadbay.operators.records import REASONS

# Data quality issues that a source may report without rejecting the row.
WARNINGS = ("nulled_value", "open_quote", "other_header", "format_error")


@dataclass(frozen=True)
class Report:
    """Row counts and output schema of a job run.

    ``written`` counts rows written to the target, and ``rejected`` counts invalid rows by reason.
    ``details`` holds additional target metrics, such as skipped or deleted rows, and ``warnings``
    counts data quality issues in loaded rows. Rows ``read`` from the source and ``filtered`` by
    steps are measured only when a run log is configured. ``schema`` is the schema passed to the
    target, or None if the load was already committed.
    """

    written: int = 0
    rejected: Mapping[str, int] = field(default_factory=dict)
    details: Mapping[str, int] = field(default_factory=dict)
    schema: StructType | None = field(default=None, repr=False, compare=False)
    warnings: Mapping[str, int] = field(default_factory=dict)
    read: int | None = None
    filtered: int | None = None

    def counts(self) -> dict[str, int]:
        return {
            "written": self.written,
            **self.details,
            **self.rejected,
            **self.warnings,
        }


class RowCounter:
    """Counts a load's input rows for reconciliation against the output counts."""

    def __init__(self, is_on: bool) -> None:
        self._is_on = is_on
        self._tally = ObservedMetrics()

    def count_before_steps(self, df: DataFrame) -> None:
        """Count rows in a separate action, which reads no columns and does not block pushdown."""
        if self._is_on:
            self._tally.note(before=df.count())

    def count_after_steps(self, stored_df: DataFrame) -> None:
        if self._is_on:
            self._tally.note(after=stored_df.count())

    def watch_after_steps(self, df: DataFrame) -> DataFrame:
        return self._tally.watch(df, after=F.count("*")) if self._is_on else df

    def report(
        self, details: dict[str, int], issue_counts: dict[str, int], schema: StructType
    ) -> Report:
        """Combine target metrics, data quality issue counts and input counts into a report."""
        nonzero_counts = {name: count for name, count in issue_counts.items() if count}
        warnings = {
            name: nonzero_counts.pop(name)
            for name in WARNINGS
            if name in nonzero_counts
        }
        written = details.pop("written")
        read = details.pop("read", None)
        filtered = None
        if self._is_on:
            metrics = self._tally.figures()
            after_count = metrics.get("after", 0)
            filtered = metrics.get("before", after_count) - after_count
            read = (
                after_count
                + filtered
                + sum(nonzero_counts.get(reason, 0) for reason in REASONS)
            )
        elif read is not None:
            read += sum(nonzero_counts.values())
        return Report(
            written, nonzero_counts, details, schema, warnings, read, filtered
        )
