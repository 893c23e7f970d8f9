"""Report and alert tables maintained incrementally by streaming queries."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    dense_rank,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.periods import hour_start, month_start
from loadbay.operators.alerts import FAILED, KILLED
from loadbay.operators.arrivals import compute_arrival_gaps
from loadbay.operators.key_ranges import build_range_filter
from loadbay.operators.merging import upsert
from loadbay.operators.pricing import SERIES_KEY, detect_price_jumps
from loadbay.operators.scoring import find_violations_per_delivery
from loadbay.storage import FolderTable, materialize
from loadbay.storage.layout import NULL_PARTITION, format_partition_value
from loadbay.streaming.runner import start_stream
from loadbay.streaming.totals import RunningTotals

# Reports and their state can be recomputed, so only a few old file versions are retained.
RETAINED_VERSIONS = 3


@dataclass(frozen=True)
class StreamingReport(ABC):
    """Base class for streaming reports. ``state_path`` holds the checkpoint and all other state."""

    state_path: str
    report_path: str

    input_columns: ClassVar[tuple[str, ...]]
    report_columns: ClassVar[tuple[str, ...]]

    @property
    def checkpoint(self) -> str:
        return f"{self.state_path}/checkpoint"

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start updating the report from a stream; see ``start_stream``."""
        input_df = stream_df.select(*self.input_columns)
        return start_stream(input_df, self.update, self.checkpoint, every)

    def read(self, spark: SparkSession) -> DataFrame:
        return FolderTable(spark, self.report_path).read().select(*self.report_columns)

    @abstractmethod
    def update(self, batch_df: DataFrame, load_id: str) -> None:
        """Process one micro-batch. Idempotent on a full replay or a retry after a failure."""


@dataclass(frozen=True)
class ZoneRevenue(StreamingReport):
    """Trip count and revenue per hour and pickup zone, using the latest revision of each trip."""

    zones: DataFrame

    input_columns = (
        "trip_id",
        "revision",
        "pickup_at",
        "pickup_zone_id",
        "total_amount",
    )
    report_columns = ("hour_start", "pickup_zone_id", "zone_name", "trips", "revenue")

    def update(self, batch_df: DataFrame, load_id: str) -> None:
        zone_names_df = self.zones.select(
            col("zone_id").alias("pickup_zone_id"), "zone_name"
        )
        RunningTotals(
            versions=_open(batch_df, f"{self.state_path}/trips"),
            totals=_open(batch_df, self.report_path, "month"),
            key=["trip_id"],
            version=["revision"],
            postings=self._postings,
            measures=["trips", "revenue"],
            describe=lambda hourly_df: hourly_df.join(
                zone_names_df, "pickup_zone_id", "left"
            ),
        ).update(batch_df, load_id)

    @staticmethod
    def _postings(trips_df: DataFrame) -> DataFrame:
        return trips_df.dropna(subset=["pickup_at", "pickup_zone_id"]).select(
            month_start(col("pickup_at")).alias("month"),
            hour_start(col("pickup_at")).alias("hour_start"),
            "pickup_zone_id",
            lit(1).cast("long").alias("trips"),
            zeroifnull("total_amount").cast("decimal(20,2)").alias("revenue"),
        )


@dataclass(frozen=True)
class FailureWindows(StreamingReport):
    """Alerts for windows of ``hours`` hours, sliding hourly, that breach the failure thresholds."""

    hours: int
    min_failures: int
    max_failed_percent: int

    input_columns = ("run_id", "started_at", "run_status")
    report_columns = ("window_start", "window_end", "runs", "failed_runs")

    def update(self, batch_df: DataFrame, load_id: str) -> None:
        windows = _open(batch_df, f"{self.state_path}/windows", "month")
        months = RunningTotals(
            versions=_open(batch_df, f"{self.state_path}/runs"),
            totals=windows,
            key=["run_id"],
            postings=self._postings,
            measures=["runs", "failed_runs"],
        ).update(batch_df, load_id)

        failed = col("failed_runs")
        exceeds_rate = failed * 100 > col("runs") * self.max_failed_percent
        alerts_df = windows.read_folders(months).filter(
            (failed >= self.min_failures) & exceeds_rate
        )
        alerts = _open(batch_df, self.report_path, "month")
        alerts.replace_folders(months, alerts_df)

    def _postings(self, runs_df: DataFrame) -> DataFrame:
        window = F.window("started_at", f"{self.hours} hours", "1 hour")
        has_failed = col("run_status").isin(FAILED, KILLED).eqNullSafe(True)
        return runs_df.withColumn("window", window).select(
            month_start(col("window.start")).alias("month"),
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            lit(1).cast("long").alias("runs"),
            has_failed.cast("long").alias("failed_runs"),
        )


@dataclass(frozen=True)
class PriceJumps(StreamingReport):
    """Alerts for monthly price changes of at least ``min_percent``, using each month's last entry.

    Each micro-batch recomputes every month it contains and the following month, so a late or
    corrected price can add, update or retract alerts.
    """

    min_percent: int

    input_columns = ("price_id", *SERIES_KEY, "price_month", "price")
    report_columns = (
        *SERIES_KEY,
        "price_month",
        "previous_price",
        "price",
        "direction",
    )

    def update(self, batch_df: DataFrame, load_id: str) -> None:
        month = col("price_month")
        valid_df = batch_df.filter(col("price") > 0).withColumn(
            "price_month", month_start(month)
        )
        prices = _open(batch_df, f"{self.state_path}/prices", "price_month")
        upsert(prices, valid_df, ["price_month", *SERIES_KEY], ["price_id"])

        # Derive the months from the batch, not the changed rows, so a replay recomputes them too.
        month_sets = (
            collect_set(format_partition_value(add_months(month, n)))
            for n in (-1, 0, 1)
        )
        previous_months, batch_months, next_months = valid_df.agg(*month_sets).first()
        affected = {*batch_months, *next_months}
        jumps_df = detect_price_jumps(
            prices.read_folders({*previous_months, *affected}), self.min_percent
        )
        alerts = _open(batch_df, self.report_path, "price_month")
        alerts.replace_folders(
            affected, jumps_df.filter(format_partition_value(month).isin(affected))
        )


@dataclass(frozen=True)
class OverdueFiles(StreamingReport):
    """Alerts for gaps where a sender's next file was late or is overdue as of the latest arrival.

    Files are deduplicated to their earliest arrival. Each micro-batch recomputes a sender's gaps
    from that sender's earliest timestamp in the batch, so a late row can add, update or retract
    alerts. Each sender's open gap is kept as state and becomes an alert once other senders advance
    event time past its due time.
    """

    gaps: int
    patience: float

    input_columns = ("sender", "file_name", "arrived_at")
    report_columns = (
        "sender",
        "last_arrived_at",
        "usual_seconds",
        "due_at",
        "resumed_at",
    )

    def update(self, batch_df: DataFrame, load_id: str) -> None:
        arrived_at = col("arrived_at")
        since = col("since")
        resumed_at = col("resumed_at")
        files = _open(batch_df, f"{self.state_path}/files")
        negated_arrival_time = lit("1970-01-01").cast("timestamp_ntz") - arrived_at
        arrivals_df = batch_df.withColumn("earliness", negated_arrival_time)
        upsert(files, arrivals_df, ["sender", "file_name"], ["earliness"])

        bound_aggs = F.min(arrived_at).alias("since"), F.max(arrived_at).alias("to")
        bounds_df = materialize(batch_df.groupBy("sender").agg(*bound_aggs))
        pruned_df = files.read().filter(build_range_filter(bounds_df, "sender"))
        history_df = pruned_df.join(bounds_df, "sender").select(
            "sender", arrived_at, since
        )
        recency_rank = dense_rank().over(
            Window.partitionBy("sender").orderBy(arrived_at.desc())
        )
        earlier_df = history_df.filter(arrived_at < since).withColumn(
            "recency", recency_rank
        )
        lookback_df = earlier_df.filter(col("recency") <= self.gaps + 1).drop("recency")
        input_df = materialize(
            history_df.filter(arrived_at >= since).union(lookback_df)
        )
        gaps_df = materialize(compute_arrival_gaps(input_df, self.gaps, self.patience))

        open_gaps = _open(batch_df, f"{self.state_path}/ongoing")
        now = greatest(
            F.max("to"), lit(open_gaps.notes().get("now")).cast("timestamp_ntz")
        )
        months = sequence(
            month_start(F.min(since)), month_start(now), expr("INTERVAL 1 MONTH")
        )
        now, months = bounds_df.agg(
            now.cast("string"), months.cast("array<string>")
        ).first()
        unchanged_df = open_gaps.read(gaps_df.schema).join(
            bounds_df, "sender", "left_anti"
        )
        open_gaps.replace(
            unchanged_df.union(gaps_df.filter(resumed_at.isNull())), notes={"now": now}
        )

        alerts = _open(batch_df, self.report_path, "month")
        overdue_df = (
            gaps_df.filter(resumed_at.isNotNull())
            .union(open_gaps.read())
            .filter(
                coalesce(resumed_at, lit(now).cast("timestamp_ntz")) > col("due_at")
            )
            .withColumn("month", month_start(resumed_at))
        )
        if alerts.exists():
            existing_df = alerts.read_folders(months or []).join(
                bounds_df, "sender", "left"
            )
            retained_df = existing_df.filter(since.isNull() | (resumed_at < since))
            overdue_df = overdue_df.union(retained_df.select(*overdue_df.columns))
        alerts.replace_folders({NULL_PARTITION, *(months or [])}, overdue_df)


@dataclass(frozen=True)
class RuleViolations(StreamingReport):
    """Cumulative data quality rule violations for each month of ``time_column``.

    Duplicates are counted, so no per-key state is needed. The only state is a few counters per
    month, which are kept in Spark's state store.
    """

    rules: Sequence[Row]
    time_column: str

    report_columns = (
        "batch_month",
        "rule_id",
        "severity",
        "checked_rows",
        "failed_rows",
    )

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        input_df = stream_df.withColumn(
            "batch_month", month_start(col(self.time_column))
        )
        monthly_df = find_violations_per_delivery(input_df, self.rules, "batch_month")
        return start_stream(
            monthly_df, self.update, self.checkpoint, every, output_mode="complete"
        )

    def update(self, batch_df: DataFrame, load_id: str) -> None:
        violations_df = batch_df.select("batch_month", inline("breaches"))
        _open(batch_df, self.report_path).replace(violations_df)


def _open(df: DataFrame, path: str, partition_by: str | None = None) -> FolderTable:
    return FolderTable.open(
        df.sparkSession, path, partition_by, keep_replaced=RETAINED_VERSIONS
    )
