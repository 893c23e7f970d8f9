"""Estimate when each sender's next file is due from its recent arrival intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    isnull,
    lit,
    size,
    sort_array,
    timestamp_add,
)

from loadbay.functions.periods import whole_seconds_between
from loadbay.operators.sequences import with_preceding


def compute_arrival_gaps(
    arrivals: DataFrame, num_gaps: int, tolerance_factor: float
) -> DataFrame:
    """Return one row per ``sender`` and distinct ``arrived_at`` with ``num_gaps`` prior arrivals.

    ``last_arrived_at`` is that arrival time, and ``usual_seconds`` is the median of the preceding
    gaps. ``due_at`` is ``tolerance_factor * usual_seconds`` after the arrival, and ``resumed_at``
    is the sender's next arrival, or null. Skewed senders are split across multiple tasks.
    """
    arrival_times = arrivals.select("sender", col("arrived_at").alias("resumed_at"))
    sentinel_rows = arrival_times.withColumn("resumed_at", lit(None))
    timeline = (
        arrival_times.union(sentinel_rows)
        .distinct()
        .withColumn("is_open", isnull("resumed_at"))
    )
    preceding = col("preceding")
    last_arrival = col("preceding")[num_gaps]
    gap_seconds = array(
        *(
            whole_seconds_between(preceding[i], preceding[i + 1])
            for i in range(num_gaps)
        )
    )
    max_gap_micros = col("usual_seconds") * round(tolerance_factor * 1_000_000)
    return (
        with_preceding(
            timeline, ["sender"], ["is_open", "resumed_at"], "resumed_at", num_gaps + 1
        )
        .filter(size(preceding) > num_gaps)
        .withColumn("usual_seconds", sort_array(gap_seconds)[num_gaps // 2])
        .select(
            "sender",
            last_arrival.alias("last_arrived_at"),
            "usual_seconds",
            timestamp_add("MICROSECOND", max_gap_micros, last_arrival).alias("due_at"),
            "resumed_at",
        )
    )
