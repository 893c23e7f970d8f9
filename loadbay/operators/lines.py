"""Read text files as rows of ``file_name``, ``line_no`` (1-based) and ``raw_line``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from loadbay.connections.file_formats import Reader
from loadbay.functions.csv_text import ends_inside_quoted_field, header_name
from loadbay.functions.values import is_blank
from loadbay.storage import materialize

LINE_SCHEMA = "file_name string, line_no bigint, raw_line string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines of the text files at ``path``, numbered per file."""
    return number_lines(scan_lines(spark.read, path))


def scan_lines(reader: Reader, path: str) -> DataFrame:
    """Read lines along with their file path and the start offset of their file block."""
    return reader.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("raw_line"),
    )


def number_lines(scanned_df: DataFrame) -> DataFrame:
    """Add line numbers to ``scan_lines`` output without sorting a file or reading it in one task.

    Each block is read sequentially by one task, so monotonically increasing IDs give a line's
    position within its block. The cumulative sum per file runs only over block line counts.
    """
    lines_df = materialize(scanned_df.withColumn("_id", monotonically_increasing_id()))
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.max("_id").alias("last_id"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets_df = blocks_df.select(
        "file_name", "block", (last_line_no - col("last_id")).alias("_shift")
    )
    return lines_df.join(materialize(offsets_df), ["file_name", "block"]).select(
        "file_name", (col("_id") + col("_shift")).alias("line_no"), "raw_line"
    )


def number_records(scanned_df: DataFrame) -> DataFrame:
    """Like ``number_lines``, but return one row per CSV record, numbered by its first line.

    Each line preserves, toggles or resets the quote state (inside or outside a quoted field).
    Every block is evaluated for both possible initial states, and per-block summaries then
    determine the actual one. This lets a file of any size be split into records in parallel.
    Input lines must be split on line feeds only.
    """
    line = col("raw_line")
    position = col("place")
    toggle_count = col("flips")
    state_from_outside = col("from_outside")
    state_from_inside = col("from_inside")
    block_window = Window.partitionBy("file_name", "block").orderBy("_id")

    def ends_record(initial_state: int) -> Column:
        return pmod(toggle_count + coalesce("settled", lit(initial_state)), 2) == 0

    def limit_to_preceding(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    last_record_ends = [F.max(when(ends_record(state), position)) for state in (0, 1)]
    reset_state = when(
        state_from_outside == state_from_inside, state_from_outside - toggle_count
    )
    lines_df = materialize(
        scanned_df.withColumn("_id", monotonically_increasing_id())
        .withColumn("from_outside", ends_inside_quoted_field(line).cast("int"))
        .withColumn(
            "from_inside", ends_inside_quoted_field(concat(lit('"'), line)).cast("int")
        )
        .withColumn("place", row_number().over(block_window))
        .withColumn(
            "flips", count_if(state_from_outside > state_from_inside).over(block_window)
        )
        .withColumn("settled", last(reset_state, ignorenulls=True).over(block_window))
        .withColumn(
            "earlier_ends",
            array(
                *(
                    end.over(limit_to_preceding(block_window))
                    for end in last_record_ends
                )
            ),
        )
    )
    file_window = limit_to_preceding(Window.partitionBy("file_name").orderBy("block"))
    previous_reset_state = last(col("settled") - toggle_count, ignorenulls=True).over(
        file_window
    )
    state, offset = col("state"), col("offset")
    blocks_df = (
        lines_df.groupBy("file_name", "block")
        .agg(
            F.max(position).alias("lines"),
            F.max(toggle_count).alias("flips"),
            max_by("settled", position).alias("settled"),
            array(*last_record_ends).alias("last_ends"),
        )
        .withColumn("offset", zeroifnull(F.sum("lines").over(file_window)))
        .withColumn("flips", zeroifnull(F.sum(toggle_count).over(file_window)))
        .withColumn(
            "state",
            pmod(toggle_count + zeroifnull(previous_reset_state), 2).cast("int"),
        )
        .withColumn(
            "last_end", F.max(offset + col("last_ends")[state]).over(file_window)
        )
        .select("file_name", "block", state, offset, "last_end")
    )
    line_no = coalesce(offset + col("earlier_ends")[state], "last_end", lit(0)) + 1
    record_lines = sort_array(collect_list(struct("block", position, line)))["raw_line"]
    return (
        lines_df.join(materialize(blocks_df), ["file_name", "block"])
        .groupBy("file_name", line_no.alias("line_no"))
        .agg(
            regexp_replace(array_join(record_lines, "\n"), r"\r\z", "").alias(
                "raw_line"
            )
        )
    )


def is_only_controls(line: Column) -> Column:
    """Check whether a line is not blank but has only spaces, tabs and other control characters."""
    return line.rlike(r"\A *+[\x00-\x1f][\x00-\x20]*+\z")


def count_odd_lines(scanned_df: DataFrame, separator: str) -> dict[str, int]:
    """Count CSV lines with an ``open_quote`` or ``only_controls``, and distinct ``headers``."""
    line = col("raw_line")
    header_candidate_id = when((col("block") == 0) & ~is_blank(line), col("_id"))
    file_stats_df = (
        scanned_df.withColumn("_id", monotonically_increasing_id())
        .groupBy(xxhash64("file_name"))
        .agg(
            count_if(ends_inside_quoted_field(line, separator)).alias("open_quote"),
            count_if(is_only_controls(line)).alias("only_controls"),
            min_by(xxhash64(header_name(line)), header_candidate_id).alias("header"),
        )
    )
    totals = (
        zeroifnull(F.sum(name)).alias(name) for name in ("open_quote", "only_controls")
    )
    return (
        file_stats_df.agg(*totals, count_distinct("header").alias("headers"))
        .first()
        .asDict()
    )


def non_blank_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(~is_blank(col("raw_line")))


def csv_header_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(col("line_no") == 1)


def csv_record_lines(lines_df: DataFrame) -> DataFrame:
    return non_blank_lines(lines_df).filter(col("line_no") > 1)
