"""Mix sources to target weights using Pareto order sampling (Rosen, 1997).

Each source's target is first filled with full copies of all its documents. The remainder is
distributed as inclusion probabilities proportional to document priority. Documents whose
probability reaches 1 are always selected, and the other probabilities sum to the sample size.
Those documents are ranked by the odds of a uniform random number divided by their inclusion odds,
and exactly that many are selected, lowest rank first.

No source is ever sorted or collected. Its cutoff rank is found with histograms aggregated before
the shuffle, and each document is then compared with the cutoff independently. No single task
processes all sources either, so this scales to one source per site of a web crawl.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    nanvl,
    posexplode,
    rint,
    shiftright,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from loadbay.errors import ConfigError
from loadbay.frames import ObservedMetrics, create_literal_df
from loadbay.functions.columns import column, null_safe_join
from loadbay.llm.expressions import WORD_PATTERN, count_matches, null_to_empty, uniform
from loadbay.llm.rows import AliasedRows
from loadbay.operators.sequences import with_row_number
from loadbay.storage import materialize

# Quantize priorities to this many steps per doubling to limit the distinct values per source.
PRIORITY_STEPS = 8
PRIORITY_RANGE = (1e-9, 1e9)
RANK_BITS = 50
BITS_PER_HISTOGRAM = 10


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for source mixing. All sizes are word counts.

    ``weights`` maps sources to weights, and unlisted sources get 0. A sequence is instead assigned
    round-robin to sources sorted by name, nulls last. The word budget is ``total_share`` times the
    corpus size. Each source is capped at ``max_repeats`` times its size; excess is redistributed.

    ``priority_col`` sets each document's sampling weight within its source, which defaults to the
    square root of its size. Samples with the same document count vary in word count, so each source
    uses whichever of ``draws`` candidate samples is closest to its target.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_repeats: int = 2
    priority_col: str | None = None
    draws: int = 16
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.total_share)
        ):
            raise ConfigError(
                "a mixture needs weights and a share that are finite, from 0 up"
            )
        if self.max_repeats < 1 or self.draws < 1:
            raise ConfigError("max_repeats and draws must be at least 1")


def allocate_copies(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute how many copies of each document to include in the mixture.

    Return each row's id, ``size``, ``source_size``, ``target``, ``expected_copies`` and ``copies``.

    Null is treated as a separate source. Null, empty and blank texts have size 0 and no copies.
    Null or non-positive priorities are treated as the minimum. Random numbers are derived from the
    seed, id and text, so results are deterministic under any partitioning, ids may be null, and
    duplicate rows tie and are selected or skipped together. Other columns are not read. Empty
    input produces an empty result.
    """
    doc_stats = materialize(
        docs.select(*(v.alias(k) for k, v in _input_columns(config).items()))
    )
    return _with_copies(doc_stats, _build_sampling_plan(doc_stats, config)).select(
        col("id").alias(config.id_col),
        *("size", "source_size", "target", "expected_copies", "copies"),
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Replicate rows per ``allocate_copies``, keeping all columns and adding a 1-based ``copy_no``."""
    aliased = AliasedRows(docs)
    inputs = _input_columns(config)
    rows = aliased.working(**inputs)
    plan = _build_sampling_plan(materialize(rows.select(*inputs)), config)
    copy_indices = posexplode(array_repeat(lit(True), col("copies"))).alias(
        "place", "_"
    )
    replicated_rows = _with_copies(rows, plan).select("*", copy_indices)
    return aliased.restored(replicated_rows, {"copy_no": col("place") + 1})


def _input_columns(config: MixtureConfig) -> dict[str, Column]:
    text = null_to_empty(column(config.text_col))
    priority = lit(None).cast("double")
    if config.priority_col:
        priority = nanvl(
            zeroifnull(column(config.priority_col).cast("double")), lit(0.0)
        )
    return {
        "id": column(config.id_col),
        "source": column(config.source_col).cast("string"),
        "size": count_matches(text, WORD_PATTERN).cast("long"),
        "entropy": xxhash64(lit(config.seed), column(config.id_col), text),
        "given_priority": priority,
    }


def _priority() -> Column:
    lower, upper = map(lit, PRIORITY_RANGE)
    priority = least(greatest(coalesce("given_priority", sqrt("size")), lower), upper)
    return F.pow(2.0, rint(log2(priority) * PRIORITY_STEPS) / PRIORITY_STEPS)


def _inclusion_probability(priority: Column) -> Column:
    return least(col("level") * priority, lit(1.0))


def _pareto_rank() -> Column:
    """Return the ratio of random odds to inclusion odds, mapped monotonically to an integer."""
    random_value = uniform(col("entropy"), col("draw"))
    inclusion_prob = col("inclusion")
    odds_ratio = (random_value / (1 - random_value)) / (
        inclusion_prob / (1 - inclusion_prob)
    )
    return floor(odds_ratio / (1 + odds_ratio) * (2.0**RANK_BITS - 1))


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    inclusion_prob = col("inclusion")
    has_words = col("size") > 0
    is_sampled = when(inclusion_prob.isin(0.0, 1.0), inclusion_prob == 1).otherwise(
        coalesce(_pareto_rank() <= col("last_rank"), lit(False))
    )
    return (
        null_safe_join(rows, plan, ["source"], "left")
        .withColumn("inclusion", _inclusion_probability(_priority()))
        .withColumn(
            "expected_copies",
            when(has_words, col("whole") + inclusion_prob).otherwise(0.0),
        )
        .withColumn(
            "copies",
            when(has_words, col("whole") + is_sampled.cast("int")).otherwise(0),
        )
    )


def _build_sampling_plan(doc_stats: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's target, ``whole`` copies, inclusion ``level`` and ``last_rank`` cutoff."""
    buckets = materialize(
        doc_stats.groupBy("source", _priority().alias("priority")).agg(
            count_if(col("size") > 0).alias("docs"), F.sum("size").alias("words")
        )
    )
    sources = _allocate_targets(
        buckets.groupBy("source").agg(F.sum("words").alias("source_size")), config
    )
    full_copies = zeroifnull(floor(try_divide("target", "source_size"))).cast("int")
    buckets = _with_inclusion_level(
        null_safe_join(
            buckets, sources.withColumn("whole", full_copies), ["source"], "inner"
        )
    )
    inclusion_prob = _inclusion_probability(col("priority"))
    fractional_prob = when(inclusion_prob < 1, inclusion_prob).otherwise(0.0)
    plan = materialize(
        buckets.groupBy("source", "source_size", "target", "whole", "level").agg(
            F.round(F.sum(fractional_prob * col("docs")))
            .cast("long")
            .alias("wanted_docs"),
            F.round(F.sum(fractional_prob * col("words"))).alias("wanted_words"),
        )
    )
    cutoff_ranks = _find_cutoff_ranks(
        doc_stats, plan.filter(col("wanted_docs") > 0), config.draws
    )
    return materialize(null_safe_join(plan, cutoff_ranks, ["source"], "left"))


def _allocate_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing excess until no source exceeds its cap.

    This is Newton's method on a concave function, so it takes a logarithmic number of iterations.
    Each iteration collects one row per distinct weight to the driver.
    """
    weighted_sources = materialize(_with_weights(sources, config))
    size = col("source_size")
    weight = col("weight")
    cap = size * config.max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        totals = (
            weighted_sources.groupBy(weight)
            .agg(
                F.sum(size).alias("words"),
                F.sum(when(is_capped, cap).otherwise(0)).alias("spent"),
                count_if(~is_capped).alias("open_sources"),
            )
            .collect()
        )
        remaining_words = math.fsum(
            config.total_share * row.words - row.spent for row in totals
        )
        uncapped_weight = math.fsum(row.weight * row.open_sources for row in totals)
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            target = least(cap, words_per_weight * weight)
            return weighted_sources.select("source", size, target.alias("target"))
        words_per_weight = remaining_words / uncapped_weight


def _with_weights(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        records = [
            {"source": name, "weight": weight}
            for name, weight in config.weights.items()
        ]
        weights = create_literal_df(
            sources.sparkSession, records, "source string, weight double"
        )
        return null_safe_join(sources, weights, ["source"], "left").fillna(
            0, ["weight"]
        )
    with_null_flag = sources.withColumn("unnamed", col("source").isNull())
    numbered = with_row_number(with_null_flag, [], ["unnamed", "source"], "place")
    weight_array = lit([float(weight) for weight in config.weights])
    return numbered.withColumn(
        "weight", weight_array[(col("place") - 1) % len(config.weights)]
    )


def _with_inclusion_level(buckets: DataFrame) -> DataFrame:
    """Add the scale factor ``level`` at which expected words equal the remainder after full copies.

    Priority buckets reach probability 1 in descending priority order. Assuming that only the top k
    are saturated never overestimates the level and is exact for the correct k, so the true level
    is the maximum over all k.
    """
    source_window = Window.partitionBy("source")
    words = col("words")
    cumulative_window = source_window.orderBy("priority")
    remainder = col("target") - col("whole") * col("source_size")
    saturated_words = F.sum(words).over(source_window) - F.sum(words).over(
        cumulative_window
    )
    words_per_level = F.sum(col("priority") * words).over(cumulative_window)
    candidates = buckets.withColumn(
        "level", try_divide(remainder - saturated_words, words_per_level)
    )
    return candidates.withColumn(
        "level", greatest(F.max("level").over(source_window), lit(0.0))
    )


def _find_cutoff_ranks(doc_stats: DataFrame, plan: DataFrame, draws: int) -> DataFrame:
    """Find each source's best ``draw`` and the rank of the last document in that sample.

    Each pass narrows the search to one histogram bin. The final pass uses one bin per rank.
    """
    search_state = plan.withColumns({"draws": lit(list(range(draws))), "bin": lit(0)})
    shift = RANK_BITS
    next_shift = RANK_BITS - BITS_PER_HISTOGRAM
    while shift:
        metrics = ObservedMetrics()
        next_state = _narrow_rank_range(doc_stats, search_state, shift, next_shift)
        search_state = materialize(metrics.watch(next_state, fullest=F.max("docs")))
        is_sparse = (metrics.figures().get("fullest") or 0) <= 2**BITS_PER_HISTOGRAM
        shift = next_shift
        next_shift = 0 if is_sparse else max(next_shift - BITS_PER_HISTOGRAM, 0)
    return search_state.select(
        "source", col("draws")[0].alias("draw"), col("bin").alias("last_rank")
    )


def _narrow_rank_range(
    doc_stats: DataFrame, search_state: DataFrame, shift: int, next_shift: int
) -> DataFrame:
    doc_count = col("docs")
    word_count = col("words")
    histogram = (
        null_safe_join(
            doc_stats.filter(col("size") > 0), search_state, ["source"], "inner"
        )
        .withColumn("inclusion", _inclusion_probability(_priority()))
        .filter(col("inclusion") < 1)
        .withColumn("draw", explode("draws"))
        .withColumn("rank", _pareto_rank())
        .filter(shiftright("rank", shift) == col("bin"))
        .withColumn("bin", shiftright("rank", next_shift))
        .groupBy("source", "level", "wanted_docs", "wanted_words", "draw", "bin")
        .agg(count("*").alias("docs"), F.sum("size").alias("words"))
    )
    cumulative_window = Window.partitionBy("source", "draw").orderBy("bin")
    cutoff_bins = histogram.withColumns(
        {
            "wanted_docs": col("wanted_docs")
            - (F.sum(doc_count).over(cumulative_window) - doc_count),
            "wanted_words": col("wanted_words")
            - (F.sum(word_count).over(cumulative_window) - word_count),
            "draws": array("draw"),
        }
    ).filter(col("wanted_docs").between(1, doc_count))
    word_error = F.abs(
        col("wanted_words") - col("wanted_docs") * (word_count / doc_count)
    )
    state = struct("level", "wanted_docs", "wanted_words", "draws", "bin", "docs")
    best_state = min_by(state, struct(word_error, "draw")).alias("best")
    return cutoff_bins.groupBy("source").agg(best_state).select("source", "best.*")
