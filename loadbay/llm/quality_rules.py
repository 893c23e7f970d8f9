"""Quality rules evaluated as a short-circuit cascade, ordered by rejections per unit cost.

A sample is profiled to estimate each measure's cost and which documents each rule rejects. The
cascade then computes a measure only for documents that passed all earlier rules. Rule order affects
the cost and which rule is reported for a rejection, but never which documents are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    java_method,
    lit,
    struct,
    when,
)

from loadbay.frames import with_column_computed_once
from loadbay.functions.columns import column
from loadbay.llm.expressions import let, null_to_empty
from loadbay.llm.rows import AliasedRows
from loadbay.llm.text_measures import MEASURES, Measure, resolve_dependencies


@dataclass(frozen=True)
class Rule:
    """Rejects a document if a condition on ``text`` or on some of the ``MEASURES`` is true."""

    name: str
    inputs: tuple[str, ...]
    condition: Callable[..., Column]

    def rejects(self) -> Column:
        return self.condition(*map(col, self.inputs))


TOO_SHORT = Rule("too_short", ("n_words",), lambda n: n < 20)
REPEATED_PASSAGES = Rule(
    "repeated_passages",
    ("n_repeat_words", "n_words"),
    lambda count, total: 100 * count > 30 * total,
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    Rule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda count, total: 100 * count > 60 * total,
    ),
    Rule(
        "stuttering",
        ("n_stutters", "n_words"),
        lambda count, total: 100 * count > 30 * total,
    ),
    Rule(
        "many_symbols",
        ("n_symbols", "n_words"),
        lambda count, total: 100 * count > 25 * total,
    ),
    Rule(
        "mostly_capitals",
        ("n_capitals", "word_chars"),
        lambda count, total: 100 * count > 50 * total,
    ),
    Rule(
        "mostly_digits",
        ("n_digits", "word_chars"),
        lambda count, total: 100 * count > 50 * total,
    ),
    Rule("tiny_words", ("word_chars", "n_words"), lambda chars, n: chars < 2 * n),
    Rule("huge_words", ("word_chars", "n_words"), lambda chars, n: chars > 20 * n),
)


@dataclass(frozen=True)
class RuleProfile:
    """Cost of each measure in nanoseconds, and document counts per set of failed rules."""

    costs: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]

    def best_order(
        self, rules: Sequence[Rule], precomputed: Collection[str] = ()
    ) -> list[Rule]:
        """Order rules greedily by rejections per unit cost among the remaining documents.

        Measures that are ``precomputed``, or computed for an earlier rule, add no further cost.
        """
        ordered: list[Rule] = []
        computed, remaining = set(resolve_dependencies(precomputed)), dict(
            self.outcomes
        )

        def get_priority(rule: Rule) -> tuple[float, float]:
            cost = 1 + sum(
                self.costs[name]
                for name in set(resolve_dependencies(rule.inputs)) - computed
            )
            return (
                sum(n for failed, n in remaining.items() if rule.name in failed) / cost,
                -cost,
            )

        while candidates := [rule for rule in rules if rule not in ordered]:
            best = max(candidates, key=get_priority)
            ordered.append(best)
            computed.update(resolve_dependencies(best.inputs))
            remaining = {
                failed: n for failed, n in remaining.items() if best.name not in failed
            }
        return ordered


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    report: Sequence[str] = (),
    sample_size: int = 1000,
    text_col: str = "text",
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the measures named in ``report`` to each row.

    Rules are evaluated on each row's full text without a shuffle. A sample of about ``sample_size``
    rows determines the rule order. Reported measures are also computed for rejected rows.

    Null text is treated as empty, and is too short. A rule whose condition is null does not reject.
    Duplicate rows are evaluated separately. Other columns are preserved, including nulls, unless a
    result column overwrites them. Empty input returns an empty DataFrame.
    """
    profile = profile_rules(docs, rules, sample_size=sample_size, text_col=text_col)
    return run_cascade(
        docs, profile.best_order(rules, report), report=report, text_col=text_col
    )


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    sample_size: int = 1000,
    text_col: str = "text",
) -> RuleProfile:
    """Profile all rules on a sample, timing measures inside tasks to exclude scheduler delay."""
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample = docs.sample(fraction, seed=0).select(
        null_to_empty(column(text_col)).alias("text")
    )
    measures = resolve_dependencies(name for rule in rules for name in rule.inputs)
    for name in measures:
        sample = sample.withColumn("timed", _time_measure(MEASURES[name])).withColumns(
            {name: col("timed.value"), f"{name}_cost": col("timed.nanos")}
        )
    failed_rules = array_compact(
        array(*(when(rule.rejects(), rule.name) for rule in rules))
    )
    costs = (F.sum(f"{name}_cost").alias(name) for name in measures)
    groups = (
        sample.groupBy(failed_rules.alias("broken"))
        .agg(F.count("*").alias("n"), *costs)
        .collect()
    )
    return RuleProfile(
        costs={name: sum(group[name] for group in groups) for name in measures},
        outcomes={frozenset(group["broken"]): group["n"] for group in groups},
    )


def run_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    report: Sequence[str] = (),
    text_col: str = "text",
) -> DataFrame:
    """Apply the rules in the given order, short-circuiting each row at its first rejection."""
    aliased = AliasedRows(docs)
    df = aliased.working(
        text=null_to_empty(column(text_col)), rejected_by=lit(None).cast("string")
    )
    is_passing = col("rejected_by").isNull()
    for name in resolve_dependencies(report):
        df = df.withColumn(name, MEASURES[name].column())
    for rule in rules:
        for name in resolve_dependencies(rule.inputs):
            if name not in df.columns:
                df = df.withColumn(name, when(is_passing, MEASURES[name].column()))
        rejected_by = coalesce("rejected_by", when(rule.rejects(), rule.name))
        df = df.withColumn("rejected_by", rejected_by)
    df = with_column_computed_once(df, "rejected_by", col("rejected_by"))
    result_cols = {name: col(name) for name in (*report, "rejected_by")}
    return aliased.restored(df, result_cols | {"kept": is_passing})


def _time_measure(measure: Measure) -> Column:
    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    return let(
        nano_time(),
        lambda start: struct(
            measure.column().alias("value"), (nano_time() - start).alias("nanos")
        ),
    )
