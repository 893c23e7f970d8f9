"""Score tables and deliveries against data quality rules stored in a metadata table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exists,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType

from loadbay.errors import ConfigError
from loadbay.frames import ObservedMetrics, union_all
from loadbay.functions.columns import column, quoted
from loadbay.operators import rules as value_rules
from loadbay.storage import FolderTable, materialize
from loadbay.storage.layout import format_partition_value

MAX_RULES = 10_000
BLOCKING_SEVERITY = "error"

_SCORES_TYPE = (
    "array<struct<rule_id: bigint, on_table: string, on_column: string, rule_kind: string, "
    "severity: string, checked_rows: bigint, failed_rows: bigint, passed: boolean>>"
)


def read_rules(rules_df: DataFrame, table_names: Sequence[str]) -> list[Row]:
    """Collect the given tables' rules, enforcing ``MAX_RULES`` as each adds to the query plan."""
    rules = rules_df.filter(col("on_table").isin(list(table_names))).take(MAX_RULES + 1)
    if len(rules) > MAX_RULES:
        raise ConfigError(f"one job cannot apply more than {MAX_RULES} rules")
    return rules


def score_tables(tables: Mapping[str, DataFrame], rules_df: DataFrame) -> DataFrame:
    """Evaluate each table's rules in a single pass and return one row per applicable rule.

    A rule has ``rule_id``, ``on_table``, ``on_column``, ``rule_kind`` (required, range or set),
    ``low_bound``, ``high_bound``, ``allowed``, ``max_fail_percent`` and ``severity``. Rules of
    other kinds, or on columns that are missing or have an incompatible type, are skipped.
    """
    rules = read_rules(rules_df, list(tables))
    score_dfs = [
        rows.agg(
            _aggregate_scores(
                rows, [rule for rule in rules if rule.on_table == name]
            ).alias("scores")
        )
        for name, rows in tables.items()
    ]
    return union_all(score_dfs).select(inline("scores"))


def find_violations_per_delivery(
    rows: DataFrame, rules: Sequence[Row], delivery_col: str
) -> DataFrame:
    """Return one row per delivery, with the scores of its failed rules in a ``breaches`` array.

    Aggregation state is one counter per delivery and rule, so this also works on streaming input.
    """
    violations = F.filter("scores", lambda score: ~score.passed).alias("breaches")
    scores_df = rows.groupBy(quoted(delivery_col)).agg(
        _aggregate_scores(rows, rules).alias("scores")
    )
    return scores_df.select(quoted(delivery_col), violations)


def load_with_quality_gate(
    rows: DataFrame, rules: Sequence[Row], target: FolderTable
) -> DataFrame:
    """Overwrite the target partition of each delivery that has no blocking violations.

    A delivery is the set of rows sharing a value in the target's partition column. Returns one row
    per delivery and violated rule, with ``held`` true if the delivery was blocked.
    """
    delivery = column(target.folder_by)
    is_blocked = exists(
        "breaches", lambda score: score.severity.eqNullSafe(BLOCKING_SEVERITY)
    )
    metrics = ObservedMetrics()
    results_df = materialize(
        metrics.watch(
            find_violations_per_delivery(rows, rules, target.folder_by).withColumn(
                "held", is_blocked
            ),
            cleared=collect_set(when(~col("held"), format_partition_value(delivery))),
        )
    )
    accepted_partitions = metrics["cleared"]
    target.replace_folders(
        accepted_partitions,
        rows.filter(format_partition_value(delivery).isin(accepted_partitions)),
    )
    return results_df.select(delivery, inline("breaches"), "held")


def _aggregate_scores(rows: DataFrame, rules: Sequence[Row]) -> Column:
    """Build an aggregate expression that yields an array with one score per applicable rule."""
    row_count = count("*")
    scores = []
    for rule in rules:
        is_valid = _rule_condition(rows, rule)
        if is_valid is not None:
            failed_count = count_if(~is_valid)
            metadata = (
                rule.rule_id,
                rule.on_table,
                rule.on_column,
                rule.rule_kind,
                rule.severity,
            )
            passed = failed_count * 100 <= row_count * (rule.max_fail_percent or 0)
            scores.append(
                array(struct(*map(lit, metadata), row_count, failed_count, passed))
            )
    return concat(*(score.cast(_SCORES_TYPE) for score in scores or [array()]))


def _rule_condition(rows: DataFrame, rule: Row) -> Column | None:
    if rule.on_column not in rows.columns:
        return None
    value = column(rule.on_column)
    data_type = rows.schema[rule.on_column].dataType
    if rule.rule_kind == "required":
        return value_rules.is_present(value)
    if rule.rule_kind == "range" and isinstance(data_type, NumericType):
        return value_rules.is_in_range(value, rule.low_bound, rule.high_bound)
    if rule.rule_kind == "set" and isinstance(data_type, StringType):
        return value_rules.is_in_set(value, rule.allowed or [])
    return None
