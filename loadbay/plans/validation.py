"""Parsing for the validation section of a job config."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from loadbay.functions.columns import column, resolve_column_name, resolve_column_names
from loadbay.operators import rules
from loadbay.operators.shaping import keep_columns
from loadbay.operators.validation import (
    INACCURATE,
    INCOMPLETE,
    Check,
    ParentCheck,
    validate_rows,
)
from loadbay.settings import Settings
from loadbay.sources.config import read_type, source_from_settings
from loadbay.targets import Target, target_from_settings

RULE_KINDS = ("required", "range", "set", "pattern", "type", "condition", "parent")

# A configured rule is resolved to a check once the DataFrame and its columns are known.
Rule = Callable[[DataFrame], Check | ParentCheck]


@dataclass(frozen=True)
class Validation:
    """A job's validation rules and the quarantine target for rejected rows."""

    rules: Sequence[Rule]
    quarantine: Target
    key: Sequence[str] = ()
    version: Sequence[str] = ()

    @classmethod
    def from_settings(cls, settings: Settings) -> Validation:
        return cls(
            rules=[_parse_rule(rule) for rule in settings.sections("rules")],
            quarantine=target_from_settings(settings.section("quarantine")),
            key=settings.texts("key", ()),
            version=settings.texts("version", ()),
        )

    def screen(self, df: DataFrame, is_stable: bool) -> DataFrame:
        checks = [rule(df) for rule in self.rules]
        key = resolve_column_names(df, self.key)
        version = resolve_column_names(df, self.version)
        return validate_rows(df, checks, key, version, is_stable)


def _parse_rule(settings: Settings) -> Rule:
    kind = settings.choice("kind", RULE_KINDS)
    if kind == "condition":
        check = Check(
            settings.text("name"), rules.holds(expr(settings.text("expression")))
        )
        return lambda df: check

    column_name = settings.text("column")
    name = settings.text("name", f"{column_name}_{kind}")
    if kind == "parent":
        parent_source = source_from_settings(settings.section("parent"))
        parent_column = settings.text("parentColumn")
        return lambda df: ParentCheck(
            name,
            resolve_column_name(df, column_name),
            keep_columns(parent_source.read(df.sparkSession), [parent_column]),
        )

    predicate = _parse_value_rule(settings, kind)
    outcome = INCOMPLETE if kind == "required" else INACCURATE
    return lambda df: Check(
        name, predicate(column(resolve_column_name(df, column_name))), outcome
    )


def _parse_value_rule(settings: Settings, kind: str) -> Callable[[Column], Column]:
    if kind == "range":
        low = settings.number("low", None)
        high = settings.number("high", None)
        return partial(rules.is_in_range, low=low, high=high)
    if kind == "set":
        return partial(rules.is_in_set, allowed=settings.texts("allowed"))
    if kind == "pattern":
        return partial(rules.has_pattern, pattern=settings.text("pattern"))
    if kind == "type":
        return partial(rules.has_type, data_type=read_type(settings, "dataType"))
    return rules.is_present
