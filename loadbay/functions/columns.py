"""Helpers for resolving and referencing column names from configs and file headers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, xxhash64

from loadbay.errors import ConfigError


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(quoted(name))


def build_struct(names: Iterable[str]) -> Column:
    return struct(*map(quoted, names))


def row_hash(names: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns, adding null flags because Spark's hash skips nulls."""
    return xxhash64(*map(quoted, names), *(isnull(quoted(name)) for name in names))


def resolve_column_name(df: DataFrame, name: str) -> str:
    """Resolve a column name by exact match, falling back to a unique case-insensitive match."""
    if name in df.columns:
        return name
    matches = [
        candidate for candidate in df.columns if candidate.lower() == name.lower()
    ]
    if len(matches) != 1:
        raise ConfigError(
            f"unknown column {name}; the columns are {', '.join(df.columns)}"
        )
    return matches[0]


def resolve_column_names(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Resolve column names, expanding ``*`` to all columns."""
    return [
        resolved
        for name in names
        for resolved in (df.columns if name == "*" else [resolve_column_name(df, name)])
    ]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def first_matching_label(
    cases: Iterable[tuple[Column, str]], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    labels = [when(condition, lit(label)) for condition, label in cases]
    return coalesce(*labels, lit(otherwise).cast("string"))


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key`` using null-safe equality, so nulls match as they do in ``groupBy``."""
    aliases = {name: f"_key_{index}" for index, name in enumerate(key)}
    condition = all_of(
        column(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
