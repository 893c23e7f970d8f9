"""Helpers for preserving input columns through a transformation and for sampling rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json

from loadbay.functions.columns import column, resolve_column_name
from loadbay.llm.expressions import uniform


class AliasedRows:
    """Aliases a DataFrame's columns to avoid name collisions with intermediate columns."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        self._aliases = [f"_caller_{index}" for index in range(len(rows.columns))]

    def working(self, **inputs: Column) -> DataFrame:
        """Return the aliased rows plus ``inputs``, which may reference the original column names."""
        return self._rows.select("*", *inputs.values()).toDF(*self._aliases, *inputs)

    def column(self, name: str) -> Column:
        """Return the aliased column for an original column name."""
        return col(self._alias(name))

    def restored(
        self, df: DataFrame, extra_cols: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Restore the original columns and append ``extra_cols``, replacing any of the same name."""
        new_cols = {
            name.lower(): expr.alias(name) for name, expr in (extra_cols or {}).items()
        }
        base_cols = [
            new_cols.get(name.lower(), col(alias).alias(name))
            for name, alias in zip(self._rows.columns, self._aliases)
        ]
        base_names = {name.lower() for name in self._rows.columns}
        return df.select(
            *base_cols,
            *(expr for name, expr in new_cols.items() if name not in base_names),
        )

    def first_per(
        self, df: DataFrame, key: str, text_col: str, *order_by: Column
    ) -> DataFrame:
        """Deduplicate by key, keeping the first row by ``order_by`` and breaking ties on row values.

        Spark keeps one row per key in each task before the shuffle, so hot keys cannot cause skew.
        """
        text_alias = self._alias(text_col)
        tiebreaker = to_json(
            struct(lit(0), *(name for name in self._aliases if name != text_alias))
        )
        row_number = F.row_number().over(
            Window.partitionBy(key).orderBy(*order_by, tiebreaker, text_alias)
        )
        return (
            df.withColumn("_place", row_number)
            .filter(col("_place") == 1)
            .drop("_place")
        )

    def _alias(self, name: str) -> str:
        return self._aliases[
            self._rows.columns.index(resolve_column_name(self._rows, name))
        ]


def bounded_sample(
    rows: DataFrame, keys: list[str], max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows, ordered by a pseudorandom ``draw`` from the keys and seed.

    Rows whose draw is too high to be selected are filtered out map-side, so the final sort
    receives about ``max_rows`` rows regardless of the number of input partitions.
    """
    fraction = (1.25 * max_rows + 100) / max(rows.count(), 1)
    with_draw = rows.withColumn("draw", uniform(lit(seed), *map(column, keys)))
    candidates = with_draw.filter(col("draw") < fraction)
    return candidates.orderBy("draw", *map(column, rows.columns)).limit(max_rows)
