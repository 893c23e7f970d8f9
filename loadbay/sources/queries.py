"""A Spark SQL query over other sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.columns import quoted
from loadbay.sources.base import Source


@dataclass(frozen=True)
class QuerySource(Source):
    """A query whose inputs are exposed as CTEs, so their names don't leak into the session."""

    query: str
    inputs: Mapping[str, Source]

    def scan(self, spark: SparkSession) -> DataFrame:
        placeholders = {
            name: f"input_{index}" for index, name in enumerate(self.inputs)
        }
        ctes = ", ".join(
            f"{quoted(name)} AS (TABLE {{{key}}})" for name, key in placeholders.items()
        )
        query = self.query.replace("{", "{{").replace("}", "}}")
        input_dfs = {
            key: self.inputs[name].read(spark) for name, key in placeholders.items()
        }
        return spark.sql(f"WITH {ctes} SELECT * FROM (\n{query}\n)", **input_dfs)
