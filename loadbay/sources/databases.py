"""Database sources: tables, query results and document collections."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, DateType, IntegralType, NumericType, StructType

from loadbay.connections.database import Database
from loadbay.connections.mongodb import Collection
from loadbay.connections.stand_in import get_all_tables
from loadbay.errors import ConfigError, LoadError
from loadbay.frames import union_all
from loadbay.functions.columns import quoted, resolve_column_name
from loadbay.functions.values import TIMESTAMP_TYPES
from loadbay.settings import Settings
from loadbay.sources.base import Source

DEFAULT_RANGES = 8

Bound = Decimal | date | datetime


@dataclass(frozen=True)
class RangePartitioning:
    """Partitioning for a read: equal ranges between two bounds, or explicit split points.

    The bounds default to the column's minimum and maximum. They never filter rows:
    the first and last ranges are open-ended, and the first also includes nulls.
    """

    column: str
    count: int = DEFAULT_RANGES
    lower: str | None = None
    upper: str | None = None
    cut_points: Sequence[str] = ()

    @classmethod
    def from_settings(cls, settings: Settings) -> RangePartitioning | None:
        if "partitionColumn" not in settings:
            return None
        return cls(
            column=settings.text("partitionColumn"),
            count=settings.whole("numPartitions", DEFAULT_RANGES, minimum=1),
            lower=settings.text("lowerBound", None),
            upper=settings.text("upperBound", None),
            cut_points=settings.texts("cutPoints", ()),
        )

    def cuts(
        self, data_type: DataType, get_min_max: Callable[[], Sequence]
    ) -> list[Bound]:
        """Return the split points. ``get_min_max`` is called only if a bound is missing."""
        if self.cut_points:
            return [_parse_bound(point, data_type) for point in self.cut_points]
        lower, upper = self.lower, self.upper
        if lower is None or upper is None:
            min_value, max_value = get_min_max()
            if min_value is None:
                return []
            lower = lower or min_value
            upper = upper or max_value
        low = _parse_bound(lower, data_type)
        high = _parse_bound(upper, data_type)
        splits = [
            low + (high - low) * index / self.count for index in range(1, self.count)
        ]
        # Integer literals let the database use an index on an integer column.
        scale = 0 if isinstance(data_type, IntegralType) else 6
        return [
            round(split, scale) if isinstance(split, Decimal) else split
            for split in splits
        ]


@dataclass(frozen=True)
class RelationalSource(Source):
    """A JDBC source. ``relation`` is a table name or a parenthesized subquery with an alias."""

    database: Database
    relation: str
    ranges: RangePartitioning | None = None

    def scan(self, spark: SparkSession) -> DataFrame:
        df = self._all_rows(spark)
        if self.ranges is None:
            return df
        name = resolve_column_name(df, self.ranges.column)
        column = self.database.quoted(name)
        splits = self.ranges.cuts(
            df.schema[name].dataType, partial(self._extremes, df, column)
        )
        return (
            self._in_ranges(df, build_range_predicates(column, splits))
            if splits
            else df
        )

    def _all_rows(
        self, spark: SparkSession, predicates: list[str] | None = None
    ) -> DataFrame:
        self.database.check_reachable(spark)
        url = self.database.url
        properties = self.database.properties()
        return spark.read.jdbc(
            url, self.relation, predicates=predicates, properties=properties
        )

    def _extremes(self, df: DataFrame, column: str) -> Sequence[str | None]:
        min_max_query = f"SELECT MIN({column}), MAX({column}) FROM {self.relation}"
        with self.database.transaction(df.sparkSession) as transaction:
            return transaction.first_row(min_max_query)

    def _in_ranges(self, df: DataFrame, predicates: list[str]) -> DataFrame:
        return self._all_rows(df.sparkSession, predicates)


class StandInSource(RelationalSource):
    """A source that runs the relation and range predicates in Spark SQL on the stand-in tables."""

    def _all_rows(self, spark: SparkSession) -> DataFrame:
        sql = (
            _to_backtick_identifiers(self.relation)
            .replace("{", "{{")
            .replace("}", "}}")
        )
        dfs = {}
        for index, (names, table) in enumerate(
            get_all_tables(spark, self.database).items()
        ):
            name_patterns = (
                f"(?:{re.escape(quoted(n))}|(?i:{re.escape(n)}))" for n in names if n
            )
            table_pattern = r"\.".join(name_patterns)
            reference_pattern = rf"(\A|\b(?i:FROM|JOIN)\s+){table_pattern}(?=[\s,)]|\Z)"
            sql, match_count = re.subn(reference_pattern, rf"\1{{table_{index}}}", sql)
            if match_count:
                dfs[f"table_{index}"] = table.read()
        if not dfs:
            raise LoadError(f"the stand-in has no table for {self.relation}")
        return spark.sql(f"SELECT * FROM {sql}", **dfs)

    def _extremes(self, df: DataFrame, column: str) -> Sequence[str | None]:
        value = expr(_to_backtick_identifiers(column))
        return df.agg(F.min(value).cast("string"), F.max(value).cast("string")).first()

    def _in_ranges(self, df: DataFrame, predicates: list[str]) -> DataFrame:
        return union_all(
            [df.filter(_to_backtick_identifiers(predicate)) for predicate in predicates]
        )


def create_relational_source(
    database: Database, relation: str, partitioning: RangePartitioning | None = None
) -> Source:
    source_cls = StandInSource if database.stand_in_folder else RelationalSource
    return source_cls(database, relation, partitioning)


def _to_backtick_identifiers(sql: str) -> str:
    """Convert ANSI double-quoted identifiers to Spark's backtick quoting."""

    def requote(token: re.Match) -> str:
        return token[0] if token[1] is None else quoted(token[1].replace('""', '"'))

    return re.sub(r"'[^']*'|`[^`]*`|\"((?:[^\"]|\"\")*)\"", requote, sql)


def build_range_predicates(column: str, splits: Sequence[Bound]) -> list[str]:
    """Build SQL range predicates such that every row matches exactly one."""
    literals = [
        f"{x:f}" if isinstance(x, Decimal) else f"'{x}'" for x in sorted(set(splits))
    ]
    return [
        f"({column} <= {literals[0]} OR {column} IS NULL)",
        *(
            f"({column} > {low} AND {column} <= {high})"
            for low, high in pairwise(literals)
        ),
        f"({column} > {literals[-1]})",
    ]


def _parse_bound(text: str, data_type: DataType) -> Bound:
    try:
        if isinstance(data_type, NumericType):
            return Decimal(text)
        if isinstance(data_type, DateType):
            return date.fromisoformat(text)
        if isinstance(data_type, TIMESTAMP_TYPES):
            return datetime.fromisoformat(text).replace(tzinfo=None)
    except (InvalidOperation, ValueError):
        raise ConfigError(
            f"{text} is no bound for a {data_type.simpleString()} column"
        ) from None
    raise ConfigError("partitionColumn must be a number, date or timestamp")


@dataclass(frozen=True)
class CollectionSource(Source):
    collection: Collection
    schema: StructType | None = None

    def scan(self, spark: SparkSession) -> DataFrame:
        return self.collection.read(spark, self.schema)
