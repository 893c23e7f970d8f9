"""Tests for exact column profiling of tables that exceed the per-task cell limit."""

import pytest
from pyspark.sql.functions import spark_partition_id

from loadbay.operators import profiling
from tests.comparing import to_multiset


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(profiling, "CELLS_PER_TASK", 500)
    monkeypatch.setattr(profiling, "SAMPLED_CELLS", 100)


@pytest.mark.parametrize("size", [1000, 8000])
def test_partition_size_stays_bounded_as_table_grows(spark, small_tasks, size):
    df = spark.range(size, numPartitions=1).selectExpr("id", "-id AS other")
    counts_df = profiling._value_counts(df, [0, 1], size)
    partition_sizes = [
        n for _, n in counts_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2 * size and max(partition_sizes) < 600


def test_frequent_and_rare_values_are_counted_exactly(spark, small_tasks):
    df = spark.range(2000, numPartitions=2).selectExpr(
        "id",
        "CASE WHEN id < 1000 THEN 7 WHEN id < 1500 THEN id END AS skewed",
        "double(CASE id WHEN 1 THEN '-0.0' WHEN 2 THEN 'NaN' WHEN 3 THEN 'NaN' "
        "ELSE string(id) END) AS x",
        "CASE id WHEN 0 THEN 'A' WHEN 1 THEN 'a ' WHEN 2 THEN '' ELSE 'a' END AS `a.b`",
        "map('key', id % 1000) AS pairs",
    )
    assert to_multiset(profiling.profile_columns(df)) == to_multiset(
        [
            ("id", 0, 2000, 1, 0.0, 1999.0, None, None, None),
            ("skewed", 500, 501, 1000, 7.0, 1499.0, None, None, None),
            ("x", 0, 1998, 2, 0.0, 1999.0, None, None, None),
            ("a.b", 0, 4, 1997, None, None, None, None, 2),
            ("pairs", 0, 1000, 2, None, None, None, None, None),
        ]
    )
