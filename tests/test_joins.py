"""Test the many-to-many join against a Python reference and check its handling of skewed keys."""

import pytest
from pyspark.sql.functions import least, lit, spark_partition_id

from loadbay.operators import joins
from tests.comparing import to_multiset


@pytest.mark.parametrize("tile_side", [4, joins.TILE_SIDE])
def test_tiled_join_matches_inner_join(frame, monkeypatch, tile_side):
    monkeypatch.setattr(joins, "TILE_SIDE", tile_side)
    edge_case_rows = [(None, 0)] * 9 + [("hub", None), ("pair", 1)]
    left_rows = [
        *edge_case_rows,
        ("fan", 0),
        ("left only", 0),
        *(("hub", n % 20) for n in range(30)),
    ]
    right_rows = [
        *edge_case_rows,
        *((key, n) for key in ("hub", "fan", "right only") for n in range(25)),
    ]
    joined_df = joins.join_many_to_many(
        frame(left_rows, "via string, a int"),
        frame(right_rows, "via string, b int"),
        "via",
    )
    assert to_multiset(joined_df) == to_multiset(
        (k, a, b) for k, a in left_rows for j, b in right_rows if k and k == j
    )


def test_high_fanout_key_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_SIDE", 50)
    skewed_df = spark.range(600, numPartitions=1).select(
        least("id", lit(0)).alias("via"), "id"
    )
    joined_df = joins.join_many_to_many(
        skewed_df, skewed_df.toDF("via", "other"), "via"
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600**2 and max(partition_sizes) < 600**2 / 4


def test_join_with_empty_side_returns_no_rows(frame):
    left_df = frame([], "via int, a int")
    right_df = frame([(1, 2)], "via int, b int")
    assert joins.join_many_to_many(left_df, right_df, "via").collect() == []
