"""Neighbours and positions of rows in their key's order, across buckets."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators.sequences import with_latest, with_neighbour, with_position, with_running_sums


@pytest.fixture(scope="module")
def steps(spark):
    return spark.sql("select * from values ('a', 0, 1), ('a', 0, 2), ('a', 2, 9), ('b', 1, 5) as (id, bucket, n)")


def rows(df, *columns):
    """The values, once it is sure that no table of buckets is sent to all machines."""
    assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
    return sorted(map(tuple, df.select("id", "n", *columns).collect()))


def test_neighbours(steps):
    before = with_neighbour(steps, ["id"], "bucket", ["n"], [], "prev", "near")
    assert rows(before, "near.n") == [("a", 1, None), ("a", 2, 1), ("a", 9, 2), ("b", 5, None)]
    after = with_neighbour(steps, ["id"], "bucket", ["n"], [], "next", "near")
    assert rows(after, "near.n") == [("a", 1, 2), ("a", 2, 9), ("a", 9, None), ("b", 5, None)]


def test_positions_sums_and_latest_values(steps):
    placed = with_position(steps, ["id"], "bucket", ["n"], "place", firsts=("n",))
    assert rows(placed, "place", "first_n") == [("a", 1, 1, 1), ("a", 2, 2, 1), ("a", 9, 3, 1), ("b", 5, 1, 5)]
    summed = with_running_sums(steps, ["id"], "bucket", ["n"], {"total": F.col("n")})
    assert rows(summed, "total") == [("a", 1, 1), ("a", 2, 3), ("a", 9, 12), ("b", 5, 5)]
    even = steps.withColumn("even", F.when(F.col("n") % 2 == 0, F.col("n")))
    assert rows(with_latest(even, ["id"], "bucket", ["n"], "even", "last"), "last") == [
        ("a", 1, None), ("a", 2, 2), ("a", 9, 2), ("b", 5, None)]
