"""Ordered per-key neighbours and running counts that split hot keys.

A window partitioned by key alone sorts all of a key's rows in one task; when one
key holds a large share of the data that task becomes the whole job. These
helpers also partition by a bucket that rises with the order (for example the
hour of the change time). Rows are sorted per (key, bucket); only one boundary
row per (key, bucket) crosses buckets, through a per-bucket table whose window
spans a key's buckets, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order_cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order_cols])


def _join_buckets(rows: DataFrame, per_bucket: DataFrame, by: list[str]) -> DataFrame:
    """Add to each row the values of its key's bucket.

    With many keys there are nearly as many buckets as rows. They are merged with the rows,
    which are dealt out by bucket already, and never sent as a whole to the driver and every machine.
    """
    return rows.join(per_bucket.hint("merge"), by, "left")


def with_neighbour(df: DataFrame, keys: list[str], bucket: str, order_cols: list[str],
                   value_cols: list[str], direction: str, name: str) -> DataFrame:
    """Add ``name``: a struct of the previous (``direction='prev'``) or next row's values.

    Order within a key is ``order_cols``; ``bucket`` must never decrease along that
    order. The struct holds ``order_cols`` and ``value_cols`` of the neighbour and
    is NULL for a key's first (or last) row.
    """
    payload = F.struct(*[F.col(c) for c in order_cols + value_cols])
    w = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c) for c in order_cols])
    near = F.lag(payload).over(w) if direction == "prev" else F.lead(payload).over(w)
    rows = df.withColumn(name, near)

    # Boundary rows: the last (for prev) or first (for next) row of every bucket.
    pick = F.max_by if direction == "prev" else F.min_by
    edges = df.groupBy(*keys, bucket).agg(pick(payload, _order_struct(order_cols)).alias("_edge"))
    wb = Window.partitionBy(*keys).orderBy(bucket)
    across = F.lag("_edge").over(wb) if direction == "prev" else F.lead("_edge").over(wb)
    edges = edges.select(*keys, bucket, across.alias("_across"))
    filled = _join_buckets(rows, edges, keys + [bucket])
    return filled.withColumn(name, F.coalesce(F.col(name), F.col("_across"))).drop("_across")


def with_position(df: DataFrame, keys: list[str], bucket: str, order_cols: list[str],
                  name: str, firsts: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its key's order.

    Row numbers per (key, bucket) plus the running count of earlier buckets. For each
    column in ``firsts``, ``first_<column>`` is its value in the key's first row.
    """
    w = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c) for c in order_cols])
    counts = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"), *[
        F.min_by(c, _order_struct(order_cols)).alias(f"first_{c}") for c in firsts])
    upto = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(*keys, bucket, (F.sum("_n").over(upto) - F.col("_n")).alias("_before"),
                            *[F.first(f"first_{c}").over(upto).alias(f"first_{c}") for c in firsts])
    numbered = df.withColumn(name, F.row_number().over(w))
    return _join_buckets(numbered, offsets, keys + [bucket]).withColumn(
        name, F.col(name) + F.col("_before")).drop("_before")


def with_running_sums(df: DataFrame, keys: list[str], bucket: str, order_cols: list[str],
                      sums: dict[str, Column]) -> DataFrame:
    """Add running totals (inclusive of the current row) per key in ``order_cols`` order."""
    w = (Window.partitionBy(*keys, bucket).orderBy(*[F.col(c) for c in order_cols])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = df.groupBy(*keys, bucket).agg(*[F.sum(e).alias(f"_b_{n}") for n, e in sums.items()])
    wb = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, bucket, *[
        F.coalesce(F.sum(f"_b_{n}").over(wb), F.lit(0)).alias(f"_o_{n}") for n in sums])
    out = df.withColumns({n: F.sum(e).over(w) for n, e in sums.items()})
    out = _join_buckets(out, offsets, keys + [bucket])
    return out.withColumns({n: F.col(n) + F.col(f"_o_{n}") for n in sums}).drop(
        *[f"_o_{n}" for n in sums])


def with_latest(df: DataFrame, keys: list[str], bucket: str, order_cols: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the last ``value`` that is not null up to each row, in its key's order."""
    upto = (Window.partitionBy(*keys, bucket).orderBy(*[F.col(c) for c in order_cols])
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lasts = df.where(F.col(value).isNotNull()).groupBy(*keys, bucket).agg(F.max_by(value, _order_struct(order_cols)).alias("_last"))
    # Every bucket of a key needs the last value of the buckets before it, also one without a value.
    buckets = _join_buckets(df.select(*keys, bucket).distinct(), lasts, keys + [bucket])
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(*keys, bucket, F.last("_last", ignorenulls=True).over(before).alias("_before"))
    rows = _join_buckets(df.withColumn(name, F.last(value, ignorenulls=True).over(upto)), buckets, keys + [bucket])
    return rows.withColumn(name, F.coalesce(name, "_before")).drop("_before")
