"""Gapless numbering of rows inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 20_000


def with_rank(df: DataFrame, group: list[str], order: list[str], name: str,
              rows: int | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group``, without sorting a group in one task.

    Every group is cut into blocks by a hash of ``order``; rows are numbered inside a
    block and shifted by the sizes of the blocks before it. ``df`` is read twice, so it
    should be a stored table. ``order`` should identify a row: rows equal in it are
    numbered in any order. Null groups count as a group of their own. ``rows`` is the
    number of rows, counted when it is not given.
    """
    blocks = (df.count() if rows is None else rows) // ROWS_PER_BLOCK + 1
    keys = [f"_g{i}" for i in range(len(group))]
    # Null-safe join keys: a null group becomes a struct that holds a null.
    keyed = df.withColumns({k: F.struct(g) for k, g in zip(keys, group)}).withColumn(
        "_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = keyed.groupBy(*keys, "_block").count().select(
        *keys, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    inside = Window.partitionBy(*keys, "_block").orderBy(*order)
    return (keyed.withColumn("_n", F.row_number().over(inside))
            .join(shifts, [*keys, "_block"])
            .withColumn(name, F.col("_shift") + F.col("_n") - 1)
            .drop(*keys, "_block", "_n", "_shift"))
