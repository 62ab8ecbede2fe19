"""Changes that reached the log after newer changes of their key, and exact lag ranks.

Both would sort all rows of a key or an hour in one task if written as plain windows.
Here no task sorts more than one minute of one key, or one narrow range of lags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import ORDER_FIELDS
from tidemark.operators.sequences import with_position, with_running_sums
from tidemark.session import scratch_table


def late_changes(changes: DataFrame) -> DataFrame:
    """The changes that at least one newer change of the same id overtook on the way to the log.

    Takes accepted changes; returns ``event_id, id, cdc_timestamp, arrived_at`` with
    ``overtaken_by``, the number of newer changes that arrived strictly before, and
    ``first_overtaker``, the earliest arrival among them.

    With a change at place p of its key in change order and at place r in arrival order,
    r - p of its newer changes arrived before it, plus as many as there are older ones that
    arrived after it. Those older ones are late themselves, so only late changes, which are
    few, have to be compared with each other.
    """
    order = list(ORDER_FIELDS)
    rows = scratch_table(changes.select(
        "id", "cdc_timestamp", "arrived_at", *order, F.floor(F.col("cluster_t") / 60).alias("_minute"),
        F.floor(F.unix_seconds("arrived_at") / 60).alias("_arrival_minute")), "changes")
    minutes = rows.groupBy("id", "_minute").agg(F.min("arrived_at").alias("_earliest"))
    following = lambda window: window.rowsBetween(1, Window.unboundedFollowing)
    minutes = minutes.select("id", "_minute", F.min("_earliest").over(
        following(Window.partitionBy("id").orderBy("_minute"))).alias("_in_later_minutes"))
    same_minute = F.min("arrived_at").over(following(Window.partitionBy("id", "_minute").orderBy(*order)))
    late = (rows.withColumn("_in_minute", same_minute).join(minutes, ["id", "_minute"])
            .withColumn("first_overtaker", F.least("_in_minute", "_in_later_minutes"))
            .where(F.col("first_overtaker") < F.col("arrived_at")).select("id", "event_id", "first_overtaker"))
    late = scratch_table(late, "late-changes")

    # Only keys with late changes are put in order, and only late changes go on from there.
    placed = rows.join(late.select("id").distinct(), "id", "left_semi")
    placed = with_position(placed, ["id"], "_arrival_minute", ["arrived_at", *order], "_arrival_place")
    placed = with_position(placed, ["id"], "_minute", order, "_place")
    late = scratch_table(placed.join(late.drop("id"), "event_id"), "placed-late-changes")
    overtaken = _older_arriving_later(late)
    count = F.col("_arrival_place") - F.col("_place") + F.coalesce("_older_later", F.lit(0))
    return late.join(overtaken, "event_id", "left").select(
        "event_id", "id", "cdc_timestamp", "arrived_at", count.cast("long").alias("overtaken_by"), "first_overtaker")


def _older_arriving_later(late: DataFrame) -> DataFrame:
    """For each event id, the number of the key's older changes in ``late`` that arrived after it.

    The counting of a merge sort: at each level, blocks of 2^level neighbours in change order
    pair up, and a change of the right block counts those of the left that arrive after it.
    Every two changes of a key are on two sides at exactly one level.
    """
    numbered = with_position(late.select("event_id", "id", "cluster_t", "cluster_i", "_minute", "_arrival_minute",
                                         "_arrival_place"),
                             ["id"], "_minute", list(ORDER_FIELDS), "_n").withColumn("_n", F.col("_n") - 1)
    sizes = late.groupBy("id").agg((F.count(F.lit(1)) - 1).alias("_last")).where("_last > 0")
    levels = numbered.join(sizes, "id").select(
        "event_id", "id", "_n", "_arrival_minute", "_arrival_place",
        F.explode(F.sequence(F.lit(0), F.length(F.bin("_last")) - 1)).alias("_level"))
    levels = levels.withColumns({"_pair": F.expr("shiftright(_n, _level + 1)"),
                                 "_right": F.expr("shiftright(_n, _level) % 2 = 1")})
    counted = with_running_sums(levels, ["id", "_level", "_pair"], "_arrival_minute", ["_arrival_place"],
                                {"_left_before": (~F.col("_right")).cast("long")})
    left_after = F.expr("shiftleft(1L, _level)") - F.col("_left_before")  # a left block with a right one is full
    return counted.where("_right").groupBy("event_id").agg(F.sum(left_after).alias("_older_later"))


def exact_quantiles(values: DataFrame, group: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Nearest-rank quantiles of each group, with ``n`` (its rows) and ``greatest``.

    A quantile is the smallest value with at least ceil(q * n) values at or below it. Equal
    values are counted first. The counts of narrow ranges, each a thousandth wide relative to
    its values, tell which range holds a quantile; only the values of that range are sorted.
    """
    size = F.floor(F.log1p(F.abs(F.col(value)) * 1000) * 1000)
    counts = scratch_table(values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_range", F.when(F.col(value) < 0, -size).otherwise(size)), "values")
    ranges = counts.groupBy(group, "_range").agg(F.sum("_n").alias("_n"), F.max(value).alias("_greatest"))
    upto = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.withColumns({"_upto": F.sum("_n").over(upto), "n": F.sum("_n").over(Window.partitionBy(group)),
                                 "greatest": F.max("_greatest").over(Window.partitionBy(group))})
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.ceil(F.lit(q) * F.col("n")).alias("rank"))
                                 for name, q in quantiles.items()])).alias("q")
    holding = (ranges.select(group, "_range", "n", "greatest", "_upto", (F.col("_upto") - F.col("_n")).alias("_before"), wanted)
               .where((F.col("q.rank") > F.col("_before")) & (F.col("q.rank") <= F.col("_upto"))))
    within = Window.partitionBy(group, "_range", "q.name").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    reached = counts.join(holding, [group, "_range"]).withColumn("_rank", F.col("_before") + F.sum("_n").over(within))
    return reached.where(F.col("_rank") >= F.col("q.rank")).groupBy(group).agg(
        F.first("n").alias("n"), F.first("greatest").alias("greatest"),
        *[F.min(F.when(F.col("q.name") == name, F.col(value))).alias(name) for name in quantiles])
