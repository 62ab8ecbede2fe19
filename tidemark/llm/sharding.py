"""Shards of near-equal bytes, cut by a k-d tree over the documents' metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.ranks import with_rank
from tidemark.session import scratch_table

STEP_BITS = 10
"""Each pass over the points narrows a cut to one of 2^10 ranges of keys."""

COORDINATE_BITS, TIE_BITS = 18, 42


@dataclass
class Node:
    """A box of the tree: its range of shards, and once split, where."""
    first: int
    shards: int
    dimension: int = 0
    cut: int = 0
    left: int = -1
    right: int = -1


def category(column: str) -> Column:
    """A text column as a coordinate from 0 to 1; equal texts are at one place, null at 0."""
    return F.coalesce((F.pmod(F.xxhash64(column), F.lit(1 << 20)) + 1) / (1 << 20), F.lit(0.0)) * F.col(
        column).isNotNull().cast("double")


def magnitude(column: str, most: float = 2.0 ** 40) -> Column:
    """A count as a coordinate from 0 to 1, on a logarithmic scale."""
    return F.least(F.lit(1.0), F.log2(F.greatest(F.coalesce(column, F.lit(0)), F.lit(0)) + 1.0) / F.log2(F.lit(most)))


def shard_by_kd_tree(points: DataFrame, shards: int, weight: str, dimensions: list[Column],
                     identity: list[str]) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) so that each shard's sum of ``weight`` is nearly equal.

    The tree splits a box at the weighted median along the dimension in which its points
    spread widest, until it has as many leaves as shards (where those are not a power of
    two, at the share that the two sides need). ``dimensions`` are coordinates from 0 to 1.
    Points at one coordinate are told apart by a hash of ``identity``, so a value that
    holds a third of all rows is split too; only rows with equal ``identity`` stay together.

    Only the cuts reach the driver, one for each shard at most. A row's shard depends on
    the row and the cuts alone. ``points`` is read several times for each level of the
    tree: store it first, without the texts. An empty table gives an empty result.
    """
    tie = F.shiftrightunsigned(F.xxhash64(*identity), 64 - TIE_BITS)
    keys = F.array(*[F.shiftleft((F.least(F.greatest(d, F.lit(0.0)), F.lit(1.0)) * ((1 << COORDINATE_BITS) - 1))
                                 .cast("long"), TIE_BITS) + tie for d in dimensions])
    keyed = points.withColumn("_keys", keys)
    nodes = [Node(0, shards)]
    level = [0] if shards > 1 else []
    while level:
        _choose_dimensions(keyed.withColumn("_node", _leaf(nodes)), nodes, level, len(dimensions))
        _choose_cuts(keyed.withColumn("_node", _leaf(nodes)), nodes, level, weight)
        following = []
        for at in level:
            node = nodes[at]
            left = node.shards // 2
            node.left, node.right = len(nodes), len(nodes) + 1
            nodes += [Node(node.first, left), Node(node.first + left, node.shards - left)]
            following += [n for n in (node.left, node.right) if nodes[n].shards > 1]
        level = following
    first = F.array(*[F.lit(n.first) for n in nodes])
    return keyed.withColumn("shard", F.get(first, _leaf(nodes))).drop("_keys")


def _leaf(nodes: list[Node]) -> Column:
    """The number of the unsplit node that a row's keys lead to."""
    depth = max(1, len(nodes).bit_length())
    fields = {name: F.array(*[F.lit(getattr(n, name)).cast("long") for n in nodes])
              for name in ("dimension", "cut", "left", "right")}

    def step(at: Column, _: Column) -> Column:
        key = F.get(F.col("_keys"), F.get(fields["dimension"], at).cast("int"))
        below = F.when(key < F.get(fields["cut"], at), F.get(fields["left"], at)).otherwise(F.get(fields["right"], at))
        return F.when(F.get(fields["left"], at) < 0, at).otherwise(below.cast("int"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(0), step)


def _choose_dimensions(placed: DataFrame, nodes: list[Node], level: list[int], dimensions: int) -> None:
    spread = [F.shiftright(F.max(F.get("_keys", F.lit(d))), TIE_BITS) - F.shiftright(F.min(F.get("_keys", F.lit(d))), TIE_BITS)
              for d in range(dimensions)]
    widths = placed.where(F.col("_node").isin(level)).groupBy("_node").agg(F.array(*spread).alias("widths"))
    for row in widths.collect():  # a row for each node of the level
        nodes[row["_node"]].dimension = max(range(dimensions), key=lambda d: (row.widths[d], -d))


def _choose_cuts(placed: DataFrame, nodes: list[Node], level: list[int], weight: str) -> None:
    """Set each node's cut to the key at which the left side has its share of the weight."""
    lows, befores, goals = dict.fromkeys(level, 0), dict.fromkeys(level, 0), {}
    shift = COORDINATE_BITS + TIE_BITS
    dimension = F.array(*[F.lit(n.dimension) for n in nodes])
    keyed = placed.withColumn("_key", F.get("_keys", F.get(dimension, F.col("_node"))))
    open_nodes = list(level)
    while open_nodes and shift > 0:
        shift -= STEP_BITS
        low = F.get(F.array(*[F.lit(lows.get(n, 0)).cast("long") for n in range(len(nodes))]), F.col("_node"))
        bucket = F.shiftright(F.col("_key") - low, shift)
        ranges = (keyed.where(F.col("_node").isin(open_nodes)).withColumn("_bucket", bucket)
                  .where(F.col("_bucket").between(0, (1 << STEP_BITS) - 1))
                  .groupBy("_node", "_bucket").agg(F.sum(weight).alias("w"), F.count("*").alias("n")))
        running = Window.partitionBy("_node").orderBy("_bucket")
        ranges = ranges.withColumns({"upto": F.sum("w").over(running),
                                     "all": F.sum("w").over(Window.partitionBy("_node"))})
        if not goals:
            totals = {r["_node"]: r["all"] for r in ranges.select("_node", "all").distinct().collect()}
            goals = {n: totals.get(n, 0) * (nodes[n].shards // 2) / nodes[n].shards for n in level}
        goal = F.get(F.array(*[F.lit(float(goals.get(n, 0) - befores.get(n, 0))) for n in range(len(nodes))]),
                     F.col("_node"))
        crossing = ranges.where((F.col("upto") >= goal) & (F.col("upto") - F.col("w") < goal))
        found = {r["_node"]: r for r in crossing.collect()}  # a row for each node of the level
        for n in list(open_nodes):
            if n not in found:  # a box without weight
                open_nodes.remove(n)
                continue
            r = found[n]
            start, before = lows[n] + (r["_bucket"] << shift), befores[n] + r.upto - r.w
            if r.n == 1 or shift == 0:
                nearer_after = (before + r.w - goals[n]) < (goals[n] - before)
                nodes[n].cut = start + (1 << shift) if nearer_after else start
                open_nodes.remove(n)
            else:
                lows[n], befores[n] = start, before


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Place every document in a shard, and number it there, with near-equal bytes per shard."""
    text = F.coalesce("text", F.lit(""))
    points = scratch_table(spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "shard-points")
    placed = shard_by_kd_tree(points, shards, "size", [category("source"), category("lang"), magnitude("size")],
                              ["doc_id", "text_crc32"])
    return with_rank(placed, ["shard"], ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
