"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_table


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) to (node, root): the smallest node that each linked node reaches.

    Alternates two steps until no link changes: every node's larger neighbours are linked to
    its smallest neighbour, then its smaller ones are. Both keep the components and the links
    end as stars. A node's links are only ever reduced to their minimum and joined with it,
    so a node with very many links needs no task of its own. Each step is written to the
    shared checkpoint folder. Links with a null end, or from a node to itself, are ignored.
    """
    links = scratch_table(_ordered(links.select("a", "b").dropna()), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        links = _ordered(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        smallest = links.groupBy("a").agg(F.min("b").alias("least"))
        stars = links.join(smallest, "a")
        links = scratch_table(_ordered(stars.select("b", "least").union(stars.select("a", "least")).toDF("a", "b")), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b"), F.col("b")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
