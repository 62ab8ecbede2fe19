"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.ranks import with_rank
from tidemark.session import scratch_table

CYCLE = (5.0, 2.0, 1.0)
"""Weights of the sources in code point order, repeating."""

SHARE, CAP = 1.5, 2
SHORT_WORDS, SHORT_PRIOR = 50, 0.5
"""A text under 50 words starts from half the rate of the others of its source."""

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, share: float = SHARE, cap: float = CAP) -> DataFrame:
    """From (source, source_size) the words to take from each source, as ``target``.

    Sources weigh 5, 2, 1, 5, ... in code point order, null last, and share ``share`` times
    all words. A target stops at ``cap`` times its source; what is above is shared by
    weight among the others until none is above. The table has a row for each source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*[F.lit(w) for w in CYCLE]), (F.row_number().over(order) - 1) % len(CYCLE))
    full = F.col("source_size") * float(cap)
    # Sources fill up in the order of full / weight; a level is right for those not yet full.
    filling = Window.orderBy("full_at", F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    levels = (sizes.withColumn("weight", weight).withColumn("full_at", full / F.col("weight"))
              .withColumns({"total": F.sum("source_size").over(everything) * share,
                            "filled": F.coalesce(F.sum(full).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
                            "open": F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))})
              .withColumn("level", (F.col("total") - F.col("filled")) / F.col("open")))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.coalesce(F.least(full, level * F.col("weight")), full)).select(
        "source", "source_size", "target")


def balance(cells: DataFrame, cap: int = CAP, steps: int = 60, close: float = 1e-9) -> DataFrame:
    """Solve each source's convex dual by Newton steps over all cells; returns (source, multiplier).

    ``cells`` has source, prior, words and target: the words of a source whose documents
    start from the rate ``prior`` (above 0, below ``cap``). Among all rates from 0 to
    ``cap`` that take ``target`` words from the source, the balanced ones are nearest to
    the priors in relative entropy: the odds rate / (cap - rate) are the prior's times
    exp(multiplier). The gradient and curvature are sums over the cells, taken by Spark in
    each step; every source's step is limited to 4. A source whose target is its cap, or 0,
    has no finite multiplier and gets +-infinity.
    """
    total = cells.groupBy("source").agg(F.sum("words").alias("all"), F.first("target").alias("target"))
    multipliers = scratch_table(total.select("source", F.when(F.col("target") >= F.col("all") * cap, math.inf)
                                             .when(F.col("target") <= 0, -math.inf).otherwise(0.0).alias("multiplier")),
                                "multipliers")
    for _ in range(steps):
        rate = tilted_rate(F.col("prior"), F.col("multiplier"), cap)
        sums = _with_multiplier(cells, multipliers).groupBy("source", "multiplier").agg(
            (F.first("target") - F.sum(F.col("words") * rate)).alias("gap"), F.first("target").alias("target"),
            F.sum(F.col("words") * rate * (1 - rate / cap)).alias("curvature"))
        step = F.greatest(F.lit(-4.0), F.least(F.lit(4.0), F.col("gap") / F.col("curvature")))
        settled = (F.abs("multiplier") == math.inf) | (F.abs("gap") <= F.col("target") * close)
        sums = scratch_table(sums.select("source", settled.alias("settled"), F.when(settled, F.col("multiplier"))
                                         .otherwise(F.col("multiplier") + step).alias("multiplier")), "multipliers")
        multipliers = sums.select("source", "multiplier")
        if sums.where(~F.col("settled")).isEmpty():
            break
    return multipliers


def _with_multiplier(df: DataFrame, multipliers: DataFrame) -> DataFrame:
    named = multipliers.withColumnRenamed("source", "_source")
    return df.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def tilted_rate(prior, multiplier, cap: int):
    """The prior rate with its odds multiplied by exp(multiplier)."""
    return F.when(multiplier == math.inf, float(cap)).when(multiplier == -math.inf, 0.0).otherwise(
        cap / (1 + (cap / prior - 1) * F.exp(-multiplier)))


def _extra_copies(classes: pd.DataFrame) -> pd.DataFrame:
    """Round one source's classes of equally long texts, longest first, carrying the error on."""
    classes = classes.sort_values(["size", "prior"], ascending=[False, True])
    owed, extras = 0.0, []
    for size, rate, n in zip(classes["size"], classes["rate"], classes["n"]):
        owed += (rate - math.floor(rate)) * n * size
        extra = min(n, max(0, round(owed / size))) if size else 0
        owed -= extra * size
        extras.append(extra)
    return classes.assign(extra=extras)[["source", "size", "prior", "rate", "extra"]]


def mix_sources(docs: DataFrame, identity: list[str], cap: int = CAP) -> DataFrame:
    """Add source_size, target and ``copies``: how often the mix takes each document.

    ``docs`` has source, size (words) and prior, besides the columns of ``identity``, which
    tell documents apart; store it first, without the texts. Rates from :func:`balance`
    become whole copies: documents of one source, size and prior get the rate rounded down,
    and as many of them one more, picked by hash, as bring the source nearest to its
    target. Reruns pick the same. Null sources form one source; empty texts get no copy
    beyond the rounded-down rate, and an empty table gives an empty result.
    """
    classes = docs.groupBy("source", "size", "prior").agg(F.count("*").alias("n"))
    classes = scratch_table(classes, "mix-classes")
    sizes = classes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = scratch_table(source_targets(sizes, cap=cap), "mix-targets")
    named = targets.withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source"))
    cells = classes.groupBy("source", "prior").agg(F.sum(F.col("size") * F.col("n")).alias("words"))
    multipliers = balance(cells.join(named, same).drop("_source"), cap)
    rated = _with_multiplier(classes, multipliers).withColumn(
        "rate", tilted_rate(F.col("prior"), F.col("multiplier"), cap)).drop("multiplier")
    extras = rated.groupBy("source").applyInPandas(
        _extra_copies, "source string, size long, prior double, rate double, extra long")
    extras = scratch_table(extras.select(F.col("source").alias("_source"), F.col("size").alias("_size"),
                                         F.col("prior").alias("_prior"), "rate", "extra"), "mix-copies")
    docs = docs.withColumn("_pick", F.xxhash64(*identity))
    ranked = with_rank(docs, ["source", "size", "prior"], ["_pick", *identity], "_rank")
    ranked = ranked.join(extras, same & (F.col("size") == F.col("_size")) & (F.col("prior") == F.col("_prior")))
    copies = F.floor("rate") + (F.col("_rank") < F.col("extra")).cast("long")
    return (ranked.withColumn("copies", copies).drop("_source").join(named, same)
            .drop("_source", "_size", "_prior", "_pick", "_rank", "rate", "extra"))


def _sized(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.withColumn("size", size).withColumn(
        "prior", F.when(F.col("size") < SHORT_WORDS, SHORT_PRIOR).otherwise(1.0))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    docs = _sized(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source"))
    docs = scratch_table(docs.drop("text"), "mix-docs")
    return mix_sources(docs, ["doc_id"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, with their own columns.

    Documents are known by doc_id and text; rows equal in both are taken equally often.
    Other columns may have any names.
    """
    key = {"_id": F.col("doc_id"), "_text": F.xxhash64("text")}
    rows = _sized(docs.select("doc_id", "text", "source")).withColumns(key).select("_id", "_text", "source", "size", "prior")
    rows = scratch_table(rows, "mix-docs")
    copies = mix_sources(rows, ["_id", "_text"]).groupBy("_id", "_text").agg(F.max("copies").alias("_copies"))
    taken = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("hash")).join(
        copies.where("_copies > 0"), F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_text")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("row.*")
