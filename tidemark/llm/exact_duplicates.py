"""Exact duplicates of texts, found through an extendible-hash index."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import scratch_table

CAPACITY = 100_000
"""Different texts that a bucket of the index holds before it is split."""

SPARE_DOUBLINGS = 4
"""How often the directory may double beyond the size that evenly filled buckets would need."""


def normalised(text: Column) -> Column:
    """The text with every run of white space (space, tab, LF, VT, FF, CR) as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def with_bucket(entries: DataFrame, capacity: int) -> DataFrame:
    """Add the ``bucket`` of each entry, from the leading bits of its ``key``.

    A bucket is named by the bits that its keys begin with. It starts as the whole range of
    keys; whatever holds more than ``capacity`` entries is split in two by its next bit. The
    directory says for each run of leading bits which bucket holds it, so it has some 16
    rows for each bucket at most.
    """
    most = math.ceil(math.log2(max(entries.count() / capacity, 1)))
    depth = most + SPARE_DOUBLINGS if most else 0
    leading = F.substring(F.lpad(F.bin("key"), 64, "0"), 1, depth)
    slots = entries.groupBy(leading.alias("slot")).agg(F.count("*").alias("n"))
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth")).withColumn(
        "bucket", F.concat(F.lit("b"), F.substring(F.col("slot"), F.lit(1), F.col("depth"))))
    fitting = levels.groupBy("bucket", "depth").agg(F.sum("n").alias("n")).where(
        (F.col("n") <= capacity) | (F.col("depth") == depth)).drop("n")
    directory = levels.join(fitting, ["bucket", "depth"]).groupBy("slot").agg(F.min_by("bucket", "depth").alias("bucket"))
    return entries.withColumn("slot", leading).join(directory, "slot").drop("slot")


def text_index(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """An index of the different texts: bucket, key, place, text_sha256, keep_id and group_size.

    Texts with the same key are compared as a whole, byte by byte; copies are combined where
    they are read, so a text with very many copies is moved only once for each task. Each
    bucket, a range of keys, then goes to one task, which chains texts that share a key by
    their ``place``. The index is written to the shared checkpoint folder with a folder for
    each bucket.
    """
    text = normalised(F.col("text"))
    texts = docs.select("doc_id", text.alias("text")).withColumn("key", F.xxhash64("text"))
    entries = texts.groupBy("key", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = scratch_table(entries.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "texts")
    chain = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    owned = with_bucket(entries, capacity).repartition("bucket").withColumn("place", F.row_number().over(chain) - 1)
    return scratch_table(owned, "text-index", by=("bucket",))


def exact_duplicates(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every document.

    Texts are equal if they are identical once each run of white space is one space; a null
    text is an empty one. ``keep_id`` is the smallest doc_id with the text, and ``kept`` marks
    that document. Repeated rows share a verdict and count each in ``group_size``. A null
    doc_id is never the smallest; where a text has no other, keep_id is null and kept is true.
    Other columns are ignored, and an empty table gives an empty result.
    """
    index = text_index(docs, capacity)
    text = normalised(F.col("text"))
    hashed = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"))
    found = hashed.join(index.drop("bucket", "place"), ["key", "text_sha256"])
    kept = F.col("keep_id").isNull() | F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and the one document kept of it."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
