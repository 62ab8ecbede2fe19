"""A change feed that arrives as text files, with one change in extended JSON on each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import is_json
from tidemark.functions.timestamps import rfc3339_to_timestamp


def read_feed_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The changes of a folder of feed files, as in the feed table, and the broken lines (line).

    A line that is not one whole JSON object, such as the last one of a file that was cut off,
    is broken. It gives no change and stops nothing. Documents stay JSON text.
    """
    lines = spark.read.schema("line string").text(path)
    whole = is_json(F.col("line")) & F.ltrim(F.col("line")).startswith("{")
    at = lambda path: F.get_json_object("line", path)
    changes = lines.where(whole).select(
        at("$._id").alias("_id"), at("$.operationType").alias("operationType"),
        F.when(at("$.clusterTime").isNotNull(), F.struct(
            at("$.clusterTime['$timestamp'].t").try_cast("long").alias("T"), at("$.clusterTime['$timestamp'].i").try_cast("long").alias("I"))).alias("clusterTime"),
        rfc3339_to_timestamp(at("$.wallTime['$date']")).alias("wallTime"),
        F.when(at("$.ns").isNotNull(), F.struct(at("$.ns.db").alias("db"), at("$.ns.coll").alias("coll"))).alias("ns"),
        *[at(f"$.{name}").alias(name) for name in ("documentKey", "fullDocument", "updateDescription")])
    return changes, lines.where(~whole)
