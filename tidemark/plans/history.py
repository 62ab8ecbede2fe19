"""Jobs over the ordered history of each key's accepted changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import start_of
from tidemark.operators.changes import accepted_changes
from tidemark.operators.sequences import with_neighbour, with_position
from tidemark.session import materialize
from tidemark.sources.tables import read_log

ORDER = ["cluster_t", "cluster_i", "event_id"]
KEY = ["id"]
HOUR = "_hour"


def _changes(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Accepted changes with an hour bucket of the change order for hot-key splitting.

    Materialized once, as the ordered-history jobs read them in several branches, and only
    with the columns that the job needs besides key and order.
    """
    ch = accepted_changes(read_log(spark, folder)).select(*KEY, *ORDER, *columns)
    return materialize(ch.withColumn(HOUR, F.floor(F.col("cluster_t") / 3600)))


def player_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each replica row with its validity interval."""
    ch = _changes(spark, folder, "username", "level", "score", "created_at", "updated_at", "cdc_operation", "cdc_timestamp")
    ch = with_position(ch, KEY, HOUR, ORDER, "version", firsts=("created_at",))
    ch = with_neighbour(ch, KEY, HOUR, ORDER, ["cdc_timestamp"], "next", "_next")
    return ch.select(
        "id", F.col("version").cast("int"), "event_id", F.col("cdc_timestamp").alias("valid_from"),
        F.col("_next.cdc_timestamp").alias("valid_to"), F.col("_next").isNull().alias("is_current"),
        "username", "level", "score", F.col("first_created_at").alias("created_at"),
        "updated_at", "cdc_operation")


def column_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each username, level or score value a change altered relative to the key's previous change."""
    ch = _changes(spark, folder, "username", "level", "score")
    ch = with_neighbour(ch, KEY, HOUR, ORDER, ["username", "level", "score"], "prev", "_prev")
    ch = ch.where(F.col("_prev").isNotNull())
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_prev.{c}").cast("string").alias("old_value"),
                 F.col(c).cast("string").alias("new_value"))
        for c in ("username", "level", "score")])
    exploded = ch.select("event_id", "id", F.inline(rows))
    return exploded.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def delete_revive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys deleted and later brought back, with delete and revival counts."""
    ch = _changes(spark, folder, "cdc_operation", "cdc_timestamp")
    ch = with_neighbour(ch, KEY, HOUR, ORDER, ["cdc_operation"], "prev", "_prev")
    is_delete = F.coalesce(F.col("cdc_operation") == "delete", F.lit(False))
    revival = ~is_delete & F.coalesce(F.col("_prev.cdc_operation") == "delete", F.lit(False))
    order = F.struct(*[F.col(c) for c in ORDER])
    per_key = ch.groupBy("id").agg(
        F.count_if(is_delete).alias("deletes"),
        F.count_if(revival).alias("revivals"),
        F.max_by(F.when(revival, F.col("cdc_timestamp")), F.when(revival, order)).alias("last_revived_at"),
        F.max_by(F.col("cdc_operation"), order).alias("_last_op"))
    return per_key.where(F.col("revivals") > 0).select(
        "id", "deletes", "revivals", "last_revived_at",
        (~F.coalesce(F.col("_last_op") == "delete", F.lit(False))).alias("live_now"))


def created_at_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose changes carry more than one creation time."""
    ch = accepted_changes(read_log(spark, folder))
    order = F.struct(*[F.col(c) for c in ORDER])
    per_key = ch.groupBy("id").agg(
        F.count_distinct("created_at").alias("values"),
        F.min_by(F.struct("created_at"), order).alias("_first"),
        F.min("created_at").alias("earliest"), F.max("created_at").alias("latest"))
    return per_key.where(F.col("values") >= 2).select(
        "id", "values", F.col("_first.created_at").alias("kept"), "earliest", "latest")


def key_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's changes counted by operation."""
    ch = accepted_changes(read_log(spark, folder))
    op = F.col("cdc_operation")
    named = ("insert", "update", "replace", "delete")
    return ch.groupBy("id").agg(
        *[F.count_if(op == n).alias(f"n_{n}") for n in named],
        F.count_if(~op.isin(*named)).alias("n_other"),
        F.count(F.lit(1)).alias("n_total"))


def hot_key_topk(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k keys with the most changes and their share of all accepted changes."""
    from pyspark.sql import Window
    counts = materialize(accepted_changes(read_log(spark, folder)).groupBy("id").agg(
        F.count(F.lit(1)).alias("changes")))
    top = counts.orderBy(F.col("changes").desc(), F.col("id")).limit(k)
    total = counts.agg(F.sum("changes").alias("_total")).select(
        F.lit(None).cast("string").alias("id"), F.lit(None).cast("long").alias("changes"), "_total")
    both = top.withColumn("_total", F.lit(None).cast("long")).unionByName(total)
    # At most k + 1 rows meet in this window.
    both = both.withColumn("_all", F.max("_total").over(Window.partitionBy()))
    ranked = both.where(F.col("id").isNotNull()).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col("id"))))
    return ranked.select(F.col("rank").cast("int"), "id", "changes",
                         (F.col("changes") / F.col("_all")).alias("share"))


def operation_mix_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted changes per hour of change time and operation, with distinct keys."""
    ch = accepted_changes(read_log(spark, folder))
    return ch.groupBy(start_of(F.col("cdc_timestamp"), 3600).alias("hour"), "cdc_operation").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("id").alias("distinct_keys"))


def approx_distinct_keys_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted changes per hour with an approximate distinct key count.

    The sketches err by under 1 % as a rule and, unlike plain registers, count few keys exactly.
    """
    ch = accepted_changes(read_log(spark, folder))
    return ch.groupBy(start_of(F.col("cdc_timestamp"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", 14)).cast("double").alias("distinct_keys"))
