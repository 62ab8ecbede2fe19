"""Data-quality and consistency reports over the log, the replica and the source snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.columns import with_evaluated
from tidemark.functions.timestamps import start_of
from tidemark.mapping import PLAYERS
from tidemark.operators import decode as D
from tidemark.operators.changes import accepted_changes, change_order, compact
from tidemark.operators.lateness import exact_quantiles, late_changes
from tidemark.operators.merge import live_rows, upsert_merge
from tidemark.sources.tables import read_log, read_table

REPLICA_COLUMNS = PLAYERS.replica_columns


def _lags(spark: SparkSession, folder: str) -> DataFrame:
    ch = accepted_changes(read_log(spark, folder)).where(F.col("has_cluster_time"))
    lag = (F.unix_micros("arrived_at") - F.col("cluster_t") * 1_000_000) / F.lit(1_000_000.0)
    return ch.select(start_of(F.timestamp_seconds("cluster_t"), 3600).alias("hour"), lag.alias("lag"))


def replication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Exact capture-to-log lag per hour of change time: nearest-rank p50 and p99, and the maximum."""
    lags = exact_quantiles(_lags(spark, folder), "hour", "lag", {"lag_p50": 0.5, "lag_p99": 0.99})
    return lags.select("hour", F.col("n").alias("changes"), "lag_p50", "lag_p99", F.col("greatest").alias("lag_max"))


def replication_lag_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate lag percentiles per hour from mergeable quantile sketches (rank error 1/accuracy)."""
    per = _lags(spark, folder).groupBy("hour").agg(
        F.count(F.lit(1)).alias("changes"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("p"))
    return per.select("hour", "changes", F.col("p")[0].alias("lag_p50"), F.col("p")[1].alias("lag_p90"),
                      F.col("p")[2].alias("lag_p99"))


def arrival_order_replica(spark: SparkSession, folder: str) -> DataFrame:
    """The replica as arrival order alone would build it, flagged where it differs from change order."""
    last, first = F.struct(*PLAYERS.mutable_columns), F.struct(*sorted(PLAYERS.insert_only))
    by_key = accepted_changes(read_log(spark, folder)).groupBy("id").agg(
        F.max_by(last, "arrival").alias("l"), F.min_by(first, "arrival").alias("f"),
        F.max_by(last, change_order()).alias("newest"))
    values = [F.col(f"{'f' if c in PLAYERS.insert_only else 'l'}.{c}").alias(c) for c in REPLICA_COLUMNS if c != "id"]
    return by_key.select("id", *values, (~F.col("l").eqNullSafe(F.col("newest"))).alias("differs_from_backfill"))


def replica_source_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Every key of the live replica or the source snapshot, classified as matching, differing or missing."""
    replica = read_table(spark, folder, "replica_players")
    live = live_rows(upsert_merge(replica, compact(accepted_changes(read_log(spark, folder)))))
    snap = read_table(spark, folder, "player_docs").select(
        F.col("_id").alias("id"), F.coalesce("username", F.lit("")).alias("s_username"),
        F.coalesce("level", F.lit(0)).alias("s_level"), F.coalesce("score", F.lit(0)).cast("long").alias("s_score"),
        F.lit(True).alias("_in_source"))
    r = live.select("id", "username", "level", "score", F.lit(True).alias("_in_replica"))
    j = r.join(snap, "id", "full_outer")
    diffs = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"s_{c}")), F.lit(c))
                               for c in ("username", "level", "score")])
    status = (F.when(F.col("_in_replica").isNull(), "missing_in_replica")
              .when(F.col("_in_source").isNull(), "missing_in_source")
              .when(diffs != "", "differs").otherwise("match"))
    return j.select("id", status.alias("status"),
                    F.when(status == "differs", diffs).alias("differing"))


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that reached the log after a newer change of the same key."""
    late = late_changes(accepted_changes(read_log(spark, folder)))
    delay = (F.unix_micros("arrived_at") - F.unix_micros("first_overtaker")) / 1_000_000.0
    return late.select("event_id", "id", "cdc_timestamp", "arrived_at", "overtaken_by", delay.alias("delay_seconds"))


def document_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level fields and JSON types found in the players' full documents."""
    dec = D.decode_envelopes(D.players_messages(read_log(spark, folder)))
    dec = dec.where(F.col("decoded") & (F.col("full_document_kind") == "object"))
    entries = F.map_entries(F.variant_get(J.field(D.env(), "full_document"), "$", "map<string,variant>"))
    dec = with_evaluated(dec.select("topic", "partition", "offset", "value", entries.alias("entries")), {"written": F.when(
        F.exists("entries", lambda e: J.form_unknown(e["value"])),
        F.from_json(F.get_json_object(J.decode_utf8(F.col("value")), "$.full_document"), "map<string,string>"))})
    fields = F.transform("entries", lambda e: F.struct(
        e["key"].alias("field"), J.json_type(e["value"], F.col("written")[e["key"]]).alias("json_type")))
    found = D.distinct_positions(dec.select("topic", "partition", "offset", fields.alias("fields")))
    return found.select(F.inline("fields")).groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("messages"))


def invalid_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which mapped field failed, and how, for each invalid-document rejection."""
    v = D.distinct_positions(D.validated_messages(read_log(spark, folder)).where(F.col("reject_reason") == "invalid_document").select(
        "topic", "partition", "offset", "value", "payload_source", D.field_problems().alias("problems")))
    found = v.select("value", "payload_source", F.explode("problems").alias("p"))
    # Of very long numbers only the text tells whether they are integers.
    places = F.coalesce(*[F.when((F.col("payload_source") == source) & (F.col("p.field") == name),
                                 F.get_json_object(J.decode_utf8(F.col("value")), J.path(source, name)))
                          for source in ("document_key", "full_document") for name, _ in PLAYERS.checked_fields])
    problem = F.when(F.col("p.problem").isin("fraction", "out_of_range"), F.when(
        J.integer_text(places), "out_of_range").otherwise("fraction")).otherwise(F.col("p.problem"))
    return found.groupBy(F.col("p.field").alias("field"), problem.alias("problem")).agg(F.count(F.lit(1)).alias("messages"))


def replica_by_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Replica size after each hourly batch of log arrivals, starting from the prior replica.

    Instead of re-merging the replica after every batch, each key's state is
    carried forward only at the batches where it changes: the last change per
    (key, batch) is found by a partial aggregate, a running maximum over the
    key's few batches gives its state after each batch, and the per-batch deltas
    of row, live and tombstone counts are summed over the (small) batch timeline.
    """
    log = read_log(spark, folder)
    players = log.where(F.col("topic") == PLAYERS.topic)
    span = players.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    batches = span.select(F.explode(F.sequence(
        start_of(F.col("lo"), 3600) + F.expr("interval 1 hour"),
        start_of(F.col("hi"), 3600) + F.expr("interval 1 hour"),
        F.expr("interval 1 hour"))).alias("batch_end"))
    ch = accepted_changes(log).withColumn(
        "batch_end", start_of(F.col("arrived_at"), 3600) + F.expr("interval 1 hour"))
    order = F.struct("cluster_t", "cluster_i", "event_id")
    per = ch.groupBy("id", "batch_end").agg(F.max_by(F.struct(order.alias("o"), "cdc_operation"), order).alias("last"))
    w = Window.partitionBy("id").orderBy("batch_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = per.withColumn("s", F.max("last").over(w)).withColumn(
        "prev", F.lag("s").over(Window.partitionBy("id").orderBy("batch_end")))
    replica = read_table(spark, folder, "replica_players").select(
        "id", F.col("cdc_operation").alias("r_op"), F.lit(True).alias("in_replica"))
    state = state.join(replica, "id", "left")
    def is_dead(op: F.Column) -> F.Column:
        return F.coalesce(op == "delete", F.lit(False)).cast("int")

    now_dead = is_dead(F.col("s.cdc_operation"))
    before_dead = F.when(F.col("prev").isNotNull(), is_dead(F.col("prev.cdc_operation"))).otherwise(
        F.when(F.col("in_replica"), is_dead(F.col("r_op"))))
    existed = F.col("prev").isNotNull() | F.col("in_replica").isNotNull()
    deltas = state.select("batch_end",
                          F.when(existed, 0).otherwise(1).alias("d_rows"),
                          (now_dead - F.coalesce(before_dead, F.lit(0))).alias("d_dead"))
    per_batch = deltas.groupBy("batch_end").agg(F.sum("d_rows").alias("d_rows"), F.sum("d_dead").alias("d_dead"))
    # The prior replica enters as deltas ordered before the first batch.
    base = read_table(spark, folder, "replica_players").agg(
        F.count(F.lit(1)).alias("d_rows"), F.count_if(F.col("cdc_operation") == "delete").alias("d_dead"))
    base = base.select(F.lit(None).cast("timestamp").alias("batch_end"), "d_rows", "d_dead")
    timeline = (batches.join(per_batch, "batch_end", "left").fillna(0, ["d_rows", "d_dead"])
                .unionByName(base))
    # The timeline has one row per hour of the log's span.
    tw = Window.orderBy(F.col("batch_end").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = timeline.withColumn("c_rows", F.sum("d_rows").over(tw)).withColumn(
        "c_dead", F.sum("d_dead").over(tw)).where(F.col("batch_end").isNotNull())
    rows = F.col("c_rows").cast("long")
    dead = F.col("c_dead").cast("long")
    return out.select("batch_end", rows.alias("rows"), (rows - dead).alias("live"), dead.alias("tombstones"))
