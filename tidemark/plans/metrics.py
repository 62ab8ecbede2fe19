"""Monitoring jobs: replication counters, rates, latency histograms and write throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import start_of
from tidemark.operators import metrics as M
from tidemark.operators.sequences import with_running_sums
from tidemark.sources.tables import read_table

# The six replication counters: capture events, publish errors, token saves,
# consumed messages, batch writes and write errors.
REPLICATION_COUNTERS = [
    "cdc_capture_events_total", "cdc_capture_publish_errors_total", "cdc_capture_token_saves_total",
    "cdc_sync_messages_consumed_total", "cdc_sync_batch_writes_total", "cdc_sync_write_errors_total",
]
LATENCY_BUCKETS = "cdc_sync_upsert_latency_seconds_bucket"


def cdc_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Everything each replication counter counted across restarts."""
    return M.counter_totals(read_table(spark, folder, "metric_samples"), REPLICATION_COUNTERS)


def counter_rate(spark: SparkSession, folder: str, seconds: int = 60) -> DataFrame:
    """Per-second rate of every counter series over a trailing minute."""
    s = read_table(spark, folder, "metric_samples")
    counters = s.where(F.col("metric").rlike("(_total|_bucket|_sum|_count)$"))
    return M.trailing_rate(counters, seconds)


def latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative latency buckets of successful batch writes."""
    ok = read_table(spark, folder, "write_attempts").where(F.col("ok"))
    return M.cumulative_histogram(ok, "seconds")


def latency_quantile(spark: SparkSession, folder: str, q: float = 0.99, minutes: int = 5) -> DataFrame:
    """Estimated 99th-percentile upsert latency per five minutes from bucket counters."""
    s = read_table(spark, folder, "metric_samples").where(F.col("metric") == LATENCY_BUCKETS)
    inc = M.windowed_increases(s, minutes)
    sums = inc.groupBy("window_end", "le").agg(F.sum("increase").alias("count"))
    return M.histogram_quantile(sums, q, ["window_end"]).select(
        "window_end", "total", F.col("quantile").alias("p99"))


def error_ratio_series(spark: SparkSession, folder: str, minutes: int = 5) -> DataFrame:
    """Share of failed batch writes per five minutes across sync instances."""
    names = ["cdc_sync_write_errors_total", "cdc_sync_batch_writes_total"]
    s = read_table(spark, folder, "metric_samples").where(F.col("metric").isin(*names))
    inc = M.windowed_increases(s, minutes)
    per = inc.groupBy("window_end").agg(
        F.coalesce(F.sum(F.when(F.col("metric") == names[0], F.col("increase"))), F.lit(0.0)).alias("errors"),
        F.coalesce(F.sum(F.when(F.col("metric") == names[1], F.col("increase"))), F.lit(0.0)).alias("writes"))
    per = per.where((F.col("errors") > 0) | (F.col("writes") > 0))
    return per.withColumn("error_ratio", F.col("errors") / (F.col("errors") + F.col("writes")))


def write_throughput_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Batch writes, failures and records written per minute."""
    w = read_table(spark, folder, "write_attempts")
    per = w.groupBy(start_of(F.col("flushed_at"), 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("ok")).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("records"))), F.lit(0)).cast("long").alias("ok_records"))
    return per.withColumn("records_per_second", F.col("ok_records") / 60.0)


def counter_series_from_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The sync job's cumulative counters per instance, one point per batch write.

    Running totals are computed per (instance, hour) and offset by the totals of
    earlier hours, so a long-lived instance is not sorted by a single task.
    """
    w = read_table(spark, folder, "write_attempts").withColumn(
        "_hour", start_of(F.col("flushed_at"), 3600))
    ok = F.col("ok")
    out = with_running_sums(w, ["instance"], "_hour", ["flushed_at", "attempt_id"], {
        "batch_writes": F.when(ok, 1).otherwise(0).cast("long"),
        "write_errors": F.when(~ok, 1).otherwise(0).cast("long"),
        "records_written": F.when(ok, F.col("records")).otherwise(0).cast("long"),
        "latency_sum": F.when(ok, F.col("seconds")).otherwise(0.0),
    })
    return out.select("attempt_id", "instance", "flushed_at", "batch_writes", "write_errors",
                      "records_written", "latency_sum")


def approx_latency_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 write latency per instance and hour (rank error 1/accuracy)."""
    ok = read_table(spark, folder, "write_attempts").where(F.col("ok"))
    per = ok.groupBy("instance", start_of(F.col("flushed_at"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy).alias("p"))
    return per.select("instance", "hour", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                      F.col("p")[2].alias("p99"))


# Reference SQL (DuckDB dialect) over the tables registered as views by name.
WRITE_THROUGHPUT_PER_MINUTE_SQL = """
SELECT date_trunc('minute', flushed_at) AS minute,
       count(*) AS attempts,
       count(*) FILTER (WHERE NOT ok) AS failed,
       CAST(coalesce(sum(records) FILTER (WHERE ok), 0) AS BIGINT) AS ok_records,
       coalesce(sum(records) FILTER (WHERE ok), 0) / 60.0 AS records_per_second
FROM write_attempts
GROUP BY 1
"""

LATENCY_HISTOGRAM_SQL = """
WITH bounds(le, bound) AS (VALUES ('0.005', 0.005), ('0.01', 0.01), ('0.025', 0.025), ('0.05', 0.05),
       ('0.1', 0.1), ('0.25', 0.25), ('0.5', 0.5), ('1', 1.0), ('2.5', 2.5), ('5', 5.0), ('10', 10.0),
       ('+Inf', 'inf'::DOUBLE)),
ok AS (SELECT seconds FROM write_attempts WHERE ok)
SELECT le,
       (SELECT count(*) FROM ok WHERE seconds <= bound) AS cumulative_count,
       (SELECT coalesce(sum(seconds), 0.0) FROM ok) AS sum_seconds
FROM bounds
"""

COUNTER_SERIES_FROM_AUDIT_SQL = """
SELECT attempt_id, instance, flushed_at,
       CAST(sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER w AS BIGINT) AS batch_writes,
       CAST(sum(CASE WHEN ok THEN 0 ELSE 1 END) OVER w AS BIGINT) AS write_errors,
       CAST(sum(CASE WHEN ok THEN records ELSE 0 END) OVER w AS BIGINT) AS records_written,
       sum(CASE WHEN ok THEN seconds ELSE 0.0 END) OVER w AS latency_sum
FROM write_attempts
WINDOW w AS (PARTITION BY instance ORDER BY flushed_at, attempt_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
