"""Jobs over the message log's positions: consumption, lag, gaps, redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.mapping import PLAYERS
from tidemark.operators import decode as D
from tidemark.operators import positions as P
from tidemark.operators.quarantine import quarantine_rows
from tidemark.session import scratch_table
from tidemark.sources.tables import read_log, read_raw_changes, read_table

LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
GROUP = "cdc-sync"


def log_consume(spark: SparkSession, folder: str, group_id: str = GROUP,
                topic: str = PLAYERS.topic) -> DataFrame:
    """The topic's messages from the group's committed offsets on, partition by partition."""
    return P.consume_from_commits(read_log(spark, folder), read_table(spark, folder, "offset_commits"),
                                  group_id, topic).select(*LOG_COLUMNS)


def consumer_lag(spark: SparkSession, folder: str, group_id: str = GROUP) -> DataFrame:
    """How far the replication consumer group is behind each log partition's end."""
    return P.consumer_lag(read_log(spark, folder), read_table(spark, folder, "offset_commits"), group_id)


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing offsets inside each log partition."""
    return P.offset_gaps(read_log(spark, folder))


def commit_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Progress table, written for later resumes: next offset per log partition, last change id per namespace."""
    return scratch_table(P.progress_table(read_log(spark, folder), read_raw_changes(spark, folder)), "progress")


def _decoded_with_ids(spark: SparkSession, folder: str) -> DataFrame:
    dec = D.decode_envelopes(read_log(spark, folder)).where(F.col("decoded"))
    return dec.where(F.coalesce(F.col("event_id"), F.lit("")) != "")


def redelivery_dedup(spark: SparkSession, folder: str, topic: str = PLAYERS.topic) -> DataFrame:
    """The topic without redelivered or repeated messages: first delivery of each event kept.

    Messages group by event id, and those without one by their position, so no group is hot.
    """
    messages = D.decode_envelopes(read_log(spark, folder).where(F.col("topic") == topic))
    named = F.col("decoded") & (F.coalesce(F.col("event_id"), F.lit("")) != "")
    first = messages.select(*LOG_COLUMNS, F.when(named, F.col("event_id")).alias("event"),
                            F.when(~named, F.struct("partition", "offset")).alias("position")).groupBy(
        "event", "position").agg(F.min_by(F.struct(*LOG_COLUMNS), F.struct("timestamp", "partition", "offset")).alias("m"))
    return first.select("m.*")


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events the log holds at two or more positions, with copy counts and arrival span."""
    dec = _decoded_with_ids(spark, folder).select("topic", "partition", "offset", "event_id", "timestamp", F.sha2("value", 256).alias("digest"))
    dec = D.distinct_positions(dec)
    grouped = dec.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("topic", "partition").alias("partitions"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        (F.min("digest") == F.max("digest")).alias("identical"))
    return grouped.where(F.col("copies") >= 2)


def malformed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected players-topic messages with their position, reason and original bytes, written as a quarantine table."""
    return scratch_table(quarantine_rows(read_log(spark, folder)), "quarantine")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per partition and reason, with the offsets they span."""
    q = quarantine_rows(read_log(spark, folder))
    return q.groupBy("partition", "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))


def consumption_reconcile(spark: SparkSession, folder: str, topic: str = PLAYERS.topic) -> DataFrame:
    """Per partition: consumed = accepted + rejected, and how many accepted were redeliveries."""
    log = read_log(spark, folder).where(F.col("topic") == topic)
    v = D.distinct_positions(D.validated_messages(log))
    v = scratch_table(v.select("partition", "offset", "event_id", "decoded",
                               F.col("reject_reason").isNull().alias("accepted")), "messages")
    with_id = v.where(F.col("decoded") & (F.coalesce(F.col("event_id"), F.lit("")) != ""))
    firsts = with_id.groupBy("event_id").agg(F.min(F.struct("partition", "offset")).alias("first_pos"))
    again = (with_id.join(firsts, "event_id").where(F.col("accepted") & (F.struct("partition", "offset") > F.col("first_pos")))
             .groupBy("partition").agg(F.count(F.lit(1)).alias("redelivered")))
    counts = v.groupBy("partition").agg(F.count(F.lit(1)).alias("consumed"), F.count_if("accepted").alias("accepted"),
                                        F.count_if(~F.col("accepted")).alias("rejected"))
    out = counts.join(again, "partition", "left").fillna(0, ["redelivered"])
    return out.withColumn("balanced", F.col("consumed") == F.col("accepted") + F.col("rejected"))


# Reference SQL (DuckDB dialect) over the tables registered as views by name.
_LAST_COMMITS_SQL = """
last_commits AS (
  SELECT topic, "partition", committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                 ORDER BY commit_time DESC, committed_offset DESC) AS rn
    FROM offset_commits WHERE group_id = 'cdc-sync') WHERE rn = 1)
"""

OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM change_log),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nx FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nx - 1 AS gap_end, nx - "offset" - 1 AS missing
FROM n WHERE nx > "offset" + 1
"""

CONSUMER_LAG_SQL = "WITH " + _LAST_COMMITS_SQL + """,
pos AS (SELECT DISTINCT topic, "partition", "offset" FROM change_log),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset, min("offset") AS first_offset
         FROM pos GROUP BY 1, 2),
behind AS (SELECT p.topic, p."partition", count(*) AS n FROM pos p
           LEFT JOIN last_commits c USING (topic, "partition")
           WHERE c.committed_offset IS NULL OR p."offset" >= c.committed_offset GROUP BY 1, 2)
SELECT e.topic, e."partition", e.end_offset, c.committed_offset,
       e.end_offset - coalesce(c.committed_offset, e.first_offset) AS lag_offsets,
       coalesce(b.n, 0) AS lag_messages
FROM ends e LEFT JOIN last_commits c USING (topic, "partition")
LEFT JOIN behind b USING (topic, "partition")
"""

LOG_CONSUME_SQL = "WITH " + _LAST_COMMITS_SQL + """,
m AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY "partition", "offset") AS rn
        FROM change_log WHERE topic = 'cdc.game.players') WHERE rn = 1)
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp"
FROM m LEFT JOIN last_commits c USING (topic, "partition")
WHERE c.committed_offset IS NULL OR m."offset" >= c.committed_offset
"""
