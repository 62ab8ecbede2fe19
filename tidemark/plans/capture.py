"""Capture jobs: read the change feed, resume from saved positions, publish envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.event_ids import derive_event_id, document_id
from tidemark.functions.timestamps import utc_day
from tidemark.mapping import PLAYERS
from tidemark.operators import capture as C
from tidemark.operators.changes import compact, dedupe_events, typed_messages
from tidemark.operators.merge import upsert_merge
from tidemark.operators.mirror import current_documents
from tidemark.operators.quarantine import quarantine_from_validated
from tidemark.session import scratch_table
from tidemark.sources.feed_files import read_feed_files
from tidemark.sources.tables import read_raw_changes, read_table

RAW_COLUMNS = ["_id", "operationType", "clusterTime", "wallTime", "ns", "documentKey",
               "fullDocument", "updateDescription"]


def change_feed_scan(spark: SparkSession, folder: str, database: str = PLAYERS.database,
                     collection: str = PLAYERS.collection) -> DataFrame:
    """Every change of one database and collection, all operations, copies kept."""
    return C.in_namespace(read_raw_changes(spark, folder), database, collection)


def event_id_derive(spark: SparkSession, folder: str) -> DataFrame:
    """The string event id of each distinct raw change id."""
    ids = read_raw_changes(spark, folder).select(F.col("_id").alias("raw_id")).distinct()
    return ids.select("raw_id", derive_event_id(F.col("raw_id")).alias("event_id"))


def event_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Raw change events projected to the envelope's fields, one per event."""
    return C.normalize(C.distinct_events(read_raw_changes(spark, folder)))


def normalized_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """The changes of a folder of feed files projected to the envelope's fields, one per event.

    Broken lines are written as they stand to a quarantine table.
    """
    changes, broken = read_feed_files(spark, path)
    scratch_table(broken, "quarantine")
    return C.normalize(C.distinct_events(changes))


def envelope_encode(spark: SparkSession, folder: str) -> DataFrame:
    """The published JSON envelope of each normalized change, one per event id."""
    return C.encode(C.normalize(read_raw_changes(spark, folder)).dropDuplicates(["event_id"]))


def change_feed_resume(spark: SparkSession, folder: str, database: str = PLAYERS.database,
                       collection: str = PLAYERS.collection) -> DataFrame:
    """The collection's changes strictly after the latest usable saved position.

    The saved cluster time is a literal bound, so the scan skips what lies before it.
    """
    changes = C.in_namespace(read_raw_changes(spark, folder), database, collection)
    saved = C.latest_saved_positions(read_table(spark, folder, "token_saves")).where(F.col("namespace") == f"{database}.{collection}")
    position = saved.first()
    if position:
        changes = changes.where(F.col("clusterTime.T") >= position.saved_t)
    return C.distinct_events(C.after_saved_position(changes, saved)).select(*RAW_COLUMNS)


def log_publish(spark: SparkSession, folder: str, key: str = "event_id") -> DataFrame:
    """One log message per players change of the feed, written as a log table.

    The message key is the event id or, with ``key="document_id"``, the changed document's id.
    """
    changes = C.in_namespace(read_raw_changes(spark, folder), PLAYERS.database, PLAYERS.collection)
    events = C.normalize(changes).dropDuplicates(["event_id"]).withColumn("document_id", document_id(F.col("document_key")))
    return scratch_table(C.to_messages(C.encode(events, keep=("document_id",)), PLAYERS.topic, key), "log")


def source_to_replica(spark: SparkSession, folder: str) -> DataFrame:
    """The prior replica with the feed's players changes merged in, without a log in between.

    Every change becomes an envelope and is validated like a message. Rejected ones are
    written to a quarantine table and the merged replica to a table of its own, both under
    the session's checkpoint folder.
    """
    changes = C.in_namespace(read_raw_changes(spark, folder), PLAYERS.database, PLAYERS.collection)
    messages = C.to_messages(C.encode(C.normalize(changes).dropDuplicates(["event_id"])), PLAYERS.topic).select(
        "*", F.lit(0).alias("partition"), F.xxhash64("key").alias("offset"), F.current_timestamp().alias("timestamp"))
    validated = scratch_table(typed_messages(messages), "messages")
    scratch_table(quarantine_from_validated(validated), "quarantine")
    compacted = compact(dedupe_events(validated.where(F.col("reject_reason").isNull())))
    return scratch_table(upsert_merge(read_table(spark, folder, "replica_players"), compacted), "replica")


def post_image_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each players update with the source document as it is now, if it still exists."""
    changes = C.in_namespace(read_raw_changes(spark, folder), PLAYERS.database, PLAYERS.collection)
    updates = C.distinct_events(changes.where(F.col("operationType") == "update"))
    return C.post_images(updates, read_table(spark, folder, "player_docs"))


def document_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """The current whole document of every captured collection, rebuilt from the feed and written as a table."""
    return scratch_table(current_documents(read_raw_changes(spark, folder)), "documents")


def namespace_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Change counts per source namespace, UTC day and operation."""
    changes = C.distinct_events(read_raw_changes(spark, folder))
    day = utc_day(F.col("clusterTime.T"))
    return changes.groupBy(F.col("ns.db").alias("db"), F.col("ns.coll").alias("coll"),
                           day.alias("day"), "operationType").agg(F.count(F.lit(1)).alias("changes"))


def capture_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per namespace, the changes beyond the last saved position and the oldest one's age."""
    raw = read_raw_changes(spark, folder).where(F.col("ns").isNotNull() & F.col("clusterTime").isNotNull())
    changes = C.distinct_events(raw)
    saved = C.latest_saved_positions(read_table(spark, folder, "token_saves"))
    pending = C.after_saved_position(changes, saved).withColumn(
        "namespace", F.concat_ws(".", F.col("ns.db"), F.col("ns.coll")))
    counts = pending.groupBy("namespace").agg(
        F.count(F.lit(1)).alias("pending"),
        F.timestamp_seconds(F.min("clusterTime.T")).alias("oldest_pending"))
    namespaces = changes.select(F.concat_ws(".", F.col("ns.db"), F.col("ns.coll")).alias("namespace")).distinct()
    return (namespaces.join(saved.select("namespace", "saved_at"), "namespace", "left")
            .join(counts, "namespace", "left")
            .select("namespace", "saved_at", F.coalesce("pending", F.lit(0)).cast("long").alias("pending"),
                    "oldest_pending"))


# Reference SQL (DuckDB dialect) over the tables registered as views by name.
CHANGE_FEED_SCAN_SQL = """
SELECT * FROM raw_changes WHERE ns.db = 'game' AND ns.coll = 'players'
"""

NAMESPACE_VOLUME_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id) AS rn FROM raw_changes) WHERE rn = 1)
SELECT ns.db AS db, ns.coll AS coll, CAST(make_timestamp(clusterTime.T * 1000000) AS DATE) AS day,
       operationType, count(*) AS changes
FROM d GROUP BY ALL
"""
