"""Replication jobs: from the message log to the replica table.

Each function takes a session and the folder holding the tables
(``change_log.parquet``, ``replica_players.parquet``, ...) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import rfc3339_to_timestamp
from tidemark.functions import json as J
from tidemark.mapping import PLAYERS
from tidemark.operators import decode as D
from tidemark.operators.changes import accepted_changes, accepted_messages, compact, dedupe_events, typed_messages
from tidemark.operators.merge import classify_upserts, live_rows, tombstones, upsert_merge
from tidemark.operators.positions import end_offsets
from tidemark.operators.quarantine import quarantine_from_validated
from tidemark.session import materialize, scratch_table
from tidemark.sources.tables import read_log, read_table

REPLICA_COLUMNS = PLAYERS.replica_columns


def envelope_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every log message's envelope fields, one row per log row, all topics."""
    return D.envelope_columns(D.decode_envelopes(read_log(spark, folder)))


def envelope_validate(spark: SparkSession, folder: str) -> DataFrame:
    """The first rejection reason of each players-topic message, or NULL when accepted."""
    return D.validated_messages(read_log(spark, folder)).select(
        "topic", "partition", "offset", "reject_reason")


def payload_select(spark: SparkSession, folder: str) -> DataFrame:
    """Which document supplies each message's row, and that document as JSON."""
    v = D.validated_messages(read_log(spark, folder))
    v = v.where(F.col("reject_reason").isNull()
                | F.col("reject_reason").isin("no_document", "invalid_document"))
    payloads = v.select("partition", "offset", "event_id", F.col("payload_source").alias("source"),
                        D.payload_json().alias("payload"))
    return payloads.dropDuplicates(["partition", "offset"])


def record_project(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted message as a typed replica record."""
    recs = D.distinct_positions(accepted_messages(read_log(spark, folder)))
    return recs.select("partition", "offset", "event_id", "cluster_t", "cluster_i",
                       *REPLICA_COLUMNS)


def record_key_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted message's replica key and whether the event id had to stand in."""
    recs = D.distinct_positions(accepted_messages(read_log(spark, folder)))
    return recs.select("partition", "offset", "id", "from_event_id")


def cluster_time_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """The change timestamp of every decoded message, all topics."""
    dec = D.decode_envelopes(read_log(spark, folder)).where("decoded")
    dec = D.distinct_positions(dec)
    from tidemark.functions.timestamps import cluster_time_to_timestamp as to_ts
    return dec.select("topic", "partition", "offset", to_ts(F.col("cluster_t")).alias("cdc_timestamp"))


def rfc3339_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct time text of the players' documents, parsed leniently."""
    dec = D.decode_envelopes(D.players_messages(read_log(spark, folder))).where("decoded")
    texts = []
    for doc in ("full_document", "document_key"):
        for name in ("created_at", "updated_at"):
            texts.append(J.string_value(J.field(D.env(), doc, name)))
    values = dec.select(F.explode(F.array(*texts)).alias("text")).where(F.col("text").isNotNull())
    return values.distinct().select("text", rfc3339_to_timestamp(F.col("text")).alias("parsed"))


def changelog_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Net effect per key of the players topic's accepted changes."""
    return compact(accepted_changes(read_log(spark, folder))).drop("first_order", "last_order")


def replica_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The replica rebuilt from nothing by replaying the whole players topic.

    Writes the rejected messages, the next offset of each partition and the replica, in that order.
    """
    return replayed(read_log(spark, folder))


def replayed(log: DataFrame) -> DataFrame:
    """The steps of :func:`replica_backfill` for any log."""
    messages = scratch_table(typed_messages(log), "messages")
    scratch_table(quarantine_from_validated(messages), "quarantine")
    scratch_table(end_offsets(messages), "progress")
    changes = dedupe_events(messages.where(F.col("reject_reason").isNull()))
    return scratch_table(compact(changes).select(*REPLICA_COLUMNS), "replica")


def merged_replica(spark: SparkSession, folder: str) -> DataFrame:
    replica = read_table(spark, folder, "replica_players")
    compacted = compact(accepted_changes(read_log(spark, folder)))
    return upsert_merge(replica, compacted)


def upsert_merge_query(spark: SparkSession, folder: str) -> DataFrame:
    """The prior replica with all compacted changes merged in, written as a new replica table."""
    return scratch_table(merged_replica(spark, folder), "replica")


def soft_delete_apply(spark: SparkSession, folder: str) -> DataFrame:
    """The merged replica's tombstones."""
    return tombstones(merged_replica(spark, folder))


def live_replica_view(spark: SparkSession, folder: str) -> DataFrame:
    """The merged replica without tombstones."""
    return live_rows(merged_replica(spark, folder))


def upsert_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each accepted change inserts a new replica row or updates one."""
    changes = materialize(accepted_changes(read_log(spark, folder)))
    return classify_upserts(changes, compact(changes), read_table(spark, folder, "replica_players"))


AS_OF = "2026-03-05T12:00:00Z"


def replica_as_of(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """The replica as it stood at a cluster time: prior replica plus changes up to then."""
    limit = F.unix_seconds(F.lit(as_of).cast("timestamp"))
    changes = accepted_changes(read_log(spark, folder)).where(F.col("cluster_t") <= limit)
    return upsert_merge(read_table(spark, folder, "replica_players"), compact(changes))
