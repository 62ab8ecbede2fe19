"""Capture side: change-feed events to published log messages.

Raw change events carry extended JSON (``$oid``, ``$date``, ``$numberLong``
wrappers). They are normalized to the six-field envelope, serialized as JSON with
explicit nulls, and keyed by event id for the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.event_ids import derive_event_id, token_cluster_time, usable_token
from tidemark.functions.json import is_json
from tidemark.mapping import PLAYERS, TableMapping

# Extended-JSON wrappers that become plain JSON values in a published envelope:
# {"$oid": h} -> "h", {"$date": s} -> "s", {"$numberLong": n} -> n.
_OID = r'\{\s*"\$oid"\s*:\s*("(?:[^"\\]|\\.)*")\s*\}'
_DATE = r'\{\s*"\$date"\s*:\s*("(?:[^"\\]|\\.)*")\s*\}'
_NUMBER_LONG = r'\{\s*"\$numberLong"\s*:\s*"(-?(?:0|[1-9][0-9]*))"\s*\}'


def in_namespace(changes: DataFrame, database: str, collection: str) -> DataFrame:
    """Changes of one database and collection, exact and case-sensitive; null ns excluded."""
    return changes.where((F.col("ns.db") == database) & (F.col("ns.coll") == collection))


def with_event_id(changes: DataFrame) -> DataFrame:
    return changes.withColumn("event_id", derive_event_id(F.col("_id")))


def distinct_events(changes: DataFrame) -> DataFrame:
    """One row per change id; rows that share ``_id`` are identical copies."""
    return changes.dropDuplicates(["_id"])


def plain_json(extended: Column) -> Column:
    """Extended JSON text with object-id, date and 64-bit wrappers unwrapped, at any depth."""
    out = F.regexp_replace(extended, _OID, "$1")
    out = F.regexp_replace(out, _DATE, "$1")
    return F.regexp_replace(out, _NUMBER_LONG, "$1")


def normalize(changes: DataFrame) -> DataFrame:
    """Project raw change events to the envelope's fields (documents kept as JSON text)."""
    return with_event_id(changes).select(
        "event_id",
        F.col("operationType").alias("operation_type"),
        F.col("ns.db").alias("database"),
        F.col("ns.coll").alias("collection"),
        F.col("clusterTime.T").alias("cluster_t"),
        F.col("clusterTime.I").alias("cluster_i"),
        F.col("documentKey").alias("document_key"),
        F.col("fullDocument").alias("full_document"),
    )


SNAPSHOT_ID = "\0snapshot:"
"""What the event ids of snapshot messages begin with, so that they sort before those of all changes."""


def snapshot_changes(documents: DataFrame, mapping: TableMapping = PLAYERS) -> DataFrame:
    """Existing documents (doc_id and document, as JSON text) as normalized inserts before all changes.

    A document has the same event id whenever it is published, so repeats count once. Documents
    without an id are left out.
    """
    return documents.where("doc_id <> ''").select(
        F.concat(F.lit(SNAPSHOT_ID), "doc_id").alias("event_id"), F.lit("insert").alias("operation_type"),
        F.lit(mapping.database).alias("database"), F.lit(mapping.collection).alias("collection"),
        F.lit(0).alias("cluster_t"), F.lit(0).alias("cluster_i"),
        F.to_json(F.struct(F.col("doc_id").alias(mapping.key_field))).alias("document_key"), F.col("document").alias("full_document"))


def encode(normalized: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Serialize normalized changes as published envelopes (``event_id``, ``value``).

    Null values are written as JSON null; a missing namespace becomes empty
    strings and a missing cluster time ``{T: 0, I: 0}``. Documents are unwrapped
    from extended JSON and embedded as they are written, so numbers keep their
    digits and form. A document that is not one whole JSON value becomes null. Columns named in
    ``keep`` are carried along.
    """
    def doc(c: str) -> Column:
        return F.coalesce(F.when(is_json(F.col(c)), plain_json(F.col(c))), F.lit("null"))

    def text(c: Column) -> Column:
        return F.coalesce(F.regexp_extract(F.to_json(F.struct(c.alias("v"))), r'(?s)^\{"v":(.*)\}$', 1), F.lit("null"))

    def value(c: str, default: str | None = None) -> Column:
        given = text(F.coalesce(F.col(c), F.lit(default)) if default is not None else F.col(c))
        return F.when(given == "", F.lit("null")).otherwise(given)

    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("string")
    envelope = F.concat(
        F.lit('{"id":'), value("event_id"), F.lit(',"operation_type":'), value("operation_type"),
        F.lit(',"namespace":{"database":'), value("database", ""), F.lit(',"collection":'), value("collection", ""),
        F.lit('},"document_key":'), doc("document_key"), F.lit(',"full_document":'), doc("full_document"),
        F.lit(',"cluster_time":{"T":'), number("cluster_t"), F.lit(',"I":'), number("cluster_i"), F.lit("}}"))
    return normalized.select("event_id", envelope.alias("value"), *keep)


def to_messages(encoded: DataFrame, topic: str, key: str = "event_id") -> DataFrame:
    """Log messages: UTF-8 key and value bytes plus the topic."""
    return encoded.select(F.encode(F.col(key), "UTF-8").alias("key"),
                          F.encode(F.col("value"), "UTF-8").alias("value"),
                          F.lit(topic).alias("topic"))


def latest_saved_positions(token_saves: DataFrame) -> DataFrame:
    """Per namespace, the latest usable saved token (by saved_at, then the larger token).

    Returns ``namespace, saved_at, token, saved_t, saved_i``. Tokens that are null,
    cut short or not a resume token are ignored.
    """
    usable = token_saves.where(usable_token(F.col("token")))
    latest = usable.groupBy("namespace").agg(
        F.max_by(F.struct("saved_at", "token"), F.struct("saved_at", "token")).alias("s"))
    t, i = token_cluster_time(F.col("s.token"))
    return latest.select("namespace", F.col("s.saved_at").alias("saved_at"),
                         F.col("s.token").alias("token"), t.alias("saved_t"), i.alias("saved_i"))


def after_saved_position(changes: DataFrame, saved: DataFrame) -> DataFrame:
    """Changes strictly after their namespace's saved position, or all without one.

    Positions compare as (cluster T, cluster I, event id). Changes without a
    cluster time are excluded. ``saved`` has one row per namespace, so the join
    is planned as a broadcast once its size is known.
    """
    with_ns = with_event_id(changes).where(F.col("clusterTime").isNotNull()).withColumn(
        "namespace", F.concat_ws(".", F.col("ns.db"), F.col("ns.coll")))
    joined = with_ns.join(saved.select("namespace", "token", "saved_t", "saved_i"), "namespace", "left")
    pos = F.struct(F.col("clusterTime.T"), F.col("clusterTime.I"), F.col("event_id"))
    saved_pos = F.struct(F.col("saved_t"), F.col("saved_i"), F.col("token"))
    return joined.where(F.col("token").isNull() | (pos > saved_pos)).drop(
        "namespace", "token", "saved_t", "saved_i")


def post_images(updates: DataFrame, snapshot: DataFrame, key_field: str = "_id") -> DataFrame:
    """Attach the current source document to each update, or nulls if it is gone.

    A left join on the document id; a hot document's many updates are split by
    adaptive skew handling rather than landing in one task.
    """
    from tidemark.functions.event_ids import document_id
    keyed = with_event_id(updates).withColumn("doc_id", document_id(F.col("documentKey")))
    snap = snapshot.select(F.col(key_field).alias("doc_id"), F.lit(True).alias("found"),
                           "username", "level", "score", "created_at", "updated_at")
    return keyed.select("event_id", "doc_id").join(snap, "doc_id", "left").select(
        "event_id", "doc_id", F.coalesce("found", F.lit(False)).alias("found"),
        "username", "level", "score", "created_at", "updated_at")
