"""Whole documents as they stand after all changes of a feed, partial updates included."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.event_ids import derive_event_id, document_id
from tidemark.functions.patches import CUT, REMOVE, SET, patched
from tidemark.operators.capture import plain_json
from tidemark.operators.merge import DELETE
from tidemark.session import scratch_table


def field_changes(description: Column) -> Column:
    """The field changes (kind, path, size, value) that an update's description lists."""
    parsed = J.parse_text(description)
    change = lambda kind, path, size, value: F.struct(
        F.lit(kind).alias("kind"), path.alias("path"), size.cast("int").alias("size"), value.cast("string").alias("value"))
    nothing = F.lit(None)
    parts = [
        F.transform(F.map_entries(F.try_variant_get(parsed, "$.updatedFields", "map<string,variant>")),
                    lambda e: change(SET, e["key"], nothing, F.coalesce(F.to_json(e["value"]), F.lit("null")))),
        F.transform(F.try_variant_get(parsed, "$.removedFields", "array<string>"), lambda path: change(REMOVE, path, nothing, nothing)),
        F.transform(F.try_variant_get(parsed, "$.truncatedArrays", "array<struct<field:string,newSize:int>>"),
                    lambda cut: change(CUT, cut["field"], cut["newSize"], nothing))]
    return F.concat(*[F.coalesce(part, F.array().cast("array<struct<kind:int,path:string,size:int,value:string>>")) for part in parts])


def _patched(documents: pa.Array, changes: pa.Array) -> pa.Array:
    return pa.array([d and patched(d, c) for d, c in zip(documents.to_pylist(), changes.to_pylist())], pa.string())


def current_documents(changes: DataFrame) -> DataFrame:
    """database, collection, doc_id, document (plain JSON) and complete for each document left.

    Changes apply in the order of cluster time and event id; a missing time is the earliest.
    A delete removes the document and a full document replaces it. An update without one
    changes single fields; where there is no document yet, it starts from the document key.
    ``complete`` tells that a full document came since the last removal. Changes without a
    namespace or document id, and other operations without a full document, do nothing.

    A document's last removal or full document is found first, so only later updates count.
    Of these, a change that is repeated on the same path later is left out, which never
    alters the result. What meets in one task thus grows with the fields of a document, not
    with its changes. Repeated events need no other care for the same reason.
    """
    at = F.struct(F.coalesce("clusterTime.T", F.lit(0)).alias("t"), F.coalesce("clusterTime.I", F.lit(0)).alias("i"),
                  derive_event_id(F.col("_id")).alias("event_id"))
    full = F.when(J.is_json(F.col("fullDocument")), F.col("fullDocument"))
    rows = changes.select(
        F.struct(F.col("ns.db").alias("database"), F.col("ns.coll").alias("collection"), _key(F.col("documentKey")).alias("doc_id")).alias("doc"),
        at.alias("at"), (F.col("operationType") == DELETE).alias("gone"), (F.col("operationType") == "update").alias("partial"),
        full.alias("full"), "documentKey", "updateDescription").where("doc.database is not null and doc.collection is not null and doc.doc_id is not null")
    whole = rows.where("gone or full is not null").groupBy("doc").agg(
        F.max_by(F.struct("gone", "full"), "at").alias("last"), F.max("at").alias("since"))
    whole = scratch_table(whole, "whole-documents")

    updates = rows.where("partial and full is null").select("doc", "at", "documentKey", "updateDescription")
    updates = updates.join(whole.select("doc", "since"), "doc", "left").where("since is null or at > since")
    begun = updates.groupBy("doc").agg(F.min_by("documentKey", "at").alias("key"))
    fields = updates.select("doc", "at", F.inline(field_changes(F.col("updateDescription"))))
    fields = fields.groupBy("doc", "kind", "path", "size").agg(F.max_by("value", "at").alias("value"), F.max("at").alias("at"))
    fields = fields.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("at", "kind", "path", "size", "value"))).alias("fields"))

    found = whole.join(begun, "doc", "full_outer").join(fields, "doc", "left")
    complete = F.coalesce(~F.col("last.gone"), F.lit(False))
    found = found.select("doc.*", "fields", complete.alias("complete"), F.when(complete, F.col("last.full")).otherwise(
        F.col("key")).alias("document")).where("document is not null")
    # Only documents with changed fields are handed to Python.
    changed = F.arrow_udf(_patched, "string")(F.when(F.col("fields").isNotNull(), F.col("document")), "fields")
    return found.select("database", "collection", "doc_id", plain_json(F.coalesce(changed, "document")).alias("document"), "complete")


def _key(document_key: Column) -> Column:
    """The id in a document key: text as it is, an object id in lower case, anything else as its JSON text."""
    return F.coalesce(document_id(document_key), F.get_json_object(document_key, "$._id"))
