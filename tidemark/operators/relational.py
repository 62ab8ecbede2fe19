"""Documents of any shape as typed relational tables, without a mapping written by hand."""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.columns import with_evaluated
from tidemark.functions.leaves import leaves, pointer, read_json
from tidemark.functions.timestamps import rfc3339_to_timestamp
from tidemark.operators.changes import change_order
from tidemark.operators.decode import decode_envelopes
from tidemark.operators.merge import DELETE
from tidemark.session import scratch_table

DOCUMENT = ["database", "collection", "doc_id"]
LINKS = ("doc_id", "parent", "positions")
"""Columns of every table: the document, and the list positions of the parent row and of the row itself."""

MOST_PATHS = 5000
"""Collections with more paths use data as field names. They get no tables of their own, only rows of values."""

CHUNK = 50_000


def logged_documents(log: DataFrame) -> DataFrame:
    """database, collection, doc_id and document (JSON text) of each document that the log leaves, of all topics.

    A document's last change in change order counts, and a delete removes it. Messages without
    a text id, an operation, a namespace or a full document do nothing.
    """
    gone = F.col("operation_type") == DELETE
    doc_id = J.string_value(J.field(F.col("_env"), "document_key", "_id"))
    changes = decode_envelopes(log).where("event_id <> '' and operation_type <> '' and database <> '' and collection <> ''").where(
        gone | (F.col("full_document_kind") == "object")).select(
        "database", "collection", doc_id.alias("doc_id"), "event_id", "partition", "offset", F.coalesce("cluster_t", F.lit(0)).alias("cluster_t"),
        F.coalesce("cluster_i", F.lit(0)).alias("cluster_i"), F.when(~gone, F.col("value")).alias("message")).where("doc_id is not null")
    last = changes.groupBy(*DOCUMENT).agg(F.max_by(F.struct("message"), change_order()).alias("last"))
    return last.where("last.message is not null").select(*DOCUMENT, J.decode_utf8(F.col("last.message")).alias("message"))


def document_values(documents: DataFrame) -> DataFrame:
    """A row for each value in the documents that is not null, an object or a list.

    ``path`` is its JSON Pointer with ``*`` for list positions, which ``positions`` holds.
    ``steps`` are the path's names, null for a place in a list; ``kind`` is the value's own type.
    """
    schema = pa.schema([(name, pa.string()) for name in (*DOCUMENT, "path", "positions")] + [
        ("steps", pa.list_(pa.string())), ("kind", pa.string()), ("value", pa.string())])
    # JSON can write half of a surrogate pair, which is no character.
    text = lambda value: value.encode("utf-8", "replace").decode()

    def flatten(batches):
        rows = []
        for batch in batches:
            for *document, message in zip(*(column.to_pylist() for column in batch.columns)):
                for steps, positions, kind, value in leaves(read_json(message)["full_document"]):
                    steps = [step and text(step) for step in steps]
                    rows.append((*document, pointer(steps), ",".join(map(str, positions)), steps, kind, text(value)))
                    if len(rows) == CHUNK:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return documents.select(*DOCUMENT, "message").mapInArrow(
        flatten, "database string, collection string, doc_id string, path string, positions string, steps array<string>, kind string, value string")


def path_types(values: DataFrame) -> DataFrame:
    """database, collection, path, its places (distinct steps) and the first type that fits all its values.

    Types are tried in this order: boolean, bigint, double, timestamp, string.
    """
    every = F.bool_and
    kind = F.col("kind")
    fits = (F.when(every(kind == "boolean"), "boolean").when(every(kind == "bigint"), "bigint")
            .when(every(kind.isin("bigint", "double")), "double")
            .when(every(F.when(kind == "string", rfc3339_to_timestamp(F.col("value")).isNotNull()).otherwise(False)), "timestamp")
            .otherwise("string"))
    return values.groupBy("database", "collection", "path").agg(fits.alias("type"), F.collect_set("steps").alias("places"))


def _typed(value: Column, kind: str) -> Column:
    """A parsed value in its column's type; null for null, objects and lists."""
    if kind == "timestamp":
        return rfc3339_to_timestamp(J.string_value(value))
    if kind != "string":
        return F.try_variant_get(value, "$", kind)
    nested = J.type_name(value).rlike("^(OBJECT|ARRAY)")
    return F.when(~nested, F.try_variant_get(value, "$", "string"))


def _unused(name: str, used: set[str]) -> str:
    """A name of letters, digits and underscores that differs from all used ones, in more than case."""
    plain = re.sub(r"\W+", "_", name, flags=re.ASCII).strip("_")[:80] or "value"
    free, n = plain, 1
    while free.lower() in used:
        n += 1
        free = f"{plain}_{n}"
    used.add(free.lower())
    return free


def _rows(documents: DataFrame, lists: tuple) -> DataFrame:
    """doc_id, parent, positions and node (parsed): one row per document, or per element of the list at these steps."""
    links = documents.select("doc_id", F.lit(None).cast("string").alias("parent"), F.lit("").alias("positions"), "message")
    rows = with_evaluated(links, {"node": J.field(F.parse_json("message"), "full_document")})
    names = []
    for step in lists:
        if step is not None:
            names.append(step)
            continue
        elements = F.try_variant_get(J.member(F.col("node"), *names), "$", "array<variant>")
        rows = rows.select("doc_id", F.col("positions").alias("parent"), F.posexplode(elements).alias("at", "node")).select(
            "doc_id", "parent", F.concat_ws(",", F.when(F.col("parent") != "", F.col("parent")), F.col("at").cast("string")).alias("positions"), "node")
        names = []
    return rows


def relational_tables(documents: DataFrame, types: DataFrame) -> tuple[dict[str, DataFrame], list[tuple]]:
    """A typed table for each collection and for each of its lists, by name, and where each column comes from.

    A table has one row per document or list element, empty ones too. Its ``doc_id`` and
    ``parent`` are the ``doc_id`` and ``positions`` of the row in the parent table that it belongs
    to. The second result lists (database, collection, path, table, column, type). Lists without
    any value have no table. ``types`` comes from :func:`path_types`.

    Only the paths pass through the driver. Collections with more than :data:`MOST_PATHS` are left out.
    """
    narrow = types.groupBy("database", "collection").agg(F.count("*").alias("n")).where(F.col("n") <= MOST_PATHS)
    tables = defaultdict(dict)
    for row in types.join(narrow, ["database", "collection"]).collect():
        for steps in map(tuple, row.places):
            depth = max((at + 1 for at, step in enumerate(steps) if step is None), default=0)
            tables[row.database, row.collection, steps[:depth]][steps[depth:]] = (row.path, row.type)
            for at in range(depth):  # lists of lists: every level links to the one above
                if at == 0 or steps[at - 1] is None:
                    tables[row.database, row.collection, steps[:at]]
    order = lambda steps: [(step is not None, step or "") for step in steps]
    made, origins, used = {}, [], set()
    for database, collection, lists in sorted(tables, key=lambda t: (t[0], t[1], order(t[2]))):
        table = _unused("_".join([database, collection, *filter(None, lists)]), used)
        taken, columns = set(LINKS), []
        for steps, (path, kind) in sorted(tables[database, collection, lists].items(), key=lambda c: order(c[0])):
            name = _unused("_".join(steps), taken)
            columns.append(_typed(J.member(F.col("node"), *steps), kind).alias(name))
            origins.append((database, collection, path, table, name, kind))
        here = documents.where((F.col("database") == database) & (F.col("collection") == collection))
        made[table] = _rows(here, lists).select(*LINKS, *columns)
    return made, origins


def write_relational_tables(log: DataFrame, target: str) -> DataFrame:
    """Write the log's current documents as typed tables into ``target`` and return their values.

    Each table of :func:`relational_tables` is a Parquet folder under its own name; the table
    ``columns`` in ``target/catalog`` says where every column comes from. The result has a row per
    value: database, collection, doc_id, path, positions, type and value (as text).
    """
    spark = log.sparkSession
    documents = scratch_table(logged_documents(log), "logged-documents", by=("database", "collection"))
    values = scratch_table(document_values(documents), "document-values")
    types = scratch_table(path_types(values), "path-types")
    made, origins = relational_tables(documents, types)
    for name, table in made.items():
        table.write.parquet(f"{target}/tables/{name}")
    spark.createDataFrame(origins, "database string, collection string, path string, table string, column string, type string").coalesce(
        1).write.parquet(f"{target}/catalog/columns")
    return values.join(types.drop("places"), ["database", "collection", "path"]).select(*DOCUMENT, "path", "positions", "type", "value")
