"""Typed tables made from documents of any shape, against plain Python and against their own values."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import envelope, log_df, log_rows
from tidemark.functions.timestamps import rfc3339_to_timestamp
from tidemark.operators.relational import write_relational_tables
from tidemark.plans.collections import collections_to_tables
from tidemark.sources.tables import LOG_SCHEMA, read_log


def distinct_names(pairs):
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated name")
    return dict(pairs)


def documents_of(log):
    """The last whole document of each id, one message at a time."""
    last = {}
    for row in log:
        try:
            message = json.loads(bytes(row.value).decode("utf-8", "replace"), object_pairs_hook=distinct_names)
            namespace = message["namespace"]
            doc = namespace["database"], namespace["collection"], message["document_key"]["_id"]
            time = message.get("cluster_time") or {"T": 0, "I": 0}
            at = time["T"], time["I"], message["id"].encode(), row.partition, row.offset
        except (TypeError, ValueError, KeyError, AttributeError):
            continue
        operation, document = message.get("operation_type"), message.get("full_document")
        if all(isinstance(name, str) for name in doc) and doc[0] and doc[1] and message["id"] and operation and (
                operation == "delete" or isinstance(document, dict)):
            last[doc] = max(last.get(doc, ((-1,),)), (at, None if operation == "delete" else document), key=lambda c: c[0])
    return {doc: document for doc, (_, document) in last.items() if document is not None}


def values_of(node, path="", positions=()):
    if isinstance(node, dict):
        for name, value in node.items():
            yield from values_of(value, path + "/" + name.replace("~", "~0").replace("/", "~1"), positions)
    elif isinstance(node, list):
        for at, value in enumerate(node):
            yield from values_of(value, path + "/*", (*positions, at))
    elif node is not None:
        yield path, ",".join(map(str, positions)), node


def found(rows):
    result = {(r.database, r.collection, r.doc_id, r.path, r.positions): r for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_values_of_whole_log(spark, request, folder):
    path = request.getfixturevalue(folder)
    want = {(*doc, *place): value for doc, document in documents_of(read_log(spark, path).collect()).items()
            for *place, value in values_of(document)}
    got = found(collections_to_tables(spark, path).collect())
    assert got.keys() == want.keys() and len({key[1] for key in got}) > 1
    for key, row in got.items():
        assert row.value == want[key] if isinstance(want[key], str) else json.loads(row.value) == want[key]


def tables(spark, folder):
    """The written tables' values by (database, collection, doc_id, path, positions), and the tables' rows."""
    values, rows = {}, {}
    for origin in spark.read.parquet(f"{folder}/catalog/columns").collect():
        table = spark.read.parquet(f"{folder}/tables/{origin.table}")
        assert dict(table.dtypes)[origin.column] == origin.type
        rows[origin.table] = table.collect()
        for row in rows[origin.table]:
            if row[origin.column] is not None:
                values[origin.database, origin.collection, row.doc_id, origin.path, row.positions] = row[origin.column]
    return values, rows


# Made-up documents with fields that clash, change their type or need escapes.
ODD = [{"_id": "a", "n": 1, "N": 2, "x/y": "p", "x~y": 5.0, "doc_id": "own", "it's": True, "": "none", "t": "2026-03-01T10:00:00+02:00",
        "list": [1, 2.5, None], "mixed": 7, "deep": [[{"k": "v"}], [], [{}, {"k": None}]], "*": 1, "a b.c": 9223372036854775808},
       {"_id": "b", "n": 2 ** 63 - 1, "t": "2026-03-01T10:00:00Z", "list": [], "mixed": {"in": [{"side": False}]}, "half": "\ud800", 'both\'"?': 3},
       {"_id": "c", "mixed": "seven", "list": "none", "t": None, "same": ["2026-03-01T10:00:00Z", "soon"]}, {}]


def test_tables_hold_all_values(spark, tmp_path):
    messages = [envelope(f"e{n}", "insert", doc, {"_id": f"k{n}"}) for n, doc in enumerate(ODD)]
    messages += [envelope("f1", "insert", {"_id": "x"}, {"_id": "gone"}), envelope("f2", "delete", None, {"_id": "gone"}),
                 envelope("f3", "update", {"_id": "old"}, {"_id": "k3"}, t=1), envelope("f4", "update", {"n": 1}, {"_id": 5}), "{", None]
    other = [envelope("g1", "insert", {"n": "text"}, {"_id": "k0"}, namespace={"database": "game", "collection": "../Players"})]
    log = spark.createDataFrame(log_rows(messages) + log_rows(other, topic="other"), LOG_SCHEMA)
    result = write_relational_tables(log, str(tmp_path))
    got = found(result.withColumn("time", rfc3339_to_timestamp(F.col("value"))).collect())
    types = {(key[1], key[3]): row.type for key, row in got.items()}
    assert {path: kind for (collection, path), kind in types.items() if collection == "players"} == {
        "/_id": "string", "/n": "bigint", "/N": "bigint", "/x~1y": "string", "/x~0y": "double", "/doc_id": "string", "/it's": "boolean", "/": "string",
        "/t": "timestamp", "/list/*": "double", "/list": "string", "/mixed": "string", "/mixed/in/*/side": "boolean", "/deep/*/*/k": "string",
        "/*": "bigint", "/a b.c": "double", "/half": "string", "/both'\"?": "bigint", "/same/*": "string"}
    assert types["../Players", "/n"] == "string"

    plain = {"boolean": json.loads, "bigint": int, "double": float, "string": str}
    values, rows = tables(spark, tmp_path)
    assert values == {key: row.time if row.type == "timestamp" else plain[row.type](row.value) for key, row in got.items()}
    assert sorted(r.doc_id for r in rows["game_players"]) == ["k0", "k1", "k2", "k3"]
    assert sorted((r.parent, r.positions, r.k) for r in rows["game_players_deep_2"]) == [("0", "0,0", "v"), ("2", "2,0", None), ("2", "2,1", None)]
    above = spark.read.parquet(f"{tmp_path}/tables/game_players_deep").collect()
    assert sorted((r.parent, r.positions) for r in above) == [("", "0"), ("", "1"), ("", "2")]
    assert values["game", "players", "k0", "/t", ""] == dt.datetime(2026, 3, 1, 8)


def test_log_without_documents(spark, tmp_path):
    assert write_relational_tables(log_df(spark, ["{", None]), str(tmp_path)).collect() == []
