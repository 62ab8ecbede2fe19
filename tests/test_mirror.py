"""Current documents rebuilt from changes, against applying the changes one at a time."""

import json
import os
import random
from collections import defaultdict

import pytest

from tidemark.functions.patches import CUT, REMOVE, SET, change_field
from tidemark.operators.mirror import current_documents
from tidemark.plans.capture import document_mirror
from tidemark.sources.tables import RAW_CHANGE_SCHEMA


def plain(value):
    if isinstance(value, list):
        return [plain(v) for v in value]
    if not isinstance(value, dict):
        return value
    if len(value) == 1:
        (name, inner), = value.items()
        if name in ("$oid", "$date") and isinstance(inner, str):
            return inner
        if name == "$numberLong":
            return int(inner)
    return {k: plain(v) for k, v in value.items()}


def one_at_a_time(rows):
    """The documents after each change in turn: {(db, coll, id): (document, complete)}."""
    state = {}
    known = {r["_id"]: r for r in rows if r["ns"] and r["documentKey"]}

    def event_id(raw):
        try:
            value = json.loads(raw)
        except ValueError:
            return raw
        return value if isinstance(value, str) else value.get("_data") or value["$oid"].lower()

    for r in sorted(known.values(), key=lambda r: (*(r["clusterTime"] or (0, 0)), event_id(r["_id"]).encode())):
        key = json.loads(r["documentKey"])
        doc_id = key["_id"] if isinstance(key["_id"], str) else key["_id"]["$oid"].lower() if isinstance(key["_id"], dict) else json.dumps(key["_id"])
        at = (r["ns"][0], r["ns"][1], doc_id)
        if r["operationType"] == "delete":
            state.pop(at, None)
        elif r["fullDocument"] is not None:
            state[at] = (json.loads(r["fullDocument"]), True)
        elif r["operationType"] == "update":
            document, complete = state.get(at, (key, False))
            change = json.loads(r["updateDescription"] or "{}")
            for path, value in sorted(change.get("updatedFields", {}).items()):
                change_field(document, SET, path, None, value)
            for path in change.get("removedFields", []):
                change_field(document, REMOVE, path, None, None)
            for cut in change.get("truncatedArrays", []):
                change_field(document, CUT, cut["field"], cut["newSize"], None)
            state[at] = (document, complete)
    return {at: (plain(document), complete) for at, (document, complete) in state.items()}


def found(df):
    rows = df.collect()
    result = {(r.database, r.collection, r.doc_id): (json.loads(r.document), r.complete) for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("seed", range(3))
def test_any_changes_of_fields(spark, seed):
    """Made-up changes of few paths, so that they meet each other in every way."""
    rnd = random.Random(seed)
    paths = ["a", "b", "a.x", "a.x.y", "a.2", "a.5", "a.2.x", "b.c", "b.c.0"]
    value = lambda: json.loads(rnd.choice(["1", "null", '"é"', "[1, 2, 3, 4]", '{"x": 1}', "[]", '{"$numberLong": "9007199254740993"}', "2.5"]))
    rows = []
    for n in range(3000):
        op = rnd.choices(["update", "delete", "insert", "drop"], [30, 1, 2, 1])[0]
        patch = {"updatedFields": {p: value() for p in rnd.sample(paths, rnd.randint(0, 2))},
                 "removedFields": rnd.sample(paths, rnd.randint(0, 1)),
                 "truncatedArrays": [{"field": rnd.choice(["a", "b.c"]), "newSize": rnd.randint(0, 4)}] * rnd.randint(0, 1)}
        doc_id = rnd.choice(['"k%d"' % rnd.randint(0, 60), '{"$oid": "ABCDEF%d"}' % rnd.randint(0, 9), "7"])
        rows.append((json.dumps({"_data": f"{n:05d}"}), op, rnd.choice([(rnd.randint(1, 300), 1), (5, 5), None]), None, ("db", rnd.choice("cd")),
                     f'{{"_id": {doc_id}}}', json.dumps({"a": value(), "b": value()}) if op == "insert" else None,
                     json.dumps(patch) if op == "update" and n % 20 else None))
    rows += rows[:50]
    rows += [("x", "drop", None, None, None, None, None, None), ("y", "update", (1, 1), None, ("db", "c"), "{}", None, None)]
    df = spark.createDataFrame(rows, RAW_CHANGE_SCHEMA)
    names = df.columns
    assert found(current_documents(df)) == one_at_a_time([dict(zip(names, r)) for r in rows if r[0] != "y"])
    assert current_documents(df.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_feed(spark, data_dir, folder, odd):
    path = odd if folder == "odd" else os.path.join(data_dir, folder)
    rows = [r.asDict() for r in spark.read.schema(RAW_CHANGE_SCHEMA).parquet(f"{path}/raw_changes.parquet").collect()]
    assert found(document_mirror(spark, path)) == one_at_a_time(rows)
