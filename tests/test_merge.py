"""Compaction and merge laws against a plain sequential fold (all changes made up for the tests)."""

import datetime as dt
import random

import pytest

from tests.helpers import envelope, log_df
from tidemark.operators.changes import accepted_changes, compact
from tidemark.sources.tables import REPLICA_SCHEMA

COLS = ["id", "username", "level", "score", "created_at", "updated_at", "cdc_operation", "cdc_timestamp"]


def make_changes(seed, n=120, keys=6):
    rng = random.Random(seed)
    out = []
    for k in range(n):
        key = f"k{rng.randrange(keys)}"
        op = rng.choice(["insert", "update", "replace", "delete", "DELETE"])
        created = rng.choice([None, "2024-01-0%dT00:00:00Z" % rng.randint(1, 9)])
        doc = {"_id": key, "username": f"u{k}", "level": rng.randint(1, 100), "score": rng.randint(-5, 5)}
        if created:
            doc["created_at"] = created
        out.append(dict(event_id=f"ev{k:04d}", op=op, doc=doc, t=1000 + rng.randint(0, 30), i=rng.randint(0, 3)))
    return out


def to_values(changes):
    return [envelope(c["event_id"], c["op"], c["doc"], key={"_id": c["doc"]["_id"]}, t=c["t"], i=c["i"])
            for c in changes]


def sequential_fold(changes, replica=None):
    """The reference semantics, one change at a time in change order."""
    table = {r["id"]: dict(r) for r in (replica or [])}
    for c in sorted(changes, key=lambda c: (c["t"], c["i"], c["event_id"])):
        d = c["doc"] if c["op"] != "delete" else {"_id": c["doc"]["_id"]}
        created = d.get("created_at")
        row = {"id": d["_id"], "username": d.get("username", ""), "level": d.get("level", 0),
               "score": d.get("score", 0), "updated_at": None, "cdc_operation": c["op"],
               "cdc_timestamp": dt.datetime(1970, 1, 1) + dt.timedelta(seconds=c["t"]),
               "created_at": dt.datetime.fromisoformat(created.replace("Z", "")) if created else None}
        if row["id"] in table:
            row["created_at"] = table[row["id"]]["created_at"]
        table[row["id"]] = row
    return sorted((tuple(r[c] for c in COLS) for r in table.values()))


def rows(df):
    return sorted(tuple(r[c] for c in COLS) for r in df.select(*COLS).collect())


def empty_replica(spark):
    return spark.createDataFrame([], REPLICA_SCHEMA)


def test_insert_delete_insert_keeps_first_created_at(spark):
    doc = {"_id": "a", "created_at": "2024-01-01T00:00:00Z"}
    values = [envelope("1", "insert", doc, t=1), envelope("2", "delete", None, key={"_id": "a"}, t=2),
              envelope("3", "insert", dict(doc, created_at="2025-01-01T00:00:00Z"), t=3)]
    [r] = compact(accepted_changes(log_df(spark, values))).collect()
    assert r["created_at"] == dt.datetime(2024, 1, 1) and r["cdc_operation"] == "insert"


def test_delete_of_unseen_key_then_insert_keeps_null_created_at(spark):
    values = [envelope("1", "delete", None, key={"_id": "a"}, t=1),
              envelope("2", "insert", {"_id": "a", "created_at": "2024-01-01T00:00:00Z"}, t=2)]
    [r] = compact(accepted_changes(log_df(spark, values))).collect()
    assert r["created_at"] is None and r["cdc_operation"] == "insert"


def test_older_change_arriving_last_loses(spark):
    values = [envelope("2", "update", {"_id": "a", "score": 2}, t=20),
              envelope("1", "update", {"_id": "a", "score": 1}, t=10)]
    [r] = compact(accepted_changes(log_df(spark, values))).collect()
    assert r["score"] == 2


def test_many_changes_of_one_key(spark):
    for n in (99, 100, 101):
        values = [envelope(f"e{k:04d}", "update", {"_id": "hot", "score": k}, t=k) for k in range(n)]
        [r] = compact(accepted_changes(log_df(spark, values))).collect()
        assert (r["score"], r["changes"]) == (n - 1, n)
