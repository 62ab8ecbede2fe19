"""Snapshots in the log and joins across collections against plain Python. Small inputs are made up for the tests."""

import bisect
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import envelope, log_rows
from tidemark.operators.capture import encode, to_messages
from tidemark.operators.changes import accepted_changes
from tidemark.plans import collections, replication
from tidemark.sources.tables import LOG_SCHEMA, PLAYER_DOC_SCHEMA, REPLICA_SCHEMA, read_log, read_table

DAY = dt.datetime(2026, 3, 1)


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_snapshot_comes_before_all_changes(spark, folder):
    got = {r.id: r for r in collections.initial_snapshot(spark, folder).collect()}
    replayed = {r.id: r for r in replication.replica_backfill(spark, folder).collect()}
    documents = {r._id: r for r in read_table(spark, folder, "player_docs").where("_id <> ''").collect()}
    assert got.keys() == replayed.keys() | documents.keys() and documents.keys() - replayed.keys()
    for key, row in got.items():
        doc = documents.get(key)
        if key in replayed:
            want = replayed[key].asDict() | ({"created_at": doc.created_at} if doc else {})
        else:
            want = {"id": key, "username": doc.username or "", "level": doc.level or 0, "score": doc.score or 0, "created_at": doc.created_at,
                    "updated_at": doc.updated_at, "cdc_operation": "insert", "cdc_timestamp": dt.datetime(1970, 1, 1)}
        assert row.asDict() == want


def as_of(log, changes, replica):
    """One guild message at a time."""
    history = {row.id: [((-1, 0, b""), row)] for row in replica}
    for row in sorted(changes, key=lambda r: (r.cluster_t, r.cluster_i, r.event_id.encode())):
        history.setdefault(row.id, []).append(((row.cluster_t, row.cluster_i, row.event_id.encode()), row))
    guilds = {}
    for row in sorted(log, key=lambda r: (r.partition, r.offset)):
        try:
            message = json.loads(row.value)
            members = message["full_document"]["members"]
        except (TypeError, ValueError, KeyError):
            continue
        if message.get("id") and message.get("operation_type") not in (None, "", "delete") and isinstance(members, list):
            guilds[message["id"]] = message
    rows = set()
    for event_id, message in guilds.items():
        time = message.get("cluster_time") or {"T": 0, "I": 0}
        for member in {m for m in message["full_document"]["members"] if isinstance(m, str)}:
            past = history.get(member, [])
            at = bisect.bisect_left([place for place, _ in past], (time["T"], time["I"], event_id.encode()))
            then = past[at - 1][1] if at else None
            guild = message["full_document"].get("_id")
            rows.add((event_id, guild if isinstance(guild, str) else None, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=time["T"]), member,
                      *([then.username, then.level, then.score, then.cdc_operation] if then else [None] * 4)))
    return rows


def test_members_as_they_stood(spark, folder):
    log = read_log(spark, folder)
    want = as_of(log.where("topic = 'cdc.game.guilds'").collect(), accepted_changes(log).collect(), read_table(spark, folder, "replica_players").collect())
    got = [tuple(r) for r in collections.guild_members_as_of(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want and want


def test_members_at_the_edges(spark, tmp_path):
    players = [envelope("p1", "insert", {"_id": "a", "username": "first"}, t=10), envelope("p3", "update", {"_id": "a", "username": "second"}, t=20),
               envelope("p9", "delete", None, {"_id": "a"}, t=9000)]
    guild = lambda i, t, members, **more: envelope(i, "update", {"_id": "g", "members": members}, t=t, **more)
    guilds = [guild("p0", 10, ["a"]), guild("p2", 20, ["a", "a", "b", 7, None]), guild("p4", 20, ["a"]), guild("p5", 9001, ["a", "old"]),
              guild("p6", 5, "a"), guild("p7", 5, []), guild("", 5, ["a"]), envelope("p8", "delete", {"_id": "g", "members": ["a"]})]
    rows = log_rows(players) + log_rows(guilds, topic="cdc.game.guilds")
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{tmp_path}/change_log.parquet")
    spark.createDataFrame([("old", "kept", 1, 1, DAY, DAY, "insert", DAY)], REPLICA_SCHEMA).write.parquet(f"{tmp_path}/replica_players.parquet")
    got = {(r.event_id, r.member_id): (r.username, r.cdc_operation) for r in collections.guild_members_as_of(spark, str(tmp_path)).collect()}
    assert got == {("p0", "a"): (None, None), ("p2", "a"): ("first", "insert"), ("p2", "b"): (None, None), ("p4", "a"): ("second", "update"),
                   ("p5", "a"): ("", "delete"), ("p5", "old"): ("kept", "insert")}
