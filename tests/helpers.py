"""Builders of small logs for tests. All messages here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from tidemark.sources.tables import LOG_SCHEMA

TOPIC = "cdc.game.players"
T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def envelope(event_id, op, doc=None, key=None, t=100, i=1, omit=(), **extra):
    env = {"id": event_id, "operation_type": op,
           "namespace": {"database": "game", "collection": "players"},
           "document_key": key if key is not None else ({"_id": doc["_id"]} if doc and "_id" in doc else {}),
           "full_document": doc, "cluster_time": {"T": t, "I": i}}
    env.update(extra)
    for name in omit:
        env.pop(name, None)
    return json.dumps(env)


def log_rows(values, topic=TOPIC, partition=0, start=0):
    rows = []
    for n, v in enumerate(values):
        raw = v if isinstance(v, (bytes, bytearray)) or v is None else v.encode("utf-8")
        rows.append((None, bytearray(raw) if raw is not None else None, topic, partition, start + n,
                     T0 + dt.timedelta(seconds=n)))
    return rows


def log_df(spark, values, **kw):
    return spark.createDataFrame(log_rows(values, **kw), LOG_SCHEMA)
