"""What streams remember between micro-batches: made-up feeds and logs with late repeats, against plain counting."""

import datetime as dt
import json
import random

import pytest

from tests.helpers import T0, TOPIC, envelope
from tidemark.plans import capture
from tidemark.sources.tables import LOG_SCHEMA, RAW_CHANGE_SCHEMA
from tidemark.streaming.capture import CaptureStream
from tidemark.streaming.rates import MinuteCounts


def test_minute_counts(spark, tmp_path):
    counts = MinuteCounts(spark, str(tmp_path / "rates"))
    message = lambda offset: (None, bytearray((envelope(f"e{offset}", "insert", {"_id": "a"}) if offset % 3 else "no json").encode()), TOPIC, offset % 2, offset // 2,
                              T0 + dt.timedelta(seconds=17 * offset))
    batches = [range(0, 40), [*range(30, 60), 5, 5], [3, 59], range(60, 64)]  # later batches repeat positions
    for batch_id, offsets in enumerate(batches):
        batch = spark.createDataFrame([message(o) for o in offsets], LOG_SCHEMA)
        counts.process_batch(batch, batch_id)
        counts.process_batch(batch, batch_id)  # replayed after it was complete
    expected = {}
    for offset in range(64):
        minute = (T0 + dt.timedelta(seconds=17 * offset)).replace(second=0, tzinfo=None)
        total = expected.setdefault(minute, [0, 0, 0])
        total[0] += 1
        total[1 if offset % 3 else 2] += 1
    assert {r.window_start: [r.messages, r.accepted, r.rejected] for r in counts.read().collect()} == expected
    assert {tuple(r) for r in counts.counted().collect()} == {(TOPIC, 0, 0, 31), (TOPIC, 1, 0, 31)}


def test_changes_are_published_once_with_their_current_document(spark, tmp_path):
    def feed(*events):
        return spark.createDataFrame([(json.dumps({"_data": e}), op, (t, 1), None, ("game", "players"), f'{{"_id": "{doc}"}}', '{"old": 1}', None, e)
                                      for e, op, t, doc in events], RAW_CHANGE_SCHEMA + ", event_id string")

    source = {"a": '{"v": 1}'}
    stream = CaptureStream(spark, str(tmp_path / "capture"), documents=lambda: spark.createDataFrame(list(source.items()), "doc_id string, document string"))
    first = feed(("e1", "update", 10, "a"), ("e2", "insert", 20, "a"), ("e1", "update", 10, "a"))
    stream.publish_batch(first, 0)
    source["a"], source["b"] = '{"v": 2}', '{"v": 3}'
    second = feed(("e1", "update", 10, "a"), ("e3", "update", 8000, "a"), ("e4", "update", 9000, "gone"), ("e5", "update", 9000, "b"))
    stream.publish_batch(second, 1)
    stream.publish_batch(second, 1)  # a replay
    published = [json.loads(bytes(r.value)) for r in stream.log().collect()]
    assert sorted((p["id"], json.dumps(p["full_document"])) for p in published) == [
        ("e1", '{"v": 1}'), ("e2", '{"old": 1}'), ("e3", '{"v": 2}'), ("e4", "null"), ("e5", '{"v": 3}')]
    saved = spark.read.parquet(*[f"{stream.folder('token_saves')}/{n:012d}" for n in range(2)]).collect()
    assert sorted(r.token for r in saved) == ["e2", "e5"]
