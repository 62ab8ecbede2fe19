"""Feed files with whole and broken lines. All lines are made up, some of them deliberately corrupt."""

import datetime as dt
import json

from tidemark.plans.capture import normalized_feed_files
from tidemark.sources.feed_files import read_feed_files
from tidemark.sources.tables import RAW_CHANGE_SCHEMA


def test_broken_lines_are_set_aside(spark, tmp_path):
    whole = ('{"_id": {"_data": "82"}, "operationType": "update", "clusterTime": {"$timestamp": {"t": 7, "i": 2}}, "ns": {"db": "game", "coll": "players"},'
             ' "wallTime": {"$date": "2026-03-02T00:00:01.5Z"}, "documentKey": {"_id": "a"}, "fullDocument": {"n": [1, null], "big": 9007199254740993}}')
    bare = '{"_id": "x", "operationType": "drop"}'
    broken = [whole[:-1], "", "[1]", "{'a': 1}", whole + whole, '{"a": 1} x']
    (tmp_path / "one.json").write_text("\n".join([whole, broken[0], bare, broken[1]]) + "\n")
    (tmp_path / "two.json").write_text("\n".join([whole, *broken[2:]]))  # without a line end
    changes, rest = read_feed_files(spark, str(tmp_path))
    assert sorted(r.line for r in rest.collect()) == sorted(broken)
    assert [(f.name, f.dataType) for f in changes.schema] == [(f.name, f.dataType) for f in spark.createDataFrame([], RAW_CHANGE_SCHEMA).schema]
    assert changes.where("_id = 'x'").first()[2:] == (None,) * 6
    assert changes.where("wallTime is not null").first().wallTime == dt.datetime(2026, 3, 2, 0, 0, 1, 500_000)
    rows = {r.event_id: r for r in normalized_feed_files(spark, str(tmp_path)).collect()}
    assert set(rows) == {"82", "x"} and rows["82"][1:6] == ("update", "game", "players", 7, 2)
    assert json.loads(rows["82"].full_document) == {"n": [1, None], "big": 9007199254740993}
