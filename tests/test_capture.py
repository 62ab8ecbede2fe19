"""Encoding, resuming and streaming of change-feed events. All events are made up for the tests."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators import capture as C
from tidemark.operators.decode import validated_messages
from tidemark.plans import capture, log
from tidemark.sources.tables import RAW_CHANGE_SCHEMA


def change(event, document, key='{"_id": "p1"}', t=5, i=1, operation="insert", ns=("game", "players")):
    return (json.dumps({"_data": event}), operation, (t, i) if t else None, None, ns, key, document, None)


def encoded(spark, *changes):
    rows = C.encode(C.normalize(spark.createDataFrame(list(changes), RAW_CHANGE_SCHEMA)))
    return {r.event_id: r.value for r in rows.collect()}


def test_values_pass_unchanged(spark):
    wide = "1" * 41
    document = '{"_id": {"$oid": "ab"}, "level": 5.0, "big": %s, "n": {"$numberLong": "7"}, "t": {"$date": "x"}, "s": "a\\"b"}' % wide
    values = encoded(spark, change("a", document), change("b", None, None, None, operation="drop", ns=None),
                     change("c", '{"a": 1, "a": 2}'))
    read = json.loads(values["a"], parse_float=Decimal)
    assert read["full_document"] == {"_id": "ab", "level": Decimal("5.0"), "big": int(wide), "n": 7, "t": "x", "s": 'a"b'}
    assert str(read["full_document"]["level"]) == "5.0"
    assert json.loads(values["b"]) == {
        "id": "b", "operation_type": "drop", "namespace": {"database": "", "collection": ""}, "document_key": None,
        "full_document": None, "cluster_time": {"T": 0, "I": 0}}
    assert '{"a": 1, "a": 2}' in values["c"]


@pytest.mark.parametrize("text, whole", [
    ('{"a":1} x', False), ('{"a":1}}', False), ("{'a':1}", False), ('{"a":1', False), ("", False), ('{"a":"x\ny"}', False), ('{"a":01}', False),
    ('{"a":{"$numberLong":"007"}}', True), ('{"a":"it\'s \\" \\u0041", "a": [1]} ', True), ("1] [", False), ('{"a":"' + '\\n' * 50_000 + '"}', True)])
def test_only_whole_documents_are_embedded(spark, text, whole):
    value = json.loads(encoded(spark, change("a", text))["a"])
    assert value["full_document"] == (json.loads(text) if whole else None)


def test_scans_skip_what_was_consumed(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    for job, bound in [(log.log_consume, "GreaterThanOrEqual(offset,"), (capture.change_feed_resume, "GreaterThanOrEqual(clusterTime.T,")]:
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert bound in plan[plan.index("PushedFilters"):]


def test_fractional_level_is_still_rejected_after_encoding(spark):
    value = encoded(spark, change("a", '{"_id": "p1", "level": 5.0}'))["a"]
    log = spark.createDataFrame([(value.encode(), "cdc.game.players", 0, 1)], "value binary, topic string, partition int, offset long")
    assert validated_messages(log).first().reject_reason == "invalid_document"


def test_resume_after_the_latest_usable_position(spark):
    token = lambda t, i: f"82{t:08X}{i:08X}"
    feed = spark.createDataFrame([change(token(t, 1), "{}", t=t) for t in (4, 5, 6)] + [
        change(token(1, 1), "{}", t=1, ns=("game", "guilds"))], RAW_CHANGE_SCHEMA)
    saves = spark.createDataFrame([("game.players", token(4, 1), "2026-03-02 00:00:00"), ("game.players", token(5, 1), "2026-03-03 00:00:00"),
                                   ("game.players", "82ab", "2026-03-04 00:00:00"), ("game.players", None, "2026-03-05 00:00:00")],
                                  "namespace string, token string, saved_at string").withColumn("saved_at", F.to_timestamp("saved_at"))
    left = C.after_saved_position(feed, C.latest_saved_positions(saves))
    assert sorted(r.clusterTime.T for r in left.collect()) == [1, 6]
