"""Reports over made-up logs, compared with plain Python over the same changes."""

import datetime as dt
import math
import random

import pytest

from tests.helpers import T0, TOPIC, envelope, log_df
from tidemark.operators.changes import accepted_changes
from tidemark.operators.lateness import exact_quantiles, late_changes
from tidemark.plans import reports
from tidemark.sources.tables import LOG_SCHEMA, read_log


def utc(t):
    return t.replace(tzinfo=None)


def write_log(spark, folder, messages):
    """Messages as (text, arrival in seconds) in partition 0."""
    rows = [(None, bytearray(text.encode()), TOPIC, 0, n, T0 + dt.timedelta(seconds=at)) for n, (text, at) in enumerate(messages)]
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{folder}/change_log.parquet")
    return str(folder)


def late_by_hand(changes):
    out = {}
    for c in changes:
        before = [d.arrived_at for d in changes if d.id == c.id and d.arrived_at < c.arrived_at
                  and (d.cluster_t, d.cluster_i, d.event_id) > (c.cluster_t, c.cluster_i, c.event_id)]
        if before:
            out[c.event_id] = (len(before), min(before))
    return out


@pytest.mark.parametrize("spread", [0, 40, 100_000])
def test_late_changes_are_counted_exactly(spark, tmp_path, spread):
    rng = random.Random(spread)
    messages = [(envelope(f"e{n:03d}", "update", {"_id": rng.choice("aaab")}, t=1000 + 7 * n // 2, i=n % 2),
                 n + rng.choice([0, 0, rng.randint(0, spread)])) for n in range(150)]
    changes = accepted_changes(read_log(spark, write_log(spark, tmp_path, messages)))
    got = {r.event_id: (r.overtaken_by, r.first_overtaker) for r in late_changes(changes).collect()}
    assert got == late_by_hand(changes.collect())
    assert bool(got) == bool(spread)


def test_late_change_report(spark, tmp_path):
    messages = [(envelope("c", "update", {"_id": "a"}, t=30), 2), (envelope("b", "update", {"_id": "a"}, t=20), 3.5),
                (envelope("a", "insert", {"_id": "a"}, t=10), 7202), (envelope("z", "insert", {"_id": "z"}, t=1), 9000)]
    report = {r.event_id: r for r in reports.late_change_report(spark, write_log(spark, tmp_path, messages)).collect()}
    assert {e: (r.id, r.overtaken_by, r.delay_seconds) for e, r in report.items()} == {"b": ("a", 1, 1.5), "a": ("a", 2, 7200.0)}
    assert report["a"].cdc_timestamp == dt.datetime(1970, 1, 1, 0, 0, 10)


def test_quantiles_are_nearest_ranks(spark):
    rng = random.Random(5)
    values = {"even": [float(n) for n in range(1, 101)], "one": [2.5], "equal": [1.0] * 50 + [3.0],
              "wide": [rng.uniform(-5, 5) * 10 ** rng.randint(-4, 4) for _ in range(333)]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v double")
    got = exact_quantiles(df, "g", "v", {"half": 0.5, "most": 0.99}).collect()
    nearest = lambda vs, q: sorted(vs)[math.ceil(q * len(vs)) - 1]
    assert {r.g: (r.n, r.half, r.most, r.greatest) for r in got} == {
        g: (len(vs), nearest(vs, 0.5), nearest(vs, 0.99), max(vs)) for g, vs in values.items()}


def test_replication_lag(spark, tmp_path):
    begin = int(T0.timestamp())
    messages = [(envelope(f"e{n}", "insert", {"_id": "a"}, t=begin + n), n + n / 4) for n in range(9)]
    messages += [(messages[8][0], 500), (envelope("late", "insert", {"_id": "a"}, t=begin + 3600), 3000)]
    [first, second] = sorted(reports.replication_lag(spark, write_log(spark, tmp_path, messages)).collect())
    assert tuple(first) == (utc(T0), 9, 1.0, 2.0, 2.0)
    assert tuple(second)[1:] == (1, -600.0, -600.0, -600.0)


def test_number_forms_in_reports(spark, tmp_path):
    def text(n, level):
        return envelope(f"e{n}", "insert", {"_id": "a", "level": "LEVEL"}).replace('"LEVEL"', level)
    levels = ["1" * 40, "9223372036854775808.0", "9223372036854775808", "5.0", "5e0", '"5"', "true", "5", "null", "0.5"]
    messages = [(text(n, level), n) for n, level in enumerate(levels)] + [(envelope("x", "insert", {"_id": 7}), 1)]
    folder = write_log(spark, tmp_path, messages)
    problems = {(r.field, r.problem): r.messages for r in reports.invalid_field_report(spark, folder).collect()}
    assert problems == {("level", "out_of_range"): 2, ("level", "fraction"): 4, ("level", "quoted"): 1,
                        ("level", "other_type"): 1, ("_id", "not_string"): 1}
    types = {(r.field, r.json_type): r.messages for r in reports.document_field_profile(spark, folder).collect()}
    assert types == {("level", "integer"): 3, ("level", "number"): 4, ("level", "string"): 1, ("level", "boolean"): 1,
                     ("level", "null"): 1, ("_id", "string"): 10, ("_id", "integer"): 1}


def test_arrival_order_replica(spark, tmp_path):
    document = lambda key, score, made: {"_id": key, "score": score, "created_at": f"2024-01-0{made}T00:00:00Z"}
    messages = [(envelope("2", "update", document("a", 2, 2), t=20), 1), (envelope("1", "insert", document("a", 1, 1), t=10), 5),
                (envelope("3", "insert", document("b", 3, 3), t=10), 6)]
    got = {r.id: (r.score, r.created_at.day, r.differs_from_backfill)
           for r in reports.arrival_order_replica(spark, write_log(spark, tmp_path, messages)).collect()}
    assert got == {"a": (1, 2, True), "b": (3, 3, False)}


def test_reports_on_empty_logs(spark, tmp_path):
    folder = write_log(spark, tmp_path, [("{}", 0)])
    for job in (reports.late_change_report, reports.replication_lag, reports.arrival_order_replica,
                reports.document_field_profile):
        assert job(spark, folder).count() == 0
