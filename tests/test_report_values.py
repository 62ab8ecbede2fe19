"""Reports over whole tables against plain Python that applies one change or sample at a time."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from tidemark.operators.changes import accepted_changes
from tidemark.plans import capture, history, metrics, replication, reports
from tidemark.sources.tables import read_log, read_table

EPOCH = dt.datetime(1970, 1, 1)
STATE = ["username", "level", "score", "created_at", "updated_at", "cdc_operation", "cdc_timestamp"]


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def changes(spark, folder):
    rows = accepted_changes(read_log(spark, folder)).collect()
    return sorted(rows, key=lambda r: (r.cluster_t, r.cluster_i, r.event_id.encode()))


@pytest.fixture(scope="module")
def prior(spark, folder):
    return {r.id: {c: r[c] for c in STATE} for r in read_table(spark, folder, "replica_players").collect()}


def applied(replica, changes):
    replica = dict(replica)
    for change in changes:
        old = replica.get(change.id)
        replica[change.id] = {c: change[c] for c in STATE} | ({"created_at": old["created_at"]} if old else {})
    return replica


def test_replica_as_of(spark, folder, changes, prior):
    limit = (dt.datetime(2026, 3, 5, 12) - EPOCH).total_seconds()
    want = applied(prior, [c for c in changes if c.cluster_t <= limit])
    assert want != applied(prior, changes)
    assert {r.id: {c: r[c] for c in STATE} for r in replication.replica_as_of(spark, folder).collect()} == want


def test_source_reconcile(spark, folder, changes, prior):
    live = {key: row for key, row in applied(prior, changes).items() if row["cdc_operation"] != "delete"}
    source = {r._id: {"username": r.username or "", "level": r.level or 0, "score": r.score or 0} for r in read_table(spark, folder, "player_docs").collect()}
    want = {}
    for key in live.keys() | source.keys():
        if key not in live or key not in source:
            want[key] = ("missing_in_replica" if key in source else "missing_in_source", None)
        else:
            differing = ",".join(c for c in ("username", "level", "score") if live[key][c] != source[key][c])
            want[key] = ("differs", differing) if differing else ("match", None)
    assert {r.id: (r.status, r.differing) for r in reports.replica_source_reconcile(spark, folder).collect()} == want


def test_created_at_conflicts(spark, folder, changes):
    times = defaultdict(list)
    for change in changes:
        times[change.id].append(change.created_at)
    want = {}
    for key, given in times.items():
        known = {t for t in given if t}
        if len(known) > 1:
            want[key] = (len(known), given[0], min(known), max(known))
    assert {r.id: tuple(r)[1:] for r in history.created_at_conflicts(spark, folder).collect()} == want and want


def test_operation_mix(spark, folder, changes):
    hour = lambda c: EPOCH + dt.timedelta(hours=c.cluster_t // 3600)
    counts = Counter((hour(c), c.cdc_operation) for c in changes)
    keys = Counter((h, o) for h, o, _ in {(hour(c), c.cdc_operation, c.id) for c in changes})
    got = {(r.hour, r.cdc_operation): (r.changes, r.distinct_keys) for r in history.operation_mix_hourly(spark, folder).collect()}
    assert got == {key: (n, keys[key]) for key, n in counts.items()}


def test_post_images(spark, folder):
    documents = {r._id: r for r in read_table(spark, folder, "player_docs").collect()}
    ids = {r.raw_id: r.event_id for r in capture.event_id_derive(spark, folder).collect()}
    updates = {ids[r._id] for r in read_table(spark, folder, "raw_changes").where(
        "operationType = 'update' and ns.db = 'game' and ns.coll = 'players'").collect()}
    got = capture.post_image_lookup(spark, folder).collect()
    assert len(got) == len(updates) and {r.event_id for r in got} == updates
    for row in got:
        doc = documents.get(row.doc_id)
        assert row.found == (doc is not None)
        assert tuple(row)[3:] == (tuple(doc[c] for c in STATE[:5]) if doc else (None,) * 5)


def test_error_ratio(spark, folder):
    names = ("cdc_sync_write_errors_total", "cdc_sync_batch_writes_total")
    series = defaultdict(set)
    for r in read_table(spark, folder, "metric_samples").collect():
        if r.metric in names and not math.isnan(r.value):
            series[r.metric, r.job, r.instance, r.le].add((r.ts, r.value))
    sums = defaultdict(lambda: [0.0, 0.0])
    for (metric, *_), samples in series.items():
        ordered = sorted(samples)
        for (_, before), (time, value) in zip(ordered, ordered[1:]):
            end = EPOCH + dt.timedelta(seconds=300 * math.ceil((time - EPOCH).total_seconds() / 300))
            sums[end][names.index(metric)] += value - before if value >= before else value
    got = {r.window_end: tuple(r)[1:] for r in metrics.error_ratio_series(spark, folder).collect()}
    want = {end: (e, w, e / (e + w)) for end, (e, w) in sums.items() if e > 0 or w > 0}
    assert got.keys() == want.keys() and all(got[end] == pytest.approx(want[end]) for end in want)


def hour_of(time):
    return time.replace(minute=0, second=0, microsecond=0)


def assert_near_ranks(values, found):
    """Each found value (by quantile) lies within a hundredth of all ranks of its own."""
    ordered = sorted(values)
    room = math.ceil(0.01 * len(ordered))
    for quantile, value in found.items():
        rank = math.ceil(quantile * len(ordered))
        ranks = [at for at, v in enumerate(ordered, 1) if v == value]
        assert ranks and ranks[0] - room <= rank <= ranks[-1] + room


def test_approximate_keys(spark, folder, changes):
    keys = defaultdict(list)
    for change in changes:
        keys[hour_of(change.cdc_timestamp)].append(change.id)
    got = {r.hour: r for r in history.approx_distinct_keys_hourly(spark, folder).collect()}
    assert {hour: row.changes for hour, row in got.items()} == {hour: len(ids) for hour, ids in keys.items()}
    assert all(got[hour].distinct_keys == pytest.approx(len(set(ids)), rel=0.05) for hour, ids in keys.items())


def test_approximate_lags(spark, folder, changes):
    lags = defaultdict(list)
    for change in changes:
        if change.has_cluster_time:
            sent = EPOCH + dt.timedelta(seconds=change.cluster_t)
            lags[hour_of(sent)].append((change.arrived_at - sent) / dt.timedelta(seconds=1))
    got = {r.hour: r for r in reports.replication_lag_approx(spark, folder).collect()}
    assert {hour: row.changes for hour, row in got.items()} == {hour: len(seconds) for hour, seconds in lags.items()}
    for hour, row in got.items():
        assert_near_ranks(lags[hour], {0.5: row.lag_p50, 0.9: row.lag_p90, 0.99: row.lag_p99})


def test_approximate_latencies(spark, folder):
    seconds = defaultdict(list)
    for r in read_table(spark, folder, "write_attempts").where("ok").collect():
        seconds[r.instance, hour_of(r.flushed_at)].append(r.seconds)
    got = {(r.instance, r.hour): r for r in metrics.approx_latency_quantiles(spark, folder).collect()}
    assert {key: row.n for key, row in got.items()} == {key: len(values) for key, values in seconds.items()}
    for key, row in got.items():
        assert_near_ranks(seconds[key], {0.5: row.p50, 0.9: row.p90, 0.99: row.p99})


def test_size_after_each_batch(spark, folder, changes, prior):
    hour = dt.timedelta(hours=1)
    arrived = [hour_of(r.timestamp) for r in read_log(spark, folder).where("topic = 'cdc.game.players'").select("timestamp").collect()]
    batches = defaultdict(list)
    for change in changes:
        batches[hour_of(change.arrived_at)].append(change)
    want, newest = {}, {}
    operations = {key: row["cdc_operation"] for key, row in prior.items()}
    start = min(arrived)
    while start <= max(arrived):
        for change in batches[start]:
            at = change.cluster_t, change.cluster_i, change.event_id.encode()
            if at > newest.get(change.id, (-1,)):
                newest[change.id], operations[change.id] = at, change.cdc_operation
        gone = sum(operation == "delete" for operation in operations.values())
        want[start + hour] = (len(operations), len(operations) - gone, gone)
        start += hour
    assert {r.batch_end: tuple(r)[1:] for r in reports.replica_by_batches(spark, folder).collect()} == want


def test_replica_from_the_feed(spark, folder, prior):
    """The same changes published to a log first, and applied from there one by one."""
    published = capture.log_publish(spark, folder).selectExpr(
        "cast(key as binary) as key", "cast(value as binary) as value", "topic", "0 as partition", "xxhash64(key) as offset", "timestamp'2026-03-01' as timestamp")
    rows = sorted(accepted_changes(published).collect(), key=lambda r: (r.cluster_t, r.cluster_i, r.event_id.encode()))
    assert {r.id: {c: r[c] for c in STATE} for r in capture.source_to_replica(spark, folder).collect()} == applied(prior, rows) != prior
