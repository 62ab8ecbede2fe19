"""Jobs whose result SQL can state exactly, compared with DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from tidemark.plans import capture, log, metrics

CASES = [
    (metrics.write_throughput_per_minute, metrics.WRITE_THROUGHPUT_PER_MINUTE_SQL),
    (metrics.latency_histogram, metrics.LATENCY_HISTOGRAM_SQL),
    (metrics.counter_series_from_audit, metrics.COUNTER_SERIES_FROM_AUDIT_SQL),
    (log.offset_gap_report, log.OFFSET_GAP_REPORT_SQL),
    (log.consumer_lag, log.CONSUMER_LAG_SQL),
    (log.log_consume, log.LOG_CONSUME_SQL),
    (capture.change_feed_scan, capture.CHANGE_FEED_SCAN_SQL),
    (capture.namespace_volume, capture.NAMESPACE_VOLUME_SQL),
]
TABLES = ["change_log", "raw_changes", "offset_commits", "write_attempts", "metric_samples"]


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6) if not math.isinf(v) else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, con, folder, job, sql):
    got = sorted((tuple(norm(x) for x in r) for r in job(spark, folder).collect()), key=repr)
    want = sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
    assert got == want
