"""Hours, days and instants are those of UTC, whatever the session's time zone."""

import pytest

from tidemark.plans import capture, history, metrics, replication, reports

JOBS = [reports.replication_lag, reports.replication_lag_approx, reports.replica_by_batches, replication.replica_as_of,
        replication.rfc3339_parse, history.operation_mix_hourly, history.approx_distinct_keys_hourly, metrics.approx_latency_quantiles,
        metrics.write_throughput_per_minute, metrics.counter_series_from_audit, metrics.latency_quantile, metrics.error_ratio_series,
        capture.namespace_volume, capture.capture_backlog]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_results_do_not_depend_on_the_zone(spark, small, job):
    def rows(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            return sorted(map(tuple, job(spark, small).collect()), key=repr)
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    expected = rows("UTC")
    assert expected and rows("Asia/Kolkata") == expected
