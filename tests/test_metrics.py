"""Counter and histogram arithmetic on samples made up for the tests."""

import datetime as dt

import pytest

from tidemark.operators import metrics as M
from tidemark.sources.tables import METRIC_SAMPLE_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def samples(spark, values, metric="x_total", instance="a", step=5):
    rows = [(metric, "sync", instance, None, T0 + dt.timedelta(seconds=step * k), float(v))
            for k, v in enumerate(values)]
    return spark.createDataFrame(rows, METRIC_SAMPLE_SCHEMA)


def test_rate_with_reset(spark):
    rates = M.trailing_rate(samples(spark, [0, 10, 20, 5, 15])).orderBy("ts").collect()
    assert rates[0]["rate"] is None
    assert rates[-1]["rate"] == pytest.approx(35 / 20)


def test_counter_totals_across_restart(spark):
    df = samples(spark, [3, 10, 20, 5, 15, float("nan")]).unionByName(samples(spark, [4, 4], instance="b"))
    [row] = M.counter_totals(df, ["x_total"]).collect()
    assert row["total"] == 3 + 7 + 10 + 5 + 10 + 4


def test_histogram_quantiles_interpolate(spark):
    counts = [50, 50, 90, 90, 90, 98, 98, 100, 100, 100, 100, 100]
    rows = [(T0, le, float(c)) for le, c in zip(M.LATENCY_BOUNDS, counts)]
    df = spark.createDataFrame(rows, "window_end timestamp, le string, count double")
    got = {q: M.histogram_quantile(df, q, ["window_end"]).first()["quantile"] for q in (0.5, 0.9, 0.99)}
    assert got[0.5] == pytest.approx(0.005)
    assert got[0.9] == pytest.approx(0.025)
    assert got[0.99] == pytest.approx(0.75)


def test_cumulative_histogram_keeps_empty_buckets(spark):
    obs = [0.003] * 50 + [0.02] * 40 + [0.2] * 8 + [0.7] * 2
    df = spark.createDataFrame([(v,) for v in obs], "seconds double")
    got = {r["le"]: r["cumulative_count"] for r in M.cumulative_histogram(df, "seconds").collect()}
    assert [got[b] for b in M.LATENCY_BOUNDS] == [50, 50, 90, 90, 90, 98, 98, 100, 100, 100, 100, 100]
