"""Counter and histogram arithmetic over scraped metric samples and write audits.

A series is (metric, job, instance, le). Counters only rise, except that a
restarted process starts again from zero; an increment is therefore the new
value minus the previous one, or the new value itself after a drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["metric", "job", "instance", "le"]

# Upper bounds, in seconds, of the write-latency histogram buckets, as labelled.
LATENCY_BOUNDS = ["0.005", "0.01", "0.025", "0.05", "0.1", "0.25", "0.5", "1", "2.5", "5", "10", "+Inf"]


def clean_samples(samples: DataFrame) -> DataFrame:
    """Drop NaN samples; a series sampled twice at one instant keeps the larger value."""
    ok = samples.where(~F.isnan("value"))
    return ok.groupBy(*SERIES, "ts").agg(F.max("value").alias("value"))


def with_increments(samples: DataFrame) -> DataFrame:
    """Add ``prev_ts`` and ``increase`` (NULL for a series' first sample), reset-aware.

    Series are short-lived (one process lifetime), so a window per series is a
    bounded sort.
    """
    w = Window.partitionBy(*SERIES).orderBy("ts")
    prev = F.lag("value").over(w)
    out = samples.withColumn("prev_value", prev).withColumn("prev_ts", F.lag("ts").over(w))
    return out.withColumn("increase", F.when(F.col("prev_value").isNull(), None).when(
        F.col("value") >= F.col("prev_value"), F.col("value") - F.col("prev_value")).otherwise(F.col("value")))


def counter_totals(samples: DataFrame, metrics: list[str]) -> DataFrame:
    """Everything each counter counted across restarts, summed over its series."""
    inc = with_increments(clean_samples(samples.where(F.col("metric").isin(*metrics))))
    contribution = F.coalesce(F.col("increase"), F.col("value"))
    return inc.groupBy("metric").agg(F.sum(contribution).alias("total"))


def trailing_rate(samples: DataFrame, seconds: int = 60) -> DataFrame:
    """Per-second rate of each sample's series over the trailing ``seconds``, reset-aware.

    The increase sums the increments of consecutive sample pairs inside
    [ts - seconds, ts]; it is divided by the time between the first and last
    sample in that range, without extrapolating to the range edges.
    """
    inc = with_increments(clean_samples(samples)).withColumn("_us", F.unix_micros("ts"))
    d = F.coalesce(F.col("increase"), F.lit(0.0))
    w = Window.partitionBy(*SERIES).orderBy("_us").rangeBetween(-seconds * 1_000_000, 0)
    framed = inc.select(
        *SERIES, "ts", F.sum(d).over(w).alias("_sum"), F.first(d).over(w).alias("_first"),
        F.count(F.lit(1)).over(w).alias("_n"), F.min("_us").over(w).alias("_t0"), "_us")
    rate = F.when(F.col("_n") >= 2, (F.col("_sum") - F.col("_first"))
                  / ((F.col("_us") - F.col("_t0")) / F.lit(1_000_000.0)))
    return framed.select(*SERIES, "ts", rate.alias("rate"))


def windowed_increases(samples: DataFrame, minutes: int = 5) -> DataFrame:
    """Increments per consecutive pair, assigned to the epoch-aligned window (start, end] of the later sample."""
    inc = with_increments(clean_samples(samples)).where(F.col("increase").isNotNull())
    size = minutes * 60
    end = F.timestamp_seconds((F.ceil(F.unix_micros("ts") / F.lit(size * 1_000_000.0)) * size).cast("long"))
    return inc.withColumn("window_end", end)


def le_value(le: Column) -> Column:
    return F.when(le == "+Inf", F.lit(float("inf"))).otherwise(le.try_cast("double"))


def histogram_quantile(bucket_sums: DataFrame, q: float, group: list[str]) -> DataFrame:
    """Quantile from cumulative bucket counts by linear interpolation inside the bucket.

    ``bucket_sums`` has ``group`` columns, ``le`` and ``count``. Groups with a zero
    total are dropped; a quantile falling in the +Inf bucket is the highest finite bound.
    """
    b = bucket_sums.withColumn("_le", le_value(F.col("le")))
    w = Window.partitionBy(*group).orderBy("_le")
    b = (b.withColumn("_lower", F.coalesce(F.lag("_le").over(w), F.lit(0.0)))
         .withColumn("_below", F.coalesce(F.lag("count").over(w), F.lit(0.0)))
         .withColumn("total", F.max(F.when(F.col("le") == "+Inf", F.col("count"))).over(
             Window.partitionBy(*group))))
    b = b.where(F.col("total") > 0).withColumn("_rank", F.lit(q) * F.col("total"))
    hit = b.where(F.col("count") >= F.col("_rank"))
    first = hit.groupBy(*group).agg(F.min_by(F.struct("_le", "_lower", "_below", "count", "_rank", "total"),
                                             F.col("_le")).alias("h"))
    value = F.when(F.col("h._le") == float("inf"), F.col("h._lower")).otherwise(
        F.col("h._lower") + (F.col("h._le") - F.col("h._lower"))
        * (F.col("h._rank") - F.col("h._below")) / (F.col("h.count") - F.col("h._below")))
    return first.select(*group, F.col("h.total").alias("total"), value.alias("quantile"))


def cumulative_histogram(values: DataFrame, column: str, bounds: list[str] = LATENCY_BOUNDS) -> DataFrame:
    """One row per bound: how many values are at most the bound, and the sum of all values.

    A single aggregate with one conditional count per bound; every bound appears
    even when no value reaches it.
    """
    v = F.col(column)
    counts = [F.count_if(v <= le_value(F.lit(b))).alias(f"c{i}") for i, b in enumerate(bounds)]
    agg = values.agg(*counts, F.sum(v).alias("sum_seconds"))
    rows = F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"c{i}").alias("cumulative_count"))
                     for i, b in enumerate(bounds)])
    return agg.select(F.inline(rows), F.coalesce("sum_seconds", F.lit(0.0)).alias("sum_seconds"))
