"""Streaming per-minute message counts of a log topic by append time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.timestamps import start_of
from tidemark.mapping import PLAYERS, TableMapping
from tidemark.operators.decode import distinct_positions, validated_messages
from tidemark.operators.positions import merged_ranges, outside_ranges
from tidemark.session import scratch_table
from tidemark.sinks import files
from tidemark.sinks.manifest import Manifest

COUNTS_SCHEMA = "window_start timestamp, messages bigint, accepted bigint, rejected bigint"
RANGES_SCHEMA = "topic string, partition int, first bigint, last bigint"


class MinuteCounts:
    """Messages, accepted and rejected per minute of the log timestamp, each position counted once.

    There is no watermark: a late message still counts in its own minute. What was counted is
    remembered as ranges of offsets, so a log without gaps needs one range for each partition,
    however long it is. Each micro-batch writes new counts and ranges, which count once the
    manifest names them. Readers keep the counts that they have opened until the batch after
    the next one.
    """

    def __init__(self, spark: SparkSession, path: str, mapping: TableMapping = PLAYERS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.mapping = mapping
        self.batches = Manifest(spark, f"{self.path}/batches")
        self._made = []

    def _table(self, name: str, schema: str) -> DataFrame:
        _, state = self.batches.latest()
        if state is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{state['folder']}/{name}")

    def read(self) -> DataFrame:
        """The counts after the last complete micro-batch."""
        return self._table("counts", COUNTS_SCHEMA)

    def counted(self) -> DataFrame:
        """The ranges of offsets that are in the counts."""
        return self._table("ranges", RANGES_SCHEMA)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        number, state = self.batches.latest()
        if state and state["batch"] >= batch_id:
            return  # complete, but the stream stopped before it knew
        ok = F.col("reject_reason").isNull()
        messages = distinct_positions(validated_messages(batch, self.mapping).select(
            "topic", "partition", "offset", start_of(F.col("timestamp"), 60).alias("window_start"), ok.alias("ok")))
        new = scratch_table(outside_ranges(messages, self.counted()), "counted-messages")
        counts = new.groupBy("window_start").agg(F.count(F.lit(1)).alias("messages"), F.count_if("ok").alias("accepted"), F.count_if(~F.col("ok")).alias("rejected"))
        totals = self.read().union(counts).groupBy("window_start").agg(*[F.sum(c).alias(c) for c in ("messages", "accepted", "rejected")])
        ranges = self.counted().union(new.select("topic", "partition", "offset", "offset"))
        folder = f"tables/{batch_id:012d}"
        totals.write.mode("overwrite").parquet(f"{self.path}/{folder}/counts")
        merged_ranges(ranges).write.mode("overwrite").parquet(f"{self.path}/{folder}/ranges")
        self.batches.commit(number + 1, {"batch": batch_id, "folder": folder})
        self._made.append(f"{self.path}/{folder}")
        if len(self._made) > 2:
            files.remove(self.spark, self._made.pop(0))

    def start(self, log_stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = log_stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", f"{self.path}/checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer).start()
