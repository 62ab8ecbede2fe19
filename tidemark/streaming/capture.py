"""The capture stream: change feed to log, resuming after the saved position.

Each micro-batch publishes its envelopes to the log folder under its batch id and
only then saves the last published position, so a restart never skips a change;
the checkpoint plus per-batch folders keep a replayed batch from publishing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.event_ids import document_id
from tidemark.mapping import PLAYERS, TableMapping
from tidemark.operators import capture as C
from tidemark.sinks.files import committed_folders, exists, remove
from tidemark.sources.tables import stream_table


def read_feed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file-backed change feed as a stream."""
    return stream_table(spark, folder, "raw_changes", max_files_per_trigger)


class CaptureStream:
    """Publish one collection's changes from a change feed to a log folder.

    Each change is published once, however late the feed repeats it. The ids published so far
    lie in a table with a folder for each hour of cluster time, and a micro-batch reads only
    the hours that its own changes are from; nothing is kept in memory between batches.

    With ``documents``, a function that returns the source's documents (doc_id and document, as
    JSON text), every update carries its document as it stands when the batch is published, or
    null if it is gone. The function is called for each batch.
    """

    def __init__(self, spark: SparkSession, state_dir: str, mapping: TableMapping = PLAYERS,
                 documents: Callable[[], DataFrame] | None = None):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.mapping = mapping
        self.documents = documents

    def folder(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def _unpublished(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """The changes whose id no earlier batch has published."""
        hours = [row.hour for row in changes.select("hour").distinct().collect()]  # a few for each batch
        paths = [p for p in (f"{self.folder('published')}/hour={hour}" for hour in hours) if exists(self.spark, p)]
        if not paths:
            return changes
        ids = self.spark.read.option("basePath", self.folder("published")).schema("event_id string, hour bigint, batch bigint").parquet(*paths)
        return changes.join(ids.where(F.col("batch") < batch_id), ["hour", "event_id"], "left_anti")

    def publish_batch(self, batch: DataFrame, batch_id: int) -> None:
        staged = f"{self.folder('staging')}/{batch_id:012d}"
        changes = batch.dropDuplicates(["event_id"]).withColumn("hour", F.floor(F.coalesce("clusterTime.T", F.lit(0)) / 3600))
        changes.write.mode("overwrite").parquet(staged)
        changes = self._unpublished(self.spark.read.schema(changes.schema).parquet(staged), batch_id)
        if self.documents:
            changes = with_current_documents(changes, self.documents())
        envelopes = C.encode(C.normalize(changes.drop("event_id")), keep=("cluster_t", "cluster_i"))
        C.to_messages(envelopes, self.mapping.topic).write.mode("overwrite").parquet(f"{self.folder('log')}/{batch_id:012d}")

        (changes.select("event_id", "hour", F.lit(batch_id).alias("batch")).write.partitionBy("hour", "batch")
         .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(self.folder("published")))
        last = changes.agg(F.max_by("event_id", F.struct("clusterTime.T", "clusterTime.I", "event_id")).alias("token"))
        (last.where(F.col("token").isNotNull())
         .select(F.lit(self.mapping.namespace).alias("namespace"), "token", F.current_timestamp().alias("saved_at"))
         .write.mode("overwrite").parquet(f"{self.folder('token_saves')}/{batch_id:012d}"))
        remove(self.spark, staged)

    def start(self, feed: DataFrame, saved: DataFrame, available_now: bool = True) -> StreamingQuery:
        changes = C.after_saved_position(C.in_namespace(feed, self.mapping.database, self.mapping.collection), saved)
        writer = changes.writeStream.foreachBatch(self.publish_batch).option("checkpointLocation", self.folder("checkpoint"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def log(self) -> DataFrame:
        parts = committed_folders(self.spark, self.folder("log"))
        if not parts:
            return self.spark.createDataFrame([], "key binary, value binary, topic string")
        return self.spark.read.parquet(*parts)


def with_current_documents(changes: DataFrame, documents: DataFrame) -> DataFrame:
    """Give each update the document (doc_id, document) that the source holds now, or null.

    Other changes keep their own; they are joined by their event id, which matches nothing and
    keeps them spread over all tasks.
    """
    update = F.col("operationType") == "update"
    keyed = changes.withColumns({"_update": update, "_key": F.when(update, document_id(F.col("documentKey"))).otherwise(F.col("event_id"))})
    current = documents.select(F.lit(True).alias("_update"), F.col("doc_id").alias("_key"), F.col("document").alias("_document"))
    joined = keyed.join(current, ["_update", "_key"], "left")
    return joined.withColumn("fullDocument", F.when(update, F.col("_document")).otherwise(F.col("fullDocument"))).select(*changes.columns)
