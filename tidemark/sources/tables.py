"""Explicit schemas and readers for the replication tables.

Every reader passes its schema, so no job infers types from data and a scan reads
only the columns a query keeps (Catalyst prunes the rest at the Parquet reader).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sinks.files import is_folder

# The message log as a Kafka source exposes it (minus headers).
LOG_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
)

# Change events of a document change feed, with extended-JSON documents as text.
RAW_CHANGE_SCHEMA = (
    "_id string, operationType string, clusterTime struct<T:bigint,I:bigint>, "
    "wallTime timestamp, ns struct<db:string,coll:string>, documentKey string, "
    "fullDocument string, updateDescription string"
)

PLAYER_DOC_SCHEMA = (
    "_id string, username string, level int, score bigint, created_at timestamp, "
    "updated_at timestamp, region string, inventory array<string>, "
    "profile struct<bio:string,locale:string>"
)

REPLICA_SCHEMA = (
    "id string, username string, level int, score bigint, created_at timestamp, "
    "updated_at timestamp, cdc_operation string, cdc_timestamp timestamp"
)

OFFSET_COMMIT_SCHEMA = (
    "group_id string, topic string, partition int, committed_offset bigint, "
    "commit_time timestamp, metadata string"
)

TOKEN_SAVE_SCHEMA = "namespace string, token string, saved_at timestamp"

WRITE_ATTEMPT_SCHEMA = (
    "attempt_id bigint, instance string, worker int, flushed_at timestamp, trigger string, "
    "records int, ok boolean, seconds double, error string"
)

METRIC_SAMPLE_SCHEMA = (
    "metric string, job string, instance string, le string, ts timestamp, value double"
)

SCHEMAS = {
    "change_log": LOG_SCHEMA,
    "raw_changes": RAW_CHANGE_SCHEMA,
    "player_docs": PLAYER_DOC_SCHEMA,
    "replica_players": REPLICA_SCHEMA,
    "offset_commits": OFFSET_COMMIT_SCHEMA,
    "token_saves": TOKEN_SAVE_SCHEMA,
    "write_attempts": WRITE_ATTEMPT_SCHEMA,
    "metric_samples": METRIC_SAMPLE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder of ``<name>.parquet`` datasets with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_log")


def read_raw_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_changes")


BATCH_BYTES = 64 << 30
"""Bytes that a micro-batch reads at most, unless its number of files is given or one file is larger."""


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One table as a stream, with its explicit schema.

    The table is a single file or a folder of part files, as for :func:`read_table`; files
    that are added to the folder later are read too.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    path = table_path(folder, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
