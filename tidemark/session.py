"""Session helpers: a UTC, adaptive-execution Spark session and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "tidemark",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the replication jobs.

    Times are UTC throughout, adaptive execution re-plans joins and shuffle sizes at
    run time (including skew splitting for hot keys), and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, or a private one on a local session.

    A cluster session without the setting is an error, because a machine-local
    folder is invisible to other executors.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if base:
            spark.sparkContext.setCheckpointDir(base)
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return base


def materialize(df):
    """Compute a DataFrame once for a job that reads it several times.

    The rows are checkpointed to the shared checkpoint folder, which also cuts the
    lineage: later stages read the written rows instead of re-running the scan and
    the JSON decode per branch, and a lost executor does not force a recompute.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str = "run") -> str:
    """A fresh folder for one job run's state, under the cluster's shared checkpoint folder.

    The shared folder is the session's checkpoint folder (see :func:`checkpoint_dir`).
    """
    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def scratch_table(df, name: str = "table", by: tuple[str, ...] = ()):
    """Write a DataFrame as Parquet under the shared checkpoint folder and read it back.

    For intermediate results that a job reads several times, or whose lineage is to end.
    Later readers load only the columns they need, and a lost executor costs no recomputing.
    With ``by``, each value of these columns has a folder of its own, so readers can skip the
    others. The table is deleted when the application ends, or by its ``discard()``.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*by).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.deleteOnExit(folder)
    table = spark.read.schema(df.schema).parquet(path)
    table.discard = lambda: files.delete(folder, True)
    return table
