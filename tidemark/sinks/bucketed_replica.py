"""A replica table split by key hash, where a batch rewrites only the buckets that hold its keys.

The table is a Spark table clustered by the key, so merging a batch shuffles the batch and
never the table. Each bucket has a folder for every version of it, and a manifest names the
version of each bucket that counts. A batch writes new versions of the buckets it touches and
then commits them together; readers see all of a batch or nothing.

It suits replicas that are large against their batches. Where most batches touch most buckets,
:class:`tidemark.sinks.replica_table.ReplicaTable`, which puts merging off, writes less.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.mapping import PLAYERS, TableMapping
from tidemark.session import scratch_table
from tidemark.sinks import files
from tidemark.sinks.manifest import Manifest
from tidemark.sinks.replica_table import change_rank


class BucketedReplica:
    """The replica under ``path``, in ``buckets`` parts; a table keeps the number it was made with.

    Choose the number so that a bucket fits one task, such as 256 MB: 4,096 for 1 TB.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64, mapping: TableMapping = PLAYERS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.mapping = mapping
        self.states = Manifest(spark, f"{self.path}/states")
        state = self.states.latest()[1]
        self.buckets = len(state["versions"]) if state else buckets
        self._table = f"replica_{uuid.uuid4().hex}"
        self._made, self._replaced = set(), set()
        self._declared = False

    def initialize(self, replica: DataFrame) -> None:
        """Write the starting replica once; later calls leave it alone."""
        if self.states.latest()[0]:
            return
        rows = replica.select(*self.mapping.replica_columns, change_rank().alias("_first"), change_rank().alias("_last"))
        self._declare(rows)
        self._write(1, -1, [""] * self.buckets, list(range(self.buckets)), rows.repartition(self.buckets, self.mapping.key_column))

    def commit_batch(self, batch_id: int, compacted: DataFrame) -> list[int]:
        """Merge one compacted batch and return the buckets written.

        Batches are numbered upwards; one that is already committed is skipped. Older changes
        in a later batch take their own place, as every row keeps its first and last change order.
        """
        number, state = self.states.latest()
        if batch_id <= state["batch"]:
            return []
        batch = compacted.select(*self.mapping.replica_columns, change_rank("first_order", -1).alias("_first"),
                                 change_rank("last_order").alias("_last"))
        batch = scratch_table(batch, "batch")
        touched = sorted(row.bucket for row in batch.select(self._bucket().alias("bucket")).distinct().collect())
        self._write(number + 1, batch_id, state["versions"], touched, self._merged(self._rows(state["versions"], touched), batch))
        batch.discard()
        return touched

    def read(self) -> DataFrame:
        """The replica as of the last committed batch."""
        return self._rows(self.states.latest()[1]["versions"]).select(*self.mapping.replica_columns)

    def _bucket(self) -> F.Column:
        """The bucket that Spark itself puts a key into."""
        return F.pmod(F.hash(self.mapping.key_column), F.lit(self.buckets))

    def _declare(self, rows: DataFrame) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        self.spark.sql(f"""
            CREATE TABLE {self._table} ({columns}, bucket int, version string) USING parquet
            PARTITIONED BY (bucket, version) CLUSTERED BY (`{self.mapping.key_column}`) INTO {self.buckets} BUCKETS
            LOCATION '{self.path}/buckets'""")
        self._declared = True

    def _rows(self, versions: list[str], buckets: list[int] | None = None) -> DataFrame:
        """Rows of the given versions, of all buckets or some; the scan opens no other folder."""
        if not self._declared:
            self._declare(self.spark.read.parquet(f"{self.path}/buckets").drop("bucket", "version"))
            self.spark.sql(f"ALTER TABLE {self._table} RECOVER PARTITIONS")
        wanted = versions if buckets is None else [v if b in set(buckets) else "" for b, v in enumerate(versions)]
        return self.spark.table(self._table).where(F.get(F.split(F.lit(",".join(wanted)), ","), F.col("bucket")) == F.col("version"))

    def _merged(self, rows: DataFrame, batch: DataFrame) -> DataFrame:
        """Each key's later values, with insert-only columns from its earlier ones."""
        m = self.mapping
        old, new = rows.drop("bucket", "version").alias("old"), batch.alias("new")
        newer = F.coalesce(F.col("new._last") > F.col("old._last"), F.col("old._last").isNull())
        earlier = F.coalesce(F.col("new._first") < F.col("old._first"), F.col("old._first").isNull())

        def pick(name: str, from_batch: F.Column) -> F.Column:
            return F.when(from_batch, F.col(f"new.{name}")).otherwise(F.col(f"old.{name}")).alias(name)

        joined = old.join(new, F.col(f"old.{m.key_column}") == F.col(f"new.{m.key_column}"), "full_outer")
        return joined.select(
            *[F.coalesce(f"old.{c}", f"new.{c}").alias(c) if c == m.key_column else pick(c, earlier if c in m.insert_only else newer)
              for c in m.replica_columns], pick("_first", earlier), pick("_last", newer))

    def _write(self, number: int, batch_id: int, versions: list[str], touched: list[int], rows: DataFrame) -> None:
        """Write new versions of the touched buckets and commit them.

        Folders that they replace are deleted by the next commit, if this object made them: a
        reader has the time between two commits to finish.
        """
        version = f"{number}-{uuid.uuid4().hex[:8]}"
        rows.withColumns({"bucket": self._bucket(), "version": F.lit(version)}).write.insertInto(self._table)
        self._made |= {self._folder(b, version) for b in touched}
        after = [version if b in set(touched) else v for b, v in enumerate(versions)]
        self.states.commit(number, {"batch": batch_id, "versions": after})
        for path in self._made & self._replaced:
            files.remove(self.spark, path)
        self._made -= self._replaced
        self._replaced = {self._folder(b, versions[b]) for b in touched}

    def _folder(self, bucket: int, version: str) -> str:
        return f"{self.path}/buckets/bucket={bucket}/version={version}"
