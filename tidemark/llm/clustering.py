"""Centroid clusters of vectors, with blocks of near vectors that skip far centroids together."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.vectors import scaled
from tidemark.session import scratch_table

BLOCK = 1024
"""Vectors of a block, which share a box."""

GRID_BITS = 4
"""Each axis has 2^4 steps between the table's extremes where vectors are put in order."""

LARGEST = 2 ** 27
"""Components beyond this have squared distances that 64-bit integers cannot hold."""


def hilbert_keys(cells: np.ndarray, bits: int = GRID_BITS) -> np.ndarray:
    """The place of each grid cell (a row of coordinates below 2^bits) on a Hilbert curve, as big-endian bytes.

    Cells that are neighbours on the curve are neighbours in the grid.
    """
    axes = cells.T.astype(np.uint32)
    for bit in range(bits - 1, 0, -1):  # undo the turns of the curve, from the largest cubes to the smallest
        below = np.uint32((1 << bit) - 1)
        for axis in axes:
            upper = (axis >> np.uint32(bit)) & np.uint32(1) == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros_like(axes[-1])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> np.uint32(bit)) & np.uint32(1) == 1, np.uint32((1 << bit) - 1), np.uint32(0))
    axes ^= turned
    planes = [(axes >> np.uint32(bit)) & np.uint32(1) for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def zone_blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of neighbouring vectors with their box: ids, vectors (int32), low and high (int64), as bytes.

    ``vectors`` has id and vector (array of int), all of one length and none null. Equal
    vectors are told apart by id, so that many of them fill many blocks of several tasks.
    """
    extremes = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, width = extremes[0] or 0, (extremes[1] or 0) - (extremes[0] or 0) + 1

    def with_keys(batches):
        for batch in batches:
            if len(batch):
                cells = ((_matrix(batch.column(1)).astype(np.int64) - low) << GRID_BITS) // width
                keys = pa.array([row.tobytes() for row in hilbert_keys(cells)], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, keys], ["id", "vector", "place"])

    def cut(batches):
        for batch in batches:
            for begin in range(0, len(batch), BLOCK):
                rows = batch.slice(begin, BLOCK)
                block = _matrix(rows.column(1))
                ids = rows.column(0).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in (
                    ids.astype(np.int64), block.astype(np.int32), block.min(0).astype(np.int64), block.max(0).astype(np.int64))],
                    ["ids", "vectors", "low", "high"])

    placed = scratch_table(vectors.select("id", "vector").mapInArrow(with_keys, "id long, vector array<int>, place binary"), "placed-vectors")
    blocks = placed.orderBy("place", "id").select("id", "vector").mapInArrow(cut, "ids binary, vectors binary, low binary, high binary")
    return scratch_table(blocks, "vector-blocks")


def nearest_centroids(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector in a box, ties to the first, and its squared distance.

    A centroid whose least distance to the box exceeds another's greatest is nearest to no
    vector in it. The others are compared with every vector exactly.
    """
    least = (np.maximum(np.maximum(low - centroids, centroids - high), 0) ** 2).sum(1)
    most = (np.maximum(np.abs(centroids - low), np.abs(centroids - high)) ** 2).sum(1)
    near = np.flatnonzero(least <= most.min())
    distances = np.empty((len(near), len(vectors)), np.int64)
    for row, centroid in zip(distances, centroids[near]):
        away = vectors - centroid
        np.einsum("vd,vd->v", away, away, out=row)
    first = distances.argmin(0)
    return near[first], distances[first, np.arange(len(vectors))]


def _assigned(blocks, centroids: np.ndarray):
    """Ids, vectors, clusters and distances of each block in the record batches."""
    for batch in blocks:
        for ids, vectors, low, high in zip(*[column.to_pylist() for column in batch.columns]):
            vectors = np.frombuffer(vectors, np.int32).reshape(-1, centroids.shape[1]).astype(np.int64)
            yield (np.frombuffer(ids, np.int64), vectors,
                   *nearest_centroids(vectors, np.frombuffer(low, np.int64), np.frombuffer(high, np.int64), centroids))


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after each went to the mean of its vectors, rounded down; one without vectors stays."""
    def add_up(batches):
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, vectors, clusters, _ in _assigned(batches, centroids):
            counts += np.bincount(clusters, minlength=len(centroids))
            for cluster in np.unique(clusters):
                sums[cluster] += vectors[clusters == cluster].sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(centroids)), pa.int32()), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "n", "sums"])

    partial = blocks.mapInArrow(add_up, "cluster int, n long, sums array<long>")
    totals = partial.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[
        F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(centroids.shape[1])]).alias("sums"))
    moved = centroids.copy()
    for row in totals.where("n > 0").collect():  # a row for each centroid
        moved[row.cluster] = [int(total) // row.n for total in row.sums]
    return moved


def centroid_clusters(vectors: DataFrame, start: list[list[int]], rounds: int) -> tuple[DataFrame, np.ndarray]:
    """The cluster and squared distance of each vector (id, cluster, distance), and the final centroids.

    ``vectors`` has id (long) and vector (array of int); ``start`` has the first centroids, which
    are numbered from 0. In each round every vector goes to its nearest centroid, ties to the
    smaller number, and every centroid to the mean of its vectors, rounded down. Then the
    vectors are assigned once more. Distances are exact. Vectors of another length than the
    centroids', with nulls, or with a component beyond :data:`LARGEST`, and rows without an
    id, are left out. Repeated rows count each. An empty table gives an empty result.
    """
    centroids = np.array(start, np.int64)
    schema = "id long, cluster int, distance long"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema), centroids
    fits = (F.size("vector") == centroids.shape[1]) & F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("long")) <= LARGEST, F.lit(False)))
    blocks = zone_blocks(vectors.dropna(subset=["id", "vector"]).where(fits))
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def assign(batches):
        for ids, _, clusters, distances in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(clusters, pa.int32()), pa.array(distances)],
                                             ["id", "cluster", "distance"])

    return scratch_table(blocks.mapInArrow(assign, schema), "clusters"), centroids


def embedding_clusters(spark: SparkSession, folder: str, dimensions: int = 64, clusters: int = 8, rounds: int = 10) -> DataFrame:
    """The cluster of every embedding, in steps of 1/1024, from a start that a hash of the ids chooses."""
    whole = scaled(F.col("embedding"), 1024.0)
    usable = (F.size("embedding") == dimensions) & whole.isNotNull() & F.forall(whole, lambda x: F.abs(x) <= LARGEST)
    vectors = scratch_table(spark.read.parquet(f"{folder}/embeddings.parquet").where(usable & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), whole.cast("array<int>").alias("vector")), "vectors")
    order = F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")), 256)
    start = vectors.orderBy(order, "vector").limit(clusters).select("vector").collect()
    assigned, centroids = centroid_clusters(vectors, [row.vector for row in start], rounds)

    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    totals = spark.createDataFrame([(c, i, sum(inertia.values()), digests[c]) for c, i in inertia.items()],
                                   "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(totals, "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
