"""Near-duplicate documents: HyperMinHash candidates, confirmed on full shingle sets."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import minhash
from tidemark.llm.components import connected_components
from tidemark.session import scratch_table

PERCENT = 80
"""Documents are linked if 100 * intersection >= 80 * union of their shingle sets, unless a caller asks otherwise."""

MISSED = 1e-6
"""The highest chance that two sets at the limit meet in no bucket."""

ERRORS = 4.8
"""Pairs estimated to be so many standard errors below the limit are not confirmed."""

GROUP = 1024
"""Members of a bucket that one task compares at once; a larger bucket is compared part by part."""


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_shingles, set_id and registers of each document.

    Equal shingle sets have equal set_ids. Texts without words have neither set_id nor registers.
    """
    def sign(batches):
        for batch in batches:
            sets = [minhash.shingle_set(text.as_py() or b"") for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([minhash.digest(s) if len(s) else None for s in sets], pa.binary()),
                 pa.array([minhash.registers(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "text_hash", "n_shingles", "set_id", "registers"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary")).mapInArrow(
        sign, "doc_id long, text_hash long, n_shingles long, set_id binary, registers binary")


def band_width(percent: int) -> int:
    """The most registers a band can have for sets at the limit to meet with a chance of 1 - :data:`MISSED`.

    Wider bands bring fewer unlike sets together. 85 % gives 26 bands of 5 registers, 80 % gives 32 of 4.
    """
    for width in range(minhash.REGISTERS, 0, -1):
        if (1 - (percent / 100) ** width) ** (minhash.REGISTERS // width) <= MISSED:
            return width
    raise ValueError(f"{minhash.REGISTERS} registers cannot find sets that are {percent} % alike")


def _dealt(members: DataFrame, key: str) -> DataFrame:
    """Cut buckets above :data:`GROUP` members into parts, and deal out every pair of parts.

    Adds ``pair``; rows with equal key and pair are to be compared with one another.
    """
    sizes = members.groupBy(key).agg(F.ceil(F.count("*") / GROUP).alias("_parts"))
    part = F.pmod(F.xxhash64("set_id"), F.col("_parts"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1),
                        lambda other: F.struct(F.least(other, "_part").alias("low"), F.greatest(other, "_part").alias("high")))
    # With more than one part, a part is compared with itself whenever it meets another.
    useful = F.filter(pairs, lambda p: (F.col("_parts") == 1) | (p.low != p.high))
    return (members.join(sizes, key).withColumn("_part", part).withColumn("pair", F.explode(useful))
            .drop("_parts", "_part"))


def _agreeing(registers: np.ndarray) -> np.ndarray:
    """The share of equal registers for every two rows."""
    equal = np.zeros((len(registers), len(registers)), np.uint16)
    for column in registers.T:
        equal += column[:, None] == column
    return equal / registers.shape[1]


def _roots(linked: np.ndarray) -> np.ndarray:
    """The lowest row that each row of a symmetric matrix of links reaches."""
    roots = np.arange(len(linked))
    while True:
        least = np.minimum(roots, np.where(linked, roots, len(roots)).min(1, initial=len(roots)))
        least = least[least]
        if (least == roots).all():
            return roots
        roots = least


def candidate_groups(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Groups (group_id, set_id) of sets that may be linked, from set_id, n_shingles and registers.

    Sets meet in a bucket for each band of registers in which they agree, see
    :func:`band_width`. A bucket's sets are then compared by all registers and by size, and
    fall into groups whose members may be linked. Equal groups from different buckets are one.
    """
    limit, width = percent / 100, band_width(percent)
    least = limit - ERRORS * (limit * (1 - limit) / minhash.REGISTERS) ** 0.5
    bands = F.transform(F.sequence(F.lit(0), F.lit(minhash.REGISTERS // width - 1)), lambda band: F.xxhash64(
        band, F.substring(F.col("registers"), band * 2 * width + 1, F.lit(2 * width))))
    members = sets.select("set_id", F.explode(bands).alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = scratch_table(members.join(shared, "band"), "band-members")

    def compare(rows: pa.Table) -> pa.Table:
        ids, sizes = rows["set_id"].to_pylist(), rows["n_shingles"].to_numpy()
        registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint16).reshape(len(ids), -1)
        close = minhash.similarity(_agreeing(registers)) >= least
        close &= 100 * np.minimum(sizes[:, None], sizes) >= percent * np.maximum(sizes[:, None], sizes)
        np.fill_diagonal(close, False)
        groups = defaultdict(list)
        if close.any():
            roots = _roots(close)
            for at in np.flatnonzero(close.any(1)):
                groups[roots[at]].append(ids[at])
        named = [(xxhash.xxh3_128_digest(b"".join(sorted(group))), i) for group in groups.values() for i in group]
        return pa.table({"group_id": pa.array([n for n, _ in named], pa.binary()),
                         "set_id": pa.array([i for _, i in named], pa.binary())})

    dealt = _dealt(members, "band").join(sets, "set_id")
    return dealt.groupBy("band", "pair").applyInArrow(compare, "group_id binary, set_id binary").distinct()


def confirmed_links(groups: DataFrame, texts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) that connect what is linked within each group, on full shingle sets.

    ``texts`` has a text for each set_id. A group gives fewer links than it has members.
    """
    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [minhash.shingle_set(text) for text in rows["text"]]
        sizes = np.array([len(s) for s in sets])
        every = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), sizes)
        values, column, count = np.unique(every, return_inverse=True, return_counts=True)
        shared = np.zeros((len(sets), len(sets)), np.float32)
        in_common = np.flatnonzero(count > 1)
        place = np.full(len(values), -1)
        place[in_common] = np.arange(len(in_common))
        place = place[column]
        step = max(1, 2 ** 24 // len(sets))
        for begin in range(0, len(in_common), step):  # products of 0/1 matrices count common shingles
            here = (place >= begin) & (place < begin + step)
            has = np.zeros((len(sets), min(step, len(in_common) - begin)), np.float32)
            has[owner[here], place[here] - begin] = 1
            shared += has @ has.T
        union = sizes[:, None] + sizes - shared.astype(np.int64)
        linked = 100 * shared.astype(np.int64) >= percent * union
        roots = _roots(linked)
        ids = rows["set_id"].to_numpy()
        other = roots != np.arange(len(roots))
        return pd.DataFrame({"a": ids[other], "b": ids[roots[other]]})

    return groups.join(texts, "set_id").groupBy("group_id").applyInPandas(confirm, "a binary, b binary")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, text_hash, n_shingles, component_id and kept for every document.

    Documents are linked if their sets of distinct 5-word shingles, without regard to the
    case of A-Z, have a Jaccard similarity of ``percent`` or more; a component is what links
    connect, and its id is its smallest doc_id. Documents with equal sets are one node. A
    null or wordless text is linked with nothing and is kept. ``kept`` marks the document
    with the component's id; repeated rows share a verdict, and where all ids are null,
    component_id and kept are null and true. Other columns are ignored.
    """
    signed = scratch_table(signatures(docs), "signatures")
    sets = signed.where("set_id is not null").groupBy("set_id").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"),
        F.min(F.struct("doc_id", "text_hash")).alias("holder"))
    sets = scratch_table(sets, "shingle-sets")
    groups = scratch_table(candidate_groups(sets.drop("holder"), percent), "candidate-groups")

    wanted = groups.select("set_id").distinct().join(sets, "set_id").select("set_id", "holder.*")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    held = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), F.col("text").cast("binary"))
    texts = wanted.join(held, same).select("set_id", "text").dropDuplicates(["set_id"])
    roots = connected_components(confirmed_links(groups, texts, percent))

    rooted = signed.drop("registers").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "set_id"))
    ids = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rooted.join(ids, "root", "left").select(
        "doc_id", "text_hash", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document, by a similarity of 85 %, and the one document kept of each."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), percent=85).drop("text_hash")


def distinct_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each near-duplicate component, with the columns of ``docs``, whatever their names."""
    kept = near_duplicates(docs, percent).where("kept").select("doc_id", "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("hash"))
    rows = rows.join(kept, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
    return rows.dropDuplicates(["doc_id", "text_hash"]).select("row.*")
