"""Packing tokenised documents into sequences of fixed capacity."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.ranks import with_rank
from tidemark.session import scratch_table

CAPACITY = 1024
END_ID = 2

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the public byte-level vocabularies split a text before merging."""


@lru_cache(maxsize=2)
def byte_level_encoder(path: str):
    """A tiktoken encoder with the vocabulary, merges and special tokens of a tokenizers file.

    Both libraries give the same ids for a byte-level vocabulary numbered in merge order;
    tiktoken takes a quarter of the time.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # The file writes each byte as a printable character: itself, or the next free one from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): rank for token, rank in spec["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _slower_encoder(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> list[int]:
    """The ids of a text, with special strings read as special tokens."""
    try:
        return byte_level_encoder(path).encode(text, allowed_special="all")
    except ValueError:  # its pattern gives up on a run of about a million spaces or line breaks
        return _slower_encoder(path).encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts and cut those above ``capacity``; returns doc_id, piece, start, length, ids.

    A document is its ids, special strings in the text read as special tokens, then
    ``end_id``. Its pieces are full but for the first, which holds the rest. ``ids`` are
    little-endian unsigned 32-bit numbers. ``tokenizer`` is the path of a byte-level
    vocabulary in the format of the tokenizers library, readable on every executor. A null
    text is an empty one; repeated rows give pieces of their own.
    """
    def cut(batches):
        for batch in batches:
            rows = defaultdict(list)
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*token_ids(text.as_py() or "", tokenizer), end_id], "<u4")
                stop = (len(ids) - 1) % capacity + 1
                start, piece = 0, 0
                while start < len(ids):
                    for name, value in (("doc_id", doc), ("piece", piece), ("start", start),
                                        ("length", stop - start), ("ids", ids[start:stop].tobytes())):
                        rows[name].append(value)
                    start, stop, piece = stop, stop + capacity, piece + 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows["doc_id"], pa.int64()), pa.array(rows["piece"], pa.int32()),
                     pa.array(rows["start"], pa.int64()), pa.array(rows["length"], pa.int64()),
                     pa.array(rows["ids"], pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Fill bins with ``counts[length]`` pieces of each length.

    Pieces above a third of the capacity go first, at most two to a bin: the longest left is
    matched with the longest that still fits beside it. Shorter ones, from the longest, then
    go into the smallest gap that holds them. Bins that are filled alike are handled as one
    range, so the work depends on the capacity and not on the number of pieces.

    Returns runs (length, first rank, end rank, first bin, pieces in each bin, offset): the
    pieces of one length with ranks in the run stand next to each other in bins from the first on.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    given, runs, bins = defaultdict(int), [], 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: ranges of bins

    def place(length: int, n: int, first: int, each: int, offset: int) -> None:
        runs.append((length, given[length], given[length] + n, first, each, offset))
        given[length] += n
        left[length] -= n

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        for partner in (p for p in large if p <= min(length, capacity - length)):
            n = min(left[length], left[partner]) if partner < length else left[length] // 2
            if n:
                if partner == length:
                    place(length, 2 * n, bins, 2, 0)
                else:
                    place(length, n, bins, 1, 0)
                    place(partner, n, bins, 1, length)
                gaps[capacity - length - partner].append((bins, n))
                bins += n
        if left[length]:
            gaps[capacity - length].append((bins, n := left[length]))
            place(length, n, bins, 1, 0)
            bins += n
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        for gap in sorted(g for g in gaps if g >= length):
            each = gap // length
            while gaps[gap] and left[length]:
                first, n = gaps[gap].pop()
                full = min(n, left[length] // each)
                if full:
                    place(length, full * each, first, each, capacity - gap)
                    gaps[gap - each * length].append((first, full))
                if full < n:
                    if rest := min(left[length], each - 1):  # the last pieces of this length
                        place(length, rest, first + full, rest, capacity - gap)
                        gaps[gap - rest * length].append((first + full, 1))
                        full += 1
                    if full < n:
                        gaps[gap].append((first + full, n - full))
            if not left[length]:
                break
        if left[length]:
            each = capacity // length
            full, rest = divmod(left[length], each)
            if full:
                place(length, full * each, bins, each, 0)
                gaps[capacity - each * length].append((bins, full))
            if rest:
                place(length, rest, bins + full, rest, 0)
                gaps[capacity - rest * length].append((bins + full, 1))
            bins += full + bool(rest)
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces with doc_id, piece and length (1 to ``capacity``).

    Only the number of pieces of each length reaches the driver, which plans the bins from
    it; each piece then finds its bin by its length and its rank among equally long pieces.
    The plan is as large as the capacity demands, whatever the number of pieces.
    ``pieces`` is read several times: store it first. An empty table stays empty.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = plan_bins(counts, capacity)
    plan = pieces.sparkSession.createDataFrame(
        runs, "length long, from_rank long, to_rank long, first_bin long, each long, base long")
    ranked = with_rank(pieces, ["length"], ["doc_id", "piece"], "_rank", rows=sum(counts.values()))
    at = F.col("_rank") - F.col("from_rank")
    return (ranked.join(F.broadcast(plan), "length")
            .where((F.col("_rank") >= F.col("from_rank")) & (F.col("_rank") < F.col("to_rank")))
            .withColumns({"sequence_id": F.col("first_bin") + F.floor(at / F.col("each")),
                          "offset": F.col("base") + at % F.col("each") * F.col("length")})
            .drop("_rank", "from_rank", "to_rank", "first_bin", "each", "base"))


def _document_pieces(docs: DataFrame) -> DataFrame:
    return token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """The training sequences: every piece of every document with its ids, sequence and offset there.

    The ids of a sequence are those of its pieces in the order of ``offset``, which leave no gaps.
    """
    pieces = scratch_table(_document_pieces(docs), "pieces")
    return pack_pieces(pieces).select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of the documents table stands in the training sequences, with a checksum of its ids."""
    pieces = _document_pieces(spark.read.parquet(f"{folder}/documents.parquet"))
    pieces = scratch_table(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack_pieces(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
