"""Documents rearranged so that a model learns to fill in their middle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import with_evaluated

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

SEGMENT, ERROR = 1024, 127
"""Boundaries of a segment at first, and the most by which a segment's line may miss one of them."""


class RankIndex:
    """Finds the n-th of many rising offsets from straight lines and one-byte corrections.

    The offsets are cut into segments, each with a line from its first offset to its last.
    A segment whose line misses an offset by more than :data:`ERROR` is halved. What the
    lines miss is stored for each offset, so every answer is exact.
    """

    def __init__(self, offsets: np.ndarray):
        firsts = np.arange(0, len(offsets), SEGMENT)
        while True:
            ends = np.append(firsts[1:], len(offsets))
            slopes = (offsets[ends - 1] - offsets[firsts]) / np.maximum(ends - firsts - 1, 1)
            self.firsts, self.slopes, self.starts = firsts, slopes, offsets[firsts]
            missed = offsets - self._predict(np.arange(len(offsets)), np.repeat(np.arange(len(firsts)), ends - firsts))
            loose = np.maximum.reduceat(np.abs(missed), firsts) > ERROR
            if not loose.any():
                break
            firsts = np.sort(np.append(firsts, (firsts[loose] + ends[loose]) // 2))
        self.missed = missed.astype(np.int8)

    def _predict(self, ranks: np.ndarray, segment: np.ndarray) -> np.ndarray:
        return self.starts[segment] + np.rint(self.slopes[segment] * (ranks - self.firsts[segment])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self._predict(ranks, np.searchsorted(self.firsts, ranks, "right") - 1) + self.missed[ranks]


def cut_places(texts: pa.Array, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lines of each text, and the bytes before its two cuts.

    A text of n lines has n + 1 boundaries; the cuts are at the smaller and the greater of
    ``one`` and ``other`` modulo n + 1. One index serves the boundaries of all texts.
    """
    if not len(texts):
        return (np.empty(0, np.int64),) * 3
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    stops = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[stops[0]:stops[-1]]
    stops = stops - stops[0]
    starts, stops = stops[:-1], stops[1:]
    after_breaks = np.flatnonzero(data == 10) + 1
    unfinished = stops > starts
    unfinished[unfinished] = data[stops[unfinished] - 1] != 10
    lines = np.searchsorted(after_breaks, stops, "right") - np.searchsorted(after_breaks, starts, "right") + unfinished
    index = RankIndex(np.sort(np.concatenate([starts, after_breaks, stops[unfinished]])))
    zeroth = np.cumsum(lines + 1) - lines - 1
    one, other = one % (lines + 1), other % (lines + 1)
    return lines, index[zeroth + np.minimum(one, other)] - starts, index[zeroth + np.maximum(one, other)] - starts


def _cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    columns = cut_places(text, one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False))
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", "first", "second"])


def _draw(seed: str, number: int) -> Column:
    """One of the eight 32-bit numbers that a document's id and the seed give."""
    digest = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: str, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """doc_id, n (lines), form, prefix, middle, suffix and output of every document.

    A text is cut at two of its line boundaries, which may coincide. In the form ``psm`` the
    output is prefix, suffix and middle, each after its control string; in ``spm`` the suffix
    comes first. ``percent`` of the texts are rearranged, and of these ``suffix_first`` percent as
    ``spm``; a hash of ``seed`` and the doc_id decides. Other texts are ``plain``, as are empty
    ones and those that hold a control string; their parts are null and their output is the
    text. A null text is an empty one and a null doc_id counts as an empty string. Repeated
    rows are cut alike, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    cuts = F.arrow_udf(_cuts, "struct<n: long, first: long, second: long>")
    cut = docs.select("doc_id", text.alias("text")).withColumn("cuts", cuts("text", _draw(seed, 0), _draw(seed, 1)))
    held = F.lit(False)
    for control in (PREFIX, SUFFIX, MIDDLE):
        held |= F.col("text").contains(control)
    plain = (F.col("text") == "") | held | (_draw(seed, 2) % 100 >= percent)
    form = F.when(plain, "plain").when(_draw(seed, 3) % 100 < suffix_first, "spm").otherwise("psm")
    raw, first, second = F.col("text").cast("binary"), F.col("cuts.first").cast("int"), F.col("cuts.second").cast("int")
    parts = {"prefix": F.substring(raw, F.lit(1), first), "middle": F.substring(raw, first + 1, second - first),
             "suffix": F.substring(raw, second + 1, F.octet_length("text") - second)}
    cut = with_evaluated(cut.select("doc_id", "text", "cuts", form.alias("form")), {
        name: F.when(F.col("form") != "plain", part.cast("string")) for name, part in parts.items()})
    prefix, suffix = F.concat(F.lit(PREFIX), "prefix"), F.concat(F.lit(SUFFIX), "suffix")
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(prefix, suffix, F.lit(MIDDLE), "middle"))
              .otherwise(F.concat(suffix, prefix, F.lit(MIDDLE), "middle")))
    return cut.select("doc_id", F.col("cuts.n").alias("n"), "form", *parts, output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from. Control strings stand only where the form puts them."""
    opening, second = F.lit(len(PREFIX)), F.when(form == "psm", F.locate(SUFFIX, output)).otherwise(F.locate(PREFIX, output))
    middle = F.locate(MIDDLE, output)
    one = F.substr(output, opening + 1, second - opening - 1)
    other = F.substr(output, second + len(SUFFIX), middle - second - len(SUFFIX))
    last = F.substr(output, middle + len(MIDDLE))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(one, last, other))
            .otherwise(F.concat(other, last, one)))


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was rearranged, with digests of the output and of the text read back from it."""
    made = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"), seed="7:")
    made = with_evaluated(made, {"restored": restored(F.col("output"), F.col("form"))})
    return made.select(
        "doc_id", "n", "form", F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))
