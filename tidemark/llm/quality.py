"""Quality rules for texts: word and line counts, and how well a public vocabulary fits them."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.token_counts import piece_tokenizer, slices
from tidemark.llm.words import window_hashes, word_hashes
from tidemark.session import scratch_table

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))

MIN_WORDS, MAX_REPEATED = 50, 50
"""A text fails with fewer words, or with more than this percentage of them in repeated 3-word windows."""

SPREADS = 5.0
"""How many spreads (half the distance between the quartiles) a text may be from its group's median."""

LEAST_SPREAD = {"chars_per_token": 0.025, "byte_share": 0.0025, "token_entropy": 0.012}
"""The three measures of fit, and the least spread that each is taken to have."""

MIN_TEXTS = 20
"""Different texts that a group needs for bands of its own."""

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a UTF-8 text."""
    words = word_hashes(text)
    seen, repeated_lines = set(), 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            repeated_lines += line in seen
            seen.add(line)
    windows = window_hashes(words, 3)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    covered = np.zeros(len(words), bool)
    if same.any():
        starts = np.concatenate([order[1:][same], order[:-1][same]])
        for shift in range(3):
            covered[starts + shift] = True
    return (len(words), len(text.translate(None, SPACE + _CONTINUATION)),
            len(text) - len(text.translate(None, SYMBOLS)), repeated_lines, int(covered.sum()))


def vocabulary_fit(text: str, ids: np.ndarray, is_byte: np.ndarray) -> tuple[float, float, float]:
    """Characters per token, the share of tokens that are single bytes, and the tokens' entropy.

    The entropy is a share of the highest that so many tokens can have. A text without
    tokens has no measures.
    """
    if not len(ids):
        return None, None, None
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    most = np.log2(min(len(ids), len(is_byte)))
    entropy = float(-(share * np.log2(share)).sum() / most) if most else 1.0
    return len(text) / len(ids), float(is_byte[ids].mean()), entropy


def measure(docs: DataFrame, keys: list[str], tokenizer: str) -> DataFrame:
    """The ``keys`` of each document with its counts and measures of fit. A null text is an empty one."""
    schema = docs.select(*keys).schema.simpleString()[7:-1]

    def run(batches):
        pieces = piece_tokenizer(tokenizer)
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            counts, fits = [text_counts(t.encode()) for t in texts], []
            for part in slices(texts):
                for text, ids in zip(part, pieces.model.encode(part, num_threads=1)):
                    fits.append(vocabulary_fit(text, np.array(ids, np.int64), pieces.is_byte))
            columns = [pa.array(c, pa.int64()) for c in zip(*counts)] + [pa.array(c, pa.float64()) for c in zip(*fits)]
            if texts:
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], [*keys, *_COUNTS, *LEAST_SPREAD])

    made = ", ".join([f"{c} long" for c in _COUNTS] + [f"{c} double" for c in LEAST_SPREAD])
    return docs.select("text", *keys).mapInArrow(run, f"{schema.replace(':', ' ').replace(',', ', ')}, {made}")


def judge_quality(measured: DataFrame, language: str = "lang", text_hash: str = "_text") -> DataFrame:
    """Add base_failed and kept to measured texts.

    A text is kept if it has enough words, few enough of them in repeated windows, and a
    vocabulary fit inside the bands of its language. As the measures depend on length, each
    doubling of the number of words has bands of its own: the median over all its texts that
    pass the first two rules, plus and minus :data:`SPREADS` spreads. However many copies
    a text has, it counts once there; copies are known by ``text_hash``. Texts without a
    language are one more language. ``measured`` is read several times: store it first.

    A length with fewer than :data:`MIN_TEXTS` different texts takes the bands of the nearest
    length that has enough, in its language or, if that has none, in all languages together.
    Each doubling in between widens them by their own width. Where no length has enough
    texts, as in an empty table, only the first two rules count.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = measured.withColumns({"base_failed": failed, "_length": F.floor(F.log2(F.col("n_words") + 1.0))})
    texts = judged.where(~failed).groupBy(F.col(language).alias("_language"), F.col("_length").alias("_full"), text_hash).agg(
        *[F.first(m).alias(m) for m in LEAST_SPREAD])
    bands = _for_language_and_all(texts, "_language").groupBy("_all", "_language", "_full").agg(
        F.count("*").alias("_texts"), *[F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"_{m}") for m in LEAST_SPREAD])
    bands = bands.where(F.col("_texts") >= MIN_TEXTS).withColumnRenamed("_all", "_any")

    # One row for each language and length: the bands that its texts are held against.
    groups = judged.select(F.col(language).alias("_own"), F.col("_length").alias("_words")).distinct().withColumn("_language2", F.col("_own"))
    groups = _for_language_and_all(groups, "_language2").join(
        bands, (F.col("_all") == F.col("_any")) & F.col("_language2").eqNullSafe(F.col("_language")))
    apart = F.abs(F.col("_full") - F.col("_words"))
    groups = groups.groupBy("_own", "_words").agg(F.min_by(
        F.struct(apart.alias("apart"), *[f"_{m}" for m in LEAST_SPREAD]), F.struct("_all", apart, "_full")).alias("_bands"))

    outside = F.lit(False)
    for m, least in LEAST_SPREAD.items():
        low, middle, high = (F.get(f"_bands._{m}", F.lit(i)) for i in range(3))
        outside |= F.abs(F.col(m) - middle) > SPREADS * (1 + F.col("_bands.apart")) * F.greatest((high - low) / 2, F.lit(least))
    fits = ~F.coalesce(outside, F.lit(False))
    same = F.col(language).eqNullSafe(F.col("_own")) & (F.col("_length") == F.col("_words"))
    return judged.join(groups, same, "left").withColumn("kept", ~failed & fits).drop("_length", "_own", "_words", "_bands")


def _for_language_and_all(rows: DataFrame, language: str) -> DataFrame:
    """Each row twice: for its language, and with ``_all`` and no language for all of them together."""
    twice = rows.withColumn("_all", F.explode(F.array(F.lit(False), F.lit(True))))
    return twice.withColumn(language, F.when(~F.col("_all"), F.col(language)))


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, fit and verdict for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("_text", F.xxhash64("text"))
    measured = scratch_table(measure(docs, ["doc_id", "lang", "_text"], _tokenizer()), "quality")
    return judge_quality(measured).select("doc_id", *_COUNTS, "base_failed", "kept", *LEAST_SPREAD)


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their own columns.

    Documents are known by doc_id, language and text; rows equal in these share a verdict.
    Other columns may have any names.
    """
    texts = docs.select("doc_id", "lang", "text", F.xxhash64("text").alias("_text"))
    measured = scratch_table(measure(texts, ["doc_id", "lang", "_text"], _tokenizer()), "quality")
    bad = judge_quality(measured).where(~F.col("kept")).select("doc_id", "lang", "_text").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("hash"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.col("row.lang").eqNullSafe(F.col("lang")) & (F.col("hash") == F.col("_text"))
    return rows.join(bad, same, "left_anti").select("row.*")
