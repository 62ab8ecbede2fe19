"""Token counts of whole texts, with huge ones encoded in overlapping chunks."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK, OVERLAP = 32_768, 256
"""Code points of a chunk, and those that it first shares with the next."""

LIMIT = 4096
BATCH_CHARS = 1_000_000


class PieceTokenizer:
    """A sentencepiece BPE model that knows where no token can cross."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(size)]
        self.is_byte = np.array([self.model.is_byte(i) for i in range(size)])
        # Code points that a token covers: of a character written as bytes, the first byte counts.
        self.covers = np.array([0x80 > int(p[3:5], 16) or int(p[3:5], 16) >= 0xC0 if b else len(p)
                                for p, b in zip(pieces, self.is_byte)], np.int64)
        self.joined = {p[i:i + 2] for p, b in zip(pieces, self.is_byte) if not b for i in range(len(p) - 1)}

    def stable(self, text: str, at: int) -> bool:
        """True if no vocabulary piece holds the two characters around ``at``, so that no merge joins them."""
        return text[at - 1:at + 1].replace(" ", "▁") not in self.joined

    def edges(self, text: str, begin: int, end: int) -> np.ndarray:
        """Where each token of ``text[begin:end]`` ends; the model puts a space before the text."""
        return np.cumsum(self.covers[self.model.encode(text[begin:end])]) + (begin - 1)

    def count(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
        """The number of tokens of the whole text, encoded in chunks that overlap.

        Neighbouring chunks are spliced at the last position of their overlap that ends a
        token in both and that no merge can cross. What stands on one side of it never
        depends on the other, so the count is that of the whole text. Where an overlap has
        no such position it is widened, and then the chunk itself, up to the whole text.
        """
        if len(text) <= chunk:
            return len(self.model.encode(text))
        total, spliced, begin, end = 0, -1, 0, chunk
        edges = self.edges(text, begin, end)
        while end < len(text):
            splice, width = None, overlap
            while splice is None and end - width > max(begin, spliced):
                start, stop = end - width, min(end - overlap + chunk, len(text))
                following = self.edges(text, start, stop)
                common = np.intersect1d(edges[(edges > max(start, spliced)) & (edges < end)], following)
                splice = next((p for p in common[::-1].tolist() if self.stable(text, p)), None)
                width *= 2
            if splice is None:
                end = min(end + (end - begin), len(text))
                edges = self.edges(text, begin, end)
            else:
                total += int(np.count_nonzero((edges > spliced) & (edges <= splice)))
                spliced, begin, end, edges = splice, start, stop, following
        return total + int(np.count_nonzero(edges > spliced))


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> PieceTokenizer:
    return PieceTokenizer(path)


def slices(texts: list[str], chars: int = BATCH_CHARS):
    """Runs of texts that hold about ``chars`` code points, to bound the memory for their ids."""
    begin = held = 0
    for at, text in enumerate(texts):
        held += len(text)
        if held >= chars:
            yield texts[begin:at + 1]
            begin, held = at + 1, 0
    if begin < len(texts):
        yield texts[begin:]


def count_tokens(docs: DataFrame, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens of every text.

    ``tokenizer`` is the path of a sentencepiece BPE model, readable on every executor.
    Texts above ``chunk`` code points are encoded in overlapping chunks, see
    :meth:`PieceTokenizer.count`. No begin or end tokens are added, and control strings in
    a text are ordinary text. A null text is an empty one, with no tokens; repeated rows
    are counted each, and other columns are ignored.
    """
    def count(batches):
        pieces = piece_tokenizer(tokenizer)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            counts = []
            for part in slices(texts):
                short = iter(pieces.model.encode([t for t in part if len(t) <= chunk], num_threads=1))
                counts += [len(next(short)) if len(t) <= chunk else pieces.count(t, chunk, overlap) for t in part]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(F.col("doc_id").cast("long"), "text", size.alias("n_bytes")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which are longer than a context of 4096 tokens."""
    counted = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"),
                           os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
