"""Texts rearranged for filling in their middle: cuts against plain lines, and the way back."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm.fill_in_middle import ERROR, RankIndex, cut_places, document_middles, fill_in_middle, restored


@pytest.mark.parametrize("seed", range(20))
def test_index_gives_every_offset_exactly(seed):
    rng = np.random.default_rng(seed)
    steps = rng.choice([0, 1, 80, 5000, 10 ** 7], rng.integers(1, 5000), p=[0.1, 0.3, 0.5, 0.09, 0.01])
    offsets = np.cumsum(steps)
    index = RankIndex(offsets)
    assert (index[np.arange(len(offsets))] == offsets).all() and np.abs(index.missed.astype(int)).max() <= ERROR


def test_cuts_of_a_batch():
    texts = ["a\nbb\nc", None, "", "\n\n", "é\nü", "no break", "x\n" * 3000]
    one, other = np.arange(7) * 5 + 3, np.arange(7) * 3 + 1
    lines, first, second = cut_places(pa.array(["skipped\n", *texts])[1:], one, other)
    for text, n, a, b, i, j in zip(texts, lines, first, second, one, other):
        found = re.findall(rb"[^\n]*\n|[^\n]+", (text or "").encode())
        low, high = sorted((i % (len(found) + 1), j % (len(found) + 1)))
        assert (n, a, b) == (len(found), len(b"".join(found[:low])), len(b"".join(found[:high])))
    assert len(cut_places(pa.array([], pa.string()), np.empty(0, int), np.empty(0, int))[0]) == 0


def texts():
    rnd = random.Random(5)
    made = ["".join(rnd.choice(["word ", "é", "\n", "<", "P>", "<S"]) for _ in range(rnd.randint(1, 60))) for _ in range(300)]
    return made + [None, "", "\n", "has <P> inside", "<M>", "one line", "long line " * 30_000 + "\nend"]


def test_outputs_hold_the_whole_text(spark):
    rows = [(i - 3, t, "clash") for i, t in enumerate(texts())] + [(None, "a\nb\nc", ""), (5, "a\nb\nc", ""), (5, "a\nb\nc", "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, prefix string")
    made = fill_in_middle(table, "9:", percent=80, suffix_first=30).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert sorted(r.back for r in made) == sorted(t or "" for _, t, _ in rows)
    forms = [r.form for r in made]
    assert {f: forms.count(f) > 30 for f in forms} == {"plain": True, "psm": True, "spm": True}
    for r in made:
        if r.form == "plain":
            assert (r.prefix, r.middle, r.output) == (None, None, r.back)
        else:
            assert r.prefix + r.middle + r.suffix == r.back
            assert r.output == (f"<P>{r.prefix}<S>{r.suffix}<M>{r.middle}" if r.form == "psm" else f"<S>{r.suffix}<P>{r.prefix}<M>{r.middle}")
    assert fill_in_middle(table.limit(0), "9:").collect() == []


def test_job_over_a_folder(spark, tmp_path):
    text = "one\ntwo\nthree\n"
    spark.createDataFrame([(4, text), (6, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_middles(spark, str(tmp_path)).collect()}
    digest = hashlib.sha256(b"7:4").hexdigest()
    low, high = sorted(int(digest[i:i + 8], 16) % 4 for i in (0, 8))
    lines = text.splitlines(keepends=True)
    assert (found[4].n, found[4].prefix_chars, found[4].middle_chars) == (3, len("".join(lines[:low])), len("".join(lines[low:high])))
    assert found[4].restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert (found[6].n, found[6].form, found[6].prefix_chars) == (0, "plain", None)
