"""Exact duplicates on small made-up tables, against plain grouping."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tidemark.llm.exact_duplicates import document_copies, exact_duplicates, text_index

SCHEMA = "doc_id long, text string, key string, bucket int"


def expected(rows):
    groups, clean = defaultdict(list), lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    for doc_id, text in rows:
        groups[clean(text)].append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[clean(text)]
        least = min((i for i in ids if i is not None), default=None)
        out.append((doc_id, least, len(ids), least is None or doc_id == least, hashlib.sha256(clean(text).encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("capacity", [7, 1_000_000])
def test_groups_are_those_of_plain_comparison(spark, capacity):
    rnd = random.Random(3)
    words = ["a", "b", "é", "A"]
    rows = [(i, rnd.choice([" ", "\t\n", "  "]).join(rnd.choices(words, k=rnd.randint(1, 4)))) for i in range(300)]
    rows += [(i, "the same text") for i in range(300, 600)]
    rows += [(600, None), (601, ""), (602, " \n"), (603, " "), (604, "x" * 300_000), (605, "x" * 300_000 + "\t"), (600, None),
             (None, "a  b"), (None, "only here"), (-5, "the\nsame text")]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    assert sorted(map(tuple, exact_duplicates(table, capacity).collect()), key=repr) == expected(rows)


def test_full_buckets_are_split_by_leading_bits(spark):
    table = spark.createDataFrame([(i, f"text {i}", "", 0) for i in range(500)], SCHEMA)
    buckets = defaultdict(list)
    for row in text_index(table, capacity=20).collect():
        buckets[row.bucket].append(format(row.key % 2 ** 64, "064b"))
    assert sum(map(len, buckets.values())) == 500 and len(buckets) > 500 / 20
    for name, keys in buckets.items():
        assert len(keys) <= 20 and all(k.startswith(name[1:]) for k in keys)
    assert not any(a != b and b.startswith(a) for a in buckets for b in buckets)


def test_empty_table_and_job_over_a_folder(spark, tmp_path):
    table = spark.createDataFrame([(1, "a b", "", 0), (2, "a\tb", "", 0)], SCHEMA)
    assert exact_duplicates(table.limit(0)).collect() == []
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = document_copies(spark, str(tmp_path))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {(r.doc_id, r.keep_id, r.kept) for r in found.collect()} == {(1, 1, True), (2, 1, False)}
