"""Shards, source mixes, nearest vectors and gapless ranks on small made-up tables."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import mixing, ranks, sharding, vectors


def test_ranks_are_gapless_in_every_group(spark, monkeypatch):
    monkeypatch.setattr(ranks, "ROWS_PER_BLOCK", 10)
    rows = [(i, i % 3 or None) for i in range(200)] + [(7, 1), (7, 1)]
    ranked = ranks.with_rank(spark.createDataFrame(rows, "id long, g long"), ["g"], ["id"], "rank").collect()
    groups = defaultdict(list)
    for r in ranked:
        groups[r.g].append(r["rank"])
    assert all(sorted(v) == list(range(len(v))) for v in groups.values()) and len(ranked) == len(rows)


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_shards_have_nearly_equal_weight(spark, shards):
    rnd = random.Random(1)
    rows = [(i, rnd.choice(["hot", "hot", "a", "b", None]), rnd.randint(1, 50)) for i in range(4000)]
    points = spark.createDataFrame(rows, "id long, source string, size long")
    placed = sharding.shard_by_kd_tree(points, shards, "size", [sharding.category("source"), sharding.magnitude("size")], ["id"])
    weights = Counter()
    for r in placed.collect():
        weights[r["shard"]] += r["size"]
    assert set(weights) == set(range(shards)) and sum(weights.values()) == sum(r[2] for r in rows)
    assert max(weights.values()) - min(weights.values()) <= 4 * 50


def test_shards_of_odd_tables(spark):
    split = lambda rows: [r["shard"] for r in sharding.shard_by_kd_tree(
        spark.createDataFrame(rows, "id long, size long"), 4, "size", [sharding.magnitude("size")], ["id"]).collect()]
    assert split([]) == []
    assert len(split([(1, 5)])) == 1
    assert len(set(split([(1, 5)] * 3))) == 1


def brute_targets(sizes, share, cap):
    """Share out by weight, stop at the cap, and share the rest again, until nothing is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: [5, 2, 1][i % 3] for i, s in enumerate(names)}
    full, total = {}, share * sum(sizes.values())
    while True:
        rest = {s: w for s, w in weight.items() if s not in full}
        level = (total - sum(full.values())) / sum(rest.values()) if rest else 0
        above = {s: cap * sizes[s] for s, w in rest.items() if w * level > cap * sizes[s]}
        if not above:
            return full | {s: w * level for s, w in rest.items()}
        full |= above


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rnd = random.Random(seed)
    sizes = {s: rnd.choice([0, 1, 10, 500, 4000]) for s in ["a", "B", "é", "c", "", "zz", None][:rnd.randint(2, 7)]}
    sizes["a"] += 7
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    expected = brute_targets(sizes, 1.5, 2)
    assert {r.source: r.target for r in found} == pytest.approx(expected)


def test_mix_comes_near_its_targets(spark):
    rnd = random.Random(2)
    docs = [(i, rnd.choice(["a", "a", "b", "c", "d", None]), rnd.choice([0, 3, 40, 200, 900]), rnd.choice([0.5, 1.0]))
            for i in range(3000)]
    table = spark.createDataFrame(docs, "id long, source string, size long, prior double")
    mixed = mixing.mix_sources(table, ["id"]).collect()
    assert sorted(r.id for r in mixed) == list(range(3000))
    taken, target = Counter(), {}
    for r in mixed:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 40 for s, t in target.items())
    again = mixing.mix_sources(table.repartition(7), ["id"]).collect()
    assert {r.id: r.copies for r in again} == {r.id: r.copies for r in mixed}


def test_balanced_rates_tilt_all_odds_alike(spark):
    cells = spark.createDataFrame([("s", 0.5, 300.0, 700.0), ("s", 1.0, 400.0, 700.0), ("full", 1.0, 10.0, 20.0)],
                                  "source string, prior double, words double, target double")
    found = {r.source: r.multiplier for r in mixing.balance(cells).collect()}
    rates = [2 / (1 + (2 / prior - 1) * math.exp(-found["s"])) for prior in (0.5, 1.0)]
    assert 300 * rates[0] + 400 * rates[1] == pytest.approx(700)
    assert found["full"] == math.inf


def test_mixed_documents_are_repeated_whole(spark):
    docs = spark.createDataFrame([(i, "word " * 60, s, None) for i, s in enumerate("aaabbbccc")] + [(20, None, None, 1)],
                                 "doc_id long, text string, source string, copies int")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    # Of 540 words the mix takes 810: a is full at 6 texts, b has 300 words and c 150. The empty
    # text is all of its source, which is full too.
    taken = Counter(r.source for r in mixed.collect())
    assert (taken["a"], taken["b"], taken[None]) == (6, 5, 2) and taken["c"] in (2, 3)
    assert max(Counter(r.doc_id for r in mixed.collect()).values()) == 2
    assert mixing.mixed_documents(docs.limit(0)).collect() == []


@pytest.mark.parametrize("seed", range(40))
def test_block_search_is_exact(seed):
    rng = np.random.default_rng(seed)
    width, most = rng.integers(1, 9), int(rng.choice([1, 3, 300, 10 ** 6]))
    queries = rng.integers(-most, most + 1, (rng.integers(1, 20), width))
    table = rng.integers(-most, most + 1, (rng.integers(1, 400), width))
    if seed % 3 == 0:
        table[len(table) // 2:] = table[0]
    own, ids = np.arange(len(queries)) * 3, np.sort(rng.choice(2000, len(table), replace=False))
    found = defaultdict(list)
    for q, v, score in zip(*vectors.best_in_block(queries, own, table, ids, 5)):
        found[q].append((-score, ids[v]))
    for q, query in enumerate(queries):
        assert sorted(found[q]) == sorted((-int(query @ v), i) for v, i in zip(table, ids) if i != own[q])[:5]


def test_nearest_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERIES_PER_BLOCK", 4)
    monkeypatch.setattr(vectors, "VECTORS_PER_BLOCK", 30)
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=6).round(3).tolist()) for i in range(100)]
    odd = [(500, None), (501, [1.0, None] * 3), (502, [float("nan")] * 6), (503, [float("inf")] * 6), (504, [1.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "id long, v array<double>").select("id", vectors.scaled(F.col("v"), 256.0).alias("vector"))
    found = defaultdict(list)
    for r in vectors.nearest(table.where("id % 10 = 0 or id = 504"), table, 3).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows}
    assert set(found) == set(range(0, 100, 10))
    for q in found:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:3]
        assert sorted(found[q]) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert vectors.nearest(table.limit(0), table, 3).collect() == []
