"""Clashing columns, empty tables and other odd input for the stages that return documents. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import mixing, near_duplicates, personal_data, quality, url_rules, vectors
from tidemark.llm.chat import reply_examples
from tidemark.llm.token_counts import count_tokens

HELPERS = ["_text", "_id", "_hash", "_text_hash", "_spans", "_copies", "_copy", "_lang2", "_id2", "_hash2", "row", "hash", "masked", "copy", "size", "prior",
           "set_id", "kept", "text_hash", "_language", "_length", "component_id"]
STAGES = [quality.good_documents, near_duplicates.distinct_documents, personal_data.masked_documents, mixing.mixed_documents]


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(8)
    words = "time people water little house small place every world still under great while after where".split()
    texts = [" ".join(rnd.choices(words, k=rnd.randint(60, 120))) for _ in range(30)]
    texts += [texts[0], None, "", texts[1] + " mail ann@example.com"]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")


@pytest.mark.parametrize("stage", STAGES, ids=lambda f: f.__name__)
def test_columns_with_helper_names_stay(spark, docs, stage):
    more = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in HELPERS})
    plain, wide = stage(docs), stage(more)
    assert wide.columns == more.columns
    found = wide.collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(map(tuple, plain.collect())) and found
    assert all(r[name] == f"{name}{r.doc_id}" for r in found for name in HELPERS)
    assert stage(more.limit(0)).collect() == []


def test_empty_tables(spark, docs, monkeypatch):
    import os
    none = docs.limit(0)
    assert count_tokens(none, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect() == []
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_rules.judge_urls(pages, spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")).collect() == []
    assert reply_examples(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_vectors_without_components(spark):
    table = spark.createDataFrame([(1, []), (2, []), (3, []), (4, [5])], "id long, vector array<long>")
    assert sorted(map(tuple, vectors.nearest(table.where("id < 3"), table, 1).collect())) == [(1, 1, 2, 0), (2, 1, 1, 0)]


@pytest.mark.parametrize("between", ["\n", "\t", " " * 100 + "\r\n", " "])
def test_labels_before_any_white_space(spark, between):
    rows = [(i, f"Reach us, telephone:{between}+49 30 12345{i:03d} from nine") for i in range(20)] + [(100, f"telephone:{between}(030) 7654321, thanks")]
    rows += [(200 + i, f"{'long' * 40}:{between}+49 40 12345{i:03d}") for i in range(20)] + [(300, f"{'long' * 40}: (040) 7654321")]
    found = {r.doc_id: r.all_spans for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found[100]) == len(found[300]) == 1


def test_lengths_with_few_texts_use_the_bands_of_others(spark):
    rnd = random.Random(6)
    words = "time people water little house small place every world still under great while after where".split()
    texts = [(" ".join(rnd.choices(words, k=rnd.randint(80, 100))), "en") for _ in range(40)]
    junk = lambda n: " ".join("".join(rnd.choices("xqzjkvw0123456789%&", k=9)) for _ in range(n))
    texts += [(" ".join(rnd.choices(words, k=200)), "en"), (junk(200), "en"), (" ".join(rnd.choices(words, k=90)), "fr"), (junk(90), "fr"), (junk(300), None)]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in quality.good_documents(docs).collect()) == [*range(41), 42]


def test_pipeline_over_a_folder(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(packed.columns)
    kept = {r.doc_id for r in packed.collect()}
    assert kept and kept <= set(range(34)) - {30, 31, 32}
