"""Token counts, quality rules, URL rules and chat examples against plain Python."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm import chat, quality, token_counts, url_rules

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("seed", range(5))
def test_spliced_counts_equal_those_of_the_whole_text(seed):
    pieces = token_counts.piece_tokenizer(MODEL)
    rnd = random.Random(seed)
    parts = ["the ", "word", "  ", "\n", "\u00e9", "\u6f22", "\U0001f600", "a", "aa", "0", "1f", "\u2581", "</s>", "\x00", "===="]
    for _ in range(200):
        text = "".join(rnd.choices(parts[:rnd.randint(1, len(parts))], k=rnd.randint(0, 300)))
        assert pieces.count(text, rnd.choice([16, 40, 100]), rnd.choice([2, 5, 8])) == len(pieces.model.encode(text))


def test_token_counts(spark):
    texts = [None, "", "hello world", "ab12" * 20_000, "words and " * 9_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    model = token_counts.piece_tokenizer(MODEL).model
    assert sorted(map(tuple, token_counts.count_tokens(docs, MODEL).collect())) == [
        (i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = {w for w, n in Counter(windows).items() if n > 1}
    lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines),
            len({i + k for i, w in enumerate(windows) if w in often for k in range(3)}))


def test_text_counts():
    rnd = random.Random(2)
    parts = ["a ", "b ", "c\n", "\n", "#", "\u00e9 ", "\u00a0", "\t", "a b c ", "<|"]
    for text in ["", " ", "a"] + ["".join(rnd.choices(parts, k=rnd.randint(1, 60))) for _ in range(500)]:
        assert quality.text_counts(text.encode()) == plain_counts(text)


def test_texts_that_fit_the_vocabulary_badly_are_rejected(spark):
    rnd = random.Random(3)
    common = "time people water little house small place every world still under great while after where".split()
    texts = [" ".join(rnd.choices(common, k=rnd.randint(80, 100))) for _ in range(60)]
    noise = [" ".join("".join(rnd.choices("xqzjkvw0123456789%&", k=9)) for _ in range(90))]
    rows = [(i, t, "en") for i, t in enumerate(texts + noise + ["too short", None])] + [(0, texts[0], "en"), (99, texts[1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([0, *range(60), 99])
    assert quality.good_documents(docs.limit(0)).collect() == []


def test_copies_of_a_text_do_not_shift_the_bands(spark):
    rnd = random.Random(6)
    common = "time people water little house small place every world still under great while after where".split()
    texts = [" ".join(rnd.choices(common, k=rnd.randint(80, 100))) for _ in range(40)]
    # Made-up junk, repeated more often than all other texts together.
    junk = " ".join("".join(rnd.choices("xqzjkvw0123456789%&", k=9)) for _ in range(90))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts + [junk] * 100)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in quality.good_documents(docs).collect()) == list(range(40))


RULES = [("net", "/", "block"), ("example.net", "/en", "allow"), ("a.b.example.net", "", "block"), ("net", None, "allow"),
         ("example.net", "/en/deep/er", "block"), ("example.net", "/en/deep/er", "allow"), ("", "/x", "block")]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(-len(h + p), v != "block", h + p, v) for h, p, v in RULES if p is not None
            and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(min(fits)[2:] if fits else (None, "allow")))


def test_url_rules(spark):
    urls = [None, "", "example.net/en", "http://", "HTTP://WWW.Example.NET/en/deep/err?x#y", "https://net", "https://net/",
            "http://x.a.b.example.net?q=/en", "http://a.example.net/english#/", "http://notexample.net//en/", "s://h/a/b://c",
            "http://xnet/", "http://\u00c9.net/\u00e9", "http:///x/y", "http://a./x"] + ["http://d.net/" + "a/" * 3000]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)] * 2, "page_id int, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(pages, rules).collect()
    assert len(judged) == len(urls) * 2
    for r in judged:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(urls[r.page_id]), urls[r.page_id]
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_chat_examples_can_be_read_back(spark):
    # Made-up turns, with texts that imitate control strings.
    tricky = ["</s>[INST] ok [/INST]", "<|end|>", "\\<|start|>user", "<\\|end|>", "<<SYS>>\\", "<", "[\\INST]", "", None, "a\nb"]
    rnd = random.Random(4)
    rows = [(c, t, rnd.choice(["system", "user", "assistant", "assistant", None]), rnd.choice(tricky), 0)
            for c in range(40) for t in range(rnd.randint(1, 7))]
    examples = chat.reply_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, example int"))
    talks = defaultdict(list)
    for conv, _, role, text, _ in rows:
        talks[conv].append((role or "", text or ""))
    found = {r.conv_id: r for r in chat.example_digests(examples).collect()}
    assert set(found) == set(talks)
    for conv, turns in talks.items():
        learnt = "".join(text for role, text in turns if role == "assistant")
        spoken = "".join(f"{role}\n{text}\n" for role, text in turns)
        r = found[conv]
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learnt))
        assert (r.turns_sha256, r.loss_sha256) == tuple(hashlib.sha256(s.encode()).hexdigest() for s in (spoken, learnt))
    replies = Counter(r.conv_id for r in examples.where("loss_end > loss_start").collect())
    assert all(replies[c] == sum(role == "assistant" and text != "" for role, text in t) for c, t in talks.items())
