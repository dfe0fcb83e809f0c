"""Token counts, runs of words and ranked search against plain Python, on texts made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercata.llm.periodic_runs import periodic_runs, run_digests
from mercata.llm.ranked_search import rank_documents
from mercata.llm.token_counts import count_tokens, document_tokens

# Columns that no operator reads, named like those that they make.
DOCS = "doc_id BIGINT, text STRING, id STRING, n_words STRING, terms STRING, runs STRING, score STRING, rank STRING"


def table(spark, texts, ids=None):
    rows = [(i, t, "x", "x", "x", None, "x", "x") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, DOCS)


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(5)
    texts = [None, "", " ", "it's we'll 'sb ''s 's\n's don't x'", "a  b \n\n c\t", "<|endoftext|> a<|endoftext|><|endof", "日本語、です。½² É",
             "a" * 5000, " " * 3000, "-=" * 700, "long text of words, " * 20000]
    texts += ["".join(rng.choice("theingsaou  \n'.,é中　!-19") for _ in range(rng.randrange(80))) for _ in range(1500)]
    got = count_tokens(table(spark, texts), path).orderBy("doc_id").collect()
    library = Tokenizer.from_file(path)
    expected = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [r.n_tokens for r in got] == expected
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in texts]
    same = count_tokens(table(spark, ["two words"] * 3, [None, 7, 7]), path).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in same) == [(0, 2), (7, 2), (7, 2)]
    assert count_tokens(table(spark, []), path).count() == 0


def test_document_tokens_of_the_table(spark, small_dir):
    got = document_tokens(spark, small_dir)
    assert got.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_tokens", "bigint"), ("over_limit", "boolean")]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in got.collect():
        tokens = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_tokens, r.over_limit) == (tokens, tokens > 512)


def plain_runs(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at - start + period >= max(shortest, 2 * period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "a", "a " * 12, "ab " * 11, "a b\tc\n" * 3000, "é " * 30 + "è " * 30]
    for _ in range(300):
        words = [rng.choice("abcdefgh"[:rng.randrange(1, 9)]) for _ in range(rng.randrange(60))]
        period = rng.randrange(1, 20)
        texts.append(" ".join(words + [(words + ["z"] * 20)[k % period] for k in range(rng.randrange(70))] + words[:9]))
    for shortest in (3, 12):
        got = periodic_runs(table(spark, texts), shortest=shortest).orderBy("doc_id").collect()
        for r, text in zip(got, texts):
            words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            runs = plain_runs(words, shortest) if len(words) < 500 else [(0, len(words), 3)]
            dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
            assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), runs)
            assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert periodic_runs(table(spark, [])).count() == 0


def test_longest_run_of_ties_is_the_first(spark):
    texts = ["a " * 12 + "x " + "b " * 12 + "y " + "a b " * 5, "c d e", "a b c d " * 5]
    got = run_digests(periodic_runs(table(spark, texts))).orderBy("doc_id").collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in got] == [
        (2, 0, 12, 1, 12000), (0, None, None, None, None), (1, 0, 20, 4, 5000)]


def plain_ranking(docs, items, k):
    def terms(text):
        return Counter(re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    counts = [(i, terms(t)) for i, t in docs]
    documents, words = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counts:
            length = 25 + 75 * sum(c.values()) * documents // max(words, 1)
            score = sum(n * math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t, n in terms(text).items() if t in c)
            scores.append((-score, i is None, i or 0))
        found += [(item, rank + 1, None if last else i, -score) for rank, (score, last, i) in enumerate(sorted(scores)[:k]) if score]
    return found


def test_ranking_equals_brute_force(spark):
    rng = random.Random(7)
    words = [f"w{k}" for k in range(300)] + ["É", "中文", "Don't", "THE", "the", "a_b"]

    def text(most):
        return " ".join(words[int(len(words) * rng.random() ** 3)] for _ in range(rng.randrange(most)))

    texts = [None, "", "!?", "the " * 30000] + [text(80) for _ in range(700)] + ["the copied text w1"] * 60
    ids = [*range(len(texts) - 3), None, None, 5]
    asked = [None, "", "?", "unheard-of", "the THE the copied", *(text(30) for _ in range(300))]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id INT, text STRING").withColumn("score", F.lit("x"))
    for k in (1, 10):
        got = [tuple(r) for r in rank_documents(table(spark, texts, ids), items, k).orderBy("item_id", "rank").collect()]
        assert got == plain_ranking(list(zip(ids, texts)), enumerate(asked), k)
    assert rank_documents(table(spark, []), items).count() == rank_documents(table(spark, texts), items.limit(0)).count() == 0
