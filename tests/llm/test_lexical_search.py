"""Ranked search against scoring every document for every item."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from starmart.llm import lexical_search
from starmart.llm.lexical_search import Best, TermList, benchmark_matches, rank_documents, rank_shard
from starmart.sources.tables import read_table

LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(documents, items, best):
    counts = [(doc, Counter(words(text))) for doc, text in documents]
    counts = [(doc, held, sum(held.values())) for doc, held in counts if held]
    total, length = len(counts), sum(size for *_, size in counts)
    holding = Counter(term for _, held, _ in counts for term in held)
    out = []
    for item in {item for item, _ in items}:
        terms = {term for other, text in items if other == item for term in words(text)}
        found = []
        for doc, held, size in counts:
            m = 50 + 50 * size * total // length
            score = sum(
                floor(1000 * log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 20 * m))
                for t in terms if t in held
            )
            if score > 0 and doc is not None:
                found.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:best], 1)]
    return sorted(out, key=str)


def made_up(count):
    """Made-up texts over a skewed vocabulary, with ties, odd characters and copies."""
    dice = random.Random(3)
    terms = ["the", "of", "And", "É", "é", "x1", "ÀB", *(f"w{i}" for i in range(200))]
    weights = [1 / (i + 1) for i in range(len(terms))]
    return [" ".join(dice.choices(terms, weights, k=dice.randrange(0, 60))) for _ in range(count)]


@pytest.mark.parametrize("pass_terms", [1_000_000, 20])
def test_equals_scoring_every_document(spark, pass_terms):
    texts = made_up(400)
    documents = [*enumerate(texts), (900, None), (901, ""), (902, texts[3]), (903, "the " * 30_000), (None, "the w1"), (7, "w1 w1")]
    items = [(0, "The w1, w2; of-and"), (1, "É é w150 the"), (1, "É é w150 the"), (1, "w7"), (2, None), (3, "absent"), (4, texts[9])]
    frame = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 as terms", "2 as score", "3 as item_id")
    found = rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), 20, pass_terms)
    assert sorted(map(tuple, found.collect()), key=str) == expected(documents, items, 20)


def test_empty_tables(spark):
    some, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(none, items).collect() == []
    assert rank_documents(some, items.limit(0)).collect() == []


def test_skipped_blocks_leave_the_best_unchanged(monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 16)
    dice, ids = np.random.default_rng(4), np.arange(2000) * 3
    for _ in range(30):
        lists, scores = [], np.zeros(2000, np.int64)
        for size in dice.integers(1, 1500, 6):
            held = np.sort(dice.choice(2000, size, replace=False))
            adds = dice.integers(1, 50, size)
            scores[held] += adds
            lists.append(TermList(held, adds))
        best = Best(10)
        rank_shard(ids, lists, best)
        order = np.lexsort((ids, -scores))[:10]
        assert best.ids.tolist() == ids[order].tolist() and best.scores.tolist() == scores[order].tolist()


def test_benchmark_matches(spark, odd_dir):
    documents = [tuple(r) for r in read_table(spark, odd_dir, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in read_table(spark, odd_dir, "benchmark").select("item_id", "text").collect()]
    assert sorted(map(tuple, benchmark_matches(spark, odd_dir).collect()), key=str) == expected(documents, items, 50)
