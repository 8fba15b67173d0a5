"""Top-k against all inner products, ties included."""

import math

import numpy as np
import pytest

from starmart.llm.vector_search import SortedLists, nearest_embeddings, top_inner_products
from starmart.sources.tables import read_table


def expected(rows, queries, k):
    out = []
    for q, v in queries:
        scores = sorted((-max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(v, w)))), i) for i, w in rows if i != q and len(w) == len(v))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("largest", [3, 100_000, 1 << 33])
def test_made_up_vectors_with_ties(spark, largest):
    dice = np.random.default_rng(7)
    rows = [(i, dice.integers(-largest, largest + 1, 4).tolist()) for i in range(900)]
    frame = spark.createDataFrame(rows, "id long, vector array<long>").selectExpr("*", "1 as size", "2 as meeting")
    found = top_inner_products(frame, frame.filter("id % 9 = 0"), 5, block_rows=100, query_rows=30).collect()
    assert sorted(map(tuple, found)) == expected(rows, [r for r in rows if r[0] % 9 == 0], 5)


def test_embeddings_and_odd_rows(spark, odd_dir):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, odd_dir, "embeddings").collect()]
    rows = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    assert sorted(map(tuple, nearest_embeddings(spark, odd_dir).collect())) == expected(rows, [r for r in rows if r[0] % 20 == 0], 20)


def test_null_vectors_and_empty_tables(spark):
    frame = spark.createDataFrame([(0, None), (None, [1]), (20, [None]), (40, [2]), (60, [3, 4])], "id long, vector array<long>")
    assert top_inner_products(frame, frame, 3).count() == 0
    assert top_inner_products(frame.limit(0), frame, 3).count() == 0


def test_lists_are_walked_only_to_the_threshold():
    vectors = np.zeros((1000, 8), np.int32)
    vectors[np.arange(1000), np.arange(1000) % 8] = np.arange(1000)
    lists = SortedLists(np.arange(1000), vectors)
    query = np.array([5, 0, 0, 0, 0, 0, 0, -1])
    depth = lists.stop(query.astype(float), 4900)
    assert depth == 3 and set(lists.met(query, depth)) >= {992, 984}
    assert [x.tolist() for x in lists.top(query, 992, 2, 4900)] == [[984], [4920]]


def test_one_large_component_among_small_ones(spark):
    rows = [(i, [i % 7, -i]) for i in range(300)] + [(300, [1 << 40, 3]), (301, [2**63 - 1, -(2**63)])]
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    found = top_inner_products(frame, frame.filter("id % 20 < 2"), 4, block_rows=50).collect()
    assert sorted(map(tuple, found)) == expected(rows, [r for r in rows if r[0] % 20 < 2], 4)
