"""Embedding links against all pairs computed in double precision."""

import numpy as np

from starmart.llm.embedding_links import near_vectors


def test_links_match_all_pairs(spark):
    dice = np.random.default_rng(5)
    rows = []
    for _ in range(60):
        base = dice.standard_normal(24)
        for _ in range(dice.integers(1, 7)):
            rows.append((len(rows), (base + dice.standard_normal(24) * 0.12).tolist()))
    rows += [(500, rows[0][1]), (501, rows[0][1]), (502, (np.array(rows[0][1]) * 7).tolist())]
    odd = [(600, None), (601, []), (602, [0.0] * 24), (603, [None] + [1.0] * 23), (604, [float("nan")] * 24), (605, [1.0, 2.0])]
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    low = np.array([k for k, _ in rows])
    for _ in rows:
        low = np.array([low[n].min() for n in near])
    expected = [(k, int(n.sum()) - 1, int(c), k == c) for (k, _), n, c in zip(rows, near, low)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as id", "2 as label")
    found = sorted(map(tuple, near_vectors(frame).collect()))
    assert found == expected + [(k, 0, k, True) for k, _ in odd]


def test_empty_table_and_missing_key(spark):
    frame = spark.createDataFrame([(None, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in near_vectors(frame).collect()] == [(None, 0, None, False)]
    assert near_vectors(frame.limit(0)).count() == 0
