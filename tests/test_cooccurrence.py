"""Product pairs with the most common buyers equal a brute-force count, ties included."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest

from starmart.plans.analytics import product_pair_affinity

COLUMNS = "customer_email string, product_name string, product_category string"


def _brute(rows, k):
    baskets: dict = {}
    for buyer, *product in rows:
        if None not in (buyer, *product):
            baskets.setdefault(buyer, set()).add(tuple(product))
    pairs = Counter(pair for basket in baskets.values() for pair in itertools.combinations(sorted(basket), 2))
    ranked = sorted(pairs.items(), key=lambda x: (-x[1], x[0]))[:k]
    return [(*a, *b, n) for (a, b), n in ranked]


def _sales(products: int, skew: float):
    """Made-up sales: one buyer bought every product, and some values are missing."""
    random = np.random.default_rng(3)
    chosen = (products * random.random(1500) ** skew).astype(int)
    rows = [(f"b{b}", f"p{p % 7}", f"c{p // 7}") for b, p in zip(random.integers(0, 200, 1500), chosen)]
    rows += [("all", f"p{p % 7}", f"c{p // 7}") for p in range(products)] * 2
    return rows + [(None, "p1", "c1"), ("b1", None, "c1"), ("b1", "p1", None)] * 5


@pytest.mark.parametrize("products, skew, k", [(60, 3, 5), (60, 1, 100), (300, 2, 40), (4, 1, 100)])
def test_matches_brute_force(spark, products, skew, k):
    rows = _sales(products, skew)
    found = product_pair_affinity(spark.createDataFrame(rows, COLUMNS), k)
    assert [tuple(r) for r in found.collect()] == _brute(rows, k)


def test_no_pairs(spark):
    one = spark.createDataFrame([("b", "p", "c")], COLUMNS)
    assert product_pair_affinity(one).count() == product_pair_affinity(one.limit(0)).count() == 0
