"""Retention, identities and recommendations on made-up customers."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

from starmart.plans.customers import cohort_retention, identity_map, recommend


def test_retention_counts_each_customer_once_a_month(spark):
    sales = [(1, (2023, 12, 5)), (1, (2023, 12, 5)), (1, (2023, 12, 9)), (1, (2024, 2, 1)), (2, (2023, 12, 31)), (3, (2024, 2, 2)), (None, (2024, 1, 1)), (4, None)]
    fact = spark.createDataFrame([(c, d and date(*d)) for c, d in sales], "customer_id long, sale_date date")
    found = {tuple(r) for r in cohort_retention({"fact_sales": fact}).collect()}
    assert found == {(2023, 12, 0, 2, 2, 1.0), (2023, 12, 2, 2, 1, 0.5), (2024, 2, 0, 1, 1, 1.0)}


def test_spellings_of_a_mailbox_share_a_master(spark):
    emails = ["Zoë@x", "ZOË@x ", "zoe@x", "\tИра@x\r\n", "ира@x", None, "  ", "", "ΝΊΚΟΣ@x", "νίκος@x"]
    found = identity_map(spark.createDataFrame([*enumerate(emails, 1)], "customer_id long, email string"))
    masters = {r.customer_id: (r.email, r.master_customer_id) for r in found.collect()}
    assert masters == dict(enumerate(zip(emails, [1, 1, 3, 4, 4, 6, 7, 8, 9, 9]), 1))


def test_recommendations_beat_popularity_on_held_out_purchases(spark):
    # Made-up buyers with one of five tastes; the best-sellers suit nobody in particular.
    dice = random.Random(8)
    held, rows = {}, []
    for customer in range(1, 401):
        taste = customer % 5
        products = dice.sample(range(20 * taste, 20 * taste + 20), 9) + dice.sample(range(100, 110), 4)
        held[customer] = set(products[:2])
        rows += [(customer, product, dice.randrange(1, 4)) for product in products[2:]]
    rows += [(500, product, 1) for product in range(105)]  # has bought nearly everything
    bought = {(c, p) for c, p, _ in rows}
    found = recommend(spark.createDataFrame(rows, "customer_id long, product long, sales long"), 10).collect()
    assert not bought & {(r.customer_id, r.product) for r in found}
    assert Counter(r.customer_id for r in found) == {c: 10 for c in held} | {500: 5}
    hits = sum(r.product in held.get(r.customer_id, ()) for r in found)
    popular = [p for p, _ in Counter(p for _, p, _ in rows).most_common()]
    plain = sum(len(held[c] & set([p for p in popular if (c, p) not in bought][:10])) for c in held)
    assert hits > 2 * plain, (hits, plain)
