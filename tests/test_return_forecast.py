"""The forecast of returning customers on made-up purchases."""

from __future__ import annotations

import datetime as dt
import random

from starmart.plans.return_forecast import return_forecast


def star(spark, sales):
    fact = spark.createDataFrame(sales, "customer_id long, sale_date date")
    emails = spark.createDataFrame([(c, f"{c}@x") for c in {s[0] for s in sales} - {None}], "customer_id long, email string")
    return {"fact_sales": fact, "dim_customer": emails}


def test_regular_buyers_rank_above_those_long_gone(spark):
    dice, start = random.Random(3), dt.date(2022, 1, 1)
    sales = [(None, start), (1, None)]
    for customer in range(1, 201):
        stays = customer % 2
        for day in range(dice.randrange(60), 700 if stays else dice.randrange(100, 500), 45):
            sales.append((customer, start + dt.timedelta(days=day + dice.randrange(20))))
    forecast, quality = return_forecast(star(spark, sales))
    found = {r.customer_id: r.probability for r in forecast.collect()}
    assert len(found) == 200 and all(0 <= p <= 1 for p in found.values())
    assert quality > 0.8
    assert min(found[c] for c in range(1, 200, 2)) > sum(found[c] for c in range(2, 201, 2)) / 100


def test_too_little_to_learn_from(spark):
    forecast, quality = return_forecast(star(spark, [(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 1)), (3, None)]))
    assert [(r.customer_id, r.email, r.probability) for r in forecast.orderBy("customer_id").collect()] == [(1, "1@x", 0.5), (2, "2@x", 0.5)]
    assert quality is None
    assert return_forecast(star(spark, [(1, None)]))[0].count() == 0
