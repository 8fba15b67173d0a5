"""How likely each customer is to buy again soon, learned from all customers' purchases.

A logistic regression relates what was known about a customer on some day to
whether they bought in the days after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["purchase_days", "days_since_last", "days_known", "recent_days", "rate"]


def purchase_days(fact: DataFrame) -> DataFrame:
    """The days on which each customer bought."""
    return fact.dropna(subset=["customer_id", "sale_date"]).select("customer_id", "sale_date").distinct()


def known_on(days: DataFrame, day: dt.date, ahead: int) -> DataFrame:
    """What is known of each customer by the end of ``day``, and whether they bought in the ``ahead`` days after it."""
    until = F.col("sale_date") <= F.lit(day)
    after = (F.col("sale_date") > F.lit(day)) & (F.datediff("sale_date", F.lit(day)) <= ahead)
    age = F.datediff(F.lit(day), "sale_date")
    known = days.groupBy("customer_id").agg(
        F.count(F.when(until, 1)).alias("n"),
        F.min(F.when(until, age)).alias("last"),
        F.max(F.when(until, age)).alias("first"),
        F.count(F.when(until & (age < 4 * ahead), 1)).alias("recent"),
        F.max(after.cast("double")).alias("returned"),
    )
    return known.filter("n > 0").select(
        "customer_id",
        F.log1p("n").alias("purchase_days"),
        F.log1p("last").alias("days_since_last"),
        F.log1p("first").alias("days_known"),
        F.log1p("recent").alias("recent_days"),
        (F.col("n") / (F.col("first") + ahead)).alias("rate"),
        "returned",
    )


def forecast_returns(known: DataFrame, seen: DataFrame) -> DataFrame:
    """``known`` with the probability of a return, learned from the outcomes in ``seen``.

    Where all outcomes in ``seen`` are the same, or there are none, everyone gets their smoothed share.
    """
    size = seen.agg(F.count("*").alias("n"), F.coalesce(F.sum("returned"), F.lit(0.0)).alias("back")).first()
    if size.back in (0, size.n):
        return known.withColumn("probability", F.lit((size.back + 1) / (size.n + 2)))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="returned", regParam=0.001).fit(vectors.transform(seen))
    scored = model.transform(vectors.transform(known.withColumnRenamed("returned", "outcome")))
    return scored.select("customer_id", F.col("outcome").alias("returned"), vector_to_array("probability")[1].alias("probability"))


def return_forecast(star: dict[str, DataFrame], ahead: int = 90) -> tuple[DataFrame, float | None]:
    """Each customer's probability to buy within ``ahead`` days of the last purchase of all, and its quality.

    The quality is measured on the last ``ahead`` days: a model that learned from
    earlier purchases alone forecasts them.  It is the share of pairs of a customer who did
    return and one who did not in which the first has the higher probability,
    ties counting half; None where there are no such pairs.
    """
    days = purchase_days(star["fact_sales"])
    last = days.agg(F.max("sale_date")).first()[0] or dt.date(1970, 1, 1)
    hidden, before = (known_on(days, last - dt.timedelta(days=k * ahead), ahead) for k in (1, 2))
    tried = forecast_returns(hidden, before)
    outcomes = {r[0] for r in hidden.select("returned").distinct().collect()}
    ranked = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="returned")
    quality = ranked.evaluate(tried) if len(outcomes) == 2 else None
    forecast = forecast_returns(known_on(days, last, ahead), hidden)
    emails = star["dim_customer"].select("customer_id", "email")
    return forecast.join(emails, "customer_id").select("customer_id", "email", "probability"), quality
