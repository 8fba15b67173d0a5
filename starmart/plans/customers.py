"""Customers over time: who comes back, who is the same person, and what they may like."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.expressions import date_month, date_year
from starmart.operators.keys import number_rows

Star = dict[str, DataFrame]


# ---------------------------------------------------------------- retention


def cohort_retention(star: Star) -> DataFrame:
    """Per month of first purchase, the share of customers active again in each later month.

    Facts are first reduced to one row per customer and month.  Only then are
    the months of a customer laid against the first one, so no step holds more
    rows of a customer than there are months.
    """
    month = date_year("sale_date") * 12 + date_month("sale_date") - 1
    active = (
        star["fact_sales"].dropna(subset=["customer_id", "sale_date"]).select("customer_id", month.alias("month")).distinct()
    )
    months = active.groupBy("customer_id").agg(F.min("month").alias("cohort"), F.collect_list("month").alias("months"))
    counts = (
        months.select("cohort", F.explode("months").alias("month"))
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
    )
    sizes = counts.filter("months_since = 0").select("cohort", F.col("active_customers").alias("cohort_customers"))
    return counts.join(sizes, "cohort").select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        "months_since",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )


# ---------------------------------------------------------------- identities


def mailbox(email: Column) -> Column:
    """What two spellings of one mailbox share: no white space around it, all letters lower-case.

    A capital sigma has two lower-case forms, which count as one.  NULL where nothing is left.
    """
    plain = F.translate(F.lower(F.btrim(email, F.lit(" \t\r\n"))), "ς", "σ")
    return F.when(plain != "", plain)


def identity_map(customers: DataFrame) -> DataFrame:
    """Each customer with the smallest customer_id of the same mailbox; those without one stand for themselves."""
    named = customers.select("customer_id", "email", mailbox(F.col("email")).alias("mailbox"))
    masters = named.dropna(subset=["mailbox"]).groupBy("mailbox").agg(F.min("customer_id").alias("master"), F.count("*").alias("spellings"))
    shared = masters.filter("spellings > 1").select("mailbox", "master")
    return named.join(shared, "mailbox", "left").select(
        "customer_id", "email", F.coalesce("master", "customer_id").alias("master_customer_id")
    )


# ---------------------------------------------------------------- recommendations


def purchases(star: Star) -> tuple[DataFrame, DataFrame]:
    """How often each customer bought each product, and the numbered products, as (name, category) pairs."""
    listed = star["dim_product"].dropna(subset=["product_name"]).select("product_id", "product_name", "category")
    products = number_rows(listed.select("product_name", "category").distinct(), [F.col("product_name"), F.col("category")], "product")
    pair = F.struct("product_name", "category")
    numbered = listed.select("product_id", pair.alias("pair")).join(products.select("product", pair.alias("same")), F.col("pair").eqNullSafe(F.col("same")))
    sold = star["fact_sales"].dropna(subset=["customer_id", "product_id"]).groupBy("customer_id", "product_id").agg(F.count("*").alias("sales"))
    bought = sold.join(numbered, "product_id").groupBy("customer_id", "product").agg(F.sum("sales").alias("sales"))
    return bought, products


def recommend(bought: DataFrame, best: int = 10, factors: int = 16, rounds: int = 10, weight: float = 10.0) -> DataFrame:
    """The ``best`` products that each customer has not bought yet: customer_id, rank, product and score.

    Customers and products get ``factors`` tastes each, fitted by alternating
    least squares to who bought what; a purchase counts as a preference whose
    certainty grows with the logarithm of its repeats.  ``bought`` has customer_id, product
    and sales; both ids must fit 32 bits.  As many more products are looked up
    as a customer has bought, in classes of customers with similar numbers.
    """
    model = ALS(
        rank=factors, maxIter=rounds, regParam=0.05, implicitPrefs=True, alpha=weight, seed=7,
        userCol="customer", itemCol="product", ratingCol="certainty",
    ).fit(bought.select(F.col("customer_id").cast("int").alias("customer"), F.col("product").cast("int"), F.log1p("sales").alias("certainty")))
    held = bought.groupBy(F.col("customer_id").cast("int").alias("customer")).agg(F.collect_set(F.col("product").cast("int")).alias("held"))
    most = held.agg(F.max(F.size("held"))).first()[0] or 0
    found, low, high = None, 0, 4
    while low < most or found is None:
        some = held.filter((F.size("held") > low) & (F.size("held") <= high))
        new = model.recommendForUserSubset(some.select("customer"), best + high).join(some, "customer")
        found = new if found is None else found.unionByName(new)
        low, high = high, high * 4
    fresh = F.filter("recommendations", lambda one: ~F.array_contains("held", one["product"]))
    return found.select("customer", F.posexplode(F.slice(fresh, 1, best)).alias("at", "one")).select(
        F.col("customer").cast("long").alias("customer_id"),
        (F.col("at") + 1).alias("rank"),
        F.col("one.product").cast("long").alias("product"),
        F.col("one.rating").cast("double").alias("score"),
    )


def product_recommendations(star: Star, best: int = 10) -> DataFrame:
    """Products that each customer may like and has not bought yet, best first."""
    bought, products = purchases(star)
    return recommend(bought, best).join(products, "product").select("customer_id", "rank", "product_name", "category", "score")
