"""Sales analytics beyond the fixed reports: sketches, customer value, trends, affinity."""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.expressions import date_month, date_year, mean_from_parts, money
from starmart.operators.keys import number_rows
from starmart.session import new_work_dir

Star = dict[str, DataFrame]


# ---------------------------------------------------------------- sketches


def approx_distinct_customers_by_country(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyer emails per customer country."""
    return raw.groupBy("customer_country").agg(
        F.approx_count_distinct("customer_email", rsd).cast("double").alias("approx_customers")
    )


def approx_monthly_active_customers(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyer emails per calendar month."""
    return (
        raw.where(F.col("sale_date").isNotNull() & F.col("customer_email").isNotNull())
        .groupBy(date_year("sale_date").alias("year"), date_month("sale_date").alias("month"))
        .agg(F.approx_count_distinct("customer_email", rsd).cast("double").alias("approx_customers"))
    )


def approx_check_quantiles_by_store(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile sale amount per store from mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded summary per task and merges summaries,
    so a store with a large share of the sales never gathers its values in one place.
    Rank error is at most 1/accuracy.
    """
    amount = F.col("sale_total_price").cast("double")
    return (
        raw.where(F.col("store_email").isNotNull())
        .groupBy("store_email")
        .agg(
            F.count("sale_total_price").cast("long").alias("values"),
            F.percentile_approx(amount, [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "store_email",
            "values",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
        )
    )


def approx_top_products(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """(name, category) pairs that make up at least ``share`` of the sale records.

    Counts are combined map-side per pair (one small row per pair and task), which
    is exact and cheaper than a sketch for a bounded catalogue.
    """
    named = raw.where(F.col("product_name").isNotNull() & F.col("product_category").isNotNull())
    counts = named.groupBy("product_name", "product_category").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("n")).first()["n"] or 0
    return counts.where(F.col("rows") >= F.lit(share * total)).select(
        "product_name", "product_category", F.col("rows").cast("double").alias("approx_rows")
    )


# ---------------------------------------------------------------- star-based totals


def _per_key(star: Star, keys: list[str]) -> DataFrame:
    fact = star["fact_sales"]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return fact.where(cond).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"),
        F.count("total_price").alias("priced"),
        F.max("sale_date").alias("last_sale_date"),
    )


def category_monthly_revenue(star: Star) -> DataFrame:
    """Revenue and units per product category and calendar month."""
    fact = star["fact_sales"].where(F.col("product_id").isNotNull())
    per = fact.groupBy(
        "product_id", date_year("sale_date").alias("year"), date_month("sale_date").alias("month")
    ).agg(F.sum("total_price").alias("revenue"), F.sum("quantity").alias("units"))
    j = per.join(star["dim_product"].select("product_id", "category"), "product_id")
    return j.groupBy("category", "year", "month").agg(
        money(F.sum("revenue")).alias("revenue"), F.sum("units").cast("long").alias("units")
    )


def cumulative_monthly_revenue(star: Star) -> DataFrame:
    """Each dated month's revenue and the running revenue since the first month.

    The window runs over the monthly totals, one row per calendar month.
    """
    monthly = (
        star["fact_sales"]
        .where(F.col("sale_date").isNotNull())
        .groupBy(date_year("sale_date").alias("year"), date_month("sale_date").alias("month"))
        .agg(F.sum("total_price").alias("monthly_revenue"))
    )
    upto = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "year",
        "month",
        money("monthly_revenue").alias("monthly_revenue"),
        money(F.sum("monthly_revenue").over(upto)).alias("running_revenue"),
    )


def customer_country_revenue(star: Star) -> DataFrame:
    """Revenue, sales and buying customers per customer country."""
    per = _per_key(star, ["customer_id"]).join(
        star["dim_customer"].select("customer_id", "country"), "customer_id"
    )
    return per.groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("facts").cast("long").alias("sales"),
        money(F.sum("revenue")).alias("revenue"),
    )


def seller_sales(star: Star) -> DataFrame:
    """Every seller's sales, units, revenue and exact average check."""
    per = _per_key(star, ["seller_id"]).join(
        star["dim_seller"].select("seller_id", "first_name", "last_name", "email"), "seller_id"
    )
    return per.select(
        "seller_id",
        "first_name",
        "last_name",
        "email",
        F.col("facts").cast("long").alias("sales"),
        F.col("units").cast("long").alias("units"),
        money("revenue").alias("revenue"),
        money(mean_from_parts(F.col("revenue"), F.col("priced"), 2)).alias("avg_check"),
    )


def customer_rfm(star: Star) -> DataFrame:
    """Recency (days before the last sale of all), frequency and monetary value per customer."""
    last_all = star["fact_sales"].agg(F.max("sale_date").alias("d")).first()["d"]
    per = _per_key(star, ["customer_id"]).join(
        star["dim_customer"].select("customer_id", "email"), "customer_id"
    )
    recency = (
        F.datediff(F.lit(last_all), F.col("last_sale_date")) if last_all is not None else F.lit(None)
    )
    return per.select(
        "customer_id",
        "email",
        "last_sale_date",
        recency.cast("int").alias("recency_days"),
        F.col("facts").cast("long").alias("frequency"),
        money("revenue").alias("monetary"),
    )


def _score(col: str, cuts: list[float], higher_is_better: bool) -> F.Column:
    """Score 1..5 by position among quintile cut points (5 is best)."""
    c = F.col(col)
    rank = F.lit(1)
    for cut in cuts:
        rank = rank + F.when(c > F.lit(cut), 1).otherwise(0)
    score = rank if higher_is_better else F.lit(6) - rank
    return F.when(c.isNull(), F.lit(1)).otherwise(score).cast("int")


SEGMENTS = [
    # (segment, condition on r, f, m scores), first match wins
    ("champions", "r >= 4 AND f >= 4 AND m >= 4"),
    ("loyal", "f >= 4"),
    ("big_spenders", "m >= 4"),
    ("recent", "r >= 4"),
    ("at_risk", "r <= 2 AND (f >= 3 OR m >= 3)"),
    ("hibernating", "r <= 2"),
    ("regular", "TRUE"),
]


def customer_segments(star: Star) -> DataFrame:
    """RFM segments: quintile scores 1-5 for recency, frequency and spend, then named rules.

    Quintile cut points come from mergeable quantile sketches (four numbers per
    measure), so scoring is a per-row expression with no global sort.
    """
    rfm = customer_rfm(star)
    cuts = rfm.agg(
        F.percentile_approx("recency_days", [0.2, 0.4, 0.6, 0.8], 10_000).alias("r"),
        F.percentile_approx("frequency", [0.2, 0.4, 0.6, 0.8], 10_000).alias("f"),
        F.percentile_approx("monetary", [0.2, 0.4, 0.6, 0.8], 10_000).alias("m"),
    ).first()
    scored = rfm.select(
        "customer_id",
        "email",
        "recency_days",
        "frequency",
        "monetary",
        _score("recency_days", list(cuts["r"] or []), higher_is_better=False).alias("r"),
        _score("frequency", list(cuts["f"] or []), higher_is_better=True).alias("f"),
        _score("monetary", list(cuts["m"] or []), higher_is_better=True).alias("m"),
    )
    segment = None
    for name, rule in reversed(SEGMENTS):
        segment = F.when(F.expr(rule), F.lit(name)).otherwise(segment) if segment is not None else F.lit(name)
    return scored.select(
        "customer_id",
        "email",
        "recency_days",
        "frequency",
        "monetary",
        F.col("r").alias("recency_score"),
        F.col("f").alias("frequency_score"),
        F.col("m").alias("monetary_score"),
        segment.alias("segment"),
    )


def monthly_revenue_forecast(star: Star, horizon: int = 6) -> DataFrame:
    """Revenue forecast for the ``horizon`` months after the last dated sale.

    Model: a least-squares linear trend over the month number, plus a seasonal
    offset per calendar month (the mean residual of that month, 0 when unseen).
    The series has one row per month, so every step works on a tiny table.
    """
    monthly = (
        star["fact_sales"]
        .where(F.col("sale_date").isNotNull())
        .groupBy(date_year("sale_date").alias("year"), date_month("sale_date").alias("month"))
        .agg(F.sum("total_price").cast("double").alias("revenue"))
        .where(F.col("revenue").isNotNull())
        .withColumn("t", (F.col("year") * 12 + F.col("month") - 1).cast("double"))
    )
    fit = monthly.agg(
        F.covar_pop("t", "revenue").alias("cov"),
        F.var_pop("t").alias("vt"),
        F.avg("t").alias("mt"),
        F.avg("revenue").alias("mr"),
        F.max("t").alias("last_t"),
        F.count(F.lit(1)).alias("n"),
    ).withColumn(
        "slope", F.when(F.col("vt") > 0, F.col("cov") / F.col("vt")).otherwise(F.lit(0.0))
    ).withColumn("intercept", F.col("mr") - F.col("slope") * F.col("mt"))
    params = fit.first()
    if params is None or not params["n"]:
        return monthly.sparkSession.createDataFrame(
            [], "year int, month int, forecast_revenue double, trend double, seasonal double, history_months long"
        )
    slope, intercept, last_t, n = params["slope"], params["intercept"], params["last_t"], params["n"]
    seasonal = monthly.select(
        "month", (F.col("revenue") - (F.lit(intercept) + F.lit(slope) * F.col("t"))).alias("resid")
    ).groupBy("month").agg(F.avg("resid").alias("seasonal"))
    ahead = monthly.sparkSession.range(1, horizon + 1).select(
        (F.lit(last_t) + F.col("id")).alias("t")
    )
    ahead = ahead.select(
        "t",
        F.floor(F.col("t") / 12).cast("int").alias("year"),
        (F.pmod(F.col("t").cast("long"), F.lit(12)) + 1).cast("int").alias("month"),
        (F.lit(intercept) + F.lit(slope) * F.col("t")).alias("trend"),
    )
    return (
        ahead.join(F.broadcast(seasonal), "month", "left")
        .select(
            "year",
            "month",
            (F.col("trend") + F.coalesce(F.col("seasonal"), F.lit(0.0))).alias("forecast_revenue"),
            "trend",
            F.coalesce(F.col("seasonal"), F.lit(0.0)).alias("seasonal"),
            F.lit(n).cast("long").alias("history_months"),
        )
        .orderBy("year", "month")
    )


# ---------------------------------------------------------------- product affinity


def _common_buyers(bought: DataFrame) -> DataFrame:
    """Buyers of both products for each pair a < b of products in ``bought`` (buyer, product)."""
    first = bought.select("buyer", F.col("product").alias("a"))
    second = bought.select("buyer", F.col("product").alias("b"))
    return first.join(second, "buyer").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("customers"))


def product_pair_affinity(raw: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` product pairs bought by the most common customers.

    A pair cannot have more buyers than its rarer product.  The ``k``-th best
    pair among the most-bought products is therefore a floor: products with
    fewer buyers are in no pair of the result, and only the others are paired.
    Products are numbered in (name, category) order, so pairs are counted and
    ranked by number and named last.
    """
    spark = raw.sparkSession
    sales = raw.select(
        F.col("customer_email").alias("buyer"),
        F.col("product_name").alias("name"),
        F.col("product_category").alias("category"),
    ).where("buyer is not null and name is not null and category is not null")
    path = new_work_dir(spark, "bought-products")
    sales.distinct().write.parquet(path)
    bought = spark.read.parquet(path)
    products = number_rows(
        bought.groupBy("name", "category").agg(F.count(F.lit(1)).alias("buyers")),
        [F.col("name").asc(), F.col("category").asc()],
        "product",
    )
    bought = bought.join(products, ["name", "category"]).select("buyer", "product", "buyers")

    # Twice as many products as ``k`` pairs need: four times as many pairs.
    most_bought = products.orderBy(F.col("buyers").desc(), "product").limit(2 * ceil(sqrt(2 * k) + 1))
    seeds = [row["product"] for row in most_bought.select("product").collect()]
    best = _common_buyers(bought.where(F.col("product").isin(seeds))).orderBy(F.col("customers").desc()).limit(k)
    found = best.agg(F.count(F.lit(1)).alias("pairs"), F.min("customers").alias("least")).first()
    floor = found["least"] if found["pairs"] == k else 1

    rank = [F.col("customers").desc(), F.col("a"), F.col("b")]
    top = _common_buyers(bought.where(F.col("buyers") >= floor)).orderBy(*rank).limit(k)
    named = F.broadcast(top)  # k rows
    for side in ("a", "b"):
        names = products.select(
            F.col("product").alias(side), F.col("name").alias(f"{side}_name"), F.col("category").alias(f"{side}_category")
        )
        named = F.broadcast(named.join(names, side))
    return named.orderBy(*rank).select(
        "a_name", "a_category", "b_name", "b_category", F.col("customers").cast("long").alias("customers")
    )
