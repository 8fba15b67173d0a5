"""The twelve sales reports and the analyses that share their building blocks.

Every report reads the stored star.  Facts are first aggregated by the foreign
key the report needs (a partial aggregate Spark combines map-side, so a store
or customer holding a large share of sales is reduced before any shuffle), and
only the small per-key result is joined to the dimension and regrouped.  Money
stays decimal until the last projection, where it becomes the report store's
double; averages are exact half-up means to six places.

Semantics kept on purpose: a fact whose key is NULL drops out of reports that
join that dimension but counts in the time reports; averages of ratings and
prices are weighted by sale row; rankings break ties on the group key,
ascending, NULLs last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.expressions import (
    date_month,
    date_year,
    full_name,
    half_up_quotient,
    mean_from_parts,
    money,
    rating_band,
    rating_sales_relation,
)
from starmart.operators.ranking import bottom_k, top_k

Star = dict[str, DataFrame]


#: Foreign keys by which the reports total the facts.
TOTALS: dict[str, list[str]] = {
    "totals_by_product": ["product_id"],
    "totals_by_customer": ["customer_id"],
    "totals_by_store": ["store_id"],
    "totals_by_supplier": ["supplier_id"],
    "totals_by_supplier_and_product": ["supplier_id", "product_id"],
}
MONTHS = "totals_by_month"
_SUMS = ("facts", "units", "sized", "revenue", "priced")


def fact_totals(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Per-key totals of the facts whose keys are all non-NULL; they can be added up later."""
    return fact.dropna(subset=keys).groupBy(*keys).agg(*_totals())


def month_totals(fact: DataFrame) -> DataFrame:
    """The same totals per calendar month; undated facts make up one more row."""
    return fact.groupBy(date_year("sale_date").alias("year"), date_month("sale_date").alias("month")).agg(*_totals())


def _totals() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("facts"),
        F.sum("quantity").alias("units"),
        F.count("quantity").alias("sized"),
        F.sum("total_price").alias("revenue"),
        F.count("total_price").alias("priced"),
    ]


def added_totals(totals: DataFrame, more: DataFrame) -> DataFrame:
    """Totals of two sets of facts, from the totals of each."""
    keys = [c for c in totals.columns if c not in _SUMS]
    types = dict(totals.dtypes)
    return totals.unionByName(more).groupBy(*keys).agg(*[F.sum(c).cast(types[c]).alias(c) for c in _SUMS])


def _fact_by(star: Star, keys: list[str]) -> DataFrame:
    """Totals by foreign key: those stored beside the star if there are any, else from its facts."""
    name = next(name for name, by in TOTALS.items() if by == keys)
    return star[name] if name in star else fact_totals(star["fact_sales"], keys)


# ---------------------------------------------------------------- products


def product_groups(star: Star) -> DataFrame:
    """Per (product_name, category): units, revenue, sale-weighted rating (exact) and facts."""
    per_product = _fact_by(star, ["product_id"]).join(
        star["dim_product"].select("product_id", "product_name", "category", "review_rating"),
        "product_id",
    )
    rated = F.col("review_rating").isNotNull()
    grouped = per_product.groupBy("product_name", "category").agg(
        F.sum("units").alias("total_quantity"),
        F.sum("revenue").alias("total_revenue"),
        F.sum(F.when(rated, F.col("review_rating") * F.col("facts"))).alias("_rating_sum"),
        F.sum(F.when(rated, F.col("facts"))).alias("_rating_n"),
        F.sum("facts").alias("reviews_count"),
    )
    return grouped.select(
        "product_name",
        "category",
        F.col("total_quantity").cast("long").alias("total_quantity"),
        "total_revenue",
        mean_from_parts(F.col("_rating_sum"), F.coalesce(F.col("_rating_n"), F.lit(0)), 2).alias(
            "avg_rating"
        ),
        F.col("reviews_count").cast("long").alias("reviews_count"),
    )


def _product_sales_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "product_name",
        "category",
        "total_quantity",
        money("total_revenue").alias("total_revenue"),
        money("avg_rating").alias("avg_rating"),
        "reviews_count",
    )


def report_product_sales(star: Star, k: int = 10) -> DataFrame:
    """Top ``k`` (name, category) pairs by revenue."""
    return _product_sales_columns(
        top_k(product_groups(star), "total_revenue", k, ["product_name", "category"])
    )


def top_products_by_units(star: Star, k: int = 10) -> DataFrame:
    """Top ``k`` (name, category) pairs by units sold."""
    return _product_sales_columns(
        top_k(product_groups(star), "total_quantity", k, ["product_name", "category"])
    )


def report_category_revenue(star: Star) -> DataFrame:
    """Revenue per product category (of the matched dimension row)."""
    per_product = _fact_by(star, ["product_id"]).join(
        star["dim_product"].select("product_id", "category"), "product_id"
    )
    return per_product.groupBy("category").agg(money(F.sum("revenue")).alias("category_revenue"))


def product_quality(star: Star) -> DataFrame:
    """Rating profile of every (name, category) pair, decimal before the sink cast."""
    g = product_groups(star)
    return g.select(
        "product_name",
        "category",
        "avg_rating",
        rating_band("avg_rating").alias("rating_position"),
        "reviews_count",
        "total_quantity",
        "total_revenue",
        rating_sales_relation("avg_rating", "total_quantity").alias("rating_sales_relation"),
    )


def report_product_quality(star: Star) -> DataFrame:
    q = product_quality(star)
    return q.select(
        "product_name",
        "category",
        money("avg_rating").alias("avg_rating"),
        "rating_position",
        "reviews_count",
        "total_quantity",
        money("total_revenue").alias("total_revenue"),
        money("rating_sales_relation").alias("rating_sales_relation"),
    )


def product_rating_extremes(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` highest- and ``k`` lowest-rated (name, category) pairs, NULL ratings last."""
    g = product_groups(star).select("product_name", "category", "avg_rating")
    ties = ["product_name", "category"]
    high = top_k(g, "avg_rating", k, ties).withColumn("extreme", F.lit("highest"))
    low = bottom_k(g, "avg_rating", k, ties).withColumn("extreme", F.lit("lowest"))
    return high.unionByName(low).select(
        "extreme", "product_name", "category", money("avg_rating").alias("avg_rating")
    )


def product_review_summary(star: Star, raw: DataFrame) -> DataFrame:
    """Average rating and real review count per (name, category).

    A product row's review count is the largest ``product_reviews`` among the
    staging rows that match it on all six attributes; a pair's count is the sum
    over its product rows.  Staging rows are reduced per attribute tuple before
    they meet the dimension, so no staging-sized join is needed.
    """
    from starmart.plans.star import PRODUCT

    staged = [s for _, s in PRODUCT.columns]
    present = F.lit(True)
    for c in staged:
        present = present & F.col(c).isNotNull()
    reviews = (
        raw.where(present)
        .groupBy(*staged)
        .agg(F.max("product_reviews").alias("max_reviews"))
    )
    dim = star["dim_product"]
    per_product = dim.join(
        reviews, [dim[c] == reviews[s] for c, s in PRODUCT.columns], "inner"
    ).select(dim["product_id"], dim["product_name"], dim["category"], "max_reviews")
    per_pair = per_product.groupBy("product_name", "category").agg(
        F.sum("max_reviews").cast("long").alias("total_reviews")
    )
    ratings = product_groups(star).select("product_name", "category", "avg_rating")
    return per_pair.join(
        ratings,
        (per_pair["product_name"].eqNullSafe(ratings["product_name"]))
        & (per_pair["category"].eqNullSafe(ratings["category"])),
        "left",
    ).select(
        per_pair["product_name"],
        per_pair["category"],
        money(ratings["avg_rating"]).alias("avg_rating"),
        "total_reviews",
    )


def most_reviewed_products(star: Star, raw: DataFrame, k: int = 10) -> DataFrame:
    return top_k(product_review_summary(star, raw), "total_reviews", k, ["product_name", "category"])


def _rating_units(star: Star) -> DataFrame:
    return (
        product_groups(star)
        .where(F.col("avg_rating").isNotNull() & F.col("total_quantity").isNotNull())
        .select(F.col("avg_rating").cast("double").alias("x"), F.col("total_quantity").cast("double").alias("y"))
    )


def rating_sales_correlation(star: Star) -> DataFrame:
    """Population Pearson correlation of six-place average rating and units over all pairs."""
    s = _rating_units(star).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("cov"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    corr = F.when(
        (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0),
        F.round(F.col("cov") / F.sqrt(F.col("vx") * F.col("vy")), 6),
    )
    return s.select(F.col("n").cast("long").alias("product_count"), corr.alias("correlation"))


def rating_sales_regression(star: Star) -> DataFrame:
    """Least-squares line units = intercept + slope * avg_rating, with r squared."""
    s = _rating_units(star).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("cov"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cov") / F.col("vx"))
    return s.select(
        F.col("n").cast("long").alias("product_count"),
        slope.alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok & (F.col("vy") > 0), F.col("cov") * F.col("cov") / (F.col("vx") * F.col("vy"))).alias(
            "r_squared"
        ),
    )


# ---------------------------------------------------------------- customers


def customer_totals(star: Star) -> DataFrame:
    per = _fact_by(star, ["customer_id"])
    dim = star["dim_customer"].select("customer_id", "first_name", "last_name", "email", "country")
    return per.join(dim, "customer_id").select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "country",
        F.col("facts").cast("long").alias("total_orders"),
        F.col("revenue").alias("total_spent"),
        mean_from_parts(F.col("revenue"), F.col("priced"), 2).alias("avg_check"),
        full_name("first_name", "last_name").alias("customer_name"),
    )


def _customer_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "country",
        "total_orders",
        money("total_spent").alias("total_spent"),
        money("avg_check").alias("avg_check"),
        "customer_name",
    )


def report_customer_sales(star: Star, k: int = 10) -> DataFrame:
    """Top ``k`` customers by spend, with order count and average check."""
    return _customer_columns(top_k(customer_totals(star), "total_spent", k, ["customer_id"]))


def customer_avg_check(star: Star) -> DataFrame:
    """Order count, spend and average check of every customer with facts."""
    return _customer_columns(customer_totals(star))


def report_country_customers(star: Star) -> DataFrame:
    """Customers per country, from the customer dimension alone."""
    return (
        star["dim_customer"]
        .groupBy("country")
        .agg(F.count(F.lit(1)).cast("long").alias("country_customers_count"))
    )


# ---------------------------------------------------------------- time


def _by_month(star: Star) -> DataFrame:
    return star[MONTHS] if MONTHS in star else month_totals(star["fact_sales"])


def report_time_sales(star: Star) -> DataFrame:
    """Revenue and average units per sale per calendar month, in date order (NULL first)."""
    average = F.when(F.col("sized") > 0, F.col("units") / F.col("sized"))
    return (
        _by_month(star)
        .select("year", "month", money("revenue").alias("monthly_revenue"), average.alias("avg_order_size"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def report_yearly_revenue(star: Star) -> DataFrame:
    return _by_month(star).groupBy("year").agg(money(F.sum("revenue")).alias("yearly_revenue"))


def monthly_revenue(star: Star) -> DataFrame:
    """Decimal revenue per dated calendar month with a running month number."""
    return (
        _by_month(star)
        .where(F.col("year").isNotNull())
        .select("year", "month", "revenue")
        .withColumn("period", F.col("year") * 12 + F.col("month") - 1)
    )


def revenue_period_comparison(star: Star, lag: int = 1) -> DataFrame:
    """Each month's revenue against the calendar month ``lag`` months before it.

    The months table has one row per calendar month, so the self-join is tiny.
    A missing earlier month gives NULL; plain row ``lag`` would be wrong across gaps.
    """
    return _compared(monthly_revenue(star), lag, ["year", "month"])


def yearly_revenue_comparison(star: Star) -> DataFrame:
    """Each year's revenue against the calendar year before it; NULL where that year has no sales."""
    years = _by_month(star).where(F.col("year").isNotNull()).groupBy("year").agg(F.sum("revenue").alias("revenue"))
    return _compared(years.withColumn("period", F.col("year")), 1, ["year"])


def revenue_seasonality(star: Star) -> DataFrame:
    """Each month of the year against an average month; months without revenue count in no mean."""
    months = monthly_revenue(star).groupBy("month").agg(
        F.count(F.lit(1)).alias("years"), F.sum("revenue").alias("total"), F.count("revenue").alias("counted")
    )
    whole = Window.partitionBy()  # over twelve rows at most
    average, overall = (money(total) / n for total, n in (
        (F.col("total"), F.col("counted")), (F.sum("total").over(whole), F.sum("counted").over(whole))
    ))
    return months.select(
        "month",
        "years",
        F.when(F.col("counted") > 0, average).alias("avg_revenue"),
        F.when((F.col("counted") > 0) & (F.sum("total").over(whole) != 0), average / overall).alias("seasonal_index"),
    )


def _compared(totals: DataFrame, lag: int, keys: list[str]) -> DataFrame:
    """Revenue per numbered ``period`` with that of ``lag`` periods before, the change and its ratio."""
    prev = totals.select(
        (F.col("period") + lag).alias("period"), F.col("revenue").alias("previous_revenue")
    )
    j = totals.join(prev, "period", "left")
    change = F.col("revenue") - F.col("previous_revenue")
    ratio = half_up_quotient(
        (change * 100).cast("decimal(38,0)"), (F.col("previous_revenue") * 100).cast("decimal(38,0)")
    )
    return j.select(
        *keys,
        money("revenue").alias("revenue"),
        money("previous_revenue").alias("previous_revenue"),
        money(change).alias("change"),
        money(ratio).alias("change_ratio"),
    )


# ---------------------------------------------------------------- stores


def store_totals(star: Star) -> DataFrame:
    per = _fact_by(star, ["store_id"])
    dim = star["dim_store"].select("store_id", "store_name", "city", "country")
    return per.join(dim, "store_id").select(
        "store_id",
        "store_name",
        "city",
        "country",
        F.col("revenue").alias("store_revenue"),
        mean_from_parts(F.col("revenue"), F.col("priced"), 2).alias("avg_check"),
    )


def _store_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "store_id",
        "store_name",
        "city",
        "country",
        money("store_revenue").alias("store_revenue"),
        money("avg_check").alias("avg_check"),
    )


def report_store_sales(star: Star, k: int = 5) -> DataFrame:
    return _store_columns(top_k(store_totals(star), "store_revenue", k, ["store_id"]))


def store_avg_check(star: Star) -> DataFrame:
    return _store_columns(store_totals(star))


def _store_attr_revenue(star: Star, attr: str, out: str) -> DataFrame:
    per = _fact_by(star, ["store_id"]).join(star["dim_store"].select("store_id", attr), "store_id")
    return per.groupBy(attr).agg(money(F.sum("revenue")).alias(out))


def report_city_revenue(star: Star) -> DataFrame:
    return _store_attr_revenue(star, "city", "city_revenue")


def report_country_store_revenue(star: Star) -> DataFrame:
    return _store_attr_revenue(star, "country", "country_revenue")


# ---------------------------------------------------------------- suppliers


def supplier_totals(star: Star) -> DataFrame:
    """Per supplier: revenue and sale-weighted mean product price over facts matching both."""
    per = _fact_by(star, ["supplier_id", "product_id"]).join(
        star["dim_product"].select("product_id", "price"), "product_id"
    )
    priced = F.col("price").isNotNull()
    agg = per.groupBy("supplier_id").agg(
        F.sum("revenue").alias("supplier_revenue"),
        F.sum(F.when(priced, F.col("price") * F.col("facts"))).alias("_price_sum"),
        F.sum(F.when(priced, F.col("facts"))).alias("_price_n"),
    )
    dim = star["dim_supplier"].select("supplier_id", "supplier_name", "country")
    return agg.join(dim, "supplier_id").select(
        "supplier_id",
        "supplier_name",
        "country",
        "supplier_revenue",
        mean_from_parts(F.col("_price_sum"), F.coalesce(F.col("_price_n"), F.lit(0)), 2).alias(
            "avg_product_price"
        ),
    )


def _supplier_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "supplier_id",
        "supplier_name",
        "country",
        money("supplier_revenue").alias("supplier_revenue"),
        money("avg_product_price").alias("avg_product_price"),
    )


def report_supplier_sales(star: Star, k: int = 5) -> DataFrame:
    return _supplier_columns(top_k(supplier_totals(star), "supplier_revenue", k, ["supplier_id"]))


def supplier_avg_price(star: Star) -> DataFrame:
    return _supplier_columns(supplier_totals(star))


def report_supplier_country_revenue(star: Star) -> DataFrame:
    per = _fact_by(star, ["supplier_id"]).join(
        star["dim_supplier"].select("supplier_id", "country"), "supplier_id"
    )
    return per.groupBy("country").agg(money(F.sum("revenue")).alias("country_revenue"))

