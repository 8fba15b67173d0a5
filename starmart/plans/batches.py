"""Comparing a new batch of sale records with what is already staged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.expressions import date_month, date_year, money
from starmart.operators.dedup import first_row_per_key

ATTRIBUTES = [
    ("first_name", "customer_first_name"),
    ("last_name", "customer_last_name"),
    ("age", "customer_age"),
    ("country", "customer_country"),
    ("postal_code", "customer_postal_code"),
]


def late_sales_in_batch(raw: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows dated on or before the last staged sale, counted per month.

    The cut-off is one scalar; as a literal it reaches the batch scan as a
    pushed-down filter.
    """
    cut_off = raw.agg(F.max("sale_date").alias("d")).first()["d"]
    late = batch.where(F.col("sale_date").isNotNull())
    if cut_off is None:
        late = late.where(F.lit(False))
    else:
        late = late.where(F.col("sale_date") <= F.lit(cut_off))
    return late.groupBy(
        date_year("sale_date").alias("year"), date_month("sale_date").alias("month")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("late_rows"),
        money(F.sum("sale_total_price")).alias("late_revenue"),
    )


def _customer_profile(df: DataFrame) -> DataFrame:
    proj = df.where(F.col("customer_email").isNotNull()).select(
        F.col("customer_email").alias("email"), *[F.col(s).alias(a) for a, s in ATTRIBUTES]
    )
    return first_row_per_key(proj, ["email"], ["email"] + [a for a, _ in ATTRIBUTES])


def customer_attribute_changes(raw: DataFrame, batch: DataFrame) -> DataFrame:
    """Per email in both tables, each customer attribute whose chosen value differs.

    Each side is first reduced to one attribute set per email (as the customer
    dimension chooses it), so the join meets one row per email on each side.
    """
    old = _customer_profile(raw)
    new = _customer_profile(batch)
    both = old.alias("o").join(new.alias("n"), "email")
    changes = F.array(
        *[
            F.struct(
                F.lit(a).alias("attribute"),
                F.col(f"o.{a}").cast("string").alias("old_value"),
                F.col(f"n.{a}").cast("string").alias("new_value"),
            )
            for a, _ in ATTRIBUTES
        ]
    )
    return (
        both.select("email", F.explode(changes).alias("c"))
        .select("email", "c.attribute", "c.old_value", "c.new_value")
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
