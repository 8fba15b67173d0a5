"""Integrity checks of a built star against itself and against staging.

Each check is one aggregate pass per table (or one key join per foreign key)
and returns a small table of findings.  Per-key results of a single pass are
laid out as rows with ``stack``, so no table is scanned more than once per
check and no two results are joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schemas import STAR_KEYS

Star = dict[str, DataFrame]

# Fact key column -> the dimension it refers to.
FACT_REFERENCES = {
    "customer_id": "dim_customer",
    "seller_id": "dim_seller",
    "product_id": "dim_product",
    "store_id": "dim_store",
    "supplier_id": "dim_supplier",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_check(star: Star) -> DataFrame:
    """Per star table: key values occurring more than once, and rows with a NULL key.

    One grouping by key per table; the map-side partial count keeps the shuffle
    to one row per key and partition.
    """
    rows = []
    for table, key in STAR_KEYS.items():
        per_key = star[table].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        rows.append(
            per_key.agg(
                F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), 1).otherwise(0)).alias("dup"),
                F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(0)).alias("nul"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.coalesce("dup", F.lit(0)).cast("long").alias("duplicate_keys"),
                F.coalesce("nul", F.lit(0)).cast("long").alias("null_keys"),
            )
        )
    return _union(rows)


def foreign_key_check(star: Star) -> DataFrame:
    """Per fact key: facts with a NULL key (allowed) and facts whose key has no dimension row.

    The fact's keys are first reduced to (key, facts) pairs, so each join moves
    one row per distinct key rather than one per sale.
    """
    fact = star["fact_sales"]
    rows = []
    for key, dim in FACT_REFERENCES.items():
        per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        known = star[dim].select(key).where(F.col(key).isNotNull()).distinct().withColumn("known", F.lit(True))
        rows.append(
            per_key.join(known, key, "left")
            .agg(
                F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(0)).alias("nul"),
                F.sum(F.when(F.col(key).isNotNull() & F.col("known").isNull(), F.col("n")).otherwise(0)).alias(
                    "orphan"
                ),
            )
            .select(
                F.lit(key).alias("key_column"),
                F.lit(dim).alias("dimension"),
                F.coalesce("nul", F.lit(0)).cast("long").alias("null_keys"),
                F.coalesce("orphan", F.lit(0)).cast("long").alias("orphan_keys"),
            )
        )
    return _union(rows)


def reconciliation(raw: DataFrame, star: Star) -> DataFrame:
    """Rows, revenue and units of staging next to those of the sales fact (one row).

    Both sides are read in one union and summed with side-conditional
    aggregates; sums stay exact in decimal.
    """
    money = "decimal(20,2)"
    both = raw.select(
        F.lit(0).alias("side"),
        F.col("sale_total_price").cast(money).alias("price"),
        F.col("sale_quantity").cast("long").alias("units"),
    ).unionByName(
        star["fact_sales"].select(
            F.lit(1).alias("side"),
            F.col("total_price").cast(money).alias("price"),
            F.col("quantity").cast("long").alias("units"),
        )
    )

    def on(side: int, col: str):
        return F.when(F.col("side") == side, F.col(col))

    return both.agg(
        F.sum((F.col("side") == 0).cast("long")).alias("raw_rows"),
        F.sum((F.col("side") == 1).cast("long")).alias("fact_rows"),
        F.sum(on(0, "price")).cast(money).alias("raw_revenue"),
        F.sum(on(1, "price")).cast(money).alias("fact_revenue"),
        F.sum(on(0, "units")).alias("raw_units"),
        F.sum(on(1, "units")).alias("fact_units"),
    ).select(
        F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
        "raw_revenue",
        "fact_revenue",
        F.col("raw_units").cast("long"),
        F.col("fact_units").cast("long"),
    )


def null_key_impact(star: Star) -> DataFrame:
    """Per fact key: facts without a key and their revenue, in one pass over the fact."""
    fact = star["fact_sales"]
    aggs = []
    for i, key in enumerate(FACT_REFERENCES):
        missing = F.col(key).isNull()
        aggs.append(F.sum(missing.cast("long")).alias(f"n{i}"))
        aggs.append(F.sum(F.when(missing, F.col("total_price").cast("decimal(20,2)"))).alias(f"r{i}"))
    one = fact.agg(*aggs)
    entries = ", ".join(
        f"'{key}', n{i}, CAST(r{i} AS DOUBLE)" for i, key in enumerate(FACT_REFERENCES)
    )
    return one.selectExpr(
        f"stack({len(FACT_REFERENCES)}, {entries}) AS (key_column, facts_without_key, revenue_without_key)"
    ).select(
        "key_column",
        F.coalesce("facts_without_key", F.lit(0)).cast("long").alias("facts_without_key"),
        "revenue_without_key",
    )


def dense_keys(star: Star) -> DataFrame:
    """Per star table: whether its keys run 1..N without gaps, repeats or NULLs."""
    rows = []
    for table, key in STAR_KEYS.items():
        rows.append(
            star[table]
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.count_distinct(key).alias("d"),
                F.min(key).alias("lo"),
                F.max(key).alias("hi"),
                F.count(key).alias("present"),
            )
            .select(
                F.lit(table).alias("table_name"),
                (
                    (F.col("n") == 0)
                    | (
                        (F.col("present") == F.col("n"))
                        & (F.col("d") == F.col("n"))
                        & (F.col("lo") == 1)
                        & (F.col("hi") == F.col("n"))
                    )
                ).alias("dense"),
            )
        )
    return _union(rows)
