"""Analyses of the staging table itself: preview, profile, repeats and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.expressions import nulls_last
from starmart.schemas import RAW_NAMES


def staging_smoke_preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """Row count plus the first ``n`` rows in the order of all 47 columns (NULLs last).

    The ordered limit plans as a per-task top-n; the row count is one scalar.
    """
    rows = raw.count()
    return raw.orderBy(*nulls_last(*RAW_NAMES)).limit(n).withColumn(
        "row_count", F.lit(rows).cast("long")
    )


def staging_profile(raw: DataFrame) -> DataFrame:
    """Per column: NULL count, number of distinct non-NULL values, and the table's row count.

    Values are unpivoted to (column, value) text and reduced to distinct pairs
    map-side, so the shuffle carries only per-task distinct values.  Decimal and
    date text is canonical for a fixed type, so distinct text means distinct value.
    """
    long = raw.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in RAW_NAMES
                ]
            )
        ).alias("cv")
    ).select("cv.column_name", "cv.value")
    pairs = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0))
        .cast("long")
        .alias("null_count"),
        F.count("value").cast("long").alias("distinct_count"),
        F.sum("rows").cast("long").alias("row_count"),
    )


def duplicate_sale_records(raw: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice (NULL equals NULL), with their occurrences.

    Row hashes are counted first; only rows whose hash repeats are compared in
    all columns.
    """
    hashed = raw.withColumn("_hash", F.xxhash64(*RAW_NAMES))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("_hash")
    return (
        hashed.join(repeated, "_hash", "left_semi")
        .groupBy(*RAW_NAMES)
        .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


CUSTOMER_ATTRS = [
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_country",
    "customer_postal_code",
]


def customer_email_conflicts(raw: DataFrame) -> DataFrame:
    """Emails whose rows carry more than one distinct tuple of customer attributes."""
    tuples = (
        raw.where(F.col("customer_email").isNotNull())
        .groupBy("customer_email", *CUSTOMER_ATTRS)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        tuples.groupBy("customer_email")
        .agg(
            F.count(F.lit(1)).cast("long").alias("variants"),
            F.sum("rows").cast("long").alias("sales"),
        )
        .where(F.col("variants") > 1)
    )
