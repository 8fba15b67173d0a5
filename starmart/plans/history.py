"""The history of customers' details: for each customer, the periods in which they stayed the same.

Sale records carry a customer's details as typed on that day.  The history keeps
one set of details per customer and day, and the periods that successive days
with equal details form.  The days are what makes a later batch mergeable: a
late sale can fall inside a period and split it, which the period alone could
not tell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.dedup import first_row_per_key
from starmart.sources.versioned import VersionedTables

DETAILS = ["first_name", "last_name", "age", "country", "postal_code"]
DAY = ["email", "sale_date"]


def daily_details(sales: DataFrame) -> DataFrame:
    """One set of details per email and day of ``sales``; undated sales and those without an email are left out.

    Where a day has several, the one that sorts first counts, NULLs last.
    """
    rows = sales.filter("customer_email is not null and sale_date is not null").select(
        F.col("customer_email").alias("email"), "sale_date", *[F.col(f"customer_{c}").alias(c) for c in DETAILS]
    )
    return first_row_per_key(rows, DAY, DAY + DETAILS)


def detail_periods(days: DataFrame) -> DataFrame:
    """Periods of equal details from one row per email and day; the last of an email has no end.

    A customer has at most as many rows as there are days, so each fits a task.
    """
    by_day = Window.partitionBy("email").orderBy("sale_date")
    details = F.struct(*DETAILS)
    starts = days.withColumn("before", F.lag(details).over(by_day)).filter(~F.col("before").eqNullSafe(details))
    following = F.lead("sale_date").over(by_day)
    return starts.select("email", F.col("sale_date").alias("valid_from"), F.date_sub(following, 1).alias("valid_to"), *DETAILS)


class CustomerHistory:
    """A stored history that takes batches of sales in any order.

    Its two tables, ``days`` and ``periods``, are replaced together.  Only
    customers of the batch are computed anew; the others' rows are carried over.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = VersionedTables(spark, root)

    def periods(self) -> DataFrame:
        return self.store.read(["periods"])["periods"]

    def merge(self, sales: DataFrame) -> bool:
        """Add a batch; returns False, and stores nothing, if the history already holds all it says."""
        version, folder = self.store.new_folder()
        new = daily_details(sales)
        if self.store.last_commit() is None:
            new.write.parquet(f"{folder}/days")
            days = new.sparkSession.read.parquet(f"{folder}/days")
            detail_periods(days).write.parquet(f"{folder}/periods")
        else:
            stored = self.store.read(["days", "periods"])
            new.write.parquet(f"{folder}/batch")
            new = new.sparkSession.read.parquet(f"{folder}/batch")
            emails = new.select("email").distinct()
            held = stored["days"].join(emails, "email", "left_semi")
            merged = first_row_per_key(held.unionByName(new), DAY, DAY + DETAILS)
            if merged.exceptAll(held).isEmpty():
                return False
            others = {name: table.join(emails, "email", "left_anti") for name, table in stored.items()}
            others["days"].unionByName(merged).write.parquet(f"{folder}/days")
            changed = new.sparkSession.read.parquet(f"{folder}/days").join(emails, "email", "left_semi")
            others["periods"].unionByName(detail_periods(changed)).write.parquet(f"{folder}/periods")
        self.store.commit(version, folder, "sales")
        return True
