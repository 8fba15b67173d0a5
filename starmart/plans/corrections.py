"""Taking things back out of a running warehouse: wrongly delivered files, and old personal data.

Both correct staging first, then the star, then the reports.  Each stage is
committed as a whole, so after a stop no table is half corrected; running the
same correction again completes it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.lookup import lookup_key
from starmart.plans.customers import mailbox
from starmart.plans.star import DIMENSIONS, conform_star_table, dimension_members
from starmart.plans.warehouse import STAGES, Warehouse, check_star
from starmart.session import path_exists, remove_made

CUSTOMER_PREFIX = "customer_"


# ---------------------------------------------------------------- withdrawn deliveries


class DeliveryWarehouse(Warehouse):
    """A warehouse that knows the file of every record, so that files can be withdrawn."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, lineage=("file_name",))

    def earliest_file(self) -> str | None:
        """The loaded file that arrived first, of those with records; ties by name."""
        first = self.file_report().filter("loaded and records > 0").orderBy("received_at", "file_name").first()
        return first["file_name"] if first else None

    def withdraw(self, files: list[str]) -> None:
        """Leave staging, star and reports as if ``files`` had never arrived.

        What remains keeps its ids.  Attributes of a remaining dimension row are
        chosen anew from the remaining records.  Files that are unknown, rejected
        or withdrawn before change nothing.
        """
        others = ~F.col("file_name").isin(files)
        staged, report = self.staging().filter(others), self.file_report().filter(others)

        def write_staging(folder: str) -> None:
            report.write.parquet(f"{folder}/file_report")
            staged.write.parquet(f"{folder}/raw_data")

        self._publish("staging", "withdrawal", write_staging, lambda folder: [])
        remaining, star = self.staging(), self.star()

        def write_star(folder: str) -> None:
            for name, dim in DIMENSIONS.items():
                known = [dim.natural] if dim.by_email else dim.attrs
                ids = star[name].select(dim.key, *[F.col(c).alias(f"known_{c}") for c in known])
                same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in known])
                members = dimension_members(remaining, dim).join(ids, same)
                conform_star_table(members, name).write.parquet(f"{folder}/{name}")
            star["fact_sales"].filter(others).write.parquet(f"{folder}/fact_sales")

        def check(folder: str) -> list[str]:
            return check_star(remaining, {t: self.spark.read.parquet(f"{folder}/{t}") for t in star})

        self._publish("star", self.folder("staging"), write_star, check)
        self.publish_reports()


def customers_with_sales(star: dict[str, DataFrame]) -> DataFrame:
    """The customer dimension with each customer's number of facts and their revenue."""
    totals = star["fact_sales"].groupBy("customer_id").agg(F.count("*").alias("sales"), F.sum("total_price").cast("double").alias("revenue"))
    return star["dim_customer"].join(totals, "customer_id", "left").fillna(0, ["sales"])


# ---------------------------------------------------------------- expired customers


def without_expired_customers(staging: DataFrame, days: int = 730) -> DataFrame:
    """Staging rows, those of expired customers with NULL in all columns on the customer.

    A customer expires whose last sale is more than ``days`` before the last sale of
    all.  Spellings of one mailbox are one customer; a record without a mailbox is a
    customer of its own.  Customers without any dated sale do not expire.
    """
    named = staging.withColumn("_mailbox", mailbox(F.col("customer_email")))
    last = named.groupBy("_mailbox").agg(F.max("sale_date").alias("last"))
    latest = F.lit(last.agg(F.max("last")).first()[0]).cast("date")
    expired = last.dropna().filter(F.datediff(latest, "last") > days).select("_mailbox", F.lit(1).alias("_expired"))
    found = lookup_key(named, expired, [("_mailbox", "_mailbox")], "_expired")
    gone = F.coalesce(
        F.when(F.col("_mailbox").isNull(), F.datediff(latest, "sale_date") > days).otherwise(F.col("_expired").isNotNull()), F.lit(False)
    )
    return found.select(*[F.when(~gone, F.col(c)).alias(c) if c.startswith(CUSTOMER_PREFIX) else F.col(c) for c in staging.columns])


def erase_expired_customers(house: Warehouse, days: int = 730) -> list[str]:
    """Erase the personal data of expired customers from staging, star and reports.

    Their sales stay in every total.  Earlier versions, which still hold the data,
    are deleted if ``house`` wrote them itself.  Returns the folders of all others,
    for their owner to delete.
    """
    before = house.folder("staging")
    erased = without_expired_customers(house.staging(), days)

    def write(folder: str) -> None:
        erased.write.parquet(f"{folder}/raw_data")
        if path_exists(house.spark, f"{before}/file_report"):
            house.file_report().write.parquet(f"{folder}/file_report")

    house._publish("staging", "erasure", write, lambda folder: [])
    house.build_star()
    house.publish_reports()
    current = {house.folder(stage) for stage in STAGES}
    old = [f for stage in STAGES for f in house.stores[stage].folders() if f not in current and path_exists(house.spark, f)]
    for folder in old:
        if folder in house.made:
            remove_made(house.spark, folder)
    return [folder for folder in old if folder not in house.made]
