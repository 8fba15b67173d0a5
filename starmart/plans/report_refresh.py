"""Keeping the stored reports up to date as batches are merged into the star.

Every report needs the facts only as totals by a foreign key or month, and such
totals add up.  They are stored with the reports, so a refresh reads the facts
that were added since and nothing of the older ones.  Totals and reports are
committed together with the list of fact parts they cover: a refresh that stops
leaves the previous reports, and the next one takes up all parts not yet covered.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import report_store as RS
from starmart.plans.incremental import AppendOnlyStar
from starmart.plans.reports import MONTHS, TOTALS, added_totals, fact_totals, month_totals
from starmart.schemas import REPORT_KEYS, REPORT_TABLES
from starmart.sources.versioned import VersionedTables

CHANGES = "table_name string, row_count long, added long, removed long, changed long"


def changed_rows(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """One row of counts: rows afterwards, and keys added, removed and with another value than before.

    NULL equals NULL, in keys as in values.  Both tables have each key once.
    """
    values = F.struct(*after.columns)
    sides = before.select(*keys, values.alias("old"), F.lit(None).alias("new")).unionByName(
        after.select(*keys, F.lit(None).alias("old"), values.alias("new"))
    )
    pairs = sides.groupBy(*keys).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return pairs.agg(
        F.count_if(new).alias("row_count"),
        F.count_if(new & ~old).alias("added"),
        F.count_if(old & ~new).alias("removed"),
        F.count_if(old & new & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"),
    )


class StoredReports:
    """The twelve reports of a growing star, with the totals they are built from, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, star: AppendOnlyStar):
        self.spark, self.star, self.store = spark, star, VersionedTables(spark, root)

    def reports(self) -> dict[str, DataFrame]:
        return self.store.read(REPORT_TABLES)

    def refresh(self) -> DataFrame:
        """Bring the reports up to date with the star; per report, its rows and what changed.

        Without new facts nothing is written, and nothing has changed.
        """
        last = self.store.last_commit()
        covered = last["source"].split("\n") if last else []
        parts = self.star.parts()
        new = [folder for folder, _ in parts["fact_sales"] if folder not in covered]
        before = self.reports() if last else None
        if before and not new:
            return self._changes(before, before)
        version, folder = self.store.new_folder()
        facts = self.spark.read.parquet(*new)
        held = self.store.read([*TOTALS, MONTHS]) if last else {}

        def total(name: str) -> None:
            totals = month_totals(facts) if name == MONTHS else fact_totals(facts, TOTALS[name])
            if name in held:
                totals = added_totals(held[name], totals)
            totals.write.parquet(f"{folder}/{name}")

        def build(table: str) -> None:
            RS.write_sorted(RS.conform_report(built[table], table), f"{folder}/{table}", table)

        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(total, [*TOTALS, MONTHS]))
            dimensions = {t: self.star.table(t, parts=parts) for t in parts if t != "fact_sales"}
            built = RS.build_reports(
                dimensions | {name: self.spark.read.parquet(f"{folder}/{name}") for name in [*TOTALS, MONTHS]}
            )
            list(pool.map(build, REPORT_TABLES))
        self.store.commit(version, folder, "\n".join([*covered, *new]))
        after = self.reports()
        return self._changes(before or {t: after[t].limit(0) for t in after}, after)

    def _changes(self, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
        with ThreadPoolExecutor(max_workers=4) as pool:
            counts = pool.map(lambda t: (t, *changed_rows(before[t], after[t], REPORT_KEYS[t]).first()), REPORT_TABLES)
            return self.spark.createDataFrame(list(counts), CHANGES)
