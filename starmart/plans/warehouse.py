"""The warehouse run: delivered files -> staging -> star -> reports, restartable by stage.

Each stage reads the committed output of the stage before it, writes its
tables into a fresh version folder, checks them, and only then commits the
version.  A run stopped at any point leaves every stage at its last committed
version, so rerunning (all stages, one stage, or with ``resume=True`` to skip
stages already built from their current input) ends with the same tables as
one uninterrupted run.  Surrogate keys are repeatable, so a rebuilt star holds
the same keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import checks
from starmart.plans import ingest
from starmart.plans import report_store as RS
from starmart.plans.star import write_star
from starmart.schemas import RAW_SCHEMA, REPORT_DDL, REPORT_TABLES, STAR_DDL, STAR_TABLES, schema_of
from starmart.sources.tables import fingerprint
from starmart.sources.versioned import VersionedTables

STAGES = ("staging", "star", "reports")


class StageCheckFailed(RuntimeError):
    """A stage's tables failed the checks that gate their publication."""


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per table, as one lazily evaluated union of counts."""
    return reduce(
        lambda a, b: a.unionByName(b),
        [
            df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ],
    )


def check_star(raw: DataFrame, star: dict[str, DataFrame]) -> list[str]:
    """Problems that stop a star from being published (empty list when it is sound)."""
    problems = []
    for r in checks.primary_key_check(star).collect():
        if r["duplicate_keys"] or r["null_keys"]:
            problems.append(f"{r['table_name']}.{r['key_column']}: {r['duplicate_keys']} repeated, {r['null_keys']} NULL")
    for r in checks.foreign_key_check(star).collect():
        if r["orphan_keys"]:
            problems.append(f"fact_sales.{r['key_column']}: {r['orphan_keys']} keys missing from {r['dimension']}")
    rec = checks.reconciliation(raw, star).first()
    for what in ("rows", "revenue", "units"):
        if rec[f"raw_{what}"] != rec[f"fact_{what}"]:
            problems.append(f"fact {what} {rec[f'fact_{what}']} differ from staging {rec[f'raw_{what}']}")
    return problems


class Warehouse:
    """A warehouse under one root folder: one versioned table set per stage.

    ``lineage`` names columns of the delivered records, such as ``file_name``, that
    staging and the fact carry after their own.
    """

    def __init__(self, spark: SparkSession, root: str, lineage: tuple[str, ...] = ()):
        self.lineage = lineage
        self.made: list[str] = []  # version folders written by this object
        self.spark = spark
        self.root = root.rstrip("/")
        self.stores = {stage: VersionedTables(spark, f"{self.root}/{stage}") for stage in STAGES}

    # -------------------------------------------------------------- reading

    def staging(self) -> DataFrame:
        return self.stores["staging"].read(["raw_data"])["raw_data"]

    def file_report(self) -> DataFrame:
        """The files of the last staging load, with whether each was loaded or rejected."""
        return self.stores["staging"].read(["file_report"])["file_report"]

    def star(self) -> dict[str, DataFrame]:
        return self.stores["star"].read(STAR_TABLES)

    def reports(self) -> dict[str, DataFrame]:
        return self.stores["reports"].read(REPORT_TABLES)

    def folder(self, stage: str) -> str | None:
        """Folder of the stage's committed version, or None before its first commit."""
        last = self.stores[stage].last_commit()
        return last["folder"] if last else None

    def _current(self, stage: str, source: str) -> bool:
        last = self.stores[stage].last_commit()
        return last is not None and last["source"] == source

    def _publish(self, stage: str, source: str, build: Callable[[str], None], check: Callable[[str], list[str]]) -> str:
        store = self.stores[stage]
        version, folder = store.new_folder()
        self.made.append(folder)
        build(folder)
        problems = check(folder)
        if problems:
            raise StageCheckFailed(f"{stage} not published: " + "; ".join(problems))
        store.commit(version, folder, source)
        return folder

    # -------------------------------------------------------------- stages

    def load_staging(self, lines: DataFrame, source: str = "", resume: bool = False) -> None:
        """Parse, check and store the delivered files; each file loads whole or not at all.

        The report of all files, rejected ones included, is stored beside the rows.
        """
        if resume and source and self._current("staging", source):
            return

        def build(folder: str) -> None:
            ingest.file_report(lines).write.parquet(f"{folder}/file_report")
            report = self.spark.read.parquet(f"{folder}/file_report")
            ingest.rows_to_load(lines, report, self.lineage).write.parquet(f"{folder}/raw_data")

        def check(folder: str) -> list[str]:
            stored = self.spark.read.parquet(f"{folder}/raw_data")
            if [(f.name, f.dataType) for f in stored.schema][: len(RAW_SCHEMA)] != [(f.name, f.dataType) for f in RAW_SCHEMA]:
                return ["staging columns differ from the declared 47"]
            return []

        self._publish("staging", source, build, check)

    def copy_staging(self, raw: DataFrame, source: str = "") -> None:
        """Store a copy of an existing staging table."""
        self._publish("staging", source, lambda folder: raw.write.parquet(f"{folder}/raw_data"), lambda folder: [])

    def build_star(self, raw: DataFrame | None = None, source: str | None = None, resume: bool = False) -> None:
        """Store the five dimensions, then the fact, from the committed staging table (or ``raw``)."""
        if raw is None:
            raw = self.staging()
            source = self.folder("staging")
        source = source or ""
        if resume and source and self._current("star", source):
            return

        def check(folder: str) -> list[str]:
            stored = {t: self.spark.read.parquet(f"{folder}/{t}") for t in STAR_TABLES}
            return check_star(raw, stored)

        self._publish("star", source, lambda folder: write_star(raw, folder, self.lineage), check)

    def publish_reports(self, star: dict[str, DataFrame] | None = None, source: str | None = None, resume: bool = False) -> None:
        """Build the twelve reports from the committed star, typed and stored sorted."""
        if star is None:
            star = self.star()
            source = self.folder("star")
        source = source or ""
        if resume and source and self._current("reports", source):
            return
        built = RS.build_reports(star)

        def build(folder: str) -> None:
            for table in REPORT_TABLES:
                typed = RS.conform_report(built[table], table)
                RS.check_sink_schema(typed, table)
                RS.write_sorted(typed, f"{folder}/{table}", table)

        def check(folder: str) -> list[str]:
            problems = []
            for table in REPORT_TABLES:
                try:
                    RS.check_sink_schema(self.spark.read.parquet(f"{folder}/{table}"), table)
                except TypeError as e:
                    problems.append(str(e))
            return problems

        self._publish("reports", source, build, check)

    def run(
        self,
        lines: DataFrame | None = None,
        stages: Iterable[str] = STAGES,
        staging: DataFrame | None = None,
        source: str = "",
        resume: bool = False,
    ) -> DataFrame:
        """Run the chosen stages in order and return the row-count audit of the stored tables.

        ``staging`` supplies an existing staging table instead of the staging
        stage; ``source`` tags the delivered files so ``resume`` can skip a
        staging load already done from them.  A given staging table is known by
        its files; one without files is always built anew.
        """
        stages = [s for s in STAGES if s in set(stages)]
        if "staging" in stages:
            if lines is None:
                raise ValueError("the staging stage needs the delivered lines")
            self.load_staging(lines, source, resume)
        if "star" in stages:
            if staging is not None:
                files = staging.inputFiles()
                content = fingerprint(staging.sparkSession, files) if files else uuid.uuid4().hex
                self.build_star(staging, f"{source} {content}".strip(), resume)
            else:
                self.build_star(resume=resume)
        if "reports" in stages:
            self.publish_reports(resume=resume)
        return self.audit(staging)

    def reset(self) -> None:
        """Replace every stored table by an empty one with its declared columns.

        Each stage is replaced as a whole, reports first, so a reset that stops
        leaves no table half empty; running it again completes it.
        """
        declared = {
            "reports": {t: schema_of(REPORT_DDL[t]) for t in REPORT_TABLES},
            "star": {t: schema_of(STAR_DDL[t]) for t in STAR_TABLES},
            "staging": {"raw_data": RAW_SCHEMA},
        }
        for stage, tables in declared.items():

            def build(folder: str) -> None:
                for name, schema in tables.items():
                    self.spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}")

            self._publish(stage, "reset", build, lambda folder: [])

    def tables(self, staging: DataFrame | None = None) -> dict[str, DataFrame]:
        """Every stored table by name; ``staging`` stands in for the stored staging table."""
        tables: dict[str, DataFrame] = {}
        if staging is not None:
            tables["raw_data"] = staging
        elif self.folder("staging"):
            tables["raw_data"] = self.staging()
        if self.folder("star"):
            tables.update(self.star())
        if self.folder("reports"):
            tables.update(self.reports())
        return tables

    def audit(self, staging: DataFrame | None = None) -> DataFrame:
        """Rows of every stored table: staging, the six star tables and the twelve reports."""
        tables = self.tables(staging)
        if not tables:
            return self.spark.createDataFrame([], "table_name string, row_count bigint")
        return _counts(tables)


# ------------------------------------------------------------------ the report store's laws


def sorted_storage(spark: SparkSession, reports_folder: str) -> DataFrame:
    """Per stored report: its sort key, rows, and whether storage order follows the key."""
    return reduce(
        lambda a, b: a.unionByName(b),
        [
            RS.storage_order_check(spark, f"{reports_folder}/{t}", t).select(
                F.lit(t).alias("table_name"),
                F.lit(",".join(RS.REPORT_SORT_KEYS[t])).alias("sort_key"),
                "row_count",
                "sorted",
            )
            for t in REPORT_TABLES
        ],
    )


def _close(a, b, rel: float = 1e-9):
    """Two double totals agree up to rounding (both NULL counts as agreeing)."""
    return (a.isNull() & b.isNull()) | (
        F.abs(a - b) <= F.lit(rel) * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
    )


def invariants(raw: DataFrame, star: dict[str, DataFrame], reports: dict[str, DataFrame]) -> DataFrame:
    """The warehouse's consistency laws, one row each: (invariant, holds)."""
    rec = checks.reconciliation(raw, star)
    fact_rows = rec.select(F.lit("fact_rows").alias("invariant"), (F.col("raw_rows") == F.col("fact_rows")).alias("holds"))
    fact_revenue = rec.select(
        F.lit("fact_revenue").alias("invariant"), F.col("raw_revenue").eqNullSafe(F.col("fact_revenue")).alias("holds")
    )
    months = reports["report_time_sales"].groupBy("year").agg(
        F.sum("monthly_revenue").alias("m"), F.lit(True).alias("in_months")
    )
    years = reports["report_yearly_revenue"].select(
        F.col("year").alias("y_year"), F.col("yearly_revenue").alias("y"), F.lit(True).alias("in_years")
    )
    # Years match NULL to NULL; a year on one side only breaks the law.
    month_year = (
        months.join(years, months["year"].eqNullSafe(years["y_year"]), "full")
        .agg(
            F.min(
                F.coalesce(F.col("in_months"), F.lit(False))
                & F.coalesce(F.col("in_years"), F.lit(False))
                & _close(F.col("m"), F.col("y"))
            ).alias("h")
        )
        .select(F.lit("month_year").alias("invariant"), F.coalesce("h", F.lit(True)).alias("holds"))
    )
    city = reports["report_city_revenue"].agg(F.sum("city_revenue").alias("c"))
    country = reports["report_country_store_revenue"].agg(F.sum("country_revenue").alias("k"))
    city_country = (
        city.unionByName(country, allowMissingColumns=True)
        .agg(F.max("c").alias("c"), F.max("k").alias("k"))
        .select(F.lit("city_country").alias("invariant"), _close(F.col("c"), F.col("k")).alias("holds"))
    )
    country_customers = (
        reports["report_country_customers"]
        .select(F.col("country_customers_count").alias("r"), F.lit(None).cast("long").alias("d"))
        .unionByName(star["dim_customer"].select(F.lit(None).cast("long").alias("r"), F.lit(1).cast("long").alias("d")))
        .agg(F.coalesce(F.sum("r"), F.lit(0)).alias("r"), F.coalesce(F.sum("d"), F.lit(0)).alias("d"))
        .select(F.lit("country_customers").alias("invariant"), (F.col("r") == F.col("d")).alias("holds"))
    )
    dense = checks.dense_keys(star).agg(F.min("dense").alias("holds")).select(
        F.lit("dense_keys").alias("invariant"), "holds"
    )
    return reduce(
        lambda a, b: a.unionByName(b),
        [fact_rows, fact_revenue, month_year, city_country, country_customers, dense],
    )
