"""The reports as keyed JSON documents, the form that document and key-value stores take."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import REPORT_KEYS, REPORT_TABLES
from starmart.sources.versioned import VersionedTables


def record_key(columns: list[str]) -> Column:
    r"""The values joined by ``|``, which no two different lists of values share.

    ``\`` and ``|`` within a value get a ``\`` before them; NULL is ``\N``.
    """
    escaped = [F.regexp_replace(F.col(c).cast("string"), r"([\\|])", r"\\$1") for c in columns]
    return F.concat_ws("|", *[F.coalesce(value, F.lit(r"\N")) for value in escaped])


def as_documents(report: DataFrame, table: str) -> DataFrame:
    """One JSON object per row, NULL fields included, with its key."""
    document = F.to_json(F.struct(*report.columns), {"ignoreNullFields": "false"})
    return report.select(record_key(REPORT_KEYS[table]).alias("record_key"), document.alias("document"))


def export_documents(reports: dict[str, DataFrame], root: str) -> DataFrame:
    """Write a set of documents per report under ``root``; together they replace those of an earlier export."""
    spark: SparkSession = next(iter(reports.values())).sparkSession
    store = VersionedTables(spark, root)
    version, folder = store.new_folder()
    for table in REPORT_TABLES:
        as_documents(reports[table], table).write.parquet(f"{folder}/{table}")
    store.commit(version, folder, "reports")
    written = store.read(REPORT_TABLES)
    return reduce(
        DataFrame.unionByName, [written[t].select(F.lit(t).alias("table_name"), "record_key", "document") for t in REPORT_TABLES]
    )
