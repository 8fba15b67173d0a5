"""Publishing the twelve reports: typed for the report store, checked, stored sorted.

The report store declares every column non-nullable, some columns unsigned
(ids, counts, year, month) and each report's storage sort key.  Reports stay
nullable in DataFrames and Parquet; a write to a store that cannot take NULLs
or negative numbers goes through ``prepare_for_store``, which refuses while
violations remain unless fill values are given.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans import reports as R
from starmart.schemas import REPORT_DDL, REPORT_SORT_KEYS, REPORT_TABLES, REPORT_UNSIGNED, schema_of
from starmart.sources.versioned import VersionedTables

Star = dict[str, DataFrame]

REPORT_BUILDERS: dict[str, Callable[[Star], DataFrame]] = {
    "report_product_sales": R.report_product_sales,
    "report_category_revenue": R.report_category_revenue,
    "report_customer_sales": R.report_customer_sales,
    "report_country_customers": R.report_country_customers,
    "report_time_sales": R.report_time_sales,
    "report_yearly_revenue": R.report_yearly_revenue,
    "report_store_sales": R.report_store_sales,
    "report_city_revenue": R.report_city_revenue,
    "report_country_store_revenue": R.report_country_store_revenue,
    "report_supplier_sales": R.report_supplier_sales,
    "report_supplier_country_revenue": R.report_supplier_country_revenue,
    "report_product_quality": R.report_product_quality,
}


def build_reports(star: Star) -> dict[str, DataFrame]:
    return {name: REPORT_BUILDERS[name](star) for name in REPORT_TABLES}


def conform_report(df: DataFrame, table: str) -> DataFrame:
    """Cast a report to the store's declared column types, in declared order."""
    declared = schema_of(REPORT_DDL[table])
    missing = [f.name for f in declared.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks declared columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def check_sink_schema(df: DataFrame, table: str) -> None:
    """Refuse a report whose columns or types differ from the store's declaration."""
    declared = [(f.name, f.dataType) for f in schema_of(REPORT_DDL[table]).fields]
    actual = [(f.name, f.dataType) for f in df.schema.fields]
    if declared != actual:
        raise TypeError(f"{table}: columns {actual} do not match the report store's {declared}")


# ------------------------------------------------------------------ values the store cannot take


def type_violations_of(df: DataFrame, table: str) -> DataFrame:
    """Per column of one report with a violation: NULL values and negatives in unsigned columns.

    One aggregate pass; the per-column counts of that single row are laid out
    as rows with ``stack`` and rows without violations are dropped.
    """
    cols = df.columns
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"n{i}"))
        negative = (F.col(c) < 0).cast("long") if c in REPORT_UNSIGNED else F.lit(0).cast("long")
        aggs.append(F.sum(negative).alias(f"g{i}"))
    entries = ", ".join(f"'{c}', n{i}, g{i}" for i, c in enumerate(cols))
    return (
        df.agg(*aggs)
        .selectExpr(f"stack({len(cols)}, {entries}) AS (column_name, null_values, negative_values)")
        .select(
            F.lit(table).alias("table_name"),
            "column_name",
            F.coalesce("null_values", F.lit(0)).cast("long").alias("null_values"),
            F.coalesce("negative_values", F.lit(0)).cast("long").alias("negative_values"),
        )
        .where((F.col("null_values") > 0) | (F.col("negative_values") > 0))
    )


def type_violations(reports: dict[str, DataFrame]) -> DataFrame:
    """``type_violations_of`` over all twelve reports."""
    return reduce(
        lambda a, b: a.unionByName(b), [type_violations_of(reports[t], t) for t in REPORT_TABLES]
    )


def prepare_for_store(df: DataFrame, table: str, fill: dict[str, object] | None = None) -> DataFrame:
    """The report typed for a non-nullable store, or an error while it holds values the store refuses.

    ``fill`` maps columns to values that replace their NULLs.  Negative values
    in unsigned columns cannot be filled and always refuse the write.
    """
    typed = conform_report(df, table)
    if fill:
        typed = typed.fillna({c: v for c, v in fill.items() if c in typed.columns})
    found = type_violations_of(typed, table).collect()
    if found:
        detail = ", ".join(
            f"{r['column_name']}: {r['null_values']} NULL, {r['negative_values']} negative" for r in found
        )
        raise ValueError(f"{table} holds values the report store cannot take ({detail})")
    return typed


# ------------------------------------------------------------------ storage order


def sort_columns(table: str) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in REPORT_SORT_KEYS[table]]


def write_sorted(df: DataFrame, folder: str, table: str) -> None:
    """Store a report in ascending order of its sort key (NULLs first).

    A global sort range-partitions the rows, so part files follow each other in
    key order and each is sorted inside; no single task holds the report.
    """
    df.orderBy(*sort_columns(table)).write.mode("overwrite").parquet(folder)


def _lex_not_greater(prev: list[Column], cur: list[Column]) -> Column:
    """prev <= cur lexicographically, NULL before any value."""
    result = F.lit(True)
    for p, c in reversed(list(zip(prev, cur))):
        lt = (p.isNull() & c.isNotNull()) | (p.isNotNull() & c.isNotNull() & (p < c))
        result = lt | (p.eqNullSafe(c) & result)
    return result


def storage_order_check(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One row: rows stored and whether they never decrease in storage order.

    Storage order is part file by name, then row position inside the file.
    Rows are compared with their predecessor inside each file; files are
    compared by their last and first keys.  Only one row per file reaches the
    final single-partition window.
    """
    keys = REPORT_SORT_KEYS[table]
    stored = spark.read.parquet(folder).select(
        *keys,
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    in_file = Window.partitionBy("_file").orderBy("_row")
    lagged = stored.select(
        "_file",
        "_row",
        *keys,
        *[F.lag(k).over(in_file).alias(f"_p_{k}") for k in keys],
    )
    # A NULL predecessor (none, or a NULL key) never breaks NULLs-first order.
    within = lagged.select(
        "_file",
        "_row",
        F.struct(*[F.col(k).alias(k) for k in keys]).alias("_key"),
        _lex_not_greater([F.col(f"_p_{k}") for k in keys], [F.col(k) for k in keys]).alias("_ok"),
    )
    per_file = within.groupBy("_file").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("_ok").alias("_inner_ok"),
        F.min_by("_key", "_row").alias("_first"),
        F.max_by("_key", "_row").alias("_last"),
    )
    across = Window.orderBy("_file")
    checked = per_file.select(
        "_rows",
        "_inner_ok",
        "_first",
        F.lag("_last").over(across).alias("_prev_last"),
    ).select(
        "_rows",
        (
            F.col("_inner_ok")
            & (
                F.col("_prev_last").isNull()
                | _lex_not_greater(
                    [F.col(f"_prev_last.{k}") for k in keys], [F.col(f"_first.{k}") for k in keys]
                )
            )
        ).alias("_ok"),
    )
    return checked.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.min("_ok"), F.lit(True)).alias("sorted"),
    )


# ------------------------------------------------------------------ publishing to a store without NULLs


#: What replaces NULLs in columns of text and of numbers.
FILL = {"string": "", "number": 0}


def _publish_report(report: DataFrame, table: str, folder: str, fill: dict[str, object]) -> tuple[str, int, int, int, int]:
    spark = report.sparkSession
    typed = conform_report(report, table)
    negative = [F.when(F.col(c) < 0, F.lit(c)) for c in typed.columns if c in REPORT_UNSIGNED]
    typed.withColumn("refused_column", F.coalesce(*negative, F.lit(None).cast("string"))).write.parquet(f"{folder}/built/{table}")
    built = spark.read.parquet(f"{folder}/built/{table}")
    kind = {c: "string" if t == "string" else "number" for c, t in typed.dtypes}
    values = {c: fill.get(c, fill[kind[c]]) for c in typed.columns}

    nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in typed.columns])
    row = built.agg(
        F.count(F.lit(1)).alias("built"),
        F.count("refused_column").alias("held_back"),
        F.coalesce(F.sum(F.when(F.col("refused_column").isNull(), nulls)), F.lit(0)).alias("filled"),
    ).first()
    built.where("refused_column is not null").write.parquet(f"{folder}/held_back/{table}")
    accepted = built.where("refused_column is null").drop("refused_column")
    write_sorted(prepare_for_store(accepted, table, {c: v for c, v in values.items() if v is not None}), f"{folder}/{table}", table)
    return table, row["built"], row["built"] - row["held_back"], row["held_back"], row["filled"]


def publish_to_store(reports: dict[str, DataFrame], root: str, fill: dict[str, object] | None = None) -> DataFrame:
    """Publish the twelve reports under ``root`` without NULLs and without negative unsigned values.

    Rows with a negative value in an unsigned column are held back: they are
    stored under ``held_back`` with the name of that column.  In other rows each
    NULL takes its fill value: ``fill`` maps column names, or "string" and
    "number" for all others, to values; by default those of ``FILL``.  None
    means no value, and a NULL there refuses the whole publication.  All
    reports become visible together.  Returns for each report the rows built,
    published and held back, and the values filled.
    """
    spark = next(iter(reports.values())).sparkSession
    store = VersionedTables(spark, root)
    version, folder = store.new_folder()
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(lambda t: _publish_report(reports[t], t, folder, FILL | (fill or {})), REPORT_TABLES))
    store.commit(version, folder, "reports")
    return spark.createDataFrame(
        counts, "table_name string, rows_built long, rows_published long, rows_held_back long, values_filled long"
    )
