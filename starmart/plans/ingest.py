"""From delivered CSV files to the typed staging table, one file whole or not at all.

Every record is split into fields and every field is checked against the
staging column it maps to (by position):

* integers must parse as 32-bit integers;
* decimals must parse, are rounded half-up to their scale and must then fit
  their precision;
* dates are ``M/D/YYYY`` or ``YYYY-MM-DD`` and must exist;
* strings must not exceed their column's length limit.

A record that goes on for more lines than ``csv_text.RECORD_LINES``, as after a
stray quote, fails without a look at its fields.

NULL (unquoted empty) and empty (quoted empty) values never fail; in a typed
column both become NULL.  A record with other than 47 fields fails as a whole.
A file with any failing record contributes no rows; the others load.  All
checks are column expressions, so validation runs inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.schemas import RAW_COLUMNS
from starmart.sources.csv_text import csv_records, field_value, file_list, files_fit_one_chunk, split_fields
from starmart.sources.versioned import VersionedTable

N_FIELDS = len(RAW_COLUMNS)

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

REASONS = ("field_count", "not_integer", "not_decimal", "decimal_overflow", "not_date", "too_long")


def _blank(v: Column) -> Column:
    return v.isNull() | (v == "")


def _decimal_parts(type_name: str) -> tuple[int, int]:
    p, s = type_name[len("decimal(") : -1].split(",")
    return int(p), int(s)


def _as_date(v: Column) -> Column:
    iso = F.when(
        v.rlike(US_DATE),
        F.concat_ws(
            "-",
            F.regexp_extract(v, US_DATE, 3),
            F.lpad(F.regexp_extract(v, US_DATE, 1), 2, "0"),
            F.lpad(F.regexp_extract(v, US_DATE, 2), 2, "0"),
        ),
    ).when(v.rlike(ISO_DATE), v)
    return F.try_to_date(iso, "yyyy-MM-dd")


def _as_decimal(v: Column, type_name: str) -> Column:
    """The value rounded half-up to the column's scale, or NULL if it cannot fit."""
    p, s = _decimal_parts(type_name)
    rounded = F.round(v.try_cast("decimal(38,28)"), s)
    fits = F.abs(rounded) < F.lit(10 ** (p - s))
    return F.when(fits, rounded.cast(f"decimal({p},{s})"))


def typed_value(v: Column, type_name: str) -> Column:
    """The staging value of a raw field value, NULL where blank."""
    if type_name == "string":
        return v
    if type_name == "int":
        return F.when(~_blank(v), v.try_cast("int"))
    if type_name == "date":
        return F.when(~_blank(v), _as_date(v))
    return F.when(~_blank(v), _as_decimal(v, type_name))


def failure_reason(v: Column, type_name: str, limit: int | None) -> Column:
    """Why a raw field value breaks its column's rule, or NULL when it passes."""
    if type_name == "string":
        if limit is None:
            return F.lit(None).cast("string")
        return F.when(F.length(v) > limit, F.lit("too_long"))
    present = ~_blank(v)
    if type_name == "int":
        return F.when(present & ~(v.rlike(INTEGER) & v.try_cast("int").isNotNull()), F.lit("not_integer"))
    if type_name == "date":
        return F.when(present & _as_date(v).isNull(), F.lit("not_date"))
    return F.when(present & ~v.rlike(DECIMAL), F.lit("not_decimal")).when(
        present & _as_decimal(v, type_name).isNull(), F.lit("decimal_overflow")
    )


def _column_checks() -> Column:
    """The declared columns as an array of (column_name, type, limit), in table order."""
    return F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(t).alias("type"),
                F.lit(limit).cast("int").alias("limit"),
            )
            for c, t, limit in RAW_COLUMNS
        ]
    )


def _reason_for(v: Column, spec: Column) -> Column:
    """Why value ``v`` breaks the column ``spec`` describes, or NULL when it passes."""
    reason = F.when(
        (spec["type"] == "string") & (F.length(v) > spec["limit"]), F.lit("too_long")
    )
    for type_name in sorted({t for _, t, _ in RAW_COLUMNS if t != "string"}):
        reason = reason.when(spec["type"] == type_name, failure_reason(v, type_name, None))
    return reason


def checked_records(lines: DataFrame, small_files: bool | None = None) -> DataFrame:
    """Every data record with its raw fields, field count and per-column failures.

    Columns: file_name, received_at, line_no, last_line, text, n_fields, v (47 values or
    NULL when the count is wrong), failures (array of (column_name, reason) in
    column order), bad.

    The checks walk the field array once with ``zip_with``: the split fields
    appear once in the expression, so when a filter on ``bad`` is pushed below
    this projection the split is not repeated per column.  ``small_files``
    passes ``files_fit_one_chunk(lines)`` when it is already known.
    """
    recs = csv_records(lines, single_chunk=small_files).where(~F.col("is_header"))
    tokens = split_fields(F.col("text"))
    with_fields = recs.select(
        "file_name",
        "received_at",
        "line_no",
        "last_line",
        "text",
        F.coalesce(F.size(tokens), F.lit(0)).alias("n_fields"),
        F.when(F.size(tokens) == N_FIELDS, F.transform(tokens, field_value)).alias("v"),
    )
    checks = F.zip_with(
        F.col("v"),
        _column_checks(),
        lambda v, spec: F.when(
            _reason_for(v, spec).isNotNull(),
            F.struct(spec["column_name"].alias("column_name"), _reason_for(v, spec).alias("reason")),
        ),
    )
    failures = F.when(
        F.col("v").isNotNull(), F.filter(checks, lambda x: x.isNotNull())
    ).otherwise(F.array().cast("array<struct<column_name:string,reason:string>>"))
    return with_fields.withColumn("failures", failures).withColumn(
        "bad", (F.col("n_fields") != N_FIELDS) | (F.size("failures") > 0)
    )


def typed_rows(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 47 staging columns of checked records, in the staging table's order and types.

    ``keep`` names record columns (such as ``received_at``) carried after them.
    """
    return checked.select(
        *[typed_value(F.col("v")[i], t).cast(t).alias(c) for i, (c, t, _) in enumerate(RAW_COLUMNS)],
        *keep,
    )


def loadable_records(checked: DataFrame, small_files: bool = False) -> DataFrame:
    """Records of files without a single bad record.

    By default the verdict is one row per file (an aggregate with map-side
    combine) joined back on the file name, so no task has to hold a whole
    file.  With ``small_files`` (every file known to be small) the verdict is a
    window over each file's records instead, which needs no second pass.
    """
    if small_files:
        per_file = Window.partitionBy("file_name")
        return checked.withColumn("_file_bad", F.max(F.col("bad").cast("int")).over(per_file)).where(
            F.col("_file_bad") == 0
        ).drop("_file_bad")
    bad_files = checked.where("bad").select("file_name").distinct()
    return checked.join(bad_files, "file_name", "left_anti")


def staging_rows(lines: DataFrame) -> DataFrame:
    """What a load of ``lines`` puts into the staging table."""
    small = files_fit_one_chunk(lines)
    return typed_rows(loadable_records(checked_records(lines, small), small_files=small))


def file_report(lines: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Per delivered file: arrival time, data records, bad records and whether it loads.

    ``checked`` may pass ``checked_records(lines)`` already computed, to parse once.
    """
    checked = checked_records(lines) if checked is None else checked
    counts = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("bad").cast("long")).alias("bad_records")
    )
    return (
        file_list(lines)
        .join(counts, "file_name", "left")
        .select(
            "file_name",
            "received_at",
            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
            F.coalesce("bad_records", F.lit(0)).cast("long").alias("bad_records"),
        )
        .withColumn("loaded", F.col("bad_records") == 0)
    )


def first_failure() -> list[Column]:
    """The column and the reason of a bad record's first failure."""
    counted, first = F.col("n_fields") == N_FIELDS, F.get("failures", F.lit(0))
    return [
        F.when(counted, first["column_name"]).alias("column_name"),
        F.when(counted, first["reason"]).otherwise(F.lit("field_count")).alias("reason"),
    ]


def quarantine(lines: DataFrame) -> DataFrame:
    """One row per bad record: where it sits, the first reason it fails and its raw text."""
    bad = checked_records(lines).where("bad")
    return bad.select("file_name", "line_no", *first_failure(), F.col("text").alias("raw_text"))


def line_positions(lines: DataFrame) -> DataFrame:
    """First and last line of every data record, and whether it is malformed."""
    return checked_records(lines).select("file_name", F.col("line_no").alias("first_line"), "last_line", F.col("bad").alias("malformed"))


def type_violations(lines: DataFrame) -> DataFrame:
    """Failing values per (column, reason), over records with the right field count."""
    failures = checked_records(lines).where(F.col("n_fields") == N_FIELDS).select(
        F.explode("failures").alias("f")
    )
    return failures.groupBy(
        F.col("f.column_name").alias("column_name"), F.col("f.reason").alias("reason")
    ).agg(F.count(F.lit(1)).alias("violations"))


def rows_to_load(lines: DataFrame, report: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staging rows of the files that ``report``, a stored ``file_report`` of ``lines``, lets load."""
    rejected = report.where(~F.col("loaded")).select("file_name")
    return typed_rows(checked_records(lines).join(rejected, "file_name", "left_anti"), keep)


def load_staging(lines: DataFrame, staging_root: str) -> tuple[DataFrame, DataFrame]:
    """Replace the staging table under ``staging_root`` with a load of ``lines``.

    Validation happens before anything changes: the per-file report is stored
    first, under ``file_report``, then the new contents are written as a fresh
    version and committed only when complete.  So a failed load leaves the
    table unchanged and a rerun gives the same table.  Returns the staging
    table and the report as stored (rejected files have ``loaded`` false).
    """
    spark = lines.sparkSession
    reports = VersionedTable(spark, f"{staging_root}/file_report")
    reports.replace(file_report(lines))
    table = VersionedTable(spark, staging_root)
    table.replace(rows_to_load(lines, reports.read()))
    return table.read(), reports.read()


__all__ = [
    "REASONS",
    "checked_records",
    "file_report",
    "load_staging",
    "quarantine",
    "rows_to_load",
    "staging_rows",
    "type_violations",
    "typed_rows",
]
