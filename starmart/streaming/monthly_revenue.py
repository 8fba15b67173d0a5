"""Monthly revenue and average units per sale, kept current while sale records stream in.

The running totals per (year, month) live in Spark's state store: a streaming
aggregation in update mode emits, per micro-batch, only the months whose
totals changed.  Those updates are logged under their batch number, and the
current figures are the latest update of each month.  The state holds one row
per calendar month, so it stays small however much data streams through; the
checkpoint keeps both the state and the files already read, so a restart
neither loses nor double-counts a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.expressions import date_month, date_year, money
from starmart.schemas import RAW_SCHEMA
from starmart.streaming.batch_log import BatchLog
from starmart.streaming.runner import landing_stream, run_available

UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("revenue", T.DecimalType(20, 2)),
        T.StructField("units", T.LongType()),
        T.StructField("units_counted", T.LongType()),
        T.StructField("records", T.LongType()),
    ]
)


def monthly_totals(records: DataFrame) -> DataFrame:
    """Running totals per calendar month of sale_date (undated records form the NULL month)."""
    return records.groupBy(
        date_year("sale_date").alias("year"), date_month("sale_date").alias("month")
    ).agg(
        F.sum("sale_total_price").cast("decimal(20,2)").alias("revenue"),
        F.sum(F.col("sale_quantity").cast("long")).alias("units"),
        F.count("sale_quantity").alias("units_counted"),
        F.count(F.lit(1)).alias("records"),
    )


def current_months(updates: DataFrame) -> DataFrame:
    """Each month's latest update, as revenue (double) and average units per sale."""
    latest = updates.groupBy("year", "month").agg(
        F.max_by(F.struct("revenue", "units", "units_counted"), "batch").alias("t")
    )
    return latest.select(
        "year",
        "month",
        money("t.revenue").alias("monthly_revenue"),
        (F.col("t.units").cast("double") / F.col("t.units_counted")).alias("avg_order_size"),
    )


class MonthlyRevenueStream:
    """The stream from ``landing`` (parquet sale records) with its checkpoint and update log under ``root``."""

    def __init__(self, spark: SparkSession, landing: str, root: str, max_files_per_batch: int | None = None):
        self.spark = spark
        self.landing = landing
        self.root = root.rstrip("/")
        self.max_files = max_files_per_batch
        self.log = BatchLog(f"{self.root}/updates", UPDATE_SCHEMA)

    def run(self, timeout_sec: float | None = None) -> None:
        """Fold every landed file into the running totals."""
        records = landing_stream(self.spark, self.landing, RAW_SCHEMA, self.max_files)
        run_available(
            monthly_totals(records),
            f"{self.root}/checkpoint",
            self.log.write,
            output_mode="update",
            timeout_sec=timeout_sec,
        )

    def updates(self) -> DataFrame:
        """Every emitted update: the months a batch changed, with their totals after it."""
        return self.log.read(self.spark)

    def result(self) -> DataFrame:
        """Current revenue and average units per sale of every month with records."""
        return current_months(self.updates())

    def compact(self) -> int | None:
        """Snapshot each month's latest totals so later reads skip the older updates."""
        return self.log.compact(self.spark, latest_updates)


def latest_updates(updates: DataFrame) -> DataFrame:
    """Each month's latest update row, in the update log's columns."""
    latest = updates.groupBy("year", "month").agg(
        F.max_by(F.struct(*[c for c in UPDATE_SCHEMA.fieldNames() if c not in ("year", "month")]), "batch").alias("t")
    )
    return latest.select("year", "month", "t.*")
