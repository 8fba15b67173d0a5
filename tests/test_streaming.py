"""Streaming jobs: results equal a batch computation, restarts lose and repeat nothing."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F
from starmart.schemas import RAW_NAMES
from starmart.sources.tables import read_raw
from starmart.streaming.monthly_revenue import MonthlyRevenueStream
from starmart.streaming.star_refresh import StarRefreshStream

LINE_COLUMNS = ["file_name", "line_no", "line", "received_at"]


def _forget_last_batch(checkpoint: str) -> None:
    """Act as if the job stopped after its last batch's output but before Spark recorded it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _same_bag(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land_lines(lines, landing: str, parts: int) -> None:
    arrival = lines.groupBy("file_name").agg(F.min("received_at").alias("_arrival"))
    lines.join(arrival, "file_name").repartitionByRange(parts, "_arrival", "file_name").drop(
        "_arrival"
    ).write.mode("append").parquet(landing)


def test_monthly_revenue_survives_restarts(spark, odd_dir, scratch):
    raw = read_raw(spark, odd_dir)
    first, second = raw.randomSplit([0.5, 0.5], seed=11)
    landing = f"{scratch}/landing"
    first.repartition(2).write.mode("append").parquet(landing)
    job = MonthlyRevenueStream(spark, landing, f"{scratch}/job", max_files_per_batch=1)
    job.run(timeout_sec=600)
    # A snapshot of the totals so far; later reads combine it with newer updates.
    assert job.compact() is not None
    second.repartition(2).write.mode("append").parquet(landing)
    job.run(timeout_sec=600)
    expected = raw.groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).agg(
        F.sum("sale_total_price").cast("double").alias("monthly_revenue"),
        F.avg(F.col("sale_quantity").cast("double")).alias("avg_order_size"),
    )
    got = job.result()
    assert job.updates().select("batch").distinct().count() >= 3

    def rows(df):
        return {
            (r["year"], r["month"]): (r["monthly_revenue"], r["avg_order_size"]) for r in df.collect()
        }

    exp = rows(expected)
    assert set(rows(got)) == set(exp)
    for k, (rev, avg) in rows(got).items():
        erev, eavg = exp[k]
        assert (rev is None and erev is None) or abs(rev - erev) < 1e-6
        assert (avg is None and eavg is None) or abs(avg - eavg) < 1e-9
    # A batch replayed after a stop is counted once.
    _forget_last_batch(f"{scratch}/job/checkpoint")
    job.run(timeout_sec=600)
    assert rows(job.result()) == rows(got)


def _record(**values) -> str:
    return ",".join(str(values.get(c, "")) for c in RAW_NAMES)


def test_star_refresh_grows_star_once_per_record(spark, odd_dir, scratch):
    raw = read_raw(spark, odd_dir)
    delta = read_raw(spark, odd_dir, "raw_data_delta")
    landing = f"{scratch}/landing"
    raw.repartition(2).write.mode("append").parquet(landing)
    delta.repartition(1).write.mode("append").parquet(landing)
    job = StarRefreshStream(spark, landing, f"{scratch}/job", max_files_per_batch=1)
    job.run(timeout_sec=900)
    both = raw.unionByName(delta)
    expected = {
        "dim_customer": both.select("customer_email").distinct().count(),
        "dim_seller": both.select("seller_email").distinct().count(),
        "dim_product": both.select(
            "product_name", "product_category", "product_price", "product_quantity",
            "product_rating", "product_description",
        ).distinct().count(),
        "dim_store": both.select("store_email").distinct().count(),
        "dim_supplier": both.select("supplier_email").distinct().count(),
        "fact_sales": both.count(),
    }
    counts = {r["table_name"]: r["row_count"] for r in job.counts().collect()}
    assert counts == expected
    facts = job.tables()["fact_sales"]
    assert facts.select("fact_id").distinct().count() == expected["fact_sales"]
    for name, key in [("dim_customer", "customer_id"), ("dim_product", "product_id")]:
        dim = job.tables()[name]
        assert dim.select(key).distinct().count() == dim.count()
    # A batch replayed after a stop adds nothing.
    _forget_last_batch(f"{scratch}/job/checkpoint")
    job.run(timeout_sec=900)
    assert {r["table_name"]: r["row_count"] for r in job.counts().collect()} == expected
