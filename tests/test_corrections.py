"""Withdrawn files and erased customers against warehouses filled without them."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import normalise
from starmart.plans.corrections import DeliveryWarehouse, customers_with_sales, erase_expired_customers, without_expired_customers
from starmart.plans.warehouse import Warehouse
from starmart.schemas import RAW_NAMES
from starmart.sources.tables import read_raw, read_table


def rows(df, *drop):
    return normalise(map(tuple, df.drop(*drop).collect()))


def test_withdrawn_file_leaves_no_trace_and_ids_stay(spark, odd_dir, scratch):
    lines = read_table(spark, odd_dir, "csv_lines")
    house = DeliveryWarehouse(spark, f"{scratch}/corrected")
    house.run(lines)
    before, name = house.star(), house.earliest_file()
    house.withdraw([name])
    house.withdraw([name, "never delivered"])
    fresh = DeliveryWarehouse(spark, f"{scratch}/fresh")
    fresh.run(lines.filter(F.col("file_name") != name))
    assert house.star()["fact_sales"].count() < before["fact_sales"].count()
    assert rows(house.staging()) == rows(fresh.staging())
    for table in ("dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier"):
        key = table.replace("dim_", "") + "_id"
        assert rows(house.star()[table], key) == rows(fresh.star()[table], key)
    ids = {r.email: r.customer_id for r in before["dim_customer"].collect()}
    assert all(ids[r.email] == r.customer_id for r in house.star()["dim_customer"].collect())
    old = {tuple(r) for r in before["fact_sales"].collect()}
    assert {tuple(r) for r in house.star()["fact_sales"].collect()} <= old
    assert rows(customers_with_sales(house.star()), "customer_id") == rows(customers_with_sales(fresh.star()), "customer_id")
    for table in ("report_time_sales", "report_city_revenue", "report_country_customers"):
        assert rows(house.reports()[table]) == rows(fresh.reports()[table])


def test_only_customers_long_gone_are_erased(spark):
    # Made-up customers: (id, email, day of sale, whether the record keeps its customer).
    sales = [
        (1, "a@x", "2020-01-01", False),
        (2, " A@X", None, False),
        (3, "b@x", "2020-01-01", True),
        (4, "B@x", "2022-01-01", True),
        (5, None, "2020-01-01", False),
        (6, None, None, True),
        (7, " ", "2021-12-31", True),
        (8, "c@x", "2021-12-31", True),
        (9, "d@x", "2021-12-30", False),
        (10, "e@x", "2023-12-31", True),
        (11, "f@x", None, True),
    ]
    table = spark.createDataFrame([s[:3] for s in sales], "id int, customer_email string, sale_date string")
    staging = table.select("id", "customer_email", F.col("sale_date").cast("date"), F.lit("Ann").alias("customer_first_name"))
    once = without_expired_customers(staging)
    want = {i: (email if kept else None, "Ann" if kept else None) for i, email, _, kept in sales}
    assert {r.id: (r.customer_email, r.customer_first_name) for r in once.collect()} == want
    assert rows(without_expired_customers(once)) == rows(once)
    assert without_expired_customers(staging.limit(0)).count() == 0


def test_erasure_leaves_no_earlier_version_and_keeps_totals(spark, odd_dir, scratch):
    house = Warehouse(spark, scratch)
    house.copy_staging(read_raw(spark, odd_dir))
    house.run(stages=("star", "reports"))
    old, stores = house.folder("staging"), rows(house.reports()["report_city_revenue"])
    assert erase_expired_customers(house) == []
    assert house.staging().columns == RAW_NAMES
    assert rows(house.reports()["report_city_revenue"]) == stores
    jvm = spark.sparkContext._jvm
    assert not jvm.java.io.File(old).exists()
    emails = {r[0] for r in house.staging().select("customer_email").distinct().collect()}
    assert {r.email for r in house.star()["dim_customer"].collect()} == emails
    assert erase_expired_customers(Warehouse(spark, scratch)) != []  # written by another run: left to its owner
