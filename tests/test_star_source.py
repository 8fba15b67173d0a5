"""The stored star follows its source table, and reports are stored in order."""

import os
import shutil

import pytest

from starmart import jobs


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_replaced_table_gives_a_new_star(spark, small_dir, scratch, scheme):
    rows = spark.read.parquet(f"{small_dir}/raw_data.parquet")
    table = f"{scratch}/raw_data.parquet"
    shutil.copy(f"{small_dir}/raw_data.parquet", table)
    source = f"{scheme}{scratch}"
    assert jobs.fact_sales(spark, source).count() == rows.count()
    os.remove(table)
    rows.limit(50).write.parquet(table)
    assert jobs.fact_sales(spark, source).count() == 50
    rows.limit(20).write.mode("append").parquet(table)
    assert jobs.fact_sales(spark, source).count() == 70


def test_reports_are_read_from_sorted_storage(spark, small_dir):
    report = jobs.report_yearly_revenue(spark, small_dir)
    assert report.inputFiles()
    years = [r.year for r in report.collect()]
    assert years == sorted(years, key=lambda y: (y is not None, y))
