"""The warehouse run: stage by stage, restartable, audited, sorted and typed for its store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import report_store as RS
from starmart.plans import warehouse as W
from starmart.plans.star import star_for
from starmart.schemas import REPORT_TABLES, REPORT_UNSIGNED
from starmart.sources.tables import read_raw, read_table
from starmart.sources.versioned import VersionedTables


def _counts(df) -> dict[str, int]:
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_audit_matches_each_query(spark, odd_dir):
    audit = _counts(jobs.load_audit(spark, odd_dir))
    assert len(audit) == 19
    assert audit["raw_data"] == read_raw(spark, odd_dir).count() == audit["fact_sales"]
    for name in ("dim_customer", "dim_product", "report_product_quality", "report_time_sales"):
        assert audit[name] == getattr(jobs, name)(spark, odd_dir).count(), name
    assert audit["report_product_sales"] <= 10 and audit["report_store_sales"] <= 5


def test_stages_alone_and_restart_give_the_same_tables(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "csv_lines")
    whole = _counts(W.Warehouse(spark, f"{scratch}/whole").run(lines=lines))

    staged = W.Warehouse(spark, f"{scratch}/staged")
    staged.run(lines=lines, stages=["staging"])
    staged.run(stages=["star"])

    # A report stage that stops after writing part of its tables publishes nothing.
    original = RS.write_sorted
    calls = {"n": 0}

    def stop_after_three(df, folder, table):
        calls["n"] += 1
        if calls["n"] > 3:
            raise RuntimeError("stopped")
        original(df, folder, table)

    RS.write_sorted = stop_after_three
    try:
        with pytest.raises(RuntimeError):
            staged.run(stages=["reports"])
    finally:
        RS.write_sorted = original
    assert staged.folder("reports") is None
    resumed = _counts(staged.run(lines=lines, resume=True, source="same files"))
    assert resumed == whole

    star_a = W.Warehouse(spark, f"{scratch}/whole").star()["dim_customer"]
    star_b = staged.star()["dim_customer"]
    assert star_a.exceptAll(star_b).count() == 0 and star_b.exceptAll(star_a).count() == 0


def test_failed_star_check_publishes_nothing(spark, small_dir, scratch):
    house = W.Warehouse(spark, f"{scratch}/bad")
    raw = read_raw(spark, small_dir)
    original = W.check_star
    W.check_star = lambda raw, star: ["planted problem"]
    try:
        with pytest.raises(W.StageCheckFailed):
            house.build_star(raw, source="x")
    finally:
        W.check_star = original
    assert house.folder("star") is None


def test_reports_are_stored_sorted(spark, odd_dir):
    rows = jobs.sorted_report_write(spark, odd_dir).collect()
    assert len(rows) == 12 and all(r["sorted"] for r in rows)


def test_unsorted_storage_is_detected(spark, scratch):
    folder = f"{scratch}/unsorted"
    spark.createDataFrame([(2020, 5, 1.0, 1.0), (2019, 1, 2.0, 1.0)], "year int, month int, monthly_revenue double, avg_order_size double").coalesce(1).write.parquet(folder)
    assert RS.storage_order_check(spark, folder, "report_time_sales").first()["sorted"] is False


def test_type_violations_match_a_direct_count(spark, odd_dir):
    star = star_for(spark, odd_dir)
    reports = RS.build_reports(star)
    found = {(r["table_name"], r["column_name"]): (r["null_values"], r["negative_values"]) for r in jobs.conform_report_types(spark, odd_dir).collect()}
    expected = {}
    for t in REPORT_TABLES:
        pdf = reports[t].toPandas()
        for c in pdf.columns:
            nulls = int(pdf[c].isna().sum())
            neg = int((pdf[c].dropna() < 0).sum()) if c in REPORT_UNSIGNED else 0
            if nulls or neg:
                expected[(t, c)] = (nulls, neg)
    assert found == expected


def test_store_refuses_nulls_without_fill(spark):
    df = spark.createDataFrame([(None, 3), ("x", 2)], "country string, country_customers_count bigint")
    with pytest.raises(ValueError):
        RS.prepare_for_store(df, "report_country_customers")
    filled = RS.prepare_for_store(df, "report_country_customers", fill={"country": "unknown"})
    assert sorted(r["country"] for r in filled.collect()) == ["unknown", "x"]


def test_invariants_hold_and_a_broken_law_shows(spark, odd_dir):
    assert all(r["holds"] for r in jobs.report_invariants(spark, odd_dir).collect())
    star = dict(star_for(spark, odd_dir))
    reports = RS.build_reports(star)
    reports["report_yearly_revenue"] = reports["report_yearly_revenue"].withColumn("yearly_revenue", F.col("yearly_revenue") + 1)
    out = {r["invariant"]: r["holds"] for r in W.invariants(read_raw(spark, odd_dir), star, reports).collect()}
    assert out["month_year"] is False and out["fact_rows"] is True


def test_reset_leaves_empty_tables_and_a_new_run_fills_them(spark, odd_dir, scratch):
    rows = {r["table_name"]: r for r in jobs.schema_reset(spark, odd_dir).collect()}
    assert len(rows) == 19 and all(r["rows_after"] == 0 for r in rows.values())
    assert rows["raw_data"]["rows_before"] == read_raw(spark, odd_dir).count()
    assert rows["report_yearly_revenue"]["column_names"] == ",".join(jobs.report_yearly_revenue(spark, odd_dir).columns)

    house = W.Warehouse(spark, f"{scratch}/house")
    house.reset()
    assert set(_counts(house.audit()).values()) == {0}
    house.copy_staging(read_raw(spark, odd_dir))
    again = _counts(house.run(stages=("star", "reports"), resume=True))
    assert again == {name: r["rows_before"] for name, r in rows.items()}


def test_publishing_fills_nulls_and_holds_back_negative_counts(spark, odd_dir, scratch):
    reports = RS.build_reports(star_for(spark, odd_dir))
    reports["report_country_customers"] = spark.createDataFrame(
        [(None, 3), ("x", 2), ("", 3), ("y", -1), (None, -2)], "country string, country_customers_count bigint"
    )
    rows = {r["table_name"]: tuple(r)[1:] for r in RS.publish_to_store(reports, f"{scratch}/store").collect()}
    assert len(rows) == 12 and rows["report_country_customers"] == (5, 3, 2, 1)
    assert all(built == published + held for built, published, held, _ in rows.values())
    folder = VersionedTables(spark, f"{scratch}/store").last_commit()["folder"]
    stored = spark.read.parquet(f"{folder}/report_country_customers")
    assert sorted(map(tuple, stored.collect())) == [("", 3), ("", 3), ("x", 2)]
    held = spark.read.parquet(f"{folder}/held_back/report_country_customers")
    assert {r["refused_column"] for r in held.collect()} == {"country_customers_count"}
    with pytest.raises(ValueError):
        RS.publish_to_store(reports, f"{scratch}/strict", fill={"country": None})
    assert VersionedTables(spark, f"{scratch}/strict").last_commit() is None


def test_rejected_files_stay_on_record(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "csv_lines")
    arrived = lines.first()["received_at"]
    short = [("short.csv", 1, "id", arrived), ("short.csv", 2, "7", arrived)]  # made up: one field instead of 47
    house = W.Warehouse(spark, f"{scratch}/files")
    house.load_staging(lines.select("file_name", "line_no", "line", "received_at").union(spark.createDataFrame(short)))
    kept = {r["file_name"]: r for r in house.file_report().collect()}
    assert kept["short.csv"]["loaded"] is False and kept["short.csv"]["bad_records"] == 1
    assert len(kept) == 1 + lines.select("file_name").distinct().count()
