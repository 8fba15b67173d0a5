"""Delivered CSV files: record assembly, typed checks, quarantine and whole-file loads."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import normalise
from csv_reference import expected
from starmart import jobs
from starmart.plans import ingest
from starmart.schemas import RAW_NAMES

HEADER = ",".join(RAW_NAMES)
AT = dt.datetime(2024, 1, 2, 3, 4, 5)


def _record(**over):
    """A made-up, valid 47-field record; ``over`` replaces raw field texts by column name."""
    base = {c: "x" for c in RAW_NAMES}
    base.update(
        id="1",
        customer_age="30",
        product_price="10.50",
        product_quantity="5",
        sale_date="3/7/2023",
        sale_quantity="2",
        sale_total_price="21.00",
        product_weight="1.25",
        product_rating="4.50",
        product_reviews="12",
        product_release_date="2022-01-31",
        product_expiry_date="",
    )
    base.update(over)
    return ",".join(base[c] for c in RAW_NAMES)


def _lines(spark, files):
    rows = []
    for name, records in files.items():
        text = "\n".join([HEADER, *records])
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, i, line, AT))
    return rows, spark.createDataFrame(rows, "file_name string, line_no int, line string, received_at timestamp")


FILES = {
    "good (1).csv": [
        _record(),
        _record(id="2", product_description='"multi\nline, with ""quotes"""'),
        _record(id="3", customer_first_name='""', customer_last_name=""),
        _record(id="4", product_price="10.555", sale_date="2024-02-29"),
        _record(id="4", product_price="10.555", sale_date="2024-02-29"),
        _record(id="5", store_city="Kyiv ", product_name="Корм Élite"),
    ],
    "bad.csv": [
        _record(),
        _record(id="2", sale_date="2/30/2023"),
        _record(id="3", product_rating="10.0", product_reviews="two"),
        _record(id="7", sale_quantity="two"),
        _record(id="4") + ",extra",
        _record(id="5", customer_first_name="n" * 101),
        _record(id="6", product_price="1.2.3"),
    ],
    "header only.csv": [],
}


@pytest.fixture(scope="module")
def made_up(spark):
    return _lines(spark, FILES)


def test_quarantine_matches_plain_reading(made_up):
    rows, lines = made_up
    got = [tuple(r) for r in ingest.quarantine(lines).drop("raw_text").collect()]
    assert normalise(got) == normalise(expected(rows)["quarantine"])
    reasons = {r[3] for r in got}
    assert reasons == {"not_date", "decimal_overflow", "field_count", "too_long", "not_decimal", "not_integer"}


def test_type_violations_count_every_value(made_up):
    rows, lines = made_up
    got = [tuple(r) for r in ingest.type_violations(lines).collect()]
    assert normalise(got) == normalise(expected(rows)["violations"])
    assert ("sale_quantity", "not_integer", 1) in got
    assert ("product_reviews", "not_integer", 1) in got


def test_file_report(made_up):
    rows, lines = made_up
    got = {r.file_name: (r.records, r.bad_records, r.loaded) for r in ingest.file_report(lines).collect()}
    assert got == {"good (1).csv": (6, 0, True), "bad.csv": (7, 6, False), "header only.csv": (0, 0, True)}


def test_staging_values(made_up, scratch):
    rows, lines = made_up
    staged, _ = ingest.load_staging(lines, scratch + "/staging")
    got = [tuple(r) for r in staged.collect()]
    assert normalise(got) == normalise(expected(rows)["staged"])
    by_id = {r.id: r for r in staged.collect()}
    assert by_id[2].product_description == 'multi\nline, with "quotes"'
    assert by_id[3].customer_first_name == "" and by_id[3].customer_last_name is None
    assert str(by_id[4].product_price) == "10.56"
    assert by_id[5].store_city == "Kyiv "


def test_reload_replaces_instead_of_appending(made_up, scratch):
    _, lines = made_up
    root = scratch + "/staging"
    first, _ = ingest.load_staging(lines, root)
    n = first.count()
    second, _ = ingest.load_staging(lines, root)
    assert second.count() == n == 6


def test_failed_load_leaves_staging_unchanged(spark, made_up, scratch):
    _, lines = made_up
    root = scratch + "/staging"
    before, _ = ingest.load_staging(lines, root)
    rows_before = sorted(map(str, before.collect()))
    broken = lines.selectExpr("file_name", "line_no", "assert_true(false) AS line", "received_at")
    with pytest.raises(Exception):
        ingest.load_staging(broken, root)
    after = ingest.VersionedTable(spark, root).read()
    assert sorted(map(str, after.collect())) == rows_before


@pytest.mark.parametrize("sample", ["small", "odd"])
def test_sample_files(spark, small_dir, odd_dir, sample):
    folder = small_dir if sample == "small" else odd_dir
    lines = spark.read.parquet(folder + "/csv_lines.parquet")
    rows = [tuple(r) for r in lines.select("file_name", "line_no", "line", "received_at").collect()]
    want = expected(rows)
    got_q = [tuple(r) for r in jobs.csv_record_quarantine(spark, folder).collect()]
    assert normalise(got_q) == normalise(want["quarantine"])
    got_s = [tuple(r) for r in jobs.csv_load_staging(spark, folder).collect()]
    assert normalise(got_s) == normalise(want["staged"])
    assert jobs.staging_truncate_reload(spark, folder).count() == len(want["staged"])
