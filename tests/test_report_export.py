"""Keys and documents of exported reports, written out by hand."""

from __future__ import annotations

import json

from starmart import jobs
from starmart.plans.report_export import as_documents
from starmart.plans.report_store import build_reports
from starmart.plans.star import star_for
from starmart.schemas import REPORT_KEYS


def test_keys_tell_null_empty_and_escaped_text_apart(spark):
    names = [("a|b", "c"), ("a", "b|c"), ("a\\", "c"), (None, ""), ("", None), ("\\N", None), ('q"\n', "é")]
    report = spark.createDataFrame([(*n, 1.5, None) for n in names], "product_name string, category string, avg_rating double, total_quantity long")
    found = {r.record_key: json.loads(r.document) for r in as_documents(report, "report_product_quality").collect()}
    keys = ["a\\|b|c", "a|b\\|c", "a\\\\|c", "\\N|", "|\\N", "\\\\N|\\N", 'q"\n|é']
    assert found == {
        key: {"product_name": name, "category": category, "avg_rating": 1.5, "total_quantity": None}
        for key, (name, category) in zip(keys, names)
    }


def test_every_row_of_every_report_is_exported(spark, odd_dir):
    found = {(r.table_name, r.record_key): json.loads(r.document) for r in jobs.report_document_export(spark, odd_dir).collect()}
    rows = [(t, row.asDict()) for t, report in build_reports(star_for(spark, odd_dir)).items() for row in report.collect()]
    assert len(found) == len(rows)
    exported = sorted((t, json.dumps(d, sort_keys=True)) for (t, _), d in found.items())
    assert exported == sorted((t, json.dumps(d, sort_keys=True)) for t, d in rows)
    assert {t for t, _ in found} == set(REPORT_KEYS)
