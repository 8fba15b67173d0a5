"""Loads of delivered files, the log of rejected ones, and records as ranges of lines."""

from __future__ import annotations

import datetime as dt

import pytest

from csv_reference import check_record, read_files
from starmart import jobs
from starmart.schemas import RAW_NAMES
from starmart.sources.csv_text import csv_records

COLUMNS = "file_name string, line_no int, line string, received_at timestamp"
GOOD = ["1" if c == "id" else "" for c in RAW_NAMES]
BAD = ["two" if c == "sale_quantity" else "" for c in RAW_NAMES]


def delivered(name, day, *records):
    """Made-up file: a header and the given lines."""
    lines = [",".join(RAW_NAMES), *(r if isinstance(r, str) else ",".join(r) for r in records)]
    return [(name, i, line, dt.datetime(2024, 1, day)) for i, line in enumerate(lines, 1)]


FILES = [
    delivered("a (1).csv", 1, GOOD, GOOD),
    delivered("b.csv", 2, GOOD, BAD, BAD, "short"),
    delivered("c.csv", 3, "short"),
    delivered("d.csv", 4),
    delivered("e.csv", 5, GOOD),
]
LOG = {
    ("b.csv", dt.datetime(2024, 1, 2), 4, 3, 3, "sale_quantity", "not_integer"),
    ("c.csv", dt.datetime(2024, 1, 3), 1, 1, 2, None, "field_count"),
}


def test_line_ranges_of_the_sample_files(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/csv_lines.parquet").select("file_name", "line_no", "line", "received_at").distinct()
    rows = [tuple(r) for r in lines.collect()]
    last = {}
    for name, number, *_ in rows:
        last[name] = max(number, last.get(name, 0))
    expected = set()
    for name, (_, records) in read_files(rows).items():
        starts = [number for number, _ in records] + [last[name] + 1]
        for (number, text), following in zip(records, starts[1:]):
            values, failures, _ = check_record(text)
            expected.add((name, number, following - 1, values is None or bool(failures)))
    assert {tuple(r) for r in jobs.csv_malformed_line_positions(spark, odd_dir).collect()} == expected


@pytest.mark.parametrize("chunk", [4, 1 << 16])
def test_a_stray_quote_gathers_no_text(spark, chunk):
    # Made-up file whose third record opens a quote that nothing closes.
    lines = spark.createDataFrame(delivered("q.csv", 1, "a", "b", '"c', *"defghi"), COLUMNS)
    found = {(r.line_no, r.last_line, r.text) for r in csv_records(lines, chunk, record_lines=5).filter("not is_header").collect()}
    assert found == {(2, 2, "a"), (3, 3, "b"), (4, 10, None)}
