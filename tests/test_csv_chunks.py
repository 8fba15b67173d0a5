"""Records rebuilt from chunks of a file's lines equal those rebuilt from whole files."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.plans.ingest import checked_records, loadable_records
from starmart.sources.csv_text import csv_records, files_fit_one_chunk
from starmart.sources.tables import read_table

LINE_COLUMNS = ["file_name", "line_no", "line", "received_at"]


def _same_bag(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_small_chunks_give_the_same_records(spark, odd_dir):
    lines = read_table(spark, odd_dir, "csv_lines").select(*LINE_COLUMNS)
    assert files_fit_one_chunk(lines)
    assert not files_fit_one_chunk(lines, chunk_lines=7)
    whole = csv_records(lines)
    for chunk in (7, 64):
        assert _same_bag(csv_records(lines, chunk_lines=chunk), whole), chunk


def test_quoted_line_breaks_across_chunk_edges(spark):
    # Made-up file: quoted fields with line breaks and doubled quotes straddle chunk edges.
    text = [
        "a,b",
        '1,"x',
        "y",
        'z"',
        '2,"he said ""hi""',
        'there"',
        "3,plain",
        '4,"',
        "",
        '"',
    ]
    rows = [("f.csv", i + 1, line, None) for i, line in enumerate(text)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string, received_at timestamp")
    expected = {1: "a,b", 2: '1,"x\ny\nz"', 5: '2,"he said ""hi""\nthere"', 7: "3,plain", 8: '4,"\n\n"'}
    for chunk in (1, 2, 3, 4, 100):
        got = {r["line_no"]: r["text"] for r in csv_records(lines, chunk_lines=chunk).collect()}
        assert got == expected, chunk


def test_file_verdict_by_join_equals_by_window(spark, odd_dir):
    lines = read_table(spark, odd_dir, "csv_lines").select(*LINE_COLUMNS)
    checked = checked_records(lines)
    by_join = loadable_records(checked).select("file_name", "line_no")
    by_window = loadable_records(checked, small_files=True).select("file_name", "line_no")
    assert _same_bag(by_join, by_window)
    assert by_join.where(F.col("file_name").isNull()).count() == 0
