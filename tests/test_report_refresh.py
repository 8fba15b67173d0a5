"""Refreshed reports equal a full rebuild, and the changes reported are those between both versions."""

from __future__ import annotations

from starmart.plans import report_store as RS
from starmart.plans.incremental import AppendOnlyStar
from starmart.plans.report_refresh import StoredReports, changed_rows
from starmart.plans.star import star_folder_for
from starmart.schemas import REPORT_KEYS, REPORT_SORT_KEYS, REPORT_TABLES, STAR_TABLES
from starmart.sources.tables import read_raw


def test_changed_rows_by_key(spark):
    columns = "a string, b int, v double, w string"
    before = [("x", 1, 1.0, None), ("x", None, 2.0, "p"), (None, None, None, None), ("gone", 1, 1.0, "q"), ("y", 1, None, "q")]
    after = [("x", 1, 1.0, None), ("x", None, 2.0, None), (None, None, None, None), ("new", 1, 1.0, "q"), ("y", 1, 0.0, "q"), ("", 1, 1.0, "q")]
    frames = (spark.createDataFrame(rows, columns) for rows in (before, after))
    assert tuple(changed_rows(*frames, ["a", "b"]).first()) == (6, 2, 1, 2)


def by_key(report, table):
    return {tuple(row[k] for k in REPORT_KEYS[table]): tuple(row) for row in report.collect()}


def test_refresh_equals_a_rebuild(spark, odd_dir, scratch):
    base = star_folder_for(spark, odd_dir)
    star = AppendOnlyStar(spark, f"{scratch}/star")
    star.seed({t: f"{base}/{t}" for t in STAR_TABLES})
    stored = StoredReports(spark, f"{scratch}/reports", star)
    stored.refresh()
    before = {t: by_key(r, t) for t, r in stored.reports().items()}
    batch = read_raw(spark, odd_dir, "raw_data_delta")
    star.merge(batch)
    changes = {row.table_name: tuple(row)[1:] for row in stored.refresh().collect()}
    rebuilt = RS.build_reports(star.star())
    for table in REPORT_TABLES:
        after = by_key(stored.reports()[table], table)
        assert after == by_key(RS.conform_report(rebuilt[table], table), table), table
        old = before[table]
        changed = sum(old[k] != after[k] for k in old.keys() & after.keys())
        assert changes[table] == (len(after), len(after.keys() - old.keys()), len(old.keys() - after.keys()), changed), table
        folder = f"{stored.store.last_commit()['folder']}/{table}"
        assert RS.storage_order_check(spark, folder, table).first()["sorted"], (table, REPORT_SORT_KEYS[table])
    # The same batch again changes nothing.
    star.merge(batch)
    assert {row.table_name: tuple(row)[1:] for row in stored.refresh().collect()} == {t: (changes[t][0], 0, 0, 0) for t in changes}
