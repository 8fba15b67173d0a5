"""Merging a batch into a stored star keeps existing rows and is idempotent."""

from __future__ import annotations

from starmart.plans.incremental import AppendOnlyStar
from starmart.plans.star import star_folder_for, star_for
from starmart.schemas import STAR_TABLES
from starmart.sources.tables import read_raw


def test_merge_appends_and_reapply_is_noop(spark, odd_dir, scratch):
    base = star_folder_for(spark, odd_dir)
    before = star_for(spark, odd_dir)
    inc = AppendOnlyStar(spark, f"{scratch}/inc")
    inc.seed({t: f"{base}/{t}" for t in STAR_TABLES})
    batch = read_raw(spark, odd_dir, "raw_data_delta")
    assert inc.merge(batch) is True
    merged = inc.star()
    # Existing rows unchanged.
    for t in STAR_TABLES:
        assert before[t].exceptAll(merged[t]).count() == 0, t
    # Facts: one per record of both tables, ids unique and dense.
    fact = merged["fact_sales"]
    n = read_raw(spark, odd_dir).count() + batch.count()
    assert fact.count() == n
    assert fact.select("fact_id").distinct().count() == n
    assert fact.agg({"fact_id": "max"}).first()[0] == n
    # Each email once in the merged customer dimension.
    cust = merged["dim_customer"]
    assert cust.count() == cust.select("email").distinct().count() + 0
    # Applying the same batch again changes nothing.
    counts = {t: merged[t].count() for t in STAR_TABLES}
    assert inc.merge(batch) is False
    assert {t: inc.star()[t].count() for t in STAR_TABLES} == counts
