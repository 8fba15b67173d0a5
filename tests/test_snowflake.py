"""The normalised model gives back staging, and keeps its keys on a rerun."""

from __future__ import annotations

from collections import Counter

from starmart.plans.snowflake import ENTITIES, SNOWFLAKE_TABLES, build_snowflake, rejoined, table_sizes
from starmart.sources.tables import read_raw


def test_tables_give_back_staging_and_rerun_alike(spark, odd_dir, scratch):
    raw = read_raw(spark, odd_dir)
    first = {t: Counter(map(tuple, rows.collect())) for t, rows in build_snowflake(raw, scratch).items()}
    again = build_snowflake(raw.repartition(7), scratch)
    assert {t: Counter(map(tuple, rows.collect())) for t, rows in again.items()} == first
    rows = [r.asDict() for r in raw.collect()]
    assert Counter(map(tuple, rejoined(again).collect())) == Counter(tuple(r.values()) for r in rows)
    for name, entity in ENTITIES.items():
        tuples = {tuple(c and r[c] for c in source) for r in rows for source in entity.sources}
        assert sum(first[name].values()) == len({t for t in tuples if any(v is not None for v in t)}), name
    sizes = {r.table_name: r.row_count for r in table_sizes(again).collect()}
    assert list(sizes) == SNOWFLAKE_TABLES and sizes["sales"] == len(rows)
