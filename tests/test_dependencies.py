"""Column dependencies against a plain count, with values whose rows are spread over several tasks."""

from collections import Counter, defaultdict

import pytest

from starmart.plans.dependencies import column_dependencies


def expected(names, rows):
    for i, x in enumerate(names):
        for j, y in enumerate(names):
            if i != j:
                met = defaultdict(Counter)
                for row in rows:
                    if row[i] is not None:
                        met[row[i]][row[j]] += 1
                n = sum(c.total() for c in met.values())
                out = n - sum(max(c.values()) for c in met.values())
                yield x, y, n, len(met), out, pytest.approx(1 - out / n) if n else None


@pytest.mark.parametrize("rows_at_once", [30, 100_000])
def test_exceptions_match_a_plain_count(spark, rows_at_once):
    rows = [(i, i // 3, None if i % 5 == 0 else i % 7, "all" if i % 9 else None, None, i % 50 if i < 100 else 1) for i in range(240)]
    names = ["one", "three", "seven", "same", "none", "skewed"]
    table = spark.createDataFrame(rows, "one int, three int, seven int, same string, none string, skewed int")
    found = column_dependencies(table, rows_at_once=rows_at_once).collect()
    assert sorted(map(tuple, found)) == sorted(expected(names, rows), key=lambda r: r[:2])
    assert all(r.strength is None for r in column_dependencies(table.limit(0)).collect())
