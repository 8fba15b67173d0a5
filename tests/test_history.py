"""Periods of customer details, with late sales that split them, on rows written out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from starmart.plans.history import CustomerHistory

COLUMNS = (
    "customer_email string, sale_date date, customer_first_name string, customer_last_name string,"
    " customer_age int, customer_country string, customer_postal_code string"
)


def sale(email, month, day, country="FR", age=30, first="Al"):
    return (email, month and date(2024, month, day), first, None, age, country, "07")


def period(email, start, end, country="FR", age=30, first="Al"):
    return (email, date(2024, *start), end and date(2024, *end), first, None, age, country, "07")


FIRST = [
    sale("a@x", 1, 5),
    sale("a@x", 1, 5),
    sale("a@x", 3, 1),
    sale("a@x", 6, 1, "PL"),
    sale("a@x", 6, 1, None),  # the same day: a missing country sorts last
    sale("b@x", 2, 1, None),
    sale("b@x", 2, 9, None),
    sale("A@x", 2, 2),
    sale(None, 2, 2),
    sale("a@x", None, None),
]
LATE = [sale("a@x", 2, 1, "DE"), sale("a@x", 7, 1), sale("a@x", 3, 1, age=8), sale("c@x", 1, 1)]
AFTER_FIRST = {
    period("a@x", (1, 5), (5, 31)),
    period("a@x", (6, 1), None, "PL"),
    period("b@x", (2, 1), None, None),
    period("A@x", (2, 2), None),
}
AFTER_BOTH = {
    period("a@x", (1, 5), (1, 31)),
    period("a@x", (2, 1), (2, 29), "DE"),
    period("a@x", (3, 1), (5, 31), age=8),
    period("a@x", (6, 1), (6, 30), "PL"),
    period("a@x", (7, 1), None),
    period("b@x", (2, 1), None, None),
    period("A@x", (2, 2), None),
    period("c@x", (1, 1), None),
}


def rows(history):
    found = list(map(tuple, history.periods().collect()))
    assert len(found) == len(set(found))
    return set(found)


def test_late_sales_split_periods_and_repeats_change_nothing(spark, scratch):
    history = CustomerHistory(spark, f"{scratch}/history")
    first, late = (spark.createDataFrame(sales, COLUMNS) for sales in (FIRST, LATE))
    assert history.merge(first) and rows(history) == AFTER_FIRST
    assert history.merge(late) and rows(history) == AFTER_BOTH
    assert not history.merge(late) and not history.merge(first) and rows(history) == AFTER_BOTH


@pytest.mark.parametrize("batches", [[LATE, FIRST], [LATE + FIRST], [[], FIRST[::2], LATE, FIRST[1::2]]])
def test_any_split_into_batches_gives_the_same_history(spark, scratch, batches):
    history = CustomerHistory(spark, f"{scratch}/history")
    for sales in batches:
        history.merge(spark.createDataFrame(sales, COLUMNS))
    assert rows(history) == AFTER_BOTH
