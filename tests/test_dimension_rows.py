"""Which staging row describes a customer, and how keys are numbered, on rows written out by hand."""

from __future__ import annotations

from starmart.plans.star import CUSTOMER, build_dimension

COLUMNS = (
    "customer_first_name string, customer_last_name string, customer_age int, customer_email string,"
    " customer_country string, customer_postal_code string"
)


def test_first_row_per_email_with_nulls_last(spark):
    rows = [
        ("Bo", "Li", 40, "b@x", "FR", None),
        (None, "Ab", 20, "b@x", "FR", "1"),  # a missing first name sorts after any name
        ("Bo", "Li", 9, "b@x", None, None),  # ages compare as numbers: 9 before 40
        ("Bo", "Li", 9, "b@x", "PL", None),
        ("Cy", None, None, None, None, None),
        ("Al", None, None, None, "DE", "07"),
        ("Al", None, None, None, "DE", "07"),
        ("Di", "Wu", 30, "B@x", "CN", "2"),  # emails are compared exactly
    ]
    found = build_dimension(spark.createDataFrame(rows, COLUMNS), CUSTOMER).orderBy("customer_id")
    assert [tuple(r) for r in found.collect()] == [
        (1, "Di", "Wu", 30, "B@x", "CN", "2"),
        (2, "Bo", "Li", 9, "b@x", "PL", None),
        (3, "Al", None, None, None, "DE", "07"),
    ]
