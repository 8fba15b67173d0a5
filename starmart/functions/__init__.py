"""Column expressions shared by the builders and reports."""

from starmart.functions.expressions import (
    date_month,
    date_year,
    exact_mean,
    full_name,
    money,
    nulls_last,
    rating_band,
    rating_sales_relation,
    sort_key,
)

__all__ = [
    "date_month",
    "date_year",
    "exact_mean",
    "full_name",
    "money",
    "nulls_last",
    "rating_band",
    "rating_sales_relation",
    "sort_key",
]
