"""Scalar and aggregate column expressions, all built from Spark built-ins.

Money stays decimal until the very end of a report; averages are exact means
rounded half-up (away from zero on a tie) to six places, computed with integer
arithmetic so that no floating-point step can move a half-way value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(*cols: str | Column) -> list[Column]:
    """Ascending sort orders with NULLs last (Spark's default puts them first)."""
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in cols]


def sort_key(*cols: str | Column) -> Column:
    """A struct whose natural ordering is the ascending, NULLs-last order of ``cols``.

    Each value is preceded by its NULL flag, so ``min``/``max`` of the struct pick
    the row that sorts first/last.  Strings compare by code point (UTF-8 bytes).
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        col = F.col(c) if isinstance(c, str) else c
        parts += [col.isNull().alias(f"n{i}"), col.alias(f"v{i}")]
    return F.struct(*parts)


def exact_mean(col: str | Column, value_scale: int, scale: int = 6) -> Column:
    """Aggregate: exact mean of the non-NULL decimal values, rounded half-up to ``scale``.

    With S the sum in units of 10^-value_scale and n the count, the result is
    sign(S) * floor((2|S| * 10^(scale-value_scale) + n) / 2n) * 10^-scale.
    NULL when there are no values.
    """
    c = F.col(col) if isinstance(col, str) else col
    return mean_from_parts(F.sum(c), F.count(c), value_scale, scale)


def half_up_quotient(numer: Column, denom: Column, scale: int = 6) -> Column:
    """numer / denom rounded half-up (ties away from zero) to ``scale`` places, exactly.

    Both inputs must be integer-valued (decimal(38,0) or integral); the result is
    decimal(38-ish, scale), NULL when either is NULL or ``denom`` is 0.
    """
    dec = "decimal(38,0)"
    a = F.abs(numer.cast(dec))
    b = F.abs(denom.cast(dec))
    num2 = a * F.lit(2 * 10**scale).cast(dec) + b
    den2 = b * F.lit(2).cast(dec)
    # floor(num2 / den2) exactly: subtract the remainder, then divide evenly.
    q = ((num2 - F.pmod(num2, den2)) / den2).cast(dec)
    negative = (numer.cast(dec) < 0) != (denom.cast(dec) < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(
        denom.cast(dec) != 0,
        (signed / F.lit(10**scale).cast(dec)).cast(f"decimal({20 + scale},{scale})"),
    )


def mean_from_parts(total: Column, n: Column, value_scale: int, scale: int = 6) -> Column:
    """Exact half-up mean from a decimal sum and a count (both may come from partial sums)."""
    units = (total * F.lit(10**value_scale)).cast("decimal(38,0)")
    per = (n.cast("decimal(38,0)") * F.lit(10**value_scale).cast("decimal(38,0)")).cast("decimal(38,0)")
    return F.when(n > 0, half_up_quotient(units, per, scale))


def money(col: str | Column) -> Column:
    """Decimal money as the report store's double."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space, skipping NULL parts ('' for two NULLs)."""
    return F.concat_ws(" ", first, last)


def date_year(col: str | Column) -> Column:
    return F.year(col).cast("int")


def date_month(col: str | Column) -> Column:
    return F.month(col).cast("int")


def rating_band(rating: str | Column, low: float = 2.5, high: float = 4.5) -> Column:
    """'High' at or above ``high``, 'Low' at or below ``low``, else (NULL too) 'Medium'."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return (
        F.when(r >= F.lit(high), "High").when(r <= F.lit(low), "Low").otherwise("Medium")
    )


def rating_sales_relation(avg_rating: str | Column, units: str | Column) -> Column:
    """Six-place average rating times units sold, exactly in decimal."""
    a = F.col(avg_rating) if isinstance(avg_rating, str) else avg_rating
    u = F.col(units) if isinstance(units, str) else units
    return a * u.cast("decimal(20,0)")
