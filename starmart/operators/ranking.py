"""Top-k and ordering helpers with a total, NULLs-last order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, k: int, tie_break: list[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (NULL last), ties by ``tie_break`` ascending.

    Sort followed by limit plans as ``TakeOrderedAndProject``: every task keeps
    its own k best rows and only those meet in the final merge.
    """
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.orderBy(*order).limit(k)


def bottom_k(df: DataFrame, measure: str, k: int, tie_break: list[str]) -> DataFrame:
    """The ``k`` rows with the smallest ``measure`` (NULL last), ties by ``tie_break``."""
    order = [F.col(measure).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.orderBy(*order).limit(k)
