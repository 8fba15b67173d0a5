"""Keep one whole row per natural key, chosen deterministically.

The surviving row is the one that sorts first on the given attribute order
(ascending, NULLs last).  Repeated rows are removed first, by a hash aggregate
that Spark combines map-side; only the few distinct rows of each key are then
compared by ``min`` over a NULLs-last sort struct, an aggregate that has to sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.expressions import sort_key


def first_row_per_key(df: DataFrame, keys: list[str], attrs: list[str]) -> DataFrame:
    """One row per ``keys`` value (NULL a value of its own) with ``attrs`` of its first row."""
    rows = df.select(*dict.fromkeys([*keys, *attrs])).distinct()
    first = rows.groupBy(*keys).agg(F.min(sort_key(*attrs)).alias("_first"))
    return first.select(*[F.col(f"_first.v{i}").alias(a) for i, a in enumerate(attrs)])
