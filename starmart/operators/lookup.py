"""Surrogate-key lookup joins that stay fast when the dimension or one key is large.

A lookup attaches a dimension's surrogate key to each row whose natural-key
values all equal a dimension row's (``=``, so a NULL never matches; a miss keeps
the row with a NULL key).

* A dimension proven small (row count and key bytes under the limits) is
  broadcast: the big side is never shuffled.
* Otherwise one join shuffles on the key and a salt.  Keys that hold at least
  ``hot_fraction`` of the rows are known by their hashes, at most
  ``1 / hot_fraction`` of them; their rows spread over ``salt_buckets`` tasks,
  and the matching dimension rows are copied to each of those tasks.  Rows
  without a key match nothing and are spread in the same way.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
HOT_FRACTION = 0.001
SALT_BUCKETS = 32


def all_present(cols: list[str]):
    """True when none of ``cols`` is NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _rows_and_bytes(dim: DataFrame, cols: list[str]) -> tuple[int, int]:
    """Row count and an estimate of the bytes of ``cols``, in one pass."""
    sizes = [
        F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + F.lit(16)
        for c in cols
    ]
    row = dim.agg(F.count(F.lit(1)).alias("n"), F.sum(sum(sizes[1:], sizes[0])).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def lookup_key(
    big: DataFrame,
    dim: DataFrame,
    pairs: list[tuple[str, str]],
    key_col: str,
    *,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
    hot_fraction: float = HOT_FRACTION,
    salt_buckets: int = SALT_BUCKETS,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """``big`` plus ``key_col`` looked up in ``dim`` on ``pairs`` of (big column, dim column).

    Frequent keys are counted in ``keys_from``, by default ``big``.  Where ``big``
    is the result of joins, the table it comes from saves running them again.
    """
    names = [f"_lk{i}" for i in range(len(pairs))]
    slim = dim.select(
        F.col(key_col), *[F.col(d).alias(n) for (_, d), n in zip(pairs, names)]
    ).where(all_present(names))
    cond = [big[b] == F.col(n) for (b, _), n in zip(pairs, names)]
    out_cols = [big[c] for c in big.columns] + [F.col(key_col)]

    rows, size = _rows_and_bytes(slim, [key_col, *names])
    if rows <= max_broadcast_rows and size <= max_broadcast_bytes:
        return big.join(F.broadcast(slim), cond, "left").select(*out_cols)

    big_keys = [b for b, _ in pairs]
    counted = big if keys_from is None else keys_from
    threshold = max(2, math.ceil(counted.count() * hot_fraction))
    frequent = (
        counted.where(all_present(big_keys))
        .groupBy(F.xxhash64(*big_keys).alias("hash"))
        .count()
        .where(F.col("count") >= threshold)
    )
    hot = [row["hash"] for row in frequent.collect()]  # at most 1 / hot_fraction

    # Keys of equal hash are salted alike on both sides, so a collision changes no result.
    spread = ~all_present(big_keys) | F.xxhash64(*big_keys).isin(hot)
    row_salt = F.pmod(F.xxhash64(*big.columns), F.lit(salt_buckets)).cast("int")
    salted = big.withColumn("_salt", F.when(spread, row_salt).otherwise(F.lit(0)))
    typed = [F.col(n).cast(big.schema[b].dataType) for b, n in zip(big_keys, names)]
    salts = F.when(F.xxhash64(*typed).isin(hot), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    copied = slim.withColumn("_copy", F.explode(F.coalesce(salts, F.array(F.lit(0)))))
    same = [salted[b] == copied[n] for b, n in zip(big_keys, names)]
    # Spark would judge the dimension by its compressed files and could still broadcast it.
    return salted.join(copied.hint("merge"), [*same, F.col("_salt") == F.col("_copy")], "left").select(
        *[salted[c] for c in big.columns], copied[key_col]
    )
