"""Which staging columns determine which others, and how strictly.

A flat sale record hides several entities.  A column that (nearly) determines
others is the key of one of them: an email determines its owner's name, a store's
phone its city.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import new_work_dir

#: Rows that one task counts together, about.
ROWS_AT_ONCE = 200_000
#: Columns whose pairs are counted at the same time.
COLUMNS_AT_ONCE = 4
#: Stands for NULL among the hashes.
NULL = 0
FOUND = "x int, y int, a long, b long, n long"


def column_dependencies(table: DataFrame, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """For every ordered pair of columns, how many rows break "determinant gives dependent".

    Rows whose determinant is NULL do not count; a NULL dependent is a value like
    any other.  ``exceptions`` is the smallest number of rows to leave out so that
    each determinant value has one dependent value: all rows of the value but
    those with its most frequent dependent.

    Values are compared by their 64-bit hashes.  Each column in turn brings the rows
    of each of its values together in one task, which counts its pairs with all columns of
    fewer values, in both directions.  Only values with more rows than a task should
    hold are spread over several tasks, and their pairs are added up afterwards.
    """
    spark, names, root = table.sparkSession, table.columns, new_work_dir(table.sparkSession, "dependencies")
    cells = [F.coalesce(F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))), F.lit(NULL)) for c in names]
    table.select(*[c.cast("long").alias(f"c{i}") for i, c in enumerate(cells)]).write.parquet(f"{root}/cells")
    hashed = spark.read.parquet(f"{root}/cells")
    each = F.posexplode(F.array(*hashed.columns)).alias("x", "value")
    hashed.select(each).groupBy("x", "value").agg(F.count("*").alias("n")).write.parquet(f"{root}/values")
    values = spark.read.parquet(f"{root}/values")
    present = F.col("value") != NULL
    sizes = values.groupBy("x").agg(
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).alias("rows"), F.count(F.when(present, 1)).alias("distinct")
    )
    distinct = {r["x"]: r["distinct"] for r in sizes.collect()}
    order = sorted(range(len(names)), key=lambda i: (-distinct.get(i, 0), i))
    tasks = max(1, ceil(hashed.count() / rows_at_once))
    large: dict[int, list[int]] = {i: [NULL] for i in order}
    for r in values.filter(present & (F.col("n") > rows_at_once // 2)).collect():  # at most two for each task and column
        large[r["x"]].append(r["value"])

    def count(k: int) -> None:
        home, others = order[k], order[k + 1 :]
        spread = F.col(f"c{home}").isin(large[home])
        salt = F.when(spread, F.pmod(F.monotonically_increasing_id(), F.lit(tasks))).otherwise(-1)
        dealt = hashed.select(*[f"c{i}" for i in order[k:]], spread.alias("spread"), salt.alias("salt"))
        dealt.repartition(tasks, f"c{home}", "salt").drop("salt").mapInArrow(partial(_pairs, home, others), FOUND).write.parquet(
            f"{root}/found/home={home}"
        )

    with ThreadPoolExecutor(max_workers=COLUMNS_AT_ONCE) as pool:
        list(pool.map(count, range(len(order) - 1)))
    grid = spark.createDataFrame(
        [(i, j, a, b) for i, a in enumerate(names) for j, b in enumerate(names) if i != j],
        "x int, y int, determinant string, dependent string",
    )
    repeats = _repeats(spark.read.schema(FOUND).parquet(*[f"{root}/found/home={i}" for i in order[:-1]]))
    none = F.lit(0).cast("long")
    counted = grid.join(F.broadcast(sizes), "x", "left").join(F.broadcast(repeats), ["x", "y"], "left").select(
        "determinant",
        "dependent",
        F.coalesce("rows", none).alias("rows_compared"),
        F.coalesce("distinct", none).alias("determinant_values"),
        (F.coalesce("rows", none) - F.coalesce("distinct", none) - F.coalesce("repeats", none)).alias("exceptions"),
    )
    strength = F.when(F.col("rows_compared") > 0, 1 - F.col("exceptions") / F.col("rows_compared"))
    return counted.withColumn("strength", strength)


def _pairs(home: int, others: list[int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often values of the column ``home`` meet those of others, reduced where all rows of a value are here.

    Rows (x, y, a, b, n) are of three kinds: value a of x meets value b of y n times
    in this task; value a of x meets some value of y n times, which no other task
    adds to; and, without a, the sum of n - 1 over the values of x.
    """
    received = list(batches)
    if not sum(batch.num_rows for batch in received):
        return
    rows = pa.Table.from_batches(received)
    mine, at = np.unique(rows[f"c{home}"].to_numpy(), return_inverse=True)
    spread = np.zeros(len(mine), bool)
    spread[at] = rows["spread"].to_numpy()
    for other in others:
        theirs, their = np.unique(rows[f"c{other}"].to_numpy(), return_inverse=True)
        both, n = np.unique(at * len(theirs) + their, return_counts=True)
        a, b = np.divmod(both, len(theirs))
        part = spread[a]
        yield _found(home, other, mine[a[part]], theirs[b[part]], n[part])
        a, b, n = a[~part], b[~part], n[~part]
        if len(n):
            most = np.maximum.reduceat(n, np.flatnonzero(np.diff(a, prepend=-1)))
            yield _found(home, other, None, None, np.array([(most - 1).sum()]))
            best = np.zeros(len(theirs), np.int64)
            np.maximum.at(best, b, n)
            kept = (best > 1) & (theirs != NULL)
            yield _found(other, home, theirs[kept], None, best[kept])


def _found(x: int, y: int, a: np.ndarray | None, b: np.ndarray | None, n: np.ndarray) -> pa.RecordBatch:
    size = len(n)
    columns = [np.full(size, x, np.int32), np.full(size, y, np.int32), a, b, n.astype(np.int64)]
    return pa.record_batch([pa.nulls(size, pa.int64()) if c is None else pa.array(c) for c in columns], names=["x", "y", "a", "b", "n"])


def _repeats(found: DataFrame) -> DataFrame:
    """For each pair of columns, the sum over determinant values of their most frequent dependent's rows, less one each."""
    split = found.dropna(subset=["b"]).groupBy("x", "y", "a", "b").agg(F.sum("n").alias("n"))
    ways = F.array(F.struct("x", "y", "a"), F.struct(F.col("y").alias("x"), F.col("x").alias("y"), F.col("b").alias("a")))
    most = (
        split.select(F.explode(ways).alias("way"), "n")
        .select("way.*", "n")
        .unionByName(found.filter("a is not null and b is null").drop("b"))
        .filter(F.col("a") != NULL)
        .groupBy("x", "y", "a")
        .agg((F.max("n") - 1).alias("n"))
    )
    sums = found.filter("a is null").select("x", "y", "n")
    return most.select("x", "y", "n").unionByName(sums).groupBy("x", "y").agg(F.sum("n").alias("repeats"))
