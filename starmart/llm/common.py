"""What the operators share: stored steps, row keys, pattern matches, shared model files."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import new_work_dir


_PASSING: list[list[str]] = []


def stored(df: DataFrame, purpose: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage.

    Within ``passing_tables`` the table is deleted at the end, unless it is ``lasting``.
    """
    path = new_work_dir(df.sparkSession, purpose)
    if _PASSING and not lasting:
        _PASSING[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what ``stored`` writes in this block once it ends; what is needed later must be ``lasting``."""
    _PASSING.append([])
    try:
        yield
    finally:
        for name in _PASSING.pop():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def row_key(key: Column, text: Column) -> Column:
    """Equal for rows that are equal in key and text."""
    return F.concat_ws("-", key.cast("string"), F.hex(F.xxhash64(text)), F.hex(F.hash(text)))


def located(
    text: Column, pattern: str | Column, offset: Column | None = None, around: int = 0, size: Callable[[Column], Column] = F.length
) -> Column:
    """All matches of a pattern: array of start, end, value, before and after.

    The parts between matches, and the matches, follow each other; their running
    ``size`` gives the positions, from ``offset``.  before and after hold up to
    ``around`` characters next to the match.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    empty = F.expr("cast(array() as array<struct<start: int, end: int, value: string, before: string, after: string>>)")
    begin = F.struct((F.lit(0) if offset is None else offset).alias("at"), empty.alias("found"))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + size(x["before"])
        end = start + size(x["value"])
        match = F.struct(
            start.alias("start"),
            end.alias("end"),
            x["value"].alias("value"),
            F.right(x["before"], F.lit(around)).alias("before"),
            F.left(x["after"], F.lit(around)).alias("after"),
        )
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(match)).alias("found"))

    def placed(cut: Column) -> Column:
        n = F.size(cut["values"])
        before, after = F.slice(cut["parts"], F.lit(1), n), F.slice(cut["parts"], F.lit(2), n)
        both = F.arrays_zip(before.alias("before"), cut["values"].alias("value"), after.alias("after"))
        return F.aggregate(both, begin, add, lambda done: done["found"])

    # As a lambda's argument, the text is searched once however often the result is used.
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    cut = F.struct(F.split(text, pattern, F.lit(-1)).alias("parts"), values.alias("values"))
    return F.transform(F.array(cut), placed)[0]


def share_array(spark: SparkSession, array: np.ndarray, purpose: str) -> str:
    """Store ``array`` in the shared work folder for every executor to fetch; returns its name."""
    folder = new_work_dir(spark, purpose)
    name = f"{folder.rsplit('/', 1)[-1]}.bin"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        data = array.tobytes()
        for start in range(0, len(data), 1 << 22):
            stream.write(data[start : start + (1 << 22)])
    finally:
        stream.close()
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


@cache
def shared_array(name: str, dtype: str) -> np.ndarray:
    """The array shared under ``name``, memory-mapped from this machine's copy."""
    return np.memmap(SparkFiles.get(name), dtype=dtype, mode="r")
