"""Exact top-k inner products by the threshold algorithm over sorted lists.

Candidates are dealt into blocks.  In a block every dimension has a list of its
rows sorted by value.  A query walks the lists from their best ends down to the
depth at which no unmet row can reach its k-th score, which it carries from one
block to the next.  Rows met by then are scored; where the lists name more
entries than the block has rows, the whole block is scored in one product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import stored
from starmart.llm.links import by_meeting
from starmart.sources.tables import read_table

BLOCK_ROWS, QUERY_ROWS = 4096, 1024
#: Blocks of candidates that meet the same queries in one task.
BLOCKS_AT_ONCE = 4
#: Vectors with larger components have blocks of their own, whose products may need wider numbers.
WIDE = 1 << 20
LONG = np.iinfo(np.int64)


def _largest(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the vectors of each block, length and width."""
    for group in by_meeting(batches):
        kinds: dict[tuple[int, bool], list[tuple[int, list[int]]]] = {}
        for i, vector in zip(group.column("id").to_pylist(), group.column("vector").to_pylist()):
            wide = max(vector) >= WIDE or min(vector) <= -WIDE
            kinds.setdefault((len(vector), wide), []).append((i, vector))
        for (size, wide), rows in kinds.items():
            ids, values = np.array([i for i, _ in rows], np.int64), np.array([v for _, v in rows], np.int64 if wide else np.int32)
            yield pa.record_batch(
                {
                    "block": pa.array([group.column("meeting")[0].as_py()], pa.int64()),
                    "size": pa.array([size]),
                    "wide": pa.array([wide]),
                    "ids": pa.array([ids.tobytes()]),
                    "vectors": pa.array([values.tobytes()]),
                }
            )


def _blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Deal rows (id, vector) into numbered blocks of about ``block_rows``."""
    blocks = -(-rows.count() // block_rows) or 1
    dealt = rows.withColumn("meeting", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)))
    packed = dealt.repartition("meeting").sortWithinPartitions("meeting")
    return packed.mapInArrow(_packed, "block long, size long, wide boolean, ids binary, vectors binary")


def _unpacked(size: int, wide: bool, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.int64 if wide else np.int32).reshape(-1, size)


class SortedLists:
    """A block's vectors with, for every dimension, its rows in ascending order of value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.largest = ids, _largest(vectors)
        self.lists = np.argsort(vectors, axis=0, kind="stable")
        self.ordered = np.take_along_axis(vectors, self.lists, axis=0).astype(np.float64)
        self.typed = {vectors.dtype.type: vectors}

    def scores(self, query: np.ndarray, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Exact inner products, in the narrowest numbers that hold them; held at the limits of a long."""
        most = len(query) * self.largest * _largest(query)
        kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64 if most < 1 << 63 else object
        if kind not in self.typed:
            self.typed[kind] = next(iter(self.typed.values())).astype(kind)
        found = self.typed[kind][rows] @ query.astype(kind)
        return (np.clip(found, LONG.min, LONG.max) if kind is object else found).astype(np.int64)

    def stop(self, query: np.ndarray, least: int) -> int:
        """The smallest depth of the lists below which every row scores less than ``least``, else the number of rows."""
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        slack = len(query) * float(self.largest) * np.abs(query).max(initial=0) * 1e-12  # what doubles may be off
        low, high = 1, len(self.ids)
        while low < high:
            depth = (low + high) // 2
            bound = self.ordered[-depth, up] @ query[up] + self.ordered[depth - 1, down] @ query[down]
            low, high = (low, depth) if bound + slack < least else (depth + 1, high)
        return low

    def met(self, query: np.ndarray, depth: int) -> np.ndarray:
        """Rows among the best ``depth`` of any dimension's list."""
        return np.unique(np.concatenate([self.lists[-depth:, query > 0].ravel(), self.lists[:depth, query < 0].ravel()]))

    def top(self, query: np.ndarray, own: int, k: int, least: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but the query's own; ties go to smaller ids.

        Rows that score less than ``least``, if given, may be left out.
        """
        rows: np.ndarray | slice = slice(None)
        if least is not None:
            depth = self.stop(query.astype(np.float64), least)
            if depth * max(np.count_nonzero(query), 1) < len(self.ids):
                rows = self.met(query, depth)
        scores, found = self.scores(query, rows), self.ids[rows]
        other = found != own
        if least is not None:
            other &= scores >= least
        found, scores = found[other], scores[other]
        if len(scores) > k:
            cut = np.partition(scores, len(scores) - k)[len(scores) - k]
            found, scores = found[scores >= cut], scores[scores >= cut]
        best = np.lexsort((found, ~scores))[:k]
        return found[best], scores[best]


def _searched(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search blocks of candidates for blocks of queries; each query keeps its best scores from block to block."""
    group, asked = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["group"] != group:
                group, lists = row["group"], {}
            block = (row["block"], row["wide"])
            if block not in lists:
                lists[block] = SortedLists(*_unpacked(row["size"], row["wide"], row["ids"], row["vectors"]))
            if asked != (group, row["query_block"], row["query_wide"]):
                asked, best = (group, row["query_block"], row["query_wide"]), {}
            ids, queries = _unpacked(row["size"], row["query_wide"], row["query_ids"], row["query_vectors"])
            out = []
            for own, query in zip(ids.tolist(), queries):
                before = best.get(own, np.array([], np.int64))
                found, scores = lists[block].top(query, own, k, int(before[0]) if len(before) == k else None)
                best[own] = np.sort(np.concatenate([before, scores]))[-k:]
                out.append((np.full(len(found), own), found, scores))
            yield pa.record_batch(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))


def top_inner_products(
    candidates: DataFrame, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS
) -> DataFrame:
    """The k candidates of highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have id and vector (array of long).  Rows with the query's own
    id are no candidates; ties go to the smaller id, and repeated candidates each
    have a rank.  Null ids, null or empty vectors and null components take no
    part, nor do candidates of another length than the query.  Repeated queries
    count once.  Scores that a long does not hold are held at its limits.
    """
    valid = F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    blocks = stored(_blocks(candidates.filter(valid).select("id", "vector"), block_rows), "vector-blocks")
    blocks = blocks.withColumn("group", F.struct("size", F.floor(F.col("block") / BLOCKS_AT_ONCE).alias("part")))
    groups = blocks.select("group").distinct()
    asked = _blocks(queries.filter(valid).select("id", "vector").dropDuplicates(["id"]), query_rows)
    asked = asked.toDF("query_block", "size", "query_wide", "query_ids", "query_vectors")
    # Every block of queries goes to every group of blocks of its length: rows here are whole blocks.
    asked = asked.join(F.broadcast(groups), asked["size"] == groups["group.size"]).drop("size")
    # A merge join lets one block of queries meet all blocks of a group in turn.
    found = asked.join(blocks.hint("merge"), "group").mapInArrow(partial(_searched, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(vector: Column, steps: int = 64) -> Column:
    """floor(steps * x) of every component in double precision, held at the limits of a long; null if any is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches among all ``embeddings`` for every twentieth of them."""
    rows = read_table(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector"))
    return top_inner_products(rows, rows.filter("id % 20 = 0"), 20)
