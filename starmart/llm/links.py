"""Linking similar rows: candidate buckets, exact comparison, connected components.

Similarity joins share one course.  Every row has bucket keys (rows that share
one may be similar) and a small sketch.  Rows of a bucket meet in tasks of
bounded size, where sketches rule out most pairs; what remains forms candidate
components.  Only their members' contents travel, once, to be compared exactly.
No list of pairs is ever made: tasks return counts and spanning links, so the
output grows with the rows even where thousands of rows resemble each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import stored

BLOCK_ROWS = 2048


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (a, b): columns id, component.

    Alternates two star contractions, each one aggregation and one join, until
    every component is a star around its smallest node.
    """
    edges = stored(edges.filter("a <> b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = state
        edges = stored(_small_stars(_large_stars(edges)), "links")


def _large_stars(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_stars(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def meetings(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal rows (id, bucket) into meetings so that any two of a bucket share exactly one or two.

    A bucket of up to ``block_rows`` rows is one meeting.  A larger one is cut
    into blocks, and every two of its blocks meet.  Buckets of one row are left
    out.  Returns id, meeting and side: whether the row is from the second block.
    """
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / block_rows).cast("int")
    dealt = rows.join(sizes, "bucket").select(
        "id", "bucket", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"), blocks.alias("blocks")
    )
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id",
        F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"),
        (F.col("block") > F.col("other")).alias("side"),
    )


def by_meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole meetings from batches sorted by their ``meeting`` column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("meeting").to_numpy()
        if not len(keys):
            continue
        if held and held[-1].column("meeting")[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def candidate_links(
    items: DataFrame, likely: Callable[[list[bytes], int, np.ndarray], np.ndarray], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Spanning links (a, b) between rows whose sketches do not rule out similarity.

    ``items`` has id, buckets (array of keys) and sketch (binary).
    ``likely(sketches, i, others)`` returns which of ``others`` may be similar to
    row ``i``.  A row is not compared with rows already joined to it.
    """
    met = meetings(items.select("id", F.explode("buckets").alias("bucket")), block_rows)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_meeting(batches):
            ids, first = np.unique(group.column("id").to_numpy(), return_index=True)
            sketches = group.column("sketch").take(pa.array(first)).to_pylist()
            label, found = np.arange(len(ids)), []
            for i in range(len(ids) - 1):
                others = i + 1 + np.flatnonzero(label[i + 1 :] != label[i])
                if len(others):
                    for root in np.unique(label[likely(sketches, i, others)]):
                        low, high = sorted((root, label[i]))
                        found.append((ids[low], ids[high]))
                        label[label == high] = low
            if found:
                a, b = zip(*found)
                yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (
        met.select("id", "meeting")
        .join(items.select("id", "sketch"), "id")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(links, "a long, b long")
    )


def exact_links(
    members: DataFrame, contents: DataFrame, similar: Callable[[pa.ChunkedArray], np.ndarray], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compare all members of each candidate component: id, n_links, component.

    ``members`` has id, component and copies (how many rows have this content);
    ``contents`` has id and content.  ``similar(contents)`` returns the square
    boolean matrix of exact links.  ``n_links`` counts the rows linked directly,
    each copy of them.  Rows without a link to different content are left out.
    """
    met = meetings(members.select("id", F.col("component").alias("bucket")), block_rows)
    met = met.join(members.select("id", "copies"), "id")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_meeting(batches):
            ids, first = np.unique(group.column("id").to_numpy(), return_index=True)
            side = group.column("side").to_numpy()[first]
            copies = group.column("copies").to_numpy()[first]
            linked = similar(group.column("content").take(pa.array(first)))
            np.fill_diagonal(linked, False)
            if side.any():
                linked &= side[:, None] != side[None, :]
            low = np.where(linked.any(axis=1), np.minimum(ids, ids[linked.argmax(axis=1)]), ids)
            root = _spread(linked, low)
            has = linked.any(axis=1)
            yield pa.record_batch({"id": ids[has], "links": (linked @ copies)[has], "root": root[has]})

    found = stored(
        met.join(contents, "id")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(compared, "id long, links long, root long"),
        "links",
    )
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return found.groupBy("id").agg(F.sum("links").alias("n_links")).join(components, "id")


def _spread(linked: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Smallest id reachable over the links of one meeting."""
    a, b = np.nonzero(linked)
    while True:
        lower = low.copy()
        np.minimum.at(lower, a, low[b])
        if (lower == low).all():
            return low
        low = lower


def linked_rows(
    sketched: DataFrame,
    contents: DataFrame,
    likely: Callable[[list[bytes], int, np.ndarray], np.ndarray],
    similar: Callable[[pa.ChunkedArray], np.ndarray],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group rows by links between similar contents: id, class_id, n_links for each row.

    ``sketched`` is a stored table of id, digest (equal for equal contents) and
    item (struct of buckets, an array of keys, and sketch; null if the row links
    with nothing).  ``contents`` has id and content.  Equal contents are
    compared once and count as linked with each other.
    """
    distinct = stored(
        sketched.filter("id is not null and item is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.min_by("item", "id").alias("item")),
        "distinct",
    ).withColumnRenamed("first", "id")
    members = connected_components(candidate_links(distinct.select("id", "item.*"), likely, block_rows))
    members = stored(members.join(distinct.select("id", "copies"), "id"), "members")
    linked = exact_links(members, contents, similar, block_rows)
    classes = distinct.select("digest", "id", "copies").join(linked, "id", "left").select(
        "digest",
        F.coalesce("component", "id").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    able = F.col("id").isNotNull() & F.col("item").isNotNull()
    return (
        sketched.select("id", F.when(able, F.col("digest")).alias("digest"))
        .join(classes, "digest", "left")
        .select("id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
