"""Ranked lexical search: the documents that match the terms of each item best.

An item's terms have lists of the documents that hold them.  The short lists are
summed term by term; their sums then act as one more list, with a known highest
value, beside the long lists.  These are walked document by document, in blocks:
blocks and documents whose highest possible score stays below the best ones
found so far are skipped.

Only documents' counts of the items' terms are stored, so texts are read once
for every block of items.  Each task ranks its own documents; the few best of
every task are ranked together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import stored
from starmart.sources.tables import read_table

#: What a term is made of: ASCII letters and digits, and all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CUT = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
BEST = 50
#: Terms of the items that are answered together; more items take further passes over the documents.
PASS_TERMS = 1_000_000
#: A list is short if it holds up to this share of a task's documents.
SHORT_SHARE = 1 / 16
#: Postings that a task ranks together, and documents that are skipped together.
SHARD_POSTINGS = 4_000_000
BLOCK_DOCUMENTS = 1024


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text in order; only A-Z are lower-cased."""
    return (text or "").encode().lower().translate(_CUT).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


class TermList:
    """Documents that hold a term, ascending, with what the term adds to their scores."""

    def __init__(self, documents: np.ndarray, adds: np.ndarray):
        self.documents, self.adds = documents, adds

    @cached_property
    def blocks(self) -> dict[int, tuple[int, int, int]]:
        """By block of documents: where its part of the list starts and ends, and the highest value in it."""
        numbers, starts = np.unique(self.documents // BLOCK_DOCUMENTS, return_index=True)
        if not len(starts):
            return {}
        highest = np.maximum.reduceat(self.adds, starts)
        ends = [*starts[1:].tolist(), len(self.documents)]
        return dict(zip(numbers.tolist(), zip(starts.tolist(), ends, highest.tolist())))


class Best:
    """The best documents found so far for an item: highest score first, then smallest id."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a further document needs."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[enough]]), np.concatenate([self.ids, ids[enough]])
        first = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[first], ids[first]


def rank_shard(ids: np.ndarray, lists: list[TermList], best: Best) -> None:
    """Add the documents of one shard to an item's best; ``lists`` has a list for each of its terms."""
    short = [x for x in lists if len(x.documents) <= len(ids) * SHORT_SHARE]
    sums = np.zeros(len(ids), np.int64)
    for one in short:
        sums[one.documents] += one.adds
    touched = np.flatnonzero(sums)
    lists = [TermList(touched, sums[touched]), *(x for x in lists if len(x.documents) > len(ids) * SHORT_SHARE)]
    bounds: Counter[int] = Counter()
    for one in lists:
        for block, (_, _, highest) in one.blocks.items():
            bounds[block] += highest
    for block, bound in bounds.most_common():
        if bound < best.least:
            break
        _rank_block(block, ids, [(x, *x.blocks[block]) for x in lists if block in x.blocks], best)


def _rank_block(block: int, ids: np.ndarray, parts: list[tuple[TermList, int, int, int]], best: Best) -> None:
    """Score the documents of a block that can still be among the best."""
    parts.sort(key=lambda part: part[3])
    below = np.cumsum([0, *(part[3] for part in parts)])  # what the lists before each one can add at most
    base, least = block * BLOCK_DOCUMENTS, best.least
    scores = np.zeros(BLOCK_DOCUMENTS, np.int64)
    first = int(np.searchsorted(below[1:], least))  # a document in no list from here on stays below
    for one, start, end, _ in parts[first:]:
        scores[one.documents[start:end] - base] += one.adds[start:end]
    alive = np.flatnonzero(scores)
    for (one, start, end, _), rest in zip(reversed(parts[:first]), below[first:0:-1]):
        alive = alive[scores[alive] + rest >= least]
        held = one.documents[start:end]
        at = np.minimum(np.searchsorted(held, alive + base), len(held) - 1)
        found = held[at] == alive + base
        scores[alive[found]] += one.adds[start:end][at[found]]
    best.add(scores[alive], ids[alive + base])


def _counted(batches: Iterator[pa.RecordBatch], slots: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per document: all its terms, and how often it holds each of the items' terms."""
    for batch in batches:
        sizes, held, times = [], [], []
        for text in batch.column("text").to_pylist():
            found = terms_of(text)
            counts = Counter(map(slots.get, found))
            counts.pop(None, None)
            sizes.append(len(found))
            held.append(np.fromiter(counts, np.int32, len(counts)))
            times.append(np.fromiter(counts.values(), np.int64, len(counts)))
        ends = np.cumsum([0, *map(len, held)], dtype=np.int32)
        lists = [pa.ListArray.from_arrays(ends, np.concatenate(x)) for x in (held, times)] if sizes else [[], []]
        yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], _COUNTS)


_COUNTS = pa.schema(
    {"doc_id": pa.int64(), "size": pa.int64(), "terms": pa.list_(pa.int32()), "times": pa.list_(pa.int64())}
)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("terms").flatten())
        if size > SHARD_POSTINGS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _lists(shard: pa.Table, weights: np.ndarray, documents: int, length: int) -> list[TermList]:
    """The list of every term, numbered as in ``weights``."""
    held = shard.column("terms").combine_chunks()
    terms = held.flatten().to_numpy()
    times = shard.column("times").combine_chunks().flatten().to_numpy()
    at = np.repeat(np.arange(len(shard)), np.diff(held.offsets.to_numpy()))
    # 50 * size * documents can outgrow 64 bits for the very longest texts, so Python's integers are used.
    sizes = np.array([50 + 50 * size * documents // length for size in shard.column("size").to_pylist()], np.int64)
    adds = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * sizes[at]))
    order = np.argsort(terms, kind="stable")
    cuts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
    return [TermList(at[order[a:b]], adds[order[a:b]]) for a, b in zip(cuts[:-1], cuts[1:])]


def _terms_column(text: Column) -> Column:
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))


def rank_documents(documents: DataFrame, items: DataFrame, best: int = BEST, pass_terms: int = PASS_TERMS) -> DataFrame:
    """The ``best`` highest-scoring ``documents`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank, doc_id and score.  Equal scores rank by ascending
    doc_id; scores of 0 are left out.  Other columns of either table are
    ignored.  Texts of the same item_id, null included, make up one item;
    repeated items change nothing.  Null and empty texts have no terms.
    Documents without an id count for the terms' weights and are not ranked;
    repeated documents are ranked each.
    """
    wanted = items.select(F.col("item_id").cast("long"), F.explode(_terms_column(F.col("text"))).alias("term")).distinct()
    wanted = stored(wanted, "item-terms")
    passes = max(1, -(-wanted.count() // pass_terms))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for number in range(passes):
        one = _rank_items(texts, wanted.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number), best)
        found = one if found is None else found.union(one)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).select(
        "item_id", "rank", "doc_id", "score"
    )


def _rank_items(texts: DataFrame, wanted: DataFrame, best: int) -> DataFrame:
    """Every task's best documents for the items of one pass."""
    spark, slots, terms = texts.sparkSession, {}, {}
    for item, term in wanted.toLocalIterator():
        terms.setdefault(item, []).append(slots.setdefault(term.encode(), len(slots)))
    shared = spark.sparkContext.broadcast(slots)
    counts = stored(
        texts.mapInArrow(lambda batches: _counted(batches, shared.value), "doc_id long, size long, terms array<int>, times array<long>"),
        "term-counts",
    )
    total, length = counts.filter("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.zeros(len(slots), np.int64)
    for slot, holding in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[slot] = term_weight(total, holding)
    items = spark.sparkContext.broadcast((list(terms.items()), weights))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights = items.value
        tops = [Best(best) for _ in terms]
        for shard in _shards(batches):
            shard = shard.sort_by("doc_id")
            ids, lists = shard.column("doc_id").to_numpy(), _lists(shard, weights, total, length)
            for (_, slots), top in zip(terms, tops):
                rank_shard(ids, [lists[slot] for slot in slots], top)
        for (item, _), top in zip(terms, tops):
            yield pa.record_batch({"item_id": pa.array([item] * len(top.ids), pa.int64()), "doc_id": top.ids, "score": top.scores})

    return counts.filter("doc_id is not null and size(terms) > 0").mapInArrow(ranked, "item_id long, doc_id long, score long")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that best match each ``benchmark`` item."""
    return rank_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
