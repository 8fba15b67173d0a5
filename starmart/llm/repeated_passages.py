"""Removes passages that stand more than once in a corpus, by comparing sorted suffixes.

A passage of ``length`` bytes is repeated if it also starts anywhere else.
Sorting a suffix for every byte would take many times the corpus, so suffixes
are chosen by content: every passage has one anchor, the place within it where
the following bytes have the lowest hash.  Passages that follow each other and
share an anchor form a stretch.

Suffixes are known by two tokens: a hash of their leading bytes and one of the
whole stretch.  They are range-partitioned by sampled splitters, sorted in their
bucket and compared with their neighbours, those in other buckets included.
Where both tokens agree, the whole stretch is repeated.  Where only the leading
one does, as at the ends of a copy, the stretch's passages are sorted and
compared one by one in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import stored
from starmart.sources.tables import read_table

LENGTH = 200
#: Bytes of text that a task hashes at once; positions within them take 24 bits.
SLICE_BYTES = 1 << 20
_AT = np.uint64((1 << 24) - 1)
#: Suffixes that a bucket holds on average.
BUCKET_SUFFIXES = 1_000_000

_BYTES = np.random.default_rng(12).integers(0, 1 << 64, 256, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SUFFIX = "lead long, rest long, row long, start int, count int"

#: A stretch of text: row, where it starts in the row's text, its bytes.
Piece = tuple[int, int, bytes]


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    both = first * _MIX + second
    return both ^ (both >> np.uint64(29))


class Hashes:
    """Hashes of the bytes from every position of a text on, for windows of ``widths``, ascending powers of two."""

    def __init__(self, data: bytes, *widths: int):
        now, width = _BYTES[np.frombuffer(data, np.uint8)], 1
        self.by_width, self.widest = {}, widths[-1]
        while width < self.widest:
            if width in widths:
                self.by_width[width] = now
            after = np.zeros_like(now)
            after[:-width] = now[width:]
            now, width = _joined(now, after), width * 2
        self.by_width[width] = now

    def of(self, at: np.ndarray, size: np.ndarray | int, width: int | None = None) -> np.ndarray:
        """Hash of ``size`` bytes at each position: up to three windows that cover them."""
        width = width or self.widest
        one, last = self.by_width[width], at + size - width
        return _joined(_joined(one[at], one[(at + last) // 2]), one[last])


def _power(size: int) -> int:
    return 1 << (size.bit_length() - 1)


def _slices(pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
    held, size = [], 0
    for piece in pieces:
        if held and size + len(piece[2]) > SLICE_BYTES:
            yield held
            held, size = [], 0
        held.append(piece)
        size += len(piece[2])
    if held:
        yield held


def _starts(pieces: list[Piece], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each passage that lies within a piece: its place in the joined pieces, its piece, its place in the text."""
    sizes = np.array([len(data) for *_, data in pieces])
    counts = sizes - length + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    within = np.arange(counts.sum()) - (np.cumsum(counts) - counts)[piece]
    return within + (np.cumsum(sizes) - sizes)[piece], piece, within + np.array([start for _, start, _ in pieces])[piece]


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The lowest of ``size`` values from each position on."""
    width = 1
    while width * 2 <= size:
        values = np.minimum(values, np.append(values[width:], values[-1:].repeat(width)))
        width *= 2
    return np.minimum(values, np.append(values[size - width :], values[-1:].repeat(size - width)))


def anchored(pieces: list[Piece], length: int) -> pa.RecordBatch:
    """Suffixes at anchors: hash of the leading half passage and of the whole stretch."""
    lead = length // 2
    data = b"".join(data for *_, data in pieces)
    hashes = Hashes(data, _power(lead), _power(length))
    at, piece, start = _starts(pieces, length)
    leads = hashes.of(np.arange(len(data) - lead + 1), lead, _power(lead))
    lowest = _lowest(leads & ~_AT | np.arange(len(leads), dtype=np.uint64), length - lead + 1)
    anchor = (lowest[at] & _AT).astype(np.int64)
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(piece, prepend=-1) != 0))
    counts = np.diff(np.append(first, len(at)))
    rest = hashes.of(at[first], counts + length - 1)
    return _suffixes(leads[anchor[first]], rest, pieces, piece[first], start[first], counts)


def single(pieces: list[Piece], length: int) -> pa.RecordBatch:
    """A suffix for every passage of the pieces: hashes of its beginning and of the whole passage."""
    hashes = Hashes(b"".join(data for *_, data in pieces), _power(length))
    at, piece, start = _starts(pieces, length)
    return _suffixes(hashes.by_width[hashes.widest][at], hashes.of(at, length), pieces, piece, start, np.ones(len(at)))


def _suffixes(lead: np.ndarray, rest: np.ndarray, pieces: list[Piece], piece: np.ndarray, start: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    row = np.array([row for row, *_ in pieces], np.int64)[piece]
    columns = [lead.view(np.int64), rest.view(np.int64), row, start.astype(np.int32), count.astype(np.int32)]
    return pa.record_batch(columns, ["lead", "rest", "row", "start", "count"])


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Positions in the order of the keys; a key is only looked at among those that earlier ones leave equal."""
    order = np.argsort(keys[0])
    for before, key in enumerate(keys[1:], 1):
        same = np.ones(max(len(order) - 1, 0), bool)
        for other in keys[:before]:
            same &= other[order[1:]] == other[order[:-1]]
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same)[: len(order)])
        group = np.cumsum(~np.append(False, same)[: len(order)])[tied]
        order[tied] = order[tied][np.lexsort((key[order[tied]], group))]
    return order


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort a bucket and keep suffixes that have something in common with a neighbour, and the bucket's ends."""
    bucket = pa.Table.from_batches(list(batches), schema=pa.schema(
        {"lead": pa.int64(), "rest": pa.int64(), "row": pa.int64(), "start": pa.int32(), "count": pa.int32()}
    ))
    if not len(bucket):
        return
    lead, rest = bucket.column("lead").to_numpy(), bucket.column("rest").to_numpy()
    order = multikey_order([lead, rest])
    lead, rest = lead[order], rest[order]
    alike, equal = lead[1:] == lead[:-1], rest[1:] == rest[:-1]
    same, mixed = (np.append(x, False) | np.append(False, x) for x in (alike & equal, alike & ~equal))
    edge = np.zeros(len(order), bool)
    edge[[0, -1]] = True
    kept = same | mixed | edge
    found = bucket.select(["row", "start", "count"]).take(pa.array(order[kept]))
    tokens = [pa.array(x[kept], mask=~edge[kept]) for x in (lead, rest)]
    columns = [*(c.combine_chunks() for c in found.columns), *tokens, *(pa.array(x[kept]) for x in (same, mixed, edge))]
    yield from pa.Table.from_arrays(
        columns, ["row", "start", "count", "lead", "rest", "same", "mixed", "edge"]
    ).to_batches(max_chunksize=100_000)


def matching_suffixes(suffixes: DataFrame, buckets: int) -> DataFrame:
    """Suffixes whose leading token another one shares: row, start, count, same and mixed.

    same: another suffix has both tokens; mixed: one has the leading token only.
    Of many equal suffixes, at least one is mixed where that holds for any.
    Equal suffixes are told apart by their place, so a bucket can end among them.
    """
    near = suffixes.repartitionByRange(buckets, "lead", "rest", "row", "start").mapInArrow(
        _compared, "row long, start int, count int, lead long, rest long, same boolean, mixed boolean, edge boolean"
    )
    near = stored(near, "suffixes")
    edges = near.filter("edge")
    twins = edges.groupBy("lead", "rest").agg(F.count("*").alias("twins"))
    kinds = twins.groupBy("lead").agg(F.count("*").alias("kinds"))
    across = edges.join(twins, ["lead", "rest"]).join(kinds, "lead").select(
        "row", "start", "count", (F.col("same") | (F.col("twins") > 1)).alias("same"), (F.col("mixed") | (F.col("kinds") > 1)).alias("mixed")
    )
    return near.filter("not edge").select("row", "start", "count", "same", "mixed").union(across)


def _whole(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[Piece]:
    """Texts as pieces that overlap by a passage less a byte, so that each passage lies in one."""
    size = SLICE_BYTES - length
    for batch in batches:
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
            data = (text or "").encode()
            for start in range(0, len(data) - length + 1, size):
                yield row, start, data[start : start + size + length - 1]


def _parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[Piece]:
    for batch in batches:
        for row, text, parts in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "parts"))):
            data = (text or "").encode()
            for part in parts:
                yield row, part["start"], data[part["start"] : part["start"] + part["count"] + length - 1]


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping spans and take them out of the texts."""
    for batch in batches:
        sizes, spans, kept = [], [], []
        for text, parts in zip(batch.column("text").to_pylist(), batch.column("parts")):
            data = (text or "").encode()
            steps = np.zeros(len(data) + 1, np.int32)
            if parts.is_valid:
                np.add.at(steps, parts.values.field("start").to_numpy(), 1)
                np.add.at(steps, parts.values.field("end").to_numpy(), -1)
            inside = np.cumsum(steps) > 0
            cuts = np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2).tolist()
            sizes.append(len(data))
            spans.append([{"start": a, "end": b} for a, b in cuts])
            kept.append(b"".join(data[a:b] for a, b in zip([0, *(b for _, b in cuts)], [*(a for a, _ in cuts), len(data)])))
        kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        yield pa.record_batch([batch.column("key"), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())], ["key", "n_bytes", "spans", "kept"])


def remove_repeats(documents: DataFrame, length: int = LENGTH, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Take every passage of ``length`` bytes that also starts elsewhere out of the texts, all its occurrences alike.

    Returns a row per row of ``documents``: key, n_bytes, spans (start and end of
    the removed stretches, which neither touch nor overlap) and kept (the bytes
    left; a stretch can begin within a character).  Passages are judged on the
    texts as given, never across two texts.  Null texts are empty.  Repeated rows
    are copies of each other.  Rows are told apart by a 64-bit hash of key and
    text, passages by 128 bits.
    """
    rows = documents.select(
        F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"), F.xxhash64(key, text).alias("row")
    )
    size = documents.agg(F.coalesce(F.sum(F.octet_length(F.col(text).cast("string"))), F.lit(0))).first()[0]
    # Anchors are half a passage apart at most, and half of that on average.
    found = matching_suffixes(_emitted(rows, _whole, anchored, length), _buckets(size * 4 // length))
    stretches = found.filter("mixed").select("row", "start", "count")
    passages = stretches.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    parts = stretches.groupBy("row").agg(F.collect_set(F.struct("start", "count")).alias("parts"))
    unclear = matching_suffixes(_emitted(rows.join(parts, "row"), _parts, single, length), _buckets(passages))
    repeated = found.filter("same").select("row", "start", _end(length)).union(unclear.filter("same").select("row", "start", _end(length)))
    spans = repeated.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("parts"))
    return rows.join(spans, "row", "left").select("key", "text", "parts").mapInArrow(
        _kept, "key long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    )


def _emitted(rows: DataFrame, cut, suffixes, length: int) -> DataFrame:
    def emitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(partial(suffixes, length=length), _slices(cut(batches, length)))

    return rows.mapInArrow(emitted, _SUFFIX)


def _buckets(suffixes: int) -> int:
    return max(1, -(-suffixes // BUCKET_SUFFIXES))


def _end(length: int) -> Column:
    return (F.col("start") + F.col("count") + length - 1).alias("end")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each of ``documents`` once repeated passages of 200 bytes are removed."""
    found = remove_repeats(read_table(spark, source_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        F.col("key").alias("doc_id"),
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
