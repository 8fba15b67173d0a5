"""Near-duplicate texts by Jaccard similarity of their word n-grams.

Candidates share a band of MinHash values.  A pair's values are then compared a
few at a time; it is dropped as soon as the posterior probability that its
similarity reaches the threshold falls below a tolerance.  Remaining pairs are
verified on their whole n-gram sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import links
from starmart.llm.common import stored
from starmart.sources.tables import read_table

WORDS = 5
THRESHOLD = 0.8
#: A pair of similarity 0.8 shares none of 24 bands of 5 values once in 14,000 times.
BANDS, BAND_ROWS = 24, 5
STEP = 20
TOLERANCE = 1e-5
SLICE_CHARS = 6_000_000
ITEM = pa.struct({"buckets": pa.list_(pa.int64()), "sketch": pa.binary()})


def least_matches(threshold: float, tolerance: float, values: int, step: int) -> list[tuple[int, int]]:
    """After each step, the matches a pair needs to stay: (values compared, least matches).

    With a uniform prior and m matches among n values, the probability of a
    similarity of at least t is that of at most m successes in n + 1 draws at t.
    """
    needed = []
    for n in range(step, values + 1, step):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append((n, m))
    return needed


def ngram_hashes(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' word n-grams, and where each text's begin, with a final end.

    Words are lower-cased and separated by white space.  A text of fewer than
    ``words`` words has one n-gram, all its words; one without words has none.
    """
    split = [(text or "").lower().split() for text in texts]
    counts = np.array([len(x) for x in split], np.int64)
    flat = np.fromiter((xxhash.xxh3_64_intdigest(w) for x in split for w in x), np.uint64, counts.sum())
    padded = np.zeros(len(flat) + len(split) * (words - 1) + words, np.uint64)
    starts = np.concatenate([[0], np.cumsum(counts + words - 1)])
    padded[np.arange(len(flat)) + np.repeat(np.arange(len(split)) * (words - 1), counts)] = flat
    size = len(padded) - words + 1
    mixed = np.zeros(size, np.uint64)
    for k in range(words):
        mixed = (mixed ^ padded[k : k + size]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    grams = np.where(counts == 0, 0, np.maximum(counts - words + 1, 1))
    ends = np.concatenate([[0], np.cumsum(grams)])
    return mixed[np.arange(ends[-1]) + np.repeat(starts[:-1] - ends[:-1], grams)], ends


def minhashes(hashes: np.ndarray, ends: np.ndarray, values: int) -> np.ndarray:
    """One row of ``values`` MinHash values for each text that has n-grams."""
    random = np.random.default_rng(7)
    factors, starts = random.integers(1, 2**63, values, np.uint64) * np.uint64(2) + np.uint64(1), ends[:-1][np.diff(ends) > 0]
    out = np.empty((len(starts), values), np.uint32)
    for k in range(values if len(starts) else 0):
        out[:, k] = np.minimum.reduceat(((hashes * factors[k]) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Runs of texts of a bounded total length; a longer text is a run of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > SLICE_CHARS:
            yield start, i
            start, size = i, 0
        size += len(text or "")
    if texts:
        yield start, len(texts)


def _sketches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for start, end in _slices(texts):
            hashes, ends = ngram_hashes(texts[start:end], words)
            has = np.diff(ends) > 0
            values = minhashes(hashes, ends, BANDS * BAND_ROWS)
            keys = np.zeros((len(values), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
            for k in range(BAND_ROWS):
                keys = (keys ^ values[:, k::BAND_ROWS]) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(31)
            short = values.astype(np.uint16)
            every = [None] * (end - start)
            for i, row, value in zip(np.flatnonzero(has), keys.view(np.int64), values.astype(np.uint16)):
                every[i] = {"buckets": row, "sketch": value.tobytes()}
            yield pa.record_batch(
                {
                    "id": batch.column("id").slice(start, end - start),
                    "digest": batch.column("digest").slice(start, end - start),
                    "item": pa.array(every, ITEM),
                }
            )


def _likely(needed: list[tuple[int, int]], sketches: list[bytes], i: int, others: np.ndarray) -> np.ndarray:
    """Rows of ``others`` whose values never fall behind the matches needed."""
    one = np.frombuffer(sketches[i], np.uint16)
    values = np.frombuffer(b"".join([sketches[j] for j in others]), np.uint16).reshape(len(others), -1)
    same, before = np.zeros(len(others), np.int64), 0
    for n, least in needed:
        same += (values[:, before:n] == one[before:n]).sum(axis=1)
        stay = same >= least
        others, values, same, before = others[stay], values[stay], same[stay], n
        if not len(others):
            break
    return others


def _similar(words: int, threshold: float, texts: pa.ChunkedArray) -> np.ndarray:
    """Which pairs of texts have n-gram sets of at least the threshold's similarity."""
    hashes, ends = ngram_hashes(texts.to_pylist(), words)
    rows = np.repeat(np.arange(len(texts)), np.diff(ends))
    order = np.lexsort((rows, hashes))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    sizes = np.bincount(rows, minlength=len(texts))
    _, column, holders = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    column, rows = np.unique(column[shared], return_inverse=True)[1], rows[shared]
    common, width = np.zeros((len(texts), len(texts)), np.float32), 4096
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(texts), min(width, int(column[high - 1]) - start + 1)), np.float32)
        part[rows[low:high], column[low:high] - start] = 1
        common += part @ part.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3


def near_duplicates(
    documents: DataFrame, text: str = "text", key: str = "doc_id", words: int = WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Group documents whose word n-gram sets are linked by Jaccard similarity.

    Returns one row per row of ``documents``: doc_id, class_id (the smallest key
    of its group, its own if it has no link) and n_links (other rows linked
    directly, exact copies included).  Texts that are null or hold no word link
    with nothing.  Rows without a key take no part: class_id is null, n_links 0.
    Repeated rows count as copies of each other; rows that share a key but not
    their text are taken as one document.
    """
    rows = documents.select(
        F.col(key).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
    ).withColumn("digest", F.concat(F.hex(F.xxhash64("text")), F.hex(F.hash("text"))))
    sketched = stored(
        rows.mapInArrow(
            partial(_sketches, words=words), "id long, digest string, item struct<buckets: array<long>, sketch: binary>"
        ),
        "sketches",
    )
    needed = least_matches(threshold, TOLERANCE, BANDS * BAND_ROWS, STEP)
    return links.linked_rows(
        sketched,
        rows.select("id", F.col("text").alias("content")),
        partial(_likely, needed),
        partial(_similar, words, threshold),
    ).withColumnRenamed("id", "doc_id")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group ``documents`` by five-word shingles with a similarity of 0.8 or more."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
