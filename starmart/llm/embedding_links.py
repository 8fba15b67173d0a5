"""Near-duplicate embeddings by randomised-rotation binary codes.

A vector is rotated at random and kept as the signs of its components, with a
factor that corrects the inner product taken with the signs instead of the
vector.  The corrected product is an unbiased estimate with a known error; only
where the estimate plus its error bound reaches the threshold is the cosine
computed from the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import links
from starmart.llm.common import stored
from starmart.sources.tables import read_table

THRESHOLD = 0.95
#: Share of pairs at the threshold that may meet in no bucket.
MISSED = 1e-3
#: Dimensions of the rotated codes; longer vectors use the next power of two.
CODE_BITS = 128
#: Standard errors that the estimate may be off.
ERRORS = 4.0
LEVELS = 127


def bucket_plan(rows: int, threshold: float = THRESHOLD, missed: float = MISSED) -> tuple[int, int]:
    """Signs per bucket key, and bucket keys per vector, for a number of vectors.

    Two vectors at an angle a agree in a random sign with probability 1 - a/pi.
    Keys of a little over log2(rows) signs keep buckets of unlike vectors small.
    """
    signs = ceil(log2(max(rows, 2))) + 2
    return signs, ceil(log(missed) / log(1 - (1 - acos(threshold) / pi) ** signs))


def rotation(size: int) -> np.ndarray:
    """Random orthonormal map from ``size`` dimensions to those of the codes."""
    width = max(CODE_BITS, 1 << (size - 1).bit_length())
    q, _ = np.linalg.qr(np.random.default_rng(size).standard_normal((width, size)))
    return q.T


def valid_vectors(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length: positions and values of vectors that are finite and not zero."""
    by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
    for i, vector in enumerate(column.to_pylist()):
        if vector and None not in vector:
            by_size.setdefault(len(vector), []).append((i, np.array(vector, np.float64)))
    out = {}
    for size, found in by_size.items():
        at, values = np.array([i for i, _ in found]), np.stack([v for _, v in found])
        ok = np.isfinite(values).all(axis=1) & values.any(axis=1)
        out[size] = at[ok], values[ok]
    return out


def _sketches(signs: int, tables: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket keys; and signs, correction factor and coarse components of the rotated vector."""
    for batch in batches:
        items: list[dict | None] = [None] * len(batch)
        for size, (at, vectors) in valid_vectors(batch.column("content")).items():
            unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            planes = np.random.default_rng(size + 1).standard_normal((size, signs * tables))
            bits = (unit @ planes > 0).reshape(len(at), tables, signs)
            keys = np.zeros((len(at), tables), np.uint64) + np.arange(tables, dtype=np.uint64) + np.uint64(size << 20)
            for k in range(signs):
                keys = (keys ^ bits[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(31)
            turned = unit @ rotation(size)
            factor = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
            scale = np.abs(turned).max(axis=1) / LEVELS
            coarse = np.rint(turned / scale[:, None]).astype(np.int8)
            heads = np.stack([factor, scale], axis=1).astype(np.float32)
            for i, key, head, code, parts in zip(at, keys.view(np.int64), heads, np.packbits(turned > 0, axis=1), coarse):
                items[i] = {"buckets": key, "sketch": head.tobytes() + code.tobytes() + parts.tobytes()}
        kind = pa.struct({"buckets": pa.list_(pa.int64()), "sketch": pa.binary()})
        yield pa.record_batch({"id": batch.column("id"), "digest": batch.column("digest"), "item": pa.array(items, kind)})


def _likely(threshold: float, sketches: list[bytes], i: int, others: np.ndarray) -> np.ndarray:
    """Rows of ``others`` whose inner product with row ``i`` may reach the threshold."""
    width = (len(sketches[i]) - 8) * 8 // 9
    others = others[[len(sketches[j]) == len(sketches[i]) for j in others]]
    raw = np.frombuffer(b"".join([sketches[j][: 8 + width // 8] for j in others]), np.uint8).reshape(len(others), -1)
    factor = np.ascontiguousarray(raw[:, :4]).view(np.float32)[:, 0]
    code = np.unpackbits(raw[:, 8:], axis=1).astype(np.float32) * 2 - 1
    one = np.frombuffer(sketches[i], np.int8, offset=8 + width // 8) * np.frombuffer(sketches[i], np.float32, 2)[1]
    estimate = code @ one.astype(np.float32) / np.sqrt(width) / factor
    error = ERRORS * np.sqrt((1 - factor**2) / factor**2 / (width - 1))
    return others[estimate + error >= threshold]


def _similar(threshold: float, vectors: pa.ChunkedArray) -> np.ndarray:
    values = np.stack([np.array(v, np.float64) for v in vectors.to_pylist()])
    values /= np.abs(values).max(axis=1, keepdims=True)
    length = np.linalg.norm(values, axis=1)
    return values @ values.T / (length[:, None] * length[None, :]) >= threshold


def near_vectors(
    embeddings: DataFrame, vector: str = "embedding", key: str = "vec_id", threshold: float = THRESHOLD
) -> DataFrame:
    """Link vectors of a cosine of at least ``threshold``: one row per row of ``embeddings``.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest key reachable over links) and kept (whether that is the row's own).
    Vectors that are null, zero, or hold null or non-finite components link with
    nothing, nor do vectors of different lengths.  Rows without a key have a
    null component and are not kept.
    """
    rows = embeddings.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("content"))
    rows = rows.withColumn("digest", F.concat(F.hex(F.xxhash64("content")), F.hex(F.hash("content"))))
    signs, tables = bucket_plan(rows.count(), threshold)
    sketched = stored(
        rows.mapInArrow(
            partial(_sketches, signs, tables), "id long, digest string, item struct<buckets: array<long>, sketch: binary>"
        ),
        "sketches",
    )
    linked = links.linked_rows(
        sketched, rows.select("id", "content"), partial(_likely, threshold), partial(_similar, threshold)
    )
    return linked.select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        F.coalesce(F.col("id") == F.col("class_id"), F.lit(False)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link all ``embeddings`` of a cosine of 0.95 or more."""
    return near_vectors(read_table(spark, source_dir, "embeddings"))
