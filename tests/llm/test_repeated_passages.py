"""Removed passages against looking up every passage of every text."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from starmart.llm import repeated_passages
from starmart.llm.repeated_passages import documents_without_repeats, multikey_order, remove_repeats
from starmart.sources.tables import read_table


def expected(rows, length):
    texts = [(key, (text or "").encode()) for key, text in rows]
    counts = Counter(data[i : i + length] for _, data in texts for i in range(len(data) - length + 1))
    for key, data in texts:
        inside = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                inside[i : i + length] = b"\1" * length
        edges = [i for i in range(len(data) + 1) if (i < len(data) and inside[i]) != (i > 0 and inside[i - 1])]
        yield key, len(data), list(zip(edges[::2], edges[1::2])), bytes(b for b, gone in zip(data, inside) if not gone)


def made_up(length):
    """Made-up texts with shared passages around the limit, periodic parts, near copies and odd characters."""
    dice = random.Random(length)
    word = lambda: "".join(dice.choices("abcdefgé漢 ", k=dice.randrange(2, 9)))
    passages = ["".join(word() for _ in range(dice.randrange(length // 8, length // 2))) for _ in range(12)]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(dice.randrange(0, 5)):
            parts.append("".join(word() for _ in range(dice.randrange(0, 30))))
            passage = dice.choice(passages)
            cut = dice.randrange(0, len(passage) // 2)
            parts.append(passage[cut:] if dice.random() < 0.5 else passage[: len(passage) - cut])
        texts.append("".join(parts))
    near = texts[7][:100] + "!" + texts[7][100:]
    return [*texts, texts[5], near, "ab" * length * 2, "xab" + "ab" * length, "z" * (length + 1), "y" * length, "y" * (length - 1), ""]


@pytest.mark.parametrize("length, bucket", [(200, 1_000_000), (40, 50), (33, 300)])
def test_equals_looking_up_every_passage(spark, monkeypatch, length, bucket):
    monkeypatch.setattr(repeated_passages, "BUCKET_SUFFIXES", bucket)
    rows = [*enumerate(made_up(length)), (None, "no key " * 9), (500, None), (501, "same row " * length), (501, "same row " * length)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "2 as start", "3 as key", "4 as parts")
    found = [(r.key, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in remove_repeats(frame, length).collect()]
    for one, other in zip(sorted(found, key=str), sorted(expected(rows, length), key=str), strict=True):
        assert one == other


def test_copies_longer_than_a_slice(spark):
    size = repeated_passages.SLICE_BYTES + 100_000
    text = "".join(random.Random(6).choices("abcdefghijklmnop", k=size))
    at = repeated_passages.SLICE_BYTES - 150
    frame = spark.createDataFrame([(1, text), (2, text[:at] + "!" + text[at + 1 :])], "doc_id long, text string")
    for row in remove_repeats(frame).collect():
        assert list(map(tuple, row.spans)) == [(0, at), (at + 1, size)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_order_by_several_keys():
    dice = np.random.default_rng(1)
    keys = [dice.integers(0, 4, 500) for _ in range(3)]
    order = multikey_order(keys)
    assert [tuple(k[i] for k in keys) for i in order] == sorted(zip(*keys))
    assert len(multikey_order([np.array([]), np.array([])])) == 0


def test_documents(spark, odd_dir):
    rows = [tuple(r) for r in read_table(spark, odd_dir, "documents").select("doc_id", "text").collect()]
    wanted = [
        (key, size, sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest())
        for key, size, spans, kept in expected(rows, 200)
    ]
    assert sorted(map(tuple, documents_without_repeats(spark, odd_dir).collect()), key=str) == sorted(wanted, key=str)
