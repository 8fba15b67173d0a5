"""Which tokens of one tokenizer stand where those of another stand.

Two tokenizers cut the same bytes differently.  Places where a token of each
ends cut a text into groups, the smallest stretches that both cover with whole
tokens; the tokens of a group are linked.  How many documents link two ids tells
which token of one vocabulary corresponds to which of the other.

The spans that the tokenizers report are coarse cuts: they count characters, or
hide the bytes within one.  Where a span does not tell a token's own bytes, the
decoded bytes place its end.  Both tokenizers cut before a space between words,
so a task aligns every word it meets once and puts documents together from them.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.bpe import Vocabulary
from starmart.llm.common import stored
from starmart.sources.tables import read_table

#: A single space between words; U+180E is white space to some tokenizers only.
_CUT = re.compile(r"(?<=[^\s\u180e]) (?=[^\s\u180e])")
_OTHER_SPACE = re.compile(r"[^\S \n]|\u180e")
#: Words that are encoded as one text.
CHUNK_WORDS = 500
#: Bytes of words and their alignments that a task remembers before it starts anew.
REMEMBERED_BYTES = 144_000_000
SLICE_CHARS = 2_000_000
#: Pairs of ids whose counts every task holds: those with at least this part of all links.  The others are joined.
FREQUENT_PAIRS = 1 << 20
_SHIFT = 32

Word = tuple[int, int, int, bytes, bytes]


def words_of(text: str) -> list[str]:
    """Cut a text before the single spaces between its words, without those spaces."""
    if text[0].isspace() or text[-1].isspace() or "  " in text or " \n" in text or "\n " in text or _OTHER_SPACE.search(text):
        return _CUT.split(text)
    return text.split(" ")


def token_ends(coarse: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Byte offsets of token ends, from the ends of reported spans and the sizes of decoded tokens.

    A span is clear if it is as long as its token.  Tokens that share a
    character have spans of other lengths; they follow the last clear one.
    """
    clear = np.diff(coarse, prepend=0) == sizes
    last = np.maximum.accumulate(np.where(clear, np.arange(len(coarse)), -1))
    total = np.cumsum(sizes)
    return np.where(last < 0, total, coarse[last] + total - total[last])


class Aligner:
    """Aligns words by two tokenizers: a byte-level one (a) and one of pieces with byte fallback (b)."""

    def __init__(self, json: str, tokens: list[bytes], model: bytes):
        self.a, self.a_tokens = Tokenizer.from_str(json), tokens
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [b.id_to_piece(i) for i in range(b.vocab_size())]
        self.b_tokens = [
            bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        if any(b" " in token.lstrip(b" ") for token in self.b_tokens):
            raise ValueError("the second tokenizer has pieces that span words")
        # Each id as text, by what follows it: a further id of its side, or what comes after that side.
        count = max(len(self.a_tokens), len(self.b_tokens))
        self.shown = [f"{i}{mark}" for mark in ",|;" for i in range(count)]
        self.shown_sizes = np.fromiter(map(len, self.shown), np.int64, 3 * count)
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, x), np.int64, len(x)) for x in (self.a_tokens, self.b_tokens))
        self.known: dict[str, Word | None] = {}
        self.held = 0

    def learn(self, words: set[str]) -> None:
        """Align the words not met before; None stands for those that a tokenizer does not give back."""
        if self.held > REMEMBERED_BYTES:
            self.known.clear()
            self.held = 0
        new = [w for w in words if w not in self.known]
        alone = [w for w in new if len(w.strip()) < len(w)]  # white space beside other words would join theirs
        joint = [w for w in new if len(w.strip()) == len(w)]
        for chunk in chain(([w] for w in alone), (joint[i : i + CHUNK_WORDS] for i in range(0, len(joint), CHUNK_WORDS))):
            self._align(chunk)

    def _align(self, words: list[str]) -> None:
        text = " " + " ".join(words)
        data = text.encode()
        left, right = self.a.encode(text, add_special_tokens=False), self.b.encode(text[1:], return_type="proto").pieces
        a_ids, b_ids = left.ids, [piece.id for piece in right]
        joined = (b"".join(map(tokens.__getitem__, ids)) for tokens, ids in ((self.a_tokens, a_ids), (self.b_tokens, b_ids)))
        if any(found != data for found in joined):
            if len(words) == 1:
                self.known[words[0]] = None
            else:
                self._align(words[: len(words) // 2])
                self._align(words[len(words) // 2 :])
            return
        a, b = np.array(a_ids), np.array(b_ids)
        ends = np.fromiter(chain.from_iterable(left.offsets), np.int64, 2 * len(a))[1::2]
        word_ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        if len(data) > len(text):
            starts = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
            ends, word_ends = starts[ends], starts[word_ends]
        a_ends = token_ends(ends, self.a_sizes[a])
        # The second tokenizer adds the first space itself and does not count it.
        b_ends = token_ends(np.array([piece.end for piece in right]) + 1, self.b_sizes[b])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_cuts, b_cuts = (np.append(0, np.searchsorted(x, cuts, side="right")) for x in (a_ends, b_ends))
        a_group, b_group = (np.repeat(np.arange(len(cuts)), np.diff(x)) for x in (a_cuts, b_cuts))
        # Every token of a is repeated for each token of b in its group.
        times = np.diff(b_cuts)[a_group]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        pairs = (np.repeat(a, times) << _SHIFT | b[np.repeat(b_cuts[a_group], times) + within]).tobytes()
        links = np.append(0, np.cumsum(np.diff(a_cuts) * np.diff(b_cuts)))
        # A group's ids are written one side after the other.
        shown, count = np.empty(len(a) + len(b), np.int64), len(self.shown) // 3
        shown[np.arange(len(a)) + b_cuts[a_group]] = a + count * (np.append(a_group[1:], -1) != a_group)
        shown[np.arange(len(b)) + a_cuts[b_group + 1]] = b + 2 * count * (np.append(b_group[1:], -1) != b_group)
        names = "".join(map(self.shown.__getitem__, shown.tolist())).encode()
        name_ends = np.append(0, np.cumsum(self.shown_sizes[shown]))

        last = np.append(0, np.searchsorted(cuts, word_ends, side="right"))
        at = [x[last] for x in (a_cuts, b_cuts)]
        numbers = zip(*(np.diff(x).tolist() for x in (*at, last)))
        pair_at, name_at = (8 * links[last]).tolist(), name_ends[at[0] + at[1]].tolist()
        own = map(pairs.__getitem__, map(slice, pair_at, pair_at[1:]))
        written = map(names.__getitem__, map(slice, name_at, name_at[1:]))
        self.known.update((word, (*n, x, y)) for word, n, x, y in zip(words, numbers, own, written))
        self.held += 400 * len(words) + 4 * len(text) + len(pairs) + len(names)

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """Per text: numbers of tokens of a and b and of groups, links as packed pairs, digest of the groups."""
        cut = [words_of(text) if text else [] for text in texts]
        self.learn(set(chain.from_iterable(cut)))
        for words in cut:
            found = list(map(self.known.__getitem__, words))
            if not found or None in found:
                yield 0, 0, 0, b"", ""
            else:
                a, b, groups, pairs, shown = zip(*found)
                yield sum(a), sum(b), sum(groups), b"".join(pairs), hashlib.sha256(b"".join(shown)[:-1]).hexdigest()


def _slices(texts: list[str | None]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size > SLICE_CHARS:
            yield part
            part, size = [], 0
    yield part


_ALIGNED = pa.schema(
    {
        **dict.fromkeys(["key", "n_a", "n_b", "n_groups", "n_links"], pa.int64()),
        "groups_sha256": pa.string(),
        "pairs": pa.list_(pa.int64()),
        "times": pa.list_(pa.int32()),
    }
)


def _aligned(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for texts in _slices(batch.column("text").to_pylist()):
            rows, pairs, times = [], [], []
            for a, b, groups, linked, digest in aligner.align(texts):
                own, often = np.unique(np.frombuffer(linked, np.int64), return_counts=True)
                rows.append((a, b, groups, len(linked) // 8, digest))
                pairs.append(own)
                times.append(often)
            if rows:
                ends = np.cumsum([0, *map(len, pairs)], dtype=np.int32)
                lists = [pa.ListArray.from_arrays(ends, np.concatenate(x).astype(t)) for x, t in ((pairs, np.int64), (times, np.int32))]
                yield pa.record_batch([batch.column("key")[start : start + len(rows)], *map(pa.array, zip(*rows)), *lists], _ALIGNED)
            start += len(rows)


def align_tokens(documents: DataFrame, byte_level: str, pieces: str, text: str = "text", key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Align two tokenizers on all ``documents``: what each document holds, and counts of linked ids.

    ``byte_level`` and ``pieces`` are paths of a tokenizer's JSON file and of a
    piece model.  Special tokens in texts are plain text, and every text gets a
    leading space.  The first table has a row per document: key, row (a number
    of its own), n_a and n_b tokens, n_groups, n_links, groups_sha256, and pairs
    of linked ids with the times each occurs.  The second has pair, a, b and n,
    the documents that link them.  Null and empty texts, and those that a
    tokenizer does not give back byte for byte, have no tokens: zeros and ''.
    """
    with open(byte_level, encoding="utf-8") as file:
        json = file.read()
    with open(pieces, "rb") as file:
        model = file.read()
    shared = documents.sparkSession.sparkContext.broadcast((json, Vocabulary(byte_level).tokens, model))
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    columns = "key long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    aligned = rows.mapInArrow(lambda batches: _aligned(batches, Aligner(*shared.value)), columns)
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    a, b = F.shiftright("pair", _SHIFT).alias("a"), F.col("pair").bitwiseAND((1 << _SHIFT) - 1).alias("b")
    return aligned, stored(counts.select("pair", a, b, "n"), "pair-counts")


def document_alignment(aligned: DataFrame, counts: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Add how well each document's links agree with the whole corpus.

    n_best counts links whose pair is the most frequent one of its first id,
    ties included; count_sum adds up the counts of all links.  Tasks hold the
    counts of frequent pairs, of which there are at most ``frequent_pairs``;
    links of other pairs are spread by pair, none of which is in many documents.
    """
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = counts.join(F.broadcast(best), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = F.col("n") * frequent_pairs >= total
    held = counts.filter(often).toArrow().sort_by("pair")
    pairs, n, top = (held.column(c).to_numpy() for c in ("pair", "n", "best"))
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, n, top))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, top = shared.value
        for batch in batches:
            lists = batch.column("pairs")
            own, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            at = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
            known = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
            at = at[known]
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], row[known], times[known] * top[at])
            np.add.at(sums[1], row[known], times[known] * n[at])
            ends = np.append(0, np.cumsum(np.bincount(row[~known], minlength=len(batch)))).astype(np.int32)
            rest = [pa.ListArray.from_arrays(ends, x[~known]) for x in (own, times)]
            yield pa.record_batch([batch.column("row"), *sums, *rest], ["row", "best", "total", "pairs", "times"])

    sums = aligned.select("row", "pairs", "times").mapInArrow(
        summed, "row long, best long, total long, pairs array<long>, times array<long>"
    )
    sums = stored(sums, "pair-sums")
    rest = sums.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
    rest = rest.withColumnRenamed("pairs", "pair").join(counts.filter(~often), "pair")
    rest = rest.select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("best"), (F.col("times") * F.col("n")).alias("total"))
    sums = sums.select("row", "best", "total").union(rest).groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("total").alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row").drop("row")


def document_token_alignment(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of two public tokenizers on all ``documents``.

    ``tokenizer_dir`` holds byte_bpe_50k.json and piece_bpe_32k.model; by default
    TOKENIZER_DIR names it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = document_alignment(*align_tokens(read_table(spark, source_dir, "documents"), *paths))
    return found.select(
        F.col("key").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
