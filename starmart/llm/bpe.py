"""Byte-level BPE encoding and decoding with a compiled lexicon of frequent words.

The corpus' frequent words are encoded once and compiled into a minimal acyclic
automaton: words share suffixes as well as prefixes, and the numbers summed on a
word's path give its place in the table of token ids.  Executors memory-map it.
Words outside the lexicon are merged by the tokenizer's ranks.  Both give the
ids that the tokenizer defines.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import share_array, shared_array, stored
from starmart.sources.tables import read_table

#: The split pattern of this family of tokenizers.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space other than single spaces between words.
UNEVEN = regex.compile(r"^\s|\s$|\s\s|[^\S \n]")
#: A word is frequent if it makes up this share of all words, so a lexicon has at most 500,000.
FREQUENT_SHARE = 2e-6
#: Bytes of words, with their ids or counts, that a task remembers before it starts anew.
REMEMBERED_BYTES = 64_000_000
#: What a remembered word takes besides its characters.
WORD_BYTES = 220
SLICE_CHARS = 1_000_000
#: Bytes of a piece beyond which it is merged by itself.
LONG_PIECE = 300


class Vocabulary:
    """Tokens, their bytes and merge ranks of a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, shown = spec["model"], _shown_bytes()
        real = {char: byte for byte, char in enumerate(shown)}
        ids = model["vocab"]
        self.tokens = [b""] * (1 + max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]))
        for token, i in ids.items():
            self.tokens[i] = bytes(real[c] for c in token) if all(c in real for c in token) else token.encode()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.bytes = np.array([ids[c] for c in shown])
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        self.ranks = {(ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)}
        self.merged = np.array([ids[left + right] for left, right in merges])
        pairs = np.array([left * len(self.tokens) + right for left, right in self.ranks])
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = pairs[order], np.fromiter(self.ranks.values(), np.int64)[order]

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, as packed 32-bit integers: the adjacent pair of lowest rank is merged first, leftmost on ties.

        All pieces take each step together; a piece leaves once no pair of it merges.
        """
        out = [self._merge_long(p) if len(p) > LONG_PIECE else b"" for p in pieces]
        piece = np.array([i for i, p in enumerate(pieces) if 0 < len(p) <= LONG_PIECE], np.int64)
        sizes = np.array([len(pieces[i]) for i in piece], np.int64)
        ids = self.bytes[np.frombuffer(b"".join(pieces[i] for i in piece), np.uint8)]
        none = len(self.merged)
        ranks = np.full(len(ids), none)  # of an id with the one after it
        ranks[:-1] = self._rank(ids[:-1], ids[1:])
        ranks[np.cumsum(sizes) - 1] = none
        while len(piece):
            starts = np.cumsum(sizes) - sizes
            lowest, at = np.divmod(np.minimum.reduceat((ranks << 32) + np.arange(len(ids)), starts), 1 << 32)
            done = lowest == none
            if done.any():
                over = np.repeat(done, sizes)
                finished, ends = ids[over].astype(np.int32).tobytes(), np.cumsum(4 * sizes[done]).tolist()
                for i, start, end in zip(piece[done].tolist(), [0, *ends], ends):
                    out[i] = finished[start:end]
                at = at[~done] - np.cumsum(over)[at[~done]]
                piece, sizes, lowest, ids, ranks = piece[~done], sizes[~done], lowest[~done], ids[~over], ranks[~over]
            ids[at] = self.merged[lowest]
            stays = np.ones(len(ids), bool)
            stays[at + 1] = False
            ranks[at] = ranks[at + 1]
            ids, ranks, sizes, at = ids[stays], ranks[stays], sizes - 1, at - np.arange(len(at))
            starts = np.cumsum(sizes) - sizes
            for left in (at[at > starts] - 1, at[at < starts + sizes - 1]):
                ranks[left] = self._rank(ids[left], ids[left + 1])
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids; pairs that never merge come after all others."""
        wanted = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], len(self.merged))

    def _merge_long(self, piece: bytes) -> bytes:
        """The same over a queue of pairs, for one piece without a bound on its length."""
        ids = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        queue = [(self.ranks[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.ranks]
        heapq.heapify(queue)
        while queue:
            rank, i, pair = heapq.heappop(queue)
            j = after[i]
            if ids[i] != pair[0] or j >= len(ids) or ids[j] != pair[1]:
                continue
            ids[i], ids[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(ids) and (new := (ids[left], ids[right])) in self.ranks:
                    heapq.heappush(queue, (self.ranks[new], left, new))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def pieces(self, text: str) -> list[bytes]:
        """The pieces, merged each on its own, of text that holds no special token."""
        shape = text
        if not text.isascii() and (new := {c for c in set(text) if unicodedata.category(c) == "Cn"}):
            shape = text.translate(dict.fromkeys(map(ord, new), "\ue000"))  # characters newer than the tokenizer are symbols
        found = PATTERN.findall(text) if shape is text else (text[m.start() : m.end()] for m in PATTERN.finditer(shape))
        return [piece.encode() for piece in found]


def _shown_bytes() -> list[str]:
    """The printable character that stands for each byte in tokenizer files."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """Minimal automaton of the words with their ids, as one array of integers.

    A state is known by whether a word ends there and by its transitions, so
    equal endings become one state.  A transition carries how many words come
    before those it leads to; their sum on a path numbers the word.
    """
    words = sorted(entries)
    states: dict[tuple, int] = {}
    sizes: list[int] = []
    path: list[list] = [[False, []]]  # per open state: whether a word ends, transitions so far

    def close(depth: int) -> None:
        while len(path) > depth:
            ends, moves = path.pop()
            key = (ends, *moves)
            if key not in states:
                states[key] = len(sizes)
                sizes.append(ends + sum(sizes[target] for _, target in moves))
            if path:
                path[-1][1][-1] = (path[-1][1][-1], states[key])

    before = b""
    for word in words:
        common = len(os.path.commonprefix([before, word]))
        close(common + 1)
        for byte in word[common:]:
            path[-1][1].append(byte)
            path.append([False, []])
        path[-1][0] = True
        before = word
    close(0)
    labels, targets, skips = [], [], []
    for (ends, *moves), state in states.items():
        passed = int(ends)
        for byte, target in moves:
            labels.append(state * 256 + byte)
            targets.append(target)
            skips.append(passed)
            passed += sizes[target]
    ends = np.fromiter((key[0] for key in states), np.int64, len(states))
    offsets = np.cumsum([0, *(len(entries[w]) for w in words)])
    ids = [i for w in words for i in entries[w]]
    head = [len(labels), len(states), len(words), len(sizes) - 1]
    return np.concatenate([head, labels, targets, skips, ends, offsets, ids]).astype(np.int64)


def look_up(lexicon: np.ndarray, words: list[bytes]) -> list[list[int] | None]:
    """Ids of each word that the lexicon holds; all words take each step together."""
    moves, states, size, root = lexicon[:4].tolist()
    labels, targets, skips, ends, offsets, ids = np.split(lexicon[4:], np.cumsum([moves, moves, moves, states, size + 1]))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    text, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths
    state, number, alive = np.full(len(words), root), np.zeros(len(words), np.int64), np.arange(len(words)) if moves else []
    found: list[list[int] | None] = [None] * len(words)
    step = 0
    while len(alive):
        over = lengths[alive] == step
        done = alive[over]
        for i in done[ends[state[done]] > 0].tolist():
            found[i] = ids[offsets[number[i]] : offsets[number[i] + 1]].tolist()
        alive = alive[~over]
        wanted = state[alive] * 256 + text[starts[alive] + step]
        at = np.minimum(np.searchsorted(labels, wanted), moves - 1)
        alive, at = alive[labels[at] == wanted], at[labels[at] == wanted]
        state[alive], number[alive] = targets[at], number[alive] + skips[at]
        step += 1
    return found


class Encoder:
    """Encodes texts by words, remembering the words a task has met."""

    def __init__(self, vocabulary: Vocabulary, lexicon: np.ndarray | None = None):
        self.vocabulary, self.lexicon, self.known = vocabulary, lexicon, {}  # ids as packed 32-bit integers
        self.held = 0
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def units(self, text: str) -> list[str]:
        """Parts that encode independently.

        A single space between words begins a piece, so parts are cut there; the
        first part stands without a space and is marked with a tab.  Text with
        other white space, or with a special token, is cut by the pattern itself.
        """
        if not text:
            return []
        if UNEVEN.search(text) or any(s in text for s in self.vocabulary.special):
            return ["\t" + part for part in (self.special.split(text) if self.special else [text]) if part]
        first, *rest = text.split(" ")
        return ["\t" + first, *rest]

    def learn(self, units: set[str]) -> None:
        """Look up units not met before in the lexicon; merge the others exactly."""
        if self.held > REMEMBERED_BYTES:
            self.known.clear()
            self.held = 0
        new = [u for u in units if u not in self.known]
        self.held += WORD_BYTES * len(new) + 4 * sum(map(len, new))
        if self.lexicon is not None:
            found = look_up(self.lexicon, [u.encode() for u in new])
            self.known.update((u, np.array(ids, np.int32).tobytes()) for u, ids in zip(new, found) if ids)
            new = [u for u, ids in zip(new, found) if not ids]
        # Words make up one text, where a piece begins with a space if and only if a word does.
        units = [u for u in new if u[0] != "\t"]
        pieces = self.vocabulary.pieces("".join(" " + u for u in units))
        starts = [i for i, piece in enumerate(pieces) if piece[0] == 32]
        for unit in new:
            if unit[0] == "\t":
                if (special := self.vocabulary.special.get(unit[1:])) is not None:
                    self.known[unit] = np.int32(special).tobytes()
                else:
                    units.append(unit)
                    starts.append(len(pieces))
                    pieces += self.vocabulary.pieces(unit[1:])
        distinct = list(set(pieces))
        merged = list(map(dict(zip(distinct, self.vocabulary.merge(distinct))).__getitem__, pieces))
        self.known.update((u, b"".join(merged[a:b])) for u, a, b in zip(units, starts, [*starts, len(pieces)][1:], strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        cut = [self.units(text) for text in texts]
        self.learn(set(chain.from_iterable(cut)))
        get = self.known.__getitem__
        return [np.frombuffer(b"".join(map(get, units)), np.int32) for units in cut]


def _slices(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > SLICE_CHARS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def frequent_words(documents: DataFrame, vocabulary: Vocabulary, text: str = "text", share: float = FREQUENT_SHARE) -> DataFrame:
    """Words (word, n) that make up at least ``share`` of all words of ``documents``."""
    encoder = Encoder(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                counts.update(u for u in encoder.units(value or "") if u[:1] != "\t" and len(u) < 100)
            if WORD_BYTES * len(counts) > REMEMBERED_BYTES:
                yield pa.record_batch({"word": pa.array(counts), "n": pa.array(counts.values(), pa.int64())})
                counts.clear()
        yield pa.record_batch({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    counts = documents.select(F.col(text).cast("string")).mapInArrow(counted, "word string, n long")
    totals = stored(counts.groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return totals.filter(F.col("n") >= max(2, share * total))


def build_lexicon(documents: DataFrame, vocabulary: Vocabulary, text: str = "text") -> str:
    """Compile the frequent words of ``documents`` and share the automaton; returns its name."""
    encoder = Encoder(vocabulary)
    words = [row.word for row in frequent_words(documents, vocabulary, text).select("word").toLocalIterator()]
    encoder.learn(set(words))
    entries = {word.encode(): np.frombuffer(encoder.known[word], np.int32).tolist() for word in words if word}
    return share_array(documents.sparkSession, compile_lexicon(entries), "lexicon")


def encode(documents: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of ``text`` as column ``ids`` (array of int); null text has none.

    ``tokenizer`` is the path of the tokenizer's JSON file.  No special tokens
    are added; where a text holds one, it becomes that token.
    """
    vocabulary = Vocabulary(tokenizer)
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    lexicon = build_lexicon(documents, vocabulary, text)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value, shared_array(lexicon, "int64"))
        for batch in batches:
            found = [i for part in _slices([t or "" for t in batch.to_pylist()]) for i in encoder.encode(part)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate(found) if found else np.array([], np.int32))

    return documents.withColumn(ids, encoded(F.col(text).cast("string")))


def decode(spark: SparkSession, tokenizer: str, ids: str = "ids") -> Column:
    """The text of a column of token ids; bytes that are not UTF-8 become replacement characters."""
    shared = spark.sparkContext.broadcast(Vocabulary(tokenizer).tokens)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get = shared.value.__getitem__
        for batch in batches:
            ends, values = batch.offsets.tolist(), batch.values.to_numpy(zero_copy_only=False)
            parts = (b"".join(map(get, values[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:]))
            yield pa.array([part.decode("utf-8", "replace") for part in parts], pa.string(), mask=batch.is_null().to_numpy(False))

    return decoded(F.col(ids))


def token_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all ``documents``: token count and digests of ids and decoded text.

    ``tokenizer_dir`` holds byte_bpe_50k.json; by default TOKENIZER_DIR names it.
    Both directions run in one function, so that ids never leave their task.
    """
    vocabulary = Vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents = read_table(spark, source_dir, "documents").select("doc_id", F.col("text").cast("string").alias("text"))
    lexicon, shared = build_lexicon(documents, vocabulary), spark.sparkContext.broadcast(vocabulary)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, shared_array(lexicon, "int64"))
        tokens, names = shared.value.tokens, [str(i) for i in range(len(shared.value.tokens))]
        for batch in batches:
            rows = []
            for ids in chain.from_iterable(map(encoder.encode, _slices([t or "" for t in batch.column("text").to_pylist()]))):
                ids = ids.tolist()
                written = ",".join(map(names.__getitem__, ids)).encode()
                text = b"".join(map(tokens.__getitem__, ids)).decode("utf-8", "replace").encode()
                rows.append((len(ids), sha256(written).hexdigest(), sha256(text).hexdigest()))
            if rows:
                yield pa.record_batch([batch.column("doc_id"), *map(pa.array, zip(*rows))], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.mapInArrow(digested, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
