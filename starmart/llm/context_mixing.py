"""Scoring texts by a language model that mixes bit predictions of several contexts.

Every text is spelled bit by bit, in order.  Hashed contexts (the last one to four
bytes, which reach into the preceding words, and the word's beginning) each predict
the next bit from the counts of all training texts; a logistic mixer weighs them,
with a set of weights gated by how often the word's beginning occurs, and a last
table refines its probability.  Weights and table are learned online: each run of
training text is predicted from what came before it, and then counted.

Bytes that follow the same contexts are predicted once for each run of text, so
this cost follows the different spellings in a run, not its length.  Each context
is looked up and counted once for each different byte after it.

A second model predicts whole words from the word before: the counts of frequent
pairs are mixed with the word's own share in the logistic domain, weighed by how well
the preceding word is known.  A word's probability is the mean of both models', so
that the probabilities of all next words still add up to at most one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from math import inf, log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import share_array, shared_array, stored
from starmart.sources.tables import read_table

ORDERS = (1, 2, 3, 4)
CONTEXTS = len(ORDERS) + 1
SLOT_BITS = 18
SLOTS = CONTEXTS << SLOT_BITS
BLOCK = 1 << 15
PRIOR = np.float32(0.05)
#: Sets of weights.
GATES = 12
RATE = 0.05
REFINED = 33
#: The end of a text is spelled as one byte that no word holds; a space ends a word.
END, SPACE = b"\n", b" "
#: Words of at least this share of all words are scored in place; the others are joined.
FREQUENT_SHARE = 2e-6
#: Pairs are counted of words with at least this share of all training words, and kept from the second share on.
PAIRED_SHARE, PAIR_SHARE = 1e-4, 2e-6
#: Occurrences of the preceding word at which the pair's counts weigh as much as the spelling.
HALF_KNOWN = 20
#: Rows taken from a batch, and bytes of their text predicted at once; learning begins in smaller steps.
ROWS_AT_ONCE = 1000
BYTES_AT_ONCE, FIRST_BYTES = 1 << 20, 1 << 16
#: Distinct bytes predicted together: their arrays stay in a core's cache.
TOGETHER = 1 << 12
#: Bytes whose probabilities a task keeps at hand.
MET_BITS = 20
A, B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Spelled(NamedTuple):
    """Each byte of running text with what precedes it: its last bytes, the byte itself lowest, and the word's beginning."""

    last: np.ndarray
    beginning: np.ndarray
    key: np.ndarray

    def take(self, places: np.ndarray) -> Spelled:
        return Spelled(*(x[places] for x in self))


def _spelled(text: bytes, lead: int = 0) -> Spelled:
    """Running text after its first ``lead`` bytes.

    The last bytes run on over words and end where a text begins.
    """
    own = np.frombuffer(text, np.uint8)
    byte = own.astype(np.uint64)
    # Eight bytes are read at every place, the place's own byte last.
    last = np.ndarray(len(text), ">u8", bytes(7) + text, strides=(1,)) & np.uint64((1 << 8 * (max(ORDERS) + 1)) - 1)
    begins = np.flatnonzero(own == END[0]) + 1
    for k in range(max(ORDERS)):
        last[begins[begins + k < len(own)] + k] &= np.uint64((1 << 8 * (k + 1)) - 1)
    new_word = np.ones(len(own), bool)
    new_word[1:] = (own[:-1] == SPACE[0]) | (own[:-1] == END[0])
    words = np.flatnonzero(new_word)
    sizes = np.diff(words, append=len(own))
    within = np.arange(len(own)) - np.repeat(words, sizes)
    powers = np.cumprod(np.full(int(sizes.max(initial=1)), B, np.uint64))
    running = np.cumsum((byte + np.uint64(1)) * powers.take(within, mode="clip"), dtype=np.uint64)
    running = np.concatenate([[np.uint64(0)], running[:-1]])
    beginning = running - np.repeat(running[words], sizes)
    return Spelled(last[lead:], beginning[lead:], ((beginning * A + last) * B)[lead:])


def _sorted(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys in an order in which equal keys meet, and where in it each distinct key begins."""
    # The keys' low bits give way to the places.
    low = np.uint64((1 << len(key).bit_length()) - 1)
    order = key & ~low
    order |= np.arange(len(key), dtype=np.uint64)
    order.sort()
    order &= low
    order = order.view(np.int64)
    ordered = key.take(order, mode="clip")
    return order, np.flatnonzero(np.concatenate([[len(key) > 0], ordered[1:] != ordered[:-1]]))


def _numbered(order: np.ndarray, begins: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For each place the rank of its distinct key."""
    at = np.empty(len(order), np.int64)
    at[order] = np.repeat(rank, np.diff(begins, append=len(order)))
    return at


def _ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the values, and each one's rank in it."""
    order = np.argsort(values)
    rank = np.empty(len(values), np.int64)
    rank[order] = np.arange(len(values))
    return order, rank


def _recent(last: np.ndarray) -> np.ndarray:
    """The bytes before each byte, the nearest one highest."""
    return (last >> np.uint64(8)).astype(np.uint32).byteswap()


class Turns(NamedTuple):
    """One context's distinct turns, each a context with the byte after it.

    ``bits`` and ``slots`` have a row for each of the byte's eight bits; ``at`` is the turn of each byte.
    """

    bits: np.ndarray
    slots: np.ndarray
    at: np.ndarray


def _turns(spelled: Spelled) -> list[Turns]:
    """The turns of every context.  Far fewer than the bytes, they are looked up and counted in their place.

    Nearly every beginning of a word differs from byte to byte, so its turns are the bytes themselves.
    """
    at = np.arange(len(spelled.last))
    out = [Turns(*_slots(spelled.last & np.uint64(255), spelled.beginning, len(ORDERS)), at)]
    last = spelled.last
    for k in reversed(range(len(ORDERS))):
        # A shorter context's turns are found among those of the longer one, in the order of the bytes before.
        length, byte = ORDERS[k], last & np.uint64(255)
        recent = _recent(last).astype(np.uint64) >> np.uint64(32 - 8 * length)
        order, begins = _sorted((recent << np.uint64(32)) | (byte << np.uint64(24)))
        at = _numbered(order, begins, np.arange(len(begins))).take(at, mode="clip")
        last = last[order[begins]]
        context = ((last >> np.uint64(8) & np.uint64((1 << 8 * length) - 1)) + np.uint64(1)) * A
        out.append(Turns(*_slots(last & np.uint64(255), context, k), at))
    return out[::-1]


def _slots(byte: np.ndarray, context: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of a byte's eight bits: the bit, and its slot in the context of this number.

    The context is hashed for every four bits, whose slots lie side by side.
    """
    bits = np.unpackbits(byte.astype(np.uint8)[None], axis=0)
    slots = np.empty((8, len(byte)), np.int64)
    for start, node in ((0, np.uint64(1)), (4, (byte >> np.uint64(4)) + np.uint64(16))):
        mixed = (context ^ (node * B)) * A
        mixed = (mixed ^ (mixed >> np.uint64(32))) * B
        first = (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64) + (number << SLOT_BITS)
        within = np.ones(len(byte), np.int64)
        for k in range(start, start + 4):
            np.bitwise_xor(first, within, out=slots[k])
            within = within * 2 + bits[k]
    return bits, slots


def _runs(text: bytes, size: int) -> Iterator[tuple[bytes, int]]:
    """Running text cut after words into runs of about ``size`` bytes.

    Each run begins with the bytes before it that its contexts reach, and comes with their number.
    """
    start = 0
    while start < len(text):
        end = text.find(SPACE, start + size) + 1 or len(text)
        lead = min(start, max(ORDERS))
        yield text[start - lead : end], lead
        start = end


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What training texts teach: blocks of the table of counts, and as block -1 the mixer's own tables.

    The weights are multiplied by the number of bytes they rest on, which stands last.
    """
    mixer, seen, size = Mixer(np.zeros(SLOTS * 2)), 0, FIRST_BYTES
    for part in _parts(batches):
        for run, lead in _runs(_Words.of(part.column("text")).running(), size):
            mixer.learn(run, lead)
            seen += len(run) - lead
        size = BYTES_AT_ONCE
    if seen:
        counts = mixer.counts.astype(np.float32).reshape(-1, BLOCK * 2)
        own = np.concatenate([mixer.weights.reshape(-1) * seen, mixer.refined.reshape(-1), [seen]]).astype(np.float32)
        for block, values in [(-1, own), *((i, x) for i, x in enumerate(counts) if x.any())]:
            yield pa.record_batch({"block": pa.array([block]), "counts": pa.array([values.tobytes()])})


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
            total[block] = total.get(block, 0) + np.frombuffer(counts, np.float32).astype(np.float64)
    for block, counts in total.items():
        yield pa.record_batch({"block": pa.array([block]), "counts": pa.array([counts.astype(np.float32).tobytes()])})


def _log_odds(counts: np.ndarray) -> np.ndarray:
    """Log odds of a one, from counts of zeros and ones in the last dimension."""
    zeros, ones = counts[..., 0].astype(np.float32), counts[..., 1].astype(np.float32)
    return np.log((ones + PRIOR) / (zeros + PRIOR))


def _gates(counts: np.ndarray) -> np.ndarray:
    """The gate of such counts: how often a slot was counted, by powers of two."""
    return np.minimum(np.frexp(counts[..., 0] + counts[..., 1])[1], GATES - 1).astype(np.uint8)


def _looked_up(
    turns: list[Turns], odds: list[np.ndarray], gate: np.ndarray, cuts: list[slice]
) -> Iterator[tuple[slice, Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
    """For each cut of the bytes, and each of their eight bits: the bit, every context's log odds of a one, and the gate.

    ``odds`` are those of each context's turns, and ``gate`` that of the last one's.
    """
    odds, gate, bits = [np.ascontiguousarray(x.T) for x in odds], np.ascontiguousarray(gate.T), np.ascontiguousarray(turns[-1].bits.T)
    for cut in cuts:
        each = np.stack([x.take(t.at[cut], axis=0, mode="clip") for x, t in zip(odds, turns)])
        own = turns[-1].at[cut]
        yield cut, zip(
            bits.take(own, axis=0, mode="clip").T.astype(np.float32, order="C"),
            np.ascontiguousarray(each.transpose(2, 0, 1)),
            gate.take(own, axis=0, mode="clip").T.astype(np.int64, order="C"),
        )


class Mixer:
    """Gated weights over the contexts' predictions, and the table that refines the result.

    Mixing has no constant term, so the log odds of a zero are the negatives of
    those of a one, and the two probabilities add up to one.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = np.asarray(counts).reshape(-1)
        self.weights = np.full((CONTEXTS, GATES), 1.2 / CONTEXTS, np.float32)
        self.refined = np.zeros((GATES * REFINED, 2))

    def mixed(self, each: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """Mixed log odds of a one."""
        odds = (self.weights.take(gate, axis=1, mode="clip") * each).sum(axis=0)
        return np.minimum(np.maximum(odds, -14), 14)

    def learn(self, text: bytes, lead: int = 0) -> None:
        """Learn online from a run of text after its first ``lead`` bytes, which is then counted."""
        spelled = _spelled(text, lead)
        order, begins = _sorted(spelled.key)
        # Neighbours share their last bytes, so that they find the same counts in a core's cache.
        alike, _ = _ranked(_recent(spelled.last[order[begins]]))
        weight = np.diff(begins, append=len(order))[alike].astype(np.float32)
        turns = _turns(spelled.take(order[begins[alike]]))
        steps = len(weight) // TOGETHER + 1
        cuts = [slice(i, None, steps) for i in range(steps)]  # each step sees all kinds of contexts
        counts = [self.counts.reshape(-1, 2).take(t.slots, axis=0, mode="clip") for t in turns]
        for cut, bits in _looked_up(turns, [_log_odds(x) for x in counts], _gates(counts[-1]), cuts):
            times = weight[cut]
            for bit, each, gate in bits:
                odds = self.mixed(each, gate)
                error = times * (bit - 1 / (1 + np.exp(-odds)))
                total = np.maximum(np.bincount(gate, times, GATES), 1)
                self.weights += RATE * np.stack([np.bincount(gate, x, GATES) for x in error * each]) / total
                place = (gate * REFINED + _level(odds)) * 2 + ((odds > 0) == bit)
                self.refined += np.bincount(place, times, self.refined.size).reshape(self.refined.shape)
        for bits, slots, at in turns:
            np.add.at(self.counts, (slots * 2 + bits).reshape(-1), np.tile(np.bincount(at, weight), 8))

    @cached_property
    def tables(self) -> tuple[np.ndarray, ...]:
        """Every slot's log odds and gate, and the refinement as a factor of the likelier bit's probability and an addend."""
        total, counts = self.refined.sum(axis=1) + 8, self.counts.reshape(-1, 2)
        return _log_odds(counts), _gates(counts), (0.5 + 4 / total), self.refined[:, 1] / total / 2

    @cached_property
    def met(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys of bytes predicted before, and their log10 probabilities; a later byte takes an earlier one's place."""
        keys = np.zeros(1 << MET_BITS, np.uint64)
        keys[0] = ~keys[0]  # no key at this place is like that
        return keys, np.zeros(len(keys))

    def spell(self, text: bytes, lead: int = 0) -> np.ndarray:
        """log10 probability of each word with its end, in order, in a run of text after its first ``lead`` bytes."""
        spelled, (keys, scores) = _spelled(text, lead), self.met
        place = (spelled.key >> np.uint64(64 - MET_BITS)).astype(np.int64)
        score, new = scores[place], np.flatnonzero(keys[place] != spelled.key)
        if len(new):
            order, begins = _sorted(spelled.key[new])
            alike, rank = _ranked(_recent(spelled.last[new[order[begins]]]))
            chance = self.predict(spelled.take(new[order[begins[alike]]]))
            score[new[order]] = np.repeat(chance[rank], np.diff(begins, append=len(order)))
            keys[place[new]], scores[place[new]] = spelled.key[new], score[new]
        own = np.frombuffer(text, np.uint8)[lead:]
        ends = np.flatnonzero((own == SPACE[0]) | (own == END[0]))
        return np.add.reduceat(score, np.concatenate([[0], ends[:-1] + 1]))

    def predict(self, spelled: Spelled) -> np.ndarray:
        """log10 probability of each byte after what precedes it."""
        known, gates, factor, addend = self.tables
        chance, turns = np.ones(len(spelled.last)), _turns(spelled)
        odds = [known.take(t.slots, mode="clip") for t in turns]
        cuts = [slice(i, i + TOGETHER) for i in range(0, len(chance), TOGETHER)]
        for cut, bits in _looked_up(turns, odds, gates.take(turns[-1].slots, mode="clip"), cuts):
            for bit, each, gate in bits:
                odds = self.mixed(each, gate)
                place = gate * REFINED + _level(odds)
                likelier = factor.take(place) / (1 + np.exp(-np.abs(odds))) + addend.take(place)
                likelier[odds == 0] = 0.5
                chance[cut] *= np.where((odds > 0) == bit, likelier, 1 - likelier)
        return np.log10(chance)

    def score(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word with its end, as the first of a text."""
        return self.spell(b"".join(END + (w if w == END else w + SPACE) for w in words))[1::2]


def _level(odds: np.ndarray) -> np.ndarray:
    return np.rint(np.minimum(np.abs(odds), 8) * 4).astype(np.int64)


class Model(NamedTuple):
    """A fitted model: the name of its shared counts, and its own small tables."""

    counts: str
    weights: np.ndarray
    refined: np.ndarray

    def mixer(self) -> Mixer:
        mixer = Mixer(shared_array(self.counts, "float32"))
        mixer.weights, mixer.refined = self.weights, self.refined
        return mixer


def train(texts: DataFrame) -> Model:
    """Fit the model to training texts and share its counts with the executors.

    All texts count.  Each task adapts its own weights over its share of them;
    the model takes their mean.
    """
    blocks = texts.select("text").mapInArrow(_learned, "block long, counts binary").repartition("block").mapInArrow(
        _summed, "block long, counts binary"
    )
    counts = np.zeros((SLOTS // BLOCK, BLOCK * 2), np.float32)
    mixer = Mixer(counts)
    for row in blocks.toLocalIterator():
        values = np.frombuffer(row.counts, np.float32)
        if row.block >= 0:
            counts[row.block] = values
        else:
            cut = mixer.weights.size
            mixer.weights = (values[:cut] / values[-1]).reshape(mixer.weights.shape)
            mixer.refined = values[cut:-1].astype(np.float64).reshape(mixer.refined.shape)
    return Model(share_array(texts.sparkSession, counts, "contexts"), mixer.weights, mixer.refined)


class _Words(NamedTuple):
    """Words between ASCII white space, with A-Z in lower case, of several texts; an end follows each text.

    ``different`` holds each word once, the end last; ``order`` the number of every word among them, and
    ``sizes`` how many each text has.
    """

    different: pa.Array
    order: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Words:
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
        sizes = pc.list_value_length(words).fill_null(0).to_numpy().astype(np.int64) + 1
        coded = words.flatten().dictionary_encode()
        order = np.full(sizes.sum(), len(coded.dictionary), np.int64)
        inside = np.ones(len(order), bool)
        inside[np.cumsum(sizes) - 1] = False
        order[inside] = coded.indices.to_numpy()
        return cls(pa.concat_arrays([coded.dictionary.cast(pa.binary()), pa.array([END])]), order, sizes)

    def running(self) -> bytes:
        """The texts in a row, with a space after each word."""
        spaced = pc.binary_join_element_wise(self.different[:-1], pa.scalar(SPACE), pa.scalar(b""))
        return pa.concat_arrays([spaced, self.different[-1:]]).take(pa.array(self.order)).buffers()[2].to_pybytes()

    def numbers(self, among: pa.Array) -> np.ndarray:
        """The place of each different word ``among`` others, -1 if it is not there."""
        return pc.index_in(self.different, among).fill_null(-1).to_numpy().astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of words in all texts and in those that train the model."""
    for part in _parts(batches):
        words = _Words.of(part.column("text"))
        held_out = np.repeat(part.column("held_out").to_numpy(zero_copy_only=False).astype(bool), words.sizes)
        every, held = (np.bincount(x, minlength=len(words.different)) for x in (words.order, words.order[held_out]))
        yield pa.record_batch({"word": words.different, "n": every - held, "all": every})


def _keyed(smallest: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their keys and their smoothed share of all training words."""
    for batch in batches:
        n = batch.column("n").to_numpy()
        yield pa.record_batch(
            {
                "word": batch.column("word"),
                "key": pa.array([_key(w) for w in batch.column("word").to_pylist()], pa.int64()),
                "n": batch.column("n"),
                "all": batch.column("all"),
                "known": pa.array(n > 0),
                "base": np.log10(n + 1.0) + smallest,
            }
        )


def _pairs(paired: pa.Array, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often two of the ``paired`` words follow each other in texts; an end precedes every text."""
    for part in _parts(batches):
        words = _Words.of(part.column("text"))
        number = words.numbers(paired)
        after = number[words.order]
        before = np.concatenate([number[-1:], after[:-1]])
        both = (before >= 0) & (after >= 0)
        pairs, times = np.unique(before[both] * len(paired) + after[both], return_counts=True)
        if len(pairs):
            before, after = (paired.take(pa.array(x)) for x in np.divmod(pairs, len(paired)))
            yield pa.record_batch({"before": before, "word": after, "n": times})


class Follower(NamedTuple):
    """What the preceding word changes in log10 probabilities: of its frequent followers, and of all others."""

    words: dict[bytes, float]
    others: float


def followers(pairs: Iterable[tuple[bytes, bytes, int]], known: dict[bytes, tuple[int, float]]) -> dict[bytes, Follower]:
    """The followers of each preceding word, from pairs' counts and each word's count and log10 probability."""
    grouped: dict[bytes, dict[bytes, int]] = {}
    for before, word, n in pairs:
        grouped.setdefault(before, {})[word] = n
    out = {}
    for before, after in grouped.items():
        total = known[before][0]
        alone = np.array([10 ** known[w][1] for w in after])
        seen = (np.array(list(after.values())) - 0.5) / (total + 1)
        weight = total / (total + HALF_KNOWN)
        odds = weight * np.log(seen / (1 - seen)) + (1 - weight) * np.log(alone / (1 - alone))
        mixed = 1 / (1 + np.exp(-odds))
        mixed *= min(1, (1 - 0.5 / (total + 1)) / mixed.sum())
        left = log10((1 - mixed.sum()) / max(1 - alone.sum(), 1e-9))
        out[before] = Follower(dict(zip(after, np.log10(mixed / alone).tolist())), left)
    return out


class Frequent(NamedTuple):
    """Frequent words with what is known of them; a last entry of every array but ``pairs`` stands for all other words.

    ``pairs`` holds, in order, the number of the word before times the arrays' length plus the follower's number.
    """

    words: pa.Array
    known: np.ndarray
    base: np.ndarray
    alone: np.ndarray
    pairs: np.ndarray
    followed: np.ndarray
    others: np.ndarray

    @classmethod
    def of(cls, frequent: dict[bytes, tuple[bool, float, float]], following: dict[bytes, Follower]) -> Frequent:
        number = {word: i for i, word in enumerate(frequent)}
        known, base, alone = (np.array(x) for x in zip(*frequent.values(), (False, 0.0, -inf)))
        others = np.zeros(len(known))
        for word, found in following.items():
            others[number[word]] = found.others
        pairs = sorted((number[b] * len(known) + number[w], x) for b, found in following.items() for w, x in found.words.items())
        places, followed = zip(*pairs, (len(known) ** 2, 0.0))
        return cls(pa.array(frequent, pa.binary()), known, base, alone, np.array(places), np.array(followed), others)

    def in_order(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """log10 probability of each word after the one before it; none for words that are not frequent."""
        pair = before * len(self.known) + word
        place = np.searchsorted(self.pairs, pair)
        return self.alone[word] + np.where(self.pairs[place] == pair, self.followed[place], self.others[before])


def _key(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def _scored_texts(
    model: Model, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Each text's score, its sums over frequent words, and its other words' keys and counts."""
    row = TaskContext.get().partitionId() << 40
    mixer, frequent = model.mixer(), shared.value
    for part in _parts(batches):
        words = _Words.of(part.column("text"))
        number = words.numbers(frequent.words)
        own = number[words.order]
        by_word = frequent.in_order(np.concatenate([number[-1:], own[:-1]]), own)
        spelled = np.concatenate([mixer.spell(*run) for run in _runs(words.running(), BYTES_AT_ONCE)])
        both = (np.logaddexp(spelled * log(10), by_word * log(10)) - log(2)) / log(10)
        starts = np.cumsum(words.sizes) - words.sizes
        rare, text = np.flatnonzero(number < 0), np.repeat(np.arange(part.num_rows), words.sizes)
        keys = np.zeros(len(number), np.int64)
        keys[rare] = [_key(w) for w in words.different.take(pa.array(rare)).to_pylist()]
        found, times = np.unique((text * len(number) + words.order)[own < 0], return_counts=True)
        text, word = np.divmod(found, len(number))
        rest = pa.StructArray.from_arrays([pa.array(keys[word]), pa.array(times)], ["key", "times"])
        yield pa.record_batch(
            {
                "doc_id": part.column("doc_id"),
                "held_out": part.column("held_out"),
                "row": row + np.arange(part.num_rows),
                "n_tokens": words.sizes,
                "n_known": np.add.reduceat(frequent.known[own].astype(np.int64), starts),
                "base": np.add.reduceat(frequent.base[own], starts),
                "score": np.add.reduceat(both, starts),
                "n_bytes": pc.binary_length(part.column("text")).fill_null(0).cast(pa.int64()),
                "rest": pa.ListArray.from_arrays(np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32), rest),
            }
        )
        row += part.num_rows


def score_texts(documents: DataFrame, held_out: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score every text by models learned from the rows where ``held_out`` is false.

    ``held_out`` is a SQL condition.  Null texts count as empty; a null condition
    as false.  Returns for each row, repeated ones too: doc_id, held_out,
    n_tokens (words and one end), n_known (those that occur in training),
    train_tokens, base_score (log10 probability by smoothed word frequencies),
    score (log10 probability by mixed contexts, words in order) and bits_per_byte.
    """
    rows = documents.select(
        F.col(key).cast("long").alias("doc_id"),
        F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
        F.col(text).cast("string").alias("text"),
    )
    counts = rows.select("text", "held_out").mapInArrow(_counted, "word binary, n long, `all` long")
    words = stored(counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("all").alias("all")).sortWithinPartitions("word"), "words")
    size = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"),
        F.count(F.when(F.col("n") > 0, 1)).alias("distinct"),
        F.coalesce(F.sum("all"), F.lit(0)).alias("all"),
    ).first()
    smallest = -log10(size.tokens + size.distinct + 1)
    keyed = stored(
        words.mapInArrow(partial(_keyed, smallest), "word binary, key long, n long, `all` long, known boolean, base double"),
        "keyed-words",
    ).withColumn("alone", F.log10("n") + smallest)
    often = F.col("n") >= max(2, PAIRED_SHARE * size.tokens)
    common = often | (F.col("all") >= max(2, FREQUENT_SHARE * size["all"]))
    frequent = {
        bytes(r.word): (r.known, r.base, -inf if r.alone is None else r.alone)
        for r in keyed.filter(common).select("word", "known", "base", "alone").toLocalIterator()
    }
    paired = {
        bytes(r.word): (r.n, r.alone)
        for r in keyed.filter(often).select("word", "n", "alone").toLocalIterator()
    }
    pairs = (
        rows.filter("not held_out")
        .select("text")
        .mapInArrow(partial(_pairs, pa.array(paired, pa.binary())), "before binary, word binary, n long")
        .groupBy("before", "word")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= max(2, PAIR_SHARE * size.tokens))
    )
    following = followers(((bytes(r.before), bytes(r.word), r.n) for r in pairs.toLocalIterator()), paired)
    shared = rows.sparkSession.sparkContext.broadcast(Frequent.of(frequent, following))
    texts = stored(
        rows.mapInArrow(
            partial(_scored_texts, train(rows.filter("not held_out")), shared),
            "doc_id long, held_out boolean, row long, n_tokens long, n_known long, base double, score double,"
            " n_bytes long, rest array<struct<key: long, times: long>>",
        ),
        "scored-texts",
    )
    rare = texts.select("row", F.inline("rest")).join(keyed.filter(~common).select("key", "known", "base"), "key")
    sums = rare.groupBy("row").agg(
        F.sum(F.col("known").cast("long") * F.col("times")).alias("more_known"),
        F.sum(F.col("base") * F.col("times")).alias("more_base"),
    )
    none = F.lit(0)
    return texts.drop("rest").join(sums, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", none)).alias("n_known"),
        F.lit(size.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", none)).alias("base_score"),
        "score",
        (-F.col("score") / log10(2) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all ``documents``; one in seven, by a checksum of its id, is held out."""
    return score_texts(read_table(spark, source_dir, "documents"), "crc32(cast(doc_id as string)) % 7 = 2")
