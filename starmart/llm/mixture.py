"""Mixing sources to target weights by iterative proportional fitting.

Token weights are raked until their totals by source, language and topic meet
the targets, starting from what the corpus holds.  Each document is then kept
with a probability in proportion to its cell's calibrated weight, up to one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from math import prod

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from starmart.llm.common import stored
from starmart.sources.tables import read_table

#: So many combinations of values are raked as one array on the driver; more stay a table.
AT_ONCE = 100_000
OTHER = "(other)"
#: Tokens to draw from ``documents``, as a share of all: cells wanted more often than they occur stay whole.
BUDGET = 1.0
#: Cells that are wanted for less than this share of all tokens together do not set the scale of probabilities.
NO_SAY = 0.01
#: Targets are the corpus' shares to this power: small sources gain, large ones stay larger.
TEMPER = 0.7
ROUNDS, CLOSE = 200, 1e-9
TOPICS, FEATURES, TOPIC_ROUNDS = 8, 256, 8
#: Vectors are kept as whole numbers of this length, so that their sums are exact.
UNIT = 32767


def _word_shares(texts: list[str | None]) -> np.ndarray:
    """Hashed words of each text as a vector of length ``UNIT``, common short words left out."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(out, texts):
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) % FEATURES for w in (text or "").lower().split() if len(w) > 4), np.int64)
        row += np.sqrt(np.bincount(hashes, minlength=FEATURES))
    return np.rint(_of_length_one(out) * UNIT).astype(np.int16)


def _of_length_one(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@F.arrow_udf(BinaryType())
def word_vector(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The text's hashed words, as topics are fitted to them."""
    for batch in batches:
        texts = batch.to_pylist()
        yield pa.array([row.tobytes() for i in range(0, len(texts), 1000) for row in _word_shares(texts[i : i + 1000])], pa.binary())


def _nearest(vectors: pa.Array, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows, and the number of each one's nearest centre."""
    points = np.frombuffer(b"".join(vectors.to_pylist()), np.int16).reshape(-1, FEATURES)
    return points, (points.astype(np.float32) @ centres.T).argmax(axis=1)


def _topic_sums(centres: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of one task's vectors by their nearest centre."""
    sums = np.zeros(centres.shape, np.int64)
    for batch in batches:
        points, own = _nearest(batch.column(0), centres)
        for k in range(len(centres)):
            sums[k] += points[own == k].sum(axis=0, dtype=np.int64)
    places = np.flatnonzero(sums)
    yield pa.record_batch({"place": pa.array(places, pa.int64()), "value": pa.array(sums.reshape(-1)[places], pa.int64())})


def fit_topics(vectors: DataFrame, topics: int = TOPICS) -> np.ndarray:
    """Centres of topics, fitted to all rows of ``vectors`` (one column, of ``word_vector``).

    Begins with the centre of all rows and splits every centre in two until there
    are enough.  Only sums by centre reach the driver; being whole numbers, they do
    not depend on the order of the rows.
    """
    centres, dice = np.ones((1, FEATURES), np.float32), np.random.default_rng(1)
    while True:
        for _ in range(1 if len(centres) == 1 else TOPIC_ROUNDS):
            sums = np.zeros(centres.size)
            found = vectors.mapInArrow(partial(_topic_sums, centres), "place long, value long").groupBy("place").agg(F.sum("value"))
            for place, value in found.collect():
                sums[place] = value
            sums = sums.reshape(centres.shape)
            moved = np.where(sums.any(axis=1, keepdims=True), _of_length_one(sums), centres).astype(np.float32)
            centres, before = moved, centres
            if np.abs(centres - before).max() < 1e-3:
                break
        if len(centres) >= topics:
            return centres
        aside = 0.1 * dice.standard_normal(centres.shape) * np.sqrt(np.abs(centres) / FEATURES**0.5)
        centres = _of_length_one(np.concatenate([centres + aside, centres - aside])[:topics]).astype(np.float32)


def topic_of(centres: np.ndarray, vector: Column) -> Column:
    """Number of the topic whose centre is nearest to a text's ``word_vector``."""

    @F.arrow_udf("string")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(map(str, _nearest(batch, centres)[1].tolist()), pa.string())

    return nearest(vector)


def rake(weights: np.ndarray, targets: list[np.ndarray]) -> np.ndarray:
    """Scale a table until its totals along every axis meet the targets, or no longer change.

    Empty cells stay empty; targets that they make impossible are met as nearly
    as the rounds allow.
    """
    fitted = weights / max(weights.sum(), 1e-300)
    for _ in range(ROUNDS):
        before = fitted
        for axis, target in enumerate(targets):
            others = tuple(k for k in range(fitted.ndim) if k != axis)
            total = fitted.sum(axis=others, keepdims=True)
            wanted = target.reshape([-1 if k == axis else 1 for k in range(fitted.ndim)])
            fitted = fitted * np.where(total > 0, wanted / np.where(total > 0, total, 1), 0)
        if np.abs(fitted - before).max(initial=0) < CLOSE:
            break
    return fitted


def _goal(cells: DataFrame, name: str, wanted: Mapping[str, float]) -> DataFrame:
    """Target share of every value of a column that has tokens: the wanted one, or else its tempered share."""
    totals = cells.groupBy(name).agg(F.sum("n").alias("n"))
    own = F.pow("n", F.lit(TEMPER))
    if wanted:
        shares = F.create_map(*[F.lit(x) for k, v in wanted.items() for x in (k, float(v))])
        own = F.coalesce(shares[F.col(name)], F.lit(0.0))
    goal = stored(totals.select(name, own.alias("target")), "mixture-targets")
    whole = goal.agg(F.sum("target")).first()[0] or 1.0
    return goal.withColumn("target", F.col("target") / whole)


def _raked_at_once(cells: DataFrame, names: list[str], goals: list[DataFrame]) -> DataFrame:
    """Cells with their weights, raked as one array."""
    targets = [dict(map(tuple, goal.collect())) for goal in goals]
    places = [{value: i for i, value in enumerate(sorted(target))} for target in targets]
    rows = [tuple(row) for row in cells.collect()]
    table = np.zeros([len(p) for p in places])
    at = [tuple(p[v] for p, v in zip(places, row)) for row in rows]
    for place, row in zip(at, rows):
        table[place] = row[-1]
    present = table / max(table.sum(), 1e-300)
    fitted = rake(table, [np.array([t[v] for v in sorted(t)]) for t in targets])
    weighted = [(*row, float(fitted[place] / present[place])) for place, row in zip(at, rows)]
    return cells.sparkSession.createDataFrame(weighted, ", ".join(f"{n} string" for n in names) + ", n double, mix_weight double")


def _raked_by_joins(cells: DataFrame, names: list[str], goals: list[DataFrame]) -> DataFrame:
    """Cells with their weights, raked as a table: one aggregation and one join for each column and round."""
    total = cells.agg(F.sum("n")).first()[0] or 1.0
    fitted = cells.withColumn("fitted", F.col("n") / total)
    for _ in range(ROUNDS):
        after = fitted.withColumn("before", F.col("fitted"))
        for name, goal in zip(names, goals):
            scale = after.groupBy(name).agg(F.sum("fitted").alias("own")).filter("own > 0").join(goal, name)
            after = after.join(scale.select(name, (F.col("target") / F.col("own")).alias("scale")), name, "left")
            after = after.withColumn("fitted", F.col("fitted") * F.coalesce("scale", F.lit(0.0))).drop("scale")
        after = stored(after, "raked-cells")
        fitted = after.drop("before")
        if (after.agg(F.max(F.abs(F.col("fitted") - F.col("before")))).first()[0] or 0.0) < CLOSE:
            break
    return fitted.select(*names, "n", (F.col("fitted") * total / F.col("n")).alias("mix_weight"))


def _most_drawn(weighted: DataFrame) -> float:
    """Budget at which the targets are met but for the rarest cells: one over the largest other weight."""
    wanted = (F.col("n") * F.col("mix_weight")).alias("wanted")
    steps = weighted.filter("mix_weight > 0").groupBy(F.floor(F.log2("mix_weight") * 64).alias("step"))
    found = steps.agg(F.max("mix_weight").alias("most"), F.sum(wanted).alias("wanted")).collect()
    left = NO_SAY * sum(row.wanted for row in found)
    for row in sorted(found, key=lambda row: -row.step):
        left -= row.wanted
        if left < 0:
            return 1 / row.most
    return 1.0


def mix(
    documents: DataFrame,
    columns: list[str],
    tokens: Column,
    key: Column,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    seed: int = 1,
    budget: float | None = None,
    at_once: int = AT_ONCE,
) -> DataFrame:
    """Add ``mix_weight``, ``mix_probability`` and ``mix_selected`` to ``documents``.

    ``targets`` names the wanted share of tokens for values of some of the
    ``columns``; there, all other values count as ``OTHER``.  In the other columns
    every value has its tempered share as target, however many there are.  Null
    counts as ``OTHER``.  The weight is the wanted over the present share of a
    row's cell.

    ``budget`` is the number of tokens to draw, as a share of all.  The probability
    is budget times weight, but at most one: no row is repeated, and a cell that
    has fewer tokens than wanted stays whole.  Taking each selected row
    mix_weight * budget / mix_probability times would meet the targets.  Without a
    budget it is the largest one that meets the targets, tiny cells aside.

    The choice depends on ``key`` alone: rows with the same key and cell stay or
    go together.  Rows without tokens weigh nothing in the fit and follow their
    cell; a cell without any has weight zero.  Up to ``at_once`` combinations of values are raked as one array, more
    as a table.
    """
    names, own = [f"_mix_{i}" for i in range(len(columns))], [dict((targets or {}).get(c) or {}) for c in columns]
    values = [F.col(c).cast("string") for c in columns]
    groups = [F.coalesce(F.when(v.isin(list(w)), v) if w else v, F.lit(OTHER)).alias(n) for n, v, w in zip(names, values, own)]
    cells = documents.select(*groups, tokens.cast("double").alias("n")).groupBy(*names).agg(F.sum("n").alias("n"))
    cells = stored(cells.filter("n > 0"), "cells")  # read several times below
    goals = [_goal(cells, n, w) for n, w in zip(names, own)]
    small = prod(goal.count() for goal in goals) <= at_once
    weighted = _raked_at_once(cells, names, goals) if small else stored(_raked_by_joins(cells, names, goals), "weights")
    drawn_share = _most_drawn(weighted) if budget is None else budget
    factors = weighted.select(*names, "mix_weight", F.least(F.lit(1.0), F.col("mix_weight") * drawn_share).alias("mix_probability"))
    drawn = documents.drop("mix_weight", "mix_probability", "mix_selected").select(
        "*", *groups, (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)).alias("_mix_draw")
    )
    mixed = drawn.join(F.broadcast(factors) if small else factors, names, "left")
    mixed = mixed.fillna(0.0, ["mix_weight", "mix_probability"])  # cells without tokens
    return mixed.withColumn("mix_selected", F.col("_mix_draw") < F.col("mix_probability")).drop(*names, "_mix_draw")


def mix_documents(
    documents: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, budget: float | None = BUDGET
) -> DataFrame:
    """Mix documents (doc_id, text, lang, source) by source, language and topic.

    Adds mix_topic and mix_tokens (words of the text) to what ``mix`` adds.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.size(F.filter(F.split(text, r"\s+"), lambda w: w != ""))
    # Stored with their vectors, the texts are split into words once for all rounds of the fit.
    described = stored(documents.withColumns({"mix_tokens": words.cast("long"), "_mix_vector": word_vector(text)}), "word-vectors")
    centres = fit_topics(described.select("_mix_vector"))
    described = described.withColumn("mix_topic", topic_of(centres, F.col("_mix_vector"))).drop("_mix_vector")
    return mix(described, ["source", "lang", "mix_topic"], F.col("mix_tokens"), F.col("doc_id"), targets, budget=budget)


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calibrated weight, probability and choice of all ``documents``."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang", "source")
    return mix_documents(documents).drop("text")
