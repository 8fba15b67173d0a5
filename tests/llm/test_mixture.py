"""Raked totals against their targets, and the sample's shares against the weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.mixture import document_mixture, fit_topics, mix, mix_documents, rake, word_vector


def test_raked_totals_meet_targets():
    table = np.random.default_rng(1).random((4, 3, 5))
    targets = [np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.5, 0.25, 0.25]), np.full(5, 0.2)]
    fitted = rake(table, targets)
    for axis, target in enumerate(targets):
        assert fitted.sum(axis=tuple(k for k in range(3) if k != axis)) == pytest.approx(target, abs=1e-6)


def test_sample_has_the_wanted_shares(spark):
    rows = [(i, "big" if i % 10 else "small", "en" if i % 3 else None, 5) for i in range(20_000)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, lang string, mix_weight int")
    mixed = mix(frame, ["source", "lang"], F.lit(7), F.col("doc_id"), {"source": {"big": 0.5, "small": 0.5}})
    got = {r.source: r["count"] for r in mixed.filter("mix_selected").groupBy("source").count().collect()}
    assert got["big"] == pytest.approx(got["small"], rel=0.15)
    assert mixed.count() == len(rows) and mixed.columns == ["doc_id", "source", "lang", "mix_weight", "mix_probability", "mix_selected"]


def test_documents_and_odd_rows(spark, odd_dir):
    assert document_mixture(spark, odd_dir).filter("mix_probability between 0 and 1 and mix_tokens is not null").count() == 1000
    rows = [(None, None, None, None), (1, "", "en", "a"), (1, "", "en", "a")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 as n", "2 as mix_topic")
    assert mix_documents(frame).count() == 3
    assert mix_documents(frame.limit(0)).count() == 0


def test_topics_follow_all_texts_copies_included(spark):
    # Made-up texts: one passage has a third of all rows, the others share no words with it.
    rows = [("copied passage about harbours " * 5,)] * 3000 + [(f"number{i} number{i * 7} number{i * 13}",) for i in range(6000)]
    vectors = spark.createDataFrame(rows, "text string").select(word_vector(F.col("text")).alias("vector"))
    centres = fit_topics(vectors)
    copied = np.frombuffer(vectors.first().vector, np.int16) / 32767
    assert centres.shape[0] == 8 and (centres @ copied).max() > 0.95
    assert (fit_topics(vectors.repartition(7)) == centres).all()


def test_each_of_many_small_sources_has_its_own_weight(spark):
    rows = [(i, f"s{i % 300}", "en" if i % 7 else "de", 1 + 9 * (i % 300 < 30)) for i in range(6000)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, lang string, n long")
    found = {}
    for at_once in (10**6, 0):
        mixed = mix(frame, ["source", "lang"], F.col("n"), F.col("doc_id"), at_once=at_once)
        shares = mixed.groupBy("source").agg(F.sum(F.col("n") * F.col("mix_weight")).alias("n")).collect()
        found[at_once] = {r.source: r.n for r in shares}
    assert found[0] == pytest.approx(found[10**6])
    assert found[0]["s0"] / found[0]["s299"] == pytest.approx(10**0.7, rel=1e-3)


def test_one_rare_document_does_not_shrink_the_sample(spark):
    rows = [(i, "ab"[i % 10 == 0], 5) for i in range(10_000)]
    for budget, least in ((None, 0.4), (1.0, 0.85)):
        kept = []
        for extra in ([], [(-1, "rare", 5)]):
            frame = spark.createDataFrame(rows + extra, "doc_id long, source string, n long")
            kept.append(mix(frame, ["source"], F.col("n"), F.col("doc_id"), budget=budget).filter("mix_selected").count())
        assert kept[1] == pytest.approx(kept[0], rel=0.02) and kept[1] > least * len(rows)
