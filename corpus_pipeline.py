"""A corpus from raw documents to token ids, in five stages.

Each stage takes (spark, docs, source_dir) and returns the documents it keeps,
with the columns of ``documents``; the last one returns their token ids.  A
stage's result is stored before the next one reads it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, jaccard_join, language, mixture, privacy
from starmart.llm.common import passing_tables, stored
from starmart.sources.tables import read_table


KNOWN = ("doc_id", "text", "lang", "source", "n_chars")


def _beside(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``change`` with columns it does not know set aside, so that their names clash with none of its own."""
    others = [c for c in docs.columns if c not in KNOWN]
    if others:
        aside = [c for c in docs.columns if c in KNOWN]
        changed = change(docs.select(*aside, F.struct(*others).alias("columns_aside")))
        return changed.select(*[F.col("columns_aside")[c].alias(c) if c in others else F.col(c) for c in docs.columns])
    return change(docs).select(docs.columns)


def in_known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without text in a known language; ``lang`` becomes the one identified."""
    return _beside(docs, lambda rows: language.identify_documents(rows).filter("accepted").withColumn("lang", F.col("language")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document of the smallest id of every group of near duplicates.

    Documents without an id cannot be compared and stay.  Of rows that share an
    id, one stays.
    """
    with passing_tables(spark):
        classes = jaccard_join.near_duplicates(docs)
        kept = stored(classes.filter("doc_id = class_id").groupBy("doc_id").agg(F.count("*").alias("rows")), "kept", lasting=True)
    found = docs.join(kept.filter("rows = 1").select("doc_id"), "doc_id", "left_semi")
    repeated = kept.filter("rows > 1").select("doc_id")
    if not repeated.isEmpty():
        found = found.union(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return found.union(docs.filter("doc_id is null")).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data, and terms that give it away, in the texts."""
    return _beside(docs, privacy.sanitised_documents)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target weights."""
    return _beside(docs, lambda rows: mixture.mix_documents(rows).filter("mix_selected"))


def as_token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, source, lang, ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode(docs, path).select("doc_id", "source", "lang", "ids")


STAGES = [
    ("language", in_known_language),
    ("near duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("mixture", mixed_to_weights),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
