"""Language identification by fusing the text's likelihood with what surrounds it.

Byte trigrams give the likelihood of a text in each language.  What is declared
about it adds evidence: the language its markup names, the suffix of its
address, and its host.  How far each can be trusted is learned by grouped
aggregation: how often a declared value goes with the language that the text
alone suggests, smoothed towards the level above it (host, suffix, everything).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import stored
from starmart.sources.tables import read_table

TRIGRAMS = 1 << 16
#: Labelled texts that the likelihoods are fitted to, at most.
FITTED_TEXTS = 20_000
#: A text's evidence counts as that of so many independent trigrams at most.
MOST_EVIDENCE = 200
#: Rows that a smoothed share starts with from the level above.
SMOOTHING = 20.0
#: A text is rejected if no language reaches this probability.
LEAST = 0.5


def _trigrams(text: str) -> np.ndarray:
    """Hashed trigrams of the text's bytes, in lower case and without digits or ASCII symbols."""
    raw = np.frombuffer((" " + text.lower() + " ").encode(), np.uint8)
    letters = (raw >= 0x80) | ((raw >= 0x61) & (raw <= 0x7A))
    raw = np.where(letters, raw, 0x20)
    raw = raw[np.concatenate([[True], letters[1:] | letters[:-1]])].astype(np.uint32)
    mixed = (raw[:-2] << np.uint32(16) | raw[1:-1] << np.uint32(8) | raw[2:]) * np.uint32(2654435761)
    return (mixed >> np.uint32(16)).astype(np.int64)


def fit_likelihoods(labelled: DataFrame, most: int = FITTED_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages, and log likelihoods of trigrams in each, from rows (text, language).

    The fit uses the ``most`` rows of lowest hash, spread over the whole table.
    The last row of likelihoods stands for no language: every trigram alike.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(batch.column("text").to_pylist(), batch.column("language").to_pylist()):
                counts.setdefault(language, np.zeros(TRIGRAMS, np.int64))
                counts[language] += np.bincount(_trigrams(text), minlength=TRIGRAMS)
        for language, row in counts.items():
            at = np.flatnonzero(row)
            yield pa.record_batch({"language": pa.array([language] * len(at)), "trigram": at, "n": row[at]})

    known = labelled.filter("text is not null and language is not null")
    rows = known.count()
    share = F.lit(min(1.0, most / max(rows, 1)) * (1 << 31))
    sample = known.filter(F.pmod(F.xxhash64("text", "language"), F.lit(1 << 31)) < share)
    totals = sample.mapInArrow(counted, "language string, trigram long, n long").groupBy("language", "trigram").agg(F.sum("n").alias("n"))
    found: dict[str, np.ndarray] = {}
    for row in totals.toLocalIterator():
        found.setdefault(row.language, np.zeros(TRIGRAMS))[row.trigram] = row.n
    languages = sorted(found)
    counts = np.array([found[x] for x in languages] + [np.ones(TRIGRAMS)]) + 0.1
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def text_evidence(spark: SparkSession, likelihoods: np.ndarray, text: Column) -> Column:
    """Log likelihood of the whole text in each language and in none; null without letters.

    Trigrams of a text depend on each other, so the mean likelihood counts for
    ``MOST_EVIDENCE`` trigrams at most.
    """
    shared = spark.sparkContext.broadcast(likelihoods.T.astype(np.float32).copy())

    @F.arrow_udf("array<double>")
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out: list[np.ndarray | None] = []
            for value in batch.to_pylist():
                found = _trigrams(value or "")
                if len(found):
                    counts = np.bincount(found, minlength=TRIGRAMS) if len(found) > TRIGRAMS else None
                    total = shared.value[found].sum(axis=0, dtype=np.float64) if counts is None else counts @ shared.value
                    out.append(total * min(1.0, MOST_EVIDENCE / len(found)))
                else:
                    out.append(None)
            yield pa.array(out, pa.list_(pa.float64()))

    return evidence(text)


def _likeliest(scores: Column, languages: list[str]) -> Column:
    best = F.array_position(scores, F.array_max(scores))
    return F.element_at(F.array(*map(F.lit, [*languages, None])), best.cast("int"))


def identify(
    rows: DataFrame,
    languages: list[str],
    likelihoods: np.ndarray,
    text: Column,
    declared: Column,
    suffix: Column,
    host: Column,
    least: float = LEAST,
) -> DataFrame:
    """Add ``language``, ``confidence`` and ``accepted`` to ``rows``.

    ``declared`` is the language that markup or metadata names; any of the three
    columns may be null, and is then no evidence.  A text without letters, and
    one that no language explains better than chance, is rejected: its language
    is null.  Existing columns of the three names are replaced.  Without
    languages to choose from, every row is rejected.
    """
    if not languages:
        kept = rows.drop("language", "confidence", "accepted")
        return kept.select("*", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted"))
    judged = rows.select(
        F.struct("*").alias("row"),
        text_evidence(rows.sparkSession, likelihoods, text).alias("text"),
        F.lower(declared).alias("declared"),
        F.lower(suffix).alias("suffix"),
        F.lower(host).alias("host"),
    )
    guesses = judged.select("declared", "suffix", "host", _likeliest(F.col("text"), languages).alias("guess"))
    alone = stored(guesses, "language-guesses").filter("guess is not null")
    counts = [F.count(F.when(F.col("guess") == x, 1)).cast("double") for x in languages]
    overall = [1.0 / len(languages)] * len(languages)
    first = alone.agg(*counts).first()
    if sum(first):
        overall = [(n + 1) / (sum(first) + len(languages)) for n in first]

    def shares(level: str, above: Column) -> Column:
        """Shares of languages at a level, smoothed by ``SMOOTHING`` rows of the level above."""
        n = F.col(f"n_{level}")
        total = F.aggregate(n, F.lit(0.0), lambda a, b: a + b)
        return F.when(n.isNull(), above).otherwise(F.zip_with(n, above, lambda a, b: (a + SMOOTHING * b) / (total + SMOOTHING)))

    everywhere = F.array(*map(F.lit, overall)).cast("array<double>")
    for level in ("declared", "suffix", "host"):
        grouped = alone.filter(F.col(level).isNotNull()).groupBy(level).agg(F.array(*counts).alias(f"n_{level}"))
        judged = judged.join(grouped, level, "left")
    judged = judged.withColumn("prior", shares("host", shares("suffix", everywhere)))
    judged = judged.withColumn("said", shares("declared", everywhere))
    # The declared value's own factor is P(declared | language), in proportion to its shares over the overall ones.
    scores = F.zip_with(
        F.slice("text", 1, len(languages)),
        F.zip_with(
            "prior", F.zip_with("said", everywhere, lambda a, b: F.ln(a) - F.ln(b)), lambda a, b: F.ln(a) + b
        ),
        lambda a, b: a + b,
    )
    judged = judged.withColumn("scores", F.concat(scores, F.array(F.element_at("text", -1) + F.lit(float(np.log(0.01))))))
    top = F.array_max("scores")
    mass = F.aggregate("scores", F.lit(0.0), lambda a, b: a + F.exp(b - top))
    judged = judged.withColumn("confidence", F.coalesce(1 / mass, F.lit(0.0)))
    language = F.when(F.col("confidence") >= least, _likeliest(F.col("scores"), languages))
    return judged.select(
        *[F.col("row")[c].alias(c) for c in rows.columns if c not in ("language", "confidence", "accepted")],
        language.alias("language"),
        "confidence",
        language.isNotNull().alias("accepted"),
    )


def identify_documents(documents: DataFrame) -> DataFrame:
    """Language of documents (text, lang, source): lang is what metadata declare, source the host.

    A source that is a domain name also gives its suffix as evidence.
    """
    labelled = documents.select(F.col("text").cast("string").alias("text"), F.col("lang").alias("language"))
    languages, likelihoods = fit_likelihoods(labelled)
    suffix = F.nullif(F.regexp_extract("source", r"\.([A-Za-z]+)$", 1), F.lit(""))
    return identify(documents, languages, likelihoods, F.col("text"), F.col("lang"), suffix, F.col("source"))


def identify_pages(pages: DataFrame) -> DataFrame:
    """Language of web pages (url, html) by text, declared markup language, address and host."""
    html = F.regexp_replace(F.col("html"), r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    declared = F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1)), F.lit(""))
    host = F.nullif(F.lower(F.regexp_extract("url", r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    suffix = F.nullif(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit(""))
    languages, likelihoods = fit_likelihoods(pages.select(html.alias("text"), declared.alias("language")))
    return identify(pages, languages, likelihoods, html, declared, suffix, host)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language, confidence and acceptance of all ``documents``."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang", "source")
    return identify_documents(documents).select("doc_id", "language", "confidence", "accepted")


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language, confidence and acceptance of all ``pages``."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return identify_pages(pages).select("page_id", "language", "confidence", "accepted")
