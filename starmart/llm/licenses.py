"""License scan: ordered signature rules over normalised words.

A rule is a pattern over the text's words with keywords; one of them must occur,
and any version the rule names, for the pattern to be tried.  Notices come before references to a license, and those
before bare names.  A detection that lies within one of at least its own rank is
suppressed, so "licensed under the GNU General Public License version 3" is one
finding.  Everything is a DataFrame expression.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import located, row_key, stored
from starmart.sources.tables import read_table


class Rule(NamedTuple):
    rank: int
    label: str
    keywords: tuple[str, ...]
    pattern: str
    #: A part of every match; without it the text need not be searched either.
    also: str = ""


#: Phrases that are always reported where their words stand consecutively.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
PHRASE, NOTICE, REFERENCE, NAME = range(4)
#: How sure a finding of each rank is.
SURENESS = (1.0, 1.0, 0.9, 0.6)

#: Openings of license texts, in their own words.
NOTICES = [
    ("mit", "permission is hereby granted free of charge", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use copy modify", r"permission to use copy modify and (?:or )?distribute this software for any purpose"),
    ("bsd-3-clause", "redistribution and use in source", r"redistribution and use in source and binary forms(?: \S+){5,90}? neither the name"),
    ("bsd", "redistribution and use in source", r"redistribution and use in source and binary forms with or without modification"),
    ("apache-2.0", "licensed under the apache license", r"licensed under the apache license version 2 0 the license you may not use this file"),
    ("gpl", "this program is free software", r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "this library is free software", r"this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("mpl-2.0", "mozilla public license", r"subject to the terms of the mozilla public license v 2 0"),
    ("zlib", "without any express or implied warranty", r"provided as is without any express or implied warranty in no event will the authors"),
    ("unlicense", "released into the public domain", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", r"(?:placed|released|dedicated|is) (?:in|into|to) the public domain"),
    ("wtfpl", "what the f", r"do what the f\S* you want to public license"),
    ("boost-1.0", "boost software license", r"distributed under the boost software license version 1 0"),
    ("proprietary", "copyright", r"copyright(?: \S+){0,8}? all rights reserved"),
]
#: Licenses by label: names that mean nothing else, names that are also words, companies or leagues, and
#: versions; all once punctuation is gone.
NAMES = {
    "agpl": ("gnu affero general public license|affero general public license|agpl", "", "3"),
    "lgpl": ("gnu lesser general public license|gnu library general public license|lgpl", "", "2 1|2|3"),
    "gpl": ("gnu general public license|general public license|gnu gpl|gpl", "", "1|2|3"),
    "gfdl": ("gnu free documentation license|gfdl", "", "1 1|1 2|1 3"),
    "apache": ("apache software license|apache license", "apache", "1 0|1 1|2 0|2"),
    "mpl": ("mozilla public license", "mpl", "1 0|1 1|2 0"),
    "epl": ("eclipse public license", "epl", "1 0|2 0"),
    "eupl": ("european union public licence|european union public license|eupl", "", "1 0|1 1|1 2"),
    "cddl": ("common development and distribution license|cddl", "", "1 0|1 1"),
    "cpl": ("common public license", "cpl", "1 0"),
    "osl": ("open software license", "osl", "1 0|2 0|2 1|3 0"),
    "afl": ("academic free license", "afl", "1 2|2 0|2 1|3 0"),
    "artistic": ("perl artistic license|artistic license", "", "1 0|2 0"),
    "bsl": ("boost software license", "", "1 0"),
    "busl": ("business source license|busl", "", "1 0|1 1"),
    "ofl": ("sil open font license|open font license", "ofl", "1 0|1 1"),
    "odbl": ("open data commons open database license|open database license|odbl", "", "1 0"),
    "ms-pl": ("microsoft public license", "ms pl", ""),
    "ms-rl": ("microsoft reciprocal license", "ms rl", ""),
    "mit": ("", "mit|expat", ""),
    "isc": ("", "isc", ""),
    "zlib": ("", "zlib libpng|zlib", ""),
    "bsd": ("", "new bsd|simplified bsd|modified bsd|bsd", "2 clause|3 clause|4 clause"),
    "python": ("python software foundation license", "python software foundation|psf|python", "2"),
    "postgresql": ("", "postgresql", ""),
    "php": ("", "php", "3 0|3 01"),
    "unlicense": ("unlicense", "", ""),
    "cc0": ("creative commons zero|cc0", "", "1 0"),
    "cc-by-nc-nd": ("creative commons attribution noncommercial noderivatives|cc by nc nd", "", "2 0|2 5|3 0|4 0"),
    "cc-by-nc-sa": ("creative commons attribution noncommercial sharealike|cc by nc sa", "", "2 0|2 5|3 0|4 0"),
    "cc-by-nc": ("creative commons attribution noncommercial|cc by nc", "", "2 0|2 5|3 0|4 0"),
    "cc-by-nd": ("creative commons attribution noderivatives|cc by nd", "", "2 0|2 5|3 0|4 0"),
    "cc-by-sa": ("creative commons attribution sharealike|cc by sa", "", "2 0|2 5|3 0|4 0"),
    "cc-by": ("creative commons attribution|cc by", "", "2 0|2 5|3 0|4 0"),
}
LICENSE = "licen[cs]e"
LICENSED = f"(?:{LICENSE}|licen[cs]ed|released|distributed|available)(?: (?:is|under|by|terms|of|the))*"
UNDER = f"(?:{LICENSED}|(?:under|subject to|governed by|terms of)(?: the)?(?: terms of the)?)"


def _named(clear: str, ambiguous: str, version: str) -> tuple[str, str]:
    """Patterns of a license's name as it is referred to, and of its name alone.

    A name with another meaning needs more: where a text refers to it, a version or
    the word license, or wording that only fits a license; alone, the word license.
    """
    number = f"(?: version| v)? {version}" if version else ""
    referred, alone = [], []
    if clear:
        referred.append(f"{UNDER} (?:{clear})(?: {LICENSE})?{number}")
        alone.append(f"(?:{clear})(?: {LICENSE})?{number}")
    if ambiguous:
        full = f"(?:{ambiguous})(?: {LICENSE}{number}|{number} {LICENSE})" if version else f"(?:{ambiguous}) {LICENSE}"
        referred.append(f"{UNDER} (?:{ambiguous}){number}" if version else f"{LICENSED} (?:{ambiguous})")
        referred.append(f"{UNDER} {full}")
        alone.append(f"(?:{ambiguous}){number}" if "clause" in version else full)
    return "|".join(referred), "|".join(alone)


def build_rules() -> list[Rule]:
    """All rules in order: a license's versions come before it without one."""
    rules = [Rule(PHRASE, label, (f" {phrase} ",), phrase) for phrase, label in PHRASES.items()]
    rules += [Rule(NOTICE, label, (keyword,), pattern) for label, keyword, pattern in NOTICES]
    for label, (clear, ambiguous, versions) in NAMES.items():
        names = "|".join(filter(None, (clear, ambiguous)))
        keywords = tuple(f" {name} " for name in names.split("|"))
        for version in [*filter(None, versions.split("|")), ""]:
            full = f"{label}-{version.replace(' ', '-' if 'clause' in version else '.')}" if version else label
            referred, alone = _named(clear, ambiguous, version)
            also = f" {version} " if version else ""
            rules.append(Rule(NOTICE, full, keywords, f"spdx license identifier (?:{names})" + (f" {version}" if version else ""), " spdx "))
            rules.append(Rule(REFERENCE, full, keywords, referred, also))
            rules.append(Rule(NAME, full, keywords, alone, also or ("" if clear else " licen")))
    return rules


RULES = build_rules()


def shortest_keywords(rules: list[Rule]) -> list[str]:
    """Keywords of which one stands in every text that holds any keyword of ``rules``."""
    every = sorted({k for r in rules for k in r.keywords}, key=lambda k: (len(k), k))
    return [k for i, k in enumerate(every) if not any(shorter in k for shorter in every[:i])]


def normalised(text: Column) -> Column:
    """Lower-case words of letters, digits and all non-ASCII characters, each between single spaces."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]++", " ")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def detections(texts: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Places where rules match ``texts`` (row_key, words): rank, place in order, label, first, end.

    first and end count words from 0, end exclusive.
    """
    rows = [
        {"rank": r.rank, "order": i, "label": r.label, "keywords": r.keywords, "pattern": f"(?<= )(?:{r.pattern})(?= )", "also": r.also}
        for i, r in enumerate(rules)
    ]
    kind = "array<struct<rank: int, order: int, label: string, keywords: array<string>, pattern: string, also: string>>"
    listed = F.from_json(F.lit(json.dumps(rows)), kind)
    may = F.filter(listed, lambda r: F.exists(r["keywords"], lambda k: F.contains(F.col("words"), k)) & F.contains(F.col("words"), r["also"]))
    tried = texts.select("row_key", "words", F.explode(may).alias("rule"))
    found = tried.select("row_key", "rule", F.explode(located(F.col("words"), F.col("rule.pattern"), size=_spaces)).alias("at"))
    return found.select(
        "row_key", "rule.rank", "rule.order", "rule.label", (F.col("at.start") - 1).alias("first"), F.col("at.end").alias("end")
    )


def kept_detections(found: DataFrame) -> DataFrame:
    """Drop detections within one of the same or a better rank; phrases always stay."""
    before = Window.partitionBy("row_key").orderBy("first", F.desc("end"), "order").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.lit(None).cast("int")
    for rank in range(NAME, -1, -1):
        reach = F.when(F.col("rank") == rank, F.max(F.when(F.col("rank") <= rank, F.col("end"))).over(before)).otherwise(reach)
    return found.withColumn("reach", reach).filter((F.col("rank") == PHRASE) | F.col("reach").isNull() | (F.col("reach") < F.col("end")))


def scan_licenses(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Licenses named in each text, one row per row of ``documents``.

    Returns doc_id, n_words, n_base (places of ``PHRASES``), first_word and
    last_word (smallest and largest start among those places, else null),
    base_labels, labels, score (sureness of the surest finding, else 0) and
    findings (array of label, first and end word).  Null texts are empty;
    repeated rows have the same result.
    """
    rows = documents.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def counted(words: Column) -> Column:
        may = reduce(or_, [F.contains(words, F.lit(k)) for k in shortest_keywords(RULES)])
        return F.struct((_spaces(words) - 1).alias("n_words"), F.when(may, words).alias("words"))

    # As a lambda's argument, the words are made once however often they are used.
    once = F.transform(F.array(normalised(F.col("text"))), counted)[0]
    worded = rows.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row_key"), once.alias("once"))
    worded = stored(worded.select("doc_id", "row_key", "once.*"), "license-words")
    texts = worded.filter("words is not null").select("row_key", "words").dropDuplicates(["row_key"])
    base = F.col("rank") == PHRASE
    sure = F.array(*map(F.lit, SURENESS))[F.min("rank")]
    found = kept_detections(detections(texts)).groupBy("row_key").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("first"))).alias("first_word"),
        F.max(F.when(base, F.col("first"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        sure.alias("score"),
        F.array_sort(F.collect_list(F.struct("first", "end", "label"))).alias("findings"),
    )
    return worded.join(found, "row_key", "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
        "findings",
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses named in all ``documents``."""
    return scan_licenses(read_table(spark, source_dir, "documents"))
