"""License phrases against a plain search, rule order, and suppression."""

import re

from starmart.llm.licenses import PHRASES, RULES, document_licenses, scan_licenses
from starmart.sources.tables import read_table


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
        places += at
        labels |= {label} if at else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_documents_match_plain_search(spark, odd_dir):
    texts = {r.doc_id: r.text for r in read_table(spark, odd_dir, "documents").collect()}
    found = document_licenses(spark, odd_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert any("gpl-3" in r.labels for r in found)


def test_rules_are_many_and_ordered():
    assert len(RULES) > 200
    assert [r.label for r in RULES[: len(PHRASES)]] == list(PHRASES.values())


def test_made_up_texts(spark):
    texts = [
        "This work is licensed under the GNU General Public License, version 3.",
        "CC BY-NC, cc by nc! cc by-nc-sa 4.0", "under the MIT license " * 3000, None, "", "nothing here", "SPDX-License-Identifier: Apache-2.0",
        "under thé mit license", "x-under the mit license2 under the mit license",
    ]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as words", "2 as rank", "3 as label")
    found = scan_licenses(frame).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(texts[r.doc_id])
    labels = {r.doc_id: r.labels for r in found}
    assert labels[0] == "gpl-3" and labels[6] == "apache-2.0" and labels[3] == labels[5] == ""
    assert scan_licenses(frame.limit(0)).count() == 0


def test_names_alone_are_found(spark):
    texts = {"Released under GPL-3.0": "gpl-3", "under Apache 2.0": "apache-2.0", "BSD 3-Clause": "bsd-3-clause", "Creative Commons Attribution 4.0": "cc-by-4.0"}
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.score > 0) for r in scan_licenses(frame).collect()}
    assert found == {i: (label, True) for i, label in enumerate(texts.values())}


def test_names_with_other_meanings_need_license_wording(spark):
    texts = {
        "The Apache helicopter landed": "",
        "The AFL grand final": "",
        "The EPL season": "",
        "PHP 3.0 came out in 1998": "",
        "under the Apache attack": "",
        "She studied at MIT and Python was new": "",
        "the MIT License": "mit",
        "released under the MIT": "mit",
        "License: EPL-2.0": "epl-2.0",
        "the PHP License 3.0": "php-3.0",
        "SPDX-License-Identifier: PHP-3.0": "php-3.0",
        "under the terms of the Apache License 2.0": "apache-2.0",
        "licensed under Apache": "apache",
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in scan_licenses(frame).collect()}
    assert {text: found[i] for i, text in enumerate(texts)} == texts
