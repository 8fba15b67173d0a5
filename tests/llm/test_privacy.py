"""Personal data against Python's own pattern matching, over samples and made-up texts."""

import hashlib
import random
import re

from starmart.llm.privacy import document_personal_data, personal_data, sanitised_documents
from starmart.sources.tables import read_table

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    found = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if valid(k, m[0])]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def test_documents_match_plain_patterns(spark, odd_dir):
    texts = {r.doc_id: r.text for r in read_table(spark, odd_dir, "documents").collect()}
    found = document_personal_data(spark, odd_dir).collect()
    assert len(found) == len(texts)
    for row in found:
        want = expected(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s and not s.startswith("term")] == [s for s in want.split(",") if s]
        assert row.n_email == want.count("email:") and row.n_phone == want.count("phone:")


def test_made_up_texts(spark):
    dice = random.Random(4)
    parts = ["a@b.c", "@", ".", "x", "%", " ", "-", "+1", "4111 1111 1111 1111", "10.0.0.", "7", "256", "é🙂", "(555) ", "0", "\n"]
    rows = [(i, "".join(dice.choices(parts, k=dice.randrange(1, 25)))) for i in range(600)]
    rows += [(900, None), (901, ""), (902, "1" * 50_000), (903, "a" * 100_000 + "@b"), (904, "1.2.3.4 " * 3000), (905, rows[0][1]), (905, rows[0][1])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as term", "2 as spans", "3 as entity")
    texts = dict(rows)
    found = personal_data(frame).selectExpr("doc_id", "filter(spans, x -> x.kind < 4) as spans").collect()
    assert len(found) == len(rows)
    for row in found:
        want = [tuple(map(int, s.split(":")[1:])) for s in expected(texts[row.doc_id]).split(",") if s]
        assert [(s.start, s.end) for s in row.spans] == want, texts[row.doc_id][:200]
    assert personal_data(frame.limit(0)).count() == 0


def test_terms_that_give_an_entity_away_are_replaced(spark):
    # Invented names: "Quillfeather" stands beside one address wherever either occurs, and so does the first word, "on".
    rows = [(i, f"on day {w} the {w}ly painter Quillfeather wrote from q@example.com about {w}er", 0) for i, w in enumerate(["blue", "red", "green"])]
    rows += [(i, "the painter wrote about the day and the sea from the hill " * 5, 0) for i in range(10, 40)]
    rows += [(50, None, 0), (51, "no data here", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    out = {r.doc_id: r.text for r in sanitised_documents(frame).collect()}
    assert out[0] == " day blue the bluely painter  wrote from [email] about blueer"
    assert out[10] == rows[3][1] and out[50] is None and out[51] == "no data here"


def test_terms_are_replaced_in_the_whole_text_and_at_its_ends(spark):
    # Invented names and addresses.
    far = "the painter wrote about the day and the sea from the hill " * 4
    rows = [(i, f"Quillfeather {w} wrote from q@example.com to the {w}er {far}Quillfeather") for i, w in enumerate(["blue", "red", "green"])]
    rows += [(i, f"{far}{w} r@example.com by {w}er Umbrawick") for i, w in enumerate(["old", "new", "odd"], 5)]
    rows += [(i, far * 10) for i in range(10, 40)]
    out = {r.doc_id: r.text for r in sanitised_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any("Quillfeather" in text or "Umbrawick" in text for text in out.values())
    assert "[email]" in out[0] and out[10] == far * 10


def test_a_name_beside_a_single_address_discloses_it(spark):
    # The person and the address are made up for the test.
    filler = "we wrote about the weather and the harvest of last year. "
    texts = [filler * 20] * 9 + [filler + "Please ask our clerk Quillfeather for it: clerk7@example.org. Ordinarily rare words stay. " + filler]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as clean")
    found = {r.doc_id: r.text for r in sanitised_documents(frame).collect()}
    assert "Quillfeather" not in found[9] and "clerk7" not in found[9]
    assert "Ordinarily rare words stay" in found[9] and found[0] == texts[0]
