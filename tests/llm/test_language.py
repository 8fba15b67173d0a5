"""Identified languages against those declared in the samples, and odd rows."""

from starmart.llm.language import document_languages, identify_documents, page_languages
from starmart.sources.tables import read_table


def test_documents_match_their_declared_language(spark, odd_dir):
    declared = {r.doc_id: (r.lang, r.text) for r in read_table(spark, odd_dir, "documents").collect()}
    found = document_languages(spark, odd_dir).collect()
    assert len(found) == len(declared)
    with_text = [r for r in found if declared[r.doc_id][1] and declared[r.doc_id][0]]
    right = sum(r.language == declared[r.doc_id][0] for r in with_text)
    assert right > 0.97 * len(with_text)
    assert all(not r.accepted for r in found if not declared[r.doc_id][1])


def test_pages_match_the_language_in_their_address(spark, small_dir):
    urls = {r.page_id: r.url for r in read_table(spark, small_dir, "pages").collect()}
    found = page_languages(spark, small_dir).collect()
    assert len(found) == len(urls)
    assert sum(f"/{r.language}/" in urls[r.page_id] for r in found) > 0.9 * len(found)


def test_odd_rows_and_clashing_columns(spark):
    schema = "doc_id long, text string, lang string, source string, language int, row int, host int"
    rows = [(i, "the cat and the dog sat on the mat " * 3, "en", "a.com", 1, 2, 3) for i in range(20)]
    rows += [(i, "der hund und die katze sind im haus " * 3, "de", "b.de", 1, 2, 3) for i in range(20, 40)]
    rows += [(50, None, "en", None, 1, 2, 3), (51, "12 345 !!", None, "a.com", 1, 2, 3), (0, rows[0][1], "de", "b.de", 1, 2, 3)]
    rows += [(52, "die katze und der hund", "en", "b.de", None, None, None), (None, "the dog and the cat", None, None, 1, 2, 3)]
    frame = spark.createDataFrame(rows, schema)
    found = identify_documents(frame)
    assert found.columns == ["doc_id", "text", "lang", "source", "row", "host", "language", "confidence", "accepted"]
    got = {(r.doc_id, r.lang): r.language for r in found.collect()}
    assert got[50, "en"] is None and got[51, None] is None
    assert got[0, "en"] == got[0, "de"] == got[None, None] == "en" and got[52, "en"] == got[20, "de"] == "de"
    assert identify_documents(frame.limit(0)).count() == 0
