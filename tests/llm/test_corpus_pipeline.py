"""The corpus pipeline on samples and on odd rows."""

import corpus_pipeline
from starmart.sources.tables import read_table


def test_stages_keep_the_columns_and_clean_documents(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    columns, counts = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "test")
        assert docs.columns == columns, name
        assert docs.count() == docs.select("doc_id").distinct().count()
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[0] > 950 and counts[2] == counts[1] > 600 and counts[3] > 100
    name, stage = corpus_pipeline.STAGES[-1]
    assert stage(spark, docs, odd_dir).filter("size(ids) > 0").count() == counts[3]


def test_repeated_and_null_rows(spark):
    text = "the cat and the dog sat on the mat near the old house by the river " * 3
    rows = [(1, text, "en", "a", 3), (1, text, "en", "a", 3), (2, text, "en", "b", 3), (None, text, None, None, None), (4, None, "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted((r.doc_id for r in found.collect()), key=str) == [1, 4, None]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_columns_of_any_name_stay_as_they_are(spark, small_dir):
    names = ["clean", "language", "confidence", "accepted", "mix_tokens", "mix_topic", "row_key", "columns_aside", "rows"]
    docs = read_table(spark, small_dir, "documents").selectExpr("*", *[f"concat('{n}', doc_id) as {n}" for n in names])
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small_dir), "test")
        assert docs.columns == columns, name
        assert docs.count() > 0 and docs.filter(" or ".join(f"{n} <> concat('{n}', doc_id)" for n in names)).count() == 0, name
