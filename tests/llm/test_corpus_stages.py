"""Stages of the corpus pipeline on small made-up rows."""

from collections import Counter

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string"


def _text(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


def _left(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


def test_repeated_rows_and_ids_are_judged_one_by_one(spark, tmp_path):
    rows = [(1, _text("a"), "en"), (1, _text("a"), "en"), (2, _text("b"), "en"), (3, _text("b"), "en"), (3, _text("c"), "en"),
            (4, _text("d"), "en"), (4, _text("e"), "en"), (None, _text("f"), "en"), (5, _text("f"), "en"), (6, None, "en")]
    docs = spark.createDataFrame(rows, COLUMNS)
    left = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    assert _left(left) == Counter([(1, _text("a")), (2, _text("b")), (3, _text("c")), (4, _text("d")), (4, _text("e")),
                                   (5, _text("f")), (6, None)])
    spark.createDataFrame([(0, _text("d"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    assert _left(clean) == Counter((i, t) for i, t, _ in rows if t != _text("d"))
    letters = spark.createDataFrame([(1, "some words", "en"), (1, "12 !", None), (2, "more words", None)], COLUMNS)
    assert {tuple(r) for r in corpus_pipeline.known_language(spark, letters, "").collect()} == \
        {(1, "some words", "en"), (2, "more words", "en")}


def test_texts_in_scripts_of_no_learned_language_go(spark):
    rows = [(1, "the house and the garden", "en"), (2, "das haus und der garten", "de"), (3, "дом и сад", None), (4, "家と庭", None),
            (5, "the house и", None)]
    left = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert {r.doc_id: r.lang for r in left.collect()} == {1: "en", 2: "de", 5: "en"}


def test_further_columns_stay_as_they_are(spark):
    docs = spark.createDataFrame([(1, _text("a"), "en", 70, "x", 7), (2, _text("a"), None, 80, None, 8), (3, _text("b"), None, 90, "y", 9)],
                                 f"{COLUMNS}, row int, found string, component_id int")
    named = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(tuple(r)[2:] for r in named.collect()) == [("en", 70, "x", 7), ("en", 80, None, 8), ("en", 90, "y", 9)]
    assert sorted(tuple(r)[3:] for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()) == [(70, "x", 7), (90, "y", 9)]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], f"{COLUMNS}, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, _text("d"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
