"""Stages of the corpus pipeline that leave out documents."""

from __future__ import annotations

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, score double"


def test_one_of_equal_texts_and_of_repeated_rows_stays(spark):
    rows = [(1, "a b", None, 0.5), (2, "a b", "en", None), (2, "a b", "en", None), (3, None, "en", 1.0), (4, "", None, 1.0), (5, "A b", None, 1.0)]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5]
    assert corpus_pipeline.drop_copies(spark, docs.limit(0), "").count() == 0


def test_toxic_documents_go_and_others_stay_as_they_are(spark, tmp_path):
    """``grumbleflop`` stands for an insult, made up for the test; a column of the table is called like the score."""
    text = lambda i: f"word{i} is about item {i % 7}" + (" you grumbleflop" if i % 4 == 0 else "")
    rows = [(i, text(i), "en", 7.0) for i in range(1, 200)] + [(500, None, None, None), (501, "", None, None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1, 150)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [r for r in rows if r[0] >= 500 or r[0] % 4]


def test_only_documents_emptied_by_the_cut_go(spark):
    passage = "It was copied from one page to another by someone. Nobody knows any more who wrote it first."
    docs = spark.createDataFrame([(1, passage, 5), (2, passage, 5), (3, "", 0), (4, None, None)], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, passage, len(passage)), (3, "", 0), (4, None, None)]
