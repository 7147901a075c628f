"""Stages of the corpus pipeline on rows with repeated and missing ids, made up here."""

import corpus_pipeline
from daybook.llm import mixing


def test_repeated_and_missing_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abc"]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[1]), (None, texts[2]), (3, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    expected = {(1, texts[0]), (None, texts[1]), (3, texts[2])}
    assert kept.count() == 3 and {tuple(r) for r in kept.collect()} == expected
    labels = spark.createDataFrame([(1, 1, 0), (3, 1, 0)], "doc_id long, quality int, toxic int")
    mixed = mixing.mixed(kept, labels, {"clean": 1.0, "poor": 0.0, "toxic": 0.0})
    assert {tuple(r) for r in mixed.collect()} == expected
